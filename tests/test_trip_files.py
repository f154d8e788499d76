"""Raw trip files: layouts, header and blank handling, rejects, audit, era-dependent code matching.

All lines below are made up for the tests.
"""

import datetime as dt

import pytest
from cabflow.sources import trip_files

GREEN_13 = "staging/green-taxi/batch=000/green_tripdata_2013-08.csv"
YELLOW_10 = "staging/yellow-taxi/batch=000/yellow_tripdata_2010-03.csv"
YELLOW_16 = "staging/yellow-taxi/batch=001/yellow_tripdata_2016-08.csv"
GREEN_HEADER = ("VendorID,lpep_pickup_datetime,Lpep_dropoff_datetime,Store_and_fwd_flag,RateCodeID,Pickup_longitude,"
                "Pickup_latitude,Dropoff_longitude,Dropoff_latitude,Passenger_count,Trip_distance,Fare_amount,Extra,"
                "MTA_tax,Tip_amount,Tolls_amount,Ehail_fee,Total_amount,Payment_type,Trip_type")
YELLOW_OLD_HEADER = ("vendor_name,Trip_Pickup_DateTime,Trip_Dropoff_DateTime,Passenger_Count,Trip_Distance,Start_Lon,"
                     "Start_Lat,Rate_Code,store_and_forward,End_Lon,End_Lat,Payment_Type,Fare_Amt,surcharge,mta_tax,"
                     "Tip_Amt,Tolls_Amt,Total_Amt")
YELLOW_ZONE_HEADER = ("VendorID,tpep_pickup_datetime,tpep_dropoff_datetime,passenger_count,trip_distance,RatecodeID,"
                      "store_and_fwd_flag,PULocationID,DOLocationID,payment_type,fare_amount,extra,mta_tax,tip_amount,"
                      "tolls_amount,improvement_surcharge,total_amount")

LINES = [
    (GREEN_13, 1, GREEN_HEADER + "\r"),
    (GREEN_13, 2, "1,2013-08-17 19:20:00,2013-08-17 19:41:00,N,1,-73.9,40.7,-73.95,40.8,4,.75,30,1,.5,0,0,,31.5,2,1,,\r"),
    (GREEN_13, 3, ""),
    (GREEN_13, 4, GREEN_HEADER),
    (GREEN_13, 5, "1,2013-08-18 03:05:00,not a time,N,1,,,,,2,6.5,18,0,.5,0,0,,18.5,1,1,,"),
    (GREEN_13, 6, "1,2013-08-19 12:00:00,2013-08-19 12:30:00,N"),
    (GREEN_13, 7, "2,2013-09-30 23:59:59,2013-10-01 00:10:00,N,1,0,0,0,0,1,2.5,10,0,.5,0,0,,10.5,1,1,,"),
    (GREEN_13, 8, "2,2013-09-30 23:59:59,2013-10-01 00:10:00,N,1,0,0,0,0,1,2.5,10,0,.5,0,0,,10.5,1,1,,"),
    (YELLOW_10, 1, YELLOW_OLD_HEADER),
    (YELLOW_10, 2, "VTS ,2010-03-05 10:00:00,2010-03-05 10:10:00,2,1.5,-73.99,40.75,1,N,-73.98,40.76,CSH,6.5,0,.5,0,0,7"),
    (YELLOW_10, 3, "VTS,2010-03-05 11:00:00,2010-03-05 11:10:00,1,1.5,-73.99,40.75,1,N,-73.98,40.76,CSH,6.5,0,.5,0,0,7"),
    (YELLOW_10, 4, "2,,2010-03-05 12:10:00,1,1.5,-73.99,40.75,1,N,-73.98,40.76,1,6.5,0,.5,0,0,7"),
    (YELLOW_16, 1, YELLOW_ZONE_HEADER),
    (YELLOW_16, 2, "1,2016-08-01 00:00:00,2016-08-01 00:05:00,1,.8,1,N,132,48,2,5,.5,.5,0,0,.3,6.3,,\r"),
]


@pytest.fixture()
def lines(spark):
    return spark.createDataFrame(LINES, "path string, line_no int, line string")


def test_layout_registry_covers_each_fleet_month():
    assert trip_files.layout_for("green", 2013, 8).field_count == 22
    assert trip_files.layout_for("green", 2017, 12).field_count == 19
    assert trip_files.layout_for("yellow", 2009, 1).field_count == 18
    assert trip_files.layout_for("yellow", 2016, 7).field_count == 19
    with pytest.raises(ValueError):
        trip_files.layout_for("green", 2013, 7)


def test_accepted_rows_follow_their_layout(lines):
    rows = {(r.path, r.line_no): r for r in trip_files.canonical_trips(trip_files.classify_lines(lines)).collect()}
    assert sorted(k[1] for k in rows if k[0] == GREEN_13) == [2, 7, 8]
    g = rows[(GREEN_13, 2)]
    assert (g.taxi_type, g.vendor_id, g.pickup_location_id, g.dropoff_location_id) == ("green", "1", 0, 0)
    assert (g.pickup_longitude, g.trip_distance, g.ehail_fee, g.improvement_surcharge) == (-73.9, 0.75, None, 0.0)
    assert (g.total_amount, g.payment_type, g.trip_type, g.trip_year, g.trip_month) == (31.5, "2", 1, "2013", "08")
    assert g.pickup_datetime == dt.datetime(2013, 8, 17, 19, 20)
    y = rows[(YELLOW_10, 2)]
    assert (y.vendor_id, y.payment_type, y.ehail_fee, y.trip_type, y.rate_code_id) == ("VTS ", "CSH", None, None, 1)
    assert (y.dropoff_latitude, y.improvement_surcharge, y.total_amount) == (40.76, 0.0, 7.0)
    z = rows[(YELLOW_16, 2)]
    assert (z.pickup_location_id, z.dropoff_location_id, z.pickup_longitude, z.improvement_surcharge) == (132, 48, None, 0.3)
    assert rows[(YELLOW_10, 4)].trip_year is None


def test_rejects_carry_reasons_and_unchanged_text(lines):
    rej = {r.line_no: r for r in trip_files.rejected_lines(trip_files.classify_lines(lines)).collect()}
    assert set(rej) == {5, 6}
    assert rej[5].reason == "bad_value" and rej[6].reason == "field_count"
    assert rej[5].line == LINES[4][2]


def test_a_line_is_split_once_for_all_its_columns(spark):
    rows = spark.createDataFrame([("1,2", 0)], "text string, layout_id int")
    plan = trip_files.parse_fields(rows)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") == 1


def test_audit_counts_every_kind_of_line(lines):
    a = {r.path: r for r in trip_files.audit(trip_files.classify_lines(lines)).collect()}[GREEN_13]
    assert (a.expected_fields, a.lines, a.header_lines, a.blank_lines, a.data_lines) == (22, 8, 2, 1, 5)
    assert (a.rejected_lines, a.out_of_month_lines, a.duplicate_lines, a.crlf_lines) == (2, 2, 1, 2)
    assert a.lines == a.header_lines + a.blank_lines + a.data_lines


def test_unknown_period_stops_the_job(spark):
    df = spark.createDataFrame([("x/green_tripdata_2012-01.csv", 1, "h"), ("x/green_tripdata_2012-01.csv", 2, "1,2")],
                               "path string, line_no int, line string")
    with pytest.raises(Exception, match="unknown trip file period"):
        trip_files.canonical_trips(trip_files.classify_lines(df)).collect()


def _lookups(spark):
    return {
        "vendor_codes": spark.createDataFrame([(1, "CMT", "Creative, Mobile"), (2, "VTS", "VeriFone")],
                                              "vendor_id int, abbreviation string, description string"),
        "payment_types": spark.createDataFrame([(1, "CRD", "Credit card"), (2, "CSH", "Cash")],
                                               "payment_type int, abbreviation string, description string"),
        "rate_codes": spark.createDataFrame([(1, "Standard")], "rate_code_id int, description string"),
        "trip_months": spark.createDataFrame([("03", "Mar", "March"), ("08", "Aug", "August")],
                                             "trip_month string, month_name_short string, month_name_full string"),
        "taxi_zones": spark.createDataFrame([("132", "Queens", "Airport", "Airports"), ("48", "NA", "N/A", "NV")],
                                            "location_id string, borough string, zone string, service_zone string"),
        "trip_types": spark.createDataFrame([(1, "Street")], "trip_type int, description string"),
    }


def test_configured_extract_drops_failing_lines(spark):
    rows = [("p/yellow_tripdata_2017-01.csv", 1, YELLOW_ZONE_HEADER),
            ("p/yellow_tripdata_2017-01.csv", 2, "1,2017-01-01 00:00:00,x,2,1.5,1,N,132,48,1,5,0,.5,0,0,.3,6.3\r"),
            ("p/yellow_tripdata_2017-01.csv", 3, "1,2017-01-01 00:00:00,x,2,1.5,1,N,,48,1,5,0,.5,0,0,.3,6.3"),
            ("p/yellow_tripdata_2017-01.csv", 4, "")]
    df = spark.createDataFrame(rows, "path string, line_no int, line string")
    out = trip_files.extract_fields(df).collect()
    assert [(r.line_no, r.vendor_id, r.pickup_location_id, r.total_amount) for r in out] == [(2, 1, 132, 6.3)]
