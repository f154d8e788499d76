"""File, catalog and database sources and sinks, with rows made up for the tests."""

import os
import uuid

from cabflow.functions.time import with_timestamps
from cabflow.operators.zones import combine_fleets
from cabflow.plans import warehouse
from cabflow.sources import  tables, trip_files
from tests.conftest import data_dir

GREEN_2017_HEADER = ("VendorID,lpep_pickup_datetime,lpep_dropoff_datetime,store_and_fwd_flag,RatecodeID,PULocationID,"
                     "DOLocationID,passenger_count,trip_distance,fare_amount,extra,mta_tax,tip_amount,tolls_amount,"
                     "ehail_fee,improvement_surcharge,total_amount,payment_type,trip_type")


def _write(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", newline="") as f:
        f.write("".join(line + "\r\n" for line in lines))


def test_trip_csv_files_are_read_by_layout(spark, scratch):
    folder = os.path.join(scratch, "raw")
    _write(folder, "green_tripdata_2017-01.csv", [
        GREEN_2017_HEADER,
        "1,2017-01-20 14:30:00,2017-01-20 14:55:00,Y,5,200,61,3,12.25,40,0,0.5,8,5.5,,0.3,54.3,1,2",
        "",
        "1,2017-01-21 06:10:00,not a time,N,1,11,12,4,3,14,0,0.5,0,0,,0.3,14.8,1,1",
        "1,2017-01-22 23:45:00",
    ])
    _write(folder, "green_tripdata_2016-12.csv", [
        GREEN_2017_HEADER + ",,",
        "1,2016-12-31 23:59:00,2017-01-01 00:05:00,N,1,7,8,2,.9,5,0,.5,0,0,,.3,5.8,1,1,,",
    ])
    trips, rejects = trip_files.read_trip_csv(spark, os.path.join(folder, "green_tripdata_2017-01.csv"),
                                              "green", 2017, 1)
    rows = trips.collect()
    assert len(rows) == 1 and rows[0].pickup_location_id == 200 and rows[0].total_amount == 54.3
    assert sorted((r.reason, r.line[:19]) for r in rejects.collect()) == [
        ("bad_value", "1,2017-01-21 06:10:"), ("field_count", "1,2017-01-22 23:45:")]


def test_inferred_csv_keeps_malformed_rows(spark, scratch):
    folder = os.path.join(scratch, "inf")
    _write(folder, "a.csv", ["id,when,amount", "1,2019-06-03 00:00:00,2.5", "2,2019-06-03 00:01:00,x,extra"])
    df = tables.read_csv_inferred(spark, folder)
    assert [f.name for f in df.schema.fields] == ["id", "when", "amount", "error"]
    got = {r.id: r for r in df.collect()}
    assert got[1].error is None and got[2].error is not None


def test_views_sql_and_timestamps(spark):
    tables.register_views(spark, data_dir("sf0.001"), ["taxi_zones"])
    n = spark.sql("WITH z AS (SELECT * FROM taxi_zones) SELECT COUNT(*) FROM z").first()[0]
    assert n == 265
    df = spark.createDataFrame([("2019-06-03 10:00:00",), ("03/06/2019",)], "t string")
    assert [r.t is None for r in with_timestamps(df, ["t"]).collect()] == [False, True]


def test_fleets_combine_under_common_time_names(spark):
    y = spark.createDataFrame([("2017-01-01 00:00:00", 5.0)], "tpep_pickup_datetime string, total_amount double")
    g = spark.createDataFrame([("2017-01-02 00:00:00", 6.0), ("2017-01-02 00:00:00", 6.0)],
                              "lpep_pickup_datetime string, total_amount double")
    out = combine_fleets(yellow=y, green=g)
    assert sorted((r.taxi_type, r.pickup_datetime) for r in out.collect()) == [
        ("green", "2017-01-02 00:00:00"), ("green", "2017-01-02 00:00:00"), ("yellow", "2017-01-01 00:00:00")]


def test_warehouse_restart_redoes_only_unfinished_stages(spark, scratch):
    root = data_dir("sf0.001")
    out = f"{scratch}/wh"
    first = sorted(map(tuple, warehouse.warehouse_rebuild(spark, root, out=out).collect()))
    view_rows = spark.read.parquet(f"{out}/view/trips").count()
    for step in ("view", "extract"):
        (marker,) = [f for f in os.listdir(os.path.join(out, step)) if f.startswith("_DONE")]
        os.remove(os.path.join(out, step, marker))
    again = sorted(map(tuple, warehouse.warehouse_rebuild(spark, root, out=out).collect()))
    full = sorted(map(tuple, warehouse.warehouse_rebuild(spark, root, out=out, resume=False).collect()))
    assert first == again == full
    assert spark.read.parquet(f"{out}/view/trips").count() == view_rows
    assert spark.read.parquet(f"{out}/extract/rows").count() == 100


def test_stage_round_trips_as_csv(spark, scratch):
    root = data_dir("sf0.001")
    classified = warehouse.classified_lines(spark, root)
    warehouse.write_stage(classified, f"{scratch}/csv", fmt="csv")
    warehouse.write_ingest(classified, f"{scratch}/pq")
    a = warehouse.read_stage(spark, f"{scratch}/csv", fmt="csv")
    b = warehouse.read_stage(spark, warehouse.stage_path(f"{scratch}/pq"))
    assert a.count() == b.count() and a.exceptAll(b).count() == 0
    rejects = warehouse.read_quarantine(spark, f"{scratch}/pq")
    assert sorted(map(tuple, rejects.collect())) == sorted(map(tuple, trip_files.rejected_lines(classified).collect()))
