"""Ride log lines: typing, rejects, export round trip and compressed files. Lines are made up for the tests."""

import gzip
import os

from cabflow.operators import rides as ops
from cabflow.plans import rides as plan

RIDE_LINES = [
    ("a.gz", "1,2019-06-03 00:07:06,START,-73.93,40.81,1,-1"),
    ("a.gz", "1,2019-06-03 00:17:06.250,END,-73.95,40.78,1,2.5"),
    ("a.gz", "2,2019-06-03 00:20:00,end,,,3,"),
    ("a.gz", "2,2019-06-03 00:20:00,end,,,3,"),
    ("a.gz", "   "),
    ("a.gz", ""),
    ("a.gz", "3,2019-06-03 00:20:00,START"),
    ("a.gz", "x,2019-06-03 00:20:00,START,-73.9,40.7,1,-1"),
    ("a.gz", "4,03/06/2019 00:20,START,-73.9,40.7,1,-1"),
]


def test_ride_lines_are_typed_or_rejected_with_a_reason(spark):
    df = spark.createDataFrame(RIDE_LINES, "source string, line string")
    parsed = ops.parse_ride_lines(df)
    ok = ops.accepted_rides(parsed).orderBy("ride_id", "event_time").collect()
    assert len(ok) == 4
    assert ok[0].is_start is True and ok[0].travel_distance == -1.0
    assert ok[1].event_time.microsecond == 250000 and ok[1].is_start is False
    assert (ok[2].longitude, ok[2].latitude, ok[2].travel_distance, ok[2].is_start) == (0.0, 0.0, 0.0, False)
    reasons = sorted(r.reason for r in ops.rejected_rides(parsed).collect())
    assert reasons == ["bad_value", "bad_value", "blank", "blank", "field_count"]


def test_export_reads_back_to_the_same_events(spark):
    df = spark.createDataFrame(RIDE_LINES, "source string, line string")
    rides = ops.accepted_rides(ops.parse_ride_lines(df))
    lines = ops.export_lines(rides).selectExpr("'x' AS source", "line")
    again = ops.accepted_rides(ops.parse_ride_lines(lines))
    cols = ["ride_id", "date_trunc('second', event_time) AS t", "is_start", "longitude", "latitude", "passenger_cnt",
            "travel_distance"]
    assert sorted(map(tuple, again.selectExpr(*cols).collect())) == sorted(map(tuple, rides.selectExpr(*cols).collect()))


def test_compressed_logs_are_read_as_they_are(spark, scratch):
    folder = os.path.join(scratch, "logs")
    os.makedirs(folder)
    with gzip.open(os.path.join(folder, "day=2019-06-03.csv.gz"), "wt") as f:
        f.write("\n".join(line for _, line in RIDE_LINES[:3]) + "\n")
    loaded = plan.load_rides(plan.read_ride_logs(spark, folder), f"{scratch}/rejects")
    assert loaded.count() == 3
    assert spark.read.parquet(f"{scratch}/rejects").count() == 0


def test_arrivals_keep_end_events_inside_the_box(spark):
    rows = [("s", "1,2019-06-03 00:00:00,END,-73.95,40.5,2,1.0"),
            ("s", "2,2019-06-03 00:01:00,END,-73.95,40.5,3,1.0"),
            ("s", "3,2019-06-03 00:02:00,START,-73.95,40.5,4,-1"),
            ("s", "4,2019-06-03 00:03:00,END,20.0,10.0,5,1.0")]
    df = spark.createDataFrame(rows, "source string, line string")
    totals = ops.arrival_totals(ops.arrivals(ops.accepted_rides(ops.parse_ride_lines(df)))).collect()
    assert len(totals) == 1
    t = totals[0]
    assert t.passengers == 5 and t.cell == 71 + 250 * 400


def test_exported_gzip_files_hold_every_line(spark, scratch):
    import glob

    from tests.conftest import data_dir

    out = f"{scratch}/export"
    rows = plan.ride_event_export(spark, data_dir("sf0.001"), out=out).collect()
    files = glob.glob(os.path.join(out, "text", "*.gz"))
    assert files
    lines = []
    for f in files:
        with gzip.open(f, "rt") as fh:
            lines += fh.read().splitlines()
    assert sorted(lines) == sorted(r.line for r in rows)
