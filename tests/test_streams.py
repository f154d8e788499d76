"""Streams: equal to batch over several triggers, restart from checkpoints, replay-safe sinks."""

import json
import os

import pytest
from pyspark.sql import functions as F

from cabflow.functions.messages import decode_payments
from cabflow.operators import drivers
from cabflow.plans import payments, rides
from cabflow.streaming import sinks
from tests.conftest import data_dir


def _split_payments(spark, scratch, parts):
    """Copy the payment table into a folder table, appended in ``parts`` offset ranges."""
    src = spark.read.parquet(f"{data_dir('sf0.001')}/payment_events.parquet")
    bounds = [r[0] for r in src.selectExpr(f"percentile_disc(array({','.join(str(i / parts) for i in range(1, parts))})) "
                                           "WITHIN GROUP (ORDER BY offset)").collect()][0] if parts > 1 else []
    edges = [None] + list(bounds) + [None]
    chunks = []
    for lo, hi in zip(edges[:-1], edges[1:]):
        c = src
        if lo is not None:
            c = c.where(F.col("offset") > lo)
        if hi is not None:
            c = c.where(F.col("offset") <= hi)
        chunks.append(c)
    return src, chunks


def test_leaderboard_survives_a_restart_without_double_counting(spark, scratch):
    src, (a, b, c) = _split_payments(spark, scratch, 3)
    root = f"{scratch}/tables"
    table = f"{root}/payment_events.parquet"
    a.write.mode("append").parquet(table)
    b.write.mode("append").parquet(table)
    first = payments.driver_trip_counts(spark, root, out=f"{scratch}/run", max_files_per_trigger=1)
    first.collect()
    c.write.mode("append").parquet(table)
    final = payments.driver_trip_counts(spark, root, out=f"{scratch}/run", max_files_per_trigger=1)
    want = drivers.driver_leaderboard(decode_payments(src))
    assert sorted(map(tuple, final.collect())) == sorted(map(tuple, want.collect()))
    ordered = [r.trip_count for r in final.collect()]
    assert ordered == sorted(ordered, reverse=True)


def test_window_counts_equal_batch_over_several_triggers(spark, scratch):
    src, (a, b) = _split_payments(spark, scratch, 2)
    root = f"{scratch}/tables"
    a.write.mode("append").parquet(f"{root}/payment_events.parquet")
    b.write.mode("append").parquet(f"{root}/payment_events.parquet")
    got = payments.driver_window_counts(spark, root, out=f"{scratch}/w", max_files_per_trigger=1)
    want = drivers.driver_window_counts(decode_payments(src))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_watermark_emits_closed_windows_only(spark, scratch):
    rows = [(i, 0, json.dumps({"id": i, "event_date": ms, "tour_value": 1.0, "id_driver": 7, "id_passenger": 1}))
            for i, ms in enumerate([0, 10_000, 200_000, 400_000, 30_000, 900_000])]
    root = f"{scratch}/tables"
    df = spark.createDataFrame(rows, "offset long, partition int, value string") \
        .withColumn("publish_time", F.current_timestamp())
    for lo, hi in ((0, 2), (2, 4), (4, 6)):
        df.where((F.col("offset") >= lo) & (F.col("offset") < hi)).coalesce(1) \
            .write.mode("append").parquet(f"{root}/payment_events.parquet")
    out = payments.driver_window_counts_watermarked(spark, root, out=f"{scratch}/wm", max_files_per_trigger=1)
    got = dict((r.window_start.timestamp(), r.trip_count) for r in out.collect())
    # The window starting at 15 min is still open when the input ends, so it is not emitted. The event at
    # 30 s arrives behind the watermark; Spark may or may not still count it, so its window holds 2 or 3.
    assert set(got) == {0.0, 180.0, 360.0}
    assert got[180.0] == 1 and got[360.0] == 1 and got[0.0] in (2, 3)


def test_arrival_documents_locate_the_cell_centre(spark, scratch):
    root = data_dir("sf0.001")
    docs = rides.arrival_upsert(spark, root, out=f"{scratch}/up")
    totals = rides.arrival_totals(spark, root, out=f"{scratch}/tot")
    t = {str(r.cell): r for r in totals.collect()}
    d = docs.collect()
    assert len(d) == len(t)
    for r in d:
        lat, lon = map(float, r.location.split(","))
        assert (lat, lon) == (t[r.doc_id].centre_lat, t[r.doc_id].centre_lon)
        assert r.cnt == t[r.doc_id].passengers
        assert r.time == int(t[r.doc_id].latest_time.timestamp() * 1000)


def test_relay_values_parse_to_the_decoded_fields(spark):
    root = data_dir("sf0.001")
    msgs = payments.payment_relay_to_topic(spark, root)
    decoded = {r.offset: r for r in decode_payments(spark.read.parquet(f"{root}/payment_events.parquet")).collect()}
    by_id = {}
    for r in decoded.values():
        by_id.setdefault(r.id, []).append(r)
    got = msgs.collect()
    assert len(got) == len(decoded)
    for m in got:
        v = json.loads(m.value)
        if m.key is None:
            assert "id" not in v
            continue
        match = [r for r in by_id[int(m.key)] if r.event_date == v.get("event_date") and r.tour_value == v.get("tour_value")]
        assert match, m


def test_event_log_fields_hold_json_text(spark):
    lines = spark.createDataFrame(  # made-up log lines
        [(1, '{"id": 5, "tour_value": 55.70, "location": [-74.0, 40.5], "note": "x", "gone": null}'),
         (2, "   "), (3, '{"id": 6'), (4, "[1, 2]")], "offset long, value string")
    out = {r.offset: r for r in payments.clean_event_log(lines).collect()}
    assert set(out) == {1, 3, 4}
    f = out[1].fields
    assert (f["id"], float(f["tour_value"]), f["note"], f["gone"]) == ("5", 55.7, "x", None)
    assert json.loads(f["location"]) == [-74.0, 40.5]
    assert out[3].fields is None and out[4].fields is None and out[1].source_type == "taxi_event"


def test_topic_replay_subscribes_by_name_or_pattern_from_offsets(spark):
    root = data_dir("sf0.001")
    table = spark.read.parquet(f"{root}/payment_events.parquet")
    starts = {0: 100, 1: 0, 2: 250}
    by_name = payments.payment_topic_replay(spark, root, starting_offsets=starts)
    by_pattern = payments.payment_topic_replay(spark, root, starting_offsets=starts, pattern="payment_*")
    cond = ((F.col("partition") == 0) & (F.col("offset") >= 100)) | (F.col("partition") == 1) | \
        ((F.col("partition") == 2) & (F.col("offset") >= 250))
    want = sorted(map(tuple, table.where(cond).select("partition", "offset", "publish_time", "value").collect()))
    assert sorted(map(tuple, by_name.collect())) == want
    assert sorted(map(tuple, by_pattern.collect())) == want


def test_trip_file_messages_hold_the_typed_rows(spark):
    from cabflow.plans import trip_streams, warehouse

    root = data_dir("sf0.001")
    msgs = trip_streams.trip_file_to_topic(spark, root)
    stage = warehouse.trip_file_ingest(spark, root).where(F.col("path").rlike(r"yellow_tripdata_2017-\d{2}\.csv$"))
    got = msgs.collect()
    assert all(m.key is None for m in got)
    values = sorted(json.dumps(json.loads(m.value), sort_keys=True) for m in got)
    fields = [c for c in stage.columns if c not in ("path", "line_no")]
    rows = stage.select(F.to_json(F.struct(*fields), {"timestampFormat": "yyyy-MM-dd HH:mm:ss"}).alias("v")).collect()
    want = sorted(json.dumps(json.loads(r.v), sort_keys=True) for r in rows)
    assert values == want


def test_payment_jobs_take_a_stream_of_messages(spark):
    from cabflow.sources.tables import stream_table

    root = data_dir("sf0.001")
    got = payments.driver_trip_counts(spark, stream_table(spark, root, "payment_events"))
    assert got.collect() == payments.driver_trip_counts(spark, root).collect()


def test_console_gets_only_the_first_rows_of_each_batch(spark, scratch, capsys):
    _, chunks = _split_payments(spark, scratch, 2)
    for chunk in chunks:
        chunk.coalesce(1).write.mode("append").parquet(f"{scratch}/tables/payment_events.parquet")
    got = payments.payment_event_decode(spark, f"{scratch}/tables", out=f"{scratch}/run", max_files_per_trigger=1)
    assert got.count() == sum(c.count() for c in chunks)
    shown = capsys.readouterr().out
    assert "Batch: 0" in shown and "Batch: 1" in shown and shown.count("only showing top 5 rows") == 2


def test_every_batch_of_messages_is_profiled(spark):
    root = data_dir("sf0.001")
    report = payments.payment_event_profile(spark, root).collect()
    assert sum(r.rows for r in report) == spark.read.parquet(f"{root}/payment_events.parquet").count()
    assert all("id_driver" in r.schema for r in report if r.event_count)


def test_late_arrivals_and_other_events_close_windows(spark, scratch):
    end, start = "%d,2018-01-05 10:%s,END,-73.99,40.72,%d,1.0", "%d,2018-01-05 10:%s,START,0,0,1,0"  # made-up log lines
    first = [end % (1, "00:10", 2), end % (2, "02:59", 3), end % (3, "03:00", 4), start % (4, "05:00")]
    second = [end % (5, "01:00", 9), end % (6, "04:00", 1), start % (7, "07:00")]
    for lines in (first, second):
        (spark.createDataFrame([("log", line) for line in lines], "source string, line string").coalesce(1)
         .write.mode("append").parquet(f"{scratch}/tables/ride_event_lines.parquet"))
        got = rides.arrival_totals_windowed(spark, f"{scratch}/tables", out=f"{scratch}/out").collect()
    assert sorted((r.window_start.minute, r.passengers) for r in got) == [(0, 5), (3, 5)]
