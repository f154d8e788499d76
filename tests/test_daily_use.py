"""Jobs rerun in one session, replayed batches and unusual values. All rows are made up for these tests."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from cabflow.functions import geo
from cabflow.functions.messages import decode_payments, decode_pings
from cabflow.operators import zones
from cabflow.plans import warehouse
from tests.conftest import data_dir

PATH = "staging/green-taxi/batch=001/green_tripdata_2017-03.csv"
GOOD = "1,2017-03-0{d} 08:00:00,2017-03-0{d} 08:20:00,N,1,50,60,1,3.5,15,0,0.5,2,0,,0.3,17.8,1,1"


def _lines(spark, folder, name, rows):
    """Add one file to the table of raw lines without Spark noticing the table change."""
    spark.createDataFrame(rows, "path string, line_no int, line string").coalesce(1).write.parquet(f"{folder}/new-{name}")
    part = next(f for f in os.listdir(f"{folder}/new-{name}") if f.endswith(".parquet"))
    os.makedirs(f"{folder}/trip_file_lines.parquet", exist_ok=True)
    shutil.copy(f"{folder}/new-{name}/{part}", f"{folder}/trip_file_lines.parquet/{name}.parquet")


def test_second_ingest_sees_new_files_and_repaired_lines(spark, scratch):
    _lines(spark, scratch, "a", [(PATH, 1, "header"), (PATH, 2, GOOD.format(d=1)), (PATH, 3, "1,2017-03-02 08:00:00,cut off")])
    assert warehouse.trip_file_ingest(spark, scratch, f"{scratch}/out").count() == 1
    assert warehouse.read_quarantine(spark, f"{scratch}/out").count() == 1
    other = PATH.replace("2017-03", "2017-04")
    _lines(spark, scratch, "b", [(other, 1, "header"), (other, 2, GOOD.format(d=5))])
    assert warehouse.trip_file_ingest(spark, scratch, f"{scratch}/out").count() == 2
    shutil.rmtree(f"{scratch}/trip_file_lines.parquet")
    _lines(spark, scratch, "c", [(PATH, 1, "header"), (PATH, 2, GOOD.format(d=1)), (PATH, 3, GOOD.format(d=2))])
    warehouse.trip_file_ingest(spark, scratch, f"{scratch}/out")
    assert warehouse.read_quarantine(spark, f"{scratch}/out").count() == 0


def test_unusual_messages_do_not_stop_a_job(spark):
    values = ['{"id":1,"event_date":1559520000000}', '{"id":2,"event_date":9000000000000000000}', '{"id":3} xx', '{"id":4,"tour_value":"NaN"}',
              '{"id":5},{"id":6}', '[{"id":7}]', "", None, '{"id":8}] xx', '{"id":9}]', '{"id":10},{"_end":true}] [', ' {"id":11} ']
    got = decode_payments(spark.createDataFrame([(v,) for v in values], "value string")).collect()
    assert [r.id for r in got] == [1, 2, None, 4, *[None] * 7, 11]
    assert got[0].event_time and got[1].event_time is None and got[3].tour_value is None
    ping = decode_pings(spark.createDataFrame([('{"latitude":"NaN","longitude":1e7}',)], "value string"))
    row = geo.with_blocks(ping.withColumn("far", geo.grid_cell(F.lit(1e10), F.lit(-1e300)))).first()
    assert (row.latitude, row.longitude, row.far) == (None, 1e7, None)


def test_the_period_is_in_utc_whatever_the_machine_says(spark, monkeypatch):
    import time

    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        times = spark.sql("select explode(array(timestamp'2017-01-01 00:00:00', timestamp'2017-01-01 00:00:01')) as pickup_datetime")
        assert zones.filter_period(times).count() == 1
    finally:
        monkeypatch.undo()
        time.tzset()


@pytest.mark.parametrize("job", [warehouse.trip_file_rejects, warehouse.trip_file_audit])
def test_raw_text_is_read_where_it_lies(spark, job):
    plans = [job(spark, data_dir(s))._jdf.queryExecution().optimizedPlan().toString() for s in ("sf0.001", "sf0.1")]
    assert all("RebalancePartitions" not in p and "InMemoryRelation" not in p for p in plans)
