"""What a minute of driving earns, per ride and per pickup zone and hour, by fleet."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cabflow.operators import zones as ops
from cabflow.session import prepare, run_dir
from cabflow.sources.tables import read_table


def zone_ride_rates(spark: SparkSession, root: str, out: str | None = None,
                    after: dt.datetime = ops.PERIOD[0], before: dt.datetime = ops.PERIOD[1]) -> DataFrame:
    """Per-ride earnings rate with pickup zone, written as Parquet partitioned by year and month.

    Returns the written rides, read back from ``out``.
    """
    prepare(spark)
    out = out or run_dir(spark, "zone_ride_rates")
    rates = ops.ride_rates(read_table(spark, root, "taxi_trips"), read_table(spark, root, "taxi_zones"), after, before)
    ops.write_ride_rates(rates, out)
    return spark.read.parquet(out).select(
        "pickup_datetime", "minute_rate", "taxi_type", "location_id", "borough", "zone", "year", "month", "day")


def zone_value(spark: SparkSession, root: str, out: str | None = None,
               after: dt.datetime = ops.PERIOD[0], before: dt.datetime = ops.PERIOD[1]) -> DataFrame:
    """Per pickup zone and hour, the average per-minute earnings and count of rated trips of each fleet.

    Writes the per-ride rates (partitioned) and then the aggregate as one
    Parquet report sorted by hour, built from the written rides so the
    trip scan and zone join run once.
    """
    prepare(spark)
    out = out or run_dir(spark, "zone_value")
    rides = zone_ride_rates(spark, root, f"{out}/rides", after, before)
    ops.write_sorted_report(ops.zone_value(rides), f"{out}/report")
    return spark.read.parquet(f"{out}/report")


def zone_value_local_time(spark: SparkSession, root: str, out: str | None = None, zone: str = "America/New_York",
                          after: dt.datetime = ops.PERIOD[0], before: dt.datetime = ops.PERIOD[1]) -> DataFrame:
    """Zone value over day and night trips whose times are readings of local clocks, right across clock changes.

    The period bounds are clock readings too, so they reach the scan. The
    report is one file sorted by hour.
    """
    prepare(spark)
    out = out or run_dir(spark, "zone_value_local_time")
    columns = ["taxi_type", "pickup_datetime", "dropoff_datetime", "pickup_location_id", "total_amount"]
    day, night = (ops.filter_period(read_table(spark, root, t).select(*columns), after, before) for t in ("taxi_trips", "night_trips"))
    rates = ops.with_minute_rate(ops.from_local_clock(day.unionByName(night), zone))
    ops.write_sorted_report(ops.zone_value(ops.attach_zone(rates, read_table(spark, root, "taxi_zones"))), f"{out}/report")
    return spark.read.parquet(f"{out}/report")


ZONE_RIDE_RATES_SQL = """
WITH t AS (
  SELECT *, date_diff('second', pickup_datetime, dropoff_datetime) AS duration
  FROM taxi_trips
  WHERE pickup_datetime > TIMESTAMPTZ '2017-01-01 00:00:00+00' AND pickup_datetime < TIMESTAMPTZ '2019-01-01 00:00:00+00'
)
SELECT t.pickup_datetime,
       CASE WHEN duration = 0 THEN NULL ELSE total_amount / duration * 60 END AS minute_rate,
       t.taxi_type, z.location_id, z.borough, z.zone,
       year(t.pickup_datetime) AS year, month(t.pickup_datetime) AS month, day(t.pickup_datetime) AS day
FROM t JOIN (SELECT TRY_CAST(location_id AS INTEGER) AS location_id, borough, zone FROM taxi_zones) z
  ON t.pickup_location_id = z.location_id
"""

ZONE_VALUE_SQL = """
WITH r AS (""" + ZONE_RIDE_RATES_SQL + """)
SELECT location_id, date_trunc('hour', pickup_datetime) AS pickup_hour,
       AVG(CASE WHEN taxi_type = 'yellow' THEN minute_rate END) AS yellow_avg_minute_rate,
       CASE WHEN COUNT(*) FILTER (WHERE taxi_type = 'yellow') > 0
            THEN COUNT(CASE WHEN taxi_type = 'yellow' THEN minute_rate END) END AS yellow_count,
       AVG(CASE WHEN taxi_type = 'green' THEN minute_rate END) AS green_avg_minute_rate,
       CASE WHEN COUNT(*) FILTER (WHERE taxi_type = 'green') > 0
            THEN COUNT(CASE WHEN taxi_type = 'green' THEN minute_rate END) END AS green_count
FROM r GROUP BY 1, 2
"""

_CLOCK_SQL = """
CASE WHEN {c} >= make_date(year({c}), 3, 8) + CAST((7 - dayofweek(make_date(year({c}), 3, 8))) % 7 AS INTEGER) + INTERVAL 3 HOUR
      AND {c} < make_date(year({c}), 11, 1) + CAST((7 - dayofweek(make_date(year({c}), 11, 1))) % 7 AS INTEGER) + INTERVAL 2 HOUR
     THEN {c} + INTERVAL 4 HOUR ELSE {c} + INTERVAL 5 HOUR END
"""

# Clocks go forward on the second Sunday of March and back on the first Sunday of November.
ZONE_VALUE_LOCAL_TIME_SQL = f"""
WITH readings AS (
  SELECT taxi_type, CAST(pickup_datetime AS TIMESTAMP) AS p, CAST(dropoff_datetime AS TIMESTAMP) AS d, pickup_location_id, total_amount
  FROM (SELECT taxi_type, pickup_datetime, dropoff_datetime, pickup_location_id, total_amount FROM taxi_trips
        UNION ALL SELECT taxi_type, pickup_datetime, dropoff_datetime, pickup_location_id, total_amount FROM night_trips)
), taxi_trips AS (
  SELECT taxi_type, {_CLOCK_SQL.format(c="p")} AS pickup_datetime, {_CLOCK_SQL.format(c="d")} AS dropoff_datetime,
         pickup_location_id, total_amount
  FROM readings WHERE p > TIMESTAMP '2017-01-01' AND p < TIMESTAMP '2019-01-01'
), """ + ZONE_VALUE_SQL.strip().removeprefix("WITH ").replace(
    "2017-01-01 00:00:00+00", "2017-01-01 05:00:00+00").replace("2019-01-01 00:00:00+00", "2019-01-01 05:00:00+00")
