"""Earnings per minute of driving, per ride and per pickup zone and hour."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


FLEETS = ("yellow", "green")
# Default analysis period: pickups strictly after the first and strictly before the second instant.
PERIOD = (dt.datetime(2017, 1, 1, tzinfo=dt.timezone.utc), dt.datetime(2019, 1, 1, tzinfo=dt.timezone.utc))


def filter_period(trips: DataFrame, after: dt.datetime = PERIOD[0], before: dt.datetime = PERIOD[1],
                  ts: str = "pickup_datetime") -> DataFrame:
    """Keep rows whose time lies strictly between the two bounds (pushed down to the scan)."""
    return trips.where((F.col(ts) > F.lit(after)) & (F.col(ts) < F.lit(before)))


def duration_seconds(start: Column, end: Column) -> Column:
    """Whole seconds from start to end."""
    return F.unix_timestamp(end) - F.unix_timestamp(start)


def with_minute_rate(trips: DataFrame) -> DataFrame:
    """``minute_rate = total_amount / duration * 60``; NULL for a zero duration, negatives kept."""
    duration = duration_seconds(F.col("pickup_datetime"), F.col("dropoff_datetime"))
    return trips.withColumn("minute_rate", F.try_divide(F.col("total_amount"), duration) * F.lit(60))


def from_local_clock(trips: DataFrame, zone: str) -> DataFrame:
    """Trips whose times hold the readings of a local clock, with the instants at which it showed them.

    A reading that occurs twice in autumn means the first time; one that is
    skipped in spring moves an hour later.
    """
    return trips.withColumns({c: F.to_utc_timestamp(c, zone) for c in ("pickup_datetime", "dropoff_datetime")})


def attach_zone(rides: DataFrame, zones: DataFrame) -> DataFrame:
    """Inner join of the pickup location to its zone; rides without a zone drop out.

    The zone lookup is a few kilobytes, so Spark broadcasts it from its own
    size estimate.
    """
    z = zones.select(F.col("location_id").try_cast("int").alias("location_id"), "borough", "zone")
    z = z.where(F.col("location_id").isNotNull())
    return rides.join(z, rides["pickup_location_id"] == z["location_id"], "inner")


def ride_rates(trips: DataFrame, zones: DataFrame, after: dt.datetime = PERIOD[0],
               before: dt.datetime = PERIOD[1]) -> DataFrame:
    """Per-ride earnings rate with its pickup zone and calendar parts, one row per trip in the period."""
    t = filter_period(trips.select("taxi_type", "pickup_datetime", "dropoff_datetime", "pickup_location_id",
                                   "total_amount"), after, before)
    t = with_minute_rate(t)
    j = attach_zone(t, zones)
    return j.select(
        "pickup_datetime", "minute_rate", "taxi_type", "location_id", "borough", "zone",
        F.year("pickup_datetime").alias("year"), F.month("pickup_datetime").alias("month"),
        F.dayofmonth("pickup_datetime").alias("day"))


def zone_value(rates: DataFrame, fleets: tuple[str, ...] = FLEETS) -> DataFrame:
    """Per zone and pickup hour: mean rate and number of rated trips of each fleet.

    A fleet with no trip in the group gets NULL for both; one with trips but
    no rate gets count 0. Written as conditional aggregates, so one hash
    aggregation with a map-side partial step does all fleets at once.
    """
    aggs = []
    for fleet in fleets:
        is_fleet = F.col("taxi_type") == F.lit(fleet)
        rate = F.when(is_fleet, F.col("minute_rate"))
        aggs.append(F.avg(rate).alias(f"{fleet}_avg_minute_rate"))
        aggs.append(F.when(F.count_if(is_fleet) > 0, F.count(rate)).alias(f"{fleet}_count"))
    return (rates.groupBy(F.col("location_id"), F.date_trunc("hour", "pickup_datetime").alias("pickup_hour"))
            .agg(*aggs))


def write_ride_rates(rates: DataFrame, path: str) -> None:
    """Parquet partitioned by year and month, sorted by day inside each file, replacing the last run.

    The rebalance hint groups each month into few tasks, and adaptive
    execution splits a busy month over several tasks instead of sending it
    through one, without a sampling pass over the input.
    """
    (rates.hint("rebalance", "year", "month")
     .sortWithinPartitions("year", "month", "day")
     .write.mode("overwrite").partitionBy("year", "month").parquet(path))


def write_sorted_report(report: DataFrame, path: str, order: tuple[str, ...] = ("pickup_hour", "location_id")) -> None:
    """One Parquet file sorted by ``order``, replacing the last. The report is bounded by zones x hours."""
    report.repartition(1).sortWithinPartitions(*order).write.mode("overwrite").parquet(path)


def combine_fleets(**fleets: DataFrame) -> DataFrame:
    """Union trips of several fleets, tagging each with its fleet name; repeated rows are kept.

    Fleet-specific pickup and drop-off time names (``tpep_``, ``lpep_``
    prefixes) become ``pickup_datetime`` and ``dropoff_datetime``.
    """
    parts = []
    for fleet, df in fleets.items():
        renames = {c: c.split("_", 1)[1] for c in df.columns
                   if c.lower().startswith(("tpep_", "lpep_")) and c.lower().endswith("_datetime")}
        parts.append(df.withColumnsRenamed(renames).withColumn("taxi_type", F.lit(fleet)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out
