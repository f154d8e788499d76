"""Expected pickups per zone and hour, from the pickups of earlier weeks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOURS_PER_WEEK = 168
# Pickups a zone needs before its own weekly rhythm weighs as much as the city's.
RHYTHM_WEIGHT = 1000.0


def hour_of_week(ts: str) -> Column:
    """0 for the first hour of Sunday to 167."""
    return (F.dayofweek(ts) - 1) * 24 + F.hour(ts)


def weekly_rates(past: DataFrame, zones: DataFrame, hours: int) -> DataFrame:
    """Expected pickups of every zone (``location_id``) in each hour of the week, always above 0.

    ``past`` holds the pickups (``location_id``, ``pickup_datetime``) of
    ``hours`` hours. The level of a zone is its number of pickups, drawn to the
    mean zone by the weight of one pickup. Its weekly rhythm is the city's as
    long as it has few pickups, and its own the more it has. Trips are counted
    once; all that follows is one row per zone and hour of the week.
    """
    everywhere = Window.partitionBy()
    zones = zones.select("location_id").distinct()
    counts = (past.groupBy("location_id", hour_of_week("pickup_datetime").alias("how")).agg(F.count(F.lit(1)).alias("n"))
              .join(zones, "location_id", "left_semi"))
    slots = zones.withColumn("how", F.explode(F.sequence(F.lit(0), F.lit(HOURS_PER_WEEK - 1)))).join(counts, ["location_id", "how"], "left").na.fill(0, ["n"])
    levels = slots.groupBy("location_id").agg(F.sum("n").alias("zone_n")).withColumn(
        "mean_n", F.sum("zone_n").over(everywhere) / F.count(F.lit(1)).over(everywhere) + 0.001)
    rhythm = slots.groupBy("how").agg((F.sum("n") + 1.0).alias("city_n")).select("how", (F.col("city_n") / F.sum("city_n").over(everywhere)).alias("city_share"))
    level = (F.col("zone_n") + 1) * F.col("mean_n") / (F.col("mean_n") + 1)
    share = (F.col("n") + RHYTHM_WEIGHT * F.col("city_share")) / (F.col("zone_n") + RHYTHM_WEIGHT)
    return slots.join(levels, "location_id").join(rhythm, "how").select("location_id", "how", (level * share * HOURS_PER_WEEK / hours).alias("forecast"))


def forecast_hours(rates: DataFrame, first: str, end: str) -> DataFrame:
    """Rates laid out over every hour from ``first`` until before ``end``."""
    start, stop = F.lit(first).cast("timestamp"), F.lit(end).cast("timestamp")
    hours = (rates.sparkSession.range(1).select(F.explode(F.sequence(start, stop - F.expr("INTERVAL 1 HOUR"), F.expr("INTERVAL 1 HOUR"))).alias("hour"))
             .withColumn("how", hour_of_week("hour")))
    return hours.join(rates, "how").select("location_id", "hour", "forecast")
