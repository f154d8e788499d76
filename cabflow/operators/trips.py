"""Whole-table trip statistics: counts, per-vendor totals, the priciest trip, distances and de-duplication."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.functions import geo


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: ``table_name`` and its number of ``rows``."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def zone_listing(zones: DataFrame, below: int = 10) -> DataFrame:
    """Zones whose numeric id is below ``below``, sorted, rendered as ``Key: <id>, Value: <zone>``."""
    z = zones.select(F.col("location_id").try_cast("int").alias("location_id"), "zone")
    return (z.where(F.col("location_id") < below)
            .orderBy("location_id")
            .select("location_id", F.format_string("Key: %d, Value: %s", "location_id", "zone").alias("line")))


def vendor_totals(trips: DataFrame) -> DataFrame:
    """Sum and maximum of ``total_amount`` per vendor (NULL vendor is a group)."""
    return trips.groupBy("vendor_id").agg(
        F.sum("total_amount").alias("total_sum"), F.max("total_amount").alias("total_max"))


def priciest_trip(trips: DataFrame) -> DataFrame:
    """The largest total amount and the smallest non-NULL vendor among the trips that reach it.

    One aggregate over a struct: the amount orders first, then the negated
    vendor, so a smaller vendor wins and a NULL vendor only wins alone.
    """
    best = F.max(F.struct(F.col("total_amount"), F.negative(F.col("vendor_id").cast("long")).alias("neg_vendor")))
    return (trips.where(F.col("total_amount").isNotNull())
            .agg(best.alias("b"))
            .select(F.negative(F.col("b.neg_vendor")).cast("int").alias("vendor_id"),
                    F.col("b.total_amount").alias("total_amount")))


def planar_distances(trips: DataFrame) -> DataFrame:
    """Start-to-end straight-line distance in degrees for trips with all four coordinates."""
    coords = ["pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude"]
    kept = trips.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in coords]))
    return kept.select(
        "taxi_type", "pickup_datetime", *coords,
        geo.planar_distance(F.col("pickup_longitude"), F.col("pickup_latitude"),
                            F.col("dropoff_longitude"), F.col("dropoff_latitude")).alias("planar_distance"))


def distinct_trips(trips: DataFrame) -> DataFrame:
    """Whole-row de-duplication; partial aggregation removes copies before the shuffle."""
    return trips.distinct()
