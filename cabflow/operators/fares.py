"""Fare quotes from past trips by the distance between both ends."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabflow.functions import geo

BANDS_PER_DEGREE = 200
ENDS = ("pickup", "dropoff")


def _inside(end: str) -> Column:
    return F.coalesce(geo.in_city(F.col(f"{end}_longitude"), F.col(f"{end}_latitude")), F.lit(False))


def zone_centres(trips: DataFrame) -> DataFrame:
    """Mean pickup position of each zone, over pickups inside the city."""
    return (trips.where(_inside("pickup") & F.col("pickup_location_id").isNotNull()).groupBy(F.col("pickup_location_id").alias("zone"))
            .agg(F.avg("pickup_longitude").alias("lon"), F.avg("pickup_latitude").alias("lat")))


def with_distance_band(trips: DataFrame, centres: DataFrame) -> DataFrame:
    """Tag trips with their ``band`` of straight distance; -1 if an end has neither a position in the city nor a known zone."""
    for end in ENDS:
        c = centres.select(F.col("zone").alias(f"{end}_location_id"), F.col("lon").alias("_lon"), F.col("lat").alias("_lat"))
        trips = trips.join(c, f"{end}_location_id", "left").withColumns({
            f"_{end}_x": F.when(_inside(end), F.col(f"{end}_longitude")).otherwise(F.col("_lon")),
            f"_{end}_y": F.when(_inside(end), F.col(f"{end}_latitude")).otherwise(F.col("_lat"))}).drop("_lon", "_lat")
    # a degree of longitude is about three quarters of a degree of latitude here
    distance = F.hypot((F.col("_pickup_x") - F.col("_dropoff_x")) * 0.76, F.col("_pickup_y") - F.col("_dropoff_y"))
    return trips.withColumn("band", F.coalesce(F.floor(distance * BANDS_PER_DEGREE).cast("int"), F.lit(-1)))


def estimate_fares(past: DataFrame, booked: DataFrame) -> DataFrame:
    """``booked`` trips with ``estimated_fare``: the median past fare of their distance band.

    A band without past trips gets the median of all; without any past fare the estimate is 0.
    """
    fares = past.where(F.abs("fare_amount") < float("inf"))
    centres, median = zone_centres(past), F.percentile_approx("fare_amount", 0.5, 1000)
    bands = with_distance_band(fares, centres).groupBy("band").agg(median.alias("band_fare"))
    any_fare = fares.agg(median).first()[0] or 0.0
    return (with_distance_band(booked, centres).join(bands, "band", "left")
            .withColumn("estimated_fare", F.coalesce("band_fare", F.lit(float(any_fare)))))
