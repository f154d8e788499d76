"""Whole-table statistics over the typed trip table and the zone lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.operators import fares
from cabflow.operators import trips as ops
from cabflow.session import prepare
from cabflow.sources.tables import INPUT_TABLES, LOOKUP_TABLES, read_table, register_views


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows of every input table, repeated rows included."""
    prepare(spark)
    return ops.row_counts({name: read_table(spark, root, name) for name in INPUT_TABLES})


def zone_listing(spark: SparkSession, root: str, below: int = 10) -> DataFrame:
    """The zones with an id below ``below``, sorted and rendered as text lines."""
    prepare(spark)
    return ops.zone_listing(read_table(spark, root, "taxi_zones"), below)


def vendor_totals(spark: SparkSession, root: str) -> DataFrame:
    """Sum and maximum of total amount per vendor."""
    prepare(spark)
    return ops.vendor_totals(read_table(spark, root, "taxi_trips"))


def priciest_trip(spark: SparkSession, root: str) -> DataFrame:
    """Vendor and amount of the most expensive trip."""
    prepare(spark)
    return ops.priciest_trip(read_table(spark, root, "taxi_trips"))


def trip_planar_distance(spark: SparkSession, root: str) -> DataFrame:
    """Straight-line start-to-end distance of each trip, in degrees."""
    prepare(spark)
    return ops.planar_distances(read_table(spark, root, "taxi_trips"))


def trip_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Trips with whole-row duplicates removed."""
    prepare(spark)
    return ops.distinct_trips(read_table(spark, root, "taxi_trips"))


#: How much riders tip, by the borough where the trip began and the kind of payment.
TIPS_BY_BOROUGH_SQL = """
SELECT borough, description AS payment, COUNT(*) AS trips, SUM(fare_amount) AS fares, SUM(tip_amount) AS tips,
       SUM(tip_amount) / NULLIF(SUM(fare_amount), 0) AS tip_share
FROM taxi_trips t
JOIN taxi_zones z ON t.pickup_location_id = TRY_CAST(z.location_id AS INTEGER)
JOIN payment_types p ON t.payment_type = p.payment_type
GROUP BY borough, description
"""


def trip_sql(spark: SparkSession, root: str, query: str = TIPS_BY_BOROUGH_SQL) -> DataFrame:
    """Rows of any one SQL query, which knows the typed trips and the six lookups by their table names."""
    prepare(spark)
    register_views(spark, root, ["taxi_trips", *LOOKUP_TABLES])
    return spark.sql(query)


def fare_estimate(spark: SparkSession, root: str, since: str = "2018-10-01 00:00:00+00:00") -> DataFrame:
    """Quote a fare for each trip from ``since`` on, from its places and the fares of earlier trips."""
    prepare(spark)
    trips = read_table(spark, root, "taxi_trips").select(
        "pickup_datetime", "pickup_location_id", "dropoff_location_id", "pickup_longitude", "pickup_latitude",
        "dropoff_longitude", "dropoff_latitude", "fare_amount")
    start = F.lit(since).cast("timestamp")
    quotes = fares.estimate_fares(trips.where(F.col("pickup_datetime") < start), trips.where(F.col("pickup_datetime") >= start))
    return quotes.select("pickup_datetime", "pickup_location_id", "dropoff_location_id", "fare_amount", "estimated_fare")


VENDOR_TOTALS_SQL = """
SELECT vendor_id, SUM(total_amount) AS total_sum, MAX(total_amount) AS total_max
FROM taxi_trips GROUP BY vendor_id
"""

PRICIEST_TRIP_SQL = """
WITH m AS (SELECT MAX(total_amount) AS a FROM taxi_trips)
SELECT (SELECT MIN(vendor_id) FROM taxi_trips, m WHERE total_amount = m.a) AS vendor_id, m.a AS total_amount
FROM m
"""

TRIP_PLANAR_DISTANCE_SQL = """
SELECT taxi_type, pickup_datetime, pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude,
       SQRT((dropoff_longitude - pickup_longitude) * (dropoff_longitude - pickup_longitude)
          + (dropoff_latitude - pickup_latitude) * (dropoff_latitude - pickup_latitude)) AS planar_distance
FROM taxi_trips
WHERE pickup_longitude IS NOT NULL AND pickup_latitude IS NOT NULL
  AND dropoff_longitude IS NOT NULL AND dropoff_latitude IS NOT NULL
"""

TRIP_DEDUP_SQL = "SELECT DISTINCT * FROM taxi_trips"

ZONE_LISTING_SQL = """
SELECT CAST(location_id AS INTEGER) AS location_id,
       'Key: ' || CAST(CAST(location_id AS INTEGER) AS VARCHAR) || ', Value: ' || zone AS line
FROM taxi_zones WHERE TRY_CAST(location_id AS INTEGER) < 10
ORDER BY 1
"""

TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS rows FROM {t}" for t in INPUT_TABLES)
