"""Zones over time: where old trips began and ended, and how many pickups each zone can expect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.operators import forecast, zone_grid
from cabflow.plans.warehouse import classified_lines
from cabflow.plans.warehouse_sql import CLASSIFIED_LINES_SQL
from cabflow.session import prepare, run_dir
from cabflow.sources.tables import read_table, stored
from cabflow.sources.trip_files import LAYOUTS

#: Numbers of the file layouts that give positions instead of zones.
COORDINATE_LAYOUTS = [i for i, layout in enumerate(LAYOUTS) if "pickup_longitude" in layout.fields]


def coordinate_trip_zones(spark: SparkSession, root: str) -> DataFrame:
    """Pickup and drop-off zone of every accepted trip line from the files that only hold positions.

    Zones are learned from the typed trips, which have both. The finished grid
    is stored, so that Spark knows its small size when it joins the lines with it.
    """
    prepare(spark)
    known = zone_grid.known_cells(read_table(spark, root, "taxi_trips"), read_table(spark, root, "taxi_zones"))
    cells = stored(zone_grid.all_cells(known), f"{run_dir(spark, 'coordinate_trip_zones')}/cells")
    lines = classified_lines(spark, root).where((F.col("kind") == "data") & F.col("reason").isNull() & F.col("layout_id").isin(COORDINATE_LAYOUTS))
    return zone_grid.with_zones(lines, cells).select("path", "line_no", "pickup_location_id", "dropoff_location_id")


def pickup_forecast(spark: SparkSession, root: str, since: str = "2017-01-01 00:00:00", first: str = "2018-10-01 00:00:00",
                    end: str = "2019-01-01 00:00:00") -> DataFrame:
    """Expected pickups of every zone in each hour from ``first`` until ``end``, learned from trips between ``since`` and ``first``."""
    prepare(spark)
    past = (read_table(spark, root, "taxi_trips").where(F.col("pickup_datetime") >= F.lit(since).cast("timestamp"))
            .where(F.col("pickup_datetime") < F.lit(first).cast("timestamp")).select(F.col("pickup_location_id").alias("location_id"), "pickup_datetime"))
    zones = read_table(spark, root, "taxi_zones").select(F.col("location_id").cast("int").alias("location_id"))
    hours = spark.range(1).select(F.timestamp_diff("HOUR", F.lit(since).cast("timestamp"), F.lit(first).cast("timestamp"))).first()[0]
    return forecast.forecast_hours(forecast.weekly_rates(past, zones, hours), first, end)


def _cell_sql(lon: str, lat: str) -> str:
    return f"TRY_CAST(FLOOR((74.05 - abs({lon})) / 0.0014) AS INTEGER) AS x, TRY_CAST(FLOOR((41.0 - {lat}) / 0.00125) AS INTEGER) AS y"


def _inside_sql(lon: str, lat: str) -> str:
    return f"{lon} BETWEEN -74.05 AND -73.7 AND {lat} BETWEEN 40.5 AND 41.0"


COORDINATE_TRIP_ZONES_SQL = f"""
WITH points AS (
  SELECT pickup_longitude AS lon, pickup_latitude AS lat, pickup_location_id AS zone FROM taxi_trips
  UNION ALL SELECT dropoff_longitude, dropoff_latitude, dropoff_location_id FROM taxi_trips
), known AS (
  SELECT {_cell_sql("lon", "lat")}, zone FROM points
  WHERE {_inside_sql("lon", "lat")} AND zone IN (SELECT CAST(location_id AS INTEGER) FROM taxi_zones WHERE borough <> 'Unknown')
  GROUP BY x, y, zone QUALIFY row_number() OVER (PARTITION BY x, y ORDER BY COUNT(*) DESC, zone) = 1
), lines AS (
  SELECT * FROM ({CLASSIFIED_LINES_SQL}) WHERE kind = 'data' AND reason IS NULL AND layout_id IN ({", ".join(map(str, COORDINATE_LAYOUTS))})
), ends AS (
  SELECT path, line_no, 'pickup' AS "end", {_cell_sql("pickup_longitude", "pickup_latitude")} FROM lines
  WHERE {_inside_sql("pickup_longitude", "pickup_latitude")}
  UNION ALL
  SELECT path, line_no, 'dropoff', {_cell_sql("dropoff_longitude", "dropoff_latitude")} FROM lines
  WHERE {_inside_sql("dropoff_longitude", "dropoff_latitude")}
), cells AS (
  SELECT c.x, c.y, arg_min(zone, CAST((c.x - k.x) * (c.x - k.x) + (c.y - k.y) * (c.y - k.y) AS BIGINT) * 100000 + zone) AS zone
  FROM (SELECT DISTINCT x, y FROM ends) c, known k GROUP BY 1, 2
), placed AS (SELECT path, line_no, "end", zone FROM ends JOIN cells USING (x, y))
SELECT l.path, l.line_no, COALESCE(p.zone, 0) AS pickup_location_id, COALESCE(d.zone, 0) AS dropoff_location_id
FROM lines l
LEFT JOIN (SELECT DISTINCT * FROM placed WHERE "end" = 'pickup') p USING (path, line_no)
LEFT JOIN (SELECT DISTINCT * FROM placed WHERE "end" = 'dropoff') d USING (path, line_no)
"""
