"""Zones of the city grid, learned from trips that carry both a position and a zone."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabflow.functions import geo

GRID_ROWS = 401  # the southern edge of the city box lies on the first line of the last row
ZONE_IDS = 1 << 32


def with_cell(df: DataFrame, lon: str, lat: str, prefix: str = "") -> DataFrame:
    """Add the grid column ``x`` and row ``y`` of a position; NULL outside the city."""
    inside = geo.in_city(F.col(lon), F.col(lat))
    return df.withColumns({f"{prefix}x": F.when(inside, geo.grid_x(F.col(lon))).cast("int"),
                           f"{prefix}y": F.when(inside, geo.grid_y(F.col(lat))).cast("int")})


def known_cells(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """The zone that most trip ends in a cell name, ties to the smallest id; zones of the borough ``Unknown`` don't count."""
    ids = zones.where("borough <> 'Unknown'").select(F.col("location_id").try_cast("int").alias("zone")).distinct()
    ends = [F.struct(F.col(f"{e}_longitude").alias("lon"), F.col(f"{e}_latitude").alias("lat"), F.col(f"{e}_location_id").alias("zone"))
            for e in ("pickup", "dropoff")]
    points = with_cell(trips.select(F.inline(F.array(*ends))), "lon", "lat").where("x is not null")
    counted = points.groupBy("x", "y", "zone").agg(F.count(F.lit(1)).alias("n")).join(ids, "zone", "left_semi")
    return counted.groupBy("x", "y").agg(F.min(F.struct(-F.col("n"), "zone"))["zone"].alias("zone"))


def all_cells(known: DataFrame) -> DataFrame:
    """Every cell of the grid with its zone: its own, or that of the nearest known cell, ties to the smallest id.

    The nearest known cell is sought within each grid column first, then among
    the answers of the columns around it, no further away than its own column's answer. So a
    cell meets few candidates, not all known cells. The grid has about 100,000
    cells however many trips there are.
    """
    cells = known.sparkSession.range(geo.GRID_COLUMNS * GRID_ROWS).select(
        (F.col("id") % geo.GRID_COLUMNS).cast("int").alias("x"), F.floor(F.col("id") / F.lit(geo.GRID_COLUMNS)).cast("int").alias("y"))

    def candidate(order) -> Column:
        place = F.when(F.col("zone").isNotNull(), F.struct("y", "zone"))
        seen = F.last(place, ignorenulls=True).over(Window.partitionBy("x").orderBy(order))
        return _ranked(F.col("y") - seen["y"], seen["zone"])

    in_column = cells.join(known, ["x", "y"], "left").select("x", "y", F.least(candidate(F.asc("y")), candidate(F.desc("y"))).alias("near"))
    last = F.lit(geo.GRID_COLUMNS - 1)
    reach = F.coalesce(F.ceil(F.sqrt(F.floor(F.col("near") / F.lit(ZONE_IDS)))).cast("int"), last)
    around = F.sequence(F.greatest(F.col("x") - reach, F.lit(0)), F.least(F.col("x") + reach, last))
    # a fixed number of partitions: few rows that grow into many would else share one task
    asked = in_column.repartition(32, "x", "y").select(F.col("x").alias("of"), "y", F.explode(around).alias("x"))
    nearest = (asked.join(in_column.where("near is not null"), ["x", "y"]).groupBy(F.col("of").alias("x"), "y")
               .agg(F.min(F.col("near") + _ranked(F.col("x") - F.col("of"), F.lit(0))).alias("near")))
    return nearest.select("x", "y", (F.col("near") % ZONE_IDS).cast("int").alias("zone"))


def _ranked(offset: Column, zone: Column) -> Column:
    """Squared distance and zone in one number that sorts by both."""
    return (offset * offset).cast("long") * ZONE_IDS + zone


def with_zones(trips: DataFrame, cells: DataFrame) -> DataFrame:
    """Put the zone of the cell where each end of a trip lies in place of its location id, 0 where there is none."""
    def end(df: DataFrame, name: str) -> DataFrame:
        zone = cells.select(F.col("x").alias("_x"), F.col("y").alias("_y"), "zone")
        placed = with_cell(df, f"{name}_longitude", f"{name}_latitude", "_").join(zone, ["_x", "_y"], "left")
        return placed.withColumn(f"{name}_location_id", F.coalesce("zone", F.lit(0))).drop("_x", "_y", "zone")

    return reduce(end, ("pickup", "dropoff"), trips)
