"""The vehicle nearest to each ride start, from the positions that vehicles last reported."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabflow.functions import geo
from cabflow.sources.tables import stored

EARTH_RADIUS_M = 6_371_000.0
# Searches in turn: the width of a cell in city grid cells, and how many cells are searched along each axis.
SEARCHES = ((8, 1), (8, 2), (64, 2))
# A grid cell is at least this wide everywhere in the city box.
CELL_REACH_M = 115.0


def great_circle_m(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """Distance in metres on a sphere, by the haversine formula."""
    lat_term = F.pow(F.sin(F.radians(lat2 - lat1) / 2), F.lit(2.0))
    lon_term = F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(F.radians(lon2 - lon1) / 2), F.lit(2.0))
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.sqrt(F.least(lat_term + lon_term, F.lit(1.0))))


def standing_vehicles(pings: DataFrame, minutes: int = 10) -> DataFrame:
    """Where each vehicle stands and how long that holds: until its next ping, ``minutes`` at most.

    ``since`` and ``until`` are microseconds, the latter exclusive. Between
    pings of a vehicle at the same time the smallest longitude, then latitude,
    decides. Pings are ordered within a vehicle's time slice only and told the
    first time of the slice after it, so a vehicle with very many pings is
    spread over tasks.
    """
    span = minutes * 60_000_000
    at = (pings.where(F.col("vehicle_id").isNotNull()).groupBy("vehicle_id", F.unix_micros("ping_time").alias("since"))
          .agg(F.min(F.struct("longitude", "latitude")).alias("place"))
          .withColumn("slice", F.floor(F.col("since") / F.lit(span))))
    # both the pings and, one slice earlier, the first time of each slice
    marks = at.groupBy("vehicle_id", "slice").agg(F.min("since").alias("since")).withColumn("slice", F.col("slice") - 1)
    next_ping = F.expr("lead(since) OVER (PARTITION BY vehicle_id, slice ORDER BY since)")
    held = at.unionByName(marks, allowMissingColumns=True).withColumn("next", next_ping).where("place is not null")
    return held.select("vehicle_id", "since", F.least("next", F.col("since") + span + 1).alias("until"), "place.longitude", "place.latitude")


def _position(size: int) -> dict[str, Column]:
    """Column and row of a place in cells of ``size`` city grid cells, with fractions."""
    return {"x": (F.lit(geo.CITY_WEST) - F.abs("longitude")) / F.lit(geo.CELL_WIDTH * size),
            "y": (F.lit(geo.CITY_NORTH) - F.col("latitude")) / F.lit(geo.CELL_HEIGHT * size)}


def _searched(at: Column, across: int) -> tuple[Column, Column]:
    """The cells searched along one axis, and how far away the nearest place outside them is, in cells."""
    own, within = F.floor(at), at - F.floor(at)
    if across == 1:
        return F.array(own), F.least(within, 1 - within)
    return F.array(own, own + F.when(within < 0.5, -1).otherwise(1)), F.greatest(within, 1 - within)


def nearest_vehicles(rides: DataFrame, pings: DataFrame, folder: str, minutes: int = 10) -> DataFrame:
    """For each ride ``(ride_id, start_time, start_lon, start_lat)`` the nearest vehicle that reported within ``minutes``.

    Only positions inside the city count. A ride is first compared with the
    vehicles in its own cell. If none of them is near enough to rule out all
    others, the cells at its nearest corner are searched, then larger ones and
    in the end the whole city, so the result is exact while most rides go to
    one cell and meet few vehicles. ``folder`` is a new one for what the
    searches share.
    """
    span = minutes * 60_000_000
    inside = pings.where(geo.in_city(F.col("longitude"), F.col("latitude")))
    slices = F.explode(F.sequence(F.floor(F.col("since") / F.lit(span)), F.floor((F.col("until") - 1) / F.lit(span))))
    vehicles = stored(standing_vehicles(inside, minutes).withColumn("slice", slices), f"{folder}/vehicles")
    at = F.unix_micros("start_time")
    left = stored(rides.select("ride_id", "start_time", F.col("start_lon").alias("longitude"), F.col("start_lat").alias("latitude")), f"{folder}/rides")
    found = []
    for size, across in (*SEARCHES, (0, 0)):
        near, v, keys, sure = left.withColumns({"at": at, "slice": F.floor(at / F.lit(span))}), vehicles, ["slice"], F.lit(True)
        if size:
            axes = {axis: _searched(place, across) for axis, place in _position(size).items()}
            for axis, (cells, _) in axes.items():
                near = near.withColumn(axis, F.explode(cells))
            v = v.withColumns({axis: F.floor(place) for axis, place in _position(size).items()})
            keys += axes
            reach = F.least(*[outside for _, outside in axes.values()]) * F.lit(CELL_REACH_M * size)
            sure = F.coalesce(F.col("best.distance_m") < reach, F.lit(False))
        v = v.withColumnsRenamed({"longitude": "v_lon", "latitude": "v_lat"})
        metres = great_circle_m(F.col("longitude"), F.col("latitude"), F.col("v_lon"), F.col("v_lat"))
        best = (near.join(v, keys).where("since <= at and at < until").groupBy("ride_id")
                .agg(F.min(F.struct(metres.alias("distance_m"), "vehicle_id", "since")).alias("best")))
        searched = stored(left.join(best, "ride_id", "left").withColumn("sure", sure), f"{folder}/within_{size}x{across}")
        found.append(searched.where("sure"))
        left = searched.where("not sure").drop("best", "sure")
    return reduce(DataFrame.unionByName, found).select(
        "ride_id", "start_time", "best.vehicle_id", F.timestamp_micros("best.since").alias("ping_time"), "best.distance_m")
