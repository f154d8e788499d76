"""Ride start/end events: loading log lines, rejects, grid cells, export and arrival totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.functions import geo

RIDE_FIELDS = 7
RIDE_TIME_FORMATS = ("yyyy-MM-dd HH:mm:ss.SSS", "yyyy-MM-dd HH:mm:ss")
RIDE_EXPORT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def parse_ride_lines(lines: DataFrame) -> DataFrame:
    """Split ride log lines into typed fields and a ``reason`` (NULL when the line is accepted).

    Reasons: ``blank`` for empty or white-space-only lines, ``field_count``
    when the line does not split into seven fields, ``bad_value`` when a
    field fails its type. Empty longitude, latitude and distance read as 0.0.
    """
    f = F.split(F.col("line"), ",", -1)
    raw = {name: F.get(f, i) for i, name in enumerate(
        ["ride_id", "time", "flag", "longitude", "latitude", "passenger_cnt", "travel_distance"])}
    t = F.coalesce(*[F.try_to_timestamp(raw["time"], F.lit(p)) for p in RIDE_TIME_FORMATS])

    def zero_if_empty(c, typ):
        return F.when(c == F.lit(""), F.lit(0.0).cast(typ)).otherwise(c.try_cast(typ))

    typed = {
        "ride_id": raw["ride_id"].try_cast("bigint"),
        "event_time": t,
        "is_start": raw["flag"] == F.lit("START"),
        "longitude": zero_if_empty(raw["longitude"], "double"),
        "latitude": zero_if_empty(raw["latitude"], "double"),
        "passenger_cnt": raw["passenger_cnt"].try_cast("smallint"),
        "travel_distance": zero_if_empty(raw["travel_distance"], "float"),
    }
    bad = F.lit(False)
    for name in ("ride_id", "event_time", "longitude", "latitude", "passenger_cnt", "travel_distance"):
        bad = bad | typed[name].isNull()
    reason = (F.when(F.col("line").rlike(r"^\s*$"), F.lit("blank"))
              .when(F.size(f) != F.lit(RIDE_FIELDS), F.lit("field_count"))
              .when(bad, F.lit("bad_value")))
    return lines.select("*", *[v.alias(k) for k, v in typed.items()], reason.alias("reason"))


RIDE_COLUMNS = ["ride_id", "event_time", "is_start", "longitude", "latitude", "passenger_cnt", "travel_distance"]


def accepted_rides(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select(*RIDE_COLUMNS)


def rejected_rides(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select("source", "line", "reason")


def grid_cells(rides: DataFrame) -> DataFrame:
    """Every ride event with its city cell, cell centre and whether it lies in the city box."""
    x, y = geo.grid_x(F.col("longitude")), geo.grid_y(F.col("latitude"))
    return rides.select(
        "ride_id", "event_time", "is_start",
        geo.in_city(F.col("longitude"), F.col("latitude")).alias("in_city"),
        geo.grid_cell(F.col("longitude"), F.col("latitude")).alias("cell"),
        geo.cell_centre_lon_from_x(x).alias("centre_lon"),
        geo.cell_centre_lat_from_y(y).alias("centre_lat"))


def arrivals(rides: DataFrame) -> DataFrame:
    """End events inside the city box, with their cell."""
    ends = rides.where(~F.col("is_start") & geo.in_city(F.col("longitude"), F.col("latitude")))
    return ends.select("event_time", "passenger_cnt",
                       geo.grid_cell(F.col("longitude"), F.col("latitude")).alias("cell"))


def arrival_totals(arrival_events: DataFrame) -> DataFrame:
    """Per cell: passengers arrived, latest arrival time and the cell centre. Bounded by the grid size."""
    g = arrival_events.groupBy("cell").agg(
        F.max("event_time").alias("latest_time"), F.sum("passenger_cnt").cast("long").alias("passengers"))
    return g.select("cell", "latest_time", "passengers",
                    geo.cell_centre_lon(F.col("cell")).alias("centre_lon"),
                    geo.cell_centre_lat(F.col("cell")).alias("centre_lat"))


def windowed_arrivals(events: DataFrame, size: str = "3 minutes", lateness: str = "60 seconds") -> DataFrame:
    """Passengers arrived per cell and event-time window, for a stream of all accepted ride events.

    Events that are no arrival count under a NULL cell, so that they move
    the watermark too; leave that cell out of the result.
    """
    arrived = ~F.col("is_start") & geo.in_city(F.col("longitude"), F.col("latitude"))
    cell = F.when(arrived, geo.grid_cell(F.col("longitude"), F.col("latitude")))
    g = (events.withWatermark("event_time", lateness).groupBy(F.window("event_time", size).alias("w"), cell.alias("cell"))
         .agg(F.sum("passenger_cnt").cast("long").alias("passengers")))
    return g.select("cell", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "passengers")


def completed_rides(events: DataFrame) -> DataFrame:
    """One record per ride from its earliest start and latest end event; a ride may lack either.

    Between events at the same time the smallest longitude, then latitude, decides.
    """
    is_start, micros = F.col("is_start"), F.unix_micros("event_time")
    g = events.groupBy("ride_id").agg(
        F.min(F.when(is_start, F.struct(micros.alias("at"), "longitude", "latitude"))).alias("s"),
        # negative times put the latest end first
        F.min(F.when(~is_start, F.struct((-micros).alias("at"), "longitude", "latitude"))).alias("e"),
        F.max("passenger_cnt").alias("passengers"),
        F.max(F.when(~is_start, F.col("travel_distance"))).alias("travel_distance"))
    start, end = F.timestamp_micros("s.at"), F.timestamp_micros(-F.col("e.at"))
    return g.select("ride_id", start.alias("start_time"), end.alias("end_time"),
                    (F.unix_millis(end) - F.unix_millis(start)).alias("duration_ms"),
                    F.col("s.longitude").alias("start_lon"), F.col("s.latitude").alias("start_lat"),
                    F.col("e.longitude").alias("end_lon"), F.col("e.latitude").alias("end_lat"),
                    "passengers", "travel_distance")


def supply_and_demand(pings: DataFrame, rides: DataFrame, size: str = "10 minutes") -> DataFrame:
    """Different vehicles and started rides per block and window inside the city, and rides per vehicle.

    Repeats are removed before counting, so a busy block is spread over many tasks.
    """
    seen = pings.where("vehicle_id is not null").select(
        F.col("ping_time").alias("event_time"), "longitude", "latitude", "vehicle_id", F.lit(None).cast("long").alias("ride_id"))
    started = rides.where("is_start").select("event_time", "longitude", "latitude", F.lit(None).cast("string").alias("vehicle_id"), "ride_id")
    placed = geo.with_blocks(seen.unionByName(started).where(geo.in_city(F.col("longitude"), F.col("latitude"))))
    keys = ["block_x", "block_y", "window_start"]
    different = placed.withColumn("window_start", F.window("event_time", size)["start"]).select(*keys, "vehicle_id", "ride_id").distinct()
    return (different.groupBy(*keys).agg(F.count("vehicle_id").alias("vehicles"), F.count("ride_id").alias("ride_starts"))
            .withColumn("pressure", F.try_divide("ride_starts", "vehicles")))


def export_lines(rides: DataFrame) -> DataFrame:
    """Seven-field ride log lines; numbers print so that they read back to the same values."""
    line = F.concat_ws(
        ",", F.col("ride_id").cast("string"),
        F.date_format("event_time", RIDE_EXPORT_TIME_FORMAT),
        F.when(F.col("is_start"), F.lit("START")).otherwise(F.lit("END")),
        F.col("longitude").cast("string"), F.col("latitude").cast("string"),
        F.col("passenger_cnt").cast("string"), F.col("travel_distance").cast("string"))
    return rides.select("ride_id", line.alias("line"))
