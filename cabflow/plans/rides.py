"""Ride start/end events: loading with rejects, grid cells, export, and running arrivals per city cell."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.functions import geo
from cabflow.functions.messages import decode_pings
from cabflow.operators import dispatch
from cabflow.operators import rides as ops
from cabflow.operators.hotspots import keyable_pings
from cabflow.plans.hotspots import PING_DECODE_SQL
from cabflow.session import prepare, run_dir
from cabflow.sources.tables import read_table, stream_table
from cabflow.streaming import sinks


def read_ride_logs(spark: SparkSession, path: str) -> DataFrame:
    """Ride log text files (gzip or plain) as ``(source, line)``; compressed files are read as they are."""
    return spark.read.text(path).select(F.col("_metadata.file_name").alias("source"), F.col("value").alias("line"))


def load_rides(lines: DataFrame, rejects_path: str | None = None) -> DataFrame:
    """Typed ride events of the accepted lines; rejected lines go to ``rejects_path`` with a reason."""
    parsed = ops.parse_ride_lines(lines)
    if rejects_path:
        ops.rejected_rides(parsed).write.mode("overwrite").parquet(rejects_path)
    return ops.accepted_rides(parsed)


def ride_event_load(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Ride log lines loaded into typed events; bad lines written to a rejects table."""
    prepare(spark)
    base = out or run_dir(spark, "ride_event_load")
    return load_rides(read_table(spark, root, "ride_event_lines"), f"{base}/rejects")


def ride_event_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Every ride log line that cannot be loaded, with the reason."""
    prepare(spark)
    return ops.rejected_rides(ops.parse_ride_lines(read_table(spark, root, "ride_event_lines")))


def ride_grid_cells(spark: SparkSession, root: str) -> DataFrame:
    """Every accepted ride event with its city grid cell, cell centre and in-city flag."""
    prepare(spark)
    return ops.grid_cells(ops.accepted_rides(ops.parse_ride_lines(read_table(spark, root, "ride_event_lines"))))


def ride_event_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Ride events written back as seven-field log lines in gzip text files; returns ride id and line."""
    prepare(spark)
    base = out or run_dir(spark, "ride_event_export")
    rides = ops.accepted_rides(ops.parse_ride_lines(read_table(spark, root, "ride_event_lines")))
    lines = ops.export_lines(rides)
    lines.write.mode("overwrite").parquet(f"{base}/lines")
    written = spark.read.parquet(f"{base}/lines")
    written.select("line").write.mode("overwrite").option("compression", "gzip").text(f"{base}/text")
    return written


def _arrival_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    lines = stream_table(spark, root, "ride_event_lines", max_files_per_trigger)
    return ops.arrival_totals(ops.arrivals(ops.accepted_rides(ops.parse_ride_lines(lines))))


ARRIVAL_SCHEMA = "cell int, latest_time timestamp, passengers bigint, centre_lon double, centre_lat double"
DOCUMENT_SCHEMA = "doc_id string, location string, time bigint, cnt bigint"


def arrival_totals(spark: SparkSession, root: str, out: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Running passenger arrivals per city cell, updated on every micro-batch.

    The stream emits only changed cells (update mode); they are merged
    into a per-cell target, of which a trigger rewrites the buckets it touched.
    """
    prepare(spark)
    base = out or run_dir(spark, "arrival_totals")
    sink = sinks.upsert_sink(f"{base}/totals", ["cell"], ["centre_lon", "centre_lat"], ["latest_time", "passengers"])
    sinks.run_to_end(_arrival_stream(spark, root, max_files_per_trigger), sink, f"{base}/checkpoint", mode="update")
    return sinks.read_upserted(spark, f"{base}/totals", ARRIVAL_SCHEMA)


def as_index_documents(totals: DataFrame) -> DataFrame:
    """Arrival totals as search documents: id, ``"lat,lon"`` location, epoch-millisecond time and count."""
    return totals.select(
        F.col("cell").cast("string").alias("doc_id"),
        F.concat_ws(",", F.col("centre_lat").cast("string"), F.col("centre_lon").cast("string")).alias("location"),
        F.unix_millis("latest_time").alias("time"),
        F.col("passengers").alias("cnt"))


def arrival_upsert(spark: SparkSession, root: str, out: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep one document per cell up to date: insert writes location, time and count; update only time and count."""
    prepare(spark)
    base = out or run_dir(spark, "arrival_upsert")
    sink = sinks.upsert_sink(f"{base}/index", ["doc_id"], ["location"], ["time", "cnt"])
    docs = as_index_documents(_arrival_stream(spark, root, max_files_per_trigger))
    sinks.run_to_end(docs, sink, f"{base}/checkpoint", mode="update")
    return sinks.read_upserted(spark, f"{base}/index", DOCUMENT_SCHEMA)


def _ride_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None) -> DataFrame:
    return ops.accepted_rides(ops.parse_ride_lines(stream_table(spark, root, "ride_event_lines", max_files_per_trigger)))


def _landed(spark: SparkSession, stream: DataFrame, folder: str) -> DataFrame:
    """Rows of a stream kept by micro-batch in ``folder``; a restart adds only what has arrived since."""
    sinks.run_to_end(stream, sinks.batch_append_sink(f"{folder}/rows"), f"{folder}/checkpoint")
    return sinks.read_batches(spark, f"{folder}/rows", stream.schema)


def arrival_totals_windowed(spark: SparkSession, root: str, out: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Passengers arrived per city cell in three-minute windows, each emitted once, when it closes.

    A window closes when an event of any kind is a minute past its end; its
    state is dropped then, and events that come later are left out.
    """
    prepare(spark)
    base = out or run_dir(spark, "arrival_totals_windowed")
    result = ops.windowed_arrivals(_ride_stream(spark, root, max_files_per_trigger))
    append = sinks.batch_append_sink(f"{base}/result")
    sinks.run_to_end(result, lambda batch, n: append(batch.where("cell is not null"), n), f"{base}/checkpoint")
    return sinks.read_batches(spark, f"{base}/result", result.schema)


def completed_rides(spark: SparkSession, root: str, out: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """One record per ride from all start and end events of the stream, however late they came."""
    prepare(spark)
    base = out or run_dir(spark, "completed_rides")
    return ops.completed_rides(_landed(spark, _ride_stream(spark, root, max_files_per_trigger), f"{base}/events"))


def live_supply_demand(spark: SparkSession, root: str, out: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Reporting vehicles against started rides per block and ten minutes, from both live streams."""
    prepare(spark)
    base = out or run_dir(spark, "live_supply_demand")
    pings = keyable_pings(decode_pings(stream_table(spark, root, "vehicle_pings", max_files_per_trigger)))
    return ops.supply_and_demand(
        _landed(spark, pings.select("vehicle_id", "ping_time", "longitude", "latitude"), f"{base}/pings"),
        _landed(spark, _ride_stream(spark, root, max_files_per_trigger), f"{base}/rides"))


def nearest_vehicles(spark: SparkSession, root: str, out: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """For every ride that starts in the city, the nearest vehicle that reported its position in the ten minutes before.

    Pings and ride events are kept as they arrive, each once, and a restart
    reads only new ones. A late event is therefore used like any other.
    """
    prepare(spark)
    base = out or run_dir(spark, "nearest_vehicles")
    pings = keyable_pings(decode_pings(stream_table(spark, root, "vehicle_pings", max_files_per_trigger)))
    seen = _landed(spark, pings.select("vehicle_id", "ping_time", "longitude", "latitude"), f"{base}/pings")
    rides = ops.completed_rides(_landed(spark, _ride_stream(spark, root, max_files_per_trigger), f"{base}/rides"))
    started = rides.where(geo.in_city(F.col("start_lon"), F.col("start_lat")))
    return dispatch.nearest_vehicles(started, seen, run_dir(spark, "nearest_vehicles_search"))


RIDE_PARSE_SQL = r"""
SELECT source, line, f,
       TRY_CAST(f[1] AS BIGINT) AS ride_id,
       COALESCE(try_strptime(f[2], '%Y-%m-%d %H:%M:%S.%g'), try_strptime(f[2], '%Y-%m-%d %H:%M:%S')) AS event_time,
       f[3] = 'START' AS is_start,
       CASE WHEN f[4] = '' THEN 0.0 ELSE TRY_CAST(f[4] AS DOUBLE) END AS longitude,
       CASE WHEN f[5] = '' THEN 0.0 ELSE TRY_CAST(f[5] AS DOUBLE) END AS latitude,
       TRY_CAST(f[6] AS SMALLINT) AS passenger_cnt,
       CASE WHEN f[7] = '' THEN CAST(0.0 AS FLOAT) ELSE TRY_CAST(f[7] AS FLOAT) END AS travel_distance,
       CASE WHEN regexp_matches(line, '^\s*$') THEN 'blank'
            WHEN len(f) <> 7 THEN 'field_count' END AS early_reason
FROM (SELECT source, line, string_split(line, ',') AS f FROM ride_event_lines)
"""

RIDE_REASON_SQL = f"""
SELECT *, COALESCE(early_reason,
                   CASE WHEN ride_id IS NULL OR event_time IS NULL OR longitude IS NULL OR latitude IS NULL
                          OR passenger_cnt IS NULL OR travel_distance IS NULL THEN 'bad_value' END) AS reason
FROM ({RIDE_PARSE_SQL})
"""

RIDE_EVENT_LOAD_SQL = f"""
SELECT ride_id, event_time, is_start, longitude, latitude, passenger_cnt, travel_distance
FROM ({RIDE_REASON_SQL}) WHERE reason IS NULL
"""

RIDE_EVENT_REJECTS_SQL = f"SELECT source, line, reason FROM ({RIDE_REASON_SQL}) WHERE reason IS NOT NULL"

_GRID_SQL = f"""
SELECT *, FLOOR((74.05 - abs(longitude)) / 0.0014) AS gx, FLOOR((41.0 - latitude) / 0.00125) AS gy
FROM ({RIDE_EVENT_LOAD_SQL})
"""

RIDE_GRID_CELLS_SQL = f"""
SELECT ride_id, event_time, is_start,
       longitude BETWEEN -74.05 AND -73.7 AND latitude BETWEEN 40.5 AND 41.0 AS in_city,
       CAST(gx + 250 * gy AS INTEGER) AS cell,
       CAST(CAST(-(74.05 - gx * 0.0014 - 0.0007) AS FLOAT) AS DOUBLE) AS centre_lon,
       CAST(CAST(41.0 - gy * 0.00125 - 0.000625 AS FLOAT) AS DOUBLE) AS centre_lat
FROM ({_GRID_SQL})
"""

ARRIVAL_TOTALS_SQL = f"""
SELECT CAST(gx + 250 * gy AS INTEGER) AS cell, MAX(event_time) AS latest_time, SUM(passenger_cnt) AS passengers,
       CAST(CAST(-(74.05 - gx * 0.0014 - 0.0007) AS FLOAT) AS DOUBLE) AS centre_lon,
       CAST(CAST(41.0 - gy * 0.00125 - 0.000625 AS FLOAT) AS DOUBLE) AS centre_lat
FROM ({_GRID_SQL})
WHERE NOT is_start AND longitude BETWEEN -74.05 AND -73.7 AND latitude BETWEEN 40.5 AND 41.0
GROUP BY gx, gy
"""

ARRIVAL_TOTALS_WINDOWED_SQL = f"""
SELECT cell, w AS window_start, w + INTERVAL 3 MINUTE AS window_end, SUM(passenger_cnt) AS passengers
FROM (SELECT CAST(gx + 250 * gy AS INTEGER) AS cell, make_timestamp(epoch_us(event_time) // 180000000 * 180000000) AS w, passenger_cnt
      FROM ({_GRID_SQL})
      WHERE NOT is_start AND longitude BETWEEN -74.05 AND -73.7 AND latitude BETWEEN 40.5 AND 41.0)
WHERE w + INTERVAL 3 MINUTE <= (SELECT MAX(event_time) - INTERVAL 1 MINUTE FROM ({RIDE_EVENT_LOAD_SQL}))
GROUP BY 1, 2
"""

COMPLETED_RIDES_SQL = f"""
WITH e AS ({RIDE_EVENT_LOAD_SQL}),
s AS (SELECT * FROM e WHERE is_start QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY event_time, longitude, latitude) = 1),
f AS (SELECT * FROM e WHERE NOT is_start QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY event_time DESC, longitude, latitude) = 1),
m AS (SELECT ride_id, MAX(passenger_cnt) AS passengers, MAX(travel_distance) FILTER (WHERE NOT is_start) AS travel_distance FROM e GROUP BY 1)
SELECT m.ride_id, s.event_time AS start_time, f.event_time AS end_time, epoch_ms(f.event_time) - epoch_ms(s.event_time) AS duration_ms,
       s.longitude AS start_lon, s.latitude AS start_lat, f.longitude AS end_lon, f.latitude AS end_lat, m.passengers, m.travel_distance
FROM m LEFT JOIN s USING (ride_id) LEFT JOIN f USING (ride_id)
"""

LIVE_SUPPLY_DEMAND_SQL = f"""
SELECT CAST(FLOOR(FLOOR((longitude + 74.25) / 0.00025) / 20) AS INTEGER) AS block_x,
       CAST(FLOOR(FLOOR((latitude - 40.5) / 0.00025) / 20) AS INTEGER) AS block_y,
       make_timestamp(epoch_us(t) // 600000000 * 600000000) AS window_start,
       COUNT(DISTINCT vehicle_id) AS vehicles, COUNT(DISTINCT ride_id) AS ride_starts,
       CASE WHEN COUNT(DISTINCT vehicle_id) > 0 THEN COUNT(DISTINCT ride_id) / COUNT(DISTINCT vehicle_id) END AS pressure
FROM (SELECT ping_time AS t, longitude, latitude, vehicle_id, NULL AS ride_id FROM ({PING_DECODE_SQL}) WHERE vehicle_id IS NOT NULL
      UNION ALL SELECT event_time, longitude, latitude, NULL, ride_id FROM ({RIDE_EVENT_LOAD_SQL}) WHERE is_start)
WHERE longitude BETWEEN -74.05 AND -73.7 AND latitude BETWEEN 40.5 AND 41.0
GROUP BY 1, 2, 3
"""

NEAREST_VEHICLES_SQL = f"""
WITH r AS (
  SELECT ride_id, start_time, start_lon, start_lat FROM ({COMPLETED_RIDES_SQL})
  WHERE start_lon BETWEEN -74.05 AND -73.7 AND start_lat BETWEEN 40.5 AND 41.0
), p AS (
  SELECT DISTINCT vehicle_id, ping_time, longitude, latitude FROM ({PING_DECODE_SQL})
  WHERE vehicle_id IS NOT NULL AND longitude BETWEEN -74.05 AND -73.7 AND latitude BETWEEN 40.5 AND 41.0
), latest AS (
  SELECT r.*, vehicle_id, ping_time, longitude, latitude
  FROM r JOIN p ON ping_time BETWEEN start_time - INTERVAL 10 MINUTE AND start_time
  QUALIFY row_number() OVER (PARTITION BY ride_id, vehicle_id ORDER BY ping_time DESC, longitude, latitude) = 1
), nearest AS (
  SELECT *, 2 * 6371000.0 * asin(sqrt(pow(sin(radians(latitude - start_lat) / 2), 2)
              + cos(radians(start_lat)) * cos(radians(latitude)) * pow(sin(radians(longitude - start_lon) / 2), 2))) AS distance_m
  FROM latest
  QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY distance_m, vehicle_id) = 1
)
SELECT r.ride_id, r.start_time, vehicle_id, ping_time, distance_m FROM r LEFT JOIN nearest USING (ride_id)
"""
