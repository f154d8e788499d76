"""Payment (tour) message jobs: decoding, validity, running and windowed driver counts, relays and logs.

The stateful jobs read ``payment_events`` as a stream, keep their state in a
checkpoint and re-emit or upsert their result on every trigger; the returned
DataFrame is the final result over all messages. In place of the tables' root
they also take a stream of messages, such as ``topics.kafka_stream(...)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow.functions.geo import geohash_sql
from cabflow.functions.messages import VALIDITY_RULES, complete_events, decode_payments, has_all
from cabflow.operators import drivers as ops
from cabflow.session import prepare, run_dir
from cabflow.sources import topics
from cabflow.sources.tables import read_table, stream_table
from cabflow.streaming import sinks
from cabflow.streaming.index import bulk_index_sink, read_bulk_documents

DECODED_COLUMNS = ["offset", "partition", "id", "event_time", "tour_value", "id_driver", "id_passenger", "location"]


def _messages(spark: SparkSession, root: str | DataFrame, max_files_per_trigger: int | None = None) -> DataFrame:
    return root if isinstance(root, DataFrame) else stream_table(spark, root, "payment_events", max_files_per_trigger)


def _stream(spark: SparkSession, root: str | DataFrame, max_files_per_trigger: int | None = None) -> DataFrame:
    return decode_payments(_messages(spark, root, max_files_per_trigger))


def _complete_mode(spark: SparkSession, root: str | DataFrame, job: str, build, out: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Run a stateful aggregate over the payment stream, replacing the whole result on each trigger."""
    base = out or run_dir(spark, job)
    result = build(_stream(spark, root, max_files_per_trigger))
    sinks.run_to_end(result, sinks.snapshot_sink(f"{base}/result"), f"{base}/checkpoint", mode="complete")
    return spark.read.parquet(f"{base}/result")


def payment_event_decode(spark: SparkSession, root: str | DataFrame, out: str | None = None, console: bool = True,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Decode the payment stream into typed, flat events and send it to a console and a file sink.

    Each sink is its own query with its own checkpoint, so each resumes on
    its own after a restart. Returns the file sink's rows.
    """
    prepare(spark)
    base = out or run_dir(spark, "payment_event_decode")
    decoded = _stream(spark, root, max_files_per_trigger).select(*DECODED_COLUMNS)
    files = (decoded.writeStream.format("parquet").option("path", f"{base}/events")
             .option("checkpointLocation", f"{base}/checkpoint_files").trigger(availableNow=True).start())
    queries = [files]
    if console:
        queries.append(sinks.run(decoded, sinks.console_sink(), f"{base}/checkpoint_console"))
    for q in queries:
        q.awaitTermination()
    return spark.read.schema(decoded.schema).parquet(f"{base}/events")


def payment_event_validate(spark: SparkSession, root: str, rule: str = "complete", out: str | None = None) -> DataFrame:
    """The three validity flags of every message; messages failing ``rule`` are set aside with their offset."""
    prepare(spark)
    base = out or run_dir(spark, "payment_event_validate")
    raw = read_table(spark, root, "payment_events")
    d = decode_payments(raw, keep=("offset", "partition", "value"))
    flags = d.select("offset", "value", *[has_all(*cols).alias(name) for name, cols in VALIDITY_RULES.items()])
    flags.where(~F.col(rule)).select("offset", "value").write.mode("overwrite").parquet(f"{base}/set_aside")
    return flags.select("offset", *VALIDITY_RULES)


def driver_trip_counts(spark: SparkSession, root: str | DataFrame, out: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Running leaderboard of complete events per driver, largest first."""
    prepare(spark)
    r = _complete_mode(spark, root, "driver_trip_counts", ops.driver_leaderboard, out, max_files_per_trigger)
    return r.orderBy(F.desc("trip_count"), F.asc("id_driver"))


def event_driver_counts(spark: SparkSession, root: str | DataFrame, out: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Running counts of all messages per event id and driver; NULLs form their own groups."""
    prepare(spark)
    return _complete_mode(spark, root, "event_driver_counts",
                          lambda e: ops.running_counts(e, ["id", "id_driver"]), out, max_files_per_trigger)


def driver_event_counts_unfiltered(spark: SparkSession, root: str | DataFrame, out: str | None = None,
                                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Running counts of all messages per driver; bad messages fall in the NULL group."""
    prepare(spark)
    return _complete_mode(spark, root, "driver_event_counts_unfiltered",
                          lambda e: ops.running_counts(e, ["id_driver"]), out, max_files_per_trigger)


def driver_window_counts(spark: SparkSession, root: str | DataFrame, size: str = "3 minutes", out: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Complete events per driver in tumbling event-time windows, late events included."""
    prepare(spark)
    return _complete_mode(spark, root, "driver_window_counts",
                          lambda e: ops.driver_window_counts(e, size), out, max_files_per_trigger)


def driver_window_counts_watermarked(spark: SparkSession, root: str | DataFrame, size: str = "3 minutes",
                                     lateness: str = "60 seconds", out: str | None = None,
                                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Driver window counts with a lateness bound: only closed windows are emitted, and their state is evicted.

    Events later than the watermark (the latest event time seen minus
    ``lateness``) are dropped; windows still open at the end are not emitted.
    """
    prepare(spark)
    base = out or run_dir(spark, "driver_window_counts_watermarked")
    result = ops.driver_window_counts(_stream(spark, root, max_files_per_trigger), size, lateness)
    sinks.run_to_end(result, sinks.batch_append_sink(f"{base}/result"), f"{base}/checkpoint", mode="append")
    return sinks.read_batches(spark, f"{base}/result", result.schema)


def orders_by_window(spark: SparkSession, root: str | DataFrame, size: str = "3 minutes", out: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Complete events per tumbling window over all drivers."""
    prepare(spark)
    return _complete_mode(spark, root, "orders_by_window",
                          lambda e: ops.orders_by_window(e, size), out, max_files_per_trigger)


def latest_top_driver(spark: SparkSession, root: str | DataFrame, size: str = "3 minutes") -> DataFrame:
    """The leading driver of the most recent window of the running driver window counts."""
    prepare(spark)
    return ops.latest_top_driver(driver_window_counts(spark, root, size))


def driver_earnings_per_minute(spark: SparkSession, root: str | DataFrame, size: str = "1 minute", out: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Tour value and number of tours per driver per one-minute window."""
    prepare(spark)
    return _complete_mode(spark, root, "driver_earnings_per_minute",
                          lambda e: ops.driver_earnings(e, size), out, max_files_per_trigger)


def top_drivers_by_area(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The k drivers with the most geo-tagged orders in each geohash area."""
    prepare(spark)
    return ops.top_drivers_by_area(decode_payments(read_table(spark, root, "payment_events")), k)


def driver_shifts(spark: SparkSession, root: str | DataFrame, pause_minutes: int = 60, out: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Work shifts of every driver with their tours and earnings; a pause longer than ``pause_minutes`` ends a shift.

    Complete events are kept as they arrive, and shifts are drawn from all of
    them. So a late tour can join two shifts, and a restart goes on with open ones.
    """
    prepare(spark)
    base = out or run_dir(spark, "driver_shifts")
    events = complete_events(_stream(spark, root, max_files_per_trigger)).select("offset", "id", "id_driver", "id_passenger", "event_time", "tour_value")
    sinks.run_to_end(events, sinks.batch_append_sink(f"{base}/events"), f"{base}/checkpoint")
    return ops.driver_shifts(sinks.read_batches(spark, f"{base}/events", events.schema), pause_minutes)


RELAY_FIELDS = ["id", "event_date", "tour_value", "id_driver", "id_passenger", "location"]


def payment_relay_to_topic(spark: SparkSession, root: str | DataFrame, topic_root: str | None = None, topic: str = "payments_out",
                           checkpoint: str | None = None, kafka_servers: str | None = None) -> DataFrame:
    """Relay every payment message to another topic as JSON keyed by its event id, nothing filtered."""
    prepare(spark)
    base = run_dir(spark, "payment_relay_to_topic")
    topic_root = topic_root or f"{base}/topics"
    checkpoint = checkpoint or f"{base}/checkpoint"
    msgs = topics.as_messages(_stream(spark, root), key="id", value_cols=RELAY_FIELDS)
    sink = topics.kafka_sink(kafka_servers, topic) if kafka_servers else topics.folder_topic_sink(topic_root, topic)
    sinks.run_to_end(msgs, sink, checkpoint)
    return topics.read_topic_messages(spark, topic_root, topic, kafka_servers)


def payment_topic_replay(spark: SparkSession, root: str, starting_offsets: dict[int, int] | None = None,
                         subscribe: list[str] | None = None, pattern: str | None = None, out: str | None = None,
                         kafka_servers: str | None = None) -> DataFrame:
    """Re-read the payment topic from per-partition starting offsets (earliest when not given).

    Subscribes by topic name, list or glob pattern: on a broker with
    ``kafka_servers``, else to the folder topics under ``root`` (the payment
    table is the topic ``payment_events``). The stream's checkpoint makes a
    restart resume after the last processed offset.
    """
    prepare(spark)
    base = out or run_dir(spark, "payment_topic_replay")
    subscribed = subscribe or ([] if pattern else ["payment_events"])
    if kafka_servers:
        if starting_offsets and pattern:
            raise ValueError("starting offsets on a broker need topic names, not a pattern")
        offsets = ({t: {str(p): o for p, o in starting_offsets.items()} for t in subscribed} if starting_offsets
                   else "earliest")
        s = topics.kafka_stream(spark, kafka_servers, subscribed, pattern, offsets)
    else:
        s = topics.read_folder_topics(spark, root, subscribed, pattern, starting_offsets, stream=True)
    s = s.select("partition", "offset", "publish_time", F.col("value").cast("string").alias("value"))
    sinks.run_to_end(s, sinks.batch_append_sink(f"{base}/messages"), f"{base}/checkpoint")
    return sinks.read_batches(spark, f"{base}/messages", s.schema)


EVENT_LOG_SCHEMA = T.StructType([
    T.StructField("offset", T.LongType()), T.StructField("message", T.StringType()),
    T.StructField("fields", T.MapType(T.StringType(), T.StringType())),
    T.StructField("source_type", T.StringType()), T.StructField("ingest_time", T.TimestampType()),
])


def clean_event_log(lines: DataFrame, source_type: str = "taxi_event") -> DataFrame:
    """Drop blank lines, expand each JSON object into a text map, tag the source and stamp the ingest time."""
    kept = lines.where(~F.col("value").rlike(r"^\s*$"))
    return kept.select(
        "offset", F.col("value").alias("message"),
        F.from_json("value", "map<string,string>").alias("fields"),
        F.lit(source_type).alias("source_type"), F.current_timestamp().alias("ingest_time"))


def event_log_clean(spark: SparkSession, root: str | DataFrame, index: str = "taxi_event", out: str | None = None) -> DataFrame:
    """Clean the payment log and append the documents to a search index in bulk format; returns the indexed documents."""
    prepare(spark)
    base = out or run_dir(spark, "event_log_clean")
    docs = clean_event_log(_messages(spark, root))
    sinks.run_to_end(docs, bulk_index_sink(f"{base}/index", index, id_col="offset"), f"{base}/checkpoint")
    return read_bulk_documents(spark, f"{base}/index", EVENT_LOG_SCHEMA)


def profile_batch(batch: DataFrame, batch_id: int) -> DataFrame:
    """One report row for a micro-batch of raw JSON lines: its id, row count and inferred schema."""
    parsed = batch.select(F.try_parse_json("value").alias("v"))
    return parsed.agg(
        F.lit(batch_id).cast("long").alias("batch_id"),
        F.count(F.lit(1)).alias("rows"),
        F.count("v").alias("event_count"),
        F.schema_of_variant_agg("v").alias("schema"))


def payment_event_profile(spark: SparkSession, root: str | DataFrame, every: str = "3 seconds", out: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Per micro-batch of raw payment lines: infer the JSON schema and report the row count.

    On a live source the trigger fires every ``every``; over a finished
    input the query processes what is there and stops.
    """
    prepare(spark)
    base = out or run_dir(spark, "payment_event_profile")
    lines = _messages(spark, root, max_files_per_trigger).select("value")

    def report(batch: DataFrame, batch_id: int) -> None:
        profile_batch(batch, batch_id).write.mode("overwrite").parquet(f"{base}/report/trigger={batch_id}")

    q = (lines.writeStream.option("checkpointLocation", f"{base}/checkpoint").foreachBatch(report)
         .trigger(processingTime=every).start())
    q.processAllAvailable()
    q.stop()
    return spark.read.parquet(f"{base}/report").select("batch_id", "rows", "event_count", "schema")


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Text lines read as a TCP client (the server is outside this library)."""
    return spark.readStream.format("socket").option("host", host).option("port", port).load()


def event_counts(lines: DataFrame) -> DataFrame:
    """Per-driver and per-event message counts of raw payment lines, unfiltered, as one table.

    ``key_kind`` is ``id_driver`` or ``id``; a line without that field
    counts in the NULL key of its kind.
    """
    e = decode_payments(lines.select("value"))
    kinds = F.explode(F.array(
        F.struct(F.lit("id_driver").alias("key_kind"), F.col("id_driver").alias("key")),
        F.struct(F.lit("id").alias("key_kind"), F.col("id").alias("key"))))
    return e.select(kinds.alias("k")).groupBy("k.key_kind", "k.key").agg(F.count(F.lit(1)).alias("event_count"))


def socket_event_counts(spark: SparkSession, root: str | DataFrame, out: str | None = None) -> DataFrame:
    """Running per-driver and per-event counts of payment lines, here streamed from the payment table.

    ``start_socket_event_counts`` runs the same counts on lines from a TCP
    text server.
    """
    prepare(spark)
    base = out or run_dir(spark, "socket_event_counts")
    lines = _messages(spark, root).select("value")
    sinks.run_to_end(event_counts(lines), sinks.snapshot_sink(f"{base}/result"), f"{base}/checkpoint", mode="complete")
    return spark.read.parquet(f"{base}/result")


def start_socket_event_counts(spark: SparkSession, host: str, port: int, out: str, every: str = "3 seconds"):
    """Start the counts over a TCP text source; the whole result replaces ``out/result`` on every trigger."""
    prepare(spark)
    return sinks.run(event_counts(socket_lines(spark, host, port)), sinks.snapshot_sink(f"{out}/result"),
                     f"{out}/checkpoint", mode="complete", processing_time=every)


def _json_field(v: str, field: str, kinds: tuple[str, ...], cast: str) -> str:
    allowed = ", ".join(f"'{k}'" for k in kinds)
    return f"CASE WHEN json_type({v}, '$.{field}') IN ({allowed}) THEN CAST(json_extract({v}, '$.{field}') AS {cast}) END"


_INT = ("BIGINT", "UBIGINT")
_NUM = ("BIGINT", "UBIGINT", "DOUBLE")

PAYMENT_EVENT_DECODE_SQL = f"""
WITH j AS (
  SELECT "offset", "partition", CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS v
  FROM payment_events
)
SELECT "offset", "partition",
       {_json_field("v", "id", _INT, "BIGINT")} AS id,
       make_timestamp({_json_field("v", "event_date", _INT, "BIGINT")} * 1000) AS event_time,
       {_json_field("v", "tour_value", _NUM, "DOUBLE")} AS tour_value,
       {_json_field("v", "id_driver", _INT, "BIGINT")} AS id_driver,
       {_json_field("v", "id_passenger", _INT, "BIGINT")} AS id_passenger,
       CASE WHEN json_type(v, '$.location') = 'ARRAY'
             AND list_bool_and([json_type(x) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')
                                FOR x IN json_extract(v, '$.location[*]')])
            THEN CAST(json_extract(v, '$.location') AS DOUBLE[]) END AS location
FROM j
"""

_COMPLETE = ("id IS NOT NULL AND event_time IS NOT NULL AND tour_value IS NOT NULL "
             "AND id_driver IS NOT NULL AND id_passenger IS NOT NULL")

PAYMENT_EVENT_VALIDATE_SQL = f"""
SELECT "offset", id IS NOT NULL AS has_id, event_time IS NOT NULL AS has_event_date, ({_COMPLETE}) AS complete
FROM ({PAYMENT_EVENT_DECODE_SQL})
"""

DRIVER_TRIP_COUNTS_SQL = f"""
SELECT id_driver, COUNT(*) AS trip_count FROM ({PAYMENT_EVENT_DECODE_SQL}) WHERE {_COMPLETE} GROUP BY 1
"""

EVENT_DRIVER_COUNTS_SQL = f"""
SELECT id, id_driver, COUNT(*) AS event_count FROM ({PAYMENT_EVENT_DECODE_SQL}) GROUP BY 1, 2
"""

DRIVER_EVENT_COUNTS_UNFILTERED_SQL = f"""
SELECT id_driver, COUNT(*) AS event_count FROM ({PAYMENT_EVENT_DECODE_SQL}) GROUP BY 1
"""


def _windows_sql(minutes: int) -> str:
    width = minutes * 60_000_000
    return f"""
SELECT *, make_timestamp(epoch_us(event_time) // {width} * {width}) AS window_start,
       make_timestamp(epoch_us(event_time) // {width} * {width} + {width}) AS window_end
FROM ({PAYMENT_EVENT_DECODE_SQL}) WHERE {_COMPLETE}
"""


DRIVER_WINDOW_COUNTS_SQL = f"""
SELECT id_driver, window_start, window_end, COUNT(*) AS trip_count FROM ({_windows_sql(3)}) GROUP BY 1, 2, 3
"""

LATE_PAYMENTS_SQL = f"""
SELECT * FROM (
  SELECT "offset", id_driver, event_time, window_start, tour_value, epoch_ms(reached) - 60000 - epoch_ms(window_end) AS late_ms FROM (
    SELECT *, MAX(event_time) OVER (ORDER BY publish_time, "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached
    FROM ({_windows_sql(3)}) JOIN (SELECT "offset", publish_time FROM payment_events) USING ("offset")))
WHERE late_ms >= 0
"""

ORDERS_BY_WINDOW_SQL = f"""
SELECT window_start, window_end, COUNT(*) AS orders FROM ({_windows_sql(3)}) GROUP BY 1, 2
"""

LATEST_TOP_DRIVER_SQL = f"""
SELECT window_start, window_end, id_driver, trip_count FROM ({DRIVER_WINDOW_COUNTS_SQL})
ORDER BY window_start DESC, trip_count DESC, id_driver LIMIT 1
"""

DRIVER_EARNINGS_PER_MINUTE_SQL = f"""
SELECT id_driver, window_start, window_end, SUM(tour_value) AS tour_total, COUNT(*) AS tours
FROM ({_windows_sql(1)}) GROUP BY 1, 2, 3
"""

TOP_DRIVERS_BY_AREA_SQL = f"""
SELECT area, CAST(rank AS INTEGER) AS rank, id_driver, orders FROM (
  SELECT area, id_driver, orders, row_number() OVER (PARTITION BY area ORDER BY orders DESC, id_driver) AS rank
  FROM (SELECT {geohash_sql("location[2]", "location[1]", 7)} AS area, id_driver, COUNT(*) AS orders
        FROM ({PAYMENT_EVENT_DECODE_SQL})
        WHERE {_COMPLETE} AND len(location) = 2 AND location[1] IS NOT NULL AND location[2] IS NOT NULL
        GROUP BY 1, 2))
WHERE rank <= 3
"""

DRIVER_SHIFTS_SQL = f"""
WITH tours AS (
  SELECT * FROM ({PAYMENT_EVENT_DECODE_SQL}) WHERE {_COMPLETE}
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY "offset") = 1
), paused AS (
  SELECT *, COALESCE(event_time - lag(event_time) OVER (PARTITION BY id_driver ORDER BY event_time, id) > INTERVAL 60 MINUTE, TRUE) AS begins
  FROM tours
), shifts AS (
  SELECT *, SUM(begins::INTEGER) OVER (PARTITION BY id_driver ORDER BY event_time, id) AS shift FROM paused
)
SELECT id_driver, MIN(event_time) AS shift_start, MAX(event_time) AS shift_end, COUNT(*) AS tours, SUM(tour_value) AS earnings
FROM shifts GROUP BY id_driver, shift
"""

PAYMENT_TOPIC_REPLAY_SQL = 'SELECT "partition", "offset", publish_time, value FROM payment_events'
