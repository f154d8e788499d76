"""Driver window counts that lose no payment: windows close for good, and what comes after goes to a table of its own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.functions.messages import complete_events, decode_payments
from cabflow.operators.drivers import with_bounds
from cabflow.session import prepare, run_dir
from cabflow.sources.store import Store
from cabflow.sources.tables import stream_table
from cabflow.streaming import sinks

LATE_SCHEMA = "offset bigint, id_driver bigint, event_time timestamp, window_start timestamp, tour_value double, late_ms bigint"
JUDGED_SCHEMA = f"{LATE_SCHEMA}, late boolean"
LATE_COLUMNS = ["offset", "id_driver", "event_time", "window_start", "tour_value", "late_ms"]
WINDOW_SCHEMA = "id_driver bigint, window_start timestamp, window_end timestamp, trip_count bigint"
OPEN_SCHEMA = f"{WINDOW_SCHEMA}, at string"
CLOCK_SCHEMA = "latest bigint, at string"


def lateness_sink(base: str, size: str = "3 minutes", lateness: str = "60 seconds") -> sinks.BatchFn:
    """Deal each micro-batch of complete events into late ones, closed windows and windows still open.

    An event's bound is the latest event time before it, less ``lateness``,
    over all batches; it is late if its window ends at or before that. So it
    does not matter how the stream is cut into batches. Late events and closed
    windows go to folders named by the batch; the open windows and the latest
    event time are committed last, and a batch that is replayed starts from
    those of the batch before.
    """
    late_sink, closed_sink = (sinks.batch_append_sink(f"{base}/{name}") for name in ("late", "closed"))
    stores: dict[int, Store] = {}

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        store = stores.setdefault(0, Store(spark, f"{base}/state"))
        if batch_id <= store.last_commit():
            return
        clock = store.read("clock", CLOCK_SCHEMA).agg(F.max("latest")).first()[0]
        start = F.window("event_time", size)["start"]
        end = start + F.expr(f"INTERVAL {size}")
        late_ms = F.unix_millis("bound") - F.unix_millis(end)
        judged = with_bounds(batch, clock, lateness).select(
            "offset", "id_driver", "event_time", start.alias("window_start"), "tour_value", late_ms.alias("late_ms"),
            F.coalesce(F.col("bound") >= end, F.lit(False)).alias("late"))
        events = store.write("events", judged, ["late"])
        judged = store.read_written("events", JUDGED_SCHEMA, events)
        late_sink(judged.where("late").select(LATE_COLUMNS), batch_id)

        newest = judged.agg(F.max(F.unix_micros("event_time"))).first()[0]
        clock = max((t for t in (clock, newest) if t is not None), default=None)
        new_clock = store.write("clock", spark.createDataFrame([(clock, "now")], CLOCK_SCHEMA), ["at"])
        counted = (judged.where("not late").groupBy("id_driver", "window_start").agg(F.count(F.lit(1)).alias("trip_count"))
                   .withColumn("window_end", F.col("window_start") + F.expr(f"INTERVAL {size}")))
        open_before = store.read("open", OPEN_SCHEMA).drop("at")
        windows = (open_before.unionByName(counted).groupBy("id_driver", "window_start", "window_end").agg(F.sum("trip_count").alias("trip_count")))
        is_closed = F.coalesce(F.col("window_end") <= F.timestamp_micros(F.lit(clock).cast("long")) - F.expr(f"INTERVAL {lateness}"), F.lit(False))
        closed_sink(windows.where(is_closed), batch_id)
        still_open = store.write("open", windows.where(~is_closed).withColumn("at", F.lit("now")), ["at"])
        store.commit({"clock": (new_clock, []), "open": (still_open, ["at=now"]), "events": (events, ["late=true", "late=false"])}, batch_id)
    return write


def late_payments(spark: SparkSession, root: str | DataFrame, out: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Complete payment events that came after their three-minute window was closed, and by how much.

    Takes a stream of messages in place of the tables' root. ``out/closed``
    holds the counts of closed windows per driver, each written once.
    """
    prepare(spark)
    base = out or run_dir(spark, "late_payments")
    messages = root if isinstance(root, DataFrame) else stream_table(spark, root, "payment_events", max_files_per_trigger)
    events = complete_events(decode_payments(messages, keep=("offset", "publish_time")))
    sinks.run_to_end(events, lateness_sink(base), f"{base}/checkpoint")
    return sinks.read_batches(spark, f"{base}/late", LATE_SCHEMA)


def closed_windows(spark: SparkSession, out: str) -> DataFrame:
    """Counts per driver and closed window of a run of ``late_payments``, without the late events."""
    return sinks.read_batches(spark, f"{out}/closed", WINDOW_SCHEMA)


def open_windows(spark: SparkSession, out: str) -> DataFrame:
    """Counts so far of the windows that a run of ``late_payments`` left open."""
    return Store(spark, f"{out}/state").read("open", OPEN_SCHEMA).drop("at")
