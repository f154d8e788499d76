"""Driver and order activity over decoded payment events; every function works on batch or streaming input."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabflow.functions import geo
from cabflow.functions.messages import complete_events


def running_counts(events: DataFrame, keys: list[str], name: str = "event_count") -> DataFrame:
    """Counts per key with nothing filtered: NULL keys form their own groups."""
    return events.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def driver_leaderboard(events: DataFrame) -> DataFrame:
    """Complete events per driver."""
    return complete_events(events).groupBy("id_driver").agg(F.count(F.lit(1)).alias("trip_count"))


def _flat_window(df: DataFrame) -> DataFrame:
    return df.withColumns({"window_start": F.col("window.start"), "window_end": F.col("window.end")}).drop("window")


def driver_window_counts(events: DataFrame, size: str = "3 minutes", lateness: str | None = None) -> DataFrame:
    """Complete events per driver in tumbling event-time windows.

    Without ``lateness`` every event counts however late it is and window
    state is kept for good; with it, the watermark trails the latest event
    time by ``lateness`` and closed windows can be emitted and evicted.
    """
    e = complete_events(events)
    if lateness:
        e = e.withWatermark("event_time", lateness)
    g = e.groupBy("id_driver", F.window("event_time", size)).agg(F.count(F.lit(1)).alias("trip_count"))
    return _flat_window(g).select("id_driver", "window_start", "window_end", "trip_count")


def orders_by_window(events: DataFrame, size: str = "3 minutes") -> DataFrame:
    """Complete events per tumbling window over all drivers."""
    g = complete_events(events).groupBy(F.window("event_time", size)).agg(F.count(F.lit(1)).alias("orders"))
    return _flat_window(g).select("window_start", "window_end", "orders")


def driver_earnings(events: DataFrame, size: str = "1 minute") -> DataFrame:
    """Tour value and number of tours per driver per tumbling window."""
    g = (complete_events(events).groupBy("id_driver", F.window("event_time", size))
         .agg(F.sum("tour_value").alias("tour_total"), F.count(F.lit(1)).alias("tours")))
    return _flat_window(g).select("id_driver", "window_start", "window_end", "tour_total", "tours")


def latest_top_driver(window_counts: DataFrame) -> DataFrame:
    """The leading driver of the most recent window (ties to the smallest driver id); global top-1."""
    return (window_counts.orderBy(F.desc("window_start"), F.desc("trip_count"), F.asc("id_driver")).limit(1)
            .select("window_start", "window_end", "id_driver", "trip_count"))


def area_orders(events: DataFrame, precision: int = 7) -> DataFrame:
    """Geo-tagged complete events per geohash area and driver."""
    e = complete_events(events).where(
        (F.size("location") == 2) & F.col("location")[0].isNotNull() & F.col("location")[1].isNotNull())
    e = e.withColumns({"_lat": F.col("location")[1], "_lon": F.col("location")[0]})
    e = geo.with_geohash(e, "_lat", "_lon", "area", precision).drop("_lat", "_lon")
    return e.groupBy("area", "id_driver").agg(F.count(F.lit(1)).alias("orders"))


def area_leaders(orders: DataFrame, k: int = 3) -> DataFrame:
    """The k drivers with the most orders in each area, ranked from 1; other columns are kept."""
    w = Window.partitionBy("area").orderBy(F.desc("orders"), F.asc("id_driver"))
    return orders.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)


def top_drivers_by_area(events: DataFrame, k: int = 3, precision: int = 7) -> DataFrame:
    """The k drivers with the most geo-tagged complete events per geohash area.

    Counts are aggregated per (area, driver) first, so the ranking window
    sees one row per driver of an area and Spark limits each area to k rows
    before the shuffle.
    """
    return area_leaders(area_orders(events, precision), k).select("area", "rank", "id_driver", "orders")


def driver_shifts(events: DataFrame, pause_minutes: int = 60) -> DataFrame:
    """Shifts of each driver: tours no more than ``pause_minutes`` apart, with their number and value.

    Complete events with the same id are one tour, told by the one with the
    smallest offset. Tours are first summed per driver and clock interval of
    that length, within which no pause can be long enough to end a shift; so the window
    that finds the pauses sees one row per interval, however busy the driver.
    """
    pause = pause_minutes * 60_000_000
    tours = (complete_events(events).groupBy("id")
             .agg(F.min(F.struct("offset", "id_driver", F.unix_micros("event_time").alias("at"), "tour_value")).alias("t")).select("t.*"))
    busy = tours.groupBy("id_driver", F.floor(F.col("at") / F.lit(pause)).alias("interval")).agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.count(F.lit(1)).alias("tours"), F.sum("tour_value").alias("earnings"))
    in_order = Window.partitionBy("id_driver").orderBy("interval")
    begins = F.coalesce(F.col("first") - F.lag("last").over(in_order) > pause, F.lit(True))
    shifts = busy.withColumn("begins", begins.cast("int")).withColumn("shift", F.sum("begins").over(in_order))
    return (shifts.groupBy("id_driver", "shift")
            .agg(F.timestamp_micros(F.min("first")).alias("shift_start"), F.timestamp_micros(F.max("last")).alias("shift_end"),
                 F.sum("tours").alias("tours"), F.sum("earnings").alias("earnings")).drop("shift"))


def with_bounds(events: DataFrame, latest: int | None = None, lateness: str = "60 seconds", slice_size: str = "10 seconds") -> DataFrame:
    """Add ``bound``: the latest event time of all events before this one, less ``lateness``; NULL for the first.

    Events are in the order of ``publish_time`` and ``offset``; ``latest`` is
    the latest event time before them all, in microseconds. They are ordered within slices of
    publishing time only, and each slice starts from the latest time of those
    before it, so no task sees all events.
    """
    sliced = events.withColumn("slice", F.window("publish_time", slice_size)["start"])
    before = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = (sliced.groupBy("slice").agg(F.max("event_time").alias("latest"))
              .select(F.col("slice").alias("of"), F.greatest(F.max("latest").over(before), F.timestamp_micros(F.lit(latest).cast("long"))).alias("latest_before")))
    within = Window.partitionBy("slice").orderBy("publish_time", "offset").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.greatest("latest_before", F.max("event_time").over(within))
    return (sliced.join(slices, F.col("slice").eqNullSafe(F.col("of")))
            .withColumn("bound", reached - F.expr(f"INTERVAL {lateness}")).drop("slice", "of", "latest_before"))
