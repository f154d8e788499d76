"""Trip history that grows load by load: every different trip once, and pickup demand that follows corrected days."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow.operators import hotspots
from cabflow.session import prepare, run_dir
from cabflow.sources.store import Store, partition
from cabflow.sources.tables import TRIP_COLUMNS, read_table

TRIP_NAMES = [name for name, _ in TRIP_COLUMNS]
ARCHIVE_SCHEMA = T.StructType([*[T.StructField(*c) for c in TRIP_COLUMNS], T.StructField("mark1", T.LongType()), T.StructField("mark2", T.LongType()),
                               T.StructField("month", T.StringType()), T.StructField("load", T.IntegerType())])
SPOT = ["block_x", "block_y", "time_slot", "sub_x", "sub_y"]
DAYS_SCHEMA = ", ".join([*[f"{c} int" for c in SPOT], "passengers bigint", "day string"])
DEMAND_SCHEMA = ", ".join([*[f"{c} int" for c in SPOT], "passengers bigint", "part int"])
DEMAND_PARTS = 32


def with_marks(trips: DataFrame) -> DataFrame:
    """Add two 64-bit fingerprints of the whole row; which columns are NULL is part of both."""
    nulls = reduce(lambda a, b: a.bitwiseOR(b), [F.shiftleft(F.col(c).isNull().cast("long"), n) for n, c in enumerate(TRIP_NAMES)])
    return trips.withColumns({"mark1": F.xxhash64(nulls, *TRIP_NAMES), "mark2": F.xxhash64(*TRIP_NAMES[::-1], nulls)})


def add_trips(store: Store, trips: DataFrame, load: int | None = None) -> None:
    """Add the trips that the archive doesn't have yet, each once.

    Rows lie by pickup month and load, with their fingerprints in columns of
    their own. A load reads only these columns, and only of the months it has
    trips of, so its cost does not grow with the archive. A load number that
    is already in is skipped.
    """
    last = store.last_commit()
    if load is not None and load <= last:
        return
    load = last + 1 if load is None else load
    month = F.date_format("pickup_datetime", "yyyy-MM")
    months = {partition(month=r[0]) for r in trips.select(month).distinct().collect()}
    known = [p for p in store.current().get("trips", {}) if p.split("/")[0] in months]
    seen = store.read("trips", ARCHIVE_SCHEMA, known).select("mark1", "mark2")
    fresh = with_marks(trips.select(TRIP_NAMES).distinct()).join(seen, ["mark1", "mark2"], "left_anti")
    rows = fresh.select(*TRIP_NAMES, "mark1", "mark2", month.alias("month"), F.lit(load).alias("load"))
    store.commit({"trips": (store.write("trips", rows.hint("rebalance", "month"), ["month", "load"]), [])}, load)


def archived_trips(store: Store) -> DataFrame:
    return store.read("trips", ARCHIVE_SCHEMA).select(TRIP_NAMES)


def trip_archive(spark: SparkSession, root: str, out: str | None = None, cut: str = "2018-07-01", overlap: str = "1 month") -> DataFrame:
    """Archive all trips in two overlapping loads, as files that are sent month by month overlap; every different trip once.

    The first load has the trips picked up before ``cut``, the second the
    others and those dropped off since ``overlap`` before it once more.
    """
    prepare(spark)
    store = Store(spark, out or run_dir(spark, "trip_archive"))
    trips = read_table(spark, root, "taxi_trips")
    since = F.lit(cut).cast("timestamp")
    early = F.coalesce(F.col("pickup_datetime") < since, F.lit(False))
    add_trips(store, trips.where(early), 0)
    add_trips(store, trips.where(~early | F.coalesce(F.col("dropoff_datetime") >= since - F.expr(f"INTERVAL {overlap}"), F.lit(False))), 1)
    return archived_trips(store)


def _day() -> Column:
    return F.date_format("pickup_datetime", "yyyy-MM-dd")


def replace_days(store: Store, trips: DataFrame, days: list[str] | None = None) -> None:
    """Put the trips of some days in place of what the demand counts of these days so far.

    The sums of each day are kept, so that those of a corrected day can be
    taken away again: neither the trips nor the sums of other days are read.
    ``days`` defaults to those of ``trips``; name them if a day may have lost
    all of its trips. Only the parts of the demand that change are written.
    """
    if days is None:
        days = [r[0] for r in trips.where("pickup_datetime is not null").select(_day()).distinct().collect()]
    sums = hotspots.spot_demand(trips.withColumn("day", _day()).where(F.col("day").isin(days)), ["day"])
    new = store.write("days", sums.hint("rebalance", "day"), ["day"])
    replaced = [partition(day=d) for d in days]
    before = store.read("days", DAYS_SCHEMA, replaced).withColumn("passengers", -F.col("passengers"))
    change = (store.read_written("days", DAYS_SCHEMA, new).unionByName(before).groupBy(*SPOT).agg(F.sum("passengers").alias("passengers"))
              .where("passengers <> 0").withColumn("part", F.pmod(F.xxhash64("block_x", "block_y"), F.lit(DEMAND_PARTS)).cast("int")))
    changes = store.write("changes", change.hint("rebalance", "part"), ["part"])
    total = (store.read("demand", DEMAND_SCHEMA, changes.partitions).unionByName(store.read_written("changes", DEMAND_SCHEMA, changes))
             .groupBy(*SPOT, "part").agg(F.sum("passengers").alias("passengers")).where("passengers <> 0"))
    store.commit({"days": (new, replaced), "demand": (store.write("demand", total.hint("rebalance", "part"), ["part"]), changes.partitions)})


def demand_of(store: Store) -> DataFrame:
    """Passengers per block, slot and sub-block over all days, ready to be ranked."""
    return store.read("demand", DEMAND_SCHEMA).drop("part")


def spot_demand_by_days(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Demand per spot from all days, of which the last one was first counted at noon and again when it was over."""
    prepare(spark)
    store = Store(spark, out or run_dir(spark, "spot_demand_by_days"))
    trips = read_table(spark, root, "taxi_trips")
    last = trips.agg(F.date_format(F.max("pickup_datetime"), "yyyy-MM-dd")).first()[0]
    if last is not None:
        replace_days(store, trips.where(F.col("pickup_datetime") < F.lit(f"{last} 12:00:00").cast("timestamp")))
        replace_days(store, trips, [last])
    return demand_of(store)
