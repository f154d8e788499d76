"""The leading drivers of each area, kept up to date while payments arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.functions.messages import decode_payments
from cabflow.operators import drivers as ops
from cabflow.session import prepare, run_dir
from cabflow.sources.store import Store
from cabflow.sources.tables import stream_table
from cabflow.streaming import sinks

ORDERS_SCHEMA = "area string, id_driver bigint, orders bigint, bucket int"
LEADERS_SCHEMA = "area string, rank int, id_driver bigint, orders bigint, bucket int"


def leaders_sink(path: str, k: int = 3, buckets: int = 64) -> sinks.BatchFn:
    """Add each micro-batch to the orders per area and driver, and rank the drivers of the areas it touched anew.

    Areas lie in ``buckets`` by their hash, and only buckets with new orders
    are read and rewritten. Orders and leaders change in one commit under the
    number of the batch, so readers see both at the same state and a replayed
    batch changes nothing.
    """
    stores: dict[int, Store] = {}

    def write(batch: DataFrame, batch_id: int) -> None:
        store = stores.setdefault(0, Store(batch.sparkSession, path))
        if batch_id <= store.last_commit():
            return
        bucket = F.pmod(F.xxhash64("area"), F.lit(buckets)).cast("int").alias("bucket")
        new = store.write("new_orders", ops.area_orders(batch).select("*", bucket), ["bucket"])
        both = store.read("orders", ORDERS_SCHEMA, new.partitions).unionByName(store.read_written("new_orders", ORDERS_SCHEMA, new))
        summed = both.groupBy("bucket", "area", "id_driver").agg(F.sum("orders").alias("orders"))
        orders = store.write("orders", summed.hint("rebalance", "bucket"), ["bucket"])
        leaders = ops.area_leaders(store.read_written("orders", ORDERS_SCHEMA, orders), k)
        ranked = store.write("leaders", leaders.hint("rebalance", "bucket"), ["bucket"])
        # the new orders are listed as well, so that the store clears them once the next batch is in
        store.commit({"orders": (orders, []), "leaders": (ranked, []), "new_orders": (new, store.current().get("new_orders", {}))}, batch_id)
    return write


def running_area_leaders(spark: SparkSession, root: str | DataFrame, k: int = 3, out: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """The k drivers with the most geo-tagged orders in each area, from a stream of payments that may go on for good.

    Takes a stream of messages in place of the tables' root. A restart with
    the same ``out`` goes on from the stored counts; always use the same ``k`` there.
    """
    prepare(spark)
    base = out or run_dir(spark, "running_area_leaders")
    messages = root if isinstance(root, DataFrame) else stream_table(spark, root, "payment_events", max_files_per_trigger)
    sinks.run_to_end(decode_payments(messages), leaders_sink(f"{base}/areas", k), f"{base}/checkpoint")
    return Store(spark, f"{base}/areas").read("leaders", LEADERS_SCHEMA).drop("bucket")
