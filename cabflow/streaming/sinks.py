"""Micro-batch sinks built on ``foreachBatch``; each is safe to replay for the same batch id.

``foreachBatch`` delivers a batch at least once, so every sink here writes
to a location named by the batch id (or replaces a whole snapshot), and a
replayed batch overwrites its own earlier attempt instead of adding rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cabflow import fs
from cabflow.sources.store import Store

BatchFn = Callable[[DataFrame, int], None]


def run(stream: DataFrame, sink: BatchFn, checkpoint: str, mode: str = "append",
        processing_time: str | None = None, name: str | None = None) -> StreamingQuery:
    """Start a query that hands each micro-batch to ``sink``.

    Without ``processing_time`` the query processes all data available now,
    in as many micro-batches as the source limits allow, and stops; with it,
    it keeps running on that trigger.
    """
    w = stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(sink)
    if name:
        w = w.queryName(name)
    w = w.trigger(processingTime=processing_time) if processing_time else w.trigger(availableNow=True)
    return w.start()


def run_to_end(stream: DataFrame, sink: BatchFn, checkpoint: str, mode: str = "append") -> None:
    """Process everything available now and wait; a failure inside the query is raised here."""
    q = run(stream, sink, checkpoint, mode)
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def snapshot_sink(path: str, fmt: str = "parquet") -> BatchFn:
    """Complete-mode sink: every trigger replaces the whole result at ``path``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").format(fmt).save(path)
    return write


def batch_append_sink(path: str, fmt: str = "parquet") -> BatchFn:
    """Append-mode sink: batch ``n`` is written to ``path/batch_id=n``, replacing a replayed attempt."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").format(fmt).save(f"{path}/batch_id={batch_id}")
    return write


def console_sink(rows: int = 5) -> BatchFn:
    """Print the first ``rows`` rows of each batch; only they go to the driver, however large the batch is."""
    def write(batch: DataFrame, batch_id: int) -> None:
        print(f"Batch: {batch_id}")
        batch.show(rows, truncate=True)
    return write


def read_batches(spark: SparkSession, path: str, schema=None, fmt: str = "parquet") -> DataFrame:
    """All rows written by ``batch_append_sink`` (without the batch id column)."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    if not fs.exists(spark, path):
        if schema is None:
            raise FileNotFoundError(path)
        return spark.createDataFrame([], schema)
    df = reader.load(path)
    return df.drop("batch_id") if "batch_id" in df.columns else df


def upsert_sink(path: str, key: list[str], insert_only: list[str], update_cols: list[str], buckets: int = 16) -> BatchFn:
    """Keep one row per key at ``path``, merging each micro-batch of changed rows.

    A key seen for the first time gets all columns; later batches change
    only ``update_cols`` and keep the ``insert_only`` columns from the first
    write. Rows lie in ``buckets`` by the hash of their key. A batch reads and
    rewrites only the buckets that it has keys of, and becomes visible in one
    commit under its own number, so a replayed batch changes nothing.
    """
    stores: dict[int, Store] = {}

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        store = stores.setdefault(0, Store(spark, path))
        if batch_id <= store.last_commit():
            return
        cols = key + insert_only + update_cols
        schema = T.StructType([*[T.StructField(c, batch.schema[c].dataType) for c in cols], T.StructField("bucket", T.IntegerType())])
        # written first: its folders tell which buckets are touched, and the stream's result is computed once
        changes = store.write("changes", batch.select(*cols, F.pmod(F.xxhash64(*key), F.lit(buckets)).cast("int").alias("bucket")), ["bucket"])
        new = F.struct("*").alias("new")
        old = store.read("rows", schema, changes.partitions).select(F.struct("*").alias("old"))
        same = [F.col(f"old.{k}").eqNullSafe(F.col(f"new.{k}")) for k in ("bucket", *key)]
        both = old.join(store.read_written("changes", schema, changes).select(new), same, "full_outer")

        def pick(first: str, other: str, c: str) -> Column:
            return F.when(F.col(first).isNotNull(), F.col(f"{first}.{c}")).otherwise(F.col(f"{other}.{c}")).alias(c)

        merged = both.select(*[pick("old", "new", c) for c in (*key, *insert_only)], *[pick("new", "old", c) for c in (*update_cols, "bucket")])
        rows = store.write("rows", merged.repartition("bucket"), ["bucket"])
        # listed as well, so that the store clears them once the next batch is in
        store.commit({"rows": (rows, []), "changes": (changes, store.current().get("changes", {}))}, batch_id)
    return write


def read_upserted(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All rows kept by ``upsert_sink``, whose columns are those of ``schema``."""
    return Store(spark, path).read("rows", schema)
