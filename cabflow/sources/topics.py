"""Message topics: Kafka when a broker is given, otherwise a folder of Parquet message files.

A folder topic stores rows ``(partition, publish_time, key, value)``, one
sub-folder per topic, so the same jobs run on a cluster with a broker and on a
single machine without one. Messages copied from a broker have an ``offset`` too.
"""

from __future__ import annotations

import fnmatch
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow import fs

MESSAGE_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("publish_time", T.TimestampType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
])


def kafka_stream(spark: SparkSession, servers: str, topics: list[str] | None = None, pattern: str | None = None,
                 starting_offsets: dict | str = "earliest") -> DataFrame:
    """Subscribe to a topic list or pattern on a broker; key and value as text. Needs the Kafka connector."""
    r = spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
    r = r.option("subscribePattern", pattern) if pattern else r.option("subscribe", ",".join(topics or []))
    offsets = starting_offsets if isinstance(starting_offsets, str) else json.dumps(starting_offsets)
    return r.option("startingOffsets", offsets).load().select(
        "topic", "partition", "offset", F.col("timestamp").alias("publish_time"),
        F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))


def topic_names(spark: SparkSession, root: str, topics: list[str] | None = None, pattern: str | None = None) -> list[str]:
    """Folder topics chosen by a name list or a glob pattern.

    A topic is a sub-folder of ``root`` or a Parquet table ``<name>.parquet``
    in it; either way its name is the part before ``.parquet``.
    """
    names = {n[: -len(".parquet")] if n.endswith(".parquet") else n: n for n in fs.list_entries(spark, root)}
    if pattern:
        return sorted(n for n in names if fnmatch.fnmatch(n, pattern))
    wanted = set(topics or [])
    return sorted(n for n in names if n in wanted)


def _topic_location(spark: SparkSession, root: str, name: str) -> str:
    for candidate in (f"{root}/{name}", f"{root}/{name}.parquet"):
        if fs.exists(spark, candidate):
            return candidate
    raise FileNotFoundError(f"topic {name} under {root}")


def _read_topic(spark: SparkSession, path: str, stream: bool) -> DataFrame:
    if not stream:
        return spark.read.schema(MESSAGE_SCHEMA).parquet(path)
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if fs.is_dir(spark, path):
        return reader.parquet(path)
    parent, name = path.rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(parent)


def read_folder_topics(spark: SparkSession, root: str, topics: list[str] | None = None, pattern: str | None = None,
                       starting_offsets: dict[int, int] | None = None, stream: bool = False) -> DataFrame:
    """Messages of the chosen folder topics from per-partition starting offsets (earliest when absent).

    A partition with a starting offset gives no messages that lack one.

    As a stream, the file source's checkpoint remembers what was read, so a
    restart resumes after the last processed message.
    """
    names = topic_names(spark, root, topics, pattern)
    if not names:
        raise ValueError(f"no topic under {root} matches {topics or pattern}")
    parts = [_read_topic(spark, _topic_location(spark, root, n), stream).withColumn("topic", F.lit(n)) for n in names]
    df = parts[0]
    for p in parts[1:]:
        df = df.unionByName(p)
    if starting_offsets:
        cond = F.lit(True)
        for part, start in starting_offsets.items():
            cond = cond & ~((F.col("partition") == F.lit(int(part))) & (F.col("offset") < F.lit(int(start))))
        df = df.where(cond)
    return df


def as_messages(df: DataFrame, key: str | None, value_cols: list[str] | None = None,
                timestamp_format: str | None = None) -> DataFrame:
    """Rows as ``(key, value)``: the key column as text (or NULL) and the other columns as a JSON object.

    NULL fields are left out of the JSON object.
    """
    cols = value_cols or [c for c in df.columns]
    opts = {"timestampFormat": timestamp_format} if timestamp_format else {}
    value = F.to_json(F.struct(*[F.col(c) for c in cols]), opts)
    k = F.col(key).cast("string") if key else F.lit(None).cast("string")
    return df.select(k.alias("key"), value.alias("value"))


def folder_topic_sink(root: str, topic: str, partitions: int = 3):
    """Micro-batch sink that publishes ``(key, value)`` rows to a folder topic.

    A keyed message goes to partition ``hash(key) mod partitions``, so one
    key always lands on one partition; unkeyed messages spread by a hash of
    the value. Batch ``n`` replaces its own files on replay.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        part = F.when(F.col("key").isNotNull(), F.pmod(F.hash("key"), F.lit(partitions))) \
            .otherwise(F.pmod(F.hash("value"), F.lit(partitions)))
        out = batch.select(
            part.cast("int").alias("partition"), F.current_timestamp().alias("publish_time"), "key", "value")
        out.write.mode("overwrite").parquet(f"{root}/{topic}/batch_id={batch_id}")
    return write


def kafka_sink(servers: str, topic: str):
    """Micro-batch sink publishing ``(key, value)`` rows to a broker topic. Needs the Kafka connector."""
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.select("key", "value").write.format("kafka").option("kafka.bootstrap.servers", servers)
         .option("topic", topic).save())
    return write


def read_topic_messages(spark: SparkSession, root: str, topic: str, kafka_servers: str | None = None) -> DataFrame:
    """All ``(key, value)`` messages of a topic, on the broker if one is given, else in its folder."""
    if kafka_servers:
        stored = spark.read.format("kafka").option("kafka.bootstrap.servers", kafka_servers).option("subscribe", topic).load()
        return stored.select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))
    path = f"{root}/{topic}"
    if not fs.exists(spark, path):
        return spark.createDataFrame([], "key string, value string")
    return spark.read.parquet(path).select("key", "value")
