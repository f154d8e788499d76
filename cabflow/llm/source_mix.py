"""Mix documents of several sources towards target weights, repeating or thinning each source as needed.

Every document has a fixed hash. A source takes the documents whose hash lies below its threshold once more
than the rest, and the threshold is found from histograms: words are summed by source and hash bucket, the
bucket in which the budget runs out is split into finer buckets, and so on until it holds one hash. No
document is sorted or moved; a run over the same documents takes the same ones, and a larger budget only
adds to them.

A null text has no words. A null source is a source of its own, the last in order. Documents that repeat a
``doc_id`` share a hash and are taken together; those without one are told apart by their text. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabflow.session import run_dir
from cabflow.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
#: Each histogram level splits a bucket into 2 ** LEVEL_BITS finer ones; the levels cover the whole hash.
LEVEL_BITS = 12
HASH_BITS = 60
#: Weights that the sources have in turn, words to take per word there is, and the most that a source is repeated.
WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_REPEATS = 2


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(totals: DataFrame, weights: Sequence[float], share: float, most_repeats: float) -> DataFrame:
    """Words to take from each source: ``(source, source_size)`` gains ``target``.

    Sources in code point order, null last, have the weights in turn. ``share`` times all words are dealt out by
    weight; a source stops at ``most_repeats`` times its size and the others share the excess. Going through the
    sources in the order in which they fill up, the words left per weight left rise while sources fill up and fall
    from then on, so their maximum is what each weight gets in the end. There is one row per source here.
    """
    n = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (n % len(weights) + 1).cast("int"))
    capped = totals.withColumn("weight", weight).withColumn("cap", F.col("source_size") * float(most_repeats))
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    every = Window.partitionBy()
    budget = F.sum("source_size").over(every) * float(share)
    levels = (capped
              .withColumn("left", budget - F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
              .withColumn("weight_left", F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing)))
              .withColumn("level", F.greatest(F.col("left"), F.lit(0.0)) / F.col("weight_left")))
    target = F.least(F.col("cap"), F.max("level").over(every) * F.col("weight"))
    return levels.select("source", "source_size", target.alias("target"))


def _thresholds(sized: DataFrame, targets: DataFrame, folder: str) -> DataFrame:
    """Per source: whole repeats of all its documents, and the hash below which one more is taken."""
    spark = sized.sparkSession
    # where the budget runs out: every hash below `start` is in, `left` words are still to be taken from there on
    state = targets.select(
        "source", "source_size", "target",
        F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("long").alias("whole"),
        F.lit(0).cast("long").alias("start"))
    state = state.withColumn("left", F.col("target") - F.col("whole") * F.col("source_size"))
    for level, shift in enumerate(range(HASH_BITS - LEVEL_BITS, -1, -LEVEL_BITS)):
        state.write.parquet(f"{folder}/level={level}")
        state = spark.read.parquet(f"{folder}/level={level}")
        edge = state.where("left > 0").select(F.col("source").alias("of"), F.shiftright("start", shift + LEVEL_BITS).alias("parent"))
        bucket = F.shiftright("hash", shift)
        histogram = (sized.join(edge, F.col("source").eqNullSafe(F.col("of"))
                                & (F.shiftright("hash", shift + LEVEL_BITS) == F.col("parent")), "left_semi")
                     .groupBy("source", bucket.alias("bucket")).agg(F.sum("size").alias("words")))
        up_to = Window.partitionBy("source").orderBy("bucket")
        # a last bucket holding one hash is taken if that comes nearer to the target
        fits = F.col("upto") - (F.col("words") / 2 if shift == 0 else F.lit(0)) <= F.col("left")
        reached = (histogram.withColumn("upto", F.sum("words").over(up_to))
                   .join(state.select(F.col("source").alias("of"), "left"), F.col("source").eqNullSafe(F.col("of")))
                   .groupBy("source").agg(F.min(F.when(~fits, F.col("bucket"))).alias("over"), F.max("bucket").alias("last"),
                                          F.max(F.when(fits, F.col("upto"))).alias("taken"))
                   # go on in the bucket in which the budget runs out, or behind the last one if all are taken
                   .select(F.col("source").alias("of"), F.coalesce("over", F.col("last") + 1).alias("next"), "taken"))
        first = F.coalesce(F.shiftleft("next", shift), F.col("start"))
        state = (state.join(reached, F.col("source").eqNullSafe(F.col("of")), "left")
                 .select("source", "source_size", "target", "whole", first.alias("start"),
                         (F.col("left") - F.coalesce("taken", F.lit(0))).alias("left")))
    state.write.parquet(f"{folder}/level=end")
    return spark.read.parquet(f"{folder}/level=end")


def _hash(row: str = "") -> Column:
    """Hash of a document's id, or of its text if it has none."""
    doc_id, text = F.col(f"{row}doc_id"), F.col(f"{row}text")
    return F.shiftrightunsigned(F.when(doc_id.isNull(), F.xxhash64(text)).otherwise(F.xxhash64(doc_id)), 64 - HASH_BITS)


def _sized(docs: DataFrame, folder: str) -> DataFrame:
    """Ids, sources, sizes and hashes, kept in ``folder``, so that the text is read once."""
    (docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), _hash().alias("hash"))
     .write.parquet(f"{folder}/sized"))
    return docs.sparkSession.read.parquet(f"{folder}/sized")


def _limits(sized: DataFrame, weights: Sequence[float], share: float, most_repeats: float, folder: str) -> DataFrame:
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    limits = _thresholds(sized, source_targets(totals, weights, share, most_repeats), f"{folder}/thresholds")
    return limits.withColumnRenamed("source", "of")


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, most_repeats: float = MOST_REPEATS,
                folder: str | None = None) -> DataFrame:
    """How often to take each document: doc_id, source, size, source_size, target and ``copies``."""
    folder = folder or run_dir(docs.sparkSession, "source_mix")
    sized = _sized(docs, folder)
    limits = _limits(sized, weights, share, most_repeats, folder)
    copies = F.col("whole") + F.when(F.col("hash") < F.col("start"), 1).otherwise(0)
    return (sized.join(limits, F.col("source").eqNullSafe(F.col("of")))
            .select("doc_id", "source", "size", "source_size", "target", copies.alias("copies")))


def take_mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, most_repeats: float = MOST_REPEATS,
             folder: str | None = None) -> DataFrame:
    """The mixed corpus itself: rows of ``docs`` with all their columns, each as often as the mix takes it.

    Documents meet one row per source, so their texts are not shuffled.
    """
    folder = folder or run_dir(docs.sparkSession, "source_mix")
    limits = _limits(_sized(docs, folder), weights, share, most_repeats, folder)
    copies = (F.col("whole") + F.when(_hash("row.") < F.col("start"), 1).otherwise(0)).cast("int")
    return (docs.select(F.struct("*").alias("row")).join(limits, F.col("row.source").eqNullSafe(F.col("of")))
            .select("row", F.explode(F.array_repeat(F.lit(0), copies))).select("row.*"))


def mixed_documents(spark: SparkSession, tables_root: str) -> DataFrame:
    """Mix all documents so that sources weigh 5, 2, 1 in turn, and report the words taken of each."""
    mix = mix_sources(read_table(spark, tables_root, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
