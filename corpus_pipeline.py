"""From raw documents to packed training sequences: language, near-duplicates, source mix, packing.

Every stage takes ``(spark, docs, sf_dir)`` and all documents that the stage before it kept. It returns those it keeps,
with their columns unchanged; the last one returns the places of the documents in training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.llm import language, packing, simhash, source_mix
from cabflow.session import run_dir
from cabflow.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a language, which are null or hold no letter."""
    model = language.fit_languages(docs)
    if not model.languages:  # no labels to learn from
        return docs.where(language.has_letter(F.col("text")))
    told = language.with_language(docs.select(F.struct("*").alias("row"), "text"), model)
    return told.where(F.col("lang_pred") != language.UNKNOWN).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates.

    Rows that repeat a ``doc_id`` stay or go together; rows without one stay.
    """
    groups = simhash.near_duplicate_groups(docs, shingle_words=4)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents so that sources near their target weights; a document may be left out or come twice."""
    return source_mix.take_mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document, copies included, in training sequences measured in words."""
    return packing.pack(docs, source_mix.word_count(F.col("text")))


STAGES = [
    ("language ID", keep_known_languages),
    ("SimHash near-dedup", drop_near_duplicates),
    ("mixing sources to target weights", mix_to_weights),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each written as Parquet and read again by the next."""
    out = run_dir(spark, "corpus_pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for n, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{out}/{n}")
        docs = spark.read.parquet(f"{out}/{n}")
    return docs
