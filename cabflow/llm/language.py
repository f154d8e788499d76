"""Language of whole texts by a string kernel.

Two texts are as alike as the character n-grams of length 1 to 4 that both hold: a blended-spectrum presence kernel,
scaled by the number of n-grams in each. The kernel is approximated from landmark texts (Nystroem) and one ridge
regression per language tells it from the rest. Texts are turned into rows of n-gram presence, a block at a time, and
scored by matrix products.

Each n-gram is hashed to one of ``FEATURES`` columns. A long text would fill them all and look like any other, so a text
is taken in consecutive pieces, and its row is the mean of theirs, weighted by length. A text that is null or has no letter has no language
(``und``, score 0).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabflow.sources.tables import read_table

UNKNOWN = "und"
FEATURES = 1 << 14
LONGEST_GRAM = 4
#: Characters in a piece of a text.
PIECE = 1 << 12
LANDMARKS = 384
RIDGE = 0.1
#: Labelled texts from which the model is fitted at most, shared out among all languages, and the longest that is taken.
#: They bound the driver's memory; the landmarks are drawn from these texts too.
FITTED_TEXTS = 2000
LONGEST_FITTED = 200_000
MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], "u4")


class Model(NamedTuple):
    """``weights`` turns n-gram presence into one value per language; the landmarks' products are folded into it."""

    languages: list[str]
    weights: np.ndarray


def presence(texts: list[str]) -> np.ndarray:
    """One row per text: which n-grams of the lower-cased text occur."""
    rows = np.zeros((len(texts), FEATURES), "f4")
    for row, text in zip(rows, texts):
        codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), "<u4")
        for start in range(0, len(codes), 1 << 20):
            part = codes[start:start + (1 << 20) + LONGEST_GRAM]
            mixed = np.zeros(len(part), "u4")
            for n in range(min(LONGEST_GRAM, len(part))):
                mixed = (mixed[:len(part) - n] ^ part[n:]) * MULTIPLIERS[n]
                row[(mixed ^ (mixed >> np.uint32(15))) % np.uint32(FEATURES)] = 1
    return rows


def text_rows(texts: list[str]) -> np.ndarray:
    """One row per text: the mean of the scaled rows of its pieces."""
    rows = np.zeros((len(texts), FEATURES), "f4")
    for row, text in zip(rows, texts):
        for start in range(0, max(len(text), 1), PIECE):
            share = min(PIECE, len(text) - start) / len(text) if text else 1
            # n-grams across the border count with the piece in which they start
            piece = presence([text[start:start + PIECE + LONGEST_GRAM - 1]])[0]
            piece *= share / np.sqrt(piece.sum())
            row += piece
    return rows


def fit(texts: list[str], labels: list[str]) -> Model:
    """Ridge regressions over the Nystroem features of all ``texts``, with every so-manieth text as a landmark."""
    languages = sorted(set(labels))
    if not languages:
        return Model([], np.zeros((FEATURES, 0), "f4"))
    kernel_rows = text_rows(texts)
    landmarks = kernel_rows[np.unique(np.linspace(0, len(texts) - 1, LANDMARKS).astype(int))]
    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype("f8"))
    sure = values > 1e-6 * values[-1]
    whiten = vectors[:, sure] / np.sqrt(values[sure])
    mapped = (kernel_rows @ landmarks.T) @ whiten
    targets = np.where(np.array(labels)[:, None] == np.array(languages), 1.0, -1.0)
    share = np.where(targets > 0, 1 / np.maximum(1, (targets > 0).sum(0)), 1 / np.maximum(1, (targets < 0).sum(0)))
    solved = [np.linalg.solve((mapped * s[:, None]).T @ mapped + RIDGE / len(texts) * np.eye(mapped.shape[1]), mapped.T @ (s * t))
              for s, t in zip(share.T, targets.T)]
    return Model(languages, (landmarks.T @ (whiten @ np.array(solved).T)).astype("f4"))


def predict(model: Model, texts: list[str]) -> tuple[list[str], np.ndarray]:
    """Best language of each text and its regression value, moved from -1..1 to 0..1."""
    if not model.languages:
        return [UNKNOWN] * len(texts), np.zeros(len(texts))
    values = text_rows(texts) @ model.weights
    best = values.argmax(1)
    return [model.languages[i] for i in best], np.clip((values.max(1).astype("f8") + 1) / 2, 0, 1)


def has_letter(text: Column) -> Column:
    return F.coalesce(F.regexp_like(text, F.lit(r"\p{L}")), F.lit(False))


def fit_languages(docs: DataFrame, n_texts: int = FITTED_TEXTS) -> Model:
    """Fit on at most ``n_texts`` texts, as many of each ``lang``, picked by a hash of their id.

    If there are more labels than ``n_texts``, the most frequent ones get a text each. Ids are picked from ids and labels
    alone; only the picked texts go to the driver, one for each id. Texts that have no letter or are longer than
    ``LONGEST_FITTED`` characters teach nothing.
    """
    labelled = docs.where("lang is not null and doc_id is not null")
    most = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(n_texts)
    per_language = max(1, n_texts // max(1, most.count()))
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    # hashes are uniform, so the smallest ones of a language lie below a bound known from its count, and few are ranked
    below = F.least(2.0 * per_language / F.col("count"), F.lit(1.0)) * 2.0**64 - 2.0**63
    picked = (labelled.select("doc_id", "lang").join(F.broadcast(most), "lang")
              .where(F.xxhash64("doc_id").cast("double") <= below).select("doc_id", "lang")
              .withColumn("n", F.row_number().over(by_hash)).where(F.col("n") <= per_language).select("doc_id").distinct())
    rows = (labelled.where(has_letter(F.col("text")) & (F.length("text") <= LONGEST_FITTED)).join(F.broadcast(picked), "doc_id", "left_semi")
            .groupBy(F.xxhash64("doc_id").alias("hash"), "doc_id").agg(F.min(F.struct("lang", "text")).alias("row")).collect())
    rows = [r["row"] for r in sorted(rows, key=lambda r: (r["hash"], r["doc_id"]))]
    return fit([r["text"] for r in rows], [r["lang"] for r in rows])


def with_language(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``; columns of these names are replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def tell(texts):
        import pandas as pd

        found = [predict(shared.value, texts[i:i + 256].tolist()) for i in range(0, len(texts), 256)]
        return pd.DataFrame({"lang_pred": [x for names, _ in found for x in names],
                             "score": np.concatenate([s for _, s in found]) if found else np.zeros(0)})

    lettered = has_letter(F.col("text"))
    told = tell(F.coalesce("text", F.lit("")))
    return (docs.drop("lang_pred", "score").withColumn("told", told)
            .withColumns({"lang_pred": F.when(lettered, F.col("told.lang_pred")).otherwise(UNKNOWN),
                          "score": F.when(lettered, F.col("told.score")).otherwise(0.0)}).drop("told"))


def held_out(doc_id: Column) -> Column:
    """A third of all documents, chosen by id, from which nothing is learned."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def predicted_languages(spark: SparkSession, tables_root: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, tables_root, "documents").withColumn("held_out", held_out(F.col("doc_id")))
    model = fit_languages(docs.where("not held_out"))
    return with_language(docs.select("doc_id", "text", "held_out"), model).select("doc_id", "held_out", "lang_pred", "score")
