"""Quality of whole texts, learned from pairs of which one text is preferred (Bradley-Terry).

A text is described by what its characters look like, not by its words: how often each kind of character follows each
other kind, and how often a word repeats the one before it or one shortly before. A text's strength is a weighted sum of
these, and the probability that it is preferred to another one is the logistic function of the difference in strength. The
weights are fitted to all preferred and rejected labelled texts set against each other. For this they are dealt into groups,
and each step of the fit adds up what all groups say.

The threshold is the strength below which there are as many labelled texts as there are rejected ones. Scores
run from 0 to 1 and are ``ACCEPTED`` at the threshold. A text that is null or only white space scores 0. If labels do not
tell good from bad, every other text scores 0.5.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.session import run_dir
from cabflow.sources.tables import read_table, stored

ACCEPTED = 0.3
#: How many texts of the other label each one is set against.
RIVALS = 8
#: Labelled texts in a group, and how many of them have the rarer label at least; it is dealt to several groups if need be.
GROUP, RARER = 4096, 256
#: Groups in a file; a task that reads a file holds all of them.
GROUPS_PER_FILE = 8
RIDGE = 1e-3
#: Characters of a text that are looked at together.
PART = 1 << 18
#: Kinds of ASCII characters beside letters, digits and white space.
MARKS = (".,;:'\"-()?", "!", "|", "#$%&*+/<=>@[\\]^_`{}~")
LOWER, UPPER, DIGIT, SPACE, LINE, OTHER, FIRST_MARK = range(7)
KINDS = FIRST_MARK + len(MARKS)
N_FEATURES = KINDS * KINDS + 2


def _kinds() -> np.ndarray:
    """Kind of every character of the basic plane; those beyond are ``OTHER``."""
    table = np.full(0x10000, OTHER, "u1")
    for code in range(0x10000):
        c = chr(code)
        table[code] = (LINE if c in "\n\r" else SPACE if c.isspace() else UPPER if c.isupper() else LOWER if c.isalpha() else
                       DIGIT if c.isdigit() else OTHER)
    for kind, marks in enumerate(MARKS, FIRST_MARK):
        table[[ord(c) for c in marks]] = kind
    return table


_TABLE: list[np.ndarray] = []


def describe(text: str) -> np.ndarray:
    """Square roots of the shares of all pairs of neighbouring kinds, of repeated words and of words seen shortly before."""
    if not _TABLE:
        _TABLE.append(_kinds())
    pairs, words, repeats, recent = np.zeros(KINDS * KINDS), 0, 0, 0
    for start in range(0, len(text), PART):
        part = text[start:start + PART]
        codes = np.frombuffer(f"{text[start - 1] if start else ' '}{part}".encode("utf-32-le", "replace"), "<u4")
        kinds = _TABLE[0][np.where(codes < 0x10000, codes, 0xFFFF)].astype("i8")
        pairs += np.bincount(kinds[:-1] * KINDS + kinds[1:], minlength=KINDS * KINDS)
        # a word cut by the end of a part counts as two
        split = part.lower().split()
        words += len(split)
        repeats += sum(map(str.__eq__, split, split[1:]))
        recent += sum(len(w) - len(set(w)) for w in (split[i:i + 20] for i in range(0, len(split), 20)))
    return np.sqrt(np.concatenate([pairs / max(1, len(text)), [repeats / max(1, words), recent / max(1, words)]]))


class Model(NamedTuple):
    """``weights`` and ``threshold`` give the strength above the threshold, ``spread`` its usual size."""

    weights: np.ndarray
    threshold: float
    spread: float


def set_against(good: np.ndarray, bad: np.ndarray) -> np.ndarray:
    """Differences of described texts: each of the larger side meets ``RIVALS`` of the other."""
    if not len(good) or not len(bad):
        return np.zeros((0, N_FEATURES))
    n = np.arange(max(len(good), len(bad)))
    return np.concatenate([good[n % len(good)] - bad[(n * RIVALS + r) % len(bad)] for r in range(RIVALS)])


def fit_weights(total: Callable[[Callable[[np.ndarray], np.ndarray]], np.ndarray]) -> np.ndarray:
    """Weights under which preferred texts win, by Newton's method. ``total(f)`` is the sum of ``f`` over all differences."""
    squares = total(lambda wins: np.stack([(wins ** 2).sum(0), np.full(N_FEATURES, len(wins))]))
    n = max(squares[1, 0], 1)
    scale = np.sqrt(squares[0] / n) + 1e-3
    weights = np.zeros(N_FEATURES)
    for _ in range(30):
        def slope_and_bend(wins: np.ndarray, weights: np.ndarray = weights) -> np.ndarray:
            wins = wins / scale
            lost = 1 / (1 + np.exp(np.clip(wins @ weights, -50, 50)))
            return np.concatenate([[wins.T @ lost], (wins * (lost * (1 - lost))[:, None]).T @ wins])

        sums = total(slope_and_bend) / n
        step = np.linalg.solve(sums[1:] + RIDGE * np.eye(N_FEATURES), sums[0] - RIDGE * weights)
        weights = weights + step
        if np.abs(step).max() < 1e-6:
            break
    return weights / scale


def fit(good: np.ndarray, bad: np.ndarray, share_bad: float) -> Model:
    """Fit described texts in memory, of which ``share_bad`` are to lie below the threshold; ``fit_quality`` takes whole tables."""
    if not len(good) or not len(bad):
        return Model(np.zeros(N_FEATURES), 0.0, 0.0)
    wins = set_against(good, bad)
    weights = fit_weights(lambda f: f(wins))
    strength = np.concatenate([good @ weights, bad @ weights])
    order = np.argsort(strength, kind="stable")
    each = np.concatenate([np.full(len(good), (1 - share_bad) / len(good)), np.full(len(bad), share_bad / len(bad))])[order]
    below = min(max(int(np.searchsorted(np.cumsum(each), share_bad + 1e-9, "right")), 1), len(order) - 1)
    return Model(weights, float(strength[order[below - 1:below + 1]].mean()), float(strength.std()) or 1.0)


def score(model: Model, texts: list[str]) -> np.ndarray:
    if not model.spread:
        return np.array([0.5 if t.strip() else 0.0 for t in texts])
    strength = np.array([describe(t) @ model.weights if t.strip() else -np.inf for t in texts])
    with np.errstate(over="ignore"):
        return 1 / (1 + (1 - ACCEPTED) / ACCEPTED * np.exp(-(strength - model.threshold) / model.spread * 4))


def _described_groups(docs: DataFrame, labels: DataFrame, totals: dict[int, int]) -> DataFrame:
    """Labelled texts in groups, one row each: descriptions (``x``), labels, and which texts aren't repeated from another group."""
    n_groups = max(1, sum(totals.values()) // GROUP)
    rarer = min(totals, key=totals.get)
    copies = min(n_groups, -(-RARER * n_groups // totals[rarer]))

    @F.pandas_udf("array<double>")
    def described(texts: pd.Series) -> pd.Series:
        return texts.map(describe)

    def gather(group: pa.Table) -> pa.Table:
        x = group["x"].combine_chunks().flatten().to_numpy().reshape(-1, N_FEATURES)
        of = group["of"].to_pylist()
        order = sorted(range(len(x)), key=lambda i: (of[i], x[i].tobytes()))
        columns = {"x": x, "quality": group["quality"].to_numpy().astype("u1"), "own": (group["copy"].to_numpy() == 0).astype("u1")}
        return pa.table({name: pa.array([v[order].tobytes()], pa.binary()) for name, v in columns.items()})

    copy = F.explode(F.when(F.col("quality") == rarer, F.sequence(F.lit(0), F.lit(copies - 1))).otherwise(F.array(F.lit(0))))
    # described before the join, so that texts themselves are never shuffled
    return (docs.where(F.trim("text") != "").select("doc_id", described("text").alias("x"))
            .join(labels, F.col("doc_id") == F.col("of")).withColumn("copy", copy)
            .groupBy(F.pmod(F.xxhash64("of") + F.col("copy"), F.lit(n_groups)).alias("group"))
            .applyInArrow(gather, "x binary, quality binary, own binary"))


def _read_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        for x, quality, own in zip(*(batch.column(name) for name in ("x", "quality", "own"))):
            yield (np.frombuffer(x.as_buffer(), "f8").reshape(-1, N_FEATURES),
                   np.frombuffer(quality.as_buffer(), "u1") == 1, np.frombuffer(own.as_buffer(), "u1") == 1)


def fit_quality(docs: DataFrame, labels: DataFrame, folder: str | None = None) -> Model:
    """Fit on every text with a ``quality`` of 1 or 0.

    Descriptions are kept in ``folder``; only sums over all texts go to the driver. Labels without a text, and null ones,
    teach nothing. The threshold is exact to a millionth of the texts.
    """
    labels = labels.where("doc_id is not null and quality in (0, 1)").select(F.col("doc_id").alias("of"), "quality")
    totals = {r["quality"]: r["count"] for r in labels.groupBy("quality").count().collect()}
    if len(totals) < 2:
        return Model(np.zeros(N_FEATURES), 0.0, 0.0)
    groups = stored(_described_groups(docs, labels, totals), f"{folder or run_dir(docs.sparkSession, 'quality')}/groups", GROUPS_PER_FILE)

    def total(f: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found = 0
            for x, good, _ in _read_groups(batches):
                found = found + f(set_against(x[good], x[~good]))
            if np.ndim(found):
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(found.size)), pa.array(found.ravel(), pa.float64())], ["place", "value"])

        added = groups.mapInArrow(sums, "place long, value double").groupBy("place").agg(F.sum("value").alias("value")).toPandas()
        return added.sort_values("place")["value"].to_numpy().reshape(-1, N_FEATURES)

    if not groups.head(1):
        return Model(np.zeros(N_FEATURES), 0.0, 0.0)
    weights = fit_weights(total)

    def strengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for x, good, own in _read_groups(batches):
            yield pa.RecordBatch.from_arrays([pa.array(x[own] @ weights), pa.array(good[own])], ["strength", "good"])

    strength = groups.mapInArrow(strengths, "strength double, good boolean")
    n, n_bad, spread = strength.agg(F.count("*"), F.count_if(~F.col("good")), F.stddev_pop("strength")).head()
    if n_bad in (0, n):
        return Model(np.zeros(N_FEATURES), 0.0, 0.0)
    around = strength.agg(F.percentile_approx("strength", [(n_bad - 0.5) / n, (n_bad + 0.5) / n], 1_000_000)).head()[0]
    return Model(weights, sum(around) / 2, spread or 1.0)


def with_quality(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with the ``score`` of ``text``; a column of this name is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series(score(shared.value, texts.tolist()))

    return docs.withColumn("score", scored(F.coalesce("text", F.lit(""))))


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, chosen by id, from whose labels nothing is learned."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def scored_documents(spark: SparkSession, tables_root: str) -> DataFrame:
    """Quality of every document, learned from the labels of four fifths of them."""
    docs = read_table(spark, tables_root, "documents")
    model = fit_quality(docs, read_table(spark, tables_root, "labels").where(~held_out(F.col("doc_id"))))
    return (with_quality(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= ACCEPTED).cast("int").alias("predicted")))
