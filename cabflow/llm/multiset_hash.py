"""Fingerprints of documents as sums over their paragraphs.

A paragraph is hashed to a wide vector and a document's fingerprint is the sum of its paragraphs' vectors, each lane
modulo a power of two. So paragraphs may come in any order, and one can be added to or taken from a stored
fingerprint without the rest of the text. Eight lanes of 64 bits hash the whole paragraph and settle equality. The
other 256 lanes of 32 bits count its 16-byte windows, each up or down in one lane, so that the angle between two
fingerprints tells how much text they share.

A null text is an empty one, whose only paragraph is empty.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.sources.tables import read_table

EXACT_LANES = 8
COUNT_LANES = 256
WINDOW = 16
MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93)]


def vector(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Sum of the vectors of all paragraphs (lines) of a text."""
    paragraphs = (text or "").encode("utf-8").split(b"\n")
    exact = np.frombuffer(b"".join(hashlib.blake2b(p, digest_size=8 * EXACT_LANES).digest() for p in paragraphs), "<u8")
    gap = b"\0" * WINDOW  # a window that leaves its paragraph sees zeros, not the next one
    padded = gap.join(paragraphs) + gap
    starts = np.frombuffer(padded, "u1", len(padded) - WINDOW) != 0
    eights = np.ndarray((len(padded) - 7,), "<u8", padded, strides=(1,))
    mixed = eights[:len(starts)][starts] * MIX[0]
    mixed ^= eights[8:8 + len(starts)][starts] * MIX[1]
    mixed ^= mixed >> np.uint64(32)
    mixed *= MIX[2]
    counts = np.bincount((mixed >> np.uint64(55)).astype("i8"), minlength=2 * COUNT_LANES).reshape(-1, 2)
    return exact.reshape(-1, EXACT_LANES).sum(0, dtype="<u8"), (counts[:, 0] - counts[:, 1]).astype("<u4")


def to_text(lanes: tuple[np.ndarray, np.ndarray]) -> str:
    return base64.b64encode(lanes[0].tobytes() + lanes[1].tobytes()).decode()


def from_text(fingerprint: str) -> tuple[np.ndarray, np.ndarray]:
    data = base64.b64decode(fingerprint)
    return np.frombuffer(data, "<u8", EXACT_LANES), np.frombuffer(data, "<u4", offset=8 * EXACT_LANES)


def insert(fingerprint: str, paragraphs: str) -> str:
    """The fingerprint after adding these paragraphs (lines) to the document."""
    return to_text(tuple(a + b for a, b in zip(from_text(fingerprint), vector(paragraphs))))


def delete(fingerprint: str, paragraphs: str) -> str:
    """The fingerprint after taking these paragraphs (lines) out of the document."""
    return to_text(tuple(a - b for a, b in zip(from_text(fingerprint), vector(paragraphs))))


def likeness(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Share of common text, 0 to 1: the cosine of the count lanes; 1 only if the fingerprints are equal."""
    if (a[0] == b[0]).all():
        return 1.0
    x, y = a[1].view("<i4").astype("f8"), b[1].view("<i4").astype("f8")
    length = np.sqrt((x @ x) * (y @ y))
    return float(min(max(x @ y / length, 0.0), np.nextafter(1.0, 0.0))) if length else 0.0


def _range_of(key: Column, bounds: list[int]) -> Column:
    """Number of ``bounds`` at or below ``key``, searched in two steps."""
    width = max(1, int(len(bounds) ** 0.5))
    groups = [bounds[i:i + width] for i in range(0, len(bounds), width)] or [[]]
    if not bounds:
        return F.lit(0)
    below = lambda values: F.size(F.filter(values, lambda b: b <= key))
    group = below(F.array(*[F.lit(g[0]) for g in groups]))
    inner = below(F.element_at(F.array(*[F.array(*map(F.lit, g)) for g in groups]), F.greatest(group, F.lit(1))))
    return F.when(group == 0, 0).otherwise((group - 1) * width + inner)


def side_by_side(docs: DataFrame) -> DataFrame:
    """Deal ``(doc_id, text)`` out by ranges of doc_id, each range sorted and followed by the first document after it.

    Every range is one partition, so that a task meets each of its documents with the next one (after the last: the
    first); ``extra`` marks the borrowed rows. Only the bounds and the first id of each range go to the driver. Null ids
    come first; rows with equal ids are in the order of their texts' hashes.
    """
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce("doc_id", F.lit(-2**63)).alias("key"))
    quantiles = keyed.approxQuantile("key", [i / ranges for i in range(1, ranges)], 1 / (10 * ranges)) if ranges > 1 else []
    placed = keyed.withColumn("range", _range_of(F.col("key"), sorted({int(q) for q in quantiles})))
    first = {r["range"]: r["low"] for r in placed.groupBy("range").agg(F.min("key").alias("low")).collect()}
    filled = sorted(first)
    before = dict(zip(filled, filled[-1:] + filled[:-1]))
    look_up = lambda values: F.element_at(F.array(*[F.lit(values.get(i)).cast("long") for i in range(ranges)]), F.col("range") + 1)
    place = lambda to, extra: F.struct(to.cast("int").alias("range"), F.lit(extra).alias("extra"))
    own = place(F.col("range"), False)
    places = F.when(F.col("key") == look_up(first), F.array(own, place(look_up(before), True))).otherwise(F.array(own))
    return (placed.select("doc_id", "text", "key", F.explode(places).alias("place")).select("doc_id", "text", "key", "place.*")
            .repartitionById(ranges, F.col("range")).sortWithinPartitions("extra", "key", F.xxhash64("text"))
            .select("doc_id", "text", "extra"))


RESULT = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
          "near_edited double, near_next double")


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in RESULT.split(", ")]
    last, rows = None, []
    for batch in batches:
        for doc_id, text, extra in zip(*(batch.column(i) for i in range(3))):
            text = text.as_py()
            now = doc_id.as_py(), text, vector(text), extra.as_py()
            if last and not last[3]:
                rows.append(_row(last, now))
                if len(rows) == 1000:
                    yield pa.RecordBatch.from_pydict(dict(zip(names, zip(*rows))))
                    rows = []
            last = now
    if rows:
        yield pa.RecordBatch.from_pydict(dict(zip(names, zip(*rows))))


def _row(doc: tuple, following: tuple) -> tuple:
    doc_id, text, lanes, _ = doc
    half = len(text) // 2
    edited = text[:len(text) - half] + following[1][:half]
    edited_lanes = vector(edited)
    return (doc_id, len(text), hashlib.sha256(edited.encode("utf-8")).hexdigest(), to_text(lanes), to_text(edited_lanes),
            likeness(lanes, edited_lanes), likeness(lanes, following[2]))


def fingerprinted_documents(spark: SparkSession, tables_root: str) -> DataFrame:
    """Fingerprint every document, and its text with the latter half replaced by the start of the next document."""
    return side_by_side(read_table(spark, tables_root, "documents")).mapInArrow(_compare, RESULT)
