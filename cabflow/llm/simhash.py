"""Near-duplicate documents by 64-bit SimHash, complete within a bit distance.

A fingerprint bit is set if it is set in over half of the hashes of the text's word shingles. Two fingerprints
within the distance agree on at least ``SAME`` of ``PARTS`` parts, so each fingerprint is filed once under every
choice of that many parts and meets its neighbours there. Within such a bucket a pivot table holds each
fingerprint's Hamming distances to fixed reference fingerprints: by the triangle inequality, a pair with any two
distances further apart than the limit cannot link and is discarded; the rest is compared bit by bit. A bucket
reports links that join its linked fingerprints, not all pairs, and a bucket too large for one task is compared
part against part in several tasks.

A null or empty text has fingerprint zero and links like any other. A row without ``doc_id`` joins the component of
its fingerprint but ties no others together. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.llm.components import connected_components
from cabflow.session import run_dir
from cabflow.sources.tables import read_table

SHINGLE_WORDS = 4
MOST_BITS = 4
#: With 7 parts and at most 4 differing bits, at least 3 parts are equal.
PARTS = 7
BITS = [64 * i // PARTS for i in range(PARTS + 1)]
#: Reference fingerprints of the pivot table, spread over the 64-bit space by a fixed seed.
PIVOTS = np.random.default_rng(7).integers(0, 2**64, 16, dtype="u8")
#: Fingerprints of one bucket that a task compares at once.
BUCKET_ROWS = 4096


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the ASCII-lower-cased words' shingles, repeats included."""
    import xxhash

    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # bytes: only ASCII letters and white space
    if not words:
        return 0
    ends = np.cumsum(np.fromiter(map(len, words), "i8", len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle_words + 1)
    line, digest = b" ".join(words), xxhash.xxh64_intdigest
    counts, at_once = np.zeros(64, "i8"), 1 << 16
    for a in range(0, n, at_once):
        first = starts[a:min(n, a + at_once)].tolist()
        last = ends[min(len(words), shingle_words) - 1 + a:][:len(first)].tolist()
        hashes = np.array([digest(line[i:j], 42) for i, j in zip(first, last)], "<u8")
        bits = np.unpackbits(hashes.view("u1").reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(0, dtype="i8")
    return int(np.packbits(counts * 2 > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, fingerprint)``, the fingerprint as a signed 64-bit integer."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], "u8").view("i8")
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found)], ["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, fingerprint long")


def filed(prints: DataFrame) -> DataFrame:
    """``(bucket, fingerprint)``: every distinct fingerprint under each choice of parts that a neighbour may share.

    A bucket of more than ``BUCKET_ROWS`` fingerprints is cut into parts, and every two parts meet in a bucket of
    their own, so no task gets a whole hot bucket and no pair is lost.
    """
    masks = [sum(((1 << BITS[p + 1]) - (1 << BITS[p])) for p in parts) for parts in combinations(range(PARTS), PARTS - MOST_BITS)]
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m - (m >> 63 << 64)))) for i, m in enumerate(masks)])
    rows = prints.select("fingerprint").distinct().select("fingerprint", F.explode(keys).alias("bucket"))
    large = (rows.groupBy("bucket").count().where(F.col("count") > BUCKET_ROWS)
             .select("bucket", F.ceil(F.col("count") / BUCKET_ROWS).cast("int").alias("parts")))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    met = F.transform(F.sequence(F.lit(0), F.col("parts") - 1),
                      lambda other: F.xxhash64("bucket", F.least(own, other), F.greatest(own, other)))
    return (rows.join(large, "bucket", "left")
            .select("fingerprint", F.explode(F.when(F.col("parts").isNull(), F.array("bucket")).otherwise(met)).alias("bucket")))


def _near(table: np.ndarray, values: np.ndarray, i: np.ndarray | int, j: np.ndarray) -> np.ndarray:
    """Those of ``j`` that link with ``i``: pivot by pivot, then the fingerprints themselves; a mask over ``j``."""
    keep = np.arange(len(j))
    at = lambda k: i if isinstance(i, int) else i[k]
    for distances in table:
        keep = keep[np.abs(distances[at(keep)] - distances[j[keep]]) <= MOST_BITS]
    keep = keep[np.bitwise_count(values[at(keep)] ^ values[j[keep]]) <= MOST_BITS]
    mask = np.zeros(len(j), bool)
    mask[keep] = True
    return mask


def bucket_links(buckets: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs that join the linked fingerprints of each bucket; rows of a bucket are side by side."""
    table = np.stack([np.bitwise_count(values ^ p).astype("i1") for p in PIVOTS])
    starts = np.concatenate([[0], np.nonzero(np.diff(buckets))[0] + 1, [len(buckets)]])
    sizes, few = np.diff(starts), 8
    small = np.repeat(sizes <= few, sizes)
    found = []
    for step in range(1, few):  # small buckets: each row with the row so many places on
        i = np.nonzero(small[:-step] & (buckets[step:] == buckets[:-step]))[0]
        i = i[_near(table, values, i, i + step)]
        found.append((i, i + step))
    for start, size in zip(starts[:-1][sizes > few].tolist(), sizes[sizes > few].tolist()):
        left = np.arange(start, start + size)  # not yet reached; every row looks for its neighbours among these once
        while len(left):
            reached, left = [int(left[0])], left[1:]
            while reached and len(left):
                i = reached.pop()
                near = _near(table, values, i, left)
                new, left = left[near], left[~near]
                found.append((np.full(len(new), i), new))
                reached += new.tolist()
    return tuple(np.concatenate(side) for side in zip(*found)) if found else (np.zeros(0, int),) * 2


def _task_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of a task's rows, sorted by bucket; the last bucket of a batch waits for the next batch."""
    held = np.zeros(0, "i8"), np.zeros(0, "u8")

    def links(buckets: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        a, b = bucket_links(buckets, values) if len(buckets) else (np.zeros(0, int),) * 2
        return pa.RecordBatch.from_arrays([pa.array(values[a].view("i8")), pa.array(values[b].view("i8"))], ["a", "b"])

    for batch in batches:
        if batch.num_rows:
            buckets = np.concatenate([held[0], batch.column(0).to_numpy()])
            values = np.concatenate([held[1], batch.column(1).to_numpy().view("u8")])
            whole = np.searchsorted(buckets, buckets[-1])
            held = buckets[whole:], values[whole:]
            yield links(buckets[:whole], values[:whole])
    yield links(*held)


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, folder: str | None = None) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` per document: the smallest doc_id reachable over near fingerprints."""
    spark = docs.sparkSession
    folder = folder or run_dir(spark, "simhash")
    fingerprints(docs, shingle_words).write.parquet(f"{folder}/fingerprints")
    prints = spark.read.parquet(f"{folder}/fingerprints")
    links = (filed(prints.where("doc_id is not null")).repartition("bucket").sortWithinPartitions("bucket")
             .select("bucket", "fingerprint").mapInArrow(_task_links, "a long, b long"))
    linked = connected_components(links, f"{folder}/links")
    prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")
    linked = linked.withColumnRenamed("node", "fingerprint")
    smallest = linked.join(distinct, "fingerprint").groupBy("component").agg(F.min("first").alias("smallest"))
    (distinct.join(linked.join(smallest, "component"), "fingerprint", "left")
     .select("fingerprint", F.coalesce("smallest", "first").alias("component_id")).write.parquet(f"{folder}/groups"))
    # both sides are read from files, so Spark may split the join at a fingerprint that very many documents share
    return prints.join(spark.read.parquet(f"{folder}/groups"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def hex_fingerprint(fingerprint: Column) -> Column:
    return F.lpad(F.lower(F.hex(fingerprint)), 16, "0")


def near_duplicates(spark: SparkSession, tables_root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(read_table(spark, tables_root, "documents"))
    return groups.select("doc_id", hex_fingerprint(F.col("fingerprint")).alias("fingerprint"), "component_id")
