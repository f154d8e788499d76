"""Nearest neighbours by inner product over hierarchical small-world graphs, one graph per shard.

A shard holds a bounded number of vectors in a fixed random order. Level 0 links all of them, each further level the
first few of the one below, so a level is one flat array of neighbour rows. Links are chosen among the nearest
vectors of the shard so that they point in different directions. A search walks down the levels and widens on the
lowest one; many queries go through a shard together. The shards' results are then merged.

For the graph every vector gets one more component that brings all of them to the same length, which makes the
largest inner product the nearest vector. Results are scored on the original vectors in double precision.

Vectors that are null, zero, empty or hold null or non-finite components take no part; a query meets only vectors with
as many components. Equal vectors are indexed once with their smallest ids, of which no more than ``k + 1`` can appear in
a result. Rows without an id take no part. Other columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabflow.session import run_dir
from cabflow.sources.tables import read_table

SHARD_ROWS = 16384
QUERIES_AT_ONCE = 20_000
LINKS = 24
NEAREST = 64
#: Vectors a search keeps in view on the lowest level.
BEAM = 192
MOST_LEVELS = 6


def _with_links(points: np.ndarray) -> np.ndarray:
    """Neighbour rows of one level: up to ``LINKS`` chosen links and as many that point back, filled up with -1."""
    n, near = len(points), min(NEAREST, len(points) - 1)
    links = np.full((n, 2 * LINKS), -1, "i4")
    if not near:
        return links
    for a in range(0, n, 512):
        scores = points[a:a + 512] @ points.T
        rows = np.arange(len(scores))
        scores[rows, a + rows] = -np.inf
        close = np.argpartition(-scores, near - 1, axis=1)[:, :near]
        close = np.take_along_axis(close, np.argsort(-np.take_along_axis(scores, close, 1), axis=1, kind="stable"), 1)
        own = np.take_along_axis(scores, close, 1)
        among = points[close] @ points[close].transpose(0, 2, 1)
        chosen = np.zeros(close.shape, bool)
        for c in range(near):  # a vector nearer to one already chosen than to the point itself adds no new direction
            covered = (chosen & (among[:, c] > own[:, c, None])).any(1)
            chosen[:, c] = ~covered & (chosen.sum(1) < LINKS)
        order = np.argsort(~chosen, axis=1, kind="stable")[:, :LINKS]  # the nearest of the rest fill the row
        links[a:a + 512, :order.shape[1]] = np.take_along_axis(close, order, 1)
    to, source = links[:, :LINKS].ravel(), np.repeat(np.arange(n, dtype="i4"), LINKS)
    to, source = to[to >= 0], source[to >= 0]
    order = np.argsort(to, kind="stable")
    to, source = to[order], source[order]
    place = np.arange(len(to)) - np.searchsorted(to, to)
    keep = place < LINKS
    links[to[keep], LINKS + place[keep]] = source[keep]
    return links


def build_levels(vectors: np.ndarray) -> list[np.ndarray]:
    """Neighbour rows of every level, lowest first; a level's vectors are the first ones of the level below."""
    points, levels = lengthened(vectors), []
    size = len(points)
    while not levels or size >= LINKS and len(levels) < MOST_LEVELS:
        levels.append(_with_links(points[:size]))
        size //= LINKS
    return levels


def lengthened(vectors: np.ndarray) -> np.ndarray:
    """Vectors scaled to at most length 1, with one more component that makes each exactly that long."""
    squares = np.einsum("ij,ij->i", vectors, vectors, dtype="f8")
    longest = squares.max()
    return np.column_stack([vectors / np.sqrt(longest), np.sqrt(np.maximum(0, 1 - squares / longest))]).astype("f4")


def _walk(links: np.ndarray, points: np.ndarray, queries: np.ndarray, entries: np.ndarray, beam: int) -> np.ndarray:
    """The ``beam`` best vectors that each query reaches from its entries, by following links of the best so far."""
    n, step = len(queries), 4
    rows = np.arange(n)[:, None]
    seen = np.zeros((n, len(links) + 1), bool)  # the last column stands for the missing link, -1
    seen[:, -1] = True
    best, scores = np.full((n, beam), -1, "i4"), np.full((n, beam), -np.inf, "f4")
    best[:, :entries.shape[1]] = entries
    scores[:, :entries.shape[1]] = np.where(entries < 0, -np.inf, np.einsum("qd,qed->qe", queries, points[entries]))
    seen[rows, entries] = True
    done = best < 0
    while not done.all():
        pick = np.argpartition(np.where(done, np.inf, -scores), min(step, beam) - 1, axis=1)[:, :step]
        follow = np.where(np.take_along_axis(done, pick, 1), -1, np.take_along_axis(best, pick, 1))
        np.put_along_axis(done, pick, True, 1)
        new = np.where(follow[:, :, None] < 0, -1, links[follow]).reshape(n, -1)
        new.sort(axis=1)
        new[:, 1:][new[:, 1:] == new[:, :-1]] = -1
        new[seen[rows, new]] = -1
        seen[rows, new] = True
        found = np.where(new < 0, -np.inf, np.einsum("qd,qed->qe", queries, points[new]))
        best, scores, done = np.hstack([best, new]), np.hstack([scores, found]), np.hstack([done, new < 0])
        keep = np.argpartition(-scores, beam - 1, axis=1)[:, :beam]
        best, scores, done = (np.take_along_axis(x, keep, 1) for x in (best, scores, done))
    return best


def search(levels: list[np.ndarray], vectors: np.ndarray, queries: np.ndarray, beam: int = BEAM) -> np.ndarray:
    """Row numbers of near vectors for each query, in no order; -1 where fewer were found."""
    points, out = lengthened(vectors), []
    queries = np.column_stack([queries, np.zeros(len(queries))]).astype("f4")
    queries /= np.linalg.norm(queries, axis=1, keepdims=True)
    for a in range(0, len(queries), 512):
        block = queries[a:a + 512]
        top = np.arange(min(len(levels[-1]), LINKS), dtype="i4")
        entries = np.broadcast_to(top, (len(block), len(top)))
        for links in levels[:0:-1]:
            entries = _walk(links, points, block, entries, LINKS)
        out.append(_walk(levels[0], points, block, entries, beam))
    return np.concatenate(out) if out else np.zeros((0, beam), "i4")


def usable(vector: Column) -> Column:
    """Not null or zero, and every component a finite number."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def build_index(vectors: DataFrame, k: int, folder: str, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Index ``(vec_id, embedding)``: one row per shard with its vectors, their ids and the levels' neighbour rows."""
    spark = vectors.sparkSession
    smallest = Window.partitionBy("embedding").orderBy("vec_id")
    (vectors.where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).select("vec_id", "embedding")
     .withColumn("n", F.row_number().over(smallest)).where(F.col("n") <= k + 1)
     .groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("vec_ids"))
     .write.parquet(f"{folder}/distinct"))
    distinct = spark.read.parquet(f"{folder}/distinct")
    shards = -(-distinct.count() // shard_rows)

    def build(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        matrix = _matrix(table["embedding"])
        return pa.table({"dim": table["dim"][:1], "shard": table["shard"][:1], "vec_ids": pa.array([table["vec_ids"].to_pylist()]),
                         "vectors": pa.array([matrix.astype("<f8").tobytes()]),
                         "levels": pa.array([[x.tobytes() for x in build_levels(matrix)]])})

    placed = distinct.select(F.size("embedding").alias("dim"), F.pmod(F.xxhash64("embedding"), F.lit(max(1, shards))).cast("int").alias("shard"),
                             F.xxhash64("embedding", F.lit(1)).alias("place"), F.col("embedding").cast("array<double>").alias("embedding"), "vec_ids")
    (placed.groupBy("dim", "shard").applyInArrow(build, "dim int, shard int, vec_ids array<array<long>>, vectors binary, levels array<binary>")
     .write.parquet(f"{folder}/index"))
    return spark.read.parquet(f"{folder}/index")


def nearest(index: DataFrame, queries: DataFrame, k: int, beam: int = BEAM) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest indexed vectors of every query ``(vec_id, embedding)``.

    A query's own id is left out. Every shard meets the queries in blocks of bounded size.
    """
    queries = queries.where(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
    blocks = max(1, -(-queries.count() // QUERIES_AT_ONCE))
    shards = index.select("dim", "shard").groupBy("dim").agg(F.collect_list("shard").alias("shards"))
    asked = (queries.select(F.col("vec_id").alias("query_id"), F.col("embedding").cast("array<double>").alias("query"), F.size("embedding").alias("dim"),
                            F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"))
             .join(shards, "dim").select("query_id", "query", "dim", "block", F.explode("shards").alias("shard")))
    served = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def look_up(shard: pa.Table, block: pa.Table) -> pa.Table:
        rows = []
        if shard.num_rows and block.num_rows:
            ids = shard["vec_ids"][0].as_py()
            vectors = np.frombuffer(shard["vectors"][0].as_py(), "<f8").reshape(len(ids), -1)
            levels = [np.frombuffer(x, "<i4").reshape(-1, 2 * LINKS) for x in shard["levels"][0].as_py()]
            asking = _matrix(block["query"])
            for query_id, query, near in zip(block["query_id"].to_pylist(), asking, search(levels, vectors, asking, beam)):
                near = near[near >= 0]
                scores = vectors[near] @ query
                order = np.lexsort((near, -scores))[:k + 1]
                found = [(-s, i) for s, at in zip(scores[order].tolist(), near[order]) for i in ids[at] if i != query_id]
                rows += [(query_id, i, -s) for s, i in sorted(found)[:k]]
        columns = list(zip(*rows)) or [[], [], []]
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()), "score": pa.array(columns[2], pa.float64())})

    keys = ["dim", "shard", "block"]
    found = served.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(look_up, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_root: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = read_table(spark, tables_root, "embeddings").select("vec_id", "embedding")
    index = build_index(vectors, 20, run_dir(spark, "neighbours"))
    return nearest(index, vectors.where(F.col("vec_id") % 20 == 0), 20)
