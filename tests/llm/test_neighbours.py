"""Found neighbours against a brute-force search: exact scores, order and ties, high recall."""

import numpy as np
import pytest

from cabflow.llm import neighbours
from tests.conftest import data_dir


def _plain(rows, every, k):
    rows = [(i, np.array(v, "f8")) for i, v in rows if i is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    out = {}
    for q, x in rows:
        if q % every == 0:
            scored = sorted((-float(x @ v), i) for i, v in rows if i != q and len(v) == len(x))
            out[q] = [(i, -s) for s, i in scored[:k]]
    return out


def _found(rows):
    out = {}
    for r in sorted(rows, key=lambda r: (r.query_id, r["rank"])):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(out[r.query_id])
    return out


def _recall(got, want):
    for q, found in got.items():
        assert found == sorted(found, key=lambda x: (-x[1], x[0])) and len(found) == len(want[q])
    exact = {(q, i): s for q, near in want.items() for i, s in near}
    assert all(s == pytest.approx(exact[q, i], abs=1e-9) for q, near in got.items() for i, s in near if (q, i) in exact)
    assert set(got) == {q for q, near in want.items() if near}
    return np.mean([(q, i) in {(q, j) for j, _ in got.get(q, [])} for q, near in want.items() for i, _ in near])


def test_small_odd_table_is_exact(spark, scratch):
    rng = np.random.default_rng(5)
    same = [0.5, 0.25, -1.0]
    rows = [(i, rng.normal(size=3).tolist()) for i in range(40)] + [(i, same) for i in range(40, 75)]
    rows += [(80, None), (85, [0.0, 0.0, 0.0]), (90, [1.0, None, 0.0]), (95, [float("nan"), 1.0, 1.0]), (100, [float("inf"), 1.0, 1.0]),
             (None, same), (105, []), (110, [1.0, 2.0]), (111, [2.0, 1.0])]
    vectors = spark.createDataFrame([(i, v, 7) for i, v in rows], "vec_id long, embedding array<double>, shard int")
    index = neighbours.build_index(vectors, 20, scratch)
    got = _found(neighbours.nearest(index, vectors.where("vec_id % 5 = 0"), 20).collect())
    assert _recall(got, _plain(rows, 5, 20)) == 1
    none = neighbours.build_index(vectors.where("false"), 20, f"{scratch}/none")
    assert neighbours.nearest(none, vectors, 20).count() == 0


def test_recall_over_several_shards_and_lengths(spark, scratch):
    rng = np.random.default_rng(6)
    points = rng.normal(size=(4000, 32)) * rng.lognormal(size=(4000, 1))
    rows = [(i, v.tolist()) for i, v in enumerate(points)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    index = neighbours.build_index(vectors, 10, scratch, shard_rows=900)
    assert index.count() == 5
    assert _recall(_found(neighbours.nearest(index, vectors.where("vec_id % 20 = 0"), 10).collect()), _plain(rows, 20, 10)) > 0.95


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_recall_on_the_embeddings(spark, scale):
    root = data_dir(scale)
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{root}/embeddings.parquet").collect()]
    assert _recall(_found(neighbours.nearest_embeddings(spark, root).collect()), _plain(rows, 20, 20)) > 0.95
