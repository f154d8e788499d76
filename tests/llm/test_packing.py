"""Every document is placed whole, sequences hold what they claim, and little of them stays empty."""

import random
from itertools import pairwise

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cabflow.llm import packing
from tests.conftest import data_dir


def _check_sequences(pieces, permitted):
    """Pieces as (sequence, offset, length, sequence length) lie end to end in the shortest length that holds them."""
    pieces = sorted(pieces)
    for a, b in pairwise(pieces):
        assert b[1] == (a[1] + a[2] if a[0] == b[0] else 0)
        assert a[0] != b[0] or a[3] == b[3]
    ends = {s: (offset + length, final) for s, offset, length, final in pieces}
    assert all(final == min(p for p in permitted if p >= end) for end, final in ends.values())
    return sum(final for _, final in ends.values())


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(1, 64), max_size=60))
def test_any_sizes_fit(sizes):
    found = packing.best_fit(sizes, (8, 32, 64))
    _check_sequences([(s, offset, size, final) for size, (s, offset, final) in zip(sizes, found)], (8, 32, 64))
    assert len(found) == len(sizes)


def test_sequences_are_nearly_full():
    rng = random.Random(1)
    sizes = [min(8192, int(rng.lognormvariate(6, 1.2)) + 1) for _ in range(5000)]
    found = packing.best_fit(sizes)
    room = _check_sequences([(s, offset, size, final) for size, (s, offset, final) in zip(sizes, found)], packing.LENGTHS)
    assert sum(sizes) > 0.99 * room


def test_least_cost_length_is_opened():
    assert {final for _, _, final in packing.best_fit([1000] * 64)} == {1024}
    assert {final for _, _, final in packing.best_fit([1500] * 64, (2048, 3072))} == {3072}


def test_all_documents_are_placed_in_full(spark):
    docs = spark.read.parquet(f"{data_dir('odd')}/documents.parquet")
    odd = spark.createDataFrame([(None, None), (-1, "w " * 20_000), (-1, "w " * 20_000), (-2, "")], "doc_id long, text string")
    docs = docs.select("doc_id", "text").unionByName(odd)
    words = {}
    for r in docs.select("doc_id", packing.word_count(F.col("text")).alias("n")).collect():
        words[r.doc_id] = words.get(r.doc_id, 0) + r.n + 1
    got = packing.pack(docs, packing.word_count(F.col("text"))).collect()
    placed = {}
    for r in got:
        placed[r.doc_id] = placed.get(r.doc_id, 0) + r.length
        assert r.start == r.piece * 8192
    assert placed == words
    _check_sequences([(r.sequence_id, r.offset, r.length, r.sequence_length) for r in got], packing.LENGTHS)
    assert packing.pack(docs.where("false"), F.lit(1)).count() == 0
