"""Mixing meets the targets of a water-filling done step by step, repeats runs and never splits a document."""

import re

import pytest

from cabflow.llm import source_mix as sm
from tests.conftest import data_dir


def _filled(sizes, weights, share, most):
    """Share the budget by weight, hold full sources at their cap and share again until none is above."""
    full, budget = set(), share * sum(sizes)
    while True:
        rest = sum(w for i, w in enumerate(weights) if i not in full)
        level = (budget - sum(most * sizes[i] for i in full)) / rest if rest else 0
        over = {i for i, w in enumerate(weights) if i not in full and w * level > most * sizes[i]}
        if not over:
            return [most * s if i in full else weights[i] * level for i, s in enumerate(sizes)]
        full |= over


def _by_source(rows):
    out = {}
    for r in rows:
        key = (r.source is None, r.source or "")
        have = out.setdefault(key, [0, 0, r.target])
        have[0] += r.size
        have[1] += r.size * r.copies
    return [out[k] for k in sorted(out)]


@pytest.mark.parametrize("share", [0.3, 1.5, 2.0])
def test_targets_are_shared_out_and_met(spark, share):
    rows = [(i, ["hot", "a", "b", None][0 if i % 3 else i // 3 % 4], "w " * (i % 7)) for i in range(3000)]
    docs = spark.createDataFrame([(i, s, t, 1, 2) for i, s, t in rows], "doc_id long, source string, text string, size int, hash int")
    got = sm.mix_sources(docs, share=share).collect()
    assert len(got) == len(rows)
    by_source = _by_source(got)
    want = _filled([s for s, _, _ in by_source], [5, 2, 1, 5], share, 2)
    for (size, taken, target), expected in zip(by_source, want):
        assert target == pytest.approx(expected)
        assert abs(taken - target) <= 6  # within one document
    assert all(0 <= r.copies <= 2 for r in got)
    again = sm.mix_sources(docs.repartition(5), share=share).collect()
    assert sorted(map(str, again)) == sorted(map(str, got))


def test_few_documents_come_as_near_as_they_can(spark):
    # a single long document, and sources in which one document holds half of all words
    rows = [(0, "one", 1000)] + [(n * 1000 + i, f"s{n:02}", 99 if i == 0 else 1) for n in range(1, 13) for i in range(100)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, n int").selectExpr("doc_id", "source", "repeat('w ', n) as text")
    by_source = {}
    for r in sm.mix_sources(docs, weights=[1], share=0.9, most_repeats=2).collect():
        by_source.setdefault(r.source, []).append(r)
    assert len(by_source) == 13
    for source, got in by_source.items():
        taken, longest = sum(r.size * r.copies for r in got), max(r.size for r in got)
        assert abs(taken - got[0].target) <= longest / 2 + 1, source
    one = sm.mix_sources(docs.where("source = 'one'"), weights=[1], share=0.9).collect()
    assert [(r.target, r.copies) for r in one] == [(pytest.approx(900), 1)]


def test_odd_rows_have_a_defined_result(spark):
    docs = spark.createDataFrame([(None, None, None), (1, "a", ""), (1, "a", "x y"), (2, "b", "\x0b\x1c z")],
                                 "doc_id long, source string, text string")
    got = sm.mix_sources(docs).collect()
    assert sorted((r.source or "", r.size) for r in got) == [("", 0), ("a", 0), ("a", 2), ("b", 2)]
    assert sm.mix_sources(docs.where("false")).count() == 0


def test_documents_without_an_id_are_taken_one_by_one(spark):
    docs = spark.createDataFrame([(None, "a", f"word {n}") for n in range(400)], "doc_id long, source string, text string")
    assert 180 <= sm.take_mix(docs, weights=[1], share=0.5).count() <= 220


def test_every_source_of_the_corpus_comes_near_its_target(spark):
    root = data_dir("sf0.01")
    got = sm.mixed_documents(spark, root).collect()
    docs = {r.doc_id: r for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    assert len(got) == len(docs)
    taken = {}
    for r in got:
        assert r.size == len(re.findall(sm.WORD, docs[r.doc_id].text or "")) and r.taken <= 2 * r.size
        taken.setdefault(docs[r.doc_id].source, [r.target, 0])[1] += r.taken
    for target, words in taken.values():
        assert abs(words - target) <= 0.1 * target
