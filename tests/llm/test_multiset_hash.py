"""Paragraph sums ignore order, follow edits, and pair every document with the next one."""

import hashlib
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cabflow.llm import multiset_hash as mh
from tests.conftest import data_dir

LINES = st.lists(st.text(st.characters(exclude_characters="\n", exclude_categories=["Cs"]), max_size=40), min_size=1, max_size=6)


@settings(max_examples=60, deadline=None)
@given(LINES, LINES, st.randoms())
def test_order_is_free_and_edits_are_sums(kept, other, rng):
    whole, shuffled = kept + other, kept + other
    rng.shuffle(shuffled)
    of = lambda lines: mh.to_text(mh.vector("\n".join(lines)))
    assert of(whole) == of(shuffled)
    assert mh.insert(of(kept), "\n".join(other)) == of(whole)
    assert mh.delete(of(whole), "\n".join(other)) == of(kept)
    if sorted(kept) != sorted(other):
        assert of(kept) != of(other)


def test_windows_that_repeat_very_often():
    whole, half = mh.vector("x" * 40_000), mh.vector("x" * 20_000 + "\nother words at the end")
    assert mh.likeness(whole, half) > 0.99
    assert mh.delete(mh.insert(mh.to_text(half), "x" * 40_000), "x" * 40_000) == mh.to_text(half)


def _plain(rows):
    """Document, edited text and following text, by sorting everything."""
    rows = [(i, t or "") for i, t in sorted(rows)]
    out = {}
    for k, (i, text) in enumerate(rows):
        following, half = rows[(k + 1) % len(rows)][1], len(text) // 2
        out[i] = text, text[:len(text) - half] + following[:half], following
    return out


def _check(got, want):
    assert sorted(r.doc_id for r in got) == sorted(want)
    for r in got:
        text, edited, following = want[r.doc_id]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert r.fingerprint == mh.to_text(mh.vector(text)) and r.edited_fingerprint == mh.to_text(mh.vector(edited))
        assert 0 <= r.near_next <= 1 and (r.near_next == 1) == (r.fingerprint == mh.to_text(mh.vector(following)))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_whole_table(spark, scale):
    root = data_dir(scale)
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{root}/documents.parquet").collect()]
    got = mh.fingerprinted_documents(spark, root).collect()
    _check(got, _plain(rows))
    long = [r for r in got if r.n_chars > 2000]
    assert sum(0.3 < r.near_edited < 0.8 for r in long) > 0.9 * len(long)


def test_few_far_apart_and_empty_documents(spark, tmp_path):
    for name, rows in {"one": [(5, "alone in the world")], "far": [(-2**62, "a\nb"), (2**62, None), (7, "x" * 300_000), (8, "")], "none": []}.items():
        folder = os.path.join(tmp_path, name)
        spark.createDataFrame([(i, t, True) for i, t in rows], "doc_id long, text string, extra boolean").write.parquet(f"{folder}/documents.parquet")
        _check(mh.fingerprinted_documents(spark, folder).collect(), _plain(rows) if rows else {})
