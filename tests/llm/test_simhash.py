"""Fingerprints, links and groups equal a plain computation over all pairs."""

import random

import numpy as np
import pytest
import xxhash

from cabflow.llm import simhash
from cabflow.llm.components import connected_components
from tests.conftest import data_dir


def _plain_fingerprint(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        lower = lower.replace(c, " ")
    words = [w for w in lower.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def _plain_groups(prints):
    """Smallest reachable id by comparing every pair."""
    group = {i: i for i in prints}
    changed = True
    near = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 4]
    while changed:
        changed = False
        for a, b in near:
            low = min(group[a], group[b])
            if group[a] != low or group[b] != low:
                group[a] = group[b] = low
                changed = True
    return group


def test_fingerprints_of_odd_texts():
    for text in [None, "", " \n\t ", "One", "A b", "a B c d", "É é ABC\x0bdef\x1cg h i j k", "x " * 70_000 + "y z", "same " * 9]:
        assert simhash.fingerprint(text) == _plain_fingerprint(text)


@pytest.mark.parametrize("bucket_rows", [4096, 20])
def test_groups_equal_all_pairs_even_in_split_buckets(spark, scratch, monkeypatch, bucket_rows):
    monkeypatch.setattr(simhash, "BUCKET_ROWS", bucket_rows)
    rng = random.Random(3)
    centres = [rng.getrandbits(64) for _ in range(12)] + [0]
    prints = {}
    for i in range(600):
        value = rng.choice(centres[:3] if i % 2 else centres)
        for _ in range(rng.randrange(8)):
            value ^= 1 << rng.randrange(64)
        prints[i] = value
    table = spark.createDataFrame([(i, int(np.uint64(v).view("i8"))) for i, v in prints.items()], "doc_id long, fingerprint long")
    links = (simhash.filed(table).repartition("bucket").sortWithinPartitions("bucket").select("bucket", "fingerprint")
             .mapInArrow(simhash._task_links, "a long, b long"))
    found = {r.node: r.component for r in connected_components(links, f"{scratch}/links").collect()}
    want = _plain_groups(prints)
    signed = {i: int(np.uint64(v).view("i8")) for i, v in prints.items()}
    got = {i: found.get(s, s) for i, s in signed.items()}
    assert {(want[a] == want[b]) == (got[a] == got[b]) for a in prints for b in prints} == {True}


def test_components_of_long_paths_and_stars(spark, scratch):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 300)] + [(500, 501), (501, 500), (7, 7), (900, 900), (None, 1)]
    got = connected_components(spark.createDataFrame(edges, "a long, b long"), f"{scratch}/cc").collect()
    assert {r.node: r.component for r in got} == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 300)}, 500: 500, 501: 500}
    assert len(got) == 243


def test_rows_without_id_or_text(spark):
    docs = spark.createDataFrame([(None, "a b c d e"), (5, "A b c d e"), (3, "a b c d e"), (9, None), (8, ""), (None, "q r s t u v")],
                                 "doc_id long, text string")
    got = simhash.near_duplicate_groups(docs).collect()
    assert sorted((r.doc_id or -1, r.component_id or -1) for r in got) == [(-1, -1), (-1, 3), (3, 3), (5, 3), (8, 8), (9, 8)]
    assert simhash.near_duplicate_groups(docs.where("false")).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_corpus_groups_equal_all_pairs(spark, scale):
    root = data_dir(scale)
    prints = {r.doc_id: _plain_fingerprint(r.text) for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    want = _plain_groups(prints)
    got = simhash.near_duplicates(spark, root).collect()
    assert sorted(tuple(r) for r in got) == sorted((i, f"{v:016x}", want[i]) for i, v in prints.items())
