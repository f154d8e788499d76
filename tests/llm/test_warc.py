"""Archives give back every payload, in chunks, with the digests and references of a plain computation."""

import hashlib
import os

import pytest

from cabflow.llm import warc
from tests.conftest import data_dir


def _plain(rows):
    payloads = [(i, (h or "").encode()) for i, h in rows]
    first = {}
    for i, p in payloads:
        if len(p) >= 100 and i is not None:
            first[p] = min(i, first.get(p, i))
    refers = [first.get(p) if first.get(p) != i else None for i, p in payloads]
    return [(i, len(p), hashlib.sha256(p).hexdigest(), "response" if r is None else "revisit", r) for (i, p), r in zip(payloads, refers)]


def test_odd_pages_survive_in_chunks(spark, scratch):
    twice = "<p>é WARC/1.1\r\n\r\nWARC-Type: response\r\n</p>" * 4
    rows = [(1, None), (2, ""), (3, twice), (7, twice), (5, "short"), (6, "short"), (8, "x\r\n\r\n" * 50_000), (9, "é" * 500), (4, "\r\n")]
    pages = spark.createDataFrame([(i, None if i == 3 else f"http://a b/\r\n{i}?q=é", h, 0) for i, h in rows],
                                  "page_id long, url string, html string, digest int")
    segments = warc.write_archives(warc.record_chunks(pages, 999), scratch)
    chunks = warc.read_archives(segments, 1000).collect()
    whole = {}
    for r in sorted(chunks, key=lambda r: (r.page_id, r.chunk)):
        whole[r.page_id] = whole.get(r.page_id, b"") + (r.data or b"")
        assert len(r.data or b"") <= 1000
        if r.record_type == "response":
            assert (r.bytes_so_far, r.digest_so_far) == (len(whole[r.page_id]), hashlib.sha256(whole[r.page_id]).hexdigest())
    assert whole == {i: b"" if i == 7 else (h or "").encode() for i, h in rows}
    got = [(r.page_id, r.bytes_so_far, r.digest_so_far, r.record_type, r.refers_to) for r in chunks if r.is_last]
    assert sorted(got) == sorted(_plain(rows))


def test_segments_split_an_archive(spark, scratch, monkeypatch):
    pages = spark.range(50).selectExpr("id page_id", "'u' url", "repeat(cast(id as string), 500) html").coalesce(1)
    monkeypatch.setattr(warc, "SEGMENT_BYTES", 5000)
    segments = warc.write_archives(warc.record_chunks(pages), scratch)
    assert segments.count() > 5 and len([f for f in os.listdir(scratch) if f.endswith(".warc")]) == 1
    assert sorted(r.page_id for r in warc.read_archives(segments).collect()) == list(range(50))


def test_no_pages_and_missing_ids(spark, scratch):
    html = "<p>made up for this test</p>" * 9
    pages = spark.createDataFrame([(None, "u", html), (2, "u", html), (2, "u", html), (3, "u", html)], "page_id long, url string, html string")
    rows = warc.read_archives(warc.write_archives(warc.record_chunks(pages), f"{scratch}/a")).collect()
    assert sorted((r.page_id or 0, r.refers_to or 0) for r in rows) == [(0, 2), (2, 0), (2, 0), (3, 2)]
    assert warc.read_archives(warc.write_archives(warc.record_chunks(pages.where("false")), f"{scratch}/b")).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_whole_table_matches_a_plain_computation(spark, scale):
    root = data_dir(scale)
    pages = [(r.page_id, r.html) for r in spark.read.parquet(f"{root}/pages.parquet").collect()]
    assert sorted(tuple(r) for r in warc.archived_pages(spark, root).collect()) == sorted(_plain(pages))
