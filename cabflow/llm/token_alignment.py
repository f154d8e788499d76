"""Align the tokens that two tokenizers make of the same text, and count which ids stand for each other.

Both tokenizers cut a text into byte ranges. All ranges are sorted by their start, and the furthest end so far is
carried along: a range that starts there begins a new group. So a group is the shortest stretch at whose ends both
tokenizers cut, and each of its first tokens is linked to each of its second ones.

Neither tokenizer joins a visible character to the space or line break after it, so texts are cut there, and a worker
aligns each different piece once. Links are kept per document as pairs of ids with a number of times, never one by one.

A text has no tokens if it is null or empty, or if one tokenizer changes it so that its tokens no longer spell the text.
Rows that repeat a ``doc_id`` are documents of their own. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.session import run_dir
from cabflow.sources.tables import read_table, stored

#: Where a text may be cut: before a space or line break that follows a visible character.
CUT = re.compile(r"(?<=\S)(?=[ \n])")
#: What the byte-level tokenizer takes for a word.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters that are aligned at once, and those of all pieces that a worker remembers before it starts afresh.
CHARS_AT_ONCE = 1 << 18
KNOWN_CHARS = 2_000_000
#: Pairs of ids, one for each document that has them, after which a chunk of documents is closed.
CHUNK_PAIRS = 1 << 19
#: Chunks in a file. A task that reads a file holds all of them, however many documents it was written from.
CHUNKS_PER_FILE = 4
#: A pair of ids is one number: the first tokenizer's id times this, plus the second one's.
SHIFT = 20

CHUNK_SCHEMA = ("chunk string, doc_ids array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>, "
                "hashes array<string>, pairs array<long>, docs array<int>, n_pairs array<int>, pair_of binary, times binary")
REPORT_SCHEMA = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")


class Tokenizers(NamedTuple):
    """A byte-level tokenizer (its JSON file) and a sentence-piece model (its bytes)."""

    byte_level: str
    pieces: bytes


def read_tokenizers(byte_level: str | None = None, pieces: str | None = None) -> Tokenizers:
    """Read both files; they default to the 50k byte-level and the 32k piece vocabulary in ``TOKENIZER_DIR``."""
    folder = os.environ.get("TOKENIZER_DIR", "")
    with open(byte_level or os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as a, \
            open(pieces or os.path.join(folder, "piece_bpe_32k.model"), "rb") as b:
        return Tokenizers(a.read(), b.read())


def byte_characters() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: visible ones for themselves, the rest from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + n): b for n, b in enumerate(others)}


def group_tokens(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Group number of each byte range: a group breaks where a start reaches the furthest end before it."""
    order = np.lexsort((ends, starts))
    furthest = np.maximum.accumulate(ends[order])
    breaks = np.ones(len(order), bool)
    breaks[1:] = starts[order][1:] >= furthest[:-1]
    groups = np.empty(len(order), "i8")
    groups[order] = np.cumsum(breaks) - 1
    return groups


def _runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different keys in order, and how often each occurs."""
    return np.unique(keys, return_counts=True)


def _spread(first: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Positions ``first[i]`` to ``first[i] + length[i]`` for all i in a row."""
    before = np.cumsum(length) - length
    return np.repeat(first - before, length) + np.arange(length.sum())


def link_pairs(a_group: np.ndarray, a_ids: np.ndarray, b_group: np.ndarray, b_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All links inside groups as ``(group, pair, times)``; ids that repeat in a group are taken together."""
    mask = (1 << SHIFT) - 1
    a_keys, a_times = _runs(a_group << SHIFT | a_ids)
    b_keys, b_times = _runs(b_group << SHIFT | b_ids)
    of = a_keys >> SHIFT
    first, end = np.searchsorted(b_keys, of << SHIFT), np.searchsorted(b_keys, (of + 1) << SHIFT)
    length = end - first
    b = _spread(first, length)
    return (np.repeat(of, length), np.repeat(a_keys & mask, length) << SHIFT | b_keys[b] & mask,
            np.repeat(a_times, length) * b_times[b])


def merge_ranks(byte_level: str) -> tuple[dict[bytes, int], np.ndarray]:
    """The single bytes and merges of a byte-level tokenizer in order of preference, and the id of each."""
    model, of = json.loads(byte_level)["model"], byte_characters()
    merged = ["".join(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
    names = list(dict.fromkeys([*of, *merged]))
    return {bytes(of[c] for c in name): n for n, name in enumerate(names)}, np.array([model["vocab"][name] for name in names])


class Aligner:
    """Aligns texts piece by piece. Each known piece has its groups as text, its counts and its links.

    A piece begins with a space or line break and is known by its text; that of a plain word goes without the space.
    """

    def __init__(self, tokenizers: Tokenizers):
        import sentencepiece
        import tiktoken

        ranks, self.a_ids = merge_ranks(tokenizers.byte_level)
        self.a = tiktoken.Encoding("byte-level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=tokenizers.pieces)
        names = [self.b.id_to_piece(i) for i in range(self.b.vocab_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(names)]
        self.a_size, self.b_size = (np.array(list(map(len, t)), "i8") for t in (ranks, self.b_bytes))
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.known_chars = 0
        self.groups: list[str] = []
        #: Columns: tokens of both tokenizers, groups, links, first pair, number of pairs, and whether the tokens spell the piece.
        self.counts = np.zeros((0, 7), "i8")
        self.pairs, self.times = np.zeros(0, "i8"), np.zeros(0, "i8")

    def _encode(self, keys: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ranks and ids of both tokenizers for all pieces in a row, their numbers per piece, and which pieces they spell.

        Words and lines that begin with one are a text of their own when put together, and the first tokenizer gets it whole.
        """
        raw = [(k if k[0] in " \n" else f" {k}").encode() for k in keys]
        size = np.fromiter(map(len, raw), "i8", len(keys))
        plain = np.fromiter((k[0] != " " and len(k.split()) == 1 and not k[-1].isspace() and not k[1:2].isspace() for k in keys), bool, len(keys))
        if plain.all():
            a = np.array(self.a.encode_ordinary(b"".join(raw).decode()), "i8")
            n_a = np.diff(np.searchsorted(np.cumsum(self.a_size[a]), np.cumsum(size), "right"), prepend=0)
        else:
            a_ids = [self.a.encode_ordinary(r.decode()) for r in raw]
            n_a = np.fromiter(map(len, a_ids), "i8", len(keys))
            a = np.fromiter(chain.from_iterable(a_ids), "i8", n_a.sum())
        # the model adds a space to every text; before a line break that is a token of its own, which is dropped
        b_ids = self.b.encode([k if k[0] not in " \n" else f"\n{k}" for k in keys], num_threads=1)
        b_ids = [ids if k[0] not in " \n" else ids[2:] for k, ids in zip(keys, b_ids)]
        n_b = np.fromiter(map(len, b_ids), "i8", len(keys))
        b = np.fromiter(chain.from_iterable(b_ids), "i8", n_b.sum())
        spelled = np.ones(len(keys), bool)
        if b"".join(map(self.b_bytes.__getitem__, b.tolist())) != b"".join(raw):
            spelled = np.fromiter((b"".join(map(self.b_bytes.__getitem__, ids)) == r for ids, r in zip(b_ids, raw)), bool, len(keys))
            a, b = a[np.repeat(spelled, n_a)], b[np.repeat(spelled, n_b)]
            n_a, n_b = n_a * spelled, n_b * spelled
        return a, b, n_a, n_b, spelled

    def _add(self, keys: list[str]) -> None:
        """Encode new pieces and lay them behind each other on one line of bytes, so that all are grouped at once."""
        a, b, n_a, n_b, spelled = self._encode(keys)
        a_end, b_end = np.cumsum(self.a_size[a]), np.cumsum(self.b_size[b])
        group = group_tokens(np.concatenate([a_end - self.a_size[a], b_end - self.b_size[b]]), np.concatenate([a_end, b_end]))
        a, a_group, b_group = self.a_ids[a], group[:len(a)], group[len(a):]
        n_groups = int(group.max()) + 1 if len(group) else 0
        piece_of = np.zeros(n_groups, "i8")
        piece_of[a_group] = np.repeat(np.arange(len(keys)), n_a)
        of, pairs, times = link_pairs(a_group, a, b_group, b)
        links, n_pairs, groups = (np.bincount(piece_of[x], w, len(keys)).astype("i8") for x, w in ((of, times), (of, None), (np.arange(n_groups), None)))
        first = len(self.pairs) + np.cumsum(n_pairs) - n_pairs
        self.known.update(zip(keys, range(len(self.groups), len(self.groups) + len(keys))))
        self.groups += self._spell(a, a_group, b, b_group, groups)
        self.counts = np.concatenate([self.counts, np.stack([n_a, n_b, groups, links, first, n_pairs, spelled], 1)])
        self.pairs, self.times = np.concatenate([self.pairs, pairs]), np.concatenate([self.times, times])

    @staticmethod
    def _spell(a: np.ndarray, a_group: np.ndarray, b: np.ndarray, b_group: np.ndarray, groups: np.ndarray) -> list[str]:
        """Groups of each piece as ``a1,a2|b1;a3|b2``."""
        sides = []
        for ids, of in ((a, a_group), (b, b_group)):
            names = list(map(str, ids.tolist()))
            ends = np.cumsum(np.bincount(of, minlength=int(groups.sum()))).tolist()
            sides.append([names[i] if j - i == 1 else ",".join(names[i:j]) for i, j in zip([0, *ends], ends)])
        each = [f"{x}|{y}" for x, y in zip(*sides)]
        ends = np.cumsum(groups).tolist()
        return [";".join(each[i:j]) for i, j in zip([0, *ends], ends)]

    @staticmethod
    def cut(text: str) -> list[str]:
        """Pieces of a text that begins with a space or line break."""
        keys = text[1:].replace("\n", " \n").split(" ")
        # as many words as pieces, none of them empty: no white space other than single spaces and line breaks
        if text[0] == " " and len(keys) == len(text.split()) and "" not in keys and "\n" not in keys:
            return keys
        return CUT.split(text)

    def learn(self, texts: list[list[str]]) -> None:
        """Make the pieces of all ``texts`` known; others may be forgotten."""
        if self.known_chars > KNOWN_CHARS:
            self.forget()
        if new := {k for keys in texts for k in keys if k not in self.known}:
            self.known_chars += sum(map(len, new))
            plain = [k for k in new if k[0] != " " and not k[1:2].isspace()]
            for keys in (plain, list(new.difference(plain))):
                if keys:
                    self._add(keys)

    def places(self, keys: list[str]) -> np.ndarray:
        """Numbers of known pieces."""
        return np.fromiter(map(self.known.__getitem__, keys), "i8", len(keys))


def parts(text: str) -> Iterator[str]:
    """A long text in parts of about ``CHARS_AT_ONCE`` characters, cut between pieces."""
    start = 0
    while len(text) - start > CHARS_AT_ONCE and (cut := CUT.search(text, start + CHARS_AT_ONCE)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


class Document(NamedTuple):
    """One aligned text: numbers of tokens, groups and links, the links as different pairs, and the hash of its groups."""

    counts: np.ndarray
    pairs: np.ndarray
    times: np.ndarray
    groups_sha256: str


NOTHING = Document(np.zeros(4, "i8"), np.zeros(0, "i8"), np.zeros(0, "i8"), "")


def _total(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different keys in order, with the sum of their times."""
    if not len(keys):
        return keys, times
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(times[order], first)


def _align(aligner: Aligner, text: Iterable[list[str]]) -> Document:
    """Align a text given as lists of pieces; each list is known by the time it is read."""
    counts, digest, found = np.zeros(4, "i8"), hashlib.sha256(), []
    for keys in text:
        places = aligner.places(keys)
        rows = aligner.counts[places]
        if not rows[:, 6].all():
            return NOTHING
        counts += rows[:, :4].sum(0)
        digest.update((";" * bool(found) + ";".join(map(aligner.groups.__getitem__, places.tolist()))).encode())
        different, often = _runs(places)
        first, length = aligner.counts[different, 4], aligner.counts[different, 5]
        at = _spread(first, length)
        found.append(_total(aligner.pairs[at], aligner.times[at] * np.repeat(often, length)))
    if not found:
        return NOTHING
    pairs, times = found[0] if len(found) == 1 else _total(*map(np.concatenate, zip(*found)))
    return Document(counts, pairs, times, digest.hexdigest())


def known_parts(aligner: Aligner, text: str) -> Iterator[list[str]]:
    """Pieces of a text with a space before it, a part at a time, each made known."""
    for part in parts(f" {text}"):
        keys = aligner.cut(part)
        aligner.learn([keys])
        yield keys


def align_texts(aligner: Aligner, texts: Iterable[str | None]) -> Iterator[Document]:
    """Align whole texts, which both tokenizers see with a space before them; short ones are learned together."""
    short, held = [], 0

    def close() -> Iterator[Document]:
        aligner.learn(short)
        return (_align(aligner, [keys] if keys else []) for keys in short)

    for text in texts:
        if held + len(text or "") > CHARS_AT_ONCE:
            yield from close()
            short, held = [], 0
        if text and len(text) > CHARS_AT_ONCE:
            yield _align(aligner, known_parts(aligner, text))
        else:
            short.append(aligner.cut(f" {text}") if text else [])
            held += len(text or "")
    yield from close()


_ALIGNERS: dict[int, Aligner] = {}


def worker_aligner(tokenizers: Tokenizers) -> Aligner:
    """The worker's own aligner for these tokenizers, kept from task to task."""
    key = hash(tokenizers)
    if key not in _ALIGNERS:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _ALIGNERS.clear()
        _ALIGNERS[key] = Aligner(tokenizers)
    return _ALIGNERS[key]


def aligned_groups(docs: DataFrame, tokenizers: Tokenizers) -> DataFrame:
    """``(doc_id, groups)``: each group of ``docs`` (doc_id, text) in order, with the ids of both tokenizers."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizers)

    @F.pandas_udf("array<struct<a: array<int>, b: array<int>>>")
    def groups(texts):
        import pandas as pd

        aligner, out = worker_aligner(shared.value), []
        for text in texts:
            rows = []
            for keys in known_parts(aligner, text) if text else ():
                places = aligner.places(keys)
                if not aligner.counts[places, 6].all():
                    rows = []
                    break
                for group in ";".join(aligner.groups[i] for i in places).split(";"):
                    rows.append(dict(zip("ab", ([int(i) for i in side.split(",")] for side in group.split("|")))))
            out.append(rows)
        return pd.Series(out)

    return docs.select("doc_id", groups("text").alias("groups"))


def _chunks(docs: DataFrame, tokenizers: Tokenizers) -> DataFrame:
    """Aligned documents in chunks: the different pairs of a chunk, and each document's links as places among them."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizers)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        aligner, task = worker_aligner(shared.value), TaskContext.get().partitionId()
        doc_ids, found, held, n = [], [], 0, 0

        def close() -> pa.RecordBatch:
            pairs, pair_of, docs_with = np.unique(np.concatenate([d.pairs for d in found]), return_inverse=True, return_counts=True)
            counts = np.stack([d.counts for d in found])
            row = {"chunk": f"{task}-{n}", "doc_ids": doc_ids, "n_a": counts[:, 0], "n_b": counts[:, 1], "n_groups": counts[:, 2],
                   "n_links": counts[:, 3], "hashes": [d.groups_sha256 for d in found], "pairs": pairs, "docs": docs_with.astype("i4"),
                   "n_pairs": np.array([len(d.pairs) for d in found], "i4"), "pair_of": pair_of.astype("<i4").tobytes(),
                   "times": np.concatenate([d.times for d in found]).astype("<i8").tobytes()}
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row.values(), ARROW_CHUNKS.types)], schema=ARROW_CHUNKS)

        for batch in batches:
            for doc_id, doc in zip(batch.column(0).to_pylist(), align_texts(aligner, (t.as_py() for t in batch.column(1)))):
                doc_ids.append(doc_id)
                found.append(doc)
                held += len(found[-1].pairs) + 1
                if held >= CHUNK_PAIRS:
                    yield close()
                    doc_ids, found, held, n = [], [], 0, n + 1
        if found:
            yield close()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(align, CHUNK_SCHEMA)


_LONGS = pa.list_(pa.int64())
ARROW_CHUNKS = pa.schema([("chunk", pa.string()), ("doc_ids", _LONGS), ("n_a", _LONGS), ("n_b", _LONGS), ("n_groups", _LONGS), ("n_links", _LONGS),
                          ("hashes", pa.list_(pa.string())), ("pairs", _LONGS), ("docs", pa.list_(pa.int32())), ("n_pairs", pa.list_(pa.int32())),
                          ("pair_of", pa.binary()), ("times", pa.binary())])


def pair_counts(chunks: DataFrame) -> DataFrame:
    """``(pair, count, best)``: documents that link both ids, and whether no other pair of the first id has more.

    The highest counts are one row per id of the first vocabulary.
    """
    counts = chunks.select(F.explode(F.arrays_zip("pairs", "docs")).alias("p")).groupBy(F.col("p.pairs").alias("pair")).agg(F.sum("p.docs").alias("count"))
    counts = counts.withColumn("a_id", F.shiftright("pair", SHIFT))
    highest = counts.groupBy("a_id").agg(F.max("count").alias("highest"))
    return counts.join(F.broadcast(highest), "a_id").select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))


def alignment_report(docs: DataFrame, tokenizers: Tokenizers, folder: str | None = None) -> DataFrame:
    """Per document: tokens, groups and links, and how usual its links are in the whole corpus.

    ``n_best`` counts links whose pair of ids is found in as many documents as any pair of the first id, ``count_sum``
    adds up those numbers of documents. Chunks of aligned documents are kept in ``folder``; only their different pairs
    are joined with the corpus-wide counts, and a chunk holds a bounded number of them beside its last document.
    """
    folder = folder or run_dir(docs.sparkSession, "token_alignment")
    chunks = stored(_chunks(docs, tokenizers), f"{folder}/chunks", CHUNKS_PER_FILE)
    counts = stored(pair_counts(chunks), f"{folder}/counts")
    counted = (chunks.select("chunk", F.posexplode("pairs").alias("place", "pair")).join(counts, "pair")
               .groupBy("chunk").agg(F.collect_list(F.struct("place", "count", "best")).alias("counts")))

    def report(chunk: pa.Table) -> pa.Table:
        row = {name: chunk.column(name)[0] for name in chunk.column_names}
        ends = np.cumsum(row["n_pairs"].values.to_numpy())
        times = np.frombuffer(row["times"].as_buffer(), "<i8")
        sums = np.zeros((2, len(ends)), "i8")
        if len(times):
            place, count, best = (row["counts"].values.field(k).to_numpy(zero_copy_only=False) for k in range(3))
            in_order = np.zeros((2, len(place)), "i8")
            in_order[:, place] = best, count
            # one more entry, so that documents without links at the end have a place to start from
            each = np.zeros((2, len(times) + 1), "i8")
            each[:, :-1] = in_order[:, np.frombuffer(row["pair_of"].as_buffer(), "<i4")] * times
            upto = np.concatenate([np.zeros((2, 1), "i8"), np.cumsum(each, 1)], 1)
            sums = upto[:, ends] - upto[:, np.concatenate([[0], ends[:-1]])]
        return pa.Table.from_arrays(
            [row[c].values for c in ("doc_ids", "n_a", "n_b", "n_groups", "n_links")]
            + [pa.array(sums[0]), pa.array(sums[1]), row["hashes"].values],
            ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])

    # by chunk, so that a worker holds one at a time
    return chunks.drop("pairs", "docs").join(counted, "chunk", "left").groupBy("chunk").applyInArrow(report, REPORT_SCHEMA)


def aligned_documents(spark: SparkSession, tables_root: str, byte_level: str | None = None, pieces: str | None = None) -> DataFrame:
    """Align two vocabularies over all documents and report each document's groups and links."""
    return alignment_report(read_table(spark, tables_root, "documents"), read_tokenizers(byte_level, pieces))
