"""Groups and links equal those found token by token on whole texts, for odd texts and long ones."""

import collections
import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cabflow.llm import token_alignment as ta
from cabflow.sources.tables import read_table
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def tokenizers():
    return ta.read_tokenizers()


class Whole:
    """Both tokenizers for whole texts, with the bytes of their tokens."""

    def __init__(self, tokenizers):
        self.a, self.b = Tokenizer.from_str(tokenizers.byte_level), SentencePieceProcessor(model_proto=tokenizers.pieces)
        self.a.encode_special_tokens = True
        of = ta.byte_characters()
        self.a_bytes = {i: bytes(of.get(c, 0) for c in token) for token, i in self.a.get_vocab().items()}
        names = [self.b.id_to_piece(i) for i in range(self.b.vocab_size())]
        self.b_bytes = [bytes.fromhex(p[3:5]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(names)]


def plain_groups(whole, text):
    """Groups of a whole text, cut wherever both tokenizers cut."""
    if not text:
        return []
    ids = whole.a.encode(f" {text}", add_special_tokens=False).ids, whole.b.encode(text)
    spelled = [[of[i] for i in x] for x, of in zip(ids, (whole.a_bytes, whole.b_bytes))]
    if any(b"".join(s) != f" {text}".encode() for s in spelled):
        return []
    ends = []
    for tokens in spelled:
        at = 0
        ends.append({(at := at + len(t)): n for n, t in enumerate(tokens, 1)})
    groups, at = [], [0, 0]
    for end in sorted(set(ends[0]) & set(ends[1])):
        upto = [e[end] for e in ends]
        groups.append(tuple(tuple(x[i:j]) for x, i, j in zip(ids, at, upto)))
        at = upto
    return groups


def plain_report(whole, texts):
    links = [collections.Counter((a, b) for x, y in plain_groups(whole, t) for a in x for b in y) for t in texts]
    docs = collections.Counter(p for c in links for p in c)
    highest = collections.Counter()
    for (a, _), n in docs.items():
        highest[a] = max(highest[a], n)
    out = []
    for text, found in zip(texts, links):
        groups = plain_groups(whole, text)
        spelled = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        out.append((sum(len(x) for x, _ in groups), sum(len(y) for _, y in groups), len(groups), sum(found.values()),
                    sum(n for (a, b), n in found.items() if docs[a, b] == highest[a]), sum(n * docs[p] for p, n in found.items()),
                    hashlib.sha256(spelled.encode()).hexdigest() if groups else ""))
    return out


def odd_texts():
    rng = random.Random(5)
    letters = "ab Ab  \n\n\t\r\x1c\x85\xa0 é中文字😀#,.'s<>|0123́İß"
    made = ["".join(rng.choice(letters) for _ in range(rng.randrange(60))) for _ in range(400)]
    return [None, "", " ", "\n", " a", "a ", "a▁b", "<|endoftext|> </s> <0x41>", "x\x00y", "don't  stop\n\n now\nthen", "ab" * 500, "=" * 999, *made, *made[:3]]


def test_groups_break_where_both_end():
    # ranges 0-2, 2-5, 5-6 against 0-1, 1-5, 5-6
    got = ta.group_tokens(np.array([0, 2, 5, 0, 1, 5]), np.array([2, 5, 6, 1, 5, 6]))
    assert got.tolist() == [0, 0, 1, 0, 0, 1]


def test_report_equals_plain_alignment(spark, tokenizers):
    texts = odd_texts()
    docs = spark.createDataFrame([(i, t, i, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_a int, chunk string")
    got = {r.doc_id: tuple(r)[1:] for r in ta.alignment_report(docs, tokenizers).collect()}
    want = plain_report(Whole(tokenizers), texts)
    assert [got[i] for i in range(len(texts))] == want


def test_long_texts_are_aligned_in_parts(tokenizers, monkeypatch):
    text = " ".join(t for t in odd_texts() if t and "▁" not in t)
    [whole] = ta.align_texts(ta.Aligner(tokenizers), [text])
    monkeypatch.setattr(ta, "CHARS_AT_ONCE", 50)
    monkeypatch.setattr(ta, "KNOWN_CHARS", 300)
    [cut] = ta.align_texts(ta.Aligner(tokenizers), [text])
    assert whole.groups_sha256 == cut.groups_sha256 and (whole.counts == cut.counts).all()
    assert (whole.pairs == cut.pairs).all() and (whole.times == cut.times).all()


def test_groups_with_ids_of_both(spark, tokenizers):
    docs = spark.createDataFrame([(1, "Tokenizers differ, naïvely"), (1, None)], "doc_id long, text string")
    rows = ta.aligned_groups(docs, tokenizers).collect()
    want = plain_groups(Whole(tokenizers), "Tokenizers differ, naïvely")
    assert sorted([tuple(g.a), tuple(g.b)] for r in rows for g in r.groups) == sorted(map(list, want)) and rows[0].doc_id == 1


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_all_documents(spark, tokenizers, scale):
    docs = read_table(spark, data_dir(scale), "documents").select("doc_id", "text").collect()
    got = sorted(tuple(r)[1:] for r in ta.aligned_documents(spark, data_dir(scale)).collect())
    assert got == sorted(plain_report(Whole(tokenizers), [r.text for r in docs]))


def test_empty_table(spark, tokenizers):
    assert ta.alignment_report(spark.createDataFrame([], "doc_id long, text string"), tokenizers).collect() == []


def test_no_file_holds_many_chunks(spark, tokenizers, scratch, monkeypatch):
    docs = spark.range(0, 60, 1, 1).selectExpr("id AS doc_id", "concat_ws(' ', 'Number', id, 'and', id * id) AS text")
    want = sorted(map(tuple, ta.alignment_report(docs, tokenizers).collect()))
    monkeypatch.setattr(ta, "CHUNK_PAIRS", 20)
    assert sorted(map(tuple, ta.alignment_report(docs, tokenizers, scratch).collect())) == want
    per_file = [r["count"] for r in spark.read.parquet(f"{scratch}/chunks").groupBy(F.input_file_name()).count().collect()]
    assert sum(per_file) > 10 and max(per_file) <= ta.CHUNKS_PER_FILE
