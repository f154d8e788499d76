"""Packed token ids give back what the tokenizer returned for the whole text, at any position."""

import os
import random
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cabflow.llm import token_blocks as tb
from tests.conftest import data_dir


@settings(max_examples=60, deadline=None)
@given(st.integers(1, 32), st.lists(st.integers(0, 2**32 - 1), max_size=300), st.data())
def test_any_slice_of_packed_ids_is_exact(bits, ids, data):
    ids = np.array(ids, "<u4") & np.uint32((1 << bits) - 1)
    start = data.draw(st.integers(0, len(ids)))
    length = data.draw(st.integers(0, len(ids) - start))
    assert tb.unpack_ids(tb.pack_ids(ids, bits), bits, start, length).tolist() == ids[start:start + length].tolist()


def _expected(rows):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tb.read_tokenizer())
    start, out = 0, []
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        out.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    return out


def random_words():
    """Made-up words of letters, marks and signs from many scripts, which some tokenizers join and others don't."""
    rng = random.Random(4)
    signs = "aAbBzZéÉİıßẞǅΣσжЖ中\u0301\u0307\u0345١2½ªº'’-.,!?#$%&*|_@<>/~^`´¨😀\u200d\u180e"
    return ["".join(rng.choice(signs) for _ in range(rng.randrange(1, 8))) for _ in range(20_000)]


def test_odd_texts_equal_the_tokenizer_on_the_whole_text(spark, scratch):
    rows = [(-3, None), (0, ""), (2, " \t\n"), (5, "It's the DOGS' tail,  isn't it?!"), (6, "a\x1cb c d"),
            (7, "x<|endoftext|>y, <|endoftext|>"), (8, "Ünï-cødé ΟΔΟΣ, 12,5 %... 中文。"), (9, "word " * 70_000 + "end."),
            (11, "état; ''s")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in reversed(rows)], "doc_id long, text string, ids string")
    tb.token_blocks(docs, tb.read_tokenizer()).write.parquet(f"{scratch}/blocks")
    got = tb.read_token_blocks(spark.read.parquet(f"{scratch}/blocks")).collect()
    assert sorted((r.doc_id, r.start, r.n_tokens, zlib.crc32(r.ids)) for r in got) == _expected(rows)


def test_no_documents_give_no_rows(spark, scratch):
    docs = spark.createDataFrame([], "doc_id long, text string")
    tb.token_blocks(docs, tb.read_tokenizer()).write.parquet(f"{scratch}/blocks")
    assert tb.read_token_blocks(spark.read.parquet(f"{scratch}/blocks")).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_whole_table_matches_the_tokenizer(spark, scale):
    root = data_dir(scale)
    docs = spark.read.parquet(os.path.join(root, "documents.parquet")).orderBy("doc_id").select("doc_id", "text").collect()
    assert sorted(tuple(r) for r in tb.encoded_documents(spark, root).collect()) == _expected(docs)
