"""Presence kernels match plain sets of n-grams, folded weights match the landmark kernel, held-out texts are told apart."""

import re

import numpy as np
import pytest

from cabflow.llm import language
from tests.conftest import data_dir


def test_presence_is_the_set_of_ngrams():
    for text in ["", "a", "Ab ab", "état, 中文 😀"]:
        padded = f" {text.lower()} "
        grams = {padded[i:i + n] for n in range(1, 5) for i in range(len(padded) - n + 1)}
        assert 0.97 * len(grams) <= language.presence([text]).sum() <= len(grams)  # a few may share a column
    long = "abcdefg " * 300_000  # longer than one block
    assert (language.presence([long]) == language.presence(["abcdefg " * 9])).all()


def test_long_texts_of_rich_vocabulary():
    # random words of two made-up languages, which use the same letters but not equally often
    rng, letters = np.random.default_rng(1), np.array(list("abcdefghijklmnopqrstuvwxyz    "))
    often = np.geomspace(1, 12, len(letters))
    write = lambda lang, size: "".join(rng.choice(letters, size, p=(often if lang == "x" else often[::-1]) / often.sum()))
    labels = ["x", "y"] * 60
    model = language.fit([write(lang, 600) for lang in labels], labels)
    for size in (600, 20_000, 3_000_000):
        found, scores = language.predict(model, [write("x", size), write("y", size)])
        assert found == ["x", "y"] and scores.min() > 0.6


def test_small_model_and_odd_rows(spark):
    # invented words of two made-up languages
    rows = [(i, f"{a} {a[::-1]} {i}", lang) for i in range(60) for a, lang in [(["thorn wheth", "quelo zaqui"][i % 2], ["x", "y"][i % 2])]]
    docs = spark.createDataFrame([(*r, 0.5) for r in rows] + [(99, None, "x", 0.1), (100, "12 !", None, 0.1), (None, "whethorn", "y", 0.1)],
                                 "doc_id long, text string, lang string, score double")
    got = {r.doc_id: r for r in language.with_language(docs, language.fit_languages(docs)).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang in rows)
    assert (got[99].lang_pred, got[99].score, got[100].lang_pred, got[None].lang_pred) == ("und", 0.0, "und", "x")
    nothing = language.fit_languages(docs.where("false"))
    assert {r.lang_pred for r in language.with_language(docs, nothing).collect()} == {"und"}


def test_rare_labels_of_many_are_learned(spark):
    # 300 made-up languages of a few words each; the later ones have few texts, some of them repeated
    rng, letters = np.random.default_rng(6), list("abcdefghijklmnopqrstuvwxyz")
    words = [["".join(rng.choice(letters, 5)) for _ in range(6)] for _ in range(300)]
    write = lambda k: " ".join(rng.choice(words[k], 40))
    rows = [(n * 1000 + k, write(k), f"l{k:03}") for k in range(300) for n in range(12 if k < 150 else 4)]
    docs = spark.createDataFrame(rows + rows[:50], "doc_id long, text string, lang string")
    model = language.fit_languages(docs)
    assert len(model.languages) == 300
    found, _ = language.predict(model, [write(k) for k in range(300)])
    assert np.mean([f == f"l{k:03}" for k, f in enumerate(found)]) > 0.98 and found[299] == "l299"


def test_folded_weights_equal_the_landmark_kernel():
    # with every text as a landmark the approximation is exact: kernel ridge regression on the same texts, solved directly
    rng = np.random.default_rng(7)
    texts = ["".join(rng.choice(list("abcd efgh" if k % 2 else "hijk lmna"), 80)) for k in range(40)]
    labels = ["x" if k % 2 else "y" for k in range(40)]
    model = language.fit(texts, labels)
    rows = language.text_rows(texts).astype("f8")
    kernel, new = rows @ rows.T, language.text_rows(["abcd hijk", "efgh efgh ab"]).astype("f8")
    target = np.where(np.array(labels) == "x", 1.0, -1.0)
    # both labels weigh the same here, 1/20 for each text
    dual = np.linalg.solve(kernel / 20 + language.RIDGE / 40 * np.eye(40), target / 20)
    assert np.allclose((new @ model.weights)[:, model.languages.index("x")], new @ rows.T @ dual, atol=1e-3)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_held_out_accuracy(spark, scale):
    root = data_dir(scale)
    docs = {r.doc_id: r for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    got = language.predicted_languages(spark, root).collect()
    assert len(got) == len(docs)
    lettered = [r for r in got if docs[r.doc_id].text and re.search(r"[^\W\d_]", docs[r.doc_id].text)]
    assert all(r.lang_pred == "und" and r.score == 0 for r in got if r not in lettered)
    judged = [r.lang_pred == docs[r.doc_id].lang for r in lettered if r.held_out and docs[r.doc_id].lang]
    assert len(judged) > 200 and np.mean(judged) > 0.98 and all(0 <= r.score <= 1 for r in got)
