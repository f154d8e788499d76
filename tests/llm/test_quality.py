"""Preferences are learned, held-out labels are met, and odd texts have defined scores."""

import zlib

import numpy as np
import pytest

from cabflow.llm import quality
from cabflow.sources.tables import read_table
from tests.conftest import data_dir


def test_description_of_parts(monkeypatch):
    text = "The dog, the DOG!! 42\nÉté 😀 été été " * 40
    whole = quality.describe(text)
    monkeypatch.setattr(quality, "PART", len("The dog, the DOG!! 42\nÉté 😀 été été "))
    parts = quality.describe(text)
    assert np.allclose(whole[:-2], parts[:-2]) and np.isclose((whole[:-2] ** 2).sum(), 1)
    assert np.isclose(parts[-2] ** 2, 1 / 9) and not quality.describe("").any()


def test_weights_maximise_the_likelihood_of_preferences():
    rng = np.random.default_rng(2)
    good, bad = np.abs(rng.normal(0.5, 0.3, (60, quality.N_FEATURES))), np.abs(rng.normal(0.4, 0.3, (40, quality.N_FEATURES)))
    model = quality.fit(good, bad, 0.4)
    n = np.arange(60)
    wins = np.concatenate([good[n] - bad[(n * quality.RIVALS + r) % 40] for r in range(quality.RIVALS)])
    scale = np.sqrt((wins ** 2).mean(0)) + 1e-3
    loss = lambda w: np.log1p(np.exp(-wins @ w)).mean() + quality.RIDGE / 2 * ((w * scale) ** 2).sum()
    assert all(loss(model.weights) <= loss(model.weights + rng.normal(0, 0.01, quality.N_FEATURES)) for _ in range(50))
    strengths = np.concatenate([good, bad]) @ model.weights
    assert abs((strengths < model.threshold).mean() - 0.4) < 0.02


def test_small_model_and_odd_rows(spark):
    # invented texts: lines of calm prose and shouted ones
    rows = [(i, ["A quiet line of prose, and another.", "BUY!! NOW!! CHEAP!!"][i % 2] * (1 + i % 5), "x") for i in range(80)]
    rows += [(200, None, "x"), (201, "", "x"), (202, " \n", "x"), (203, "Plain words here.", "x"), (203, "Plain words here.", "x"), (None, "MORE!! OF!! IT!!", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(60)] + [(None, 1), (61, None), (999, 0)], "doc_id long, quality int")
    got = [(r.doc_id, r.score) for r in quality.with_quality(docs, quality.fit_quality(docs, labels)).collect()]
    assert all((s >= quality.ACCEPTED) == (i % 2 == 0) for i, s in got if i is not None and i < 80)
    assert [s >= quality.ACCEPTED for i, s in got if i in (203, None)] == [True, True, False]
    assert {s for i, s in got if i in (200, 201, 202)} == {0.0}
    nothing = quality.fit_quality(docs, labels.where("false"))
    assert {r.score for r in quality.with_quality(docs, nothing).collect()} == {0.0, 0.5}
    assert quality.with_quality(docs.where("false"), nothing).collect() == []


def test_every_labelled_text_counts(spark, monkeypatch):
    # invented texts: calm prose is preferred, shouted lines are not; there are few of these
    texts = [["A quiet line of prose, and another. ", "BUY!! NOW!! CHEAP!! "][i % 10 == 0] * (1 + i % 5) + f"{i * i}" for i in range(600)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.range(600).selectExpr("id AS doc_id", "int(id % 10 != 0) AS quality")
    x = np.array([quality.describe(t) for t in texts])
    bad = np.arange(600) % 10 == 0
    whole, one_group = quality.fit(x[~bad], x[bad], 0.1), quality.fit_quality(docs, labels)
    assert np.allclose(whole.weights, one_group.weights, atol=1e-2) and np.isclose(whole.threshold, one_group.threshold, atol=1e-2)
    monkeypatch.setattr(quality, "GROUP", 50)
    monkeypatch.setattr(quality, "RARER", 20)
    seen = []
    monkeypatch.setattr(quality, "fit_weights", lambda total: seen.append(total(lambda wins: np.full((1, quality.N_FEATURES), len(wins)))) or whole.weights)
    many_groups = quality.fit_quality(docs, labels)
    assert seen[0][0, 0] >= 540 * quality.RIVALS
    assert np.isclose(many_groups.threshold, whole.threshold, atol=1e-4) and np.isclose(many_groups.spread, whole.spread, atol=1e-4)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_held_out_labels(spark, scale):
    root = data_dir(scale)
    got = {r.doc_id: r for r in quality.scored_documents(spark, root).collect()}
    labels = [r for r in read_table(spark, root, "labels").collect() if r.quality is not None and r.doc_id in got]
    held = [r for r in labels if got[r.doc_id].held_out]
    assert all(got[r.doc_id].held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in labels)
    assert len(held) > 30 and np.mean([got[r.doc_id].predicted == r.quality for r in held]) > 0.95
    assert len(got) == read_table(spark, root, "documents").select("doc_id").distinct().count() and all(0 <= r.score <= 1 for r in got.values())
