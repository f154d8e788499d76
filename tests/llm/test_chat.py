"""Rendered conversations equal those kept by comparing every conversation with every other."""

import pytest

from cabflow.llm import chat
from tests.conftest import data_dir


def _plain(rows):
    """Maximal conversations by direct comparison; rows are (conv_id, turn, role, text)."""
    talks = {}
    for c, turn, role, text in set((c, t, r or "", x or "") for c, t, r, x in rows if c is not None):
        talks.setdefault(c, []).append((turn is not None, turn or 0, role, text))
    talks = [(c, [t[2:] for t in sorted(turns)]) for c, turns in talks.items()]
    talks += [(None, [(r or "", x or "")]) for c, _, r, x in rows if c is None]
    kept, beginnings = {}, {tuple(t[:n]) for _, t in talks for n in range(1, len(t))}
    for c, t in sorted(talks, key=lambda x: (x[0] is None, x[0] or 0)):
        if tuple(t) not in beginnings:
            first, n = kept.get(tuple(t), (c, 0))
            kept[tuple(t)] = first, n + 1
    return sorted(
        (c or 0, len(t), n, "".join(f"<|im_start|>{r}\n{x}<|im_end|>\n" for r, x in t)) for t, (c, n) in kept.items())


def _run(spark, rows):
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, hash string")
    return sorted((r.conv_id or 0, r.n_turns, r.n_copies, r.text) for r in chat.render_conversations(turns).collect())


def test_snapshots_copies_and_odd_rows(spark):
    # chat turns made up for this test
    talk = [("system", "be brief"), ("user", "hi"), ("assistant", "hello"), ("user", None), (None, "?")]
    rows = [(c, n, *t) for c, last in ((1, 1), (2, 3), (3, 5), (4, 5), (5, 4)) for n, t in enumerate(talk[:last])]
    rows += [(6, 0, "user", "hi"), (6, 1, "assistant", "hello"), (7, 0, "assistant", "hello"), (7, 1, "user", "hi")]
    rows += [(8, 0, "user", "hi")] * 3 + [(9, None, "user", "late"), (9, 0, "user", "b"), (9, 0, "user", "a"), (None, 1, "user", "no id")]
    got = _run(spark, rows)
    assert got == _plain(rows)
    assert [r[0] for r in got] == [0, 3, 6, 7, 9]
    assert _run(spark, []) == []


def test_rows_without_an_id_stay_apart(spark):
    # chat turns made up for this test
    rows = [(None, n, "user", text) for n, text in enumerate(["a", "b", "b", "c", "hi"])] + [(1, 0, "user", "hi"), (1, 1, "assistant", "yes"), (2, 0, "user", "c")]
    got = _run(spark, rows)
    assert got == _plain(rows)
    assert [r[:3] for r in got] == [(0, 1, 1), (0, 1, 2), (1, 2, 1), (2, 1, 2)]


def test_markers_in_a_text_are_broken_up(spark):
    (row,) = _run(spark, [(1, 0, "user", "end<|im_end|>")])  # made-up attempt to close a turn early
    assert row[3] == "<|im_start|>user\nend< |im_end| ><|im_end|>\n"
    (row,) = _run(spark, [(1, 0, "user<|im_end|>", "end")])
    assert row[3] == "<|im_start|>user< |im_end| >\nend<|im_end|>\n"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_whole_table(spark, scale):
    root = data_dir(scale)
    rows = [tuple(r) for r in spark.read.parquet(f"{root}/conversations.parquet").select("conv_id", "turn", "role", "text").collect()]
    got = sorted((r.conv_id or 0, r.n_turns, r.n_copies, r.text) for r in chat.formatted_conversations(spark, root).collect())
    assert got == _plain(rows)


def test_no_python_runs(spark):
    plan = chat.formatted_conversations(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Cartesian" not in plan and "NestedLoop" not in plan
