"""The repair finds the cheapest edits, first in ASCII order, of all there are, and lets go of those that are settled."""

import hashlib
import itertools
import random
import re

import pytest

from cabflow.llm import turn_repair as tr

WHOLE = re.compile(r"(s?(ua)+)?")


def all_edits(rows):
    """Every way to edit a few rows with up to two inserted turns in each gap, as (cost, audit, repaired turns)."""
    inserts = [(3 * n, "I" * n, roles) for n in range(3) for roles in itertools.product(["user", "assistant"], repeat=n)]
    found = [(c, a, tuple((r, "") for r in roles)) for c, a, roles in inserts]
    for role, text, fault in rows:
        late = 3 * (fault == "truncated")
        ways = [(4, "D", ())]
        if fault not in ("blank", "duplicate"):
            ways += [(late, "K", ((role, text),)), *((3 + late, "R", ((r, text),)) for r in ("user", "assistant"))]
        found = [(c + w + i, a + e + ins, out + new + tuple((r, "") for r in roles))
                 for c, a, out in found for w, e, new in ways for i, ins, roles in inserts if c + w + i <= 20]
        # what is dearer than deleting all so far and starting anew can't win
    return [f for f in found if WHOLE.fullmatch("".join(r[:1] or "-" for r, _ in f[2]))]


def first_faults(rows):
    out, seen = [], set()
    for role, text in rows:
        fault = ("blank" if not re.search(r"[^\x20\x09-\x0D]", text) else "duplicate" if (role, text) in seen
                 else None if re.search(r"[.!?][\x20\x09-\x0D]*\Z", text) else "truncated")
        seen.add((role, text))
        out.append((role, text, fault))
    return out


def test_cheapest_edits_of_all_there_are(spark):
    # made-up turns
    rng = random.Random(3)
    talks = [[(rng.choice(["user", "user", "assistant", "assistant", "system", "tool", ""]), rng.choice(["Yes.", "No!", "Well", "", " \n", "So? "]))
              for _ in range(rng.randrange(1, 4))] for _ in range(250)]
    turns = spark.createDataFrame([(i, 2 * n, role, text, "x") for i, talk in enumerate(talks) for n, (role, text) in enumerate(talk)],
                                  "conv_id long, turn long, role string, text string, fault string")
    got = {r.conv_id: r for r in tr.repair_reports(turns).collect()}
    for i, talk in enumerate(talks):
        rows = first_faults(talk)
        cost, audit, repaired = min(all_edits(rows))
        row = got[i]
        assert (row.cost, row.audit) == (cost, audit), talk
        assert row.repaired_sha256 == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in repaired).encode()).hexdigest()
        assert [row.blank, row.duplicate, row.truncated] == [sum(f == x for *_, f in rows) for x in ("blank", "duplicate", "truncated")]
        assert row.illegal == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(talk)) and row.gaps == len(talk) - 1


def cheapest_backwards(rows):
    """Reference for long conversations: the best edits from each state to the end, found from the last turn back."""
    best = {0: (0, ""), 3: (0, "")}

    def insert():
        for _ in range(2):
            for state in range(4):
                to = tr.NEXT[state][tr.WANTED[state][0]]
                if to in best:
                    best[state] = min(best.get(state, (10**9, "")), (best[to][0] + 3, "I" + best[to][1]))

    insert()
    for role, _, fault in reversed(rows):
        now = {}
        for state in range(4):
            ways = [(best[state][0] + 4, "D" + best[state][1])] if state in best else []
            if fault not in ("blank", "duplicate"):
                late = 3 * (fault == "truncated")
                for kind, letter in (("K", role[:1]), ("R", tr.WANTED[state][0])):
                    to = tr.NEXT[state].get(letter)
                    if to in best:
                        ways.append((best[to][0] + tr.COSTS[kind] + late, kind + best[to][1]))
            if ways:
                now[state] = min(ways)
        best = now
        insert()
    return best[0]


def test_long_conversations_and_memory():
    rng = random.Random(8)
    for roles in (["user", "assistant"], ["user", "assistant", "system"], ["system"], ["user"], ["tool", "user"]):
        rows = [(rng.choice(roles), f"{n}", rng.choice([None, None, None, "truncated", "blank"])) for n in range(3000)]
        search, edits, held = tr.Repair(), [], 0
        for n, (role, text, fault) in enumerate(rows):
            edits += search.read((n, role, text, fault))
            held = max(held, n + 1 - sum(e.kind != "I" for e in edits[-5000:]))
        edits += search.close()
        assert (sum(e.cost for e in edits), "".join(e.kind for e in edits)) == cheapest_backwards(rows), roles
        if len(roles) == 2 and "tool" not in roles:
            assert held < 100  # settled edits leave the tree


def test_odd_rows(spark):
    schema = "conv_id long, turn long, role string, text string"
    rows = [(None, 1, "user", "Hi."), (None, 1, "user", "Hi."), (1, None, None, None), (2, 5, "user", "A."), (2, 9, "assistant", "B."), (2, 9, "assistant", "B.")]
    got = sorted(tr.repair_reports(spark.createDataFrame(rows, schema)).collect(), key=str)
    assert [(r.conv_id, r.gaps, r.audit, r.cost) for r in got] == [(1, 0, "D", 4), (2, 3, "KKD", 4), (None, 0, "KI", 3), (None, 0, "KI", 3)]
    assert [tuple(r) for r in tr.repaired_turns(spark.createDataFrame(rows[3:], schema)).collect()] == [(2, 5, "user", "A."), (2, 9, "assistant", "B.")]
    assert tr.repair_reports(spark.createDataFrame([], schema)).collect() == []
