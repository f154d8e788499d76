"""Repair conversations whose turns are blank, repeated, cut off or out of order, with the cheapest edits.

A repaired conversation may open with a system turn and then alternates between user and assistant, ending with the
assistant. Every turn is kept, given another role or deleted, and empty turns may be inserted. A search keeps the cheapest
edits up to each state of the conversation in a tree that shares their beginnings. As soon as all of them have the same
ancestor, the edits up to it are final and leave memory, so a conversation is read and written as a stream. Of equally
cheap edits those whose initials come first in ASCII order win; they are compared down to where they part.

Turns are ordered by ``turn`` (null first), then role and text. Null roles and texts are empty. Each row without
``conv_id`` is a conversation of its own. Other columns are ignored. A conversation is read by one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
#: Added for a turn that stays though its end is missing.
TRUNCATED_COST = 3
#: After nothing, a system, a user and an assistant turn: the states that each first letter of a role leads to.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
WHOLE = (START, ASSISTANT)
#: The role that a given or inserted turn takes in each state.
WANTED = ("user", "user", "assistant", "user")
ROWS_AT_ONCE = 1000

EDIT_SCHEMA = "conv_id long, lone long, edit string, cost int, turn long, fault string, old_role string, role string, text string"
ARROW_EDITS = pa.schema([("conv_id", pa.int64()), ("lone", pa.int64()), ("edit", pa.string()), ("cost", pa.int32()), ("turn", pa.int64()),
                         ("fault", pa.string()), ("old_role", pa.string()), ("role", pa.string()), ("text", pa.string())])
REPORT_SCHEMA = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
                 "repaired_sha256 string")
ARROW_REPORTS = pa.schema([("conv_id", pa.int64()), *[(c, pa.int64()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")],
                           ("audit", pa.string()), ("repaired_sha256", pa.string())])


def with_faults(turns: DataFrame) -> DataFrame:
    """Turns of each conversation in order, with their first fault: blank, duplicate, truncated or none."""
    white = r"\x20\x09-\x0D"
    talk = ["conv_id", "lone"]
    rows = turns.select("conv_id", F.when(F.col("conv_id").isNull(), F.monotonically_increasing_id()).otherwise(-1).alias("lone"),
                        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    again = F.row_number().over(Window.partitionBy(*talk, "role", "text").orderBy("turn")) > 1
    fault: Column = (F.when(~F.regexp_like("text", F.lit(f"[^{white}]")), "blank").when(F.col("again"), "duplicate")
                     .when(~F.regexp_like("text", F.lit(rf"[.!?][{white}]*\z")), "truncated"))
    return (rows.repartition(*talk).withColumn("again", again).withColumn("fault", fault).drop("again")
            .sortWithinPartitions(*talk, "turn", "role", "text"))


class Edit:
    """A node of the tree: one edit, its place in the path, and how many survivors and children need it."""

    __slots__ = ("kind", "cost", "row", "role", "parent", "depth", "children", "ends")

    def __init__(self, kind: str, cost: int, row: tuple | None, role: str | None, parent: Edit | None):
        self.kind, self.cost, self.row, self.role, self.parent = kind, cost, row, role, parent
        self.depth = parent.depth + 1 if parent else 0
        self.children: list[Edit] = []
        self.ends = 0


def comes_first(a: Edit, b: Edit) -> bool:
    """Whether the initials on the path to ``a`` come before those to ``b``, read from where the paths part."""
    below_a = below_b = None
    while a is not b:
        if a.depth >= b.depth:
            a, below_a = a.parent, a
        else:
            b, below_b = b.parent, b
    if below_a is None or below_b is None:  # one path is the beginning of the other
        return below_a is None
    return below_a.kind < below_b.kind


class Repair:
    """The cheapest edits of one conversation up to each state; ``read`` and ``close`` return those that became final."""

    def __init__(self):
        self.root = Edit("", 0, None, None, None)
        self.root.ends = 1
        self.best: dict[int, tuple[int, Edit]] = {START: (0, self.root)}

    def _offer(self, best: dict[int, tuple[int, Edit]], state: int, total: int, edit: Edit) -> bool:
        """Take ``edit`` as the last one on the way to ``state`` if that is the best way so far."""
        held = best.get(state)
        if held and (held[0] < total or held[0] == total and not comes_first(edit, held[1])):
            return False
        edit.parent.children.append(edit)
        edit.ends += 1
        best[state] = (total, edit)
        if held:
            self._release(held[1])
        return True

    def _release(self, edit: Edit) -> None:
        """A survivor left this edit; drop it and those before it that nothing needs any more."""
        edit.ends -= 1
        while not edit.ends and not edit.children and edit.parent:
            edit.parent.children.remove(edit)
            edit = edit.parent

    def _insert(self) -> None:
        """Insert empty turns wherever that is the best way to a state; the second may follow the first."""
        for _ in range(2):
            for state in list(self.best):
                (total, last), role = self.best[state], WANTED[state]
                edit = Edit(INSERT, COSTS[INSERT], None, role, last)
                self._offer(self.best, NEXT[state][role[0]], total + edit.cost, edit)
        # whatever follows nothing or a system turn may follow an assistant's as well, but for one system turn
        total, _ = self.best[ASSISTANT]
        for state, more in ((START, COSTS[DELETE]), (SYSTEM, 0)):
            if state in self.best and self.best[state][0] > total + more:
                self._release(self.best.pop(state)[1])

    def _final(self) -> list[Edit]:
        """Edits that all survivors share, in order."""
        shared = []
        while not self.root.ends and len(self.root.children) == 1:
            self.root = self.root.children[0]
            self.root.parent = None
            shared.append(self.root)
        return shared

    def read(self, row: tuple) -> list[Edit]:
        """Go on with a turn ``(turn, role, text, fault)``."""
        _, role, _, fault = row
        self._insert()
        before, after = self.best, {}
        for state, (total, last) in before.items():
            ways = [(state, DELETE, None)]
            if fault not in ("blank", "duplicate"):
                if role[:1] in NEXT[state]:
                    ways.append((NEXT[state][role[0]], KEEP, role))
                ways.append((NEXT[state][WANTED[state][0]], REROLE, WANTED[state]))
            for to, kind, new_role in ways:
                cost = COSTS[kind] + (TRUNCATED_COST if fault == "truncated" and kind != DELETE else 0)
                self._offer(after, to, total + cost, Edit(kind, cost, row, new_role, last))
        for _, last in before.values():
            self._release(last)
        self.best = after
        return self._final()

    def close(self) -> list[Edit]:
        """The last edits, once no turn follows."""
        self._insert()
        whole = [self.best[s] for s in WHOLE if s in self.best]
        total, last = whole[0]
        for other in whole[1:]:
            if other[0] < total or other[0] == total and comes_first(other[1], last):
                total, last = other
        path = []
        while last is not self.root:
            path.append(last)
            last = last.parent
        return path[::-1]


def _as_row(talk: tuple, edit: Edit) -> tuple:
    turn, old_role, text, fault = edit.row or (None, None, "", None)
    return (*talk, edit.kind, edit.cost, turn, fault, old_role, edit.role, None if edit.kind == DELETE else text)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield from zip(*(c.to_pylist() for c in batch.slice(start, ROWS_AT_ONCE).columns))


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == ROWS_AT_ONCE:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def turn_edits(turns: DataFrame) -> DataFrame:
    """The cheapest edits of ``turns`` (conv_id, turn, role, text), each conversation's in a row and in order.

    ``edit`` is K, R, D or I for a turn that is kept, given another role, deleted or inserted. ``role`` and ``text`` are those
    of the repaired turn, null if it is deleted.
    """
    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def edits() -> Iterator[tuple]:
            for talk, rows in groupby(_rows(batches), key=lambda r: r[:2]):
                search = Repair()
                for row in rows:
                    for edit in search.read(row[2:]):
                        yield _as_row(talk, edit)
                for edit in search.close():
                    yield _as_row(talk, edit)

        return _batches(edits(), ARROW_EDITS)

    return with_faults(turns).mapInArrow(repair, EDIT_SCHEMA)


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The repaired conversations: conv_id, turn (null if inserted), role and text, each conversation's turns in order."""
    return turn_edits(turns).where(F.col("edit") != DELETE).select("conv_id", "turn", "role", "text")


def repair_reports(turns: DataFrame) -> DataFrame:
    """One row per conversation: what was wrong, what the repair cost, its edits and the hash of the repaired turns.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles do not follow each other. ``audit`` holds the
    initials of all edits, ``repaired_sha256`` is over lines of ``role:text``.
    """
    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def reports() -> Iterator[tuple]:
            for (conv_id, _), rows in groupby(_rows(batches), key=lambda r: r[:2]):
                faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
                first = last = before = None
                different = illegal = total = 0
                audit, digest, lines = [], hashlib.sha256(), 0
                for _, _, edit, cost, turn, fault, old_role, role, text in rows:
                    audit.append(edit)
                    total += cost
                    if fault:
                        faults[fault] += 1
                    if edit != INSERT:
                        if turn is not None:
                            first = turn if first is None else first
                            different += turn != last
                            last = turn
                        illegal += before is not None and before[:1] + old_role[:1] not in ("su", "ua", "au")
                        before = old_role
                    if edit != DELETE:
                        digest.update(f"{chr(10) * bool(lines)}{role}:{text}".encode())
                        lines += 1
                gaps = 0 if first is None else last - first + 1 - different
                yield conv_id, gaps, *faults.values(), illegal, total, "".join(audit), digest.hexdigest()

        return _batches(reports(), ARROW_REPORTS)

    return turn_edits(turns).mapInArrow(report, REPORT_SCHEMA)
