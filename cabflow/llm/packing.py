"""Pack documents into training sequences of several permitted lengths.

Documents are placed longest first, each into the open sequence that it fills best. Where none has room, a new one is
opened in the length that costs least per word it can still take in, judged by filling it with the documents left.
At the end each sequence shrinks to the shortest permitted length that holds its contents. A document longer
than the longest sequence is cut into pieces; none is dropped.

Tasks pack the documents they read, a bounded number at a time, so nothing is shuffled and a common
``doc_id`` weighs on no single task.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.llm.source_mix import word_count
from cabflow.sources.tables import read_table

LENGTHS = (1024, 2048, 4096, 8192)
#: Length at which attention costs as much as the rest of a transformer of width 4096.
ATTENTION_LENGTH = 24576
DOCS_AT_ONCE = 200_000


def compute_cost(length: int) -> float:
    """Relative cost of training on one sequence: linear layers plus attention."""
    return length * (1 + length / ATTENTION_LENGTH)


def _content(room: int, lengths: list[int], left: Counter) -> int:
    """Units that pieces of the given ascending ``lengths`` add when the largest that fits goes in first."""
    filled, at = 0, bisect_right(lengths, room)
    while at:
        size = lengths[at - 1]
        n = min(left[size], (room - filled) // size)
        filled += n * size
        at = min(at - 1, bisect_right(lengths, room - filled))
    return filled


def best_fit(sizes: Sequence[int], permitted: Sequence[int] = LENGTHS,
             cost: Callable[[int], float] = compute_cost) -> list[tuple[int, int, int]]:
    """``(sequence, offset, sequence length)`` for each size; sizes are at least 1 and at most the longest length."""
    permitted = sorted(permitted)
    left = Counter(sizes)
    lengths = sorted(left)
    placed, filled = [None] * len(sizes), []
    rooms: list[int] = []  # of open sequences, ascending, each room once
    by_room: dict[int, list[int]] = defaultdict(list)
    for i in sorted(range(len(sizes)), key=lambda k: -sizes[k]):
        size = sizes[i]
        left[size] -= 1
        at = bisect_left(rooms, size)
        if at < len(rooms):
            room = rooms[at]
            sequence = by_room[room].pop()
            if not by_room[room]:
                del rooms[at]
        else:
            sequence = len(filled)
            filled.append(0)
            room = min((p for p in permitted if p >= size), key=lambda p: cost(p) / (size + _content(p - size, lengths, left)))
        placed[i] = sequence, filled[sequence]
        filled[sequence] += size
        room -= size
        if room >= lengths[0]:
            if not by_room[room]:
                insort(rooms, room)
            by_room[room].append(sequence)
        if not left[size]:
            lengths.pop()
            if not lengths:
                break
    final = [permitted[bisect_left(permitted, f)] for f in filled]
    return [(s, offset, final[s]) for s, offset in placed]


RESULT = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int32()),
                    ("sequence_id", pa.int64()), ("sequence_length", pa.int32()), ("offset", pa.int32())])


def pack(docs: DataFrame, length: Column, permitted: Sequence[int] = LENGTHS) -> DataFrame:
    """Place every document, of ``length`` units and one for its end mark, in sequences of permitted lengths.

    One row per piece: doc_id, piece, its ``start`` in the document and ``length``, sequence_id, sequence_length and
    its ``offset`` there. A null length counts as 0, so even an empty document has its end mark. Rows that repeat a
    ``doc_id`` are placed each; a null one stays null.
    """
    longest = max(permitted)

    def place(doc_ids: list, sizes: list[int], first: int) -> tuple[pa.RecordBatch, int]:
        pieces = [(d, k, at, min(longest, size - at)) for d, size in zip(doc_ids, sizes) for k, at in enumerate(range(0, size, longest))]
        found = best_fit([p[3] for p in pieces], permitted)
        rows = [(*p, first + s, final, offset) for p, (s, offset, final) in zip(pieces, found)]
        batch = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), RESULT.types)], schema=RESULT)
        return batch, first + max(s for s, _, _ in found) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        sequence = TaskContext.get().partitionId() << 40
        doc_ids, sizes = [], []
        for batch in batches:
            doc_ids += batch.column(0).to_pylist()
            sizes += batch.column(1).to_pylist()
            if len(sizes) >= DOCS_AT_ONCE:
                out, sequence = place(doc_ids, sizes, sequence)
                yield out
                doc_ids, sizes = [], []
        if sizes:
            yield place(doc_ids, sizes, sequence)[0]

    sized = docs.select("doc_id", (F.coalesce(length, F.lit(0)) + 1).cast("long").alias("size"))
    return sized.mapInArrow(run, "doc_id long, piece int, start long, length int, sequence_id long, sequence_length int, offset int")


def packed_documents(spark: SparkSession, tables_root: str) -> DataFrame:
    """Place all documents in training sequences, measured in words."""
    return pack(read_table(spark, tables_root, "documents"), word_count(F.col("text")))
