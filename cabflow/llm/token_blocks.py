"""Documents as token ids, bit-packed into blocks that can be read at any position.

Every id takes the fewest bits that hold the vocabulary. A block is one row: the packed ids of a run of
whole documents, with the position of each document inside it, so a reader unpacks one document, one
block or a whole table with numpy and without its neighbours. Blocks are stored as Parquet, so a lost
executor leaves no partial file behind and any store that Spark reads will do.

Rows with a null text count as empty documents. A null ``doc_id`` comes first; rows that repeat a
``doc_id`` stay side by side. Other columns are ignored.
"""

from __future__ import annotations

import os
import string
from array import array
from collections.abc import Callable, Iterator
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabflow.session import run_dir
from cabflow.sources.tables import read_table

BLOCK_SCHEMA = ("shard int, block int, block_start long, bits int, n_ids long, "
                "doc_ids array<long>, doc_lengths array<long>, packed binary")
#: Ids after which a block is closed.
BLOCK_IDS = 1 << 16
#: Ids are packed in groups of 64, which fill a whole number of 64-bit words at any width.
GROUP = 64
END_MARKS = string.punctuation
#: Letters before this one have been letters in every version of Unicode that a tokenizer may know.
LAST_PLAIN = "\u0250"
#: Words a Python worker learns before it forgets those it has not met since as many words ago.
CACHED_WORDS = 500_000
TEXTS_AT_ONCE = 64
#: Bytes that are no visible Latin-1 character have names from U+0100 on in a byte-level vocabulary.
BYTE_NAMES = {b: 256 + n for n, b in enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD])}


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """Pack ids into ``bits`` bits each, little-endian; the last group is filled up with zeros."""
    groups = np.zeros((-(-len(ids) // GROUP), GROUP), "<u8")
    groups.reshape(-1)[:len(ids)] = ids
    words = np.zeros((len(groups), bits), "<u8")
    for j in range(GROUP):
        word, shift = divmod(j * bits, 64)
        words[:, word] |= groups[:, j] << np.uint64(shift)
        if shift + bits > 64:
            words[:, word + 1] |= groups[:, j] >> np.uint64(64 - shift)
    return words.tobytes()


def unpack_ids(packed: bytes, bits: int, start: int, length: int) -> np.ndarray:
    """The ``length`` ids from position ``start``, reading only the groups that hold them."""
    first, last = start // GROUP, -(-(start + length) // GROUP)
    words = np.frombuffer(packed, "<u8", (last - first) * bits, first * bits * 8).reshape(-1, bits)
    groups = np.empty((len(words), GROUP), "<u8")
    mask = np.uint64((1 << bits) - 1)
    for j in range(GROUP):
        word, shift = divmod(j * bits, 64)
        value = words[:, word] >> np.uint64(shift)
        if shift + bits > 64:
            value = value | (words[:, word + 1] << np.uint64(64 - shift))
        groups[:, j] = value & mask
    return groups.reshape(-1)[start - first * GROUP:][:length].astype("<u4")


class KnownWords(dict):
    """Ids of words; one that is missing is taken from those known ``before``, or else learned."""

    def __init__(self, learn: Callable[[str], bytes], before: dict[str, bytes]):
        super().__init__()
        self.learn, self.before = learn, before

    def __missing__(self, word: str) -> bytes:
        ids = self.before.get(word)
        self[word] = ids = self.learn(word) if ids is None else ids
        return ids


class WordEncoder:
    """Encode whole texts, asking the tokenizer once for each word that recurs.

    Right for tokenizers that drop white space and never join a letter with the punctuation after it. Texts
    with the control characters that only Python counts as white space are encoded in one piece.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model
        #: Whether the tokenizer does no more to a word of letters than to lower its case and spell its bytes.
        self.lowers = all(self._ids([w])[0] == self._plain_ids(w.lower()) for w in ("Words", "Ébène"))
        self.known = KnownWords(self.learn, {})

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _plain_ids(self, word: str) -> bytes:
        spelled = word if word.isascii() else word.encode().decode("latin-1").translate(BYTE_NAMES)
        return array("I", [t.id for t in self.model.tokenize(spelled)]).tobytes()

    def learn(self, word: str) -> bytes:
        """Ids of a new word: of plain letters in lower case and the marks behind them, or of the word as it is."""
        core = word.rstrip(END_MARKS)
        low = core.lower()
        if self.lowers and low.isalpha() and (low.isascii() or max(core) < LAST_PLAIN and is_normalized("NFC", core)):
            if low == word:
                return self._plain_ids(low)
            return self.known[low] + self.known[word[len(core):]] if len(core) < len(word) else self.known[low]
        return self._ids([word])[0]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text; at most the words of these texts are added to those known."""
        if len(self.known) > CACHED_WORDS:
            self.known = KnownWords(self.learn, dict(self.known))
        return [np.frombuffer(self._ids([t])[0] if any(c in t for c in "\x1c\x1d\x1e\x1f") else
                              b"".join(map(self.known.__getitem__, t.split())), "<u4") for t in texts]


_ENCODERS: dict[int, WordEncoder] = {}


def word_encoder(tokenizer_json: str) -> WordEncoder:
    """The worker's own encoder for this tokenizer, kept from task to task."""
    key = hash(tokenizer_json)
    if key not in _ENCODERS:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _ENCODERS.clear()
        _ENCODERS[key] = WordEncoder(tokenizer_json)
    return _ENCODERS[key]


def read_tokenizer(path: str | None = None) -> str:
    """The tokenizer file's text; ``path`` defaults to the 49k word vocabulary in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def vocabulary_bits(tokenizer_json: str) -> int:
    """Fewest bits that hold every id of the vocabulary."""
    from tokenizers import Tokenizer

    return max(1, max(Tokenizer.from_str(tokenizer_json).get_vocab().values()).bit_length())


def token_blocks(docs: DataFrame, tokenizer_json: str, end_id: int = 1) -> DataFrame:
    """Encode ``docs`` (doc_id, text) into bit-packed blocks in ascending ``doc_id`` order.

    ``end_id`` closes every document. Shards are numbered in the order of their documents; each holds
    the blocks of one sorted range of ``doc_id``.
    """
    bits = max(vocabulary_bits(tokenizer_json), int(end_id).bit_length())
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder, shard = word_encoder(shared.value), TaskContext.get().partitionId()
        block = start = held = 0
        doc_ids, parts = [], []

        def close() -> pa.RecordBatch:
            row = {"shard": shard, "block": block, "block_start": start, "bits": bits, "n_ids": held,
                   "doc_ids": doc_ids, "doc_lengths": [len(p) for p in parts],
                   "packed": pack_ids(np.concatenate(parts), bits)}
            return pa.RecordBatch.from_pylist([row], schema=ARROW_BLOCKS)

        for batch in batches:
            ids = batch.column(0).to_pylist()
            for at in range(0, len(ids), TEXTS_AT_ONCE):
                texts = batch.column(1).slice(at, TEXTS_AT_ONCE).to_pylist()
                for doc_id, tokens in zip(ids[at:at + TEXTS_AT_ONCE], encoder.encode(texts)):
                    doc_ids.append(doc_id)
                    parts.append(np.append(tokens, np.uint32(end_id)))
                    held += len(parts[-1])
                    if held >= BLOCK_IDS:
                        yield close()
                        block, start, held, doc_ids, parts = block + 1, start + held, 0, [], []
        if doc_ids:
            yield close()

    text = F.coalesce("text", F.lit("")).alias("text")
    order = ["doc_id", F.xxhash64("text")]
    ordered = docs.select("doc_id", text).repartitionByRange(*order).sortWithinPartitions(*order)
    return ordered.mapInArrow(pack, BLOCK_SCHEMA)


ARROW_BLOCKS = pa.schema([("shard", pa.int32()), ("block", pa.int32()), ("block_start", pa.int64()), ("bits", pa.int32()),
                          ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("doc_lengths", pa.list_(pa.int64())),
                          ("packed", pa.binary())])


def read_token_blocks(blocks: DataFrame) -> DataFrame:
    """Documents of stored blocks: doc_id, start, n_tokens and ids (little-endian unsigned 32-bit integers).

    ``start`` counts the ids of all documents before this one. Each shard adds one row of totals, so at most one row per
    task that wrote blocks is broadcast.
    """
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = (blocks.groupBy("shard").agg(F.sum("n_ids").alias("ids"))
              .select("shard", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("shard_start")))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                start, bits, doc_ids, lengths, packed = (batch.column(c)[i] for c in range(5))
                ids = unpack_ids(packed.as_buffer(), bits.as_py(), 0, sum(lengths.as_py()))
                ends = np.cumsum(np.array(lengths.as_py(), "i8"))
                begins = np.concatenate([[0], ends[:-1]])
                yield pa.RecordBatch.from_arrays(
                    [doc_ids.values, pa.array(begins + start.as_py()), lengths.values,
                     pa.array([ids[a:b].tobytes() for a, b in zip(begins, ends)], pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"])

    placed = blocks.join(F.broadcast(shards), "shard").select(
        (F.col("shard_start") + F.col("block_start")).alias("start"), "bits", "doc_ids", "doc_lengths", "packed")
    return placed.mapInArrow(unpack, "doc_id long, start long, n_tokens long, ids binary")


def encoded_documents(spark: SparkSession, tables_root: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as packed token ids, read them back and report each one's place and checksum."""
    out = run_dir(spark, "token_blocks")
    token_blocks(read_table(spark, tables_root, "documents"), read_tokenizer(tokenizer)).write.parquet(out)
    return read_token_blocks(spark.read.parquet(out)).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
