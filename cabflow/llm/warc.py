"""Web archives written from and read back into a table of record chunks.

A page travels as rows of at most ``CHUNK_BYTES`` payload bytes, marked with its record and the chunk's number. The
writer streams them into WARC files and the reader streams them out again, each carrying the payload's digest
forward from chunk to chunk, so neither ever builds a whole record. Tasks write files of their own; a list of
their segments, stored last, names the finished ones and lets many tasks read one archive.

A null html is an empty payload, a null url leaves out the target address. A null ``page_id`` gives a record without a
number, which no other record refers to. Rows that repeat a ``page_id`` are written each; if they also share their
payload, both are responses. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
import io
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.session import local_path, run_dir
from cabflow.sources.tables import read_table, stored

CHUNK_BYTES = 1 << 20
SEGMENT_BYTES = 128 << 20
#: Payloads shorter than this are stored again instead of referring to an earlier record.
LEAST_SHARED_BYTES = 100
RECORD = "urn:page:"
URL_MARKS = ":/?#[]@!$&'()*+,;=%~"


def record_chunks(pages: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Chunks of every page's record, in order, each with what its record header says.

    The first page of those with equal payloads is a response; the others refer to it and have one empty chunk. Digests
    that occur twice are stored first: their size is then known, and few enough reach the pages without a shuffle.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "utf-8")
    size = F.octet_length("payload").cast("long")
    named = (pages.select("page_id", "url", payload.alias("payload"))
             .select("*", F.sha2("payload", 256).alias("digest"), size.alias("size")))
    shared = (named.where(F.col("size") >= LEAST_SHARED_BYTES).groupBy("digest")
              .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first"))
    shared = stored(shared, run_dir(pages.sparkSession, "shared_payloads"))
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    own = F.when(refers.isNull(), F.col("payload")).otherwise(F.lit(b""))
    begins = F.sequence(F.lit(0).cast("long"), F.greatest(F.octet_length(own) - 1, F.lit(0)).cast("long"), F.lit(chunk_bytes).cast("long"))
    chunks = F.transform(begins, lambda at: F.substring(own, (at + 1).cast("int"), F.lit(chunk_bytes)))
    return (named.join(shared, "digest", "left")
            .select("page_id", "url", "digest", "size", refers.alias("refers_to"), F.size(begins).alias("chunks"),
                    F.posexplode(chunks).alias("chunk", "data")))


def _header(page_id: int | None, url: str | None, digest: str, size: int, refers_to: int | None, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n"
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{RECORD}{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe=URL_MARKS),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Profile": None if refers_to is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Refers-To": None if refers_to is None else f"<{RECORD}{refers_to}>",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http) + (size if refers_to is None else 0),
    }
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None) + "\r\n" + http).encode()


def write_archives(chunks: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Stream record chunks into WARC files below ``folder``; returns their segments ``(path, start, length)``.

    A payload whose digest is not the one its header names stops the job.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = arrow_fs.FileSystem.from_uri(local_path(folder))
        store.create_dir(base, recursive=True)
        name = f"{uuid.uuid4().hex}.warc"  # a repeated task writes a file of its own; only finished ones are listed
        segments, start, digest = [], 0, None
        with store.open_output_stream(f"{base}/{name}") as out:
            for batch in batches:
                columns = [batch.column(i).to_pylist() for i in range(7)]
                for (page_id, url, named, size, refers_to, count, chunk), data in zip(zip(*columns), batch.column(7)):
                    if chunk == 0:
                        out.write(_header(page_id, url, named, size, refers_to, date))
                        digest = hashlib.sha256()
                    data = data.as_buffer()
                    out.write(data)
                    digest.update(data)
                    if chunk == count - 1:
                        if refers_to is None and digest.hexdigest() != named:
                            raise ValueError(f"payload of page {page_id} does not have the digest {named}")
                        out.write(b"\r\n\r\n")
                        if out.tell() - start >= SEGMENT_BYTES:
                            segments.append((start, out.tell() - start))
                            start = out.tell()
            if out.tell() > start:
                segments.append((start, out.tell() - start))
        if segments:
            starts, lengths = zip(*segments)
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"] * len(segments), "start": starts, "length": lengths})

    chunks.mapInArrow(write, "path string, start long, length long").write.parquet(f"{folder}/segments")
    return chunks.sparkSession.read.parquet(f"{folder}/segments")


def _fields(stream: io.BufferedReader) -> dict[str, str]:
    lines = iter(lambda: stream.readline().rstrip(b"\r\n"), b"")
    return {k.strip().lower(): v.strip() for k, _, v in (x.decode("utf-8").partition(":") for x in lines)}


def _number(record: str | None) -> int | None:
    digits = (record or "").strip("<>").removeprefix(RECORD)
    return int(digits) if digits else None


def _records(stream: io.BufferedReader, end: int, chunk_bytes: int, with_data: bool) -> Iterator[tuple]:
    while stream.tell() < end:
        head = _fields(stream)
        left = int(head["content-length"])
        begin = stream.tell()
        http = _fields(stream)
        left -= stream.tell() - begin
        about = (_number(head["warc-record-id"]), head["warc-type"], _number(head.get("warc-refers-to")))
        if head["warc-type"] == "revisit":
            named = head["warc-payload-digest"].removeprefix("sha256:")
            yield (*about, 0, True, int(http["content-length"]), named, None)
        else:
            digest, so_far, chunk = hashlib.sha256(), 0, 0
            while chunk == 0 or left:
                data = stream.read(min(left, chunk_bytes))
                if len(data) < min(left, chunk_bytes):
                    raise EOFError("an archive ends within a record")
                digest.update(data)
                left, so_far = left - len(data), so_far + len(data)
                yield (*about, chunk, not left, so_far, digest.copy().hexdigest(), data if with_data else None)
                chunk += 1
        stream.read(4)


CHUNKS = pa.schema([("page_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("chunk", pa.int32()),
                    ("is_last", pa.bool_()), ("bytes_so_far", pa.int64()), ("digest_so_far", pa.string()), ("data", pa.binary())])


def read_archives(segments: DataFrame, chunk_bytes: int = CHUNK_BYTES, with_data: bool = True) -> DataFrame:
    """Record chunks of archives: page_id, record_type, refers_to, chunk, is_last, bytes_so_far, digest_so_far, data.

    Size and SHA-256 digest run up to and including the chunk; the last chunk has those of the payload. A revisit has
    one chunk without data and the size and digest that its header names. Each segment is a task.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in b.to_pylist()):
            store, path = arrow_fs.FileSystem.from_uri(local_path(row["path"]))
            rows, held = [], 0
            with io.BufferedReader(store.open_input_file(path), 1 << 20) as stream:
                stream.seek(row["start"])
                for record in _records(stream, row["start"] + row["length"], chunk_bytes, with_data):
                    rows.append(record)
                    held += len(record[-1] or b"")
                    if held >= 4 * chunk_bytes or len(rows) >= 4096:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), CHUNKS.types)], schema=CHUNKS)
                        rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), CHUNKS.types)], schema=CHUNKS)

    return segments.repartition(max(1, segments.count())).mapInArrow(read, (
        "page_id long, record_type string, refers_to long, chunk int, is_last boolean, "
        "bytes_so_far long, digest_so_far string, data binary"))


def archived_pages(spark: SparkSession, tables_root: str) -> DataFrame:
    """Write every page to web archives, read them back and report each record's type, payload size and digest."""
    segments = write_archives(record_chunks(read_table(spark, tables_root, "pages")), run_dir(spark, "warc"))
    return (read_archives(segments, with_data=False).where("is_last")
            .select("page_id", F.col("bytes_so_far").alias("payload_bytes"), F.col("digest_so_far").alias("payload_digest"),
                    "record_type", "refers_to"))
