"""Writing pages to WARC archives and reading them back.

The writer is deterministic: the same pages give the same files, whatever the
partitions.  Records are compressed one by one and sorted by address.  They are
dealt to tasks in ranges of one file, or of several if there are very many; a file
ends where the compressed records of its range fill its size.  Of records with
equal payloads the first is a response and the others refer to it.  Tasks write
under temporary names and rename what is complete; the manifest, written last,
names the files that count, so lost or repeated tasks leave nothing half done.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
import zlib
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from govtables.llm.tables import corpus_table
from govtables.operators.numbering import running_offsets
from govtables.session import scratch_path

FILE_BYTES = 32 << 20
#: Rows of about 50 bytes, so a broadcast stays under 100 MB; above it, pages are shuffled.
_BROADCAST_ROWS = 2_000_000
#: Ranges of records, each written by one task; the first key of each is sent to all tasks.
MOST_RANGES = 10_000
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _folder(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


def _member(headers: dict[str, object], block: bytes) -> bytes:
    """One record as a gzip member of its own."""
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    head = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]).encode()
    packer = zlib.compressobj(9, zlib.DEFLATED, 31)
    return packer.compress(head + block + b"\r\n\r\n") + packer.flush()


def page_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """The record of a page; one that refers to another holds the HTTP header only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        # control characters and spaces would break the header
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "about:blank"),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "WARC-Profile": None if refers_to is None else _REVISIT,
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
        "Content-Type": "application/http;msgtype=response",
    }
    return _member(headers, block)


def write_archives(
    pages: DataFrame, folder: str, file_bytes: int = FILE_BYTES, least_payload: int = 100, date: str = "2000-01-01T00:00:00Z"
) -> None:
    """Write ``page_id``, ``url`` and ``html`` of ``pages`` to ``folder`` as ``*.warc.gz`` and ``manifest``.

    Payloads of at least ``least_payload`` bytes are stored once, with the
    least page id.  A null html is an empty payload; a null id or address is
    written as an empty one.
    """
    pages = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html"))
    keyed = pages.withColumn("digest", F.sha2(F.encode("html", "UTF-8"), 256))
    first = keyed.where(F.octet_length("html") >= least_payload).groupBy("digest")
    first = first.agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n").checkpoint()
    first = F.broadcast(first) if first.count() <= _BROADCAST_ROWS else first
    keyed = keyed.join(first, "digest", "left")
    keyed = keyed.withColumn("refers_to", F.expr("if(first is not null and not (page_id <=> first), first, null)"))

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 200) for i in range(0, batch.num_rows, 200)):
                columns = [part[c].to_pylist() for c in ("page_id", "url", "html", "digest", "refers_to")]
                made = [page_record(p, u, h.encode(), d, r, date) for p, u, h, d, r in zip(*columns)]
                # what sorts equal is the same record
                keys = [f"{u or ''}\0{-1 if p is None else p:020d}\0{d[:8]}" for p, u, _, d, _ in zip(*columns)]
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(made, pa.binary())], ["key", "record"])

    # compressed once for the sizes and again for the files, as keeping the records would take as much disk as the archives
    records = keyed.select("page_id", "url", "html", "digest", "refers_to").mapInArrow(compress, "key string, record binary")
    sizes = records.groupBy("key").agg(F.sum(F.octet_length("record")).alias("bytes"))
    placed = running_offsets(sizes, "key", "bytes")
    files = (placed.agg(F.max("offset")).first()[0] or 0) // file_bytes + 1
    range_bytes = file_bytes * -(-files // MOST_RANGES)
    ranges = placed.groupBy(F.expr(f"offset div {range_bytes}").alias("range")).agg(F.min("key").alias("key"))
    starts = sorted(r["key"] for r in ranges.collect())

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = pa.array([bisect_right(starts, k) - 1 for k in batch["key"].to_pylist()], pa.int32())
            yield pa.RecordBatch.from_arrays([place, *batch.columns], ["range", "key", "record"])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = _folder(folder)
        own, number, before, out = None, None, 0, None

        def finish() -> Iterator[pa.RecordBatch]:
            if out:
                out.close()
                name = "pages-{:06d}-{:06d}.warc.gz".format(*number)
                store.move(temporary, f"{base}/{name}")
                row = {"name": [name], "records": [count], "bytes": [size], "sha256": [digest.hexdigest()]}
                yield pa.RecordBatch.from_pydict(row)

        for batch in batches:
            for place, record in zip(batch["range"].to_pylist(), batch["record"].to_pylist()):
                if place != own:
                    own, before = place, 0
                if (place, before // file_bytes) != number:
                    yield from finish()
                    number, count, size, digest = (place, before // file_bytes), 0, 0, hashlib.sha256()
                    temporary = f"{base}/.writing-{uuid.uuid4().hex}"
                    store.create_dir(base)
                    out = store.open_output_stream(temporary, compression=None)
                out.write(record)
                digest.update(record)
                count, size, before = count + 1, size + len(record), before + len(record)
        yield from finish()

    dealt = records.mapInArrow(deal, "range int, key string, record binary")
    dealt = dealt.repartitionById(max(1, len(starts)), F.col("range")).sortWithinPartitions("range", "key")
    manifest = dealt.mapInArrow(write, "name string, records bigint, bytes bigint, sha256 string")
    manifest.write.parquet(f"{folder}/manifest")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records of the archives that ``folder``'s manifest names.

    Returns ``page_id``, ``url``, ``payload_bytes``, ``payload_digest``,
    ``record_type``, ``refers_to`` and ``payload`` (null for revisits).  A
    payload that doesn't match its digest fails the job.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = _folder(folder)
        for batch in batches:
            for name in batch["name"].to_pylist():
                with store.open_input_stream(f"{base}/{name}", compression=None) as raw, gzip.GzipFile(fileobj=raw) as file:
                    rows = []
                    for row in _records(file):
                        rows.append(row)
                        if len(rows) == 500:
                            yield _batch(rows)
                            rows = []
                    yield _batch(rows)

    names = spark.read.parquet(f"{folder}/manifest").select("name")
    return names.repartition(max(1, names.count()), "name").mapInArrow(
        read,
        "page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, "
        "refers_to bigint, payload binary",
    )


_FIELDS = pa.schema(
    [("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
     ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())]
)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[]] * len(_FIELDS)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _FIELDS)], schema=_FIELDS)


def _records(file) -> Iterator[tuple]:
    while file.readline():  # the version
        headers = _headers(iter(file.readline, b"\r\n"))
        block = file.read(int(headers["content-length"]))
        file.read(4)
        http, _, payload = block.partition(b"\r\n\r\n")
        size = int(_headers(http.split(b"\r\n")[1:])["content-length"])
        digest, refers_to = headers["warc-payload-digest"].removeprefix("sha256:"), headers.get("warc-refers-to")
        if refers_to is None and hashlib.sha256(payload).hexdigest() != digest:
            raise ValueError(f"the payload of {headers['warc-record-id']} doesn't match its digest")
        own, other = (int(i[10:-1]) if i and i != "<urn:page:>" else None for i in (headers["warc-record-id"], refers_to))
        kind = headers["warc-type"]
        yield own, headers["warc-target-uri"], size, digest, kind, other, payload if kind == "response" else None


def _headers(lines) -> dict[str, str]:
    pairs = (line.decode().partition(":") for line in lines)
    return {name.lower(): value.strip() for name, _, value in pairs}


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to archives below the checkpoint folder and list what they hold."""
    folder = scratch_path(spark, "archives")
    write_archives(corpus_table(spark, root, "pages"), folder)
    return read_archives(spark, folder).drop("payload", "url")
