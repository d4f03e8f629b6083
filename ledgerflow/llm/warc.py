"""Write web pages as WARC archives in deterministic shards, and read archives back.

Pages are sorted by id inside shards of a fixed id range; a shard's archives are closed at a
compressed size.  Headers and digests are made anew from the page, never from clocks or chance,
so a task that runs twice writes the same bytes.  An archive is written under a temporary name,
renamed when complete, and counts only once the manifest, which Spark commits as a whole, lists
it.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.session import new_run_root

MANIFEST = "file string, shard long, records long, bytes long"
RECORDS = ("page_id long, payload_bytes long, payload_digest string, record_type string,"
           " refers_to long, url string, payload binary")
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    return b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, copy: int, url: str | None, payload: bytes, date: str,
           first: int | None, revisit: bool) -> bytes:
    """One WARC record; a revisit keeps the HTTP header and refers to the first page's record."""
    block = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
             f"Content-Length: {len(payload)}\r\n\r\n").encode() + (b"" if revisit else payload)
    name = f"urn:x-page:{'' if page_id is None else page_id}:{copy}"
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
            f"WARC-Record-ID: <{name}>", f"WARC-Date: {date}",
            f"WARC-Target-URI: {quote(url, safe='%/:?#[]@!$&()*+,;=~') if url else name}",
            f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
            f"WARC-Block-Digest: sha1:{payload_digest(block)}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if revisit:
        head += [f"WARC-Profile: {REVISIT}", f"WARC-Refers-To: <urn:x-page:{first}:0>"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """The fields of one record; fails when a digest does not match what is stored."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(dict(x.split(": ", 1) for x in http.decode().split("\r\n")[1:])["Content-Length"])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    revisit = fields["WARC-Type"] == "revisit"
    if fields["WARC-Block-Digest"] != f"sha1:{payload_digest(block)}" or not revisit and (
            payload_digest(payload) != digest or len(payload) != size):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    page = lambda name: int(x) if (x := fields[name].split(":")[2]) else None
    return {"page_id": page("WARC-Record-ID"), "payload_bytes": size, "payload_digest": digest,
            "record_type": fields["WARC-Type"],
            "refers_to": page("WARC-Refers-To") if revisit else None,
            "url": fields["WARC-Target-URI"], "payload": None if revisit else payload}


def _members(stream: pa.NativeFile) -> Iterator[bytes]:
    """The records of an archive, each a gzip member of its own, one at a time."""
    inflate, parts = zlib.decompressobj(31), []
    while chunk := stream.read(1 << 20):
        while chunk:
            parts.append(inflate.decompress(chunk))
            chunk = inflate.unused_data
            if inflate.eof:
                yield b"".join(parts)
                inflate, parts = zlib.decompressobj(31), []
    if any(parts):
        raise ValueError("the archive ends inside a record")


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0,
                   ids_per_shard: int = 2048, roll_bytes: int = 256 << 20,
                   date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Write ``page_id``, ``url``, ``html`` as archives under ``folder``; returns the manifest.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one with the smallest id
    is stored and the others refer to it; of rows that repeat that id, too, one is stored.  Pages
    without an id never are what others refer to.  A null ``html`` is an empty payload.
    """
    spark = pages.sparkSession
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url",
                         F.coalesce("html", F.lit("")).cast("binary").alias("html"))
    digests = pages.where(F.length("html") >= min_revisit_bytes).select(
        "page_id", F.unhex(F.sha1("html")).alias("digest"))
    firsts = (digests.groupBy("digest").agg(F.min("page_id").alias("first"),
                                            F.count("*").alias("n"))
              .where("n > 1 and first is not null").drop("n"))
    # Which pages have an earlier equal travels beside the pages, so html is shuffled only once.
    links = digests.distinct().join(firsts, "digest").select(
        "page_id", F.lit(None).cast("string").alias("url"), F.col("digest").alias("html"), "first")
    rows = (links.withColumn("is_page", F.lit(False))
            .union(pages.withColumn("first", F.lit(None).cast("long"))
                   .withColumn("is_page", F.lit(True)))
            .withColumn("shard", F.floor(F.coalesce("page_id", F.lit(-1)) / ids_per_shard))
            .repartition("shard")
            .sortWithinPartitions("shard", "page_id", "is_page", "url", "html"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        shard = sink = None
        last, copy, equals, stored = object(), 0, {}, set()
        number = records = size = 0
        done: list[tuple] = []

        def close() -> None:
            nonlocal sink, number, records, size
            if sink:
                sink.close()
                name = f"{root}/pages-{shard:08d}-{number:05d}.warc.gz"
                store.move(temporary, name)
                done.append((name, shard, records, size))
                sink, number, records, size = None, number + 1, 0, 0

        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in
                             ("shard", "page_id", "is_page", "url", "html", "first")), strict=True):
                at, page_id, is_page, url, html, first = row
                if at != shard:
                    close()
                    shard, number = at, 0
                if page_id != last:
                    last, copy, equals, stored = page_id, 0, {}, set()
                if not is_page:
                    equals[html] = first
                    continue
                digest = hashlib.sha1(html).digest()
                first = equals.get(digest)
                revisit = first is not None and (first != page_id or digest in stored)
                stored.add(digest)
                if not sink:
                    temporary = f"{root}/_temporary-{uuid.uuid4().hex}"
                    sink = store.open_output_stream(temporary, compression=None)
                data = gzip.compress(record(page_id, copy, url, html, date, first, revisit),
                                     5, mtime=0)
                sink.write(data)
                copy, records, size = copy + 1, records + 1, size + len(data)
                if size >= roll_bytes:
                    close()
        close()
        columns = list(zip(*done, strict=True)) or [()] * 4
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, [pa.string(), *[pa.int64()] * 3],
                                            strict=True)],
            names=["file", "shard", "records", "bytes"])

    rows.mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest")
    return spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def read_archives(manifest: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """Every record of the archives that ``manifest`` lists, streamed record by record."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()),
                            ("payload_digest", pa.string()), ("record_type", pa.string()),
                            ("refers_to", pa.int64()), ("url", pa.string()),
                            ("payload", pa.binary())])
        for batch in batches:
            for name in batch.column("file").to_pylist():
                rows, held = [], 0
                with store.open_input_stream(name, compression=None) as stream:
                    for data in _members(stream):
                        row = parse_record(data)
                        rows.append(row if payloads else row | {"payload": None})
                        held += len(data) if payloads else 200
                        if held > 8 << 20:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return manifest.select("file").repartition("file").mapInArrow(read, RECORDS)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages in the shared folder of this run, and list what the archives hold."""
    target = new_run_root(spark, "warc")
    pages = spark.read.parquet(f"{folder.rstrip('/')}/pages.parquet")
    return read_archives(write_archives(pages, target), target, payloads=False).drop("payload")
