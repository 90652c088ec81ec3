"""Web pages as sharded WARC archives, written the same way every time.

Records are sorted by key across the files. A task starts a new file once the
compressed size of the last one passes a limit. HTTP and WARC headers and
digests are made anew from the page itself. A file is written under a temporary
name and renamed when complete; the manifest then names the files that count.
A page whose content another page holds is a revisit record without content.
"""

from __future__ import annotations

import base64
import hashlib
import json
import posixpath
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lethe.llm.frames import pieces, store_at
from lethe.operators.sizing import broadcast_if_small

_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_KEY = "urn:page:"
_RECORD = [
    ("id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
    ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary()),
]


def _digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record(key: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One gzip member with a response record, or a revisit if ``refers_to`` is set."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    # A line break in a URL would end its header, so what no URL may hold is percent-encoded.
    target = "".join(c if c.isprintable() and c != " " else quote(c) for c in url or "")
    fields = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", f"<{_KEY}{'' if key is None else key}>"),
        ("WARC-Date", date),
        ("WARC-Target-URI", target),
        ("WARC-Payload-Digest", _digest(payload)),
        ("WARC-Block-Digest", _digest(block)),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    if refers_to is not None:
        fields[3:3] = [("WARC-Refers-To", f"<{_KEY}{refers_to}>"), ("WARC-Profile", _REVISIT)]
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields) + "\r\n"
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    return pack.compress(head.encode() + block + b"\r\n\r\n") + pack.flush()


def _revisits(pages: DataFrame, least: int) -> DataFrame:
    """Key and digest of each page whose content a page with a larger key holds."""
    large = pages.where(F.length("payload") >= least).select("id", F.sha1("payload").alias("digest"))
    holders = large.groupBy("digest").agg(F.max("id").alias("holder"), F.count("*").alias("n")).where("n > 1")
    return large.join(holders, "digest").where("id < holder").select("id", "digest", "holder").distinct()


def write_warc(
    pages: DataFrame, location: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
    date: str = "1970-01-01T00:00:00Z", roll_bytes: int = 256 << 20, least_revisit: int = 1000,
) -> list[dict]:
    """Write one record for each page under ``location``, a new folder that all
    executors reach; returns the manifest, one entry for each file.

    Keys are integers. NULL content is empty content. Of pages with equal content
    of at least ``least_revisit`` bytes, the largest key has the response and the
    others revisit it; rows that repeat that key, and rows without a key, are
    responses too. No pages: a manifest without files.
    """
    store, root = store_at(location)
    store.create_dir(root, recursive=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = store_at(location)
        part, attempt, done, out = TaskContext.get().partitionId(), uuid.uuid4().hex, [], None

        def close() -> None:
            out.close()
            # Another attempt at this task may have finished the same bytes already; they stay.
            if store.get_file_info(final).type == fs.FileType.NotFound:
                store.move(temporary, final)
            else:
                store.delete_file(temporary)
            done.append({"name": posixpath.basename(final), "records": records, "bytes": size})

        for batch in batches:
            for piece in pieces(batch, "payload"):
                for row in piece.to_pylist():
                    if out is None:
                        name = f"part-{part:06d}-{len(done):04d}.warc.gz"
                        final, temporary = posixpath.join(root, name), posixpath.join(root, f"_{attempt}-{name}")
                        out, size, records = store.open_output_stream(temporary, compression=None), 0, 0
                    data = _record(row["id"], row["url"], row["payload"], row["holder"], date)
                    out.write(data)
                    size, records = size + len(data), records + 1
                    if size >= roll_bytes:
                        close()
                        out = None
        if out is not None:
            close()
        if done:
            yield pa.RecordBatch.from_pylist(done)

    source = pages.select(
        F.col(f"`{id_col}`").cast("bigint").alias("id"), F.col(f"`{url_col}`").cast("string").alias("url"),
        F.coalesce(F.col(f"`{html_col}`").cast("string"), F.lit("")).cast("binary").alias("payload"),
    )
    copies = broadcast_if_small(_revisits(source, least_revisit)).withColumnRenamed("id", "copy")
    marked = source.join(copies, (F.col("id") == F.col("copy")) & (F.sha1("payload") == F.col("digest")), "left")
    ordered = marked.select("id", "url", "payload", "holder").repartitionByRange("id")
    written = ordered.sortWithinPartitions("id", "url", "payload").mapInArrow(
        run, "name string, records bigint, bytes bigint"
    )
    manifest = sorted((r.asDict() for r in written.collect()), key=lambda f: f["name"])
    with store.open_output_stream(posixpath.join(root, "manifest.json")) as f:
        f.write(json.dumps(manifest).encode())
    return manifest


def _members(stream: pa.NativeFile, size: int = 1 << 20) -> Iterator[bytes]:
    """Unpacked gzip members of a file, one at a time."""
    data = stream.read(size)
    while data:
        unpack, out = zlib.decompressobj(31), []
        while not unpack.eof:
            if not data and not (data := stream.read(size)):
                raise ValueError("the archive ends inside a record")
            out.append(unpack.decompress(data))
            data = unpack.unused_data
        yield b"".join(out)
        data = data or stream.read(size)


def _parsed(record: bytes) -> dict:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    length = next(int(x.split(b":")[1]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:"))
    response = fields["WARC-Type"] == "response"
    digest = fields["WARC-Payload-Digest"]
    if _digest(block) != fields["WARC-Block-Digest"] or response and _digest(payload) != digest:
        raise ValueError(f"record {fields['WARC-Record-ID']} does not match its digests")

    def key(name: str) -> int | None:
        digits = fields.get(name, "").strip("<>").removeprefix(_KEY)
        return int(digits) if digits else None

    return {
        "id": key("WARC-Record-ID"), "url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"],
        "refers_to": key("WARC-Refers-To"), "payload_bytes": length,
        "payload_digest": base64.b32decode(digest.removeprefix("sha1:")).hex(), "payload": payload if response else None,
    }


def read_warc(spark: SparkSession, location: str, id_col: str = "page_id") -> DataFrame:
    """Records of the archives that the manifest in ``location`` names, digests
    checked: ``id_col``, ``url``, ``record_type``, ``refers_to``, ``payload_bytes``,
    ``payload_digest`` (hexadecimal SHA-1) and ``payload``, NULL for a revisit."""
    store, root = store_at(location)
    with store.open_input_stream(posixpath.join(root, "manifest.json")) as f:
        names = [(x["name"],) for x in json.loads(f.read())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = store_at(location)
        for batch in batches:
            for name in batch.column("name").to_pylist():
                with store.open_input_stream(posixpath.join(root, name), compression=None) as stream:
                    held = []
                    for record in map(_parsed, _members(stream)):
                        held.append(record)
                        if len(held) == 200 or record["payload_bytes"] > 1 << 20:
                            yield pa.RecordBatch.from_pylist(held, pa.schema(_RECORD))
                            held = []
                    if held:
                        yield pa.RecordBatch.from_pylist(held, pa.schema(_RECORD))

    files = spark.createDataFrame(names, "name string").repartition(max(1, len(names)))
    return files.mapInArrow(run, from_arrow_schema(pa.schema(_RECORD))).withColumnRenamed("id", id_col)
