"""Storage listing: the direct children of folders on the media hosts.

Retention needs a listing that Spark's ``binaryFile`` source cannot give: it
skips empty files (an empty rotated log would never expire) and names that
start with ``_`` or ``.``, and it does not tell links apart. The listing is
therefore built from a DataFrame of folders: the folders are spread over
tasks and each task lists its share with ``os.scandir`` inside
``mapInArrow``, without following links. Run it where the executors see the
media file systems; the result has the same shape as the stored listing.
"""

from __future__ import annotations

import os
import socket
from collections.abc import Iterable, Iterator
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

LISTING_SCHEMA = "host string, dir string, name string, is_file boolean, is_link boolean, size_bytes bigint, mtime timestamp"

BATCH_ENTRIES = 10_000
_ARROW_SCHEMA = pa.schema([
    ("host", pa.string()),
    ("dir", pa.string()),
    ("name", pa.string()),
    ("is_file", pa.bool_()),
    ("is_link", pa.bool_()),
    ("size_bytes", pa.int64()),
    ("mtime", pa.timestamp("us", tz="UTC")),
])


def _entries(folder: str, host: str) -> Iterator[tuple]:
    try:
        with os.scandir(folder) as it:
            for entry in it:
                try:
                    st = entry.stat(follow_symlinks=False)
                except FileNotFoundError:
                    continue  # removed while listing
                is_link = entry.is_symlink()
                yield (
                    host,
                    folder.rstrip("/") or "/",
                    entry.name,
                    entry.is_file(follow_symlinks=False),
                    is_link,
                    int(st.st_size),
                    st.st_mtime_ns // 1000,
                )
    except (FileNotFoundError, NotADirectoryError):
        return


def _list_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    host = socket.gethostname()
    folders = (folder for batch in batches for folder in batch.column("dir").to_pylist() if folder)
    entries = chain.from_iterable(_entries(folder, host) for folder in folders)
    # A folder may hold millions of files: only so many are held at a time.
    while rows := list(islice(entries, BATCH_ENTRIES)):
        yield pa.RecordBatch.from_arrays(
            [pa.array(column, type=field.type) for column, field in zip(zip(*rows, strict=True), _ARROW_SCHEMA, strict=True)],
            schema=_ARROW_SCHEMA,
        )


def list_files(folders: DataFrame, partitions: int | None = None) -> DataFrame:
    """Direct children of each folder in ``folders.dir``, with type, size and mtime.

    Nothing is followed or descended into; a missing folder lists nothing. One that
    may not be read fails the job, since its files would seem to be gone.
    """
    dirs = folders.select("dir").distinct()
    if partitions:
        dirs = dirs.repartition(partitions, "dir")
    return dirs.mapInArrow(_list_batches, LISTING_SCHEMA)


def list_folders(spark: SparkSession, paths: list[str], partitions: int | None = None) -> DataFrame:
    """Convenience: the listing of an explicit list of folders."""
    return list_files(spark.createDataFrame([(p,) for p in paths], "dir string"), partitions)
