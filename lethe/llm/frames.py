"""Small helpers for operators that run numpy or Python code on text columns."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Hashable, Iterator
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bytes of text worked on at once inside a task; a longer single text goes alone.
PIECE_BYTES = 1 << 20


# What this Python worker holds for its next tasks: at most one object.
_held: dict[Hashable, Any] = {}


def held(key: Hashable, make: Callable[[], Any]) -> Any:
    """The object that ``make`` gives, made once for each Python worker and ``key``.

    A worker runs tasks of many operators one after another and holds one such
    object at a time, so that their sizes never add up.
    """
    if key not in _held:
        let_go()
        _held[key] = make()
    return _held[key]


def let_go() -> None:
    """Free what earlier tasks of other operators left in this Python worker."""
    if _held:
        _held.clear()
        gc.collect()
    give_back()


def give_back() -> None:
    """Return freed memory to the system, which Python workers else keep between their tasks."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc only
    if trim:
        trim(0)


def keyed_text(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The two columns an operator reads, under fixed names; other columns,
    whatever they are called, never reach the operator. NULL text reads as empty."""
    return df.select(
        F.col(f"`{id_col}`").alias("id"), F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit("")).alias("text")
    )


def pieces(batch: pa.RecordBatch, text: str = "text", limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut an Arrow batch into runs of rows that hold about ``limit`` bytes of text."""
    sizes = pc.binary_length(batch.column(text)).to_pylist()
    start = held = 0
    for i, size in enumerate(sizes):
        if held and held + (size or 0) > limit:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += size or 0
    if start < len(sizes):
        yield batch.slice(start)
    give_back()


def spare_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def store_at(location: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a location as Spark writes it (``file:/x`` included)."""
    if location.startswith("file:/") and not location.startswith("file://"):
        location = "file://" + location.removeprefix("file:")
    return fs.FileSystem.from_uri(location)
