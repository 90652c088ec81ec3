"""Removal of long passages that an earlier document already has.

Recompression names every passage by symbols that equal passages share. A few
anchors for each document are enough to tell which passages occur elsewhere;
only there is every window of ``window`` words named and looked up. Names have 64
bits: the chance that any of n windows under suspicion is mistaken for another is
about n * n / 2**65.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lethe.llm.frames import keyed_text, pieces
from lethe.llm.recompression import span_names, windows_of
from lethe.llm.words import words_of
from lethe.operators.sizing import materialize

WINDOW_WORDS = 50


def _owned(ids: pa.Array, text: np.ndarray, names: np.ndarray) -> pa.RecordBatch:
    """Distinct ``(name, id)`` rows for names found in texts of the given ids."""
    order = np.lexsort((names, text))
    text, names = text[order], names[order]
    new = np.append(True, (text[1:] != text[:-1]) | (names[1:] != names[:-1])) if len(text) else np.zeros(0, bool)
    return pa.RecordBatch.from_arrays([pa.array(names[new].view(np.int64)), ids.take(pa.array(text[new]))], ["name", "id"])


def _in_earlier(found: DataFrame) -> DataFrame:
    """Rows of ``(name, id)`` whose name a row with another id has; ``first`` is the smallest."""
    shared = found.groupBy("name").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    return found.join(shared.select("name", "first"), "name")


def remove_repeats(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW_WORDS
) -> DataFrame:
    """Each text without the words of any ``window`` consecutive words that also
    start in a document with a smaller id: ``id_col``, ``n_words``, ``n_removed``, ``kept``.

    Windows are judged on the input texts. ``kept`` joins the words that stay by one
    blank. Ids are integers. One row for each input row: rows that repeat an id take
    nothing from each other, and a row without an id stays whole and takes nothing
    from others. NULL texts, empty ones and those shorter than a window stay whole.
    """
    source = keyed_text(docs, id_col, text_col).withColumn("id", F.col("id").cast("bigint"))

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                found = windows_of(words_of(piece.column("text").to_pylist()), window)
                yield _owned(piece.column("id"), found.text, found.anchor)

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                found = windows_of(words_of(piece.column("text").to_pylist()), window)
                at = np.searchsorted(found.text, np.arange(len(piece) + 1))
                shared = np.zeros(len(found.text), bool)
                for i, names in enumerate(piece.column("names")):
                    own = names.values.to_numpy().view(np.uint64)
                    shared[at[i] : at[i + 1]] = np.isin(found.anchor[at[i] : at[i + 1]], own)
                yield _owned(piece.column("id"), found.text[shared], found.name[shared])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                words = words_of(piece.column("text").to_pylist())
                kept, removed = [], []
                for i, names in enumerate(piece.column("names")):
                    a, b = int(words.at[i]), int(words.at[i + 1])
                    stays = np.ones(b - a, bool)
                    if names.is_valid and b - a >= window:
                        start = np.arange(b - a - window + 1)
                        found = span_names(words.names[a:b], start, start + window)
                        repeats = np.isin(found, names.values.to_numpy().view(np.uint64))
                        edges = np.zeros(b - a + 1, np.int64)
                        np.add.at(edges, start[repeats], 1)
                        np.add.at(edges, start[repeats] + window, -1)
                        stays = np.cumsum(edges)[:-1] == 0
                    at = np.flatnonzero(stays) + a
                    spans = zip(words.starts[at].tolist(), words.ends[at].tolist(), strict=True)
                    kept.append(b" ".join([words.data[s:e] for s, e in spans]))
                    removed.append(b - a - len(at))
                yield pa.RecordBatch.from_arrays(
                    [piece.column("id"), pa.array(np.diff(words.at)), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                    [id_col, "n_words", "n_removed", "kept"],
                )

    known = source.where("id is not null")
    names = "name bigint, id bigint"
    shared = _in_earlier(materialize(known.mapInArrow(anchors, names)))
    shared = shared.groupBy("id").agg(F.collect_set("name").alias("names"))
    windows = materialize(known.join(shared, "id").select("id", "text", "names").mapInArrow(suspects, names))
    repeats = _in_earlier(windows).where("id > first").groupBy("id").agg(F.collect_set("name").alias("names"))
    return source.join(repeats, "id", "left").select("id", "text", "names").mapInArrow(
        cut, f"`{id_col}` bigint, n_words bigint, n_removed bigint, kept string"
    )
