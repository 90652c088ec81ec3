"""Benchmark decontamination: test items hidden in long documents.

A short item and a long document have a tiny Jaccard likeness even when the
item is inside, so MinHash alone would miss it. Items are therefore partitioned
by size, and for each size the documents are read in overlapping windows about
as long. An item inside a window shares much of it, and ``HASHES`` minima make a
miss improbable (below 1e-5 with four fifths of the smallest item of its size).
Whatever the minima find is verified: the share of the item's five-word shingles
that occur in the whole document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lethe.llm.frames import keyed_text, pieces
from lethe.llm.words import mix, shingle_names, words_of

HASHES = 64
SHINGLE_WORDS = 5
_TURNS = mix(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)


def _minima(names: np.ndarray, starts: np.ndarray) -> Iterator[np.ndarray]:
    """For each hash function, the smallest value of each run of names."""
    for turn in _TURNS:
        yield np.minimum.reduceat(names * turn, starts)


@dataclass
class _Size:
    """Items of up to ``length`` shingles, and their minima by hash function, sorted."""

    length: int
    bits: int
    values: list[np.ndarray]
    items: list[np.ndarray]
    seen: list[np.ndarray]


class ItemIndex:
    """Shingles and MinHash values of a block of test items."""

    def __init__(self, texts: list[str]) -> None:
        words = words_of(texts, fold_case=True)
        own = [words.names[a:b] for a, b in zip(words.at, words.at[1:], strict=False)]
        # An item of fewer than five words is too short to tell a leak from chance.
        self.shingles = [np.unique(shingle_names(w, SHINGLE_WORDS)) if len(w) >= SHINGLE_WORDS else w[:0] for w in own]
        by_size: dict[int, list[int]] = {}
        for i, s in enumerate(self.shingles):
            if len(s):
                by_size.setdefault(1 << (len(s) - 1).bit_length(), []).append(i)
        self.sizes = []
        for length, items in sorted(by_size.items()):
            joined = np.concatenate([self.shingles[i] for i in items])
            starts = np.cumsum([0, *(len(self.shingles[i]) for i in items[:-1])])
            # At most one window in 32 passes by chance; the tables of all hash functions stay small.
            size = _Size(length, len(items).bit_length() + 5, [], [], [])
            for values in _minima(joined, starts):
                order = np.argsort(values)
                size.values.append(values[order])
                size.items.append(np.array(items)[order])
                seen = np.zeros(1 << size.bits, bool)  # by the high bits, to pass over most windows quickly
                seen[values >> np.uint64(64 - size.bits)] = True
                size.seen.append(seen)
            self.sizes.append(size)

    def candidates(self, names: np.ndarray, at: np.ndarray) -> set[tuple[int, int]]:
        """``(text, item)`` pairs that share a minimum; text ``i`` owns ``names[at[i]:at[i + 1]]``."""
        found: set[tuple[int, int]] = set()
        full = np.flatnonzero(np.diff(at))
        if not len(full):
            return found
        for size in self.sizes:
            blocks = -(-np.diff(at)[full] // size.length)
            owner = np.repeat(full, blocks)
            first = np.cumsum(blocks) - blocks
            starts = at[owner] + (np.arange(len(owner)) - np.repeat(first, blocks)) * size.length
            alone = np.append(owner[1:] != owner[:-1], True)  # a text's last block has none after it
            for n, low in enumerate(_minima(names, starts)):
                windows = np.where(alone, low, np.minimum(low, np.append(low[1:], low[-1:])))
                hits = np.flatnonzero(size.seen[n][windows >> np.uint64(64 - size.bits)])
                values, items = size.values[n], size.items[n]
                left = np.searchsorted(values, windows[hits], "left")
                right = np.searchsorted(values, windows[hits], "right")
                for h, a, b in zip(hits[left < right], left[left < right], right[left < right], strict=True):
                    found.update((int(owner[h]), int(i)) for i in items[a:b])
        return found


def find_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
    item_text_col: str = "text", containment: float = 0.8, block_items: int = 10_000,
) -> DataFrame:
    """Items whose shingles occur in a document to a share of at least ``containment``:
    ``id_col``, ``item_col``, ``shared``, ``containment``.

    The letters A-Z count as a-z. Every item is searched in every whole text; each
    block of ``block_items`` items is sent to the tasks once, with one pass over
    the documents. Items of fewer than five words, NULL ones included, and texts
    without words are in no pair; repeated rows each have their own pairs.
    """
    source = keyed_text(docs, id_col, text_col)
    items = keyed_text(benchmark, item_col, item_text_col)
    kinds = [f.dataType.simpleString() for f in (source.schema["id"], items.schema["id"])]
    schema = f"id {kinds[0]}, item {kinds[1]}, shared bigint, containment double"

    def search(block: pa.Table) -> DataFrame:
        texts, names = block.column("text").to_pylist(), block.column("id").combine_chunks()

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = ItemIndex(texts)
            for batch in batches:
                for piece in pieces(batch):
                    words = words_of(piece.column("text").to_pylist(), fold_case=True)
                    own = [shingle_names(words.names[a:b], SHINGLE_WORDS) for a, b in zip(words.at, words.at[1:], strict=False)]
                    at = np.cumsum([0, *map(len, own)])
                    rows = []
                    for doc, item in sorted(index.candidates(np.concatenate(own), at)):
                        wanted = index.shingles[item]
                        shared = int(np.isin(wanted, own[doc]).sum())
                        if shared >= containment * len(wanted):
                            rows.append((doc, item, shared, shared / len(wanted)))
                    if rows:
                        doc, item, shared, share = map(pa.array, zip(*rows, strict=True))
                        yield pa.RecordBatch.from_arrays(
                            [piece.column("id").take(doc), names.take(item), shared, share],
                            ["id", "item", "shared", "containment"],
                        )

        return source.mapInArrow(run, schema)

    # The driver holds one block at a time.
    numbered, parts, block = items.toLocalIterator(prefetchPartitions=False), [], []
    arrow = pa.schema([("id", pa.string() if kinds[1] == "string" else pa.int64()), ("text", pa.string())])
    for row in numbered:
        block.append(row.asDict())
        if len(block) == block_items:
            parts.append(search(pa.Table.from_pylist(block, arrow)))
            block = []
    if block or not parts:
        parts.append(search(pa.Table.from_pylist(block, arrow)))
    found = reduce(DataFrame.unionAll, parts)
    return found.select(F.col("id").alias(id_col), F.col("item").alias(item_col), "shared", "containment")
