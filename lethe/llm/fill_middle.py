"""Fill-in-the-middle examples: a text cut in three and put in another order.

A model that only reads forwards learns to fill gaps if the middle of a text comes
last, after the two pieces around it. Cuts fall between code points. UTF-8 text is
read eight bytes at a time: arithmetic on the 64-bit word marks the bytes that end a
code point, a bit count gives their number, a search over the running totals finds the
word that holds a wanted one, and its place inside comes from sums within the word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lethe.llm.frames import keyed_text, pieces

# Marks before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_HIGH = np.uint64(0x8080808080808080)
_ONES = np.uint64(0x0101010101010101)


class CodePoints:
    """Code points of UTF-8 data, counted and found by byte position."""

    def __init__(self, data: np.ndarray) -> None:
        words = np.zeros(len(data) // 8 + 1, "<u8")
        words.view(np.uint8)[: len(data)] = data
        # A byte starts a code point unless its high bits are 10; the byte before it ends one.
        first = ~(words & ~(words << np.uint64(1))) & _HIGH
        self._ends = first >> np.uint64(8) | np.append(first[1:], _HIGH) << np.uint64(56)
        self._before = np.cumsum(np.append(0, np.bitwise_count(self._ends)), dtype=np.int64)

    def count(self, position: np.ndarray) -> np.ndarray:
        """Code points that end before each byte position."""
        word, rest = position // 8, (position % 8).astype(np.uint64)
        below = (np.uint64(1) << rest * np.uint64(8)) - np.uint64(1)
        return self._before[word] + np.bitwise_count(self._ends[word] & below)

    def end(self, number: np.ndarray) -> np.ndarray:
        """Byte position after so many code points."""
        word = np.maximum(np.searchsorted(self._before, number) - 1, 0)
        sums = ((self._ends[word] >> np.uint64(7)) * _ONES).view(np.uint8).reshape(-1, 8)
        inside = (sums < (number - self._before[word])[:, None]).sum(1)
        return np.where(number > 0, word * 8 + inside + 1, 0)


def _draws(seed: int, key: Column) -> list[Column]:
    """Four unsigned 32-bit numbers that depend on the seed and the key alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("bigint").alias(f"draw{i}") for i in range(4)]


def fill_middle(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 1, plain_percent: int = 10,
    suffix_first_percent: int = 20,
) -> DataFrame:
    """One training example for each text: ``id_col``, ``n_chars``, ``form``,
    ``prefix_chars``, ``middle_chars``, ``example``.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) or
    ``plain``, the text as it is. Empty and NULL texts and those that hold one of the
    marks are plain, and so are ``plain_percent`` of the rest; ``suffix_first_percent``
    of those cut are ``spm``. Lengths are in code points, NULL for plain texts. Cuts and
    forms depend on ``seed`` and the id, so equal rows give equal examples, and every
    input row gives one.
    """
    source = keyed_text(docs, id_col, text_col)
    kind = source.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                texts = piece.column("text").cast(pa.large_string())
                _, offsets, data = texts.buffers()
                at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
                raw = memoryview(data or b"")[at[0] : at[-1]]
                at = at - at[0]
                points = CodePoints(np.frombuffer(raw, np.uint8))
                before = points.count(at)
                n = np.diff(before)
                draw = [piece.column(f"draw{i}").to_numpy() for i in range(4)]
                cuts = np.sort([draw[0] % (n + 1), draw[1] % (n + 1)], 0)
                first, second = (points.end(before[:-1] + c).tolist() for c in cuts)
                plain = (n == 0) | (draw[2] % 100 >= 100 - plain_percent)
                suffix_first = draw[3] % 100 < suffix_first_percent
                forms, examples = [], []
                for i, (a, b) in enumerate(zip(at.tolist(), at[1:].tolist(), strict=False)):
                    text = bytes(raw[a:b])
                    if plain[i] or any(mark.encode() in text for mark in (PREFIX, SUFFIX, MIDDLE)):
                        forms.append("plain")
                        examples.append(text)
                        continue
                    p, m = first[i] - a, second[i] - a
                    head, tail = PREFIX.encode() + text[:p], SUFFIX.encode() + text[m:]
                    forms.append("spm" if suffix_first[i] else "psm")
                    examples.append(b"".join([*((tail, head) if suffix_first[i] else (head, tail)), MIDDLE.encode(), text[p:m]]))
                whole = np.array([f == "plain" for f in forms], bool)
                yield pa.RecordBatch.from_arrays(
                    [
                        piece.column("id"), pa.array(n), pa.array(forms, pa.string()), pa.array(cuts[0], pa.int64(), mask=whole),
                        pa.array(cuts[1] - cuts[0], pa.int64(), mask=whole), pa.array(examples, pa.binary()).cast(pa.string()),
                    ],
                    [id_col, "n_chars", "form", "prefix_chars", "middle_chars", "example"],
                )

    return source.select("id", "text", *_draws(seed, F.col("id"))).mapInArrow(
        run, f"`{id_col}` {kind}, n_chars bigint, form string, prefix_chars bigint, middle_chars bigint, example string"
    )


def restore(example: Column, form: Column) -> Column:
    """The text that an example was made from; NULL for a NULL example."""
    parts = F.split(example, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return (
        F.when(form == "psm", F.concat(F.get(parts, 1), F.get(parts, 3), F.get(parts, 2)))
        .when(form == "spm", F.concat(F.get(parts, 2), F.get(parts, 3), F.get(parts, 1)))
        .otherwise(example)
    )
