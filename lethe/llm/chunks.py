"""Encode texts chunk by chunk, remembering the ids of chunks seen before.

A byte-level tokenizer never merges across a single blank between two other
characters, so a text can be cut there and most chunks come from memory. Arrow
cuts the texts and puts their ids together, so that Python handles each distinct
chunk once, however often the texts repeat it.
"""

from __future__ import annotations

import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACE = r"[\s\v\x1c-\x1f\x{85}\pZ]"
# A blank beside other white space, or at the end of the text.
_WIDE_GAP = f" {_SPACE}|{_SPACE} | \\z"
_LETTERS = frozenset(string.ascii_letters + "".join(map(chr, range(0xC0, 0x100))).replace("×", "").replace("÷", ""))


class ChunkedEncoder:
    """Gives the packed ids of whole texts.

    ``encode_texts`` packs the ids of any texts. ``encode_chunks`` does so for chunks,
    each a blank followed by characters other than blanks. Once more than ``limit``
    chunks are remembered, only those of the latest texts are kept.
    """

    def __init__(
        self, encode_texts: Callable[[list[str]], list[bytes]], encode_chunks: Callable[[list[str]], list[bytes]], limit: int = 200_000
    ) -> None:
        self._encode_texts, self._encode_chunks, self._limit = encode_texts, encode_chunks, limit
        self._seen: dict[str, bytes] = {}

    def _learn(self, chunks: list[str]) -> None:
        seen = self._seen
        # Marks after a letter at the end of a chunk are a pre-token of their own.
        bare = [chunk.rstrip(string.punctuation) for chunk in chunks]
        marked = [(chunk, word) for chunk, word in zip(chunks, bare, strict=True) if word != chunk and word[-1:] in _LETTERS]
        ends = [chunk[len(word) :] for chunk, word in marked]
        words = {word for _, word in marked}.union(chunks).difference([chunk for chunk, _ in marked])
        new = [word for word in words if word not in seen]
        seen.update(zip(new, self._encode_chunks([" " + word for word in new]), strict=True))
        kinds = list(set(ends))
        marks = dict(zip(kinds, self._encode_texts(kinds), strict=True))
        for (chunk, word), end in zip(marked, ends, strict=True):
            seen[chunk] = seen[word] + marks[end]

    def __call__(self, texts: list[str]) -> list[bytes]:
        wide = pc.match_substring_regex(pa.array(texts, pa.large_string()), _WIDE_GAP).to_pylist()
        cut = [(text, "", "") if whole else text.partition(" ") for text, whole in zip(texts, wide, strict=True)]
        # A text without a single blank has no chunks after its first.
        chunks = pc.split_pattern(pa.array([rest or None for _, _, rest in cut], pa.large_string()), " ")
        places = chunks.flatten().dictionary_encode()
        own = places.dictionary.to_numpy(zero_copy_only=False).tolist()
        seen = self._seen
        known = list(map(seen.get, own))
        if new := [chunk for chunk, ids in zip(own, known, strict=True) if ids is None]:
            self._learn(new)
            known = [seen[chunk] if ids is None else ids for chunk, ids in zip(own, known, strict=True)]
        ids = pa.array(known, pa.large_binary()).take(places.indices)
        ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(chunks), 0).to_pylist()])
        rests = pc.binary_join(pa.LargeListArray.from_arrays(ends, ids), pa.scalar(b"", pa.large_binary())).to_pylist()
        firsts = self._encode_texts([first for first, _, _ in cut])
        if len(seen) > self._limit:
            self._seen = dict(zip(own, known, strict=True))
        return [first + rest for first, rest in zip(firsts, rests, strict=True)]
