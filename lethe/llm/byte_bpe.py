"""Byte-level BPE with a sentencepiece model made straight from a rank file.

The vocabulary is written as a sentencepiece BPE model: every byte stands as
one character, a token's score is its negative rank (so the lowest rank merges
first) and normalisation is the identity. Texts are cut by the split pattern
that belongs to the ranks, each pre-token is encoded alone, and ids decode by
the inverse mapping.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lethe.llm.chunks import ChunkedEncoder
from lethe.llm.frames import held, keyed_text, pieces

# The published split pattern of the rank files, with white space as Unicode defines it.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"""
    r"""|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"""
)
# One letter per byte, from a range without blanks or combining marks.
_LETTERS = [chr(0x100 + b) for b in range(256)]


def read_ranks(path: str) -> list[bytes]:
    """Token bytes by rank from a file of ``base64 rank`` lines."""
    with open(path, "rb") as lines:
        ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in (x.split() for x in lines if x.strip()))
    if [rank for rank, _ in ranked] != list(range(len(ranked))):
        raise ValueError(f"{path}: ranks must run from 0 without gaps")
    return [token for _, token in ranked]


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    return bytes([*out, n])


def _field(number: int, value: int | float | str | bytes) -> bytes:
    """One protocol-buffer field; a float is written with 32 bits."""
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return _varint(number << 3) + _varint(value)
    value = value.encode() if isinstance(value, str) else value
    return _varint(number << 3 | 2) + _varint(len(value)) + value


def model_proto(tokens: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model whose piece ``rank + 1`` is token ``rank``."""
    unknown = _field(1, _field(1, "<unk>") + _field(2, 0.0) + _field(3, 2))
    normal = (
        _field(1, _field(1, "".join(_LETTERS[b] for b in token)) + _field(2, float(-rank)) + _field(3, 1))
        for rank, token in enumerate(tokens)
    )
    # Trainer: model type BPE, vocabulary size, <unk> is 0, no <s>, </s> or padding.
    absent = (1 << 64) - 1
    trainer = _field(3, 2) + _field(4, len(tokens) + 1) + _field(40, 0)
    trainer += _field(41, absent) + _field(42, absent) + _field(43, absent)
    # Normaliser: no dummy prefix, blanks neither removed nor escaped.
    identity = _field(1, "identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return unknown + b"".join(normal) + _field(2, trainer) + _field(3, identity)


def _encoder(tokens: tuple[bytes, ...], pattern: str) -> ChunkedEncoder:
    import regex
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_proto=model_proto(list(tokens)))
    whole = {token: struct.pack("<I", rank) for rank, token in enumerate(tokens)}
    split, letters = regex.compile(pattern), dict(enumerate(_LETTERS))

    def encode(words: list[str]) -> list[bytes]:
        """Packed ids of each pre-token."""
        # One that is itself a token needs no merges.
        merge = list({w for w in words if w.encode() not in whole})
        ids = model.encode([w.encode().decode("latin-1").translate(letters) for w in merge], num_threads=1)
        at = np.cumsum([0, *map(len, ids)]) * 4
        packed = (np.fromiter(chain.from_iterable(ids), "<u4", at[-1] // 4) - np.uint32(1)).tobytes()
        merged = {w: packed[a:b] for w, a, b in zip(merge, at.tolist(), at[1:].tolist(), strict=False)}
        return [merged[w] if w in merged else whole[w.encode()] for w in words]

    def encode_texts(texts: list[str]) -> list[bytes]:
        words = [split.findall(text) for text in texts]
        ids = iter(encode(list(chain.from_iterable(words))))
        return [b"".join(islice(ids, len(own))) for own in words]

    def encode_chunks(chunks: list[str]) -> list[bytes]:
        # A pre-token that starts with a blank starts a chunk.
        words = split.findall("".join(chunks))
        starts = [i for i, word in enumerate(words) if word[0] == " "]
        ids = encode(words)
        return [ids[a] if b == a + 1 else b"".join(ids[a:b]) for a, b in zip(starts, [*starts[1:], len(words)], strict=True)]

    return ChunkedEncoder(encode_texts, encode_chunks)


def encode_documents(
    docs: DataFrame, vocabulary: str, pattern: str = SPLIT_PATTERN, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Token ids of every text: ``id_col``, ``n_tokens``, ``token_ids``.

    ``vocabulary`` is the path of a rank file, read once where the job is
    started. ``token_ids`` is binary, little-endian unsigned 32-bit ids. One row
    for each input row, repeated rows included; NULL and empty texts have no ids.
    """
    tokens = tuple(read_ranks(vocabulary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = held((tokens, pattern), lambda: _encoder(tokens, pattern))
        for batch in batches:
            for piece in pieces(batch):
                ids = encode(piece.column("text").to_pylist())
                counts = pa.array([len(x) // 4 for x in ids], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [piece.column("id"), counts, pa.array(ids, pa.binary())], [id_col, "n_tokens", "token_ids"]
                )

    source = keyed_text(docs, id_col, text_col)
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(run, f"`{id_col}` {kind}, n_tokens bigint, token_ids binary")


def decode_documents(encoded: DataFrame, vocabulary: str, id_col: str = "doc_id") -> DataFrame:
    """Text bytes of encoded documents: ``encoded``'s three columns and ``decoded``.

    ``decoded`` is binary, since ids cut from a longer text may end inside a
    character. NULL ids decode to no bytes; an id outside the vocabulary raises.
    """
    tokens = read_ranks(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "token_ids"):
                texts = [
                    b"".join(map(tokens.__getitem__, np.frombuffer(ids or b"", "<u4").tolist()))
                    for ids in piece.column("token_ids").to_pylist()
                ]
                columns = [*piece.columns, pa.array(texts, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, [*piece.schema.names, "decoded"])

    source = encoded.select(f"`{id_col}`", "n_tokens", "token_ids")
    kind = source.schema[id_col].dataType.simpleString()
    return source.mapInArrow(run, f"`{id_col}` {kind}, n_tokens bigint, token_ids binary, decoded binary")
