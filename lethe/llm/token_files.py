"""Token ids as flat binary shards with a minimal perfect hash index.

Documents are sorted by key across the shards. A shard is two files: the ids
of its documents one after another, each document closed by an end id, and an
index that maps a key to its place in constant time. The index keeps no keys:
a minimal perfect hash gives every stored key a slot of its own, and a short
fingerprint in the slot turns other keys away. The manifest, one row a shard,
says which keys and how many ids each shard holds; files that a lost task left
behind are in no manifest and are never read.
"""

from __future__ import annotations

import io
import json
import os
import posixpath
import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lethe.llm.chunks import ChunkedEncoder
from lethe.llm.frames import held, keyed_text, pieces, store_at
from lethe.llm.words import mix

# A NULL key is stored and found as this one.
NULL_KEY = -(1 << 63)
# Chunks whose ids a Python worker remembers, some 200 bytes each: encoding one anew is most of the work.
REMEMBERED = 1_000_000


class PerfectHash:
    """Minimal perfect hash of distinct 64-bit keys, in levels.

    Each level sends the keys left over to a bit table; a key alone on its bit
    stays there, the others go on. A key's slot is the rank of its bit.
    """

    def __init__(self, bits: np.ndarray, sizes: np.ndarray) -> None:
        self.bits, self.sizes = bits, sizes
        self._rank = np.cumsum(bits) - bits

    @staticmethod
    def _spot(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys + np.uint64(level * 0x9E3779B97F4A7C15 % 2**64)) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        tables, left = [], keys.astype(np.uint64)
        while len(left):
            size = max(8, len(left) * 3 // 2)
            spot = cls._spot(left, len(tables), size)
            held = np.bincount(spot, minlength=size)
            tables.append(held == 1)
            left = left[held[spot] > 1]
        sizes = np.array([len(t) for t in tables], np.int64)
        return cls(np.concatenate(tables) if tables else np.zeros(0, bool), sizes)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Slot of each key, -1 for some keys that were never stored."""
        out, base, keys = np.full(len(keys), -1, np.int64), 0, keys.astype(np.uint64)
        open_ = np.arange(len(keys))
        for level, size in enumerate(self.sizes.tolist()):
            spot = base + self._spot(keys[open_], level, size)
            hit = self.bits[spot]
            out[open_[hit]] = self._rank[spot[hit]]
            open_, base = open_[~hit], base + size
        return out


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return (mix(keys.astype(np.uint64) ^ np.uint64(0xA5A5A5A5A5A5A5A5)) >> np.uint64(32)).astype(np.uint32)


@dataclass(frozen=True)
class Shard:
    """A row of the manifest. Paths are relative to the folder of the shards."""

    name: str
    first_key: int
    last_key: int
    documents: int
    ids: int
    id_bytes: int


@dataclass(frozen=True)
class TokenFiles:
    """Written shards in key order; the driver holds one entry for each."""

    location: str
    shards: tuple[Shard, ...]

    @classmethod
    def open(cls, location: str) -> TokenFiles:
        """Read the manifest that :func:`write_token_files` left in ``location``."""
        store, root = store_at(location)
        with store.open_input_stream(posixpath.join(root, "manifest.json")) as f:
            return cls(location, tuple(Shard(**x) for x in json.loads(f.read())))


def _encoder(tokenizer_json: str) -> tuple[ChunkedEncoder, int]:
    """Encoder of packed ids and their width in bytes, from a tokenizer's definition."""
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
    size = tokenizer.get_vocab_size(with_added_tokens=True)
    width = 2 if size <= 1 << 16 else 4
    opens = np.zeros(size, bool)
    opens[[i for token, i in tokenizer.get_vocab(True).items() if token.startswith("Ġ")]] = True

    def encode_texts(texts: list[str]) -> list[bytes]:
        return [np.array(tokenizer.encode(text, add_special_tokens=False).ids, f"<u{width}").tobytes() for text in texts]

    def encode_chunks(chunks: list[str]) -> list[bytes]:
        # A few hundred in one text: a token that starts with a blank starts a chunk.
        out, joined = [], ["".join(chunks[i : i + 200]) for i in range(0, len(chunks), 200)]
        for encoded in tokenizer.encode_batch_fast(joined, add_special_tokens=False):
            ids = np.array(encoded.ids, f"<u{width}")
            at, packed = [*(np.flatnonzero(opens[ids]) * width).tolist(), len(ids) * width], ids.tobytes()
            out += [packed[a:b] for a, b in zip(at, at[1:], strict=False)]
        return out

    return ChunkedEncoder(encode_texts, encode_chunks, REMEMBERED), width


def write_token_files(
    docs: DataFrame, location: str, tokenizer: str, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> TokenFiles:
    """Encode every text and write the shards under ``location``, a new folder
    that all executors reach.

    ``tokenizer`` is the path of a byte-level tokenizer definition, read where
    the job is started. Keys are integers. Rows are written in ascending key
    order, NULL keys first; rows that repeat a key all stay, by text. NULL and
    empty texts hold the end id alone. No rows: a manifest without shards.
    """
    with open(tokenizer, encoding="utf-8") as f:
        definition = f.read()
    store, root = store_at(location)
    store.create_dir(root, recursive=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = store_at(location)
        encode, width = held(definition, lambda: _encoder(definition))
        end = int(end_id).to_bytes(width, "little")
        name = f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}"
        keys, lengths, out = [], [], None
        for batch in batches:
            for piece in pieces(batch):
                out = out or store.open_output_stream(posixpath.join(root, f"{name}.ids"))
                ids = [x + end for x in encode(piece.column("text").to_pylist())]
                out.write(b"".join(ids))
                lengths.append(np.array([len(x) // width for x in ids], np.int64))
                keys.append(pc.fill_null(piece.column("id"), NULL_KEY).to_numpy())
        if out is None:
            return
        out.close()
        own, at = np.concatenate(keys), np.cumsum([0, *np.concatenate(lengths)])
        distinct, first = np.unique(own, return_index=True)
        table = PerfectHash.build(distinct)
        slots = table.slots(distinct)
        rows, marks = np.empty(len(distinct), np.int64), np.empty(len(distinct), np.uint32)
        rows[slots], marks[slots] = first, _fingerprints(distinct)
        copies = np.empty(len(distinct), np.int64)
        copies[slots] = np.diff([*first, len(own)])
        index = io.BytesIO()
        np.savez(index, bits=table.bits, sizes=table.sizes, rows=rows, copies=copies, marks=marks, at=at)
        with store.open_output_stream(posixpath.join(root, f"{name}.index")) as f:
            f.write(index.getvalue())
        shard = Shard(name, int(own[0]), int(own[-1]), len(own), int(at[-1]), width)
        yield pa.RecordBatch.from_pylist([asdict(shard)])

    ordered = keyed_text(docs, id_col, text_col).withColumn("id", F.col("id").cast("bigint"))
    ordered = ordered.repartitionByRange("id").sortWithinPartitions("id", "text")
    written = ordered.mapInArrow(
        run, "name string, first_key bigint, last_key bigint, documents bigint, ids bigint, id_bytes bigint"
    ).collect()
    shards = tuple(sorted((Shard(**r.asDict()) for r in written), key=lambda s: s.name))
    with store.open_output_stream(posixpath.join(root, "manifest.json")) as f:
        f.write(json.dumps([asdict(s) for s in shards]).encode())
    return TokenFiles(location, shards)


def read_token_files(files: TokenFiles, keys: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Stored ids of the given keys: ``id_col``, ``start``, ``n_tokens``, ``token_ids``.

    ``start`` counts the ids of all documents before this one; ``token_ids`` is
    binary, little-endian unsigned 32-bit ids with the end id. A key asked for
    twice is answered once, with a row for each stored copy; a key that was
    never stored gives no row, but for one in four billion that a fingerprint
    lets through.
    """
    shards = files.shards
    lasts = np.array([s.last_key for s in shards], np.int64)
    before = np.cumsum([0, *(s.ids for s in shards)])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = pc.fill_null(batch.column("id"), NULL_KEY)
            spot = np.searchsorted(lasts, own.to_numpy())
            found = pa.array(spot < len(lasts))
            placed = pa.RecordBatch.from_arrays([own, pa.array(spot, pa.int64())], ["id", "shard"])
            yield placed.filter(found)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = store_at(files.location)
        current, data = -1, None
        for batch in batches:
            where, wanted = batch.column("shard").to_numpy(), batch.column("id").to_numpy()
            for number in np.unique(where).tolist():
                shard, own = shards[number], wanted[where == number]
                if number != current:
                    with store.open_input_stream(posixpath.join(root, f"{shard.name}.index")) as f:
                        index = dict(np.load(io.BytesIO(f.read())))
                    data = store.open_input_file(posixpath.join(root, f"{shard.name}.ids"))
                    table, current = PerfectHash(index["bits"], index["sizes"]), number
                slots = table.slots(own)
                real = (slots >= 0) & (index["marks"][slots] == _fingerprints(own))
                own, slots = own[real], slots[real]
                copies = index["copies"][slots]
                rows = np.repeat(index["rows"][slots], copies) + np.arange(copies.sum())
                rows -= np.repeat(np.cumsum(copies) - copies, copies)
                own, at, width = np.repeat(own, copies), index["at"], shard.id_bytes
                for i in range(0, len(rows), 1000):
                    part = rows[i : i + 1000].tolist()
                    ids = [data.read_at(int(at[r + 1] - at[r]) * width, int(at[r]) * width) for r in part]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(own[i : i + 1000], mask=own[i : i + 1000] == NULL_KEY),
                            pa.array(before[number] + at[part]),
                            pa.array([len(x) // width for x in ids], pa.int64()),
                            pa.array([np.frombuffer(x, f"<u{width}").astype("<u4").tobytes() for x in ids], pa.binary()),
                        ],
                        [id_col, "start", "n_tokens", "token_ids"],
                    )

    asked = keys.select(F.col(f"`{id_col}`").cast("bigint").alias("id")).distinct()
    placed = asked.mapInArrow(place, "id bigint, shard bigint")
    # The rows are few and small, but each stands for a whole document: an explicit count keeps them apart.
    return (
        placed.repartition(max(1, len(shards)), "shard").sortWithinPartitions("shard", "id")
        .mapInArrow(read, f"`{id_col}` bigint, start bigint, n_tokens bigint, token_ids binary")
    )
