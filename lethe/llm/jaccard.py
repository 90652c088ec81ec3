"""N-gram Jaccard join: documents whose word shingles mostly agree.

Two sets with a Jaccard likeness of 0.8 differ in few shingles for their size.
Sets are grouped into size bands, and for each pair of bands that can hold a
match the universe of shingles is hashed into segments, more of them than a match
can differ in. Then some segments must be equal (the pigeonhole principle), and a
set need not offer all its segments: the cheapest, one more than the difference
allowed, are sure to include an equal one. A segment is expensive if it holds
nothing but shingles that many documents share. A set that fills too few segments
offers them all, and each of them with any one shingle deleted.

Sets that share a segment are candidates. Most of them are far from alike, so that
sketches are compared first: a few bits for each shingle, which never differ in more
places than the sets do. Only what the sketches allow is verified on the full sets.
The few members of a small segment are compared pair by pair. Segments with many
members connect groups of texts; such a group is cut into blocks, and any two blocks
are compared at once, first by their sketches and then, in the smaller groups that
these leave, by their texts.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lethe.llm.components import components
from lethe.llm.frames import keyed_text, let_go, pieces
from lethe.llm.words import mix, shingle_names, words_of
from lethe.operators.sizing import broadcast_if_small, materialize

SHINGLE_WORDS = 5
# Shingles remembered as common. The number affects which segments are offered, never the links found.
COMMON_SHINGLES = 200_000
# Offered segments that one task groups at a time.
GROUP_SEGMENTS = 250_000
# Members of a small segment, and texts and shingles in a block of a large group. None affects the links found.
SMALL_SEGMENT = 8
BLOCK_TEXTS = 512
BLOCK_SHINGLES = 250_000
# Bytes of text whose segments a task holds at once.
OFFER_BYTES = 4 << 20


def _bands(largest: int) -> np.ndarray:
    """First sizes of the bands: a match of a set lies in its own band or one beside it."""
    firsts = [1, 2]
    while firsts[-1] <= largest:
        firsts.append(max(firsts[-1] + 1, (firsts[-1] - 1) * 5 // 4 + 1))
    return np.array([*firsts, (firsts[-1] - 1) * 5 // 4 + 2, 1 << 62])


BANDS = _bands(1 << 40)


def allowed_difference(band: int) -> int:
    """Most shingles that two linked sets of ``band``, or of it and the next, can differ in."""
    small = int(BANDS[band + 1]) - 1
    return (small + min(int(BANDS[band + 2]) - 1, small * 5 // 4)) // 9


def shingle_sets(texts: list[str]) -> list[np.ndarray]:
    """Sorted distinct five-word shingles of each text, A-Z read as a-z."""
    words = words_of(texts, fold_case=True)
    return [
        np.unique(shingle_names(words.names[a:b], SHINGLE_WORDS)) for a, b in zip(words.at, words.at[1:], strict=False)
    ]


def offered_segments(shingles: np.ndarray, common: np.ndarray, times: np.ndarray) -> np.ndarray:
    """Names of the segments that a set offers, for each pair of bands it belongs to.

    ``common`` holds sorted shingles and ``times`` in how many texts each occurs; a
    segment costs as much as its rarest shingle, and nothing with one not listed.
    """
    own = int(np.searchsorted(BANDS, len(shingles), "right")) - 1
    price = np.zeros(len(shingles), np.int64)
    if len(common):
        spot = np.minimum(np.searchsorted(common, shingles), len(common) - 1)
        price = np.where(common[spot] == shingles, times[spot], 0)
    out = []
    for band in (own, own - 1) if own else (own,):
        allowed = allowed_difference(band)
        # Small sets have a segment for each shingle. Larger ones have two shingles or more in
        # most segments, so that texts which only share a passage have few segments in common.
        count = int(BANDS[band]) // 2 if BANDS[band] >= 128 else int(BANDS[band]) if BANDS[band] >= 64 else 1 << 63
        segment = mix(shingles + np.uint64(band)) % np.uint64(count)
        order = np.argsort(segment)
        segment, values = segment[order], shingles[order]
        first = np.flatnonzero(np.append(True, segment[1:] != segment[:-1]))
        sums = np.add.reduceat(mix(values), first)
        salt = mix(segment[first] ^ np.uint64((band + 1) << 48))
        names = mix(sums + salt)
        if len(first) > allowed:
            cost = np.minimum.reduceat(price[order], first)
            out.append(names[np.lexsort((names, cost))[: allowed + 1]])
        else:
            size = np.diff(np.append(first, len(values)))
            several = np.repeat(size > 1, size)
            out += [names, mix((np.repeat(sums + salt, size) - mix(values))[several])]
    return np.concatenate(out)


def _linked(a: np.ndarray, b: np.ndarray) -> bool:
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * shared >= 80 * (len(a) + len(b) - shared)


def sketch(shingles: np.ndarray) -> bytes:
    """Bits that say where an odd number of shingles falls, of a power of two of places
    that is at least twice the number of shingles."""
    places = 1 << max(6, (2 * len(shingles) - 1).bit_length())
    fallen = np.bincount((shingles & np.uint64(places - 1)).astype(np.int64), minlength=places)
    return np.packbits((fallen & 1).astype(bool), bitorder="little").tobytes()


def _halved(sketches: np.ndarray) -> np.ndarray:
    """The sketches, one in each row, as they would be with half the places."""
    half = sketches.shape[1] // 2
    return sketches[:, :half] ^ sketches[:, half:]


def may_link(sketches: list[bytes], sizes: np.ndarray) -> np.ndarray:
    """Matrix that says which sets can be linked by their sketches and sizes.

    Linked sets differ in at most a ninth of their summed sizes, and their sketches in
    no more places. Their sizes differ by a quarter at most, so one sketch is at most
    twice as long as the other.
    """
    length, out = np.array([len(s) for s in sketches]), np.zeros((len(sketches), len(sketches)), bool)
    for n in np.unique(length):
        own, longer = np.flatnonzero(length == n), np.flatnonzero(length == 2 * n)
        bits = np.frombuffer(b"".join(sketches[i] for i in own), np.uint64).reshape(len(own), -1)
        wide = np.frombuffer(b"".join(sketches[i] for i in longer), np.uint64).reshape(len(longer), n // 4)
        every, bits = np.append(own, longer), np.concatenate([bits, _halved(wide)])
        for i, row in zip(own, bits, strict=False):
            differ = np.bitwise_count(bits ^ row).sum(1, dtype=np.int64)
            fit = (9 * differ <= sizes[every] + sizes[i]) & (5 * np.minimum(sizes[every], sizes[i]) >= 4 * np.maximum(sizes[every], sizes[i]))
            out[i, every] = out[every, i] = fit
    return out


def _may_link_pair(a: bytes, size_a: int, b: bytes, size_b: int) -> bool:
    """:func:`may_link` for one pair."""
    if size_a > size_b:
        a, size_a, b, size_b = b, size_b, a, size_a
    if 5 * size_a < 4 * size_b:
        return False
    low, high = int.from_bytes(a, "little"), int.from_bytes(b, "little")
    if len(a) < len(b):
        high = (high ^ high >> 8 * len(a)) & ((1 << 8 * len(a)) - 1)
    return 9 * (low ^ high).bit_count() <= size_a + size_b


def _promising(sets: DataFrame, sketches: DataFrame) -> DataFrame:
    """Pairs ``(a, b)``, a > b, within each of the sets ``members`` whose sketches allow a link."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = set()
            for own in batch.column("own").to_pylist():
                for x, y in permutations(own, 2):
                    if x["id"] > y["id"] and _may_link_pair(x["sketch"], x["n_shingles"], y["sketch"], y["n_shingles"]):
                        found.add((x["id"], y["id"]))
            yield pa.RecordBatch.from_arrays([pa.array([pair[i] for pair in found], pa.int64()) for i in (0, 1)], ["a", "b"])

    own = sets.select("members", F.explode("members").alias("id")).join(sketches, "id")
    own = own.groupBy("members").agg(F.collect_list(F.struct("id", "n_shingles", "sketch")).alias("own"))
    return own.select("own").mapInArrow(run, "a bigint, b bigint").distinct()


def _verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of the pairs ``(a, b)`` whose whole texts are linked."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept_text, kept = None, None
        for batch in batches:
            for piece in pieces(batch, "text_a"):
                sets, keep = shingle_sets(piece.column("text_a").to_pylist()), []
                for own, other in zip(sets, piece.column("text_b").to_pylist(), strict=True):
                    if other != kept_text:
                        kept_text, kept = other, shingle_sets([other])[0]
                    keep.append(_linked(own, kept))
                yield piece.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    left = texts.select(F.col("id").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("id").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b").mapInArrow(run, "a bigint, b bigint")


def _links_among(sets: list[np.ndarray]) -> np.ndarray:
    """Matrix that says which of the sets are linked."""
    row = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times > 1
    rank = np.cumsum(shared) - 1
    row, column = row[shared[column]], rank[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    both = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int(shared.sum()), 4096):
        a, b = np.searchsorted(column, [low, low + 4096])
        part = np.zeros((len(sets), 4096), np.float32)
        part[row[a:b], column[a:b] - low] = 1
        both += part @ part.T
    size = np.array([len(x) for x in sets])
    return 100 * both >= 80 * (size[:, None] + size[None, :] - both)


def _linked_in_blocks(edges: DataFrame, rows: DataFrame, sizes: DataFrame, links_of: Callable[[pa.Table], np.ndarray]) -> DataFrame:
    """Links among the rows that ``edges`` connect, as edges to a row of each group linked.

    ``links_of`` gives the matrix of links among the rows of two blocks; ``sizes`` has
    the number of shingles for each ``id``.
    """
    member = components(edges).select(F.col("node").alias("id"), F.col("component").alias("cluster"))
    member = materialize(member.join(sizes.groupBy("id").agg(F.sum("n_shingles").alias("size")), "id"))
    needed = F.greatest(F.count("*") / BLOCK_TEXTS, F.sum("size") / BLOCK_SHINGLES)
    blocks = member.groupBy("cluster").agg(F.ceil(needed).cast("int").alias("blocks"))
    own = F.pmod(F.hash("id"), "blocks")
    placed = member.join(blocks, "cluster").select(
        "id", "cluster", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    )
    pairs = placed.select("id", "cluster", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))

    def compare(rows: pa.Table) -> pa.Table:
        let_go()
        ids = rows.column("id").to_numpy()
        links = links_of(rows)
        a, b, left = [], [], np.ones(len(ids), bool)
        for first in range(len(ids)):
            reached = np.arange(len(ids)) == first
            edge = reached if left[first] else np.zeros(len(ids), bool)
            while edge.any():
                left &= ~edge
                edge = links[edge].any(0) & left
                reached |= edge
            others = ids[reached & (ids != ids[first])]
            a += others.tolist()
            b += [int(ids[first])] * len(others)
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return pairs.join(rows, "id").groupBy("cluster", "i", "j").applyInArrow(compare, "a bigint, b bigint")


def _by_sketch(rows: pa.Table) -> np.ndarray:
    return may_link(rows.column("sketch").to_pylist(), rows.column("n_shingles").to_numpy())


def _by_text(rows: pa.Table) -> np.ndarray:
    return _links_among(shingle_sets(rows.column("text").to_pylist()))


def _summaries(source: DataFrame) -> DataFrame:
    """Size, name and sketch of each row's shingle set, and the shingles found common up to its batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        let_go()
        held = []
        for batch in batches:
            sizes, names, sketches = [], [], []
            for piece in pieces(batch):
                sets = shingle_sets(piece.column("text").to_pylist())
                for own in sets:
                    sizes.append(len(own))
                    names.append(f"{int(mix(own).sum()):x}.{int(mix(own ^ np.uint64(1)).sum()):x}" if len(own) else None)
                    sketches.append(sketch(own) if len(own) else None)
                # Single occurrences in a piece are dropped at once, so that a batch holds little.
                seen, times = np.unique(np.concatenate(sets), return_counts=True)
                held.append((seen[times > 1], times[times > 1]))
            seen, at = np.unique(np.concatenate([s for s, _ in held] or [np.zeros(0, np.uint64)]), return_inverse=True)
            times = np.bincount(at, np.concatenate([t for _, t in held] or [np.zeros(0)]), len(seen)).astype(np.int64)
            often = times >= 3
            # The first row of the batch has them all.
            ends = np.minimum(np.arange(len(sizes) + 1), 1) * int(often.sum())
            counted = pa.StructArray.from_arrays([pa.array(seen[often].view(np.int64)), pa.array(times[often])], ["shingle", "times"])
            # The rest may turn out common with the next batches, however small these are.
            held = [(seen[~often], times[~often])] if len(seen) <= COMMON_SHINGLES else []
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"), batch.column("text_hash"), pa.array(sizes, pa.int64()), pa.array(names, pa.string()),
                    pa.array(sketches, pa.binary()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), counted),
                ],
                ["id", "text_hash", "n_shingles", "name", "sketch", "common"],
            )

    return source.mapInArrow(
        run,
        "id bigint, text_hash bigint, n_shingles bigint, name string, sketch binary, common array<struct<shingle:bigint,times:bigint>>",
    )


def _member_sets(segment: np.ndarray, owner: np.ndarray, *earlier: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What the members of some segments have to be compared for: sets of up to
    :data:`SMALL_SEGMENT` texts, one in each row and filled up with its last text, and
    edges that connect the members of each larger segment.

    Each of ``earlier`` names a segment with a smaller name that the text offers too.
    Texts with the same one have met there and are not named again, so that near copies,
    which share most of their segments, meet in few.
    """
    order = np.lexsort((owner, segment))
    segment, owner = segment[order], owner[order]
    first = np.flatnonzero(np.append(True, segment[1:] != segment[:-1])[: len(segment)])
    size = np.diff(np.append(first, len(segment)))
    small, large = (size > 1) & (size <= SMALL_SEGMENT), np.repeat(size > SMALL_SEGMENT, size)
    named = large.copy()
    for other in (column[order] for column in earlier if len(first)):
        small &= np.minimum.reduceat(other, first) < np.maximum.reduceat(other, first)
        # More texts than a small segment holds have met in a large one, which connects them already.
        met = np.flatnonzero(large)[np.lexsort((owner[large], other[large], segment[large]))]
        run = np.flatnonzero(np.append(True, (np.diff(segment[met]) != 0) | (np.diff(other[met]) != 0))[: len(met)])
        length = np.diff(np.append(run, len(met)))
        again = np.repeat(length > SMALL_SEGMENT, length)
        again[run] = False
        named[met[again]] = False
    places = first[small, None] + np.minimum(np.arange(SMALL_SEGMENT), size[small, None] - 1)
    sets = np.unique(owner[places], axis=0)
    edges = np.unique(np.stack([np.repeat(owner[first], size)[named], owner[named]], axis=1), axis=0)
    return sets[sets[:, 0] < sets[:, -1]], edges[edges[:, 0] < edges[:, 1]]


def _candidates(texts: DataFrame, common: np.ndarray, times: np.ndarray, parts: int) -> DataFrame:
    """Sets ``members`` of texts that offer the same segment: all of a small segment, and
    of ``large`` ones pairs that connect their members."""
    columns = ["segments", "ids", "before", "least"]

    def offer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        let_go()
        for batch in (part for whole in batches for part in pieces(whole, limit=OFFER_BYTES)):
            ids, names = batch.column("id").to_numpy(), []
            for piece in pieces(batch):
                names += [np.unique(offered_segments(s, common, times)) for s in shingle_sets(piece.column("text").to_pylist())]
            row, segment = np.repeat(np.arange(len(ids)), [len(n) for n in names]), np.concatenate(names)
            if not len(segment):
                continue
            owner, first = ids[row], np.flatnonzero(np.diff(row, prepend=-1))
            before, least = np.roll(segment, 1), np.repeat(segment[first], np.diff(np.append(first, len(row))))
            # Nothing is earlier than the first segment of a text: a name that no other text has.
            before[first] = least[first] = mix(owner[first].astype(np.uint64))
            part = (segment % np.uint64(parts)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            # Only parts that this batch has segments for: never more rows than segments.
            own, first = np.unique(part[order], return_index=True)
            packed = [[column[o].tobytes() for o in np.split(order, first[1:])] for column in (segment, owner, before, least)]
            yield pa.RecordBatch.from_arrays([pa.array(own), *(pa.array(x, pa.binary()) for x in packed)], ["part", *columns])

    def group(rows: pa.Table) -> pa.Table:
        sets, edges = _member_sets(*(np.frombuffer(b"".join(rows.column(c).to_pylist()), np.int64) for c in columns))
        distinct = np.diff(sets, axis=1, prepend=sets[:, :1] - 1) != 0
        size = np.append(distinct.sum(1), np.full(len(edges), 2))
        members = pa.ListArray.from_arrays(np.append(0, np.cumsum(size)).astype(np.int32), np.append(sets[distinct], edges))
        return pa.table({"members": members, "large": np.arange(len(size)) >= len(sets)})

    packed = texts.mapInArrow(offer, "part bigint, " + ", ".join(f"{c} binary" for c in columns))
    return packed.groupBy("part").applyInArrow(group, "members array<bigint>, large boolean").distinct()


def link_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Components of documents linked by a Jaccard likeness of at least 0.8:
    ``id_col``, ``n_shingles``, ``component_id`` (the smallest id that links reach).

    Ids are integers. One row for each input row; rows that repeat an id share a
    component. A text of fewer than five words is one shingle; a NULL text, or one
    without words, has none and is linked with nothing, and so is a row without an id.
    """
    source = keyed_text(docs, id_col, text_col).withColumn("id", F.col("id").cast("bigint")).withColumn("text_hash", F.xxhash64("text"))
    summaries = materialize(_summaries(source))
    sized = summaries.where("id is not null and name is not null")
    equal = sized.groupBy("name").agg(F.min("id").alias("b"), F.max("id").alias("last")).where("b < last")
    copies = materialize(sized.join(equal, "name").where("id > b").select(F.col("id").alias("a"), "b", "text_hash").distinct())

    often = summaries.select(F.explode("common").alias("c")).groupBy("c.shingle").agg(F.sum("c.times").alias("times"))
    top = often.orderBy(F.desc("times"), "shingle").limit(COMMON_SHINGLES).toPandas().to_numpy(np.int64)
    common = top[:, 0].copy().view(np.uint64)
    order = np.argsort(common)
    common, times = common[order], top[order, 1]
    total = sized.agg(F.sum("n_shingles")).first()[0] or 0
    parts = max(1, math.ceil(total * 0.6 / GROUP_SEGMENTS))

    # One text stands for all with the same shingles; another text under a copy's id stays.
    texts = source.where("id is not null").join(
        broadcast_if_small(copies.select(F.col("a").alias("id"), "text_hash")), ["id", "text_hash"], "left_anti"
    ).select("id", "text")
    worded = texts.where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    found = materialize(_candidates(worded, common, times, parts))
    sketches = sized.select("id", "n_shingles", "sketch")
    pairs = materialize(_promising(found.where("not large"), sketches))
    edges = found.where("large").select(F.get("members", F.lit(1)).alias("a"), F.get("members", F.lit(0)).alias("b"))
    groups = materialize(_linked_in_blocks(edges, sketches, sketches, _by_sketch))
    # Only texts that may have links are shuffled.
    sides = [side.select(F.col(name).alias("id")) for side in (pairs, groups) for name in "ab"]
    texts = texts.join(broadcast_if_small(materialize(reduce(DataFrame.union, sides).distinct())), "id", "left_semi")
    every = components(_verified(pairs, texts).union(_linked_in_blocks(groups, texts, sketches, _by_text)).union(copies.select("a", "b")))
    return summaries.join(every, F.col("id") == F.col("node"), "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "id").alias("component_id")
    )
