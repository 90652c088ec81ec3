"""Prefix trie of conversations: turns that many conversations start with, stored once.

Equal conversations are collapsed into one weighted sequence. A sequence that is a
proper prefix of another ends inside the trie; those left by an anti-join are its
leaves. Every node is a prefix of some sequence, so its numbers are sums over weighted
prefixes. Turns are named by digests, and a prefix by the digest of its last turn and
the prefix before it, so that texts are read once and never shuffled here.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lethe.operators.sizing import materialize

ROOT = bytes(16)
# Bytes of joined ids that one row holds.
CHUNK_BYTES = 1 << 20


@dataclass(frozen=True)
class Trie:
    """``nodes`` has one row for each distinct prefix: ``node`` and ``parent`` (16-byte
    names, the parent NULL at the root), ``conv_id`` (the smallest member), ``depth``,
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` and ``saved_bytes``.
    ``ends`` has ``(node, conv_id)``: the node at which each conversation ends."""

    nodes: DataFrame
    ends: DataFrame


def _prefixes(turns: DataFrame) -> DataFrame:
    """``(conv, depth, node, parent, bytes, last)`` for every prefix of every conversation."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parent, depth = ROOT, 0
        for batch in batches:
            depths, nodes, parents = [], [], []
            for digest, last in zip(batch.column("digest").to_pylist(), batch.column("last").to_pylist(), strict=True):
                node, depth = hashlib.blake2b(parent + digest, digest_size=16).digest(), depth + 1
                depths.append(depth)
                nodes.append(node)
                parents.append(parent)
                parent, depth = (ROOT, 0) if last else (node, depth)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("conv"), pa.array(depths, pa.int64()), pa.array(nodes, pa.binary()),
                    pa.array(parents, pa.binary()), batch.column("bytes"), batch.column("last"),
                ],
                ["conv", "depth", "node", "parent", "bytes", "last"],
            )

    order = Window.partitionBy("conv").orderBy(F.col("turn").asc_nulls_first(), "digest")
    ordered = turns.withColumn("last", F.lead("conv").over(order).isNull())
    return ordered.select("conv", "digest", "bytes", "last").mapInArrow(
        run, "conv bigint, depth bigint, node binary, parent binary, bytes bigint, last boolean"
    )


def build_trie(
    turns: DataFrame, conversations: DataFrame | None = None, conv_col: str = "conv_id", turn_col: str = "turn",
    role_col: str = "role", text_col: str = "text",
) -> Trie:
    """The trie of all conversations, each the sequence of its ``(role, text)`` by turn.

    Ids are integers; rows without one are left out. A NULL turn comes first, and rows
    that share a turn follow each other in a fixed order. A NULL role or text is empty.
    ``conversations`` may name ids in ``conv_col`` that have no turns; they end at the
    root. Without any conversation there is no node. ``saved_bytes`` adds up, over a
    node and all below it, the UTF-8 bytes of the last text for each conversation but one.
    """
    role, text = (F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")) for c in (role_col, text_col))
    own = turns.select(
        F.col(f"`{conv_col}`").cast("bigint").alias("conv"), F.col(f"`{turn_col}`").alias("turn"),
        F.unhex(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256)).alias("digest"),
        F.octet_length(text).cast("bigint").alias("bytes"),
    ).where("conv is not null")
    prefixes = materialize(_prefixes(own))
    ends = prefixes.where("last").select("node", "conv", "depth")
    if conversations is not None:
        ids = conversations.select(F.col(f"`{conv_col}`").cast("bigint").alias("conv")).where("conv is not null").distinct()
        silent = ids.join(ends.select("conv"), "conv", "left_anti")
        ends = ends.union(silent.select(F.lit(ROOT), "conv", F.lit(0).cast("bigint")))

    # Equal conversations are one sequence, told by the smallest of them.
    sequences = ends.groupBy("node").agg(F.min("conv").alias("conv"), F.count("*").alias("weight"), F.first("depth").alias("length"))
    inner = prefixes.select(F.col("parent").alias("node")).distinct()
    leaves = sequences.join(inner, "node", "left_anti").select("node", F.lit(True).alias("leaf"))
    sequences = materialize(sequences.join(leaves, "node", "left").select("conv", "weight", F.coalesce("leaf", F.lit(False)).alias("leaf")))
    root = sequences.select("conv", F.lit(0).cast("bigint").alias("depth"), F.lit(ROOT).alias("node"), F.lit(None).cast("binary").alias("parent"), F.lit(0).cast("bigint").alias("bytes"))
    paths = prefixes.select(*root.columns).join(sequences, "conv").unionByName(root.join(sequences, "conv"))
    paths = materialize(paths)

    leaf = F.when(F.col("leaf"), F.col("conv"))
    nodes = paths.groupBy("node").agg(
        F.first("parent").alias("parent"), F.min("conv").alias("conv_id"), F.first("depth").alias("depth"),
        F.sum("weight").alias("n_convs"), F.count(leaf).alias("n_leaves"), F.min(leaf).alias("owner"), F.first("bytes").alias("bytes"),
    )
    # A node belongs to its smallest leaf, which then owns all nodes from there to its end.
    # Below a node lie what its owner has from that depth on, and all that its other leaves own.
    down = Window.partitionBy("owner").orderBy(F.desc("depth"))
    saved = (F.col("n_convs") - 1) * F.col("bytes")
    nodes = materialize(nodes.withColumn("own", F.sum(saved).over(down)))
    whole = nodes.groupBy("owner").agg(F.max("own").alias("whole"))
    below = paths.where("leaf").join(whole, F.col("conv") == F.col("owner")).groupBy("node").agg(F.sum("whole").alias("below"))
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    found = (
        nodes.join(below, "node").join(whole, "owner").join(children, "node", "left").join(above, "parent", "left")
        .select(
            "node", "parent", "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
            "n_leaves", (F.col("below") - F.col("whole") + F.col("own")).alias("saved_bytes"),
        )
    )
    return Trie(found, ends.select("node", F.col("conv").alias("conv_id")))


def ends_digest(trie: Trie) -> DataFrame:
    """``(node, ends_sha256)``: the SHA-256 of the ids that end at a node, in decimal,
    ascending and joined by commas. A node at which none ends has no row.

    Ids are joined in parallel into long pieces; only those pass through one task for a node.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, held, size, first = None, [], 0, None
        for batch in batches:
            rows = []
            for own, conv in zip(batch.column("node").to_pylist(), batch.column("conv_id").to_pylist(), strict=True):
                if held and (own != node or size > CHUNK_BYTES):
                    rows.append({"node": node, "first": first, "ids": ",".join(held)})
                    held, size = [], 0
                if not held:
                    node, first = own, conv
                held.append(str(conv))
                size += len(held[-1]) + 1
            yield pa.RecordBatch.from_pylist(rows, chunk)
        if held:
            yield pa.RecordBatch.from_pylist([{"node": node, "first": first, "ids": ",".join(held)}], chunk)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            rows = []
            for own, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist(), strict=True):
                if own == node:
                    state.update(b",")
                else:
                    if state:
                        rows.append({"node": node, "ends_sha256": state.hexdigest()})
                    node, state = own, hashlib.sha256()
                state.update(ids.encode())
            yield pa.RecordBatch.from_pylist(rows, result)
        if state:
            yield pa.RecordBatch.from_pylist([{"node": node, "ends_sha256": state.hexdigest()}], result)

    chunk = pa.schema([("node", pa.binary()), ("first", pa.int64()), ("ids", pa.string())])
    result = pa.schema([("node", pa.binary()), ("ends_sha256", pa.string())])
    pieces = trie.ends.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id").mapInArrow(
        join, "node binary, first bigint, ids string"
    )
    return pieces.repartition("node").sortWithinPartitions("node", "first").mapInArrow(digest, "node binary, ends_sha256 string")
