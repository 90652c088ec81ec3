"""Near duplicates among embeddings, found through product quantisation.

A coarse quantiser deals the vectors into inverted lists. What it leaves over, the
residual, is stored as one small code for each of several subspaces. A query looks in
its own list and in those that a vector as near as the threshold could lie in. There its
cosine to every stored vector is estimated by adding up table entries, one for each
code. The estimate is off by no more than the part that the codes leave out, whose length
is known, so nothing near enough is passed over inside a list; what remains is compared
exactly. The quantisers are fitted on a bounded sample, and every vector is indexed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lethe.llm.components import components
from lethe.operators.sizing import materialize

CODES = 256
SUBSPACE = 4
# Vectors for each inverted list, as far as ``MOST_LISTS`` allows, and sampled for each list to fit it.
LIST_VECTORS, MOST_LISTS, SAMPLED = 256, 8192, 32
# Vectors that one task holds from a list, and as many queries.
BLOCK = 2048


def _nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Number of the nearest centre for each row."""
    half = (centres**2).sum(1) / 2
    out = np.empty(len(x), np.int64)
    for i in range(0, len(x), 4096):
        out[i : i + 4096] = np.argmax(x[i : i + 4096] @ centres.T - half, 1)
    return out


def _centres(x: np.ndarray, count: int, rng: np.random.Generator, turns: int = 8) -> np.ndarray:
    """``count`` centres at most, by k-means from random rows."""
    centres = np.unique(x[rng.permutation(len(x))[:count]], axis=0)
    for _ in range(turns):
        own = _nearest(x, centres)
        order = np.argsort(own, kind="stable")
        first = np.flatnonzero(np.append(True, np.diff(own[order]) > 0))
        centres[own[order][first]] = np.add.reduceat(x[order], first) / np.diff(np.append(first, len(x)))[:, None]
    return centres


@dataclass(frozen=True)
class Quantiser:
    """Centres of the lists, code books of the subspaces, and how much worse than its
    best list a query's list may fit and still be searched."""

    lists: np.ndarray
    books: list[np.ndarray]
    margin: float

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int, threshold: float, missed: float = 0.05) -> Quantiser:
        """Fit on unit vectors. ``margin`` is wide enough that of vectors moved to the
        threshold in a random direction, all but a share of ``missed`` have their list searched.
        A pair is lost only if this fails from both sides, and nearer pairs fail far less often."""
        rng = np.random.default_rng(20250101)
        if not len(sample):
            return cls(np.zeros((1, 1)), [np.zeros((1, 1))], 0.0)
        centres = _centres(sample, lists, rng)
        left = sample - centres[_nearest(sample, centres)]
        books = [_centres(left[:, i : i + SUBSPACE], CODES, rng) for i in range(0, sample.shape[1], SUBSPACE)]
        some = sample[:20_000]
        side = rng.normal(size=some.shape)
        side -= (side * some).sum(1)[:, None] * some
        side /= np.maximum(np.linalg.norm(side, axis=1), 1e-12)[:, None]
        moved = threshold * some + np.sqrt(1 - threshold**2) * side
        fit = cls(centres, books, 0.0)._fit(some)
        return cls(centres, books, float(np.quantile(fit.max(1) - fit[np.arange(len(some)), _nearest(moved, centres)], 1 - missed)))

    def _fit(self, x: np.ndarray) -> np.ndarray:
        return x @ self.lists.T - (self.lists**2).sum(1) / 2

    def probes(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The best list of each row, and a mask of all lists to search for it."""
        fit = self._fit(x)
        return fit.argmax(1), fit >= fit.max(1)[:, None] - self.margin

    def encode(self, x: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of each row's residual in its list, and the length of what they leave out."""
        left = x - self.lists[own]
        codes = np.empty((len(x), len(self.books)), np.uint8)
        for i, book in enumerate(self.books):
            part = left[:, i * SUBSPACE : (i + 1) * SUBSPACE]
            codes[:, i] = _nearest(part, book)
            part -= book[codes[:, i]]
        return codes, np.linalg.norm(left, axis=1)

    def estimate(self, queries: np.ndarray, number: int, codes: np.ndarray) -> np.ndarray:
        """Cosine of each query to each coded vector of a list, from tables of partial products."""
        total = np.repeat((queries @ self.lists[number]).astype(np.float32)[:, None], len(codes), 1)
        for i, book in enumerate(self.books):
            table = (queries[:, i * SUBSPACE : (i + 1) * SUBSPACE] @ book.T).astype(np.float32)
            total += np.take(table, codes[:, i], axis=1)
        return total


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False).reshape(-1, width)


def _unit(x: np.ndarray) -> np.ndarray:
    """Rows at length one; scaled first, so that squares stay in range."""
    x = x / np.abs(x).max(1, initial=0)[:, None]
    return x / np.linalg.norm(x, axis=1)[:, None]


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda v: v != 0), F.lit(False))


def _spread(left: np.ndarray, right: np.ndarray, labels: np.ndarray, n: int) -> np.ndarray:
    """Smallest label that the links ``left[i]`` to ``right[i]`` reach; the first ``n`` labels are left's."""
    if not len(left):
        return labels
    by_right = np.argsort(right, kind="stable")
    first_left = np.flatnonzero(np.append(True, np.diff(left) > 0))
    first_right = np.flatnonzero(np.append(True, np.diff(right[by_right]) > 0))
    own_left, own_right = left[first_left], n + right[by_right][first_right]
    while True:
        old = labels.copy()
        labels[own_left] = np.minimum(labels[own_left], np.minimum.reduceat(labels[n + right], first_left))
        labels[own_right] = np.minimum(labels[own_right], np.minimum.reduceat(labels[left[by_right]], first_right))
        if np.array_equal(old, labels):
            return labels


def link_embeddings(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", threshold: float = 0.9, lists: int | None = None,
) -> DataFrame:
    """Vectors linked by a cosine of at least ``threshold``: ``id_col``, ``n_links`` (other
    rows linked directly), ``component_id`` (the smallest id that links reach).

    Ids are integers. One row for each input row; rows that repeat an id share a component.
    A vector that is NULL, empty or zero, or that holds a NULL or a number that is not
    finite, has no links, nor has a row without an id. Shorter vectors count as if zeros
    followed. No pair below the threshold is linked; a pair above it can be missed only
    if neither vector's list is searched for the other. ``lists`` is the number of
    inverted lists; left open, it grows with the table up to ``MOST_LISTS``, and the
    quantisers are fitted on ``SAMPLED`` vectors for each.
    """
    source = vectors.select(F.col(f"`{id_col}`").cast("bigint").alias("id"), F.col(f"`{vector_col}`").alias("vector"))
    source = source.withColumn("name", F.when(_usable(F.col("vector")) & F.col("id").isNotNull(), F.sha2(F.to_json(F.struct("vector")), 256)))
    # One vector stands for all that are equal to it.
    alike = materialize(
        source.where("name is not null").groupBy("name").agg(F.min("id").alias("id"), F.count("*").alias("weight"), F.first("vector").alias("vector"))
    )
    count, width = alike.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(1))).first()
    lists = lists or min(max(count // LIST_VECTORS, 1), MOST_LISTS)
    padded = F.concat("vector", F.array_repeat(F.lit(0).cast(alike.schema["vector"].dataType.elementType), F.lit(width) - F.size("vector")))
    alike = alike.withColumn("vector", padded)
    wanted = max(SAMPLED * lists, 4 * CODES)
    share = min(1.0, 1.2 * wanted / max(count, 1))
    sample = alike.where(F.pmod(F.xxhash64("name"), F.lit(1 << 20)) < share * (1 << 20)).select("vector").limit(2 * wanted).toArrow()
    rows = _matrix(sample.column("vector").combine_chunks(), width) if len(sample) else np.zeros((0, width))
    quantiser = vectors.sparkSession.sparkContext.broadcast(Quantiser.fit(_unit(rows), lists, threshold))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        q = quantiser.value
        for whole in batches:
            for start in range(0, len(whole), BLOCK):
                batch = whole.slice(start, BLOCK)
                x = _unit(_matrix(batch.column("vector"), width))
                own, searched = q.probes(x)
                codes, error = q.encode(x, own)
                at = np.append(0, np.cumsum(searched.sum(1)))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("name"), batch.column("id"), batch.column("weight"), batch.column("vector"), pa.array(own),
                        pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(np.nonzero(searched)[1])),
                        pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(error),
                    ],
                    ["name", "id", "weight", "vector", "own", "searched", "codes", "error"],
                )

    kind = alike.schema["vector"].dataType.simpleString()
    stored = f"name string, id bigint, weight bigint, vector {kind}, own bigint, searched array<bigint>, codes binary, error double"
    index = materialize(alike.mapInArrow(place, stored))
    blocks = F.ceil(F.count("*") / BLOCK).cast("int")
    shelves = index.groupBy(F.col("own").alias("list")).agg(blocks.alias("shelves"))
    asked = index.select(F.explode("searched").alias("list"))
    # One row for each list, of which there are MOST_LISTS at most unless the caller wants more.
    sizes = materialize(asked.groupBy("list").agg(blocks.alias("turns")).join(shelves, "list"))
    part = lambda n: F.pmod(F.xxhash64("name"), F.col(n)).cast("int")
    columns = ["name", "id", "weight", "vector", "own", "searched", "codes", "error"]
    kept = index.withColumn("list", F.col("own")).join(sizes, "list").select(
        "list", part("shelves").alias("shelf"), F.explode(F.sequence(F.lit(0), F.col("turns") - 1)).alias("turn"), F.lit(True).alias("kept"), *columns
    )
    queries = index.withColumn("list", F.explode("searched")).join(sizes, "list").select(
        "list", F.explode(F.sequence(F.lit(0), F.col("shelves") - 1)).alias("shelf"), part("turns").alias("turn"), F.lit(False).alias("kept"),
        "name", "id", "weight", "vector", "own", F.lit(None).alias("searched"), F.lit(None).alias("codes"), F.lit(None).alias("error"),
    )

    nothing = pa.table({"name": pa.array([], pa.string()), **{c: pa.array([], pa.int64()) for c in ("a", "b", "links")}})

    def compare(key: tuple, rows: pa.Table) -> pa.Table:
        q, number = quantiser.value, key[0].as_py()
        kept = rows.column("kept").combine_chunks()
        shelf, turn = rows.filter(kept).combine_chunks(), rows.filter(pa.array(~kept.to_numpy(zero_copy_only=False))).combine_chunks()
        if not len(shelf) or not len(turn):
            return nothing
        x, y = (_unit(_matrix(t.column("vector").combine_chunks(), width)) for t in (turn, shelf))
        codes = np.frombuffer(b"".join(shelf.column("codes").to_pylist()), np.uint8).reshape(len(shelf), -1)
        # Estimates are rounded to 32 bits, hence the small allowance.
        near = q.estimate(x, number, codes) >= (threshold - 1e-4 - shelf.column("error").to_numpy()).astype(np.float32)
        a, b = np.flatnonzero(near.any(1)), np.flatnonzero(near.any(0))
        left, right = np.nonzero(near[np.ix_(a, b)] & (x[a] @ y[b].T >= threshold))
        left, right = a[left], b[right]
        names = [t.column("name").to_numpy() for t in (turn, shelf)]
        other = names[0][left] != names[1][right]
        left, right = left[other], right[other]
        # The pair is met again from the other side if the query's own list is searched for the stored vector.
        own, spot = turn.column("own").to_numpy(), shelf.column("searched").combine_chunks()
        searched = np.zeros((len(shelf), len(q.lists)), bool)
        searched[np.repeat(np.arange(len(shelf)), spot.value_lengths().to_numpy()), spot.flatten().to_numpy()] = True
        once = ~searched[right, own[left]]
        weight = [t.column("weight").to_numpy() for t in (turn, shelf)]
        links = np.concatenate([
            np.bincount(left, weight[1][right], len(turn)), np.bincount(right[once], weight[0][left[once]], len(shelf)),
        ]).astype(np.int64)
        ids = np.concatenate([t.column("id").to_numpy() for t in (turn, shelf)])
        least = _spread(left, right, ids.copy(), len(turn))
        found = np.flatnonzero((links > 0) | (least != ids))
        return pa.table({
            "name": pa.array(np.concatenate(names)[found], pa.string()), "a": ids[found], "b": least[found], "links": links[found],
        })

    met = materialize(kept.unionByName(queries).groupBy("list", "shelf", "turn").applyInArrow(compare, "name string, a bigint, b bigint, links bigint"))
    links = met.groupBy("name").agg(F.sum("links").alias("links"))
    groups = alike.select("name", F.col("id").alias("first"), "weight").join(links, "name", "left")
    copies = source.where("name is not null").join(alike.where("weight > 1").select("name", F.col("id").alias("b")), "name")
    edges = met.select("a", "b").union(copies.select(F.col("id").alias("a"), "b")).where("a <> b").distinct()
    reached = components(edges)
    return (
        source.select("id", "name").join(groups, "name", "left").join(reached, F.col("id") == F.col("node"), "left").select(
            F.col("id").alias(id_col), (F.coalesce("links", F.lit(0)) + F.coalesce("weight", F.lit(1)) - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
    )
