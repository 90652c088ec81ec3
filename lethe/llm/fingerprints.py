"""Document fingerprints: one-permutation MinHash with DataFrame functions only.

Every shingle of five words is hashed once. The high bits choose one of
``BINS`` bins, and each bin keeps its smallest hash. An empty bin borrows the
value of a filled one, chosen by an order that depends on the empty bin alone,
so that two documents borrow alike (optimal densification). Of each value only
the low ``BITS`` bits are stored; the share of bins that agree by chance is
taken off again when two fingerprints are compared.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BINS = 128
BITS = 8
SHINGLE_WORDS = 5


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, also inside lambdas."""
    return F.transform(F.array(value), body)[0]


def _shingles(names: Column) -> Column:
    """Hashes of all runs of five words, or of all words where there are fewer."""
    runs = F.transform(
        F.slice(names, 1, F.greatest(F.size(names) - (SHINGLE_WORDS - 1), F.lit(0))),
        lambda _, i: F.xxhash64(*(F.get(names, i + j) for j in range(SHINGLE_WORDS))),
    )
    return F.when(F.size(names) >= SHINGLE_WORDS, runs).otherwise(F.array(F.xxhash64(names)))


def _minima(hashes: Column) -> Column:
    """``(bin, value)`` of each filled bin. Sorted hashes put a bin's smallest first."""
    in_bin = F.transform(
        F.array_sort(hashes),
        lambda h: F.struct(F.shiftrightunsigned(h, 57).cast("int").alias("bin"), h.bitwiseAND(2**BITS - 1).alias("value")),
    )
    return _let(in_bin, lambda all_: F.filter(all_, lambda x, i: (i == 0) | (F.get(all_, i - 1)["bin"] != x["bin"])))


def _packed(minima: Column) -> Column:
    """Hexadecimal digits of all bins in order, the empty ones filled."""

    def borrowed(b: Column) -> Column:
        order = F.transform(minima, lambda m: F.struct(F.hash(b, m["bin"]).alias("turn"), m["bin"], m["value"]))
        return F.array_min(order)["value"]

    bins = F.sequence(F.lit(0), F.lit(BINS - 1))
    filled = F.map_from_entries(minima)
    values = _let(filled, lambda own: F.transform(bins, lambda b: F.coalesce(own[b], borrowed(b))))
    return F.array_join(F.transform(values, lambda v: F.lpad(F.lower(F.hex(v)), BITS // 4, "0")), "")


def fingerprint(text: Column) -> Column:
    """The text's fingerprint, ``BINS * BITS / 4`` hexadecimal digits.

    Equal texts have equal fingerprints. A text without words, NULL included,
    has the empty fingerprint; one with fewer than five words counts as a
    single shingle.
    """
    words = F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    names = F.transform(words, lambda w: F.xxhash64(w))
    packed = _let(names, lambda n: F.when(F.size(n) > 0, _let(_minima(_shingles(n)), _packed)))
    return F.coalesce(packed, F.lit(""))


def likeness(left: Column, right: Column) -> Column:
    """Estimated Jaccard likeness of the shingles behind two fingerprints, 0 to 1.

    The empty fingerprint is like itself and like no other; NULL gives NULL.
    """
    width = BITS // 4
    starts = F.sequence(F.lit(1), F.lit(BINS * width), F.lit(width))
    same = F.size(F.filter(starts, lambda i: F.substr(left, i, F.lit(width)) == F.substr(right, i, F.lit(width))))
    chance = 2.0**-BITS
    estimate = F.greatest((same / BINS - chance) / (1 - chance), F.lit(0.0))
    return (
        F.when(left == right, F.lit(1.0)).when((left == "") | (right == ""), F.lit(0.0))
        .when(left.isNotNull() & right.isNotNull(), estimate)
    )
