"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lethe.operators.sizing import materialize


def components(edges: DataFrame) -> DataFrame:
    """Smallest node reachable from each node that has an edge: ``node``, ``component``.

    ``edges`` has integer columns ``a`` and ``b``. Every round links each node and
    its larger neighbours to its smallest neighbour, then each node and its
    smaller neighbours likewise, until all components are stars. A node's rows are
    aggregated before they are shuffled, so one with very many neighbours does not
    slow the rest.
    """
    links = materialize(_larger_first(edges))
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large = _larger_first(both.join(least, "a").where("b > a").select("b", F.col("least").alias("a")))
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        pairs = F.explode(F.array(F.struct("a", "least"), F.struct(F.col("b").alias("a"), "least")))
        small = large.join(least, "a").select(pairs.alias("e")).select("e.a", F.col("e.least").alias("b"))
        small = materialize(_larger_first(small))
        if links.exceptAll(small).isEmpty() and small.exceptAll(links).isEmpty():
            roots = small.select(F.col("b").alias("node"), F.col("b").alias("component"))
            return small.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots).distinct()
        links = small


def _larger_first(edges: DataFrame) -> DataFrame:
    return edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

