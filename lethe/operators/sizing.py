"""Join-side sizing: broadcast a side only when its size is known to be small.

Tenant scopes, rule tables and per-tenant periods are usually tiny next to
the fact tables, so a broadcast hash join lets every fact partition expire
its rows without a shuffle. But the tenant table grows with the platform, so
the broadcast is guarded by a bounded row count: above the limit the join is
left to Spark's shuffle join, where adaptive execution splits skewed
partitions (a tenant holding a large share of the rows) on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lethe.sources.sinks import fresh_dir

# Rows above which a join side is not broadcast. A tenant key with its
# period and cutoffs is well under 200 bytes, so the limit keeps a broadcast
# relation in the tens of megabytes.
BROADCAST_ROW_LIMIT = 500_000


def row_count_at_most(df: DataFrame, limit: int) -> bool:
    """True when ``df`` has at most ``limit`` rows; reads at most limit + 1.

    A negative limit means never.
    """
    return limit >= 0 and df.limit(limit + 1).count() <= limit


def broadcast_if_small(df: DataFrame, limit: int | None = None) -> DataFrame:
    """``broadcast(df)`` when it holds at most ``limit`` rows (default
    :data:`BROADCAST_ROW_LIMIT`), else ``df`` as is."""
    limit = BROADCAST_ROW_LIMIT if limit is None else limit
    return F.broadcast(df) if row_count_at_most(df, limit) else df


def materialize(df: DataFrame) -> DataFrame:
    """Write a derived table into the shared checkpoint folder and read it back.

    Used for tables every branch of a run joins against (validated rules,
    per-tenant periods) and for join sides too large to broadcast. The write
    cuts their lineage, so they are computed once, survive the loss of an
    executor, keep later plans small and reach their joins as plain scans.
    It goes through adaptive execution, so a small table is written as a few
    files rather than one per shuffle partition, and its file size informs
    later join planning. Without a checkpoint folder the table is persisted
    eagerly instead (recomputed from its lineage if a cached block is lost).
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        kept = df.persist()
        kept.count()
        return kept
    location = fresh_dir(spark, "stage")
    df.write.mode("errorifexists").parquet(location)
    return spark.read.schema(df.schema).parquet(location)


def broadcast_when(df: DataFrame, small: bool) -> DataFrame:
    """``broadcast(df)`` when its size is already known to be small."""
    return F.broadcast(df) if small else df


def join_side(df: DataFrame, limit: int | None = None) -> DataFrame:
    """Prepare the small side of a join against a large, possibly skewed table.

    Broadcast when a bounded count shows it is small. Otherwise checkpoint it:
    it is computed once and read back as a plain table, so that both sides of
    the join are shuffled for it and adaptive execution can split the large
    side's skewed partitions
    (a tenant holding a large share of the rows) into several tasks.
    """
    limit = BROADCAST_ROW_LIMIT if limit is None else limit
    return F.broadcast(df) if row_count_at_most(df, limit) else materialize(df)
