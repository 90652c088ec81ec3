"""Expiry: which fact rows a retention scope removes, and which survive.

A fact row expires when its time is at or before its tenant's cutoff
(``as_of - days x 86,400 s``) and some in-scope tenant row has its key. A
NULL time, a NULL key or a key no tenant row has never expires, even under
``all``, because the tenant join always applies.

:class:`Retention` carries the tenant rows in scope with their period. Each
fact table is then split by one join against the per-key cutoffs:

* expired rows  - a left semi join: every input row at most once, however
  many tenant rows share its key;
* survivors     - a left anti join on key *and* age, so NULL-time and
  orphan rows stay (``where(~expired)`` would lose them).

The join side holds one row per tenant key and is broadcast when a bounded
count shows it is small. Otherwise it is checkpointed once and joined by
shuffle, where adaptive execution splits a hot tenant's partition. The fact
side also gets a literal bound from the smallest period so Parquet scans can
prune row groups and partitions on the expired side.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lethe.functions.time import (
    as_instant,
    cutoff_column,
    cutoff_epoch_column,
    cutoff_epoch_literal,
    cutoff_literal,
    utc_day,
    utc_day_of_epoch,
)
from lethe.operators import sizing
from lethe.operators.sizing import broadcast_if_small, join_side
from lethe.sources.tables import TENANT_KEY, FactSpec

# Last epoch second of year 9999; later times have no calendar day.
LAST_SECOND = 253402300799

# Column names of the per-key join side; they never clash with fact columns.
K_KEY, K_DAYS, K_RULE, K_CUTOFF, K_EPOCH = "_k_key", "_k_days", "_k_rule", "_k_cutoff", "_k_epoch"


@dataclass
class Retention:
    """Tenant rows in scope, each with a retention period, at one instant.

    ``rows`` has ``domain_uuid, domain_name, days, rule_id``; a key may sit on
    several rows. ``min_days`` is the smallest period (None when nothing is
    in scope) and bounds the scan of every fact table.
    """

    rows: DataFrame
    as_of: datetime
    min_days: int | None
    rows_bound: int | None = None  # known upper bound on the number of rows
    _keys: DataFrame | None = field(default=None, repr=False)

    @classmethod
    def for_scope(cls, scope: DataFrame, days: int, as_of=None, rule_id: int | None = None) -> "Retention":
        """One rule: every tenant row of ``scope`` keeps ``days`` days."""
        rows = scope.select(
            TENANT_KEY,
            "domain_name",
            F.lit(int(days)).alias("days"),
            F.lit(rule_id).cast("bigint").alias("rule_id"),
        )
        return cls(rows, as_instant(as_of), int(days))

    def keys(self) -> DataFrame:
        """One row per tenant key with its shortest period and cutoffs."""
        if self._keys is None:
            w = F.min(F.struct("days", "rule_id"))
            per_key = (
                self.rows.groupBy(TENANT_KEY)
                .agg(w.alias("_w"))
                .select(
                    F.col(TENANT_KEY).alias(K_KEY),
                    F.col("_w.days").alias(K_DAYS),
                    F.col("_w.rule_id").alias(K_RULE),
                )
            )
            per_key = per_key.select(
                "*",
                cutoff_column(self.as_of, F.col(K_DAYS)).alias(K_CUTOFF),
                cutoff_epoch_column(self.as_of, F.col(K_DAYS)).alias(K_EPOCH),
            )
            self._keys = self.join_side(per_key)
        return self._keys

    def join_side(self, derived: DataFrame) -> DataFrame:
        """Prepare a table derived from ``rows`` (no more rows than it) for a
        join against a fact table: broadcast when ``rows_bound`` already shows
        it is small, else decided by :func:`join_side`."""
        if self.rows_bound is not None and self.rows_bound <= sizing.BROADCAST_ROW_LIMIT:
            return F.broadcast(derived)
        return join_side(derived)

    def tenant_rows(self) -> DataFrame:
        """Distinct in-scope ``(domain_uuid, domain_name)`` rows with the shortest
        period that reaches each of them."""
        w = F.min(F.struct("days", "rule_id"))
        return (
            self.rows.groupBy(TENANT_KEY, "domain_name")
            .agg(w.alias("_w"))
            .select(TENANT_KEY, "domain_name", F.col("_w.days").alias("days"), F.col("_w.rule_id").alias("rule_id"))
        )

    def bound(self, spec: FactSpec) -> Column:
        """Literal predicate true for every row that can expire at all."""
        return can_expire(spec, self.as_of, self.min_days)


def can_expire(spec: FactSpec, as_of: datetime, min_days: int | None) -> Column:
    """Literal age test of the shortest period, which scans can use; with no
    period (NULL), nothing passes."""
    if min_days is None:
        return F.lit(False)
    t = F.col(spec.time_col)
    return t <= (cutoff_epoch_literal if spec.epoch else cutoff_literal)(as_of, min_days)


def event_day(spec: FactSpec) -> Column:
    """UTC calendar date of a row's time; NULL without a time or after year 9999."""
    t = F.col(spec.time_col)
    if spec.epoch:
        return F.when(t <= F.lit(LAST_SECOND), utc_day_of_epoch(t))
    return F.when(t < F.timestamp_seconds(F.lit(LAST_SECOND + 1)), utc_day(t))


def _match(spec: FactSpec) -> Column:
    t = F.col(spec.time_col)
    age = t <= F.col(K_EPOCH) if spec.epoch else t <= F.col(K_CUTOFF)
    return (F.col(spec.tenant_col) == F.col(K_KEY)) & age


def expired_rows(fact: DataFrame, spec: FactSpec, retention: Retention) -> DataFrame:
    """The rows a scoped, aged delete removes, each once, all columns unchanged."""
    if retention.min_days is None:
        return fact.where(F.lit(False))
    return fact.where(retention.bound(spec)).join(retention.keys(), _match(spec), "left_semi")


def surviving_rows(fact: DataFrame, spec: FactSpec, retention: Retention) -> DataFrame:
    """The table after that delete: every row that does not expire."""
    if retention.min_days is None:
        return fact
    return fact.join(retention.keys(), _match(spec), "left_anti")


def with_expiry_flag(fact: DataFrame, spec: FactSpec, retention: Retention, name: str = "expired") -> DataFrame:
    """Every input row with a boolean ``name`` telling whether it expires.

    The per-key side is unique, so the left join neither drops nor repeats rows.
    """
    if retention.min_days is None:
        return fact.withColumn(name, F.lit(False))
    t = F.col(spec.time_col)
    age = t <= F.col(K_EPOCH) if spec.epoch else t <= F.col(K_CUTOFF)
    joined = fact.join(retention.keys(), F.col(spec.tenant_col) == F.col(K_KEY), "left")
    return joined.withColumn(name, F.coalesce(age, F.lit(False))).drop(K_KEY, K_DAYS, K_RULE, K_CUTOFF, K_EPOCH)


def older_than(df: DataFrame, time_col: str, days: int, as_of=None) -> DataFrame:
    """Rows whose instant is at or before ``as_of - days``; NULL times drop out."""
    return df.where(F.col(time_col) <= cutoff_literal(as_instant(as_of), days))


def older_than_epoch(df: DataFrame, epoch_col: str, days: int, as_of=None) -> DataFrame:
    """The same test on epoch seconds, written on the raw column so it pushes
    down to the scan (values in milliseconds are compared as they are)."""
    return df.where(F.col(epoch_col) <= cutoff_epoch_literal(as_instant(as_of), days))


def with_tenant(fact: DataFrame, scope: DataFrame) -> DataFrame:
    """Fact rows paired with each in-scope tenant row of the same key."""
    tenants = broadcast_if_small(scope.select(TENANT_KEY, "domain_name"))
    return fact.join(tenants, TENANT_KEY)


def with_mailbox(messages: DataFrame, mailboxes: DataFrame, scope: DataFrame) -> DataFrame:
    """Messages joined to their in-scope tenant rows (by the message's own key)
    and to their mailbox; the mailbox's tenant key is not consulted."""
    tenants = broadcast_if_small(scope.select(TENANT_KEY, "domain_name"))
    boxes = mailboxes.select("voicemail_uuid", "voicemail_id")
    return messages.join(tenants, TENANT_KEY).join(boxes, "voicemail_uuid")
