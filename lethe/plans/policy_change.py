"""What an edited policy would change, before it goes live."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lethe.functions.time import cutoff_column, cutoff_epoch_column
from lethe.operators.sizing import join_side, materialize
from lethe.plans.reports import expired_bytes_by_tenant
from lethe.plans.run import RetentionRun, union_all
from lethe.sources.tables import FACT_SPECS, TENANT_KEY


def _periods(run: RetentionRun, name: str) -> DataFrame:
    return run.retention.rows.groupBy(TENANT_KEY).agg(F.min("days").alias(name))


def rejected_rules(run: RetentionRun) -> DataFrame:
    """``(rule_id, status, detail)``: enabled rules of a run that do nothing because they are invalid."""
    return run.validated.where(F.col("enabled") & (F.col("status") != "ok")).select("rule_id", "status", "detail")


def policy_change_impact(old: RetentionRun, new: RetentionRun) -> DataFrame:
    """Tenants whose period differs between two policies, and what each policy
    removes of theirs: ``domain_uuid``, ``days_old``, ``days_new``, ``rows_old``,
    ``rows_new``, ``bytes_old``, ``bytes_new``.

    A period is NULL where no rule reaches the tenant. Both runs are over the same
    tables and instant. Rows of other tenants are dropped before anything is
    counted or matched with files, and one scan counts the rows under both policies.
    """
    changed = materialize(
        _periods(old, "days_old").join(_periods(new, "days_new"), TENANT_KEY, "full")
        .where(~F.col("days_old").eqNullSafe(F.col("days_new")))
    )
    side = join_side(changed)
    counted = []
    for spec in FACT_SPECS:
        cutoff = cutoff_epoch_column if spec.epoch else cutoff_column
        goes = [
            F.coalesce(F.col(spec.time_col) <= cutoff(old.as_of, F.col(days)), F.lit(False)).cast("bigint").alias(rows)
            for days, rows in (("days_old", "rows_old"), ("days_new", "rows_new"))
        ]
        aged = old.tables[spec.table].where(old.retention.bound(spec) | new.retention.bound(spec))
        counted.append(aged.select(TENANT_KEY, spec.time_col).join(side, TENANT_KEY).select(TENANT_KEY, *goes))
    rows = union_all(counted).groupBy(TENANT_KEY).agg(F.sum("rows_old").alias("rows_old"), F.sum("rows_new").alias("rows_new"))

    keys = join_side(changed.select(TENANT_KEY))
    theirs = {s.table: old.tables[s.table].join(keys, TENANT_KEY, "left_semi") for s in FACT_SPECS}

    def freed(run: RetentionRun, name: str) -> DataFrame:
        narrow = RetentionRun.for_retention({**run.tables, **theirs}, run.retention, voicemail_root=run.voicemail_root)
        return expired_bytes_by_tenant(narrow).select(TENANT_KEY, F.col("bytes").alias(name))

    every = changed.join(rows, TENANT_KEY, "left")
    every = every.join(freed(old, "bytes_old"), TENANT_KEY, "left").join(freed(new, "bytes_new"), TENANT_KEY, "left")
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("rows_old", "rows_new", "bytes_old", "bytes_new")]
    return every.select(TENANT_KEY, "days_old", "days_new", *counts)
