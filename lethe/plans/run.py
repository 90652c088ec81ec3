"""The daily multi-tenant run under a policy table.

:class:`RetentionRun` validates every rule, folds the rules in force into
one period per tenant row, and exposes lazy DataFrames for each fact table's
expired rows and survivors, the combined file manifest and the report.
Everything uses one ``as_of`` and one snapshot of the inputs. Applying the
run (writing the manifest, then the survivors) is in :mod:`lethe.sources.sinks`.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lethe.functions.paths import join_path
from lethe.functions.time import as_instant
from lethe.operators.expiry import Retention, expired_rows, surviving_rows, with_expiry_flag
from lethe.operators.files import DEFAULT_LOG_DIR, DEFAULT_LOG_GLOB, DEFAULT_VOICEMAIL_ROOT, log_manifest
from lethe.plans import jobs
from lethe.plans.policy import checked_rules, retention_for_rules
from lethe.sources.tables import FACT_SPECS, FACTS

FAMILIES = ("calls", "fax", "voicemail", "logs")
REPORT_TARGETS = tuple(s.table for s in FACT_SPECS) + FAMILIES


def union_all(frames):
    return reduce(lambda a, b: a.unionByName(b), frames)


class RetentionRun:
    """One policy run over a snapshot of the tables, at one instant."""

    def __init__(self, tables: dict, as_of=None, *, voicemail_root: str = DEFAULT_VOICEMAIL_ROOT,
                 log_dir: str = DEFAULT_LOG_DIR, log_glob: str = DEFAULT_LOG_GLOB,
                 retention: Retention | None = None, log_days: int | None = None):
        self.tables = tables
        self.as_of = as_instant(as_of)
        self.voicemail_root = voicemail_root
        self.log_dir = log_dir
        self.log_glob = log_glob
        if retention is None:
            self.rules = checked_rules(tables["policy_tiers"], tables["v_domains"], self.as_of)
            self.validated = self.rules.validated
            retention = retention_for_rules(self.rules, tables["v_domains"], self.as_of)
            log_days = retention.min_days
        self.retention = retention
        self.log_days = log_days

    @classmethod
    def for_retention(cls, tables: dict, retention: Retention, log_days: int | None = None, **kw):
        """A run of one explicit scope and period instead of the policy table."""
        return cls(tables, retention.as_of, retention=retention, log_days=log_days, **kw)

    # Rows -----------------------------------------------------------------

    def expired(self, table: str) -> DataFrame:
        return expired_rows(self.tables[table], FACTS[table], self.retention)

    def survivors(self, table: str) -> DataFrame:
        return surviving_rows(self.tables[table], FACTS[table], self.retention)

    def flagged(self, table: str) -> DataFrame:
        return with_expiry_flag(self.tables[table], FACTS[table], self.retention)

    # Files ----------------------------------------------------------------

    def calls_paths(self) -> DataFrame:
        return jobs.calls_manifest(self.tables, self.retention)

    def fax_paths(self) -> DataFrame:
        return jobs.fax_manifest(self.tables, self.retention)

    def voicemail_files(self) -> DataFrame:
        return jobs.voicemail_manifest(self.tables, self.retention, self.voicemail_root)

    def log_files(self) -> DataFrame:
        return log_manifest(self.tables["file_inventory"], self.log_days, self.as_of, self.log_dir, self.log_glob)

    def family_files(self, family: str) -> DataFrame:
        """Distinct ``(host, path)`` of the files that a family's run removes.

        Calls and fax entries are paths named by rows (no host); voicemail and
        log entries are listed files with their host.
        """
        if family in ("calls", "fax"):
            named = [jobs.expired_paths(self.tables, spec, self.retention)
                     for spec in FACT_SPECS if spec.family == family and spec.path_cols]
            return union_all(named).select(F.lit(None).cast("string").alias("host"), "path").distinct()
        if family == "voicemail":
            listed = jobs.voicemail_matches(self.tables, self.retention, self.voicemail_root)
        else:
            listed = log_manifest(self.tables["file_inventory"], self.log_days, self.as_of, self.log_dir,
                                  self.log_glob, distinct=False)
        return listed.select("host", join_path(F.col("dir"), F.col("name")).alias("path")).distinct()

    def file_manifest(self) -> DataFrame:
        """``(family, host, path)``: every file the run removes, once per family."""
        return union_all([self.family_files(f).select(F.lit(f).alias("family"), "host", "path") for f in FAMILIES])

    # Report ---------------------------------------------------------------

    def report(self) -> DataFrame:
        """``(target, expired)`` for the five tables and the four file families.

        Each fact table is scanned once: its expired rows are tagged with
        their path and aggregated by ``(target, path)`` (map-side, so rows
        without a path collapse before the shuffle); the table counts and the
        distinct calls and fax paths both come from that one aggregate.
        """
        tagged = []
        for spec in FACT_SPECS:
            if spec.family not in ("calls", "fax"):
                continue
            exp = self.expired(spec.table)
            if spec.path_cols:
                present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in spec.path_cols])
                path = join_path(F.col(spec.path_cols[0]), F.col(spec.path_cols[1])) if len(spec.path_cols) == 2 \
                    else F.col(spec.path_cols[0])
                path = F.when(present, path)
            else:
                path = F.lit(None).cast("string")
            tagged.append(exp.select(F.lit(spec.table).alias("target"), F.lit(spec.family).alias("family"),
                                     path.alias("path")))
        by_path = union_all(tagged).groupBy("target", "family", "path").agg(F.count(F.lit(1)).alias("n"))
        table_counts = by_path.groupBy("target").agg(F.sum("n").alias("expired"))
        family_paths = (
            by_path.where(F.col("path").isNotNull()).select("family", "path").distinct()
            .groupBy(F.col("family").alias("target")).agg(F.count(F.lit(1)).alias("expired"))
        )
        messages = self.expired("v_voicemail_messages").agg(F.count(F.lit(1)).alias("expired")) \
            .select(F.lit("v_voicemail_messages").alias("target"), "expired")
        voicemail = self.voicemail_files().agg(F.count(F.lit(1)).alias("expired")) \
            .select(F.lit("voicemail").alias("target"), "expired")
        logs = self.log_files().agg(F.count(F.lit(1)).alias("expired")).select(F.lit("logs").alias("target"), "expired")
        found = union_all([table_counts, family_paths, messages, voicemail, logs])
        return complete_report(found, REPORT_TARGETS)


def complete_report(found: DataFrame, targets) -> DataFrame:
    """Give every target a row, 0 where nothing was found."""
    spark = found.sparkSession
    all_targets = spark.createDataFrame([(t,) for t in targets], "target string")
    return (
        all_targets.join(found, "target", "left")
        .select("target", F.coalesce(F.col("expired"), F.lit(0)).cast("bigint").alias("expired"))
    )
