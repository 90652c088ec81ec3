"""Applying retention: the steps that write.

Every writer follows the same order so a stop at any point can resume:

1. compute the file manifest from the input snapshot and persist it;
2. write each table's survivors as a complete new table next to it (never
   over the input), checking ``rows_in = expired + kept``;
3. leave file removal to the remover, which works from the persisted
   manifest; :func:`lethe.sources.sinks.removal_plan` previews it.

Outputs go under ``out_dir``, a fresh folder in the shared scratch space.
"""

from __future__ import annotations

import posixpath
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from lethe.operators.expiry import Retention, with_expiry_flag
from lethe.operators.files import log_manifest
from lethe.operators.scope import tenant_scope
from lethe.plans import jobs
from lethe.plans.policy import checked_rules, validate_policies
from lethe.plans.run import FAMILIES, REPORT_TARGETS, RetentionRun
from lethe.sources.sinks import BalanceError, apply_purge, write_manifest
from lethe.sources.tables import FACT_SPECS, FACTS, declared_schema

# Column that tells expired rows from those that stay.
EXPIRED = "_expired"


def _at(out_dir: str, name: str) -> str:
    return posixpath.join(out_dir.rstrip("/"), name)


def write_survivors(run: RetentionRun, table: str, out_dir: str, resume: bool = False) -> dict:
    """Write one table's survivors of a run and return its row balance; see :func:`write_kept`."""
    marked = with_expiry_flag(run.tables[table], FACTS[table], run.retention, EXPIRED)
    return write_kept(marked, table, out_dir, resume)


def write_kept(marked: DataFrame, table: str, out_dir: str, resume: bool = False) -> dict:
    """Write the rows of ``marked`` whose column ``_expired`` is false, without that column,
    and return the balance.

    Rows in and expired rows are counted by the pass that writes, and checked against
    the written table read back; a table whose balance does not hold raises
    :class:`BalanceError`. With ``resume``, a table an earlier attempt committed is
    kept, so its input is counted again for the same check.
    """
    totals = F.count(F.lit(1)).alias("rows_in"), F.count_if(EXPIRED).alias("expired")
    if resume:
        counts = marked.agg(*totals).first().asDict()
    else:
        seen = Observation()
        marked = marked.observe(seen, *totals)
    written = apply_purge(marked.where(~F.col(EXPIRED)).drop(EXPIRED), _at(out_dir, table), resume=resume)
    kept = written.count()
    if not resume:
        counts = seen.get
    rows_in, gone = (int(counts.get(name) or 0) for name in ("rows_in", "expired"))
    if rows_in != gone + kept:
        raise BalanceError(f"{table}: {rows_in} rows in, {gone} expired, {kept} written")
    return {"target": table, "rows_in": rows_in, "expired": gone, "kept": kept}


def apply_run(run: RetentionRun, out_dir: str, resume: bool = False) -> DataFrame:
    """Persist the manifest, then write all five survivor tables.

    Returns ``(target, rows_in, expired, kept)`` per table. After a stop,
    calling it again with ``resume=True`` and the same ``out_dir`` keeps the
    manifest and the tables already committed and writes the rest.
    """
    write_manifest(run.file_manifest(), _at(out_dir, "manifest"), resume=resume)
    # The manifest is safe; the five tables are independent, so their writes
    # are submitted together and Spark runs them side by side.
    with ThreadPoolExecutor(max_workers=len(FACT_SPECS)) as pool:
        balance = list(pool.map(lambda spec: write_survivors(run, spec.table, out_dir, resume=resume), FACT_SPECS))
    spark = run.tables["v_domains"].sparkSession
    return spark.createDataFrame(balance, "target string, rows_in bigint, expired bigint, kept bigint")


def applied_report(run: RetentionRun, out_dir: str, resume: bool = False) -> DataFrame:
    """Apply a policy run family by family and report what it removed: ``(target, expired)``.

    Each family has a manifest of its own at ``out_dir/manifest/family=<family>``, and all
    are written before any row is purged. A family whose manifest or tables cannot be
    written keeps its rows and does not stop the others. ``out_dir/status`` records
    ``(family, status)`` for all of them, and a failure is raised once it is written.
    """
    run.retention.keys()  # shared by all families
    faults = {}

    def attempt(family: str, step, *args):
        try:
            return step(*args)
        except Exception as error:
            faults.setdefault(family, error)

    def list_files(family: str) -> int:
        return write_manifest(run.family_files(family), _at(out_dir, f"manifest/family={family}"), resume=resume).count()

    with ThreadPoolExecutor(max_workers=len(FACT_SPECS)) as pool:
        counted = dict(zip(FAMILIES, pool.map(lambda f: attempt(f, list_files, f), FAMILIES), strict=True))
        ready = [spec for spec in FACT_SPECS if spec.family not in faults]
        balances = pool.map(lambda s: attempt(s.family, write_survivors, run, s.table, out_dir, resume), ready)
        rows = {b["target"]: b["expired"] for b in balances if b}
    status = [(family, f"failed: {faults[family]}"[:500] if family in faults else "ok") for family in FAMILIES]
    spark = run.tables["v_domains"].sparkSession
    spark.createDataFrame(status, "family string, status string").coalesce(1).write.parquet(
        _at(out_dir, f"status/attempt={uuid.uuid4().hex}")
    )
    if faults:
        raise RuntimeError(f"families not applied: {', '.join(sorted(faults))}") from next(iter(faults.values()))
    return spark.createDataFrame([(t, (rows | counted)[t]) for t in REPORT_TARGETS], "target string, expired bigint")


def calls_cleanup(tables: dict, retention: Retention, out_dir: str) -> DataFrame:
    """Calls family: persist the recording manifest, then purge both tables."""
    manifest = write_manifest(jobs.calls_manifest(tables, retention), _at(out_dir, "manifest"))
    run = RetentionRun.for_retention(tables, retention)
    for table in ("v_call_recordings", "v_xml_cdr"):
        write_survivors(run, table, out_dir)
    return manifest


def fax_cleanup(tables: dict, retention: Retention, out_dir: str) -> DataFrame:
    """Fax family: persist the fax manifest, then purge fax files and fax logs."""
    manifest = write_manifest(jobs.fax_manifest(tables, retention), _at(out_dir, "manifest"))
    run = RetentionRun.for_retention(tables, retention)
    for table in ("v_fax_files", "v_fax_logs"):
        write_survivors(run, table, out_dir)
    return manifest


def voicemail_cleanup(tables: dict, retention: Retention, out_dir: str, root: str) -> DataFrame:
    """Voicemail family: match message files first, then purge the messages.

    Mailboxes and greetings are never in the manifest.
    """
    manifest = write_manifest(jobs.voicemail_manifest(tables, retention, root), _at(out_dir, "manifest"))
    run = RetentionRun.for_retention(tables, retention)
    write_survivors(run, "v_voicemail_messages", out_dir)
    return manifest


def logs_cleanup(files: DataFrame, days: int | None, as_of, out_dir: str, **kw) -> DataFrame:
    """Logs family: persist the rotated logs old enough to remove."""
    return write_manifest(log_manifest(files, days, as_of, **kw), _at(out_dir, "manifest"))


def rule_run(tables: dict, days: str | None, domains: str | None, excluded: str | None,
             as_of, out_dir: str | None = None, **kw) -> DataFrame:
    """One invocation from raw rule text: ``(target, expired, status)``.

    The rule is validated first, before any fact table is read; an invalid
    rule expires nothing. With ``out_dir`` the run is applied (manifest
    first, then survivors); without it the counts are a preview.
    """
    spark = tables["v_domains"].sparkSession
    raw = spark.createDataFrame([(0, days, domains, excluded, True)], declared_schema("policy_tiers"))
    checked = validate_policies(raw, tables["v_domains"], as_of).first()
    status = checked["status"]
    if status != "ok":
        return spark.createDataFrame([(t, 0, status) for t in REPORT_TARGETS],
                                     "target string, expired bigint, status string")
    scope = tenant_scope(tables["v_domains"], checked["mode"], checked["names"])
    retention = Retention.for_scope(scope, checked["days"], as_of, rule_id=0)
    run = RetentionRun.for_retention(tables, retention, log_days=checked["days"], **kw)
    report = run.report()
    if out_dir is not None:
        apply_run(run, out_dir)
    return report.withColumn("status", F.lit(status))


def rules_table(tables: dict, as_of):
    """The policy table's rules, validated once."""
    return checked_rules(tables["policy_tiers"], tables["v_domains"], as_of)
