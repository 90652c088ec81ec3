"""Every retention job with its standard parameters, over a folder of tables.

Each function takes ``(spark, source)``, where ``source`` is a folder holding
the inputs as ``<table>.parquet``, and returns the job's result DataFrame.
The standard parameters are those of the daily job: the snapshot instant
2025-01-01 00:00 UTC, 90 days, and every tenant but the four that keep data
longer under their own rules. Jobs that write put their output in a fresh
folder under ``spark.checkpoint.dir``. Each job sets the session time zone to
UTC, so instants and UTC days print as they are stored.
"""

from __future__ import annotations

import logging
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lethe.functions.time import DEFAULT_AS_OF
from lethe.operators import expiry, files, scope
from lethe.operators.expiry import Retention
from lethe.plans import apply, audit, by_day, jobs, lost_tenants, policy, policy_change, reports
from lethe.plans.run import RetentionRun
from lethe.sources import sinks
from lethe.sources.tables import CDR, FACTS, MESSAGES, RECORDINGS, load_tables, table_counts
from lethe.streaming import jobs as streams

AS_OF = DEFAULT_AS_OF
DAYS = 90
# Tenants that keep data longer under rules of their own, so the daily
# 90-day pass leaves them out.
LONG_TIER_TENANTS = (
    "aa-dental.voice.test",
    "bb-legal.voice.test",
    "cc-motors.voice.test",
    "dd-school.voice.test",
)
INCLUDED_TENANTS = ("aa-dental.voice.test", "bb-legal.voice.test")
VOICEMAIL_ROOT = files.DEFAULT_VOICEMAIL_ROOT
LOG_DIR = files.DEFAULT_LOG_DIR
LOG_GLOB = files.DEFAULT_LOG_GLOB
WHAT_IF_PERIODS = (0, 30, 60, 90, 180, 365, 730)


def _tables(spark: SparkSession, source: str, *names: str) -> dict:
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return load_tables(spark, source, names) if names else load_tables(spark, source)


def _daily_scope(tables: dict, mode: str = "exclude", names=LONG_TIER_TENANTS, days: int = DAYS) -> Retention:
    return Retention.for_scope(scope.tenant_scope(tables["v_domains"], mode, names), days, AS_OF)


def _policy_run(spark, source) -> RetentionRun:
    return RetentionRun(_tables(spark, source), AS_OF)


# Family manifests and purges for one scope ---------------------------------

def recording_manifest(spark, source):
    """Distinct paths of call recordings expiring under the daily 90-day scope."""
    t = _tables(spark, source, "v_domains", "v_call_recordings")
    return jobs.recording_manifest(t, _daily_scope(t))


def purge_recordings(spark, source):
    """v_call_recordings without the rows the daily scope expires."""
    t = _tables(spark, source, "v_domains", "v_call_recordings")
    return jobs.purge_recordings(t, _daily_scope(t))


def cdr_manifest(spark, source):
    """Distinct recording paths named by call records expiring under the daily scope."""
    t = _tables(spark, source, "v_domains", "v_xml_cdr")
    return jobs.cdr_manifest(t, _daily_scope(t))


def purge_cdr(spark, source):
    """v_xml_cdr without the rows the daily scope expires."""
    t = _tables(spark, source, "v_domains", "v_xml_cdr")
    return jobs.purge_cdr(t, _daily_scope(t))


def fax_manifest(spark, source):
    """Distinct stored fax paths of fax rows expiring under the daily scope."""
    t = _tables(spark, source, "v_domains", "v_fax_files")
    return jobs.fax_manifest(t, _daily_scope(t))


def purge_fax_files(spark, source):
    """v_fax_files without the rows the daily scope expires."""
    t = _tables(spark, source, "v_domains", "v_fax_files")
    return jobs.purge_fax_files(t, _daily_scope(t))


def purge_fax_logs(spark, source):
    """v_fax_logs without the rows the daily scope expires, by each log's own date."""
    t = _tables(spark, source, "v_domains", "v_fax_logs")
    return jobs.purge_fax_logs(t, _daily_scope(t))


def voicemail_patterns(spark, source):
    """(folder, message id) of each expiring message whose mailbox has a number."""
    t = _tables(spark, source, "v_domains", "v_voicemails", "v_voicemail_messages")
    return jobs.voicemail_patterns(t, _daily_scope(t), VOICEMAIL_ROOT)


def voicemail_manifest(spark, source):
    """Listed voicemail files of expiring messages."""
    t = _tables(spark, source, "v_domains", "v_voicemails", "v_voicemail_messages", "file_inventory")
    return jobs.voicemail_manifest(t, _daily_scope(t), VOICEMAIL_ROOT)


def purge_voicemail_messages(spark, source):
    """v_voicemail_messages without the messages the daily scope expires."""
    t = _tables(spark, source, "v_domains", "v_voicemail_messages")
    return jobs.purge_voicemail_messages(t, _daily_scope(t))


def log_manifest(spark, source):
    """Rotated switch logs at least 90 whole days old, on every media server."""
    t = _tables(spark, source, "file_inventory")
    return files.log_manifest(t["file_inventory"], DAYS, AS_OF, LOG_DIR, LOG_GLOB)


# Family cleanup jobs (these write) -----------------------------------------

def calls_cleanup(spark, source):
    """Calls family job: persist the recording manifest, then write both purged tables."""
    t = _tables(spark, source, "v_domains", "v_call_recordings", "v_xml_cdr")
    return apply.calls_cleanup(t, _daily_scope(t), sinks.fresh_dir(spark, "calls"))


def fax_cleanup(spark, source):
    """Fax family job: persist the fax manifest, then write purged fax files and fax logs."""
    t = _tables(spark, source, "v_domains", "v_fax_files", "v_fax_logs")
    return apply.fax_cleanup(t, _daily_scope(t), sinks.fresh_dir(spark, "fax"))


def voicemail_cleanup(spark, source):
    """Voicemail family job: persist the matched message files, then write purged messages."""
    t = _tables(spark, source, "v_domains", "v_voicemails", "v_voicemail_messages", "file_inventory")
    return apply.voicemail_cleanup(t, _daily_scope(t), sinks.fresh_dir(spark, "voicemail"), VOICEMAIL_ROOT)


def logs_cleanup(spark, source):
    """Log family job: persist the rotated logs old enough for the shortest rule period."""
    t = _tables(spark, source, "file_inventory", "policy_tiers", "v_domains")
    days = apply.rules_table(t, AS_OF).min_days
    return apply.logs_cleanup(t["file_inventory"], days, AS_OF, sinks.fresh_dir(spark, "logs"),
                              folder=LOG_DIR, pattern=LOG_GLOB)


# Policy runs ----------------------------------------------------------------

def retention_run(spark, source):
    """The daily run under the policy table, applied: rows and files each target lost."""
    return apply.applied_report(_policy_run(spark, source), sinks.fresh_dir(spark, "run"))


def rule_run(spark, source):
    """One rule given as raw text: validate it, report what it removes and apply it."""
    t = _tables(spark, source)
    return apply.rule_run(t, str(DAYS), "all", ", ".join(LONG_TIER_TENANTS), AS_OF,
                          out_dir=sinks.fresh_dir(spark, "rule"))


def sequential_rule_runs(spark, source):
    """Enabled rules run one after another; what each removes from what earlier ones left."""
    t = _tables(spark, source)
    rules = policy.checked_rules(t["policy_tiers"], t["v_domains"], AS_OF)
    return reports.sequential_rule_runs(t, rules, AS_OF,
                                        VOICEMAIL_ROOT, LOG_DIR, LOG_GLOB)


def retention_audit(spark, source):
    """History of seven daily runs from 2025-01-01: what each rule removed in each."""
    t = _tables(spark, source)
    runs = audit.DailyRuns(t, policy.checked_rules(t["policy_tiers"], t["v_domains"], AS_OF), AS_OF.date(), 7,
                           VOICEMAIL_ROOT, LOG_DIR, LOG_GLOB)
    history = f"{sinks.fresh_dir(spark, 'audit')}/history"
    audit.record_runs(runs.audit(), history)
    return audit.read_history(spark, history)


def deleted_tenant_purge(spark, source):
    """Remove old data of tenants that no longer exist, which no policy run reaches."""
    return lost_tenants.purge_lost_tenants(
        _tables(spark, source), sinks.fresh_dir(spark, "lost-tenants"), DAYS, AS_OF, VOICEMAIL_ROOT
    )


def policy_change_impact(spark, source):
    """What a 60-day rule for all but two tenants would change, added to the policy table."""
    t = _tables(spark, source)
    added = t["policy_tiers"].agg((F.coalesce(F.max("rule_id"), F.lit(0)) + 1).alias("rule_id")).select(
        "rule_id", F.lit("60").alias("days"), F.lit("all").alias("domains"),
        F.lit(", ".join(INCLUDED_TENANTS)).alias("excluded"), F.lit(True).alias("enabled"),
    )
    edited = t["policy_tiers"].unionByName(added, allowMissingColumns=True)
    new = RetentionRun({**t, "policy_tiers": edited}, AS_OF)
    rejected = sinks.fresh_dir(spark, "rejected-rules")
    count = sinks.write_manifest(policy_change.rejected_rules(new), rejected).count()
    if count:
        logging.getLogger(__name__).warning("%s rules are not applied; %s says why", count, rejected)
    return policy_change.policy_change_impact(RetentionRun(t, AS_OF), new)


def load_tables_report(spark, source):
    """Rows and columns read from each retention input, after the schema checks."""
    return table_counts(_tables(spark, source))


def retention_apply(spark, source):
    """Apply the policy run: persist the manifest, write survivors, report the row balance."""
    return apply.apply_run(_policy_run(spark, source), sinks.fresh_dir(spark, "apply"))


def retention_apply_by_day(spark, source):
    """The policy run on catalog tables partitioned by day: only days that lose rows change."""
    t, place = _tables(spark, source), sinks.fresh_dir(spark, "by-day")
    names = by_day.store_tables({table: t[table] for table in FACTS}, f"{place}/tables")
    return by_day.apply_by_day(t, names, AS_OF, f"{place}/run")


def incremental_retention(spark, source):
    """Seven daily runs from 2024-12-26 while call records arrive: each judges only what
    is new or newly due, and the last leaves what one full run would leave."""
    t, place = _tables(spark, source), sinks.fresh_dir(spark, "incremental")
    names = by_day.store_tables({table: t[table].where(F.lit(False)) for table in FACTS}, f"{place}/tables")
    reports_by_day, before, stored = [], None, F.col("insert_date")
    for n in range(7):
        as_of = datetime.combine(date(2024, 12, 26) + timedelta(days=n), time(), timezone.utc)
        since = F.lit(True) if n == 0 else stored > F.lit(as_of - timedelta(days=1))
        arrivals = {CDR.table: t[CDR.table].where((stored <= F.lit(as_of)) & since)}
        if n == 0:
            arrivals |= {table: t[table] for table in FACTS if table != CDR.table}
        out = f"{place}/{as_of.date()}"
        reports_by_day.append((as_of.date(), by_day.apply_arrivals(t, names, arrivals, as_of, out, before)))
        before = out
    return by_day.run_history(reports_by_day)


def file_manifest(spark, source):
    """The policy run's combined file manifest, persisted before any row is purged."""
    run = _policy_run(spark, source)
    return sinks.write_manifest(run.file_manifest(), sinks.fresh_dir(spark, "manifest"))


def apply_purge(spark, source):
    """v_xml_cdr survivors under the policy table, written to a new location and read back."""
    run = _policy_run(spark, source)
    return sinks.apply_purge(run.survivors("v_xml_cdr"), sinks.fresh_dir(spark, "purge"))


def delete_files_dry_run(spark, source):
    """What the file remover would do with each manifest entry; removes nothing."""
    run = _policy_run(spark, source)
    manifest = sinks.write_manifest(run.file_manifest(), sinks.fresh_dir(spark, "manifest"))
    return sinks.removal_plan(manifest, run.tables["file_inventory"])


def removal_work_lists(spark, source):
    """The files a policy run removes, in lists of 1000 for each media server; removes nothing."""
    run, place = _policy_run(spark, source), sinks.fresh_dir(spark, "work-lists")
    manifest = sinks.write_manifest(run.file_manifest(), f"{place}/manifest")
    plan = sinks.removal_plan(manifest, run.tables["file_inventory"])
    return sinks.write_work_lists(sinks.work_lists(plan, 1000), f"{place}/lists")


# Rules and scopes -------------------------------------------------------------

def validate_policies(spark, source):
    """Each raw rule checked and normalized: period, scope mode, names and status."""
    t = _tables(spark, source, "policy_tiers", "v_domains")
    return policy.validate_policies(t["policy_tiers"], t["v_domains"], AS_OF)


def unknown_tenants(spark, source):
    """For each valid name list, the first listed name that no tenant has."""
    t = _tables(spark, source, "policy_tiers", "v_domains")
    return policy.unknown_tenants(t["policy_tiers"], t["v_domains"])


def tiered_retention(spark, source):
    """One period per tenant key: the shortest among rules in force that reach it."""
    t = _tables(spark, source, "policy_tiers", "v_domains")
    return policy.tiered_retention(apply.rules_table(t, AS_OF), t["v_domains"])


def rule_scope(spark, source):
    """Every tenant row each rule in force reaches, with the rule's cutoff."""
    t = _tables(spark, source, "policy_tiers", "v_domains")
    return policy.rule_scope(apply.rules_table(t, AS_OF), t["v_domains"], AS_OF)


def tier_overrides(spark, source):
    """Tenants named by an include rule whose key keeps a shorter period elsewhere."""
    t = _tables(spark, source, "policy_tiers", "v_domains")
    return policy.tier_overrides(apply.rules_table(t, AS_OF), t["v_domains"])


def scope_include(spark, source):
    """Tenant rows named by the include list."""
    return scope.scope_include(_tables(spark, source, "v_domains")["v_domains"], INCLUDED_TENANTS)


def scope_exclude(spark, source):
    """Tenant rows with a name, other than the four long-tier tenants."""
    return scope.scope_exclude(_tables(spark, source, "v_domains")["v_domains"], LONG_TIER_TENANTS)


def scope_all(spark, source):
    """Every tenant row."""
    return scope.scope_all(_tables(spark, source, "v_domains")["v_domains"])


def unaddressable_tenants(spark, source):
    """Tenant rows no include or exclude list can name, with the reason."""
    return scope.unaddressable_tenants(_tables(spark, source, "v_domains")["v_domains"])


def tenant_key_duplicates(spark, source):
    """Tenant keys on several rows, with the names they carry."""
    return scope.tenant_key_duplicates(_tables(spark, source, "v_domains")["v_domains"])


# Reports ----------------------------------------------------------------------

def expired_by_tenant(spark, source):
    """Rows each fact table loses under the policy run, per tenant key."""
    return reports.expired_by_tenant(_policy_run(spark, source))


def storage_to_free(spark, source):
    """Listed files and bytes the policy run frees, per family."""
    return reports.storage_to_free(_policy_run(spark, source))


def manifest_missing_files(spark, source):
    """Calls and fax files the policy run would remove that the listing does not hold."""
    return reports.manifest_missing_files(_policy_run(spark, source))


def dangling_survivor_paths(spark, source):
    """Surviving rows that still name a file the policy run removes."""
    return reports.dangling_survivor_paths(_policy_run(spark, source))


def unexpirable_rows(spark, source):
    """Fact rows no rule can remove at the snapshot instant, counted by reason."""
    return reports.unexpirable_rows(_policy_run(spark, source))


def retention_what_if(spark, source):
    """Rows each fact table would lose under scope all, for several candidate periods."""
    t = _tables(spark, source, "v_domains", *[s for s in FACTS])
    return reports.retention_what_if(t, WHAT_IF_PERIODS, AS_OF)


def voicemail_unmatched_messages(spark, source):
    """Expiring messages that leave no file to remove, counted by reason."""
    t = _tables(spark, source, "v_domains", "v_voicemails", "v_voicemail_messages", "file_inventory")
    return reports.voicemail_unmatched_messages(t, _daily_scope(t), VOICEMAIL_ROOT)


def period_for_storage_budget(spark, source):
    """For each media server, the longest period that halves what it stores."""
    return audit.period_for_storage_budget(_tables(spark, source), AS_OF, None, VOICEMAIL_ROOT, LOG_DIR, LOG_GLOB)


def expired_bytes_by_tenant(spark, source):
    """Listed files and bytes the policy run frees, per tenant key."""
    return reports.expired_bytes_by_tenant(_policy_run(spark, source))


def day_partition_impact(spark, source):
    """Rows and expiring rows per table and UTC day, showing days a run empties."""
    return reports.day_partition_impact(_policy_run(spark, source))


def orphan_tenant_keys(spark, source):
    """Tenant keys fact rows use that no tenant row has; such rows never expire."""
    t = _tables(spark, source, "v_domains", *[s for s in FACTS])
    return reports.orphan_tenant_keys(t)


def daily_purge_schedule(spark, source):
    """Rows each daily run removes over 31 days from 2025-01-01, each on what earlier runs left."""
    return reports.daily_purge_schedule(_policy_run(spark, source), date(2025, 1, 1), 31)


def approx_distinct_expired_paths(spark, source):
    """Estimated distinct recording paths the policy run removes, per tenant key."""
    return reports.approx_distinct_expired_paths(_policy_run(spark, source))


def unreferenced_files(spark, source):
    """Stored recording and fax files no row names: storage no run can free."""
    t = _tables(spark, source, "v_call_recordings", "v_xml_cdr", "v_fax_files", "file_inventory")
    return reports.unreferenced_files(t)


def stale_mailbox_files(spark, source):
    """Files in mailbox folders that belong to no current mailbox."""
    t = _tables(spark, source, "v_voicemails", "v_domains", "file_inventory")
    return reports.stale_mailbox_files(t, VOICEMAIL_ROOT)


def approx_age_quantiles(spark, source):
    """Estimated median and 95th-percentile row age per fact table and tenant key."""
    t = _tables(spark, source, *[s for s in FACTS])
    return reports.approx_age_quantiles(t, AS_OF)


# Building blocks on their own ---------------------------------------------------

def older_than(spark, source):
    """Call records at or before the 90-day cutoff, with no tenant test."""
    t = _tables(spark, source, "v_xml_cdr")
    return expiry.older_than(t["v_xml_cdr"], CDR.time_col, DAYS, AS_OF)


def older_than_epoch(spark, source):
    """Voicemail messages created at or before the 90-day cutoff, in epoch seconds."""
    t = _tables(spark, source, "v_voicemail_messages")
    return expiry.older_than_epoch(t["v_voicemail_messages"], MESSAGES.time_col, DAYS, AS_OF)


def file_paths(spark, source):
    """Full path of each call recording with both a folder and a name."""
    t = _tables(spark, source, "v_call_recordings")
    return files.file_paths(t["v_call_recordings"], *RECORDINGS.path_cols, keep=("call_recording_uuid",))


def mailbox_dirs(spark, source):
    """Storage folder of each numbered mailbox under each tenant row with its key."""
    t = _tables(spark, source, "v_voicemails", "v_domains")
    return files.mailbox_dirs(t["v_voicemails"], t["v_domains"], VOICEMAIL_ROOT)


def files_named(spark, source):
    """Regular files directly in the log folder named like rotated switch logs."""
    t = _tables(spark, source, "file_inventory")
    return files.files_named(t["file_inventory"], LOG_DIR, LOG_GLOB)


def files_older_than(spark, source):
    """Regular files at least 90 whole days old."""
    t = _tables(spark, source, "file_inventory")
    return files.files_older_than(t["file_inventory"], DAYS, AS_OF)


def with_tenant(spark, source):
    """Call records paired with each included tenant row of the same key."""
    t = _tables(spark, source, "v_xml_cdr", "v_domains")
    in_scope = scope.scope_include(t["v_domains"], INCLUDED_TENANTS)
    return expiry.with_tenant(t["v_xml_cdr"], in_scope).select(
        "xml_cdr_uuid", "domain_uuid", "domain_name", "start_stamp"
    )


def with_mailbox(spark, source):
    """Voicemail messages joined to their tenant rows and their mailbox."""
    t = _tables(spark, source, "v_voicemail_messages", "v_voicemails", "v_domains")
    return expiry.with_mailbox(t["v_voicemail_messages"], t["v_voicemails"], scope.scope_all(t["v_domains"])).select(
        "voicemail_message_uuid", "domain_uuid", "domain_name", "voicemail_uuid", "voicemail_id", "created_epoch"
    )


def expired_rows(spark, source):
    """Fax log rows the daily scoped delete removes, each once."""
    t = _tables(spark, source, "v_fax_logs", "v_domains")
    return expiry.expired_rows(t["v_fax_logs"], FACTS["v_fax_logs"], _daily_scope(t))


def surviving_rows(spark, source):
    """Call recordings that stay after the daily scoped delete."""
    t = _tables(spark, source, "v_call_recordings", "v_domains")
    return expiry.surviving_rows(t["v_call_recordings"], RECORDINGS, _daily_scope(t))


def match_files(spark, source):
    """Every pairing of an expiring message's pattern with a listed file it matches."""
    t = _tables(spark, source, "v_domains", "v_voicemails", "v_voicemail_messages", "file_inventory")
    return jobs.voicemail_matches(t, _daily_scope(t), VOICEMAIL_ROOT)


# Streams --------------------------------------------------------------------------

def _stream_dirs(spark, label):
    base = sinks.fresh_dir(spark, label)
    return f"{base}/out", f"{base}/checkpoint"


def stream_cdr_manifest(spark, source):
    """cdr_manifest kept up to date while call records stream in."""
    t = _tables(spark, source, "v_domains")
    calls = streams.stream_table(spark, source, "v_xml_cdr")
    return streams.run_cdr_manifest(calls, _daily_scope(t), *_stream_dirs(spark, "cdr-manifest"))


def stream_expired_by_tenant(spark, source):
    """Running count of expiring call records per tenant key over the call record stream."""
    t = _tables(spark, source, "policy_tiers", "v_domains")
    retention = policy.retention_for_rules(apply.rules_table(t, AS_OF), t["v_domains"], AS_OF)
    calls = streams.stream_table(spark, source, "v_xml_cdr")
    return streams.run_expired_by_tenant(calls, retention, *_stream_dirs(spark, "expired-by-tenant"))


def stream_purge_messages(spark, source):
    """Voicemail message survivors kept up to date while messages stream in."""
    t = _tables(spark, source, "v_domains")
    messages = streams.stream_table(spark, source, "v_voicemail_messages")
    return streams.run_purge_messages(messages, _daily_scope(t), *_stream_dirs(spark, "purge-messages"))


def late_expired_arrivals(spark, source):
    """Call records already past their tenant's cutoff when they were stored."""
    t = _tables(spark, source, "policy_tiers", "v_domains")
    retention = policy.retention_for_rules(apply.rules_table(t, AS_OF), t["v_domains"], AS_OF)
    calls = streams.stream_table(spark, source, "v_xml_cdr")
    return streams.run_late_arrivals(calls, retention, *_stream_dirs(spark, "late-arrivals"))


def stream_log_manifest(spark, source):
    """Expired rotated logs kept up to date while listings stream in."""
    t = _tables(spark, source, "policy_tiers", "v_domains")
    days = apply.rules_table(t, AS_OF).min_days
    listing = streams.stream_table(spark, source, "file_inventory")
    return streams.run_log_manifest(listing, days, AS_OF, *_stream_dirs(spark, "log-manifest"))


def flagship(spark, source) -> DataFrame:
    """The daily policy run's report: rows and files each target loses."""
    return retention_run(spark, source).select("target", F.col("expired"))
