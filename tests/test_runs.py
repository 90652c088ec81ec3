"""Laws of whole runs over the smallest test tables."""

from __future__ import annotations

import os
from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from lethe import runs
from lethe.operators.scope import tenant_scope
from lethe.operators.expiry import Retention
from lethe.plans import apply, jobs, reports
from lethe.plans.policy import checked_rules
from lethe.plans.run import RetentionRun
from lethe.sources import sinks
from lethe.sources.tables import FACT_SPECS, FACTS, load_tables
from lethe.streaming import jobs as streams

from conftest import data_dir

TABLES = [s.table for s in FACT_SPECS]


@pytest.fixture(scope="module")
def source():
    return data_dir("sf0.001")


@pytest.fixture(scope="module")
def tables(spark, source):
    return load_tables(spark, source)


def report(df):
    return {r.target: r.expired for r in df.collect()}


def test_sequential_rules_sum_to_the_combined_run(spark, tables):
    combined = report(RetentionRun(tables, runs.AS_OF).report())
    rules = checked_rules(tables["policy_tiers"], tables["v_domains"], runs.AS_OF)
    seq = reports.sequential_rule_runs(tables, rules, runs.AS_OF)
    sums = {r.target: r.total for r in seq.groupBy("target").agg(F.sum("expired").alias("total")).collect()}
    for table in TABLES:
        assert sums[table] == combined[table], table
    assert sums["voicemail"] == combined["voicemail"]
    assert sums["logs"] == combined["logs"]
    invalid = seq.where(F.col("status") != "ok").where(F.col("expired") != 0)
    assert invalid.count() == 0


def test_daily_schedule_sums_to_the_run_at_its_last_date(spark, tables):
    sched = reports.daily_purge_schedule(RetentionRun(tables, runs.AS_OF), date(2025, 1, 1), 5)
    total = {r.target: r.total for r in sched.groupBy("target").agg(F.sum("expired").alias("total")).collect()}
    last = report(RetentionRun(tables, datetime(2025, 1, 5, tzinfo=timezone.utc)).report())
    for table in TABLES:
        assert total[table] == last[table], table


def test_applied_tables_balance_and_rerun_expires_nothing(spark, tables, tmp_path):
    run = RetentionRun(tables, runs.AS_OF)
    balance = {r.target: r for r in apply.apply_run(run, str(tmp_path / "out")).collect()}
    for table in TABLES:
        b = balance[table]
        assert b.rows_in == b.expired + b.kept
    assert spark.read.parquet(str(tmp_path / "out" / "manifest")).count() > 0
    again = dict(tables)
    for table in TABLES:
        again[table] = spark.read.parquet(str(tmp_path / "out" / table))
    rerun = report(RetentionRun(again, runs.AS_OF).report())
    for table in TABLES:
        assert rerun[table] == 0, table


def test_invalid_rule_changes_nothing(spark, tables):
    out = {r.target: (r.expired, r.status) for r in apply.rule_run(tables, "1.5", "all", None, runs.AS_OF).collect()}
    assert set(out.values()) == {(0, "invalid_days")}


def test_stream_restart_neither_loses_nor_repeats(spark, tables, tmp_path):
    cdr = tables["v_xml_cdr"]
    incoming = tmp_path / "incoming" / "v_xml_cdr.parquet"
    halves = cdr.randomSplit([0.5, 0.5], seed=3)
    halves[0].write.parquet(str(incoming / "part1"))
    retention = Retention.for_scope(tenant_scope(tables["v_domains"], "exclude", runs.LONG_TIER_TENANTS), 90, runs.AS_OF)
    sink, checkpoint = str(tmp_path / "sink"), str(tmp_path / "checkpoint")
    counts, cp2 = str(tmp_path / "counts"), str(tmp_path / "checkpoint2")

    def stream():
        return spark.readStream.schema(cdr.schema).option("recursiveFileLookup", "true").parquet(str(incoming))

    streams.run_cdr_manifest(stream(), retention, sink, checkpoint)
    streams.run_expired_by_tenant(stream(), retention, counts, cp2)
    halves[1].write.parquet(str(incoming / "part2"))
    got = streams.run_cdr_manifest(stream(), retention, sink, checkpoint)
    paths = [r.path for r in got.collect()]
    assert len(paths) == len(set(paths))
    want = {r.path for r in runs.cdr_manifest(spark, data_dir("sf0.001")).collect()}
    assert set(paths) == want
    totals = streams.run_expired_by_tenant(stream(), retention, counts, cp2)
    expected = cdr.join(retention.keys(), F.col("domain_uuid") == F.col("_k_key")).where(
        F.col("start_stamp") <= F.col("_k_cutoff")).groupBy("domain_uuid").count()
    assert {(r.domain_uuid, r.expired) for r in totals.collect()} == {(r.domain_uuid, r[1]) for r in expected.collect()}
    assert os.path.isdir(os.path.join(counts, "batch=0")) and os.path.isdir(os.path.join(counts, "batch=1"))


def test_distinct_path_estimates_are_within_five_percent(spark, tables):
    run = RetentionRun(tables, runs.AS_OF)
    est = {r.domain_uuid: r.estimate for r in reports.approx_distinct_expired_paths(run).collect()}
    parts = [jobs.file_paths_of(run.expired(t), FACTS[t]).select("domain_uuid", "path")
             for t in ("v_call_recordings", "v_xml_cdr")]
    exact = {r.domain_uuid: r.n for r in parts[0].unionByName(parts[1]).groupBy("domain_uuid")
             .agg(F.countDistinct("path").alias("n")).collect()}
    assert set(est) == set(exact)
    for key, n in exact.items():
        assert abs(est[key] - n) <= 0.05 * n, key


def test_age_quantiles_meet_the_rank_error_bound(spark, tables):
    got = {(r.target, r.domain_uuid): (r.p50_age_days, r.p95_age_days)
           for r in reports.approx_age_quantiles(tables, runs.AS_OF).collect()}
    ages = {}
    for spec in FACT_SPECS:
        t = F.col(spec.time_col)
        age = ((F.lit(1735689600) - t) if spec.epoch else
               (F.lit(1735689600 * 1_000_000) - F.unix_micros(t)) / F.lit(1_000_000)) / F.lit(86400.0)
        for r in (tables[spec.table].where(t.isNotNull() & F.col("domain_uuid").isNotNull())
                  .select("domain_uuid", age.alias("age")).collect()):
            ages.setdefault((spec.table, r.domain_uuid), []).append(r.age)
    assert set(got) == set(ages)
    for key, values in ages.items():
        n = len(values)
        for q, v in zip((0.5, 0.95), got[key]):
            below = sum(1 for a in values if a < v - 1e-9) / n
            at_or_below = sum(1 for a in values if a <= v + 1e-9) / n
            assert below <= q + 0.01 and at_or_below >= q - 0.01, (key, q)


def test_apply_resumes_after_a_stop(spark, tables, tmp_path):
    out = str(tmp_path / "out")
    run = RetentionRun(tables, runs.AS_OF)
    # A first attempt stops after the manifest and two tables.
    sinks.write_manifest(run.file_manifest(), f"{out}/manifest")
    apply.write_survivors(run, "v_call_recordings", out)
    apply.write_survivors(run, "v_xml_cdr", out)
    with pytest.raises(Exception):
        apply.apply_run(run, out)
    resumed = {r.target: (r.rows_in, r.expired, r.kept) for r in apply.apply_run(run, out, resume=True).collect()}
    fresh = {r.target: (r.rows_in, r.expired, r.kept)
             for r in apply.apply_run(run, str(tmp_path / "fresh")).collect()}
    assert resumed == fresh
    assert spark.read.parquet(f"{out}/manifest").count() == spark.read.parquet(f"{tmp_path}/fresh/manifest").count()


def test_rule_order_does_not_change_what_is_removed(spark, tables):
    combined = report(RetentionRun(tables, runs.AS_OF).report())
    reordered = dict(tables)
    reordered["policy_tiers"] = tables["policy_tiers"].withColumn("rule_id", F.lit(1000) - F.col("rule_id"))
    assert report(RetentionRun(reordered, runs.AS_OF).report()) == combined
    rules = checked_rules(reordered["policy_tiers"], reordered["v_domains"], runs.AS_OF)
    seq = reports.sequential_rule_runs(reordered, rules, runs.AS_OF)
    sums = {r.target: r.total for r in seq.groupBy("target").agg(F.sum("expired").alias("total")).collect()}
    for table in TABLES:
        assert sums[table] == combined[table], table


def test_message_survivor_stream_restart_keeps_each_row_once(spark, tables, tmp_path):
    msgs = tables["v_voicemail_messages"]
    incoming = tmp_path / "incoming" / "v_voicemail_messages.parquet"
    first, second = msgs.randomSplit([0.6, 0.4], seed=5)
    first.write.parquet(str(incoming / "part1"))
    retention = Retention.for_scope(tenant_scope(tables["v_domains"], "exclude", runs.LONG_TIER_TENANTS), 90, runs.AS_OF)
    sink, checkpoint = str(tmp_path / "sink"), str(tmp_path / "checkpoint")

    def stream():
        return spark.readStream.schema(msgs.schema).option("recursiveFileLookup", "true").parquet(str(incoming))

    streams.run_purge_messages(stream(), retention, sink, checkpoint)
    second.write.parquet(str(incoming / "part2"))
    streams.run_purge_messages(stream(), retention, sink, checkpoint)
    got = sorted(r.voicemail_message_uuid for r in spark.read.parquet(sink).collect())
    want = sorted(r.voicemail_message_uuid for r in runs.purge_voicemail_messages(spark, data_dir("sf0.001")).collect())
    assert got == want
