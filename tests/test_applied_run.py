"""A policy run that applies itself, and inputs at the edge of what rules and streams allow."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from lethe.functions.time import utc_day, utc_day_of_epoch
from lethe.plans import jobs
from lethe.plans.apply import applied_report, write_survivors
from lethe.plans.policy import validate_policies
from lethe.plans.run import RetentionRun
from lethe.sources import sinks
from lethe.sources.tables import FACT_SPECS, SchemaMismatch, declared_schema, load_tables
from lethe.streaming.jobs import stream_table


def test_a_run_leaves_manifest_survivors_and_status(spark, tmp_path):
    tables = load_tables(spark, data_dir("sf0.001"))
    run, out = RetentionRun(tables), str(tmp_path / "out")
    found = dict(applied_report(run, out).collect())
    assert found == dict(run.report().collect())
    for spec in FACT_SPECS:
        kept = spark.read.parquet(os.path.join(out, spec.table)).count()
        assert kept + found[spec.table] == tables[spec.table].count()
    assert spark.read.parquet(f"{out}/manifest").count() == sum(found[f] for f in ("calls", "fax", "voicemail", "logs"))
    assert {r.status for r in spark.read.parquet(f"{out}/status").collect()} == {"ok"}
    os.remove(os.path.join(out, "v_fax_logs", "_SUCCESS"))
    assert dict(applied_report(run, out, resume=True).collect()) == found


def test_a_failed_family_is_recorded_and_does_not_stop_the_others(spark, tmp_path):
    run, out = RetentionRun(load_tables(spark, data_dir("sf0.001"))), str(tmp_path / "out")
    spark.range(1).write.parquet(f"{out}/v_fax_logs")  # in the way of the fax family
    with pytest.raises(RuntimeError, match="fax"):
        applied_report(run, out)
    status = dict(spark.read.parquet(f"{out}/status").select("family", "status").collect())
    assert status.pop("fax").startswith("failed") and set(status.values()) == {"ok"}
    assert spark.read.parquet(f"{out}/v_xml_cdr").columns


def test_name_lists_of_any_length(spark):
    names = [f"t{i}.voice.test" for i in range(20_000)]
    domains = spark.createDataFrame([(str(i), n, True, "") for i, n in enumerate(names)], declared_schema("v_domains"))
    rules = [(1, "30", "all", " , ".join(names), True), (2, "30", ",".join(names) + ",", None, True), (3, "30", "a,,b", None, True)]
    checked = validate_policies(spark.createDataFrame(rules, declared_schema("policy_tiers")), domains)
    assert {r.rule_id: r.status for r in checked.collect()} == {1: "ok", 2: "invalid_domains", 3: "invalid_domains"}


def test_days_far_from_now(spark):
    micros = {"2400-01-01": 13_569_465_600_000_000 + 86_399_999_999, "1969-12-31": -1, "1970-01-01": 0}
    for day, value in micros.items():
        row = spark.range(1).select(utc_day(F.timestamp_micros(F.lit(value))), utc_day_of_epoch(F.lit(value // 1_000_000))).first()
        assert [str(d) for d in row] == [day, day]


def test_streams_keep_extra_columns_and_refuse_missing_ones(spark, tmp_path):
    calls = load_tables(spark, data_dir("sf0.001"), ["v_xml_cdr"])["v_xml_cdr"].limit(3)
    calls.withColumn("extra", F.lit(1)).write.parquet(str(tmp_path / "a" / "v_xml_cdr.parquet"))
    calls.drop("start_stamp").write.parquet(str(tmp_path / "b" / "v_xml_cdr.parquet"))
    assert "extra" in stream_table(spark, str(tmp_path / "a"), "v_xml_cdr").columns
    with pytest.raises(SchemaMismatch):
        stream_table(spark, str(tmp_path / "b"), "v_xml_cdr")


def test_a_family_without_a_manifest_keeps_its_rows(spark, tmp_path, monkeypatch):
    run, out = RetentionRun(load_tables(spark, data_dir("sf0.001"))), str(tmp_path / "out")

    def broken(*args):
        raise OSError("the listing cannot be read")

    monkeypatch.setattr(jobs, "voicemail_matches", broken)
    with pytest.raises(RuntimeError, match="not applied: voicemail$"):
        applied_report(run, out)
    status = dict(spark.read.parquet(f"{out}/status").select("family", "status").collect())
    assert status.pop("voicemail") == "failed: the listing cannot be read" and status == {"calls": "ok", "fax": "ok", "logs": "ok"}
    assert not os.path.exists(f"{out}/v_voicemail_messages")
    for table in ("v_call_recordings", "v_xml_cdr", "v_fax_files", "v_fax_logs"):
        assert spark.read.parquet(f"{out}/{table}").count() == run.survivors(table).count()
    monkeypatch.undo()
    assert dict(applied_report(run, out, resume=True).collect()) == dict(run.report().collect())


def test_rows_are_counted_while_they_are_written(spark, tmp_path):
    tables = load_tables(spark, data_dir("sf0.001"))
    tables["v_fax_logs"] = tables["v_fax_logs"].where("false")
    run = RetentionRun(tables)
    assert write_survivors(run, "v_fax_logs", str(tmp_path)) == {"target": "v_fax_logs", "rows_in": 0, "expired": 0, "kept": 0}
    found = write_survivors(run, "v_fax_files", str(tmp_path))
    assert found["rows_in"] == tables["v_fax_files"].count() and found["expired"] == run.expired("v_fax_files").count() > 0


def test_work_lists_hold_every_file_once(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(sinks, "WORK_PARTS", 5)
    plan = [("calls", f"h{i % 7 // 6}", f"/r/{i}", "would_delete") for i in range(103)]
    plan += [("fax", *plan[3][1:]), ("calls", "h0", "/r/x", "refused"), ("calls", None, "/r/y", "missing")]
    df = spark.createDataFrame(plan, "family string, host string, path string, status string")
    lists = sinks.write_work_lists(sinks.work_lists(df, 10), str(tmp_path / "lists"))
    found = [tuple(r) for r in lists.collect()]
    assert sorted(f[:2] for f in found) == sorted({p[1:3] for p in plan if p[3] == "would_delete"})
    for host in ("h0", "h1"):
        numbers = [n for h, _, n in found if h == host]
        assert [numbers.count(n) for n in range(1, max(numbers))] == [10] * (max(numbers) - 1) and 1 <= numbers.count(max(numbers)) <= 10
    assert sorted(found) == sorted(map(tuple, sinks.work_lists(df.orderBy("path"), 10).collect()))
    one = spark.read.parquet(str(tmp_path / "lists" / "host=h0" / "list=2"))
    assert one.count() == 10
