"""The impact of an edited policy agrees with full runs under either policy."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lethe import runs
from lethe.plans import reports
from lethe.plans.policy_change import policy_change_impact, rejected_rules
from lethe.plans.run import RetentionRun
from lethe.sources.tables import load_tables

from conftest import data_dir


def with_rule(tables, days, domains):
    policy = tables["policy_tiers"]
    rule = policy.limit(1).select(
        F.lit(9_000).cast("bigint").alias("rule_id"), F.lit(days).alias("days"), F.lit(domains).alias("domains"),
        F.lit(None).cast("string").alias("excluded"), F.lit(True).alias("enabled"),
    )
    return RetentionRun({**tables, "policy_tiers": policy.unionByName(rule, allowMissingColumns=True)}, runs.AS_OF)


@pytest.fixture(scope="module")
def tables(spark):
    return load_tables(spark, data_dir("sf0.001"))


def totals(run):
    rows = reports.expired_by_tenant(run).groupBy("domain_uuid").agg(F.sum("expired")).collect()
    size = reports.expired_bytes_by_tenant(run).select("domain_uuid", "bytes").collect()
    return dict(map(tuple, rows)), dict(map(tuple, size)), {k: d for k, d in run.retention.rows.groupBy("domain_uuid").agg(F.min("days")).collect()}


def test_changed_tenants_lose_what_full_runs_remove(tables):
    old, new = RetentionRun(tables, runs.AS_OF), with_rule(tables, "45", "all")
    (rows_a, size_a, days_a), (rows_b, size_b, days_b) = totals(old), totals(new)
    expected = {
        (k, days_a.get(k), days_b.get(k), rows_a.get(k, 0), rows_b.get(k, 0), size_a.get(k, 0), size_b.get(k, 0))
        for k in days_a.keys() | days_b.keys() if days_a.get(k) != days_b.get(k)
    }
    got = [tuple(r) for r in policy_change_impact(old, new).collect()]
    assert expected and sorted(got) == sorted(expected)
    back = {(k, a, b, c, d, e, f) for k, b, a, d, c, f, e in map(tuple, policy_change_impact(new, old).collect())}
    assert back == expected


def test_an_invalid_rule_changes_nothing_and_is_reported(tables):
    new = with_rule(tables, "soon", "all")
    assert policy_change_impact(RetentionRun(tables, runs.AS_OF), new).isEmpty()
    assert (9_000, "invalid_days", None) in [tuple(r) for r in rejected_rules(new).collect()]
