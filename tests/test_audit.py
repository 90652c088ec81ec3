"""Daily runs rule by rule, and the period for a storage budget, on made-up rows and by their sums."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

import pytest

from conftest import data_dir
from lethe import runs
from lethe.plans import reports
from lethe.plans.policy import checked_rules
from lethe.plans.run import RetentionRun
from lethe.sources.tables import TABLE_NAMES, declared_schema, load_tables

FIRST = datetime(2025, 1, 1, tzinfo=timezone.utc)
LOGS = "/var/log/freeswitch"


def made_up(spark, **rows):
    """All tables, empty but for the rows given as dicts; columns left out are NULL."""
    out = {}
    for name in TABLE_NAMES:
        schema = declared_schema(name)
        out[name] = spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows.get(name, [])], schema)
    return out


def call(key, days, name):
    return {"xml_cdr_uuid": name, "domain_uuid": key, "start_stamp": FIRST - timedelta(days=days), "record_path": "/r", "record_name": name}


def stored(folder, name, size, days=0, host="h", link=False):
    return {"host": host, "dir": folder, "name": name, "is_file": True, "is_link": link, "size_bytes": size, "mtime": FIRST - timedelta(days=days)}


@pytest.fixture(scope="module")
def tables(spark):
    return made_up(
        spark,
        v_domains=[{"domain_uuid": "a", "domain_name": "a.test"}, {"domain_uuid": "b", "domain_name": "b.test"}],
        policy_tiers=[
            {"rule_id": 1, "days": "30", "domains": "all", "enabled": True},
            {"rule_id": 2, "days": "10", "domains": "a.test", "enabled": True},
            {"rule_id": 3, "days": "x", "domains": "all", "enabled": True},
            {"rule_id": 4, "days": "1", "domains": "all", "enabled": False},
        ],
        v_xml_cdr=[call("a", 40, "old"), call("a", 10, "edge"), call("a", 8.5, "later"), call("a", 7.9, "kept"),
                   call("b", 28, "b"), call("b", 5, "old"), call("gone", 99, "lost")],
        file_inventory=[stored("/r", "old", 1), stored("/r", "old", 2, host="i"), stored("/r", "edge", 4), stored("/r", "later", 8),
                        stored("/r", "kept", 16), stored("/r", "b", 32), stored("/r", "lost", 64), stored("/r", "later", 99, host="i", link=True),
                        stored(LOGS, "freeswitch.log.1", 128, 9), stored(LOGS, "freeswitch.log.2", 256, 50), stored(LOGS, "freeswitch.log.3", 512, 7.5)],
    )


def test_sums_agree_with_other_reports(spark):
    source = data_dir("sf0.001")
    found = runs.retention_audit(spark, source).collect()
    tables = load_tables(spark, source)
    schedule = reports.daily_purge_schedule(RetentionRun(tables), date(2025, 1, 1), 7).collect()
    for day in {r.run_date for r in schedule}:
        assert sum(r["rows"] for r in found if r.run_date == day) == sum(r.expired for r in schedule if r.run_date == day)
    once = [r for r in runs.sequential_rule_runs(spark, source).collect() if r.target.startswith("v_")]
    for rule in {r.rule_id for r in once}:
        own = [r["rows"] for r in found if r.rule_id == rule and r.run_date == date(2025, 1, 1)]
        assert own == [sum(r.expired for r in once if r.rule_id == rule)]
    # In one run, all rules together free what the policy run frees.
    first = sum(r.bytes for r in found if r.run_date == date(2025, 1, 1))
    assert first == sum(r.bytes for r in runs.storage_to_free(spark, source).collect())
