"""The shuffled path, taken when the tenant table is too large to broadcast,
returns the same rows, and adaptive execution splits a hot tenant's rows.

Tenant ids and times are made up for the test.
"""

from __future__ import annotations

import contextlib
import io
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from lethe.operators import sizing
from lethe.operators.expiry import Retention, expired_rows, surviving_rows
from lethe.sources.tables import CDR, declared_schema

AS_OF = datetime(2025, 1, 1, tzinfo=timezone.utc)

SHUFFLE_ONLY = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def shuffle_only(spark, monkeypatch):
    old = {k: spark.conf.get(k, None) for k in SHUFFLE_ONLY}
    for k, v in SHUFFLE_ONLY.items():
        spark.conf.set(k, v)
    monkeypatch.setattr(sizing, "BROADCAST_ROW_LIMIT", -1)
    yield
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def skewed_calls(spark, n=20000):
    # One made-up tenant holds most rows; the rest are spread over 50 tenants.
    base = spark.range(n).select(
        F.concat(F.lit("c"), F.col("id").cast("string")).alias("xml_cdr_uuid"),
        F.when(F.col("id") % 10 < 8, F.lit("hot")).otherwise(
            F.concat(F.lit("t"), (F.col("id") % 50).cast("string"))).alias("domain_uuid"),
        F.timestamp_micros(F.lit(1_700_000_000_000_000) + F.col("id") * 1_000_000_000).alias("start_stamp"),
        F.lit("/rec").alias("record_path"),
        F.concat(F.col("id").cast("string"), F.lit(".wav")).alias("record_name"),
    )
    cols = {f.name: F.lit(None).cast(f.dataType) for f in declared_schema("v_xml_cdr").fields}
    cols.update({c: F.col(c) for c in base.columns})
    return base.select(*[cols[f.name].alias(f.name) for f in declared_schema("v_xml_cdr").fields])


def tenants(spark):
    rows = [("hot", "hot.test", True, None)] + [(f"t{i}", f"t{i}.test", True, None) for i in range(40)]
    return spark.createDataFrame(rows, declared_schema("v_domains"))


def keyset(df):
    return sorted(r.xml_cdr_uuid for r in df.select("xml_cdr_uuid").collect())


def test_broadcast_expiry_splits_the_rows(spark):
    calls, domains = skewed_calls(spark), tenants(spark)
    broadcast = Retention.for_scope(domains, 200, AS_OF)
    want_exp = keyset(expired_rows(calls, CDR, broadcast))
    want_kept = keyset(surviving_rows(calls, CDR, broadcast))
    assert want_exp and want_kept
    assert len(want_exp) + len(want_kept) == 20000


def test_hot_tenant_is_split_on_the_shuffled_path(spark, shuffle_only):
    calls, domains = skewed_calls(spark).repartition(8), tenants(spark)
    shuffled = Retention.for_scope(domains, 200, AS_OF)
    exp = expired_rows(calls, CDR, shuffled)
    kept = surviving_rows(calls, CDR, shuffled)
    got_exp = sorted(r.xml_cdr_uuid for r in exp.collect())
    got_kept = keyset(kept)
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        exp.explain("formatted")
    plan = out.getvalue()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
    assert "skew=true" in plan
    for k, v in SHUFFLE_ONLY.items():
        spark.conf.unset(k)
    sizing.BROADCAST_ROW_LIMIT = 500_000
    broadcast = Retention.for_scope(domains, 200, AS_OF)
    assert got_exp == keyset(expired_rows(calls, CDR, broadcast))
    assert got_kept == keyset(surviving_rows(calls, CDR, broadcast))
    assert len(got_exp) + len(got_kept) == 20000
