"""Loading: declared columns are checked, zone-less times read as UTC,
extra columns pass through. Values are made up for the tests."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from lethe import runs
from lethe.plans.run import RetentionRun
from lethe.sources.tables import SchemaMismatch, conform, declared_schema, load_tables

from conftest import data_dir


def test_extra_columns_pass_and_zone_less_times_are_utc(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame(
            [("h", "/d", "n", True, False, 1, datetime(2024, 3, 10, 7, 30), "extra")],
            "host string, dir string, name string, is_file boolean, is_link boolean, size_bytes bigint, "
            "mtime timestamp_ntz, note string",
        )
        out = conform(df, "file_inventory")
        assert out.columns[-1] == "note"
        micros = out.select(F.unix_micros("mtime").alias("u")).first().u
        assert micros == int(datetime(2024, 3, 10, 7, 30, tzinfo=timezone.utc).timestamp()) * 1_000_000
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_missing_or_mistyped_columns_fail(spark):
    good = spark.createDataFrame([], declared_schema("v_domains"))
    with pytest.raises(SchemaMismatch, match="missing column domain_name"):
        conform(good.drop("domain_name"), "v_domains")
    with pytest.raises(SchemaMismatch, match="domain_enabled is string"):
        conform(good.withColumn("domain_enabled", F.lit("yes")), "v_domains")


def test_no_valid_rule_expires_nothing(spark):
    tables = load_tables(spark, data_dir("sf0.001"))
    # Made-up rule table in which every rule is invalid.
    tables["policy_tiers"] = spark.createDataFrame(
        [(1, "x", "all", None, True), (2, "30", "nowhere.test", None, True), (3, None, "all", None, True)],
        declared_schema("policy_tiers"),
    )
    report = {r.target: r.expired for r in RetentionRun(tables, runs.AS_OF).report().collect()}
    assert len(report) == 9 and set(report.values()) == {0}
