"""Once a tenant's row is gone, its old rows go as a 90-day rule would have removed them,
and its messages' files go from any tenant folder."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lethe import runs
from lethe.operators.expiry import Retention
from lethe.plans import lost_tenants
from lethe.plans.lost_tenants import purge_lost_tenants
from lethe.plans.run import RetentionRun
from lethe.reference_sql import reference_sql
from lethe.sources.tables import FACT_SPECS, load_tables

from conftest import data_dir, duck_for


def test_deleted_tenants_lose_old_rows_and_files(spark, tmp_path):
    tables = load_tables(spark, data_dir("sf0.001"))
    # The tenants with the most messages, so that every kind of file is there.
    busy = tables["v_voicemail_messages"].join(tables["v_domains"].where("domain_name is not null"), "domain_uuid")
    gone = [r[0] for r in busy.groupBy("domain_uuid").count().orderBy(F.desc("count"), "domain_uuid").limit(2).collect()]
    scope = tables["v_domains"].where(F.col("domain_uuid").isin(gone))
    run = RetentionRun.for_retention(tables, Retention.for_scope(scope, 90, runs.AS_OF))
    duck = duck_for(data_dir("sf0.001"))
    duck.execute("CREATE TABLE left_over AS SELECT * FROM v_domains WHERE NOT list_contains(?, domain_uuid)", [gone])
    duck.execute("CREATE OR REPLACE VIEW v_domains AS SELECT * FROM left_over")
    expected = duck.sql(reference_sql()["deleted_tenant_purge"]).fetchall()

    left = {**tables, "v_domains": tables["v_domains"].where(~F.col("domain_uuid").isin(gone))}
    got = purge_lost_tenants(left, str(tmp_path), 90, runs.AS_OF)
    assert sorted(map(tuple, got.collect())) == sorted(expected)
    assert sorted(r[0] for r in expected) == sorted(gone) and all(r[2] for r in expected)
    for spec in FACT_SPECS:
        kept = spark.read.parquet(str(tmp_path / spec.table))
        assert kept.columns == tables[spec.table].columns
        assert kept.exceptAll(run.survivors(spec.table)).isEmpty() and run.survivors(spec.table).exceptAll(kept).isEmpty()


def test_a_stopped_purge_goes_on_where_it_was(spark, tmp_path):
    tables = load_tables(spark, data_dir("sf0.001"))
    some = tables["v_domains"].where("domain_uuid is not null").orderBy("domain_uuid").limit(2)
    left = {**tables, "v_domains": tables["v_domains"].join(some, "domain_uuid", "left_anti")}
    whole = sorted(map(tuple, purge_lost_tenants(left, str(tmp_path / "whole"), 90, runs.AS_OF).collect()))

    def stop(*_):
        raise RuntimeError("stopped")

    out = tmp_path / "stopped"
    with pytest.MonkeyPatch.context() as patch:
        written = lost_tenants.write_kept
        patch.setattr(lost_tenants, "write_kept", lambda m, table, *a: stop() if table == FACT_SPECS[2].table else written(m, table, *a))
        with pytest.raises(RuntimeError, match="stopped"):
            purge_lost_tenants(left, str(out), 90, runs.AS_OF)
    first = {f: f.stat().st_mtime_ns for f in out.rglob("*.parquet")}
    got = purge_lost_tenants(left, str(out), 90, runs.AS_OF, resume=True)
    assert sorted(map(tuple, got.collect())) == whole and first
    assert all(f.stat().st_mtime_ns == time for f, time in first.items())
    for spec in FACT_SPECS:
        a, b = (spark.read.parquet(str(tmp_path / x / spec.table)) for x in ("whole", "stopped"))
        assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()
