"""Expiry semantics on small hand-built tables.

All tenant names, ids and paths below are made up for the tests.
"""

from __future__ import annotations

import contextlib
import io
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from lethe.operators.expiry import Retention, expired_rows, surviving_rows, with_expiry_flag
from lethe.operators.scope import scope_exclude, scope_include, tenant_scope
from lethe.plans import jobs
from lethe.sources.tables import RECORDINGS, declared_schema

AS_OF = datetime(2025, 1, 1, tzinfo=timezone.utc)
DAYS = 10
CUTOFF = AS_OF - timedelta(days=DAYS)
OLD = CUTOFF - timedelta(days=3)
US = timedelta(microseconds=1)


@pytest.fixture(scope="module")
def tables(spark):
    # Made-up tenants: k2 sits on two rows (renamed tenant), k3 has no name.
    domains = spark.createDataFrame(
        [("k1", "one.test", True, None), ("k2", "two.test", True, None),
         ("k2", "two-old.test", False, None), ("k3", None, True, None)],
        declared_schema("v_domains"),
    )
    rec = lambda uid, key, name, path, when: (uid, key, name, path, 10, when, None)
    recordings = spark.createDataFrame(
        [
            rec("r1", "k1", "a.wav", "/rec/k1", CUTOFF),          # exactly on the cutoff
            rec("r2", "k1", "b.wav", "/rec/k1", CUTOFF + US),     # one microsecond newer
            rec("r3", "k1", "c.wav", "/rec/k1", None),            # no time
            rec("r4", None, "d.wav", "/rec/none", OLD),           # no tenant
            rec("r5", "kX", "e.wav", "/rec/kX", OLD),             # tenant no longer listed
            rec("r6", "k3", "f.wav", "/rec/k3", OLD),             # unnamed tenant
            rec("r7", "k2", "g.wav", "/rec/k2", OLD),             # key on two tenant rows
            rec("r8", "k1", "h.wav", None, OLD),                  # no folder
            rec("r9", "k1", "x.wav", "", OLD),                    # empty folder
            rec("r7", "k2", "g.wav", "/rec/k2", OLD),             # exact repeat of r7
            rec("r10", "k1", "a b|c#d.wav", "/rec/k1", OLD),      # blank, pipe and hash
        ],
        declared_schema("v_call_recordings"),
    )
    return {"v_domains": domains, "v_call_recordings": recordings}


def ids(df):
    return sorted(r[0] for r in df.select("call_recording_uuid").collect())


def retention(tables, mode="all", names=(), days=DAYS):
    return Retention.for_scope(tenant_scope(tables["v_domains"], mode, names), days, AS_OF)


def test_cutoff_is_inclusive_and_null_time_or_tenant_never_expires(tables):
    r = retention(tables)
    expired = expired_rows(tables["v_call_recordings"], RECORDINGS, r)
    assert ids(expired) == ["r1", "r10", "r6", "r7", "r7", "r8", "r9"]
    kept = surviving_rows(tables["v_call_recordings"], RECORDINGS, r)
    assert ids(kept) == ["r2", "r3", "r4", "r5"]


def test_survivors_and_expired_split_the_input_multiset(tables):
    r = retention(tables)
    src = tables["v_call_recordings"]
    both = expired_rows(src, RECORDINGS, r).unionByName(surviving_rows(src, RECORDINGS, r))
    assert both.exceptAll(src).count() == 0 and src.exceptAll(both).count() == 0


def test_second_run_removes_nothing(tables):
    r = retention(tables)
    kept = surviving_rows(tables["v_call_recordings"], RECORDINGS, r)
    assert expired_rows(kept, RECORDINGS, r).count() == 0


def test_zero_days_expires_everything_up_to_as_of(tables):
    r = retention(tables, days=0)
    assert ids(expired_rows(tables["v_call_recordings"], RECORDINGS, r)) == [
        "r1", "r10", "r2", "r6", "r7", "r7", "r8", "r9"]


def test_unnamed_tenant_only_in_scope_all(tables):
    d = tables["v_domains"]
    assert scope_include(d, ["one.test"]).count() == 1
    assert scope_include(d, []).count() == 0
    assert {r[1] for r in scope_exclude(d, []).collect()} == {"one.test", "two.test", "two-old.test"}
    inc = retention(tables, "include", ["one.test"])
    assert ids(expired_rows(tables["v_call_recordings"], RECORDINGS, inc)) == ["r1", "r10", "r8", "r9"]
    exc = retention(tables, "exclude", ["one.test"])
    assert ids(expired_rows(tables["v_call_recordings"], RECORDINGS, exc)) == ["r7", "r7"]


def test_excluding_one_name_of_a_shared_key_still_reaches_the_key(tables):
    exc = retention(tables, "exclude", ["two.test", "one.test"])
    assert ids(expired_rows(tables["v_call_recordings"], RECORDINGS, exc)) == ["r7", "r7"]


def test_names_are_exact_no_trimming_or_case_folding(tables):
    r = retention(tables, "include", ["One.test", " one.test"])
    assert expired_rows(tables["v_call_recordings"], RECORDINGS, r).count() == 0


def test_manifest_keeps_paths_byte_for_byte_and_skips_missing_parts(tables):
    paths = sorted(r.path for r in jobs.recording_manifest(tables, retention(tables)).collect())
    assert paths == ["/rec/k1/a b|c#d.wav", "/rec/k1/a.wav", "/rec/k2/g.wav", "/rec/k3/f.wav", "/x.wav"]


def test_raising_days_never_adds_paths(tables):
    short = {r.path for r in jobs.recording_manifest(tables, retention(tables, days=1)).collect()}
    long = {r.path for r in jobs.recording_manifest(tables, retention(tables, days=5)).collect()}
    assert long <= short


def test_expiry_flag_keeps_every_row_once(tables):
    flagged = with_expiry_flag(tables["v_call_recordings"], RECORDINGS, retention(tables))
    assert flagged.count() == tables["v_call_recordings"].count()
    assert flagged.where(F.col("expired")).count() == 7


def test_expired_side_pushes_the_cutoff_to_the_scan(spark, tmp_path, tables):
    path = str(tmp_path / "rec")
    tables["v_call_recordings"].write.parquet(path)
    src = spark.read.parquet(path)
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        expired_rows(src, RECORDINGS, retention(tables)).explain("formatted")
    assert "LessThanOrEqual(call_recording_date" in out.getvalue()
