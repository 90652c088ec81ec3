"""Retention on catalog tables: untouched days, restarts in mid-write, and runs that follow each other."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from conftest import data_dir, rows_of
from lethe.operators.expiry import event_day
from lethe.plans import by_day
from lethe.plans.run import RetentionRun
from lethe.sources.tables import FACTS, load_tables

AS_OF = datetime(2025, 1, 1, tzinfo=timezone.utc)


@pytest.fixture(scope="module")
def tables(spark):
    """The smallest tables, without most days so that tests write few files."""
    tables = load_tables(spark, data_dir("sf0.001"))
    day = lambda spec: event_day(spec)
    return {name: df.where(day(FACTS[name]).isNull() | (F.dayofmonth(day(FACTS[name])) == 9)) if name in FACTS else df for name, df in tables.items()}


def facts(tables):
    return {name: tables[name] for name in FACTS}


def files(spark, name):
    found = spark.table(name).select(by_day.DAY, F.input_file_name().alias("file")).distinct().collect()
    return {day: {r.file for r in found if r[0] == day} for day in {r[0] for r in found}}


def test_only_days_that_lose_rows_change_and_a_restart_finishes(spark, tables, tmp_path, monkeypatch):
    names = by_day.store_tables(facts(tables), str(tmp_path / "tables"))
    before = {table: files(spark, name) for table, name in names.items()}
    run = RetentionRun(tables, AS_OF)
    point = by_day._point

    def stop_half_way(spark_, name, place, written, emptied):
        point(spark_, name, place, written[: len(written) // 2], [])
        raise KeyboardInterrupt

    monkeypatch.setattr(by_day, "_point", stop_half_way)
    with pytest.raises(KeyboardInterrupt):
        by_day.apply_by_day(tables, names, AS_OF, str(tmp_path / "run"))
    monkeypatch.setattr(by_day, "_point", point)
    report = {r.target: r for r in by_day.apply_by_day(tables, names, AS_OF, str(tmp_path / "run"), resume=True).collect()}
    for table, name in names.items():
        assert rows_of(spark.table(name).drop(by_day.DAY)) == rows_of(run.survivors(table))
        after = files(spark, name)
        same = sum(after.get(day) == old for day, old in before[table].items())
        assert (same, len(after) - same, len(before[table]) - len(after)) == tuple(report[table])[1:4]
        assert report[table].kept == spark.table(name).count()
    again = by_day.apply_by_day(tables, names, AS_OF, str(tmp_path / "again")).collect()
    assert all((r.rewritten, r.dropped, r.kept) == (0, 0, report[r.target].kept) for r in again)


def test_runs_with_arrivals_leave_what_one_run_leaves(spark, tables, tmp_path, monkeypatch):
    names = by_day.store_tables({name: df.where("false") for name, df in facts(tables).items()}, str(tmp_path / "tables"))
    first = datetime(2024, 7, 1, tzinfo=timezone.utc)
    calls, early = tables["v_xml_cdr"], F.col("insert_date") <= F.lit(first)
    arrivals = facts(tables) | {"v_xml_cdr": calls.where(early)}
    by_day.apply_arrivals(tables, names, arrivals, first, str(tmp_path / "1"))
    point = by_day._point

    def stop_after(*args):
        point(*args)
        raise KeyboardInterrupt

    late = {"v_xml_cdr": calls.where(~early)}
    monkeypatch.setattr(by_day, "_point", stop_after)
    with pytest.raises(KeyboardInterrupt):
        by_day.apply_arrivals(tables, names, late, AS_OF, str(tmp_path / "2"), str(tmp_path / "1"))
    monkeypatch.setattr(by_day, "_point", point)
    report = by_day.apply_arrivals(tables, names, late, AS_OF, str(tmp_path / "2"), str(tmp_path / "1"), resume=True)
    assert {r.target: r.arrived for r in report.collect()}["v_xml_cdr"] == late["v_xml_cdr"].count()
    run = RetentionRun(tables, AS_OF)
    for table, name in names.items():
        assert rows_of(spark.table(name).drop(by_day.DAY)) == rows_of(run.survivors(table))
