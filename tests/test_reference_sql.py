"""Every job with reference SQL returns exactly what the SQL states.

Run over the smallest tables and over the copy with nulls, repeated rows and
repeated keys. Rows are compared as multisets.
"""

from __future__ import annotations

import pytest

from lethe import runs
from lethe.reference_sql import reference_sql

from conftest import data_dir, duck_for, normalize, rows_of

# Query names whose job function is named differently in lethe.runs.
JOB_NAMES = {"load_tables": "load_tables_report"}

SQL = reference_sql()


def job(name):
    return getattr(runs, JOB_NAMES.get(name, name))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, name, folder):
    source = data_dir(folder)
    expected = normalize(duck_for(source).sql(SQL[name]).to_arrow_table())
    got = rows_of(job(name)(spark, source))
    assert got == expected


def test_every_reference_has_a_job():
    for name in SQL:
        assert callable(job(name)), name
