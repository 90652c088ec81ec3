"""Shared fixtures: one local Spark session, the test tables and DuckDB.

The folder holding ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd`` comes from
the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import math
import os

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from lethe.sources.tables import TABLE_NAMES


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .appName("lethe-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session


def duck_for(folder: str):
    import duckdb

    con = duckdb.connect()
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def normalize(table: pa.Table) -> list[tuple]:
    """Rows of an Arrow table as comparable tuples, sorted (a multiset)."""
    columns = []
    for i, field in enumerate(table.schema):
        col = table.column(i)
        if pa.types.is_timestamp(field.type):
            col = col.cast(pa.timestamp("us", tz="UTC")).cast(pa.int64())
        elif pa.types.is_date(field.type):
            col = col.cast(pa.int32())
        columns.append(col.to_pylist())

    def fix(v):
        if isinstance(v, list):
            return tuple(v)
        if isinstance(v, float) and not math.isnan(v):
            return round(v, 6)
        return v

    rows = [tuple(fix(v) for v in row) for row in zip(*columns)] if columns else []
    return sorted(rows, key=lambda r: tuple((v is None, str(v)) for v in r))


def rows_of(df) -> list[tuple]:
    return normalize(df.toArrow())
