"""Retention on catalog tables that are partitioned by UTC day.

Rewriting a whole table to remove one day's worth of rows does not scale, so a run
first counts, for each day, how many rows it has and loses. A day that loses none keeps
its files; one that loses all leaves the table; only the others are written anew, next
to the old files, and the catalog is then pointed at the new ones, day by day. Old
files stay until whoever owns the storage removes them.

Everything that a change needs is stored before the catalog is touched: the file
manifest, the count of each day and the new rows. After a stop, a restart with
``resume=True`` goes on from what is stored, so no row is lost or repeated.
"""

from __future__ import annotations

import posixpath
import uuid
from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lethe.functions.time import utc_day
from lethe.operators.expiry import K_CUTOFF, K_KEY, event_day, surviving_rows, with_expiry_flag
from lethe.plans.run import RetentionRun
from lethe.sources.sinks import BalanceError, write_manifest, write_once
from lethe.sources.tables import FACTS, FactSpec

DAY = "utc_day"


def _quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _partition(day: date | None) -> str:
    return f"PARTITION ({DAY} = {'null' if day is None else _quoted(str(day))})"


def _folder(place: str, day: date | None) -> str:
    return posixpath.join(place, f"{DAY}={'__HIVE_DEFAULT_PARTITION__' if day is None else day}")


def _on(days: list[date | None]) -> Column:
    """True for rows of the given days; scans read no others."""
    listed = F.col(DAY).isin([d for d in days if d is not None])
    return listed | F.col(DAY).isNull() if None in days else listed


def store_by_day(df: DataFrame, spec: FactSpec, name: str, location: str) -> None:
    """Store a fact table at ``location`` and enter it in the catalog as ``name``.

    Its partition column ``utc_day`` is the day of each row's time; rows without one share a partition.
    """
    if DAY in df.columns:
        raise ValueError(f"{spec.table} already has a column {DAY}")
    dated = df.withColumn(DAY, event_day(spec))
    place = write_once(dated, location, by=DAY)
    columns = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in dated.schema)
    spark = df.sparkSession
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet PARTITIONED BY ({DAY}) LOCATION {_quoted(place)}")
    spark.sql(f"MSCK REPAIR TABLE {name}")


def store_tables(tables: dict[str, DataFrame], location: str) -> dict[str, str]:
    """:func:`store_by_day` for several fact tables, under new names in the current database."""
    names = {table: f"{table}_{uuid.uuid4().hex}" for table in tables}
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        list(pool.map(lambda t: store_by_day(tables[t], FACTS[t], names[t], f"{location}/{t}"), tables))
    return names


def _point(spark: SparkSession, name: str, place: str, written: list[date | None], emptied: list[date | None]) -> None:
    """Make the table read ``written`` days from ``place`` and no longer have ``emptied`` ones.

    Each day changes at once, and doing it again changes nothing.
    """
    if written:
        known = {r[0] for r in spark.sql(f"SHOW PARTITIONS {name}").collect()}
        old = [d for d in written if posixpath.basename(_folder("", d)) in known]
        new = " ".join(f"{_partition(d)} LOCATION {_quoted(_folder(place, d))}" for d in written if d not in old)
        if new:
            spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {new}")
        for day in old:
            spark.sql(f"ALTER TABLE {name} {_partition(day)} SET LOCATION {_quoted(_folder(place, day))}")
    if emptied:
        spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {', '.join(map(_partition, emptied))}")
    spark.catalog.refreshTable(name)


def purge_days(
    run: RetentionRun, spec: FactSpec, name: str, rows: DataFrame, out_dir: str, resume: bool = False
) -> list:
    """Remove expired rows from the catalog table ``name``; returns one row for each day
    looked at: ``utc_day, rows, expired, arrived``.

    ``rows`` holds the whole content of the days to look at, ``arrived`` true for rows
    that the table does not have yet.
    """
    spark = rows.sparkSession
    counted = with_expiry_flag(rows, spec, run.retention).groupBy(DAY).agg(
        F.count("*").alias("rows"), F.count_if("expired").alias("expired"), F.count_if("arrived").alias("arrived")
    )
    # As many rows as there are days in the calendar of the table.
    days = spark.read.parquet(write_once(counted.coalesce(1), f"{out_dir}/days", resume)).collect()
    changed = [d for d in days if d.expired or d.arrived]
    written = [d[DAY] for d in changed if d.rows > d.expired]
    emptied = [d[DAY] for d in changed if d.rows == d.expired]
    place = ""
    if written:
        kept = surviving_rows(rows.where(_on(written)), spec, run.retention).drop("arrived")
        place = write_once(kept, f"{out_dir}/rows", resume, by=DAY)
        stored = spark.read.schema(kept.schema).parquet(place).count()
        if stored != sum(d.rows - d.expired for d in changed):
            raise BalanceError(f"{name}: {stored} rows written for days that keep {sum(d.rows - d.expired for d in changed)}")
    _point(spark, name, place, written, emptied)
    return days


def apply_by_day(tables: dict, names: dict[str, str], as_of, out_dir: str, resume: bool = False) -> DataFrame:
    """Apply a policy run to catalog tables: ``target, untouched, rewritten, dropped, kept``.

    ``names`` maps each fact table to its name in the catalog, where it is partitioned
    as :func:`store_by_day` does; ``tables`` has the other inputs. The first three
    columns count days that held rows, ``kept`` the rows that the table holds afterwards.
    """
    spark = tables["v_domains"].sparkSession
    stored = {table: spark.table(name) for table, name in names.items()}
    run = RetentionRun({**tables, **stored}, as_of)
    run.retention.keys()
    write_manifest(run.file_manifest(), f"{out_dir}/manifest", resume=resume)

    def purge(table: str) -> tuple:
        rows = stored[table].withColumn("arrived", F.lit(False))
        days = purge_days(run, FACTS[table], names[table], rows, f"{out_dir}/{table}", resume)
        dropped = sum(d.rows == d.expired for d in days)
        untouched = sum(not d.expired for d in days)
        return table, untouched, len(days) - untouched - dropped, dropped, sum(d.rows - d.expired for d in days)

    with ThreadPoolExecutor(max_workers=len(names)) as pool:
        found = list(pool.map(purge, names))
    return spark.createDataFrame(found, "target string, untouched bigint, rewritten bigint, dropped bigint, kept bigint")


def _newly_due(run: RetentionRun, before: DataFrame | None) -> Column:
    """True for days with rows that came due since each tenant's stored cutoff; a tenant
    without one has all its days up to the cutoff."""
    keys = run.retention.keys().select(K_KEY, utc_day(F.col(K_CUTOFF)).alias("until"))
    if before is None:
        keys = keys.withColumn("since", F.lit(None).cast("date"))
    else:
        keys = keys.join(before.select(F.col("domain_uuid").alias(K_KEY), utc_day(F.col("cutoff")).alias("since")), K_KEY, "left")
    due = F.lit(False)
    # One row for each pair of periods in use.
    for since, until in map(tuple, keys.select("since", "until").distinct().collect()):
        due |= (F.col(DAY) <= until) & (F.lit(True) if since is None else F.col(DAY) >= since)
    return due


def apply_arrivals(
    tables: dict, names: dict[str, str], arrivals: dict[str, DataFrame], as_of, out_dir: str, before: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """One run over catalog tables to which rows are still added: ``target, arrived, expired``.

    ``arrivals`` maps fact tables to rows that came since the last run. Only they are
    judged, and the stored days in which rows came due since the cutoffs that the last
    run left in its folder ``before``. Arrivals that have expired are never stored.
    The file manifest and this run's cutoffs are in ``out_dir``.
    """
    spark = tables["v_domains"].sparkSession
    base = RetentionRun(tables, as_of)
    due = _newly_due(base, None if before is None else spark.read.parquet(f"{before}/cutoffs"))

    def judged(table: str) -> DataFrame:
        stored = spark.table(names[table])
        if table not in arrivals:
            return stored.where(due).withColumn("arrived", F.lit(False))
        new = arrivals[table].withColumn(DAY, event_day(FACTS[table]))
        # Calendar days: their number is bounded.
        days = [r[0] for r in new.select(DAY).distinct().collect()]
        return stored.where(due | _on(days)).withColumn("arrived", F.lit(False)).unionByName(new.withColumn("arrived", F.lit(True)))

    with ThreadPoolExecutor(max_workers=len(names)) as pool:
        rows = dict(zip(names, pool.map(judged, names), strict=True))
        run = RetentionRun({**tables, **rows}, as_of, retention=base.retention, log_days=base.log_days)
        write_manifest(run.file_manifest(), f"{out_dir}/manifest", resume=resume)
        found = list(pool.map(lambda t: purge_days(run, FACTS[t], names[t], rows[t], f"{out_dir}/{t}", resume), names))
    cutoffs = base.retention.keys().select(F.col(K_KEY).alias("domain_uuid"), F.col(K_CUTOFF).alias("cutoff"))
    write_once(cutoffs, f"{out_dir}/cutoffs", resume)
    counts = [(t, sum(d.arrived for d in days), sum(d.expired for d in days)) for t, days in zip(names, found, strict=True)]
    return spark.createDataFrame(counts, "target string, arrived bigint, expired bigint")


def run_history(runs: list[tuple[date, DataFrame]]) -> DataFrame:
    """``run_date, target, arrived, expired, kept`` from the reports of consecutive runs."""
    kept: dict[str, int] = {}
    rows = []
    for day, report in runs:
        for r in report.collect():
            kept[r.target] = kept.get(r.target, 0) + r.arrived - r.expired
            rows.append((day, r.target, r.arrived, r.expired, kept[r.target]))
    schema = "run_date date, target string, arrived bigint, expired bigint, kept bigint"
    return runs[0][1].sparkSession.createDataFrame(rows, schema)
