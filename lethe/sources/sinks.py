"""Sinks: where a run's results are written, and the file-removal plan.

Order of application, so that a stop at any point can resume:

1. write the file manifest (the rows that name files are about to go);
2. write each fact table's survivors as a complete new table, never over
   its input, checking the row balance;
3. hand the manifest to the file remover.

A restart with ``resume=True`` keeps every output an earlier attempt
committed (the manifest first of all) and writes only what is missing.

This library never removes a file named by the data. :func:`removal_plan`
checks each manifest entry against the storage listing and says what the
remover would do (``would_delete``, ``missing`` or ``refused``); the remover
itself runs on the media hosts from the persisted manifest.

Scratch and output folders live under the shared folder Spark names in
``spark.checkpoint.dir``, never on a machine-local path.
"""

from __future__ import annotations

import os
import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


# Parts in which one host's files are numbered.
WORK_PARTS = 4096
DEFAULT_ROOTS = ("/var/lib/freeswitch", "/var/log/freeswitch")


class OverlappingTarget(ValueError):
    """A write target is the source, inside it, or contains it."""


class BalanceError(RuntimeError):
    """Rows in != rows expired + rows kept for a written table."""


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared scratch folder (``spark.checkpoint.dir``)."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        # Spark appends a folder of its own to the configured one.
        return posixpath.dirname(current.rstrip("/"))
    conf = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if conf:
        return conf
    raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder every executor can reach")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, not yet existing folder under the shared scratch folder."""
    return posixpath.join(shared_dir(spark).rstrip("/"), f"lethe-{label}-{uuid.uuid4().hex}")


def qualified(spark: SparkSession, location: str) -> str:
    """``location`` in full, decoded, with the default file system where it names none."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    default = hadoop.FileSystem.getDefaultUri(spark._jsc.hadoopConfiguration())
    return _full(hadoop.Path(location).makeQualified(default, hadoop.Path(os.path.abspath("."))))


def _full(path) -> str:
    uri = path.toUri()
    return f"{uri.getScheme()}://{uri.getAuthority() or ''}{uri.getPath()}"


def overlaps(spark: SparkSession, a: str, b: str) -> bool:
    """True when ``a`` and ``b`` are the same location or one holds the other."""
    a, b = (qualified(spark, x).rstrip("/") + "/" for x in (a, b))
    return a.startswith(b) or b.startswith(a)


def check_target(spark: SparkSession, target: str, sources) -> None:
    for src in sources:
        if overlaps(spark, target, src):
            raise OverlappingTarget(f"refusing to write {target}: it overlaps its source {src}")


def source_locations(df: DataFrame) -> list[str]:
    """Roots of the file tables that ``df`` reads: a folder, or the file of a
    table stored as one file. The list is as long as the number of tables."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    roots = set()
    for leaf in (leaves.apply(i) for i in range(leaves.size())):
        if leaf.getClass().getSimpleName() != "LogicalRelation":
            continue
        relation = leaf.relation()
        if relation.getClass().getSimpleName() == "HadoopFsRelation":
            paths = relation.location().rootPaths()
            roots.update(_full(paths.apply(i)) for i in range(paths.size()))
    return sorted(roots)


def _exists(spark: SparkSession, location: str) -> bool:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)


def committed(spark: SparkSession, location: str) -> bool:
    """True when a table at ``location`` was written completely (its commit
    marker ``_SUCCESS`` exists)."""
    return _exists(spark, posixpath.join(location.rstrip("/"), "_SUCCESS"))


def write_once(df: DataFrame, target: str, resume: bool = False, by: str | None = None) -> str:
    """Write ``df`` at ``target``, in folders by the column ``by`` if given, and return the place.

    With ``resume``, a table that an earlier attempt committed is kept
    instead. What an attempt left half-written is never touched: the next one
    writes beside it, at ``target-2`` and so on.
    """
    spark, place, number = df.sparkSession, target.rstrip("/"), 1
    while resume and _exists(spark, place) and not committed(spark, place):
        number += 1
        place = f"{target.rstrip('/')}-{number}"
    if not (resume and committed(spark, place)):
        # Rebalancing gives most folders one file and splits the largest.
        writer = df.hint("rebalance", by).write.partitionBy(by) if by else df.write
        writer.mode("errorifexists").parquet(place)
    return place


def _write_once(df: DataFrame, target: str, resume: bool) -> DataFrame:
    return df.sparkSession.read.parquet(write_once(df, target, resume))


def apply_purge(survivors: DataFrame, target: str, sources=None, resume: bool = False) -> DataFrame:
    """Write ``survivors`` as a complete new table at ``target`` and read it back.

    ``sources`` defaults to the tables ``survivors`` reads; a target equal to,
    inside or containing any of them is refused before anything is written.
    An existing target is never overwritten; with ``resume``, a target
    committed by an earlier, stopped attempt is kept and read back.
    """
    sources = source_locations(survivors) if sources is None else list(sources)
    check_target(survivors.sparkSession, target, sources)
    return _write_once(survivors, target, resume)


def write_manifest(manifest: DataFrame, target: str, resume: bool = False) -> DataFrame:
    """Persist a file manifest and return it read back from storage.

    With ``resume``, a manifest already committed at ``target`` by an earlier,
    stopped attempt is read back instead of computed again.
    """
    return _write_once(manifest, target, resume)


def removal_plan(manifest: DataFrame, files: DataFrame, roots=DEFAULT_ROOTS) -> DataFrame:
    """What the file remover would do with each manifest entry; removes nothing.

    ``manifest`` has ``family, host, path``; ``files`` is the storage listing.
    An entry is ``refused`` when its path is not under one of ``roots`` or
    has an empty, ``.`` or ``..`` segment; otherwise it is looked up on its
    host (every host when it has none): ``missing`` if no listed row has its
    folder and name, ``refused`` for a link or non-regular file, else
    ``would_delete``. One row per entry and host where found; a missing
    entry once, with a NULL host.
    """
    path = F.col("path")
    under_root = F.lit(False)
    for root in roots:
        under_root = under_root | path.startswith(root.rstrip("/") + "/")
    segments = F.split(F.substring(path, 2, 1 << 30), "/")
    bad_segment = F.exists(segments, lambda s: (s == "") | (s == ".") | (s == ".."))
    name = F.substring_index(path, "/", -1)
    entries = manifest.select(
        "family", F.col("host").alias("_want_host"), "path", F.coalesce(under_root & ~bad_segment, F.lit(False)).alias("_safe"),
        F.left(path, F.length(path) - F.length(name) - 1).alias("_dir"), name.alias("_name"),
    )
    listed = files.select("host", F.col("dir").alias("_l_dir"), F.col("name").alias("_l_name"), "is_file", "is_link")
    same_file = F.col("_safe") & (F.col("_l_dir") == F.col("_dir")) & (F.col("_l_name") == F.col("_name"))
    on_host = F.col("_want_host").isNull() | (F.col("host") == F.col("_want_host"))
    status = (
        F.when(~F.col("_safe"), "refused").when(F.col("host").isNull(), "missing")
        .when(F.col("is_file") & ~F.col("is_link"), "would_delete").otherwise("refused")
    )
    host = F.when(F.col("_safe"), F.col("host")).otherwise(F.col("_want_host"))
    return entries.join(listed, same_file & on_host, "left").select(
        "family", host.alias("host"), "path", status.alias("status")
    ).distinct()


def work_lists(plan: DataFrame, files_per_list: int) -> DataFrame:
    """``(host, path, list)`` for each file that ``plan`` (see :func:`removal_plan`) would delete.

    Lists are numbered from 1 on each host, and all but the last hold exactly
    ``files_per_list`` files. The same files always make the same lists. A host's files
    are numbered in parts by a hash of their path; only the sizes of the parts, a
    bounded number for each host, are added up in one place.
    """
    files = plan.where("status = 'would_delete'").select("host", "path").distinct()
    files = files.withColumn("part", F.pmod(F.xxhash64("path"), F.lit(WORK_PARTS)))
    before = Window.partitionBy("host").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = files.groupBy("host", "part").agg(F.count("*").alias("files"))
    offsets = sizes.select("host", "part", F.coalesce(F.sum("files").over(before), F.lit(0)).alias("offset"))
    within = F.row_number().over(Window.partitionBy("host", "part").orderBy("path"))
    place = F.col("offset") + within - 1
    number = (place - F.pmod(place, F.lit(files_per_list))) / files_per_list + 1
    return files.join(offsets, ["host", "part"]).select("host", "path", number.cast("bigint").alias("list"))


def write_work_lists(lists: DataFrame, target: str) -> DataFrame:
    """Store work lists, each in a folder ``host=<host>/list=<number>`` of its own, and read them back."""
    lists.repartition("host", "list").write.partitionBy("host", "list").parquet(target)
    return lists.sparkSession.read.schema(lists.schema).parquet(target).select(*lists.columns)
