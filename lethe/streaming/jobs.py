"""Retention over tables that arrive as streams.

Call records, voicemail messages and storage listings keep arriving while
retention runs. These jobs read them with Structured Streaming (file source,
in stored order) and keep the retention result up to date; ``as_of`` is a
fixed parameter, never the processing clock. The per-tenant cutoffs are a
static DataFrame joined to each micro-batch (stream-static joins keep no
state).

Every job writes to a sink that a restart neither duplicates nor loses:

* the Parquet file sink with a checkpoint commits each micro-batch exactly
  once (manifests, survivors, late arrivals);
* counts are written per micro-batch as partial aggregates into a folder
  named by the batch id, overwritten if the batch is replayed, and summed
  when read.

Only the de-duplicated manifests keep state (the set of paths already
emitted); a large deployment should use the RocksDB state store provider.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lethe.functions.time import MICROS_PER_DAY
from lethe.operators.expiry import K_DAYS, K_KEY, Retention, expired_rows, surviving_rows
from lethe.operators.files import DEFAULT_LOG_DIR, DEFAULT_LOG_GLOB, files_named, files_older_than
from lethe.functions.time import instant_minus_days
from lethe.sources.tables import CDR, MESSAGES, conform, table_path


def stream_table(spark: SparkSession, source: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """Read ``source/<name>.parquet`` (a file or a folder of files) as a stream.

    The schema is that of the files stored so far, checked as for a batch read:
    extra columns stay, and a missing one fails at once.
    """
    path = table_path(source, name)
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    local = path[len("file:"):] if path.startswith("file:") else path
    if os.path.isfile(local):
        # A table stored as one file: stream its folder, filtered to that file.
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    return conform(reader.parquet(path), name)


def _start_files(df: DataFrame, sink: str, checkpoint: str, name: str) -> StreamingQuery:
    return (
        df.writeStream.format("parquet")
        .outputMode("append")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .queryName(name)
        .trigger(availableNow=True)
        .start()
    )


def finish(query: StreamingQuery) -> None:
    """Wait until the stream has consumed everything available, then stop."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query {query.name} failed: {error}")


def cdr_manifest_stream(calls: DataFrame, retention: Retention) -> DataFrame:
    """Distinct recording paths of expiring call records, as a stream.

    A replayed record adds nothing; a late record adds its path when it arrives.
    """
    exp = expired_rows(calls, CDR, retention)
    return (
        exp.where(F.col("record_path").isNotNull() & F.col("record_name").isNotNull())
        .select(F.concat(F.col("record_path"), F.lit("/"), F.col("record_name")).alias("path"))
        .dropDuplicates(["path"])
    )


def run_cdr_manifest(calls: DataFrame, retention: Retention, sink: str, checkpoint: str) -> DataFrame:
    finish(_start_files(cdr_manifest_stream(calls, retention), sink, checkpoint, "cdr_manifest"))
    return calls.sparkSession.read.parquet(sink)


def run_expired_by_tenant(calls: DataFrame, retention: Retention, sink: str, checkpoint: str) -> DataFrame:
    """Running count of expiring call records per tenant key.

    Each micro-batch writes its partial counts to ``sink/batch=<id>``
    (overwritten on replay); the running total is their sum.
    """
    exp = expired_rows(calls, CDR, retention)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (batch.groupBy("domain_uuid").agg(F.count(F.lit(1)).alias("expired"))
         .write.mode("overwrite").parquet(os.path.join(sink, f"batch={batch_id}")))

    query = (
        exp.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .queryName("expired_by_tenant")
        .trigger(availableNow=True)
        .start()
    )
    finish(query)
    return expired_by_tenant_total(calls.sparkSession, sink)


def expired_by_tenant_total(spark: SparkSession, sink: str) -> DataFrame:
    """Sum of the partial counts written so far."""
    parts = spark.read.schema("domain_uuid string, expired bigint, batch bigint").parquet(sink)
    return parts.groupBy("domain_uuid").agg(F.sum("expired").cast("bigint").alias("expired"))


def run_purge_messages(messages: DataFrame, retention: Retention, sink: str, checkpoint: str) -> DataFrame:
    """Voicemail messages that survive, appended to a file sink as they arrive."""
    kept = surviving_rows(messages, MESSAGES, retention)
    finish(_start_files(kept, sink, checkpoint, "purge_messages"))
    return messages.sparkSession.read.parquet(sink)


def log_manifest_stream(files: DataFrame, days: int | None, as_of, folder: str = DEFAULT_LOG_DIR,
                        pattern: str = DEFAULT_LOG_GLOB) -> DataFrame:
    cols = ["host", "dir", "name", "size_bytes", "mtime"]
    if days is None:
        return files.select(*cols).where(F.lit(False))
    old = files_older_than(files_named(files, folder, pattern), days, as_of)
    return old.select(*cols).dropDuplicates(["host", "dir", "name"])


def run_log_manifest(files: DataFrame, days: int | None, as_of, sink: str, checkpoint: str) -> DataFrame:
    finish(_start_files(log_manifest_stream(files, days, as_of), sink, checkpoint, "log_manifest"))
    return files.sparkSession.read.parquet(sink)


def late_arrivals_stream(calls: DataFrame, retention: Retention) -> DataFrame:
    """Call records already past their tenant's cutoff when they were stored.

    Each row is judged at its own ``insert_date`` rather than at ``as_of``.
    """
    keys = retention.keys().select(K_KEY, K_DAYS)
    stored_cutoff = instant_minus_days(F.col("insert_date"), F.col(K_DAYS))
    late = F.floor((F.unix_micros(F.col("insert_date")) - F.unix_micros(F.col("start_stamp"))) / F.lit(MICROS_PER_DAY))
    return (
        calls.join(keys, F.col("domain_uuid") == F.col(K_KEY))
        .where(F.col("start_stamp") <= stored_cutoff)
        .select("xml_cdr_uuid", "domain_uuid", "start_stamp", "insert_date", late.cast("bigint").alias("days_late"))
    )


def run_late_arrivals(calls: DataFrame, retention: Retention, sink: str, checkpoint: str) -> DataFrame:
    finish(_start_files(late_arrivals_stream(calls, retention), sink, checkpoint, "late_arrivals"))
    return calls.sparkSession.read.parquet(sink)
