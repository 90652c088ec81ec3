"""The retention inputs: declared schemas, fact-table specs and loading.

Each fact table is described by a :class:`FactSpec` (tenant key, time column,
whether the time is an instant or epoch seconds, and the columns that name a
file), so every purge, manifest and report shares one implementation and a
user can describe tables of their own.

Tables are read with ``spark.read.parquet``. Every declared column must exist
with its declared type; extra columns pass through unchanged. Times stored
without a zone (``timestamp_ntz``) are read as UTC instants.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TENANT_KEY = "domain_uuid"

# Declared columns of the nine retention inputs, as DDL.
DECLARED = {
    "v_domains": "domain_uuid string, domain_name string, domain_enabled boolean, domain_description string",
    "v_xml_cdr": (
        "xml_cdr_uuid string, domain_uuid string, direction string, caller_id_name string, "
        "caller_id_number string, destination_number string, start_stamp timestamp, "
        "answer_stamp timestamp, end_stamp timestamp, duration bigint, billsec bigint, "
        "hangup_cause string, record_path string, record_name string, insert_date timestamp"
    ),
    "v_call_recordings": (
        "call_recording_uuid string, domain_uuid string, call_recording_name string, "
        "call_recording_path string, call_recording_length int, call_recording_date timestamp, "
        "call_recording_description string"
    ),
    "v_fax_files": (
        "fax_file_uuid string, domain_uuid string, fax_mode string, fax_destination string, "
        "fax_file_type string, fax_file_path string, fax_caller_id_name string, "
        "fax_caller_id_number string, fax_date timestamp, fax_epoch bigint"
    ),
    "v_fax_logs": (
        "fax_log_uuid string, domain_uuid string, fax_uuid string, fax_success string, "
        "fax_result_code int, fax_result_text string, fax_ecm_used string, "
        "fax_document_transferred_pages int, fax_date timestamp, fax_epoch bigint"
    ),
    "v_voicemails": (
        "voicemail_uuid string, domain_uuid string, voicemail_id string, voicemail_mail_to string, "
        "voicemail_enabled boolean, voicemail_description string"
    ),
    "v_voicemail_messages": (
        "voicemail_message_uuid string, domain_uuid string, voicemail_uuid string, "
        "created_epoch bigint, read_epoch bigint, caller_id_name string, caller_id_number string, "
        "message_length int, message_status string, message_transcription string"
    ),
    "file_inventory": (
        "host string, dir string, name string, is_file boolean, is_link boolean, "
        "size_bytes bigint, mtime timestamp"
    ),
    "policy_tiers": "rule_id bigint, days string, domains string, excluded string, enabled boolean",
}

TABLE_NAMES = tuple(DECLARED)


@dataclass(frozen=True)
class FactSpec:
    """How retention reads one fact table."""

    table: str
    time_col: str
    epoch: bool = False  # time is epoch seconds rather than an instant
    path_cols: tuple[str, ...] = field(default_factory=tuple)  # (dir, name) or (full path,)
    family: str = ""
    tenant_col: str = TENANT_KEY


RECORDINGS = FactSpec(
    "v_call_recordings", "call_recording_date",
    path_cols=("call_recording_path", "call_recording_name"), family="calls",
)
CDR = FactSpec("v_xml_cdr", "start_stamp", path_cols=("record_path", "record_name"), family="calls")
FAX_FILES = FactSpec("v_fax_files", "fax_date", path_cols=("fax_file_path",), family="fax")
FAX_LOGS = FactSpec("v_fax_logs", "fax_date", family="fax")
MESSAGES = FactSpec("v_voicemail_messages", "created_epoch", epoch=True, family="voicemail")

FACT_SPECS = (RECORDINGS, CDR, FAX_FILES, FAX_LOGS, MESSAGES)
FACTS = {spec.table: spec for spec in FACT_SPECS}


class SchemaMismatch(ValueError):
    """A table lacks a declared column or holds it with another type."""


def declared_schema(name: str) -> T.StructType:
    return T.StructType.fromDDL(DECLARED[name])


def table_path(source: str, name: str) -> str:
    return os.path.join(source, f"{name}.parquet")


def conform(df: DataFrame, name: str) -> DataFrame:
    """Check ``df`` against the declared columns of ``name``.

    Zone-less times become UTC instants; any other type difference fails.
    Extra columns are kept as they are.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    fixed = []
    problems = []
    for want in declared_schema(name).fields:
        have = actual.get(want.name)
        if have is None:
            problems.append(f"missing column {want.name}")
        elif have == want.dataType:
            continue
        elif isinstance(want.dataType, T.TimestampType) and isinstance(have, T.TimestampNTZType):
            fixed.append(want.name)
        else:
            problems.append(f"{want.name} is {have.simpleString()}, not {want.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    if not fixed:
        return df
    zone = df.sparkSession.conf.get("spark.sql.session.timeZone")
    return df.withColumns(
        {c: F.convert_timezone(F.lit("UTC"), F.lit(zone), F.col(c)).cast("timestamp") for c in fixed}
    )


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read one retention input from ``source/<name>.parquet`` and check it."""
    return conform(spark.read.parquet(table_path(source, name)), name)


def load_tables(spark: SparkSession, source: str, names=TABLE_NAMES) -> dict[str, DataFrame]:
    """Read the retention inputs (lazily); a schema problem fails at once.

    Reading a Parquet schema is a small Spark job per table; the tables are
    opened from a thread pool so those jobs run side by side.
    """
    names = list(names)
    with ThreadPoolExecutor(max_workers=max(1, min(len(names), 8))) as pool:
        frames = list(pool.map(lambda name: read_table(spark, source, name), names))
    return dict(zip(names, frames))


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: rows read (repeats included) and columns read."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table"), "rows", F.lit(len(df.columns)).alias("columns")
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
