"""Family jobs: manifests and purges for one retention scope.

Each job takes the loaded tables (a ``dict`` of DataFrames keyed by table
name) and a :class:`~lethe.operators.expiry.Retention`, and returns a lazy
DataFrame. Nothing here writes; :mod:`lethe.sources.sinks` applies results.

Families and their tables:

* calls     - ``v_call_recordings`` and ``v_xml_cdr``, files named by
  ``dir || '/' || name``;
* fax       - ``v_fax_files`` (one full path) and ``v_fax_logs`` (no file);
* voicemail - ``v_voicemail_messages``; files are found in the listing by
  mailbox folder and message id;
* logs      - rotated logs in the listing, by age alone, whatever the scope.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lethe.functions.paths import mailbox_dir
from lethe.operators.expiry import K_EPOCH, K_KEY, Retention, expired_rows, surviving_rows
from lethe.operators.files import DEFAULT_VOICEMAIL_ROOT, file_paths, match_files
from lethe.functions.time import cutoff_epoch_column
from lethe.sources.tables import CDR, FACTS, FAX_FILES, MESSAGES, RECORDINGS, FactSpec


def purge(tables: dict, spec: FactSpec, retention: Retention) -> DataFrame:
    """The table ``spec.table`` after its expired rows are deleted."""
    return surviving_rows(tables[spec.table], spec, retention)


def expired(tables: dict, spec: FactSpec, retention: Retention) -> DataFrame:
    return expired_rows(tables[spec.table], spec, retention)


def purge_recordings(tables, retention):
    return purge(tables, RECORDINGS, retention)


def purge_cdr(tables, retention):
    return purge(tables, CDR, retention)


def purge_fax_files(tables, retention):
    return purge(tables, FAX_FILES, retention)


def purge_fax_logs(tables, retention):
    return purge(tables, FACTS["v_fax_logs"], retention)


def purge_voicemail_messages(tables, retention):
    return purge(tables, MESSAGES, retention)


def file_paths_of(df: DataFrame, spec: FactSpec) -> DataFrame:
    """``df`` with a ``path`` column, keeping only rows whose path parts are present."""
    return file_paths(df, *spec.path_cols, keep=df.columns)


def expired_paths(tables: dict, spec: FactSpec, retention: Retention) -> DataFrame:
    """``path`` of every expiring row whose path parts are all present (repeats kept)."""
    return file_paths(expired(tables, spec, retention), *spec.path_cols)


def recording_manifest(tables: dict, retention: Retention) -> DataFrame:
    """Distinct paths of expiring call recordings."""
    return expired_paths(tables, RECORDINGS, retention).distinct()


def cdr_manifest(tables: dict, retention: Retention) -> DataFrame:
    """Distinct recording paths named by expiring call records."""
    return expired_paths(tables, CDR, retention).distinct()


def fax_manifest(tables: dict, retention: Retention) -> DataFrame:
    """Distinct stored fax paths of expiring fax rows (an empty path is kept)."""
    return expired_paths(tables, FAX_FILES, retention).distinct()


def calls_manifest(tables: dict, retention: Retention) -> DataFrame:
    """``(path, named_by)``: each distinct calls path and which table names it
    (``recording``, ``cdr`` or ``both``)."""
    rec = expired_paths(tables, RECORDINGS, retention).select("path", F.lit(1).alias("_r"), F.lit(0).alias("_c"))
    cdr = expired_paths(tables, CDR, retention).select("path", F.lit(0).alias("_r"), F.lit(1).alias("_c"))
    by_path = rec.unionByName(cdr).groupBy("path").agg(F.max("_r").alias("_r"), F.max("_c").alias("_c"))
    named_by = F.when((F.col("_r") == 1) & (F.col("_c") == 1), "both").when(F.col("_r") == 1, "recording").otherwise("cdr")
    return by_path.select("path", named_by.alias("named_by"))


def voicemail_patterns(tables: dict, retention: Retention, root: str = DEFAULT_VOICEMAIL_ROOT) -> DataFrame:
    """``(dir, token)`` for each expiring message with a numbered mailbox.

    The folder comes from each in-scope tenant row of the message's own key
    whose period expires the message (``root || name || '/' || number``,
    NULL for a NULL name); the token is the message id. The mailbox's own
    tenant key is ignored.
    """
    rows = retention.tenant_rows().select(
        F.col("domain_uuid").alias(K_KEY),
        "domain_name",
        cutoff_epoch_column(retention.as_of, F.col("days")).alias(K_EPOCH),
    )
    messages = tables[MESSAGES.table].where(retention.bound(MESSAGES))
    hits = messages.join(
        retention.join_side(rows),
        (F.col("domain_uuid") == F.col(K_KEY)) & (F.col("created_epoch") <= F.col(K_EPOCH)),
    ).select("voicemail_message_uuid", "voicemail_uuid", "domain_name")
    boxes = tables["v_voicemails"].where(F.col("voicemail_id").isNotNull()).select("voicemail_uuid", "voicemail_id")
    return (
        hits.join(boxes, "voicemail_uuid")
        .select(
            mailbox_dir(root, F.col("domain_name"), F.col("voicemail_id")).alias("dir"),
            F.col("voicemail_message_uuid").alias("token"),
        )
        .distinct()
    )


def voicemail_matches(tables: dict, retention: Retention, root: str = DEFAULT_VOICEMAIL_ROOT) -> DataFrame:
    """Every (pattern, listed file) pairing of expiring messages."""
    patterns = voicemail_patterns(tables, retention, root)
    return match_files(patterns, tables["file_inventory"])


def voicemail_manifest(tables: dict, retention: Retention, root: str = DEFAULT_VOICEMAIL_ROOT) -> DataFrame:
    """Distinct listed files ``(host, dir, name)`` of expiring messages."""
    return voicemail_matches(tables, retention, root).select("host", "dir", "name").distinct()
