"""Data of tenants that no longer exist.

Policy runs reach a row through its tenant, so rows whose tenant was deleted
would stay for ever, and their files with them. This job removes the old ones.
"""

from __future__ import annotations

import posixpath
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lethe.functions.paths import join_path
from lethe.functions.time import as_instant
from lethe.operators.expiry import can_expire
from lethe.operators.files import DEFAULT_VOICEMAIL_ROOT, match_files, regular_files
from lethe.operators.sizing import join_side
from lethe.plans.apply import EXPIRED, write_kept
from lethe.plans.jobs import file_paths_of
from lethe.plans.run import union_all
from lethe.sources.sinks import write_manifest
from lethe.sources.tables import FACT_SPECS, MESSAGES, TENANT_KEY


def _message_files(messages: DataFrame, mailboxes: DataFrame, files: DataFrame, root: str) -> DataFrame:
    """Listed files of messages whose tenant name is lost: any one folder stands for it."""
    boxes = mailboxes.where(F.col("voicemail_id").isNotNull()).select("voicemail_uuid", "voicemail_id")
    # What follows the tenant's folder; the leading '/' keeps an empty number apart from no folder.
    wanted = messages.join(boxes, "voicemail_uuid").select(
        TENANT_KEY, F.concat(F.lit("/"), "voicemail_id").alias("dir"), F.col("voicemail_message_uuid").alias("token")
    ).distinct()
    below = F.substring(F.col("dir"), len(root) + 1, 1 << 30)
    tenant = F.substring_index(below, "/", 1)
    listed = (
        files.where(F.col("dir").startswith(root)).where((tenant != "") & (tenant != below))
        .withColumns({"folder": F.col("dir"), "dir": F.substr(below, F.length(tenant) + 1)})
    )
    found = match_files(wanted.select("dir", "token").distinct(), listed, ("folder", "size_bytes"))
    return found.join(wanted, ["dir", "token"]).select(TENANT_KEY, "host", F.col("folder").alias("dir"), "name", "size_bytes")


def purge_lost_tenants(
    tables: dict, out_dir: str, days: int = 90, as_of: datetime | str | None = None, root: str = DEFAULT_VOICEMAIL_ROOT,
    resume: bool = False,
) -> DataFrame:
    """Remove rows at least ``days`` days old whose tenant key no tenant row has:
    ``domain_uuid``, ``rows``, ``files``, ``bytes`` for each such key.

    ``out_dir/manifest`` lists the files to remove and is written first; each
    table's other rows follow at ``out_dir/<table>``. Rows without a tenant key or
    a time stay. Files go even if rows that stay name them. A table whose rows in are not
    those removed and those written raises ``BalanceError``. After a stop, the same call
    with ``resume`` keeps what was written completely and writes the rest; give it the
    ``as_of`` of the first call.
    """
    as_of = as_instant(as_of)
    known = join_side(tables["v_domains"].select(F.col(TENANT_KEY).alias("_known")).distinct())

    def lost(spec) -> DataFrame:
        old = tables[spec.table].where(can_expire(spec, as_of, days) & F.col(TENANT_KEY).isNotNull())
        return old.join(known, F.col(TENANT_KEY) == F.col("_known"), "left_anti")

    files = regular_files(tables["file_inventory"]).select("host", "dir", "name", "is_file", "is_link", "size_bytes")
    named = union_all([file_paths_of(lost(s), s).select(TENANT_KEY, "path") for s in FACT_SPECS if s.path_cols]).distinct()
    by_path = files.withColumn("path", join_path(F.col("dir"), F.col("name"))).join(named, "path")
    by_message = _message_files(lost(MESSAGES), tables["v_voicemails"], files, root)
    manifest = write_manifest(
        by_path.select(by_message.columns).unionByName(by_message).distinct(), posixpath.join(out_dir, "manifest"), resume
    )

    counted = union_all([lost(s).select(TENANT_KEY) for s in FACT_SPECS]).groupBy(TENANT_KEY).agg(F.count("*").alias("rows"))
    for spec in FACT_SPECS:
        gone = can_expire(spec, as_of, days) & F.col(TENANT_KEY).isNotNull() & F.col("_known").isNull()
        marked = tables[spec.table].join(known, F.col(TENANT_KEY) == F.col("_known"), "left")
        write_kept(marked.withColumn(EXPIRED, F.coalesce(gone, F.lit(False))).drop("_known"), spec.table, out_dir, resume)
    freed = manifest.groupBy(TENANT_KEY).agg(F.count("*").alias("files"), F.sum("size_bytes").alias("bytes"))
    return counted.join(freed, TENANT_KEY, "left").select(
        TENANT_KEY, "rows", *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("files", "bytes"))
    )
