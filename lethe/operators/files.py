"""File-side operators: paths named by rows, listings filtered by folder,
name and age, and the voicemail pattern match.

The storage listing is a DataFrame ``(host, dir, name, is_file, is_link,
size_bytes, mtime)``; only regular files that are not links are ever
candidates for removal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lethe.functions.paths import glob_match, join_path, mailbox_dir, substrings_of_lengths
from lethe.functions.time import as_instant, cutoff_literal
from lethe.operators.sizing import broadcast_if_small, join_side, materialize


DEFAULT_VOICEMAIL_ROOT = "/var/lib/freeswitch/storage/voicemail/default/"
DEFAULT_LOG_DIR = "/var/log/freeswitch"
DEFAULT_LOG_GLOB = "freeswitch.log.*"


def regular_files(files: DataFrame) -> DataFrame:
    return files.where(F.col("is_file") & ~F.col("is_link"))


def file_paths(df: DataFrame, *part_cols: str, keep=()) -> DataFrame:
    """``path`` for each row whose path parts are all non-NULL.

    Two parts are joined with '/'; one part is taken as the full path. Empty
    strings count as present, so ``('', 'x.wav')`` gives ``'/x.wav'``.
    """
    present = F.lit(True)
    for c in part_cols:
        present = present & F.col(c).isNotNull()
    path = join_path(F.col(part_cols[0]), F.col(part_cols[1])) if len(part_cols) == 2 else F.col(part_cols[0])
    return df.where(present).select(*keep, path.alias("path"))


def mailbox_dirs(mailboxes: DataFrame, domains: DataFrame, root: str = DEFAULT_VOICEMAIL_ROOT) -> DataFrame:
    """Folder of each numbered mailbox under each tenant row with its key.

    A NULL tenant name gives a NULL folder; a key on two tenant rows gives two.
    """
    tenants = broadcast_if_small(domains.select("domain_uuid", "domain_name"))
    return (
        mailboxes.where(F.col("voicemail_id").isNotNull())
        .select("voicemail_uuid", "domain_uuid", "voicemail_id")
        .join(tenants, "domain_uuid")
        .select("voicemail_uuid", "domain_uuid", mailbox_dir(root, F.col("domain_name"), F.col("voicemail_id")).alias("dir"))
    )


def files_named(files: DataFrame, folder: str = DEFAULT_LOG_DIR, pattern: str = DEFAULT_LOG_GLOB) -> DataFrame:
    """Regular files directly in ``folder`` whose whole name matches ``pattern``."""
    return regular_files(files).where((F.col("dir") == folder) & glob_match(F.col("name"), pattern))


def files_older_than(files: DataFrame, days: int, as_of=None) -> DataFrame:
    """Regular files at least ``days`` whole 24-hour days old at ``as_of``."""
    return regular_files(files).where(F.col("mtime") <= cutoff_literal(as_instant(as_of), days))


def log_manifest(files: DataFrame, days: int | None, as_of=None, folder: str = DEFAULT_LOG_DIR,
                 pattern: str = DEFAULT_LOG_GLOB, distinct: bool = True) -> DataFrame:
    """Rotated logs old enough to remove, on every host; no tenant scope.

    ``days=None`` (no rule in force) selects nothing. ``distinct=False``
    leaves de-duplication to a caller that de-duplicates anyway.
    """
    cols = ["host", "dir", "name", "size_bytes", "mtime"]
    if days is None:
        return files.select(*cols).where(F.lit(False))
    old = files_older_than(files_named(files, folder, pattern), days, as_of).select(*cols)
    return old.dropDuplicates(["host", "dir", "name"]) if distinct else old


def token_lengths(tokens: DataFrame, column: str = "token") -> list[int]:
    """Distinct lengths of the tokens, a handful of small integers."""
    rows = tokens.select(F.length(column).alias("n")).where(F.col("n") > 0).distinct().collect()
    return sorted(r["n"] for r in rows)


def match_files(patterns: DataFrame, files: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every pairing of a ``(dir, token)`` pattern with a listed file it matches.

    A file matches when it sits directly in ``dir``, is a regular file, is not
    hidden (no leading '.') and its name contains ``token``. Patterns with a
    NULL or empty ``dir`` or ``token`` match nothing.

    Rather than comparing every file of a folder with every token of that
    folder (quadratic in a large mailbox), each candidate file emits the
    substrings of its name at the token lengths in use, and the match becomes
    an equi-join on ``(dir, token)``: exact, and linear in names x lengths.
    The patterns are written once, for the three steps that read them. ``keep``
    names more columns of ``files`` to return.
    """
    pats = materialize(patterns.where(
        F.col("dir").isNotNull() & (F.col("dir") != "") & F.col("token").isNotNull() & (F.col("token") != "")
    ).select("dir", "token"))
    lengths = token_lengths(pats)
    if not lengths:
        none = files.where(F.lit(False))
        return none.select("dir", F.lit(None).cast("string").alias("token"), "host", "name", *keep)
    folders = join_side(pats.select("dir").distinct())
    candidates = (
        regular_files(files)
        .where(~F.col("name").startswith("."))
        .select("host", "dir", "name", *keep)
        .join(folders, "dir", "left_semi")
        .select(
            "host", "dir", "name", *keep,
            F.explode(F.array_distinct(substrings_of_lengths(F.col("name"), lengths))).alias("token"),
        )
    )
    return pats.join(candidates, ["dir", "token"]).select("dir", "token", "host", "name", *keep)
