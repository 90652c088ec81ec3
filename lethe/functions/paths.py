"""Column expressions for file paths and shell-style name patterns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def join_path(folder: Column, name: Column) -> Column:
    """``folder || '/' || name``, byte for byte; NULL when either part is NULL.

    ``concat`` is used on purpose: ``concat_ws`` would skip a NULL part and
    invent a path that no row names.
    """
    return F.concat(folder, F.lit("/"), name)


def glob_to_like(pattern: str) -> str:
    """Translate a shell glob (``*`` any text, ``?`` one character, the rest
    literal) into a SQL LIKE pattern with ``\\`` as the escape character."""
    out = []
    for ch in pattern:
        if ch == "*":
            out.append("%")
        elif ch == "?":
            out.append("_")
        elif ch in "%_\\":
            out.append("\\" + ch)
        else:
            out.append(ch)
    return "".join(out)


def glob_match(name: Column, pattern: str) -> Column:
    """True when the whole of ``name`` matches the shell glob ``pattern``."""
    return name.like(glob_to_like(pattern))


def mailbox_dir(root: str, tenant_name: Column, mailbox_id: Column) -> Column:
    """Folder of a mailbox: ``root || tenant name || '/' || mailbox number``."""
    return F.concat(F.lit(root), tenant_name, F.lit("/"), mailbox_id)


def substrings_of_lengths(text: Column, lengths: list[int]) -> Column:
    """Array of every substring of ``text`` whose length is in ``lengths``.

    A name of n characters yields at most n - L + 1 entries per length L,
    so the array stays small for file names.
    """
    def cut(length: int):
        return lambda i: F.substring(text, i, length)

    parts = []
    for length in sorted(set(lengths)):
        if length <= 0:
            continue
        n = F.length(text) - F.lit(length) + F.lit(1)
        parts.append(
            F.when(n >= 1, F.transform(F.sequence(F.lit(1), n), cut(length)))
            .otherwise(F.array().cast("array<string>"))
        )
    if not parts:
        return F.array().cast("array<string>")
    return F.flatten(F.array(*parts)) if len(parts) > 1 else parts[0]
