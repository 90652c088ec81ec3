"""Text rules for raw retention rules as people type them.

White space is space, tab, carriage return, form feed and vertical tab. A
newline is not white space: rule values are single-line, so a newline makes a
value invalid. The patterns are Java regular expressions anchored with ``\\z``
because ``$`` would also match before a final newline.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that count as white space around rule values.
WS = "[ \\t\\r\\f\\x0B]"

# A tenant name: ASCII letters, digits, '-' and '.'.
NAME = "[A-Za-z0-9.-]+"

DAYS_RE = f"^{WS}*[0-9]+{WS}*\\z"
LISTED_NAME_RE = f"^{WS}*{NAME}{WS}*\\z"
ALL_KEYWORD_RE = f"^{WS}*all{WS}*\\z"


def strip_ws(value: Column) -> Column:
    """Remove leading and trailing white space (``trim`` only removes blanks)."""
    return F.regexp_replace(value, f"^{WS}+|{WS}+\\z", "")


def split_names(value: Column) -> Column:
    """Split a syntactically valid name list into trimmed names, in order."""
    return F.transform(F.split(value, ","), strip_ws)


def is_days(value: Column) -> Column:
    return value.rlike(DAYS_RE)


def is_name_list(value: Column) -> Column:
    """True for names separated by commas. Each is checked alone: one pattern for
    the whole list would recurse once for every name."""
    return F.forall(F.split(value, ","), lambda name: name.rlike(LISTED_NAME_RE))


def is_all_keyword(value: Column) -> Column:
    return value.rlike(ALL_KEYWORD_RE)
