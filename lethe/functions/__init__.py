"""Column expressions shared by the operators: time cutoffs, paths, globs, rule text."""

from lethe.functions.paths import glob_match, glob_to_like, join_path, mailbox_dir
from lethe.functions.time import (
    DEFAULT_AS_OF,
    as_instant,
    cutoff_column,
    cutoff_epoch_column,
    cutoff_epoch_literal,
    cutoff_literal,
    utc_day,
)

__all__ = [
    "DEFAULT_AS_OF",
    "as_instant",
    "cutoff_column",
    "cutoff_epoch_column",
    "cutoff_epoch_literal",
    "cutoff_literal",
    "glob_match",
    "glob_to_like",
    "join_path",
    "mailbox_dir",
    "utc_day",
]
