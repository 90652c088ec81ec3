"""Property tests over generated inputs (few examples, one Spark job each)."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from fnmatch import fnmatchcase

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lethe.functions.paths import glob_match
from lethe.functions.time import cutoff_epoch_literal, cutoff_literal

AS_OF = datetime(2025, 1, 1, tzinfo=timezone.utc)

# Characters that are special to LIKE or to the glob, mixed with plain ones.
CHARS = st.sampled_from(list("ab.%_\\*?-"))


@settings(max_examples=12, deadline=None)
@given(pattern=st.text(CHARS, max_size=6), names=st.lists(st.text(CHARS.filter(lambda c: c not in "*?"), max_size=6),
                                                          min_size=1, max_size=30))
def test_glob_matches_like_fnmatch(spark, pattern, names):
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = [r.m for r in df.select(glob_match(F.col("name"), pattern).alias("m")).collect()]
    assert got == [fnmatchcase(n, pattern) for n in names]


@settings(max_examples=8, deadline=None)
@given(days=st.integers(min_value=0, max_value=40000), offset_us=st.integers(min_value=-3, max_value=3))
def test_cutoffs_are_whole_days_of_86400_seconds(spark, days, offset_us):
    when = AS_OF - timedelta(days=days) + timedelta(microseconds=offset_us)
    row = spark.createDataFrame([(when, int(when.timestamp()))], "t timestamp, e bigint").select(
        (F.col("t") <= cutoff_literal(AS_OF, days)).alias("ts"),
        (F.col("e") <= cutoff_epoch_literal(AS_OF, days)).alias("ep"),
    ).first()
    assert row.ts == (offset_us <= 0)
    assert row.ep == (int(when.timestamp()) <= int(AS_OF.timestamp()) - days * 86400)
