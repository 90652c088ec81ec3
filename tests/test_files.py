"""File-side operators: pattern match, globs, age, listing, sinks.

Folder names, hosts and message ids below are made up for the tests.
"""

from __future__ import annotations

import os
import random
from datetime import datetime, timedelta, timezone

import pytest

from lethe.functions.paths import glob_to_like
from lethe.operators.files import files_named, files_older_than, log_manifest, match_files
from lethe.sources.listing import list_folders
from lethe.sources.sinks import OverlappingTarget, apply_purge, overlaps, removal_plan
from lethe.sources.tables import declared_schema

AS_OF = datetime(2025, 1, 1, tzinfo=timezone.utc)


def listing(spark, rows):
    return spark.createDataFrame(rows, declared_schema("file_inventory"))


def test_match_equals_brute_force_contains(spark):
    rnd = random.Random(7)
    alphabet = "abc-_."
    dirs = ["/vm/t1/100", "/vm/t1/101", "/vm/t2/100", ""]
    tokens = sorted({"".join(rnd.choice(alphabet) for _ in range(rnd.choice([2, 3, 5]))) for _ in range(40)})
    patterns = [(rnd.choice(dirs), t) for t in tokens] + [(None, "abc"), ("/vm/t1/100", None), ("/vm/t1/100", "")]
    files = []
    for i in range(300):
        name = "".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 9)))
        files.append(("h1" if i % 2 else "h2", rnd.choice(dirs[:3] + ["/vm/t1/100/old"]), name or "x",
                      i % 11 != 0, i % 13 == 0, 1, AS_OF))
    files = list({(f[0], f[1], f[2]): f for f in files}.values())
    pats = spark.createDataFrame(patterns, "dir string, token string").distinct()
    got = sorted(tuple(r) for r in match_files(pats, listing(spark, files)).collect())
    want = sorted(
        (d, t, h, n)
        for d, t in set(patterns)
        for h, fd, n, is_file, is_link, _, _ in files
        if d and t and fd == d and is_file and not is_link and not n.startswith(".") and t in n
    )
    assert got == want


def test_glob_translation_escapes_like_wildcards():
    assert glob_to_like("freeswitch.log.*") == "freeswitch.log.%"
    assert glob_to_like("a_b%c?") == "a\\_b\\%c_"


def test_log_files_by_folder_pattern_and_whole_days(spark):
    d = "/var/log/freeswitch"
    exact = AS_OF - timedelta(days=3)
    rows = [
        ("h1", d, "freeswitch.log.1", True, False, 10, exact),                                 # exactly 3 days
        ("h1", d, "freeswitch.log.2", True, False, 0, exact + timedelta(microseconds=1)),     # just too new
        ("h1", d, "freeswitch.log", True, False, 10, exact - timedelta(days=9)),             # active log
        ("h1", d + "/old", "freeswitch.log.3", True, False, 10, exact - timedelta(days=9)),  # nested
        ("h1", d, "freeswitch.log.4", False, False, 10, exact - timedelta(days=9)),          # directory
        ("h1", d, "freeswitch.log.5", True, True, 10, exact - timedelta(days=9)),            # link
        ("h2", d, "freeswitch.log.1", True, False, 0, exact - timedelta(days=9)),            # empty, other host
        ("h2", d, "freeswitch.log.6", True, False, 0, AS_OF + timedelta(days=30)),          # future mtime
        ("h2", d, "freeswitch_log.7", True, False, 0, exact - timedelta(days=9)),           # other name
    ]
    files = listing(spark, rows)
    got = sorted((r.host, r.name) for r in log_manifest(files, 3, AS_OF).collect())
    assert got == [("h1", "freeswitch.log.1"), ("h2", "freeswitch.log.1")]
    assert files_named(files).count() == 4
    assert files_older_than(files, 3, AS_OF).count() == 5
    assert log_manifest(files, None, AS_OF).count() == 0


def test_listing_sees_empty_hidden_links_and_folders(spark, tmp_path):
    root = tmp_path / "logs"
    root.mkdir()
    (root / "switch.log.1").write_text("x" * 5)
    (root / "switch.log.2").write_text("")
    (root / ".hidden").write_text("h")
    (root / "_under").write_text("u")
    (root / "sub").mkdir()
    os.symlink(root / "switch.log.1", root / "link.log")
    rows = {r.name: r for r in list_folders(spark, [str(root), str(tmp_path / "missing")]).collect()}
    assert set(rows) == {"switch.log.1", "switch.log.2", ".hidden", "_under", "sub", "link.log"}
    assert rows["switch.log.2"].size_bytes == 0 and rows["switch.log.2"].is_file
    assert rows["link.log"].is_link and not rows["link.log"].is_file
    assert not rows["sub"].is_file
    assert {r.dir for r in rows.values()} == {str(root)}


def test_removal_plan_statuses(spark):
    root = "/var/lib/freeswitch"
    files = listing(spark, [
        ("h1", f"{root}/rec", "a.wav", True, False, 1, AS_OF),
        ("h2", f"{root}/rec", "a.wav", True, False, 1, AS_OF),
        ("h1", f"{root}/rec", "link.wav", True, True, 1, AS_OF),
        ("h1", f"{root}", "rec", False, False, 1, AS_OF),
        ("h1", f"{root}/vm", "msg.wav", True, False, 1, AS_OF),
    ])
    manifest = spark.createDataFrame([
        ("calls", None, f"{root}/rec/a.wav"),          # on two hosts
        ("calls", None, f"{root}/rec/gone.wav"),       # already removed
        ("calls", None, f"{root}/rec/link.wav"),       # a link
        ("calls", None, f"{root}/rec"),                # a folder
        ("calls", None, "/etc/passwd"),                # outside the roots
        ("calls", None, f"{root}/rec/../../x"),        # escapes
        ("calls", None, f"{root}//rec/a.wav"),         # empty segment
        ("voicemail", "h1", f"{root}/vm/msg.wav"),     # on its host
        ("voicemail", "h2", f"{root}/vm/msg.wav"),     # not on that host
    ], "family string, host string, path string")
    got = sorted((r.family, r.host or "", r.path, r.status) for r in removal_plan(manifest, files).collect())
    assert got == sorted([
        ("calls", "h1", f"{root}/rec/a.wav", "would_delete"),
        ("calls", "h2", f"{root}/rec/a.wav", "would_delete"),
        ("calls", "", f"{root}/rec/gone.wav", "missing"),
        ("calls", "h1", f"{root}/rec/link.wav", "refused"),
        ("calls", "h1", f"{root}/rec", "refused"),
        ("calls", "", "/etc/passwd", "refused"),
        ("calls", "", f"{root}/rec/../../x", "refused"),
        ("calls", "", f"{root}//rec/a.wav", "refused"),
        ("voicemail", "h1", f"{root}/vm/msg.wav", "would_delete"),
        ("voicemail", "", f"{root}/vm/msg.wav", "missing"),
    ])


def test_overlap_rules(spark, monkeypatch):
    assert overlaps(spark, "/data/t", "/data/t/")
    assert overlaps(spark, "/data/t/new", "/data/t")
    assert overlaps(spark, "/data", "/data/t/part-0.parquet")
    assert overlaps(spark, "file:///data/t", "/data/t")
    assert not overlaps(spark, "/data/t2", "/data/t")
    assert not overlaps(spark, "s3a://b/data/t", "/data/t")
    conf = spark._jsc.hadoopConfiguration()
    before = conf.get("fs.defaultFS")
    conf.set("fs.defaultFS", "hdfs://nn:8020")
    try:
        assert overlaps(spark, "/data/t/new", "hdfs://nn:8020/data/t")
        assert overlaps(spark, "hdfs:///data/t/new", "hdfs://nn:8020/data/t")
        assert not overlaps(spark, "/data/t/new", "file:///data/t")
    finally:
        conf.set("fs.defaultFS", before)


def test_overlap_is_seen_with_odd_names_and_single_files(spark, tmp_path):
    src = str(tmp_path / "a table #1%20")
    spark.range(5).coalesce(1).write.parquet(src)
    with pytest.raises(OverlappingTarget):
        apply_purge(spark.read.parquet(src), os.path.join(src, "new"))
    (part,) = [f for f in os.listdir(src) if f.endswith(".parquet")]
    single = spark.read.parquet(os.path.join(src, part))
    assert apply_purge(single, os.path.join(src, "beside")).count() == 5


def test_a_half_written_table_is_left_alone_and_written_beside(spark, tmp_path):
    target = str(tmp_path / "t")
    spark.range(9).write.parquet(target)
    os.remove(os.path.join(target, "_SUCCESS"))
    for _ in range(2):
        assert apply_purge(spark.range(5), target, sources=[], resume=True).count() == 5
    assert spark.read.parquet(target).count() == 9 and sorted(os.listdir(tmp_path)) == ["t", "t-2"]


def test_a_listed_file_in_a_folder_with_a_line_break_is_found(spark):
    folder = "/var/log/freeswitch/a\nb"
    manifest = spark.createDataFrame([("calls", None, f"{folder}/x")], "family string, host string, path string")
    files = spark.createDataFrame([("h", folder, "x", True, False)], "host string, dir string, name string, is_file boolean, is_link boolean")
    assert [tuple(r) for r in removal_plan(manifest, files).collect()] == [("calls", "h", f"{folder}/x", "would_delete")]


def test_apply_purge_refuses_overlap_and_never_overwrites(spark, tmp_path):
    src = str(tmp_path / "table")
    spark.range(5).write.parquet(src)
    df = spark.read.parquet(src)
    for target in (src, os.path.join(src, "inner"), str(tmp_path)):
        with pytest.raises(OverlappingTarget):
            apply_purge(df.where("id > 1"), target)
    assert spark.read.parquet(src).count() == 5
    out = str(tmp_path / "kept")
    assert apply_purge(df.where("id > 1"), out).count() == 3
    with pytest.raises(Exception):
        apply_purge(df.where("id > 1"), out)
