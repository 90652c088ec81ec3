"""Fill-in-the-middle examples against a plain version that cuts Python strings."""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import functions as F

from lethe.llm.fill_middle import CodePoints, fill_middle, restore


def example(key, text, seed=1):
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()
    draws = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    n = len(text)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or draws[2] % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((draws[0] % (n + 1), draws[1] % (n + 1)))
    head, tail = "<P>" + text[:a], "<S>" + text[b:]
    if draws[3] % 100 < 20:
        return n, "spm", a, b - a, tail + head + "<M>" + text[a:b]
    return n, "psm", a, b - a, head + tail + "<M>" + text[a:b]


def test_examples_match_plain_cuts_and_give_back_their_texts(spark):
    texts = ["", None, "a", "é", "日本", "🎉", "x<S>y", "<P", "<M", "P><S", "\x00 \r\n", "é🎉a日" * 30_000, "é" * 9]
    texts += ["a" * i + "é" * (i % 5) + "🎉" * (i % 3) + "<" * (i % 2) for i in range(300)]
    data = [(None if i == 5 else i, t, 1, "f", 2) for i, t in enumerate(texts)] + [(2, "a", 1, "f", 2)]
    df = spark.createDataFrame(data, "doc_id bigint, text string, draw0 int, form string, id int")
    made = fill_middle(df)
    back = made.select("*", restore(F.col("example"), F.col("form")).alias("text")).collect()
    key = lambda r: (str(r[0]), repr(r))
    assert sorted((tuple(r)[:6] for r in back), key=key) == sorted(((i, *example(i, t or "")) for i, t, *_ in data), key=key)
    assert sorted(r.text for r in back) == sorted(t or "" for _, t, *_ in data)
    assert {r.form for r in back} == {"plain", "psm", "spm"}
    assert fill_middle(df.where("false")).count() == 0


def test_code_points_are_found_at_every_position():
    for text in ("", "a", "é🎉日a" * 5, "🎉" * 16, "abcdefgh", "abcdefgé"):
        data = text.encode()
        points = CodePoints(np.frombuffer(data, np.uint8))
        ends = [len(text[:i].encode()) for i in range(len(text) + 1)]
        assert points.end(np.arange(len(ends))).tolist() == ends
        assert points.count(np.array(ends)).tolist() == list(range(len(ends)))
