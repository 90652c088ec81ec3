"""Near duplicates among made-up vectors against the cosines of all pairs."""

from __future__ import annotations

import numpy as np

from lethe.llm import embeddings


def brute_force(ids, vectors, threshold=0.9):
    width = max(len(v) if v is not None else 0 for v in vectors)
    x = np.zeros((len(ids), width))
    usable = np.zeros(len(ids), bool)
    for i, v in enumerate(vectors):
        if v is not None and None not in v and np.isfinite(v).all() and np.any(v):
            x[i, : len(v)], usable[i] = np.array(v, np.float64) / np.linalg.norm(np.array(v, np.float64)), True
    linked = (x @ x.T >= threshold) & usable & usable[:, None]
    np.fill_diagonal(linked, False)
    group = np.array(ids)
    while True:
        least = np.where(linked, group, 1 << 60).min(1)
        if (least >= group).all():
            return sorted(zip(ids, linked.sum(1).tolist(), group.tolist(), strict=True))
        group = np.minimum(group, least)


def test_links_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK", 64)  # so that large groups take several blocks
    rng = np.random.default_rng(3)
    base = rng.normal(size=(700, 24))
    group = base[0] + 0.25 * rng.normal(size=(300, 24))
    chain = [np.array([np.cos(a), np.sin(a)] + [0.0] * 22) for a in np.arange(0, 3, 0.3)]
    rows = np.concatenate([base, group, base[:40] + 0.2 * rng.normal(size=(40, 24)), np.repeat(base[5:6], 90, 0), 3 * base[6:9], chain])
    vectors = [list(map(float, v)) for v in rows.astype(np.float32)]
    vectors += [None, [], [0.0] * 24, [float("nan")] * 24, [1.0, None], [float("inf"), 1.0], [1.0], [1e-30, 0.0]]
    ids = rng.permutation(len(vectors)).tolist()
    df = spark.createDataFrame(list(zip(ids, vectors, [1] * len(ids), strict=True)), "vec_id bigint, embedding array<float>, weight int")
    got = sorted(map(tuple, embeddings.link_embeddings(df, lists=12).collect()))
    expected = brute_force(ids, vectors)
    # The index may miss a pair near the threshold; it links none below it.
    assert sum(n for _, n, _ in got) >= 0.99 * sum(n for _, n, _ in expected)
    assert all(a[0] == b[0] and a[1] <= b[1] for a, b in zip(got, expected, strict=True))
    assert sum(a[2] == b[2] for a, b in zip(got, expected, strict=True)) >= 0.99 * len(ids)
    assert sorted(map(tuple, embeddings.link_embeddings(df).collect())) == expected  # one list misses nothing


def test_odd_rows(spark):
    schema = "vec_id bigint, embedding array<double>"
    assert embeddings.link_embeddings(spark.createDataFrame([], schema)).count() == 0
    df = spark.createDataFrame([(None, [1.0, 0.0]), (1, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [0.0, 2.0]), (3, None)], schema)
    got = sorted(map(tuple, embeddings.link_embeddings(df).collect()), key=repr)
    assert got == [(1, 0, 1), (1, 1, 1), (2, 1, 1), (3, 0, 3), (None, 0, None)]
