"""The prefix trie against one built node by node, on made-up chat turns."""

from __future__ import annotations

import hashlib
import random

import pytest

from lethe.llm import prefix_trie

SCHEMA = "conv_id bigint, turn bigint, role string, text string, node int, bytes string"


def brute_force(conversations):
    """``conversations`` maps an id to its list of (role, text)."""
    members, ends = {}, {}
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
        ends.setdefault(tuple(turns), []).append(conv)
    out = []
    for node, own in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m[:-1] == n for m in below if m)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        digest = hashlib.sha256(",".join(map(str, sorted(ends.get(node, [])))).encode()).hexdigest()
        out.append((min(own), len(node), min(members[node[:-1]]) if node else None, len(own), len(children), len(leaves), saved, digest))
    return sorted(out, key=repr)


def found(spark, rows, ids=None):
    trie = prefix_trie.build_trie(spark.createDataFrame(rows, SCHEMA), ids)
    nodes = trie.nodes.join(prefix_trie.ends_digest(trie), "node", "left")
    columns = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", "ends_sha256")
    none = hashlib.sha256(b"").hexdigest()
    return sorted((tuple(r)[:-1] + (r.ends_sha256 or none,) for r in nodes.select(*columns).collect()), key=repr)


def test_nodes_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "CHUNK_BYTES", 7)  # so that a list of ids takes several pieces
    rng = random.Random(1)
    texts = ["hi", "é🎉", "", "ok", "1:a"]
    conversations = {-7: [("user", "hi")] * 40, 3: [("user", "hi")] * 41}
    for conv in range(10, 90):
        conversations[conv] = [(rng.choice(("user", "assistant")), rng.choice(texts[:3])) for _ in range(rng.randrange(1, 6))]
    for conv in range(100, 130):
        conversations[conv] = [("user", "same"), ("assistant", "again")]
    rows = [(c, t, role, text, 1, "x") for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    # A NULL turn comes first, and NULL roles and texts are empty.
    rows += [(500, 4, None, None, 1, "x"), (500, None, "user", "hi", 1, "x"), (None, 1, "user", "lost", 1, "x")]
    conversations[500] = [("user", "hi"), ("", "")]
    rng.shuffle(rows)
    assert found(spark, rows) == brute_force(conversations)
    ids = spark.createDataFrame([(10,), (900,), (900,), (901,), (None,)], "conv_id bigint")
    assert found(spark, rows, ids) == brute_force(conversations | {900: [], 901: []})


@pytest.mark.parametrize("ids", [[], [4, 5]])
def test_conversations_without_turns(spark, ids):
    silent = spark.createDataFrame([(i,) for i in ids], "conv_id bigint")
    assert found(spark, [], silent) == brute_force({i: [] for i in ids})
