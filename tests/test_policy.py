"""Rule validation and tiers on hand-built rule tables.

All tenant names and rules below are made up for the tests.
"""

from __future__ import annotations

import random

import pytest

from lethe.plans.policy import checked_rules, rule_scope, tier_rows, tiered_retention, validate_policies
from lethe.sources.tables import declared_schema

TENANTS = [("k1", "t1.example.com"), ("k2", "t2.example.com"), ("k3", None), ("k4", "T1.example.com")]

# (days, domains, excluded) -> (status, detail)
CASES = [
    ("90", "all", None, "ok", None),
    (" 0 ", " t1.example.com ,t2.example.com", None, "ok", None),
    ("90", " all ", "t1.example.com", "ok", None),
    ("010", "all", None, "ok", None),
    (None, "all", None, "missing_days", None),
    ("-1", "all", None, "invalid_days", None),
    ("1.5", "all", None, "invalid_days", None),
    ("7\n", "all", None, "invalid_days", None),
    ("99999999999", "all", None, "invalid_days", None),
    ("90", None, None, "missing_domains", None),
    ("90", "", None, "invalid_domains", None),
    ("90", "t1.example.com,", None, "invalid_domains", None),
    ("90", "t_1.example.com", None, "invalid_domains", None),
    ("90", "ALL", None, "unknown_domain", "ALL"),
    ("90", "all, t1.example.com", None, "unknown_domain", "all"),
    ("90", "t1.example.com, zz.test, aa.test", None, "unknown_domain", "zz.test"),
    ("90", "all", "", "invalid_exclude", None),
    ("90", "all", "all", "unknown_domain", "all"),
    ("90", "t1.example.com", "t2.example.com", "exclude_requires_all", None),
    ("\t14\t", "all", "t2.example.com\t", "ok", None),
    ("5", "t1.example.com\nt2.example.com", None, "invalid_domains", None),
]


@pytest.fixture(scope="module")
def domains(spark):
    return spark.createDataFrame([(k, n, True, None) for k, n in TENANTS], declared_schema("v_domains"))


def policies(spark, rules):
    return spark.createDataFrame(
        [(i + 1, d, dom, exc, True) for i, (d, dom, exc) in enumerate(rules)], declared_schema("policy_tiers")
    )


def test_validation_statuses(spark, domains):
    table = policies(spark, [(d, dom, exc) for d, dom, exc, _, _ in CASES])
    got = {r.rule_id: (r.status, r.detail) for r in validate_policies(table, domains).collect()}
    for i, (_, _, _, status, detail) in enumerate(CASES):
        assert got[i + 1] == (status, detail), CASES[i]


def test_normalized_fields_of_valid_rules(spark, domains):
    table = policies(spark, [("010", "all", None), (" 0 ", " t1.example.com ,t2.example.com", None),
                             ("\t14\t", "all", "t2.example.com\t")])
    rows = {r.rule_id: r for r in validate_policies(table, domains).collect()}
    assert (rows[1].days, rows[1].mode, rows[1].names) == (10, "all", [])
    assert (rows[2].days, rows[2].mode, rows[2].names) == (0, "include", ["t1.example.com", "t2.example.com"])
    assert (rows[3].days, rows[3].mode, rows[3].names) == (14, "exclude", ["t2.example.com"])


def tiers_of(spark, domains, rules):
    rs = checked_rules(policies(spark, rules), domains)
    return {r.domain_uuid: (r.days, r.rule_id) for r in tiered_retention(rs, domains).collect()}


def test_shorter_all_rule_wins_over_a_longer_named_rule(spark, domains):
    # Naming a tenant in a longer rule does not shield it from a shorter 'all'.
    got = tiers_of(spark, domains, [("90", "all", None), ("365", "t1.example.com", None)])
    assert got == {"k1": (90, 1), "k2": (90, 1), "k3": (90, 1), "k4": (90, 1)}


def test_exclusion_lets_a_longer_rule_govern(spark, domains):
    got = tiers_of(spark, domains, [("90", "all", "t1.example.com, t2.example.com"), ("180", "t1.example.com", None)])
    assert got == {"k1": (180, 2), "k4": (90, 1)}


def test_invalid_rules_count_for_nothing(spark, domains):
    got = tiers_of(spark, domains, [("x", "all", None), ("30", "t2.example.com", None)])
    assert got == {"k2": (30, 2)}


def brute_force(domain_rows, rules):
    """Shortest period per key, evaluating every rule against every row."""
    best = {}
    for rid, days, mode, names in rules:
        for key, name in domain_rows:
            reach = (mode == "all" or (mode == "include" and name in names)
                     or (mode == "exclude" and name is not None and name not in names))
            if reach and (key not in best or (days, rid) < best[key]):
                best[key] = (days, rid)
    return best


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_tiers_equal_every_rule_applied_to_every_row(spark, seed):
    rnd = random.Random(seed)
    names = [f"n{i}.example.com" for i in range(12)] + [None]
    domain_rows = [(f"k{rnd.randrange(10)}", rnd.choice(names)) for _ in range(25)]
    domains = spark.createDataFrame([(k, n, True, None) for k, n in domain_rows], declared_schema("v_domains"))
    present = sorted({n for _, n in domain_rows if n})
    raw, rules = [], []
    for rid in range(1, 9):
        days = rnd.choice([0, 7, 30, 90, 180])
        kind = rnd.choice(["all", "include", "exclude"])
        listed = rnd.sample(present, k=min(len(present), rnd.randint(1, 3)))
        if kind == "all":
            raw.append((str(days), "all", None))
            rules.append((rid, days, "all", []))
        elif kind == "include":
            raw.append((str(days), ", ".join(listed), None))
            rules.append((rid, days, "include", listed))
        else:
            raw.append((str(days), "all", ",".join(listed)))
            rules.append((rid, days, "exclude", listed))
    rs = checked_rules(policies(spark, raw), domains)
    got = {r.domain_uuid: (r.days, r.rule_id) for r in tiered_retention(rs, domains).collect()}
    assert got == brute_force(domain_rows, rules)
    pairs = {(r.rule_id, r.domain_uuid, r.domain_name) for r in rule_scope(rs, domains).collect()}
    want = set()
    for rid, days, mode, listed in rules:
        for key, name in domain_rows:
            if (mode == "all" or (mode == "include" and name in listed)
                    or (mode == "exclude" and name is not None and name not in listed)):
                want.add((rid, key, name))
    assert pairs == want
    rows = {(r.domain_uuid, r.domain_name): r.days for r in tier_rows(rs, domains).collect()}
    assert set(rows) == {(k, n) for _, k, n in want}
