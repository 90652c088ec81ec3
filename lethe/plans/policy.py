"""Retention rules: validation, tiers and the tenant rows each rule reaches.

A raw rule is a row ``(rule_id, days, domains, excluded, enabled)`` with the
values as people type them. :func:`validate_policies` checks and normalizes
every rule; an invalid rule deletes nothing and does not stop the others.

Rules never override each other: a tenant row reached by several rules
keeps data for the *shortest* of their periods, which is what running them
one after another would leave. :func:`tier_rows` folds all rules into one
period per tenant row with equi-joins only:

* include rules explode their names and join tenant rows on the name;
* ``all`` and ``exclude`` rules (the broad rules) reach every tenant row
  their exclusion lists do not name. Ranked by period, the winning broad
  rule of a row is the first rank its name is not excluded from, found from
  the set of ranks that exclude the name (a NULL name is excluded by every
  exclude rule). No tenant row is ever paired with every rule.

The rule table is a small control table of hand-written rules; the tenant
table may be large and is only ever scanned with joins on its columns.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lethe.functions.text import is_all_keyword, is_days, is_name_list, split_names, strip_ws
from lethe.functions.time import as_instant, cutoff_column, max_period_days
from lethe.operators.expiry import Retention
from lethe.operators import sizing
from lethe.operators.sizing import broadcast_when, materialize

STATUSES = (
    "ok", "missing_days", "invalid_days", "missing_domains", "invalid_domains",
    "unknown_domain", "invalid_exclude", "exclude_requires_all",
)


def _name_lists(policies: DataFrame) -> DataFrame:
    """``(rule_id, field, value)`` for each rule field holding a valid name list.

    The domains field counts only when it is not the keyword ``all``.
    """
    domains = policies.select(
        "rule_id", F.lit("domains").alias("field"), F.col("domains").alias("value")
    ).where(F.col("value").isNotNull() & is_name_list(F.col("value")) & ~is_all_keyword(F.col("value")))
    excluded = policies.select(
        "rule_id", F.lit("excluded").alias("field"), F.col("excluded").alias("value")
    ).where(F.col("value").isNotNull() & is_name_list(F.col("value")))
    return domains.unionByName(excluded)


def _missing_names(policies: DataFrame, domains: DataFrame) -> DataFrame:
    """``(rule_id, field, pos, name)`` for each listed name no tenant row has.

    The tenant table is scanned once, semi-joined against the few names the
    rules mention (the optimizer broadcasts that side when its estimated
    size allows).
    """
    listed = _name_lists(policies).select(
        "rule_id", "field", F.posexplode(split_names(F.col("value"))).alias("pos", "name")
    )
    existing = domains.select(F.col("domain_name").alias("name")).join(listed.select("name"), "name", "left_semi")
    return listed.join(existing, "name", "left_anti")


def unknown_tenants(policies: DataFrame, domains: DataFrame) -> DataFrame:
    """For each valid name list, the first listed name no tenant row has.

    ``(rule_id, field, name, position)`` with a 1-based position.
    """
    return _missing_names(policies, domains).groupBy("rule_id", "field").agg(
        F.min_by("name", "pos").alias("name"),
        (F.min("pos") + 1).cast("int").alias("position"),
    )


def validate_policies(policies: DataFrame, domains: DataFrame, as_of=None) -> DataFrame:
    """One row per raw rule: ``rule_id, enabled, days, mode, names, status, detail``.

    The first fault wins, checked in the order days, domains, excluded,
    combination. ``days`` is decimal digits with optional white space (a
    leading zero does not make it octal); a period whose cutoff would fall
    before year 1 is invalid. Only ``ok`` rules carry days, mode and names.
    """
    as_of = as_instant(as_of)
    days_raw, dom_raw, exc_raw = F.col("days"), F.col("domains"), F.col("excluded")
    days_num = strip_ws(days_raw).try_cast("bigint")
    days_ok = is_days(days_raw) & days_num.isNotNull() & (days_num <= F.lit(max_period_days(as_of)))
    dom_all = is_all_keyword(dom_raw)
    dom_list = is_name_list(dom_raw)
    exc_given = exc_raw.isNotNull()

    first = lambda field: F.min(F.when(F.col("field") == field, F.struct("pos", "name")))["name"]
    unknown = _missing_names(policies, domains).groupBy("rule_id").agg(
        first("domains").alias("_u_dom"), first("excluded").alias("_u_exc")
    )
    p = policies.join(unknown, "rule_id", "left")

    status = (
        F.when(days_raw.isNull(), "missing_days")
        .when(~days_ok, "invalid_days")
        .when(dom_raw.isNull(), "missing_domains")
        .when(~(dom_all | dom_list), "invalid_domains")
        .when(~dom_all & F.col("_u_dom").isNotNull(), "unknown_domain")
        .when(exc_given & ~is_name_list(exc_raw), "invalid_exclude")
        .when(exc_given & F.col("_u_exc").isNotNull(), "unknown_domain")
        .when(exc_given & ~dom_all, "exclude_requires_all")
        .otherwise("ok")
    )
    detail = (
        F.when(dom_raw.isNull() | ~(dom_all | dom_list), None)
        .when(~dom_all & F.col("_u_dom").isNotNull(), F.col("_u_dom"))
        .when(exc_given & is_name_list(exc_raw), F.col("_u_exc"))
    )
    mode = F.when(exc_given, "exclude").when(dom_all, "all").otherwise("include")
    names = (
        F.when(exc_given, split_names(exc_raw))
        .when(dom_all, F.array().cast("array<string>"))
        .otherwise(split_names(dom_raw))
    )
    checked = p.select("rule_id", "enabled", status.alias("status"), detail.alias("_detail"),
                       days_num.alias("_days"), mode.alias("_mode"), names.alias("_names"))
    ok = F.col("status") == "ok"
    return checked.select(
        "rule_id",
        "enabled",
        F.when(ok, F.col("_days").cast("int")).alias("days"),
        F.when(ok, F.col("_mode")).alias("mode"),
        F.when(ok, F.col("_names")).alias("names"),
        "status",
        F.when(F.col("status") == "unknown_domain", F.col("_detail")).alias("detail"),
    )


class RuleSet:
    """Validated rules, materialized once, with the facts every plan needs.

    ``small`` tells whether everything derived from the rules alone (rules,
    their listed names, ranks, exclusions) fits a broadcast: it is checked
    once, as the number of rules plus the number of names they list.
    """

    def __init__(self, validated: DataFrame, limit: int | None = None):
        self.validated = materialize(validated)
        self.in_force = rules_in_force(self.validated)
        facts = self.in_force.agg(
            F.count(F.lit(1)).alias("rules"),
            F.sum(F.size("names")).alias("names"),
            F.min("days").alias("min_days"),
        ).first()
        volume = int(facts["rules"]) + int(facts["names"] or 0)
        self.small = volume <= (sizing.BROADCAST_ROW_LIMIT if limit is None else limit)
        self.min_days = None if facts["min_days"] is None else int(facts["min_days"])


def rules_in_force(validated: DataFrame) -> DataFrame:
    """Enabled rules whose status is ok: ``rule_id, days, mode, names``."""
    return validated.where(F.col("enabled") & (F.col("status") == "ok")).select("rule_id", "days", "mode", "names")


def _include_pairs(rules: DataFrame, domains: DataFrame, small: bool) -> DataFrame:
    """Tenant rows named by include rules, one row per (rule, tenant row)."""
    named = rules.where(F.col("mode") == "include").select(
        "rule_id", "days", F.explode(F.array_distinct("names")).alias("domain_name")
    )
    return domains.join(broadcast_when(named, small), "domain_name")


def _broad_rules(rules: DataFrame) -> DataFrame:
    """``all`` and ``exclude`` rules ranked by (days, rule_id), rank from 1.

    The ranking window spans the whole rule table, a handful of rows.
    """
    order = Window.orderBy("days", "rule_id")
    return rules.where(F.col("mode").isin("all", "exclude")).withColumn("rank", F.row_number().over(order))


def _exclusions(broad: DataFrame) -> DataFrame:
    """``(_null, _key, rank)``: the tenant names each exclude rule does not reach.

    A NULL tenant name is keyed ``(_null=true, _key='')`` and is excluded by
    every exclude rule.
    """
    exc = broad.where(F.col("mode") == "exclude")
    by_name = exc.select(F.lit(False).alias("_null"), F.explode(F.array_distinct("names")).alias("_key"), "rank")
    by_null = exc.select(F.lit(True).alias("_null"), F.lit("").alias("_key"), "rank")
    return by_name.unionByName(by_null)


def _tenant_keyed(domains: DataFrame) -> DataFrame:
    return domains.withColumns({
        "_null": F.col("domain_name").isNull(),
        "_key": F.coalesce(F.col("domain_name"), F.lit("")),
    })


def _first_gap(ranks):
    """Smallest positive integer missing from a sorted array of distinct ranks."""
    gaps = F.filter(F.transform(ranks, lambda x, i: F.when(x != i + 1, i + 1)), lambda g: g.isNotNull())
    return F.coalesce(F.try_element_at(gaps, F.lit(1)), F.size(ranks) + 1)


def tier_rows(rules: RuleSet, domains: DataFrame) -> DataFrame:
    """The shortest period reaching each tenant row.

    ``(domain_uuid, domain_name, days, rule_id)`` per distinct tenant row
    reached by at least one rule; ``rule_id`` is the smallest id giving the
    period.
    """
    small = rules.small
    rules = rules.in_force
    tenants = domains.select("domain_uuid", "domain_name")
    inc = _include_pairs(rules, tenants, small).select("domain_uuid", "domain_name", "days", "rule_id")

    broad = _broad_rules(rules)
    winners = (
        _exclusions(broad)
        .groupBy("_null", "_key")
        .agg(F.array_sort(F.collect_set("rank")).alias("_ranks"))
        .select("_null", "_key", _first_gap(F.col("_ranks")).alias("_rank"))
    )
    ranked = (
        _tenant_keyed(tenants)
        .join(broadcast_when(winners, small), ["_null", "_key"], "left")
        .select("domain_uuid", "domain_name", F.coalesce("_rank", F.lit(1)).alias("rank"))
    )
    wide = ranked.join(broadcast_when(broad.select("rank", "days", "rule_id"), small), "rank").drop("rank")

    best = F.min(F.struct("days", "rule_id"))
    return (
        inc.unionByName(wide)
        .groupBy("domain_uuid", "domain_name")
        .agg(best.alias("_w"))
        .select("domain_uuid", "domain_name", F.col("_w.days").alias("days"), F.col("_w.rule_id").alias("rule_id"))
    )


def tiered_retention(rules: RuleSet, domains: DataFrame) -> DataFrame:
    """One period per tenant key: the shortest among rules reaching any of its rows."""
    best = F.min(F.struct("days", "rule_id"))
    return (
        tier_rows(rules, domains)
        .groupBy("domain_uuid")
        .agg(best.alias("_w"))
        .select("domain_uuid", F.col("_w.days").alias("days"), F.col("_w.rule_id").alias("rule_id"))
    )


def retention_for_rules(rules: RuleSet, domains: DataFrame, as_of=None) -> Retention:
    """The :class:`Retention` of all rules in force together.

    The per-row periods are materialized once: every fact table of the run
    joins against them, and their row count bounds every table derived from
    them, so no further size check is needed.
    """
    rows = materialize(tier_rows(rules, domains))
    return Retention(rows, as_instant(as_of), rules.min_days, rows_bound=rows.count())


def checked_rules(policies: DataFrame, domains: DataFrame, as_of=None) -> RuleSet:
    """The policy table validated once, with its rules in force."""
    return RuleSet(validate_policies(policies, domains, as_of))


def rule_scope(rules: RuleSet, domains: DataFrame, as_of=None) -> DataFrame:
    """Every (rule, tenant row) pair a rule in force reaches, with its cutoff.

    Broad rules reach every tenant row but those their lists exclude: each
    tenant row is expanded over the broad-rule ranks (a handful) and the
    exclusions are removed with an anti-join, so no step pairs more rows
    than the result holds.
    """
    as_of = as_instant(as_of)
    small = rules.small
    rules = rules.in_force
    inc = _include_pairs(rules, domains, small).select("rule_id", "domain_uuid", "domain_name", "days")
    broad = _broad_rules(rules).select("rank", "rule_id", "days", "mode")
    n_broad = broad.count()
    out = inc
    if n_broad:
        expanded = _tenant_keyed(domains.select("domain_uuid", "domain_name")).withColumn(
            "rank", F.explode(F.sequence(F.lit(1), F.lit(n_broad)))
        )
        reached = (
            expanded.join(broadcast_when(broad, small), "rank")
            .join(broadcast_when(_exclusions(_broad_rules(rules)), small), ["_null", "_key", "rank"], "left_anti")
            .select("rule_id", "domain_uuid", "domain_name", "days")
        )
        out = out.unionByName(reached)
    return out.withColumn("cutoff", cutoff_column(as_of, F.col("days")))


def tier_overrides(rules: RuleSet, domains: DataFrame) -> DataFrame:
    """Tenant rows named by an include rule whose key keeps a shorter period
    under another rule, with the rule that wins."""
    named = _include_pairs(rules.in_force, domains.select("domain_uuid", "domain_name"), rules.small).select(
        "rule_id", "domain_uuid", "domain_name", F.col("days").alias("named_days")
    )
    tiers = tiered_retention(rules, domains).select(
        "domain_uuid", F.col("days").alias("effective_days"), F.col("rule_id").alias("winning_rule_id")
    )
    return (
        named.join(tiers, "domain_uuid")
        .where(F.col("effective_days") < F.col("named_days"))
        .dropDuplicates(["rule_id", "domain_uuid", "domain_name"])
        .select("rule_id", "domain_uuid", "domain_name", "named_days", "effective_days", "winning_rule_id")
    )


def rule_intervals(scope_pairs: DataFrame, as_of: datetime) -> DataFrame:
    """For rules run one after another in ``rule_id`` order: per tenant key and
    rule, the times that rule removes from what earlier rules left.

    ``(domain_uuid, rule_id, days, lo_days)``: rule ``rule_id`` removes rows of
    the key with ``as_of - lo_days < time <= as_of - days``; ``lo_days`` is the
    shortest period of earlier rules reaching the key (NULL: no lower bound).
    Rules that remove nothing new are dropped. The window is per key and
    holds one row per rule reaching it.
    """
    per_key = scope_pairs.select("domain_uuid", "rule_id", "days").distinct()
    earlier = Window.partitionBy("domain_uuid").orderBy("rule_id").rowsBetween(Window.unboundedPreceding, -1)
    return (
        per_key.withColumn("lo_days", F.min("days").over(earlier))
        .where(F.col("lo_days").isNull() | (F.col("days") < F.col("lo_days")))
    )
