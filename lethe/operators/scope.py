"""Tenant scopes: which tenant rows a rule reaches.

A scope is a subset of ``v_domains`` rows, all columns unchanged:

* ``all``     - every row, including rows with a NULL or odd name;
* ``include`` - rows whose name equals a listed name exactly (case and blanks
  matter); an empty list reaches nothing and a NULL name is never reached;
* ``exclude`` - rows with a non-NULL name equal to no listed name.

Names are compared as typed: no trimming, case folding or Unicode folding.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MODES = ("all", "include", "exclude")


def scope_all(domains: DataFrame) -> DataFrame:
    return domains


def scope_include(domains: DataFrame, names: Iterable[str]) -> DataFrame:
    names = list(names)
    if not names:
        return domains.where(F.lit(False))
    return domains.where(F.col("domain_name").isin(names))


def scope_exclude(domains: DataFrame, names: Iterable[str]) -> DataFrame:
    names = list(names)
    keep = F.col("domain_name").isNotNull()
    if names:
        keep = keep & ~F.col("domain_name").isin(names)
    return domains.where(keep)


def tenant_scope(domains: DataFrame, mode: str, names: Iterable[str] = ()) -> DataFrame:
    """The rows of ``domains`` that ``mode`` and ``names`` reach."""
    if mode == "all":
        return scope_all(domains)
    if mode == "include":
        return scope_include(domains, names)
    if mode == "exclude":
        return scope_exclude(domains, names)
    raise ValueError(f"unknown scope mode {mode!r}; expected one of {MODES}")


def unaddressable_tenants(domains: DataFrame) -> DataFrame:
    """Tenant rows no include or exclude list can name, with the reason.

    Reasons, first applicable: ``null_name``; ``bad_characters`` (anything
    but ASCII letters, digits, '-' and '.'); ``keyword`` (the name ``all``).
    """
    name = F.col("domain_name")
    reason = (
        F.when(name.isNull(), "null_name")
        .when(~name.rlike("^[A-Za-z0-9.-]+\\z"), "bad_characters")
        .when(name == "all", "keyword")
    )
    return (
        domains.select("domain_uuid", "domain_name", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def tenant_key_duplicates(domains: DataFrame) -> DataFrame:
    """Tenant keys on two or more rows, with the distinct names they carry.

    Grouped by key with a partial aggregate, so a key repeated many times
    costs one row per task before the shuffle.
    """
    return (
        domains.groupBy("domain_uuid")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.array_sort(F.collect_set("domain_name")).alias("names"),
        )
        .where(F.col("rows") >= 2)
    )
