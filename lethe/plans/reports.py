"""Reports about a retention run: what it removes, per tenant, per day, per
family, what it cannot remove and why, and what other periods would do.

Every report reads the run's lazy DataFrames, scans each fact table once
where it can, and aggregates map-side before any shuffle, so a tenant that
holds a large share of the rows costs one partial row per task.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lethe.functions.paths import join_path, mailbox_dir
from lethe.functions.time import (
    MICROS_PER_DAY,
    SECONDS_PER_DAY,
    age_days,
    age_days_of_epoch,
    as_instant,
    cutoff_epoch_literal,
    cutoff_literal,
    epoch_micros,
    epoch_seconds,
)
from lethe.operators.expiry import Retention, can_expire, event_day
from lethe.operators.files import (
    DEFAULT_LOG_DIR,
    DEFAULT_LOG_GLOB,
    DEFAULT_VOICEMAIL_ROOT,
    log_manifest,
    mailbox_dirs,
    match_files,
    regular_files,
)
from lethe.operators.sizing import join_side
from lethe.plans import jobs
from lethe.plans.policy import rule_intervals, rule_scope
from lethe.plans.run import FAMILIES, REPORT_TARGETS, RetentionRun, union_all
from lethe.sources.tables import FACT_SPECS, FACTS, TENANT_KEY, FactSpec

PATH_SPECS = tuple(s for s in FACT_SPECS if s.path_cols)


def _path(spec: FactSpec):
    if len(spec.path_cols) == 2:
        return join_path(F.col(spec.path_cols[0]), F.col(spec.path_cols[1]))
    return F.col(spec.path_cols[0])


def expired_by_tenant(run: RetentionRun) -> DataFrame:
    """``(target, domain_uuid, expired)`` for every key with an expiring row."""
    parts = [
        run.expired(spec.table).select(F.lit(spec.table).alias("target"), TENANT_KEY) for spec in FACT_SPECS
    ]
    return union_all(parts).groupBy("target", TENANT_KEY).agg(F.count(F.lit(1)).alias("expired"))


def _listed_regular(run: RetentionRun) -> DataFrame:
    return regular_files(run.tables["file_inventory"]).select(
        "host", "dir", "name", "size_bytes", join_path(F.col("dir"), F.col("name")).alias("path")
    )


def storage_to_free(run: RetentionRun) -> DataFrame:
    """``(family, files, bytes)``: listed regular files the run frees.

    Calls and fax entries refer to every listed file with that path on any
    host; voicemail and log entries are listed files already.
    """
    listed = _listed_regular(run)
    named = union_all([
        run.calls_paths().select(F.lit("calls").alias("family"), "path"),
        run.fax_paths().select(F.lit("fax").alias("family"), "path"),
    ])
    by_path = named.join(listed, "path").select("family", "host", "dir", "name", "size_bytes")
    own = union_all([
        run.voicemail_files().select(F.lit("voicemail").alias("family"), "host", "dir", "name"),
        run.log_files().select(F.lit("logs").alias("family"), "host", "dir", "name"),
    ]).join(listed.drop("path"), ["host", "dir", "name"])
    files = union_all([by_path, own.select("family", "host", "dir", "name", "size_bytes")]).distinct()
    found = files.groupBy("family").agg(
        F.count(F.lit(1)).alias("files"), F.sum("size_bytes").alias("bytes")
    )
    spark = run.tables["file_inventory"].sparkSession
    families = spark.createDataFrame([(f,) for f in FAMILIES], "family string")
    return families.join(found, "family", "left").select(
        "family",
        F.coalesce("files", F.lit(0)).cast("bigint").alias("files"),
        F.coalesce("bytes", F.lit(0)).cast("bigint").alias("bytes"),
    )


def manifest_missing_files(run: RetentionRun) -> DataFrame:
    """Calls and fax entries no listed regular file has, on any host."""
    listed = _listed_regular(run).select("path").distinct()
    named = union_all([
        run.calls_paths().select(F.lit("calls").alias("family"), "path"),
        run.fax_paths().select(F.lit("fax").alias("family"), "path"),
    ])
    return named.join(listed, "path", "left_anti").select("family", "path")


def dangling_survivor_paths(run: RetentionRun) -> DataFrame:
    """``(table, path, rows)``: surviving rows that still name a file the run removes."""
    removed = union_all([run.calls_paths().select("path"), run.fax_paths().select("path")]).distinct()
    parts = []
    for spec in PATH_SPECS:
        present = F.lit(True)
        for c in spec.path_cols:
            present = present & F.col(c).isNotNull()
        parts.append(
            run.survivors(spec.table).where(present).select(F.lit(spec.table).alias("table"), _path(spec).alias("path"))
        )
    return (
        union_all(parts).join(removed, "path", "left_semi")
        .groupBy("table", "path").agg(F.count(F.lit(1)).alias("rows"))
    )


def _time_of(spec: FactSpec):
    return F.col(spec.time_col)


def unexpirable_rows(run: RetentionRun) -> DataFrame:
    """``(table, reason, rows)``: rows no rule can remove at ``as_of``.

    First reason that applies: ``null_time``, ``null_tenant``,
    ``unknown_tenant`` (no tenant row has the key), ``no_period`` (no rule
    reaches it), ``future_time`` (after ``as_of``).
    """
    known = join_side(
        run.tables["v_domains"].select(F.col(TENANT_KEY).alias("_known")).distinct()
    )
    reached = run.retention.keys().select(F.col("_k_key").alias("_reached"))
    parts = []
    for spec in FACT_SPECS:
        t = _time_of(spec)
        future = t > (F.lit(epoch_seconds(run.as_of)) if spec.epoch else cutoff_literal(run.as_of, 0))
        df = (
            run.tables[spec.table].select(spec.tenant_col, spec.time_col)
            .join(known, F.col(spec.tenant_col) == F.col("_known"), "left")
            .join(reached, F.col(spec.tenant_col) == F.col("_reached"), "left")
        )
        reason = (
            F.when(t.isNull(), "null_time")
            .when(F.col(spec.tenant_col).isNull(), "null_tenant")
            .when(F.col("_known").isNull(), "unknown_tenant")
            .when(F.col("_reached").isNull(), "no_period")
            .when(future, "future_time")
        )
        parts.append(df.select(F.lit(spec.table).alias("table"), reason.alias("reason")).where(F.col("reason").isNotNull()))
    return union_all(parts).groupBy("table", "reason").agg(F.count(F.lit(1)).alias("rows"))


def retention_what_if(tables: dict, periods=(0, 30, 60, 90, 180, 365, 730), as_of=None) -> DataFrame:
    """``(days, target, expired)``: rows each table would lose under scope
    ``all`` with each candidate period.

    Each table is semi-joined once to the tenant keys; one aggregate then
    counts every period with a conditional sum.
    """
    as_of = as_instant(as_of)
    periods = sorted(set(int(p) for p in periods))
    keys = join_side(tables["v_domains"].select(F.col(TENANT_KEY).alias("_k")).distinct())
    parts = []
    for spec in FACT_SPECS:
        t = _time_of(spec)
        cut = cutoff_epoch_literal if spec.epoch else cutoff_literal
        in_scope = tables[spec.table].select(spec.tenant_col, spec.time_col).join(
            keys, F.col(spec.tenant_col) == F.col("_k"), "left_semi"
        )
        sums = [F.sum(F.when(t <= cut(as_of, p), 1).otherwise(0)).alias(f"d{p}") for p in periods]
        agg = in_scope.agg(*sums)
        stacked = F.explode(F.array(*[
            F.struct(F.lit(p).alias("days"), F.coalesce(F.col(f"d{p}"), F.lit(0)).cast("bigint").alias("expired"))
            for p in periods
        ]))
        parts.append(agg.select(F.lit(spec.table).alias("target"), stacked.alias("_s")))
    return union_all(parts).select(F.col("_s.days").alias("days"), "target", F.col("_s.expired").alias("expired"))


def voicemail_unmatched_messages(tables: dict, retention: Retention, root: str) -> DataFrame:
    """``(reason, messages)``: expiring messages that leave no file to remove.

    First reason: ``missing_mailbox``, ``null_mailbox_id``, ``null_tenant_name``
    (every in-scope tenant row of its key is unnamed) or ``no_file``.
    """
    spec = FACTS["v_voicemail_messages"]
    msgs = jobs.expired(tables, spec, retention).select("voicemail_message_uuid", "voicemail_uuid", TENANT_KEY)
    boxes = tables["v_voicemails"].select("voicemail_uuid", F.lit(True).alias("_box"),
                                          F.col("voicemail_id").isNotNull().alias("_numbered"))
    named = retention.join_side(
        retention.tenant_rows().groupBy(F.col(TENANT_KEY).alias("_nk"))
        .agg(F.max(F.col("domain_name").isNotNull()).alias("_named"))
    )
    matched = (
        jobs.voicemail_matches(tables, retention, root).select(F.col("token").alias("_tok")).distinct()
        .withColumn("_hit", F.lit(True))
    )
    df = (
        msgs.join(boxes, "voicemail_uuid", "left")
        .join(named, F.col(TENANT_KEY) == F.col("_nk"), "left")
        .join(matched, F.col("voicemail_message_uuid") == F.col("_tok"), "left")
    )
    reason = (
        F.when(F.col("_box").isNull(), "missing_mailbox")
        .when(~F.col("_numbered"), "null_mailbox_id")
        .when(~F.coalesce(F.col("_named"), F.lit(False)), "null_tenant_name")
        .when(F.col("_hit").isNull(), "no_file")
    )
    return df.select(reason.alias("reason")).where(F.col("reason").isNotNull()).groupBy("reason").agg(
        F.count(F.lit(1)).alias("messages")
    )


def expired_bytes_by_tenant(run: RetentionRun) -> DataFrame:
    """``(domain_uuid, files, bytes)``: listed regular files each tenant key frees.

    A file named by two tenants counts for both.
    """
    listed = _listed_regular(run)
    named = []
    for spec in PATH_SPECS:
        named.append(jobs.file_paths_of(run.expired(spec.table), spec).select(TENANT_KEY, "path"))
    by_path = union_all(named).distinct().join(listed, "path").select(TENANT_KEY, "host", "dir", "name", "size_bytes")
    matches = jobs.voicemail_matches(run.tables, run.retention, run.voicemail_root)
    owners = run.tables["v_voicemail_messages"].select(F.col("voicemail_message_uuid").alias("token"), TENANT_KEY)
    vm = (
        matches.join(owners, "token").select(TENANT_KEY, "host", "dir", "name")
        .join(listed.drop("path"), ["host", "dir", "name"])
    )
    files = union_all([by_path, vm.select(TENANT_KEY, "host", "dir", "name", "size_bytes")]).distinct()
    return files.groupBy(TENANT_KEY).agg(F.count(F.lit(1)).alias("files"), F.sum("size_bytes").cast("bigint").alias("bytes"))


def day_partition_impact(run: RetentionRun) -> DataFrame:
    """``(target, day, rows, expired, emptied)`` per table and UTC day of its time."""
    parts = []
    for spec in FACT_SPECS:
        parts.append(run.flagged(spec.table).select(F.lit(spec.table).alias("target"), event_day(spec).alias("day"), "expired"))
    return (
        union_all(parts).groupBy("target", "day")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum(F.col("expired").cast("bigint")).alias("expired"))
        .withColumn("emptied", F.col("rows") == F.col("expired"))
    )


def orphan_tenant_keys(tables: dict) -> DataFrame:
    """``(table, domain_uuid, rows)`` for keys fact rows use but no tenant row has.

    Each table is counted per key first (map-side), so only one row per key
    meets the anti-join.
    """
    known = tables["v_domains"].select(TENANT_KEY).distinct()
    parts = [
        tables[spec.table].where(F.col(spec.tenant_col).isNotNull())
        .groupBy(F.col(spec.tenant_col).alias(TENANT_KEY)).agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(spec.table).alias("table"), TENANT_KEY, "rows")
        for spec in FACT_SPECS
    ]
    return union_all(parts).join(join_side(known), TENANT_KEY, "left_anti").select("table", TENANT_KEY, "rows")


def daily_purge_schedule(run: RetentionRun, first_run: date = date(2025, 1, 1), runs: int = 31) -> DataFrame:
    """``(run_date, target, expired)``: rows each daily run removes when every
    run acts on what earlier runs left; no new rows arrive.

    Run k (at ``first_run + k`` days, 00:00 UTC) removes a key's rows with
    ``c(k-1) < time <= c(k)``. The run that removes a row follows from its
    time by arithmetic, so each table is scanned once.
    """
    first = datetime.combine(first_run, time(0), tzinfo=timezone.utc)
    last = epoch_micros(first) + (runs - 1) * MICROS_PER_DAY
    keys = run.retention.keys().select("_k_key", "_k_days")
    parts = []
    for spec in FACT_SPECS:
        t = _time_of(spec)
        if spec.epoch:
            unit, t_num, first_num, last_num = SECONDS_PER_DAY, t, epoch_seconds(first), last // 1_000_000
        else:
            unit, t_num, first_num, last_num = MICROS_PER_DAY, F.unix_micros(t), epoch_micros(first), last
        period = F.col("_k_days").cast("long") * F.lit(unit)
        rows = (
            run.tables[spec.table].select(spec.tenant_col, spec.time_col)
            .where(can_expire(spec, first + timedelta(days=runs - 1), run.retention.min_days))
            .join(keys, F.col(spec.tenant_col) == F.col("_k_key"))
            .where(t_num <= F.lit(last_num) - period)
            .withColumn("_diff", t_num - (F.lit(first_num) - period))
        )
        index = F.greatest(F.lit(0), F.expr(f"(_diff + {unit - 1}) div {unit}"))
        parts.append(rows.select(F.lit(spec.table).alias("target"), index.alias("_k")))
    counts = union_all(parts).groupBy("target", "_k").agg(F.count(F.lit(1)).alias("expired"))
    spark = run.tables["v_domains"].sparkSession
    grid = spark.range(runs).select(
        F.col("id").alias("_k"), F.explode(F.array(*[F.lit(s.table) for s in FACT_SPECS])).alias("target")
    )
    return grid.join(counts, ["_k", "target"], "left").select(
        F.date_add(F.lit(first_run), F.col("_k").cast("int")).alias("run_date"),
        "target",
        F.coalesce("expired", F.lit(0)).cast("bigint").alias("expired"),
    )


def approx_distinct_expired_paths(run: RetentionRun, rsd: float = 0.01) -> DataFrame:
    """``(domain_uuid, estimate)``: estimated distinct recording paths each
    tenant key loses (HyperLogLog++, relative standard deviation ``rsd``)."""
    parts = [
        jobs.file_paths_of(run.expired(spec.table), spec).select(TENANT_KEY, "path")
        for spec in PATH_SPECS if spec.family == "calls"
    ]
    return union_all(parts).groupBy(TENANT_KEY).agg(
        F.approx_count_distinct("path", rsd).cast("double").alias("estimate")
    )


def approx_age_quantiles(tables: dict, as_of=None, accuracy: int = 10_000) -> DataFrame:
    """``(target, domain_uuid, p50_age_days, p95_age_days)``: approximate median
    and 95th percentile of row age, per table and tenant key."""
    as_of = as_instant(as_of)
    parts = []
    for spec in FACT_SPECS:
        t = _time_of(spec)
        age = age_days_of_epoch(t, as_of) if spec.epoch else age_days(t, as_of)
        parts.append(
            tables[spec.table].where(t.isNotNull() & F.col(spec.tenant_col).isNotNull())
            .select(F.lit(spec.table).alias("target"), F.col(spec.tenant_col).alias(TENANT_KEY), age.alias("age"))
        )
    q = F.percentile_approx("age", [0.5, 0.95], accuracy)
    return (
        union_all(parts).groupBy("target", TENANT_KEY).agg(q.alias("_q"))
        .select("target", TENANT_KEY, F.col("_q")[0].alias("p50_age_days"), F.col("_q")[1].alias("p95_age_days"))
    )


def sequential_rule_runs(tables: dict, rules, as_of=None,
                         voicemail_root: str = DEFAULT_VOICEMAIL_ROOT, log_dir: str = DEFAULT_LOG_DIR,
                         log_glob: str = DEFAULT_LOG_GLOB) -> DataFrame:
    """``(rule_id, status, target, expired)``: enabled rules run one after
    another in ``rule_id`` order, each on what earlier rules left.

    A row is removed by the first rule that expires it, which per tenant key
    is an interval of times per rule (:func:`rule_intervals`); files follow
    the rows and rules that remove them. Invalid enabled rules report zeros.
    """
    as_of = as_instant(as_of)
    validated = rules.validated
    pairs = rule_scope(rules, tables["v_domains"], as_of)
    intervals = join_side(rule_intervals(pairs, as_of).withColumnRenamed(TENANT_KEY, "_i_key"))

    def first_rule(spec: FactSpec) -> DataFrame:
        t = _time_of(spec)
        if spec.epoch:
            hi = F.lit(epoch_seconds(as_of)) - F.col("days").cast("long") * F.lit(SECONDS_PER_DAY)
            lo = F.lit(epoch_seconds(as_of)) - F.col("lo_days").cast("long") * F.lit(SECONDS_PER_DAY)
        else:
            hi = F.timestamp_micros(F.lit(epoch_micros(as_of)) - F.col("days").cast("long") * F.lit(MICROS_PER_DAY))
            lo = F.timestamp_micros(F.lit(epoch_micros(as_of)) - F.col("lo_days").cast("long") * F.lit(MICROS_PER_DAY))
        cond = (
            (F.col(spec.tenant_col) == F.col("_i_key")) & (t <= hi) & (F.col("lo_days").isNull() | (t > lo))
        )
        return tables[spec.table].where(can_expire(spec, as_of, rules.min_days)).join(intervals, cond).drop("_i_key", "days", "lo_days")

    counts = []
    for spec in FACT_SPECS:
        counts.append(first_rule(spec).groupBy("rule_id").agg(F.count(F.lit(1)).alias("expired"))
                      .select("rule_id", F.lit(spec.table).alias("target"), "expired"))
    for fam, specs in (("calls", [s for s in PATH_SPECS if s.family == "calls"]), ("fax", [FACTS["v_fax_files"]])):
        paths = union_all([jobs.file_paths_of(first_rule(s), s).select("rule_id", "path") for s in specs])
        counts.append(paths.distinct().groupBy("rule_id").agg(F.count(F.lit(1)).alias("expired"))
                      .select("rule_id", F.lit(fam).alias("target"), "expired"))

    # Voicemail: each message's first rule gives the folders (that rule's
    # tenant rows); a file goes with the first rule whose patterns match it.
    msgs = first_rule(FACTS["v_voicemail_messages"]).select("voicemail_message_uuid", "voicemail_uuid", TENANT_KEY, "rule_id")
    rows = join_side(pairs.select("rule_id", TENANT_KEY, "domain_name").distinct())
    boxes = tables["v_voicemails"].where(F.col("voicemail_id").isNotNull()).select("voicemail_uuid", "voicemail_id")
    pats = (
        msgs.join(rows, ["rule_id", TENANT_KEY]).join(boxes, "voicemail_uuid")
        .select("rule_id", mailbox_dir(voicemail_root, F.col("domain_name"), F.col("voicemail_id")).alias("dir"),
                F.col("voicemail_message_uuid").alias("token"))
        .distinct()
    )
    matched = match_files(pats.select("dir", "token").distinct(), tables["file_inventory"])
    first_file = (
        matched.join(pats, ["dir", "token"]).groupBy("host", "dir", "name").agg(F.min("rule_id").alias("rule_id"))
    )
    counts.append(first_file.groupBy("rule_id").agg(F.count(F.lit(1)).alias("expired"))
                  .select("rule_id", F.lit("voicemail").alias("target"), "expired"))

    # Logs: a file goes with the first rule (in rule_id order) old enough
    # for it. Only rules shorter than every earlier one remove new files.
    ordered = Window.orderBy("rule_id").rowsBetween(Window.unboundedPreceding, -1)
    log_rules = rules.in_force.select("rule_id", "days").withColumn("lo_days", F.min("days").over(ordered)).where(
        F.col("lo_days").isNull() | (F.col("days") < F.col("lo_days"))
    )
    logs = log_manifest(tables["file_inventory"], 0, as_of, log_dir, log_glob)
    whole_days = F.expr(f"(_age div {MICROS_PER_DAY})")
    hist = (
        logs.select((F.lit(epoch_micros(as_of)) - F.unix_micros(F.col("mtime"))).alias("_age"))
        .groupBy(whole_days.alias("age")).agg(F.count(F.lit(1)).alias("n"))
    )
    # Files at least d whole days old, for each period d a rule uses: a
    # running sum, oldest first, over the small histogram of whole-day ages.
    marks = union_all([
        hist.select("age", "n", F.lit(None).cast("bigint").alias("rule_id"), F.lit(None).cast("int").alias("lo_days")),
        log_rules.select(F.col("days").cast("long").alias("age"), F.lit(0).cast("bigint").alias("n"),
                         "rule_id", "lo_days"),
    ])
    oldest_first = Window.orderBy(F.col("age").desc(), F.col("rule_id").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    at_least = marks.withColumn("_n", F.sum("n").over(oldest_first)).where(F.col("rule_id").isNotNull())
    before = at_least.select(F.col("age").alias("_lo"), F.col("_n").alias("_n_lo")).distinct()
    per_rule = at_least.join(before, F.col("lo_days").cast("long") == F.col("_lo"), "left").select(
        "rule_id", (F.col("_n") - F.coalesce(F.col("_n_lo"), F.lit(0))).alias("expired")
    )
    counts.append(per_rule.select("rule_id", F.lit("logs").alias("target"), "expired"))

    found = union_all(counts)
    enabled = validated.where(F.col("enabled")).select("rule_id", "status")
    grid = enabled.select("rule_id", "status", F.explode(F.array(*[F.lit(t) for t in REPORT_TARGETS])).alias("target"))
    return grid.join(found, ["rule_id", "target"], "left").select(
        "rule_id", "status", "target",
        F.when(F.col("status") == "ok", F.coalesce(F.col("expired"), F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("expired"),
    )


# Folders whose files are named by database rows.
NAMED_FILE_ROOTS = ("/var/lib/freeswitch/recordings/", "/var/lib/freeswitch/storage/fax/")


def unreferenced_files(tables: dict, roots=NAMED_FILE_ROOTS) -> DataFrame:
    """``(host, dir, name, size_bytes, mtime)``: stored recording and fax files
    that no row of any table names, on any host.

    No retention run can ever free them, because only rows lead to files.
    The named paths are de-duplicated map-side, then anti-joined with the
    listing on the path.
    """
    named = union_all([
        jobs.file_paths_of(tables[spec.table], spec).select("path") for spec in PATH_SPECS
    ]).distinct()
    under = F.lit(False)
    for root in roots:
        under = under | F.col("dir").startswith(root.rstrip("/") + "/") | (F.col("dir") == root.rstrip("/"))
    listed = regular_files(tables["file_inventory"]).where(under).withColumn(
        "path", join_path(F.col("dir"), F.col("name"))
    )
    return listed.join(named, "path", "left_anti").select("host", "dir", "name", "size_bytes", "mtime")


def stale_mailbox_files(tables: dict, root: str = DEFAULT_VOICEMAIL_ROOT) -> DataFrame:
    """``(host, dir, name, size_bytes, mtime)``: listed regular files directly in
    a mailbox folder (``root/<tenant>/<number>``) that belongs to no current
    mailbox of any tenant row.

    Message-driven cleanup only reaches folders of existing mailboxes, so
    these files (deleted mailboxes, renamed tenants) are never removed by it.
    """
    base = root.rstrip("/") + "/"
    in_mailbox = F.col("dir").startswith(base) & (
        F.size(F.split(F.substring(F.col("dir"), len(base) + 1, 1 << 30), "/")) == 2
    ) & ~F.col("dir").endswith("/") & ~F.col("dir").contains("//")
    current = mailbox_dirs(tables["v_voicemails"], tables["v_domains"], root).where(F.col("dir").isNotNull())
    return (
        regular_files(tables["file_inventory"]).where(in_mailbox)
        .join(join_side(current.select("dir").distinct()), "dir", "left_anti")
        .select("host", "dir", "name", "size_bytes", "mtime")
    )
