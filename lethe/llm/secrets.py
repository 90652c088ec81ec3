"""Secret scan with DataFrame functions only.

Three patterns are strong enough to report alone: an assigned password or
token, an access key id and a long hexadecimal string. Credentials often come
in parts, though: an account name here, its secret there, the server it opens a
line further. Such parts are weak evidence each, so they are linked by an
interval join: a weak part is reported only if a part that completes it starts
within ``reach`` characters in the same document. What lies inside an account name or
a URL is a piece of it and completes nothing, or every long URL would complete itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lethe.llm.frames import keyed_text

# kind, role, pattern, whether it is reported alone; the order breaks ties in output.
KINDS = (
    ("assign", "secret", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", True),
    ("access", "identifier", r"AKIA[A-Z0-9]{12,}", True),
    ("hex", "secret", r"[0-9a-f]{32,}", True),
    ("account", "identifier", r"""(?i)(?:user_?name|user|login|client_?id|account)["']?\x20*[:=]\x20*["']?[a-z0-9@._-]+""", False),
    ("endpoint", "endpoint", r"""(?:https?|ftp|jdbc|postgres|mysql|mongodb|redis|amqp)://[A-Za-z0-9._~:/?&=@%-]+""", False),
    ("opaque", "secret", r"[A-Za-z0-9+/_-]{20,}", False),
)
ASSIGNED_LENGTH = 8


def _hits(text: Column, number: int) -> Column:
    """Matches of one kind as structs, each with the length of the text since the last one."""
    kind, _, pattern, _ = KINDS[number]
    gaps, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def hit(pair: Column, i: Column) -> Column:
        value = pair["found"]
        if kind == "assign":
            good = F.length(F.regexp_extract(value, pattern, 2)) >= ASSIGNED_LENGTH
        elif kind == "opaque":
            good = value.rlike("[0-9]") & value.rlike("[a-z]") & value.rlike("[A-Z]")
        else:
            good = F.lit(True)
        return F.struct(
            F.lit(number).alias("kind"), i.alias("nth"), good.alias("good"),
            F.length(value).alias("size"), (F.length(pair["gap"]) + F.length(value)).alias("step"),
        )

    # The piece after the last match has no match beside it.
    pairs = F.arrays_zip(gaps.alias("gap"), found.alias("found"))
    return F.transform(F.filter(pairs, lambda p: p["found"].isNotNull()), hit)


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", reach: int = 200) -> DataFrame:
    """Secrets of every whole text: ``id_col`` and ``spans``, an array of
    ``(start, kind, end)`` with code-point positions, end exclusive.

    ``kind`` is the place in :data:`KINDS`. One row for each input row, repeated
    rows included; NULL and empty texts have an empty array.
    """
    source = keyed_text(docs, id_col, text_col)
    # Rows that share an id but not a text are told apart; equal rows share their spans.
    key = F.struct("id", F.xxhash64("text").alias("text"))
    hits = source.select(
        key.alias("key"), F.explode(F.flatten(F.array(*(_hits(F.col("text"), i) for i in range(len(KINDS))))))
    ).select("key", "col.*")
    along = Window.partitionBy("key", "kind").orderBy("nth")
    placed = (
        hits.distinct().withColumn("end", F.sum("step").over(along).cast("int")).where("good")
        .select("key", "kind", (F.col("end") - F.col("size")).alias("start"), "end")
    )

    def is_kind(test) -> Column:
        return F.col("kind").isin([i for i, k in enumerate(KINDS) if test(k)])

    near = Window.partitionBy("key").orderBy("start").rangeBetween(-reach, reach)
    before = Window.partitionBy("key").orderBy("start").rangeBetween(Window.unboundedPreceding, 0)
    alone = is_kind(lambda k: k[3])
    secret = is_kind(lambda k: k[1] == "secret")
    weak_holder = is_kind(lambda k: not k[3] and k[1] != "secret")
    held = secret & F.coalesce(F.max(F.when(weak_holder, F.col("end"))).over(before) > F.col("start"), F.lit(False))
    placed = placed.withColumn("held", held).where(alone | ~F.col("held"))
    inside = F.coalesce(F.max(F.when(alone, F.col("end"))).over(before) > F.col("start"), F.lit(False))
    completed = F.when(secret, F.count_if(~secret).over(near) > 0).otherwise(F.count_if(secret & ~F.col("held")).over(near) > 0)
    reported = (
        placed.withColumns({"alone": alone, "linked": ~inside & completed}).where("alone or linked")
        .groupBy("key").agg(F.array_sort(F.collect_list(F.struct("start", "kind", "end"))).alias("spans"))
    )
    all_rows = source.select("id", key.alias("key"))
    same = all_rows["key"].eqNullSafe(reported["key"])
    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")
    return all_rows.join(reported, same, "left").select(
        F.col("id").alias(id_col), F.coalesce("spans", none).alias("spans")
    )
