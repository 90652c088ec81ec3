"""Each operator over the standard tables of a folder, with production parameters.

A query takes ``(spark, folder)``, where ``<folder>/<table>.parquet`` holds a
table, and returns a summary of what its operator found or wrote: counts,
digests and spans, one row for each document or page.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lethe.llm import (
    byte_bpe, decontaminate, embeddings, fill_middle, jaccard, pii, quality, secrets, substrings, token_files, warc,
)
from lethe.sources.sinks import fresh_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _listed(spans: Column, kinds: list[str]) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*map(F.lit, kinds))
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ","
    )


def _spans_summary(found: DataFrame, kinds: list[str], base: int) -> DataFrame:
    """Counts of the first ``base`` kinds, the digest of their spans, and all spans."""

    def count(n: int) -> Column:
        # The lambda takes the span alone: Spark would fill a second parameter with its place.
        return F.size(F.filter("spans", lambda s: s["kind"] == n)).cast("bigint")

    counts = [count(n).alias(f"n_{kind}") for n, kind in enumerate(kinds[:base])]
    own = F.filter("spans", lambda s: s["kind"] < base)
    return found.select(
        "doc_id", *counts, F.sha2(_listed(own, kinds), 256).alias("base_sha256"), _listed(F.col("spans"), kinds).alias("spans")
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets and linked credential parts of every document."""
    found = secrets.find_secrets(_table(spark, folder, "documents"))
    return _spans_summary(found, [k[0] for k in secrets.KINDS], 3)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, by a model that a third of the labels never touches."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = quality.fit_quality(docs, _table(spark, folder, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded to token ids and decoded again."""
    vocabulary = _tokenizer("byte_bpe_multi_50k.tiktoken")
    encoded = byte_bpe.encode_documents(_table(spark, folder, "documents"), vocabulary)
    return byte_bpe.decode_documents(encoded, vocabulary).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def web_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to WARC archives and read back from them."""
    location = fresh_dir(spark, "warc")
    warc.write_warc(_table(spark, folder, "pages"), location)
    return warc.read_warc(spark, location).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document written to token shards and looked up again by its key."""
    docs = _table(spark, folder, "documents")
    files = token_files.write_token_files(docs, fresh_dir(spark, "tokens"), _tokenizer("byte_bpe_50k.json"))
    return token_files.read_token_files(files, docs).select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item and the share of it they hold."""
    return decontaminate.find_benchmark_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data and revealing terms of every document."""
    found = pii.find_personal_data(_table(spark, folder, "documents"))
    return _spans_summary(found, list(pii.KINDS), 4)


def repeats_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the long passages that an earlier document has."""
    cut = substrings.remove_repeats(_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near duplicates."""
    return jaccard.link_documents(_table(spark, folder, "documents"))


def middle_filling(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as a fill-in-the-middle example, and rebuilt from it."""
    made = fill_middle.fill_middle(_table(spark, folder, "documents"))
    return made.select(
        "doc_id", F.col("n_chars").alias("n"), "form", "prefix_chars", "middle_chars", F.sha2("example", 256).alias("output_sha256"),
        F.sha2(fill_middle.restore(F.col("example"), F.col("form")), 256).alias("restored_sha256"),
    )


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding with its number of near duplicates and its group."""
    linked = embeddings.link_embeddings(_table(spark, folder, "embeddings"))
    return linked.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
