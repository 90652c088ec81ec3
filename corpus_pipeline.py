"""From raw documents to token ids, in five stages.

Each stage works on all that the one before it kept, and its output is written
before the next one starts, so a lost executor costs at most a part of one stage.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lethe.llm import byte_bpe, decontaminate, jaccard, pii, quality
from lethe.llm.frames import spare_name
from lethe.operators.sizing import broadcast_if_small, materialize

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
# Spark's limit for what it hands to Python at once, and the size that the stages need.
BATCH_SETTING, BATCH_SIZE = "spark.sql.execution.arrow.maxBytesPerBatch", "4m"


def in_small_batches(stage: Stage) -> Stage:
    """The stage, with its texts handed to Python a few megabytes at a time.

    Both the executor and its Python workers hold a batch whole, and 10,000 texts, Spark's
    own limit, can be of any size. The setting stays in the session, since a stage's
    rows are computed after it has returned; one that the session already has is kept.
    """

    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        if BATCH_SETTING not in spark.conf.getAll:
            spark.conf.set(BATCH_SETTING, BATCH_SIZE)
        return stage(spark, docs, sf_dir)

    return run


@in_small_batches
def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model learnt from ``labels`` scores at least 0.5. A NULL text is
    scored as an empty one; equal texts stay or go together."""
    model = quality.fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(model.score(F.col("text")) >= 0.5)


@in_small_batches
def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, exact copies included.

    Rows are told apart by a number of their own, so that ids may be NULL or repeat:
    of equal rows one stays, and another text under the id of a copy stays too. So do
    all texts without words.
    """
    key = spare_name(docs, "row_number")
    numbered = materialize(docs.withColumn(key, F.monotonically_increasing_id()))
    linked = jaccard.link_documents(numbered, id_col=key)
    copies = materialize(linked.where(F.col("component_id") < F.col(key)).select(key))
    return numbered.join(broadcast_if_small(copies), key, "left_anti").select(*docs.columns)


@in_small_batches
def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of ``benchmark``. NULL and empty texts stay, and so do
    other texts under the id of one that leaks; equal rows stay or go together."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    key = spare_name(docs, "row_key")
    keyed = docs.withColumn(key, F.struct(F.col("doc_id").isNull().alias("none"), F.coalesce("doc_id", F.lit(0)).alias("id"), F.xxhash64("text").alias("text")))
    leaks = materialize(decontaminate.find_benchmark_items(keyed, items, id_col=key).select(key).distinct())
    return keyed.join(broadcast_if_small(leaks), key, "left_anti").select(*docs.columns)


@in_small_batches
def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document, with personal data and the terms that reveal it generalised. NULL
    texts stay NULL, and repeated rows are all kept."""
    found = pii.find_personal_data(docs).where(F.size("spans") > 0).distinct()
    own_id, own_hash, spans = (spare_name(docs, name) for name in ("found_id", "found_hash", "spans"))
    found = broadcast_if_small(materialize(found.toDF(own_id, own_hash, spans)))
    same = F.col("doc_id").eqNullSafe(F.col(own_id)) & (F.xxhash64("text") == F.col(own_hash))
    clean = docs.join(found, same, "left").withColumn("text", pii.redact(F.col("text"), F.col(spans)))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean.select(*docs.columns)


@in_small_batches
def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, one row for each; NULL and empty texts have none."""
    return byte_bpe.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


STAGES = [
    ("quality", keep_good_text),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", redact_personal_data),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents`` in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
