"""Every stage from raw documents to token ids, on made-up rows with repeated ids and odd texts."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pytest

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, row_number int, n_chars int, spans string"


def prose(rng, n):
    return " ".join(f"w{rng.randrange(4000)}" for _ in range(n))


@pytest.fixture
def folder(spark, tmp_path):
    rng = random.Random(8)
    labelled = [(i, prose(rng, 60) if i % 2 else "spam " * 60) for i in range(100)]
    spark.createDataFrame(labelled, "doc_id bigint, text string").write.parquet(str(tmp_path / "labelled.parquet"))
    spark.createDataFrame([(i, i % 2, 0) for i, _ in labelled], "doc_id bigint, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, prose(rng, 30)), (2, None)], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def texts(df):
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=repr)


def frame(spark, pairs):
    return spark.createDataFrame([(i, t, 7, len(t or ""), "x") for i, t in pairs], SCHEMA)


def test_duplicates_are_told_apart_by_id_and_text(spark, folder):
    rng = random.Random(9)
    a, b, c = (prose(rng, 80) for _ in range(3))
    data = frame(spark, [(1, a), (5, a), (5, b), (6, c), (6, c), (None, c + " end"), (8, None), (8, None), (9, "")])
    kept = corpus_pipeline.keep_one_of_each_group(spark, data, folder)
    assert kept.columns == data.columns
    found = texts(kept)
    assert sorted(t or "" for _, t in found)[:3] == ["", "", ""] and len(found) == 6
    assert sum(t == a for _, t in found) == 1 and (5, b) in found and sum(t in (c, c + " end") for _, t in found) == 1


def test_leaks_are_told_apart_by_id_and_text(spark, folder):
    item = spark.read.parquet(f"{folder}/benchmark.parquet").where("item_id = 1").first().text
    clean = prose(random.Random(10), 50)
    data = frame(spark, [(1, "x " + item), (1, clean), (2, clean), (2, clean), (None, item), (None, clean), (3, None)])
    assert texts(corpus_pipeline.drop_benchmark_leaks(spark, data, folder)) == sorted([(1, clean), (2, clean), (2, clean), (None, clean), (3, None)], key=repr)


def test_poor_texts_go_and_personal_data_is_hidden(spark, folder):
    labelled = [tuple(r) for r in spark.read.parquet(f"{folder}/labelled.parquet").collect()]
    kept = corpus_pipeline.keep_good_text(spark, frame(spark, [*labelled, labelled[1]]), folder)
    assert texts(kept) == sorted([(i, t) for i, t in labelled if i % 2] + [labelled[1]], key=repr)
    # An invented address.
    data = frame(spark, [(1, "to a.b@c.example now"), (1, "to a.b@c.example now"), (2, None)] + [(i, "to us now") for i in range(3, 90)])
    hidden = corpus_pipeline.redact_personal_data(spark, data, folder)
    assert texts(hidden.where("doc_id < 3")) == [(1, "to [EMAIL] now")] * 2 + [(2, None)]
    assert hidden.where("doc_id = 1").first().n_chars == len("to [EMAIL] now") and hidden.columns == data.columns


def test_empty_tables_pass_every_stage(spark, folder):
    docs = frame(spark, [(1, "x")]).where("false")
    for _, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, folder)
        assert docs.count() == 0
    if os.path.exists(os.environ.get("TOKENIZER_DIR", "")):
        assert corpus_pipeline.encode(spark, docs, folder).count() == 0


def test_stages_hand_texts_to_python_a_few_megabytes_at_a_time(spark, folder):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"n": [len(batch)], "bytes": [batch.nbytes]})

    rows = spark.range(3000, numPartitions=1).selectExpr("id doc_id", "concat(id, repeat(' word', 2000)) text")
    kept = corpus_pipeline.keep_one_of_each_group(spark, frame(spark, [(1, "x")]), folder)
    found = rows.mapInArrow(sizes, "n bigint, bytes bigint").collect()
    assert kept.count() == 1 and sum(r.n for r in found) == 3000
    assert max(r.bytes for r in found) < 5 << 20


def test_a_batch_size_of_the_session_is_kept(spark, folder):
    session = spark.newSession()
    session.conf.set(corpus_pipeline.BATCH_SETTING, "1m")
    corpus_pipeline.drop_benchmark_leaks(session, frame(session, [(1, "x")]), folder)
    assert session.conf.get(corpus_pipeline.BATCH_SETTING) == "1m"
