"""Each stage of the corpus pipeline on documents made up for the test."""

from __future__ import annotations

import os

import numpy as np
import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    # Made-up labels (odd documents are toxic) and a made-up benchmark item.
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(i, 1, i % 2) for i in range(200)], "doc_id long, quality int, toxic int").write.parquet(
        f"{path}/labels.parquet")
    spark.createDataFrame([(1, PASSAGE)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


PASSAGE = " ".join(f"item{i}" for i in range(30))


def documents(spark, texts):
    rows = [(i, text, "en", "web", None if text is None else len(text)) for i, text in texts]
    return spark.createDataFrame(rows, SCHEMA)


def ids(docs):
    return sorted((row.doc_id for row in docs.select("doc_id").collect()), key=repr)


def test_toxic_documents_go(spark, folder):
    rng = np.random.default_rng(0)
    common = [f"w{chr(97 + i)}{chr(97 + j)}" for i in range(8) for j in range(8)]
    texts = [(i, " ".join([*rng.choice(common, 12), "vile" if i % 2 else "kind"])) for i in range(240)]
    kept = pipeline.drop_toxic(spark, documents(spark, [*texts, (300, None), (301, "")]), folder)
    assert kept.columns == SCHEMA.replace(" long", "").replace(" string", "").split(", ")
    assert {i for i in ids(kept) if i < 300} == set(range(0, 240, 2)) and kept.where("doc_id >= 300").count() == 2


def test_one_document_of_a_group_stays(spark, folder):
    words = [f"w{i}" for i in range(100)]
    near = " ".join(["other", *words[1:]])
    docs = documents(spark, [(5, " ".join(words)), (3, " ".join(words)), (4, near), (6, None), (7, None), (8, ""),
                             (None, " ".join(words)), (9, "something else entirely")])
    assert ids(pipeline.drop_near_copies(spark, docs, folder)) == [3, 6, 7, 8, 9, None]


def test_texts_stay_in_place_while_copies_go(spark, folder):
    size = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = pipeline.drop_near_copies(spark, documents(spark, [(1, "a b c d e f"), (2, "a b c d e f"), (3, "g")]), folder)
        plan = kept._jdf.queryExecution().executedPlan().toString()
        assert ids(kept) == [1, 3] and "hashpartitioning" not in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", size)


def test_documents_with_benchmark_passages_go(spark, folder):
    docs = documents(spark, [(1, f"before {PASSAGE} after"), (2, PASSAGE.replace("item9 ", "changed ")), (3, "item1 item2"),
                             (4, None), (5, "")])
    assert ids(pipeline.drop_benchmark_passages(spark, docs, folder)) == [3, 4, 5]


def test_secrets_are_cut_out(spark, folder):
    docs = documents(spark, [(1, "my password=hunter2hunter2 ends"), (2, None), (3, ""), (4, "plain words")])
    kept = pipeline.redact_secrets(spark, docs, folder)
    assert {row.doc_id: (row.text, row.n_chars) for row in kept.collect()} == {
        1: ("my <secret> ends", 16), 2: (None, None), 3: ("", 0), 4: ("plain words", 11)}
    assert kept.columns == docs.columns


def test_tokens_decode_to_the_text(spark, folder):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    docs = documents(spark, [(1, "Hello world"), (1, "Hello world"), (2, None), (3, "é😀\n"), (None, "x")])
    rows = pipeline.encode_tokens(spark, docs, folder).collect()
    assert len(rows) == 5 and all(row.round_trip for row in rows)
    assert all(len(row.ids) == 4 * row.n_tokens for row in rows)


def test_stages_take_empty_tables(spark, folder):
    for _, stage in pipeline.STAGES:
        if stage is not pipeline.encode_tokens or "TOKENIZER_DIR" in os.environ:
            assert stage(spark, documents(spark, []), folder).count() == 0
