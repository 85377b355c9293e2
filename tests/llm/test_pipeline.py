"""The stages from documents to sequences on small tables made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from courtside.llm import language_id, quality_rules, words

SCHEMA = "doc_id long, text string, lang string, Score double, _row string"


def prose(seed, n):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghij", k=5)) for _ in range(n))


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, prose(999, 30))], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_stages_keep_the_documents_own_columns(spark, root):
    rows = [(i, prose(i, 40) if i % 2 else "||| 123 ### " * 30, "en", 0.5 + i, f"r{i}") for i in range(40)]
    rows += [(50, None, "en", 1.0, "x"), (51, prose(1, 40), None, 2.0, "copy"), (52, prose(999, 30), "de", 3.0, "benchmark")]
    docs = spark.createDataFrame(rows, SCHEMA)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, root)
        assert kept.columns == docs.columns, name
        assert {tuple(r) for r in kept.collect()} <= set(rows), name
        docs = spark.createDataFrame(kept.collect(), SCHEMA)
    left = {r.doc_id for r in docs.collect()}
    assert {1, 3, 5} <= left and not left & {50, 51, 52}


@pytest.mark.parametrize("rows", [[], [(1, None, "en", 1.0, "")], [(1, "some text", None, 1.0, "")]])
def test_stages_take_tables_without_anything_to_learn_from(spark, root, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, root)
    assert corpus_pipeline.pack_sequences(spark, docs, root).count() == sum(r[1] is not None for r in rows)


def test_models_learn_nothing_from_alike_or_missing_texts(spark):
    docs = spark.createDataFrame([(i, None) for i in range(20)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(20)], "doc_id long, quality int")
    scores = {r.score for r in quality_rules.score_quality(docs, quality_rules.fit_rules(docs, labels, F.lit(True))).collect()}
    assert len(scores) == 1 and 0 < scores.pop() < 1
    model = language_id.fit_language_model(docs.withColumn("lang", F.lit("en")), F.lit(True))
    judged = language_id.predict_languages(docs.withColumn("text", F.lit("words")), model).collect()
    assert {(r.lang_pred, r.score) for r in judged} == {("und", 0.0)}


def test_slices_hold_few_bytes_or_one_text():
    half = words.BYTES_AT_ONCE // 2
    texts = words.pa.array(["a" * n for n in (0, 5, half, half, 5 * half, 3, 0)] + [None])
    parts = list(words.slices(texts))
    assert words.pa.concat_arrays(parts).equals(texts)
    assert all(len(part) == 1 or len(words.text_bytes(part)[0]) <= words.BYTES_AT_ONCE for part in parts) and len(parts) < 5
