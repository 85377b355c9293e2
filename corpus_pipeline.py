"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and returns those that
it keeps, with the same columns; the last returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from courtside.llm import decontamination, language_id, packing, quality_rules, shingle_join
from courtside.llm.queries import id_remainder
from courtside.llm.tables import written
from courtside.llm.tokenizing import broadcast_tokenizer
from courtside.sources.tables import read_table


def whole(docs: DataFrame) -> DataFrame:
    """``text`` with all columns as ``document``, so that none is mistaken for a result."""
    return docs.select("text", F.struct("*").alias("document"))


def numbered(docs: DataFrame) -> DataFrame:
    """Each row as ``document`` with a ``number``, written once so that the numbers stay."""
    return written(docs.select(F.monotonically_increasing_id().alias("number"), F.struct("*").alias("document")), "numbered")


def without(docs: DataFrame, numbers: DataFrame) -> DataFrame:
    """The documents of ``numbered`` rows except those with a number in ``numbers``."""
    return docs.join(written(numbers.select("number").distinct(), "left-out"), "number", "left_anti").select("document.*")


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are in some language: null texts and texts without any
    letter go."""
    model = language_id.fit_language_model(docs, id_remainder(3) != 1)
    if not model.families:  # nothing to learn from
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return language_id.predict_languages(whole(docs), model).where(F.col("lang_pred") != language_id.UNKNOWN).select("document.*")


def classify_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the rules, learned from the labels, take for good.  Without
    any label all stay."""
    model = quality_rules.fit_rules(docs, read_table(spark, sf_dir, "labels"), id_remainder(5) != 0)
    return quality_rules.score_quality(whole(docs), model).where("predicted = 1").select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near-duplicates, that of the smallest id; null
    ids come last.  Different texts stay, also where they share an id."""
    docs = numbered(docs)
    groups = shingle_join.near_duplicates(docs, id_column="number", text_column="document.text")
    groups = groups.where("n_links > 0").select(F.col("doc_id").alias("number"), "component_id")
    members = written(groups.join(docs.select("number", "document.doc_id"), "number"), "group-members")
    kept = members.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "number")).alias("least"))
    return without(docs, members.join(kept.select("least.number"), "number", "left_anti"))


def remove_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that hold no passage of the benchmark."""
    docs = numbered(docs)
    found = decontamination.find_passages(docs, read_table(spark, sf_dir, "benchmark"), id_column="number", text_column="document.text")
    return without(docs, found.select(F.col("doc_id").alias("number")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the remaining documents in sequences of at most 4096 tokens."""
    return packing.pack_documents(docs, broadcast_tokenizer(spark, "word_bpe_49k.json"))


STAGES = [("language", identify_language), ("quality", classify_quality), ("near_duplicates", drop_near_duplicates),
          ("benchmark", remove_benchmark), ("packing", pack_sequences)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``, each written before the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"stage-{name}")
    return docs
