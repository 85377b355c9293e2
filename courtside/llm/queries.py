"""The operations applied to whole tables with production settings.

Each function takes a session and the folder that holds the tables as
``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from courtside.llm import (chat_format, decontamination, hard_negatives, id_files, infilling, language_id, packing,
                           quality_rules, sharding, shingle_join, token_counts, url_filter, vector_search)
from courtside.llm.tokenizing import broadcast_tokenizer
from courtside.session import new_work_dir
from courtside.sources.tables import read_table

URL_RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"),
             ("com/fr/", "allow"), ("com/de/", "block")]


def id_remainder(divisor: int) -> Column:
    """A fixed split of documents into folds by their id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    counted = token_counts.count_tokens(read_table(spark, root, "documents"),
                                        broadcast_tokenizer(spark, "byte_bpe_50k.json"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 512)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens."""
    return packing.pack_documents(read_table(spark, root, "documents"), broadcast_tokenizer(spark, "word_bpe_49k.json"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes."""
    return sharding.assign_shards(read_table(spark, root, "documents"), shards=40).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document, learned from four fifths of the labels."""
    documents = read_table(spark, root, "documents")
    model = quality_rules.fit_rules(documents, read_table(spark, root, "labels"), id_remainder(5) != 0)
    return quality_rules.score_quality(documents.select("doc_id", "text"), model).select(
        "doc_id", (id_remainder(5) == 0).alias("held_out"), "score", "predicted")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    documents = read_table(spark, root, "documents")
    model = language_id.fit_language_model(documents, id_remainder(3) != 1)
    return language_id.predict_languages(documents.select("doc_id", "text"), model).select(
        "doc_id", (id_remainder(3) == 1).alias("held_out"), "lang_pred", "score")


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 80% of their five-word shingles."""
    return shingle_join.near_duplicates(read_table(spark, root, "documents"), percent=80, size=5)


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    return url_filter.judge_urls(read_table(spark, root, "pages").select("page_id", "url"), rules)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 most similar vectors of every twentieth vector."""
    return vector_search.most_similar(read_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def speaker_perspectives(spark: SparkSession, root: str) -> DataFrame:
    """Every conversation as a training text from the view of each speaker."""
    return chat_format.render_perspectives(read_table(spark, root, "conversations"))


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items contained in documents, word for word or slightly changed."""
    return decontamination.find_passages(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def infilled_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document rearranged to fill in its middle, with digests of the outcome
    and of the text rebuilt from it."""
    made = infilling.fill_in_middle(read_table(spark, root, "documents"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(infilling.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def stored_token_ids(spark: SparkSession, root: str) -> DataFrame:
    """The token ids of all documents written to files, and what these files hold."""
    path = new_work_dir(spark, "token-ids")
    id_files.write_ids(read_table(spark, root, "documents"), broadcast_tokenizer(spark, "byte_bpe_50k.json"), path)
    return id_files.read_ids(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def mined_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives of every hundredth vector.  The labels of every seventh are moved
    to the next class first, as noise that the mining has to live with."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.hard_negatives(read_table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0, label=label)
