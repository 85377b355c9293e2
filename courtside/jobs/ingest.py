"""The bulk load: archived CSV lines into typed raw tables.

The lines come from the files of a landing folder or from a table that holds
``(path, line_no, line)``.  Each dataset is parsed once into a staged table that
keeps every line's fields, position and whether it was rejected; the typed table
and the rejected lines are both written from it, so a lost executor only
recomputes its own splits.  Rerunning on the same lines yields identical tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from courtside.plans.ingest import loaded_rows, parse_lines, rejected_lines
from courtside.schemas import RAW_SCHEMAS
from courtside.session import new_work_dir
from courtside.sources.landing import (DATASET_PATTERNS, dataset_of, list_source_files,
                                       read_lines, select_source_files as datasets_of_files)
from courtside.sources.sinks import reset_table, rewrite_table
from courtside.sources.tables import read_table

DATASETS = list(DATASET_PATTERNS)


def archive_lines(spark: SparkSession, root: str) -> DataFrame:
    """The lines of the archive table as text; invalid UTF-8 bytes become U+FFFD."""
    return read_table(spark, root, "archive_lines").select(
        "path", "line_no", F.make_valid_utf8(F.col("line").cast("string")).alias("line"))


def dataset_lines(lines: DataFrame, dataset: str) -> DataFrame:
    """The lines of the files that feed ``dataset``."""
    return lines.where(dataset_of(F.col("path")) == dataset)


def load_dataset(lines: DataFrame, dataset: str, out_root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Load the lines of one dataset's files; returns the typed table, the rejected lines and
    the staged lines, as stored."""
    out_root = out_root.rstrip("/")
    staged = rewrite_table(parse_lines(lines, dataset), f"{out_root}/staging/{dataset}")
    loaded = rewrite_table(loaded_rows(staged, dataset), f"{out_root}/{dataset}")
    rejects = rewrite_table(rejected_lines(staged, dataset), f"{out_root}/rejects/{dataset}")
    return loaded, rejects, staged


def bulk_load(lines: dict[str, DataFrame], paths: DataFrame, out_root: str) -> DataFrame:
    """Full refresh of the three raw tables from the ``lines`` of each: they are
    first recreated empty, then loaded.  Returns one row per dataset: files selected
    among ``paths``, lines loaded and lines rejected."""
    out_root = out_root.rstrip("/")
    for dataset in DATASETS:
        reset_table(paths.sparkSession, f"{out_root}/{dataset}", RAW_SCHEMAS[dataset])
    files = (datasets_of_files(paths).where(F.col("dataset").isNotNull())
             .groupBy("dataset").agg(F.count(F.lit(1)).alias("files")))
    counts = []
    for dataset in DATASETS:
        _, _, staged = load_dataset(lines[dataset], dataset, out_root)
        counts.append(staged.agg(F.count_if(~F.col("rejected")).alias("rows_loaded"),
                                 F.count_if(F.col("rejected")).alias("rows_rejected"))
                      .select(F.lit(dataset).alias("dataset"), "rows_loaded", "rows_rejected"))
    summary = reduce(DataFrame.unionByName, counts)
    return (summary.join(files, "dataset", "left")
            .select("dataset", F.coalesce("files", F.lit(0)).alias("files"),
                    "rows_loaded", "rows_rejected"))


def load_folder(spark: SparkSession, landing_root: str, out_root: str) -> DataFrame:
    """Load the CSV files of a landing folder.  Hidden files and folders, whose
    names start with ``_`` or ``.``, are no input."""
    lines = {d: read_lines(spark, landing_root, pattern) for d, pattern in DATASET_PATTERNS.items()}
    visible = list_source_files(spark, landing_root).where(~F.col("path").rlike(r"(\A|/)[_.]"))
    return bulk_load(lines, visible, out_root)


def bulk_load_raw_archive(spark: SparkSession, root: str) -> DataFrame:
    lines = archive_lines(spark, root)
    return bulk_load({d: dataset_lines(lines, d) for d in DATASETS}, lines, new_work_dir(spark, "raw_load"))


def _load(spark: SparkSession, root: str, dataset: str) -> DataFrame:
    loaded, _, _ = load_dataset(dataset_lines(archive_lines(spark, root), dataset), dataset,
                                new_work_dir(spark, "raw_load"))
    return loaded


def load_matches_csv(spark: SparkSession, root: str) -> DataFrame:
    return _load(spark, root, "raw_matches")


def load_players_csv(spark: SparkSession, root: str) -> DataFrame:
    return _load(spark, root, "raw_players")


def load_rankings_csv(spark: SparkSession, root: str) -> DataFrame:
    return _load(spark, root, "raw_rankings")


def csv_reject_report(spark: SparkSession, root: str) -> DataFrame:
    """Every line that the loads reject: path, line number, dataset."""
    lines = archive_lines(spark, root)
    return reduce(DataFrame.unionByName,
                  [rejected_lines(parse_lines(dataset_lines(lines, d), d), d) for d in DATASETS])


def select_source_files(spark: SparkSession, root: str) -> DataFrame:
    """Which raw table each archived file feeds."""
    return datasets_of_files(read_table(spark, root, "archive_lines"))
