"""Streaming jobs over the stored tables of ``root``: each table is read as a
stream of its files, with new state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtside.session import new_work_dir
from courtside.sources.tables import table_path
from courtside.streaming import jobs


def streaming_matches_by_year_surface(spark: SparkSession, root: str) -> DataFrame:
    return jobs.matches_by_year_surface(spark, table_path(root, "raw_matches"), new_work_dir(spark, "stream_matches"))


def streaming_latest_rank_per_player(spark: SparkSession, root: str) -> DataFrame:
    return jobs.latest_rank_per_player(spark, table_path(root, "raw_rankings"), new_work_dir(spark, "stream_rankings"))


def streaming_live_rank_upsert(spark: SparkSession, root: str) -> DataFrame:
    return jobs.live_rank_upsert(spark, table_path(root, "ranking_pages"), new_work_dir(spark, "stream_live"))


def streaming_overview_history(spark: SparkSession, root: str) -> DataFrame:
    return jobs.overview_history(spark, table_path(root, "overview_runs"), new_work_dir(spark, "stream_history"))


def late_match_rows_by_week(spark: SparkSession, root: str) -> DataFrame:
    return jobs.weekly_counts_with_watermark(spark, table_path(root, "raw_matches"),
                                             new_work_dir(spark, "stream_weeks"), files_per_batch=100)
