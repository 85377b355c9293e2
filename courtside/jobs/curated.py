"""Jobs that write the curated tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtside.jobs.context import JobContext
from courtside.operators.scd2 import DuplicateKeyError, duplicate_keys
from courtside.plans import curated, match_log
from courtside.session import new_work_dir
from courtside.sources.sinks import VersionedTable, publish_table, rewrite_table


def sifted_matches(spark: SparkSession, raw_matches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The standardised matches in two parts: clean ones whose key occurs once, and all
    others with the ``reason`` why a row is unusable.  Only the others are shuffled whole."""
    matches = curated.standardised_matches(raw_matches)
    repeated = rewrite_table(curated.repeated_keys(matches), new_work_dir(spark, "repeated_keys"))
    alone, others = curated.split_by_key(matches, repeated)
    return alone, rewrite_table(curated.judged_matches(others), new_work_dir(spark, "judged_matches"))


def clean_matches(spark: SparkSession, root: str) -> DataFrame:
    """Write the clean match table, and beside it the rows set aside with the
    reason.  A table whose match key repeats is never published."""
    ctx = JobContext(spark, root)
    alone, judged = sifted_matches(spark, ctx.raw.matches)
    publish_table(judged.where("reason is not null"), ctx.path("quarantine", "matches"))
    table = VersionedTable(spark, ctx.path("curated", "matches"))
    folder, staged = table.stage(alone.unionByName(judged.where("reason is null").drop("reason")))
    if not duplicate_keys(staged, curated.MATCH_KEY).isEmpty():
        raise DuplicateKeyError("clean matches: (tourney_id, match_num) repeats")
    return table.commit(folder)


def player_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Write the player dimension."""
    ctx = JobContext(spark, root)
    return publish_table(curated.player_dimension(ctx.raw.players, ctx.raw.matches, ctx.raw.rankings),
                         ctx.path("curated", "players"))


def player_match_log(spark: SparkSession, root: str) -> DataFrame:
    """Write the clean matches once from each player's side."""
    return publish_table(match_log.player_match_log(clean_matches(spark, root)), JobContext(spark, root).path("curated", "player_match_log"))


def winning_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Every player's unbroken runs of wins among the clean matches."""
    return match_log.winning_streaks(match_log.player_match_log(clean_matches(spark, root)))
