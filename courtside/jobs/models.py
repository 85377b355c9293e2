"""Model queries: predictions for later seasons from earlier ones, and player strengths."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtside.jobs.context import JobContext
from courtside.jobs.curated import sifted_matches
from courtside.models import match_duration, match_winner, player_strength


def match_winner_model(spark: SparkSession, root: str) -> DataFrame:
    scored = match_winner.train_and_score(JobContext(spark, root).raw.matches)
    return scored.select("tourney_id", "match_num", "player_a", "player_b", "p_a_wins")


def match_duration_model(spark: SparkSession, root: str) -> DataFrame:
    return match_duration.train_and_score(JobContext(spark, root).raw.matches)


def player_strengths(spark: SparkSession, root: str) -> DataFrame:
    """Rate all players from the clean matches, so that beating strong opponents counts for more."""
    alone, judged = sifted_matches(spark, JobContext(spark, root).raw.matches)
    return player_strength.player_strengths(alone.unionByName(judged.where("reason is null").drop("reason")))
