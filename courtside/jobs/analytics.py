"""Read-only analytics queries over the raw tables of ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtside.jobs.context import JobContext
from courtside.plans import (careers, dashboards, marts, match_log, players, previews, quality, rankings, staging, tournaments,
                             turning_points)


def _overview(spark: SparkSession, root: str) -> DataFrame:
    return staging.overview_rows(JobContext(spark, root).raw.matches)


def _yearly(spark: SparkSession, root: str) -> DataFrame:
    return marts.matches_over_years(marts.dashboard_overview(JobContext(spark, root).raw.matches))


# Dashboards
def total_unique_players(spark: SparkSession, root: str) -> DataFrame:
    return dashboards.total_unique_players(_overview(spark, root))


def matches_over_time(spark: SparkSession, root: str) -> DataFrame:
    return dashboards.matches_over_time(_yearly(spark, root))


def matches_by_surface_by_year(spark: SparkSession, root: str) -> DataFrame:
    return dashboards.matches_by_surface_by_year(_yearly(spark, root))


def matches_year_over_year(spark: SparkSession, root: str) -> DataFrame:
    return dashboards.matches_year_over_year(_yearly(spark, root))


# Players
def player_win_loss_by_year(spark: SparkSession, root: str) -> DataFrame:
    return players.player_win_loss_by_year(_overview(spark, root))


def match_preview(spark: SparkSession, root: str) -> DataFrame:
    raw = JobContext(spark, root).raw
    return previews.match_preview(raw.matches, raw.rankings)


def head_to_head(spark: SparkSession, root: str) -> DataFrame:
    return players.head_to_head(_overview(spark, root))


def surface_win_rate(spark: SparkSession, root: str) -> DataFrame:
    return players.surface_win_rate(_overview(spark, root))


def player_serve_totals_by_year(spark: SparkSession, root: str) -> DataFrame:
    return players.player_serve_totals_by_year(JobContext(spark, root).raw.matches)


def break_point_stats(spark: SparkSession, root: str) -> DataFrame:
    return players.break_point_stats(JobContext(spark, root).raw.matches)


def winner_age_profile(spark: SparkSession, root: str) -> DataFrame:
    return players.winner_age_profile(JobContext(spark, root).raw.matches)


def top_ace_leaders(spark: SparkSession, root: str) -> DataFrame:
    return players.top_ace_leaders(JobContext(spark, root).raw.matches)


def distinct_opponents_approx(spark: SparkSession, root: str) -> DataFrame:
    return players.distinct_opponents_approx(_overview(spark, root))


def frequent_winners_approx(spark: SparkSession, root: str) -> DataFrame:
    return players.frequent_winners(_overview(spark, root))


def match_minutes_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return players.match_minutes_quantiles(_overview(spark, root))


# Tournaments and seasons
def tournament_champions(spark: SparkSession, root: str) -> DataFrame:
    return tournaments.tournament_champions(JobContext(spark, root).raw.matches)


def tournament_summary(spark: SparkSession, root: str) -> DataFrame:
    return tournaments.tournament_summary(JobContext(spark, root).raw.matches)


def upset_rate_by_level(spark: SparkSession, root: str) -> DataFrame:
    return tournaments.upset_rate_by_level(JobContext(spark, root).raw.matches)


def score_decomposition(spark: SparkSession, root: str) -> DataFrame:
    return tournaments.score_decomposition(JobContext(spark, root).raw.matches)


def retirement_walkover_rate(spark: SparkSession, root: str) -> DataFrame:
    return tournaments.retirement_walkover_rate(JobContext(spark, root).raw.matches)


# Rankings
def weeks_at_number_one(spark: SparkSession, root: str) -> DataFrame:
    return rankings.weeks_at_number_one(JobContext(spark, root).raw.rankings)


def career_high_ranking(spark: SparkSession, root: str) -> DataFrame:
    return rankings.career_high_ranking(JobContext(spark, root).raw.rankings)


def weekly_rank_movement(spark: SparkSession, root: str) -> DataFrame:
    return rankings.weekly_rank_movement(JobContext(spark, root).raw.rankings)


def year_end_top_rankings(spark: SparkSession, root: str) -> DataFrame:
    return rankings.year_end_top_rankings(JobContext(spark, root).raw.rankings)


def number_one_streaks(spark: SparkSession, root: str) -> DataFrame:
    return rankings.number_one_streaks(JobContext(spark, root).raw.rankings)


# Validation
def raw_null_profile(spark: SparkSession, root: str) -> DataFrame:
    raw = JobContext(spark, root).raw
    return quality.raw_null_profile({"raw_matches": raw.matches, "raw_players": raw.players,
                                     "raw_rankings": raw.rankings, "live_rankings": raw.live})


def domain_violations(spark: SparkSession, root: str) -> DataFrame:
    raw = JobContext(spark, root).raw
    return quality.domain_violations(raw.matches, raw.players)


def orphan_references(spark: SparkSession, root: str) -> DataFrame:
    raw = JobContext(spark, root).raw
    return quality.orphan_references(spark, raw.matches, raw.rankings, raw.players)


def invalid_dates_report(spark: SparkSession, root: str) -> DataFrame:
    raw = JobContext(spark, root).raw
    return quality.invalid_dates_report(raw.matches, raw.rankings)


def duplicate_match_keys(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_match_keys(JobContext(spark, root).raw.matches)


def player_record_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return quality.player_record_duplicates(JobContext(spark, root).raw.players)


def duplicate_ranking_keys(spark: SparkSession, root: str) -> DataFrame:
    raw = JobContext(spark, root).raw
    return quality.duplicate_ranking_keys(raw.rankings, raw.players)


def seed_performance(spark: SparkSession, root: str) -> DataFrame:
    return tournaments.seed_performance(JobContext(spark, root).raw.matches)


# Careers
def player_career_summary(spark: SparkSession, root: str) -> DataFrame:
    raw = JobContext(spark, root).raw
    return careers.player_career_summary(staging.overview_rows(raw.matches), raw.matches, raw.rankings)


def surface_specialists(spark: SparkSession, root: str) -> DataFrame:
    return careers.surface_specialists(_overview(spark, root))


def head_to_head_by_surface(spark: SparkSession, root: str) -> DataFrame:
    return careers.head_to_head_by_surface(_overview(spark, root))


def ranking_points_race(spark: SparkSession, root: str) -> DataFrame:
    return careers.ranking_points_race(JobContext(spark, root).raw.rankings)


# Entries and paths
def schedule_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return match_log.schedule_conflicts(JobContext(spark, root).raw.matches)


def draw_paths(spark: SparkSession, root: str) -> DataFrame:
    return match_log.draw_paths(JobContext(spark, root).raw.matches)


def ranking_turning_points(spark: SparkSession, root: str) -> DataFrame:
    return turning_points.ranking_turning_points(JobContext(spark, root).raw.rankings)
