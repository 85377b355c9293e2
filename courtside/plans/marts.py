"""The five analytics tables and the distinct-player list.

Joins to the player table come after a partial aggregation wherever the mart is
an aggregate: matches are first reduced per winner (map-side combine, so a player
who wins a third of all matches never lands whole in one task), then joined to
the much smaller player dimension.  Because every pre-aggregated column is a sum
or a count, regrouping after the join reproduces join-then-aggregate exactly,
including players listed more than once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from courtside.functions import full_name, safe_ratio, yyyymmdd_to_date
from courtside.plans.staging import (matches_with_both_players, stg_raw_matches,
                                     stg_raw_players, stg_raw_rankings)
from courtside.schemas import OVERVIEW_COLUMNS


def dashboard_overview(raw_matches: DataFrame) -> DataFrame:
    """One row per staged match with both players known; the start date becomes
    a date (NULL when impossible).  Unknown players are kept: there is no join."""
    m = matches_with_both_players(stg_raw_matches(raw_matches))
    return m.select(
        "tourney_id", "tourney_name", "surface",
        yyyymmdd_to_date("tourney_date").alias("tourney_date"),
        "winner_id", "loser_id", "minutes",
    )


def matches_over_years(overview: DataFrame) -> DataFrame:
    """Matches per start year and surface, NULL groups kept, years ascending
    with the NULL year last (then surfaces, NULL last, so the order is stable)."""
    return (overview
            .groupBy(F.year("tourney_date").cast("int").alias("match_year"), "surface")
            .agg(F.count(F.lit(1)).alias("matches"))
            .orderBy(F.asc_nulls_last("match_year"), F.asc_nulls_last("surface")))


def player_ranking_history(raw_rankings: DataFrame, raw_players: DataFrame) -> DataFrame:
    """Every staged ranking row named through an inner join on the player id.

    This mart is row-level, so it cannot pre-aggregate; the join is an equi-join
    that adaptive execution turns into a broadcast when the player side is
    measured small, and into a sort-merge join with skew splitting otherwise."""
    r = stg_raw_rankings(raw_rankings)
    p = stg_raw_players(raw_players).select("player_id", "name_first", "name_last")
    return (r.join(p, r.player == p.player_id, "inner")
             .select(yyyymmdd_to_date("ranking_date").alias("ranking_date"),
                     "player",
                     full_name("name_first", "name_last").alias("player_name"),
                     "rank", "points"))


def _serve_means() -> dict:
    """Per-match values whose unweighted means the serve mart reports."""
    return {
        "avg_aces": F.col("w_ace").cast("double"),
        "avg_double_faults": F.col("w_df").cast("double"),
        "first_serve_in_pct": safe_ratio("w_1stIn", "w_svpt"),
        "first_serve_win_pct": safe_ratio("w_1stWon", "w_1stIn"),
        "second_serve_win_pct": safe_ratio("w_2ndWon", F.col("w_svpt") - F.col("w_1stIn")),
    }


def player_serve_stats(raw_matches: DataFrame, raw_players: DataFrame) -> DataFrame:
    """Per winner: matches won with serve data and unweighted means of per-match
    values and ratios.  A ratio with a NULL part or zero divisor leaves that one
    mean; a mean over nothing is NULL."""
    m = stg_raw_matches(raw_matches).where(
        F.col("winner_id").isNotNull() & (F.col("w_svpt") > 0))
    means = _serve_means()
    partial = [F.count(F.lit(1)).alias("n")]
    for name, value in means.items():
        partial += [F.sum(value).alias(f"s_{name}"), F.count(value).alias(f"c_{name}")]
    per_winner = m.groupBy("winner_id").agg(*partial)
    p = stg_raw_players(raw_players).select("player_id", "name_first", "name_last")
    joined = per_winner.join(p, per_winner.winner_id == p.player_id, "inner")
    final = [F.sum("n").alias("matches_won")]
    for name in means:
        final.append(F.try_divide(F.sum(f"s_{name}"), F.sum(f"c_{name}")).alias(name))
    return (joined.groupBy("player_id", "name_first", "name_last").agg(*final)
            .select("player_id", "name_first", "name_last",
                    full_name("name_first", "name_last").alias("full_name"),
                    "matches_won", *means.keys()))


def player_wins_by_surface(raw_matches: DataFrame, raw_players: DataFrame) -> DataFrame:
    """Wins per named winner and surface (surface compared exactly)."""
    m = stg_raw_matches(raw_matches).where(
        F.col("winner_id").isNotNull() & F.col("surface").isNotNull())
    per_winner = m.groupBy("winner_id", "surface").agg(F.count(F.lit(1)).alias("n"))
    p = stg_raw_players(raw_players).select("player_id", "name_first", "name_last")
    joined = per_winner.join(p, per_winner.winner_id == p.player_id, "inner")
    return (joined.groupBy("player_id", "name_first", "name_last", "surface")
            .agg(F.sum("n").alias("wins"))
            .select("player_id", "name_first", "name_last",
                    full_name("name_first", "name_last").alias("full_name"),
                    "surface", "wins"))


def unique_players(overview: DataFrame) -> DataFrame:
    """Distinct ids seen as winner or loser in the overview (one scan, then a
    distinct with partial aggregation)."""
    ids = overview.select(F.explode(F.array("winner_id", "loser_id")).alias("player_id"))
    return ids.where(F.col("player_id").isNotNull()).distinct()


MART_COLUMNS = {"dashboard_overview": OVERVIEW_COLUMNS}


# Reference SQL (DuckDB dialect); the tests compare the plan above with it.
UNIQUE_PLAYERS_SQL = """
SELECT DISTINCT player_id FROM (
  SELECT winner_id AS player_id FROM raw_matches
  WHERE tourney_id IS NOT NULL AND match_num IS NOT NULL AND winner_id IS NOT NULL AND loser_id IS NOT NULL
  UNION ALL
  SELECT loser_id FROM raw_matches
  WHERE tourney_id IS NOT NULL AND match_num IS NOT NULL AND winner_id IS NOT NULL AND loser_id IS NOT NULL)
"""
