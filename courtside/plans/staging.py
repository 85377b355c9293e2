"""Staging: the raw tables minus rows lacking their key columns.  Nothing is
deduplicated, so repeated rows keep counting downstream."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from courtside.functions import yyyymmdd_to_date

LIVE_COLUMNS = ["rk", "name", "points", "age", "scraped_at"]


def stg_raw_matches(raw: DataFrame) -> DataFrame:
    return raw.where(F.col("tourney_id").isNotNull() & F.col("match_num").isNotNull())


def stg_raw_players(raw: DataFrame) -> DataFrame:
    return raw.where(F.col("player_id").isNotNull())


def stg_raw_rankings(raw: DataFrame) -> DataFrame:
    return raw.where(F.col("ranking_date").isNotNull() & F.col("player").isNotNull())


def stg_live_rankings(raw: DataFrame) -> DataFrame:
    """Live rows with all five columns present; an empty name is not NULL."""
    cond = F.lit(True)
    for c in LIVE_COLUMNS:
        cond = cond & F.col(c).isNotNull()
    return raw.where(cond).select(*LIVE_COLUMNS)


def matches_with_both_players(matches: DataFrame) -> DataFrame:
    return matches.where(F.col("winner_id").isNotNull() & F.col("loser_id").isNotNull())


def overview_rows(raw_matches: DataFrame) -> DataFrame:
    """Staged matches with both players known, with the start date converted
    (``tourney_day``) and its year (``match_year``); all raw columns kept so that
    later plans can prune what they do not need."""
    return (matches_with_both_players(stg_raw_matches(raw_matches))
            .withColumn("tourney_day", yyyymmdd_to_date("tourney_date"))
            .withColumn("match_year", F.year("tourney_day").cast("int")))


def ranking_rows(raw_rankings: DataFrame) -> DataFrame:
    """Ranking rows with non-NULL player and rank and a real yyyymmdd date,
    converted to ``day``."""
    return (raw_rankings
            .where(F.col("player").isNotNull() & F.col("rank").isNotNull())
            .withColumn("day", yyyymmdd_to_date("ranking_date"))
            .where(F.col("day").isNotNull()))


# Reference SQL (DuckDB dialect) for the staged live table.
STG_LIVE_RANKINGS_SQL = """
SELECT rk, name, points, age, scraped_at FROM live_rankings
WHERE rk IS NOT NULL AND name IS NOT NULL AND points IS NOT NULL
  AND age IS NOT NULL AND scraped_at IS NOT NULL
"""

# Reference SQL building blocks (DuckDB dialect) shared by the analytics modules.
DATE_SQL = ("CASE WHEN {c} BETWEEN 10000101 AND 99991231 "
            "THEN CAST(try_strptime(CAST({c} AS VARCHAR), '%Y%m%d') AS DATE) END")

OVERVIEW_CTE_SQL = f"""ov AS (
  SELECT *, {DATE_SQL.format(c='tourney_date')} AS tourney_day,
         CAST(year({DATE_SQL.format(c='tourney_date')}) AS INTEGER) AS match_year
  FROM raw_matches
  WHERE tourney_id IS NOT NULL AND match_num IS NOT NULL
    AND winner_id IS NOT NULL AND loser_id IS NOT NULL)"""

STAGED_CTE_SQL = f"""st AS (
  SELECT *, CAST(year({DATE_SQL.format(c='tourney_date')}) AS INTEGER) AS match_year
  FROM raw_matches WHERE tourney_id IS NOT NULL AND match_num IS NOT NULL)"""

RANKING_CTE_SQL = f"""rr AS (
  SELECT *, {DATE_SQL.format(c='ranking_date')} AS day FROM raw_rankings
  WHERE player IS NOT NULL AND rank IS NOT NULL
    AND {DATE_SQL.format(c='ranking_date')} IS NOT NULL)"""

STG_RAW_MATCHES_SQL = "SELECT * FROM raw_matches WHERE tourney_id IS NOT NULL AND match_num IS NOT NULL"
STG_RAW_PLAYERS_SQL = "SELECT * FROM raw_players WHERE player_id IS NOT NULL"
STG_RAW_RANKINGS_SQL = "SELECT * FROM raw_rankings WHERE ranking_date IS NOT NULL AND player IS NOT NULL"
