"""Dashboard figures and series built on the overview and its yearly counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from courtside.plans.marts import unique_players
from courtside.plans.staging import OVERVIEW_CTE_SQL as _OV

# The documented surfaces, in the order the dashboard shows them.
SURFACES = ["Hard", "Clay", "Grass", "Carpet"]


def total_unique_players(overview: DataFrame) -> DataFrame:
    """One row: the number of distinct winner or loser ids."""
    return unique_players(overview).agg(F.count(F.lit(1)).alias("players"))


def matches_over_time(yearly: DataFrame, surfaces: list[str] | None = None) -> DataFrame:
    """Matches per year over all surfaces, or over the chosen ones."""
    if surfaces is not None:
        yearly = yearly.where(F.col("surface").isin(surfaces))
    return (yearly.groupBy("match_year")
            .agg(F.sum("matches").cast("bigint").alias("matches")))


def matches_by_surface_by_year(yearly: DataFrame) -> DataFrame:
    """One column per documented surface; other surface values are not counted.

    Conditional sums instead of ``pivot``: the column set is fixed, so no extra
    job is needed to discover pivot values and missing surfaces read 0."""
    aggs = [F.coalesce(F.sum(F.when(F.col("surface") == s, F.col("matches"))), F.lit(0))
            .cast("bigint").alias(s.lower()) for s in SURFACES]
    return (yearly.where(F.col("match_year").isNotNull())
            .groupBy("match_year").agg(*aggs))


def matches_year_over_year(yearly: DataFrame) -> DataFrame:
    """Per surface (NULL is its own series) the change from the previous calendar
    year; a missing year is not bridged."""
    known = yearly.where(F.col("match_year").isNotNull())
    w = (Window.partitionBy("surface").orderBy("match_year").rangeBetween(-1, -1))
    prev = F.sum("matches").over(w)
    return (known.select("surface", "match_year", "matches", prev.alias("previous_matches"))
            .withColumn("change", F.col("matches") - F.col("previous_matches")))


# Reference SQL (DuckDB dialect) over the raw tables.
TOTAL_UNIQUE_PLAYERS_SQL = f"""
WITH {_OV}
SELECT count(*) AS players FROM (
  SELECT winner_id AS id FROM ov UNION SELECT loser_id FROM ov)
"""

MATCHES_OVER_TIME_SQL = f"""
WITH {_OV}
SELECT match_year, count(*) AS matches FROM ov GROUP BY match_year
"""

MATCHES_BY_SURFACE_BY_YEAR_SQL = f"""
WITH {_OV}
SELECT match_year,
       count(*) FILTER (WHERE surface = 'Hard') AS hard,
       count(*) FILTER (WHERE surface = 'Clay') AS clay,
       count(*) FILTER (WHERE surface = 'Grass') AS grass,
       count(*) FILTER (WHERE surface = 'Carpet') AS carpet
FROM ov WHERE match_year IS NOT NULL GROUP BY match_year
"""

MATCHES_YEAR_OVER_YEAR_SQL = f"""
WITH {_OV},
y AS (SELECT surface, match_year, count(*) AS matches FROM ov
      WHERE match_year IS NOT NULL GROUP BY surface, match_year)
SELECT a.surface, a.match_year, a.matches, b.matches AS previous_matches,
       a.matches - b.matches AS change
FROM y a LEFT JOIN y b
  ON a.surface IS NOT DISTINCT FROM b.surface AND b.match_year = a.match_year - 1
"""
