"""Career-level summaries that combine the per-player analytics.

Every input is first reduced to one row per player (map-side combined
aggregates), so the joins that assemble the summary are between tables of one
row per player and carry no skew, however many matches one player has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from courtside.functions import safe_ratio
from courtside.plans.players import match_sides
from courtside.plans.rankings import career_high_ranking, weeks_at_number_one
from courtside.plans.staging import OVERVIEW_CTE_SQL, RANKING_CTE_SQL, ranking_rows
from courtside.plans.tournaments import tournament_champions


def player_career_summary(overview: DataFrame, raw_matches: DataFrame,
                          raw_rankings: DataFrame) -> DataFrame:
    """One row per player in the overview: matches, wins, losses, first and last
    season, titles (tournaments whose final they alone won), best rank and
    weeks at number one (0 when never ranked first, NULL rank when unranked)."""
    sides = match_sides(overview, {"player_id": "winner_id"}, {"player_id": "loser_id"}, ["match_year"])
    record = (sides.groupBy("player_id")
              .agg(F.count(F.lit(1)).alias("matches"), F.count_if(F.col("won")).alias("wins"),
                   F.count_if(~F.col("won")).alias("losses"),
                   F.min("match_year").alias("first_year"), F.max("match_year").alias("last_year")))
    titles = (tournament_champions(raw_matches).where(F.col("champion_id").isNotNull())
              .groupBy(F.col("champion_id").alias("player_id")).agg(F.count(F.lit(1)).alias("titles")))
    best = career_high_ranking(raw_rankings).select(F.col("player").alias("player_id"), "best_rank")
    top = weeks_at_number_one(raw_rankings).select(F.col("player").alias("player_id"), "weeks")
    return (record.join(titles, "player_id", "left").join(best, "player_id", "left")
            .join(top, "player_id", "left")
            .select("player_id", "matches", "wins", "losses", "first_year", "last_year",
                    F.coalesce("titles", F.lit(0)).cast("bigint").alias("titles"), "best_rank",
                    F.coalesce("weeks", F.lit(0)).cast("bigint").alias("weeks_at_number_one")))


def surface_specialists(overview: DataFrame, min_matches: int = 10, margin_percent: int = 10) -> DataFrame:
    """Players whose win rate on a surface beats their overall win rate by at
    least ``margin_percent`` points, counting surfaces with at least ``min_matches``
    matches.  The margin is compared in whole numbers, so an edge of exactly that
    size counts."""
    sides = match_sides(overview, {"player_id": "winner_id"}, {"player_id": "loser_id"}, ["surface"])
    per_surface = (sides.where(F.col("surface").isNotNull()).groupBy("player_id", "surface")
                   .agg(F.count(F.lit(1)).alias("matches"), F.count_if(F.col("won")).alias("wins")))
    overall = (sides.groupBy("player_id")
               .agg(F.count(F.lit(1)).alias("all_matches"), F.count_if(F.col("won")).alias("all_wins")))
    n, wins, all_n, all_wins = (F.col(c).cast("decimal(18,0)") for c in ("matches", "wins", "all_matches", "all_wins"))
    return (per_surface.where(F.col("matches") >= min_matches)
            .join(overall, "player_id")
            .where((wins * all_n - all_wins * n) * 100 >= n * all_n * margin_percent)
            .withColumn("win_rate", safe_ratio("wins", "matches"))
            .withColumn("overall_win_rate", safe_ratio("all_wins", "all_matches"))
            .withColumn("edge", F.col("win_rate") - F.col("overall_win_rate"))
            .select("player_id", "surface", "matches", "win_rate", "overall_win_rate", "edge"))


# Reference SQL (DuckDB dialect) over the raw tables.
PLAYER_CAREER_SUMMARY_SQL = f"""
WITH {OVERVIEW_CTE_SQL},
s AS (SELECT winner_id AS player_id, match_year, 1 AS w FROM ov
      UNION ALL SELECT loser_id, match_year, 0 FROM ov),
rec AS (SELECT player_id, count(*) AS matches, CAST(sum(w) AS BIGINT) AS wins,
               CAST(count(*) - sum(w) AS BIGINT) AS losses,
               min(match_year) AS first_year, max(match_year) AS last_year FROM s GROUP BY player_id),
fin AS (SELECT tourney_id, min(winner_id) AS lo, max(winner_id) AS hi FROM ov
        WHERE round = 'F' GROUP BY tourney_id),
tit AS (SELECT lo AS player_id, count(*) AS titles FROM fin WHERE lo = hi GROUP BY lo),
{RANKING_CTE_SQL},
best AS (SELECT player AS player_id, min(rank) AS best_rank FROM rr GROUP BY player),
top AS (SELECT player AS player_id, count(DISTINCT day) AS weeks FROM rr WHERE rank = 1 GROUP BY player)
SELECT rec.player_id, matches, wins, losses, first_year, last_year,
       coalesce(titles, 0) AS titles, best_rank, coalesce(weeks, 0) AS weeks_at_number_one
FROM rec LEFT JOIN tit USING (player_id) LEFT JOIN best USING (player_id) LEFT JOIN top USING (player_id)
"""

SURFACE_SPECIALISTS_SQL = f"""
WITH {OVERVIEW_CTE_SQL},
s AS (SELECT winner_id AS player_id, surface, 1 AS w FROM ov
      UNION ALL SELECT loser_id, surface, 0 FROM ov),
ps AS (SELECT player_id, surface, count(*) AS matches, sum(w) AS wins FROM s
       WHERE surface IS NOT NULL GROUP BY player_id, surface),
al AS (SELECT player_id, sum(w) AS all_wins, count(*) AS all_matches, sum(w) / count(*) AS overall_win_rate
       FROM s GROUP BY player_id)
SELECT ps.player_id, ps.surface, ps.matches, ps.wins / ps.matches AS win_rate, al.overall_win_rate,
       ps.wins / ps.matches - al.overall_win_rate AS edge
FROM ps JOIN al USING (player_id)
WHERE ps.matches >= 10 AND 10 * (ps.wins * all_matches - all_wins * ps.matches) >= ps.matches * all_matches
"""


def head_to_head_by_surface(overview: DataFrame) -> DataFrame:
    """Head-to-head records split by surface: per unordered pair and surface
    (NULL surface its own group), matches and wins of each side."""
    m = overview.where(F.col("winner_id") != F.col("loser_id"))
    a = F.least("winner_id", "loser_id")
    b = F.greatest("winner_id", "loser_id")
    return (m.groupBy(a.alias("player_a"), b.alias("player_b"), "surface")
            .agg(F.count(F.lit(1)).alias("matches"),
                 F.count_if(F.col("winner_id") == a).alias("a_wins"),
                 F.count_if(F.col("winner_id") == b).alias("b_wins")))


def ranking_points_race(raw_rankings: DataFrame) -> DataFrame:
    """Each player's points on each ranking date of a year with the change from
    the player's previous list that year, for season race charts.  A player's
    points on a date are the largest among their rows of the best rank."""
    rows = ranking_rows(raw_rankings).withColumn("year", F.year("day").cast("int"))
    # Best rank first, then rows with points before rows without, then most points.
    best = F.min(F.struct("rank", F.col("points").isNull().alias("no_points"),
                          F.negative("points").alias("neg_points")))
    daily = (rows.groupBy("player", "year", "day").agg(best.alias("b"))
             .select("player", "year", F.col("day").alias("ranking_date"),
                     F.col("b.rank").alias("rank"), (-F.col("b.neg_points")).alias("points")))
    w = Window.partitionBy("player", "year").orderBy("ranking_date")
    return daily.withColumn("points_change", F.col("points") - F.lag("points").over(w))


HEAD_TO_HEAD_BY_SURFACE_SQL = f"""
WITH {OVERVIEW_CTE_SQL}
SELECT least(winner_id, loser_id) AS player_a, greatest(winner_id, loser_id) AS player_b, surface,
       count(*) AS matches,
       count(*) FILTER (WHERE winner_id = least(winner_id, loser_id)) AS a_wins,
       count(*) FILTER (WHERE winner_id = greatest(winner_id, loser_id)) AS b_wins
FROM ov WHERE winner_id <> loser_id GROUP BY 1, 2, 3
"""

RANKING_POINTS_RACE_SQL = f"""
WITH {RANKING_CTE_SQL},
best AS (SELECT player, day, min(rank) AS rank FROM rr GROUP BY player, day),
d AS (SELECT b.player, CAST(year(b.day) AS INTEGER) AS year, b.day AS ranking_date, b.rank,
             max(rr.points) AS points
      FROM best b JOIN rr ON rr.player = b.player AND rr.day = b.day AND rr.rank = b.rank
      GROUP BY b.player, b.day, b.rank)
SELECT player, year, ranking_date, rank, points,
       points - lag(points) OVER (PARTITION BY player, year ORDER BY ranking_date) AS points_change
FROM d
"""
