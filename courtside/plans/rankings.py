"""Ranking analytics over the weekly ranking lists.

"Repeated rows do not change the result": every plan first reduces to one row
per (player, date) with the player's best rank that day, a grouped aggregate
with map-side combining, and works from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from courtside.plans.staging import RANKING_CTE_SQL as _RR, ranking_rows


def _best_rank_per_day(raw_rankings: DataFrame) -> DataFrame:
    return (ranking_rows(raw_rankings)
            .groupBy("player", "day").agg(F.min("rank").alias("rank")))


def weeks_at_number_one(raw_rankings: DataFrame) -> DataFrame:
    top = ranking_rows(raw_rankings).where(F.col("rank") == 1)
    return (top.groupBy("player")
            .agg(F.countDistinct("day").alias("weeks"),
                 F.min("day").alias("first_date"), F.max("day").alias("last_date")))


def career_high_ranking(raw_rankings: DataFrame) -> DataFrame:
    """Best rank, the first date it was reached, and distinct dates ranked.

    The (rank, date) minimum is taken as a struct minimum, so one aggregate finds
    the best rank and its earliest date together."""
    daily = _best_rank_per_day(raw_rankings)
    best = F.min(F.struct("rank", "day"))
    return (daily.groupBy("player")
            .agg(best.alias("b"), F.count(F.lit(1)).alias("dates_ranked"))
            .select("player", F.col("b.rank").alias("best_rank"),
                    F.col("b.day").alias("first_reached"), "dates_ranked"))


def weekly_rank_movement(raw_rankings: DataFrame) -> DataFrame:
    """Rank change from the player's previous ranking date (positive = climb)."""
    daily = _best_rank_per_day(raw_rankings)
    w = Window.partitionBy("player").orderBy("day")
    return (daily
            .select("player", F.col("day").alias("ranking_date"), "rank",
                    F.lag("day").over(w).alias("previous_date"),
                    F.lag("rank").over(w).alias("previous_rank"))
            .withColumn("change", F.col("previous_rank") - F.col("rank")))


def year_end_top_rankings(raw_rankings: DataFrame, top: int = 10) -> DataFrame:
    """The top ``top`` (ties kept) of each year's last ranking list.

    The year-end dates are a tiny aggregate (one per year), so the semi-join
    against them is broadcast by adaptive execution."""
    r = ranking_rows(raw_rankings).withColumn("year", F.year("day").cast("int"))
    year_end = r.groupBy("year").agg(F.max("day").alias("day"))
    last = r.join(year_end, ["year", "day"], "left_semi").where(F.col("rank") <= top)
    return (last.select("year", F.col("day").alias("ranking_date"), "player", "rank", "points")
            .distinct())


def number_one_streaks(raw_rankings: DataFrame) -> DataFrame:
    """Maximal runs of consecutive ranking lists at rank 1, per player.

    Each list date gets its ordinal among all list dates (a window over the
    distinct dates only: one row per week, tiny next to the rankings).  Within a
    player's rank-1 dates, ordinal minus position is constant along an unbroken
    run (gaps-and-islands), so runs are a plain group-by."""
    r = ranking_rows(raw_rankings)
    dates = r.select("day").distinct()
    ordinals = dates.select("day", F.row_number().over(Window.orderBy("day")).alias("ordinal"))
    top = r.where(F.col("rank") == 1).select("player", "day").distinct()
    top = top.join(ordinals, "day")
    w = Window.partitionBy("player").orderBy("ordinal")
    islands = top.withColumn("island", F.col("ordinal") - F.row_number().over(w))
    return (islands.groupBy("player", "island")
            .agg(F.min("day").alias("start_date"), F.max("day").alias("end_date"),
                 F.count(F.lit(1)).alias("lists"))
            .drop("island"))


# Reference SQL (DuckDB dialect) over the raw tables.
WEEKS_AT_NUMBER_ONE_SQL = f"""
WITH {_RR}
SELECT player, count(DISTINCT day) AS weeks, min(day) AS first_date, max(day) AS last_date
FROM rr WHERE rank = 1 GROUP BY player
"""

CAREER_HIGH_RANKING_SQL = f"""
WITH {_RR},
b AS (SELECT player, min(rank) AS best_rank, count(DISTINCT day) AS dates_ranked FROM rr GROUP BY player)
SELECT b.player, b.best_rank, min(rr.day) AS first_reached, b.dates_ranked
FROM b JOIN rr ON rr.player = b.player AND rr.rank = b.best_rank
GROUP BY b.player, b.best_rank, b.dates_ranked
"""

WEEKLY_RANK_MOVEMENT_SQL = f"""
WITH {_RR},
d AS (SELECT player, day AS ranking_date, min(rank) AS rank FROM rr GROUP BY player, day)
SELECT player, ranking_date, rank,
       lag(ranking_date) OVER (PARTITION BY player ORDER BY ranking_date) AS previous_date,
       lag(rank) OVER (PARTITION BY player ORDER BY ranking_date) AS previous_rank,
       lag(rank) OVER (PARTITION BY player ORDER BY ranking_date) - rank AS change
FROM d
"""

YEAR_END_TOP_RANKINGS_SQL = f"""
WITH {_RR},
ye AS (SELECT CAST(year(day) AS INTEGER) AS year, max(day) AS day FROM rr GROUP BY 1)
SELECT DISTINCT ye.year, rr.day AS ranking_date, rr.player, rr.rank, rr.points
FROM rr JOIN ye ON rr.day = ye.day WHERE rr.rank <= 10
"""

NUMBER_ONE_STREAKS_SQL = f"""
WITH {_RR},
dates AS (SELECT day, row_number() OVER (ORDER BY day) AS ordinal FROM (SELECT DISTINCT day FROM rr)),
top AS (SELECT DISTINCT player, day FROM rr WHERE rank = 1),
isl AS (SELECT t.player, t.day, d.ordinal - row_number() OVER (PARTITION BY t.player ORDER BY d.ordinal) AS g
        FROM top t JOIN dates d USING (day))
SELECT player, min(day) AS start_date, max(day) AS end_date, count(*) AS lists
FROM isl GROUP BY player, g
"""
