"""Player analytics over the match overview and the staged matches.

The pattern throughout: turn each match row into one row per side with
``explode`` (no self-join), then aggregate with a partial (map-side) step, so a
very busy player is combined inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from courtside.functions import safe_ratio, yyyymmdd_to_date
from courtside.plans.staging import OVERVIEW_CTE_SQL as _OV, STAGED_CTE_SQL as _ST, stg_raw_matches


def match_sides(df: DataFrame, winner: dict[str, str], loser: dict[str, str], keep: list[str]) -> DataFrame:
    """One row per side of each match: ``won`` plus the given per-side columns."""
    names = list(winner)

    def side(mapping: dict[str, str], won: bool):
        return F.struct(F.lit(won).alias("won"),
                        *[F.col(src).alias(dst) for dst, src in mapping.items()])

    return (df.select(*keep, F.explode(F.array(side(winner, True), side(loser, False))).alias("s"))
              .select(*keep, "s.won", *[f"s.{n}" for n in names]))


def player_win_loss_by_year(overview: DataFrame) -> DataFrame:
    """Wins and losses per player and season (rows with an unknown year left out)."""
    sides = match_sides(overview.where(F.col("match_year").isNotNull()),
                   {"player_id": "winner_id"}, {"player_id": "loser_id"}, ["match_year"])
    return (sides.groupBy("player_id", "match_year")
            .agg(F.count_if(F.col("won")).alias("wins"),
                 F.count_if(~F.col("won")).alias("losses")))


def head_to_head(overview: DataFrame) -> DataFrame:
    """Record of every unordered pair that met: the pair key is (smaller id,
    larger id), so both orientations of a rivalry land in one group."""
    m = overview.where(F.col("winner_id") != F.col("loser_id"))
    a = F.least("winner_id", "loser_id")
    b = F.greatest("winner_id", "loser_id")
    return (m.groupBy(a.alias("player_a"), b.alias("player_b"))
            .agg(F.count(F.lit(1)).alias("matches"),
                 F.count_if(F.col("winner_id") == a).alias("a_wins"),
                 F.count_if(F.col("winner_id") == b).alias("b_wins"),
                 F.min("tourney_day").alias("first_date"),
                 F.max("tourney_day").alias("last_date")))


def surface_win_rate(overview: DataFrame) -> DataFrame:
    sides = match_sides(overview.where(F.col("surface").isNotNull()),
                   {"player_id": "winner_id"}, {"player_id": "loser_id"}, ["surface"])
    return (sides.groupBy("player_id", "surface")
            .agg(F.count_if(F.col("won")).alias("wins"),
                 F.count_if(~F.col("won")).alias("losses"))
            .withColumn("win_rate", safe_ratio("wins", F.col("wins") + F.col("losses"))))


def _staged_with_year(raw_matches: DataFrame) -> DataFrame:
    return (stg_raw_matches(raw_matches)
            .withColumn("match_year", F.year(yyyymmdd_to_date("tourney_date")).cast("int")))


_SERVE = ["svpt", "1stIn", "1stWon", "2ndWon"]


def player_serve_totals_by_year(raw_matches: DataFrame) -> DataFrame:
    """Season serve totals per player over matches won and lost, with
    ratio-of-sums percentages."""
    m = _staged_with_year(raw_matches).where(F.col("match_year").isNotNull())
    cols = ["ace", "df"] + _SERVE
    sides = match_sides(m, {"player_id": "winner_id", **{c: f"w_{c}" for c in cols}},
                   {"player_id": "loser_id", **{c: f"l_{c}" for c in cols}}, ["match_year"])
    counted = F.col("player_id").isNotNull()
    for c in _SERVE:
        counted = counted & F.col(c).isNotNull()
    t = (sides.where(counted).groupBy("player_id", "match_year")
         .agg(F.count(F.lit(1)).alias("matches"),
              F.sum("ace").alias("aces"), F.sum("df").alias("double_faults"),
              F.sum("svpt").alias("serve_points"), F.sum("1stIn").alias("first_in"),
              F.sum("1stWon").alias("first_won"), F.sum("2ndWon").alias("second_won")))
    return (t.withColumn("first_in_pct", safe_ratio("first_in", "serve_points"))
             .withColumn("first_won_pct", safe_ratio("first_won", "first_in"))
             .withColumn("second_won_pct",
                         safe_ratio("second_won", F.col("serve_points") - F.col("first_in"))))


def break_point_stats(raw_matches: DataFrame) -> DataFrame:
    """Career break points faced and saved per player, as winner or loser."""
    m = stg_raw_matches(raw_matches)
    sides = match_sides(m, {"player_id": "winner_id", "faced": "w_bpFaced", "saved": "w_bpSaved"},
                   {"player_id": "loser_id", "faced": "l_bpFaced", "saved": "l_bpSaved"}, [])
    counted = (F.col("player_id").isNotNull() & F.col("faced").isNotNull()
               & F.col("saved").isNotNull())
    return (sides.where(counted).groupBy("player_id")
            .agg(F.count(F.lit(1)).alias("matches"),
                 F.sum("faced").alias("faced"), F.sum("saved").alias("saved"))
            .withColumn("saved_pct", safe_ratio("saved", "faced")))


def winner_age_profile(raw_matches: DataFrame) -> DataFrame:
    m = (_staged_with_year(raw_matches)
         .where(F.col("winner_id").isNotNull() & F.col("loser_id").isNotNull()
                & F.col("match_year").isNotNull()))
    return (m.groupBy("match_year")
            .agg(F.count(F.lit(1)).alias("matches"),
                 F.avg("winner_age").alias("avg_winner_age"),
                 F.avg("loser_age").alias("avg_loser_age"),
                 F.min("winner_age").alias("youngest_winner"),
                 F.max("winner_age").alias("oldest_winner")))


def top_ace_leaders(raw_matches: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` players by aces in each season (ties broken by player id).

    Aces are first summed per (season, player) - a shuffle on that pair - and the
    ranking window then runs per season over one row per player."""
    m = _staged_with_year(raw_matches).where(F.col("match_year").isNotNull())
    sides = match_sides(m, {"player_id": "winner_id", "aces": "w_ace"},
                   {"player_id": "loser_id", "aces": "l_ace"}, ["match_year"])
    totals = (sides.where(F.col("player_id").isNotNull() & F.col("aces").isNotNull())
              .groupBy("match_year", "player_id").agg(F.sum("aces").alias("aces")))
    w = Window.partitionBy("match_year").orderBy(F.desc("aces"), F.asc("player_id"))
    return (totals.withColumn("position", F.row_number().over(w))
            .where(F.col("position") <= top)
            .select("match_year", "position", "player_id", "aces"))


def distinct_opponents_approx(overview: DataFrame, rsd: float | None = None) -> DataFrame:
    """Number of distinct opponents per player.

    By default the count is exact: distinct (player, opponent) pairs are far
    fewer than matches (a rivalry repeats), and Spark's distinct aggregation
    de-duplicates them map-side before the shuffle.  With ``rsd`` set, a
    HyperLogLog++ sketch per player is merged instead - fixed memory per player
    whatever the number of opponents, for graphs whose pair count explodes."""
    m = overview.where(F.col("winner_id") != F.col("loser_id"))
    pairs = match_sides(m, {"player_id": "winner_id", "opponent": "loser_id"},
                   {"player_id": "loser_id", "opponent": "winner_id"}, [])
    count = (F.count_distinct("opponent") if rsd is None
             else F.approx_count_distinct("opponent", rsd))
    return pairs.groupBy("player_id").agg(count.alias("opponents"))


def frequent_winners(overview: DataFrame, share: float = 0.01) -> DataFrame:
    """Players who won at least ``share`` of all overview rows, with their wins.

    Counts are exact: a grouped count with map-side combining is one pass and
    holds one counter per distinct winner per task, so the answer needs no
    sketch; the total is the sum of these counts."""
    wins = overview.groupBy("winner_id").agg(F.count(F.lit(1)).alias("wins"))
    total = wins.agg(F.sum("wins")).scalar()
    return (wins.where(F.col("wins") / total >= share)
            .select(F.col("winner_id").alias("player_id"), "wins"))


def match_minutes_quantiles(overview: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of minutes per (surface,
    best_of).  ``percentile_approx`` returns actual values with rank error at most
    n/accuracy, and merges its summaries map-side."""
    m = overview.where(F.col("minutes").isNotNull())
    q = F.percentile_approx("minutes", [0.5, 0.9, 0.99], accuracy)
    return (m.groupBy("surface", "best_of")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("surface", "best_of", "n",
                    F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


# Reference SQL (DuckDB dialect) over the raw tables.
PLAYER_WIN_LOSS_BY_YEAR_SQL = f"""
WITH {_OV},
s AS (SELECT winner_id AS player_id, match_year, 1 AS w, 0 AS l FROM ov
      UNION ALL SELECT loser_id, match_year, 0, 1 FROM ov)
SELECT player_id, match_year, CAST(sum(w) AS BIGINT) AS wins, CAST(sum(l) AS BIGINT) AS losses
FROM s WHERE match_year IS NOT NULL GROUP BY player_id, match_year
"""

HEAD_TO_HEAD_SQL = f"""
WITH {_OV}
SELECT least(winner_id, loser_id) AS player_a, greatest(winner_id, loser_id) AS player_b,
       count(*) AS matches,
       count(*) FILTER (WHERE winner_id = least(winner_id, loser_id)) AS a_wins,
       count(*) FILTER (WHERE winner_id = greatest(winner_id, loser_id)) AS b_wins,
       min(tourney_day) AS first_date, max(tourney_day) AS last_date
FROM ov WHERE winner_id <> loser_id GROUP BY 1, 2
"""

SURFACE_WIN_RATE_SQL = f"""
WITH {_OV},
s AS (SELECT winner_id AS player_id, surface, 1 AS w, 0 AS l FROM ov
      UNION ALL SELECT loser_id, surface, 0, 1 FROM ov)
SELECT player_id, surface, CAST(sum(w) AS BIGINT) AS wins, CAST(sum(l) AS BIGINT) AS losses,
       sum(w) / (sum(w) + sum(l)) AS win_rate
FROM s WHERE surface IS NOT NULL GROUP BY player_id, surface
"""

PLAYER_SERVE_TOTALS_BY_YEAR_SQL = f"""
WITH {_ST},
s AS (SELECT winner_id AS player_id, match_year, w_ace AS ace, w_df AS df, w_svpt AS svpt,
             w_1stIn AS fin, w_1stWon AS fwon, w_2ndWon AS swon FROM st
      UNION ALL
      SELECT loser_id, match_year, l_ace, l_df, l_svpt, l_1stIn, l_1stWon, l_2ndWon FROM st)
SELECT player_id, match_year, count(*) AS matches,
       CAST(sum(ace) AS BIGINT) AS aces, CAST(sum(df) AS BIGINT) AS double_faults,
       CAST(sum(svpt) AS BIGINT) AS serve_points, CAST(sum(fin) AS BIGINT) AS first_in,
       CAST(sum(fwon) AS BIGINT) AS first_won, CAST(sum(swon) AS BIGINT) AS second_won,
       sum(fin) / nullif(sum(svpt), 0) AS first_in_pct,
       sum(fwon) / nullif(sum(fin), 0) AS first_won_pct,
       sum(swon) / nullif(sum(svpt) - sum(fin), 0) AS second_won_pct
FROM s
WHERE player_id IS NOT NULL AND svpt IS NOT NULL AND fin IS NOT NULL AND fwon IS NOT NULL
  AND swon IS NOT NULL AND match_year IS NOT NULL
GROUP BY player_id, match_year
"""

BREAK_POINT_STATS_SQL = f"""
WITH {_ST},
s AS (SELECT winner_id AS player_id, w_bpFaced AS faced, w_bpSaved AS saved FROM st
      UNION ALL SELECT loser_id, l_bpFaced, l_bpSaved FROM st)
SELECT player_id, count(*) AS matches, CAST(sum(faced) AS BIGINT) AS faced,
       CAST(sum(saved) AS BIGINT) AS saved, sum(saved) / nullif(sum(faced), 0) AS saved_pct
FROM s WHERE player_id IS NOT NULL AND faced IS NOT NULL AND saved IS NOT NULL
GROUP BY player_id
"""

WINNER_AGE_PROFILE_SQL = f"""
WITH {_ST}
SELECT match_year, count(*) AS matches, avg(winner_age) AS avg_winner_age,
       avg(loser_age) AS avg_loser_age, min(winner_age) AS youngest_winner,
       max(winner_age) AS oldest_winner
FROM st WHERE winner_id IS NOT NULL AND loser_id IS NOT NULL AND match_year IS NOT NULL
GROUP BY match_year
"""

TOP_ACE_LEADERS_SQL = f"""
WITH {_ST},
s AS (SELECT winner_id AS player_id, match_year, w_ace AS aces FROM st
      UNION ALL SELECT loser_id, match_year, l_ace FROM st),
t AS (SELECT match_year, player_id, CAST(sum(aces) AS BIGINT) AS aces FROM s
      WHERE player_id IS NOT NULL AND aces IS NOT NULL AND match_year IS NOT NULL
      GROUP BY match_year, player_id),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY match_year ORDER BY aces DESC, player_id)
                     AS INTEGER) AS position FROM t)
SELECT match_year, position, player_id, aces FROM r WHERE position <= 10
"""

FREQUENT_WINNERS_SQL = f"""
WITH {_OV}
SELECT winner_id AS player_id, count(*) AS wins FROM ov GROUP BY winner_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM ov)
"""

DISTINCT_OPPONENTS_SQL = f"""
WITH {_OV},
p AS (SELECT winner_id AS player_id, loser_id AS opponent FROM ov WHERE winner_id <> loser_id
      UNION ALL SELECT loser_id, winner_id FROM ov WHERE winner_id <> loser_id)
SELECT player_id, count(DISTINCT opponent) AS opponents FROM p GROUP BY player_id
"""
