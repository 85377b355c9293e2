"""What was known about the two players of a match before its tournament began."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from courtside.functions import yyyymmdd_to_date
from courtside.operators.asof import latest_on_or_before
from courtside.plans.staging import DATE_SQL, RANKING_CTE_SQL, ranking_rows

FORM_DAYS = 364


def _before(played: DataFrame, key: list[str], columns: list[str], since: int) -> DataFrame:
    """Each of ``columns`` summed over the key's earlier start days, from ``since``
    days before on; other columns stay.  A tournament can carry several start dates;
    its own matches are taken out again."""
    anywhere = Window.partitionBy(*key).orderBy("day").rangeBetween(since, -1)
    here = Window.partitionBy(*key, "tourney_id").orderBy("day").rangeBetween(since, -1)
    return played.withColumns({
        c: F.coalesce(F.sum(c).over(anywhere), F.lit(0)) - F.coalesce(F.sum(c).over(here), F.lit(0)) for c in columns})


def match_preview(raw_matches: DataFrame, raw_rankings: DataFrame) -> DataFrame:
    """One row per match and pair of players, the smaller id as ``player_a``: ranks
    on the tournament's start date, wins and losses of the 364 days before it and
    earlier meetings.  Which of the two won the match has no influence.

    Start dates are held as day numbers, over which windows can range.  Form is summed
    per player and tournament before a player's rows come together."""
    a_won = F.col("winner_id") < F.col("loser_id")
    matches = (raw_matches.select("tourney_id", "match_num", F.unix_date(yyyymmdd_to_date("tourney_date")).alias("day"),
                                  F.least("winner_id", "loser_id").alias("player_a"), F.greatest("winner_id", "loser_id").alias("player_b"),
                                  a_won.cast("int").alias("won_a"), (~a_won).cast("int").alias("won_b"))
               .where("tourney_id is not null and match_num is not null and day is not null and player_a < player_b")
               .groupBy("tourney_id", "match_num", "day", "player_a", "player_b")
               .agg(F.max("won_a").alias("won_a"), F.max("won_b").alias("won_b")))

    entries = matches.select("tourney_id", "day", F.inline(F.array(
        F.struct(F.col("player_a").alias("player"), F.col("won_a").alias("wins"), F.col("won_b").alias("losses")),
        F.struct(F.col("player_b").alias("player"), F.col("won_b").alias("wins"), F.col("won_a").alias("losses"))))
    ).groupBy("player", "tourney_id", "day").agg(F.sum("wins").alias("wins"), F.sum("losses").alias("losses"))
    lists = ranking_rows(raw_rankings).groupBy("player", F.unix_date("day").alias("day")).agg(F.min("rank").alias("found"))
    form = _before(latest_on_or_before(entries, lists, "player", "day"), ["player"], ["wins", "losses"], -FORM_DAYS)

    preview = _before(matches, ["player_a", "player_b"], ["won_a", "won_b"], Window.unboundedPreceding)
    for side in "ab":
        preview = preview.join(form.select(
            "tourney_id", "day", F.col("player").alias(f"player_{side}"), F.col("found").alias(f"rank_{side}"),
            F.col("wins").alias(f"year_wins_{side}"), F.col("losses").alias(f"year_losses_{side}")),
            ["tourney_id", "day", f"player_{side}"])
    return preview.select(
        "tourney_id", "match_num", F.date_from_unix_date("day").alias("start_date"), "player_a", "player_b", "rank_a", "rank_b", "year_wins_a",
        "year_losses_a", "year_wins_b", "year_losses_b", F.col("won_a").alias("meetings_won_a"), F.col("won_b").alias("meetings_won_b"))


_PAST = "SELECT count(*) FROM m WHERE m.tourney_id <> g.tourney_id AND m.d < g.d AND "
_YEAR = f"{_PAST} m.d >= g.d - {FORM_DAYS} AND "
_RANK = "SELECT arg_max(rank, day) FROM lists WHERE day <= g.d AND player = "

MATCH_PREVIEW_SQL = f"""
WITH {RANKING_CTE_SQL},
lists AS (SELECT player, day, min(rank) AS rank FROM rr GROUP BY ALL),
m AS (SELECT DISTINCT tourney_id, match_num, {DATE_SQL.format(c='tourney_date')} AS d, winner_id AS w, loser_id AS l
      FROM raw_matches WHERE tourney_id IS NOT NULL AND match_num IS NOT NULL AND d IS NOT NULL AND w <> l),
g AS (SELECT DISTINCT tourney_id, match_num, d, least(w, l) AS a, greatest(w, l) AS b FROM m)
SELECT tourney_id, match_num, d, a, b, ({_RANK} a), ({_RANK} b),
  ({_YEAR} w = a), ({_YEAR} l = a), ({_YEAR} w = b), ({_YEAR} l = b),
  ({_PAST} w = a AND l = b), ({_PAST} w = b AND l = a)
FROM g
"""
