"""Matches from each player's side: the match log, winning streaks, clashing entries
and champions' paths."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from courtside.functions import yyyymmdd_to_date
from courtside.plans.curated import CLEAN_MATCHES_SQL
from courtside.plans.staging import DATE_SQL, stg_raw_matches
from courtside.plans.tournaments import TOURNAMENT_CHAMPIONS_SQL, tournament_champions

MATCH = ["tourney_id", "tourney_name", "surface", "tourney_level", "tourney_date", "match_num", "round", "best_of", "score", "minutes"]
FACTS = ["id", "name", "seed", "entry", "hand", "ht", "ioc", "age", "rank", "rank_points"]
SERVE = ["ace", "df", "svpt", "1stIn", "1stWon", "2ndWon", "SvGms", "bpSaved", "bpFaced"]
ROUNDS = ["R128", "R64", "R32", "R16", "QF", "SF", "F"]
CONFLICT_DAYS = 6


def _side(won: bool) -> Column:
    sides = [("winner", "w"), ("loser", "l")][::1 if won else -1]
    columns = [F.lit(won).alias("won")]
    for role, (side, _) in zip(("player", "opponent"), sides):
        columns += [(F.col(f"{side}_seed").cast("string") if fact == "seed" else F.col(f"{side}_{fact}")).alias(f"{role}_{fact}") for fact in FACTS]
    for role, (_, side) in zip("po", sides):
        columns += [F.col(f"{side}_{count}").alias(f"{role}_{count}") for count in SERVE]
    return F.struct(*columns)


def player_match_log(clean_matches: DataFrame) -> DataFrame:
    """Each clean match twice: as the winner's match and as the loser's."""
    return clean_matches.select(*MATCH, F.inline(F.array(_side(True), _side(False))))


def winning_streaks(log: DataFrame) -> DataFrame:
    """Every player's unbroken runs of wins and the opponent who ended them.

    A match belongs to a streak by the number of losses before it.  Losses are summed
    by season first and then within each season, so that no task has to hold a busy
    player's whole career.  Only runs of wins leave a season's task, not matches."""
    played = log.where("tourney_date is not null").select(
        "player_id", F.year("tourney_date").alias("season"), "tourney_date", "tourney_id", "match_num", "won", "opponent_id")
    by_season = Window.partitionBy("player_id").orderBy("season")
    seasons = played.groupBy("player_id", "season").agg(F.count_if(~F.col("won")).alias("lost")).select(
        "player_id", "season", (F.sum("lost").over(by_season) - F.col("lost")).alias("earlier"))
    before = (Window.partitionBy("player_id", "season").orderBy("tourney_date", "tourney_id", "match_num")
              .rowsBetween(Window.unboundedPreceding, -1))
    place = F.struct("tourney_date", "tourney_id", "match_num")
    runs = (played.withColumn("lost", F.count_if(~F.col("won")).over(before)).groupBy("player_id", "season", "lost")
            .agg(F.min(F.when(F.col("won"), place)).alias("first"), F.count_if("won").alias("wins"),
                 F.max(F.when(F.col("won"), F.col("tourney_date"))).alias("last_date"),
                 F.max(F.when(~F.col("won"), F.col("opponent_id"))).alias("ended_by"))
            .where("wins > 0 or lost = 0"))  # a season's first loss may end a streak of the season before
    return (runs.join(seasons, ["player_id", "season"]).groupBy("player_id", (F.col("earlier") + F.col("lost")).alias("losses"))
            .agg(F.min("first").alias("first"), F.sum("wins").alias("wins"), F.max("last_date").alias("last_date"), F.max("ended_by").alias("ended_by"))
            .where("wins > 0").select("player_id", F.col("first.tourney_id").alias("start_tourney_id"), F.col("first.match_num").alias("start_match_num"),
                                      "wins", F.col("first.tourney_date").alias("first_date"), "last_date", "ended_by"))


def schedule_conflicts(raw_matches: DataFrame) -> DataFrame:
    """Tournaments a player entered within six days of another one they entered.

    Entries are counted per player and day first; what a window then adds up per
    player is bounded by the calendar."""
    staged = stg_raw_matches(raw_matches)
    starts = staged.groupBy("tourney_id").agg(F.min(yyyymmdd_to_date("tourney_date")).alias("start_date")).where("start_date is not null")
    entered = (staged.select("tourney_id", F.explode(F.array("winner_id", "loser_id")).alias("player_id"))
               .where("player_id is not null").distinct().join(starts, "tourney_id"))
    near = (Window.partitionBy("player_id").orderBy(F.unix_date("start_date")).rangeBetween(-CONFLICT_DAYS, CONFLICT_DAYS))
    days = entered.groupBy("player_id", "start_date").agg(F.count(F.lit(1)).alias("n")).select(
        "player_id", "start_date", (F.sum("n").over(near) - 1).alias("conflicts")).where("conflicts > 0")
    return entered.join(days, ["player_id", "start_date"]).select("player_id", "tourney_id", "start_date", "conflicts")


def draw_paths(raw_matches: DataFrame) -> DataFrame:
    """Each champion's rounds from their first match to the final, with the match
    played there, ``missing`` where there is none, ``unclear`` where several or a
    loss contradict the title."""
    champions = tournament_champions(raw_matches).where("champion_id is not null").select("tourney_id", "champion_id")
    fields = ["tourney_id", "match_num", "round", "winner_id", "loser_id"]
    place = F.array_position(F.lit(ROUNDS), F.col("round"))
    matches = raw_matches.select(*fields).dropna().where(F.col("round").isin(ROUNDS)).join(champions, "tourney_id")
    own = matches.where("champion_id in (winner_id, loser_id)").distinct().withColumn("place", place.cast("int"))
    won = (F.col("winner_id") == F.col("champion_id")) & (F.col("loser_id") != F.col("champion_id"))
    rounds = own.groupBy("tourney_id", "champion_id", "place").agg(
        F.when((F.count(F.lit(1)) == 1) & F.bool_and(won), F.struct(F.min("match_num").alias("match_num"), F.min("loser_id").alias("opponent_id"))).alias("match"))
    paths = rounds.groupBy("tourney_id", "champion_id").agg(F.map_from_entries(F.collect_list(F.struct("place", F.struct("match")))).alias("found"),
                                                            F.min("place").alias("first"))
    steps = paths.select("tourney_id", "champion_id", "found", F.explode(F.sequence("first", F.lit(len(ROUNDS)))).alias("place"))
    match = F.col("found")[F.col("place")]
    status = F.when(match.isNull(), "missing").when(match["match"].isNull(), "unclear").otherwise("played")
    return steps.select("tourney_id", F.get(F.lit(ROUNDS), F.col("place") - 1).alias("round"), "champion_id", status.alias("status"),
                        match["match"]["match_num"].alias("match_num"), match["match"]["opponent_id"].alias("opponent_id"))


def _side_sql(won: bool) -> str:
    (a, x), (b, y) = [("winner", "w"), ("loser", "l")][::1 if won else -1]
    facts = [f"CAST({side}_seed AS VARCHAR)" if fact == "seed" else f"{side}_{fact}" for side in (a, b) for fact in FACTS]
    return f"SELECT {', '.join(MATCH)}, {won}, {', '.join(facts)}, {', '.join(f'{s}_{c}' for s in (x, y) for c in SERVE)} FROM c"


PLAYER_MATCH_LOG_SQL = f"WITH c AS ({CLEAN_MATCHES_SQL}) {_side_sql(True)} UNION ALL {_side_sql(False)}"

WINNING_STREAKS_SQL = f"""
WITH c AS ({CLEAN_MATCHES_SQL}),
s AS (SELECT winner_id AS p, loser_id AS o, true AS won, tourney_date AS d, tourney_id AS t, match_num AS m FROM c
      UNION ALL SELECT loser_id, winner_id, false, tourney_date, tourney_id, match_num FROM c),
g AS (SELECT *, count(*) FILTER (NOT won) OVER (PARTITION BY p ORDER BY d, t, m ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS g
      FROM s WHERE d IS NOT NULL)
SELECT p, first(t ORDER BY d, t, m) FILTER (won), first(m ORDER BY d, t, m) FILTER (won), count(*) FILTER (won),
  min(d) FILTER (won), max(d) FILTER (won), max(o) FILTER (NOT won)
FROM g GROUP BY p, g HAVING bool_or(won)
"""

SCHEDULE_CONFLICTS_SQL = f"""
WITH st AS (SELECT * FROM raw_matches WHERE tourney_id IS NOT NULL AND match_num IS NOT NULL),
t AS (SELECT tourney_id, min({DATE_SQL.format(c='tourney_date')}) AS d FROM st GROUP BY tourney_id),
e AS (SELECT DISTINCT p, tourney_id, d FROM (SELECT winner_id AS p, tourney_id FROM st UNION ALL SELECT loser_id, tourney_id FROM st)
      JOIN t USING (tourney_id) WHERE p IS NOT NULL AND d IS NOT NULL)
SELECT a.p, a.tourney_id, a.d, count(*) FROM e a JOIN e b ON a.p = b.p AND a.tourney_id <> b.tourney_id AND abs(a.d - b.d) <= {CONFLICT_DAYS}
GROUP BY ALL
"""

DRAW_PATHS_SQL = f"""
WITH ch AS (SELECT tourney_id, champion_id FROM ({TOURNAMENT_CHAMPIONS_SQL}) x WHERE champion_id IS NOT NULL),
m AS (SELECT DISTINCT tourney_id, match_num, list_position({ROUNDS}, round) AS r, winner_id, loser_id, champion_id FROM raw_matches JOIN ch USING (tourney_id)
      WHERE match_num IS NOT NULL AND round IN {tuple(ROUNDS)} AND (winner_id = champion_id OR loser_id = champion_id)
        AND winner_id IS NOT NULL AND loser_id IS NOT NULL),
f AS (SELECT tourney_id, champion_id, min(r) AS first FROM m GROUP BY ALL),
r AS (SELECT tourney_id, champion_id, unnest(range(first, {len(ROUNDS)} + 1)) AS r FROM f),
n AS (SELECT r.tourney_id, r.r, r.champion_id, count(m.r) AS n, bool_and(m.winner_id = r.champion_id AND m.loser_id <> r.champion_id) AS won,
        min(match_num) AS match_num, min(loser_id) AS o FROM r LEFT JOIN m USING (tourney_id, r) GROUP BY ALL)
SELECT tourney_id, {ROUNDS}[r], champion_id, CASE WHEN n = 0 THEN 'missing' WHEN n = 1 AND won THEN 'played' ELSE 'unclear' END,
  CASE WHEN n = 1 AND won THEN match_num END, CASE WHEN n = 1 AND won THEN o END FROM n
"""
