"""Typed schemas of the raw tables, and the text limits the loaders enforce."""

from __future__ import annotations

from pyspark.sql import types as T

_S, _L, _D, _DT = T.StringType(), T.LongType(), T.DoubleType(), T.DateType()

# Column order matters: CSV fields bind to these columns by position.
RAW_MATCHES = T.StructType([
    T.StructField(name, dtype) for name, dtype in [
        ("tourney_id", _S), ("tourney_name", _S), ("surface", _S), ("draw_size", _L),
        ("tourney_level", _S), ("tourney_date", _L), ("match_num", _L), ("winner_id", _L),
        ("winner_seed", _S), ("winner_entry", _S), ("winner_name", _S), ("winner_hand", _S),
        ("winner_ht", _L), ("winner_ioc", _S), ("winner_age", _D), ("loser_id", _L),
        ("loser_seed", _L), ("loser_entry", _S), ("loser_name", _S), ("loser_hand", _S),
        ("loser_ht", _L), ("loser_ioc", _S), ("loser_age", _D), ("score", _S),
        ("best_of", _L), ("round", _S), ("minutes", _L),
        ("w_ace", _L), ("w_df", _L), ("w_svpt", _L), ("w_1stIn", _L), ("w_1stWon", _L),
        ("w_2ndWon", _L), ("w_SvGms", _L), ("w_bpSaved", _L), ("w_bpFaced", _L),
        ("l_ace", _L), ("l_df", _L), ("l_svpt", _L), ("l_1stIn", _L), ("l_1stWon", _L),
        ("l_2ndWon", _L), ("l_SvGms", _L), ("l_bpSaved", _L), ("l_bpFaced", _L),
        ("winner_rank", _L), ("winner_rank_points", _L), ("loser_rank", _L),
        ("loser_rank_points", _L),
    ]
])

RAW_PLAYERS = T.StructType([
    T.StructField("player_id", _L), T.StructField("name_first", _S),
    T.StructField("name_last", _S), T.StructField("hand", _S), T.StructField("dob", _DT),
    T.StructField("ioc", _S), T.StructField("height", _D), T.StructField("wikidata_id", _S),
])

RAW_RANKINGS = T.StructType([
    T.StructField("ranking_date", _L), T.StructField("rank", _L),
    T.StructField("player", _L), T.StructField("points", _L),
])

LIVE_RANKINGS = T.StructType([
    T.StructField("rk", _L), T.StructField("name", _S), T.StructField("points", _L),
    T.StructField("age", _L), T.StructField("scraped_at", _DT),
])

RAW_SCHEMAS = {
    "raw_matches": RAW_MATCHES,
    "raw_players": RAW_PLAYERS,
    "raw_rankings": RAW_RANKINGS,
    "live_rankings": LIVE_RANKINGS,
}

# Maximum text lengths declared by the warehouse tables (VARCHAR(n)).
TEXT_LIMITS = {
    "raw_matches": {"winner_entry": 5, "loser_entry": 5},
    "raw_players": {"name_first": 50, "name_last": 50, "hand": 5, "ioc": 5, "wikidata_id": 20},
    "raw_rankings": {},
}

OVERVIEW_COLUMNS = ["tourney_id", "tourney_name", "surface", "tourney_date",
                    "winner_id", "loser_id", "minutes"]
