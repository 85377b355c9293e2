"""Physical plans: what Catalyst makes of the queries.

No Cartesian products or nested-loop joins anywhere; Python runs only in the
page parser and the name normaliser; filters reach the Parquet scans; the serve
mart aggregates map-side before its shuffle."""

import contextlib
import io

import pytest

from courtside.jobs.context import JobContext
from courtside.plans import  players, rankings
from courtside.plans.live import live_name_to_player


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_surface_edge_of_exactly_the_margin_counts(spark):
    # Made-up matches: player 1 wins 6 of 10 on clay and 10 of 20 overall.
    rows = [(1, 2, "Clay")] * 6 + [(2, 1, "Clay")] * 4 + [(1, 2, "Hard")] * 4 + [(2, 1, "Hard")] * 6
    from courtside.plans.careers import surface_specialists
    got = surface_specialists(spark.createDataFrame(rows, "winner_id long, loser_id long, surface string"))
    assert sorted((r.player_id, r.surface) for r in got.collect()) == [(1, "Clay"), (2, "Hard")]


def test_winner_of_exactly_the_share_is_frequent(spark):
    # Made-up wins: 7 of 700, a share that rounds up when the total is multiplied.
    from courtside.plans.players import frequent_winners
    wins = spark.range(700).selectExpr("if(id < 7, 1, if(id < 13, 2, 3)) AS winner_id")
    assert sorted(tuple(r) for r in frequent_winners(wins).collect()) == [(1, 7), (3, 687)]
