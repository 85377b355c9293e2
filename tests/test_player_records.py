"""Turning points and name suggestions against plain-Python versions, on
rows made up for the tests."""

import datetime as dt
import itertools
import random
import unicodedata

import numpy as np

from courtside.jobs import live as live_jobs
from courtside.operators import graph
from courtside.plans import live
from courtside.plans.turning_points import ranking_turning_points, stretch_starts


def cheapest(values, penalty):
    """All ways to cut, the best by cost, number of stretches and places."""
    cuts = []
    for k in range(len(values)):
        for places in itertools.combinations(range(1, len(values)), k):
            edges = [0, *places, len(values)]
            cost = sum(penalty + np.var(values[a:b]) * (b - a) for a, b in zip(edges, edges[1:]))
            cuts.append((round(cost, 8), k, list(places)))
    return min(cuts)[2]


def test_cuts_equal_trying_all_of_them():
    draw = np.random.default_rng(8)
    for _ in range(60):
        values = np.repeat(draw.integers(0, 4, 5), draw.integers(1, 3, 5)) + draw.choice([0.0, 0.3]) * draw.normal(size=1)
        assert stretch_starts(values, 0.5) == cheapest(values, 0.5), values


def test_turning_points_of_a_player(spark):
    weeks = [dt.date(2001, 1, 1) + dt.timedelta(7 * i) for i in range(120)]
    rows = [(int(d.strftime("%Y%m%d")), 80 if i < 60 else 10, 7, 1) for i, d in enumerate(weeks)]
    rows += rows[:5] + [(rows[0][0], 500, 7, 1), (20011301, 1, 7, 1), (20010101, 5, 8, 1), (20010108, 0, 8, 1), (20010101, 5, None, 1)]
    found = ranking_turning_points(spark.createDataFrame(rows, "ranking_date long, rank long, player long, points long")).collect()
    assert [tuple(r) for r in found] == [(7, weeks[60], 60, 80.0, 10.0)]


def test_turning_points_of_many_players(spark):
    weeks = [dt.date(2001, 1, 1) + dt.timedelta(7 * i) for i in range(90)]
    levels = {1: [50] * 90, 2: [400] * 30 + [40] * 30 + [300] * 30, 3: [9], 4: [900, 1] * 2}
    rows = [(int(d.strftime("%Y%m%d")), rank, player) for player, ranks in levels.items() for d, rank in zip(weeks, ranks)]
    found = ranking_turning_points(spark.createDataFrame(rows[::-1], "ranking_date long, rank long, player long"))
    assert sorted(tuple(r) for r in found.collect()) == [(2, weeks[30], 30, 400.0, 40.0), (2, weeks[60], 30, 40.0, 300.0), *[
        (4, weeks[i], 1, *((900.0, 1.0) if i % 2 else (1.0, 900.0))) for i in (1, 2, 3)]]
    # No pandas frame is built for each of the players.
    assert "FlatMapGroupsInArrow" in found._jdf.queryExecution().executedPlan().toString()


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_similar_names_equal_a_comparison_of_all(spark):
    draw = random.Random(6)
    names = ["".join(draw.choices("abc ", k=draw.randint(0, 9))) for _ in range(250)] + ["josé 你好", "jose 你", "", "a"]
    names = sorted(set(names))
    asked, known = names[::2], names[1::2] + ["", "ab"]
    found = live.similar_names(*(spark.createDataFrame([(n,) for n in side], "key string") for side in (asked, sorted(set(known))))).collect()
    assert sorted(map(tuple, found)) == sorted((a, k, edits(a, k)) for a in asked for k in set(known) if edits(a, k) <= 2)


def test_name_suggestions(spark, data_dir):
    root = f"{data_dir}/odd"
    read = {n: spark.read.parquet(f"{root}/{n}.parquet").toPandas() for n in ("live_rankings", "raw_players", "raw_matches")}

    def key(name):
        folded = unicodedata.normalize("NFC", " ".join(unicodedata.normalize("NFC", name).split()).casefold())
        return "".join(c for c in unicodedata.normalize("NFD", folded) if unicodedata.category(c) != "Mn")

    known = {(r.player_id, key(f"{r.name_first} {r.name_last}")) for r in read["raw_players"].dropna(subset=["player_id", "name_first", "name_last"]).itertuples()}
    for side in ("winner", "loser"):
        known |= {(i, key(n)) for i, n in read["raw_matches"][[f"{side}_id", f"{side}_name"]].dropna().itertuples(index=False)}
    linked = {r.name for r in live_jobs.live_name_to_player(spark, root).where("candidates > 0").select("name").distinct().collect()}
    expected = set()
    for name in set(read["live_rankings"].dropna()["name"]) - linked:
        near = {}
        for player, other in known:
            if abs(len(other) - len(key(name))) <= 2 and (d := edits(key(name), other)) <= 2:
                near[player] = min(d, near.get(player, 9))
        expected |= {(name, int(p), d) for p, d in near.items()} or {(name, None, None)}
    found = [tuple(r) for r in live_jobs.live_name_suggestions(spark, root).collect()]
    assert len(found) == len(set(found)) and set(found) == expected and any(r[1] for r in found)


def test_pagerank_without_matches(spark):
    none = spark.createDataFrame([], "src long, dst long, weight double")
    assert graph.pagerank(none, none.selectExpr("src as node")).count() == 0
