"""Graph queries against plain-Python computations on the same overview rows."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.classic.dataframe import DataFrame

from courtside.jobs import graph
from courtside.operators.graph import pagerank


def _overview(root):
    rows = pq.read_table(f"{root}/raw_matches.parquet",
                         columns=["tourney_id", "match_num", "winner_id", "loser_id"]).to_pylist()
    return [(r["winner_id"], r["loser_id"]) for r in rows
            if None not in (r["tourney_id"], r["match_num"], r["winner_id"], r["loser_id"])]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_components_match_union_find(spark, data_dir, scale):
    pairs = _overview(f"{data_dir}/{scale}")
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for w, l in pairs:
        a, b = find(w), find(l)
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups = {}
    for x in list(parent):
        groups.setdefault(find(x), []).append(x)
    expected = {x: (min(g), len(g)) for g in groups.values() for x in g}
    got = {r.player_id: (r.component_id, r.component_size)
           for r in graph.opponent_components(spark, f"{data_dir}/{scale}").collect()}
    assert got == expected


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_pagerank_matches_dense_power_iteration(spark, data_dir, scale):
    pairs = [(w, l) for w, l in _overview(f"{data_dir}/{scale}") if w != l]
    ids = sorted({x for p in pairs for x in p})
    pos = {x: i for i, x in enumerate(ids)}
    n = len(ids)
    w = np.zeros((n, n))
    for winner, loser in pairs:
        w[pos[loser], pos[winner]] += 1
    out = w.sum(axis=1)
    p = np.full(n, 1.0 / n)
    for _ in range(2000):
        flow = (p[out > 0] / out[out > 0]) @ w[out > 0]
        new = 0.15 / n + 0.85 * (flow + p[out == 0].sum() / n)
        if np.abs(new - p).sum() < 1e-15:
            p = new
            break
        p = new
    got = {r.player_id: r.score for r in graph.player_pagerank(spark, f"{data_dir}/{scale}").collect()}
    assert set(got) == set(ids)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)
    for x in ids:
        assert got[x] == pytest.approx(p[pos[x]], rel=1e-6, abs=1e-12)


def test_pagerank_broadcasts_no_scores(spark, monkeypatch):
    """A broadcast would pass the scores of all players through Spark's driver."""
    plans, checkpoint = [], DataFrame.checkpoint

    def recorded(frame, eager=True):
        result = checkpoint(frame, eager)
        plans.append(frame._jdf.queryExecution().executedPlan().toString())
        return result

    monkeypatch.setattr(DataFrame, "checkpoint", recorded)
    edges = spark.createDataFrame([(1, 2, 1.0), (2, 3, 2.0), (2, 1, 1.0)], "src long, dst long, weight double")
    scores = {r.node: r.score for r in pagerank(edges, spark.range(1, 5).toDF("node")).collect()}
    assert sum(scores.values()) == pytest.approx(1.0) and scores[3] > scores[1] > scores[4]
    assert plans and not any("Broadcast" in plan for plan in plans)
