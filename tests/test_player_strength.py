"""Player strengths against the condition that defines them, and against a made-up league."""

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression

from courtside.jobs import models
from courtside.jobs.context import JobContext
from courtside.models.player_strength import player_strengths
from courtside.plans import curated


def surplus(strengths, matches):
    """Each player's wins beyond the expected ones, the imaginary matches included."""
    strength = dict(zip(strengths["player_id"], strengths["strength"]))
    over = {player: 1 - 2 * s / (s + 1) for player, s in strength.items()}
    for winner, loser in matches:
        upset = strength[loser] / (strength[winner] + strength[loser])
        over[winner] += upset
        over[loser] -= upset
    return np.array([*over.values()])


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_wins_equal_expected_wins(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    found = models.player_strengths(spark, root).toPandas()
    clean = curated.judged_matches(curated.standardised_matches(JobContext(spark, root).raw.matches)).where("reason is null")
    matches = [(r.winner_id, r.loser_id) for r in clean.select("winner_id", "loser_id").collect()]
    assert np.abs(surplus(found, matches)).max() < 1e-3
    assert found["player_id"].is_unique and (found["strength"] > 0).all()
    assert found["matches"].sum() == 2 * len(matches) and found["wins"].sum() == len(matches)


def test_long_chain_of_players_converges(spark):
    """Everyone meets only the next in line, so that strength has to travel far."""
    matches = [(i, i + 1) for i in range(60) for _ in range(12)] + [(i + 1, i) for i in range(60) for _ in range(8)]
    found = player_strengths(spark.createDataFrame(matches, "winner_id long, loser_id long")).toPandas().sort_values("player_id")
    assert np.abs(surplus(found, matches)).max() < 1e-3
    logs = np.zeros(61)
    winner, loser = np.array(matches).T
    for _ in range(20):  # Newton's method
        p, q = 1 / (1 + np.exp(logs[loser] - logs[winner])), 1 / (1 + np.exp(-logs))
        slope = np.bincount(winner, 1 - p, 61) - np.bincount(loser, 1 - p, 61) + 1 - 2 * q
        curve = np.diag(np.bincount(winner, p * (1 - p), 61) + np.bincount(loser, p * (1 - p), 61) + 2 * q * (1 - q))
        np.add.at(curve, (winner, loser), -p * (1 - p))
        np.add.at(curve, (loser, winner), -p * (1 - p))
        logs += np.linalg.solve(curve, slope)
    assert np.allclose(found["strength"], np.exp(logs), rtol=1e-3)


def test_one_match_and_none(spark):
    """One win: the winner's strength s solves 2 = 2 s / (s + 1) + s / (s + 1/s)."""
    one = spark.createDataFrame([(7, 3)], "winner_id long, loser_id long")
    strong, weak = (r.strength for r in player_strengths(one).orderBy("wins", ascending=False).collect())
    assert strong * weak == pytest.approx(1, rel=1e-3)
    assert 2 * strong / (strong + 1) + strong / (strong + weak) == pytest.approx(2, rel=1e-3)
    assert player_strengths(one.limit(0)).collect() == []


def test_the_fit_reads_stored_vectors(spark, monkeypatch):
    """Python that builds vectors row by row would run again in every pass over the results."""
    plans, fit = [], LogisticRegression.fit

    def recorded(model, rows):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return fit(model, rows)

    monkeypatch.setattr(LogisticRegression, "fit", recorded)
    found = player_strengths(spark.createDataFrame([(7, 3), (3, 9)], "winner_id long, loser_id long"))
    assert found.count() == 3 and len(plans) == 1
    assert "Python" not in plans[0] and "Join" not in plans[0]
