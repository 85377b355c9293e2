"""Models: held-out quality against trivial baselines, and no leaked columns."""

import pytest
from pyspark.sql import functions as F

from courtside.jobs.context import JobContext
from courtside.models import match_duration, match_winner

POST_MATCH = {"score", "minutes", "w_ace", "w_df", "w_svpt", "w_1stIn", "w_1stWon", "w_2ndWon",
              "w_SvGms", "w_bpSaved", "w_bpFaced", "l_ace", "l_df", "l_svpt", "l_1stIn",
              "l_1stWon", "l_2ndWon", "l_SvGms", "l_bpSaved", "l_bpFaced"}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_winner_model_beats_coin_flip(spark, data_dir, scale):
    scored = match_winner.train_and_score(JobContext(spark, f"{data_dir}/{scale}").raw.matches)
    assert scored.where((F.col("p_a_wins") < 0) | (F.col("p_a_wins") > 1)).count() == 0
    assert match_winner.log_loss(scored) <= 0.6936
    keys = scored.groupBy("tourney_id", "match_num", "player_a", "player_b").count()
    assert keys.where("count > 1").count() == 0


def test_winner_model_uses_pre_match_facts_only(spark, data_dir):
    rows = match_winner.match_rows(JobContext(spark, f"{data_dir}/sf0.001").raw.matches)
    assert not (set(rows.columns) & POST_MATCH)
    assert rows.where("year > 2016").count() > 0


def test_duration_model_beats_training_mean(spark, data_dir):
    raw = JobContext(spark, f"{data_dir}/odd").raw.matches
    scored = match_duration.train_and_score(raw)
    rows = match_duration.duration_rows(raw)
    mean = rows.where("match_year <= 2016").agg(F.avg("minutes")).first()[0]
    baseline = scored.agg(F.sqrt(F.avg((F.col("minutes") - F.lit(mean)) ** 2))).first()[0]
    assert match_duration.rmse(scored) < baseline
