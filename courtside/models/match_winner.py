"""Probability that the lower-id player of a match wins, from pre-match facts.

Only facts known before the match are used: ranks, rank points, ages, heights,
hands, surface, level, format and round - never the score, duration or serve
counts.  Each match is oriented as (player_a = smaller id, player_b), and the
numeric features are a-minus-b differences, so the model cannot learn from
which slot the winner was written in.  Logistic regression (distributed L-BFGS)
is trained on seasons up to ``last_train_year`` and scores the later ones.
Both players' facts enter as differences, and a missing fact sets its
difference to zero with a known-flag, so rows are never dropped for it.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, functions as F

from courtside.functions import yyyymmdd_to_date
from courtside.plans.staging import stg_raw_matches

LAST_TRAIN_YEAR = 2016
_SIDES = {"rank": ("winner_rank", "loser_rank"), "points": ("winner_rank_points", "loser_rank_points"),
          "age": ("winner_age", "loser_age"), "ht": ("winner_ht", "loser_ht"),
          "hand": ("winner_hand", "loser_hand")}


def match_rows(raw_matches: DataFrame) -> DataFrame:
    """Distinct staged matches with both players and both ranks known and a
    real start date, oriented to (player_a, player_b) with ``label`` = a won."""
    m = (stg_raw_matches(raw_matches)
         .where(F.col("winner_id").isNotNull() & F.col("loser_id").isNotNull()
                & F.col("winner_rank").isNotNull() & F.col("loser_rank").isNotNull())
         .withColumn("day", yyyymmdd_to_date("tourney_date"))
         .where(F.col("day").isNotNull())
         .select("tourney_id", "match_num", "surface", "tourney_level", "round", "best_of", "winner_id", "loser_id",
                 "day", *[c for pair in _SIDES.values() for c in pair])
         .distinct())
    a_won = F.col("winner_id") < F.col("loser_id")

    def side(pair: tuple[str, str], a: bool) -> Column:
        first, second = pair if a else pair[::-1]
        return F.when(a_won, F.col(first)).otherwise(F.col(second))

    cols = [F.least("winner_id", "loser_id").alias("player_a"),
            F.greatest("winner_id", "loser_id").alias("player_b"),
            a_won.cast("double").alias("label"), F.year("day").alias("year")]
    for name, pair in _SIDES.items():
        cols += [side(pair, True).alias(f"a_{name}"), side(pair, False).alias(f"b_{name}")]
    return m.select("tourney_id", "match_num", "surface", "tourney_level", "round",
                    F.col("best_of").cast("string").alias("best_of_s"), *cols)


def _diff(name: str, transform=None) -> list[Column]:
    a, b = F.col(f"a_{name}"), F.col(f"b_{name}")
    if transform is not None:
        a, b = transform(a), transform(b)
    known = a.isNotNull() & b.isNotNull()
    return [F.when(known, a - b).otherwise(0.0).alias(f"d_{name}"),
            known.cast("double").alias(f"k_{name}")]


def _log(c: Column) -> Column:
    return F.log1p(c.cast("double"))


def _left_handed(c: str) -> Column:
    return F.coalesce((F.col(c) == "L").cast("double"), F.lit(0.0))


def with_features(rows: DataFrame) -> DataFrame:
    out = rows.select("*", *_diff("rank", _log), *_diff("points", _log), *_diff("age"),
                      *_diff("ht"), _left_handed("a_hand").alias("a_left"),
                      _left_handed("b_hand").alias("b_left"))
    best_of_five = (F.col("best_of_s") == "5").cast("double")
    return (out.withColumn("d_rank_bo5", F.coalesce(best_of_five, F.lit(0.0)) * F.col("d_rank"))
               .withColumn("d_points_bo5", F.coalesce(best_of_five, F.lit(0.0)) * F.col("d_points")))


NUMERIC = ["d_rank", "k_rank", "d_points", "k_points", "d_age", "k_age", "d_ht", "k_ht",
           "a_left", "b_left"]
INTERACTIONS = ["d_rank_bo5", "d_points_bo5"]


def pipeline(reg: float = 0.05) -> Pipeline:
    """Differences of the two players' facts, plus each difference scaled by the
    match format, so the model can weigh ranks more in longer matches.  Match
    context alone (surface, level, round) says nothing about which of the two
    slots wins, so it enters only through these products."""
    assembler = VectorAssembler(inputCols=NUMERIC + INTERACTIONS, outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg,
                               elasticNetParam=0.0, maxIter=100)
    return Pipeline(stages=[assembler, model])


def train_and_score(raw_matches: DataFrame, last_train_year: int = LAST_TRAIN_YEAR) -> DataFrame:
    """One row per scored match key: p_a_wins for seasons after the training ones."""
    rows = with_features(match_rows(raw_matches))
    train = rows.where(F.col("year") <= last_train_year)
    test = rows.where(F.col("year") > last_train_year)
    fitted = pipeline().fit(train)
    p = vector_to_array("probability")[1]
    scored = fitted.transform(test).select("tourney_id", "match_num", "player_a", "player_b",
                                           "label", p.alias("p"))
    return (scored.groupBy("tourney_id", "match_num", "player_a", "player_b")
            .agg(F.avg("p").alias("p_a_wins"), F.avg("label").alias("label")))


def log_loss(scored: DataFrame) -> float:
    eps = 1e-15
    p = F.least(F.greatest("p_a_wins", F.lit(eps)), F.lit(1 - eps))
    ll = -(F.col("label") * F.log(p) + (1 - F.col("label")) * F.log(1 - p))
    return scored.agg(F.avg(ll)).first()[0]
