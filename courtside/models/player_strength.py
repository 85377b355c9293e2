"""Strengths of all players at once, from every result between them.

Under a player's strength s, the chance that a beats b is s(a) / (s(a) + s(b)).
That is a logistic regression without intercept in the logarithms of the strengths:
each result has +1 for its winner and -1 for its loser.  Spark fits it by distributed
L-BFGS over results counted per pair, so its passes read pairs, not matches; the model
is one number per player.

Each player also wins once and loses once against an imaginary player of strength 1,
which keeps the strengths of those who always or never won finite.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import StructField, StructType

from courtside.session import new_work_dir

TOLERANCE = 1e-13


def _result(size, winner, *loser):
    """A result as a sparse vector over all players, in the form in which vectors are
    stored; no loser stands for the imaginary player."""
    sides = F.array_sort(F.array(F.struct(winner.cast("int").alias("i"), F.lit(1.0).alias("x")),
                                 *[F.struct(player.cast("int").alias("i"), F.lit(-1.0).alias("x")) for player in loser]))
    return F.struct(F.lit(0).cast("byte").alias("type"), F.lit(size).alias("size"), sides["i"].alias("indices"), sides["x"].alias("values"))


def _stored_vectors(rows: DataFrame, purpose: str) -> DataFrame:
    """``rows`` with ``features`` as vectors.  They are stored once, so that the fit's
    passes read them instead of building them again."""
    path = new_work_dir(rows.sparkSession, purpose)
    rows.write.parquet(path)
    schema = StructType([StructField(f.name, VectorUDT() if f.name == "features" else f.dataType) for f in rows.schema])
    return rows.sparkSession.read.schema(schema).parquet(path)


def player_strengths(matches: DataFrame) -> DataFrame:
    """``player_id, strength, matches, wins`` of every player in ``matches``, which has
    one row per match with ``winner_id`` and ``loser_id``, both known and different.

    The strengths are those that make all results together most likely.  The order of
    matches doesn't matter.  No matches give an empty table."""
    pairs = matches.groupBy("winner_id", "loser_id").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    sides = pairs.select(F.inline(F.array(F.struct(F.col("winner_id").alias("player_id"), "n", F.col("n").alias("won")),
                                          F.struct(F.col("loser_id").alias("player_id"), "n", F.lit(0).cast("long").alias("won")))))
    players = sides.groupBy("player_id").agg(F.sum("n").alias("matches"), F.sum("won").alias("wins")).checkpoint()
    if players.isEmpty():
        return players.select("player_id", F.lit(0.0).alias("strength"), "matches", "wins")
    numbers = StringIndexer(inputCol="player_id", outputCol="number", stringOrderType="alphabetAsc").fit(players)
    players = numbers.transform(players)
    number = players.select("player_id", "number")
    size = len(numbers.labels)

    real = (pairs.join(number.toDF("winner_id", "winner"), "winner_id").join(number.toDF("loser_id", "loser"), "loser_id")
            .select(_result(size, F.col("winner"), F.col("loser")).alias("features"), F.lit(1.0).alias("label"), F.col("n").cast("double").alias("weight")))
    alone = _stored_vectors(players.withColumn("features", _result(size, F.col("number"))), "player_vectors")
    imaginary = alone.select("features", F.explode(F.array(F.lit(0.0), F.lit(1.0))).alias("label"), F.lit(1.0).alias("weight"))
    # Features are scaled by their spread, which lets players of few and of many matches converge alike.
    model = LogisticRegression(weightCol="weight", fitIntercept=False, standardization=True, regParam=0.0,
                               maxIter=1000, tol=TOLERANCE).fit(_stored_vectors(real, "match_vectors").unionByName(imaginary))
    return model.transform(alone).select(
        "player_id", F.exp(vector_to_array("rawPrediction")[1]).alias("strength"), "matches", "wins")
