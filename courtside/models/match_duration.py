"""Expected match minutes from format, surface, level and round.

A linear model over one-hot encoded categories (Spark ML), trained on seasons
up to ``last_train_year`` and used to estimate all other matches, for scheduling:
later ones and those without a recorded duration.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, functions as F

from courtside.plans.staging import overview_rows

LAST_TRAIN_YEAR = 2016
CATEGORICAL = ["best_of_s", "surface", "tourney_level", "round"]


def duration_rows(raw_matches: DataFrame) -> DataFrame:
    return (overview_rows(raw_matches)
            .select("tourney_id", "match_num", "best_of", F.col("best_of").cast("string").alias("best_of_s"),
                    "surface", "tourney_level", "round", "minutes", "match_year"))


def pipeline(reg: float = 0.01) -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_i", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_i" for c in CATEGORICAL],
                            outputCols=[f"{c}_v" for c in CATEGORICAL], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_v" for c in CATEGORICAL], outputCol="features")
    model = LinearRegression(featuresCol="features", labelCol="minutes", regParam=reg,
                             predictionCol="predicted_minutes")
    return Pipeline(stages=[*indexers, encoder, assembler, model])


def train_and_score(raw_matches: DataFrame, last_train_year: int = LAST_TRAIN_YEAR) -> DataFrame:
    rows = duration_rows(raw_matches).withColumn("minutes", F.col("minutes").cast("double"))
    known = F.col("minutes").isNotNull() & F.coalesce(F.col("match_year") <= last_train_year, F.lit(False))
    fitted = pipeline().fit(rows.where(known))
    scored = fitted.transform(rows.where(~known))
    return scored.select("tourney_id", "match_num", "best_of", "surface", "tourney_level", "round",
                         F.col("minutes").cast("bigint").alias("minutes"), "predicted_minutes")


def rmse(scored: DataFrame) -> float:
    return scored.agg(F.sqrt(F.avg((F.col("predicted_minutes") - F.col("minutes")) ** 2))).first()[0]
