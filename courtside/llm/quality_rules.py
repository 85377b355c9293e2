"""Quality of a text by a sparse ensemble of rules over its statistics.

Shallow trees propose conjunctions such as "few distinct words and many
symbols"; a lasso logistic regression keeps the few that matter and weighs them.
The result is a plain Spark column expression over the statistics.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, functions as F, types as T

from courtside.llm.tables import written
from courtside.llm.words import measured, text_bytes, word_hashes

STATISTICS = ["log_words", "word_length", "upper_share", "symbol_share", "digit_share", "bar_share", "stop_share",
              "distinct_share", "repeat_share", "top_share", "words_per_line"]
TRAINING_ROWS = 20_000
_CLASS = np.zeros(256, np.uint8)
for _kind, _bytes in enumerate([range(65, 91), b"!\"$%&'()*+-/:;<=>?@[\\]^_`{}~#", range(48, 58), b"|", b".", b"\n"], 1):
    _CLASS[list(_bytes)] = _kind
KINDS = 7

Rule = tuple[tuple[str, str, float], ...]


def text_statistics(column: pa.Array) -> pd.DataFrame:
    """The statistics of each text; an empty or null text has zeros."""
    data, offsets = text_bytes(column)
    size = np.maximum(1, np.diff(offsets)).astype(float)
    shares = np.zeros((KINDS, len(column)))
    kinds = _CLASS[data]
    for kind in range(1, KINDS):
        shares[kind] = np.diff(np.searchsorted(np.flatnonzero(kinds == kind), offsets))
    hashes, at = word_hashes(column)
    words = np.maximum(1, np.diff(at)).astype(float)
    same = np.concatenate([hashes[1:] == hashes[:-1], [False]]) if len(hashes) else np.zeros(0, bool)
    same[at[1:-1][at[1:-1] > 0] - 1] = False
    repeats = np.diff(np.concatenate([[0], np.cumsum(same)])[at])
    distinct, top = np.zeros(len(column)), np.zeros(len(column))
    for i, (low, high) in enumerate(zip(at[:-1], at[1:])):
        if high > low:
            own = np.sort(hashes[low:high])
            edges = np.concatenate([np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]])), [len(own)]])
            distinct[i], top[i] = len(edges) - 1, np.diff(edges).max()
    return pd.DataFrame({
        "log_words": np.log1p(np.diff(at)), "word_length": np.diff(offsets) / words, "upper_share": shares[1] / size,
        "symbol_share": shares[2] / size, "digit_share": shares[3] / size, "bar_share": shares[4] / size,
        "stop_share": shares[5] / words, "distinct_share": distinct / words, "repeat_share": repeats / words,
        "top_share": top / words, "words_per_line": np.diff(at) / (shares[6] + 1)}, columns=STATISTICS)


@F.pandas_udf(T.StructType([T.StructField(name, T.DoubleType()) for name in STATISTICS]))
def _statistics(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for texts in batches:
        yield measured(texts, text_statistics)


def tree_rules(tree: str) -> list[Rule]:
    """Every path from the root of a printed decision tree, as a conjunction of
    (statistic, comparison, threshold)."""
    path: list[tuple[str, str, float]] = []
    rules = []
    for line in tree.splitlines():
        if found := re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) ([-\d.E]+)\)", line):
            depth = len(found[1])
            path = [step for step in path if step[3] < depth]
            path.append((STATISTICS[int(found[2])], found[3], float(found[4]), depth))
            rules.append(tuple(sorted(step[:3] for step in path)))
    return rules


def rule_column(rule: Rule) -> Column:
    """The rule as 1.0 or 0.0 over columns of the statistics' names."""
    tests = [F.col(name) <= at if sign == "<=" else F.col(name) > at for name, sign, at in rule]
    return reduce(lambda a, b: a & b, tests).cast("double")


class RuleEnsemble:
    """Weighted rules and a constant; ``score()`` is their logistic sum."""

    def __init__(self, rules: list[tuple[Rule, float]], constant: float):
        self.rules, self.constant = rules, constant

    def score(self) -> Column:
        total = reduce(lambda a, b: a + b, [F.lit(weight) * rule_column(rule) for rule, weight in self.rules],
                       F.lit(self.constant))
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-total))


def fit_rules(documents: DataFrame, labels: DataFrame, learn_from: Column, label_column: str = "quality",
              id_column: str = "doc_id", text_column: str = "text", trees: int = 12, depth: int = 3,
              penalty: float = 5e-4) -> RuleEnsemble:
    """Learn from labelled documents whose label row satisfies ``learn_from``.

    About ``TRAINING_ROWS`` labels are used, drawn by a hash of the id, whatever
    the size of ``labels``; null ids and labels teach nothing.  If these texts have
    one label only, are all alike or are missing, every text gets the same score."""
    usable = labels.where(learn_from & F.col(label_column).isNotNull() & F.col(id_column).isNotNull())
    share = min(1.0, TRAINING_ROWS / max(1, usable.count()))
    drawn = usable.where(F.pmod(F.xxhash64(id_column, F.lit("quality")), F.lit(1 << 20)) < share * (1 << 20)).select(
        F.col(id_column).alias("_id"), F.col(label_column).cast("double").alias("label"))
    texts = documents.select(F.col(id_column).alias("_id"), F.col(text_column).alias("_text"))
    rows = written(texts.join(F.broadcast(drawn), "_id").select("label", _statistics("_text").alias("s"))
                   .select("label", "s.*"), "quality-sample")
    counts = {r.label: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(counts) < 2:
        constant = 0.0 if not counts else 4.0 if 1.0 in counts else -4.0
        return RuleEnsemble([], constant)
    rows = rows.coalesce(4)
    assembled = VectorAssembler(inputCols=STATISTICS, outputCol="features").transform(rows)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, featureSubsetStrategy="onethird", seed=7).fit(assembled)
    rules = sorted({rule for tree in forest.trees for rule in tree_rules(tree.toDebugString)})
    if not rules:  # the statistics tell no text from another
        return RuleEnsemble([], math.log(counts.get(1.0, 0.5) / counts.get(0.0, 0.5)))
    fired = rows.select("label", F.array(*[rule_column(rule) for rule in rules]).alias("fired"))
    fired = fired.select("label", array_to_vector("fired").alias("features"))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=60, standardization=False).fit(fired)
    weights = lasso.coefficients.toArray()
    return RuleEnsemble([(rule, float(w)) for rule, w in zip(rules, weights) if w], float(lasso.intercept))


def score_quality(documents: DataFrame, model: RuleEnsemble, text_column: str = "text",
                  threshold: float = 0.3) -> DataFrame:
    """``documents`` with ``score`` (0 to 1) and ``predicted`` (1 from
    ``threshold`` on) added; null texts score as empty ones.  Existing columns of
    these names, in any case, are replaced.  Repeated rows score alike; an empty
    table gives an empty result."""
    kept = [name for name in documents.columns if name.lower() not in ("score", "predicted")]
    scored = documents.select(F.struct(*[F.col(f"`{name}`") for name in kept]).alias("_row"),
                              _statistics(F.col(text_column)).alias("_s")).select("_row", "_s.*")
    return (scored.select("_row.*", model.score().alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
