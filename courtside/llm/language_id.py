"""Language of a text: its family first, then the language within the family.

Both decisions are votes of one-versus-one linear support vector machines over
hashed byte trigrams.  Machines that separate close relatives are trained on
these alone, so what tells them apart is not drowned by what tells families apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import LinearSVC
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import Column, DataFrame, functions as F

from courtside.llm.tables import written
from courtside.llm.words import measured, text_bytes

FAMILIES = {
    "germanic": ["de", "en", "nl", "af", "sv", "da", "no", "nb", "nn", "is"],
    "romance": ["fr", "es", "it", "pt", "ro", "ca", "gl", "oc"],
    "slavic": ["ru", "uk", "be", "pl", "cs", "sk", "bg", "sr", "hr", "sl", "mk"],
}
BUCKETS = 1 << 15
TEXTS_PER_LANGUAGE = 1500
SCALE = 16.0
SLICE = 1 << 20
UNKNOWN = "und"
_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32
_LOWER[[*range(0x09, 0x0E), *range(0x21, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = 0x20


def _trigrams(data: np.ndarray) -> np.ndarray:
    """The bucket of each byte trigram, letters in lower case and all else as space."""
    low = _LOWER[data]
    codes = low[:-2] | low[1:-1] << np.uint32(8) | low[2:] << np.uint32(16)
    return (codes * np.uint32(0x9E3779B1)) >> np.uint32(17)


def _frequencies(text):
    data = np.frombuffer(text.encode(), np.uint8)
    counts = np.bincount(_trigrams(data), minlength=BUCKETS) if len(data) > 2 else np.zeros(BUCKETS)
    at = np.flatnonzero(counts)
    return Vectors.sparse(BUCKETS, at, counts[at] * SCALE / max(1, len(data) - 2))


class LanguageModel:
    """Weights of all machines; ``pairs`` lists (group, first label, second label)
    with group ``None`` for the choice between families."""

    def __init__(self, families: dict[str, list[str]], pairs: list[tuple], weights: np.ndarray, bias: np.ndarray):
        self.families, self.pairs, self.weights, self.bias = families, pairs, weights, bias

    def margins(self, column: pa.Array) -> np.ndarray:
        """Each machine's margin for each text, in slices of bounded size."""
        data, offsets = text_bytes(column)
        sums = np.zeros((len(column), len(self.pairs)))
        for low in range(0, max(0, len(data) - 2), SLICE):
            codes = _trigrams(data[low:low + SLICE + 2])
            first = np.searchsorted(offsets, low, "right") - 1
            last = np.searchsorted(offsets, low + len(codes), "left")
            bounds = np.clip(offsets[first:last + 1] - low, 0, len(codes))
            ends = np.clip(offsets[first + 1:last + 1] - 2 - low, 0, len(codes))  # none across two texts
            for j in range(len(self.pairs)):
                running = np.concatenate([[0.0], np.cumsum(self.weights[j][codes], dtype=np.float64)])
                sums[first:last, j] += np.where(ends > bounds[:-1], running[ends] - running[bounds[:-1]], 0.0)
        return sums * SCALE / np.maximum(1, np.diff(offsets) - 2)[:, None] + self.bias

    def _winner(self, group: str | None, labels: list[str], margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The label with most votes, ties by summed margin, and its least margin."""
        votes, least = np.zeros((len(margins), len(labels))), np.full((len(margins), len(labels)), np.inf)
        for j, (of, a, b) in enumerate(self.pairs):
            if of == group and a in labels and b in labels:
                for label, sign in ((a, 1), (b, -1)):
                    k, m = labels.index(label), sign * margins[:, j]
                    votes[:, k] += (m > 0) + 1e-3 * np.tanh(m)
                    least[:, k] = np.minimum(least[:, k], m)
        best = votes.argmax(axis=1)
        return best, np.minimum(least[np.arange(len(best)), best], 50.0)

    def predict(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not self.families:
            return np.full(len(column), UNKNOWN, object), np.zeros(len(column))
        margins = self.margins(column)
        names = list(self.families)
        family, sure = self._winner(None, names, margins)
        language, score = np.empty(len(column), object), 1 / (1 + np.exp(-4 * sure))
        for k, name in enumerate(names):
            rows, labels = family == k, self.families[name]
            best, sure = self._winner(name, labels, margins[rows])
            language[rows] = np.array(labels, object)[best]
            score[rows] *= 1 / (1 + np.exp(-4 * sure))
        return language, score


def fit_language_model(documents: DataFrame, learn_from: Column, text_column: str = "text",
                       lang_column: str = "lang", id_column: str = "doc_id",
                       families: dict[str, list[str]] | None = None) -> LanguageModel:
    """Train on rows where ``learn_from`` holds and text and language are known.

    About ``TEXTS_PER_LANGUAGE`` texts of each language are used, drawn by a hash
    of id and text; the model itself has a fixed size per pair of languages.  A
    language missing from ``families`` is a family of its own.  Without any such text
    the model knows no language and takes every text for ``und``."""
    known = documents.where(learn_from).where(F.col(lang_column).isNotNull() & (F.octet_length(text_column) > 2))
    counts = {r.lang: r.n for r in known.groupBy(F.col(lang_column).alias("lang")).agg(F.count(F.lit(1)).alias("n")).collect()}
    if not counts:
        return LanguageModel({}, [], np.zeros((0, BUCKETS), np.float32), np.zeros(0))
    share = F.get(F.lit([min(1.0, TEXTS_PER_LANGUAGE / n) for n in counts.values()]),
                  F.array_position(F.lit(list(counts)), F.col(lang_column)).cast("int") - 1)
    drawn = F.pmod(F.xxhash64(id_column, text_column, F.lit("language")), F.lit(1 << 20)) < share * (1 << 20)
    family_of = {lang: name for name, langs in (families or FAMILIES).items() for lang in langs}
    groups: dict[str, list[str]] = {}
    for lang in sorted(counts):
        groups.setdefault(family_of.get(lang, lang), []).append(lang)

    sample = written(known.where(drawn).select(
        F.col(lang_column).alias("lang"), F.udf(_frequencies, VectorUDT())(text_column).alias("features")), "language-sample")
    pairs, weights, bias = [], [], []
    choices = [(None, a, b, groups[a], groups[b]) for a, b in combinations(groups, 2)]
    choices += [(name, a, b, [a], [b]) for name, langs in groups.items() for a, b in combinations(langs, 2)]
    for group, a, b, these, those in choices:
        rows = sample.where(F.col("lang").isin(these + those)).select(
            "features", F.col("lang").isin(these).cast("double").alias("label")).coalesce(4)
        machine = LinearSVC(maxIter=40, regParam=1e-4, standardization=False).fit(rows)
        pairs.append((group, a, b))
        weights.append(machine.coefficients.toArray())
        bias.append(machine.intercept)
    return LanguageModel(groups, pairs, np.array(weights, np.float32).reshape(len(pairs), BUCKETS), np.array(bias))


def predict_languages(documents: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """``documents`` with ``lang_pred`` and ``score`` (0 to 1) added.

    A text that is null or has no letter is ``und`` with score 0.  Existing
    columns of these names are replaced.  Repeated rows are judged alike; an empty
    table gives an empty result."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield measured(texts, lambda column: pd.DataFrame(dict(zip(("lang", "score"), shared.value.predict(column)))))

    text = F.col(text_column)
    has_letter = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    return (documents.withColumn("_predicted", predicted(text))
            .withColumn("lang_pred", F.when(has_letter, F.col("_predicted.lang")).otherwise(F.lit(UNKNOWN)))
            .withColumn("score", F.when(has_letter, F.col("_predicted.score")).otherwise(F.lit(0.0)))
            .drop("_predicted"))
