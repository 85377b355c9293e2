"""Mined negatives against a comparison of all vectors, on vectors made up for the test."""

import math
import random

import pytest
from pyspark.sql import functions as F

from courtside.llm import hard_negatives


def vectors():
    draw = random.Random(11)
    rows = []
    for i in range(600):
        base = [draw.gauss(0, 0.4) for _ in range(6)]
        rows.append((i, base, draw.choice([0, 0, 0, 1, 2])))
    rows += [(600 + i, rows[0][1], i % 3) for i in range(60)]  # copies, so that scores tie
    rows += [(700, None, 1), (701, [0.1, None, 0.2, 0.1, 0.1, 0.1], 1), (702, [math.nan] * 6, 1), (703, [math.inf] * 6, 1), (704, [0.5] * 6, None),
             (705, [0.0] * 6, 1), (706, [0.3, 0.2], 1), (707, [0.3, 0.3], 0), (708, [0.3, 0.1], 1), (None, [0.5] * 6, 1), (709, [-0.5] * 6, 7)]
    return rows


def expected(rows, anchors, percent=80):
    usable = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows
              if i is not None and v is not None and label is not None and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for a, va, la in usable:
        if a % anchors == 0:
            scored = sorted((-sum(x * y for x, y in zip(va, v)), i, label) for i, v, label in usable if i != a and len(v) == len(va))
            for p, positive, _ in [s for s in scored if s[2] == la][:5]:
                near = [s for s in scored if s[2] != la and 80 * -p <= 100 * -s[0] <= 100 * -p][:5]
                found += [(a, positive, rank, i, -p, -s) for rank, (s, i, _) in enumerate(near, 1)]
    return sorted(found)


@pytest.mark.parametrize("block", [64, 16_384])
def test_negatives_equal_a_comparison_of_all_vectors(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    rows = vectors()
    made = hard_negatives.hard_negatives(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(4),
                                         F.col("vec_id") % 5 == 0)
    assert sorted(map(tuple, made.collect())) == expected(rows, 5)


def test_reading_stops_before_the_end_of_the_lists():
    np = hard_negatives.np
    draw = np.random.default_rng(4)
    found = np.rint(draw.normal(0, 10, (20_000, 3))).astype(np.int64)
    found[7] = [300, 300, 300]
    lists = hard_negatives.SortedLists(np.arange(20_000), np.arange(20_000), np.zeros(20_000, np.int64), found)
    scored = []

    class Counting(np.ndarray):
        def __getitem__(self, key):
            if isinstance(key, np.ndarray):
                scored.append(len(key))
            return np.asarray(super().__getitem__(key))

    lists.vectors = found.view(Counting)
    (best,) = lists.search(np.array([5, 5, 5]), -1, 0, True, [hard_negatives.Wanted(hard_negatives.LEAST, hard_negatives.MOST, 1)])
    assert best.tolist() == [[7, 4500]] and sum(scored) < 200


def test_tables_without_anchors_or_rows_give_nothing(spark):
    schema = "vec_id long, embedding array<double>, label int"
    for rows in ([], [(1, [0.5], 1), (2, [0.5], 2)]):
        assert hard_negatives.hard_negatives(spark.createDataFrame(rows, schema), F.col("vec_id") % 100 == 0).count() == 0
