"""Vector search over several regions and trees, against comparing all vectors."""

import numpy as np
from pyspark.sql import functions as F

from courtside.llm import vector_search


def vectors_around(centres, each, spread, seed):
    random = np.random.default_rng(seed)
    return np.concatenate([centre + spread * random.standard_normal((each, len(centre))) for centre in centres])


def all_compared(vectors, queries, k):
    whole = np.floor(64 * vectors).astype(np.int64)
    found = set()
    for query in queries:
        scores = whole @ whole[query]
        others = np.delete(np.arange(len(whole)), query)
        order = others[np.lexsort((others, -scores[others]))][:k]
        found |= {(query, rank + 1, int(row), int(scores[row])) for rank, row in enumerate(order)}
    return found


def frame(spark, vectors):
    return spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")


def test_several_trees_equal_comparing_all(spark):
    vectors = vectors_around(np.random.default_rng(1).standard_normal((5, 6)), 120, 0.4, 2)
    vectors[100:300] = vectors[100]  # copies of one vector fill more than one tree
    found = vector_search.most_similar(frame(spark, vectors), F.col("vec_id") % 20 == 0, 7, tree=60).collect()
    assert len(found) == 30 * 7
    assert {tuple(row) for row in found} == all_compared(vectors, range(0, 600, 20), 7)


def test_fewer_rows_than_results_and_none(spark):
    vectors = vectors_around(np.eye(3), 4, 0.1, 3)
    found = vector_search.most_similar(frame(spark, vectors), F.col("vec_id") % 5 == 0, 20, tree=3).collect()
    assert {tuple(row) for row in found} == all_compared(vectors, range(0, 12, 5), 20)
    assert vector_search.most_similar(frame(spark, vectors).limit(0), F.lit(True)).collect() == []


def test_queries_skip_far_regions(spark):
    """Groups of vectors in opposite directions can't hold each other's best."""
    vectors = vectors_around(np.concatenate([8 * np.eye(4), -8 * np.eye(4)]), 100, 0.1, 4)
    rows = vector_search._integers(frame(spark, vectors), "vec_id", "embedding")
    placed, regions = vector_search._regions(rows, 50)
    points = np.floor(64 * vectors[::20])
    names, bounds = regions.bounds(4, points)
    best = np.sort(points @ np.floor(64 * vectors).T, axis=1)[:, -6]
    assert len(names) > 4 and placed.select("region", "part").distinct().count() >= len(names)
    assert (bounds >= best[:, None]).mean() < 0.6
