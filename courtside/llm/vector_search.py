"""Exact search for the vectors with the largest inner products, in M-trees.

The vectors are dealt to regions around pivots, each of one or more trees of bounded
size.  A query first searches the region that could hold the best score, and then only
those that could still beat its results.

A tree's pages hold vectors close to a pivot, with the distance of each to it; nodes
above know their covering radius, largest norm and the distance to their parent's
pivot.  Groups of close queries open nodes in order of the best score they could hold
and stop when no node can beat their results; the stored distances bound a child by
the triangle inequality before any distance to it is computed.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from courtside.llm.tables import written

SCALE = 64
TREE = 25_000
REGIONS = 256
PAGE = 512
GROUP = 256
FANOUT = 12


class Node:
    """A pivot with what lies around it: child nodes, or a page of vectors."""

    def __init__(self, points: np.ndarray, norms: np.ndarray, rows: np.ndarray, pivot: np.ndarray, parent: float, page: int):
        self.pivot, self.parent = pivot, parent
        distances = np.sqrt(((points[rows] - pivot) ** 2).sum(axis=1))
        self.radius, self.norm = distances.max(), norms[rows].max()
        self.children: list[Node] = []
        if len(rows) <= page:
            self.rows, self.distances = rows, distances
            return
        fanout = min(FANOUT, -(-2 * len(rows) // page))  # pages about half full
        pivots = points[rows[np.linspace(0, len(rows) - 1, fanout).astype(int)]]
        near = ((pivots ** 2).sum(axis=1) - 2 * points[rows] @ pivots.T).argmin(axis=1)
        if np.bincount(near).max() > 0.9 * len(rows):  # mostly copies of one vector: by position instead
            near = np.arange(len(rows)) * fanout // len(rows)
        for k in np.unique(near):
            self.children.append(Node(points, norms, rows[near == k], pivots[k], float(np.sqrt(((pivots[k] - pivot) ** 2).sum())), page))

    def pages(self) -> Iterator[np.ndarray]:
        """The rows of each page."""
        if not self.children:
            yield self.rows
        for child in self.children:
            yield from child.pages()


def grown(points: np.ndarray, page: int) -> Node:
    """The tree over all ``points``."""
    return Node(points, np.sqrt((points ** 2).sum(axis=1)), np.arange(len(points)), points[0], 0.0, page)


def search(root: Node, vectors: np.ndarray, norms: np.ndarray, ids: np.ndarray, own: np.ndarray, queries: np.ndarray,
           query_rows: np.ndarray, floors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's ``k`` best vectors other than its own row that score no less than
    its floor, as places in ``queries``, ids and scores.

    The queries, best close to one another, walk the tree together: a node is
    opened for those whose own results it could still beat, and a page's scores
    for all of them are one matrix product."""
    points = queries.astype(float)
    sizes = (points ** 2).sum(axis=1)
    slack = 1e-9 * (sizes.max() + root.norm ** 2 + 1)
    lowest = np.iinfo(np.int64).min if vectors.dtype.kind == "i" else -np.inf

    def bound(size, norm, distance):
        return (size + norm ** 2 - np.maximum(0.0, distance) ** 2) / 2 + slack

    best = np.full((len(queries), k), lowest, vectors.dtype)
    least = floors.copy()
    found = [(np.zeros(0, int), ids[:0], vectors[:0, 0])]
    queue = [(-np.inf, 0, root, np.full(len(queries), np.inf), False)]
    count = 0
    while queue and -queue[0][0] >= least.min():
        _, _, node, possible, measured = heapq.heappop(queue)
        asking = np.flatnonzero(possible >= least)
        if not len(asking):
            continue
        distance = np.sqrt(((points[asking] - node.pivot) ** 2).sum(axis=1))
        if not measured:  # so far only bounded through its parent
            possible = np.full(len(queries), -np.inf)
            possible[asking] = bound(sizes[asking], node.norm, distance - node.radius)
            count += 1
            heapq.heappush(queue, (-possible.max(), count, node, possible, True))
        elif node.children:
            for child in node.children:
                possible = np.full(len(queries), -np.inf)
                possible[asking] = bound(sizes[asking], child.norm, np.abs(distance - child.parent) - child.radius)
                if (possible >= least).any():
                    count += 1
                    heapq.heappush(queue, (-possible.max(), count, child, possible, False))
        else:
            apart = np.maximum(node.distances - distance.max(), distance.min() - node.distances)
            rows = node.rows[bound(sizes[asking].max(), norms[node.rows], apart) >= least[asking].min()]
            scores = queries[asking] @ vectors[rows].T
            scores[query_rows[asking][:, None] == own[rows]] = lowest
            best[asking] = np.partition(np.concatenate([best[asking], scores], axis=1), -k, axis=1)[:, -k:]
            least[asking] = np.maximum(floors[asking], best[asking, 0])
            query, row = np.nonzero((scores >= least[asking][:, None]) & (scores > lowest))
            found.append((asking[query], ids[rows[row]], scores[query, row]))
    query, near, scores = (np.concatenate(part) for part in zip(*found))
    kept = scores >= least[query]
    query, near, scores = query[kept], near[kept], scores[kept]
    order = np.lexsort((near, -scores, query))
    query, near, scores = query[order], near[order], scores[order]
    first = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query[first], near[first], scores[first].astype(np.int64)


def _integers(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``vec_id, row, width, vector``: components as floor(64 * x)."""
    x = F.col(vector_column)
    usable = x.isNotNull() & F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return vectors.where(usable).select(
        F.col(id_column).alias("vec_id"), F.monotonically_increasing_id().alias("row"), F.size(x).alias("width"),
        F.transform(x, lambda c: F.floor(F.lit(SCALE) * c.cast("double"))).alias("vector"))


class Regions:
    """Pivots by width, and what is known of the vectors nearest to each."""

    def __init__(self, pivots: pd.DataFrame):
        self.pivots = {width: np.stack(own["vector"].to_numpy()).astype(float) for width, own in pivots.groupby("width")}
        self.known: dict[int, pd.DataFrame] = {}

    def distances(self, width: int, points: np.ndarray) -> np.ndarray:
        pivots = self.pivots[width]
        squares = (points ** 2).sum(axis=1)[:, None] - 2 * points @ pivots.T + (pivots ** 2).sum(axis=1)
        return np.sqrt(np.maximum(0.0, squares))

    def describe(self, summary: pd.DataFrame) -> None:
        self.known = {width: own.sort_values("region") for width, own in summary.groupby("width")}

    def bounds(self, width: int, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The regions of this width, and the best score each could hold for each point."""
        known = self.known[width]
        regions, radius, norm = (known[c].to_numpy() for c in ("region", "radius", "norm"))
        sizes = (points ** 2).sum(axis=1)[:, None]
        apart = np.maximum(0.0, self.distances(width, points)[:, regions] - radius)
        inner = points @ self.pivots[width][regions].T + np.sqrt(sizes) * radius
        return regions, np.minimum(inner, (sizes + norm ** 2 - apart ** 2) / 2) + 1e-7 * (sizes + norm ** 2 + 1)


def _regions(rows: DataFrame, tree: int) -> tuple[DataFrame, Regions]:
    """``rows`` with their ``region`` and ``part``, one tree each, and the regions.

    There are at most ``REGIONS`` pivots of each width, drawn by a hash, so that what all
    tasks know of them stays small; a region of more than ``tree`` vectors has several trees."""
    wanted = F.least(F.lit(REGIONS), F.ceil(F.col("n") / tree))
    share = (4 * wanted + 40) / F.col("n")  # more than enough to choose from, without sorting all rows
    sample = (rows.join(rows.groupBy("width").agg(F.count(F.lit(1)).alias("n")), "width").withColumn("drawn", F.xxhash64("row", F.lit("pivot")))
              .where(F.pmod("drawn", F.lit(1 << 30)) < share * (1 << 30)))
    place = F.row_number().over(Window.partitionBy("width").orderBy("drawn", "row"))
    pivots = sample.withColumn("place", place).where(F.col("place") <= wanted)
    regions = Regions(pivots.select("width", "vector").toPandas())

    def nearest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for width, own in frame.groupby("width"):
                points = np.stack(own["vector"].to_numpy()).astype(float)
                distances = regions.distances(width, points)
                region = distances.argmin(axis=1)
                yield own.assign(region=region, distance=distances[np.arange(len(own)), region], norm=np.sqrt((points ** 2).sum(axis=1)))

    placed = written(rows.mapInPandas(nearest, "vec_id long, row long, width int, vector array<long>, region int, distance double, norm double"), "regions")
    summary = placed.groupBy("width", "region").agg(F.max("distance").alias("radius"), F.max("norm").alias("norm"),
                                                    F.ceil(F.count(F.lit(1)) / tree).cast("int").alias("parts"))
    regions.describe(summary.toPandas())
    placed = placed.join(F.broadcast(summary.select("width", "region", "parts")), ["width", "region"])
    return placed.withColumn("part", F.pmod(F.xxhash64("row"), F.col("parts")).cast("int")).select(
        "width", "region", "part", "vec_id", "row", "vector"), regions


def _routed(queries: DataFrame, regions: Regions, first: bool) -> DataFrame:
    """``queries`` once for each tree they search: at ``first`` those of their most
    promising region, later those of all others that could hold a score of ``floor``."""
    def routes(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for width, own in frame.groupby("width"):
                names, bounds = regions.bounds(width, np.stack(own["vector"].to_numpy()).astype(float))
                home = np.arange(len(names)) == bounds.argmax(axis=1)[:, None]
                floors = own["floor"].astype(float).fillna(-np.inf).to_numpy()
                query, region = np.nonzero(home if first else ~home & (bounds >= floors[:, None]))
                parts = regions.known[width]["parts"].to_numpy()[region]
                part = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
                yield own.iloc[np.repeat(query, parts)].assign(region=np.repeat(names[region], parts), part=part)

    return queries.mapInPandas(routes, "width int, region int, part int, vec_id long, row long, vector array<long>, floor long")


def _searched(rows: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """The best ``k`` rows of each tree for the queries sent to it.  A tree's rows come
    first, and its queries pass by in batches, so that none are gathered."""
    columns = ["width", "region", "part", "vec_id", "row", "vector"]
    key = columns[:3]

    def found(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, parts, tree = None, [], None
        for frame in frames:
            results = [pd.DataFrame({"query_id": [], "query_row": [], "vec_id": [], "score": []})]
            for own_key, group in frame.groupby(key, sort=True):
                if own_key != at:
                    at, parts, tree = own_key, [], None
                stored, asking = group[~group["asks"]], group[group["asks"]]
                if len(stored):
                    parts.append((stored["vec_id"].to_numpy(), stored["row"].to_numpy(), np.stack(stored["vector"].to_numpy()).astype(np.int64)))
                if not len(asking):
                    continue
                if tree is None:
                    ids, own, vectors = map(np.concatenate, zip(*parts))
                    points = vectors.astype(float)
                    tree, norms, parts = grown(points, PAGE), np.sqrt((points ** 2).sum(axis=1)), []
                queries = np.stack(asking["vector"].to_numpy()).astype(np.int64)
                known = asking["floor"].notna().to_numpy()
                floors = asking["floor"].fillna(0).to_numpy(np.int64)
                largest = max(np.abs(points).max(initial=0), np.abs(queries.astype(float)).max(initial=0)) ** 2 * vectors.shape[1]
                largest = max(largest, np.abs(floors.astype(float)).max())
                exact = np.float32 if largest < 2 ** 24 else np.float64 if largest < 2 ** 53 else np.int64
                lowest = np.iinfo(np.int64).min if exact is np.int64 else -np.inf
                held, queries = vectors.astype(exact), queries.astype(exact)  # whole numbers of that size lose nothing
                floors = np.where(known, floors.astype(exact), exact(lowest))
                query_ids, query_rows = asking["vec_id"].to_numpy(), asking["row"].to_numpy()
                for near_ones in grown(queries.astype(float), GROUP).pages():
                    query, near, scores = search(tree, held, norms, ids, own, queries[near_ones], query_rows[near_ones],
                                                 floors[near_ones], k)
                    results.append(pd.DataFrame({"query_id": query_ids[near_ones][query], "query_row": query_rows[near_ones][query],
                                                 "vec_id": near, "score": scores}))
            yield pd.concat(results[1:] or results)

    held = rows.select(*columns, F.lit(None).cast("long").alias("floor"), F.lit(False).alias("asks"))
    together = held.unionByName(asked.select(*columns, "floor", F.lit(True).alias("asks")))
    return (together.repartition(*key).sortWithinPartitions(*key, "asks", "row")
            .mapInPandas(found, "query_id long, query_row long, vec_id long, score long"))


def most_similar(vectors: DataFrame, is_query: Column, k: int = 20, id_column: str = "vec_id",
                 vector_column: str = "embedding", tree: int = TREE) -> DataFrame:
    """Each query's ``k`` best rows: ``query_id, rank, vec_id, score``.

    ``is_query`` is a condition over ``vec_id``; a tree holds about ``tree`` vectors.
    Scores are inner products of components taken as floor(64 * x); ties go to the
    smaller id.  A query never finds its own row, but does find repeated ones.  Vectors
    that are null or hold null, infinite or undefined components take no part, nor do
    null ids; vectors of different lengths are not compared.  An empty table gives an
    empty result."""
    rows = written(_integers(vectors.where(F.col(id_column).isNotNull()), id_column, vector_column), "vectors")
    placed, regions = _regions(rows, tree)
    rank = F.row_number().over(Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id"))

    def best(found: DataFrame) -> DataFrame:
        return found.withColumn("rank", rank).where(F.col("rank") <= k)

    queries = rows.where(is_query)
    found = best(_searched(placed, _routed(queries.withColumn("floor", F.lit(None).cast("long")), regions, True), k))
    if any(len(known) > 1 for known in regions.known.values()):
        found = written(found, "nearest-region")
        floors = found.where(F.col("rank") == k).select(F.col("query_row").alias("row"), F.col("score").alias("floor"))
        others = _searched(placed, _routed(queries.join(floors, "row", "left"), regions, False), k)
        found = best(found.drop("rank").unionByName(others))
    return found.select("query_id", "rank", "vec_id", "score")
