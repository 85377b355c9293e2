"""Hard negatives for contrastive training: rows of another label that score almost
as high for an anchor as its positives do.

Exact search by the threshold algorithm.  Each block of rows keeps one sorted list
per dimension.  For an anchor, every list is read from the end that its component
favours, and each row met is scored in full.  What the anchor would give a row made
of the values just read bounds every row not met yet, so reading stops once that
bound falls strictly below what each result still needs.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from courtside.llm.tables import written

BLOCK = 16_384
FIRST_DEPTH = 16
LEAST, MOST = np.iinfo(np.int64).min, np.iinfo(np.int64).max


class Wanted(NamedTuple):
    """The best ``k`` rows with scores from ``low`` to ``high``."""

    low: int
    high: int
    k: int


class SortedLists:
    """A block of rows with a list per dimension, sorted by that component."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")  # so that earlier rows win ties
        self.ids, self.rows, self.labels, self.vectors = ids[order], rows[order], labels[order], vectors[order]
        self.lists = np.argsort(self.vectors.T, axis=1, kind="stable").astype(np.int32)
        self.largest = np.abs(self.vectors).max(initial=0).item()

    def search(self, anchor: np.ndarray, own_row: int, label: int, same_label: bool, wanted: list[Wanted]) -> list[np.ndarray]:
        """For each of ``wanted`` the places and scores of its rows, best first, ties by
        id.  Rows take part if they share ``label``, or if they don't."""
        exact = self.largest * np.abs(anchor).max(initial=0).item() * len(anchor) < 2 ** 53
        anchor = anchor.astype(np.float64 if exact else np.int64)  # whole numbers of that size lose nothing
        up, down = np.flatnonzero(anchor > 0), np.flatnonzero(anchor < 0)
        met = np.zeros(len(self.ids), bool)
        best = [np.zeros((0, 2), np.int64) for _ in wanted]
        depth, step = 0, FIRST_DEPTH
        while depth < len(self.ids):
            end = min(len(self.ids), depth + step)
            read = np.concatenate([self.lists[up, len(self.ids) - end:len(self.ids) - depth].ravel(), self.lists[down, depth:end].ravel()])
            if depth == 0 and not len(read):  # an anchor of zeros favours nothing
                read, end = np.arange(len(self.ids)), len(self.ids)
            new = np.unique(read[~met[read]])
            met[new] = True
            scores = (self.vectors[new].astype(anchor.dtype) @ anchor).astype(np.int64)
            allowed = ((self.labels[new] == label) == same_label) & (self.rows[new] != own_row)
            new, scores = new[allowed], scores[allowed]
            for i, (low, high, k) in enumerate(wanted):
                inside = (scores >= low) & (scores <= high)
                pool = np.concatenate([best[i], np.stack([new[inside], scores[inside]], axis=1)])
                best[i] = pool[np.lexsort((pool[:, 0], -pool[:, 1]))[:k]]
            depth, step = end, 2 * step
            last = np.concatenate([self.vectors[self.lists[up, len(self.ids) - end], up], self.vectors[self.lists[down, end - 1], down]])
            threshold = int(last.astype(anchor.dtype) @ np.concatenate([anchor[up], anchor[down]]))
            if all(threshold < max(low, found[-1, 1] if len(found) == k else low) for (low, _, k), found in zip(wanted, best)):
                break
        return best


def _usable(vectors: DataFrame, scale: int, id_column: str, vector_column: str, label: Column) -> DataFrame:
    x = F.col(vector_column)
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return vectors.where(F.col(id_column).isNotNull() & x.isNotNull() & finite & label.isNotNull()).select(
        F.col(id_column).cast("long").alias("vec_id"), F.monotonically_increasing_id().alias("row"), label.cast("long").alias("label"),
        F.size(x).alias("width"), F.transform(x, lambda c: F.floor(F.lit(scale) * c.cast("double"))).alias("vector"))


def _asked(rows: DataFrame, anchors: DataFrame, blocks: int, same_label: bool) -> DataFrame:
    """Sends every anchor to every block of rows of its width, and searches there.

    ``anchors`` has ``wanted``, an array of (number, low, high, k).  Within a block its
    rows come first, so the anchors pass by one after another and none are gathered.
    Carrying an anchor to a block costs far less than searching the block for it."""
    nothing = F.lit(None).cast("array<struct<number:long,low:long,high:long,k:int>>")
    held = rows.select(F.pmod(F.xxhash64("row"), F.lit(blocks)).alias("block"), "width", F.lit(False).alias("asks"),
                       "vec_id", "row", "label", "vector", nothing.alias("wanted"))
    asking = anchors.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>")).alias("block"), "width",
                            F.lit(True).alias("asks"), "vec_id", "row", "label", "vector", "wanted")

    def found(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, parts, block = None, [], None
        for frame in frames:
            results = []
            for own_key, group in frame.groupby(["block", "width"], sort=True):
                if own_key != key:
                    key, parts, block = own_key, [], None
                stored, asked = group[~group["asks"]], group[group["asks"]]
                if len(stored):
                    parts.append((*(stored[c].to_numpy(np.int64) for c in ("vec_id", "row", "label")),
                                  np.stack(stored["vector"].to_numpy()).astype(np.int64)))
                if len(asked) and parts:
                    block = block or SortedLists(*map(np.concatenate, zip(*parts)))
                    for row, label, vector, wanted in zip(asked["row"], asked["label"], asked["vector"], asked["wanted"]):
                        limits = [Wanted(w["low"], w["high"], w["k"]) for w in wanted]
                        for w, best in zip(wanted, block.search(np.asarray(vector, np.int64), row, label, same_label, limits)):
                            results += [(row, w["number"], int(block.ids[at]), int(block.rows[at]), int(score)) for at, score in best]
            yield pd.DataFrame(results, columns=["anchor_row", "number", "found_id", "found_row", "score"])

    placed = held.unionByName(asking).repartition("block", "width").sortWithinPartitions("block", "width", "asks")
    return placed.mapInPandas(found, "anchor_row long, number long, found_id long, found_row long, score long")


def _first(found: DataFrame, k: int) -> DataFrame:
    """The best ``k`` of each anchor and number over all blocks, with their ``rank``."""
    order = Window.partitionBy("anchor_row", "number").orderBy(F.desc("score"), "found_id", "found_row")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80,
                   scale: int = 256, id_column: str = "vec_id", vector_column: str = "embedding",
                   label: Column | None = None) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``is_anchor`` is a condition over ``vec_id``; ``label`` defaults to the column of
    that name.  Scores are inner products of components taken as floor(``scale`` * x);
    higher ones come first, ties by smaller id.  An anchor's positives are its best
    other rows of the same label.  Its negatives for a positive are the best rows of
    other labels that score from ``percent`` of the positive's score up to all of it;
    a positive with a negative score, or without such rows, has none.

    Rows with a null id, label or vector, or with null, infinite or undefined
    components take no part; vectors of different lengths are not compared.  Repeated
    rows are rows of their own.  An empty table gives an empty result."""
    label = F.col("label") if label is None else label
    rows = written(_usable(vectors, scale, id_column, vector_column, label), "labelled-vectors")
    blocks = max(1, -(-rows.count() // BLOCK))
    limits = "array<struct<number:long,low:long,high:long,k:int>>"
    any_score = F.array(F.struct(F.lit(0), F.lit(LEAST), F.lit(MOST), F.lit(positives))).cast(limits)
    anchors = rows.where(is_anchor)
    same = written(_first(_asked(rows, anchors.withColumn("wanted", any_score), blocks, True), positives), "positives")
    # In whole numbers, 100 * s >= percent * p means s >= ceil(percent * p / 100).
    least = -F.floor(-F.col("score") * percent / F.lit(100).cast("decimal(3,0)")).cast("long")
    windows = same.groupBy(F.col("anchor_row").alias("row")).agg(F.collect_list(F.struct(
        F.col("found_row").alias("number"), least.alias("low"), F.col("score").alias("high"), F.lit(negatives).alias("k"))).cast(limits).alias("wanted"))
    other = _first(_asked(rows, anchors.join(windows, "row"), blocks, False), negatives)
    named = same.select("anchor_row", F.col("found_row").alias("number"), F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return (other.join(named, ["anchor_row", "number"]).join(anchors.select(F.col("row").alias("anchor_row"), F.col("vec_id").alias("anchor_id")), "anchor_row")
            .select("anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
