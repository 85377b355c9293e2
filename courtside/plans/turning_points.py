"""Lasting rises and falls in players' rankings."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from courtside.plans.staging import ranking_rows

PENALTY = 6.0
_SAME = 1e-9


def stretch_starts(values: np.ndarray, penalty: float = PENALTY) -> list[int]:
    """Where the stretches after the first begin when ``values`` are cut so that the
    squared differences from each stretch's mean plus ``penalty`` per stretch are
    least.  Of equally cheap cuts the fewest win, then the earliest."""
    n = len(values)
    values = values - values.mean()
    sums, squares = np.concatenate([[0.0], np.cumsum(values)]), np.concatenate([[0.0], np.cumsum(values * values)])
    if squares[n] <= penalty:  # no cut can save what it costs
        return []
    lengths = np.arange(1.0, n + 1)
    cost = squares.copy()  # up to each place by squares alone, from there on by the best cut
    stretches, ends = [0] * (n + 1), [n] * (n + 1)
    for start in range(n - 1, -1, -1):
        total = cost[start + 1:] - (sums[start + 1:] - sums[start]) ** 2 / lengths[:n - start]
        cheapest = start + 1 + (total <= total.min() + _SAME).nonzero()[0]
        end = min(cheapest.tolist(), key=stretches.__getitem__)
        cost[start], stretches[start], ends[start] = total[end - start - 1] + penalty, stretches[end] + 1, end
    found, at = [], ends[0]
    while at < n:
        found.append(at)
        at = ends[at]
    return found


def ranking_turning_points(raw_rankings: DataFrame) -> DataFrame:
    """The dates from which a player's rank stayed on another level, with the mean rank
    before and after.  A player has one rank a list, so a player's rows are bounded by
    the calendar.  Players are many and their rows few, so they are handed over as Arrow
    tables: building a pandas frame for each would take longer than the search."""
    ranks = (ranking_rows(raw_rankings).where("rank >= 1").groupBy("player", F.col("day").alias("date")).agg(F.min("rank").alias("rank")))
    columns = pa.schema({"player": pa.int64(), "turning_date": pa.date32(), "lists": pa.int64(), "rank_before": pa.float64(), "rank_after": pa.float64()})

    def turned(table: pa.Table) -> pa.Table:
        table = table.sort_by("date")
        rank = table["rank"].to_numpy().astype(float)
        starts = stretch_starts(np.log(rank))
        if not starts:
            return columns.empty_table()
        edges = [0, *starts, len(rank)]
        means = [rank[a:b].mean() for a, b in zip(edges, edges[1:])]
        return pa.table([table["player"].take(starts), table["date"].take(starts), np.diff(edges)[1:], means[:-1], means[1:]], schema=columns)

    return ranks.groupBy("player").applyInArrow(turned, "player long, turning_date date, lists long, rank_before double, rank_after double")
