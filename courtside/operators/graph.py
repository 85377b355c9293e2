"""Iterative graph algorithms on DataFrames: connected components and PageRank.

Both iterate joins and grouped aggregates over an edge table that is first
reduced to distinct (weighted) edges, so a player with a huge number of matches
contributes one row per distinct opponent, and every per-node aggregate is
combined map-side before its shuffle.  Lineage is cut with ``checkpoint()``
(the session's reliable checkpoint folder) in every iteration, so a lost
executor never replays the whole iteration history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def connected_components(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """``(node, component)``: every node labelled with the smallest node id of
    its connected component.  ``edges`` has columns ``src, dst`` (undirected),
    ``nodes`` a column ``node``.

    Each round every edge offers both endpoints the smaller of their labels
    (min-label propagation), then each node jumps to its label's label
    (shortcutting), which roughly halves long chains; rounds stop when no
    label changes."""
    pairs = (edges.select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
             .where(F.col("a") != F.col("b")).distinct())
    pairs = pairs.checkpoint(eager=True)
    labels = nodes.select("node").distinct().withColumn("label", F.col("node"))
    labels = labels.checkpoint(eager=True)
    changed = True
    while changed:
        la = labels.select(F.col("node").alias("a"), F.col("label").alias("la"))
        lb = labels.select(F.col("node").alias("b"), F.col("label").alias("lb"))
        both = pairs.join(la, "a").join(lb, "b")
        offers = both.select(F.col("a").alias("node"), F.least("la", "lb").alias("label")).unionByName(
            both.select(F.col("b").alias("node"), F.least("la", "lb").alias("label")))
        new = labels.unionByName(offers).groupBy("node").agg(F.min("label").alias("label"))
        hop = new.select(F.col("node").alias("label"), F.col("label").alias("hop"))
        new = (new.join(hop, "label", "left")
               .select("node", F.least("label", F.coalesce("hop", "label")).alias("label")))
        new = new.checkpoint(eager=True)
        changed = not (new.join(labels.withColumnRenamed("label", "old"), "node")
                       .where(F.col("label") != F.col("old")).isEmpty())
        labels = new
    return labels.select("node", F.col("label").alias("component"))


def pagerank(edges: DataFrame, nodes: DataFrame, damping: float = 0.85,
             tolerance: float = 1e-10) -> DataFrame:
    """``(node, score)``: PageRank on weighted directed edges ``src, dst, weight``.

    p(v) = (1-d)/N + d * (sum_u p(u) w(u,v) / W(u) + sum over nodes without
    out-edges of p(u) / N), iterated from the uniform vector until the L1 change
    of one step is below ``tolerance``.  Scores sum to one.  The out-weight
    normalisation is folded into the edge table once; each step is one join of
    the edge table with the scores and one grouped sum, checkpointed because the
    next step reads it more than once.  Only the change and the score held by
    nodes without out-edges reach the driver: the join is hinted to shuffle, as a
    broadcast would pass all scores through the driver in every step."""
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("out_w"))
    share = F.col("weight") / F.col("out_w")
    # Kept dealt by source, so that a step shuffles scores but not edges.  Plans know
    # that only once the rows are there, hence the count.
    parts = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    norm = (edges.join(out_weight.hint("shuffle_hash"), "src").select("src", "dst", share.alias("share"))
            .repartition(parts, "src").persist())
    norm.count()
    sources = norm.select(F.col("src").alias("node"), F.lit(False).alias("sink"))
    ranks = (nodes.select("node", F.lit(True).alias("sink")).unionByName(sources)
             .groupBy("node").agg(F.bool_and("sink").alias("sink")).checkpoint(eager=True))
    n, sinks = ranks.agg(F.count(F.lit(1)), F.count_if("sink")).first()
    ranks = ranks.withColumn("score", F.lit(1.0 / max(n, 1)))
    sink_mass, delta = sinks / max(n, 1), None

    while n and (delta is None or delta >= tolerance):
        flow = (norm.join(ranks.select(F.col("node").alias("src"), "score").hint("shuffle_hash"), "src")
                .select(F.col("dst").alias("node"), (F.col("share") * F.col("score")).alias("inflow")))
        ranks = (flow.unionByName(ranks.select("node", F.lit(0.0).alias("inflow"), "sink", F.col("score").alias("previous")),
                                  allowMissingColumns=True)
                 .groupBy("node").agg(F.sum("inflow").alias("inflow"), F.max("sink").alias("sink"), F.max("previous").alias("previous"))
                 .select("node", "sink", "previous", (F.lit((1.0 - damping + damping * sink_mass) / n)
                                                      + F.lit(damping) * F.col("inflow")).alias("score"))
                 .checkpoint(eager=True))
        delta, sink_mass = ranks.agg(F.sum(F.abs(F.col("score") - F.col("previous"))),
                                     F.sum(F.when(F.col("sink"), F.col("score")).otherwise(0.0))).first()
    norm.unpersist()
    return ranks.select("node", "score")
