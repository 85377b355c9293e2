"""Graph queries over the match overview: who played whom, and who beat whom."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from courtside.jobs.context import JobContext
from courtside.operators.graph import connected_components, pagerank
from courtside.plans.staging import overview_rows
from courtside.session import checkpoint_root


def _overview(spark: SparkSession, root: str) -> DataFrame:
    checkpoint_root(spark)
    return overview_rows(JobContext(spark, root).raw.matches)


def opponent_components(spark: SparkSession, root: str) -> DataFrame:
    """Connected groups of players linked by having met; each player's group is
    named by its smallest id, with the group's size."""
    m = _overview(spark, root).select("winner_id", "loser_id")
    nodes = m.select(F.explode(F.array("winner_id", "loser_id")).alias("node"))
    comp = connected_components(m.select(F.col("winner_id").alias("src"),
                                         F.col("loser_id").alias("dst")), nodes)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("player_id"), F.col("component").alias("component_id"),
        "component_size")


def player_pagerank(spark: SparkSession, root: str) -> DataFrame:
    """PageRank where every loss is an edge from loser to winner, weighted by
    the number of such matches (players meeting themselves left out)."""
    m = (_overview(spark, root).where(F.col("winner_id") != F.col("loser_id"))
         .select("winner_id", "loser_id"))
    edges = (m.groupBy(F.col("loser_id").alias("src"), F.col("winner_id").alias("dst"))
             .agg(F.count(F.lit(1)).cast("double").alias("weight")))
    nodes = m.select(F.explode(F.array("winner_id", "loser_id")).alias("node"))
    return pagerank(edges, nodes).select(F.col("node").alias("player_id"), "score")
