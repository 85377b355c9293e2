"""The transform job: stage, rebuild the five marts, check them, then snapshot.

Marts are published before they are checked; a failing check stops only the
history step, and the job reports which assertions failed.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from courtside.jobs.context import JobContext
from courtside.jobs.history import snapshot_overview
from courtside.plans import marts, quality, staging
from courtside.sources.sinks import publish_table, publish_view

MART_NAMES = ["dashboard_overview", "matches_over_years", "player_ranking_history",
              "player_serve_stats", "player_wins_by_surface"]


def publish_staging_views(ctx: JobContext) -> dict[str, DataFrame]:
    views = {
        "stg_raw_matches": staging.stg_raw_matches(ctx.raw.matches),
        "stg_raw_players": staging.stg_raw_players(ctx.raw.players),
        "stg_raw_rankings": staging.stg_raw_rankings(ctx.raw.rankings),
        "stg_live_rankings": staging.stg_live_rankings(ctx.raw.live),
    }
    for name, df in views.items():
        publish_view(df, name)
    return views


def mart_plans(ctx: JobContext, overview: DataFrame | None = None) -> dict[str, DataFrame]:
    """The five mart queries.  ``matches_over_years`` reads the given overview
    (the published table, when there is one) instead of recomputing it."""
    if overview is None:
        overview = marts.dashboard_overview(ctx.raw.matches)
    return {
        "dashboard_overview": overview,
        "matches_over_years": marts.matches_over_years(overview),
        "player_ranking_history": marts.player_ranking_history(ctx.raw.rankings, ctx.raw.players),
        "player_serve_stats": marts.player_serve_stats(ctx.raw.matches, ctx.raw.players),
        "player_wins_by_surface": marts.player_wins_by_surface(ctx.raw.matches, ctx.raw.players),
    }


def build_mart(ctx: JobContext, name: str) -> DataFrame:
    """Rebuild one mart and return it as stored; readers keep the old one until then."""
    stored = publish_table(mart_plans(ctx)[name], ctx.path("marts", name))
    if name == "matches_over_years":
        return stored.orderBy(F.asc_nulls_last("match_year"), F.asc_nulls_last("surface"))
    return stored


def transform(ctx: JobContext, run_ts: dt.datetime | None = None) -> tuple[dict[str, DataFrame], DataFrame, DataFrame | None]:
    """Run the whole transform job; returns the marts and the quality report as
    stored, and the history if all ten assertions passed, else None."""
    views = publish_staging_views(ctx)
    stored: dict[str, DataFrame] = {}
    stored["dashboard_overview"] = publish_table(
        marts.dashboard_overview(ctx.raw.matches), ctx.path("marts", "dashboard_overview"))
    plans = mart_plans(ctx, overview=stored["dashboard_overview"])
    for name in MART_NAMES[1:]:
        stored[name] = publish_table(plans[name], ctx.path("marts", name))
    report = publish_table(quality.quality_report({**stored, "stg_live_rankings": views["stg_live_rankings"]}),
                           ctx.path("quality_report"))
    history = None
    if report.where(~F.col("passed")).isEmpty():
        history = snapshot_overview(ctx.spark, stored["dashboard_overview"], ctx.path("history", "dashboard_overview"),
                                    run_ts or dt.datetime.now(dt.timezone.utc))
    return stored, report, history


def mart_counts(stored: dict[str, DataFrame]) -> DataFrame:
    """One row per mart with its row count."""
    return reduce(DataFrame.unionByName, [
        stored[n].agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("mart"), "rows") for n in MART_NAMES])


def build_marts_and_checks(spark: SparkSession, root: str, run_ts: dt.datetime | None = None,
                           warehouse: str | None = None) -> DataFrame:
    """Run the whole transform job and return one row per mart with its row count.

    The quality report is written next to the marts; its ``passed`` column is
    the signal, and ``plans.quality.require_passed`` turns a failure into an
    exception for callers that want one.  The history step runs only when all
    ten assertions pass."""
    stored, _, _ = transform(JobContext(spark, root, warehouse), run_ts)
    return mart_counts(stored)


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """The ten not-null assertions over freshly planned marts and staged live rows."""
    ctx = JobContext(spark, root)
    models = mart_plans(ctx)
    models["stg_live_rankings"] = staging.stg_live_rankings(ctx.raw.live)
    return quality.quality_report(models)


def dashboard_overview(spark: SparkSession, root: str) -> DataFrame:
    return build_mart(JobContext(spark, root), "dashboard_overview")


def matches_over_years(spark: SparkSession, root: str) -> DataFrame:
    return build_mart(JobContext(spark, root), "matches_over_years")


def player_ranking_history(spark: SparkSession, root: str) -> DataFrame:
    return build_mart(JobContext(spark, root), "player_ranking_history")


def player_serve_stats(spark: SparkSession, root: str) -> DataFrame:
    return build_mart(JobContext(spark, root), "player_serve_stats")


def player_wins_by_surface(spark: SparkSession, root: str) -> DataFrame:
    return build_mart(JobContext(spark, root), "player_wins_by_surface")


def unique_players(spark: SparkSession, root: str) -> DataFrame:
    """Distinct winner and loser ids of the overview, published as a view."""
    ctx = JobContext(spark, root)
    return publish_view(marts.unique_players(marts.dashboard_overview(ctx.raw.matches)),
                        "unique_players")


def stg_live_rankings(spark: SparkSession, root: str) -> DataFrame:
    ctx = JobContext(spark, root)
    return publish_view(staging.stg_live_rankings(ctx.raw.live), "stg_live_rankings")


def stg_raw_matches(spark: SparkSession, root: str) -> DataFrame:
    return publish_view(staging.stg_raw_matches(JobContext(spark, root).raw.matches), "stg_raw_matches")


def stg_raw_players(spark: SparkSession, root: str) -> DataFrame:
    return publish_view(staging.stg_raw_players(JobContext(spark, root).raw.players), "stg_raw_players")


def stg_raw_rankings(spark: SparkSession, root: str) -> DataFrame:
    return publish_view(staging.stg_raw_rankings(JobContext(spark, root).raw.rankings), "stg_raw_rankings")
