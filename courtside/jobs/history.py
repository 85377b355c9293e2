"""History jobs: the type-2 history of the match overview and the ranking
history, plus point-in-time views of the former."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from courtside.functions import midnight_utc
from courtside.jobs.context import JobContext
from courtside.operators.scd2 import (DuplicateKeyError, SnapshotStore, as_of, current_versions,
                                      duplicate_keys, history_schema)
from courtside.plans import marts
from courtside.schemas import OVERVIEW_COLUMNS
from courtside.session import new_work_dir
from courtside.sources.sinks import VersionedTable
from courtside.sources.tables import read_table

OVERVIEW_KEY = ["tourney_id"]
AS_OF_INSTANT = dt.datetime(2025, 1, 20, tzinfo=dt.timezone.utc)


def overview_store(spark: SparkSession, root: str, source_schema) -> SnapshotStore:
    """The overview history stored at ``root``, keyed by tournament."""
    return SnapshotStore(spark, root, history_schema(source_schema), OVERVIEW_KEY)


def snapshot_overview(spark: SparkSession, overview: DataFrame, store_root: str,
                      run_ts: dt.datetime, commit: bool = True) -> DataFrame:
    """Apply one overview extract to the history stored at ``store_root``:
    keyed by tournament and versioned by its start date (midnight UTC)."""
    overview = overview.select(*OVERVIEW_COLUMNS)
    store = overview_store(spark, store_root, overview.schema)
    return store.apply(overview, OVERVIEW_KEY, midnight_utc("tourney_date"), run_ts,
                       OVERVIEW_COLUMNS, commit=commit)


def overview_extracts(spark: SparkSession, runs: DataFrame) -> Iterator[tuple[dt.datetime, DataFrame]]:
    """Each run's time and extract, oldest first.  The extracts are written once,
    partitioned by run, so applying a run reads its own rows only."""
    path = new_work_dir(spark, "overview_extracts")
    dated = runs.where(F.col("run_ts").isNotNull()).withColumn("run", F.unix_micros("run_ts"))
    dated.write.partitionBy("run").parquet(path)
    stored = spark.read.schema(dated.schema).parquet(path)
    for run, run_ts in sorted(map(tuple, stored.select("run", "run_ts").distinct().collect())):
        yield run_ts, stored.where(F.col("run") == run)


def replay_runs(spark: SparkSession, runs: DataFrame, store_root: str,
                repeat: int = 1, skip_applied: bool = False) -> DataFrame:
    """Apply every run of ``runs`` in run time order; return the final history.

    ``repeat`` applies each run several times in a row; ``skip_applied`` skips
    runs already committed to the store (resuming after a restart)."""
    store = overview_store(spark, store_root, runs.select(*OVERVIEW_COLUMNS).schema)
    done = set(store.applied_runs()) if skip_applied else set()
    for run_ts, extract in overview_extracts(spark, runs):
        if run_ts.isoformat() in done:
            continue
        for _ in range(repeat):
            snapshot_overview(spark, extract, store_root, run_ts)
    return store.history()


def overview_history(spark: SparkSession, root: str) -> DataFrame:
    runs = read_table(spark, root, "overview_runs")
    return replay_runs(spark, runs, new_work_dir(spark, "overview_history"))


def dashboard_overview_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The overview history after applying every delivered run to an empty history."""
    return overview_history(spark, root)


def snapshot_replay_after_stop(spark: SparkSession, root: str) -> DataFrame:
    """Restart safety: every run is first cut short before its commit, then
    applied, then applied again; the history must equal a single clean pass."""
    runs = read_table(spark, root, "overview_runs")
    store_root = new_work_dir(spark, "overview_history_replay")
    schema = runs.select(*OVERVIEW_COLUMNS).schema
    store = overview_store(spark, store_root, schema)
    for run_ts, extract in overview_extracts(spark, runs):
        snapshot_overview(spark, extract, store_root, run_ts, commit=False)
        snapshot_overview(spark, extract, store_root, run_ts)
        snapshot_overview(spark, extract, store_root, run_ts)
    return store.history()


def history_current_versions(spark: SparkSession, root: str) -> DataFrame:
    return current_versions(overview_history(spark, root)).select(
        *OVERVIEW_COLUMNS, "updated_at", "valid_from")


def history_as_of_date(spark: SparkSession, root: str,
                       instant: dt.datetime = AS_OF_INSTANT) -> DataFrame:
    return as_of(overview_history(spark, root), instant).select(
        *OVERVIEW_COLUMNS, "updated_at", "valid_from", "valid_to")


def history_run_log(spark: SparkSession, root: str) -> DataFrame:
    """What each delivered run did to the overview history: tournaments added,
    returned, moved and removed, and the rows it opened, closed and left open."""
    runs = read_table(spark, root, "overview_runs")
    store_root = new_work_dir(spark, "overview_history")
    replay_runs(spark, runs, store_root)
    return overview_store(spark, store_root, runs.select(*OVERVIEW_COLUMNS).schema).run_log()


def missed_changes(latest: DataFrame, history: DataFrame) -> DataFrame:
    """Tournaments whose open versions differ from the latest extract, with the
    number of rows on either side alone.  A version opens only when the start date
    moves to a later day, so other changes leave the history behind."""
    sides = (latest.where("tourney_date is not null").select(*OVERVIEW_COLUMNS, F.lit(True).alias("sent"))
             .unionByName(current_versions(history).select(*OVERVIEW_COLUMNS, F.lit(False).alias("sent"))))
    rows = sides.groupBy(*OVERVIEW_COLUMNS).agg(F.bool_or("sent").alias("sent"), F.bool_or(~F.col("sent")).alias("kept"))
    date = F.col("tourney_date")
    return (rows.groupBy("tourney_id").agg(
        F.count_if(~F.col("kept")).alias("missing_rows"), F.count_if(~F.col("sent")).alias("outdated_rows"),
        F.max(F.when(F.col("sent"), date)).alias("source_date"), F.max(F.when(F.col("kept"), date)).alias("history_date"))
        .where("missing_rows + outdated_rows > 0 and source_date is not null"))


def history_missed_changes(spark: SparkSession, root: str) -> DataFrame:
    """Tournaments whose history is behind the latest delivered extract."""
    runs = read_table(spark, root, "overview_runs")
    latest = runs.join(F.broadcast(runs.agg(F.max("run_ts").alias("run_ts"))), "run_ts")
    return missed_changes(latest, overview_history(spark, root))


def ranking_history_versions(ranking_history: DataFrame) -> DataFrame:
    """One version per (player, ranking_date), valid until the player's next
    ranking date.  Among rows of one key the best rank wins, then most points,
    then the name; NULLs last.

    The pick is a grouped minimum of a struct that encodes that order (NULL
    flags first), so repeated rows are combined map-side however many there
    are; the window that finds the next date then sees one row per date."""
    h = ranking_history.where(F.col("ranking_date").isNotNull())
    order = F.struct(F.col("rank").isNull().alias("r0"), F.col("rank").alias("r"),
                     F.col("points").isNull().alias("p0"), F.negative("points").alias("p"),
                     F.col("player_name").isNull().alias("n0"), F.col("player_name").alias("n"))
    best = (h.groupBy("player", "ranking_date").agg(F.min(order).alias("b"))
            .select("player", "ranking_date", F.col("b.n").alias("player_name"),
                    F.col("b.r").alias("rank"), (-F.col("b.p")).alias("points")))
    nxt = Window.partitionBy("player").orderBy("ranking_date")
    return best.select("player", "ranking_date", "player_name", "rank", "points",
                       F.col("ranking_date").alias("valid_from"),
                       F.lead("ranking_date").over(nxt).alias("valid_to"))


def player_ranking_history_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Write the ranking history versions as a new version of the table, and
    commit it only if no (player, ranking_date) key repeats; a refused version
    is never seen by readers."""
    ctx = JobContext(spark, root)
    versions = ranking_history_versions(
        marts.player_ranking_history(ctx.raw.rankings, ctx.raw.players))
    table = VersionedTable(spark, ctx.path("history", "player_ranking_history_snapshot"))
    folder, staged = table.stage(versions)
    if not duplicate_keys(staged, ["player", "ranking_date"]).isEmpty():
        raise DuplicateKeyError("player_ranking_history_snapshot: (player, ranking_date) repeats")
    return table.commit(folder, tag="ranking_history")
