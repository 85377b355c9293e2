"""The streaming jobs.  Each takes the folder its input files arrive in, the
folder for its state and output, and returns the result table once the
available input is processed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from courtside.functions import midnight_utc, utc_date
from courtside.jobs.history import overview_store
from courtside.jobs.live import parsed_batches
from courtside.plans import live
from courtside.plans.staging import RANKING_CTE_SQL, overview_rows, ranking_rows
from courtside.schemas import OVERVIEW_COLUMNS, RAW_MATCHES, RAW_RANKINGS
from courtside.sources.sinks import path_exists
from courtside.sources.tables import file_system
from courtside.streaming.sinks import KeyedTable


def _stream(spark: SparkSession, source: str, schema: T.StructType,
            files_per_batch: int | None) -> DataFrame:
    """Rows of the files that arrive in the folder ``source``.  A table stored as
    one Parquet file is a stream of that file."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    fs, path = file_system(spark, source)
    if fs.exists(path) and fs.getFileStatus(path).isFile():
        return reader.option("pathGlobFilter", path.getName()).parquet(path.getParent().toString())
    return reader.parquet(source)


def _run(query_writer, checkpoint: str) -> None:
    q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


MATCH_COUNTS = T.StructType([T.StructField("match_year", T.IntegerType()),
                             T.StructField("surface", T.StringType()),
                             T.StructField("matches", T.LongType())])


def matches_by_year_surface(spark: SparkSession, source_dir: str, work_dir: str,
                            files_per_batch: int | None = None) -> DataFrame:
    """Running match counts per (start year, surface) as match rows arrive.

    The streaming aggregate keeps one counter per key in the state store; each
    micro-batch emits the keys it changed (update mode) and the keyed table
    takes them over.  Late rows with old dates still count: there is no
    watermark, because every year stays open."""
    rows = overview_rows(_stream(spark, source_dir, RAW_MATCHES, files_per_batch))
    counts = (rows.groupBy("match_year", "surface")
              .agg(F.count(F.lit(1)).alias("matches")))
    table = KeyedTable(spark, f"{work_dir}/table", ["match_year", "surface"], MATCH_COUNTS)
    _run(counts.writeStream.outputMode("update").foreachBatch(table.upsert),
         f"{work_dir}/checkpoint")
    return table.read()


LATEST_RANK = T.StructType([T.StructField("player", T.LongType()),
                            T.StructField("ranking_date", T.DateType()),
                            T.StructField("rank", T.LongType()),
                            T.StructField("points", T.LongType())])


def latest_rank_per_player(spark: SparkSession, source_dir: str, work_dir: str,
                           files_per_batch: int | None = None) -> DataFrame:
    """Each player's most recent ranking: latest date, best rank that day, most
    points among that day's rows with that rank.  One maximum of a (date,
    -rank, points) struct per player in the state store; an older row can never
    win against a newer one, in any arrival order."""
    rows = ranking_rows(_stream(spark, source_dir, RAW_RANKINGS, files_per_batch))
    best = (rows.groupBy("player")
            .agg(F.max(F.struct("day", (-F.col("rank")).alias("neg_rank"), "points")).alias("b"))
            .select("player", F.col("b.day").alias("ranking_date"),
                    (-F.col("b.neg_rank")).alias("rank"), F.col("b.points").alias("points")))
    table = KeyedTable(spark, f"{work_dir}/table", ["player"], LATEST_RANK)
    _run(best.writeStream.outputMode("update").foreachBatch(table.upsert), f"{work_dir}/checkpoint")
    return table.read()


PAGES = T.StructType([T.StructField("page_id", T.LongType()), T.StructField("url", T.StringType()),
                      T.StructField("fetched_at", T.TimestampType()),
                      T.StructField("html", T.StringType())])
LIVE_BY_DAY = T.StructType([T.StructField("rk", T.LongType()), T.StructField("name", T.StringType()),
                            T.StructField("points", T.LongType()), T.StructField("age", T.LongType()),
                            T.StructField("page_fetched_at", T.TimestampType()),
                            T.StructField("page_id", T.LongType()),
                            T.StructField("scraped_at", T.DateType())])


class LiveDayUpserter:
    """foreachBatch handler: for each load date in a batch of pages, replace the
    date's rows by the batch's latest non-empty page, unless the table already
    holds a later page for that date.  Replaying a batch changes nothing."""

    def __init__(self, spark: SparkSession, table_dir: str):
        self.spark = spark
        self.table = KeyedTable(spark, table_dir, ["scraped_at"], LIVE_BY_DAY)

    def __call__(self, pages: DataFrame, batch_id: int) -> None:
        batches = parsed_batches(self.spark, pages)
        latest = live.latest_nonempty_page(batches, per_date=True)
        stored = (self.table.read().groupBy(F.col("scraped_at").alias("day"))
                  .agg(F.max(F.struct("page_fetched_at", "page_id")).alias("mark")))
        page = F.struct(F.col("fetched_at").alias("page_fetched_at"), "page_id")
        rows = (batches.join(latest, "page_id", "left_semi")
                .join(stored, F.col("scraped_at") == F.col("day"), "left")
                .where(F.col("mark").isNull() | (page > F.col("mark"))))
        self.table.upsert(rows.withColumnRenamed("fetched_at", "page_fetched_at"), batch_id)


def live_rank_upsert(spark: SparkSession, source_dir: str, work_dir: str,
                     files_per_batch: int | None = None) -> DataFrame:
    pages = _stream(spark, source_dir, PAGES, files_per_batch)
    handler = LiveDayUpserter(spark, f"{work_dir}/table")
    _run(pages.writeStream.foreachBatch(handler), f"{work_dir}/checkpoint")
    return handler.table.read().select(*live.LIVE_COLUMNS)


OVERVIEW_RUNS = T.StructType([T.StructField("run_ts", T.TimestampType()),
                              T.StructField("tourney_id", T.StringType()),
                              T.StructField("tourney_name", T.StringType()),
                              T.StructField("surface", T.StringType()),
                              T.StructField("tourney_date", T.DateType()),
                              T.StructField("winner_id", T.LongType()),
                              T.StructField("loser_id", T.LongType()),
                              T.StructField("minutes", T.LongType())])


class LateRowError(RuntimeError):
    """A row arrived for a run that the history already holds."""


class RunApplier:
    """foreachBatch handler for overview extracts arriving as a stream.

    Rows of several runs may arrive mixed, so nothing in the stream shows that a
    run is complete.  Arriving rows wait, partitioned by run (a replayed batch
    overwrites its own rows), until ``apply_waiting`` is told that the input has
    ended; it applies the waiting runs in run time order.  A run in the history is
    never applied again, and a later row for it stops the stream."""

    def __init__(self, spark: SparkSession, work_dir: str):
        self.spark = spark
        self.waiting_dir = f"{work_dir}/waiting"
        self.store = overview_store(spark, f"{work_dir}/history",
                                    spark.createDataFrame([], OVERVIEW_RUNS).select(*OVERVIEW_COLUMNS).schema)

    def __call__(self, rows: DataFrame, batch_id: int) -> None:
        rows = rows.where(F.col("run_ts").isNotNull())
        arrived = {r.run_ts.isoformat() for r in rows.select("run_ts").distinct().collect()}
        late = sorted(arrived & set(self.store.applied_runs()))
        if late:
            raise LateRowError(f"rows arrived for runs already applied: {late}")
        (rows.withColumn("run", F.unix_micros("run_ts")).withColumn("batch", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("run", "batch").parquet(self.waiting_dir))

    def apply_waiting(self) -> None:
        if not path_exists(self.spark, self.waiting_dir):
            return
        stored = T.StructType(list(OVERVIEW_RUNS.fields) + [T.StructField("run", T.LongType()),
                                                            T.StructField("batch", T.LongType())])
        waiting = self.spark.read.schema(stored).parquet(self.waiting_dir)
        applied = [F.unix_micros(F.lit(dt.datetime.fromisoformat(run))) for run in self.store.applied_runs()]
        waiting = waiting.where(~F.col("run").isin(applied)) if applied else waiting  # their folders are not read
        for run, run_ts in sorted(map(tuple, waiting.select("run", "run_ts").distinct().collect())):
            self.store.apply(waiting.where(F.col("run") == run), ["tourney_id"], midnight_utc("tourney_date"),
                             run_ts, OVERVIEW_COLUMNS)


def overview_history(spark: SparkSession, source_dir: str, work_dir: str,
                     files_per_batch: int | None = None, end_of_input: bool = True) -> DataFrame:
    """Take in the overview extracts that have arrived and return the history.
    With ``end_of_input`` all runs seen so far are complete and are applied;
    without it, they wait for a later call."""
    applier = RunApplier(spark, work_dir)
    rows = _stream(spark, source_dir, OVERVIEW_RUNS, files_per_batch)
    _run(rows.writeStream.foreachBatch(applier), f"{work_dir}/checkpoint")
    if end_of_input:
        applier.apply_waiting()
    return applier.store.history()


WEEKS = T.StructType([T.StructField("week_start", T.DateType()), T.StructField("week_end", T.DateType()),
                      T.StructField("matches", T.LongType())])


def weekly_counts_with_watermark(spark: SparkSession, source_dir: str, work_dir: str,
                                 delay: str = "14 days", files_per_batch: int | None = None) -> DataFrame:
    """Weekly match counts by event time (tournament start, midnight UTC) from a
    match stream.  The watermark trails the latest start date of earlier batches
    by ``delay``; rows of weeks that it has passed are dropped.  Each batch updates
    the weeks it changed, so weeks still open when the input ends are there too."""
    rows = overview_rows(_stream(spark, source_dir, RAW_MATCHES, files_per_batch))
    timed = rows.where(F.col("tourney_day").isNotNull()).withColumn("event_time", midnight_utc("tourney_day"))
    weekly = (timed.withWatermark("event_time", delay)
              .groupBy(F.window("event_time", "7 days").alias("w"))
              .agg(F.count(F.lit(1)).alias("matches"))
              .select(utc_date(F.col("w.start")).alias("week_start"),
                      utc_date(F.col("w.end")).alias("week_end"), "matches"))
    table = KeyedTable(spark, f"{work_dir}/table", ["week_start"], WEEKS)
    _run(weekly.writeStream.outputMode("update").foreachBatch(table.upsert), f"{work_dir}/checkpoint")
    return table.read()


# Reference SQL (DuckDB dialect) for the final state of the rank stream.
LATEST_RANK_PER_PLAYER_SQL = f"""
WITH {RANKING_CTE_SQL},
last AS (SELECT player, max(day) AS day FROM rr GROUP BY player),
best AS (SELECT rr.player, rr.day, min(rr.rank) AS rank FROM rr JOIN last USING (player, day)
         GROUP BY rr.player, rr.day)
SELECT b.player, b.day AS ranking_date, b.rank, max(rr.points) AS points
FROM best b JOIN rr ON rr.player = b.player AND rr.day = b.day AND rr.rank = b.rank
GROUP BY b.player, b.day, b.rank
"""
