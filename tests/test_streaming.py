"""Streaming jobs over a folder of files the test writes one after another,
stopped and restarted half-way: the final state equals the batch result."""

from collections import Counter

import pytest
from pyspark.sql import Window, functions as F

from courtside.jobs.context import JobContext
from courtside.plans import marts
from courtside.sources.tables import read_table
from courtside.streaming import jobs
from tests.compare import diff, spark_rows, sql_rows


def _yearly(spark, root):
    return marts.matches_over_years(marts.dashboard_overview(JobContext(spark, root).raw.matches))


def _deliver(spark, root, table, target, parts, chunks):
    """Append ``chunks`` of ``parts`` consecutive slices of a table, in order."""
    rows = read_table(spark, root, table).withColumn("__seq", F.monotonically_increasing_id())
    rows = rows.withColumn("__part", F.ntile(parts).over(Window.orderBy("__seq")))
    for part in chunks:
        (rows.where(F.col("__part") == part).drop("__seq", "__part")
         .coalesce(1).write.mode("append").parquet(target))


def test_match_counts_stream_with_restart(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    source, work = f"{scratch}/in", f"{scratch}/work"
    _deliver(spark, root, "raw_matches", source, 4, [1, 2])
    jobs.matches_by_year_surface(spark, source, work, files_per_batch=1)
    _deliver(spark, root, "raw_matches", source, 4, [3, 4])
    got = jobs.matches_by_year_surface(spark, source, work, files_per_batch=1)
    assert diff(spark_rows(got), spark_rows(_yearly(spark, root))) == ""


def test_latest_rank_stream_with_restart(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    source, work = f"{scratch}/in", f"{scratch}/work"
    _deliver(spark, root, "raw_rankings", source, 3, [1])
    jobs.latest_rank_per_player(spark, source, work, files_per_batch=1)
    _deliver(spark, root, "raw_rankings", source, 3, [2, 3])
    got = jobs.latest_rank_per_player(spark, source, work, files_per_batch=1)
    assert diff(spark_rows(got), sql_rows(root, jobs.LATEST_RANK_PER_PLAYER_SQL)) == ""


def test_live_upsert_stream(spark, data_dir, scratch):
    from courtside.jobs import live
    root = f"{data_dir}/odd"
    source, work = f"{scratch}/in", f"{scratch}/work"
    _deliver(spark, root, "ranking_pages", source, 3, [1, 2, 3])
    got = jobs.live_rank_upsert(spark, source, work, files_per_batch=1)
    assert Counter(spark_rows(got)) == Counter(spark_rows(live.live_rankings_keep_history(spark, root)))


def test_overview_history_with_mixed_runs_and_restart(spark, data_dir, scratch):
    from courtside.jobs import history
    root = f"{data_dir}/odd"
    source, work = f"{scratch}/in", f"{scratch}/work"
    mixed = read_table(spark, root, "overview_runs").orderBy(F.xxhash64("tourney_id", "minutes")).repartition(4)
    mixed.where("pmod(xxhash64(tourney_id, winner_id), 2) = 0").write.mode("append").parquet(source)
    first = jobs.overview_history(spark, source, work, files_per_batch=1, end_of_input=False)
    assert first.isEmpty()
    mixed.where("pmod(xxhash64(tourney_id, winner_id), 2) = 1").write.mode("append").parquet(source)
    got = jobs.overview_history(spark, source, work, files_per_batch=1)
    assert Counter(spark_rows(got)) == Counter(spark_rows(history.dashboard_overview_snapshot(spark, root)))
    mixed.limit(1).write.mode("append").parquet(source)
    with pytest.raises(Exception, match="already applied"):
        jobs.overview_history(spark, source, work)


def test_weeks_open_at_the_end_are_counted_and_late_rows_are_not(spark, scratch):
    # Made-up matches: two weeks, then a row far behind the watermark, which counts
    # from the second batch after the one that moved it.
    source = f"{scratch}/in"
    for dates in ([20240101, 20240102], [20240226], [20240226], [20240103, 20240227]):
        (spark.createDataFrame([("t", 1, 7, 8, d) for d in dates],
                               "tourney_id string, match_num long, winner_id long, loser_id long, tourney_date long")
         .coalesce(1).write.mode("append").parquet(source))
    got = jobs.weekly_counts_with_watermark(spark, source, f"{scratch}/work", files_per_batch=1)
    assert [r.matches for r in got.orderBy("week_start").collect()] == [2, 3]


def test_streams_of_stored_tables(spark, data_dir):
    from courtside.jobs import live
    from courtside.streaming import queries
    root = f"{data_dir}/sf0.001"
    assert diff(spark_rows(queries.streaming_matches_by_year_surface(spark, root)), spark_rows(_yearly(spark, root))) == ""
    assert Counter(spark_rows(queries.streaming_live_rank_upsert(spark, root))) == Counter(
        spark_rows(live.live_rankings_keep_history(spark, root)))
