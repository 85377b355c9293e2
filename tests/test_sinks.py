"""Sinks: versioned tables, partition replacement, table resets."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from courtside.jobs.live import LiveTable
from courtside.schemas import LIVE_RANKINGS
from courtside.sources.sinks import VersionedTable, clear_table, ensure_table, publish_table


def _live(spark, rows):
    return spark.createDataFrame(rows, LIVE_RANKINGS)


def test_versioned_table_ignores_uncommitted_write(spark, scratch):
    t = VersionedTable(spark, f"{scratch}/t")
    t.write(spark.range(3), tag="a")
    t.write(spark.range(10), tag="b", commit=False)
    assert t.read().count() == 3
    again = VersionedTable(spark, f"{scratch}/t")
    assert again.read().count() == 3 and [tag for _, tag, _ in again.log.entries()] == ["a"]


def test_replace_days_is_idempotent_and_keeps_other_days(spark, scratch):
    # Made-up live rows for two days.
    d1, d2 = dt.date(2024, 7, 1), dt.date(2024, 7, 2)
    table = LiveTable(spark, f"{scratch}/live")
    table.replace_days(_live(spark, [(1, "A", 10, 20, d1), (1, "B", 11, 21, d2)]))
    batch = _live(spark, [(1, "C", 12, 22, d2), (2, "D", 9, 23, d2)])
    table.replace_days(batch)
    out = table.replace_days(batch)
    got = sorted((r.name, r.scraped_at) for r in out.collect())
    assert got == [("A", d1), ("C", d2), ("D", d2)]
    empty = table.replace_days(_live(spark, []))
    assert empty.count() == 3


def test_stop_before_the_commit_keeps_the_old_day(spark, scratch):
    # Made-up live rows for one day.
    day = dt.date(2024, 7, 1)
    LiveTable(spark, f"{scratch}/live").replace_days(_live(spark, [(1, "A", 10, 20, day), (1, "old", 1, 20, None)]))
    table = VersionedTable(spark, f"{scratch}/live")
    table.replace_keys(_live(spark, [(1, "B", 11, 21, day)]), ["scraped_at"], LIVE_RANKINGS, commit=False)
    assert {r.name for r in VersionedTable(spark, f"{scratch}/live").read().collect()} == {"A", "old"}
    table.replace_keys(_live(spark, [(1, "C", 11, 21, day), (1, "new", 1, 20, None)]), ["scraped_at"], LIVE_RANKINGS)
    assert {r.name for r in VersionedTable(spark, f"{scratch}/live").read().collect()} == {"C", "new"}


def test_a_failed_rebuild_leaves_the_old_table_readable(spark, scratch):
    published = publish_table(spark.range(3), f"{scratch}/mart")
    with pytest.raises(Exception, match="made up for the test"):
        publish_table(spark.range(9).select(F.when(F.col("id") > 5, F.raise_error(F.lit("made up for the test"))).otherwise(F.col("id")).alias("id")), f"{scratch}/mart")
    assert published.count() == 3 and VersionedTable(spark, f"{scratch}/mart").read().count() == 3
    assert publish_table(spark.range(7), f"{scratch}/mart").count() == 7 and published.count() == 3


def test_latest_batch_never_leaves_table_empty(spark, scratch):
    table = LiveTable(spark, f"{scratch}/latest")
    assert table.replace_with(_live(spark, [])).count() == 0
    table.replace_with(_live(spark, [(1, "A", 10, 20, dt.date(2024, 7, 1))]))
    assert table.replace_with(_live(spark, [])).count() == 1


def test_clear_and_ensure_table(spark, scratch):
    path = f"{scratch}/c"
    ensure_table(spark, path, LIVE_RANKINGS)
    _live(spark, [(1, "A", 10, 20, dt.date(2024, 7, 1))]).write.mode("append").parquet(path)
    ensure_table(spark, path, LIVE_RANKINGS)
    assert spark.read.parquet(path).count() == 1
    clear_table(spark, path)
    cleared = spark.read.parquet(path)
    assert cleared.count() == 0 and cleared.schema.fieldNames() == LIVE_RANKINGS.fieldNames()
    assert cleared.where(F.lit(True)).count() == 0
