"""Reports that SQL states poorly, against plain-Python calculations or made-up rows."""

import datetime as dt
from collections import Counter

import pyarrow.parquet as pq
import pytest

from courtside.jobs import history, live, refresh
from courtside.operators.asof import latest_on_or_before
from courtside.plans.previews import match_preview
from courtside.schemas import OVERVIEW_COLUMNS


def test_latest_fact_is_never_a_later_one(spark):
    facts = spark.createDataFrame([(1, 10, "a"), (1, 20, "b"), (2, 15, "c")], "who int, day int, found string")
    asked = spark.createDataFrame([(1, 9), (1, 10), (1, 19), (1, 30), (1, 30), (2, 14), (3, 50)], "who int, day int")
    found = {(r.who, r.day): r.found for r in latest_on_or_before(asked, facts, "who", "day").collect()}
    assert found == {(1, 9): None, (1, 10): "a", (1, 19): "a", (1, 30): "b", (2, 14): None, (3, 50): None}


def test_latest_fact_joins_whole_rows(spark):
    facts = spark.createDataFrame([(1, 10, "a"), (None, 10, "b")], "who int, day int, found string")
    asked = spark.createDataFrame([(1, 10, "x"), (1, 10, "x"), (1, 11, None), (2, 10, "y")], "who int, day int, text string")
    found = latest_on_or_before(asked, facts, "who", "day")
    assert sorted(map(str, map(tuple, found.collect()))) == [
        "(1, 10, 'x', 'a')", "(1, 10, 'x', 'a')", "(1, 11, None, 'a')", "(2, 10, 'y', None)"]


def test_preview_of_odd_matches(spark):
    matches = spark.createDataFrame([
        ("a", 1, 20010101, 1, 2), ("a", 1, 20010101, 1, 2), ("b", 1, 20010201, 2, 1), ("b", 1, 20010201, 1, 2), ("b", 2, 20010301, 1, 2),
        ("c", 1, 20020601, 2, 1), (None, 1, 20010101, 1, 2), ("a", None, 20010101, 1, 2), ("a", 9, 20010230, 1, 2), ("a", 8, None, 1, 2),
        ("a", 7, 20010101, None, 2), ("a", 6, 20010101, 1, None), ("a", 5, 20010101, 1, 1)],
        "tourney_id string, match_num long, tourney_date long, winner_id long, loser_id long")
    rankings = spark.createDataFrame([(20010101, 5, 1), (20010101, 4, 1), (20010108, None, 1), (20020101, 9, 1), (20010202, 3, 2), (20010101, 1, None)],
                                     "ranking_date long, rank long, player long")
    preview = match_preview(matches, rankings)
    assert sorted((r[0], r[1], str(r[2]), *r[3:]) for r in preview.collect()) == [
        ("a", 1, "2001-01-01", 1, 2, 4, None, 0, 0, 0, 0, 0, 0), ("b", 1, "2001-02-01", 1, 2, 4, None, 1, 0, 0, 1, 1, 0),
        ("b", 2, "2001-03-01", 1, 2, 4, 3, 1, 0, 0, 1, 1, 0), ("c", 1, "2002-06-01", 1, 2, 9, 3, 0, 0, 0, 0, 3, 1)]
    # Only the form of either player is joined; ranks and earlier meetings come with the rows.
    assert preview._jdf.queryExecution().optimizedPlan().toString().count("Join Inner") == 2


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_load_log_replays_the_pages(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    loaded = Counter(r.page_id for r in live.parse_live_ranking_rows(spark, root).select("page_id").collect())
    pages = pq.read_table(f"{root}/ranking_pages.parquet", columns=["page_id", "fetched_at"]).to_pylist()
    held, expected = {}, set()
    for page in sorted(pages, key=lambda p: (p["fetched_at"], p["page_id"])):
        day, n = page["fetched_at"].date(), loaded[page["page_id"]]
        before = held.get(day, 0) if n else 0
        held[day] = n or held.get(day, 0)
        expected.add((page["page_id"], day, before, n, "empty" if not n else "replaced" if before else "new"))
    assert {tuple(r) for r in live.live_rankings_load_log(spark, root).collect()} == expected
    kept = Counter(r.scraped_at for r in live.live_rankings_keep_history(spark, root).collect())
    assert kept == +Counter(held)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_live_rankings_beside_official_ones(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    official = {}
    for r in pq.read_table(f"{root}/raw_rankings.parquet").to_pylist():
        try:
            day = dt.datetime.strptime(str(r["ranking_date"]), "%Y%m%d").date()
        except ValueError:
            continue
        if r["player"] is not None and r["rank"] is not None:
            official.setdefault(r["player"], {}).setdefault(day, []).append((r["rank"], r["points"]))
    linked = {(r.scraped_at, r.rk, r.name): r.player_id for r in live.live_name_to_player(spark, root).collect()}
    expected = set()
    for r in pq.read_table(f"{root}/live_rankings.parquet").to_pylist():
        if None in r.values():
            continue
        player = linked[r["scraped_at"], r["rk"], r["name"]]
        day = max((d for d in official.get(player, {}) if d <= r["scraped_at"]), default=None)
        rows = official[player][day] if day else []
        rank = min((rank for rank, _ in rows), default=None)
        points = max((p for own, p in rows if own == rank and p is not None), default=None)
        expected.add((r["scraped_at"], r["rk"], r["name"], r["points"], player, day, rank, points,
                      None if rank is None else rank - r["rk"], None if points is None else r["points"] - points))
    found = [tuple(r) for r in live.live_vs_official_rankings(spark, root).collect()]
    assert len(found) == len(set(found)) and set(found) == expected


def test_changes_without_a_later_date_are_reported(spark, scratch):
    # Made-up runs: "a" gets another duration, "b" moves to a later day, "c" leaves, "d" stays.
    def run(day, rows):
        return [(dt.datetime(2024, 5, day), *r) for r in rows]
    first, later = dt.date(2024, 4, 1), dt.date(2024, 4, 8)
    runs = run(1, [("a", "A", "Hard", first, 1, 2, 60), ("b", "B", "Clay", first, 1, 2, 70), ("c", "C", None, first, 1, 2, None), ("d", "D", None, first, 1, 2, None)])
    runs += run(2, [("a", "A", "Hard", first, 1, 2, 61), ("b", "B", "Clay", later, 1, 2, 75), ("d", "D", None, first, 1, 2, None), ("d", "D", None, first, 1, 2, None)])
    fields = ["string", "string", "string", "date", "long", "long", "long"]
    schema = "run_ts timestamp, " + ", ".join(f"{c} {t}" for c, t in zip(OVERVIEW_COLUMNS, fields))
    spark.createDataFrame(runs, schema).write.parquet(f"{scratch}/overview_runs.parquet")
    assert [tuple(r) for r in history.history_missed_changes(spark, scratch).collect()] == [("a", 1, 1, first, first)]


def test_refresh_reports_every_stage(spark, data_dir):
    rows = {(r.stage, r.item): (r.rows, r.status) for r in refresh.refresh_warehouse_from_archive(spark, f"{data_dir}/sf0.001").collect()}
    assert Counter(stage for stage, _ in rows) == {"load": 3, "mart": 5, "check": 10, "history": 1}
    checks = {item: r for (stage, item), r in rows.items() if stage == "check"}
    assert all((n > 0) == (status == "failed") for n, status in checks.values())
    passed = all(status == "ok" for _, status in checks.values())
    assert rows["history", "dashboard_overview_snapshot"][1] == ("ok" if passed else "skipped")
