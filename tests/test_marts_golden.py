"""Golden fixture: small hand-made tables with NULLs, orphans, impossible dates
and zero divisors, and the marts they must produce.  All rows are made up."""

import datetime as dt

import pytest

from courtside.jobs import transform
from courtside.schemas import LIVE_RANKINGS, RAW_MATCHES, RAW_PLAYERS, RAW_RANKINGS
from courtside.sources.sinks import VersionedTable

MATCH_COLS = ["tourney_id", "tourney_name", "surface", "tourney_date", "match_num", "winner_id",
              "loser_id", "minutes", "w_ace", "w_df", "w_svpt", "w_1stIn", "w_1stWon", "w_2ndWon"]
MATCHES = [
    ("T1", "Alpha", "Hard", 20230116, 1, 1, 2, 90, 10, 2, 100, 50, 40, 25),
    ("T1", "Alpha", "Hard", 20230116, 2, 1, 3, None, 4, None, 20, 20, 10, 0),
    ("T2", "Beta", "Clay", 20240527, 1, 1, 2, 60, 0, 0, 0, 0, 0, 0),
    ("T2", "Beta", "Clay", 20240527, 2, 3, 1, 120, 1, 5, 40, 0, 0, 10),
    ("T2", "Beta", "Clay", 20240527, 3, 9, 2, 80, 3, 3, 60, 30, 15, 15),
    ("T3", "Gamma", None, 20240229, 1, 2, 1, 70, 6, 1, 80, 40, 30, 10),
    ("T4", "Delta", "Grass", 20230229, 1, 2, 3, 75, None, None, None, None, None, None),
    ("T1", "Alpha", "Hard", 20230116, 3, 2, None, 50, 2, 3, 40, 30, 15, 5),
    ("T1", "Alpha", "Hard", 20230116, 4, None, 1, 50, 9, 9, 50, 25, 20, 10),
    (None, "Lost", "Hard", 20230116, 1, 1, 2, 50, 9, 9, 50, 25, 20, 10),
    ("T1", "Alpha", "Hard", 20230116, None, 1, 2, 50, 9, 9, 50, 25, 20, 10),
]
PLAYERS = [(1, "Ada", "Stone"), (2, "Ben", "Reed"), (3, None, "Vale"), (None, "No", "Id")]
RANKINGS = [(20240101, 1, 1, 9000), (20240101, 1, 1, 9000), (20240101, 2, 3, None),
            (20241301, 3, 2, 500), (20240101, 4, 9, 100), (None, 5, 2, 50), (20240101, 6, None, 10)]


def _full(schema, cols, rows):
    idx = {c: i for i, c in enumerate(cols)}
    return [tuple(r[idx[f.name]] if f.name in idx else None for f in schema.fields) for r in rows]


@pytest.fixture(scope="module")
def golden_root(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("golden"))
    spark.createDataFrame(_full(RAW_MATCHES, MATCH_COLS, MATCHES), RAW_MATCHES) \
        .write.parquet(f"{root}/raw_matches.parquet")
    spark.createDataFrame(_full(RAW_PLAYERS, ["player_id", "name_first", "name_last"], PLAYERS),
                          RAW_PLAYERS).write.parquet(f"{root}/raw_players.parquet")
    spark.createDataFrame(RANKINGS, RAW_RANKINGS).write.parquet(f"{root}/raw_rankings.parquet")
    spark.createDataFrame([(1, "Ada Stone", 100, 30, dt.date(2024, 1, 1))], LIVE_RANKINGS) \
        .write.parquet(f"{root}/live_rankings.parquet")
    return root


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_dashboard_overview(spark, golden_root):
    d = dt.date
    assert _rows(transform.dashboard_overview(spark, golden_root)) == sorted([
        ("T1", "Alpha", "Hard", d(2023, 1, 16), 1, 2, 90),
        ("T1", "Alpha", "Hard", d(2023, 1, 16), 1, 3, None),
        ("T2", "Beta", "Clay", d(2024, 5, 27), 1, 2, 60),
        ("T2", "Beta", "Clay", d(2024, 5, 27), 3, 1, 120),
        ("T2", "Beta", "Clay", d(2024, 5, 27), 9, 2, 80),
        ("T3", "Gamma", None, d(2024, 2, 29), 2, 1, 70),
        ("T4", "Delta", "Grass", None, 2, 3, 75)], key=repr)


def test_matches_over_years_ordered_nulls_last(spark, golden_root):
    rows = [tuple(r) for r in transform.matches_over_years(spark, golden_root).collect()]
    assert sorted(rows[:3], key=repr) == sorted([(2023, "Hard", 2), (2024, "Clay", 3), (2024, None, 1)], key=repr)
    assert rows[3] == (None, "Grass", 1)


def test_player_ranking_history(spark, golden_root):
    d = dt.date(2024, 1, 1)
    assert _rows(transform.player_ranking_history(spark, golden_root)) == sorted([
        (d, 1, "Ada Stone", 1, 9000), (d, 1, "Ada Stone", 1, 9000),
        (d, 3, None, 2, None), (None, 2, "Ben Reed", 3, 500)], key=repr)


def test_player_serve_stats_mean_of_ratios(spark, golden_root):
    rows = {r.player_id: r for r in transform.player_serve_stats(spark, golden_root).collect()}
    assert set(rows) == {1, 2, 3}
    ada = rows[1]
    assert (ada.full_name, ada.matches_won, ada.avg_aces, ada.avg_double_faults) == ("Ada Stone", 2, 7.0, 2.0)
    assert ada.first_serve_in_pct == pytest.approx(0.75)
    assert ada.first_serve_win_pct == pytest.approx(0.65)
    assert ada.second_serve_win_pct == pytest.approx(0.5)
    ben = rows[2]
    assert (ben.matches_won, ben.avg_aces, ben.first_serve_in_pct) == (2, 4.0, pytest.approx(0.625))
    assert ben.second_serve_win_pct == pytest.approx(0.375)
    vale = rows[3]
    assert vale.full_name is None and vale.first_serve_win_pct is None
    assert vale.first_serve_in_pct == 0.0 and vale.second_serve_win_pct == pytest.approx(0.25)


def test_player_wins_by_surface(spark, golden_root):
    got = {(r.player_id, r.surface): r.wins for r in transform.player_wins_by_surface(spark, golden_root).collect()}
    assert got == {(1, "Hard"): 2, (1, "Clay"): 1, (2, "Hard"): 1, (2, "Grass"): 1, (3, "Clay"): 1}


def test_unique_players(spark, golden_root):
    assert sorted(r.player_id for r in transform.unique_players(spark, golden_root).collect()) == [1, 2, 3, 9]


def test_quality_report_flags_dates(spark, golden_root):
    failing = {(r.model, r.column): r.failures
               for r in transform.quality_report(spark, golden_root).collect() if not r.passed}
    assert failing == {("matches_over_years", "match_year"): 1,
                       ("player_ranking_history", "ranking_date"): 1}


def test_build_job_is_repeatable(spark, golden_root):
    first = _rows(transform.build_marts_and_checks(spark, golden_root))
    assert dict(first) == {"dashboard_overview": 7, "matches_over_years": 4, "player_ranking_history": 4,
                           "player_serve_stats": 3, "player_wins_by_surface": 5}
    assert _rows(transform.build_marts_and_checks(spark, golden_root)) == first


def test_build_job_snapshots_when_checks_pass(spark, tmp_path):
    # Made-up clean tables: every date real, every check passes.
    root = str(tmp_path)
    clean = [m for m in MATCHES if m[3] in (20230116, 20240527) and None not in m[:8]]
    spark.createDataFrame(_full(RAW_MATCHES, MATCH_COLS, clean), RAW_MATCHES) \
        .write.parquet(f"{root}/raw_matches.parquet")
    spark.createDataFrame(_full(RAW_PLAYERS, ["player_id", "name_first", "name_last"], PLAYERS[:2]),
                          RAW_PLAYERS).write.parquet(f"{root}/raw_players.parquet")
    spark.createDataFrame(RANKINGS[:3], RAW_RANKINGS).write.parquet(f"{root}/raw_rankings.parquet")
    spark.createDataFrame([(1, "Ada Stone", 100, 30, dt.date(2024, 1, 1))], LIVE_RANKINGS) \
        .write.parquet(f"{root}/live_rankings.parquet")
    warehouse = f"{root}/warehouse"
    run_ts = dt.datetime(2025, 1, 6, tzinfo=dt.timezone.utc)
    transform.build_marts_and_checks(spark, root, run_ts=run_ts, warehouse=warehouse)
    from courtside.jobs.history import overview_store
    from courtside.schemas import OVERVIEW_COLUMNS
    overview = VersionedTable(spark, f"{warehouse}/marts/dashboard_overview").read().select(*OVERVIEW_COLUMNS)
    hist = overview_store(spark, f"{warehouse}/history/dashboard_overview", overview.schema).history()
    assert hist.count() == overview.count() == 4
    assert hist.where("valid_to is null").count() == 4
