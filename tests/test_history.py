"""Type-2 history: the Spark operator against a plain-Python model of the rules."""

import datetime as dt
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from courtside.jobs import history
from courtside.operators.scd2 import DuplicateKeyError, SnapshotStore, as_of, history_schema
from courtside.schemas import OVERVIEW_COLUMNS

UTC = dt.timezone.utc


def model_history(runs):
    """runs: list of (run_ts, rows); rows are dicts with OVERVIEW_COLUMNS.
    Returns rows as tuples (columns..., updated_at, valid_from, valid_to)."""
    versions = []          # dicts: key, row, updated_at, valid_from, valid_to
    for run_ts, rows in runs:
        src = {}
        for r in rows:
            if r["tourney_date"] is None:
                continue
            src.setdefault(r["tourney_id"], set()).add(tuple(r[c] for c in OVERVIEW_COLUMNS))
        upd = {k: max(dt.datetime.combine(row[3], dt.time(), UTC) for row in rs)
               for k, rs in src.items()}
        open_by_key = {}
        for v in versions:
            if v["valid_to"] is None:
                open_by_key.setdefault(v["key"], []).append(v)
        seen_end = {}
        for v in versions:
            if v["valid_to"] is not None:
                seen_end[v["key"]] = max(seen_end.get(v["key"], v["valid_to"]), v["valid_to"])
        for k, opened in open_by_key.items():
            cur_upd = max(v["updated_at"] for v in opened)
            if k not in src:
                for v in opened:
                    v["valid_to"] = max(run_ts, v["valid_from"])
            elif upd[k] > cur_upd:
                start = max(upd[k], max(v["valid_from"] for v in opened))
                for v in opened:
                    v["valid_to"] = max(upd[k], v["valid_from"])
                for row in src[k]:
                    versions.append(dict(key=k, row=row, updated_at=upd[k], valid_from=start, valid_to=None))
        for k, rs in src.items():
            if k in open_by_key:
                continue
            start = max(run_ts, seen_end[k]) if k in seen_end else upd[k]
            for row in rs:
                versions.append(dict(key=k, row=row, updated_at=upd[k], valid_from=start, valid_to=None))
    return [v["row"] + (v["updated_at"], v["valid_from"], v["valid_to"]) for v in versions]


def _naive(ts):
    if ts is None:
        return None
    return ts.astimezone(UTC).replace(tzinfo=None) if ts.tzinfo else ts


def _norm(rows):
    return Counter(tuple(_naive(x) if isinstance(x, dt.datetime) else x for x in r) for r in rows)


def _runs_from_parquet(path):
    t = pq.read_table(path).to_pylist()
    by_run = {}
    for r in t:
        by_run.setdefault(r["run_ts"], []).append(r)
    return sorted(by_run.items())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_overview_history_matches_model(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    got = history.dashboard_overview_snapshot(spark, root)
    rows = got.select(*OVERVIEW_COLUMNS, "updated_at", "valid_from", "valid_to").collect()
    expected = model_history(_runs_from_parquet(f"{root}/overview_runs.parquet"))
    assert _norm(map(tuple, rows)) == _norm(expected)
    ids = [r.scd_id for r in got.select("scd_id").collect()]
    assert len(ids) == len(set(ids))


def test_replay_after_stop_equals_single_pass(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    once = history.dashboard_overview_snapshot(spark, root).collect()
    replay = history.snapshot_replay_after_stop(spark, root).collect()
    assert Counter(map(tuple, once)) == Counter(map(tuple, replay))


def test_versions_never_overlap(spark, data_dir):
    h = history.dashboard_overview_snapshot(spark, f"{data_dir}/odd")
    spans = (h.select("tourney_id", "valid_from", "valid_to").distinct()
             .groupBy("tourney_id").agg(F.collect_list(F.struct("valid_from", "valid_to")).alias("s"))
             .collect())
    far = dt.datetime(9999, 1, 1)
    for r in spans:
        s = sorted((a.valid_from, a.valid_to or far) for a in r.s)
        for (f1, t1), (f2, _) in zip(s, s[1:]):
            assert t1 <= f2


def _day(d):
    return dt.datetime(2025, 1, d, tzinfo=UTC)


def _rows(items):
    # Made-up tournaments for the test: (key, start day, value in tourney_name).
    return [(k, v, None, dt.date(2025, 1, d), 1, 2, None) for k, d, v in items]


def test_documented_run_sequence(spark, scratch):
    schema = spark.createDataFrame([], "tourney_id string, tourney_name string, surface string, "
                                       "tourney_date date, winner_id bigint, loser_id bigint, "
                                       "minutes bigint").schema
    store = SnapshotStore(spark, f"{scratch}/h", history_schema(schema))

    def apply(run_day, items):
        src = spark.createDataFrame(_rows(items), schema)
        return store.apply(src, ["tourney_id"], F.col("tourney_date").cast("timestamp"),
                           _day(run_day), OVERVIEW_COLUMNS)

    h = apply(10, [("A", 1, "x"), ("B", 1, "y"), ("C", 1, "z")])
    assert h.count() == 3 and h.where("valid_to is null").count() == 3
    run2 = [("A", 15, "x2"), ("B", 1, "y2"), ("D", 18, "w")]
    h = apply(20, run2)
    got = {(r.tourney_id, r.tourney_name): (r.valid_from, r.valid_to) for r in h.collect()}
    assert len(got) == 5
    assert got[("A", "x")] == (dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 15))
    assert got[("A", "x2")] == (dt.datetime(2025, 1, 15), None)
    assert got[("B", "y")] == (dt.datetime(2025, 1, 1), None)
    assert got[("C", "z")] == (dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 20))
    assert got[("D", "w")] == (dt.datetime(2025, 1, 18), None)
    before = Counter(map(tuple, h.collect()))
    h = apply(21, run2)
    assert Counter(map(tuple, h.collect())) == before
    h = apply(30, run2 + [("C", 1, "z")])
    assert h.count() == 6
    reopened = h.where("tourney_id = 'C' and valid_to is null").collect()
    assert [r.valid_from for r in reopened] == [dt.datetime(2025, 1, 30)]
    at = as_of(h, dt.datetime(2025, 1, 16, tzinfo=UTC)).select("tourney_id", "tourney_name").collect()
    assert sorted(map(tuple, at)) == [("A", "x2"), ("B", "y"), ("C", "z")]
    before = Counter(map(tuple, h.collect()))
    doubled = spark.createDataFrame(_rows(run2 + [("A", 31, "x3"), ("A", 31, "x4")]), schema)
    with pytest.raises(DuplicateKeyError):
        store.apply(doubled, ["tourney_id"], F.col("tourney_date").cast("timestamp"), _day(31),
                    OVERVIEW_COLUMNS, unique_keys=True)
    assert Counter(map(tuple, store.history().collect())) == before


def test_a_run_writes_only_what_it_changes(spark, scratch):
    schema = spark.createDataFrame([], "tourney_id string, tourney_name string, surface string, tourney_date date, "
                                       "winner_id bigint, loser_id bigint, minutes bigint").schema

    def stored():
        return [spark.read.parquet(f"{scratch}/h/{name}").count() for name in ("rows", "changes")]

    for day, items, expected in ((1, [("A", 1, "x"), ("A", 1, "y"), ("B", 1, "z")], [3, 2]),
                                 (2, [("A", 1, "x"), ("A", 1, "y"), ("B", 1, "z")], [3, 2]),  # nothing new
                                 (3, [("A", 3, "x"), ("A", 3, "x"), ("B", 1, "changed")], [4, 3]),
                                 (4, [("A", 3, "x")], [4, 4]),
                                 (5, [("A", 3, "x"), ("B", 1, "z")], [5, 5])):
        history.snapshot_overview(spark, spark.createDataFrame(_rows(items), schema), f"{scratch}/h", _day(day))
        assert stored() == expected
    log = history.overview_store(spark, f"{scratch}/h", schema).run_log().orderBy("run_ts").collect()
    assert [tuple(r)[1:] for r in log] == [(2, 0, 0, 0, 3, 0, 3), (0, 0, 0, 0, 0, 0, 3), (0, 0, 1, 0, 1, 2, 2), (0, 0, 0, 1, 0, 1, 1), (0, 1, 0, 0, 1, 0, 2)]


def test_ids_differ_when_a_future_key_leaves_and_returns(spark, scratch):
    # Made-up extracts: a tournament dated in the future is there, gone, there again.
    row = ("t1", "Open", "Clay", dt.date(2030, 1, 1), 1, 2, 90)
    schema = "tourney_id string, tourney_name string, surface string, tourney_date date, winner_id long, loser_id long, minutes long"
    def replay(folder):
        for day, rows in ((1, [row]), (8, []), (15, [row])):
            out = history.snapshot_overview(spark, spark.createDataFrame(rows, schema), f"{scratch}/{folder}",
                                            dt.datetime(2025, 1, day, tzinfo=UTC))
        return sorted(r.scd_id for r in out.collect())
    ids = replay("a")
    assert len(set(ids)) == 2 and replay("b") == ids
