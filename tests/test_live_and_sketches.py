"""Name linking and duration quantiles against plain-Python computations."""

import math
import unicodedata

import pyarrow.parquet as pq
import pytest

from courtside.jobs import analytics, live


def _key(s):
    return unicodedata.normalize("NFC", " ".join(unicodedata.normalize("NFC", s).split()).casefold())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_live_name_to_player(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    players = pq.read_table(f"{root}/raw_players.parquet").to_pylist()
    ids_by_key = {}
    for p in players:
        if None in (p["player_id"], p["name_first"], p["name_last"]):
            continue
        ids_by_key.setdefault(_key(p["name_first"] + " " + p["name_last"]), set()).add(p["player_id"])
    expected = set()
    for r in pq.read_table(f"{root}/live_rankings.parquet").to_pylist():
        if None in (r["rk"], r["name"], r["points"], r["age"], r["scraped_at"]):
            continue
        ids = ids_by_key.get(_key(r["name"]), set())
        expected.add((r["name"], r["scraped_at"], r["rk"], next(iter(ids)) if len(ids) == 1 else None, len(ids)))
    got = {tuple(r) for r in live.live_name_to_player(spark, root).collect()}
    assert got == expected


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_minutes_quantiles_within_rank_error(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    groups = {}
    for r in pq.read_table(f"{root}/raw_matches.parquet").to_pylist():
        if None in (r["tourney_id"], r["match_num"], r["winner_id"], r["loser_id"], r["minutes"]):
            continue
        groups.setdefault((r["surface"], r["best_of"]), []).append(r["minutes"])
    got = {(r.surface, r.best_of): r for r in analytics.match_minutes_quantiles(spark, root).collect()}
    assert set(got) == set(groups)
    for k, values in groups.items():
        values.sort()
        n = len(values)
        row = got[k]
        assert row.n == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n + 1
