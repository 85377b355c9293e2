"""Clean matches from made-up rows: copies, contradictions and unusable rows."""

import pytest

from courtside.jobs.curated import sifted_matches
from courtside.plans import curated, match_log
from courtside.schemas import RAW_SCHEMAS


def raw_matches(spark, *rows):
    schema = RAW_SCHEMAS["raw_matches"]
    fields = ["tourney_id", "match_num", "winner_id", "loser_id", "surface"]
    return spark.createDataFrame([[dict(zip(fields, row)).get(name) for name in schema.fieldNames()] for row in rows], schema)


def judged(spark, *rows):
    return curated.judged_matches(curated.standardised_matches(raw_matches(spark, *rows)))


def test_copies_count_once_and_contradictions_are_set_aside(spark):
    found = judged(spark, ("a", 1, 7, 8, "Hard"), ("a", 1, 7, 8, " hard"), ("a", 2, 7, 8, "Clay"), ("a", 2, 8, 7, "Clay"),
                   ("a", 3, 7, 8, None), ("a", 3, 7, None, None), (None, None, 7, 8, None), (None, None, 7, 8, None), (None, None, 8, 7, None))
    assert sorted((r.tourney_id or "", r.match_num or 0, r.winner_id, r.surface or "", r.reason or "") for r in found.collect()) == [
        ("", 0, 7, "", "no key"), ("", 0, 8, "", "no key"), ("a", 1, 7, "Hard", ""), ("a", 2, 7, "Clay", "contradicts another row"),
        ("a", 2, 8, "Clay", "contradicts another row"), ("a", 3, 7, "", ""), ("a", 3, 7, "", "unknown player")]


def test_whole_matches_are_shuffled_once(spark):
    plan = judged(spark, ("a", 1, 7, 8, "Hard"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1


@pytest.mark.parametrize("words", [1, 1 << 19])
def test_matches_whose_key_occurs_once_are_not_shuffled(spark, monkeypatch, words):
    monkeypatch.setattr(curated, "KEY_WORDS", words)  # with one word, many keys share a bit
    rows = [("a", i, 7, 8, "Hard") for i in range(200)] + [("a", 3, 7, 8, "Hard"), ("a", 4, 8, 7, "Hard"), ("a", 5, 7, None, None), (None, 6, 7, 8, None)]
    alone, others = sifted_matches(spark, raw_matches(spark, *rows))
    assert "Exchange hashpartitioning" not in alone._jdf.queryExecution().executedPlan().toString()
    assert alone.count() == 198 if words > 1 else 0 < alone.count() < 198
    clean = alone.unionByName(others.where("reason is null").drop("reason"))
    assert sorted(r.match_num for r in clean.collect()) == [i for i in range(200) if i != 4]
    assert sorted(r.reason for r in others.where("reason is not null").collect()) == ["contradicts another row"] * 2 + ["no key", "unknown player"]


def test_streaks_go_on_over_the_turn_of_the_year(spark):
    results = [("2001-05-01", 1), ("2001-06-01", 0), ("2001-07-01", 0), ("2001-08-01", 1), ("2002-01-01", 1), ("2003-01-01", 0), ("2004-01-01", 0), ("2004-02-01", 1)]
    log = spark.createDataFrame([(1, day, day, 1, bool(won), 10 + i) for i, (day, won) in enumerate(results)],
                                "player_id long, tourney_date string, tourney_id string, match_num long, won boolean, opponent_id long")
    found = match_log.winning_streaks(log.withColumn("tourney_date", log.tourney_date.cast("date"))).collect()
    assert sorted((r.start_tourney_id, r.wins, str(r.last_date), r.ended_by) for r in found) == [
        ("2001-05-01", 1, "2001-05-01", 11), ("2001-08-01", 2, "2002-01-01", 15), ("2004-02-01", 1, "2004-02-01", None)]
