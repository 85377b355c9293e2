"""Ranking-page extraction and parsing.  The pages and names built here are
made up for the tests."""

import pandas as pd
import pytest

from courtside.plans.live import parse_ranking_rows
from courtside.sources.pages import extract_table_rows, table_rows


def test_first_matching_table_only():
    html = ('<table class="Other"><tr><td>x</td></tr><tr><td>decoy</td></tr></table>'
            '<table class="Table wide"><tr><th>RK</th></tr><tr><td>1</td><td>a</td></tr></table>'
            '<table class="Table"><tr><td>h</td></tr><tr><td>late</td></tr></table>')
    assert table_rows(html) == [[], ["1", "a"]]


def test_script_markup_and_unclosed_br_ignored():
    html = ('<script>var t = "<table class=\'Table\'><tr><td>9</td></tr></table>";</script>'
            '<div>Menu<br>Scores<br></div><table class="Table"><tr><td>h</td></tr>'
            '<tr><td>2<br>x</td></tr></table>')
    assert table_rows(html) == [["h"], ["2x"]]


def test_table_and_script_inside_a_cell():
    # A made-up page.
    html = ('<table class="Table"><tr><td>h</td></tr><tr><td>1</td>'
            '<td>a<table><tr><td>x</td></tr></table>b<script>var s = "<td>9</td>";</script></td><td>2</td></tr>'
            '<tr><td>3</td></tr></table>')
    assert table_rows(html) == [["h"], ["1", "axb", "x", "2"], ["x"], ["3"]]


def test_no_table_and_class_is_case_sensitive():
    assert table_rows("<html><body>error</body></html>") == []
    assert table_rows('<table class="table"><tr><td>1</td></tr></table>') == []
    assert table_rows(None) == []


def test_entities_nested_tags_and_stripping(spark):
    html = ('<table class="Table"><tr><th>h</th></tr>'
            '<tr><td>\n 1 </td><td>-</td><td> <a>A &amp; B</a>&nbsp;</td><td>11,830</td><td>23</td></tr>'
            '<tr></tr><tr><td>3</td><td>-</td></tr></table>')
    pages = spark.createDataFrame(pd.DataFrame({"page_id": [7], "html": [html]}))
    rows = extract_table_rows(pages).orderBy("row_no").collect()
    assert [(r.row_no, r.cells) for r in rows] == [
        (1, ["1", "-", "A & B", "11,830", "23"]), (2, []), (3, ["3", "-"])]


@pytest.mark.parametrize("cells,expected", [
    (["1", "-", "Ada Stone", "11,830", "23"], (1, "Ada Stone", 11830, 23)),
    (["T2", "-", "Ada Stone", "11,830", "23"], None),
    (["2", "-", "Ada Stone", "11,830", "--"], None),
    (["3", "-"], None),
    (["4", "-", "", "100", "30"], (4, "", 100, 30)),
    (["+5", "-", "B", "1,0,0", "-1"], (5, "B", 100, -1)),
    (["6", "-", "C", "1 000", "20"], None),
])
def test_parse_rules(spark, cells, expected):
    rows = spark.createDataFrame([(1, 1, cells)], "page_id bigint, row_no int, cells array<string>")
    got = [(r.rk, r.name, r.points, r.age) for r in parse_ranking_rows(rows).collect()]
    assert got == ([] if expected is None else [expected])


def _py_rows(html):
    import re
    out = []
    for cells in table_rows(html)[1:]:
        cells = [re.sub(r"^\s+|\s+$", "", c) for c in cells]
        if len(cells) < 5:
            continue
        rk, name, pts, age = cells[0], cells[2], cells[3].replace(",", ""), cells[4]
        if not all(re.fullmatch(r"[+-]?[0-9]+", x) for x in (rk, pts, age)):
            continue
        out.append((int(rk), name, int(pts), int(age)))
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_live_tables_equal_replay_in_fetch_order(spark, data_dir, scale):
    import datetime as dt
    from collections import Counter

    import pyarrow.parquet as pq

    from courtside.jobs import live

    root = f"{data_dir}/{scale}"
    pages = sorted(pq.read_table(f"{root}/ranking_pages.parquet").to_pylist(),
                   key=lambda p: (p["fetched_at"], p["page_id"]))
    latest, by_day, appended = [], {}, []
    for p in pages:
        day = p["fetched_at"].astimezone(dt.timezone.utc).date()
        batch = [r + (day,) for r in _py_rows(p["html"])]
        appended += batch
        if batch:
            latest = batch
            by_day[day] = batch
    def rows(df):
        return Counter(tuple(r) for r in df.collect())

    assert rows(live.live_rankings_daily_scrape(spark, root)) == Counter(latest)
    assert rows(live.live_rankings_keep_history(spark, root)) == Counter(r for b in by_day.values() for r in b)
    assert rows(live.live_rankings_append_history(spark, root)) == Counter(appended)


@pytest.mark.parametrize("mode", ["latest", "by_day", "append"])
def test_two_fetches_equal_one_pass(spark, data_dir, scratch, mode):
    from collections import Counter

    from courtside.jobs.live import apply_fetch
    from courtside.sources.tables import read_table

    pages = read_table(spark, f"{data_dir}/odd", "ranking_pages")
    ordered = [r.page_id for r in pages.orderBy("fetched_at", "page_id").select("page_id").collect()]
    first, rest = ordered[: len(ordered) // 2], ordered[len(ordered) // 2:]
    apply_fetch(spark, pages.where(pages.page_id.isin(first)), f"{scratch}/two", mode)
    two = apply_fetch(spark, pages.where(pages.page_id.isin(rest)), f"{scratch}/two", mode)
    one = apply_fetch(spark, pages, f"{scratch}/one", mode)
    assert Counter(map(tuple, two.collect())) == Counter(map(tuple, one.collect()))
