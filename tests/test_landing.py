"""File selection and listing of a landing folder built by the test."""

import os

from courtside.sources.landing import list_source_files, read_lines, select_source_files


def test_selection_is_whole_path_and_case_sensitive(spark):
    paths = ["drop/atp_matches_2020.csv", "drop/sub/atp_matches_1999.csv", "old_atp_players.csv",
             "atp_rankings_90s.csv", "atp_matches_qual_2020.csv", "atp_rankings_current.csv",
             "atp_players.csv.bak", "ATP_MATCHES_2020.CSV", "atp_matches_20201.csv", "atp_players.csv"]
    got = {r.path: r.dataset for r in
           select_source_files(spark.createDataFrame([(p,) for p in paths] * 2, "path string")).collect()}
    assert got == {
        "drop/atp_matches_2020.csv": "raw_matches", "drop/sub/atp_matches_1999.csv": "raw_matches",
        "old_atp_players.csv": "raw_players", "atp_rankings_90s.csv": "raw_rankings",
        "atp_matches_qual_2020.csv": None, "atp_rankings_current.csv": None,
        "atp_players.csv.bak": None, "ATP_MATCHES_2020.CSV": None, "atp_matches_20201.csv": None,
        "atp_players.csv": "raw_players"}


def test_listing_and_lines(spark, scratch):
    # A made-up landing folder: a header, an empty line, an invalid byte, no final newline.
    os.makedirs(f"{scratch}/in/sub")
    with open(f"{scratch}/in/sub/atp_rankings_10s.csv", "wb") as f:
        f.write(b"ranking_date,rank,player,points\n20100104,1,7,100\n\n20100111,2,\xff8,90")
    with open(f"{scratch}/in/notes.txt", "wb") as f:
        f.write(b"x\n")
    os.makedirs(f"{scratch}/in/_old")
    for hidden in ("_old/a b.csv", ".hid.csv"):
        open(f"{scratch}/in/{hidden}", "wb").close()
    listing = {r.path: r.length for r in list_source_files(spark, f"{scratch}/in").collect()}
    assert listing == {"sub/atp_rankings_10s.csv": 66, "notes.txt": 2, "_old/a b.csv": 0, ".hid.csv": 0}
    lines = sorted((r.line_no, r.line) for r in
                   read_lines(spark, f"{scratch}/in", r".*atp_rankings_[0-9]{2}s[.]csv").collect())
    assert lines == [(1, "ranking_date,rank,player,points"), (2, "20100104,1,7,100"), (3, ""),
                     (4, "20100111,2,�8,90")]
