"""The command line lists the queries and runs one into a Parquet folder."""

from courtside.__main__ import _names, main


def test_list_names_the_queries(capsys):
    assert main(["list"]) == 0
    names = capsys.readouterr().out.split()
    assert {"player_serve_stats", "head_to_head", "dashboard_overview_snapshot"} <= set(names)
    assert "overview_store" not in names and names == _names()


def test_query_writes_parquet(spark, data_dir, scratch):
    assert main(["query", "surface_win_rate", f"{data_dir}/sf0.001", f"{scratch}/out"]) == 0
    assert spark.read.parquet(f"{scratch}/out").count() > 0
