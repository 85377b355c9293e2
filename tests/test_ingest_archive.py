"""The CSV loaders over the archive tables, against a plain-Python model."""

import math
from collections import Counter

import pyarrow.parquet as pq
import pytest

from courtside.jobs import ingest
from courtside.sources.landing import DATASET_PATTERNS
from tests import csv_model


def _archive(root):
    by_path = {}
    for r in sorted(pq.read_table(f"{root}/archive_lines.parquet").to_pylist(),
                    key=lambda r: (r["path"], r["line_no"])):
        by_path.setdefault(r["path"], []).append(r["line"])
    return by_path


def _norm(rows):
    out = Counter()
    for r in rows:
        out[tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r)] += 1
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("dataset,query", [("raw_matches", "load_matches_csv"),
                                           ("raw_players", "load_players_csv"),
                                           ("raw_rankings", "load_rankings_csv")])
def test_loader_matches_model(spark, data_dir, scale, dataset, query):
    root = f"{data_dir}/{scale}"
    expected, _ = csv_model.load(_archive(root), dataset, DATASET_PATTERNS[dataset])
    got = getattr(ingest, query)(spark, root).collect()
    assert _norm(map(tuple, got)) == _norm(expected)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_reject_report_matches_model(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    archive = _archive(root)
    expected = []
    for dataset, pattern in DATASET_PATTERNS.items():
        _, rejected = csv_model.load(archive, dataset, pattern)
        expected += [(p, n, dataset) for p, n in rejected]
    got = ingest.csv_reject_report(spark, root).collect()
    assert Counter(map(tuple, got)) == Counter(expected)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_bulk_load_summary_matches_model(spark, data_dir, scale):
    import re
    root = f"{data_dir}/{scale}"
    archive = _archive(root)
    expected = {}
    for dataset, pattern in DATASET_PATTERNS.items():
        loaded, rejected = csv_model.load(archive, dataset, pattern)
        files = sum(1 for p in archive if re.fullmatch(pattern, p))
        expected[dataset] = (files, len(loaded), len(rejected))
    got = {r.dataset: (r.files, r.rows_loaded, r.rows_rejected)
           for r in ingest.bulk_load_raw_archive(spark, root).collect()}
    assert got == expected


def test_changed_lines_change_the_result(spark, data_dir, scratch):
    lines = spark.read.parquet(f"{data_dir}/odd/archive_lines.parquet")
    lines.write.parquet(f"{scratch}/archive_lines.parquet")
    before = ingest.load_rankings_csv(spark, scratch).count()
    lines.where("line_no <= 3").write.mode("overwrite").parquet(f"{scratch}/archive_lines.parquet")
    assert 0 < ingest.load_rankings_csv(spark, scratch).count() < before
