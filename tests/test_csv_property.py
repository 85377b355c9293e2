"""CSV field splitting: Spark's parser with the loader's options against the
plain-Python statement of the rules, over generated lines (made up for the
test) that follow the quoting grammar."""

import random

from pyspark.sql import functions as F

from courtside.plans.ingest import CSV_OPTIONS
from tests.csv_model import split_line

WIDTH = 6


def _field(rng):
    kind = rng.random()

    def pad():
        return " " * rng.randint(0, 2)

    if kind < 0.15:
        return ""
    if kind < 0.6:
        core = rng.choice(["12", "-3", "185.0", "n/a", "WC", "a b", "x  y", "7-6(5)", "R"])
        return pad() + core + pad()
    inner = "".join(rng.choice(['a', ' ', ',', '""', 'b', '1']) for _ in range(rng.randint(0, 6)))
    return pad() + '"' + inner + '"' + pad()


def _line(rng):
    return ",".join(_field(rng) for _ in range(rng.randint(1, WIDTH + 2)))


def test_generated_lines_split_like_the_rules(spark):
    rng = random.Random(11)
    lines = sorted({_line(rng) for _ in range(3000)})
    schema = ", ".join(f"c{i} string" for i in range(WIDTH))
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    parsed = df.select("line", F.from_csv("line", schema, CSV_OPTIONS).alias("f")).collect()
    for row in parsed:
        want = (split_line(row.line) + [None] * WIDTH)[:WIDTH]
        got = [row.f[f"c{i}"] for i in range(WIDTH)]
        assert got == want, row.line
