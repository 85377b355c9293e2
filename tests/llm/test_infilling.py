"""Rearranged texts against a plain loop over the pattern, on texts made up for the test."""

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from courtside.llm import infilling

TEXTS = [None, "", "a", "Ab cd", "  \n", "naïve café 你好 𝄞 end", "x<P>y", "<S", "ends in <M>", "word " * 3000, "é" * 5000, "a" * 5000 + "1b", "<P" * 40]


def expected(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return doc_id, len(units), "plain", None, None, text
    if h[3] % 100 < 20:
        return doc_id, len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_are_cut_and_restored_as_by_a_plain_loop(spark):
    rows = [(i * len(TEXTS) + j, text, "extra") for i in range(12) for j, text in enumerate(TEXTS)]
    rows += [(None, "no id", "extra"), (3, TEXTS[3], "extra"), (3, TEXTS[3], "extra")]  # repeated rows stay
    made = infilling.fill_in_middle(spark.createDataFrame(rows, "doc_id long, text string, form string").repartition(3))
    made = made.withColumn("restored", infilling.restored(F.col("output"), F.col("form"))).collect()
    assert sorted((tuple(r)[:6] for r in made), key=repr) == sorted((expected(d, t) for d, t, _ in rows), key=repr)
    texts = {d: t or "" for d, t, _ in rows}
    assert all(r.restored == texts[r.doc_id] for r in made)
    assert {r.form for r in made} == {"plain", "psm", "spm"}


def test_an_empty_table_gives_an_empty_result(spark):
    assert infilling.fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("blocks", [1, 2, 3, 7, 8, 9])
def test_every_cut_is_found_through_the_tree(blocks):
    text = ("ab, cü " * (blocks * infilling.BLOCK))[:blocks * infilling.BLOCK - 3]
    text = text.encode()[:blocks * infilling.BLOCK].decode(errors="ignore")
    counts = infilling.BlockCounts(infilling.np.frombuffer(text.encode(), "uint8"))
    starts = [m.start() for m in re.finditer("[A-Za-z]+|[^A-Za-z]", text)] + [len(text)]
    assert [counts.characters_before(unit) for unit in range(len(starts))] == starts
