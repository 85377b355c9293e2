"""Shards and URL verdicts against plain loops over rows made up for the test."""

import random
import zlib
from itertools import product

import pytest

from courtside.llm import sharding, url_filter
from courtside.llm.tables import frequent


def test_the_most_frequent_rows_are_whole_levels_or_part_of_the_first(spark):
    counted = spark.createDataFrame([(i, 100 if i < 10 else 5) for i in range(30)], "key int, n long")
    assert sorted(r.key for r in frequent(counted, 12).collect()) == list(range(10))
    part = {r.key for r in frequent(counted, 4).collect()}
    assert len(part) == 4 and part <= set(range(10))
    assert frequent(counted.limit(0), 4).count() == 0


def judged(url: str | None, rules: dict[str, str]) -> tuple[str, str, str | None, str]:
    if url is None or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    end = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
    host, path = rest[:end].lower(), rest[end:].split("?")[0].split("#")[0]
    fitting = [rule for rule in rules if path.startswith(rule[rule.index("/"):])
               and ("." + host).endswith("." + rule[:rule.index("/")])]
    best = max(fitting, key=lambda rule: (len(rule), rule), default=None)
    return host, path, best, rules.get(best, "allow")


@pytest.mark.parametrize("most", [url_filter.BROADCAST_BLOCKS, 0])
def test_verdicts_equal_trying_every_rule(spark, monkeypatch, most):
    monkeypatch.setattr(url_filter, "BROADCAST_BLOCKS", most)
    chance = random.Random(3)
    hosts = ["com", "Example.com", "a.example.com", "example.org", "b.a.example.org", "ample.com", ""]
    paths = ["", "/", "/de", "/de/", "/de/1", "/fr/de/", "/de/12?x=/fr/", "#/de/", "?q://com/de/"]
    urls = [f"{scheme}://{host}{path}" for scheme, host, path in product(["http", "HTTPS"], hosts, paths)]
    urls += [None, "", "com/de/", "://", "http://com/de/://x.org/", *urls[:20]]
    names = [f"{host.lower()}{path}" for host, path in product(hosts[:5], ["/", "/de/", "/de/1", "/fr/"])]
    rules = {rule: chance.choice(["allow", "block"]) for rule in chance.sample(names, 12)}
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = url_filter.judge_urls(pages, spark.createDataFrame(list(rules.items()), "rule string, verdict string"))
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in found.collect()}
    assert got == {i: judged(url, rules) for i, url in enumerate(urls)}


def test_shards_hold_every_row_once_and_equal_texts_together(spark):
    chance = random.Random(4)
    texts = [None, "", "é" * 30, *["".join(chance.choices("abc ", k=chance.randrange(1, 300))) for _ in range(2500)]]
    texts += texts[3:200] + ["one text that fills several shards"] * 6000
    rows = sharding.assign_shards(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 12).collect()
    raw = [(text or "").encode() for text in texts]
    assert sorted((r.doc_id, r.size, r.text_crc32) for r in rows) == [(i, len(b) + 16, zlib.crc32(b)) for i, b in enumerate(raw)]
    shards, places = {}, {}
    for r in rows:
        shards.setdefault(r.shard, []).append(r)
        places.setdefault(texts[r.doc_id] or "", set()).add(r.shard)
    sizes = [sum(r.size for r in own) for own in shards.values()]
    assert len(sizes) == 12 and max(sizes) - min(sizes) <= 2 * max(0.01 * sum(sizes) / 12, max(map(len, raw)) + 16)
    assert all(sorted(r.slot for r in own) == list(range(len(own))) for own in shards.values())
    assert [text for text, own in places.items() if len(own) > 1] == [texts[-1]]
