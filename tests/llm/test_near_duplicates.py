"""Groups of near-duplicates against a comparison of all pairs, over texts made up for the test."""

import random

from courtside.llm import shingle_join


def families(seed: int) -> list[str]:
    """Copies of a few texts with more and more words replaced, below a line that all of them share."""
    chance = random.Random(seed)
    texts = []
    for family in range(12):
        base = [f"w{chance.randrange(5000)}" for _ in range(chance.choice([8, 60, 150]))]
        for copy in range(25):
            words = list(base)
            for _ in range(copy % 7):
                words[chance.randrange(len(words))] = f"x{chance.randrange(5000)}"
            texts.append(" ".join(["all texts share this opening line"] + words))
    return texts


def compared(texts: list[str]) -> dict[int, tuple[int, int, int]]:
    sets = [{tuple(words[i:i + 5]) for i in range(len(words) - 4)} for words in map(str.split, texts)]
    links = [[j for j, b in enumerate(sets) if i != j and 100 * len(a & b) >= 80 * len(a | b)] for i, a in enumerate(sets)]
    least = list(range(len(sets)))
    while (lower := [min([least[i], *(least[j] for j in own)]) for i, own in enumerate(links)]) != least:
        least = lower
    return {i: (len(s), len(links[i]), least[i]) for i, s in enumerate(sets)}


def test_many_blocks_and_fragments_find_every_link(spark, monkeypatch):
    texts = families(5)
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    expected = compared(texts)
    assert len({component for _, _, component in expected.values()}) > 12
    for block, fragment in [(1024, 500_000), (7, 900)]:
        monkeypatch.setattr(shingle_join, "BLOCK", block)
        monkeypatch.setattr(shingle_join, "FRAGMENT", fragment)
        found = {r.doc_id: (r.n_shingles, r.n_links, r.component_id) for r in shingle_join.near_duplicates(documents).collect()}
        assert found == expected
