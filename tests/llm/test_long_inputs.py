"""Very long or unnumbered inputs, made up for the tests."""

import random

from courtside.llm import chat_format, decontamination


def test_a_very_long_item_is_found(spark):
    draw = random.Random(1)
    words = ["".join(draw.choices("abcdefghij", k=5)) for _ in range(20_000)]
    edited = [w for i, w in enumerate(words) if i % 9]
    docs = [(1, "before " + " ".join(words) + " after"), (2, " ".join(edited)), (3, "nothing of it " * 9)]
    found = decontamination.find_passages(spark.createDataFrame(docs, "doc_id long, text string"),
                                          spark.createDataFrame([(7, " ".join(words))], "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id, r.edits, r.last_word) for r in found) == [(1, 7, 0, 20_001), (2, 7, 20_000 - len(edited), len(edited))]


def test_a_thousand_turns_without_numbers_come_in_parts(spark):
    rows = [(None, None, "ann" if i % 2 else "a|>b", f"turn {i}") for i in range(1000)] + [(1, 3, "x", "alone")]
    made = chat_format.render_perspectives(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    for speaker, other in (("ann", "<|user:a|\\>b|>"), ("a|>b", "<|user:ann|>")):
        parts = sorted((r for r in made if r.speaker == speaker), key=lambda r: r.part)
        assert [r.part for r in parts] == [0, 1, 2, 3] and [len(r.text) for r in parts] == [b.start - a.start for a, b in zip(parts, parts[1:])] + [len(parts[-1].text)]
        text = "".join(r.text for r in parts)
        assert text.count("<|assistant|>") == text.count(other) == 500 == sum(len(r.learned) for r in parts)
    assert [r.text for r in made if r.conv_id == 1] == ["<|assistant|>alone<|end|>"]
