"""Token ids written to files and read back, on texts made up for the test."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from courtside.llm import id_files
from courtside.llm.tokenizing import broadcast_tokenizer


@pytest.fixture(scope="module")
def tokenizer(spark):
    return broadcast_tokenizer(spark, "byte_bpe_50k.json")


def texts():
    draw = random.Random(3)
    parts = ["a", "don't", "é", " ", " ", "\n", " ", "12", "?!", "<|endoftext|>", " word", " long winded", " día,", " ŁÓDŹ.", " a|b", " it's!"]
    return [None, "", " ", "tail ", "word " * 40_000] + ["".join(draw.choices(parts, k=draw.randint(0, 60))) for _ in range(1500)]


def test_files_give_back_the_tokenizers_ids_in_order(spark, tokenizer, scratch, monkeypatch):
    monkeypatch.setattr(id_files, "BLOCK", 2_000)  # several blocks a part
    rows = [(3 * i, text, "extra") for i, text in enumerate(texts())]
    documents = spark.createDataFrame(rows[::-1], "doc_id long, text string, row string").repartition(5)
    id_files.write_ids(documents, tokenizer, f"{scratch}/ids")
    encode = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).encode
    expected, start = [], 0
    for doc_id, text, _ in rows:
        ids = encode(text or "", add_special_tokens=False).ids + [2]
        expected.append((doc_id, start, len(ids), ids))
        start += len(ids)
    found = [(*r[:3], np.frombuffer(r.ids, "<u4").tolist()) for r in id_files.read_ids(spark, f"{scratch}/ids").orderBy("doc_id").collect()]
    assert found == expected
    assert spark.read.parquet(f"{scratch}/ids/blocks").count() > 8
    some = id_files.read_ids(spark, f"{scratch}/ids", [9, 10, 12, 999]).orderBy("doc_id").collect()
    assert [(*r[:3], np.frombuffer(r.ids, "<u4").tolist()) for r in some] == [e for e in expected if e[0] in (9, 12, 999)]


def test_repeated_and_missing_ids_are_kept(spark, tokenizer, scratch):
    rows = [(None, "no id"), (None, None), (5, "same"), (5, "same"), (5, "other text"), (1, "first")]
    id_files.write_ids(spark.createDataFrame(rows, "doc_id long, text string"), tokenizer, f"{scratch}/ids")
    found = id_files.read_ids(spark, f"{scratch}/ids").orderBy("start").collect()
    assert [r.doc_id for r in found] == [None, None, 1, 5, 5, 5]
    assert [r.start for r in found] == np.cumsum([0] + [r.n_tokens for r in found])[:-1].tolist()


def test_an_empty_table_gives_files_without_documents(spark, tokenizer, scratch):
    id_files.write_ids(spark.createDataFrame([], "doc_id long, text string"), tokenizer, f"{scratch}/ids")
    assert id_files.read_ids(spark, f"{scratch}/ids").count() == 0


def test_blocks_refuse_another_dictionary(spark, tokenizer, scratch):
    for name, text in (("a", "one text"), ("b", "quite another")):
        id_files.write_ids(spark.createDataFrame([(1, text)], "doc_id long, text string"), tokenizer, f"{scratch}/{name}")
    spark.read.parquet(f"{scratch}/a/dictionary").write.mode("overwrite").parquet(f"{scratch}/b/dictionary")
    with pytest.raises(Exception, match="needs the dictionary"):
        id_files.read_ids(spark, f"{scratch}/b").collect()


def test_white_space_and_marks_are_cut_as_the_tokenizer_cuts_them(tokenizer):
    draw = random.Random(8)
    parts = ["a", "don't", "é", " ", " ", "  ", "\n", "\n\n", "\t", "\r\n", "\xa0", "\u3000", "\x85", "\x1c", "\x0b", "12", "?!", "'s",
             " word", "día,", "ŁÓDŹ.", "...", "x.", "\0", "ª", "\u0301"]
    made = ["", *parts, *("".join(draw.choices(parts, k=draw.randint(1, 12))) for _ in range(20_000)), "a<|endoftext|> b"]
    encoder = id_files.ChunkIds(tokenizer.value)
    assert list(encoder.of_texts(pa.array(made))) == [encoder.ids(text) for text in made]


def test_words_are_encoded_once_wherever_lines_break(tokenizer, monkeypatch):
    encoder = id_files.ChunkIds(tokenizer.value)
    list(encoder.of_texts(pa.array(["stone,\nriver cloud.\nstone river\ncloud"])))
    texts = ["river.\nstone cloud,\nriver", "stone.\ncloud"]
    expected = [encoder.ids(text) for text in texts]
    for name in ("ids", "pre_token"):
        monkeypatch.setattr(encoder, name, None)  # nothing is left to encode
    assert list(encoder.of_texts(pa.array(texts))) == expected
