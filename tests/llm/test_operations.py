"""Each operation against a brute-force version or the library it must equal, on
small rows made up for the tests: nulls, empty and long texts, repeats and ties."""

import os
import random
import zlib
from array import array

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from courtside.llm import (chat_format, decontamination, language_id, packing, quality_rules, sharding, shingle_join,
                           token_counts, url_filter, vector_search)
from courtside.llm.tokenizing import broadcast_tokenizer

WORDS = [f"{a}{b}" for a in ("ka", "lo", "mi", "tu", "re", "so") for b in ("na", "pe", "ri", "do", "fu", "")]


def prose(seed: int, n: int) -> list[str]:
    chance = random.Random(seed)
    return [chance.choice(WORDS) + chance.choice(WORDS) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    long = " ".join(prose(1, 9000))
    base = prose(2, 60)
    return [None, "", "   ", "one", "One", "don't  stop<|endoftext|> now...", "É1½ ², x\n\ny", long, " ".join(base), " ".join(base),
            " ".join(base[:-1]), " ".join(base[5:] + prose(3, 4)), *[" ".join(prose(s, 30)) for s in range(10, 40)]]


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, "kept") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, row string").repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], "doc_id long, text string, row string")


def encoded(name, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_chunks_keep_the_pre_tokens_of_odd_spacing():
    # Made-up texts of words, marks, white space and special strings.
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    firsts, others = (token_counts.PreTokens(tokenizer, lead) for lead in ("", " "))
    parts = ["a", "don't", "é", " ", " ", " ", "\n", "\u00a0", "12", "?!", "<|endoftext|>", "'s"]
    draw = random.Random(5)
    for _ in range(5000):
        text = "".join(draw.choices(parts, k=draw.randint(0, 9)))
        first, *rest = others.chunks(text)
        found = [t for t in firsts[first]] + [t for chunk in rest for t in others[chunk]]
        pieces = [1 if t == "<|endoftext|>" else len(tokenizer.encode(t).ids) for t in found]
        assert "".join(found) == text and sum(pieces) == len(tokenizer.encode(text).ids)


def test_token_counts_equal_the_tokenizer(spark, documents, texts, none):
    tokenizer = broadcast_tokenizer(spark, "byte_bpe_50k.json")
    found = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(documents, tokenizer).collect()}
    assert found == {i: (len((t or "").encode()), len(ids)) for i, (t, ids) in enumerate(zip(texts, encoded("byte_bpe_50k.json", texts)))}
    assert token_counts.count_tokens(none, tokenizer).count() == 0


def test_packed_pieces_are_the_texts_ids_without_gaps(spark, documents, texts, none):
    tokenizer = broadcast_tokenizer(spark, "word_bpe_49k.json")
    ids = [own + [1] for own in encoded("word_bpe_49k.json", texts)]
    rows = packing.pack_documents(documents, tokenizer).collect()
    assert sum(r.length for r in rows) == sum(map(len, ids))
    assert all(r.ids_crc32 == zlib.crc32(array("I", ids[r.doc_id][r.start:r.start + r.length]).tobytes()) for r in rows)
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 4096
    assert packing.pack_documents(none, tokenizer).count() == 0


def test_a_plan_keeps_every_capacity():
    chance = random.Random(5)
    lengths = {n: chance.randint(1, 30) for n in range(1, 60)}
    uses = {}
    plan = packing.plan_sequences(lengths, 100, 4, 5000)
    for k, (length, first, sequence, _) in enumerate(plan):
        last = plan[k + 1][1] if k + 1 < len(plan) and plan[k + 1][0] == length else lengths[length]
        for s in range(sequence, sequence + last - first):
            uses.setdefault(s, []).append(length)
    assert sum(map(len, uses.values())) == sum(lengths.values())
    assert all(sum(u) <= 100 and len(u) <= 4 and sum(x * x for x in u) <= 5000 for u in uses.values())


def test_shards_are_even_and_slots_have_no_gaps(documents, none):
    many = documents.where("doc_id > 11").crossJoin(documents.sparkSession.range(40)).select((F.col("doc_id") * 100 + F.col("id")).alias("doc_id"), "text")
    rows = sharding.assign_shards(many, 5).collect()
    sizes, slots = {}, {}
    for r in rows:
        sizes[r.shard] = sizes.get(r.shard, 0) + r.size
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(rows) == 1200 and len(sizes) == 5
    assert max(sizes.values()) - min(sizes.values()) <= 2 * max(r.size for r in rows)
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert sharding.assign_shards(none, 5).count() == 0


def test_groups_equal_a_comparison_of_all_pairs(documents, texts, none):
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    smallest = list(range(len(sets)))
    links = [[j for j, b in enumerate(sets) if i != j and a and 100 * len(a & b) >= 80 * len(a | b)] for i, a in enumerate(sets)]
    for _ in sets:
        smallest = [min([smallest[i], *(smallest[j] for j in links[i])]) for i in range(len(sets))]
    found = {r.doc_id: (r.n_shingles, r.n_links, r.component_id) for r in shingle_join.near_duplicates(documents).collect()}
    assert found == {i: (len(s), len(links[i]), smallest[i]) for i, s in enumerate(sets)}
    assert shingle_join.near_duplicates(none).count() == 0


def test_passages_are_found_with_a_few_words_changed(spark, documents):
    item = prose(77, 30)
    changed = item[:9] + ["other"] + item[10:20] + item[21:]
    rows = [(1, " ".join(prose(5, 50) + item + prose(6, 20))), (2, " ".join(prose(7, 9) + changed)), (3, " ".join(prose(8, 90))), (4, None), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, " ".join(item).upper()), (8, None), (9, "too short")], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.edits, r.last_word) for r in decontamination.find_passages(docs, benchmark).collect()}
    assert found == {(1, 7, 0, 80), (2, 7, 2, 38)}
    assert decontamination.find_passages(docs, benchmark.where("item_id > 9")).count() == 0


def test_passages_are_found_at_the_most_edits_whatever_their_length(spark):
    # Made-up items, each in a document of its own with a fifth of its words replaced, left out or preceded by another.
    chance, docs, items = random.Random(11), [], []
    for length in (5, 10, 20, 30, 60, 200):
        for n in range(100):
            item = prose(1000 * length + n, length)
            changed = [[word] for word in item]
            for i in chance.sample(range(length), length // 5):
                changed[i] = chance.choice([["other"], [], ["other", item[i]]])
            items.append((1000 * length + n, " ".join(item)))
            docs.append((1000 * length + n, " ".join(prose(n, 40) + sum(changed, []) + prose(n + 500, 40))))
    found = decontamination.find_passages(spark.createDataFrame(docs, "doc_id long, text string"),
                                          spark.createDataFrame(items, "item_id long, text string"))
    counts = {r.length: r["count"] for r in found.where("doc_id = item_id").groupBy(F.expr("doc_id div 1000").alias("length")).count().collect()}
    assert len(counts) == 6 and min(counts.values()) >= 97, counts


def test_passages_without_an_id_are_told_apart(spark):
    # Made-up items that open alike; each document holds one of them.
    items = [" ".join(prose(1, 20) + prose(n, 20)) for n in range(10, 18)]
    docs = spark.createDataFrame([((1 << 60) + n, item) for n, item in enumerate(items)] + [(None, "none of them")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(None, item) for item in items], "item_id long, text string")
    found = decontamination.find_passages(docs, benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.edits) for r in found) == [((1 << 60) + n, None, 0) for n in range(8)]


def test_stages_remove_rows_whatever_their_ids(spark, scratch):
    # Made-up documents with repeated and missing ids.
    clean, other, copied = (" ".join(prose(n, 40)) for n in (1, 2, 3))
    docs = spark.createDataFrame([(1, clean), (1, copied), (1, other), (0, copied), (None, copied)], "doc_id long, text string")
    spark.createDataFrame([(7, copied)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, scratch)
    assert kept.columns == docs.columns and {tuple(r) for r in kept.collect()} == {(0, copied), (1, clean), (1, other)}
    assert {tuple(r) for r in corpus_pipeline.remove_benchmark(spark, docs, scratch).collect()} == {(1, clean), (1, other)}


def test_search_equals_comparing_all_vectors(spark):
    chance = random.Random(9)
    rows = [(i, [chance.gauss(0, 1) for _ in range(8)]) for i in range(1500)] + [(i, [0.5] * 8) for i in range(1500, 2200)]
    rows += [(3000, None), (3020, [None] * 8), (3040, [float("nan")] * 8)]
    whole = {i: [int(64 * x // 1) for x in v] for i, v in rows if i < 3000}
    found = vector_search.most_similar(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 100 == 0, 7)
    got = {}
    for r in sorted(found.collect(), key=lambda r: (r.query_id, r["rank"])):
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    for query in range(0, 2200, 100):
        scores = sorted((-sum(a * b for a, b in zip(whole[query], v)), i) for i, v in whole.items() if i != query)
        assert got.pop(query) == [(i, -s) for s, i in scores[:7]]
    assert not got


def test_urls_follow_the_longest_rule(spark):
    rules = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block"}
    urls = ["http://a.Example.ORG/es/x?q", "https://example.org/en/12#t", "http://example.org/en/2", "http://notexample.org/es/", "http://x.com/", "bad", None, "x://org"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = url_filter.judge_urls(pages, spark.createDataFrame(list(rules.items()), "rule string, verdict string"))
    assert [r.rule for r in found.orderBy("page_id").collect()] == ["example.org/es/", "example.org/en/1", "org/", "org/", None, None, None, None]


def test_dialogues_from_each_side(spark):
    rows = [(1, 0, "system", "Be <|kind|>"), (1, 1, "ann", "Hi"), (1, 2, "bob", None), (1, 2, "bob", None), (2, 0, None, "x")]
    found = {(r.conv_id, r.speaker): r for r in chat_format.render_perspectives(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert set(found) == {(1, "ann"), (1, "bob"), (2, "unknown")}
    ann = found[1, "ann"]
    assert ann.text == "<|system|>Be <\\|kind|><|end|><|assistant|>Hi<|end|><|user:bob|><|end|>"
    assert [ann.text[s.begin:s.end] for s in ann.learned] == ["Hi<|end|>"]


def test_language_and_quality_on_held_out_documents(spark, data_dir):
    documents = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet")
    model = language_id.fit_language_model(documents, F.col("doc_id") % 2 == 0)
    judged = language_id.predict_languages(documents.where("doc_id % 2 = 1"), model)
    assert judged.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    rules = quality_rules.fit_rules(documents, labels, F.col("doc_id") % 2 == 0)
    scored = quality_rules.score_quality(documents.where("doc_id % 2 = 1"), rules).join(labels, "doc_id")
    assert scored.agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.95
