"""Benchmark passages inside documents, found although some words were changed.

The CGK random walk copies a word sequence while sometimes repeating a word; what
it repeats depends only on the word and the step, so sequences with few edits fall
back into step and their copies agree in most places.  Edit distance thereby
becomes Hamming distance, for which sampling a few places is a locality-sensitive
hash.  The longer a sequence, the further its copies drift apart, so long items are
cut into pieces, of which one at least has no more than its share of the edits.
Windows of the size of these pieces are hashed this way several times, and every
pair that meets is verified by exact edit distance over the words of the whole item.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from courtside.llm.tables import written
from courtside.llm.words import mixed, slices, word_hashes

LEAST_WORDS = 5
EDITS = 0.2
RECALL = 0.97
SAMPLED = 3
# Places that differ with a fifth of the words edited: up to 0.39 on average, when 4 of 20
# words are left out.  Edits that lie badly spoil more; this value gives RECALL there, too.
MISMATCH = 0.47
STEPS = 1.6
REPETITIONS = math.ceil(math.log(1 - RECALL) / math.log(1 - (1 - MISMATCH) ** SAMPLED))
BITS = 1 << 24
WINDOWS = 1 << 16
GROWTH = 1.15
PIECE = 24


def window_size(words: int) -> int:
    """The largest window size not above ``words``; sizes grow by 15%."""
    size = LEAST_WORDS
    while (larger := max(size + 1, int(size * GROWTH))) <= words:
        size = larger
    return size


def pieces(words: int) -> tuple[int, np.ndarray]:
    """The window size for an item of so many words, and where its pieces start."""
    count = -(-words // PIECE)
    return window_size(words // count), np.arange(count) * words // count


def most_edits(size: int) -> int:
    """The most edits that the least edited piece with windows of this size has."""
    return int(EDITS * (max(size + 1, int(size * GROWTH)) - 1))


def walk_keys(words: np.ndarray, starts: np.ndarray, size: int, repetition: int) -> np.ndarray:
    """A hash of sampled places of the random walk over each window.  A walk takes
    two steps a word on average; places are drawn where it is still under way."""
    chance = np.random.default_rng([size, repetition])
    places = set(chance.choice(int(STEPS * size), SAMPLED, replace=False).tolist())
    salts = chance.integers(0, 1 << 63, int(STEPS * size), dtype=np.uint64)
    at, end = starts.copy(), starts + size
    keys = np.full(len(starts), size * 1000 + repetition, np.uint64)
    padded = np.append(words, np.uint64(0))
    for step in range(max(places) + 1):
        inside = at < end
        word = np.where(inside, padded[np.minimum(at, len(words))], np.uint64(0))
        if step in places:
            keys = mixed(keys ^ word)
        at += inside & (mixed(word ^ salts[step]) >> np.uint64(63)).astype(bool)
    return keys


def word_edits(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """The fewest word edits that turn ``item`` into some part of ``text``, and
    where that part ends."""
    places = np.arange(len(text) + 1)
    best = np.zeros(len(text) + 1, int)
    for word in item:
        now = np.concatenate([[best[0] + 1], np.minimum(best[1:] + 1, best[:-1] + (text != word))])
        best = np.minimum.accumulate(now - places) + places
    return int(best.min()), int(best.argmin())


def _pairs(words: np.ndarray) -> np.ndarray:
    """Two neighbouring words as one bit number."""
    return (mixed(words[:-1] + mixed(words[1:])) % np.uint64(BITS)).astype(np.int64)


def _bitmap(numbers: DataFrame) -> np.ndarray:
    """Which of ``BITS`` numbers occur in column ``bit``, as bytes of one or zero."""
    found = np.zeros(BITS, np.uint8)
    place = F.col("bit") + 1
    for row in numbers.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect():
        bits = np.unpackbits(np.frombuffer(row.bits, np.uint8), bitorder="little")
        found[(row.bucket - 1) * len(bits):row.bucket * len(bits)] = bits
    return np.packbits(found)


def _has(bitmap: np.ndarray, bits: np.ndarray) -> np.ndarray:
    return (bitmap[bits >> 3] >> (7 - (bits & 7)).astype(np.uint8)) & 1 == 1


def _items(benchmark: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``number, item_id, words, size, reach, keys, pairs, distinct`` of items of at
    least five words.  ``reach`` is a power of two above the number of words."""
    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, offsets = word_hashes(batch.column("text"))
            rows = []
            for number, item, low, high in zip(batch.column("number").to_pylist(), batch.column("item_id").to_pylist(),
                                               offsets[:-1], offsets[1:]):
                if high - low >= LEAST_WORDS:
                    own, reach = words[low:high], 1 << int(high - low).bit_length()
                    size, starts = pieces(int(high - low))
                    keys = [{"key": key, "place": place} for r in range(REPETITIONS) for key, place in zip(
                        mixed(walk_keys(own, starts, size, r) ^ np.uint64(reach)).view(np.int64).tolist(), starts.tolist())]
                    rows.append({"number": number, "item_id": item, "words": own.tobytes(), "size": size, "reach": reach, "keys": keys,
                                 "pairs": _pairs(own), "distinct": min(len(np.unique(_pairs(own[s:s + size]))) for s in starts)})
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    item_type = benchmark.schema[id_column].dataType
    schema = pa.schema([("number", pa.int64()), ("item_id", pa.string() if item_type.simpleString() == "string" else pa.int64()),
                        ("words", pa.binary()), ("size", pa.int32()), ("reach", pa.int64()),
                        ("keys", pa.list_(pa.struct([("key", pa.int64()), ("place", pa.int64())]))),
                        ("pairs", pa.list_(pa.int64())), ("distinct", pa.int32())])
    kind = "string" if item_type.simpleString() == "string" else "long"
    return benchmark.select(F.monotonically_increasing_id().alias("number"), F.col(id_column).cast(kind).alias("item_id"),
                            F.col(text_column).alias("text")).mapInArrow(
        described, f"number long, item_id {kind}, words binary, size int, reach long, keys array<struct<key:long,place:long>>, "
                   "pairs array<long>, distinct int")


def find_passages(documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """One row per document and benchmark item found in it:
    ``doc_id, item_id, edits, item_words, last_word``.

    An item is found where at most 20% of its words are inserted, left out or
    replaced; A-Z and a-z are alike and white space only separates words.
    ``last_word`` is the number of words in the document up to the passage's end.
    Items of fewer than five words, null texts and empty texts match nothing.  Of
    repeated documents each is reported."""
    spark = documents.sparkSession
    items = written(_items(benchmark, item_column, item_text_column), "benchmark-items")
    sizes = sorted(tuple(r) for r in items.groupBy("size").agg(F.min("distinct"), F.collect_set("reach")).collect())
    pairs = _bitmap(items.select(F.explode("pairs").alias("bit")))
    keys = _bitmap(items.select(F.explode("keys.key").alias("key")).select(F.pmod("key", F.lit(BITS)).alias("bit")))
    filters = spark.sparkContext.broadcast((pairs, keys))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, keys = filters.value
        for batch in (part for whole in batches for part in slices(whole, "text")):
            words, offsets = word_hashes(batch.column("text"))
            if len(words) < LEAST_WORDS:
                continue
            own = _pairs(words)
            new = np.concatenate([[True], own[1:] != own[:-1]])
            known = np.concatenate([[0], np.cumsum(_has(pairs, own) & new)])
            row_end = np.repeat(offsets[1:], np.diff(offsets))
            row_start = np.repeat(offsets[:-1], np.diff(offsets))
            found = []
            for size, distinct, reaches in sizes:
                starts = np.arange(max(0, len(words) - size + 1))
                # An edit spoils two pairs at most, so windows with fewer known pairs hold no item.
                # Of a run of one pair only the first counts, which may lie before the window.
                enough = known[starts + size - 1] - known[starts] >= distinct - 2 * most_edits(size) - 1
                starts = starts[enough & (starts + size <= row_end[:len(starts)])]
                for part in range(0, len(starts), WINDOWS):
                    own = starts[part:part + WINDOWS]
                    for repetition in range(REPETITIONS):
                        walked = walk_keys(words, own, size, repetition)
                        for reach in reaches:
                            made = mixed(walked ^ np.uint64(reach)).view(np.int64)
                            hit = _has(keys, made % BITS)
                            found += zip(own[hit].tolist(), made[hit].tolist())
            if found:
                start, key = (np.array(x, np.int64) for x in zip(*found))
                row = np.searchsorted(offsets, start, "right") - 1
                own, hits = np.unique(row), len(row)
                texts = pa.array([words[offsets[i]:offsets[i + 1]].tobytes() for i in own], pa.binary())
                yield pa.RecordBatch.from_arrays([
                    *(batch.column(name).take(pa.array(np.concatenate([row, own]))) for name in ("doc_id", "row")),
                    pa.concat_arrays([pa.array(key), pa.nulls(len(own), pa.int64())]),
                    pa.concat_arrays([pa.array(start - row_start[start]), pa.nulls(len(own), pa.int64())]),
                    pa.concat_arrays([pa.nulls(hits, pa.binary()), texts])], ["doc_id", "row", "key", "start", "words"])

    def verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [word_edits(np.frombuffer(item.as_buffer(), np.uint64), np.frombuffer(near.as_buffer(), np.uint64))
                    for item, near in zip(batch.column("words"), batch.column("near"))]
            edits, last = np.array(made, np.int64).reshape(-1, 2).T
            size, low = (batch.column(name).to_numpy() for name in ("size", "low"))
            found = np.flatnonzero(edits <= EDITS * size)
            columns = [batch.column(name).take(pa.array(found)) for name in ("doc_id", "row", "item_id")]
            columns += [pa.array(np.asarray(x, np.int64)[found]) for x in (edits, size, low + last)]
            yield pa.RecordBatch.from_arrays(columns, names)

    doc_type = documents.schema[id_column].dataType.simpleString()
    item_type = items.schema["item_id"].dataType.simpleString()
    names = ["doc_id", "row", "item_id", "edits", "item_words", "last_word"]
    # Places where a document's window meets an item's, and the words of these documents, each once.
    met = written(documents.select(F.col(id_column).alias("doc_id"), F.monotonically_increasing_id().alias("row"), F.col(text_column).alias("text"))
                  .mapInArrow(windows, f"doc_id {doc_type}, row long, key long, start long, words binary"), "benchmark-windows")
    sized = items.withColumn("size", F.octet_length("words").cast("long") / 8)
    size, most = F.col("size").cast("long"), F.floor(F.lit(EDITS) * F.col("size"))
    first = F.col("start") - F.col("place")
    # Edits move an item's windows by no more than their number, so starts that lie closer are one candidate.
    places = (met.where("key is not null").select("row", "key", "start")
              .join(sized.select("number", size.alias("size"), most.alias("most"), F.inline("keys")), "key")
              .groupBy("row", "number", "size", "most", F.floor(first / F.greatest("most", F.lit(1))).alias("near")).agg(F.min(first).alias("first")))
    low = F.greatest(F.col("first") - 3 * F.col("most"), F.lit(0))
    near = F.substring("text", (8 * low + 1).cast("int"), (8 * (F.col("first") + F.col("size") + 3 * F.col("most") - low)).cast("int"))
    texts = met.where("key is null").select("row", "doc_id", F.col("words").alias("text"))
    candidates = places.join(texts, "row").select("doc_id", "row", "number", "size", low.alias("low"), near.alias("near"))
    return (candidates.join(items.select("number", "item_id", "words"), "number")
            .mapInArrow(verified, f"doc_id {doc_type}, row long, item_id {item_type}, edits long, item_words long, last_word long")
            .groupBy("row", "item_id").agg(F.min(F.struct("edits", "last_word", "item_words", "doc_id")).alias("best"))
            .select("best.doc_id", "item_id", "best.edits", "best.item_words", "best.last_word"))
