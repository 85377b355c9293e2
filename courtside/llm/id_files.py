"""Token ids of a corpus in compressed files with access to single documents.

Every document's ids are compressed by themselves, with a zstandard dictionary that
all share: short documents, which hold little to learn from, then still compress
well, and one of them can be read without the others.  The files are Parquet, which
Spark writes to any file system:

``<path>/dictionary``: the dictionary and its hash.
``<path>/blocks``: compressed documents one after another in ascending order of id,
about ``BLOCK`` bytes a row, with the places where they begin (``offsets``), their
numbers of ids and the hash of the dictionary that they need.
``<path>/parts``: how many ids lie before each part of the blocks.

Ids are little-endian 32-bit integers.
"""

from __future__ import annotations

import hashlib
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from courtside.llm.tables import written
from courtside.llm.token_counts import PreTokens
from courtside.llm.tokenizing import MARKS, as_bytes, tokenizer_of
from courtside.llm.words import slices

BLOCK = 4 << 20
SAMPLED = 2_000
SAMPLED_BYTES = 8_192
DICTIONARY_BYTES = 112_640
LEVEL = 3
REMEMBERED = 500_000
LONGEST_REMEMBERED = 64
ENCODED_AT_ONCE = 8 << 20
WHITE = r"[\s\pZ\x0b\x1c-\x1f\x{85}]"
RECORDS = 1_000
BLOCKS = ("part long, before long, total long, dictionary string, first_id long, last_id long, doc_ids array<long>, "
          "lengths array<long>, offsets array<long>, data binary")
_encoders: dict[int, ChunkIds] = {}


class ChunkIds(dict):
    """Ids of the chunks of texts for a byte-level tokenizer, whose pre-tokens never
    reach across a space that a word follows.  A chunk is held as what follows the
    space; one that begins with a line break follows none.  Short chunks are
    remembered until many others have been met since their last use."""

    def __init__(self, text: str):
        super().__init__()
        self.older: dict[str, bytes] = {}
        self.tokenizer = tokenizer_of(text)
        self.pre_tokens = PreTokens(self.tokenizer, " ")
        self.line_break = self.ids("\n")
        lines_apart = len(self.pre_tokens.cut("a.\n\nb  c \nd")) == 10  # line breaks and doubled spaces are cut one by one
        self.unusual = "|".join([*map(re.escape, self.pre_tokens.special), WHITE + "{3}", WHITE + "{2}$"]) if lines_apart else ""

    def ids(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def pre_token(self, text: str) -> bytes:
        """Ids of a text that the tokenizer does not cut before it looks for pieces."""
        return array("I", [piece.id for piece in self.tokenizer.model.tokenize(as_bytes(text))]).tobytes()

    def __missing__(self, chunk: str) -> bytes:
        core = chunk.rstrip(MARKS)
        word = core.removeprefix("\n")
        plain = word.isalpha() and (word.isascii() or max(word) <= "\xff")
        if plain and len(core) < len(chunk):  # a word and the marks after it
            return self[core] + self["\n" + chunk[len(core):]][len(self.line_break):]
        found = self.older.pop(chunk, None)
        if found is None:
            first = chunk.startswith("\n")
            if not plain:
                found = self.ids(chunk if first else " " + chunk)
            else:
                found = self.line_break + self.pre_token(word) if first else self.pre_token(" " + word)
        if len(chunk) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED // 2:
                self.older = dict(self)
                self.clear()
            self[chunk] = found
        return found

    def of_text(self, text: str) -> bytes:
        first, *others = self.pre_tokens.chunks(text)
        return self.ids(first) + b"".join(map(self.__getitem__, others))

    def of_texts(self, texts: pa.Array) -> Iterator[bytes]:
        """Ids of every text; null counts as empty.  Each distinct chunk is looked up
        once.  Texts with special strings or long white space are cut by themselves."""
        texts = texts.cast(pa.large_string()).fill_null("")
        nothing, line_break = (pa.scalar(value, pa.large_string()) for value in ("", "\n"))
        unusual = pc.match_substring_regex(pc.binary_join_element_wise(line_break, texts, nothing), self.unusual)
        lines = pc.replace_substring(pc.if_else(unusual, nothing, texts), "\n", " \n")
        chunks = pc.split_pattern(pc.binary_join_element_wise(line_break, lines, nothing), " ")
        met = chunks.flatten().dictionary_encode()
        known = pa.array(map(self.__getitem__, met.dictionary.to_numpy(zero_copy_only=False)), pa.large_binary())
        ids = known.take(met.indices)
        _, offsets, data = ids.buffers()
        ends = np.frombuffer(offsets, np.int64)[chunks.offsets.to_numpy()].tolist()
        for text, alone, low, high in zip(texts, unusual.to_pylist(), ends, ends[1:]):
            yield self.of_text(text.as_py()) if alone else data[low + len(self.line_break):high].to_pybytes()


def _encoder(text: str) -> ChunkIds:
    """The chunks that this worker process remembers for a tokenizer."""
    if hash(text) not in _encoders:
        _encoders[hash(text)] = ChunkIds(text)
    return _encoders[hash(text)]


def trained_dictionary(samples: list[bytes]) -> bytes:
    """A dictionary for arrays like ``samples``; too few to train on are used as they are."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:] or bytes(8)


def _sample(texts: DataFrame, tokenizer: Broadcast, end: bytes) -> list[bytes]:
    """The first ids of about ``SAMPLED`` documents, whatever the size of the corpus."""
    share = min(1.0, SAMPLED / max(1, texts.count()))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = _encoder(tokenizer.value).of_texts
        for part in (part for batch in batches for part in slices(batch, "text", ENCODED_AT_ONCE)):
            yield pa.RecordBatch.from_arrays([pa.array(
                [(ids + end)[:SAMPLED_BYTES] for ids in ids_of(part.column("text"))], pa.binary())], ["ids"])

    drawn = texts.select("text").sample(share, seed=17).limit(2 * SAMPLED)
    return [bytes(r.ids) for r in drawn.mapInArrow(encoded, "ids binary").collect()]


def _compressed(texts: DataFrame, tokenizer: Broadcast, dictionary: Broadcast, end: bytes) -> DataFrame:
    """``doc_id, row, n, frame``: every document's ids, compressed by themselves."""
    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = _encoder(tokenizer.value).of_texts
        compress = zstandard.ZstdCompressor(LEVEL, zstandard.ZstdCompressionDict(dictionary.value)).compress
        for part in (part for batch in batches for part in slices(batch, "text", ENCODED_AT_ONCE)):
            counts, made = [], []
            for ids in ids_of(part.column("text")):
                counts.append((len(ids) + len(end)) // 4)
                made.append(compress(ids + end))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("row"), pa.array(counts, pa.int64()),
                                              pa.array(made, pa.binary())], ["doc_id", "row", "n", "frame"])

    return texts.mapInArrow(frames, "doc_id long, row long, n long, frame binary")


def _blocks(dictionary_hash: str):
    """Groups ordered documents into blocks."""
    def grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        ids, lengths, frames, size = [], [], [], 0

        def block() -> pa.RecordBatch:
            known = [i for i in ids if i is not None]
            row = {"part": part, "before": before, "total": sum(lengths), "dictionary": dictionary_hash,
                   "first_id": known[0] if known else None, "last_id": known[-1] if known else None, "doc_ids": ids, "lengths": lengths,
                   "offsets": np.cumsum([0, *map(len, frames)]), "data": b"".join(frames)}
            return pa.RecordBatch.from_pylist([row], schema=schema)

        for batch in batches:
            for doc_id, length, frame in zip(*(batch.column(name).to_pylist() for name in ("doc_id", "n", "frame"))):
                ids.append(doc_id)
                lengths.append(length)
                frames.append(frame)
                size += len(frame)
                if size >= BLOCK:
                    yield block()
                    before += sum(lengths)
                    ids, lengths, frames, size = [], [], [], 0
        if ids:
            yield block()

    many = pa.list_(pa.int64())
    schema = pa.schema([("part", pa.int64()), ("before", pa.int64()), ("total", pa.int64()), ("dictionary", pa.string()),
                        ("first_id", pa.int64()), ("last_id", pa.int64()), ("doc_ids", many), ("lengths", many),
                        ("offsets", many), ("data", pa.binary())])
    return grouped


def write_ids(documents: DataFrame, tokenizer: Broadcast, path: str, end_id: int = 2, id_column: str = "doc_id",
              text_column: str = "text") -> None:
    """Write the ids of all texts, each closed by ``end_id``, to a new folder ``path``.

    Null and empty texts have the closing id alone.  Null ids come first; rows that
    share an id are all kept, in any order among themselves.  An empty table gives
    files without documents.  The dictionary is trained on the first 2,048 ids of
    about ``SAMPLED`` documents; it affects the size of the files only."""
    spark, end = documents.sparkSession, end_id.to_bytes(4, "little")
    texts = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    content = trained_dictionary(_sample(texts, tokenizer, end))
    digest = hashlib.sha256(content).hexdigest()
    spark.createDataFrame([(digest, content)], "hash string, content binary").coalesce(1).write.parquet(f"{path}/dictionary")

    numbered = texts.select("doc_id", F.monotonically_increasing_id().alias("row"), "text")
    frames = written(_compressed(numbered, tokenizer, spark.sparkContext.broadcast(content), end), "compressed-ids")
    order = [F.asc_nulls_first("doc_id"), F.asc("row")]  # a repeated id is spread by row
    (frames.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_blocks(digest), BLOCKS)
     .write.option("compression", "none").parquet(f"{path}/blocks"))
    totals = spark.read.schema(BLOCKS).parquet(f"{path}/blocks").groupBy("part").agg(F.sum("total").alias("total"))
    before = F.sum("total").over(Window.orderBy("part")) - F.col("total")  # one row for each part
    totals.select("part", before.alias("earlier")).write.parquet(f"{path}/parts")


def read_ids(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of the documents written to ``path``.

    ``start`` is the number of ids of all documents before.  With ``doc_ids`` only
    blocks that can hold these ids are read, and only their frames decompressed."""
    parts = spark.read.schema("part long, earlier long").parquet(f"{path}/parts")
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks").join(parts, "part").withColumn("before", F.col("earlier") + F.col("before"))
    dictionary = spark.read.parquet(f"{path}/dictionary").first()
    dictionary = spark.sparkContext.broadcast((dictionary.hash, bytes(dictionary.content)))
    wanted = None if doc_ids is None else frozenset(doc_ids)
    if wanted is not None:
        blocks = blocks.where(F.exists(F.lit(sorted(wanted)).cast("array<long>"), lambda i: i.between(F.col("first_id"), F.col("last_id"))))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, content = dictionary.value
        decompress = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(content)).decompress
        for batch in batches:
            for at in range(len(batch)):
                before, needed, ids, lengths, offsets, data = (batch.column(name)[at] for name in (
                    "before", "dictionary", "doc_ids", "lengths", "offsets", "data"))
                if needed.as_py() != known:
                    raise ValueError(f"block needs the dictionary {needed}, not {known}")
                ids, lengths, offsets, data = ids.as_py(), lengths.as_py(), offsets.as_py(), data.as_buffer()
                starts = (before.as_py() + np.cumsum([0, *lengths])).tolist()
                chosen = [i for i, doc_id in enumerate(ids) if wanted is None or doc_id in wanted]
                for low in range(0, len(chosen), RECORDS):
                    part = chosen[low:low + RECORDS]
                    yield pa.RecordBatch.from_arrays([
                        pa.array([ids[i] for i in part], pa.int64()), pa.array([starts[i] for i in part], pa.int64()),
                        pa.array([lengths[i] for i in part], pa.int64()),
                        pa.array([decompress(data[offsets[i]:offsets[i + 1]]) for i in part], pa.binary())],
                        ["doc_id", "start", "n_tokens", "ids"])

    return (blocks.select("before", "dictionary", "doc_ids", "lengths", "offsets", "data")
            .mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary"))
