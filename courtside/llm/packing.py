"""Packing documents into training sequences by vector best-fit.

A piece takes three things from a sequence: tokens, one place among its
documents, and attention cost, the square of its length.  All three follow from
the length, so pieces of one length are interchangeable and the whole corpus is
planned from its histogram of lengths, which no corpus can make longer than a
sequence.  The plan speaks of runs of alike sequences; the pieces then find their
places by their number within their length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window, functions as F

from courtside.llm.tables import count_up_to, written
from courtside.llm.tokenizing import WordIds, tokenizer_of

ROWS_PER_PART = 250_000
PIECES = "doc_id long, row long, piece int, start long, length long, ids_crc32 long"
_words: dict[int, WordIds] = {}


def tokenized_pieces(documents: DataFrame, tokenizer: Broadcast, capacity: int = 4096, end_id: int = 1,
                     id_column: str = "doc_id", text_column: str = "text", with_ids: bool = False) -> DataFrame:
    """Each document's ids, closed by ``end_id``, in pieces of at most ``capacity``.

    Null and empty texts have the closing id alone.  ``with_ids`` adds the ids
    themselves as ``ids``, little-endian 32-bit integers in a binary column."""
    end = end_id.to_bytes(4, "little")

    def pieces(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids_of = _words.setdefault(hash(tokenizer.value), None) or WordIds(tokenizer_of(tokenizer.value))
        _words[hash(tokenizer.value)] = ids_of
        for frame in frames:
            made = []
            for doc_id, row, text in zip(frame["doc_id"], frame["row"], frame["text"]):
                ids = ids_of.of_text(text) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    own = ids[at:at + 4 * capacity]
                    made.append((doc_id, row, piece, at // 4, len(own) // 4, zlib.crc32(own), own)[:7 if with_ids else 6])
            yield pd.DataFrame(made, columns=[c.split()[0] for c in schema.split(", ")])

    schema = PIECES.replace("doc_id long", f"doc_id {documents.schema[id_column].dataType.simpleString()}")
    schema += ", ids binary" if with_ids else ""
    return documents.select(F.col(id_column).alias("doc_id"), F.monotonically_increasing_id().alias("row"),
                            F.col(text_column).alias("text")).mapInPandas(pieces, schema)


def plan_sequences(histogram: dict[int, int], capacity: int, most_documents: int, most_cost: int,
                   weights: tuple[float, float, float] = (1.0, 0.05, 0.05)) -> list[tuple[int, int, int, int]]:
    """Where the pieces of each length go: ``(length, first, sequence, offset)``
    says that piece number ``first`` of that length and those after it, up to the
    next entry, take ``sequence`` and those after it, at ``offset``.

    Longest first, each piece goes to the open sequence that it leaves with the
    smallest weighted norm of what remains, under every capacity; alike sequences
    are filled together."""
    limits = np.array([capacity, most_documents, most_cost], float)
    left, count, start, filled = np.zeros((1024, 3)), np.zeros(1024, int), np.zeros(1024, int), np.zeros(1024, int)
    used, sequences, plan = 0, 0, []
    for length in sorted(histogram, reverse=True):
        need, placed, total = np.array([length, 1, length * length], float), 0, histogram[length]
        if (need > limits).any():
            raise ValueError(f"a piece of {length} tokens exceeds a sequence's capacities")
        while placed < total:
            after = left[:used] - need
            fits = np.flatnonzero((after >= 0).all(axis=1))
            if len(fits):
                at = fits[np.argmin(((after[fits] / limits) ** 2) @ np.array(weights))]
                n = min(count[at], total - placed)
                if n < count[at]:  # the rest of the run stays as it is
                    rest = (left[at].copy(), count[at] - n, start[at] + n, filled[at])
                    count[at] = n
                else:
                    rest = None
            else:
                at, n, rest = used, total - placed, None
                n = max(1, n // int((limits // need).min()))  # as many as the rest of this length can fill
                used += 1
                if used >= len(left):
                    left, count, start, filled = (np.concatenate([x, np.zeros_like(x)]) for x in (left, count, start, filled))
                left[at], count[at], start[at], filled[at] = limits, n, sequences, 0
                sequences += n
            plan.append((length, placed, int(start[at]), int(filled[at])))
            placed += int(n)
            left[at] -= need
            filled[at] += length
            if rest:
                if used >= len(left) - 1:
                    left, count, start, filled = (np.concatenate([x, np.zeros_like(x)]) for x in (left, count, start, filled))
                left[used], count[used], start[used], filled[used] = rest
                used += 1
        shortest = left[:used, 0] >= 1
        if not shortest.all():  # full sequences take nothing more
            keep = np.flatnonzero(shortest)
            for x in (left, count, start, filled):
                x[:len(keep)] = x[keep]
            used = len(keep)
    return plan


def pack_documents(documents: DataFrame, tokenizer: Broadcast, capacity: int = 4096, most_documents: int | None = None,
                   most_cost: int | None = None, end_id: int = 1, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """One row per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.

    Without ``most_documents`` and ``most_cost`` only the tokens limit a sequence.
    Repeated rows and null ids are packed as rows of their own; an empty table
    gives an empty result."""
    pieces = written(tokenized_pieces(documents, tokenizer, capacity, end_id, id_column, text_column), "pieces")
    lengths = {r.length: r.n for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    plan = plan_sequences(lengths, capacity, most_documents or capacity, most_cost or capacity * capacity)
    runs = pd.DataFrame(plan, columns=["length", "first", "sequence", "at"]).groupby("length").agg(list).reset_index()
    most = max(map(len, runs["first"]), default=1)
    runs = F.broadcast(documents.sparkSession.createDataFrame(
        runs.values.tolist(), "length long, first array<long>, sequence array<long>, at array<long>"))

    parts = max(1, sum(lengths.values()) // ROWS_PER_PART)
    pieces = pieces.withColumn("part", F.pmod(F.xxhash64("row", "piece"), F.lit(parts)))
    before = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n")).select(
        "length", "part", (F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")).alias("before"))
    number = F.row_number().over(Window.partitionBy("length", "part").orderBy("row", "piece")) - 1
    numbered = (pieces.withColumn("number", number).join(before, ["length", "part"])
                .withColumn("number", F.col("number") + F.col("before")))
    run = count_up_to(F.col("number"), F.col("first"), most) - 1
    return numbered.join(runs, "length").withColumn("run", run).select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        (F.get("sequence", F.col("run")) + F.col("number") - F.get("first", F.col("run"))).alias("sequence_id"),
        F.get("at", F.col("run")).alias("offset"))
