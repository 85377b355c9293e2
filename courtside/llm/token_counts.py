"""Token counts of whole texts without making their ids.

A byte-level tokenizer cuts a text into pre-tokens and each pre-token into
pieces.  The corpus has few distinct pre-tokens, so the pieces of each are counted
once, and a text's count is the sum over its pre-tokens' frequencies.  The most
frequent pre-tokens, a table of fixed size, are summed beside the text; the rest
are joined to the full table.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, functions as F

from courtside.llm.tables import frequent, written
from courtside.llm.tokenizing import MARKS, as_bytes, tokenizer_of

COMMON = 250_000
LONGEST_COMMON = 48
HELD = 500_000
LONGEST_HELD = 1_000
CHARACTERS_HELD = 100_000_000
_SPACE_RUN = re.compile(r" \s")
_WORD_START = re.compile(r" (?=\S)")


class PreTokens(dict):
    """Pre-tokens of chunks.  Pre-tokens always break before a space that a word
    follows, so a text is the chunk before the first such space and a chunk for each
    of them.  A chunk is held as what follows ``lead``, the space or nothing."""

    def __init__(self, tokenizer, lead: str):
        super().__init__()
        self.lead = lead
        self.cut = tokenizer.pre_tokenizer.pre_tokenize_str
        self.special = {token.content for token in tokenizer.get_added_tokens_decoder().values()}
        self.split = re.compile("(" + "|".join(map(re.escape, self.special)) + ")").split if self.special else lambda x: [x]

    def chunks(self, text: str | None) -> list[str]:
        """The first chunk of ``text`` and what follows the space in the others.  A
        special string cuts white space at its own place: such a text is one chunk."""
        text = text or ""
        if any(map(text.__contains__, self.special)):
            return [text]
        if text.endswith(" ") or _SPACE_RUN.search(text):
            return _WORD_START.split(text)
        return text.split(" ")

    def __missing__(self, held: str) -> list[str]:
        if len(self) >= HELD:
            self.clear()
        chunk = self.lead + held
        core = chunk.rstrip(MARKS)
        word = core.removeprefix(" ")
        if word.isalpha() and (word.isascii() or max(word) <= "\xff"):
            found = [core, chunk[len(core):]] if len(core) < len(chunk) else [core]
        else:
            found = []
            for part in self.split(chunk):
                found += [part] if part in self.special else [part[a:b] for _, (a, b) in self.cut(part)] if part else []
        if len(held) <= LONGEST_HELD:
            self[held] = found
        return found


class Counts(dict):
    """The sum of a chunk's pieces, or None if a pre-token of it is not among the
    ``known`` ones."""

    def __init__(self, cut: PreTokens, known: dict[str, int]):
        super().__init__()
        self.cut, self.known = cut, known

    def __missing__(self, chunk: str) -> int | None:
        if len(self) >= HELD:
            self.clear()
        found = [self.known.get(token) for token in self.cut[chunk]]
        self[chunk] = value = None if None in found else sum(found)
        return value


class _Latest:
    """What a worker process remembers from one task of a job to the next."""

    known: dict[str, int] | None = None
    firsts: PreTokens | None = None
    counts: Counts | None = None


_latest = _Latest()


def _vocabulary(documents: DataFrame, tokenizer: Broadcast, text_column: str) -> DataFrame:
    """``token, n, pieces``: every distinct pre-token, its occurrences and pieces."""

    def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        firsts, cut = (PreTokens(tokenizer_of(tokenizer.value), lead) for lead in ("", " "))
        tokens, chunks, characters = Counter(), Counter(), 0

        def counted() -> pa.RecordBatch:
            for chunk, n in chunks.items():
                for token in cut[chunk]:
                    tokens[token] += n
            batch = pa.RecordBatch.from_arrays([pa.array(tokens.keys(), pa.string()), pa.array(tokens.values(), pa.int64())], ["token", "n"])
            chunks.clear()
            tokens.clear()
            return batch

        for batch in batches:
            for text in batch.column("text").to_pylist():
                first, *others = cut.chunks(text)
                tokens.update(firsts[first])
                chunks.update(others)
                characters += len(text or "")
                if len(chunks) + len(tokens) >= HELD or characters >= CHARACTERS_HELD:
                    yield counted()
                    characters = 0
        yield counted()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = tokenizer_of(tokenizer.value)
        special = {token.content for token in tokens.get_added_tokens_decoder().values()}
        for batch in batches:
            yield batch.append_column("pieces", pa.array([
                1 if t in special else len(tokens.model.tokenize(as_bytes(t))) for t in batch.column("token").to_pylist()], pa.int64()))

    return (documents.select(F.col(text_column).alias("text")).mapInArrow(occurrences, "token string, n long")
            .groupBy("token").agg(F.sum("n").alias("n")).mapInArrow(pieces, "token string, n long, pieces long"))


def _common(vocabulary: DataFrame) -> dict[str, int]:
    """Pieces of the most frequent pre-tokens, at most ``COMMON`` short ones."""
    short = vocabulary.where(F.length("token") <= LONGEST_COMMON)
    return {r.token: r.pieces for r in frequent(short, COMMON).select("token", "pieces").collect()}


def count_tokens(documents: DataFrame, tokenizer: Broadcast, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """One row per row of ``documents``: ``doc_id, n_bytes, n_tokens``.

    Counts equal the tokenizer's own, without added special tokens; special
    strings inside a text count as one token.  Null texts count as empty."""
    vocabulary = written(_vocabulary(documents, tokenizer, text_column), "pre-tokens")
    common = documents.sparkSession.sparkContext.broadcast(_common(vocabulary))

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if _latest.known is not common.value:
            _latest.firsts, cut = (PreTokens(tokenizer_of(tokenizer.value), lead) for lead in ("", " "))
            _latest.known, _latest.counts = common.value, Counts(cut, common.value)
        known, firsts, counts = _latest.known, _latest.firsts, _latest.counts
        for batch in batches:
            heads, tokens, numbers, ends = [], [], [], [0]
            for text in batch.column("text").to_pylist():
                first, *chunks = counts.cut.chunks(text)
                rare = Counter(firsts[first])
                found = list(map(counts.__getitem__, chunks))
                if None in found:
                    for chunk, n in zip(chunks, found):
                        if n is None:
                            rare.update(counts.cut[chunk])
                    found = [n for n in found if n is not None]
                found += [rare.pop(token) * known[token] for token in list(rare) if token in known]
                heads.append(sum(found))
                tokens += rare
                numbers += rare.values()
                ends.append(len(tokens))
            yield pa.RecordBatch.from_arrays([
                *(batch.column(name) for name in ("doc_id", "row", "n_bytes")), pa.array(heads, pa.int64()),
                pa.ListArray.from_arrays(ends, pa.array(tokens, pa.string())),
                pa.ListArray.from_arrays(ends, pa.array(numbers, pa.int64()))],
                ["doc_id", "row", "n_bytes", "common", "token", "n"])

    id_type = documents.schema[id_column].dataType.simpleString()
    counted = written(documents.select(
        F.col(id_column).alias("doc_id"), F.monotonically_increasing_id().alias("row"),
        F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long").alias("n_bytes"), F.col(text_column).alias("text"))
        .mapInArrow(sums, f"doc_id {id_type}, row long, n_bytes long, common long, token array<string>, n array<long>"),
        "token-sums")
    rest = (counted.select("row", F.inline(F.arrays_zip("token", "n"))).join(vocabulary.select("token", "pieces"), "token")
            .groupBy("row").agg(F.sum(F.col("n") * F.col("pieces")).alias("rest")))
    return counted.select("doc_id", "row", "n_bytes", "common").join(rest, "row", "left").select(
        "doc_id", "n_bytes", (F.col("common") + F.coalesce("rest", F.lit(0))).alias("n_tokens"))
