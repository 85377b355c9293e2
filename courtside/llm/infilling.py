"""Fill-in-middle rearrangement of texts.

A text is cut at two random units into prefix, middle and suffix, and written with
the middle last, so that a model learns to fill gaps.  A unit is a run of ASCII
letters or any other single character.  Cuts are drawn by unit but made by
character: a Fenwick tree over blocks of fixed size knows how many units and code
points each block holds, so a descent finds a cut's block and only that block is
searched for the exact place.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F, types as T

from courtside.llm.words import text_bytes

BLOCK = 1024
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True


class BlockCounts:
    """A Fenwick tree over the blocks of one text; each entry counts the units and
    the code points that start in the blocks it stands for."""

    def __init__(self, text: np.ndarray):
        letter = _LETTER[text]
        self.character = (text & 0xC0) != 0x80
        self.unit = self.character.copy()
        self.unit[1:] &= ~(letter[1:] & letter[:-1])
        edges = np.arange(0, len(text), BLOCK)
        blocks = [np.add.reduceat(starts, edges, dtype=np.int64).tolist() if len(text) else [] for starts in (self.unit, self.character)]
        self.units, self.characters = sum(blocks[0]), sum(blocks[1])
        self.tree = [(0, 0), *zip(*blocks)]
        for at in range(1, len(self.tree)):
            above = at + (at & -at)
            if above < len(self.tree):
                self.tree[above] = tuple(map(sum, zip(self.tree[above], self.tree[at])))

    def characters_before(self, unit: int) -> int:
        """The number of code points before unit number ``unit``."""
        if unit >= self.units:
            return self.characters
        block, characters, step = 0, 0, 1 << len(self.tree).bit_length()
        while step := step >> 1:
            if block + step < len(self.tree) and self.tree[block + step][0] <= unit:
                block += step
                unit -= self.tree[block][0]
                characters += self.tree[block][1]
        low = block * BLOCK
        place = np.flatnonzero(self.unit[low:low + BLOCK])[unit]
        return characters + int(np.count_nonzero(self.character[low:low + place]))


CUT = ["n", "prefix_chars", "middle_chars"]


@F.arrow_udf(T.StructType([T.StructField(name, T.LongType()) for name in CUT]))
def _cuts(texts: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
    """The units of each text, and the lengths of its prefix and middle when cut at
    two units drawn from the random numbers ``first`` and ``second``."""
    data, offsets = text_bytes(texts)
    found = []
    for low, high, *drawn in zip(offsets[:-1], offsets[1:], first.to_pylist(), second.to_pylist()):
        counts = BlockCounts(data[low:high])
        start, end = (counts.characters_before(unit) for unit in sorted(x % (counts.units + 1) for x in drawn))
        found.append((counts.units, start, end - start))
    return pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (zip(*found) if found else ([], [], []))], CUT)


def fill_in_middle(documents: DataFrame, percent: int = 90, suffix_first_percent: int = 20, seed: int = 1,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``documents``: ``doc_id, n, form, prefix_chars, middle_chars, output``.

    ``percent`` of the texts are rearranged: ``suffix_first_percent`` of these to
    ``<S>suffix<P>prefix<M>middle`` (form ``spm``), the others to
    ``<P>prefix<S>suffix<M>middle`` (``psm``).  Empty and null texts and texts that
    contain one of the marks stay as they are (``plain``), with null lengths; a null
    text gives an empty output.  Draws depend on ``seed`` and id only, so repeated
    rows are cut alike; a null id draws as an empty one.  ``n`` is the number of
    units, lengths are in code points.  An empty table gives an empty result."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit(""))), 256)
    drawn = [F.conv(F.substring("digest", 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    form = (F.when((F.length("text") == 0) | F.col("marked") | (drawn[2] % 100 >= percent), "plain")
            .when(drawn[3] % 100 < suffix_first_percent, "spm").otherwise("psm"))
    cut = (documents.select(F.col(id_column).alias("doc_id"), text.alias("text"), marked.alias("marked"), digest.alias("digest"))
           .select("doc_id", "text", form.alias("form"), _cuts("text", drawn[0], drawn[1]).alias("cut"))
           .select("doc_id", "text", "form", "cut.*"))
    start, length = F.col("prefix_chars").cast("int"), F.col("middle_chars").cast("int")
    prefix, middle = F.substring("text", F.lit(1), start), F.substring("text", start + 1, length)
    suffix = F.substring("text", start + length + 1, F.length("text"))
    output = (F.when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
              .when(F.col("form") == "spm", F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
              .otherwise(F.col("text")))
    rearranged = F.col("form") != "plain"
    return cut.select("doc_id", "n", "form", F.when(rearranged, F.col("prefix_chars")).alias("prefix_chars"),
                      F.when(rearranged, F.col("middle_chars")).alias("middle_chars"), output.alias("output"))


def restored(output: Column, form: Column) -> Column:
    """The original text of an ``output`` of ``fill_in_middle``.  Its marks are the
    only ones in it, so they show where the parts begin."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return (F.when(form == "psm", F.concat(F.get(parts, F.lit(1)), F.get(parts, F.lit(3)), F.get(parts, F.lit(2))))
            .when(form == "spm", F.concat(F.get(parts, F.lit(2)), F.get(parts, F.lit(3)), F.get(parts, F.lit(1)))).otherwise(output))
