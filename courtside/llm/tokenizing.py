"""Tokenizer files on executors, and ids of texts through memorised chunks.

A file is read once by the program that starts the job and broadcast; its size
does not depend on the data.
"""

from __future__ import annotations

import codecs
import os
from array import array

from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

MOST_REMEMBERED = 300_000
MARKS = ".,;:!?*&%$#|()[]{}\"-+=@/\\^~`"
_loaded: dict[int, Tokenizer] = {}


def broadcast_tokenizer(spark: SparkSession, name: str, folder: str | None = None) -> Broadcast:
    """The tokenizer file ``name`` in ``folder`` (default: ``$TOKENIZER_DIR``)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def tokenizer_of(text: str) -> Tokenizer:
    """The tokenizer that ``text`` describes, loaded once per worker process."""
    key = hash(text)
    if key not in _loaded:
        _loaded[key] = Tokenizer.from_str(text)
    return _loaded[key]


def byte_characters() -> list[str]:
    """How byte-level vocabularies write each byte: printable ones as themselves,
    the others as the characters from 256 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return [chr(byte if byte in printable else next(others)) for byte in range(256)]


_WRITTEN = "".join(byte_characters())


def as_bytes(text: str) -> str:
    """``text`` as byte-level vocabularies write it."""
    return codecs.charmap_decode(text.encode(), "strict", _WRITTEN)[0]


class WordIds(dict):
    """Ids of words for a tokenizer that lowers letters, drops white space and
    separates letters from marks, as little-endian 32-bit integers.

    Its pre-tokens never reach across a space or from a letter to a mark, so a
    text's ids are the ids of its words and of the marks that follow them.  Only
    U+0130 ends in a mark of its own once lowered."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__({"": b""})
        self.tokenizer = tokenizer

    def __missing__(self, word: str) -> bytes:
        core = word.rstrip(MARKS)
        if len(core) < len(word) and core[-1:].isalnum() and core[-1] != "\u0130":
            found = self[core] + self[word[len(core):]]
        elif word.isalpha() and (word.isascii() or max(word) <= "\xff"):  # one pre-token; such letters have one normal form
            written = word.lower() if word.isascii() else as_bytes(word.lower())
            found = array("I", [token.id for token in self.tokenizer.model.tokenize(written)]).tobytes()
        else:
            found = array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        if len(self) >= MOST_REMEMBERED:
            self.clear()
            self[""] = b""
        self[word] = found
        return found

    def of_text(self, text: str | None) -> bytes:
        return b"".join(map(self.__getitem__, (text or "").replace("\n", " ").split(" ")))
