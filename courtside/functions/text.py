"""Text helpers."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, functions as F, types as T

# Unicode white space at either end; (?U) makes \s cover no-break and other spaces.
_EDGE_SPACE = r"^(?U)\s+|(?U)\s+$"


def full_name(first: Column | str, last: Column | str) -> Column:
    """First name, one space, last name; NULL if either part is NULL."""
    first = F.col(first) if isinstance(first, str) else first
    last = F.col(last) if isinstance(last, str) else last
    return F.concat(first, F.lit(" "), last)


def strip_unicode_space(s: Column | str) -> Column:
    """Remove Unicode white space (newlines, no-break spaces, ...) at both ends."""
    s = F.col(s) if isinstance(s, str) else s
    return F.regexp_replace(s, _EDGE_SPACE, "")


def _fold(value):
    if value is None:
        return None
    folded = " ".join(unicodedata.normalize("NFC", value).split()).casefold()
    return unicodedata.normalize("NFC", folded)


@F.pandas_udf(T.StringType())
def name_key(names: pd.Series) -> pd.Series:
    """Comparison key of a person's name: NFC form, trimmed, inner white space
    collapsed to one space, case folded.  Accents are kept.

    Spark has no Unicode normalisation function, so this one step runs in Python,
    vectorised over Arrow batches.
    """
    return names.map(_fold)


def _plain(value):
    if value is None:
        return None
    return "".join(c for c in unicodedata.normalize("NFD", _fold(value)) if unicodedata.category(c) != "Mn")


@F.pandas_udf(T.StringType())
def plain_name_key(names: pd.Series) -> pd.Series:
    """``name_key`` without accents; letters of their own, such as ł, stay."""
    return names.map(_plain)
