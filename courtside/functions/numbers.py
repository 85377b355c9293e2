"""Numeric parsing and division."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

_INTEGER = r"^[+-]?[0-9]+$"


def parse_strict_int(s: Column | str) -> Column:
    """An optional sign and ASCII digits as a bigint; anything else is NULL."""
    s = F.col(s) if isinstance(s, str) else s
    return F.when(s.rlike(_INTEGER), s.try_cast("bigint"))


def parse_grouped_int(s: Column | str) -> Column:
    """An integer written with thousands commas, such as ``11,830``."""
    s = F.col(s) if isinstance(s, str) else s
    return parse_strict_int(F.translate(s, ",", ""))


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """num / den as a double; NULL when either is NULL or den is zero."""
    num = F.col(num) if isinstance(num, str) else num
    den = F.col(den) if isinstance(den, str) else den
    return F.try_divide(num.cast("double"), den.cast("double"))
