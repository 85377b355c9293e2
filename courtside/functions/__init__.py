"""Scalar column functions shared by the jobs.  All but the name keys run in the JVM."""

from courtside.functions.dates import load_date, midnight_utc, utc_date, yyyymmdd_to_date, year_of
from courtside.functions.numbers import parse_grouped_int, parse_strict_int, safe_ratio
from courtside.functions.text import full_name, name_key, plain_name_key, strip_unicode_space

__all__ = [
    "full_name", "load_date", "midnight_utc", "name_key", "parse_grouped_int",
    "parse_strict_int", "plain_name_key", "safe_ratio", "strip_unicode_space", "utc_date", "year_of",
    "yyyymmdd_to_date",
]
