"""Date conversions."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def yyyymmdd_to_date(n: Column | str) -> Column:
    """A yyyymmdd number as a date, or NULL when it is not a real calendar date.

    The range guard keeps the text at exactly eight digits, so negative or short
    numbers never reach the date parser, and ``try_to_date`` turns impossible days
    (Feb 30, month 13, day 0) into NULL instead of raising under ANSI mode.
    """
    n = F.col(n) if isinstance(n, str) else n
    return F.when(n.between(10000101, 99991231),
                  F.try_to_date(n.cast("string"), "yyyyMMdd"))


def year_of(d: Column | str) -> Column:
    """Calendar year of a date, as an int."""
    d = F.col(d) if isinstance(d, str) else d
    return F.year(d).cast("int")


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def midnight_utc(d: Column | str) -> Column:
    """A date as the timestamp of its midnight in UTC."""
    d = F.col(d) if isinstance(d, str) else d
    return F.make_timestamp(F.year(d), F.month(d), F.dayofmonth(d),
                            F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))


def load_date(run_date=None) -> Column:
    """The date a batch is stamped with: ``run_date`` when given (a
    ``datetime.date``), else today's date, taken once per query."""
    return F.lit(run_date).cast("date") if run_date is not None else F.current_date()
