"""Typed loading of CSV lines into the raw tables, with rejected lines kept.

Rules: skip each file's first line and empty lines; split on commas, with
double quotes enclosing a field (commas inside are literal, a doubled quote is
one quote); spaces outside quotes are trimmed; fields bind by position, missing
ones are NULL, extra ones ignored, empty ones NULL.  A line is rejected when a
non-empty field does not fit its type or its length limit.  Integers accept a
sign, digits and an optional fraction, rounded half away from zero; dates
accept yyyy-MM-dd or yyyyMMdd when they form a real date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F, types as T

from courtside.schemas import RAW_SCHEMAS, TEXT_LIMITS

CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "true",
    "ignoreTrailingWhiteSpace": "true",
    "mode": "PERMISSIVE",
}

_INTEGER_TEXT = r"^[+-]?[0-9]+([.][0-9]+)?$"


_NUMBER_TEXT = r"\A[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\z"


def _to_integer(s: Column) -> Column:
    rounded = F.round(s.try_cast("decimal(38,18)"), 0)
    return F.when(s.rlike(_INTEGER_TEXT), rounded.try_cast("bigint"))


def _to_date(s: Column) -> Column:
    return (F.when(s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(s, "yyyy-MM-dd"))
            .when(s.rlike(r"^[0-9]{8}$"), F.try_to_date(s, "yyyyMMdd")))


def _convert(s: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.LongType):
        return _to_integer(s)
    if isinstance(dtype, T.DoubleType):
        return F.when(s.rlike(_NUMBER_TEXT), s.try_cast("double"))
    if isinstance(dtype, T.DateType):
        return _to_date(s)
    return s


def parse_lines(lines: DataFrame, dataset: str) -> DataFrame:
    """Typed columns of ``dataset`` plus ``path``, ``line_no`` and ``rejected``
    for the data lines of ``lines`` (header and empty lines dropped)."""
    schema = RAW_SCHEMAS[dataset]
    limits = TEXT_LIMITS.get(dataset, {})
    text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    data = lines.where((F.col("line_no") > 1) & (F.col("line") != ""))
    fields = data.select("path", "line_no",
                         F.from_csv("line", text_schema.simpleString(), CSV_OPTIONS).alias("f"))
    typed, bad = [], F.lit(False)
    for field in schema.fields:
        raw = F.col(f"f.{field.name}")
        value = _convert(raw, field.dataType)
        typed.append(value.alias(field.name))
        bad = bad | (raw.isNotNull() & value.isNull())
        if field.name in limits:
            bad = bad | (raw.isNotNull() & (F.char_length(raw) > limits[field.name]))
    return fields.select("path", "line_no", *typed, F.coalesce(bad, F.lit(False)).alias("rejected"))


def loaded_rows(parsed: DataFrame, dataset: str) -> DataFrame:
    return parsed.where(~F.col("rejected")).select(*RAW_SCHEMAS[dataset].fieldNames())


def rejected_lines(parsed: DataFrame, dataset: str) -> DataFrame:
    return parsed.where(F.col("rejected")).select("path", "line_no",
                                                  F.lit(dataset).alias("dataset"))
