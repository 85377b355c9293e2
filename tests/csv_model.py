"""A plain-Python statement of the CSV load rules, used to check the Spark loader."""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal

from courtside.schemas import RAW_SCHEMAS, TEXT_LIMITS


def split_line(line: str) -> list:
    fields, i, n = [], 0, len(line)
    while True:
        while i < n and line[i] in " \t":
            i += 1
        if i < n and line[i] == '"':
            i += 1
            buf = []
            while i < n:
                if line[i] == '"':
                    if i + 1 < n and line[i + 1] == '"':
                        buf.append('"')
                        i += 2
                        continue
                    i += 1
                    break
                buf.append(line[i])
                i += 1
            value = "".join(buf)
            while i < n and line[i] != ",":
                i += 1
        else:
            j = line.find(",", i)
            j = n if j < 0 else j
            value = line[i:j].rstrip(" \t")
            i = j
        fields.append(value if value != "" else None)
        if i >= n:
            break
        i += 1
        if i == n:
            fields.append(None)
            break
    return fields


def _integer(s):
    if not re.fullmatch(r"[+-]?[0-9]+([.][0-9]+)?", s):
        return None
    v = int(Decimal(s).quantize(Decimal(1), rounding=ROUND_HALF_UP))
    return v if -(2 ** 63) <= v < 2 ** 63 else None


def _date(s):
    for pattern, fmt in ((r"[0-9]{4}-[0-9]{2}-[0-9]{2}", "%Y-%m-%d"), (r"[0-9]{8}", "%Y%m%d")):
        if re.fullmatch(pattern, s):
            try:
                return dt.datetime.strptime(s, fmt).date()
            except ValueError:
                return None
    return None


def _double(s):
    if not re.fullmatch(r"\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*", s):
        return None
    return float(s)


def load(lines_by_path: dict[str, list[bytes]], dataset: str, pattern: str):
    """Returns (loaded rows as tuples, rejected (path, line_no))."""
    schema = RAW_SCHEMAS[dataset]
    limits = TEXT_LIMITS.get(dataset, {})
    loaded, rejected = [], []
    for path, lines in lines_by_path.items():
        if not re.fullmatch(pattern, path):
            continue
        for line_no, raw in enumerate(lines, start=1):
            text = raw.decode("utf-8", errors="replace")
            if line_no == 1 or text == "":
                continue
            fields = split_line(text)
            fields = (fields + [None] * len(schema.fields))[:len(schema.fields)]
            row, bad = [], False
            for f, s in zip(schema.fields, fields):
                kind = f.dataType.typeName()
                if s is None:
                    row.append(None)
                    continue
                value = {"long": _integer, "double": _double, "date": _date}.get(kind, lambda x: x)(s)
                if value is None or (f.name in limits and len(s) > limits[f.name]):
                    bad = True
                row.append(value)
            if bad:
                rejected.append((path, line_no))
            else:
                loaded.append(tuple(row))
    return loaded, rejected
