"""Parsing one CSV line held in a string column.

Lines are split by Spark's own CSV parser (``from_csv``) with RFC 4180
quoting (a doubled quote inside quotes is a quote). Typing is strict and
done here rather than by the reader, so a field that does not conform is
reported by name instead of silently becoming NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# Text that stands for a missing number.
NAN_TEXT = "NaN"
# Order time layout of the feed, read as UTC.
TIME_PATTERN = "yyyy-MM-dd HH:mm:ss"

CSV_OPTIONS = {"mode": "PERMISSIVE", "escape": '"', "quote": '"', "sep": ","}
BOM = "﻿"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_bom(line: str | Column) -> Column:
    """Remove one leading byte-order mark."""
    return F.regexp_replace(_col(line), f"^{BOM}", "")


def without_return(line: str | Column) -> Column:
    """``line`` without the carriage return that ends it in files with Windows line ends."""
    return F.regexp_replace(_col(line), r"\r\z", "")


def field_count(line: str | Column) -> Column:
    """Number of comma-separated fields, commas inside quotes not counted.

    As for the parser, a quote opens a quoted field only where the field begins.
    """
    unquoted = F.regexp_replace(_col(line), r'(^|,)(?:"[^"]*+")++', "$1")
    return F.size(F.split(unquoted, ",", -1))


def _record(line: str | Column, width: int) -> Column:
    return F.from_csv(_col(line), ", ".join(f"f{i} string" for i in range(1, width + 1)), CSV_OPTIONS)


def _fields(record: Column, width: int) -> Column:
    return F.array(*[record[f"f{i}"] for i in range(1, width + 1)])


def split_fields(line: str | Column, width: int) -> Column:
    """The first ``width`` fields as an array of strings, unquoted.

    Missing fields and empty fields are NULL; extra fields are dropped.
    """
    return _fields(_record(line, width), width)


def with_fields(rows: DataFrame, width: int) -> DataFrame:
    """``rows`` with the fields of ``line`` (see :func:`split_fields`) as ``__fields``.

    The parsed record is a column first, so a line is parsed once however often
    its fields are used.
    """
    parsed = rows.withColumn("__record", _record("line", width))
    return parsed.withColumn("__fields", _fields(F.col("__record"), width)).drop("__record")


def amount_ok(text: Column) -> Column:
    """True when the text is NULL or a plain decimal number or ``NaN``."""
    return text.isNull() | text.rlike(DECIMAL_PATTERN) | (text == F.lit(NAN_TEXT))


def parse_amount(text: Column) -> Column:
    return F.when(text.rlike(DECIMAL_PATTERN) | (text == F.lit(NAN_TEXT)), text.cast("double"))


def parse_utc_time(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` read as UTC; NULL unless it is a real calendar time."""
    return F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit(TIME_PATTERN + " Z"))


def time_ok(text: Column) -> Column:
    return text.isNull() | parse_utc_time(text).isNotNull()


def conform(fields: Column, names: Sequence[str], numeric: Sequence[str] = ("order_amount",),
            times: Sequence[str] = ("order_date",)) -> tuple[dict[str, Column], Column]:
    """Typed values of positional ``fields`` and the names of fields that failed.

    Returns ``({name: value}, type_errors)``; a failed field's value is NULL
    and the error list follows schema order.
    """
    values: dict[str, Column] = {}
    errors = []
    for i, name in enumerate(names):
        text = fields[i]
        if name in numeric:
            values[name] = parse_amount(text)
            errors.append(F.when(~amount_ok(text), F.lit(name)))
        elif name in times:
            values[name] = parse_utc_time(text)
            errors.append(F.when(~time_ok(text), F.lit(name)))
        else:
            values[name] = text
    type_errors = F.filter(F.array(*errors), lambda x: x.isNotNull()) if errors else F.array().cast("array<string>")
    return values, type_errors
