"""Scalar column helpers.

All of them are compositions of Spark built-ins, so they stay inside
whole-stage code generation and never call back into Python.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    midnight = micros - F.pmod(micros, F.lit(MICROS_PER_DAY))
    return F.date_from_unix_date(F.call_function("div", midnight, F.lit(MICROS_PER_DAY)).cast("int"))


def timestamp_utc(value: str | _dt.datetime) -> Column:
    """A timestamp literal for a UTC wall-clock time such as ``2025-07-07 00:00:00``."""
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    epoch = _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)
    micros = (value - epoch) // _dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))


def trim_spaces(c: str | Column) -> Column:
    """Remove U+0020 spaces from both ends; tabs and other blanks stay."""
    return F.trim(_col(c))


def is_blank(c: str | Column) -> Column:
    """True when the value is NULL or empty once spaces are trimmed."""
    t = trim_spaces(c)
    return t.isNull() | (t == F.lit(""))


def normalize_code(c: str | Column) -> Column:
    """Trim spaces and upper-case a categorical code; NULL stays NULL."""
    return F.upper(trim_spaces(c))


def is_positive_finite(c: str | Column) -> Column:
    """True only for a positive, finite number; NULL, NaN and infinities give false."""
    x = _col(c)
    ok = (x > F.lit(0.0)) & ~F.isnan(x) & (x != F.lit(float("inf")))
    return F.coalesce(ok, F.lit(False))


def cents(c: str | Column) -> Column:
    """Money as whole cents, in a decimal without fraction. NaN, infinity and NULL give NULL.

    Amounts are two-decimal values stored as doubles; summing them as
    whole numbers keeps totals exact and makes rounding deterministic. A finite
    amount of 1e35 or more, which no total could hold, fails the query.
    """
    amount = _col(c)
    finite = F.abs(amount) < F.lit(float("inf"))
    huge = F.raise_error(F.lit("an amount is too large to be summed exactly")).cast("decimal(38,0)")
    whole = F.round(amount * F.lit(100.0)).try_cast("decimal(38,0)")
    return F.when(finite & (F.abs(amount) >= F.lit(1e35)), huge).when(finite, whole)


def money_from_cents(c: str | Column) -> Column:
    """Whole cents back to a double amount."""
    return _col(c).cast("double") / F.lit(100.0)


def half_up_mean_cents(total_cents: str | Column, n: str | Column) -> Column:
    """Mean in whole cents, rounded half-up, for a non-negative total."""
    numerator = F.lit(2) * _col(total_cents) + _col(n)
    denominator = F.lit(2) * _col(n)
    exact_multiple = numerator - F.pmod(numerator, denominator)
    return (exact_multiple / denominator).cast("decimal(38,0)")
