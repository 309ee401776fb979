"""Per-group top-1: latest row per key and most frequent value per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__rank"


def latest_order(
    time_col: str = "order_date",
    load_col: str = "_ingestion_timestamp",
    amount_col: str = "order_amount",
    tie_break: Sequence[str] = (),
) -> list[Column]:
    """Ordering that puts an order's latest state first.

    Latest order time (NULL last), then latest load time, then the larger
    amount (NaN sorts above every number, NULL last). ``tie_break`` columns
    follow in ascending order, NULL last, so the choice is deterministic.
    """
    order = [
        F.col(time_col).desc_nulls_last(),
        F.col(load_col).desc_nulls_last(),
        F.col(amount_col).desc_nulls_last(),
    ]
    order += [F.col(c).asc_nulls_last() for c in tie_break]
    return order


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    ties: str = "first",
) -> DataFrame:
    """Keep the first row per key under ``order_by``.

    ``ties='first'`` keeps exactly one row per key; ``ties='all'`` keeps
    every row tied with the first one. The rank filter is planned as a
    ``WindowGroupLimit``, so each map task drops losers before the shuffle.
    """
    if ties not in ("first", "all"):
        raise ValueError("ties must be 'first' or 'all'")
    w = Window.partitionBy(*keys).orderBy(*order_by)
    fn = F.row_number() if ties == "first" else F.rank()
    return df.withColumn(_RANK, fn.over(w)).where(F.col(_RANK) == 1).drop(_RANK)


def most_frequent(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    ties: str = "first",
    count_col: str = "n",
) -> DataFrame:
    """Most frequent ``value`` per key; NULL is a value that can win.

    With ``ties='first'`` the smallest value wins a tie (NULL last); with
    ``ties='all'`` every tied value gets its own row. The counting is a
    partial aggregation, so a hot key is combined map-side.
    """
    counts = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias(count_col))
    if ties == "first":
        return latest_per_key(counts, keys, [F.col(count_col).desc(), F.col(value).asc_nulls_last()])
    return latest_per_key(counts, keys, [F.col(count_col).desc()], ties="all")


def latest_key(
    time_col: str = "order_date",
    load_col: str = "_ingestion_timestamp",
    amount_col: str = "order_amount",
    tie_break: Sequence[str] = (),
) -> Column:
    """The ordering of :func:`latest_order` as one struct whose *minimum* is
    the latest row.

    ``min(struct(latest_key(), row))`` is an ordinary aggregate, so it also
    works where windows do not, such as streaming aggregations, and it
    merges map-side.
    """
    big = F.lit(9_223_372_036_854_775_807)
    a = F.col(amount_col)
    parts = [
        F.coalesce(-F.unix_micros(F.col(time_col)), big),
        F.coalesce(-F.unix_micros(F.col(load_col)), big),
        a.isNull(),
        ~F.coalesce(F.isnan(a), F.lit(False)),
        F.when(~F.isnan(a), -a),
    ]
    for c in tie_break:
        parts += [F.col(c).isNull(), F.col(c)]
    return F.struct(*[p.alias(f"k{i}") for i, p in enumerate(parts)])
