"""Type-2 slowly changing dimension: change detection, merge, delta, replay.

A dimension holds one row per key version, valid on ``[valid_from,
valid_to)``, with ``is_current`` on the open version (``valid_to`` is
9999-12-31). A feed restates some keys on an effective date. Tracked
columns decide whether a restated key changed; untracked columns ride
along. Comparisons are NULL-safe and exact.

Comparing with current versions and closing old ones are plain joins between
the dimension and the day's cleaned feed. Where Spark measures the feed as
small it broadcasts it, and the dimension is only scanned.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.ranking import latest_per_key
from strata.schemas import OPEN_END

KEY = "customer_id"
TRACKED = ("customer_name", "city")
PAYLOAD = ("customer_name", "email", "city", "segment")
NEW, CHANGED, UNCHANGED = "NEW", "CHANGED", "UNCHANGED"


def _date(d) -> Column:
    if isinstance(d, Column):
        return d
    if isinstance(d, str):
        d = _dt.date.fromisoformat(d)
    return F.lit(d)


def midnight_utc(day: Column) -> Column:
    """00:00:00 UTC of a date, independent of the session time zone."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * F.lit(86_400))


def feed_rows(feed: DataFrame, day=None, date_col: str = "feed_date") -> DataFrame:
    """The feed rows of one effective date (all dates when ``day`` is None)."""
    return feed if day is None else feed.where(F.col(date_col) == _date(day))


def clean_feed(
    feed: DataFrame,
    keys: Sequence[str] = (KEY,),
    date_col: str = "feed_date",
    latest_col: str = "extracted_at",
    payload: Sequence[str] = PAYLOAD,
) -> DataFrame:
    """Drop NULL keys and keep the latest extraction per (date, key).

    Remaining ties are broken by the payload columns in ascending order
    (NULL last), so the result is deterministic.
    """
    rows = feed
    for k in keys:
        rows = rows.where(F.col(k).isNotNull())
    order = [F.col(latest_col).desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in payload]
    w = Window.partitionBy(date_col, *keys).orderBy(*order)
    return rows.withColumn("__rn", F.row_number().over(w)).where("__rn = 1").drop("__rn")


def feed_report(feed: DataFrame, keys: Sequence[str] = (KEY,), date_col: str = "feed_date") -> DataFrame:
    """Per feed date: rows with a NULL key, and rows dropped as repeats of a kept key."""
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    per_key = feed.where(~null_key).groupBy(date_col, *keys).agg(F.count(F.lit(1)).alias("__n"))
    repeats = per_key.groupBy(date_col).agg(F.sum(F.col("__n") - 1).alias("repeated_rows"))
    nulls = feed.groupBy(date_col).agg(F.count_if(null_key).alias("null_keys"))
    return nulls.join(repeats, date_col, "left").select(
        date_col, "null_keys", F.coalesce("repeated_rows", F.lit(0)).cast("long").alias("repeated_rows")
    )


def classify_changes(
    dim: DataFrame,
    feed: DataFrame,
    keys: Sequence[str] = (KEY,),
    tracked: Sequence[str] = TRACKED,
    null_safe: bool = True,
) -> DataFrame:
    """Label each feed row NEW, CHANGED or UNCHANGED against the current versions.

    NEW: the key has no current version (keys with only closed versions
    are NEW). UNCHANGED: some current version equals the row in every
    tracked column. Otherwise CHANGED. ``feed`` must hold one row per key.
    ``null_safe=False`` compares with plain equality, so a change to or from
    NULL is missed. Adds ``change_type``.

    The current versions meet the feed in an inner join, so that Spark may
    broadcast the feed when it is small enough and only scan the dimension; the
    per-key result is then attached to the feed, both sides feed-sized.
    """
    fside = feed.select(*keys, *[F.col(c).alias(f"__f_{c}") for c in tracked])
    cur = dim.where(F.col("is_current")).select(*keys, *[F.col(c).alias(f"__cur_{c}") for c in tracked])
    eq = F.lit(True)
    for c in tracked:
        if null_safe:
            eq = eq & F.col(f"__f_{c}").eqNullSafe(F.col(f"__cur_{c}"))
        else:
            eq = eq & F.coalesce(F.col(f"__f_{c}") == F.col(f"__cur_{c}"), F.lit(True))
    matches = cur.join(fside, list(keys), "inner").groupBy(*keys).agg(
        F.max(F.when(eq, 1).otherwise(0)).alias("__eq")
    )
    change = (
        F.when(F.col("__eq").isNull(), F.lit(NEW))
        .when(F.col("__eq") == 1, F.lit(UNCHANGED))
        .otherwise(F.lit(CHANGED))
    )
    return feed.join(matches, list(keys), "left").withColumn("change_type", change).select(*feed.columns, "change_type")


def _rejecting(df: DataFrame, bad: Column, message: str) -> DataFrame:
    """Fail the query when a row meets ``bad``; evaluated as part of the plan."""
    return df.where(F.when(bad, F.raise_error(F.lit(message))).otherwise(F.lit(True)))


def _opened_rows(cls: DataFrame, keys, payload, effective: Column, clock: Column) -> DataFrame:
    return cls.where(F.col("change_type").isin(NEW, CHANGED)).select(
        *keys,
        *payload,
        effective.alias("valid_from"),
        F.lit(_dt.date.fromisoformat(OPEN_END)).alias("valid_to"),
        F.lit(True).alias("is_current"),
        clock.alias("_scd_updated_at"),
    )


def _closing(dim: DataFrame, changed_keys: DataFrame, keys, effective: Column) -> DataFrame:
    """Mark current versions of changed keys; reject a feed dated before one of them."""
    marked = dim.join(changed_keys.withColumn("__chg", F.lit(True)), list(keys), "left")
    closing = F.coalesce(F.col("__chg"), F.lit(False)) & F.col("is_current")
    marked = marked.withColumn("__closing", closing)
    return _rejecting(
        marked,
        F.col("__closing") & (F.col("valid_from") > effective),
        "feed date precedes the start of a current version",
    )


def merge(
    dim: DataFrame,
    feed: DataFrame,
    effective_date,
    clock: Column,
    keys: Sequence[str] = (KEY,),
    tracked: Sequence[str] = TRACKED,
    payload: Sequence[str] = PAYLOAD,
) -> DataFrame:
    """The whole dimension after applying one day's cleaned feed.

    Current versions of CHANGED keys close at the effective date (a version
    that started that same day is replaced instead), NEW and CHANGED keys
    get an open version, and every other stored row is returned as is.
    ``feed`` holds one row per key (see :func:`clean_feed`).
    """
    e = _date(effective_date)
    cls = classify_changes(dim, feed, keys, tracked)
    changed = cls.where(F.col("change_type") == CHANGED).select(*keys)
    marked = _closing(dim, changed, keys, e)
    replaced = F.col("__closing") & (F.col("valid_from") == e)
    kept = marked.where(~replaced).select(
        *keys,
        *[c for c in dim.columns if c not in keys and c not in ("valid_to", "is_current", "_scd_updated_at")],
        F.when(F.col("__closing"), e).otherwise(F.col("valid_to")).alias("valid_to"),
        F.when(F.col("__closing"), F.lit(False)).otherwise(F.col("is_current")).alias("is_current"),
        F.when(F.col("__closing"), clock).otherwise(F.col("_scd_updated_at")).alias("_scd_updated_at"),
    )
    opened = _opened_rows(cls, keys, payload, e, clock)
    return kept.select(*dim.columns).unionByName(opened.select(*dim.columns))


def delta(
    dim: DataFrame,
    feed: DataFrame,
    effective_date,
    clock: Column,
    keys: Sequence[str] = (KEY,),
    tracked: Sequence[str] = TRACKED,
    payload: Sequence[str] = PAYLOAD,
) -> DataFrame:
    """Only the rows one merge writes, with ``change_kind`` ``close`` or ``open``.

    Applied as an upsert keyed on (key, ``valid_from``) it turns the stored
    dimension into the output of :func:`merge`.
    """
    e = _date(effective_date)
    cls = classify_changes(dim, feed, keys, tracked)
    changed = cls.where(F.col("change_type") == CHANGED).select(*keys)
    marked = _closing(dim.where(F.col("is_current")), changed, keys, e)
    closes = marked.where(F.col("__closing") & (F.col("valid_from") != e)).select(
        *[
            e.alias(c) if c == "valid_to"
            else F.lit(False).alias(c) if c == "is_current"
            else clock.alias(c) if c == "_scd_updated_at"
            else F.col(c)
            for c in dim.columns
        ]
    )
    opened = _opened_rows(cls, keys, payload, e, clock).select(*dim.columns)
    return closes.withColumn("change_kind", F.lit("close")).unionByName(opened.withColumn("change_kind", F.lit("open")))


def apply_delta(dim: DataFrame, changes: DataFrame, keys: Sequence[str] = (KEY,)) -> DataFrame:
    """Upsert ``changes`` into the current versions of ``dim``, keyed on (key, ``valid_from``).

    Closed versions stay, also one that began on the same day as a changed one.
    """
    on = [*keys, "valid_from"]
    is_open = F.coalesce("is_current", F.lit(False))
    rest = dim.where(is_open).join(changes.select(*on), on, "left_anti").select(*dim.columns)
    return rest.unionByName(dim.where(~is_open)).unionByName(changes.drop("change_kind").select(*dim.columns))


def as_of(dim: DataFrame, day) -> DataFrame:
    """Versions valid on ``day``: ``valid_from <= day < valid_to``, as stored."""
    d = _date(day)
    return dim.where((F.col("valid_from") <= d) & (F.col("valid_to") > d))


def current(dim: DataFrame) -> DataFrame:
    """The open versions, as stored (legacy keys may have several)."""
    return dim.where(F.col("is_current"))


def integrity(dim: DataFrame, key: str = KEY) -> DataFrame:
    """Per key with a fault: versions, current versions, overlapping pairs,
    empty or inverted intervals and open-end mismatches.

    Overlapping pairs are counted by a sweep over each key's interval
    starts and ends: at each start, the versions still open are the starts
    so far minus the ends so far (an end sorts before a start at the same
    day, as intervals are half-open). No pairs are formed.
    """
    end = F.lit(_dt.date.fromisoformat(OPEN_END))
    good = dim.where(F.col("valid_from") < F.col("valid_to"))
    events = good.select(key, F.col("valid_from").alias("__t"), F.lit(1).alias("__start")).unionByName(
        good.select(key, F.col("valid_to").alias("__t"), F.lit(0).alias("__start"))
    )
    w = Window.partitionBy(key).orderBy("__t", "__start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    starts = F.sum("__start").over(w)
    ends = F.sum(F.lit(1) - F.col("__start")).over(w)
    swept = events.withColumn("__open", starts - F.lit(1) - ends).where(F.col("__start") == 1)
    pairs = swept.groupBy(key).agg(F.sum("__open").alias("overlapping_pairs"))
    stats = dim.groupBy(key).agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_if(F.col("is_current")).alias("current_versions"),
        F.count_if(F.col("valid_from") >= F.col("valid_to")).alias("bad_intervals"),
        F.count_if(F.col("is_current") != (F.col("valid_to") == end)).alias("open_mismatch"),
    )
    out = stats.join(pairs, key, "left").select(
        key,
        "versions",
        "current_versions",
        F.coalesce("overlapping_pairs", F.lit(0)).cast("long").alias("overlapping_pairs"),
        "bad_intervals",
        "open_mismatch",
    )
    return out.where(
        (F.col("current_versions") > 1)
        | (F.col("overlapping_pairs") > 0)
        | (F.col("bad_intervals") > 0)
        | (F.col("open_mismatch") > 0)
    )


def version_history(dim: DataFrame, key: str = KEY, attributes: Sequence[str] = PAYLOAD) -> DataFrame:
    """Each key's versions in order, numbered from 1, with the attributes that changed since the one before.

    ``changed_columns`` is NULL for a key's first version. The result is
    sorted by key and version.
    """
    w = Window.partitionBy(key).orderBy(
        *(F.col(c).asc_nulls_first() for c in ("valid_from", "valid_to", "is_current", *attributes))
    )
    changes = F.array(*(F.when(~F.col(c).eqNullSafe(F.lag(c).over(w)), F.lit(c)) for c in attributes))
    numbered = dim.withColumns({"version_no": F.row_number().over(w).cast("long"), "__changes": changes})
    return numbered.select(
        key,
        "version_no",
        "valid_from",
        "valid_to",
        "is_current",
        *attributes,
        F.when(F.col("version_no") > 1, F.array_compact("__changes")).alias("changed_columns"),
    ).orderBy(key, "version_no")


def repair(dim: DataFrame, key: str = KEY, attributes: Sequence[str] = PAYLOAD) -> DataFrame:
    """The dimension with each day of a key given to one version, so that none overlap.

    A day that several versions cover goes to the one that starts last, then
    ends last, then has the smallest attributes (in order of their names,
    NULL last). Empty intervals are dropped and days without a version stay
    without one. A sound history comes back unchanged.

    Each version meets the stretches between its own key's interval borders,
    so the work follows the length of single histories.
    """
    versions = (
        dim.where(F.col("valid_from") < F.col("valid_to"))
        .groupBy(key, *attributes, "valid_from", "valid_to")
        .agg(F.max("_scd_updated_at").alias("_scd_updated_at"))
    )
    in_order = Window.partitionBy(key).orderBy("__begin")
    borders = versions.select(key, F.explode(F.array("valid_from", "valid_to")).alias("__begin")).distinct()
    stretches = borders.withColumn("__end", F.lead("__begin").over(in_order)).where(F.col("__end").isNotNull())
    v, s = versions.alias("v"), stretches.alias("s")
    covering = (
        (F.col(f"s.{key}") == F.col(f"v.{key}"))
        & (F.col("v.valid_from") <= F.col("s.__begin"))
        & (F.col("s.__begin") < F.col("v.valid_to"))
    )
    owners = latest_per_key(
        s.join(v, covering).select("v.*", "s.__begin", "s.__end"),
        [key, "__begin"],
        [F.col("valid_from").desc(), F.col("valid_to").desc(), *(F.col(c).asc_nulls_last() for c in sorted(attributes))],
    )
    version = F.struct("valid_from", "valid_to", *attributes)
    goes_on = version.eqNullSafe(F.lag(version).over(in_order)) & (F.col("__begin") == F.lag("__end").over(in_order))
    starts = owners.withColumn("__starts", F.when(goes_on, 0).otherwise(1))
    runs = starts.withColumn("__run", F.sum("__starts").over(in_order))
    return (
        runs.groupBy(key, *attributes, "_scd_updated_at", "__run")
        .agg(F.min("__begin").alias("valid_from"), F.max("__end").alias("valid_to"))
        .withColumn("is_current", F.col("valid_to") == F.lit(_dt.date.fromisoformat(OPEN_END)))
        .select(*dim.columns)
    )


def duplicate_keys(feed: DataFrame, keys: Sequence[str] = (KEY,), date_col: str = "feed_date",
                   payload: Sequence[str] = PAYLOAD, latest_col: str = "extracted_at") -> DataFrame:
    """Keys sent more than once on one date: copies, distinct versions, latest extraction."""
    rows = feed
    for k in keys:
        rows = rows.where(F.col(k).isNotNull())
    return (
        rows.groupBy(date_col, *keys)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct(F.struct(*[F.col(c) for c in payload])).alias("versions"),
            F.max(latest_col).alias("latest_extracted_at"),
        )
        .where(F.col("copies") > 1)
    )


def _replay_lifecycle(
    dim: DataFrame,
    feed: DataFrame,
    keys: Sequence[str],
    tracked: Sequence[str],
    payload: Sequence[str],
    date_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Every version the replay ever holds, with the dates that change it.

    Returns (lifecycle, classification). A lifecycle row carries the
    dimension columns in their open state plus ``__appears`` (date the
    version is opened, NULL for stored rows), ``__closed_on`` (date it is
    closed) and ``__gone`` (date a same-day reopening replaces it).

    Before a key's first opening event its feed rows compare with the
    stored current versions; after it, each row compares with the key's
    previous row, which is what the current version then holds.
    """
    ev = clean_feed(feed, keys, date_col, payload=payload)
    cur = dim.where(F.col("is_current")).select(
        *keys, *[F.col(c).alias(f"__cur_{c}") for c in tracked], F.col("valid_from").alias("__cur_from")
    )
    eq_cur = F.lit(True)
    for c in tracked:
        eq_cur = eq_cur & F.col(c).eqNullSafe(F.col(f"__cur_{c}"))
    j = ev.join(cur, list(keys), "left")
    fcols = [c for c in ev.columns if c not in keys and c != date_col]
    per_event = j.groupBy(*keys, date_col).agg(
        *[F.first(c).alias(c) for c in fcols],
        F.count("__cur_from").alias("__n_cur"),
        F.max(F.when(F.col("__cur_from").isNotNull() & eq_cur, 1).otherwise(0)).alias("__eq_cur"),
    )
    vs_cur = (
        F.when(F.col("__n_cur") == 0, F.lit(NEW))
        .when(F.col("__eq_cur") == 1, F.lit(UNCHANGED))
        .otherwise(F.lit(CHANGED))
    )
    w_key = Window.partitionBy(*keys)
    w_ord = Window.partitionBy(*keys).orderBy(date_col)
    per_event = per_event.withColumn("__vs_cur", vs_cur)
    first_open = F.min(F.when(F.col("__vs_cur") != UNCHANGED, F.col(date_col))).over(w_key)
    same_prev = F.lit(True)
    for c in tracked:
        same_prev = same_prev & F.col(c).eqNullSafe(F.lag(c).over(w_ord))
    d = F.col(date_col)
    classified = per_event.withColumn("__first_open", first_open).withColumn(
        "change_type",
        F.when(F.col("__first_open").isNull() | (d < F.col("__first_open")), F.lit(UNCHANGED))
        .when(d == F.col("__first_open"), F.col("__vs_cur"))
        .when(same_prev, F.lit(UNCHANGED))
        .otherwise(F.lit(CHANGED)),
    )
    opens = classified.where(F.col("change_type") != UNCHANGED)
    next_open = F.lead(date_col).over(Window.partitionBy(*keys).orderBy(date_col))
    opened = opens.select(
        *keys,
        *payload,
        d.alias("valid_from"),
        F.lit(_dt.date.fromisoformat(OPEN_END)).alias("valid_to"),
        F.lit(True).alias("is_current"),
        midnight_utc(d).alias("_scd_updated_at"),
        d.alias("__appears"),
        next_open.alias("__closed_on"),
        F.lit(None).cast("date").alias("__gone"),
    )
    first = classified.groupBy(*keys).agg(F.min("__first_open").alias("__close_on")).where(F.col("__close_on").isNotNull())
    marked = dim.join(first, list(keys), "left")
    closing = F.col("__close_on").isNotNull() & F.col("is_current")
    marked = _rejecting(
        marked, closing & (F.col("valid_from") > F.col("__close_on")), "feed date precedes the start of a current version"
    )
    replaced = closing & (F.col("valid_from") == F.col("__close_on"))
    stored = marked.select(
        *dim.columns,
        F.lit(None).cast("date").alias("__appears"),
        F.when(closing & ~replaced, F.col("__close_on")).alias("__closed_on"),
        F.when(replaced, F.col("__close_on")).alias("__gone"),
    )
    lifecycle = stored.unionByName(opened.select(*dim.columns, "__appears", "__closed_on", "__gone"))
    return lifecycle, classified.select(*keys, date_col, "change_type")


def _as_of_step(lifecycle: DataFrame, columns: Sequence[str], closed: Column) -> DataFrame:
    """Lifecycle rows projected to their closed or open state by ``closed``."""
    c_on = F.col("__closed_on")
    out = []
    for c in columns:
        if c == "valid_to":
            out.append(F.when(closed, c_on).otherwise(F.col(c)).alias(c))
        elif c == "is_current":
            out.append(F.when(closed, F.lit(False)).otherwise(F.col(c)).alias(c))
        elif c == "_scd_updated_at":
            out.append(F.when(closed, midnight_utc(c_on)).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return lifecycle.select(*out)


def replay_history(
    dim: DataFrame,
    feed: DataFrame,
    keys: Sequence[str] = (KEY,),
    tracked: Sequence[str] = TRACKED,
    payload: Sequence[str] = PAYLOAD,
    date_col: str = "feed_date",
) -> tuple[DataFrame, DataFrame]:
    """Apply every feed date in order in a single pass; returns
    (final dimension, per-row classification).

    Equal to merging date after date with clock = the date at 00:00 UTC,
    but computed for all dates at once with windows over each key's
    events, so the number of Spark jobs does not grow with the number of
    dates.
    """
    lifecycle, classified = _replay_lifecycle(dim, feed, keys, tracked, payload, date_col)
    final = _as_of_step(lifecycle.where(F.col("__gone").isNull()), dim.columns, F.col("__closed_on").isNotNull())
    return final, classified


def replay_versions(
    dim: DataFrame,
    feed: DataFrame,
    dates: Sequence[_dt.date],
    keys: Sequence[str] = (KEY,),
    tracked: Sequence[str] = TRACKED,
    payload: Sequence[str] = PAYLOAD,
    date_col: str = "feed_date",
    version_col: str = "applied_date",
) -> DataFrame:
    """The dimension as it stands after each of ``dates``, one copy per date
    tagged with ``version_col``, from one pass over the feed.

    ``dates`` must cover the feed's dates (a date with no usable rows gives
    a copy equal to the one before it). Each lifecycle row is copied into
    the versions it belongs to, closed in those on or after its closing
    date.
    """
    lifecycle = replay_lifecycle(dim, feed, keys, tracked, payload, date_col)
    spread = lifecycle.withColumn(version_col, F.explode(F.array(*[F.lit(x) for x in sorted(dates)])))
    return version_on(spread, F.col(version_col))


def replay_lifecycle(
    dim: DataFrame,
    feed: DataFrame,
    keys: Sequence[str] = (KEY,),
    tracked: Sequence[str] = TRACKED,
    payload: Sequence[str] = PAYLOAD,
    date_col: str = "feed_date",
) -> DataFrame:
    """Every row that a version of the replayed dimension ever holds, once; see :func:`version_on`."""
    return _replay_lifecycle(dim, feed, keys, tracked, payload, date_col)[0]


def version_on(lifecycle: DataFrame, day) -> DataFrame:
    """The dimension after the feed date ``day``, from the rows of :func:`replay_lifecycle`."""
    v = _date(day)
    live = lifecycle.where(
        (F.col("__appears").isNull() | (F.col("__appears") <= v)) & (F.col("__gone").isNull() | (v < F.col("__gone")))
    )
    closed = F.col("__closed_on").isNotNull() & (F.col("__closed_on") <= v)
    return _as_of_step(live, [c for c in lifecycle.columns if c not in ("__appears", "__closed_on", "__gone")], closed)


def attribute_on_day(
    per_day: DataFrame, dim: DataFrame, attribute: str, key: str = KEY, day: str = "day"
) -> DataFrame:
    """Attach the dimension ``attribute`` valid on each row's ``day``.

    ``per_day`` should hold few rows per (key, day), for example orders
    summed per customer and day, so a hot key spreads over its days. Among
    several valid versions the latest ``valid_from`` wins, then the latest
    ``valid_to``, then the smallest value (NULL last); no version (or a
    NULL day) gives NULL.
    """
    p = per_day.alias("p")
    d = dim.select(key, "valid_from", "valid_to", F.col(attribute).alias("__attr")).alias("d")
    matched = p.join(
        d,
        (F.col(f"p.{key}") == F.col(f"d.{key}")) & (F.col("d.valid_from") <= F.col(f"p.{day}")) & (F.col(f"p.{day}") < F.col("d.valid_to")),
        "left",
    ).select("p.*", "d.valid_from", "d.valid_to", "d.__attr")
    order = [F.col("valid_from").desc_nulls_last(), F.col("valid_to").desc_nulls_last(), F.col("__attr").asc_nulls_last()]
    chosen = latest_per_key(matched, [key, day], order)
    return chosen.drop("valid_from", "valid_to").withColumnRenamed("__attr", attribute)


def change_counts(feed: DataFrame, classified: DataFrame, keys: Sequence[str] = (KEY,), date_col: str = "feed_date") -> DataFrame:
    """Per feed date: NEW, CHANGED and UNCHANGED keys, NULL-key rows and repeated rows."""
    t = F.col("change_type")
    counts = classified.groupBy(date_col).agg(
        F.count_if(t == NEW).alias("new_rows"),
        F.count_if(t == CHANGED).alias("changed_rows"),
        F.count_if(t == UNCHANGED).alias("unchanged_rows"),
    )
    report = feed_report(feed, keys, date_col)
    return report.join(counts, date_col, "left").select(
        date_col,
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("new_rows", "changed_rows", "unchanged_rows")],
        F.col("null_keys").cast("long"),
        F.col("repeated_rows").cast("long"),
    )
