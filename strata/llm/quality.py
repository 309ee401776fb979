"""Quality rules as a short-circuit cascade.

Each rule's cost and the share of rows it rejects are measured on a sample. The
rules then run in order of rejection per second, and a row that one of them
rejects does not reach the next. The order changes the cost, never the verdict.
Everything is built from Spark's own functions.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.tables import read_table

BLANKS = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
WINDOW_WORDS = 5
#: Rows, on average, of the sample that the order of the rules is measured on.
SAMPLE_ROWS = 1000

Rule = Callable[[Column, Column], Column]


def words_of(text: Column) -> Column:
    """The words of a text: what stands between ASCII white space."""
    return F.array_remove(F.split(text, BLANKS), "")


def symbols(text: Column) -> Column:
    return F.regexp_count(text, F.lit(SYMBOLS)).cast("long")


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, although lambdas in ``use`` refer to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def duplicate_lines(text: Column) -> Column:
    """Lines with a word that are equal to an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return _bound(lines, lambda kept: (F.size(kept) - F.size(F.array_distinct(kept))).cast("long"))


def repeated_words(words: Column) -> Column:
    """Words within windows of five words that occur at least twice, the first time included.

    Windows are compared by a 64-bit hash of hashes.
    """

    def covered(starts: Column) -> Column:
        gaps = F.transform(starts, lambda start, i: F.least(F.coalesce(F.get(starts, i + 1) - start, F.lit(WINDOW_WORDS)), F.lit(WINDOW_WORDS)))
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

    def repeated(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda window, i: F.struct(window.alias("window"), i.alias("start"))))

        def among_equals(places: Column) -> Column:
            again = F.filter(
                places,
                lambda place, i: (F.get(places, i - 1)["window"] == place["window"]) | (F.get(places, i + 1)["window"] == place["window"]),
            )
            return _bound(F.sort_array(F.transform(again, lambda place: place["start"])), covered)

        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(_bound(placed, among_equals))

    def windows(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(hashes) - WINDOW_WORDS)
        return F.transform(starts, lambda i: F.xxhash64(*(F.get(hashes, i + k) for k in range(WINDOW_WORDS))))

    hashed = F.transform(words, lambda word: F.xxhash64(word))
    return F.when(F.size(words) <= WINDOW_WORDS, 0).otherwise(_bound(_bound(hashed, windows), repeated)).cast("long")


#: Base rules: too few words, and more than a fifth of the words in repeated passages.
BASE_RULES: dict[str, Rule] = {
    "few_words": lambda text, words: F.size(words) < 10,
    "repetition": lambda text, words: 100 * repeated_words(words) > 20 * F.size(words),
}
#: Rules for what is hardly prose, with wide margins so that ordinary texts pass.
FORM_RULES: dict[str, Rule] = {
    "symbols": lambda text, words: symbols(text) * 4 > F.size(words),
    "long_words": lambda text, words: F.length(text) > 25 * F.size(words),
    "capitals": lambda text, words: 2 * F.length(F.regexp_replace(text, r"[^\p{Lu}]+", "")) > F.length(text),
    "duplicate_lines": lambda text, words: 3 * duplicate_lines(text) > F.size(F.split(text, "\n")) + 3,
}


def cheapest_first(sample: DataFrame, rules: Mapping[str, Rule]) -> list[str]:
    """Names of the rules, by rows rejected per second on ``sample`` (columns ``text`` and ``words``)."""

    def seconds_and_hits(rule: Column) -> tuple[float, int]:
        began = time.perf_counter()
        hits = sample.agg(F.count_if(rule)).first()[0]
        return time.perf_counter() - began, hits

    text, words = F.col("text"), F.col("words")
    idle = min(seconds_and_hits(F.size(words) < 0)[0] for _ in range(2))
    worth = {}
    for name, rule in rules.items():
        seconds, hits = seconds_and_hits(rule(text, words))
        worth[name] = hits / max(seconds - idle, 1e-3)
    return sorted(rules, key=lambda name: -worth[name])


def ordered_rules(df: DataFrame, text_column: str, rules: Mapping[str, Rule]) -> list[str]:
    """The cascade's order for ``df``, measured on a random sample of its rows."""
    rows = df.select(F.coalesce(df[text_column].cast("string"), F.lit("")).alias("text"))
    share = min(1.0, SAMPLE_ROWS / max(1, rows.count()))
    sample = rows.sample(share, seed=7).select("text", words_of(F.col("text")).alias("words")).persist()
    try:
        return cheapest_first(sample, rules)
    finally:
        sample.unpersist()


def first_failure(text: Column, words: Column, rules: Mapping[str, Rule], order: Sequence[str]) -> Column:
    """The first rule in ``order`` that rejects the row, or null. Later rules are not computed."""
    cascade = F
    for name in order:
        cascade = cascade.when(rules[name](text, words), F.lit(name))
    return cascade.otherwise(F.lit(None)) if order else F.lit(None).cast("string")


def keep_quality(df: DataFrame, text_column: str = "text", rules: Mapping[str, Rule] | None = None) -> DataFrame:
    """The rows of ``df`` that no rule rejects, with all columns unchanged.

    A null text counts as empty and is rejected for its few words. Repeated
    rows are judged alike; an empty table stays empty.
    """
    rules = {**BASE_RULES, **FORM_RULES} if rules is None else rules
    order = ordered_rules(df, text_column, rules)
    text = F.coalesce(F.col("row")[text_column].cast("string"), F.lit(""))
    rows = df.select(F.struct(*(df[c] for c in df.columns)).alias("row"))
    split = rows.select("row", text.alias("text"), words_of(text).alias("words"))
    return split.where(first_failure(F.col("text"), F.col("words"), rules, order).isNull()).select("row.*")


def measure_quality(df: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """For every row: id, the measures behind the rules, ``base_failed`` and ``kept``.

    Measures: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and
    ``n_repeat_words``. ``kept`` is false if a base rule or a rule of form
    rejects the row. A null or empty text has no words and is not kept. Null
    ids and repeated rows are returned as they are; other columns are ignored.
    """
    order = ordered_rules(df, text_column, FORM_RULES)
    rows = df.select(df[id_column].alias("id"), F.coalesce(df[text_column].cast("string"), F.lit("")).alias("text"))
    words = F.col("words")
    measured = rows.select("id", "text", words_of(F.col("text")).alias("words")).select(
        "id",
        "text",
        "words",
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        symbols(F.col("text")).alias("n_symbols"),
        duplicate_lines(F.col("text")).alias("n_dup_lines"),
        repeated_words(words).alias("n_repeat_words"),
    )
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    verdict = F.when(failed, False).otherwise(first_failure(F.col("text"), words, FORM_RULES, order).isNull())
    return measured.select(
        F.col("id").alias(id_column), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), verdict.alias("kept"),
    )


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return measure_quality(read_table(spark, base, "documents"))
