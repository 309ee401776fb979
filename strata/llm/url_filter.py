"""URL filter: listed rules for hosts and paths, and a weighted vocabulary for the rest."""

from __future__ import annotations

import functools
from collections.abc import Sequence
from typing import NamedTuple

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.tables import lower_ascii, read_table


class Rule(NamedTuple):
    """Applies to ``host`` and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)

#: Terms of which one is enough to reject a URL.
STRICT_TERMS = (
    "adult", "casino", "escorts", "gambling", "hentai", "malware", "phishing", "porn", "pornhub", "slots", "spam",
    "viagra", "warez", "xxx",
)
#: Terms that reject a URL when several different ones occur.
SOFT_TERMS = (
    "ads", "bet", "bets", "bonus", "cheap", "click", "crack", "dating", "deal", "deals", "discount", "download",
    "farm", "free", "loan", "loans", "pills", "poker", "prize", "sex", "torrent", "track", "win", "winner",
)
SOFT_HITS = 2


@functools.lru_cache(maxsize=4)
def _automaton(strict: tuple[str, ...], soft: tuple[str, ...]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for term in soft:
        automaton.add_word(term, (term, False))
    for term in strict:
        automaton.add_word(term, (term, True))
    automaton.make_automaton()
    return automaton


def term_hits(url: str, strict: tuple[str, ...], soft: tuple[str, ...]) -> tuple[int, int]:
    """Different strict and soft terms that stand in ``url`` as whole words.

    Letters and digits next to a term make it part of another word.
    """
    found = set()
    for end, (term, is_strict) in _automaton(strict, soft).iter(url):
        before, after = end - len(term), end + 1
        if (before < 0 or not url[before].isalnum()) and (after >= len(url) or not url[after].isalnum()):
            found.add((term, is_strict))
    hits = sum(is_strict for _, is_strict in found)
    return hits, len(found) - hits


def vocabulary_verdict(
    url: Column, strict: Sequence[str] = STRICT_TERMS, soft: Sequence[str] = SOFT_TERMS, soft_hits: int = SOFT_HITS
) -> Column:
    """``block`` for one strict term or ``soft_hits`` different soft ones, else ``allow``."""
    strict, soft = tuple(strict), tuple(soft)
    if not strict and not soft:
        return F.lit("allow")

    @F.pandas_udf("string")
    def verdict(urls: pd.Series) -> pd.Series:
        hits = (term_hits(u, strict, soft) for u in urls)
        return pd.Series(["block" if hard or mild >= soft_hits else "allow" for hard, mild in hits], dtype=object)

    return verdict(lower_ascii(F.coalesce(url, F.lit(""))))


def judge_urls(
    df: DataFrame, id_column: str = "page_id", url_column: str = "url", rules: Sequence[Rule] = RULES
) -> DataFrame:
    """For every row: id, ``host``, ``path``, the ``rule`` that decides, and ``verdict``.

    The host stands between the first ``://`` and the next ``/``, ``?`` or
    ``#``, with A-Z lower-cased; the path goes on to ``?`` or ``#``. Both are
    empty for a null URL or one without ``://``. Of the rules that fit, the
    longest decides. Where none fits, ``rule`` is null and the vocabulary
    decides. Repeated rows and null ids are returned as they are; other
    columns are ignored. Nothing is shuffled.
    """
    url = F.coalesce(df[url_column], F.lit(""))
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    parts = df.select(
        df[id_column].alias("id"),
        lower_ascii(F.regexp_extract(rest, r"^[^/?#]*", 0)).alias("host"),
        F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1).alias("path"),
        url.alias("whole_url"),
    )
    host, path = F.col("host"), F.col("path")
    decided = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path),
            F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda r: -len(r.host + r.path))
    ]
    none = F.lit(None).cast("struct<rule:string,verdict:string>")
    judged = parts.select("*", F.coalesce(*decided, none).alias("by_rule"), vocabulary_verdict(F.col("whole_url")).alias("by_terms"))
    return judged.select(
        F.col("id").alias(id_column),
        "host",
        "path",
        F.col("by_rule.rule").alias("rule"),
        F.coalesce("by_rule.verdict", "by_terms").alias("verdict"),
    )


def page_url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    return judge_urls(read_table(spark, base, "pages"))
