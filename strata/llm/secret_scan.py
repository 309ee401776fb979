"""Secret scan: known forms of credentials, and strings that look random.

Three patterns find assignments, access keys and hexadecimal keys. For other
candidate strings, a window slides over the string and its Shannon entropy is
kept up to date from the counts of the characters that enter and leave.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

from strata.llm.tables import read_table


class Form(NamedTuple):
    """Matches of ``pattern`` whose last group, or else the whole, has ``least`` characters."""

    kind: str
    pattern: re.Pattern
    least: int


FORMS = (
    Form(
        "assign",
        re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE),
        6,
    ),
    Form("access", re.compile(r"AKIA[A-Z0-9]+"), 20),
    Form("hex", re.compile(r"[0-9a-f]+"), 24),
)
KINDS = (*(form.kind for form in FORMS), "entropy")


class CharacterClass(NamedTuple):
    """Strings of ``characters`` with all the ``needed`` kinds are secrets from ``bits`` per character on."""

    characters: re.Pattern
    needed: tuple[re.Pattern, ...]
    bits: float


DIGIT, LOWER, UPPER, LETTER = (re.compile(p) for p in ("[0-9]", "[a-z]", "[A-Z]", "[A-Za-z]"))
#: The first class whose characters make up the string decides.
CLASSES = (
    CharacterClass(re.compile(r"[0-9A-Fa-f]+"), (DIGIT, LETTER), 3.0),
    CharacterClass(re.compile(r"[A-Za-z0-9+/=_-]+"), (DIGIT, LOWER, UPPER), 3.8),
)
WINDOW = 20
CANDIDATE = re.compile(r"[A-Za-z0-9+/=_-]{%d,}" % WINDOW)
#: Random-looking strings that are no secrets.
ALLOWED = (
    re.compile(r"[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}"),  # UUIDs
    re.compile(r"(?i).*(example|sample|dummy|placeholder|redacted).*"),
    re.compile(r"(?i)(sha(1|256|384|512)|md5)-.*"),  # digests of published files
)
#: A web address or connection string from its colon on: the password, the host and path, and the query.
ADDRESS = re.compile(
    r"""://(?:[^\s"'`<>()\[\]{},\\/?#@:]*:(?!\d+[/?#])(?P<key>[^\s"'`<>()\[\]{},\\@]*)@)?"""
    r"""(?P<path>[^\s"'`<>()\[\]{},\\?#]*)(?P<query>[^\s"'`<>()\[\]{},\\]*)"""
)
#: Candidates by part of an address: slashes separate those of a path, and equals signs stand only at their end.
PARTS = {
    "key": CANDIDATE,
    "path": re.compile(r"[A-Za-z0-9+_-]{%d,}=*" % WINDOW),
    "query": re.compile(r"[A-Za-z0-9+/_-]{%d,}=*" % WINDOW),
}
#: Titles and paths in addresses: words and numbers with separators between them.
TITLE = re.compile(r"[-_/+]*(?:[A-Z]?[a-z]+|[0-9]+)(?:[-_/+]+(?:[A-Z]?[a-z]+|[0-9]+))+[-_/+]*")
#: Contribution of a character to the entropy of a window, by its count there.
_TERM = [0.0, *(n * math.log2(n) for n in range(1, WINDOW + 1))]


def highest_entropy(text: str) -> float:
    """The largest Shannon entropy, in bits per character, of any window of ``text``."""
    counts, total, least = Counter(), 0.0, math.inf
    for i, new in enumerate(text):
        total += _TERM[counts[new] + 1] - _TERM[counts[new]]
        counts[new] += 1
        if i >= WINDOW:
            old = text[i - WINDOW]
            total += _TERM[counts[old] - 1] - _TERM[counts[old]]
            counts[old] -= 1
        if i >= WINDOW - 1:
            least = min(least, total)
    return 0.0 if least is math.inf else math.log2(WINDOW) - least / WINDOW


def _looks_random(text: str) -> bool:
    kind = next(c for c in CLASSES if c.characters.fullmatch(text))
    if not all(pattern.search(text) for pattern in kind.needed) or any(p.fullmatch(text) for p in ALLOWED):
        return False
    return highest_entropy(text) >= kind.bits


def _candidates(text: str) -> Iterator[re.Match]:
    """Strings that are long enough to be judged by their entropy; in addresses, each part is one of its own."""
    at = 0
    for address in ADDRESS.finditer(text):
        yield from CANDIDATE.finditer(text, at, address.start())
        for part, pattern in PARTS.items():
            if address[part]:
                yield from (m for m in pattern.finditer(text, *address.span(part)) if part == "key" or not TITLE.fullmatch(m[0]))
        at = address.end()
    yield from CANDIDATE.finditer(text, at)


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of every secret, in code points, by start and then kind.

    Matches of one kind do not overlap. Random-looking strings count only
    where no other kind has matched. In web addresses, titles made of words and
    numbers do not count.
    """
    spans = [
        (kind, m.start(), m.end())
        for kind, pattern, least in FORMS
        for m in pattern.finditer(text)
        if m.end() - m.start(pattern.groups) >= least
    ]
    taken, at = sorted((start, end) for _, start, end in spans), 0
    reach = list(accumulate((end for _, end in taken), max))
    found = []
    for match in _candidates(text):
        # Candidates come in order, so spans that end before one are behind all later ones too.
        while at < len(taken) and reach[at] <= match.start():
            at += 1
        free = at == len(taken) or taken[at][0] >= match.end()
        if free and DIGIT.search(match[0]) and _looks_random(match[0]):
            found.append(("entropy", *match.span()))
    spans += found
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def redact(text: str, mark: str = "[REDACTED]") -> str:
    """``text`` with each secret, or run of overlapping ones, replaced by ``mark``."""
    parts, at = [], 0
    for _, start, end in find_secrets(text):
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join([*parts, text[at:]])


SPANS = ArrayType(StructType().add("kind", StringType()).add("start", IntegerType()).add("end", IntegerType()))


@F.arrow_udf(SPANS)
def secret_spans(texts: pa.Array) -> pa.Array:
    """The spans of :func:`find_secrets`; an empty list for a null text."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    return pa.array([[dict(zip(("kind", "start", "end"), s)) for s in find_secrets(t.as_py() or "")] for t in texts], kind)


@F.arrow_udf(StringType())
def without_secrets(texts: pa.Array) -> pa.Array:
    """The texts after :func:`redact`; null stays null."""
    return pa.array([None if (t := text.as_py()) is None else redact(t) for text in texts], pa.string())


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def scan_documents(df: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """For every row: id, ``secrets`` (spans), their number per pattern and the list as text.

    ``base_sha256`` is the digest of the list without random-looking strings. A
    null or empty text has no secrets. Repeated rows and null ids are returned
    as they are; other columns are ignored. Nothing is shuffled.
    """
    found = df.select(df[id_column].alias("id"), secret_spans(df[text_column].cast("string")).alias("secrets"))
    spans = F.col("secrets")
    kinds = F.transform(spans, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, form.kind))).cast("long").alias(f"n_{form.kind}") for form in FORMS]
    base = F.filter(spans, lambda s: s["kind"] != "entropy")
    return found.select(
        F.col("id").alias(id_column), *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(spans).alias("spans"), "secrets"
    )


def redact_documents(df: DataFrame, text_column: str = "text", length_column: str = "n_chars") -> DataFrame:
    """``df`` with the secrets in its texts replaced, and the texts' lengths brought up to date.

    All rows and columns stay. A null text stays null and keeps its length;
    ``length_column`` may be missing.
    """
    clean = df.withColumn(text_column, without_secrets(df[text_column].cast("string")))
    if length_column not in df.columns:
        return clean
    length = F.length(text_column).cast(df.schema[length_column].dataType)
    return clean.withColumn(length_column, F.coalesce(length, F.col(length_column)))


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """The secrets in every document."""
    return scan_documents(read_table(spark, base, "documents")).drop("secrets")
