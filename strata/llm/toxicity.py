"""Toxicity scores from two Kneser-Ney language models.

One model learns from texts labelled toxic, the other from ordinary ones. Each
gives a word its discounted share of the class's texts. What the discounts free
goes to the Kneser-Ney backoff, which both classes share: how many different
words a word follows. Words that few texts of a class hold are discounted
whole, so a rare expression says nothing either way. A text's score compares
the two log-likelihoods, each per word: over the whole text, and over the most
telling short passage, so that a single insult in a long text is seen.

The counts cover every labelled text and every word, in a table that grows with
the corpus. Scoring tasks hold the ratios of its most common words. The others
are looked up by a join: a text sends its distinct rare words, and the passages
they stand in wait for the answer.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StructType

from strata.llm.tables import read_table, stored

#: Words, at most, whose ratios every scoring task holds.
COMMON_WORDS = 1 << 20
#: Ids are hashed into so many slots to find most texts that have a label.
LABEL_SLOTS = 1 << 20
#: The key before the first word of a text.
HEAD = 0
#: Discounts of a class count of one, two, and three or more. They are larger than counts of counts
#: would give, since copies of a text raise the counts of all its words together.
DISCOUNTS = (0.9, 1.6, 2.2)
#: Words of a passage.
PASSAGE = 2
#: Labelled rows, at most, on which the two likelihoods are turned into a probability.
CALIBRATION_ROWS = 20_000
THRESHOLD = 0.3
WORD = re.compile(r"\w+")


@functools.lru_cache(maxsize=500_000)
def _key(word: str) -> int:
    return xxhash.xxh64_intdigest(word.encode("utf-8", "replace")) - (1 << 63)


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all texts' words in a row, each text led by HEAD, and each text's length."""
    keys, sizes = [], []
    for text in texts:
        found = WORD.findall((text.as_py() or "").lower())
        keys.append(HEAD)
        keys.extend(map(_key, found))
        sizes.append(len(found) + 1)
    return np.array(keys, np.int64), np.array(sizes, np.int64)


def count_words(texts: DataFrame) -> DataFrame:
    """What both models learn from ``texts`` (columns ``text`` and ``toxic``, 0 or 1), a row per ``word``.

    ``ordinary`` and ``toxic`` are the texts of each class with the word, ``lefts``
    the different words before it.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            keys, sizes = _words(batch.column(0))
            known, word = np.unique(keys, return_inverse=True)
            text = np.repeat(np.arange(len(sizes)), sizes)
            toxic = batch.column(1).to_numpy(zero_copy_only=False)[text]
            new = np.zeros(len(keys), bool)
            new[np.unique(text * len(known) + word, return_index=True)[1]] = True
            inside = np.ones(len(keys), bool)
            inside[np.cumsum(sizes) - sizes] = False
            at = np.flatnonzero(inside)
            pairs, which = np.unique(word[at - 1] * len(known) + word[at], return_inverse=True)
            counts = [np.bincount(which, new[at] & (toxic[at] == kind), len(pairs)).astype(np.int64) for kind in (0, 1)]
            columns = [known[pairs % len(known)], known[pairs // len(known)], *counts]
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], names=["word", "left", "ordinary", "toxic"])

    sums = [F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic")]
    pairs = texts.mapInArrow(count, "word long, left long, ordinary long, toxic long").groupBy("word", "left").agg(*sums)
    return pairs.groupBy("word").agg(*sums, F.count(F.lit(1)).alias("lefts"))


def _kept(count: Column) -> Column:
    """What the discount leaves of a word's ``count`` of texts."""
    one, two, more = DISCOUNTS
    return F.when(count <= 0, 0.0).when(count == 1, 1 - one).when(count == 2, 2 - two).otherwise(count - more)


def word_ratios(words: DataFrame) -> tuple[DataFrame, float]:
    """``words`` with ``ratios``, and the ratio of a word that is not among them.

    A ratio is the log of a word's toxic over its ordinary likelihood. The first
    one is for new texts. The others are for ordinary and toxic texts that the
    models have learnt from: that text is taken off the word's counts, so that it is
    judged as if it were new.
    """
    classes = ("ordinary", "toxic")
    sums = [F.sum(c).alias(c) for c in (*classes, "lefts")] + [F.sum(F.col(c) - _kept(F.col(c))).alias(f"freed_{c}") for c in classes]
    sums = words.agg(*sums, F.count(F.lit(1)).alias("words")).first()
    total = {c: float(sums[c] or 1) for c in classes}
    freed = {c: sums[f"freed_{c}"] / total[c] if sums[c] else 1.0 for c in classes}
    shared = (F.col("lefts") + 0.5) / F.lit((sums["lefts"] or 0) + 0.5 * (sums["words"] + 1))

    def ratio(own: str | None) -> Column:
        ordinary, toxic = (F.log(_kept(F.col(c) - int(c == own)) / total[c] + freed[c] * shared) for c in classes)
        return toxic - ordinary

    return words.withColumn("ratios", F.array(*map(ratio, (None, *classes)))), float(np.log(freed["toxic"] / freed["ordinary"]))


def _common(words: DataFrame, most: int) -> tuple[DataFrame, DataFrame]:
    """``words`` in two parts: at most ``most`` of those that the most texts hold, and the rest."""
    size = F.floor(4 * F.log2(F.col("ordinary") + F.col("toxic") + 1))
    least, held = None, 0
    for row in words.groupBy(size.alias("size")).agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("size")).collect():  # 256 rows at most
        held += row["n"]
        if held > most:
            break
        least = row["size"]
    common = F.lit(False) if least is None else size >= least
    return words.where(common), words.where(~common)


#: Of a text: its words, and what is known without its ``rare`` words, which occur ``times`` each. ``passages``
#: are those with rare words: the sum of their other ratios, and the places of theirs in ``rare``.
_PASSAGES = ArrayType(StructType().add("known", DoubleType()).add("places", ArrayType(IntegerType())))
_PARTS = (
    StructType().add("own", IntegerType()).add("words", LongType()).add("sum", DoubleType()).add("peak", DoubleType())
    .add("rare", ArrayType(LongType())).add("times", ArrayType(LongType())).add("passages", _PASSAGES)
)


def _parts(keys: np.ndarray, sizes: np.ndarray, own: np.ndarray, common: np.ndarray, ratios: np.ndarray) -> list[pa.Array]:
    """The columns of _PARTS after ``own``. ``common`` are the sorted keys that ``ratios`` has rows for."""
    begins, text = np.cumsum(sizes) - sizes, np.repeat(np.arange(len(sizes)), sizes)
    known, word = np.unique(keys, return_inverse=True)
    place = np.searchsorted(common, known)
    found = np.append(common, HEAD)[place] == known
    is_rare = ~found[word]
    ratio = np.append(ratios, np.zeros((1, 3)), axis=0)[place[word], own[text]].astype(np.float64)
    is_rare[begins] = False
    ratio[is_rare] = ratio[begins] = 0

    rare, which, times = np.unique(text[is_rare] * len(known) + word[is_rare], return_inverse=True, return_counts=True)
    ends = np.searchsorted(rare // len(known), np.arange(len(sizes) + 1)).astype(np.int32)
    places = np.zeros(len(keys), np.int32)
    places[is_rare] = which - ends[text[is_rare]]

    # Passages end at each word; those at the start of a text are shorter.
    members = np.arange(len(keys))[:, None] - np.arange(PASSAGE)
    inside = members >= begins[text][:, None]
    sums = (ratio[members] * inside).sum(axis=1)
    waiting = is_rare[members] & inside
    late = waiting.any(axis=1)
    peak = np.maximum.reduceat(np.where(late, -np.inf, sums), begins) / PASSAGE
    per_passage = np.append(0, np.cumsum(waiting[late].sum(axis=1))).astype(np.int32)
    passages = pa.StructArray.from_arrays(
        [pa.array(sums[late]), pa.ListArray.from_arrays(per_passage, places[members[late][waiting[late]]])], ["known", "places"]
    )
    per_text = np.searchsorted(text[late], np.arange(len(sizes) + 1)).astype(np.int32)
    return [
        pa.array(sizes - 1), pa.array(np.add.reduceat(ratio, begins)), pa.array(peak),
        pa.ListArray.from_arrays(ends, known[rare % len(known)]), pa.ListArray.from_arrays(ends, times.astype(np.int64)),
        pa.ListArray.from_arrays(per_text, passages),
    ]


def likelihoods(rows: DataFrame, words: DataFrame, common_words: int = COMMON_WORDS) -> DataFrame:
    """Per text the log-likelihood ratio per word: ``mean``, of all words, and ``peak``, of the most toxic passage.

    ``rows`` have an ``id``, a ``text`` and ``own``: which of the ``ratios`` of
    :func:`word_ratios` count for the text. A text without words gets zeros.
    """
    words, unknown = word_ratios(words)
    common, others = _common(words, common_words)
    table = common.select("word", "ratios").toArrow()  # as many rows as a task may hold
    keys, ratios = table["word"].to_numpy(), table["ratios"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, 3)
    order = np.argsort(keys)
    held = rows.sparkSession.sparkContext.broadcast((keys[order], ratios[order].astype(np.float32)))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            own = batch.column(2)
            parts = _parts(*_words(batch.column(1)), own.to_numpy(zero_copy_only=False), *held.value)
            yield pa.RecordBatch.from_arrays([batch.column(0), own, *parts], names=["id", *_PARTS.names])

    parts = rows.select("id", "text", "own").mapInArrow(look_up, StructType([rows.schema["id"], *_PARTS.fields]))
    text = F.struct("id", "own", "words", "sum", "peak", "times", "passages")
    asked = parts.withColumn("row", F.monotonically_increasing_id()).select("row", text.alias("text"), F.posexplode_outer("rare").alias("place", "asked"))
    # Only the first row of a text carries the rest of it.
    asked = asked.withColumn("text", F.when(F.coalesce("place", F.lit(0)) == 0, F.col("text")))
    # Both sides grow with the corpus, so neither is broadcast, at any size.
    answers = asked.join(others.select("word", "ratios").hint("merge"), F.col("asked") == F.col("word"), "left").select(
        "row", "text", F.when(F.col("place").isNotNull(), F.struct("place", "ratios")).alias("answer")
    )
    texts = answers.groupBy("row").agg(F.first("text", ignorenulls=True).alias("text"), F.sort_array(F.collect_list("answer")).alias("answers"))
    own = F.col("text.own")
    texts = texts.select("text.*", F.transform("answers", lambda a: F.coalesce(F.get(a["ratios"], own), F.lit(unknown))).alias("found"))

    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda a, b: a + b)

    late = F.transform("passages", lambda p: (p["known"] + total(F.transform(p["places"], lambda i: F.get("found", i)))) / PASSAGE)
    mean = (F.col("sum") + total(F.zip_with("times", "found", lambda n, ratio: n * ratio))) / F.greatest("words", F.lit(1))
    return texts.select("id", "own", mean.alias("mean"), F.greatest("peak", F.array_max(late)).alias("peak"))


def _logistic(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression with a small penalty, by Newton's method."""
    x = np.column_stack([np.ones(len(features)), features])
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(x.shape[1])
        weights += np.linalg.solve(hessian, x.T @ (labels - p) - 1e-2 * weights)
    return weights


def score_toxicity(
    df: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    common_words: int = COMMON_WORDS,
) -> DataFrame:
    """A toxicity ``score`` between 0 and 1 for every row of ``df``, by its text alone.

    ``labels`` names the rows to learn from, by id; rows with a null id or
    label are left out, and of repeated ids the largest label counts. A null or
    empty text is scored as one that says nothing. Repeated rows and null ids
    are scored like others, and other columns are ignored. Without labels
    every score is 0.5. ``common_words`` bounds the words whose ratios every task
    holds; it does not change the scores.
    """
    rows = df.select(df[id_column].alias("id"), F.coalesce(df[text_column].cast("string"), F.lit("")).alias("text"))
    known = (
        labels.select(labels[id_column].alias("of"), labels[label_column].cast("int").alias("toxic"))
        .dropna()
        .groupBy("of")
        .agg(F.max("toxic").alias("toxic"))
    )

    def slot(column: str) -> Column:
        return F.pmod(F.xxhash64(F.col(column).cast("string")), F.lit(LABEL_SLOTS))

    # Drops most texts without a label before the shuffle. The broadcast has one row per slot at most.
    slots = known.select(slot("of").alias("slot")).distinct()
    likely = rows.join(F.broadcast(slots), slot("id") == F.col("slot"), "left_semi")
    # Labels grow with the documents, so neither side is broadcast, at any size.
    labelled = likely.join(known.hint("merge"), F.col("id") == F.col("of")).select("text", "toxic")
    words = stored(count_words(labelled), "word-counts")

    chosen = F.broadcast(known.orderBy(F.xxhash64("of"), "of").limit(CALIBRATION_ROWS))
    learnt = rows.join(chosen, F.col("id") == F.col("of")).select("id", "text", (F.col("toxic") + 1).alias("own"))
    compared = likelihoods(learnt, words, common_words).select("mean", "peak", (F.col("own") - 1).alias("toxic"))
    # An id may be repeated many times, so the rows are bounded as well.
    seen = compared.orderBy(F.xxhash64("mean", "peak", "toxic")).limit(CALIBRATION_ROWS).toPandas()
    weights = _logistic(seen[["mean", "peak"]].to_numpy(), seen["toxic"].to_numpy()).tolist()

    odds = weights[0] + weights[1] * F.col("mean") + weights[2] * F.col("peak")
    scored = likelihoods(rows.withColumn("own", F.lit(0)), words, common_words)
    return scored.select(F.col("id").alias(id_column), (1 / (1 + F.exp(-odds))).alias("score"))


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """A toxicity score for every document.

    A quarter of the ids, chosen by checksum, is held out: their labels are never read,
    so that the scores can be tested on them.
    """

    def held_out(df: DataFrame) -> Column:
        return F.pmod(F.crc32(df["doc_id"].cast("string").cast("binary")), F.lit(4)) == 2

    labels = read_table(spark, base, "labels")
    scores = score_toxicity(read_table(spark, base, "documents"), labels.where(~held_out(labels)))
    return scores.select(
        "doc_id", held_out(scores).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
