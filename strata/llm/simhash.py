"""Near-duplicates by SimHash.

Fingerprints of 64 bits that differ in at most three bits differ in at most
three of their eight bytes, so at least five bytes are equal in place. An
inverted index over positional bytes finds such pairs. Its postings are keyed
by three bytes of the same half of the fingerprint: of any five positions, at
least three lie in one half, so no pair is missed, and a posting list holds one
in 16 million fingerprints rather than one in 256. Within a list the equal
bytes of each pair are counted, pairs that reach five are kept, and the bit
distance decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from strata.llm.components import components
from strata.llm.tables import read_table, stored

SHINGLE_WORDS = 3
MOST_BITS = 3
SEED = 42
#: Positions of the bytes that key a posting: all triples within either half.
TRIPLES = [t for half in (range(4), range(4, 8)) for t in combinations(half, 3)]
#: Shingles whose bits are counted at once, to bound memory for very long texts.
COUNTED_AT_ONCE = 1 << 16


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a UTF-8 text, as a signed 64-bit number; zero without words.

    Words are split at ASCII white space after lower-casing A-Z. Repeated
    shingles count as often as they occur.
    """
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = list(accumulate(len(word) + 1 for word in words))
    starts = [0, *ends[: max(0, len(words) - shingle_words)]]
    hashes = np.fromiter(
        (xxhash.xxh64_intdigest(line[a : b - 1], SEED) for a, b in zip(starts, ends[min(shingle_words, len(words)) - 1 :])),
        np.uint64,
        len(starts),
    )
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), COUNTED_AT_ONCE):
        part = hashes[i : i + COUNTED_AT_ONCE].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(df: DataFrame, id_column: str, text_column: str, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``id`` and ``fingerprint`` (long) of every row."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(text.as_py(), shingle_words) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.int64())], names=["id", "fingerprint"])

    schema = StructType([StructField("id", df.schema[id_column].dataType), StructField("fingerprint", LongType())])
    rows = df.select(df[id_column].alias("id"), F.coalesce(df[text_column].cast("binary"), F.lit(b"")).alias("content"))
    return rows.mapInArrow(sketch, schema)


def spanning_links(values: np.ndarray, most_bits: int) -> Iterator[tuple[int, np.ndarray]]:
    """Links that connect all fingerprints of one posting list that are close to each other.

    Yields an index and the indices newly reached from it. Each fingerprint is
    reached once, so there are fewer links than fingerprints, however many
    pairs are close.
    """
    left, reached = np.arange(len(values)), []
    while len(left):
        if not reached:
            reached, left = [int(left[0])], left[1:]
        at = reached.pop()
        differing = (values[left] ^ values[at]).view(np.uint64)
        equal_bytes = (differing.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
        near = equal_bytes >= 8 - most_bits
        near[near] = np.bitwise_count(differing[near]) <= most_bits
        if near.any():
            yield at, left[near]
            reached.extend(left[near].tolist())
            left = left[~near]


def near_links(distinct: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Links ``a``, ``b`` between ``node``s whose ``fingerprint``s differ in at most three bits.

    They connect what is near, without listing every pair of a large group.
    """
    if not 0 <= most_bits <= 3:
        raise ValueError("the index finds fingerprints that differ in at most 3 bits")
    masks = [sum(0xFF << 8 * position for position in triple) for triple in TRIPLES]
    signed = [mask - (1 << 64) if mask >> 63 else mask for mask in masks]
    postings = distinct.select(
        F.posexplode(F.array(*(F.col("fingerprint").bitwiseAND(F.lit(mask).cast("long")) for mask in signed))).alias("triple", "bytes"),
        "fingerprint",
        "node",
    )
    in_lists = postings.repartition("triple", "bytes").sortWithinPartitions("triple", "bytes")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            if not len(batch):
                continue
            rest = yield from _complete_lists(batch, rest)
        if rest is not None:
            yield from _links(*rest)

    def _complete_lists(batch, rest):
        now = [column.to_numpy() for column in batch.columns]
        triple, key, value, node = now if rest is None else map(np.concatenate, zip(rest, now))
        last = int(np.argmax((triple == triple[-1]) & (key == key[-1])))  # where the list that may go on begins
        yield from _links(triple[:last], key[:last], value[:last], node[:last])
        return triple[last:], key[last:], value[last:], node[last:]

    def _links(triple, key, value, node):
        borders = np.flatnonzero((triple[1:] != triple[:-1]) | (key[1:] != key[:-1])) + 1
        starts, ends = np.append(0, borders), np.append(borders, len(key))
        for a, b in zip(starts[ends - starts > 1].tolist(), ends[ends - starts > 1].tolist()):
            for at, reached in spanning_links(value[a:b], most_bits):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(reached), node[a + at])), pa.array(node[a:b][reached])], names=["a", "b"])

    return in_lists.mapInArrow(link, "a long, b long")


def near_duplicate_groups(
    df: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    most_bits: int = MOST_BITS,
) -> DataFrame:
    """For every row: id, ``fingerprint`` (16 hex digits) and ``component_id``.

    The component is the smallest id that links of at most ``most_bits``
    differing bits lead to, the row's own included. A null or empty text has
    fingerprint zero and is linked like any other. Ids are whole numbers;
    repeated rows share one component. A row with a null id belongs to the
    component of its fingerprint, which is null if no row with an id has that
    fingerprint. Other columns are ignored.
    """
    rows = stored(fingerprints(df, id_column, text_column, shingle_words), "fingerprints")
    distinct = rows.groupBy("fingerprint").agg(F.min("id").alias("node")).where("node IS NOT NULL")
    linked = components(near_links(distinct, most_bits))
    classes = distinct.join(linked.withColumnRenamed("node", "linked"), F.col("node") == F.col("linked"), "left").select(
        F.col("fingerprint").alias("of"), F.coalesce("component", "node").alias("component_id")
    )
    return rows.join(classes, F.col("fingerprint") == F.col("of"), "left").select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    df: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    most_bits: int = MOST_BITS,
) -> DataFrame:
    """``df`` with one row of each near-duplicate group, all its columns unchanged.

    The row with the smallest id stays, once if it is repeated with the same
    text. Rows with a null id stay, as no id could name them for removal.
    """
    groups = near_duplicate_groups(df, id_column, text_column, shingle_words, most_bits)
    # An id may stand on several texts, of which only some are copies.
    copies = groups.where(F.col(id_column) != F.col("component_id")).select(
        F.col(id_column).alias("copy"), F.conv("fingerprint", 16, -10).cast("long").alias("of")
    )

    @F.arrow_udf(LongType())
    def sketch(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(text.as_py(), shingle_words) for text in texts], pa.int64())

    content = F.coalesce(df[text_column].cast("binary"), F.lit(b""))
    rows = df.select(F.struct(*(df[c] for c in df.columns)).alias("row"), df[id_column].alias("id"), sketch(content).alias("sketch"))
    kept = rows.join(copies.distinct(), (F.col("id") == F.col("copy")) & (F.col("sketch") == F.col("of")), "left_anti")
    return kept.select("row.*").dropDuplicates([id_column, text_column])


def document_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """The SimHash fingerprint and near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, base, "documents"))
