"""Exact duplicates by sorting the texts themselves.

Sampled splitters deal the texts out in ranges of their leading bytes, digest
and id. Sorting each range puts equal texts side by side, where neighbours are
compared in full, and each run of equal neighbours is a group. The id is part of
the order, so a text with very many copies spreads over several ranges; only the
runs at the borders of ranges are joined by digest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, BooleanType, LongType, StructField, StructType

from strata.llm.tables import lower_ascii, read_table, stored

#: Leading bytes in the sort key. Only the order depends on it, not what counts as equal.
LEADING_BYTES = 32


def _in_order(df: DataFrame, id_column: str, text_column: str, carried: list[str]) -> DataFrame:
    """Rows in text order, dealt out in ranges: ``row`` with the ``carried`` columns, ``content`` and ``digest``."""
    text = F.coalesce(df[text_column].cast("string"), F.lit(""))
    normal = lower_ascii(text)
    keyed = df.select(
        df[id_column].alias("id"),
        F.struct(*(df[c] for c in carried)).alias("row"),
        (F.lit(b"") if text_column in carried else text.cast("binary")).alias("content"),
        F.substring(normal.cast("binary"), 1, LEADING_BYTES).alias("leading"),
        F.unhex(F.sha2(normal, 256)).alias("digest"),
    )
    order = [F.col("leading"), F.col("digest"), F.col("id").desc_nulls_last()]
    return keyed.repartitionByRange(*order).sortWithinPartitions(*order).select("row", "content", "digest")


def _compared(batches: Iterator[pa.RecordBatch], place: int | None) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Each batch of a range, and which of its rows differ from the row before. ``place`` is that of the text in ``row``."""
    digest, last = None, b""
    for batch in filter(len, batches):
        rows, content, digests = batch.columns
        texts = content if place is None else rows.field(place)
        first = np.ones(len(batch), bool)
        first[1:] = pc.not_equal(digests[1:], digests[:-1]).to_numpy(zero_copy_only=False)
        first[0] = digests[0].as_py() != digest
        for i in np.flatnonzero(~first).tolist():
            before = last if i == 0 else _bytes(texts[i - 1])
            first[i] = before.lower() != _bytes(texts[i]).lower()
        digest, last = digests[-1].as_py(), _bytes(texts[-1])
        yield batch, first


def _across_ranges(leading: DataFrame, *sums: Column) -> DataFrame:
    """The runs that span ranges, by digest ``of``, from the first rows of all runs.

    Such a run also begins a range, so there are fewer of them than ranges.
    """
    cut = leading.where("begins_range").select(F.col("digest").alias("cut")).distinct()
    parts = leading.join(F.broadcast(cut), F.col("digest") == F.col("cut"))
    return parts.groupBy(F.col("digest").alias("of")).agg(F.count(F.lit(1)).alias("parts"), *sums).where("parts > 1")


def _bytes(text: pa.Scalar) -> bytes:
    value = text.as_py() or b""
    return value.encode("utf-8") if isinstance(value, str) else value


def duplicate_groups(df: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """For every row its group of equal texts: id, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Texts are equal when they differ at most in the case of A-Z. The row with
    the largest id is kept. A null text counts as empty. Repeated rows count as
    copies, all marked with the same ``kept``; a null id is kept only where no
    other row has that text. Other columns are ignored, and an empty table
    gives no rows.
    """
    id_type = df.schema[id_column].dataType

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every row with the first id and the length of its run of equal neighbours."""
        begun, begins_range = [], True
        for batch, first in _compared(batches, None):
            ids, digests = batch.column(0).field(0), batch.column(2)
            starts = np.flatnonzero(first)
            if not len(starts) or starts[0]:
                end = starts[0] if len(starts) else len(batch)
                begun.append((ids[:end], digests[:end]))
            if len(starts):
                if begun:
                    yield _run(*map(pa.concat_arrays, zip(*begun)), np.array([0]), begins_range)
                    begins_range = False
                if starts[-1] > starts[0]:
                    whole = slice(starts[0], starts[-1])
                    yield _run(ids[whole], digests[whole], starts[:-1] - starts[0], begins_range)
                    begins_range = False
                begun = [(ids[starts[-1] :], digests[starts[-1] :])]
        if begun:
            yield _run(*map(pa.concat_arrays, zip(*begun)), np.array([0]), begins_range)

    def _run(ids: pa.Array, digests: pa.Array, starts: np.ndarray, begins_range: bool) -> pa.RecordBatch:
        sizes = np.diff(np.append(starts, len(ids)))
        first = np.zeros(len(ids), bool)
        first[starts] = True
        columns = [ids, digests, ids.take(pa.array(np.repeat(starts, sizes))), pa.array(np.repeat(sizes, sizes))]
        columns += [pa.array(first), pa.array((np.arange(len(ids)) == 0) & begins_range)]
        return pa.RecordBatch.from_arrays(columns, names=schema.names)

    fields = {"id": id_type, "digest": BinaryType(), "largest": id_type, "size": LongType(), "first": BooleanType(), "begins_range": BooleanType()}
    schema = StructType([StructField(name, kind) for name, kind in fields.items()])
    marked = stored(_in_order(df, id_column, text_column, [id_column]).mapInArrow(runs, schema), "duplicate-runs")
    across = _across_ranges(marked.where("first"), F.max("largest").alias("of_all"), F.sum("size").alias("rows"))
    keep = F.when(F.col("of").isNull(), F.col("largest")).otherwise(F.col("of_all"))
    return marked.join(F.broadcast(across), F.col("digest") == F.col("of"), "left").select(
        F.col("id").alias(id_column),
        keep.alias("keep_id"),
        F.coalesce("rows", "size").alias("group_size"),
        F.col("id").eqNullSafe(keep).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_duplicates(df: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``df`` with one row for each distinct text, all its columns unchanged.

    The rules are those of :func:`duplicate_groups`; of rows that repeat the
    largest id, one stays.
    """
    place = df.columns.index(text_column)

    def firsts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        begins_range = True
        for batch, first in _compared(batches, place):
            marks = (np.arange(len(batch)) == 0) & begins_range
            begins_range = False
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(marks)], names=schema.names).filter(pa.array(first))

    in_order = _in_order(df, id_column, text_column, df.columns)
    schema = StructType([in_order.schema["row"], StructField("digest", BinaryType()), StructField("begins_range", BooleanType())])
    distinct = stored(in_order.mapInArrow(firsts, schema), "distinct-texts")
    row_id = F.col("row")[id_column]
    across = _across_ranges(distinct, F.max(row_id).alias("largest"))
    kept = distinct.join(F.broadcast(across), F.col("digest") == F.col("of"), "left").where(F.col("of").isNull() | row_id.eqNullSafe(F.col("largest")))
    return kept.select("row.*")


def document_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """The group of equal texts of every document, and which document of it stays."""
    return duplicate_groups(read_table(spark, base, "documents"))
