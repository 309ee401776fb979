"""Packing of documents into training sequences of equal length.

All documents' tokens, each document closed by a separator, are taken as one
long row of ids and cut every ``length`` ids. Each task numbers its own tokens
while it encodes them. Sums over the tasks' totals then give every document its
place in the whole row, and a second pass cuts at the window borders.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from strata.llm import tokenizer
from strata.llm.tables import read_table, stored

SEQUENCE_LENGTH = 2048
SEPARATOR_ID = 1


def pack(
    df: DataFrame,
    tokenizer_path: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    length: int = SEQUENCE_LENGTH,
    separator: int = SEPARATOR_ID,
    by_word: bool = True,
) -> DataFrame:
    """One row per piece of a document that lies within one sequence.

    Columns: the id, ``start`` (the document's ids before the piece),
    ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens`` (with
    the separator), ``sequence_id``, ``offset`` in the sequence,
    ``continues`` (the document goes on in the next sequence) and
    ``padded_length`` of the sequence. Only the last sequence can be short; it
    is padded to ``length`` unless its own length is a power of two.

    A null or empty text gives one piece with the separator alone. Null ids
    and repeated rows are packed like any others, an empty table gives no
    rows, and other columns are ignored.
    """
    shared = tokenizer.share(df.sparkSession, tokenizer_path)
    id_type = df.schema[id_column].dataType
    rows = df.select(df[id_column].alias("id"), F.coalesce(df[text_column].cast("binary"), F.lit(b"")).alias("content"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer.encoder(shared.value, by_word)
        task, end = TaskContext.get().partitionId(), np.uint32(separator).tobytes()
        before = 0
        for batch in batches:
            ids = [encoder.ids(text.as_py()) + end for text in batch.column(1)]
            sizes = np.fromiter((len(x) // 4 for x in ids), np.int64, len(ids))
            starts = before + np.cumsum(sizes) - sizes
            before += int(sizes.sum())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(ids, pa.binary()), pa.array(sizes), pa.array(starts), pa.array(np.full(len(ids), task))],
                names=["id", "ids", "doc_tokens", "start_in_task", "task"],
            )

    encoded_schema = StructType(
        [StructField("id", id_type), StructField("ids", BinaryType())]
        + [StructField(name, LongType()) for name in ("doc_tokens", "start_in_task", "task")]
    )
    tokens = stored(rows.mapInArrow(encode, encoded_schema), "packing-tokens")

    # One row per task of the first pass, so the window and the broadcast hold no table data.
    totals = tokens.groupBy("task").agg(F.sum("doc_tokens").alias("task_tokens"))
    places = totals.select(
        F.col("task").alias("of_task"),
        (F.sum("task_tokens").over(Window.orderBy("task")) - F.col("task_tokens")).alias("before_task"),
        F.sum("task_tokens").over(Window.partitionBy()).alias("all_tokens"),
    )
    placed = tokens.join(F.broadcast(places), F.col("task") == F.col("of_task")).select(
        "id", "ids", "doc_tokens", (F.col("before_task") + F.col("start_in_task")).alias("place"), "all_tokens"
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, places = batch.column(2).to_numpy(), batch.column(3).to_numpy()
            first, last = places // length, (places + sizes - 1) // length
            count = last - first + 1
            doc = np.repeat(np.arange(len(sizes)), count)
            sequence = first[doc] + np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)
            begin = np.maximum(sequence * length, places[doc])
            end = np.minimum((sequence + 1) * length, places[doc] + sizes[doc])
            start, ids = begin - places[doc], batch.column(1)
            pieces = []
            for d, a, b in zip(doc.tolist(), (start * 4).tolist(), ((end - places[doc]) * 4).tolist()):
                pieces.append(ids[d].as_buffer()[a:b].to_pybytes())
            filled = np.minimum(length, batch.column(4).to_numpy()[doc] - sequence * length)
            columns = [start, end - begin, sizes[doc], sequence, begin - sequence * length]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(doc)),
                    pa.array(pieces, pa.binary()),
                    *map(pa.array, columns),
                    pa.array(end < places[doc] + sizes[doc]),
                    pa.array(np.where(filled & (filled - 1) == 0, filled, length)),
                ],
                names=["id", "ids", "start", "length", "doc_tokens", "sequence_id", "offset", "continues", "padded_length"],
            )

    pieces = placed.mapInArrow(
        cut,
        StructType(
            [StructField("id", id_type), StructField("ids", BinaryType())]
            + [StructField(name, LongType()) for name in ("start", "length", "doc_tokens", "sequence_id", "offset")]
        )
        .add("continues", "boolean")
        .add("padded_length", LongType()),
    )
    return pieces.withColumnRenamed("id", id_column)


def sequences(pieces: DataFrame, pad_id: int = 0) -> DataFrame:
    """The packed sequences themselves: ``sequence_id`` and ``ids``, padded with ``pad_id``.

    A sequence holds at most one window of ids, so no group is large.
    """
    parts = pieces.groupBy("sequence_id", "padded_length").agg(F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts"))

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for padded, group in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                ids = np.frombuffer(b"".join(part["ids"] for part in group), "<u4").astype(np.int32)
                rows.append(np.pad(ids, (0, padded - len(ids)), constant_values=pad_id))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(pa.int32()))], names=["sequence_id", "ids"])

    return parts.mapInArrow(assemble, "sequence_id long, ids array<int>")


def piece_checksums(pieces: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The pieces with a checksum in place of their ids."""
    return pieces.select(
        id_column, "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "padded_length"
    )


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document cut into sequences of at most 2048 tokens, with a checksum per piece."""
    return piece_checksums(pack(read_table(spark, base, "documents"), tokenizer.default_path()))
