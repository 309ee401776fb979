"""Token counts through a cache keyed by content.

Counts are stored by the digest of the normalised text and the digest of the
tokenizer file. A run joins its texts to the stored counts, encodes each
distinct missing text once and appends the new counts, so copies and earlier
runs cost nothing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import workspace
from strata.llm import tokenizer
from strata.llm.tables import read_table, stored

CACHE_SCHEMA = "content_digest binary, tokenizer_digest string, n_tokens long"


def _content(text: Column, by_word: bool) -> Column:
    """The text as far as it matters to the count: runs of white space are one."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    return F.trim(F.regexp_replace(text, r"[ \t\n\x0B\f\r]+", " ")) if by_word else text


def count_tokens(
    df: DataFrame,
    tokenizer_path: str,
    cache_path: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_tokens: int = 2048,
    by_word: bool = True,
) -> DataFrame:
    """One row per row of ``df``: id, ``n_bytes``, ``n_tokens`` and ``over_limit``.

    ``cache_path`` is a table that this job creates or appends to. Texts are
    counted whole; see :class:`strata.llm.tokenizer.Encoder` for ``by_word``.
    A null text counts as empty, with no bytes and no tokens. A null id and
    repeated rows are returned as they are. Other columns are ignored. If a
    run is lost before it has appended its counts, the next one encodes them
    again; counts that two runs appended at once are equal and used once.
    """
    spark = df.sparkSession
    version = hashlib.sha256(Path(tokenizer_path).read_bytes()).hexdigest()
    shared = tokenizer.share(spark, tokenizer_path)
    text = df[text_column]
    rows = df.select(
        df[id_column].alias("id"),
        F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
        F.unhex(F.sha2(_content(text, by_word), 256)).alias("digest"),
        F.coalesce(text.cast("binary"), F.lit(b"")).alias("content"),
    )

    def known() -> DataFrame:
        cache = spark.read.schema(CACHE_SCHEMA).parquet(cache_path)
        return cache.where(F.col("tokenizer_digest") == version).groupBy("content_digest").agg(F.max("n_tokens").alias("n_tokens"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer.encoder(shared.value, by_word)
        for batch in batches:
            counts = [len(encoder.ids(text.as_py())) // 4 for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([version] * len(counts), pa.string()), pa.array(counts, pa.int64())],
                names=["content_digest", "tokenizer_digest", "n_tokens"],
            )

    distinct = rows.select("digest", "content").dropDuplicates(["digest"])
    if workspace.exists(spark, cache_path):
        distinct = distinct.join(known(), F.col("digest") == F.col("content_digest"), "left_anti")
    distinct.mapInArrow(encode, CACHE_SCHEMA).write.mode("append").parquet(cache_path)

    # Stored, because adaptive execution splits a text with very many copies only where the join follows no aggregate on its key.
    return rows.join(stored(known(), "known-counts"), F.col("digest") == F.col("content_digest")).select(
        F.col("id").alias(id_column),
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > max_tokens).alias("over_limit"),
    )


def document_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 2048 tokens.

    Each call starts an empty cache in the shared folder. To carry counts over
    from run to run, call :func:`count_tokens` with a lasting ``cache_path``.
    """
    return count_tokens(
        read_table(spark, base, "documents"), tokenizer.default_path(), workspace.new_folder(spark, "token-counts")
    )
