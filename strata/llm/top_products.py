"""Exact search for the vectors with the highest inner products.

Vectors are dealt out in blocks. In a block, every dimension has a list of the
rows sorted by their entry. The threshold algorithm walks all lists of a query
at once, from the end that adds most to the product, and scores each row where
it first meets it. A row not met yet can score no more than the entries at which
the lists stand, so the walk ends once that bound is below the query's kth
highest score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.tables import read_table
from strata.llm.vectors import matrix, whole_vectors

SCALE = 1024
HIGHEST = 10
#: Rows in the sorted lists of one block.
BLOCK_ROWS = 1 << 13
#: Rows that one task searches, at least and at most, and queries that it holds at most.
LEAST_ROWS, MOST_ROWS, MOST_QUERIES = 1 << 12, 1 << 19, 1 << 15
#: Depth of the first step through the lists. Each further step doubles it.
FIRST_DEPTH = 32


class _Lists:
    """A block of vectors with the rows of every dimension in ascending order."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.rising = np.argsort(vectors, axis=0)
        self.entries = np.take_along_axis(vectors, self.rising, axis=0)

    def steps(self, query: np.ndarray) -> Iterator[tuple[np.ndarray, float]]:
        """The rows met first at each step, and the highest product that all later rows can have."""
        used = np.flatnonzero(query)
        up, down = used[query[used] < 0], used[query[used] > 0]
        unseen, start, depth = np.ones(len(self.ids), bool), 0, FIRST_DEPTH
        size = len(unseen)
        while True:
            end = min(depth, size)
            met = np.zeros(size, bool)
            met[self.rising[start:end, up]] = True
            met[self.rising[size - end : size - start, down]] = True
            met &= unseen
            unseen ^= met
            # In double precision, as the bound may exceed every score.
            bound = self.entries[end - 1, up].astype(float) @ query[up] + self.entries[size - end, down].astype(float) @ query[down]
            if end == size or not unseen.any():
                # A query of zeros meets no rows in its lists; all of them have the product zero.
                yield np.flatnonzero(met | unseen), -np.inf
                return
            yield np.flatnonzero(met), float(bound)
            start, depth = end, 2 * depth


class _Best:
    """The highest products of one query so far; of equals, those with the smallest ids."""

    def __init__(self, query_id: int, query: np.ndarray, number: int):
        self.id, self.query, self.number = query_id, query, number
        self.ids, self.scores = np.zeros(0, np.int64), np.zeros(0, query.dtype)

    def search(self, lists: _Lists) -> None:
        for rows, bound in lists.steps(self.query):
            scores, ids = lists.vectors[rows] @ self.query, lists.ids[rows]
            good = ids != self.id
            if len(self.ids) == self.number:
                good &= scores >= self.scores[-1]
            if good.any():
                ids, scores = np.append(self.ids, ids[good]), np.append(self.scores, scores[good])
                if len(ids) > 8 * self.number:
                    enough = scores >= np.partition(scores, -self.number)[-self.number]
                    ids, scores = ids[enough], scores[enough]
                order = np.lexsort((ids, -scores))[: self.number]
                self.ids, self.scores = ids[order], scores[order]
            # Rows that reach the kth score may still win by their id.
            if len(self.ids) == self.number and bound < self.scores[-1]:
                return


def highest_products(
    df: DataFrame,
    is_query: Column,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    highest: int = HIGHEST,
    scale: int = SCALE,
) -> DataFrame:
    """For each row where ``is_query`` holds, the ``highest`` inner products with the other rows.

    The columns are ``query_id``, ``rank`` from 1, the other row's id and
    ``score``. Entries become whole numbers, floor(``scale`` * entry), so scores
    are exact; ties go to the smaller id. A query with fewer other rows gets all
    of them. Ids are whole numbers.

    Vectors that are null or hold null or non-finite entries take no part, nor
    do rows with a null id; shorter vectors are filled up with zeros. Rows with
    a query's id count as its own. Repeated rows are found as often as they
    occur but ask only once; different vectors with one id ask separately.
    Other columns are ignored, and an empty table gives no rows.
    """
    spark = df.sparkSession
    asking = df.where(df[id_column].isNotNull()).select(
        F.struct(df[id_column].cast("long").alias("id"), F.coalesce(is_query, F.lit(False)).alias("asks")).alias("row"), df[vector_column].alias("vector")
    )
    vectors, extent = whole_vectors(asking, "row", "vector", scale)
    if extent.square >= 2.0**53:
        raise ValueError(f"vectors are too long for exact products at a scale of {scale}")
    # No sum of products exceeds the longest vector's square, so these types hold all of them exactly.
    number = np.float32 if extent.square < 2.0**24 else np.float64
    width = extent.width
    queries = vectors.where("id.asks").count()
    row_blocks = max(-(-extent.rows // MOST_ROWS), min(-(-extent.rows // LEAST_ROWS), 2 * spark.sparkContext.defaultParallelism), 1)
    query_blocks = max(1, -(-queries // MOST_QUERIES))

    # Every block of queries meets every block of rows in a task of its own.
    place = F.xxhash64("id.id", "x")
    row_block, query_block = F.pmod(place, F.lit(row_blocks)), F.pmod(F.shiftright(place, 32), F.lit(query_blocks))
    as_row = F.transform(
        F.sequence(F.lit(0), F.lit(query_blocks - 1)),
        lambda q: F.struct((row_block * query_blocks + q).cast("int").alias("task"), F.lit(False).alias("asks")),
    )
    as_query = F.transform(
        F.sequence(F.lit(0), F.lit(row_blocks - 1)),
        lambda r: F.struct((r * query_blocks + query_block).cast("int").alias("task"), F.lit(True).alias("asks")),
    )
    placed = vectors.select(F.explode(F.when(F.col("id.asks"), F.concat(as_query, as_row)).otherwise(as_row)).alias("at"), F.col("id.id").alias("id"), "x")
    dealt = placed.select("at.task", "at.asks", "id", "x").repartitionById(row_blocks * query_blocks, F.col("task"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[tuple[int, bytes], _Best] = {}
        ids, parts, size = [], [], 0
        for batch in batches:
            asks, batch_ids = batch.column(0).to_numpy(zero_copy_only=False), batch.column(1).to_numpy()
            x = matrix(batch.column(2), width).astype(number)
            for i in np.flatnonzero(asks).tolist():
                best.setdefault((int(batch_ids[i]), x[i].tobytes()), _Best(int(batch_ids[i]), x[i].copy(), highest))
            for start in range(0, len(batch), BLOCK_ROWS):
                rows = start + np.flatnonzero(~asks[start : start + BLOCK_ROWS])
                ids.append(batch_ids[rows])
                parts.append(x[rows])
                size += len(rows)
                if size >= BLOCK_ROWS:
                    _search(best, ids, parts)
                    ids, parts, size = [], [], 0
        if size:
            _search(best, ids, parts)
        for (query_id, vector), found in best.items():
            count = len(found.ids)
            yield pa.RecordBatch.from_arrays(
                [pa.array([query_id] * count, pa.int64()), pa.array([vector] * count, pa.binary()), pa.array(found.ids), pa.array(found.scores.astype(np.int64))],
                names=["query_id", "asked", "id", "score"],
            )

    def _search(best: dict, ids: list[np.ndarray], parts: list[np.ndarray]) -> None:
        lists = _Lists(np.concatenate(ids), np.concatenate(parts))
        for query in best.values():
            query.search(lists)

    found = dealt.sortWithinPartitions(F.desc("asks")).select("asks", "id", "x").mapInArrow(search, "query_id long, asked binary, id long, score long")
    order = Window.partitionBy("query_id", "asked").orderBy(F.desc("score"), "id")
    return (
        found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= highest).select("query_id", "rank", F.col("id").alias(id_column), "score")
    )


def embedding_top_products(spark: SparkSession, base: str) -> DataFrame:
    """The ten highest inner products of every hundredth embedding with all others."""
    rows = read_table(spark, base, "embeddings")
    return highest_products(rows, rows["vec_id"] % 100 == 0)
