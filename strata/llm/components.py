"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.tables import stored


def _point_to_least(links: DataFrame) -> DataFrame:
    """For each node ``a``: link its neighbours ``b``, and itself, to the least of them all."""
    least = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
    least = least.select("node", F.least("node", "low").alias("low"))
    return links.join(least, F.col("a") == F.col("node")).select("a", "b", "low")


def components(links: DataFrame) -> DataFrame:
    """The component of each linked node: ``node`` and ``component``, its least node.

    ``links`` has two columns of node ids, in any order; rows with a null are
    left out. Alternating steps link each node's larger neighbours, then its
    smaller ones, to the least node known, until every component is a star.
    Each step is a join of narrow rows whose result is stored.
    """
    first, second = links.columns
    pairs = links.select(F.col(first).alias("x"), F.col(second).alias("y")).where("x != y")
    edges = stored(pairs.select(F.greatest("x", "y").alias("a"), F.least("x", "y").alias("b")).distinct(), "links")
    seen = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _point_to_least(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        smaller = _point_to_least(larger)
        edges = stored(
            smaller.select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("link"))
            .select("link.*")
            .where("a != b")
            .distinct(),
            "links",
        )
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        seen = state
