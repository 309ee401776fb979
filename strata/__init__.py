"""strata: layered order tables on Spark.

Raw order feeds go through a Bronze table (typed, with lineage), a Silver
table (cleaned, one row per order per batch) and Gold marts (revenue and
customer summaries). A type-2 customer dimension keeps its history with
point-in-time reads, and a quality suite decides whether a layer may be
published.

Every operator is a plain ``DataFrame -> DataFrame`` function built from
Spark's own DataFrame API, so Catalyst plans, prunes and pushes down the
work. Only sinks and jobs run actions.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
