"""Quality rules kept in a table: validation and suite runs.

A rules table has ``rule_id, table_name, column_name, check_type,
severity, allowed_values, threshold_pct, enabled``. The rules table is
configuration of bounded size, so the suite reads it on the driver to
plan one aggregation per checked table; the data itself never leaves the
executors.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import quality as Q

CHECK_TYPES = ("not_empty", "no_nulls", "no_duplicates", "valid_values", "row_count_drift")
COLUMN_CHECKS = ("no_nulls", "no_duplicates", "valid_values")
SUITE_SCHEMA = "rule_id bigint, table_name string, check_name string, status string, severity string, metric double"


def validate_rules(spark: SparkSession, rules: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per (rule_id, problem) for every rule, enabled or not.

    A NULL table, check type or severity counts as unknown. Problems: unknown_table, unknown_check, unknown_severity, missing_column,
    missing_allowed_values, null_in_allowed_values, missing_threshold.
    """
    columns = spark.createDataFrame(
        [(t, c) for t, df in tables.items() for c in df.columns], "table_name string, column_name string"
    ).withColumn("__known", F.lit(True))
    known_tables = list(tables)
    j = rules.join(F.broadcast(columns), ["table_name", "column_name"], "left")
    ct = F.col("check_type")
    av = F.col("allowed_values")
    problems = F.array(
        F.when(~F.coalesce(F.col("table_name").isin(known_tables), F.lit(False)), F.lit("unknown_table")),
        F.when(~F.coalesce(ct.isin(list(CHECK_TYPES)), F.lit(False)), F.lit("unknown_check")),
        F.when(~F.coalesce(F.col("severity").isin(list(Q.SEVERITIES)), F.lit(False)), F.lit("unknown_severity")),
        F.when(
            ct.isin(list(COLUMN_CHECKS)) & (F.col("column_name").isNull() | F.col("__known").isNull()),
            F.lit("missing_column"),
        ),
        F.when((ct == "valid_values") & (av.isNull() | (F.size(av) == 0)), F.lit("missing_allowed_values")),
        F.when(
            (ct == "valid_values") & F.coalesce(F.exists(av, lambda x: x.isNull()), F.lit(False)),
            F.lit("null_in_allowed_values"),
        ),
        F.when((ct == "row_count_drift") & F.col("threshold_pct").isNull(), F.lit("missing_threshold")),
    )
    return (
        j.select("rule_id", F.explode(problems).alias("problem"))
        .where(F.col("problem").isNotNull())
        .distinct()
    )


def run_rules(
    spark: SparkSession, rules: DataFrame, tables: Mapping[str, DataFrame], batch_column: str = "_ingestion_date"
) -> DataFrame:
    """Run every enabled rule against its table: one result row per rule.

    Rules that cannot run (unknown table, column or check type) fail with
    a NULL metric; :func:`validate_rules` says why.
    """
    enabled = [r.asDict() for r in rules.where(F.col("enabled")).collect()]
    parts: list[DataFrame] = []
    by_table: dict[str, list[dict]] = {}
    broken: list[tuple] = []
    for r in enabled:
        df = tables.get(r["table_name"])
        col = r["column_name"]
        ok = df is not None and r["check_type"] in CHECK_TYPES
        if ok and r["check_type"] in COLUMN_CHECKS:
            ok = col is not None and col in df.columns
        if ok and r["check_type"] == "row_count_drift":
            ok = batch_column in df.columns and r["threshold_pct"] is not None
        if not ok:
            broken.append((r["rule_id"], r["table_name"], f"{r['table_name']}.{r['check_type']}", Q.FAILED, r["severity"], None))
            continue
        by_table.setdefault(r["table_name"], []).append(r)
    for table, rs in by_table.items():
        df = tables[table]
        checks, tags = [], []
        for r in rs:
            t, col, sev = r["check_type"], r["column_name"], r["severity"]
            if t == "not_empty":
                c = Q.not_empty(table)
            elif t == "no_nulls":
                c = Q.no_nulls(table, col, sev)
            elif t == "no_duplicates":
                c = Q.no_duplicates(table, col)
            elif t == "valid_values":
                c = Q.valid_values(table, col, r["allowed_values"] or [], sev)
            else:
                parts.append(
                    Q.latest_drift(df, table, batch_column, r["threshold_pct"], sev).select(
                        F.lit(r["rule_id"]).cast("long").alias("rule_id"),
                        F.lit(table).alias("table_name"),
                        "check_name",
                        "status",
                        "severity",
                        "metric",
                    )
                )
                continue
            checks.append(Q.Check(c.name, sev, c.metric, c.passes))
            tags.append({"rule_id": r["rule_id"], "table_name": table})
        if checks:
            parts.append(Q.evaluate(df, checks, tags).withColumn("rule_id", F.col("rule_id").cast("long")))
    if broken:
        parts.append(spark.createDataFrame(broken, SUITE_SCHEMA))
    if not parts:
        return spark.createDataFrame([], SUITE_SCHEMA)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("rule_id", "table_name", "check_name", "status", "severity", "metric")
