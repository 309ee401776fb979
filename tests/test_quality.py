import pytest
from pyspark.sql import functions as F

from oracle import assert_same
from strata.operators import quality as Q
from strata.operators import rules
from strata.plans import quality as P


@pytest.mark.parametrize(
    "name",
    [
        "check_not_empty",
        "check_no_nulls",
        "check_unique_key",
        "check_allowed_values",
        "check_count_drift",
        "validate_quality_rules",
        "profile_columns",
        "approx_top_products",
    ],
)
def test_checks_match_sql(spark, sf01, name):
    assert_same(getattr(P, name)(spark, sf01), sf01, getattr(P, name.upper() + "_SQL"))


def test_checks_on_odd_rows(spark, odd_dir):
    for name in ("check_unique_key", "check_allowed_values", "check_count_drift"):
        assert_same(getattr(P, name)(spark, odd_dir), odd_dir, getattr(P, name.upper() + "_SQL"))


@pytest.mark.parametrize(
    "stock, failed, may_publish",
    [
        ([("N1", 4, "A"), ("N2", 0, "B")], set(), True),
        ([("N1", 4, "A"), ("N2", 0, "C")], {"stock.shelf.valid_values"}, True),
        ([("N1", 4, "A"), ("N1", 4, "A"), ("N2", None, "B")], {"stock.part.no_duplicates"}, False),
        ([], {"stock.not_empty"}, False),
    ],
)
def test_only_critical_failures_stop_publishing(spark, stock, failed, may_publish):
    checks = [Q.valid_values("stock", "shelf", ["A", "B"]), Q.no_duplicates("stock", "part"), Q.not_empty("stock")]
    results = Q.evaluate(spark.createDataFrame(stock, "part string, pieces int, shelf string"), checks)
    assert {r.check_name for r in results.collect() if r.status == "FAILED"} == failed
    assert Q.verdict(results) is may_publish
    if may_publish:
        Q.enforce(results)
    else:
        with pytest.raises(Q.GateClosed):
            Q.enforce(results)


def test_nulls_count_as_one_key_and_null_in_allowed_list_is_ignored(spark):
    df = spark.createDataFrame([(None,), (None,), ("x",), ("x ",)], "k string")
    r = Q.evaluate(df, [Q.no_duplicates("t", "k")]).first()
    assert r.metric == 1
    r = Q.check_allowed_values(df, "t", "k", ["x", None]).first()
    assert r.metric == 1 and r.offenders == ["x "]


def test_drift_limits(spark):
    import datetime as dt

    d = dt.date(2025, 1, 1)
    rows = [(d,)] * 5 + [(d + dt.timedelta(days=1),)] * 4 + [(d + dt.timedelta(days=3),)] * 2
    df = spark.createDataFrame(rows, "day date")
    out = {r.batch_date: r for r in Q.count_drift(df, "day", 20.0).collect()}
    assert out[d + dt.timedelta(days=1)].pct_change == 20.0
    assert out[d + dt.timedelta(days=1)].status == "PASSED"  # exactly on the limit
    assert out[d + dt.timedelta(days=2)].current_count == 0  # missing day counts 0
    assert out[d + dt.timedelta(days=2)].status == "FAILED"
    assert out[d + dt.timedelta(days=3)].severity == "INFO"
    assert out[d + dt.timedelta(days=3)].pct_change is None


def test_suite_and_gate_from_rules(spark, sf01):
    res = P.quality_suite(spark, sf01)
    enabled = P.read_table(spark, sf01, "dq_rules").where("enabled").count()
    assert res.count() == enabled
    gate = {r.table_name: r for r in Q.gate(res, ["table_name"]).collect()}
    for t, g in gate.items():
        assert g.passed == (g.failed_critical == 0)
    seg = res.where(F.col("check_name") == "customer_dim.segment.valid_values").first()
    assert seg is not None


def test_profile_counts(spark):
    df = spark.createDataFrame([(1.0, "a"), (float("nan"), "a"), (float("nan"), None), (None, "b")], "x double, s string")
    out = {r.column_name: r for r in P.profiling.profile_columns(df).collect()}
    assert (out["x"].null_count, out["x"].distinct_count) == (1, 2)
    assert (out["s"].null_count, out["s"].distinct_count) == (1, 2)


def test_latest_drift_with_one_batch_is_info(spark):
    import datetime as dt

    df = spark.createDataFrame([(dt.date(2025, 1, 1),)] * 3, "_ingestion_date date")
    r = Q.latest_drift(df, "t", "_ingestion_date", 20.0).first()
    assert (r.status, r.severity, r.metric) == ("PASSED", "INFO", None)


def _rule_metric(con, r):
    """The metric of one rule computed directly in DuckDB."""
    t, c, kind = r["table_name"], r["column_name"], r["check_type"]
    if kind == "not_empty":
        return con.execute(f"SELECT count(*) FROM {t}").fetchone()[0]
    if kind == "no_nulls":
        return con.execute(f"SELECT count(*) FROM {t} WHERE {c} IS NULL").fetchone()[0]
    if kind == "no_duplicates":
        return con.execute(f"SELECT count(*) - count(DISTINCT coalesce({c}, chr(0))) FROM {t}").fetchone()[0]
    if kind == "valid_values":
        vals = [v for v in r["allowed_values"] if v is not None]
        quoted = ", ".join("'" + v.replace("'", "''") + "'" for v in vals)
        return con.execute(f"SELECT count(DISTINCT {c}) FROM {t} WHERE {c} IS NOT NULL AND {c} NOT IN ({quoted})").fetchone()[0]
    day = con.execute(f"SELECT max(_ingestion_date) FROM {t}").fetchone()[0]
    cur = con.execute(f"SELECT count(*) FROM {t} WHERE _ingestion_date = DATE '{day}'").fetchone()[0]
    prev = con.execute(f"SELECT count(*) FROM {t} WHERE _ingestion_date = DATE '{day}' - INTERVAL 1 DAY").fetchone()[0]
    return None if prev == 0 else abs(cur - prev) / prev * 100


def test_suite_metrics_by_brute_force(spark, sf01):
    from oracle import duck

    con = duck(sf01)
    rules_rows = [r.asDict() for r in P.read_table(spark, sf01, "dq_rules").where("enabled").collect()]
    got = {r.rule_id: r for r in P.quality_suite(spark, sf01).collect()}
    assert set(got) == {r["rule_id"] for r in rules_rows}
    for r in rules_rows:
        want = _rule_metric(con, r)
        res = got[r["rule_id"]]
        if want is None:
            assert res.metric is None and res.status == "PASSED" and res.severity == "INFO"
            continue
        assert abs(res.metric - want) < 1e-9, r
        ok = {"not_empty": want > 0, "row_count_drift": want <= (r["threshold_pct"] or 0)}.get(r["check_type"], want == 0)
        assert res.status == ("PASSED" if ok else "FAILED"), r
        assert res.severity == r["severity"]
    gate = {g.table_name: g for g in P.quality_gate(spark, sf01).collect()}
    for t, g in gate.items():
        mine = [x for x in got.values() if x.check_name.startswith(t + ".")]
        assert g.failed_critical == sum(x.status == "FAILED" and x.severity == "CRITICAL" for x in mine)
        assert g.failed_warning == sum(x.status == "FAILED" and x.severity == "WARNING" for x in mine)


def test_enforce_blocks_on_critical_failure(spark):
    df = spark.createDataFrame([(None,)], "k string")
    with pytest.raises(Q.GateClosed):
        Q.enforce(Q.evaluate(df, [Q.no_nulls("t", "k")]))
    Q.enforce(Q.evaluate(df, [Q.no_nulls("t", "k", severity="WARNING")]))  # warnings never block


def test_rules_without_names_are_reported(spark):
    schema = "rule_id long, table_name string, column_name string, check_type string, severity string, allowed_values array<string>, threshold_pct double"
    rows = spark.createDataFrame([(1, None, None, None, None, None, None)], schema)
    problems = {r.problem for r in rules.validate_rules(spark, rows, {"t": rows}).collect()}
    assert problems == {"unknown_table", "unknown_check", "unknown_severity"}
