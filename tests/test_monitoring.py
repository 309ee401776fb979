import datetime as dt
import math

import pytest

from oracle import assert_same, duck
from strata.operators import monitoring
from strata.plans import monitoring as P
from strata.plans import quality as QP
from table_dirs import data_dir


@pytest.mark.parametrize(
    "name", ["late_arrival_report", "order_status_transitions", "repeated_bronze_loads", "batch_volume_anomalies"]
)
def test_monitoring_matches_sql(spark, sf01, name):
    assert_same(getattr(P, name)(spark, sf01), sf01, getattr(P, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", ["late_arrival_report", "order_status_transitions"])
def test_monitoring_on_odd_rows(spark, odd_dir, name):
    assert_same(getattr(P, name)(spark, odd_dir), odd_dir, getattr(P, name.upper() + "_SQL"))


def _volume_rule_violations(rows):
    """Rows breaking the volume rule: systems with median >= 200, median per weekday."""
    from collections import defaultdict
    from statistics import median

    by_system = defaultdict(list)
    by_weekday = defaultdict(list)
    for r in rows:
        by_system[r._source_system].append(r.row_count)
        by_weekday[(r._source_system, r.batch_date.weekday())].append(r.row_count)
    bad = []
    for r in rows:
        if median(by_system[r._source_system]) < 200:
            continue
        m = median(by_weekday[(r._source_system, r.batch_date.weekday())])
        if (r.row_count < 0.5 * m or r.row_count > 2 * m) and not r.is_anomaly:
            bad.append(r)
        if abs(r.row_count - m) <= 0.1 * m and r.is_anomaly:
            bad.append(r)
    return bad


def test_volume_anomalies_rule_at_scale(spark):
    rows = P.batch_volume_anomalies(spark, data_dir("0.1")).collect()
    assert rows and not _volume_rule_violations(rows)
    days = {r.batch_date for r in rows}
    first, last = min(days), max(days)
    assert len(days) == (last - first).days + 1  # missing days are present with 0


def test_volume_anomalies_synthetic(spark):
    base = dt.date(2025, 1, 6)
    rows = [(base + dt.timedelta(days=i), "s", 1000) for i in range(56)]
    rows[14] = (rows[14][0], "s", 300)  # a third of normal
    rows[21] = (rows[21][0], "s", 2500)
    rows[28] = (rows[28][0], "s", 950)
    vol = spark.createDataFrame(rows, "batch_date date, _source_system string, row_count long")
    out = {r.batch_date: r for r in monitoring.volume_anomalies(vol).collect()}
    assert out[rows[14][0]].is_anomaly and out[rows[21][0]].is_anomaly
    assert not out[rows[28][0]].is_anomaly
    assert not _volume_rule_violations(list(out.values()))


def test_amount_outliers_rule(spark, sf01):
    out = P.order_amount_outliers(spark, sf01).collect()
    con = duck(sf01)
    med = dict(
        con.execute(
            """SELECT product_id, median(order_amount) FROM silver_orders
               WHERE order_amount > 0 AND NOT isnan(order_amount) AND order_amount < 'Infinity'::DOUBLE
               GROUP BY 1 HAVING count(*) >= 30"""
        ).fetchall()
    )
    flagged = {(r.order_id, r._ingestion_date, r.order_amount) for r in out}
    must = con.execute(
        """SELECT order_id, _ingestion_date, order_amount, product_id FROM silver_orders
           WHERE order_amount > 0 AND NOT isnan(order_amount)"""
    ).fetchall()
    for oid, day, amount, product in must:
        m = med.get(product)
        if m is None:
            continue
        if amount > 1000 * m:
            assert (oid, day, amount) in flagged
        if 0.2 * m <= amount <= 5 * m:
            assert (oid, day, amount) not in flagged
    assert all(r.score > 0 for r in out)


def test_approx_distinct_customers(spark, sf01):
    got = {(r.order_date, r.region): r.approx_customers for r in QP.approx_distinct_customers_daily(spark, sf01).collect()}
    exact = duck(sf01).execute(
        """SELECT CAST(timezone('UTC', order_date) AS DATE), upper(trim(region, ' ')),
                  count(DISTINCT nullif(trim(customer_id, ' '), ''))
           FROM bronze_orders WHERE _corrupt_record IS NULL AND order_date IS NOT NULL GROUP BY 1, 2"""
    ).fetchall()
    within5 = 0
    counted = 0
    for day, region, n in exact:
        if n == 0:
            continue
        counted += 1
        est = got[(day, region)]
        assert abs(est - n) <= 0.1 * n
        within5 += abs(est - n) <= 0.05 * n
    assert within5 >= 0.95 * counted


def test_approx_quantiles_ranks(spark, sf01):
    got = {r.region: r for r in QP.approx_amount_quantiles(spark, sf01).collect()}
    con = duck(sf01)
    rows = con.execute(
        """SELECT region, list(order_amount ORDER BY order_amount) FROM silver_orders
           WHERE _dq_amount_valid AND order_amount > 0 AND NOT isnan(order_amount) GROUP BY 1"""
    ).fetchall()
    for region, values in rows:
        n = len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            exact_rank = math.ceil(q * n)
            v = getattr(got[region], col)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - exact_rank) for r in ranks) <= 0.01 * n


def test_approx_top_products(spark, sf01):
    got = {r.product_id: r.approx_orders for r in QP.approx_top_products(spark, sf01).collect()}
    con = duck(sf01)
    exact = con.execute(
        """SELECT product_id, count(*) FROM silver_orders WHERE order_status = 'COMPLETED' AND product_id IS NOT NULL
           GROUP BY 1 ORDER BY 2 DESC"""
    ).fetchall()
    n = sum(c for _, c in exact)
    counts = dict(exact)
    twentieth = exact[19][1]
    assert len(got) <= 20
    for p, est in got.items():
        assert abs(est - counts[p]) <= 0.001 * n
    for p, c in exact:
        if c > twentieth + 0.002 * n:
            assert p in got


def test_approx_profile_close_to_exact(spark, sf01):
    exact = {r.column_name: r for r in QP.profile_columns(spark, sf01).collect()}
    for r in QP.approx_column_profile(spark, sf01).collect():
        e = exact[r.column_name]
        assert (r.row_count, r.null_count) == (e.row_count, e.null_count)
        tol = 0.05 if e.distinct_count > 1000 else 0.10
        assert abs(r.approx_distinct - e.distinct_count) <= tol * e.distinct_count


def test_silver_freshness_matches_sql(spark, sf01):
    assert_same(P.silver_freshness(spark, sf01), sf01, P.SILVER_FRESHNESS_SQL)


def test_feed_drift_shares(spark, sf01):
    rows = P.customer_feed_drift(spark, sf01).orderBy("feed_date").collect()
    assert len(rows) == 90 and rows[0].trailing_median is None and not rows[0].is_unusual
    for r in rows:
        assert r.change_share is None or 0.0 <= r.change_share <= 1.0
        assert r.is_unusual == bool(r.change_share is not None and r.trailing_median is not None
                                    and r.change_share > 2.0 * r.trailing_median)


def test_feed_drift_trailing_median_by_brute_force(spark, sf01):
    from statistics import median

    rows = P.customer_feed_drift(spark, sf01).orderBy("feed_date").collect()
    for i, r in enumerate(rows):
        window = [x.change_share for x in rows[max(0, i - 7):i] if x.change_share is not None]
        want = median(window) if window else None
        assert (r.trailing_median is None and want is None) or abs(r.trailing_median - want) < 1e-12
