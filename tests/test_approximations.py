"""Approximate reports stay within their error bounds against exact answers on the tables."""

import math

import pytest
from pyspark.sql import functions as F

from strata.operators.metrics import dated
from strata.plans import reports, silver
from tests.compare import data_dir


@pytest.fixture(scope="module")
def sales_rows(spark):
    return silver.silver_sales(spark, data_dir("sf0.01"))


def test_approx_distinct_customers(spark, sales_rows):
    exact = dated(sales_rows).groupBy("store_id", "year", "month").agg(F.count_distinct("customer_id").alias("n"))
    got = reports.approx_distinct_customers(spark, data_dir("sf0.01"))
    j = exact.join(got, ["store_id", "year", "month"], "full_outer").collect()
    assert all(r.n is not None and r.approx_customers is not None for r in j)
    errors = [abs(r.approx_customers - r.n) / r.n for r in j]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_order_value_quantiles_positions(spark, sales_rows):
    by_store = {}
    for r in sales_rows.where(F.col("revenue").isNotNull()).select("store_id", "revenue").collect():
        by_store.setdefault(r.store_id, []).append(r.revenue)
    for r in reports.order_value_quantiles(spark, data_dir("sf0.01")).collect():
        values = sorted(by_store[r.store_id])
        n = len(values)
        assert r.n_orders == n
        for q, got in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.99, r.p99)):
            exact_pos = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(values) if v == got]
            assert positions, (r.store_id, q, got)
            tolerance = max(1, math.ceil(0.01 * n))
            assert min(abs(p - exact_pos) for p in positions) <= tolerance


def test_heavy_hitters(spark, sales_rows):
    total = sales_rows.count()
    exact = {r.customer_id: r["count"] for r in sales_rows.groupBy("customer_id").count().collect()}
    got = {r.customer_id: r for r in reports.heavy_hitter_customers(spark, data_dir("sf0.01")).collect()}
    assert {c for c, n in exact.items() if n >= 0.01 * total} <= set(got)
    assert all(exact[c] >= 0.005 * total for c in got)
    assert all(abs(r.approx_rows - exact[c]) <= 0.005 * total for c, r in got.items())
    assert "C999999" in got
