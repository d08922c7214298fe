"""Versions, periods and baskets on small made-up rows, against plain Python versions."""

from datetime import date
from itertools import combinations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strata.operators import baskets, history

CUSTOMERS = (
    "ctrl_filename string, ctrl_filepath string, ctrl_timestamp string, customer_id string, customer_name string, email string, "
    "segment string, city string, country string, signup_date string"
)


def snapshot(day, customer="C000001", city="Lyon", country="FR", email="a@x.example", signup="unknown"):
    return ("f", "/f", f"{day} 08:00:00", customer, "A", email, "cafe", city, country, signup)


def test_a_return_to_old_values_is_a_new_version(spark):
    rows = [
        snapshot("2021-01-01"), snapshot("2021-01-01"), snapshot("2021-01-01", city="Aix"), snapshot("2021-07-01", city="Bonn", country="DE"),
        snapshot("2022-01-01", city="Bonn", country="DE"), snapshot("2023-01-01"), snapshot("2023-01-01", email=None), snapshot("2021-07-01", customer="c000001"),
        snapshot("2022-01-01", customer="C000002", signup="2021-12-31"), snapshot("2023-01-01", customer="C000002", signup="31/12/2021"),
    ]
    found = history.customer_history(spark.createDataFrame(rows, CUSTOMERS)).orderBy("customer_id", "valid_from").collect()
    assert [(r.customer_id, r.city, r.valid_from, r.valid_to, r.is_current) for r in found] == [
        ("C000001", "Lyon", date(2021, 1, 1), date(2021, 7, 1), False), ("C000001", "Bonn", date(2021, 7, 1), date(2023, 1, 1), False),
        ("C000001", "Lyon", date(2023, 1, 1), None, True), ("C000002", "Lyon", date(2022, 1, 1), None, True),
    ]


def test_each_sale_counts_once_where_its_customer_was(spark):
    versions = history.customer_history(spark.createDataFrame(
        [snapshot("2021-06-01"), snapshot("2022-06-01", country="DE"), snapshot("2023-06-01", customer="C000002", country="IT")], CUSTOMERS))
    days = ["2021-01-01", "2022-05-31", "2022-06-01", "2022-12-31"]
    sales = [("C000001", f"o{n}", date.fromisoformat(d), 1.0) for n, d in enumerate(days)]
    sales += [("C999999", f"w{n}", date(2022, 1, 1), 1.5) for n in range(100)] + [("C000001", "x", None, 9.0), ("C000002", "o1", date(2022, 1, 1), 2.0)]
    df = spark.createDataFrame(sales, "customer_id string, order_id string, order_date date, revenue double")
    found = {tuple(r) for r in history.territory_revenue(df, versions).collect()}
    assert found == {(2021, "FR", 1.0, 1, 1), (2022, "FR", 1.0, 1, 1), (2022, "DE", 2.0, 2, 1), (2022, "IT", 2.0, 1, 1), (2022, None, 150.0, 100, 1)}
    assert history.territory_revenue(df.where("false"), versions).count() == 0


@given(st.lists(st.sets(st.integers(0, 8), min_size=1), min_size=1, max_size=12), st.sampled_from([0.1, 0.25, 0.5]), st.sampled_from([1, 2, 3, 50]))
@settings(max_examples=8, deadline=None)
def test_frequent_pairs_equal_brute_force(spark, made, share, size):
    before, baskets.SLICE = baskets.SLICE, size
    try:
        rows = [(n, f"p{item}") for n, basket in enumerate(made) for item in basket]
        found = baskets.frequent_pairs(spark.createDataFrame(rows, "basket int, item string"), "basket", "item", share)
        got = {(r.item_a, r.item_b): r.n_together for r in found.collect()}
    finally:
        baskets.SLICE = before
    pairs = [(f"p{a}", f"p{b}") for basket in made for a, b in combinations(sorted(basket), 2)]
    assert got == {p: pairs.count(p) for p in pairs if pairs.count(p) > share * len(made)}


def test_one_huge_basket_is_counted_in_full(spark):
    items = [f"P{n:04d}" for n in range(300)]
    rows = [("0RD00000001", i) for i in items] + [("0RD00000002", i) for i in items[:2]] + [("0RD00000002", None), ("0rd00000003", items[0])]
    found = baskets.product_affinity(spark.createDataFrame(rows, "order_id string, product_id string"))
    assert found.count() == 300 * 299 // 2
    best = found.where(F.col("n_orders") == 2).collect()
    assert [tuple(r) for r in best] == [("P0000", "P0001", 2, 1.0, 1.0)]
