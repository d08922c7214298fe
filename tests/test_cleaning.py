"""Cleaning rules on small frames, including odd rows."""

import pytest
from pyspark.sql import functions as F

from strata.operators import cleaning as c

SCHEMA = (
    "ctrl_filename string, ctrl_filepath string, ctrl_timestamp string, order_id string, customer_id string, "
    "product_id string, store_id string, order_date string, quantity int, unit_price double, revenue double, "
    "sales_rep string, channel string, payment_ref string, po_number string, gift_note string"
)


def row(file="f1.csv", ts="2024-01-01 00:00:00", order="0RD00000001", cust="C000001", prod="P0001", store="S001",
        date="2024-01-05", qty=1, price=1.0, rev=1.0, note=None):
    return (file, f"/land/{file}", ts, order, cust, prod, store, date, qty, price, rev, None, None, None, None, note)


def test_drop_nulls_keeps_empty_and_optional(spark):
    rows = [row(), row(note=""), row(rev=None), row(rev=float("nan")), row(order=""), row(store=None)]
    df = spark.createDataFrame(rows, SCHEMA)
    out = c.drop_nulls(df, c.SALES_REQUIRED)
    assert out.count() == 3
    assert {r.order_id for r in out.collect()} == {"0RD00000001", ""}


def test_drop_duplicates_keeps_earliest_load(spark):
    rows = [
        row(file="b.csv", ts="2024-02-01 00:00:00"),
        row(file="a.csv", ts="2024-02-01 00:00:00"),
        row(file="z.csv", ts="2024-01-15 00:00:00"),
        row(file="z.csv", ts="2024-01-15 00:00:00", qty=2, rev=2.0),
    ]
    out = c.drop_duplicates(spark.createDataFrame(rows, SCHEMA))
    got = sorted((r.quantity, r.ctrl_filepath) for r in out.collect())
    assert got == [(1, "/land/z.csv"), (2, "/land/z.csv")]


def test_drop_duplicates_ties_by_path_and_nulls_equal(spark):
    rows = [row(file="b.csv", note=None), row(file="a.csv", note=None)]
    out = c.drop_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [r.ctrl_filepath for r in out] == ["/land/a.csv"]


def test_clean_sales_checks_keys_after_dedup(spark):
    rows = [row(), row(order="ORD00000001"), row(cust="c000001"), row(prod="P-001"), row(date="not a date")]
    out = c.clean_sales(spark.createDataFrame(rows, SCHEMA))
    got = sorted((r.order_id, r.order_date is None) for r in out.collect())
    assert got == [("0RD00000001", False), ("0RD00000001", True)]


def test_split_clean_accounts_for_every_row(spark):
    rows = [
        row(), row(), row(ts="2024-03-01 00:00:00", file="later.csv"),
        row(order=None), row(order=None), row(cust=None, prod=None),
        row(order="0RD1", cust="x"), row(date="2024-01-05"), row(date="05/01/2024"),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    silver, bad = c.split_clean(df, c.SALES)
    n_silver, n_bad = silver.count(), bad.count()
    repeats = df.count() - n_silver - n_bad
    assert (n_silver, n_bad, repeats) == (1, 4, 4)
    reasons = sorted(tuple(r.reasons) for r in bad.collect())
    assert reasons == [("key:customer_id", "key:order_id"), ("null:customer_id", "null:product_id"),
                       ("null:order_id",), ("null:order_id",)]


def test_cleaning_is_idempotent(spark):
    rows = [row(), row(date="05/01/2024", file="x.csv"), row(order="bad"), row(rev=None)]
    once = c.clean_sales(spark.createDataFrame(rows, SCHEMA))
    twice = c.clean_sales(once.withColumn("order_date", F.date_format("order_date", "yyyy-MM-dd")))
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_calendar_key_must_parse(spark):
    schema = "ctrl_filename string, ctrl_filepath string, ctrl_timestamp string, date string, year int"
    rows = [("c", "/c", "t", "01/02/2021", 2021), ("c", "/c", "t", "2021-02-01", 2021), ("c", "/c", "t", "31/02/2023", 2023)]
    silver, bad = c.split_clean(spark.createDataFrame(rows, schema), c.CALENDAR)
    assert silver.count() == 1
    assert [tuple(r.reasons) for r in bad.collect()] == [("key:date",)]


@pytest.mark.parametrize("after,until,expected", [("2024-01-01 00:00:00", None, 2), ("2023-01-01 00:00:00", "2024-01-01 00:00:00", 1)])
def test_changes_since(spark, after, until, expected):
    rows = [row(ts="2024-01-01 00:00:00"), row(ts="2024-02-01 00:00:00"), row(ts="2024-03-01 00:00:00")]
    assert c.changes_since(spark.createDataFrame(rows, SCHEMA), after, until).count() == expected
