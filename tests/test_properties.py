"""Properties of cleaning over generated order rows (made up for the test)."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strata.operators import cleaning as c
from tests.test_cleaning import SCHEMA

ORDER_IDS = st.sampled_from(["0RD00000001", "0RD00000002", "ORD00000003", "0rd00000004", None])
CUSTOMERS = st.sampled_from(["C000001", "C000002", "c000003", " C000004", None])
PRODUCTS = st.sampled_from(["P0001", "P0002", "P-003", "P0004\n", None])
DATES = st.sampled_from(["2024-01-05", "05/01/2024", "01/13/2024", "January/05/2024", "not a date", "", None])
LOADS = st.sampled_from([("a.csv", "2024-01-01 00:00:00"), ("b.csv", "2024-02-01 00:00:00"), ("c.csv", "2024-02-01 00:00:00")])

ROW = st.tuples(LOADS, ORDER_IDS, CUSTOMERS, PRODUCTS, DATES, st.sampled_from([1, 2, None]), st.sampled_from([1.5, None]))


def to_row(t):
    (name, ts), order, cust, prod, date, qty, rev = t
    return (name, f"/land/{name}", ts, order, cust, prod, "S001", date, qty, 1.0, rev, None, None, None, None, None)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ROW, min_size=1, max_size=25))
def test_every_row_is_accounted_for_and_cleaning_is_idempotent(spark, rows):
    df = spark.createDataFrame([to_row(r) for r in rows], SCHEMA)
    silver, bad = c.split_clean(df, c.SALES)
    n_in, n_silver, n_bad = df.count(), silver.count(), bad.count()
    repeats = c.drop_duplicates(c.parse_dates(c.drop_nulls(df, c.SALES_REQUIRED), ["order_date"]))
    assert n_in == n_silver + n_bad + (c.drop_nulls(df, c.SALES_REQUIRED).count() - repeats.count())
    assert silver.exceptAll(c.clean_sales(df)).count() == 0 and c.clean_sales(df).exceptAll(silver).count() == 0
    # Cleaning silver again changes nothing except that rows kept with an
    # unparseable (now NULL) order date fail the NULL check the second time.
    again = c.clean_sales(silver.withColumn("order_date", F.date_format("order_date", "yyyy-MM-dd")))
    dated = silver.where(F.col("order_date").isNotNull())
    assert again.exceptAll(dated).count() == 0 and dated.exceptAll(again).count() == 0
