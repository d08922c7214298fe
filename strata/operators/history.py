"""Histories: which version of a record was valid when, and what that means for sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.dates import parse_date
from strata.functions.keys import full_match
from strata.functions.money import exact_sum, money
from strata.operators import cleaning as c
from strata.operators.metrics import dated

CUSTOMER_VALUES = ["customer_name", "email", "segment", "city", "country", "signup_date"]
#: Parts into which the sales of one customer are dealt when they meet its history.
PARTS = 16


def version_history(snapshots: DataFrame, key: str, values: list[str], day: str) -> DataFrame:
    """Turn runs of equal snapshots of a record into versions with the period in which they were valid.

    Of several rows of a key on one day the greatest counts (``values`` in
    their order, NULL lowest). A version starts where a value differs from the
    day before on which the key was seen; days without the key change nothing,
    and a return to earlier values is a new version. ``valid_to`` is the start
    of the next version, NULL for the current one.
    """
    daily = snapshots.groupBy(key, day).agg(F.max(F.struct(*values)).alias("version"))
    along = Window.partitionBy(key).orderBy(day)  # one row for each snapshot of a key
    before, first = F.lag("version").over(along), F.row_number().over(along) == 1
    starts = daily.withColumn("starts", first | ~F.col("version").eqNullSafe(before)).where("starts")
    valid_to = F.lead(day).over(along)
    return starts.withColumn("valid_to", valid_to).select(
        key, *[F.col(f"version.{v}").alias(v) for v in values], F.col(day).alias("valid_from"), "valid_to", F.col("valid_to").isNull().alias("is_current"))


def customer_history(feed: DataFrame) -> DataFrame:
    """The versions of every customer over all master snapshots; incomplete rows and misspelt ids are left out."""
    rows = c.drop_nulls(feed).where(full_match("customer_id", c.CUSTOMER_ID_FORMAT))
    rows = rows.withColumns({"signup_date": parse_date("signup_date"), "day": F.to_date(F.substring("ctrl_timestamp", 1, 10))})
    return version_history(rows, "customer_id", CUSTOMER_VALUES, "day")


def with_country(sales: DataFrame, history: DataFrame) -> DataFrame:
    """Sales with the ``country`` in which their customer was on the order date; orders before the first version take that one.

    All versions of a customer come as one row, so that no sale is doubled;
    customers without a history have a NULL country. A customer with a large
    share of all sales is dealt to several parts.
    """
    periods = F.array_sort(F.collect_list(F.struct("valid_from", "country")))
    parts = F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1)))
    moves = history.groupBy("customer_id").agg(periods.alias("periods")).withColumn("part", parts)
    part = F.pmod(F.xxhash64("order_id"), F.lit(PARTS)).cast("int")
    joined = sales.drop("country").withColumn("part", part).join(moves, ["customer_id", "part"], "left")
    begun = F.size(F.filter("periods", lambda p: p["valid_from"] <= F.col("order_date")))
    return joined.withColumn("country", F.element_at("periods", F.greatest(begun, F.lit(1)))["country"]).drop("part", "periods")


def territory_revenue(sales: DataFrame, history: DataFrame) -> DataFrame:
    """Revenue, orders and customers by year and the country in which the customer then was."""
    placed = with_country(dated(sales).select("customer_id", "order_id", "order_date", "year", "revenue"), history)
    return placed.groupBy("year", "country").agg(
        money(exact_sum("revenue")).alias("revenue"), F.count_distinct("order_id").alias("n_orders"),
        F.count_distinct("customer_id").alias("n_customers"))


ORDER_VALUES = ["customer_id", "product_id", "store_id", "order_date", "quantity", "unit_price", "revenue"]


def current_orders(sales: DataFrame) -> DataFrame:
    """One row for each order after corrections: its latest version, the number of versions, and the revenue counted too much.

    A version is what rows with equal values have in common, dated by its
    earliest load, so that an old version delivered again stays old. Ties go to
    the greatest values, NULL lowest. Silver keeps every version;
    ``excess_revenue`` is what its sum has beyond the current revenue.
    """
    versions = sales.groupBy("order_id", *ORDER_VALUES).agg(F.min("ctrl_timestamp").alias("since"), exact_sum("revenue").alias("total"))
    orders = versions.groupBy("order_id").agg(
        F.max(F.struct("since", *ORDER_VALUES)).alias("last"), F.count("*").alias("versions"), F.sum("total").alias("total"))
    excess = F.coalesce(F.col("total"), F.lit(0)) - F.coalesce(F.col("last.revenue").cast("decimal(18,2)"), F.lit(0))
    return orders.select("order_id", *[F.col(f"last.{v}").alias(v) for v in ORDER_VALUES], "versions", money(excess).alias("excess_revenue"))
