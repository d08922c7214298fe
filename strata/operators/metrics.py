"""Gold metrics over silver sales.

Every metric aggregates first and joins or windows afterwards, so shuffles
carry one row per group rather than one per sale. Hot keys (the walk-in
account, the web shop) are absorbed by partial aggregation before the
exchange; distinct counts are planned by Spark as a two-level aggregate keyed
by ``(group, order_id)``, which spreads a hot group over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.money import exact_sum, money

# Loyalty tiers by number of distinct orders: (name, lowest count, highest count).
LOYALTY_TIERS = (("inactive", 0, 0), ("occasional", 1, 7), ("regular", 8, 12), ("loyal", 13, None))


def dated(sales: DataFrame) -> DataFrame:
    """Sales with a known order date, with ``year`` and ``month`` added."""
    return sales.where(F.col("order_date").isNotNull()).withColumns(
        {"year": F.year("order_date"), "month": F.month("order_date")}
    )


def monthly_revenue(sales: DataFrame) -> DataFrame:
    """``(year, month, monthly_revenue)`` for months that have sales."""
    return (
        dated(sales)
        .groupBy("year", "month")
        .agg(money(exact_sum("revenue")).alias("monthly_revenue"))
    )


def previous_period(df: DataFrame, value: str, order_by: list[str], partition_by: list[str] | None = None,
                    name: str | None = None) -> DataFrame:
    """Attach the ``value`` of the previous row in ``order_by`` order.

    Meant for already-aggregated periods: without ``partition_by`` the window
    is a single partition, which is only bounded because there is one row per
    period.
    """
    w = Window.partitionBy(*(partition_by or [])).orderBy(*order_by)
    return df.withColumn(name or f"prev_{value}", F.lag(value).over(w))


def growth_rate(current: Column, previous: Column) -> Column:
    """Percent change from ``previous`` to ``current`` on decimal values.

    Rounded half away from zero to 2 places; NULL if ``previous`` is NULL or 0.
    """
    cur = current.cast("decimal(20,2)")
    prev = previous.cast("decimal(20,2)")
    return F.when(prev.isNull() | (prev == 0), F.lit(None)).otherwise(
        F.round((cur - prev) * 100 / prev, 2)
    ).cast("double")


def with_growth(df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
    prev = previous_period(df, "monthly_revenue", ["year", "month"], partition_by, name="prev_month_revenue")
    return prev.withColumn("mom_growth_rate", growth_rate(F.col("monthly_revenue"), F.col("prev_month_revenue")))


def monthly_metrics(sales: DataFrame) -> DataFrame:
    """Monthly revenue, the previous month present and the growth in percent."""
    return with_growth(monthly_revenue(sales)).select(
        "year", "month", "monthly_revenue", "prev_month_revenue", "mom_growth_rate"
    )


def lapsed_customers(sales: DataFrame, base_year: int = 2023, next_year: int = 2024) -> DataFrame:
    """Customers with sales in ``base_year`` and none in ``next_year``.

    One pass: a conditional aggregate per customer replaces an anti join.
    """
    d = dated(sales).where(F.col("year").isin(base_year, next_year))
    in_base = F.col("year") == base_year
    per = d.groupBy("customer_id").agg(
        F.count_distinct(F.when(in_base, F.col("order_id"))).alias("base_orders"),
        exact_sum(F.when(in_base, F.col("revenue"))).alias("_rev"),
        F.max(F.when(in_base, F.col("order_date"))).alias("last_order_date"),
        F.max((F.col("year") == next_year).cast("int")).alias("_next"),
    )
    return per.where((F.col("base_orders") > 0) & (F.col("_next") == 0)).select(
        "customer_id", "base_orders", money(F.col("_rev")).alias("base_revenue"), "last_order_date"
    )


def store_metrics(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Orders, customers, revenue and average order value per store.

    Every store id found in sales or in the store table gets a row; a store
    without sales has zero counts and revenue and a NULL average.
    """
    per = sales.groupBy("store_id").agg(
        F.count_distinct("order_id").alias("n_orders"),
        F.count_distinct("customer_id").alias("n_customers"),
        exact_sum("revenue").alias("_rev"),
    )
    ids = stores.select("store_id").where(F.col("store_id").isNotNull()).distinct()
    joined = ids.join(per, "store_id", "full_outer")
    rev = F.coalesce(F.col("_rev"), F.lit(0).cast("decimal(28,2)"))
    n = F.coalesce(F.col("n_orders"), F.lit(0).cast("bigint"))
    return joined.select(
        "store_id",
        n.alias("n_orders"),
        F.coalesce(F.col("n_customers"), F.lit(0).cast("bigint")).alias("n_customers"),
        money(rev).alias("total_revenue"),
        money(F.try_divide(rev, F.when(n > 0, n))).alias("avg_order_value"),
    )


def tier_of(n_orders: Column, tiers=LOYALTY_TIERS) -> Column:
    expr = None
    for name, low, high in tiers:
        cond = n_orders >= low if high is None else n_orders.between(low, high)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def customer_loyalty_tiers(sales: DataFrame, customers: DataFrame, tiers=LOYALTY_TIERS) -> DataFrame:
    """Each known customer's orders, revenue, tier and first and last order dates."""
    ids = customers.select("customer_id").distinct()
    per = sales.groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("n_orders"),
        exact_sum("revenue").alias("_rev"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    joined = ids.join(per, "customer_id", "left")
    n = F.coalesce(F.col("n_orders"), F.lit(0).cast("bigint"))
    return joined.select(
        "customer_id",
        n.alias("n_orders"),
        F.coalesce(F.col("_rev"), F.lit(0).cast("decimal(28,2)")).alias("_rev"),
        tier_of(n, tiers).alias("tier"),
        "first_order_date",
        "last_order_date",
    )


def loyalty_metrics(sales: DataFrame, customers: DataFrame, tiers=LOYALTY_TIERS) -> DataFrame:
    """Customers, orders and revenue per loyalty tier; every tier has a row."""
    per = customer_loyalty_tiers(sales, customers, tiers)
    agg = per.groupBy("tier").agg(
        F.count("*").alias("n_customers"),
        F.sum("n_orders").alias("n_orders"),
        F.sum("_rev").alias("_rev"),
    )
    spark = sales.sparkSession
    names = spark.createDataFrame([(t[0],) for t in tiers], "tier string")
    out = names.join(agg, "tier", "left")
    n = F.coalesce(F.col("n_customers"), F.lit(0).cast("bigint"))
    rev = F.coalesce(F.col("_rev"), F.lit(0).cast("decimal(38,2)"))
    return out.select(
        "tier",
        n.alias("n_customers"),
        F.coalesce(F.col("n_orders"), F.lit(0).cast("bigint")).alias("n_orders"),
        money(rev).alias("total_revenue"),
        money(F.try_divide(rev, F.when(n > 0, n))).alias("avg_revenue_per_customer"),
    )


def loyalty_tier_table(sales: DataFrame, customers: DataFrame, tiers=LOYALTY_TIERS) -> DataFrame:
    """Public form of :func:`customer_loyalty_tiers` with revenue as a double."""
    per = customer_loyalty_tiers(sales, customers, tiers)
    return per.select(
        "customer_id", "n_orders", money(F.col("_rev")).alias("revenue"), "tier", "first_order_date", "last_order_date"
    )

