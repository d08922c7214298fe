"""Reporting on silver sales: enrichment, rankings, cohorts and approximations.

Every query aggregates at the finest grain it needs before any join or
window, so what moves between stages is one row per group. Dimensions are
reduced to one row per id by an aggregate (not a window), and joins are left
for Catalyst and adaptive execution to plan: the small product, store and
calendar dimensions turn into broadcast joins from their measured size, and
the customer dimension stays a shuffle join that skew handling can split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.money import exact_sum, money, round_ratio
from strata.functions.text import normalize_label
from strata.operators.metrics import dated, monthly_revenue, with_growth
from strata.operators.ranking import equal_buckets, global_positions


def latest_by_id(df: DataFrame, key: str, attrs: list[str], order_first: str = "ctrl_timestamp") -> DataFrame:
    """One row per ``key``: the latest ``order_first``, ties to the greatest attributes."""
    best = F.max(F.struct(order_first, *attrs)).alias("_best")
    return df.groupBy(key).agg(best).select(key, *[F.col(f"_best.{a}").alias(a) for a in attrs])


def sales_enriched(sales: DataFrame, products: DataFrame, stores: DataFrame, customers: DataFrame) -> DataFrame:
    """Each silver sale once, with product, store and customer attributes."""
    prod = latest_by_id(products, "product_id", ["product_name", "brand", "category"])
    store = latest_by_id(stores, "store_id", ["store_name", "store_type", "city"]).withColumnRenamed("city", "store_city")
    cust = latest_by_id(customers, "customer_id", ["segment"])
    base = sales.select("order_id", "customer_id", "product_id", "store_id", "order_date", "quantity", "revenue")
    return (
        base.join(prod, "product_id", "left")
        .join(store, "store_id", "left")
        .join(cust, "customer_id", "left")
        .select(
            "order_id", "customer_id", "product_id", "store_id", "order_date", "quantity", "revenue",
            "product_name", "brand", "category", "store_name", "store_type", "store_city", "segment",
        )
    )


def top_products_monthly(sales: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` products with the highest revenue in each month."""
    per = dated(sales).groupBy("year", "month", "product_id").agg(
        exact_sum("revenue").alias("_rev"), F.count_distinct("order_id").alias("n_orders")
    )
    w = Window.partitionBy("year", "month").orderBy(F.col("_rev").desc(), F.col("product_id").asc())
    ranked = per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("year", "month", "rank", "product_id", money(F.col("_rev")).alias("revenue"), "n_orders")


def brand_category_revenue(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, units and orders by year, brand and category."""
    prod = latest_by_id(products, "product_id", ["product_name", "brand", "category"])
    d = dated(sales).select("year", "product_id", "order_id", "quantity", "revenue").join(prod, "product_id", "left")
    return d.groupBy("year", "brand", "category").agg(
        money(exact_sum("revenue")).alias("revenue"),
        F.sum(F.col("quantity").cast("bigint")).alias("units"),
        F.count_distinct("order_id").alias("n_orders"),
    )


def _month_index(year: Column, month: Column) -> Column:
    return year * 12 + month - 1


def customer_months(sales: DataFrame) -> DataFrame:
    """One row per customer and month with sales, with the month's revenue and the first month."""
    per = dated(sales).groupBy("customer_id", "year", "month").agg(exact_sum("revenue").alias("_rev"))
    per = per.withColumn("_m", _month_index(F.col("year"), F.col("month")))
    return per.withColumn("_first", F.min("_m").over(Window.partitionBy("customer_id")))


def customer_cohort_retention(sales: DataFrame) -> DataFrame:
    """Share of each monthly cohort of first-time buyers still buying N months later."""
    cm = customer_months(sales).withColumn("month_offset", (F.col("_m") - F.col("_first")).cast("int"))
    per = cm.groupBy("_first", "month_offset").agg(F.count("*").alias("customers"))
    size = F.max(F.when(F.col("month_offset") == 0, F.col("customers"))).over(Window.partitionBy("_first"))
    out = per.withColumn("cohort_size", size)
    cohort = F.make_date((F.col("_first") / 12).cast("int"), (F.col("_first") % 12 + 1).cast("int"), F.lit(1))
    return out.select(
        cohort.alias("cohort_month"), "month_offset", "customers", "cohort_size",
        round_ratio(F.col("customers"), F.col("cohort_size"), 4).alias("retention"),
    )


def new_vs_returning_monthly(sales: DataFrame) -> DataFrame:
    """Per month, first-time and returning customers and their revenue."""
    cm = customer_months(sales).withColumn("_new", F.col("_m") == F.col("_first"))
    zero = F.lit(0).cast("decimal(28,2)")
    agg = cm.groupBy("year", "month").agg(
        F.count(F.when(F.col("_new"), 1)).alias("new_customers"),
        F.count(F.when(~F.col("_new"), 1)).alias("returning_customers"),
        F.coalesce(F.sum(F.when(F.col("_new"), F.col("_rev"))), zero).alias("_nr"),
        F.coalesce(F.sum(F.when(~F.col("_new"), F.col("_rev"))), zero).alias("_rr"),
    )
    return agg.select(
        "year", "month", "new_customers", "returning_customers",
        money(F.col("_nr")).alias("new_revenue"), money(F.col("_rr")).alias("returning_revenue"),
    )


def store_channel_share(sales: DataFrame) -> DataFrame:
    """Revenue per store, quarter and normalised channel, and its share of the store's revenue in that quarter.

    Returns count as negative revenue; the share is NULL where the store's total is 0.
    """
    d = dated(sales).withColumns({"channel": normalize_label("channel"), "quarter": F.quarter("order_date")})
    sums = d.groupBy("store_id", "year", "quarter", "channel").agg(exact_sum("revenue").alias("_rev"))
    total = F.sum("_rev").over(Window.partitionBy("store_id", "year", "quarter")).cast("double")
    share = F.when(total != 0, F.col("_rev").cast("double") / total)
    return sums.select("store_id", "year", "quarter", "channel", money(F.col("_rev")).alias("revenue"), share.alias("share"))


def channel_mix_monthly(sales: DataFrame) -> DataFrame:
    """Orders and revenue per normalised channel and month."""
    d = dated(sales).withColumn("channel", normalize_label("channel"))
    return d.groupBy("year", "month", "channel").agg(
        F.count_distinct("order_id").alias("n_orders"), money(exact_sum("revenue")).alias("revenue")
    )


def rfm_scores(sales: DataFrame, as_of: str = "2025-01-01", buckets: int = 5) -> DataFrame:
    """Recency, frequency and money scores 1..``buckets`` for every buying customer.

    Scores come from exact global positions (worst first, ties by id), taken
    by a distributed sort rather than a single-task window.
    """
    per = dated(sales).groupBy("customer_id").agg(
        F.max("order_date").alias("_last"),
        F.count_distinct("order_id").alias("frequency"),
        exact_sum("revenue").alias("_rev"),
    )
    base = per.select(
        "customer_id",
        F.datediff(F.to_date(F.lit(as_of)), F.col("_last")).cast("int").alias("recency_days"),
        "frequency",
        money(F.col("_rev")).alias("monetary"),
    )
    r, n = global_positions(base, [F.col("recency_days").desc(), F.col("customer_id").asc()], "_r")
    f, _ = global_positions(r, [F.col("frequency").asc(), F.col("customer_id").asc()], "_f")
    m, _ = global_positions(f, [F.col("monetary").asc(), F.col("customer_id").asc()], "_mo")
    return m.select(
        "customer_id", "recency_days", "frequency", "monetary",
        equal_buckets(F.col("_r"), n, buckets).alias("r_score"),
        equal_buckets(F.col("_f"), n, buckets).alias("f_score"),
        equal_buckets(F.col("_mo"), n, buckets).alias("m_score"),
    )


def approx_distinct_customers(sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per store and month."""
    return dated(sales).groupBy("store_id", "year", "month").agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_customers")
    )


def order_value_quantiles(sales: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 99th percentile of order revenue per store.

    ``percentile_approx`` merges per-task sketches, so a store holding a third
    of all rows is still summarised in parallel.
    """
    q = F.percentile_approx("revenue", [0.25, 0.5, 0.75, 0.99], accuracy)
    agg = sales.where(F.col("revenue").isNotNull()).groupBy("store_id").agg(
        F.count("*").alias("n_orders"), q.alias("_q")
    )
    return agg.select("store_id", "n_orders", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p25", "p50", "p75", "p99"])])


def heavy_hitter_customers(sales: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Customers holding at least ``min_share`` of silver order rows.

    The per-customer counts are exact (partial aggregation makes them cheap
    even for the hottest key), which is within any approximation bound. They
    are checkpointed once, so the total comes from them without a second
    pass over sales.
    """
    counts = sales.groupBy("customer_id").agg(F.count("*").alias("_n")).checkpoint(eager=True)
    total = counts.agg(F.sum("_n")).first()[0] or 0
    share = F.col("_n") / F.lit(max(total, 1))
    return counts.where(share >= min_share).select(
        "customer_id", F.col("_n").cast("double").alias("approx_rows"), share.cast("double").alias("share")
    )


def store_monthly_metrics(sales: DataFrame) -> DataFrame:
    """Monthly revenue and month-on-month growth per store."""
    per = dated(sales).groupBy("store_id", "year", "month").agg(money(exact_sum("revenue")).alias("monthly_revenue"))
    return with_growth(per, ["store_id"]).select(
        "store_id", "year", "month", "monthly_revenue", "prev_month_revenue", "mom_growth_rate"
    )


def yearly_lapse_rates(sales: DataFrame) -> DataFrame:
    """For each year but the last, active customers, those lapsing the next year and their spend."""
    cy = dated(sales).groupBy("customer_id", "year").agg(exact_sum("revenue").alias("_rev")).checkpoint(eager=True)
    nxt = cy.select("customer_id", (F.col("year") - 1).alias("year"), F.lit(True).alias("_next"))
    last_year = cy.agg(F.max("year")).first()[0]
    j = cy.where(F.col("year") < F.lit(last_year)).join(nxt, ["customer_id", "year"], "left")
    lapsed = F.col("_next").isNull()
    agg = j.groupBy("year").agg(
        F.count("*").alias("active"),
        F.count(F.when(lapsed, 1)).alias("lapsed"),
        F.coalesce(F.sum(F.when(lapsed, F.col("_rev"))), F.lit(0).cast("decimal(38,2)")).alias("_lr"),
    )
    return agg.select(
        F.col("year").alias("base_year"), "active", "lapsed",
        round_ratio(F.col("lapsed"), F.col("active"), 4).alias("lapse_rate"),
        money(F.col("_lr")).alias("lapsed_revenue"),
    )


def monthly_revenue_calendar(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Monthly revenue over every calendar month (0 without sales) with growth."""
    months = calendar.select("year", "month").distinct()
    full = months.join(monthly_revenue(sales), ["year", "month"], "full_outer").withColumn(
        "monthly_revenue", F.coalesce(F.col("monthly_revenue"), F.lit(0.0))
    )
    return with_growth(full).select("year", "month", "monthly_revenue", "prev_month_revenue", "mom_growth_rate")


def fiscal_period_revenue(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Revenue and orders per fiscal period via the calendar; unmatched dates form a NULL period."""
    days = calendar.select(F.col("date").alias("order_date"), "fiscal_period")
    bounds = calendar.groupBy("fiscal_period").agg(F.min("date").alias("first_day"), F.max("date").alias("last_day"))
    d = sales.where(F.col("order_date").isNotNull()).select("order_date", "order_id", "revenue")
    per = d.join(days, "order_date", "left").groupBy("fiscal_period").agg(
        money(exact_sum("revenue")).alias("revenue"), F.count_distinct("order_id").alias("n_orders")
    )
    return per.join(bounds, per["fiscal_period"].eqNullSafe(bounds["fiscal_period"]), "left").select(
        per["fiscal_period"], "revenue", "n_orders", "first_day", "last_day"
    )


CUSTOMER_ATTRS = ["customer_name", "email", "segment", "city", "country", "signup_date"]


def current_customers(customers: DataFrame) -> DataFrame:
    """The latest silver version of each customer id, its first sighting and version count."""
    agg = customers.groupBy("customer_id").agg(
        F.max(F.struct("ctrl_timestamp", *CUSTOMER_ATTRS)).alias("_b"),
        F.min("ctrl_timestamp").alias("first_seen"),
        F.count("*").alias("versions"),
    )
    return agg.select(
        "customer_id", *[F.col(f"_b.{a}").alias(a) for a in CUSTOMER_ATTRS],
        F.col("_b.ctrl_timestamp").alias("ctrl_timestamp"), "first_seen", "versions",
    )


def snapshot_diff(old: DataFrame, new: DataFrame, key: str, attrs: list[str]) -> DataFrame:
    """Compare two keyed snapshots: insert, delete, update or unchanged per key.

    Each side first keeps one row per key (the greatest attribute tuple).
    Values are compared NULL-safely; the row shown is the new one, or the old
    one for a delete.
    """
    def one(df: DataFrame, tag: str) -> DataFrame:
        agg = df.groupBy(key).agg(F.max(F.struct(*attrs)).alias(tag))
        return agg.withColumn(f"{tag}_present", F.lit(True))

    o, n = one(old, "_o"), one(new, "_n")
    j = o.join(n, key, "full_outer")
    same = F.lit(True)
    for a in attrs:
        same = same & F.col(f"_o.{a}").eqNullSafe(F.col(f"_n.{a}"))
    action = (
        F.when(F.col("_o_present").isNull(), "insert")
        .when(F.col("_n_present").isNull(), "delete")
        .when(same, "unchanged")
        .otherwise("update")
    )
    side = F.when(F.col("_n_present").isNull(), F.col("_o")).otherwise(F.col("_n"))
    return j.select(key, action.alias("action"), side.alias("_v")).select(
        key, "action", *[F.col(f"_v.{a}").alias(a) for a in attrs]
    )


def orphan_foreign_keys(sales: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Sales key values missing from their dimension, with row counts and revenue.

    Each sale counts once under either key, so one aggregation serves both.
    """
    def keys(*columns: str) -> Column:
        return F.inline(F.array(*[F.struct(F.lit(c).alias("key_column"), F.col(c).alias("key_value")) for c in columns]))

    per = sales.select("revenue", keys("customer_id", "product_id")).groupBy("key_column", "key_value").agg(
        F.count("*").alias("n_rows"), exact_sum("revenue").alias("_rev")
    )
    known = customers.select(keys("customer_id")).union(products.select(keys("product_id")))
    missing = per.join(known, ["key_column", "key_value"], "left_anti")
    return missing.select("key_column", "key_value", "n_rows", money(F.col("_rev")).alias("revenue"))
