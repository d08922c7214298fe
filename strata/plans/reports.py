"""Reporting, profiling and run-history jobs over the tables in ``source_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.dates import utc_timestamp
from strata.operators import analytics as a
from strata.operators import audit
from strata.operators import baskets, history
from strata.operators import cleaning as c
from strata.operators import metrics as m
from strata.operators import profiling as p
from strata.operators import rules as r
from strata.plans.silver import silver_calendar, silver_customers, silver_products, silver_sales, silver_stores
from strata.sources.parquet import read_table

# The five retail feeds and the configuration source that describes them.
FEEDS = ("order_feed", "customer_feed", "product_feed", "store_feed", "calendar_feed")
RETAIL_SOURCE = "cocoa_retail"


def sales_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver sales with product, store and customer attributes."""
    return a.sales_enriched(
        silver_sales(spark, source_dir), silver_products(spark, source_dir),
        silver_stores(spark, source_dir), silver_customers(spark, source_dir),
    )


def top_products_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five highest-revenue products of each month."""
    return a.top_products_monthly(silver_sales(spark, source_dir))


def brand_category_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, units and orders by year, brand and category."""
    return a.brand_category_revenue(silver_sales(spark, source_dir), silver_products(spark, source_dir))


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each monthly cohort of first-time buyers still buying later."""
    return a.customer_cohort_retention(silver_sales(spark, source_dir))


def new_vs_returning_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """First-time and returning customers and their revenue per month."""
    return a.new_vs_returning_monthly(silver_sales(spark, source_dir))


def channel_mix_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and revenue per normalised sales channel and month."""
    return a.channel_mix_monthly(silver_sales(spark, source_dir))


def rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recency, frequency and money scores 1-5 per buying customer."""
    return a.rfm_scores(silver_sales(spark, source_dir))


def approx_distinct_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct customers per store and month."""
    return a.approx_distinct_customers(silver_sales(spark, source_dir))


def order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate quartiles and 99th percentile of order revenue per store."""
    return a.order_value_quantiles(silver_sales(spark, source_dir))


def heavy_hitter_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers holding at least 1% of silver order rows."""
    return a.heavy_hitter_customers(silver_sales(spark, source_dir))


def store_monthly_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue and growth for each store."""
    return a.store_monthly_metrics(silver_sales(spark, source_dir))


def yearly_lapse_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active and lapsing customers and their spend for each pair of years."""
    return a.yearly_lapse_rates(silver_sales(spark, source_dir))


def monthly_revenue_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue for every calendar month, zero without sales, with growth."""
    return a.monthly_revenue_calendar(silver_sales(spark, source_dir), silver_calendar(spark, source_dir))


def fiscal_period_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and orders per fiscal quarter via the calendar."""
    return a.fiscal_period_revenue(silver_sales(spark, source_dir), silver_calendar(spark, source_dir))


def current_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest silver version of each customer with its version count."""
    return a.current_customers(silver_customers(spark, source_dir))


def customer_snapshot_sync(spark: SparkSession, source_dir: str, old_load: str = "2024-01-01",
                           new_load: str = "2024-07-01") -> DataFrame:
    """Changes between the customer snapshots loaded on two days, per customer id."""
    feed = read_table(spark, source_dir, "customer_feed")
    old = c.clean_customers(feed.where(F.col("ctrl_timestamp").startswith(old_load)))
    new = c.clean_customers(feed.where(F.col("ctrl_timestamp").startswith(new_load)))
    return a.snapshot_diff(old, new, "customer_id", a.CUSTOMER_ATTRS)


def orphan_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales key values missing from the customer or product table."""
    return a.orphan_foreign_keys(
        silver_sales(spark, source_dir), silver_customers(spark, source_dir), silver_products(spark, source_dir)
    )


def _retail_rules(spark: SparkSession, source_dir: str):
    rules = read_table(spark, source_dir, "config_rules").where(F.col("SourceName") == RETAIL_SOURCE)
    return r.key_rules(rules)


def key_format_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL and malformed key values per feed and configured key rule.

    The key rules of one source are a handful of config rows; they are
    collected to build one aggregation per feed.
    """
    rules = _retail_rules(spark, source_dir).collect()
    parts = []
    for feed in FEEDS:
        mine = [(x["column_name"], x["role"], x["pattern"]) for x in rules if x["TableName"] == feed]
        if mine:
            parts.append(p.key_format_violations(read_table(spark, source_dir, feed), feed, mine))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def duplicate_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, exact repeats, reloads and repeated keys of each bronze feed."""
    rules = _retail_rules(spark, source_dir).where(F.col("role") == "primary").collect()
    pk = {x["TableName"]: x["column_name"] for x in rules}
    parts = [p.duplicate_profile(read_table(spark, source_dir, f), f, pk.get(f)) for f in FEEDS]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def date_format_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per accepted date format, unmatched and NULL, with ambiguous ones."""
    return p.date_format_profile(read_table(spark, source_dir, "order_feed"))


def bronze_load_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per landing file: rows, distinct orders, repeats, date range, late rows."""
    return p.bronze_load_history(read_table(spark, source_dir, "order_feed"))


def row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows in and out of each cleaner, and rows of each gold output."""
    def count(df: DataFrame, stage: str, name: str, kind: str) -> DataFrame:
        return df.agg(F.count("*").alias("n")).select(
            F.lit(stage).alias("stage"), F.lit(name).alias("table_name"), F.lit(kind).alias("kind"), "n"
        )

    feeds = {f: read_table(spark, source_dir, f) for f in FEEDS}
    silver = {f: c.clean(feeds[f], c.SPECS[f]) for f in FEEDS}
    # Sales, customers and stores feed the gold outputs too: clean them once.
    for f in ("order_feed", "customer_feed", "store_feed"):
        silver[f] = silver[f].checkpoint(eager=True)
    sales, customers, stores = silver["order_feed"], silver["customer_feed"], silver["store_feed"]
    gold = {
        "monthly_metrics": m.monthly_metrics(sales),
        "lapsed_customers": m.lapsed_customers(sales),
        "store_metrics": m.store_metrics(sales, stores),
        "loyalty_metrics": m.loyalty_metrics(sales, customers),
    }
    parts = [count(feeds[f], "silver", f, "in") for f in FEEDS]
    parts += [count(silver[f], "silver", f, "out") for f in FEEDS]
    parts += [count(df, "gold", n, "out") for n, df in gold.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.groupBy("stage", "table_name").agg(
        F.max(F.when(F.col("kind") == "in", F.col("n"))).alias("rows_in"),
        F.max(F.when(F.col("kind") == "out", F.col("n"))).alias("rows_out"),
    )


def latest_run_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest outcome and run counts per pipeline and environment."""
    return audit.latest_run_status(read_table(spark, source_dir, "run_log"))


def run_failure_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs, failures, failure rate and longest duration per pipeline and month."""
    return audit.run_failure_summary(read_table(spark, source_dir, "run_log"))


def run_info_parse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Table name and record counts parsed from run-log info text."""
    return audit.run_info_parse(read_table(spark, source_dir, "run_log"))


def table_freshness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Newest bronze load and latest production refresh per feed, flagging stale ones."""
    loads = None
    for f in FEEDS:
        part = read_table(spark, source_dir, f).agg(F.max("ctrl_timestamp").alias("_ts")).select(
            F.lit(f).alias("table_name"), utc_timestamp(F.col("_ts")).alias("last_load")
        )
        loads = part if loads is None else loads.unionByName(part)
    return audit.table_freshness(loads, read_table(spark, source_dir, "run_log"))


def quarantine_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rejected order rows per reason and month of loading, to follow feed quality over time."""
    rejected = c.quarantine(read_table(spark, source_dir, "order_feed"), c.SALES)
    month = F.to_date(F.concat(F.substring("ctrl_timestamp", 1, 7), F.lit("-01")))
    per = rejected.select(month.alias("load_month"), F.explode("reasons").alias("reason"))
    return per.groupBy("load_month", "reason").agg(F.count("*").alias("rows"))


def territory_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly revenue by the country in which the customer was at the time of the order."""
    versions = history.customer_history(read_table(spark, source_dir, "customer_feed"))
    return history.territory_revenue(silver_sales(spark, source_dir), versions)


def current_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """One current row per order, and the revenue that silver counts too much for it."""
    return history.current_orders(silver_sales(spark, source_dir))


def store_channel_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each store's quarterly revenue by sales channel."""
    return a.store_channel_share(silver_sales(spark, source_dir))


def product_affinity_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products that more than one in a thousand orders hold together."""
    return baskets.product_affinity(read_table(spark, source_dir, "order_line_feed"))
