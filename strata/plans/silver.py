"""Silver jobs: each reads a bronze feed from ``source_dir`` and cleans it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.operators import cleaning as c
from strata.sources.parquet import read_table


def orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "order_feed")


def drop_nulls_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order rows with every required value present; optional columns may be NULL."""
    return c.drop_nulls(orders(spark, source_dir), c.SALES_REQUIRED)


def parse_dates_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order rows with ``order_date`` parsed to a date (NULL when no format fits)."""
    return c.parse_dates(orders(spark, source_dir), ["order_date"])


def drop_duplicates_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order rows without repeats (lineage ignored, earliest load kept)."""
    return c.drop_duplicates(orders(spark, source_dir))


def validate_primary_key_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order rows whose ``order_id`` has the configured format."""
    return c.validate_primary_key(orders(spark, source_dir), "order_id", c.ORDER_ID_FORMAT)


def validate_foreign_keys_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order rows whose customer and product ids have their configured formats."""
    rules = [("customer_id", c.CUSTOMER_ID_FORMAT), ("product_id", c.PRODUCT_ID_FORMAT)]
    return c.validate_foreign_keys(orders(spark, source_dir), rules)


def common_rules_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shared cleaning rules applied to the order rows."""
    return c.apply_common_rules(orders(spark, source_dir), c.SALES_REQUIRED)


def silver_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver sales: shared rules, then order, customer and product key formats."""
    return c.clean_sales(orders(spark, source_dir))


def silver_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver customers: shared rules, then the customer id format."""
    return c.clean_customers(read_table(spark, source_dir, "customer_feed"))


def silver_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver products: shared rules, then the product id format."""
    return c.clean_products(read_table(spark, source_dir, "product_feed"))


def silver_stores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver stores: shared rules; a store id is required."""
    return c.clean_stores(read_table(spark, source_dir, "store_feed"))


def silver_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver calendar: shared rules; the date key must parse, leaving one row per day."""
    return c.clean_calendar(read_table(spark, source_dir, "calendar_feed"))


def quarantine_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order rows that silver rejects, with their reasons."""
    return c.quarantine(orders(spark, source_dir), c.SALES)


def quarantine_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer rows that silver rejects, with their reasons."""
    return c.quarantine(read_table(spark, source_dir, "customer_feed"), c.CUSTOMERS)


def changes_since_sales(spark: SparkSession, source_dir: str, after: str = "2024-06-01 00:00:00",
                        until: str | None = "2024-09-30 23:59:59") -> DataFrame:
    """Order rows of the loads after ``after`` up to and including ``until``."""
    return c.changes_since(orders(spark, source_dir), after, until)
