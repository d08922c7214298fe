"""Gold jobs over the silver tables derived from ``source_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.operators import metrics as m
from strata.plans.silver import silver_customers, silver_sales, silver_stores


def monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact revenue per calendar month of the order date."""
    return m.monthly_revenue(silver_sales(spark, source_dir))


def previous_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue with the revenue of the previous month present."""
    monthly = m.monthly_revenue(silver_sales(spark, source_dir))
    return m.previous_period(monthly, "monthly_revenue", ["year", "month"], name="prev_month_revenue")


def monthly_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue, previous month and month-on-month growth in percent."""
    return m.monthly_metrics(silver_sales(spark, source_dir))


def lapsed_customers(spark: SparkSession, source_dir: str, base_year: int = 2023, next_year: int = 2024) -> DataFrame:
    """Customers who bought in the base year and not in the next."""
    return m.lapsed_customers(silver_sales(spark, source_dir), base_year, next_year)


def store_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, customers, revenue and average order value per store."""
    return m.store_metrics(silver_sales(spark, source_dir), silver_stores(spark, source_dir))


def loyalty_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers, orders and revenue per loyalty tier."""
    return m.loyalty_metrics(silver_sales(spark, source_dir), silver_customers(spark, source_dir))


def customer_loyalty_tiers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each known customer's tier, orders, revenue and first and last order dates."""
    return m.loyalty_tier_table(silver_sales(spark, source_dir), silver_customers(spark, source_dir))
