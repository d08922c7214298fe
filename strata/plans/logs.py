"""Run-log and error-log rows of a silver refresh, built from the feeds in ``source_dir``."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import audit
from strata.operators import cleaning as c
from strata.sources.parquet import read_table

FEEDS = ("order_feed", "customer_feed", "product_feed", "store_feed", "calendar_feed")


def refresh_run(run_id: str = "00000000-0000-4000-8000-000000000001", pipeline: str = "raw_to_refined",
                environment: str = "dev", cluster_id: str = "local",
                start_time: datetime = datetime(2025, 1, 6, tzinfo=timezone.utc)) -> audit.RunContext:
    return audit.RunContext(run_id=run_id, pipeline_name=pipeline, environment=environment,
                            cluster_id=cluster_id, start_time=start_time)


def refresh_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """``(table_name, records_before, records_after)`` of cleaning each feed."""
    out = None
    for f in FEEDS:
        feed = read_table(spark, source_dir, f)
        part = feed.agg(F.count("*").alias("records_before")).select(F.lit(f).alias("table_name"), "records_before")
        after = c.clean(feed, c.SPECS[f]).agg(F.count("*").alias("records_after")).select(F.lit(f).alias("table_name"), "records_after")
        part = part.join(after, "table_name")
        out = part if out is None else out.unionByName(part)
    return out


def run_log_rows(spark: SparkSession, source_dir: str, run: audit.RunContext | None = None) -> DataFrame:
    """The run-log rows a silver refresh of the five feeds appends."""
    return audit.run_log_rows(refresh_counts(spark, source_dir), run or refresh_run())


def error_log_rows(spark: SparkSession, source_dir: str, run: audit.RunContext | None = None) -> DataFrame:
    """Error-log rows for the order rows silver rejects."""
    rejected = c.quarantine(read_table(spark, source_dir, "order_feed"), c.SALES)
    return audit.quarantine_error_rows(rejected, run or refresh_run(), "order_feed")
