"""Reading the raw zone: one Parquet dataset per feed under a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read ``<source_dir>/<name>.parquet``.

    Plain Parquet scans: Catalyst prunes columns and pushes filters into the
    scan for everything built on top.
    """
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")
