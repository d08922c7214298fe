"""Exact global positions without a single-partition window.

``Window.orderBy`` with no partition moves every row into one task. Here the
rows are range-partitioned and sorted by Spark, checkpointed so that the
partitioning is fixed, and each row's position is its partition's offset (a
prefix sum over per-partition counts, one small row per partition) plus its
index inside the partition.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def global_positions(df: DataFrame, order: list[Column], name: str = "position") -> tuple[DataFrame, int]:
    """Add a 1-based ``name`` column following ``order``; also return the row count.

    ``order`` must be a total order (add a unique tie-breaker) for the result
    to be deterministic. Needs a checkpoint directory on the SparkContext.
    """
    spark = df.sparkSession
    ordered = df.orderBy(*order).checkpoint(eager=True)
    tagged = ordered.withColumns({"_pid": F.spark_partition_id(), "_mid": F.monotonically_increasing_id()})
    counts = sorted((r["_pid"], r["count"]) for r in tagged.groupBy("_pid").count().collect())
    starts = [0, *accumulate(c for _, c in counts)]
    offsets = spark.createDataFrame([(pid, starts[i]) for i, (pid, _) in enumerate(counts)], "_pid int, _offset long")
    total = starts[-1]
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), _LOCAL_BITS)
    out = tagged.join(F.broadcast(offsets), "_pid").withColumn(name, F.col("_offset") + local + 1)
    return out.drop("_pid", "_mid", "_offset"), total


def equal_buckets(position: Column, total: int, buckets: int = 5) -> Column:
    """Bucket 1..``buckets`` of a 1-based position among ``total`` rows."""
    return (F.floor(F.lit(buckets) * (position - 1) / F.lit(max(total, 1))) + 1).cast("int")
