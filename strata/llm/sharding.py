"""Dealing rows to shards by jump consistent hashing.

A row's shard follows from its key and the number of shards alone, without a
table of ring positions. When a shard is appended, only the rows that move
into the new shard change place, about one in ``shards + 1``.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.shipping import ship_by_value
from strata.sources.parquet import read_table

#: Rows numbered together in one task while giving out slots.
ROWS_PER_BUCKET = 250_000


def jump(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard, from 0 to ``shards - 1``, of each 64-bit key."""
    state = keys.astype(np.uint64)
    at = np.zeros(len(keys), np.int64)
    ahead = np.zeros(len(keys), np.int64)
    moving = np.arange(len(keys))
    while len(moving):
        at[moving] = ahead[moving]
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = (state[moving] >> np.uint64(33)).astype(np.float64) + 1.0
        ahead[moving] = ((at[moving] + 1) * (2.0**31 / draw)).astype(np.int64)
        moving = moving[ahead[moving] < shards]
    return at.astype(np.int32)


def shard_of(key: Column, shards: int) -> Column:
    """The shard of a key column of any type; a NULL key has a fixed shard as well."""
    if shards < 1:
        raise ValueError("at least one shard is needed")

    @F.pandas_udf("int")
    def deal(keys: pd.Series) -> pd.Series:
        return pd.Series(jump(keys.to_numpy(), shards))

    return deal(F.xxhash64(key))


def number_slots(df: DataFrame, shard: str, key: str) -> DataFrame:
    """Add ``slot``: the place of each row in its shard, from 0 without gaps.

    Shards are numbered in buckets of bounded size, so that a shard of any
    size is spread over tasks; only bucket counts are added up across a shard.
    Repeated rows get slots of their own.
    """
    buckets = df.count() // ROWS_PER_BUCKET + 1
    dealt = df.withColumn("__bucket", F.pmod(F.xxhash64(F.col(key), F.lit("slot")), F.lit(buckets)))
    counts = dealt.groupBy(shard, "__bucket").count()
    before = Window.partitionBy(shard).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(shard, "__bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__before"))
    within = Window.partitionBy(shard, "__bucket").orderBy(key)
    return (
        dealt.withColumn("__row", F.row_number().over(within)).join(offsets, [shard, "__bucket"])
        .withColumn("slot", F.col("__before") + F.col("__row") - 1).drop("__bucket", "__before", "__row")
    )


def write_shards(df: DataFrame, folder: str, shard: str = "shard") -> None:
    """Write one folder of Parquet files for each shard."""
    df.write.partitionBy(shard).parquet(folder)


def document_shards(spark: SparkSession, source_dir: str, shards: int = 40) -> DataFrame:
    """Every document's shard and slot, its size with 16 bytes of overhead, and its shard after growing by one.

    A NULL text has no bytes: size 16 and checksum 0.
    """
    docs = read_table(spark, source_dir, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(F.col("doc_id"), shards).alias("shard"),
    )
    return number_slots(docs, "shard", "doc_id").select(
        "doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long").alias("slot"),
        shard_of(F.col("doc_id"), shards + 1).alias("grown_shard"),
    )


ship_by_value(__name__)
