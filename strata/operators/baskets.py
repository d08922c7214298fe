"""Products bought together."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.keys import full_match
from strata.operators.cleaning import ORDER_ID_FORMAT, PRODUCT_ID_FORMAT

#: Products of a large basket whose pairs are formed in one row.
SLICE = 50


def frequent_pairs(baskets: DataFrame, basket: str, item: str, share: float) -> DataFrame:
    """Pairs of items that are together in more than ``share`` of all baskets.

    ``baskets`` has each item of a basket once. Returns ``item_a`` before
    ``item_b``, ``n_together``, ``n_a``, ``n_b`` and ``n_baskets``. A pair is at
    most as frequent as its rarer item, so items at or below the threshold are
    left out before any pair is formed. Those that are left number at most the
    mean basket size over ``share``. Large baskets are cut into slices, and
    every slice is paired with every later one in a row of its own.
    """
    total = baskets.select(basket).distinct().count()
    least = Decimal(str(share)) * total  # exact, as a count may equal it
    counts = baskets.groupBy(item).agg(F.count("*").alias("n")).where(F.col("n") > F.lit(least)).checkpoint()
    kept = baskets.join(counts, item, "left_semi").groupBy(basket).agg(F.array_sort(F.collect_list(item)).alias("items"))
    slices = F.transform(F.sequence(F.lit(0), F.floor((F.size("items") - 1) / SLICE).cast("int")), lambda s: F.slice("items", s * SLICE + 1, SLICE))
    cut = kept.where(F.size("items") > 1).select(slices.alias("slices")).select("slices", F.posexplode("slices").alias("at", "first"))
    cut = cut.select("first", F.explode(F.slice("slices", F.col("at") + 1, F.size("slices"))).alias("second"))
    cut = cut.select(F.explode("first").alias("item_a"), "second").select("item_a", F.explode("second").alias("item_b"))
    pairs = cut.where("item_a < item_b").groupBy("item_a", "item_b").agg(F.count("*").alias("n_together"))
    pairs = pairs.where(F.col("n_together") > F.lit(least))
    for side in ("a", "b"):
        pairs = pairs.join(counts.select(F.col(item).alias(f"item_{side}"), F.col("n").alias(f"n_{side}")), f"item_{side}")
    return pairs.withColumn("n_baskets", F.lit(total).cast("long"))


def product_affinity(lines: DataFrame, share: float = 0.001) -> DataFrame:
    """Products bought together in more than ``share`` of all orders, with their support and lift."""
    valid = lines.where(full_match("order_id", ORDER_ID_FORMAT) & full_match("product_id", PRODUCT_ID_FORMAT))
    pairs = frequent_pairs(valid.select("order_id", "product_id").distinct(), "order_id", "product_id", share)
    together, baskets = F.col("n_together").cast("double"), F.col("n_baskets")
    return pairs.select(
        F.col("item_a").alias("product_a"), F.col("item_b").alias("product_b"), F.col("n_together").alias("n_orders"),
        (together / baskets).alias("support"), (together * baskets / (F.col("n_a") * F.col("n_b"))).alias("lift"))
