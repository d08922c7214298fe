"""Data-quality profiles of the bronze feeds.

Each profile is one or two aggregations over the feed; wide row comparisons
are grouped once (``groupBy`` over all columns with partial aggregation) and
everything else is computed from those groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.dates import DATE_FORMATS, date_format_category, format_shape, parse_date
from strata.functions.keys import full_match
from strata.operators.cleaning import LINEAGE

# Categories of order date text: the accepted formats, then no match, then NULL.
DATE_CATEGORIES = (*DATE_FORMATS, "none", "null")


def key_format_violations(feed: DataFrame, table_name: str, rules: list[tuple[str, str, str | None]]) -> DataFrame:
    """NULL and malformed key values per ``(column, role, pattern)`` rule of one feed.

    All rules of a feed are evaluated in a single aggregation.
    """
    exprs = [F.count("*").alias("n_rows")]
    for i, (column, _role, pattern) in enumerate(rules):
        c = F.col(column)
        bad = c.isNotNull() & ~full_match(c, pattern) if pattern is not None else F.lit(False)
        exprs += [
            F.count(F.when(c.isNull(), 1)).alias(f"_null{i}"),
            F.count(F.when(bad, 1)).alias(f"_inv{i}"),
            F.count_distinct(F.when(bad, c)).alias(f"_dinv{i}"),
            F.min(F.when(bad, c)).alias(f"_s{i}"),
        ]
    rows = [
        F.struct(
            F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"), F.lit(role).alias("role"),
            "n_rows", F.col(f"_null{i}").alias("n_null"), F.col(f"_inv{i}").alias("n_invalid"),
            F.col(f"_dinv{i}").alias("n_distinct_invalid"), F.col(f"_s{i}").cast("string").alias("sample_invalid"),
        )
        for i, (column, role, _p) in enumerate(rules)
    ]
    return feed.agg(*exprs).select(F.inline(F.array(*rows)))


def duplicate_profile(feed: DataFrame, table_name: str, key: str | None) -> DataFrame:
    """Rows, exact repeats, reloads, distinct keys and keys with differing rows for one feed."""
    values = [c for c in feed.columns if c not in LINEAGE]
    by_row = feed.groupBy(*feed.columns).agg(F.count("*").alias("_n"))
    by_val = by_row.groupBy(*values).agg(F.sum("_n").alias("_n"), F.count("*").alias("_rows"))
    sums = [F.sum("_n").alias("_n"), F.sum("_rows").alias("_rows")]
    if key is None:
        keyed, per_key = F.lit(False), by_val.agg(*sums, F.count("*").alias("_variants"))
    else:
        keyed, per_key = F.col(key).isNotNull(), by_val.groupBy(key).agg(*sums, F.count("*").alias("_variants"))
    totals = per_key.agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("_n", "_rows", "_variants")],
        F.count(F.when(keyed, 1)).alias("distinct_keys"),
        F.count(F.when(keyed & (F.col("_variants") >= 2), 1)).alias("repeated_keys"),
    )
    return totals.select(
        F.lit(table_name).alias("table_name"), F.col("_n").alias("rows"),
        (F.col("_n") - F.col("_rows")).alias("exact_repeats"), (F.col("_n") - F.col("_variants")).alias("reloads"),
        "distinct_keys", "repeated_keys",
    )


def date_format_profile(feed: DataFrame, column: str = "order_date") -> DataFrame:
    """Rows per date category (always all eight) and the day/month-ambiguous ones."""
    c = F.col(column)
    day_first = F.when(c.rlike(format_shape("dd/MM/yyyy")), F.try_to_date(c, "dd/MM/yyyy"))
    month_first = F.when(c.rlike(format_shape("MM/dd/yyyy")), F.try_to_date(c, "MM/dd/yyyy"))
    ambiguous = day_first.isNotNull() & month_first.isNotNull() & (day_first != month_first)
    per = feed.select(date_format_category(c).alias("category"), ambiguous.alias("_amb")).groupBy("category").agg(
        F.count("*").alias("rows"), F.count(F.when(F.col("_amb"), 1)).alias("ambiguous")
    )
    cats = feed.sparkSession.createDataFrame([(x,) for x in DATE_CATEGORIES], "category string")
    j = cats.join(per, "category", "left")
    return j.select(
        "category", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("ambiguous", F.lit(0)).cast("bigint").alias("ambiguous"),
    )


def bronze_load_history(feed: DataFrame, late_days: int = 28) -> DataFrame:
    """Per landing file and load: rows, distinct orders, repeats, date range and late rows."""
    by_row = feed.groupBy(*feed.columns).agg(F.count("*").alias("_n"))
    d = parse_date("order_date", feed.schema["order_date"].dataType)
    load_date = F.to_date(F.substring("ctrl_timestamp", 1, 10))
    late = F.datediff(load_date, d) > late_days
    agg = by_row.withColumns({"_d": d, "_late": F.coalesce(late, F.lit(False))}).groupBy("ctrl_filepath", "ctrl_timestamp").agg(
        F.min("ctrl_filename").alias("ctrl_filename"),
        F.sum("_n").alias("rows"),
        F.count_distinct("order_id").alias("distinct_orders"),
        F.count("*").alias("_distinct"),
        F.min("_d").alias("min_order_date"),
        F.max("_d").alias("max_order_date"),
        F.sum(F.when(F.col("_late"), F.col("_n")).otherwise(0)).alias("late_rows"),
    )
    return agg.select(
        "ctrl_filepath", "ctrl_timestamp", "ctrl_filename", F.col("rows").cast("bigint").alias("rows"), "distinct_orders",
        (F.col("rows") - F.col("_distinct")).cast("bigint").alias("repeated_rows"),
        "min_order_date", "max_order_date", F.col("late_rows").cast("bigint").alias("late_rows"),
    )


def schema_drift(headers: DataFrame) -> DataFrame:
    """Per landing file and header column: its position and whether it is new.

    ``headers`` is ``(ctrl_filepath, ctrl_timestamp, header array<string>)``.
    A column is first seen in a file when no file with an earlier load time
    has it; files loaded at the same time are all first.
    """
    cols = headers.select("ctrl_filepath", "ctrl_timestamp", F.posexplode("header").alias("_pos", "column_name"))
    first = cols.groupBy("column_name").agg(F.min("ctrl_timestamp").alias("_first"))
    return cols.join(first, "column_name").select(
        "ctrl_filepath", "ctrl_timestamp", "column_name", (F.col("_pos") + 1).cast("int").alias("position"),
        (F.col("ctrl_timestamp") == F.col("_first")).alias("first_seen"),
    )
