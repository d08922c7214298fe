"""Bronze -> silver cleaning.

The shared rules run in a fixed order: drop rows lacking required values,
parse date columns, then remove repeated rows (ignoring lineage, keeping the
earliest load). Table-specific key format checks follow. ``split_clean``
returns both the kept rows and the rejected rows with their reasons, so no row
disappears unexplained: input = silver + quarantine + removed repeats.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from strata.functions.dates import parse_date
from strata.functions.keys import full_match

LINEAGE = ("ctrl_filename", "ctrl_filepath", "ctrl_timestamp")
# Lineage fields in the order that decides which copy of a repeat is kept.
EARLIEST_FIRST = ("ctrl_timestamp", "ctrl_filepath", "ctrl_filename")


def date_columns(df: DataFrame) -> list[str]:
    """Columns whose lower-cased name contains ``date``."""
    return [c for c in df.columns if "date" in c.lower()]


def _is_missing(df: DataFrame, name: str) -> Column:
    c = F.col(name)
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def drop_nulls(df: DataFrame, subset: list[str] | tuple[str, ...] | None = None) -> DataFrame:
    """Drop rows with NULL or NaN in any column of ``subset`` (default: all)."""
    return df.dropna(how="any", subset=list(subset) if subset else None)


def parse_dates(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Replace each date column's text by a date (NULL when no format fits)."""
    cols = date_columns(df) if columns is None else list(columns)
    if not cols:
        return df
    return df.withColumns({c: parse_date(c, df.schema[c].dataType) for c in cols})


def drop_duplicates(df: DataFrame, lineage: tuple[str, ...] = LINEAGE, carry: tuple[str, ...] = (), copies: str | None = None) -> DataFrame:
    """One row per group of rows equal in every non-lineage column.

    NULL equals NULL. The kept row takes the lineage of the earliest load
    (smallest ``ctrl_timestamp``, then ``ctrl_filepath``). ``carry`` columns
    are excluded from the comparison and taken from that same earliest copy.
    ``copies`` names a column to add with the number of rows of each group.

    Runs as one aggregate: partial aggregation collapses copies inside each
    map task before the shuffle, so heavily repeated rows cost little. Rows are
    grouped by a hash of their texts first: where the aggregate has to sort,
    one number then tells most rows apart, not column after column.
    """
    present = [c for c in EARLIEST_FIRST if c in df.columns and c in lineage]
    extra = [c for c in lineage if c in df.columns and c not in present]
    ignored = set(lineage) | set(carry)
    keys = [c for c in df.columns if c not in ignored]
    picked = present + extra + [c for c in carry if c in df.columns]
    counted = [F.count("*").alias(copies)] if copies else []
    if not picked:
        return df.groupBy(*keys).agg(*counted) if counted else df.dropDuplicates()
    texts = [c for c, dtype in df.dtypes if c in keys and dtype == "string"]
    by = [F.xxhash64(*texts).alias("_hash"), *keys] if texts else keys
    out = df.groupBy(*by).agg(F.min(F.struct(*picked)).alias("_first"), *counted)
    named = [F.col(f"_first.{c}").alias(c) if c in picked else F.col(c) for c in df.columns]
    return out.select(*named, *([copies] if copies else []))


def validate_primary_key(df: DataFrame, column: str, pattern: str | None) -> DataFrame:
    """Keep rows whose key wholly matches ``pattern`` (only NULL fails without one)."""
    return df.where(full_match(column, pattern))


def validate_foreign_keys(df: DataFrame, rules: list[tuple[str, str | None]]) -> DataFrame:
    """Keep rows in which every ``(column, pattern)`` rule holds."""
    cond = F.lit(True)
    for column, pattern in rules:
        cond = cond & full_match(column, pattern)
    return df.where(cond)


def apply_common_rules(df: DataFrame, required: list[str] | tuple[str, ...] | None = None) -> DataFrame:
    """Shared rules: NULL check, then date parsing, then de-duplication."""
    return drop_duplicates(parse_dates(drop_nulls(df, required)))


@dataclass(frozen=True)
class CleaningSpec:
    """How one feed is cleaned.

    ``required``: columns that may not be NULL (None: every column).
    ``keys``: ``(column, pattern)`` rules checked after de-duplication, the
    primary key first; a rule with no pattern only requires a value, which for
    a date key means the text must have parsed.
    """

    name: str
    keys: tuple[tuple[str, str | None], ...] = ()
    required: tuple[str, ...] | None = None
    dates: tuple[str, ...] | None = None
    lineage: tuple[str, ...] = field(default=LINEAGE)


def _reasons(checks: list[tuple[Column, str]]) -> Column:
    return F.array_sort(F.array_compact(F.array(*[F.when(failed, F.lit(reason)) for failed, reason in checks])))


#: In the rows that ``split_clean`` materializes: how many equal rows each stands for.
COPIES = "__copies"


def split_clean(df: DataFrame, spec: CleaningSpec, materialize=None) -> tuple[DataFrame, DataFrame]:
    """Clean ``df`` by ``spec``; return ``(silver, rejected)``.

    ``rejected`` has the input columns, date columns as their original text,
    plus ``reasons``: ``null:<col>`` for each missing required value, or
    ``key:<col>`` for each key that fails its format after de-duplication.
    Removed repeats are in neither frame. ``materialize`` (for example
    ``lambda d: d.checkpoint()``) is applied to the de-duplicated rows that
    both outputs share, so the de-duplication runs once when both are written;
    they have ``reasons`` and the number of COPIES as well.
    """
    required = list(spec.required) if spec.required is not None else list(df.columns)
    dates = date_columns(df) if spec.dates is None else [c for c in spec.dates if c in df.columns]
    null_reasons = _reasons([(_is_missing(df, c), f"null:{c}") for c in required])
    flagged = df.withColumn("reasons", null_reasons)
    null_rejects = flagged.where(F.size("reasons") > 0)

    passed = flagged.where(F.size("reasons") == 0).drop("reasons")
    raw_names = {c: f"__raw_{c}" for c in dates}
    with_raw = passed.withColumns({raw: F.col(c) for c, raw in raw_names.items()})
    parsed = with_raw.withColumns({c: parse_date(c, df.schema[c].dataType) for c in dates})
    deduped = drop_duplicates(parsed, lineage=spec.lineage, carry=tuple(raw_names.values()), copies=COPIES)
    key_reasons = _reasons([(~full_match(c, p), f"key:{c}") for c, p in spec.keys])
    checked = deduped.withColumn("reasons", key_reasons)
    if materialize is not None:
        checked = materialize(checked)

    silver = checked.where(F.size("reasons") == 0).select(*df.columns)
    key_rejects = checked.where(F.size("reasons") > 0).select(
        *[F.col(raw_names[c]).alias(c) if c in raw_names else F.col(c) for c in df.columns], "reasons"
    )
    return silver, null_rejects.unionByName(key_rejects)


def clean(df: DataFrame, spec: CleaningSpec) -> DataFrame:
    """Silver rows of ``df`` under ``spec``."""
    required = list(spec.required) if spec.required is not None else None
    dates = None if spec.dates is None else [c for c in spec.dates if c in df.columns]
    out = drop_duplicates(parse_dates(drop_nulls(df, required), dates), lineage=spec.lineage)
    cond = F.lit(True)
    for column, pattern in spec.keys:
        cond = cond & full_match(column, pattern)
    return out.where(cond)


def quarantine(df: DataFrame, spec: CleaningSpec) -> DataFrame:
    """Rows that ``clean`` rejects, with sorted ``reasons``."""
    return split_clean(df, spec)[1]


# Key formats of the retail feeds: order ids start with the digit zero.
ORDER_ID_FORMAT = "^0RD[0-9]{8}$"
CUSTOMER_ID_FORMAT = "^C[0-9]{6}$"
PRODUCT_ID_FORMAT = "^P[0-9]{4}$"

SALES_REQUIRED = ("order_id", "customer_id", "product_id", "store_id", "order_date", "quantity", "unit_price", "revenue")

SALES = CleaningSpec(
    name="order_feed",
    keys=(("order_id", ORDER_ID_FORMAT), ("customer_id", CUSTOMER_ID_FORMAT), ("product_id", PRODUCT_ID_FORMAT)),
    required=SALES_REQUIRED,
)
CUSTOMERS = CleaningSpec(name="customer_feed", keys=(("customer_id", CUSTOMER_ID_FORMAT),))
PRODUCTS = CleaningSpec(name="product_feed", keys=(("product_id", PRODUCT_ID_FORMAT),))
STORES = CleaningSpec(name="store_feed", keys=(("store_id", None),))
CALENDAR = CleaningSpec(name="calendar_feed", keys=(("date", None),))

SPECS = {s.name: s for s in (SALES, CUSTOMERS, PRODUCTS, STORES, CALENDAR)}


def clean_sales(df: DataFrame) -> DataFrame:
    return clean(df, SALES)


def clean_customers(df: DataFrame) -> DataFrame:
    return clean(df, CUSTOMERS)


def clean_products(df: DataFrame) -> DataFrame:
    return clean(df, PRODUCTS)


def clean_stores(df: DataFrame) -> DataFrame:
    return clean(df, STORES)


def clean_calendar(df: DataFrame) -> DataFrame:
    return clean(df, CALENDAR)


def changes_since(df: DataFrame, after: str, until: str | None = None, include_after: bool = False) -> DataFrame:
    """Rows of loads in ``(after, until]`` by ``ctrl_timestamp``.

    The lineage timestamp is fixed-width text that orders like time, so the
    comparison pushes down to the Parquet scan as a string range.
    """
    ts = F.col("ctrl_timestamp")
    cond = ts >= after if include_after else ts > after
    if until is not None:
        cond = cond & (ts <= until)
    return df.where(cond)
