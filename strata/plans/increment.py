"""Carrying new landing files through bronze and silver to gold without a rebuild.

Monthly revenue is kept as parts, one for each landing file and month. Silver
rows name the file that brought them first, so a file's parts can be worked out
again at any time and are always the same: a run that stops and starts anew
writes equal parts, which count once. Gold is the sum of the parts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from strata.functions.money import MONEY, exact_sum, money
from strata.operators import audit
from strata.operators import metrics as m
from strata.plans import ledger as lg
from strata.plans import medallion as md
from strata.sources.tables import TableStore

MONTHLY_REVENUE = "monthly_revenue"
PARTS = "monthly_revenue_parts"
CHANGES = "year int, month int, revenue_before double, revenue_after double"


def refresh_silver(store: TableStore, target: md.FeedTarget, files: lg.FileLedger) -> int:
    """Merge the files that are new in bronze into silver and quarantine; returns their number."""
    new = files.open_files(lg.BRONZE, lg.SILVER)
    count = new.count()
    if count:
        md.upsert_silver(store, target, lg.rows_of(store.read(target.bronze_schema, target.bronze_table), new))
        files.note(new, lg.SILVER)
    return count


def revenue_parts(sales: DataFrame) -> DataFrame:
    """Revenue per landing file and month of silver rows."""
    return m.dated(sales).groupBy("ctrl_filepath", "year", "month").agg(exact_sum("revenue").alias("part"))


def summed(parts: DataFrame) -> DataFrame:
    """Monthly revenue from parts, of which equal ones count once."""
    return parts.distinct().groupBy("year", "month").agg(money(F.sum("part")).alias("monthly_revenue"))


def rebuild_monthly_revenue(store: TableStore, target: md.FeedTarget) -> None:
    """Work out all parts and their sum anew, where they are kept: silver rows have changed or gone."""
    if store.exists(md.GOLD_SCHEMA, PARTS):
        store.overwrite(revenue_parts(store.read(target.silver_schema, target.silver_table)), md.GOLD_SCHEMA, PARTS)
        store.overwrite(summed(store.read(md.GOLD_SCHEMA, PARTS)), md.GOLD_SCHEMA, MONTHLY_REVENUE)


def refresh_monthly_revenue(store: TableStore, target: md.FeedTarget, files: lg.FileLedger) -> DataFrame:
    """Add the parts of the files that are new in silver; returns the months whose revenue changed."""
    spark, new = store.spark, files.open_files(lg.SILVER, lg.GOLD)
    if new.isEmpty():
        return spark.createDataFrame([], CHANGES)
    store.append_evolve(revenue_parts(lg.rows_of(store.read(target.silver_schema, target.silver_table), new)), md.GOLD_SCHEMA, PARTS)
    after = summed(store.read(md.GOLD_SCHEMA, PARTS))
    if store.exists(md.GOLD_SCHEMA, MONTHLY_REVENUE):
        before = store.read(md.GOLD_SCHEMA, MONTHLY_REVENUE)
    else:
        before = spark.createDataFrame([], "year int, month int, monthly_revenue double")
    both = before.withColumnRenamed("monthly_revenue", "revenue_before").join(
        after.withColumnRenamed("monthly_revenue", "revenue_after"), ["year", "month"], "full_outer")
    changed = both.where(~F.col("revenue_before").cast(MONEY).eqNullSafe(F.col("revenue_after").cast(MONEY)))
    changed = changed.select("year", "month", "revenue_before", "revenue_after").checkpoint(eager=True)
    if not changed.isEmpty():
        store.overwrite(after, md.GOLD_SCHEMA, MONTHLY_REVENUE)
    files.note(new, lg.GOLD)
    return changed


def advance(store: TableStore, target: md.FeedTarget, manifest: DataFrame, types: dict[str, DataType] | None = None,
            environment: str = "dev") -> DataFrame:
    """Bring bronze, silver and monthly revenue of one feed up to date with its landing files.

    ``manifest`` lists the landing files as for ``ingest_bronze``; those loaded
    before are skipped. Each stage takes the files that the stage before it has
    finished and it has not, so a stopped run is resumed by running again.
    Returns the months that are new in gold or whose revenue changed, with the
    revenue before (NULL for a new month) and after. One run-log row is written
    for each stage; a failure is logged and raised.
    """
    run = md.new_run(store.spark, "increment", environment)
    files = lg.FileLedger(store, target.bronze_schema, target.bronze_table)
    stages = {
        "bronze": lambda: md.ingest_bronze(store, target, manifest, types),
        "silver": lambda: refresh_silver(store, target, files),
        "gold": lambda: refresh_monthly_revenue(store, target, files),
    }
    for stage, work in stages.items():
        try:
            result = work()
        except Exception as exc:
            md.log_failure(store, run, f"{stage}_{target.table}", exc, info={"table": target.table, "stage": stage})
            raise
        count = result if isinstance(result, int) else result.count()
        counted = "months_changed" if stage == "gold" else "files"
        md.log_runs(store, audit.single_run_row(store.spark, run, audit.SUCCESS, info={"table": target.table, "stage": stage, counted: count}))
    return result


def reconcile(store: TableStore, target: md.FeedTarget, manifest: DataFrame, types: dict[str, DataType] | None = None) -> DataFrame:
    """Bring the ledger and bronze into agreement with the landing files, whatever state they are in.

    Returns for each landing file its path, load time and ``rows`` in bronze
    afterwards, and the ``outcome``: ``known`` (was in both), ``recorded`` (was
    only in bronze), ``reloaded`` (was only in the ledger) or ``loaded`` (was
    in neither). Files that were withdrawn stay away and are not returned. This
    reads the paths of all bronze rows.
    """
    files = lg.FileLedger(store, target.bronze_schema, target.bronze_table)
    held = files.in_bronze().select("ctrl_filepath", F.lit(True).alias("held"))
    listed = files.files(lg.BRONZE).select("ctrl_filepath", F.lit(True).alias("listed"))
    outcome = F.when(F.col("held") & F.col("listed"), "known").when(F.col("held"), "recorded").when(F.col("listed"), "reloaded").otherwise("loaded")
    landed = manifest.withColumnsRenamed({"recorded_path": "ctrl_filepath", "loaded_at": "ctrl_timestamp"})
    landed = landed.join(files.files(lg.WITHDRAWN).select("ctrl_filepath"), "ctrl_filepath", "left_anti")
    found = landed.join(held, "ctrl_filepath", "left").join(listed, "ctrl_filepath", "left").withColumn("outcome", outcome).checkpoint(eager=True)
    files.note(found.where("outcome = 'recorded'"), lg.BRONZE)
    missing = found.where(F.col("outcome").isin("reloaded", "loaded"))
    if not missing.isEmpty():
        missing = missing.withColumnsRenamed({"ctrl_filepath": "recorded_path", "ctrl_timestamp": "loaded_at"})
        md.ingest_bronze(store, target, missing, types, skip_loaded=False)
    rows = files.in_bronze().select("ctrl_filepath", "rows")
    return found.join(rows, "ctrl_filepath", "left").select(
        "ctrl_filepath", "ctrl_timestamp", F.coalesce("rows", F.lit(0).cast("long")).alias("rows"), "outcome")
