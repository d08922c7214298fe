"""Withdrawing faulty loads from bronze and from everything built on it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.dates import parse_date
from strata.operators import audit
from strata.operators import cleaning as c
from strata.plans import increment
from strata.plans import ledger as lg
from strata.plans import medallion as md
from strata.sources.tables import TableStore

DELETED, MOVED = "deleted", "moved"


def copies_of(bronze: DataFrame, cleaned: DataFrame) -> DataFrame:
    """The bronze rows that cleaning takes as repeats of a row of ``cleaned`` (values only, dates parsed)."""
    dates = c.date_columns(bronze)
    read = {f"__{x}": parse_date(x, bronze.schema[x].dataType) if x in dates else F.col(x) for x in cleaned.columns}
    compared = bronze.withColumns(read)
    return compared.join(cleaned, [compared[f"__{x}"].eqNullSafe(cleaned[x]) for x in cleaned.columns], "left_semi").select(*bronze.columns)


def withdraw_loads(store: TableStore, targets: list[md.FeedTarget], target: md.FeedTarget, faulty: Column,
                   environment: str = "dev") -> DataFrame:
    """Take the loads for which ``faulty`` holds out of bronze, silver, quarantine and gold.

    ``faulty`` is a condition on the lineage columns. Afterwards all tables
    equal a full rebuild from the remaining bronze rows. Only the rows that a
    faulty load brought first are cleaned again: those that a sound load
    delivered too are ``moved`` to its earliest copy, the others are
    ``deleted``. Returns the silver rows concerned with their ``action``; moved
    rows name their new load, deleted ones their old one.

    The ledger keeps the withdrawn files as loaded, so later ingests pass them
    over. Bronze is replaced last: a run that stops before is completed by
    running again, and then returns only what was left to do.
    """
    spark, spec = store.spark, md.CLEANERS[target.cleaner](target)
    faulty = F.coalesce(faulty, F.lit(False))
    bronze = store.read(target.bronze_schema, target.bronze_table)
    silver = store.read(target.silver_schema, target.silver_table)
    quarantine = store.read(md.QUARANTINE_SCHEMA, target.table)
    gone = silver.where(faulty).checkpoint(eager=True)
    loads = bronze.where(faulty).select("ctrl_filepath", "ctrl_timestamp").distinct().checkpoint(eager=True)
    if loads.isEmpty():
        return gone.where("false").withColumn("action", F.lit(DELETED))

    files = lg.FileLedger(store, target.bronze_schema, target.bronze_table)
    files.settle()
    for stage in (lg.BRONZE, lg.WITHDRAWN):
        files.note(loads, stage)

    values = [x for x in bronze.columns if x not in c.LINEAGE]
    misspelt = quarantine.where(faulty & ~F.exists("reasons", lambda reason: reason.startswith("null:"))).select(*values)
    sound = copies_of(bronze.where(~faulty), gone.select(*values).unionByName(c.parse_dates(misspelt)))
    kept, rejected = c.split_clean(sound, spec, materialize=lambda d: d.checkpoint(eager=True))
    lost = gone.join(kept.select(*[F.col(x).alias(f"__{x}") for x in values]), [F.col(x).eqNullSafe(F.col(f"__{x}")) for x in values], "left_anti")
    report = lost.withColumn("action", F.lit(DELETED)).unionByName(kept.withColumn("action", F.lit(MOVED)), allowMissingColumns=True)
    report = report.checkpoint(eager=True)

    store.overwrite(quarantine.where(~faulty).unionByName(rejected), md.QUARANTINE_SCHEMA, target.table)
    store.overwrite(silver.where(~faulty).unionByName(kept, allowMissingColumns=True), target.silver_schema, target.silver_table)
    run = md.new_run(spark, "withdrawal", environment)
    md.publish_gold(store, targets, run)
    increment.rebuild_monthly_revenue(store, target)
    store.overwrite(bronze.where(~faulty), target.bronze_schema, target.bronze_table)
    counts = {row["action"]: row["count"] for row in report.groupBy("action").count().collect()}
    info = {"table": target.table, "files": loads.count(), DELETED: counts.get(DELETED, 0), MOVED: counts.get(MOVED, 0)}
    md.log_runs(store, audit.single_run_row(spark, run, audit.SUCCESS, info=info, records_processed=sum(counts.values())))
    return report
