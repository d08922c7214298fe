"""Putting quarantined rows right and moving them into silver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.keys import full_match
from strata.operators import cleaning as c
from strata.plans import medallion as md
from strata.sources.tables import TableStore


def repaired_id(column: str) -> Column:
    """An id without white space around it, in upper case."""
    return F.upper(F.regexp_replace(column, r"^\s+|\s+$", ""))


def repaired_orders(rejected: DataFrame) -> DataFrame:
    """Order rows with their ids written right: order ids begin with the digit 0, not with the letter O."""
    ids = {name: repaired_id(name) for name in ("order_id", "customer_id", "product_id")}
    ids["order_id"] = F.regexp_replace(ids["order_id"], "^O", "0")
    return rejected.withColumns(ids)


def repair_quarantine(store: TableStore, target: md.FeedTarget, repaired=repaired_orders) -> DataFrame:
    """Move quarantined rows whose keys are only misspelt into silver; returns the rows added there.

    Rows that lack a value stay, as do rows whose keys still fail after the
    repair. A repaired row that silver has already leaves the quarantine
    without being added, and of equal ones the earliest is added. Silver is
    written first: a run that stops before the quarantine is replaced finds its
    rows in silver when it runs again, so none is lost or doubled.
    """
    quarantine = store.read(md.QUARANTINE_SCHEMA, target.table)
    fits = F.lit(True)
    for column, pattern in target.keys:
        fits = fits & full_match(column, pattern)
    keys = [column for column, _ in target.keys]
    tried = repaired(quarantine.withColumns({f"__{k}": F.col(k) for k in keys}))
    mends = ~F.exists("reasons", lambda reason: reason.startswith("null:")) & fits
    tried = tried.withColumn("__mends", mends).checkpoint(eager=True)

    rows = c.drop_duplicates(c.parse_dates(tried.where("__mends").select(*[x for x in quarantine.columns if x != "reasons"])))
    values = [x for x in rows.columns if x not in c.LINEAGE]
    added = md.not_in(rows, store, target.silver_schema, target.silver_table, values).checkpoint(eager=True)
    store.append_evolve(added, target.silver_schema, target.silver_table)
    left = tried.where("not __mends").withColumns({k: F.col(f"__{k}") for k in keys}).select(*quarantine.columns)
    store.overwrite(left, md.QUARANTINE_SCHEMA, target.table)
    return added
