"""Erasing the personal data of customers who stopped buying, while their orders keep counting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators import audit
from strata.plans import increment
from strata.plans import medallion as md
from strata.plans.repair import repaired_id
from strata.sources.tables import TableStore

#: The account of customers who are not known by name.
WALK_IN = "C999999"
#: Texts of an order that can name its customer.
PERSONAL = ("payment_ref", "po_number", "gift_note")
#: The customer id of a row written as JSON, without escaped or plain white space around it.
JSON_ID = r'"customer_id":"(?:\s|\\[a-z])*([Cc][0-9]{6})(?:\s|\\[a-z])*"'


def customers_to_forget(sales: DataFrame, bought_before: str) -> DataFrame:
    """``customer_id`` of those whose latest dated order lies before a day; never the walk-in account."""
    latest = sales.where(F.col("customer_id") != WALK_IN).groupBy("customer_id").agg(F.max("order_date").alias("latest"))
    return latest.where(F.col("latest") < F.lit(bought_before).cast("date")).select("customer_id")


def marked(rows: DataFrame, customer: Column, forgotten: DataFrame) -> DataFrame:
    """The rows with a column ``__forgotten``: whether they belong to a forgotten customer, by an id as it should be written.

    Rows are shuffled once at most; those without an id and those of the
    walk-in account, often a third of all, never.
    """
    named = rows.withColumn("__customer", customer)
    known = F.coalesce(F.col("__customer") != WALK_IN, F.lit(False))
    ids = forgotten.select(F.col("customer_id").alias("__customer"), F.lit(True).alias("__found"))
    found = named.where(known).join(ids, "__customer", "left").select(*rows.columns, F.coalesce("__found", F.lit(False)).alias("__forgotten"))
    return found.unionByName(named.where(~known).select(*rows.columns, F.lit(False).alias("__forgotten")))


def anonymous(orders: DataFrame) -> DataFrame:
    """Marked order rows, those of forgotten customers under the number of the walk-in account and without personal texts; a misspelt id stays misspelt."""
    number = F.regexp_replace("customer_id", "[0-9]{6}", WALK_IN[1:])
    erased = {"customer_id": number, **{x: F.lit(None).cast(orders.schema[x].dataType) for x in PERSONAL}}
    return orders.withColumns({x: F.when(F.col("__forgotten"), new).otherwise(F.col(x)) for x, new in erased.items()}).drop("__forgotten")


def forget_customers(store: TableStore, targets: list[md.FeedTarget], bought_before: str, orders: str = "order_feed",
                     customers: str = "customer_feed", environment: str = "dev") -> DataFrame:
    """Erase customers without an order since ``bought_before`` from every layer; returns the bronze order table.

    In bronze their orders become anonymous and their customer rows go; ids
    written in other letter case or with white space around them count as
    theirs. Silver and quarantine of both feeds are then rebuilt from bronze,
    and gold from silver, so no later rebuild brings anybody back. Rows of the
    error log that hold one of their records lose that text.

    Silver orders, which tell who is to be forgotten, are replaced after
    everything that depends on them but gold. Gold is replaced by every run,
    so running again completes a run that stopped. Earlier versions of the
    tables stay on disk until they are cleared.
    """
    feeds = {t.table: t for t in targets}
    sales, people = feeds[orders], feeds[customers]
    forgotten = customers_to_forget(store.read(sales.silver_schema, sales.silver_table), bought_before).checkpoint(eager=True)
    count = forgotten.count()
    if count:
        if store.exists(md.LOG_SCHEMA, md.ERROR_LOG):
            errors = store.read(md.LOG_SCHEMA, md.ERROR_LOG)
            errors = marked(errors, F.upper(F.regexp_extract("record", JSON_ID, 1)), forgotten)
            store.overwrite(errors.withColumn("record", F.when(~F.col("__forgotten"), F.col("record"))).drop("__forgotten"), md.LOG_SCHEMA, md.ERROR_LOG)
        customer_rows = marked(store.read(people.bronze_schema, people.bronze_table), repaired_id("customer_id"), forgotten)
        store.overwrite(customer_rows.where(~F.col("__forgotten")).drop("__forgotten"), people.bronze_schema, people.bronze_table)
        order_rows = marked(store.read(sales.bronze_schema, sales.bronze_table), repaired_id("customer_id"), forgotten)
        store.overwrite(anonymous(order_rows), sales.bronze_schema, sales.bronze_table)
        md.refine_table(store, people)
        md.refine_table(store, sales)
    run = md.new_run(store.spark, "erasure", environment)
    md.publish_gold(store, targets, run)
    increment.rebuild_monthly_revenue(store, sales)
    md.log_runs(store, audit.single_run_row(store.spark, run, audit.SUCCESS, info={"table": orders, "customers": count}, records_processed=count))
    return store.read(sales.bronze_schema, sales.bronze_table)
