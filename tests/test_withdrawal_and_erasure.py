"""Withdrawn loads and forgotten customers leave every layer as a rebuild would. The order rows are made up for the tests."""

import uuid

import pytest
from pyspark.sql import functions as F

from strata.operators import cleaning as c
from strata.plans import erasure, increment, withdrawal
from strata.plans import medallion as md
from strata.sources.parquet import read_table
from strata.sources.tables import TableStore
from tests.compare import data_dir
from tests.test_cleaning import SCHEMA, row
from tests.test_increment import TARGET, same

CUSTOMERS = md.FeedTarget("s", "customer_feed", "raw", "customers", "refined", "customers", "transform_customers", c.CUSTOMERS.keys)
STORES = md.FeedTarget("s", "store_feed", "raw", "stores", "refined", "stores", "transform_stores", c.STORES.keys)
TARGETS = [TARGET, CUSTOMERS, STORES]
MARCH = "ctrl_timestamp like '2024-03%'"
BAD = {"file": "bad.csv", "ts": "2024-03-01 00:00:00"}
LATER = {"file": "later.csv", "ts": "2024-04-01 00:00:00"}
ORDERS = [
    row(), row(**BAD), row(order="0RD00000002", rev=5.0, **BAD), row(order="0RD00000002", rev=5.0, **BAD),
    row(order="0RD00000003", rev=7.0, date="05/01/2024", **BAD), row(order="0RD00000003", rev=7.0, date="2024-01-05", **LATER),
    row(order="x", date="05/01/2024", **BAD), row(order="x", **LATER), row(order="y", **BAD), row(rev=None, **BAD), row(rev=None, **LATER),
    row(order="0RD00000004", date="not a date", **BAD), row(order="0RD00000004", date="N/A", **LATER),
]


@pytest.fixture()
def store(spark, scratch):
    return TableStore(spark, scratch, prefix=f"w{uuid.uuid4().hex[:8]}_")


def build(store, orders):
    """Bronze from the given orders and the stored customers and stores; silver, quarantine and gold from bronze."""
    for target in TARGETS[1:]:
        store.overwrite(read_table(store.spark, data_dir("sf0.001"), target.table), target.bronze_schema, target.bronze_table)
    store.overwrite(orders, "raw", "orders")
    for target in TARGETS:
        md.refine_table(store, target)
    md.publish_gold(store, TARGETS, md.new_run(store.spark, "refined_to_metrics", "dev"))


def equals_rebuild(store, orders):
    same(store.read("raw", "orders"), orders)
    same(store.read("refined", "orders"), c.clean_sales(orders))
    same(store.read("quarantine", "order_feed"), c.quarantine(orders, c.SALES))
    frames = md.gold_frames(c.clean_sales(orders), store.read("refined", "customers"), store.read("refined", "stores"))
    for name, frame in frames.items():
        same(store.read("gold", name), frame)


def test_a_withdrawn_load_leaves_no_trace(spark, store):
    orders = spark.createDataFrame(ORDERS, SCHEMA)
    build(store, orders)
    report = withdrawal.withdraw_loads(store, TARGETS, TARGET, F.expr(MARCH))
    assert sorted((r.order_id, r.action, r.ctrl_filename) for r in report.collect()) == [
        ("0RD00000002", "deleted", "bad.csv"), ("0RD00000003", "moved", "later.csv"), ("0RD00000004", "moved", "later.csv")]
    equals_rebuild(store, orders.where(f"not {MARCH}"))
    again = spark.createDataFrame([("/nowhere", "/land/bad.csv", BAD["ts"])], "path string, recorded_path string, loaded_at string")
    assert md.ingest_bronze(store, TARGET, again) == 0
    assert increment.reconcile(store, TARGET, again).count() == 0
    before = store.location("raw", "orders")
    assert withdrawal.withdraw_loads(store, TARGETS, TARGET, F.expr(MARCH)).count() == 0
    assert store.location("raw", "orders") == before


@pytest.mark.parametrize("stops_at", ["orders", "order_feed", "store_metrics"])
def test_a_stopped_withdrawal_is_completed_by_the_next(spark, store, monkeypatch, stops_at):
    orders = spark.createDataFrame(ORDERS, SCHEMA)
    build(store, orders)
    write = store.overwrite

    def stops(df, schema, table, **how):
        if table == stops_at:
            raise RuntimeError("stopped")
        write(df, schema, table, **how)

    with monkeypatch.context() as patched:
        patched.setattr(store, "overwrite", stops)
        with pytest.raises(RuntimeError):
            withdrawal.withdraw_loads(store, TARGETS, TARGET, F.expr(MARCH))
    withdrawal.withdraw_loads(store, TARGETS, TARGET, F.expr(MARCH))
    equals_rebuild(store, orders.where(f"not {MARCH}"))


def test_forgotten_customers_leave_every_layer(spark, store):
    old, new = {"date": "2023-05-01"}, {"date": "2024-05-01"}
    rows = [
        row(cust="C000001", note="for Ann", **old), row(cust=" c000001\n", note="for Ann", **old), row(cust="C000002", note="for Bob", **old),
        row(order="0RD00000002", cust="C000002", note="for Bob", **new), row(cust="C999999", note="by hand", **old), row(cust=None, **old),
        row(order="0RD00000003", cust="C000003", date="not a date"), row(order="0RD00000004", cust="C000001", rev=None, **old),
    ]
    orders = spark.createDataFrame(rows, SCHEMA)
    build(store, orders)
    store.append_evolve(md.audit.quarantine_error_rows(c.quarantine(orders, c.SALES), md.new_run(spark, "p", "dev"), "order_feed"), "log", md.ERROR_LOG)
    left = erasure.forget_customers(store, TARGETS, "2024-01-01")
    got = sorted((str(r.customer_id), str(r.gift_note)) for r in left.collect())
    assert got == sorted([
        ("C999999", "None"), (" c999999\n", "None"), ("C000002", "for Bob"), ("C000002", "for Bob"), ("C999999", "by hand"),
        ("None", "None"), ("C000003", "None"), ("C999999", "None")])
    assert left.where("customer_id ilike '%c000001%' or gift_note = 'for Ann'").count() == 0
    equals_rebuild(store, left)
    assert store.read("raw", "customers").where("upper(trim(customer_id)) = 'C000001'").count() == 0
    assert store.read("refined", "customers").where("customer_id = 'C000001'").count() == 0
    errors = store.read("log", md.ERROR_LOG)
    assert errors.count() == 3 and errors.where("record ilike '%c000001%'").count() == 0 and errors.where("record is not null").count() == 1
    same(erasure.forget_customers(store, TARGETS, "2024-01-01"), left)
    equals_rebuild(store, left)


def test_rows_are_shuffled_once_to_find_forgotten_customers(spark):
    rows = spark.createDataFrame([("C000001", 1), ("C000002", 2), (erasure.WALK_IN, 3), (None, 4)], "customer_id string, n int")
    forgotten = spark.createDataFrame([("C000001",)], "customer_id string")
    found = erasure.marked(rows, F.col("customer_id"), forgotten.hint("merge"))
    assert sorted((r.n, r["__forgotten"]) for r in found.collect()) == [(1, True), (2, False), (3, False), (4, False)]
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("SortMergeJoin") == 1
