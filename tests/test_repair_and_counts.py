"""Repairing quarantined rows, and counts that show a lost row. All rows are made up for the tests."""

import uuid

import pytest

from strata.operators import cleaning as c
from strata.plans import medallion as md
from strata.plans import repair
from strata.sources.tables import TableStore
from tests.test_cleaning import SCHEMA, row
from tests.test_increment import TARGET, same

ROWS = [
    row(), row(order="ORD00000001"), row(order=" ord00000002\n", file="b.csv"), row(order="0RD00000002", cust="c000001 "),
    row(order="0RD00000003", prod="P-001"), row(order="ord00000004", rev=None), row(order="ORD00000005", date="not a date"), row(), row(),
]


@pytest.fixture()
def store(spark, scratch):
    store = TableStore(spark, scratch, prefix=f"r{uuid.uuid4().hex[:8]}_")
    store.overwrite(spark.createDataFrame(ROWS, SCHEMA), "raw", "orders")
    return store


def test_counts_are_taken_on_the_way(store):
    counts = md.refine_table(store, TARGET)
    assert counts == {"table_name": "order_feed", "records_before": 9, "records_after": 1, "quarantined": 6, "duplicates": 2}


def test_a_lost_row_fails_the_refresh(store, monkeypatch):
    split = c.split_clean

    def loses_one(*args):
        clean, rejected = split(*args)
        return clean, rejected.where("order_id <> '0RD00000003'")

    monkeypatch.setattr(c, "split_clean", loses_one)
    with pytest.raises(md.RefreshError, match="missing"):
        md.refine_table(store, TARGET)


def test_misspelt_ids_are_repaired_once(store, monkeypatch):
    md.refine_table(store, TARGET)
    write = store.overwrite

    def stops(*args, **how):
        raise RuntimeError("stopped")

    monkeypatch.setattr(store, "overwrite", stops)
    with pytest.raises(RuntimeError):
        repair.repair_quarantine(store, TARGET)
    monkeypatch.setattr(store, "overwrite", write)
    assert repair.repair_quarantine(store, TARGET).count() == 0  # the stopped run had added them
    silver, left = store.read("refined", "orders"), store.read("quarantine", "order_feed")
    assert sorted(r.order_id for r in silver.collect()) == ["0RD00000001", "0RD00000002", "0RD00000005"]
    assert [r.ctrl_filename for r in silver.where("order_id = '0RD00000002'").collect()] == ["b.csv"]
    assert sorted((r.order_id, r.reasons[0]) for r in left.collect()) == [("0RD00000003", "key:product_id"), ("ord00000004", "null:revenue")]
    same(left.drop("reasons"), store.read("raw", "orders").where("order_id in ('0RD00000003', 'ord00000004')"))
    assert repair.repair_quarantine(store, TARGET).count() == 0
    assert c.LINEAGE[0] in silver.columns
