"""Carrying new landing files to gold equals a full rebuild, also after stops between two writes. All rows are made up for the tests."""

import csv
import os
import uuid
from functools import reduce

import pytest
from pyspark.sql import functions as F

from strata.operators import cleaning as c
from strata.operators import metrics as m
from strata.plans import increment, ledger
from strata.plans import medallion as md
from strata.sources.tables import TableStore
from tests.test_cleaning import SCHEMA, row

TARGET = md.FeedTarget("s", "order_feed", "raw", "orders", "refined", "orders", "transform_orders", c.SALES.keys)
DAYS = ["2024-01-01 00:00:00", "2024-02-01 00:00:00", "2024-03-01 00:00:00"]
FILES = [  # by load time: repeats, corrections, late orders, rejected rows and their redeliveries
    [row(rev=10.0), row(rev=10.0), row(order="0RD00000002", rev=2.5, date="not a date"), row(order="bad", rev=1.0), row(rev=None), row(rev=None)],
    [row(rev=10.0), row(order="bad", rev=1.0, date="05/01/2024"), row(order="0RD00000003", date="2023-12-31", rev=7.25), row(rev=None)],
    [row(rev=12.0), row(order="0RD00000002", rev=2.5, date="N/A"), row(order="0RD00000003", date="31/12/2023", rev=7.25), row(order="0RD00000004", date="2024-02-02", rev=-1.0)],
]


@pytest.fixture()
def landed(spark, scratch):
    """The landing files' manifest, and all their rows as one table."""
    names, rows, listed = SCHEMA.replace(" string", "").replace(" int", "").replace(" double", "").split(", "), [], []
    for at, (day, file) in enumerate(zip(DAYS, FILES)):
        path = f"{scratch}/f{at}.csv"
        with open(path, "w", encoding="utf-8", newline="") as out:
            writer = csv.writer(out)
            writer.writerow(names[3:])
            writer.writerows(["" if v is None else v for v in r[3:]] for r in file)
        listed.append((path, f"/land/f{at}.csv", day))
        rows += [(f"f{at}.csv", f"/land/f{at}.csv", day, *r[3:]) for r in file]
    return spark.createDataFrame(listed, "path string, recorded_path string, loaded_at string"), spark.createDataFrame(rows, SCHEMA)


@pytest.fixture()
def store(spark, scratch):
    return TableStore(spark, f"{scratch}/tables", prefix=f"i{uuid.uuid4().hex[:8]}_")


def types(rows):
    return {f.name: f.dataType for f in rows.schema.fields if f.name not in c.LINEAGE}


def same(got, want):
    got = got.select(*want.columns)
    assert got.exceptAll(want).collect() == want.exceptAll(got).collect() == []


def equals_rebuild(store, rows):
    same(store.read("raw", "orders"), rows)
    same(store.read("refined", "orders"), c.clean_sales(rows))
    same(store.read("gold", "monthly_revenue"), m.monthly_revenue(c.clean_sales(rows)))
    same(store.read("quarantine", "order_feed").drop("order_date"), c.quarantine(rows, c.SALES).drop("order_date"))


def test_each_file_moves_gold_from_one_rebuild_to_the_next(store, landed):
    manifest, rows = landed
    reports = []
    for day in DAYS:
        reports.append(increment.advance(store, TARGET, manifest.where(F.col("loaded_at") <= day), types(rows)))
        equals_rebuild(store, rows.where(F.col("ctrl_timestamp") <= day))
    changed = [sorted(tuple(r) for r in report.collect()) for report in reports]
    assert changed == [[(2024, 1, None, 10.0)], [(2023, 12, None, 7.25)], [(2024, 1, 10.0, 22.0), (2024, 2, None, -1.0)]]
    before = {t: store.location(*t) for t in (("raw", "orders"), ("refined", "orders"), ("gold", "monthly_revenue"))}
    assert increment.advance(store, TARGET, manifest, types(rows)).count() == 0
    assert before == {t: store.location(*t) for t in before}
    equals_rebuild(store, rows)
    assert store.read("log", "etl_run_log").where("status = 'SUCCESS'").count() == 12


@pytest.mark.parametrize("stage", [ledger.BRONZE, ledger.SILVER, ledger.GOLD])
def test_a_stop_before_the_ledger_is_written_is_repaired(store, landed, monkeypatch, stage):
    manifest, rows = landed
    increment.advance(store, TARGET, manifest.where(F.col("loaded_at") == DAYS[0]), types(rows))
    write = ledger.FileLedger.note

    def stops(self, files, noted):
        if noted == stage:
            raise RuntimeError("stopped")
        write(self, files, noted)

    with monkeypatch.context() as patched:
        patched.setattr(ledger.FileLedger, "note", stops)
        with pytest.raises(RuntimeError):
            increment.advance(store, TARGET, manifest.where(F.col("loaded_at") == DAYS[1]), types(rows))
    increment.advance(store, TARGET, manifest, types(rows))
    equals_rebuild(store, rows)
    assert store.read("log", "etl_error_log").count() == 1


def test_bronze_is_searched_for_paths_only_where_the_ledger_is_in_doubt(store, landed, monkeypatch):
    manifest, rows = landed
    md.ingest_bronze(store, TARGET, manifest.where(F.col("loaded_at") == DAYS[0]), types(rows))
    monkeypatch.setattr(ledger.FileLedger, "in_bronze", lambda self: pytest.fail("all of bronze was read"))
    assert md.ingest_bronze(store, TARGET, manifest, types(rows)) == 2
    same(store.read("raw", "orders"), rows)


def test_reconciling_ledger_and_bronze(spark, store, landed):
    manifest, rows = landed
    extra = manifest.where("recorded_path like '%f0%'").withColumns({"recorded_path": F.lit("/land/f3.csv"), "loaded_at": F.lit("2024-04-01 00:00:00")})
    manifest = manifest.union(extra)
    only = [manifest.where(f"recorded_path like '%f{at}%'") for at in range(4)]
    md.ingest_bronze(store, TARGET, reduce(lambda a, b: a.union(b), only[:2]), types(rows))
    listed = [("raw.orders", f"/land/f{at}.csv", DAYS[at], ledger.BRONZE) for at in (0, 2)]
    store.overwrite(spark.createDataFrame(listed, ledger.COLUMNS), ledger.LEDGER_SCHEMA, ledger.LEDGER)
    found = {r.ctrl_filepath: (r.outcome, r.rows) for r in increment.reconcile(store, TARGET, manifest, types(rows)).collect()}
    assert found == {"/land/f0.csv": ("known", 6), "/land/f1.csv": ("recorded", 4), "/land/f2.csv": ("reloaded", 4), "/land/f3.csv": ("loaded", 6)}
    again = increment.reconcile(store, TARGET, manifest, types(rows))
    assert [r.outcome for r in again.collect()] == ["known"] * 4
    same(store.read("raw", "orders").where("ctrl_filename <> 'f3.csv'"), rows)
    assert os.path.basename(store.read("raw", "orders").agg(F.max("ctrl_filepath")).first()[0]) == "f3.csv"
