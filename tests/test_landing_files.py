"""Landing and configuration files with unusual names and contents. All of them are made up for the tests."""

import os

import pytest

from strata.operators.rules import parse_documents
from strata.plans import medallion as md
from strata.sources.config_files import config_scan
from strata.sources.tables import TableStore

NAMES = ["_4.csv", ".5.csv", "a%41.csv", "b+c d.csv", "e[1]{2}.csv", "f.csv"]


@pytest.fixture()
def target():
    return md.FeedTarget("s", "t", "bronze", "t", None, None, "no such cleaner", ())


def manifest(spark, files):
    return spark.createDataFrame([(p, p, t) for p, t in files], "path string, recorded_path string, loaded_at string")


def write(folder, name, text):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as file:
        file.write(text)
    return path


def test_every_landing_file_loads_in_time_order_whatever_its_name(spark, scratch, target, monkeypatch):
    monkeypatch.setattr(md, "FILES_PER_WINDOW", 4)
    store = TableStore(spark, f"{scratch}/tables", prefix="names_")
    files = []
    for at, name in enumerate(NAMES):
        header = ["k,v", "k,v,w"][at % 2]
        text = f'{header}\n{at},"x, ""y""\nz"{",1" * (at % 2)}\n{at},{",2" * (at % 2)}\n'
        files.append((write(f"{scratch}/landing", name, text), f"2024-01-0{at + 1} 00:00:00"))
    appended, append = [], md.append_files
    monkeypatch.setattr(md, "append_files", lambda *args: (appended.extend(f[0] for f in args[3]), append(*args)))
    assert md.ingest_bronze(store, target, manifest(spark, reversed(files))) == len(NAMES)
    assert md.ingest_bronze(store, target, manifest(spark, files)) == 0
    assert appended == [path for path, _ in files]
    rows = store.read("bronze", "t").orderBy("k", "v").collect()
    assert [(r.ctrl_filename, r.v) for r in rows] == [(n, v) for n in NAMES for v in (None, 'x, "y"\nz')]


def test_every_configuration_file_is_read(spark, scratch):
    for name in ("a.yml", "_b.yml", ".c.yml", "_shared/d.yml", "e%41+.yml", "empty.yml", "example/x.yml"):
        write(f"{scratch}/cfg", name, "" if name == "empty.yml" else "source: {}")
    found = {r.path[len(f"{scratch}/cfg/"):]: r.doc for r in config_scan(spark, f"{scratch}/cfg").collect()}
    assert found == {**dict.fromkeys(("a.yml", "_b.yml", ".c.yml", "_shared/d.yml", "e%41+.yml"), '{"source":{}}'), "empty.yml": None}


def test_impossible_values_spoil_one_document_only(spark):
    bodies = ["since: 2023-02-30", "source: {s: {tables: [{name: t, foreign_key_columns: {2023-02-01: x}}]}}"]
    docs = spark.createDataFrame([(str(n), body) for n, body in enumerate(bodies)], "path string, body string")
    bad, good = parse_documents(docs).orderBy("path").collect()
    assert bad.error == "invalid_yaml"
    assert good.rules[0].Value == '{"2023-02-01":"x"}'


def test_skipped_tables_are_logged(spark, scratch, target):
    store = TableStore(spark, f"{scratch}/tables", prefix="skips_")
    md.refine_silver(store, [target], md.new_run(spark, "raw_to_refined", "dev"))
    (row,) = store.read(md.LOG_SCHEMA, md.RUN_LOG).collect()
    assert "unknown cleaner" in row.additional_info


def test_an_empty_snapshot_changes_and_reports_nothing(spark, scratch):
    store = TableStore(spark, f"{scratch}/tables", prefix="snaps_")
    old = spark.createDataFrame([("a", "x", "f1"), ("b", "y", "f1")], "id string, city string, ctrl_filename string")
    store.overwrite(old, "refined", "people")
    assert md.sync_snapshot(store, "refined", "people", old.where("false"), "id", ["city"]).count() == 0
    assert store.read("refined", "people").count() == 2
    new = spark.createDataFrame([("a", "z", "f2")], "id string, city string, ctrl_filename string")
    assert md.sync_snapshot(store, "refined", "people", new, "id", ["city"]).count() == 2
    assert [tuple(r) for r in store.read("refined", "people").collect()] == [("a", "z", "f2")]
