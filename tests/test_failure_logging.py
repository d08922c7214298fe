"""A failing stage leaves one error-log row and one FAILED run-log row, then stops."""

import uuid

import pytest
from pyspark.sql import functions as F

from strata.plans import medallion as md
from strata.sources.tables import TableStore


def test_failed_refresh_is_logged_and_stops(spark, scratch):
    store = TableStore(spark, scratch, prefix=f"f{uuid.uuid4().hex[:8]}_")
    bronze = spark.createDataFrame([("f", "/f", "2024-01-01 00:00:00", "x1")],
                                   "ctrl_filename string, ctrl_filepath string, ctrl_timestamp string, item string")
    store.overwrite(bronze, "raw", "items")
    broken = md.FeedTarget(source="s", table="items", bronze_schema="raw", bronze_table="items",
                           silver_schema="refined", silver_table="items", cleaner="transform_products",
                           keys=(("missing_column", "^X$"),))
    later = md.FeedTarget(source="s", table="later", bronze_schema="raw", bronze_table="items",
                          silver_schema="refined", silver_table="later", cleaner="transform_products", keys=())
    run = md.new_run(spark, "raw_to_refined", "dev")
    with pytest.raises(Exception):
        md.refine_silver(store, [broken, later], run)
    errors = store.read(md.LOG_SCHEMA, md.ERROR_LOG).collect()
    runs = store.read(md.LOG_SCHEMA, md.RUN_LOG).collect()
    assert [(e.stage, e.run_id) for e in errors] == [("processing_items", run.run_id)]
    assert errors[0].traceback and errors[0].error_type
    assert [(r.status, r.run_id) for r in runs] == [("FAILED", run.run_id)]
    assert not store.exists("refined", "later")


def test_config_load_guards(spark, scratch):
    from strata.operators.rules import RULE_SCHEMA, DuplicateKeyError

    store = TableStore(spark, scratch, prefix=f"g{uuid.uuid4().hex[:8]}_")
    before = spark.createDataFrame([("s", "t", "bronze_table_name", "T")], RULE_SCHEMA)
    store.overwrite(before, md.CONFIG_SCHEMA, md.RULE_TABLE)
    run = md.new_run(spark, "config_loader", "dev")
    # Two made-up documents that configure the same key, plus a broken one.
    doc = "source:\n  s:\n    tables:\n    - name: t\n      bronze_table_name: {}\n"
    docs = spark.createDataFrame([("/cfg/a.yml", doc.format("A")), ("/cfg/b.yml", doc.format("B")), ("/cfg/c.yml", "source: [")],
                                 "path string, body string")
    with pytest.raises(DuplicateKeyError):
        md.config_load(store, docs, run)
    assert not store.exists(md.LOG_SCHEMA, md.ERROR_LOG)
    assert [tuple(r) for r in store.read(md.CONFIG_SCHEMA, md.RULE_TABLE).collect()] == [("s", "t", "bronze_table_name", "T")]

    only_broken = docs.where(F.col("path") == "/cfg/c.yml")
    after = md.config_load(store, only_broken, run)
    assert [tuple(r) for r in after.collect()] == [("s", "t", "bronze_table_name", "T")]
    assert [e.error_message for e in store.read(md.LOG_SCHEMA, md.ERROR_LOG).collect()] == ["invalid_yaml"]
