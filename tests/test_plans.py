"""Physical plans: JVM-only expressions, pruned scans and pushed filters."""

import re

from strata.plans import gold, reports, silver
from tests.compare import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_and_gold_stay_in_the_jvm(spark):
    source = data_dir("sf0.01")
    for job in (silver.silver_sales, gold.monthly_metrics, gold.store_metrics, gold.loyalty_metrics, reports.sales_enriched):
        plan = plan_of(job(spark, source))
        assert not any(node in plan for node in PYTHON_NODES), job.__name__


def test_monthly_metrics_reads_only_what_it_needs(spark):
    plan = plan_of(gold.monthly_metrics(spark, data_dir("sf0.01")))
    schemas = re.findall(r"ReadSchema: ([^\n]*)", plan)
    assert schemas
    for schema in schemas:
        assert "ctrl_filename" not in schema and "ctrl_filepath" not in schema


def test_load_range_is_pushed_into_the_scan(spark):
    plan = plan_of(silver.changes_since_sales(spark, data_dir("sf0.01")))
    pushed = re.findall(r"PushedFilters: \[([^\n]*)", plan)
    assert any("GreaterThan(ctrl_timestamp" in p for p in pushed)


def test_ranking_avoids_single_partition_exchange(spark):
    plan = plan_of(reports.rfm_scores(spark, data_dir("sf0.01")))
    assert "SinglePartition" not in plan


def test_sales_are_scanned_once(spark):
    source = data_dir("sf0.01")
    for job in (
        reports.customer_cohort_retention, reports.new_vs_returning_monthly, reports.monthly_revenue_calendar, reports.orphan_foreign_keys,
        reports.key_format_violations, reports.duplicate_profile,
    ):
        assert plan_of(job(spark, source)).count("/order_feed") == 1, job.__name__
