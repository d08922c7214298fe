"""Exact global ranking and reports checked against brute force on small frames."""

import datetime as dt
import random

from pyspark.sql import functions as F

from strata.operators import analytics as a
from strata.operators import audit
from strata.operators.ranking import equal_buckets, global_positions


def test_global_positions_match_sorting(spark):
    rnd = random.Random(3)
    rows = [(f"c{i:04d}", rnd.randint(0, 20)) for i in range(500)]
    df = spark.createDataFrame(rows, "id string, v int").repartition(7)
    out, n = global_positions(df, [F.col("v").desc(), F.col("id").asc()], "pos")
    got = {r.id: r.pos for r in out.collect()}
    expected = {k: i + 1 for i, (k, _) in enumerate(sorted(rows, key=lambda x: (-x[1], x[0])))}
    assert n == 500 and got == expected
    b = out.select(equal_buckets(F.col("pos"), n, 5).alias("b")).groupBy("b").count().collect()
    assert sorted((x.b, x["count"]) for x in b) == [(i, 100) for i in range(1, 6)]


SALES = "order_id string, customer_id string, product_id string, store_id string, order_date date, quantity int, revenue double, channel string"


def sales(spark):
    d = dt.date
    rows = [
        ("o1", "c1", "p1", "s1", d(2023, 1, 5), 1, 10.0, " Online"),
        ("o2", "c1", "p2", "s1", d(2023, 2, 5), 2, 20.0, "STORE "),
        ("o3", "c2", "p1", "s2", d(2023, 1, 9), 1, 5.5, None),
        ("o3", "c2", "p1", "s2", d(2023, 1, 9), 3, 7.5, None),
        ("o4", "c3", "p3", "s2", d(2024, 3, 1), 1, -2.0, "online"),
        ("o5", "c2", "p1", "s1", None, 1, 4.0, None),
    ]
    return spark.createDataFrame(rows, SALES)


def test_rfm_scores_brute_force(spark):
    out = {r.customer_id: r for r in a.rfm_scores(sales(spark)).collect()}
    assert out["c1"].recency_days == (dt.date(2025, 1, 1) - dt.date(2023, 2, 5)).days
    assert out["c2"].frequency == 1 and out["c2"].monetary == 13.0
    assert [out[c].r_score for c in ("c1", "c2", "c3")] == [2, 1, 4]
    assert [out[c].m_score for c in ("c3", "c2", "c1")] == [1, 2, 4]


def test_cohorts_and_new_vs_returning(spark):
    coh = {(r.cohort_month, r.month_offset): (r.customers, r.cohort_size, r.retention)
           for r in a.customer_cohort_retention(sales(spark)).collect()}
    assert coh[(dt.date(2023, 1, 1), 0)] == (2, 2, 1.0)
    assert coh[(dt.date(2023, 1, 1), 1)] == (1, 2, 0.5)
    nvr = {(r.year, r.month): (r.new_customers, r.returning_customers, r.new_revenue, r.returning_revenue)
           for r in a.new_vs_returning_monthly(sales(spark)).collect()}
    assert nvr[(2023, 2)] == (0, 1, 0.0, 20.0)
    assert nvr[(2023, 1)] == (2, 0, 23.0, 0.0)


def test_channel_mix_normalises_labels(spark):
    got = {(r.month, r.channel): r.n_orders for r in a.channel_mix_monthly(sales(spark)).collect()}
    assert got == {(1, "online"): 1, (2, "store"): 1, (1, "unknown"): 1, (3, "online"): 1}


def test_snapshot_diff(spark):
    old = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3), ("n", None)], "k string, v int")
    new = spark.createDataFrame([("a", 1), ("b", 9), ("d", 4), ("n", None)], "k string, v int")
    got = {r.k: (r.action, r.v) for r in a.snapshot_diff(old, new, "k", ["v"]).collect()}
    assert got == {"a": ("unchanged", 1), "b": ("update", 9), "c": ("delete", 3), "d": ("insert", 4), "n": ("unchanged", None)}


def test_run_history(spark):
    t = dt.datetime
    log = spark.createDataFrame(
        [
            ("r1", "p", "prod", t(2024, 1, 1), t(2024, 1, 1, 0, 1), "SUCCESS", "{'table': 'x', 'records_before': 5, 'records_after': 4}", None),
            ("r2", "p", "prod", t(2024, 1, 2), t(2024, 1, 2, 0, 0, 30), "FAILURE", '{"table": "x", "records_before": 6, "records_after": 5}', 5),
            ("r2", "p", "prod", t(2024, 1, 2), None, "SUCCESS", "not a mapping", None),
        ],
        "run_id string, pipeline_name string, environment string, start_time timestamp, end_time timestamp, "
        "status string, additional_info string, records_processed bigint",
    )
    last = audit.latest_run_status(log).first()
    assert (last.last_run_id, last.last_status, last.runs, last.failed_runs) == ("r2", "FAILED", 2, 1)
    assert last.last_success_start == t(2024, 1, 1)
    summary = audit.run_failure_summary(log).first()
    assert (summary.runs, summary.failed_runs, summary.failure_rate, summary.max_duration_s) == (2, 1, 0.5, 60.0)
    info = sorted((r.info_format, r.table_name, r.records_processed) for r in audit.run_info_parse(log).collect())
    assert info == [("json", "x", 5), ("legacy", "x", 4), ("other", None, None)]


def test_error_rows_truncate_but_keep_context(spark):
    run = audit.RunContext("run", "pipe", "dev", "local")
    # Made-up rejected row with an over-long note, for the test.
    rejected = spark.createDataFrame([("x" * 25000, ["key:order_id"])], "gift_note string, reasons array<string>")
    row = audit.quarantine_error_rows(rejected, run, "order_feed").first()
    assert row.error_message == "key:order_id"
    assert len(row.record) == 20000 + len("...<truncated>") and row.record.endswith("...<truncated>")
    assert row.extra_ctx == '{"table":"order_feed"}'
