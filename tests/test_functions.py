"""Edge cases of the column functions, on small frames built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.functions.dates import date_format_category, format_shape, parse_date, utc_date, utc_timestamp
from strata.functions.keys import full_match
from strata.functions.money import exact_sum, money, round_ratio
from strata.functions.shipping import forget_unused, kept_by_worker
from strata.functions.text import base_name, normalize_label, truncate_text

DATES = [
    ("03/04/2023", dt.date(2023, 4, 3)),
    ("12/25/2023", dt.date(2023, 12, 25)),
    ("25/12/2023", dt.date(2023, 12, 25)),
    ("March/05/2023", dt.date(2023, 3, 5)),
    ("march/05/2023", dt.date(2023, 3, 5)),
    ("March 05, 2023", dt.date(2023, 3, 5)),
    ("MARCH 05, 2023", dt.date(2023, 3, 5)),
    ("05-03-2023", dt.date(2023, 3, 5)),
    ("2023-03-05", dt.date(2023, 3, 5)),
    ("29/02/2024", dt.date(2024, 2, 29)),
    ("29/02/2023", None),
    ("31/02/2023", None),
    ("Mar/05/2023", None),
    ("2023/03/05", None),
    ("2023-03-05 10:00:00", None),
    ("junk", None),
    ("", None),
    (None, None),
    ("March 5, 2023", None),
    ("3/4/2023", None),
    ("2023-3-5", None),
    ("05-03-23", None),
    (" 2023-03-05", None),
    ("12345-03-05", None),
    ("2023-03-05\n", None),
]


def test_parse_date_formats_in_order(spark):
    df = spark.createDataFrame(DATES, "s string, expected date")
    got = df.select("s", "expected", parse_date("s").alias("d")).collect()
    wrong = [(r.s, r.expected, r.d) for r in got if r.d != r.expected]
    assert not wrong


def test_impossible_days_and_months_are_not_tried(spark):
    texts = spark.createDataFrame([("12/25/2023",), ("31/12/2023",), ("00/01/2023",), ("01/00/2023",), ("32/10/2023",)], "d string")
    assert [r[0] for r in texts.select(F.col("d").rlike(format_shape("dd/MM/yyyy"))).collect()] == [False, True, False, False, False]


def test_parse_date_typed_inputs(spark):
    df = spark.createDataFrame([(dt.date(2023, 1, 2), dt.datetime(2023, 1, 2, 5), 7)], "d date, t timestamp, i int")
    r = df.select(
        parse_date("d", df.schema["d"].dataType).alias("d"),
        parse_date("t", df.schema["t"].dataType).alias("t"),
        parse_date("i", df.schema["i"].dataType).alias("i"),
    ).first()
    assert (r.d, r.t, r.i) == (dt.date(2023, 1, 2), dt.date(2023, 1, 2), None)


def test_date_format_category(spark):
    df = spark.createDataFrame([("03/04/2023",), ("12/25/2023",), ("x",), (None,), ("March 05, 2023",)], "s string")
    cats = [r[0] for r in df.select(date_format_category("s")).collect()]
    assert cats == ["dd/MM/yyyy", "MM/dd/yyyy", "none", "null", "MMMM dd, yyyy"]


@pytest.mark.parametrize(
    "value,ok",
    [("C000001", True), ("c000001", False), ("C00001", False), ("C000001\n", False), (" C000001", False), (None, False)],
)
def test_full_match(spark, value, ok):
    df = spark.createDataFrame([(value,)], "k string")
    assert df.select(full_match("k", "^C[0-9]{6}$")).first()[0] is ok


def test_full_match_without_pattern_only_rejects_null(spark):
    df = spark.createDataFrame([("x",), (None,)], "k string")
    assert [r[0] for r in df.select(full_match("k", None)).collect()] == [True, False]


def test_exact_sum_and_rounding(spark):
    # 0.1 + 0.2 style drift and a half-cent tie must not move the rounded result.
    df = spark.createDataFrame([(0.1,), (0.2,), (1.005,), (-2.345,)], "r double")
    total = df.agg(money(exact_sum("r")).alias("t")).first().t
    assert total == pytest.approx(-1.04)
    half = spark.range(1).select(money(F.lit(2.345).cast("decimal(10,3)")).alias("a"),
                                 money(F.lit(-2.345).cast("decimal(10,3)")).alias("b")).first()
    assert (half.a, half.b) == (2.35, -2.35)


def test_round_ratio(spark):
    r = spark.range(1).select(round_ratio(F.lit(1), F.lit(3), 4).alias("a"), round_ratio(F.lit(1), F.lit(0), 4).alias("b")).first()
    assert (r.a, r.b) == (0.3333, None)


def test_truncate_text(spark):
    df = spark.createDataFrame([("a" * 20000,), ("b" * 20001,), (None,)], "s string")
    out = [r[0] for r in df.select(truncate_text("s", 20000)).collect()]
    assert out[0] == "a" * 20000
    assert out[1] == "b" * 20000 + "...<truncated>"
    assert out[2] is None


def test_base_name_and_labels(spark):
    df = spark.createDataFrame([("/mnt/a/b/sales_1.csv", "  Online \t"), ("x.csv", None)], "p string, c string")
    got = df.select(base_name("p"), normalize_label("c")).collect()
    assert [tuple(r) for r in got] == [("sales_1.csv", "online"), ("x.csv", "unknown")]


def test_utc_conversions_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        r = spark.range(1).select(utc_timestamp(F.lit("2024-01-01 00:30:00")).alias("t")).select(
            utc_date("t").alias("d"), F.unix_timestamp("t").alias("s")
        ).first()
        assert r.d == dt.date(2024, 1, 1)
        assert r.s == 1704069000
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_workers_forget_what_tasks_no_longer_ask_for():
    first = kept_by_worker("list of the test", list)
    forget_unused(60)
    assert kept_by_worker("list of the test", list) is first
    forget_unused(-1)
    assert kept_by_worker("list of the test", list) is not first
