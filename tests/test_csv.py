"""Landing CSV reads with differing headers, on files written here."""

import os

from strata.sources import csv as src


def test_merge_headers_keeps_relative_order():
    assert src.merge_headers([["a", "b", "d"], ["a", "b", "c", "d"], ["a", "c", "d"]]) == ["a", "b", "c", "d"]


def test_csv_scan_union_of_headers(spark, scratch):
    os.makedirs(scratch, exist_ok=True)
    one, two = os.path.join(scratch, "one.csv"), os.path.join(scratch, "two.csv")
    with open(one, "w", encoding="utf-8") as fh:
        fh.write('id,qty,note\nA1,3,"two\nlines"\nA2,,  spaced \n')
    with open(two, "w", encoding="utf-8") as fh:
        fh.write('id,qty,channel,note\n007,4.5,web,"say ""hi"""\n')
    files = spark.createDataFrame([(one,), (two,)], "path string")
    out = src.csv_scan(spark, files).drop("_file")
    assert out.columns == ["id", "qty", "channel", "note"]
    assert dict((f.name, f.dataType.simpleString()) for f in out.schema.fields) == {
        "id": "string", "qty": "double", "channel": "string", "note": "string"}
    rows = sorted(tuple(r) for r in out.collect())
    assert rows == [("007", 4.5, "web", 'say "hi"'), ("A1", 3.0, None, "two\nlines"), ("A2", None, None, "  spaced ")]


def test_add_audit_columns(spark):
    df = spark.createDataFrame([(1,)], "x int")
    r = src.add_audit_columns(df, "/mnt/landing/a/b.csv", "2024-01-02 03:04:05").first()
    assert tuple(r) == ("b.csv", "/mnt/landing/a/b.csv", "2024-01-02 03:04:05", 1)
