"""Configuration documents -> rule rows -> specs, on documents made up for the test."""

import pytest
import yaml
from strata.operators import rules as r

GOOD = """
source:
  shop:
    tables:
    - name: orders
      bronze_target_schema: raw
      bronze_table_name: Orders
      primary_key_column: order_id
      expected_primary_key_format: '^0RD[0-9]{8}$'
      owner: someone  # not an allowed key
      retention_days: 30
      foreign_key_columns:
        column_name: [customer_id, product_id]
        expected_format: ['^C[0-9]{6}$', '^P[0-9]{4}$']
    - table_name: stores
      primary_key_column: store_id
      silver_table_name: null
    - primary_key_column: x
      transformation_path: 12
"""

DOCS = [
    ("/cfg/a/good.yml", GOOD),
    ("/cfg/example/skipped.yml", GOOD),
    ("/cfg/a/example/also_skipped.yml", GOOD),
    ("/cfg/b/list.yml", "source:\n  - a\n"),
    ("/cfg/b/tables_map.yml", "source:\n  s:\n    tables:\n      a: 1\n"),
    ("/cfg/b/table_str.yml", "source:\n  s:\n    tables:\n    - just a string\n"),
    ("/cfg/b/broken.yml", "source: [unclosed\n"),
    ("/cfg/b/empty.yml", ""),
    ("/cfg/b/sources.yml", "sources:\n  s: {}\n"),
    ("/cfg/b/no_tables.yml", "source:\n  s:\n    other: 1\n"),
    ("/cfg/b/examples/kept.yml", "source:\n  k:\n    tables:\n    - name: t\n      primary_key_column: id\n"),
]


def docs(spark):
    return spark.createDataFrame(DOCS, "path string, body string")


def test_validate_errors_in_order(spark):
    got = {x.path: x.error for x in r.config_validate(docs(spark)).collect()}
    assert got == {
        "/cfg/b/list.yml": "source_not_mapping",
        "/cfg/b/tables_map.yml": "tables_not_list",
        "/cfg/b/table_str.yml": "table_not_mapping",
        "/cfg/b/broken.yml": "invalid_yaml",
        "/cfg/b/empty.yml": "no_source",
        "/cfg/b/sources.yml": "no_source",
    }


def test_flatten_values_and_names(spark):
    rows = {(x.SourceName, x.TableName, x.KeyName): x.Value for x in r.config_flatten(docs(spark)).collect()}
    assert rows[("shop", "orders", "foreign_key_columns")] == (
        '{"column_name":["customer_id","product_id"],"expected_format":["^C[0-9]{6}$","^P[0-9]{4}$"]}'
    )
    assert rows[("shop", "orders", "expected_primary_key_format")] == "^0RD[0-9]{8}$"
    assert rows[("shop", "stores", "silver_table_name")] is None
    assert rows[("shop", "UNKNOWN_TABLE", "transformation_path")] == "12"
    assert ("k", "t", "primary_key_column") in rows
    assert not any(k[2] in ("owner", "retention_days") for k in rows)
    assert len(rows) == 10


def test_pivot_key_rules_and_rejects(spark):
    rules = spark.createDataFrame(
        [
            ("s", "a", "primary_key_column", "id"),
            ("s", "a", "expected_primary_key_format", "^A$"),
            ("s", "a", "foreign_key_columns", '{"column_name":["x","y"],"expected_format":["^X$","^Y$"]}'),
            ("s", "b", "foreign_key_columns", '{"column_name":["x"],"expected_format":[]}'),
            ("s", "c", "foreign_key_columns", None),
            ("s", "d", "foreign_key_columns", "not json"),
            ("s", "e", "foreign_key_columns", '{"column_name":"x"}'),
            ("s", "f", "owner", "me"),
        ],
        r.RULE_SCHEMA,
    )
    wide = {x.TableName: x for x in r.config_pivot(rules).collect()}
    assert set(wide) == {"a", "b", "c", "d", "e", "f"}
    assert wide["f"].primary_key_column is None
    keys = sorted((x.TableName, x.role, x.column_name, x.pattern) for x in r.key_rules(rules).collect())
    assert keys == [("a", "foreign", "x", "^X$"), ("a", "foreign", "y", "^Y$"), ("a", "primary", "id", "^A$")]
    rejects = {x.TableName: (x.reason, x.n_columns, x.n_formats) for x in r.key_rule_rejects(rules).collect()}
    assert rejects == {"b": ("length_mismatch", 1, 0), "c": ("null_value", None, None),
                       "d": ("not_parsable", None, None), "e": ("missing_list", None, None)}


def test_merge_report_and_guards(spark):
    target = spark.createDataFrame([("s", "t", "a", "1"), ("s", "t", "b", "2"), ("s", "t", "c", "3"), ("s", "t", "n", None)], r.RULE_SCHEMA)
    source = spark.createDataFrame([("s", "t", "a", "1"), ("s", "t", "b", "9"), ("s", "t", "d", "4"), ("s", "t", "n", None)], r.RULE_SCHEMA)
    got = {x.KeyName: x.action for x in r.config_rule_merge(target, source).collect()}
    assert got == {"a": "unchanged", "b": "update", "c": "delete", "d": "insert", "n": "unchanged"}
    assert r.config_rule_merge(target, source.limit(0)).count() == 0
    dup = source.unionByName(source.limit(1))
    try:
        r.config_rule_merge(target, dup)
        raise AssertionError("duplicate keys accepted")
    except r.DuplicateKeyError:
        pass


def test_few_bytes_of_documents_are_parsed_on_all_cores(spark):
    docs = spark.createDataFrame([(f"/cfg/{i}.yml", "source: {}") for i in range(50)], "path string, body string").coalesce(1)
    assert r.parse_documents(docs).rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism


def test_deep_and_broken_documents_are_read_like_pyyaml():
    assert r.load_yaml("a: [1, {b: 2024-01-01}]") == yaml.safe_load("a: [1, {b: 2024-01-01}]")
    for body in ("[" * 100_000, "- " * 100_000, "a: [b\nc: d"):  # made up for the test
        with pytest.raises((yaml.YAMLError, RecursionError)):
            r.load_yaml(body)
