"""Pipeline configuration: YAML documents -> rule table -> per-table specs.

Documents are parsed on the executors (``mapInPandas`` with PyYAML, since
Spark has no YAML reader) into compact JSON plus the structural check result and
the flattened ``(SourceName, TableName, KeyName, Value)`` rows of valid
documents. Everything after that -- pivoting, pairing key rules, merging into
the rule table -- is DataFrame work over all sources at once.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.shipping import ship_by_value

# Keys of a table spec that become rule rows, in the order they are listed.
ALLOWED_KEYS = (
    "bronze_target_schema",
    "bronze_table_name",
    "silver_target_schema",
    "silver_table_name",
    "transformation_path",
    "transformation_function",
    "primary_key_column",
    "expected_primary_key_format",
    "foreign_key_columns",
    "expected_foreign_key_format",
)
UNKNOWN_TABLE = "UNKNOWN_TABLE"
RULE_KEYS = ("SourceName", "TableName", "KeyName")
RULE_SCHEMA = "SourceName string, TableName string, KeyName string, Value string"

PARSED_SCHEMA = (
    "path string, parsed boolean, doc string, error string, "
    "rules array<struct<SourceName:string,TableName:string,KeyName:string,Value:string>>"
)


def _text_keys(value):
    """The value with mapping keys that JSON has no form for (such as dates) as text."""
    if isinstance(value, dict):
        return {k if k is None or isinstance(k, (str, int, float)) else str(k): _text_keys(v) for k, v in value.items()}
    return [_text_keys(v) for v in value] if isinstance(value, list) else value


def _json(value) -> str:
    return json.dumps(_text_keys(value), ensure_ascii=False, separators=(",", ":"), default=str)


def rule_value(value) -> str | None:
    """Rule table text of a YAML value."""
    if value is None:
        return None
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, (dict, list)):
        return _json(value)
    return str(value)


def _check(doc) -> str | None:
    """First structural error of a parsed document, or None when valid."""
    if not isinstance(doc, dict) or "source" not in doc:
        return "no_source"
    sources = doc["source"]
    if not isinstance(sources, dict) or any(not isinstance(v, dict) for v in sources.values()):
        return "source_not_mapping"
    if any("tables" in v and not isinstance(v["tables"], list) for v in sources.values()):
        return "tables_not_list"
    if any(not isinstance(t, dict) for v in sources.values() for t in v.get("tables") or []):
        return "table_not_mapping"
    return None


def _table_name(spec: dict) -> str:
    for k in ("name", "table_name"):
        if spec.get(k) is not None:
            return str(spec[k])
    return UNKNOWN_TABLE


def _flatten(doc: dict) -> list[dict]:
    rows = []
    for source, body in doc["source"].items():
        for spec in body.get("tables") or []:
            table = _table_name(spec)
            rows.extend(
                {"SourceName": str(source), "TableName": table, "KeyName": k, "Value": rule_value(spec[k])}
                for k in ALLOWED_KEYS
                if k in spec
            )
    return rows


def load_yaml(body: str):
    """The parsed document; libyaml, if it is there, reads it many times faster, and PyYAML's own parser has the last word on errors.

    libyaml's loader crashes on very deep nesting. Each level takes an opening
    bracket or a column of some line, so these bound the depth.
    """
    import yaml

    depth = body.count("[") + body.count("{") + 2 * max(map(len, body.splitlines()), default=0)
    if yaml.__with_libyaml__ and depth < 900:
        try:
            return yaml.load(body, Loader=yaml.CSafeLoader)
        except (yaml.YAMLError, ValueError, TypeError):
            pass
    return yaml.safe_load(body)


def _parse_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    import yaml

    for pdf in batches:
        out = []
        for path, body in zip(pdf["path"], pdf["body"]):
            try:
                doc = load_yaml(body if body is not None else "")
                parsed = True
            except (yaml.YAMLError, ValueError, TypeError, RecursionError):  # also values like 30 February
                doc, parsed = None, False
            error = "invalid_yaml" if not parsed else _check(doc)
            out.append({
                "path": path,
                "parsed": parsed,
                "doc": None if doc is None else _json(doc),
                "error": error,
                "rules": _flatten(doc) if error is None else [],
            })
        yield pd.DataFrame(out, columns=["path", "parsed", "doc", "error", "rules"])


def in_example_folder(path: Column, root: str | None = None) -> Column:
    """True when a folder named exactly ``example`` lies on the path (below ``root``)."""
    rel = path if root is None else F.when(path.startswith(root.rstrip("/") + "/"), F.substring(path, len(root.rstrip("/")) + 2, 1 << 30)).otherwise(path)
    return F.coalesce(rel.rlike(r"(^|/)example/"), F.lit(False))


def parse_documents(docs: DataFrame) -> DataFrame:
    """``(path, body)`` -> ``(path, parsed, doc, error, rules)``; one row per document.

    Documents are small and slow to parse, so they are dealt to all cores however few bytes they have.
    """
    ship_by_value(__name__)
    dealt = docs.select("path", "body").repartition(2 * docs.sparkSession.sparkContext.defaultParallelism)
    return dealt.mapInPandas(_parse_batches, PARSED_SCHEMA)


def config_validate(docs: DataFrame) -> DataFrame:
    """One ``(path, error)`` row per structurally bad document outside example folders."""
    kept = docs.where(~in_example_folder(F.col("path")))
    return parse_documents(kept).where(F.col("error").isNotNull()).select("path", "error")


def config_flatten(docs: DataFrame) -> DataFrame:
    """Rule rows of every valid document outside example folders."""
    kept = docs.where(~in_example_folder(F.col("path")))
    parsed = parse_documents(kept).where(F.col("error").isNull())
    return parsed.select(F.inline("rules")).select(*RULE_KEYS, "Value")


def distinct_tables(rules: DataFrame) -> DataFrame:
    return rules.select("SourceName", "TableName").distinct()


def config_pivot(rules: DataFrame, keys: tuple[str, ...] = ALLOWED_KEYS) -> DataFrame:
    """One row per configured table with one column per allowed key.

    The pivot values are given, so Spark needs no extra pass to find them.
    """
    wide = rules.groupBy("SourceName", "TableName").pivot("KeyName", list(keys)).agg(F.max("Value"))
    return wide.select("SourceName", "TableName", *[F.col(k).cast("string").alias(k) for k in keys])


def target_conflicts(rules: DataFrame) -> DataFrame:
    """Configured tables that write to a table which another target writes to as well, over both layers together.

    The catalog ignores letter case. ``n_writers`` is how many targets name the table.
    """
    wide = config_pivot(rules)
    targets = F.array(*[
        F.struct(F.lit(layer).alias("layer"), F.lower(F.concat(f"{layer}_target_schema", F.lit("."), f"{layer}_table_name")).alias("target"))
        for layer in ("bronze", "silver")
    ])
    named = wide.select("SourceName", "TableName", F.inline(targets)).where("target is not null")
    shared = named.groupBy("target").agg(F.count("*").alias("n_writers")).where("n_writers > 1")
    return named.join(shared, "target").select("SourceName", "TableName", "layer", "target", "n_writers")


def bronze_targets(rules: DataFrame) -> DataFrame:
    """Each table's bronze schema, table name and the two joined by a dot."""
    picked = rules.where(F.col("KeyName").isin("bronze_target_schema", "bronze_table_name"))
    wide = config_pivot(picked, ("bronze_target_schema", "bronze_table_name"))
    return wide.withColumn("bronze_table", F.concat_ws(".", "bronze_target_schema", "bronze_table_name")).withColumn(
        "bronze_table",
        F.when(F.col("bronze_target_schema").isNotNull() & F.col("bronze_table_name").isNotNull(), F.col("bronze_table")),
    )


_FK_SCHEMA = "map<string,string>"


def _fk_lists(value: Column) -> tuple[Column, Column, Column]:
    m = F.from_json(value, _FK_SCHEMA)
    names = F.from_json(m["column_name"], "array<string>")
    formats = F.from_json(m["expected_format"], "array<string>")
    return m, names, formats


def _is_json_array(text: Column) -> Column:
    return F.coalesce(F.ltrim(text).startswith("["), F.lit(False))


def _is_json_object(text: Column) -> Column:
    return F.coalesce(F.ltrim(text).startswith("{"), F.lit(False))


def foreign_key_check(rules: DataFrame) -> DataFrame:
    """Per table with a ``foreign_key_columns`` rule: the parsed lists and why they fail to pair."""
    fk = rules.where(F.col("KeyName") == "foreign_key_columns")
    m, names, formats = _fk_lists(F.col("Value"))
    obj = _is_json_object(F.col("Value")) & m.isNotNull()
    has_lists = _is_json_array(m["column_name"]) & _is_json_array(m["expected_format"]) & names.isNotNull() & formats.isNotNull()
    reason = (
        F.when(F.col("Value").isNull(), "null_value")
        .when(~obj, "not_parsable")
        .when(~has_lists, "missing_list")
        .when(F.size(names) != F.size(formats), "length_mismatch")
    )
    n_cols = F.when(obj & _is_json_array(m["column_name"]), F.size(names))
    n_fmts = F.when(obj & _is_json_array(m["expected_format"]), F.size(formats))
    return fk.select(
        "SourceName", "TableName", reason.alias("reason"),
        n_cols.cast("int").alias("n_columns"), n_fmts.cast("int").alias("n_formats"),
        names.alias("_names"), formats.alias("_formats"),
    )


def key_rule_rejects(rules: DataFrame) -> DataFrame:
    """Tables whose foreign-key lists cannot be paired, with the reason."""
    return foreign_key_check(rules).where(F.col("reason").isNotNull()).select(
        "SourceName", "TableName", "reason", "n_columns", "n_formats"
    )


def key_rules(rules: DataFrame) -> DataFrame:
    """``(SourceName, TableName, role, column_name, pattern)`` per key column."""
    wide = config_pivot(rules, ("primary_key_column", "expected_primary_key_format"))
    primary = wide.where(F.col("primary_key_column").isNotNull()).select(
        "SourceName", "TableName", F.lit("primary").alias("role"),
        F.col("primary_key_column").alias("column_name"), F.col("expected_primary_key_format").alias("pattern"),
    )
    fk = foreign_key_check(rules).where(F.col("reason").isNull())
    foreign = fk.select(
        "SourceName", "TableName", F.inline(F.arrays_zip(F.col("_names").alias("column_name"), F.col("_formats").alias("pattern")))
    ).select("SourceName", "TableName", F.lit("foreign").alias("role"), "column_name", "pattern")
    return primary.unionByName(foreign)


class DuplicateKeyError(ValueError):
    """The source of a keyed merge holds a key more than once."""


def merge_report(target: DataFrame, source: DataFrame, keys: list[str], value_cols: list[str]) -> DataFrame:
    """Full outer join of target and source by ``keys``, labelling each key.

    ``action`` is insert (source only), delete (target only), update (values
    differ, NULL equal to NULL) or unchanged.
    """
    t = target.select(*keys, F.struct(*value_cols).alias("_old"), F.lit(True).alias("_in_t"))
    s = source.select(*keys, F.struct(*value_cols).alias("_new"), F.lit(True).alias("_in_s"))
    j = t.join(s, keys, "full_outer")
    same = F.lit(True)
    for c in value_cols:
        same = same & F.col(f"_old.{c}").eqNullSafe(F.col(f"_new.{c}"))
    action = (
        F.when(F.col("_in_t").isNull(), "insert").when(F.col("_in_s").isNull(), "delete").when(same, "unchanged").otherwise("update")
    )
    return j.select(*keys, action.alias("action"), "_old", "_new")


def assert_unique_keys(df: DataFrame, keys: list[str]) -> None:
    """Raise :class:`DuplicateKeyError` if any key occurs twice (one small job)."""
    dup = df.groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise DuplicateKeyError(f"key {tuple(dup[0][k] for k in keys)} occurs {dup[0]['count']} times in the source")


def config_rule_merge(target: DataFrame, source: DataFrame) -> DataFrame:
    """What syncing the rule table to ``source`` does to each key.

    Fails on duplicate source keys; an empty source changes nothing.
    """
    assert_unique_keys(source, list(RULE_KEYS))
    if source.isEmpty():
        return target.sparkSession.createDataFrame([], "SourceName string, TableName string, KeyName string, action string, old_value string, new_value string")
    rep = merge_report(target, source, list(RULE_KEYS), ["Value"])
    return rep.select(*RULE_KEYS, "action", F.col("_old.Value").alias("old_value"), F.col("_new.Value").alias("new_value"))
