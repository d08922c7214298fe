"""The whole flow: configuration -> bronze -> silver -> gold, with run logs.

Each stage reads its inputs from tables and replaces or appends its outputs,
so a stopped run is resumed by running again: landing files that the ledger
knows are skipped, and silver and gold are rebuilt in full.
Failures are written to the error log and a ``FAILED`` run-log row, then
re-raised, which stops the stages after it.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from strata.functions.dates import parse_date
from strata.functions.text import truncate_text
from strata.operators import audit
from strata.operators import cleaning as c
from strata.operators import metrics as m
from strata.operators import rules as r
from strata.plans.ledger import BRONZE, STARTED, FileLedger
from strata.sources.csv import add_audit_columns, file_headers, is_hidden, normalize_path, read_group, read_hidden
from strata.sources.tables import TableStore

LOG_SCHEMA = "log"
RUN_LOG = "etl_run_log"
ERROR_LOG = "etl_error_log"
CONFIG_SCHEMA = "config"
RULE_TABLE = "pipeline_rules"
QUARANTINE_SCHEMA = "quarantine"
GOLD_SCHEMA = "gold"
DEFAULT_BRONZE_SCHEMA = "bronze"
#: Landing files listed and loaded at a time.
FILES_PER_WINDOW = 1000


@dataclass(frozen=True)
class FeedTarget:
    """Where one configured feed lands and how it is cleaned."""

    source: str
    table: str
    bronze_schema: str
    bronze_table: str
    silver_schema: str | None
    silver_table: str | None
    cleaner: str | None
    keys: tuple[tuple[str, str | None], ...]


def feed_targets(rules: DataFrame, source: str) -> list[FeedTarget]:
    """The configured tables of one source (a handful of rows, collected).

    A table without a bronze schema or name lands in ``bronze`` under its
    configured table name, so a gap in the configuration never drops a feed.
    """
    mine = rules.where(F.col("SourceName") == source)
    wide = {(x["TableName"]): x for x in r.config_pivot(mine).collect()}
    keys: dict[str, list[tuple[str, str | None]]] = {}
    for x in r.key_rules(mine).orderBy(F.col("role").desc()).collect():
        keys.setdefault(x["TableName"], []).append((x["column_name"], x["pattern"]))
    return [
        FeedTarget(
            source=source, table=t, bronze_schema=w["bronze_target_schema"] or DEFAULT_BRONZE_SCHEMA,
            bronze_table=w["bronze_table_name"] or t,
            silver_schema=w["silver_target_schema"], silver_table=w["silver_table_name"],
            cleaner=w["transformation_function"], keys=tuple(keys.get(t, [])),
        )
        for t, w in sorted(wide.items())
    ]


def _order_spec(target: FeedTarget) -> c.CleaningSpec:
    return c.CleaningSpec(name=target.table, keys=target.keys, required=c.SALES_REQUIRED)


def _all_columns_spec(target: FeedTarget) -> c.CleaningSpec:
    return c.CleaningSpec(name=target.table, keys=target.keys)


# Configured transformation function -> how its feed is cleaned. Order feeds
# only require their measured columns; every other feed requires all columns.
CLEANERS: dict[str, Callable[[FeedTarget], c.CleaningSpec]] = {
    "transform_orders": _order_spec,
    "transform_sales": _order_spec,
    "transform_customers": _all_columns_spec,
    "transform_products": _all_columns_spec,
    "transform_stores": _all_columns_spec,
    "transform_calendar": _all_columns_spec,
    "transform_order_lines": _all_columns_spec,
}


def new_run(spark: SparkSession, pipeline: str, environment: str, run_id: str | None = None) -> audit.RunContext:
    return audit.RunContext(
        run_id=run_id or str(uuid.uuid4()), pipeline_name=pipeline, environment=environment,
        cluster_id=spark.sparkContext.applicationId or "unknown",
    )


def log_runs(store: TableStore, rows: DataFrame) -> None:
    store.append_evolve(rows, LOG_SCHEMA, RUN_LOG)


def log_failure(store: TableStore, run: audit.RunContext, stage: str, exc: Exception, info: dict | None = None) -> None:
    import traceback

    spark = store.spark

    def trace(error: BaseException | None) -> Column:
        """The error's own trace; the errors behind it have columns of their own."""
        text = "".join(traceback.format_exception(type(error), error, error.__traceback__, chain=False)) if error else None
        return truncate_text(F.lit(text).cast("string"), audit.TEXT_LIMIT)

    frame = traceback.extract_tb(exc.__traceback__)[-1] if exc.__traceback__ else None
    err = spark.createDataFrame([(type(exc).__name__, str(exc))], "error_type string, message string")
    context = json.dumps(info, separators=(",", ":")) if info else None
    rows = audit.error_rows(err, run, stage, F.col("error_type"), F.col("message"), extra_ctx=context).withColumns({
        "traceback": trace(exc), "cause_traceback": trace(exc.__cause__), "context_traceback": trace(exc.__context__),
        "file": F.lit(frame.filename if frame else None).cast("string"),
        "line": F.lit(str(frame.lineno) if frame else None).cast("string"),
        "function": F.lit(frame.name if frame else None).cast("string"),
    })
    store.append_evolve(rows, LOG_SCHEMA, ERROR_LOG)
    log_runs(store, audit.single_run_row(spark, run, audit.FAILED, info=info, error_message=str(exc)))


# -- configuration ------------------------------------------------------------

def config_load(store: TableStore, docs: DataFrame, run: audit.RunContext) -> DataFrame:
    """Load configuration documents into the rule table and return it.

    Documents in example folders are skipped, malformed ones go to the error
    log, the rest are flattened and synced into the rule table by key. With
    nothing extracted the table stays as it was; duplicate keys fail the job
    before anything is written.
    """
    spark = store.spark
    kept = docs.where(~r.in_example_folder(F.col("path")))
    parsed = r.parse_documents(kept).checkpoint(eager=True)
    fresh = parsed.where(F.col("error").isNull()).select(F.inline("rules"))
    r.assert_unique_keys(fresh, list(r.RULE_KEYS))
    bad = parsed.where(F.col("error").isNotNull())
    store.append_evolve(
        audit.error_rows(bad, run, "config_validate", "INVALID_CONFIG", F.col("error"), record=F.col("path")),
        LOG_SCHEMA, ERROR_LOG,
    )
    if not fresh.isEmpty():
        store.overwrite(fresh, CONFIG_SCHEMA, RULE_TABLE)
    n_docs = parsed.count()
    log_runs(store, audit.single_run_row(spark, run, audit.SUCCESS, info={"table": RULE_TABLE, "documents": n_docs},
                                         records_processed=n_docs))
    return store.read(CONFIG_SCHEMA, RULE_TABLE)


def sync_rules(store: TableStore, source: DataFrame) -> DataFrame:
    """Replace the rule table by ``source`` and report each key's action."""
    if store.exists(CONFIG_SCHEMA, RULE_TABLE):
        target = store.read(CONFIG_SCHEMA, RULE_TABLE)
    else:
        target = store.spark.createDataFrame([], r.RULE_SCHEMA)
    report = r.config_rule_merge(target, source).checkpoint(eager=True)
    if not source.isEmpty():
        store.overwrite(source, CONFIG_SCHEMA, RULE_TABLE)
    return report


# -- bronze -------------------------------------------------------------------

def ingest_bronze(store: TableStore, target: FeedTarget, manifest: DataFrame, types: dict[str, DataType] | None = None,
                  skip_loaded: bool = True) -> int:
    """Append the landing files of ``manifest`` to the feed's bronze table.

    ``manifest`` has ``path`` (where to read), ``recorded_path`` (the path
    kept as lineage) and ``loaded_at`` (load time text). Files that the ledger
    has as loaded are skipped unless ``skip_loaded`` is false. Files are
    appended in load-time order, in windows of ``FILES_PER_WINDOW``, so the
    driver never holds more paths than that; neighbouring files with the same
    header go in one job. Columns first seen in a later file are added to the
    table; a type change fails the load. Returns the number of files loaded.
    """
    spark, ledger = store.spark, FileLedger(store, target.bronze_schema, target.bronze_table)
    todo = manifest.select("path", "recorded_path", "loaded_at")
    ledger.settle()
    if skip_loaded:
        done = ledger.files(BRONZE).withColumnRenamed("ctrl_filepath", "recorded_path")
        todo = todo.join(done, "recorded_path", "left_anti").select(todo.columns)
    todo, loaded, last = todo.checkpoint(eager=True), 0, None
    order = F.struct("loaded_at", "recorded_path")
    while True:
        left = todo if last is None else todo.where(order > F.struct(*map(F.lit, last)))
        window = left.orderBy("loaded_at", "recorded_path").limit(FILES_PER_WINDOW)
        files = file_headers(window).join(window, "path").orderBy("loaded_at", "recorded_path").collect()
        if not files:
            return loaded
        taken = spark.createDataFrame([(f["recorded_path"], f["loaded_at"]) for f in files], "ctrl_filepath string, ctrl_timestamp string")
        ledger.note(taken, STARTED)
        for header, group in groupby(files, key=lambda f: list(f["header"])):
            append_files(store, target, header, [(f["path"], f["recorded_path"], f["loaded_at"]) for f in group], types or {})
        ledger.note(taken, BRONZE)
        loaded, last = loaded + len(files), (files[-1]["loaded_at"], files[-1]["recorded_path"])


def append_files(store: TableStore, target: FeedTarget, header: list[str], files: list[tuple[str, str, str]],
                 types: dict[str, DataType]) -> None:
    """Append files (path, recorded path, load time) with one header, whatever their names."""
    spark = store.spark
    listed = spark.createDataFrame(files, "path string, recorded_path string, loaded_at string")
    hidden = listed.where(is_hidden(F.col("path")))
    shown = [row["path"] for row in listed.where(~is_hidden(F.col("path"))).collect()]
    parts = [read_group(spark, [re.sub(r"([\\*?\[\]{}])", r"\\\1", p) for p in shown], header, types, strict=True)] if shown else []
    if len(shown) < len(files):
        parts.append(read_hidden(hidden, header, types))
    for rows in parts:
        joined = rows.withColumn("_file", normalize_path(F.col("_file"))).join(
            F.broadcast(listed.withColumn("_file", normalize_path(F.col("path")))), "_file")
        bronze = add_audit_columns(joined.drop("_file", "path"), F.col("recorded_path"), F.col("loaded_at"))
        store.append_evolve(bronze.drop("recorded_path", "loaded_at"), target.bronze_schema, target.bronze_table)


def log_skipped(store: TableStore, run: audit.RunContext, target: FeedTarget, reason: str, status: str = audit.SUCCESS) -> None:
    """Note in the run log that a configured table was left out, and why."""
    log_runs(store, audit.single_run_row(store.spark, run, status, info={"table": target.table, "skipped": reason}))


# -- silver -------------------------------------------------------------------

class RefreshError(RuntimeError):
    """A silver table could not be refreshed; its cause is the original error."""


def split_and_write(store: TableStore, feed: DataFrame, spec: c.CleaningSpec, silver: tuple[str, str] | None = None) -> dict:
    """Clean a feed, replace its quarantine table and, if named, its silver table; returns the number of rows on each way.

    Rows are counted while they are read and written, repeats where they are
    removed, so nothing is read again for it. The counts have to add up. A
    stage that runs again after a lost executor can count rows twice; only
    where the sum is wrong, the tables are counted anew. If rows are really
    missing, this fails.
    """
    read, split, kept, bad = (Observation() for _ in range(4))
    repeats, shared = F.coalesce(F.sum(F.col(c.COPIES) - 1), F.lit(0)), []
    rows, good = F.count(F.lit(1)).alias("rows"), F.count_if(F.size("reasons") == 0)

    def materialize(checked: DataFrame) -> DataFrame:
        shared.append(checked.observe(split, repeats.alias("repeats"), good.alias("good")).checkpoint(eager=True))
        return shared[0]

    clean, rejected = c.split_clean(feed.observe(read, rows), spec, materialize)
    if silver:
        store.overwrite(clean.observe(kept, rows), *silver, keep_columns=True)
    store.overwrite(rejected.observe(bad, rows), QUARANTINE_SCHEMA, spec.name)
    counts = {"records_before": read.get["rows"], "records_after": kept.get["rows"] if silver else split.get["good"],
              "quarantined": bad.get["rows"], "duplicates": split.get["repeats"]}
    if not balanced(counts):
        counts = {"records_before": feed.count(), "records_after": store.read(*silver).count() if silver else clean.count(),
                  "quarantined": store.read(QUARANTINE_SCHEMA, spec.name).count(), "duplicates": shared[0].agg(repeats).first()[0]}
        if not balanced(counts):
            raise ValueError(f"rows of {spec.name} are missing or too many: {counts}")
    return counts


def balanced(counts: dict) -> bool:
    return counts["records_before"] == counts["records_after"] + counts["quarantined"] + counts["duplicates"]


def refine_table(store: TableStore, target: FeedTarget) -> dict:
    """Rebuild one silver table from bronze and replace its quarantine rows."""
    try:
        spec = CLEANERS[target.cleaner](target)
        bronze = store.read(target.bronze_schema, target.bronze_table)
        return {"table_name": target.table, **split_and_write(store, bronze, spec, (target.silver_schema, target.silver_table))}
    except Exception as exc:
        raise RefreshError(f"silver table of {target.table} was not refreshed: {exc}") from exc


REFINE_SCHEMA = "table_name string, records_before bigint, records_after bigint, quarantined bigint, duplicates bigint"


def refine_silver(store: TableStore, targets: list[FeedTarget], run: audit.RunContext) -> DataFrame:
    """Rebuild every configured silver table; log one run-log row per table."""
    spark = store.spark
    results = []
    for target in targets:
        if not target.silver_schema or not target.silver_table or target.cleaner not in CLEANERS:
            reason = "no silver table is configured" if target.cleaner in CLEANERS else f"unknown cleaner {target.cleaner}"
            log_skipped(store, run, target, reason, audit.SUCCESS if target.cleaner in CLEANERS else audit.FAILED)
            continue
        try:
            res = refine_table(store, target)
        except Exception as exc:
            log_failure(store, run, f"processing_{target.table}", exc, info={"table": target.table})
            raise
        results.append(res)
        counts = spark.createDataFrame([res], REFINE_SCHEMA).withColumn("end_time", F.current_timestamp())
        log_runs(store, audit.run_log_rows(counts, run))
    return spark.createDataFrame(results, REFINE_SCHEMA)


# -- gold ---------------------------------------------------------------------

GOLD_TABLES = ("monthly_metrics", "lapsed_customers", "store_metrics", "loyalty_metrics")


def gold_frames(sales: DataFrame, customers: DataFrame, stores: DataFrame) -> dict[str, DataFrame]:
    return {
        "monthly_metrics": m.monthly_metrics(sales),
        "lapsed_customers": m.lapsed_customers(sales),
        "store_metrics": m.store_metrics(sales, stores),
        "loyalty_metrics": m.loyalty_metrics(sales, customers),
    }


def silver_of(store: TableStore, targets: list[FeedTarget], table: str) -> DataFrame:
    t = next(x for x in targets if x.table == table)
    return store.read(t.silver_schema, t.silver_table)


def publish_gold(store: TableStore, targets: list[FeedTarget], run: audit.RunContext,
                 sales: str = "order_feed", customers: str = "customer_feed", stores: str = "store_feed") -> DataFrame:
    """Replace the four gold tables from silver; log each table's row count."""
    spark = store.spark
    results = []
    try:
        frames = gold_frames(silver_of(store, targets, sales), silver_of(store, targets, customers),
                             silver_of(store, targets, stores))
        for name, df in frames.items():
            store.overwrite(df, GOLD_SCHEMA, name)
            n = store.read(GOLD_SCHEMA, name).count()
            results.append((name, n))
            counts = spark.createDataFrame([(name, n, n)], "table_name string, records_before bigint, records_after bigint")
            log_runs(store, audit.run_log_rows(counts, run))
    except Exception as exc:
        log_failure(store, run, "gold_pipeline", exc)
        raise
    return spark.createDataFrame(results, "gold_table string, row_count bigint")


def run_medallion(store: TableStore, docs: DataFrame, manifests: dict[str, DataFrame], source: str,
                  environment: str = "dev", types: dict[str, dict[str, DataType]] | None = None) -> DataFrame:
    """Configuration, bronze, silver and gold in order; returns gold monthly metrics."""
    spark = store.spark
    rules = config_load(store, docs, new_run(spark, "config_loader", environment))
    targets = feed_targets(rules, source)
    ingest = new_run(spark, "landing_to_raw", environment)
    for target in targets:
        if target.table not in manifests:
            log_skipped(store, ingest, target, "no landing files are given")
            continue
        try:
            files = ingest_bronze(store, target, manifests[target.table], (types or {}).get(target.table))
            exists = store.exists(target.bronze_schema, target.bronze_table)
            rows = store.read(target.bronze_schema, target.bronze_table).count() if exists else 0
        except Exception as exc:
            log_failure(store, ingest, f"bronze_{target.table}", exc, info={"table": target.table})
            raise
        log_runs(store, audit.single_run_row(spark, ingest, audit.SUCCESS, info={"table": target.table, "files": files, "records_after": rows},
                                             records_processed=rows))
    refine_silver(store, targets, new_run(spark, "raw_to_refined", environment))
    publish_gold(store, targets, new_run(spark, "refined_to_metrics", environment))
    return store.read(GOLD_SCHEMA, "monthly_metrics")


def upsert_silver(store: TableStore, target: FeedTarget, increment: DataFrame) -> DataFrame:
    """Merge newly loaded bronze rows into silver without rewriting it.

    The increment is cleaned on its own; rows equal (NULL-safe, lineage
    ignored) to a row already in silver are dropped, the rest are appended
    with their own lineage. Rejected rows go to the quarantine table likewise:
    those that fail a key format unless an equal row is there, those that lack
    a value unless they are there from an earlier merge. So both tables stay
    equal to a full rebuild, as long as increments come in the order of their
    load times. Merging an increment twice adds nothing.
    """
    spec = CLEANERS[target.cleaner](target)
    fresh, rejected = c.split_clean(increment, spec, materialize=lambda d: d.checkpoint(eager=True))
    values = [x for x in fresh.columns if x not in c.LINEAGE]
    store.append_evolve(not_in(fresh, store, target.silver_schema, target.silver_table, values), target.silver_schema, target.silver_table)
    lacking = F.exists("reasons", lambda reason: reason.startswith("null:"))
    added = not_in(rejected.where(lacking), store, QUARANTINE_SCHEMA, target.table, rejected.columns).unionByName(
        not_in(rejected.where(~lacking), store, QUARANTINE_SCHEMA, target.table, values, c.date_columns(fresh)))
    store.append_evolve(added, QUARANTINE_SCHEMA, target.table)
    return store.read(target.silver_schema, target.silver_table)


def not_in(rows: DataFrame, store: TableStore, schema: str, table: str, columns: list[str], dates: Sequence[str] = ()) -> DataFrame:
    """Those rows that equal no row of a table in ``columns``; texts in ``dates`` are compared as the dates that they mean.

    The table's matching rows are found first, by a semi join whose build side
    is the new rows, so the table is streamed past them instead of being shuffled.
    """
    if not store.exists(schema, table):
        return rows
    stored = store.read(schema, table)
    known = c.parse_dates(stored.select(*[x if x in stored.columns else F.lit(None).alias(x) for x in columns]), list(dates))
    compared = rows.withColumns({f"__{x}": parse_date(x, rows.schema[x].dataType) if x in dates else F.col(x) for x in columns})
    seen = known.join(compared, [known[x].eqNullSafe(compared[f"__{x}"]) for x in columns], "left_semi").checkpoint(eager=True)
    left = compared.join(seen, [compared[f"__{x}"].eqNullSafe(seen[x]) for x in columns], "left_anti")
    return left.select(*rows.columns).checkpoint(eager=True)


def quarantine_feed(store: TableStore, feed: DataFrame, spec: c.CleaningSpec) -> DataFrame:
    """Write the rows that silver rejects to the feed's quarantine table and return that.

    How many rows were only removed as repeats is logged apart, as ``duplicates``.
    """
    counts = split_and_write(store, feed, spec)
    run = new_run(store.spark, "quarantine", "dev")
    log_runs(store, audit.single_run_row(store.spark, run, audit.SUCCESS, info={"table": spec.name, **counts}, records_processed=counts["quarantined"]))
    return store.read(QUARANTINE_SCHEMA, spec.name)


def sync_snapshot(store: TableStore, schema: str, table: str, snapshot: DataFrame, key: str,
                  attrs: list[str]) -> DataFrame:
    """Replace a keyed table by a newer snapshot and report each key's change.

    Both sides keep one row per key (the greatest attribute tuple), with the
    snapshot's other columns. The report (insert, delete, update or unchanged)
    is materialised before the table is replaced; an empty snapshot leaves the
    table untouched and reports nothing.
    """
    from strata.operators.analytics import snapshot_diff

    if store.exists(schema, table):
        current = store.read(schema, table)
    else:
        current = store.spark.createDataFrame([], snapshot.select(key, *attrs).schema)
    report = snapshot_diff(current, snapshot, key, attrs)
    if snapshot.isEmpty():
        return report.where("false")
    report = report.checkpoint(eager=True)
    rest = [x for x in snapshot.columns if x != key and x not in attrs]
    best = snapshot.groupBy(key).agg(F.max(F.struct(*attrs, *rest)).alias("_v"))
    store.overwrite(best.select(*[F.col(x if x == key else f"_v.{x}").alias(x) for x in snapshot.columns]), schema, table)
    return report
