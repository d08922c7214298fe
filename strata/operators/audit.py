"""Run and error logs: building their rows and reading the run history.

Log rows are projections of DataFrames the pipeline already has (row counts,
rejected rows), so writing a log never needs a driver-side loop over records.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.dates import utc_date
from strata.functions.text import truncate_text

RUN_LOG_SCHEMA = (
    "run_id string, pipeline_name string, environment string, cluster_id string, start_time timestamp, "
    "end_time timestamp, status string, error_message string, additional_info string, records_processed bigint"
)
ERROR_LOG_SCHEMA = (
    "ts_utc timestamp, run_id string, pipeline_name string, environment string, cluster_id string, stage string, "
    "error_type string, error_message string, record string, traceback string, cause_traceback string, "
    "context_traceback string, file string, line string, function string, extra_ctx string"
)
SUCCESS = "SUCCESS"
FAILED = "FAILED"
# Older runs wrote this spelling for a failure.
FAILURE_STATUSES = ("FAILED", "FAILURE")
TEXT_LIMIT = 20000


@dataclass(frozen=True)
class RunContext:
    """Identity of one pipeline run, stamped on every log row it writes."""

    run_id: str
    pipeline_name: str
    environment: str
    cluster_id: str | None = "unknown"
    start_time: datetime = field(default_factory=lambda: datetime.now(timezone.utc))

    def columns(self) -> dict[str, Column]:
        return {
            "run_id": F.lit(self.run_id),
            "pipeline_name": F.lit(self.pipeline_name),
            "environment": F.lit(self.environment),
            "cluster_id": F.lit(self.cluster_id).cast("string"),
        }


def _empty_to_null(c: Column) -> Column:
    return F.when(c != "", c)


def run_log_rows(counts: DataFrame, run: RunContext, status: str = SUCCESS) -> DataFrame:
    """Run-log rows from ``(table_name, records_before, records_after[, end_time])``.

    ``additional_info`` is compact JSON with the table and both counts;
    ``records_processed`` is the after count.
    """
    end = F.col("end_time") if "end_time" in counts.columns else F.current_timestamp()
    info = F.to_json(F.struct(
        F.col("table_name").alias("table"), F.col("records_before").cast("bigint").alias("records_before"),
        F.col("records_after").cast("bigint").alias("records_after"),
    ))
    return counts.select(
        *[v.alias(k) for k, v in run.columns().items()],
        F.lit(run.start_time).cast("timestamp").alias("start_time"),
        F.greatest(end.cast("timestamp"), F.lit(run.start_time).cast("timestamp")).alias("end_time"),
        F.lit(status).alias("status"),
        F.lit(None).cast("string").alias("error_message"),
        _empty_to_null(info).alias("additional_info"),
        F.col("records_after").cast("bigint").alias("records_processed"),
    )


def single_run_row(spark: SparkSession, run: RunContext, status: str, info: dict | None = None,
                   records_processed: int | None = None, error_message: str | None = None) -> DataFrame:
    """One run-log row for a whole stage (for example a failed one)."""
    import json

    row = [(run.run_id, run.pipeline_name, run.environment, run.cluster_id, run.start_time,
            datetime.now(timezone.utc), status, error_message or None,
            json.dumps(info, ensure_ascii=False, separators=(",", ":")) if info else None, records_processed)]
    return spark.createDataFrame(row, RUN_LOG_SCHEMA)


def error_rows(errors: DataFrame, run: RunContext, stage: str | Column, error_type: str | Column,
               message: Column, record: Column | None = None, extra_ctx: str | None = None) -> DataFrame:
    """Error-log rows from a DataFrame of failures; long message and record text is cut."""
    def as_col(v):
        return v if isinstance(v, Column) else F.lit(v)

    none = F.lit(None).cast("string")
    return errors.select(
        F.current_timestamp().alias("ts_utc"),
        *[v.alias(k) for k, v in run.columns().items()],
        as_col(stage).alias("stage"),
        as_col(error_type).alias("error_type"),
        _empty_to_null(truncate_text(message, TEXT_LIMIT)).alias("error_message"),
        (_empty_to_null(truncate_text(record, TEXT_LIMIT)) if record is not None else none).alias("record"),
        none.alias("traceback"), none.alias("cause_traceback"), none.alias("context_traceback"),
        none.alias("file"), none.alias("line"), none.alias("function"),
        (F.lit(extra_ctx) if extra_ctx else none).alias("extra_ctx"),
    )


def quarantine_error_rows(rejected: DataFrame, run: RunContext, table: str) -> DataFrame:
    """Error-log rows for quarantined rows: reasons as the message, the row as JSON."""
    import json

    cols = [c for c in rejected.columns if c != "reasons"]
    record = F.to_json(F.struct(*cols))
    return error_rows(
        rejected, run, stage=f"quarantine_{table}", error_type="REJECTED_ROW",
        message=F.array_join("reasons", ","), record=record,
        extra_ctx=json.dumps({"table": table}, separators=(",", ":")),
    )


def runs_by(run_log: DataFrame, keys: list[str], *aggregates: Column) -> DataFrame:
    """One row per ``keys`` and run id; ``_failed`` is 1 if any row of the run failed, under whatever keys."""
    failed = F.max(F.col("status").isin(*FAILURE_STATUSES).cast("int"))
    runs = run_log.groupBy(*keys, "run_id").agg(*aggregates, F.coalesce(failed, F.lit(0)).alias("_failed"))
    return runs.withColumn("_failed", F.max("_failed").over(Window.partitionBy("run_id")))


def latest_run_status(run_log: DataFrame) -> DataFrame:
    """Per pipeline and environment: the latest run, its outcome and run counts."""
    runs = runs_by(run_log, ["pipeline_name", "environment"], F.max("start_time").alias("start_time"))
    agg = runs.groupBy("pipeline_name", "environment").agg(
        F.max(F.struct("start_time", "run_id", "_failed")).alias("_last"),
        F.max(F.when(F.col("_failed") == 0, F.col("start_time"))).alias("last_success_start"),
        F.count("*").alias("runs"),
        F.sum("_failed").cast("bigint").alias("failed_runs"),
    )
    return agg.select(
        "pipeline_name", "environment",
        F.col("_last.run_id").alias("last_run_id"), F.col("_last.start_time").alias("last_start"),
        F.when(F.col("_last._failed") == 1, F.lit(FAILED)).otherwise(F.lit(SUCCESS)).alias("last_status"),
        "last_success_start", "runs", "failed_runs",
    )


def run_failure_summary(run_log: DataFrame) -> DataFrame:
    """Runs, failures, failure rate and longest duration per pipeline and month."""
    from strata.functions.money import round_ratio

    dur = F.unix_micros("end_time") - F.unix_micros("start_time")
    runs = runs_by(run_log, ["pipeline_name"], F.min("start_time").alias("_start"), F.max(dur).alias("_dur"))
    month = F.trunc(utc_date(F.col("_start")), "month")
    agg = runs.groupBy("pipeline_name", month.alias("month")).agg(
        F.count("*").alias("runs"), F.sum("_failed").cast("bigint").alias("failed_runs"), F.max("_dur").alias("_dur"),
    )
    return agg.select(
        "pipeline_name", "month", "runs", "failed_runs",
        round_ratio(F.col("failed_runs"), F.col("runs"), 4).alias("failure_rate"),
        (F.col("_dur") / F.lit(1_000_000)).cast("double").alias("max_duration_s"),
    )


_INFO_SCHEMA = "struct<table:string,records_before:bigint,records_after:bigint>"


def parse_run_info(info: Column) -> tuple[Column, Column]:
    """``(format, struct)`` of an ``additional_info`` text: json, legacy or other."""
    strict = F.from_json(info, "map<string,string>", {"allowSingleQuotes": "false"})
    loose = F.from_json(info, "map<string,string>", {"allowSingleQuotes": "true"})
    fmt = F.when(strict.isNotNull(), "json").when(loose.isNotNull() & info.contains("'"), "legacy").otherwise("other")
    parsed = F.from_json(info, _INFO_SCHEMA, {"allowSingleQuotes": "true"})
    return fmt, F.when(fmt != "other", parsed)


def run_info_parse(run_log: DataFrame) -> DataFrame:
    """Table name and record counts from each run-log row's ``additional_info``."""
    fmt, parsed = parse_run_info(F.col("additional_info"))
    rows = run_log.where(F.col("additional_info").isNotNull()).select(
        "run_id", "start_time", "records_processed", fmt.alias("info_format"), parsed.alias("_p")
    )
    return rows.select(
        "run_id", "start_time", "info_format",
        F.col("_p.table").alias("table_name"),
        F.col("_p.records_before").alias("records_before"),
        F.col("_p.records_after").alias("records_after"),
        F.coalesce(F.col("records_processed"), F.col("_p.records_after")).alias("records_processed"),
    )


def table_freshness(loads: DataFrame, run_log: DataFrame, pipeline: str = "raw_to_refined",
                    environment: str = "prod") -> DataFrame:
    """Newest bronze load and latest successful silver refresh per feed.

    ``loads`` is ``(table_name, last_load)``. Stale when never refreshed or
    refreshed before the newest load.
    """
    fmt, parsed = parse_run_info(F.col("additional_info"))
    ok = run_log.where(
        (F.col("status") == SUCCESS) & (F.col("pipeline_name") == pipeline) & (F.col("environment") == environment)
    ).select(parsed["table"].alias("table_name"), "end_time")
    refreshed = ok.groupBy("table_name").agg(F.max("end_time").alias("last_refresh"))
    j = loads.join(refreshed, "table_name", "left")
    stale = F.col("last_refresh").isNull() | (F.col("last_refresh") < F.col("last_load"))
    return j.select("table_name", "last_load", "last_refresh", stale.alias("stale"))
