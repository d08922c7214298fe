"""Landing CSV files: headers, typed reads and lineage columns.

Landing files of one feed do not all share a header (columns come and go
over time), and Spark's CSV reader assumes one header per read. Files are
therefore grouped by their header -- read from the first record of each file
on the executors -- and each group is read in one Spark job, with the union
of columns taken by name.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import islice

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from strata.functions.shipping import ship_by_value
from strata.functions.text import base_name

LOAD_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Options for files written with a header, doubled quotes and quoted line breaks.
CSV_OPTIONS = {"header": "true", "multiLine": "true", "escape": '"', "encoding": "UTF-8"}


def open_text(path: str) -> io.TextIOBase:
    """A text file of the local or a shared file system, opened where this runs."""
    if "://" in path and not path.startswith("file:"):
        from pyarrow import fs

        filesystem, inner = fs.FileSystem.from_uri(path)
        return io.TextIOWrapper(filesystem.open_input_stream(inner), encoding="utf-8", newline="")
    local = path[5:] if path.startswith("file:") else path
    while local.startswith("//"):
        local = local[1:]
    return open(local, encoding="utf-8", newline="")


def _headers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        headers = []
        for path in pdf["path"]:
            with open_text(path) as fh:
                first = next(csv.reader(fh), [])
            headers.append(first)
        yield pd.DataFrame({"path": pdf["path"], "header": headers})


def file_headers(files: DataFrame) -> DataFrame:
    """``(path, header array<string>)`` for each file of ``files(path)``.

    Reads only the first CSV record of each file, in parallel tasks.
    """
    ship_by_value(__name__)
    return files.select("path").mapInPandas(_headers, "path string, header array<string>")


def merge_headers(headers: list[list[str]]) -> list[str]:
    """Union of column names keeping each header's relative order.

    A column first seen in a later header is placed right after the column
    that precedes it there.
    """
    order: list[str] = []
    for header in headers:
        for i, col in enumerate(header):
            if col in order:
                continue
            prev = next((h for h in reversed(header[:i]) if h in order), None)
            order.insert(order.index(prev) + 1 if prev is not None else 0, col)
    return order


def _wider(a: DataType, b: DataType) -> DataType:
    if a == b:
        return a
    numeric = (IntegerType(), LongType(), DoubleType())
    if a in numeric and b in numeric:
        return max(a, b, key=numeric.index)
    return StringType()


def _schema_for(header: list[str], types: dict[str, DataType]) -> StructType:
    return StructType([StructField(c, types.get(c, StringType()), True) for c in header])


def infer_types(spark: SparkSession, paths: list[str]) -> dict[str, DataType]:
    """Column types Spark infers for a set of files sharing one header."""
    inferred = spark.read.options(**CSV_OPTIONS, inferSchema="true").csv(paths).schema
    return {f.name: f.dataType for f in inferred.fields}


def read_group(spark: SparkSession, paths: list[str], header: list[str], types: dict[str, DataType],
               strict: bool = False) -> DataFrame:
    """Read files sharing ``header`` with the given column types.

    With ``strict`` a value that does not fit its type fails the read instead
    of becoming NULL. The header of every file is checked against the schema.
    """
    reader = spark.read.options(**CSV_OPTIONS, enforceSchema="false", mode="FAILFAST" if strict else "PERMISSIVE")
    return reader.schema(_schema_for(header, types)).csv(paths).withColumn("_file", F.col("_metadata.file_path"))


def csv_scan(spark: SparkSession, files: DataFrame, types: dict[str, DataType] | None = None,
             strict: bool = False) -> DataFrame:
    """Read every file of ``files(path)`` into one frame with the union of columns.

    Without ``types`` column types are inferred over all files (one extra
    pass); with ``types`` covering every column no inference pass runs. A
    column missing from a file is NULL in its rows. Adds ``_file``, the path
    Spark read each row from.
    """
    with_headers = file_headers(files)
    groups = with_headers.groupBy("header").agg(F.collect_list("path").alias("paths")).collect()
    layouts = [(list(g["header"]), list(g["paths"])) for g in groups]
    merged: dict[str, DataType] = dict(types or {})
    if not types or any(c not in types for h, _ in layouts for c in h):
        inferred: dict[str, DataType] = {}
        for header, paths in layouts:
            for col, dtype in infer_types(spark, paths).items():
                inferred[col] = _wider(inferred[col], dtype) if col in inferred else dtype
        merged = {**inferred, **(types or {})}
    columns = merge_headers([h for h, _ in layouts])
    out = None
    for header, paths in layouts:
        part = read_group(spark, paths, header, merged, strict)
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    return out.select(*columns, "_file")


def format_load_time(loaded_at: datetime | str) -> str:
    """``yyyy-MM-dd HH:mm:ss`` text of a load time in UTC."""
    if isinstance(loaded_at, str):
        return loaded_at
    if loaded_at.tzinfo is None:
        loaded_at = loaded_at.replace(tzinfo=timezone.utc)
    return loaded_at.astimezone(timezone.utc).strftime("%Y-%m-%d %H:%M:%S")


def add_audit_columns(df: DataFrame, path: str | Column, loaded_at: datetime | str | Column) -> DataFrame:
    """Prefix ``ctrl_filename``, ``ctrl_filepath`` and ``ctrl_timestamp`` to ``df``'s columns."""
    p = path if isinstance(path, Column) else F.lit(path)
    ts = loaded_at if isinstance(loaded_at, Column) else F.lit(format_load_time(loaded_at))
    data = [c for c in df.columns if c not in ("ctrl_filename", "ctrl_filepath", "ctrl_timestamp", "_file")]
    return df.select(
        base_name(p).alias("ctrl_filename"), p.alias("ctrl_filepath"), ts.alias("ctrl_timestamp"), *data
    )


def normalize_path(col: Column) -> Column:
    """Plain path of a ``file:`` URI (as ``_metadata.file_path`` gives it).

    Only URIs are decoded, in which ``+`` stands for itself; a plain path may
    hold ``%`` and ``+`` as they are. URIs of other file systems keep their
    scheme.
    """
    decoded = F.url_decode(F.regexp_replace(col, r"\+", "%2B"))
    return F.when(col.rlike("^[A-Za-z][A-Za-z0-9+.-]*:/"), without_scheme(decoded)).otherwise(col)


def without_scheme(col: Column) -> Column:
    """Plain path of a ``file:`` path that is not encoded (as the ``binaryFile`` source gives it)."""
    return F.regexp_replace(col, r"^file:(//)?(?=/)", "")


def is_hidden(path: Column) -> Column:
    """Whether Spark's file sources pass over a file because of its name."""
    return base_name(path).rlike("^[_.]")


def read_hidden(files: DataFrame, header: list[str], types: dict[str, DataType]) -> DataFrame:
    """As a strict :func:`read_group` for ``files(path)`` that Spark's own reader passes over.

    Their records are read in tasks and parsed with the same options, but an
    empty text in quotes is NULL as well.
    """
    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path in (path for pdf in batches for path in pdf["path"]):
            with open_text(path) as fh:
                rows = csv.reader(fh)
                next(rows, None)
                while chunk := list(islice(rows, 10_000)):
                    texts = []
                    for row in chunk:
                        out = io.StringIO()
                        csv.writer(out, lineterminator="").writerow(row)
                        texts.append(out.getvalue())
                    yield pd.DataFrame({"_file": path, "record": texts})

    ship_by_value(__name__)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in _schema_for(header, types).fields)
    found = files.select("path").mapInPandas(records, "_file string, record string")
    row = F.from_csv("record", schema, {"escape": '"', "multiLine": "true", "mode": "FAILFAST"})
    return found.select(row.alias("row"), "_file").select("row.*", "_file")
