"""Configuration documents stored as files below a root folder."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.shipping import ship_by_value
from strata.operators.rules import in_example_folder, parse_documents
from strata.sources.csv import open_text, without_scheme


def read_documents(spark: SparkSession, root: str, recorded_root: str | None = None) -> DataFrame:
    """``(path, body)`` for every file below ``root`` at any depth, outside example folders.

    ``recorded_root`` replaces ``root`` in the reported paths (for a folder
    mounted under another name). Each file is one row, whatever its name and
    size; configuration files are small, so whole-file rows are cheap.
    """
    root = root.rstrip("/")
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    docs = files.select(without_scheme(F.col("path")).alias("path"), F.decode(F.col("content"), "UTF-8").alias("body"))
    passed_over = unlisted_files(spark, root)
    if passed_over:
        ship_by_value("strata.sources.csv")
        names = spark.createDataFrame([(p,) for p in passed_over], "path string")
        docs = docs.unionByName(names.mapInPandas(read_texts, "path string, body string").select(
            without_scheme(F.col("path")).alias("path"), "body"))
    docs = docs.where(~in_example_folder(F.col("path"), root))
    if recorded_root is not None:
        docs = docs.withColumn("path", F.concat(F.lit(recorded_root.rstrip("/")), F.substring("path", len(root) + 1, 1 << 30)))
    return docs


def unlisted_files(spark: SparkSession, root: str) -> list[str]:
    """Paths of the files below ``root`` that file sources give no row for.

    These are empty files, which have no byte range to read, and files or
    folders whose names begin with ``_`` or ``.``. Only file metadata is
    listed, through Hadoop's FileSystem.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found, folders = [], [(path, False)]
    while folders:
        folder, passed_over = folders.pop()
        for status in fs.listStatus(folder):
            place = status.getPath()
            hidden = passed_over or place.getName().startswith((".", "_"))
            if status.isDirectory():
                folders.append((place, hidden))
            elif hidden or status.getLen() == 0:
                found.append(place.toString())
    return found


def read_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The text of each file, opened in the task."""
    for pdf in batches:
        bodies = []
        for path in pdf["path"]:
            with open_text(path) as file:
                bodies.append(file.read())
        yield pd.DataFrame({"path": pdf["path"], "body": bodies})


def config_scan(spark: SparkSession, root: str, recorded_root: str | None = None) -> DataFrame:
    """``(path, parsed, doc)`` for every configuration file read below ``root``."""
    return parse_documents(read_documents(spark, root, recorded_root)).select("path", "parsed", "doc")


ship_by_value(__name__)
