"""Parquet tables registered in the session catalog, with schema evolution.

A table is ``<prefix><schema>.<name>`` in the catalog; its files live under
``<root>/<schema>/<name>/<version>``. Appends add files to the current
version. An overwrite writes a complete new version and then repoints the
table with ``ALTER TABLE ... SET LOCATION``, so readers never see a half
written table and a failed job leaves the old rows in place. Only when stored
columns change or go is the table dropped and registered again, which takes a
moment after the new version is complete. Previous
versions stay on disk for a retention job to clear.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    NullType,
    ShortType,
    StructType,
)

_INTEGRAL_RANK = {ByteType: 1, ShortType: 2, IntegerType: 3, LongType: 4}
_INTEGRAL_DIGITS = {ByteType: 3, ShortType: 5, IntegerType: 10, LongType: 19}


class SchemaEvolutionError(ValueError):
    """A load would change a column's type or lose precision."""


def fits(source: DataType, target: DataType) -> bool:
    """True when every value of ``source`` is stored exactly in ``target``."""
    if source.simpleString() == target.simpleString() or isinstance(source, NullType):
        return True
    s, t = type(source), type(target)
    if s in _INTEGRAL_RANK and t in _INTEGRAL_RANK:
        return _INTEGRAL_RANK[s] <= _INTEGRAL_RANK[t]
    if s in _INTEGRAL_RANK and t is DoubleType:
        return _INTEGRAL_RANK[s] <= 3
    if s in _INTEGRAL_RANK and isinstance(target, DecimalType):
        return target.precision - target.scale >= _INTEGRAL_DIGITS[s]
    if s is FloatType and t is DoubleType:
        return True
    if isinstance(source, DecimalType) and isinstance(target, DecimalType):
        return target.scale >= source.scale and target.precision - target.scale >= source.precision - source.scale
    return False


def union_columns(old: StructType, new: StructType) -> StructType:
    """Old fields in their order, then fields only in ``new`` in its order."""
    known = {f.name.lower() for f in old.fields}
    return StructType(list(old.fields) + [f for f in new.fields if f.name.lower() not in known])


class TableStore:
    """Catalog tables whose files sit below one root folder.

    ``prefix`` namespaces the catalog schemas, so that several stores can
    share one session. Names are case-insensitive, as in the catalog.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = prefix

    # -- naming -------------------------------------------------------------
    def qualified(self, schema: str, table: str) -> str:
        return f"`{self.prefix}{schema.lower()}`.`{table.lower()}`"

    def _new_location(self, schema: str, table: str) -> str:
        return f"{self.root}/{schema.lower()}/{table.lower()}/v-{uuid.uuid4().hex}"

    def ensure_schema(self, schema: str) -> None:
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.prefix}{schema.lower()}` LOCATION '{self.root}/{schema.lower()}'"
        )

    # -- reading ------------------------------------------------------------
    def exists(self, schema: str, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.prefix}{schema.lower()}.{table.lower()}")

    def read(self, schema: str, table: str) -> DataFrame:
        return self.spark.table(self.qualified(schema, table))

    def location(self, schema: str, table: str) -> str:
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(schema, table)}").where(
            F.col("col_name") == "Location"
        ).collect()
        return rows[0]["data_type"]

    # -- writing ------------------------------------------------------------
    def _create(self, schema: str, table: str, struct: StructType, location: str) -> None:
        self.ensure_schema(schema)
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in struct.fields)
        self.spark.sql(f"CREATE TABLE {self.qualified(schema, table)} ({cols}) USING parquet LOCATION '{location}'")

    def _aligned(self, df: DataFrame, struct: StructType) -> DataFrame:
        present = {c.lower(): c for c in df.columns}
        return df.select(*[
            (F.col(f"`{present[f.name.lower()]}`") if f.name.lower() in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in struct.fields
        ])

    def append_evolve(self, df: DataFrame, schema: str, table: str) -> None:
        """Append ``df``; create the table if absent and add columns first seen here.

        A column whose values would not fit the stored type (``2.5`` into an
        ``int``) fails the load before anything is written. Columns the load
        lacks are NULL in its rows. Not idempotent: every call appends.
        """
        name = self.qualified(schema, table)
        if not self.exists(schema, table):
            self._create(schema, table, df.schema, self._new_location(schema, table))
            stored = df.schema
        else:
            stored = self.read(schema, table).schema
            by_name = {f.name.lower(): f.dataType for f in stored.fields}
            bad = [
                f"{f.name}: {f.dataType.simpleString()} into {by_name[f.name.lower()].simpleString()}"
                for f in df.schema.fields
                if f.name.lower() in by_name and not fits(f.dataType, by_name[f.name.lower()])
            ]
            if bad:
                raise SchemaEvolutionError(f"load does not fit {name}: " + "; ".join(bad))
            added = [f for f in df.schema.fields if f.name.lower() not in by_name]
            if added:
                cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in added)
                self.spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({cols})")
                stored = union_columns(stored, StructType(added))
        self._aligned(df, stored).write.mode("append").insertInto(name)

    def overwrite(self, df: DataFrame, schema: str, table: str, keep_columns: bool = False) -> None:
        """Replace every row; with ``keep_columns`` the columns become old ∪ new.

        The new rows are written to a fresh folder first and the table is
        repointed only after the write succeeded.
        """
        location = self._new_location(schema, table)
        name = self.qualified(schema, table)
        exists = self.exists(schema, table)
        old = self.read(schema, table).schema if exists else StructType([])
        if keep_columns and exists:
            by_name = {f.name.lower(): f for f in df.schema.fields}
            struct = StructType(
                [by_name.get(f.name.lower(), f) for f in old.fields]
                + [f for f in df.schema.fields if f.name.lower() not in {o.name.lower() for o in old.fields}]
            )
        else:
            struct = df.schema
        self._aligned(df, struct).write.mode("errorifexists").parquet(location)
        old_types = {f.name.lower(): f.dataType for f in old.fields}
        evolvable = exists and all(
            old_types.get(f.name.lower(), f.dataType) == f.dataType for f in struct.fields
        ) and [f.name.lower() for f in old.fields] == [f.name.lower() for f in struct.fields][: len(old.fields)]
        if evolvable:
            added = struct.fields[len(old.fields):]
            if added:
                cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in added)
                self.spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({cols})")
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
        else:
            if exists:
                self.spark.sql(f"DROP TABLE {name}")
            self._create(schema, table, struct, location)
        self.spark.sql(f"REFRESH TABLE {name}")

    def compact(self, schema: str, table: str, target_bytes: int = 128 * 1024 * 1024) -> int:
        """Rewrite the table into about ``size / target_bytes`` files; returns the file count.

        ``coalesce`` merges neighbouring input splits without a shuffle; the
        new version replaces the old one only once it is complete.
        """
        size = self.size_bytes(schema, table)
        files = max(1, -(-size // target_bytes))
        df = self.read(schema, table)
        self.overwrite(df.coalesce(files), schema, table)
        return files

    def size_bytes(self, schema: str, table: str) -> int:
        """Total bytes of the table's current files (a listing, no data read)."""
        listing = self.spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(self.location(schema, table))
        return int(listing.agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0])
