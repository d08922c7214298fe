"""The ledger of landing files: which of them each stage of the flow has taken in.

One small table holds a row for each feed, file and stage. A load notes its
files as ``started`` before it appends them to bronze and as ``bronze``
afterwards. If it stops in between, the next load looks into bronze for those
files alone; otherwise bronze is never searched for paths. Later stages note the
files that they have carried on, so each finds its own open work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.sources.tables import TableStore

LEDGER_SCHEMA = "log"
LEDGER = "file_ledger"
COLUMNS = "feed string, ctrl_filepath string, ctrl_timestamp string, stage string"
STARTED, BRONZE, SILVER, GOLD = "started", "bronze", "silver", "gold"
#: Noted for files whose rows were taken out again; they still count as loaded.
WITHDRAWN = "withdrawn"


class FileLedger:
    """The ledger's rows for one bronze table."""

    def __init__(self, store: TableStore, bronze_schema: str, bronze_table: str):
        self.store, self.schema, self.table = store, bronze_schema, bronze_table
        self.feed = f"{bronze_schema}.{bronze_table}".lower()

    def files(self, stage: str) -> DataFrame:
        """``ctrl_filepath`` and ``ctrl_timestamp`` of the files that a stage has noted."""
        if not self.store.exists(LEDGER_SCHEMA, LEDGER):
            return self.store.spark.createDataFrame([], COLUMNS).select("ctrl_filepath", "ctrl_timestamp")
        rows = self.store.read(LEDGER_SCHEMA, LEDGER)
        return rows.where((F.col("feed") == self.feed) & (F.col("stage") == stage)).select("ctrl_filepath", "ctrl_timestamp")

    def note(self, files: DataFrame, stage: str) -> None:
        """Note files (``ctrl_filepath``, ``ctrl_timestamp``) for a stage, each once."""
        new = files.join(self.files(stage), "ctrl_filepath", "left_anti").groupBy("ctrl_filepath").agg(F.min("ctrl_timestamp").alias("ctrl_timestamp"))
        rows = new.select(F.lit(self.feed).alias("feed"), "ctrl_filepath", "ctrl_timestamp", F.lit(stage).alias("stage"))
        self.store.append_evolve(rows.coalesce(1).checkpoint(), LEDGER_SCHEMA, LEDGER)

    def open_files(self, done: str, stage: str) -> DataFrame:
        """Files that the stage ``done`` has noted and ``stage`` has not; a fixed list."""
        return self.files(done).join(self.files(stage), "ctrl_filepath", "left_anti").checkpoint()

    def in_bronze(self) -> DataFrame:
        """``ctrl_filepath``, ``ctrl_timestamp`` and number of ``rows`` of every file found in bronze itself."""
        if not self.store.exists(self.schema, self.table):
            return self.store.spark.createDataFrame([], "ctrl_filepath string, ctrl_timestamp string, rows long")
        bronze = self.store.read(self.schema, self.table)
        return bronze.groupBy("ctrl_filepath").agg(F.min("ctrl_timestamp").alias("ctrl_timestamp"), F.count("*").alias("rows"))

    def settle(self) -> None:
        """Note the files that a stopped load had already brought into bronze.

        A bronze table that the ledger does not know at all is read once.
        """
        if not self.store.exists(self.schema, self.table):
            return
        if self.files(STARTED).isEmpty() and self.files(BRONZE).isEmpty():
            self.note(self.in_bronze(), BRONZE)
            return
        doubtful = self.open_files(STARTED, BRONZE)
        if not doubtful.isEmpty():
            found = rows_of(self.store.read(self.schema, self.table), doubtful)
            self.note(found.select("ctrl_filepath", "ctrl_timestamp").distinct(), BRONZE)


def rows_of(table: DataFrame, files: DataFrame) -> DataFrame:
    """The rows of a table that come from these files; only the range of their load times is read."""
    first, last = files.agg(F.min("ctrl_timestamp"), F.max("ctrl_timestamp")).first()
    return table.where(F.col("ctrl_timestamp").between(first, last)).join(files.select("ctrl_filepath"), "ctrl_filepath", "left_semi")
