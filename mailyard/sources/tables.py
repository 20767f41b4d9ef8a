"""Reading the stored tables.

Each table is one Parquet dataset named ``<table>.parquet`` under a base
folder. Reads are lazy, so filters and column selections made by operators
reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mailyard.plans.writes import path_exists
from mailyard.session import table_path

TABLES = (
    "uploaded_files",
    "upload_rows",
    "contacts",
    "email_templates",
    "campaigns",
    "audience_requests",
    "campaign_contacts",
    "delivery_attempts",
    "email_logs",
    "contact_edits",
)

# Added rows have rising ids, of which Parquet's second version stores only the steps.
COMPACT_NUMBERS = {"parquet.writer.version": "v2", "parquet.enable.dictionary#campaign_id": "false"}


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


class Tables:
    """Lazy access to tables, each read from the newest folder that has it: ``Tables(spark, d).contacts``.

    A job reads the tables it is given and writes those it changes to a folder
    of its own, as plain Parquet. ``then`` returns the tables as the next job
    should see them. A job that stops half way leaves its input as it was, and
    can be run again with a new folder.
    """

    def __init__(self, spark: SparkSession, *folders: str):
        self.spark = spark
        self.folders = folders
        self._cache: dict[str, DataFrame | None] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLES:
            raise AttributeError(name)
        return self.stored(name)

    def stored(self, name: str) -> DataFrame | None:
        """A table by name; None for one that isn't in any folder."""
        if name not in self._cache:
            self._cache[name] = self._read(name)
        return self._cache[name]

    def _read(self, name: str) -> DataFrame | None:
        first, *later = self.folders
        found = read_table(self.spark, first, name) if name in TABLES else None
        for folder in later:
            if path_exists(self.spark, table_path(folder, name)):
                found = read_table(self.spark, folder, name)
            if path_exists(self.spark, table_path(folder, f"{name}_added")):
                found = found.unionByName(read_table(self.spark, folder, f"{name}_added"), allowMissingColumns=True)
        return found

    def then(self, folder: str, added: dict[str, DataFrame] | None = None, **changed: DataFrame) -> Tables:
        """Write changed tables whole, and added rows by themselves, to a new folder."""
        for name, rows in (added or {}).items():
            rows.write.options(**COMPACT_NUMBERS).parquet(table_path(folder, f"{name}_added"))
        for name, table in changed.items():
            table.write.parquet(table_path(folder, name))
        return Tables(self.spark, *self.folders, folder)
