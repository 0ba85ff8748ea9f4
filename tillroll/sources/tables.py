"""Named Parquet tables of one data folder.

A data folder holds one ``<name>.parquet`` per table: the branch registry
(``outlets``), the state-to-region map (``state_regions``), the menu
(``menu_catalog``), the landing-area listing (``feed_files``) and its
flattened records (``feed_records``), and the warehouse tables
(``sales_ledger``, ``ledger_lines``, ``expense_ledger``).  Reads are plain
``spark.read.parquet`` so column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

OUTLETS = "outlets"
STATE_REGIONS = "state_regions"
MENU_CATALOG = "menu_catalog"
FEED_FILES = "feed_files"
FEED_RECORDS = "feed_records"
SALES_LEDGER = "sales_ledger"
LEDGER_LINES = "ledger_lines"
EXPENSE_LEDGER = "expense_ledger"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


class Tables:
    """Lazy accessors for the tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)
