"""Reading the saved input tables.

Every table is one Parquet dataset ``<folder>/<name>.parquet``.  Only the
columns a job selects are read: Catalyst prunes the scan and pushes filters
into it, so wide raw tables cost only what a job uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Raw inputs of the commodity panel and the settings tables the jobs use.
TABLES = [
    "price_quotes", "arrival_quotes", "report_rows", "report_manifest", "region_bridge",
    "import_sheet", "support_schedule", "crop_stats", "state_aliases", "model_settings",
    "report_pages",
]


# Raw scraped tables whose row parsing (regular expressions per cell) is the heavy
# part of the cleaning jobs.
BULK_TABLES = {"price_quotes", "arrival_quotes"}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, with_row_index: bool = False) -> DataFrame:
    """Read one saved table; ``with_row_index`` adds its position in the file as ``file_row``."""
    df = spark.read.parquet(table_path(folder, name))
    if with_row_index:
        df = df.select("*", df["_metadata.file_path"].alias("file_path"),
                       df["_metadata.row_index"].alias("file_row"))
    return spread(df) if name in BULK_TABLES else df


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a table over the cluster's task slots when its scan yields fewer partitions.

    A file written as one row group is read by one task, which would then parse
    every row alone.  Large inputs already scan in many more splits than there
    are slots and are returned as they are, with no extra shuffle.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(slots) if df.rdd.getNumPartitions() < slots else df


def folder_version(spark: SparkSession, folder: str) -> int:
    """A number that changes when any file of the folder's input tables does.

    Only names, sizes and times are read.
    """
    files = [table_path(folder, name) for name in TABLES]
    found = spark.read.format("binaryFile").option("ignoreMissingFiles", True).load(files)
    return found.agg(F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()[0]


class Tables:
    """Lazy accessor for the saved tables of one folder: ``Tables(spark, folder).price_quotes``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)

    def ordered(self, name: str) -> DataFrame:
        """The table with its file order kept as ``file_path`` and ``file_row``."""
        return read_table(self.spark, self.folder, name, with_row_index=True)
