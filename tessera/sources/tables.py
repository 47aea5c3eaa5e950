"""Reading the domain tables.

Every table is one Parquet dataset ``<folder>/<name>.parquet``. Reads are lazy, so column
pruning and filters of the consuming plan reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

AUCTION_TABLES = ("commissions", "catalogs", "members", "auctions", "lots", "bids", "lot_comments")
RETAIL_TABLES = ("products", "purchases")
CREDIT_TABLES = ("loan_applications", "bureau_records")
HOUSING_TABLES = ("listings",)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Load one table of the folder."""
    return spark.read.parquet(table_path(folder, name))


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to a new ``path`` and return the table read back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Tables:
    """Lazy accessor: ``Tables(spark, folder).lots`` reads ``lots.parquet`` on first use."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self._spark, self._folder, name)
        return self._cache[name]

    @property
    def spark(self) -> SparkSession:
        return self._spark

    @property
    def folder(self) -> str:
        return self._folder
