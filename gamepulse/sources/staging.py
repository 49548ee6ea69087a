"""Typed readers for the staging tables, payloads and fetch ledger.

Each table is a Parquet file or folder named ``<table>.parquet`` below a
root folder. Reads use the fixed schemas in :mod:`gamepulse.schemas`, so no
footer inference runs, and column pruning and filters reach the scan.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse.schemas import PAYLOADS, STAGING


def table_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def stored_order() -> Column:
    """Position of a row in stored order: (file name, row index in the file).

    Rows of one app sit in one file, so comparing positions of one app's
    rows gives the order in which they were written.
    """
    return F.struct(F.col("_metadata.file_name").alias("file"),
                    F.col("_metadata.row_index").alias("row"))


def read_table(spark: SparkSession, root: str, table: str, *, with_order: bool = False) -> DataFrame:
    """Read one staging table with its fixed schema.

    ``with_order`` adds ``_seq``, the row's stored position (see
    :func:`stored_order`), for first-wins and last-wins rules.
    """
    df = spark.read.schema(STAGING[table]).parquet(table_path(root, table))
    if with_order:
        df = df.withColumn("_seq", stored_order())
    return df


@dataclass
class Staging:
    """Lazily read staging tables of one root folder; landed answers may lie in several tables."""

    spark: SparkSession
    root: str
    payload_tables: tuple[str, ...] = ("payloads",)
    _cache: dict = field(default_factory=dict, repr=False)

    def table(self, name: str, with_order: bool = False) -> DataFrame:
        key = (name, with_order)
        if key not in self._cache:
            self._cache[key] = read_table(self.spark, self.root, name, with_order=with_order)
        return self._cache[key]

    @property
    def app_details(self) -> DataFrame:
        return self.table("app_details", with_order=True)

    @property
    def app_reviews(self) -> DataFrame:
        return self.table("app_reviews", with_order=True)

    @property
    def app_players(self) -> DataFrame:
        return self.table("app_players")

    @property
    def app_genres(self) -> DataFrame:
        return self.table("app_genres")

    @property
    def app_categories(self) -> DataFrame:
        return self.table("app_categories")

    @property
    def genres(self) -> DataFrame:
        return self.table("genres", with_order=True)

    @property
    def categories(self) -> DataFrame:
        return self.table("categories", with_order=True)

    @property
    def payloads(self) -> DataFrame:
        parts = [self.spark.read.schema(PAYLOADS).parquet(table_path(self.root, name)) for name in self.payload_tables]
        return reduce(DataFrame.unionByName, parts)

    @property
    def fetch_ledger(self) -> DataFrame:
        return self.table("fetch_ledger")


def load_staging(spark: SparkSession, root: str, payload_tables: tuple[str, ...] = ("payloads",)) -> Staging:
    return Staging(spark, root, payload_tables)
