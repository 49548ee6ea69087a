"""Flat-file sources and sinks: id lists in, the catalog's id list and clustered tables out."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse.functions.csvtext import records

CSV_WRITE_OPTIONS = {"header": "true", "escape": '"', "quote": '"', "emptyValue": "",
                     "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
                     "encoding": "UTF-8"}


def listed_ids(files: DataFrame, content: str = "content", column: str = "appid") -> DataFrame:
    """The distinct whole numbers in one column of CSV files, given as one row with the text of each file.

    The column is found by its name in the file's header; files without it add nothing. White space
    around a number and a sign are allowed, and any other value skips its record alone.
    """
    def values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch["text"]:
                header, *rows = records(text.as_py() or "") or [[]]
                if column in header:
                    place = header.index(column)
                    yield pa.RecordBatch.from_arrays([pa.array([r[place] for r in rows if place < len(r)], pa.string())], names=["id"])

    number = F.regexp_extract("id", r"(?U)^\s*([+-]?[0-9]+)\s*$", 1).try_cast("bigint")
    return files.select(F.col(content).alias("text")).mapInArrow(values, "id string").select(number.alias(column)).where(F.col(column).isNotNull()).distinct()


def read_id_column(spark: SparkSession, path: str, column: str = "appid", missing_ok: bool = False) -> DataFrame:
    """The distinct ids in the CSV files at a path (see :func:`listed_ids`); no rows if there are none and `missing_ok`."""
    try:
        files = spark.read.text(path, wholetext=True)
    except AnalysisException:
        if not missing_ok:
            raise
        files = spark.createDataFrame([], "value string")
    return listed_ids(files, "value", column)


def write_catalog_csv(ids: DataFrame, path: str) -> None:
    """Replace the id list at ``path`` with CSV part files in ascending id order.

    A range-partitioned sort writes part files that each hold one id
    range, sorted, with a header row; read in file-name order they give the
    whole list ascending. No single task handles the whole list.
    """
    (ids.select("appid", "name").orderBy("appid").write.mode("overwrite")
     .options(**CSV_WRITE_OPTIONS).csv(path))


def lookup_options(key: str) -> dict[str, str]:
    """Parquet options that let a lookup by ``key`` skip row groups whose range holds the value, but whose rows don't.

    Bloom filters are written where a row group has too many keys for a dictionary, each as small as its keys allow.
    """
    return {f"parquet.bloom.filter.enabled#{key}": "true", "parquet.bloom.filter.adaptive.enabled": "true"}


def write_clustered(df: DataFrame, path: str, keys: list[str], partitions: int | None = None) -> None:
    """Write ``df`` range-partitioned and sorted by ``keys``.

    Each file covers a narrow key range and is sorted inside, so Parquet
    min/max statistics let a lookup of one key, or of a range of the
    leading key, skip most files and row groups; Bloom filters do so for keys that don't occur.
    """
    out = df.repartitionByRange(partitions, *keys) if partitions else df.repartitionByRange(*keys)
    out.sortWithinPartitions(*keys).write.mode("overwrite").options(**lookup_options(keys[0])).parquet(path)
