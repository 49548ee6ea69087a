"""Looking up one app in stored tables reads only row groups that may hold it."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from gamepulse.plans.load import read_facts, write_facts
from gamepulse.schemas import PLAYER_METRICS
from gamepulse.sources.files import write_clustered


@pytest.fixture
def small_dictionaries(spark):
    """Row groups as large ones are: with more keys than a dictionary takes."""
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    conf.set("parquet.dictionary.page.size", "64")
    yield
    conf.unset("parquet.dictionary.page.size")


def rows_read(found) -> tuple[int, int]:
    """Rows in the result, and rows that its scan read."""
    n = len(found.collect())
    return n, found._jdf.queryExecution().executedPlan().collectLeaves().apply(0).metrics().apply("numOutputRows").value()


def even_apps(spark):
    return spark.range(0, 20_000, 2).withColumnRenamed("id", "appid")


def test_absent_app_reads_no_facts(spark, tmp_path, small_dictionaries):
    values = [F.lit(None).cast(f.dataType).alias(f.name) for f in PLAYER_METRICS if f.name not in ("appid", "month")]
    facts = even_apps(spark).select("appid", F.lit(date(2026, 5, 1)).alias("month"), *values).select(*PLAYER_METRICS.fieldNames())
    write_facts(facts, str(tmp_path / "facts"))
    stored = read_facts(spark, str(tmp_path / "facts"))
    assert [rows_read(stored.where(F.col("appid") == i))[1] for i in (5001, 7003, 12345)] == [0, 0, 0]
    found, read = rows_read(stored.where("appid = 5000"))
    assert found == 1 and read > 0


def test_absent_key_reads_nothing_of_a_clustered_table(spark, tmp_path, small_dictionaries):
    write_clustered(even_apps(spark), str(tmp_path / "apps"), ["appid"])
    stored = spark.read.parquet(str(tmp_path / "apps"))
    assert [rows_read(stored.where(F.col("appid") == i)) for i in (5001, 7003, 12345)] == [(0, 0)] * 3
    assert rows_read(stored.where("appid = 5000"))[0] == 1
    assert sum(f.stat().st_size for f in (tmp_path / "apps").glob("*.parquet")) < 400_000
