"""Integrity checks on staging and core tables.

Counts are pre-aggregated per key before any join, so a key holding a
large share of the rows is reduced map-side to one row per task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamepulse.functions.columns import month_start, parse_release_date, release_date_format
from gamepulse.operators.core import deal

STAGING_COUNTED = ("app_details", "app_players", "app_reviews", "app_genres", "app_categories",
                   "genres", "categories")


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, n_rows) for each named DataFrame."""
    parts = [df.agg(F.count("*").alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows")
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def tracked_app_count(app_players: DataFrame) -> DataFrame:
    """Distinct apps with any player history."""
    return app_players.agg(F.count_distinct("appid").alias("n_apps"))


def duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keys occurring in more than one row, with their row count ``n_rows``."""
    return (df.groupBy(*keys).agg(F.count("*").alias("n_rows"))
            .filter(F.col("n_rows") > 1))


def duplicate_detail_keys(app_details: DataFrame) -> DataFrame:
    return duplicate_keys(app_details, ["appid"])


def duplicate_player_keys(app_players: DataFrame) -> DataFrame:
    """App-months with several staging rows; month as the first day's date."""
    d = duplicate_keys(deal(app_players.select("appid", "month"), "appid"), ["appid", "month"])
    return d.select("appid", month_start("month").alias("month"), "n_rows")


def orphan_counts(child: DataFrame, parent: DataFrame, key: str = "appid") -> DataFrame:
    """Keys of ``child`` absent from ``parent`` with their child row counts."""
    counts = child.groupBy(key).agg(F.count("*").alias("n_rows"))
    return counts.join(parent.select(key), key, "left_anti")


def orphan_player_apps(app_players: DataFrame, app_details: DataFrame) -> DataFrame:
    """Apps with player history but no details row, and their row counts."""
    return orphan_counts(app_players.filter(F.col("appid").isNotNull()), app_details)


def key_check(df: DataFrame, name: str, keys: list[str]) -> DataFrame:
    """(table_name, null_keys, duplicate_keys, ok) for one table's key.

    ``null_keys`` counts rows with any key column null; ``duplicate_keys``
    counts distinct non-null keys occurring more than once.
    """
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    per_key = df.groupBy(*keys).agg(F.count("*").alias("_n")).withColumn("_null", any_null)
    agg = per_key.agg(
        F.coalesce(F.sum(F.when(F.col("_null"), F.col("_n"))), F.lit(0)).cast("bigint").alias("null_keys"),
        F.count(F.when(~F.col("_null") & (F.col("_n") > 1), 1)).alias("duplicate_keys"))
    return agg.select(F.lit(name).alias("table_name"), "null_keys", "duplicate_keys",
                      ((F.col("null_keys") == 0) & (F.col("duplicate_keys") == 0)).alias("ok"))


def primary_key_check(tables: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """Key check of several tables: {name: (frame, key columns)}."""
    return reduce(DataFrame.unionByName, [key_check(df, n, k) for n, (df, k) in tables.items()])


def fk_violations(child: DataFrame, child_key: str, parent: DataFrame, parent_key: str,
                  name: str) -> DataFrame:
    """Child rows (repeats included) whose non-null key has no parent row."""
    counts = (child.filter(F.col(child_key).isNotNull()).groupBy(child_key)
              .agg(F.count("*").alias("_n")))
    missing = counts.join(parent.select(F.col(parent_key).alias(child_key)), child_key, "left_anti")
    return missing.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("violations")).select(
        F.lit(name).alias("constraint_name"), "violations")


def foreign_key_check(checks: list[tuple[str, DataFrame, str, DataFrame, str]]) -> DataFrame:
    """Violations of several foreign keys: (name, child, key, parent, key)."""
    return reduce(DataFrame.unionByName,
                  [fk_violations(c, ck, p, pk, n) for n, c, ck, p, pk in checks])


def parse_release_dates(app_details: DataFrame) -> DataFrame:
    """Each distinct release-date text (null included) and its parsed date."""
    texts = app_details.select(F.col("release_date").alias("release_date_text")).distinct()
    return texts.select("release_date_text",
                        parse_release_date("release_date_text").alias("release_date"))


def release_date_rejects(app_details: DataFrame) -> DataFrame:
    """Texts that match an accepted date pattern but are not real dates."""
    counts = (app_details.groupBy(F.col("release_date").alias("release_date_text"))
              .agg(F.count("*").alias("n_rows")))
    fmt = release_date_format("release_date_text")
    return counts.filter(fmt.isNotNull() & (fmt != "empty")
                         & parse_release_date("release_date_text").isNull())


def source_coverage(catalog_ids: DataFrame, app_details: DataFrame, app_reviews: DataFrame,
                    app_players: DataFrame) -> DataFrame:
    """How much of the catalog each staging source covers; one row.

    Every id is marked with the sources that have it, in one aggregation by id;
    all counts are sums of these marks.
    """
    sources = {"catalog": catalog_ids, "details": app_details, "reviews": app_reviews, "tracked": app_players}
    marked = reduce(DataFrame.unionByName, [df.select("appid", *[F.lit(source == name).alias(source) for source in sources])
                                            for name, df in sources.items()])
    apps = marked.filter(F.col("appid").isNotNull()).groupBy("appid").agg(*[F.bool_or(source).alias(source) for source in sources])
    return apps.agg(
        *[F.count_if(source).alias(f"n_{source}") for source in sources],
        *[F.count_if(F.col(source) & F.col("catalog")).alias(f"n_{source}_in_catalog") for source in sources if source != "catalog"],
        F.count_if(F.col("tracked") & F.col("details")).alias("n_tracked_with_details"))
