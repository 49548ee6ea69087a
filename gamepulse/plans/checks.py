"""Staging checks run before cleaning: counts, duplicates, orphans, keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gamepulse.functions.sql import register_functions
from gamepulse.operators import quality as Q
from gamepulse.sources.staging import load_staging


def staging_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Stored rows of the seven main staging tables."""
    s = load_staging(spark, root)
    return Q.row_counts({t: s.table(t) for t in Q.STAGING_COUNTED})


def tracked_app_count(spark: SparkSession, root: str) -> DataFrame:
    """Distinct apps with any player history in staging."""
    return Q.tracked_app_count(load_staging(spark, root).app_players)


def duplicate_detail_keys(spark: SparkSession, root: str) -> DataFrame:
    """Apps with more than one staging details row."""
    return Q.duplicate_detail_keys(load_staging(spark, root).table("app_details"))


def duplicate_player_keys(spark: SparkSession, root: str) -> DataFrame:
    """App-months occurring more than once in staging player history."""
    return Q.duplicate_player_keys(load_staging(spark, root).app_players)


def orphan_player_apps(spark: SparkSession, root: str) -> DataFrame:
    """Apps with player history but no details row."""
    s = load_staging(spark, root)
    return Q.orphan_player_apps(s.app_players, s.table("app_details"))


def primary_key_check(spark: SparkSession, root: str) -> DataFrame:
    """The six core keys checked on the staging rows that feed them."""
    s = load_staging(spark, root)
    return Q.primary_key_check({
        "app_combined_details": (s.table("app_details"), ["appid"]),
        "genres": (s.table("genres"), ["genre_id"]),
        "categories": (s.table("categories"), ["category_id"]),
        "app_genre": (s.app_genres, ["appid", "genre_id"]),
        "app_category": (s.app_categories, ["appid", "category_id"]),
        "player_metrics": (s.app_players, ["appid", "month"]),
    })


def foreign_key_check(spark: SparkSession, root: str) -> DataFrame:
    """Staging rows that would violate each of the five core foreign keys."""
    s = load_staging(spark, root)
    details, genres, categories = s.table("app_details"), s.table("genres"), s.table("categories")
    return Q.foreign_key_check([
        ("players_game", s.app_players, "appid", details, "appid"),
        ("genre_game", s.app_genres, "appid", details, "appid"),
        ("app_genre", s.app_genres, "genre_id", genres, "genre_id"),
        ("category_game", s.app_categories, "appid", details, "appid"),
        ("app_category", s.app_categories, "category_id", categories, "category_id"),
    ])


def parse_release_dates(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct release-date text with its parsed date."""
    return Q.parse_release_dates(load_staging(spark, root).table("app_details"))


def release_date_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Date-like release texts that are not real dates, with their row counts."""
    return Q.release_date_rejects(load_staging(spark, root).table("app_details"))


def release_date_function(spark: SparkSession, root: str) -> DataFrame:
    """Publish ``format_release_date`` for SQL and call it on every stored release-date text."""
    register_functions(spark)
    return spark.sql("SELECT appid, release_date AS release_date_text, format_release_date(release_date) AS release_date "
                     "FROM {details}", details=load_staging(spark, root).table("app_details"))
