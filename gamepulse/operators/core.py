"""Cleaning staging rows into the core tables.

The core model has one details row per app, one fact row per (app, month),
tag dimensions with one description per id, and distinct tag links that
satisfy both foreign keys. Keep-first and keep-last rules are aggregates
(``min_by`` / ``max_by``) rather than windows, so duplicates collapse in a
map-side partial aggregate before any shuffle; a hot app whose rows repeat
many times never lands whole in one task. Player facts hardly repeat, so they
are dealt out by app first (see :func:`deal`).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamepulse.functions.columns import cents_to_dollars, month_start, parse_release_date
from gamepulse.schemas import DETAIL_COLUMNS, METRIC_COLUMNS


def keep_last(df: DataFrame, keys: list[str], order: str, columns: list[str] | None = None) -> DataFrame:
    """One row per key: the values of the row with the greatest ``order``.

    Each column is taken with ``max_by`` over the same ordering, so the
    winning row's values are kept even when null. Rows with a null key form
    their own group and pass through, for the key checks to report.
    """
    cols = columns if columns is not None else [c for c in df.columns if c not in keys and c != order]
    return df.groupBy(*keys).agg(*[F.max_by(c, order).alias(c) for c in cols])


def keep_first(df: DataFrame, keys: list[str], order: str, columns: list[str] | None = None) -> DataFrame:
    """One row per key: the values of the row with the smallest ``order``."""
    cols = columns if columns is not None else [c for c in df.columns if c not in keys and c != order]
    return df.groupBy(*keys).agg(*[F.min_by(c, order).alias(c) for c in cols])


#: Facts that a task groups, joins or sorts at once.
ROWS_A_TASK = 250_000


def deal(df: DataFrame, *keys: str) -> DataFrame:
    """Rows of a stored table dealt out by key, to more tasks the more rows there are.

    Spark sizes tasks by cores and compressed bytes. Facts compress well, so the memory in which a
    task groups them would grow with the table. Counting a stored table reads its footers alone.
    """
    return df.repartition(max(1, -(-df.count() // ROWS_A_TASK)), *keys)


def load_player_metrics(app_players: DataFrame) -> DataFrame:
    """Staging player rows to fact rows: the latest load of each (app, month).

    Month text 'YYYY-MM' becomes the date of the month's first day. The
    greatest ``load_seq`` wins even when its values are null.
    """
    last = keep_last(deal(app_players, "appid"), ["appid", "month"], "load_seq",
                     ["avg_players", "gain", "percent_gain", "peak_players"])
    return last.select("appid", month_start("month").alias("month"),
                       "avg_players", "gain", "percent_gain", "peak_players")


def drop_orphans(child: DataFrame, parent: DataFrame, key: str = "appid") -> DataFrame:
    """Rows of ``child`` whose key has a row in ``parent``."""
    return child.join(parent.select(key), key, "left_semi")


def orphan_ids(child: DataFrame, parent: DataFrame, key: str = "appid") -> DataFrame:
    """Distinct keys of ``child`` without a row in ``parent``."""
    return child.select(key).distinct().join(parent.select(key), key, "left_anti")


def core_player_metrics(app_players: DataFrame, app_details: DataFrame) -> DataFrame:
    """The fact table: dated months, latest load per (app, month), orphans dropped."""
    return drop_orphans(load_player_metrics(app_players), app_details).select(*METRIC_COLUMNS)


def combine_details(app_details: DataFrame, app_reviews: DataFrame) -> DataFrame:
    """One cleaned row per app from its last details row and last review row.

    Both inputs carry ``_seq``, their stored order. The release date is
    parsed, the price turned into dollars, and review counters attached by a
    left join; ``type`` and ``num_reviews`` are dropped.
    """
    d = keep_last(app_details, ["appid"], "_seq",
                  ["name", "is_free", "coming_soon", "release_date", "price", "recommendations",
                   "developers", "publishers"])
    r = keep_last(app_reviews, ["appid"], "_seq",
                  ["review_score", "total_positive", "total_negative", "total_reviews"])
    joined = d.join(r, "appid", "left")
    return joined.select(
        "appid", "name", "is_free", "coming_soon",
        parse_release_date("release_date").alias("release_date"),
        cents_to_dollars("price").alias("price_usd"),
        "recommendations", "review_score", "total_positive", "total_negative", "total_reviews",
        "developers", "publishers",
    ).select(*DETAIL_COLUMNS)


def tag_dimension(dim: DataFrame, id_col: str, kind: str) -> DataFrame:
    """One description per tag id: that of its first stored row."""
    first = keep_first(dim, [id_col], "_seq", ["description"])
    return first.select(F.lit(kind).alias("kind"), F.col(id_col).alias("tag_id"), "description")


def core_tag_dimensions(genres: DataFrame, categories: DataFrame) -> DataFrame:
    """Genre and category dimensions as (kind, tag_id, description)."""
    return tag_dimension(genres, "genre_id", "genre").unionByName(
        tag_dimension(categories, "category_id", "category"))


def tag_links(bridge: DataFrame, id_col: str, kind: str, app_details: DataFrame,
              dim: DataFrame) -> DataFrame:
    """Distinct (kind, appid, tag_id) links whose app and tag both exist."""
    ids = dim.select(F.col(id_col).alias("tag_id")).distinct()
    links = bridge.select("appid", F.col(id_col).alias("tag_id")).distinct()
    links = links.join(ids, "tag_id", "left_semi")
    links = drop_orphans(links, app_details)
    return links.select(F.lit(kind).alias("kind"), "appid", "tag_id")


def core_tag_links(app_genres: DataFrame, app_categories: DataFrame, app_details: DataFrame,
                   genres: DataFrame, categories: DataFrame) -> DataFrame:
    """App-genre and app-category links as distinct pairs meeting both keys."""
    return tag_links(app_genres, "genre_id", "genre", app_details, genres).unionByName(
        tag_links(app_categories, "category_id", "category", app_details, categories))


@dataclass
class Core:
    """The core model as four DataFrames.

    ``details`` is app_combined_details, ``metrics`` player_metrics,
    ``dims`` both tag dimensions as (kind, tag_id, description), and
    ``links`` both tag bridges as (kind, appid, tag_id).
    """

    details: DataFrame
    metrics: DataFrame
    dims: DataFrame
    links: DataFrame

    def tags(self, kind: str) -> DataFrame:
        """(appid, tag_id, description) for one kind of tag.

        The dimension is small and fixed; the planner broadcasts it when
        its size statistics allow (and shuffles otherwise). The links grow
        with the catalog and stay distributed.
        """
        dim = self.dims.filter(F.col("kind") == kind).select("tag_id", "description")
        return (self.links.filter(F.col("kind") == kind).select("appid", "tag_id")
                .join(dim, "tag_id").select("appid", "tag_id", "description"))

    def table(self, name: str) -> DataFrame:
        """One of the six core tables by its published name."""
        if name == "app_combined_details":
            return self.details
        if name == "player_metrics":
            return self.metrics
        if name in ("genres", "categories"):
            kind, col = ("genre", "genre_id") if name == "genres" else ("category", "category_id")
            return self.dims.filter(F.col("kind") == kind).select(F.col("tag_id").alias(col), "description")
        if name in ("app_genre", "app_category"):
            kind, col = ("genre", "genre_id") if name == "app_genre" else ("category", "category_id")
            return self.links.filter(F.col("kind") == kind).select("appid", F.col("tag_id").alias(col))
        raise KeyError(name)


def core_from_staging(staging) -> Core:
    """Build the core model from staging tables (a :class:`Staging`)."""
    details_raw = staging.app_details
    return Core(
        details=combine_details(details_raw, staging.app_reviews),
        metrics=core_player_metrics(staging.app_players, details_raw),
        dims=core_tag_dimensions(staging.genres, staging.categories),
        links=core_tag_links(staging.app_genres, staging.app_categories, details_raw,
                             staging.genres, staging.categories),
    )
