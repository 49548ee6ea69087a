"""Schemas of the staging, payload and core tables, and their keys."""

from __future__ import annotations

from pyspark.sql import types as T

_L = T.LongType()
_I = T.IntegerType()
_D = T.DoubleType()
_S = T.StringType()
_B = T.BooleanType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


APP_DETAILS = _struct(
    ("appid", _L), ("name", _S), ("type", _S), ("is_free", _B), ("coming_soon", _B),
    ("release_date", _S), ("price", _I), ("recommendations", _I),
    ("developers", _S), ("publishers", _S),
)
APP_GENRES = _struct(("appid", _L), ("genre_id", _L))
APP_CATEGORIES = _struct(("appid", _L), ("category_id", _L))
GENRES = _struct(("genre_id", _L), ("description", _S))
CATEGORIES = _struct(("category_id", _L), ("description", _S))
APP_REVIEWS = _struct(
    ("appid", _L), ("num_reviews", _I), ("review_score", _I), ("total_positive", _I),
    ("total_negative", _I), ("total_reviews", _I),
)
APP_PLAYERS = _struct(
    ("appid", _L), ("month", _S), ("avg_players", _D), ("gain", _D), ("percent_gain", _D),
    ("peak_players", _I), ("load_seq", _L),
)
PAYLOADS = _struct(
    ("run_month", _S), ("kind", _S), ("appid", _L), ("fetch_seq", _L),
    ("fetched_on", T.DateType()), ("http_status", _I), ("body", _S),
)
FETCH_LEDGER = _struct(("run_month", _S), ("kind", _S), ("appid", _L))

STAGING = {
    "app_details": APP_DETAILS,
    "app_genres": APP_GENRES,
    "app_categories": APP_CATEGORIES,
    "genres": GENRES,
    "categories": CATEGORIES,
    "app_reviews": APP_REVIEWS,
    "app_players": APP_PLAYERS,
    "payloads": PAYLOADS,
    "fetch_ledger": FETCH_LEDGER,
}

# Core tables (one snapshot holds all six).
APP_COMBINED_DETAILS = _struct(
    ("appid", _L), ("name", _S), ("is_free", _B), ("coming_soon", _B),
    ("release_date", T.DateType()), ("price_usd", T.DecimalType(10, 2)),
    ("recommendations", _I), ("review_score", _I), ("total_positive", _I),
    ("total_negative", _I), ("total_reviews", _I), ("developers", _S), ("publishers", _S),
)
PLAYER_METRICS = _struct(
    ("appid", _L), ("month", T.DateType()), ("avg_players", _D), ("gain", _D),
    ("percent_gain", _D), ("peak_players", _I),
)
TAG_DIMENSION = _struct(("kind", _S), ("tag_id", _L), ("description", _S))
TAG_LINK = _struct(("kind", _S), ("appid", _L), ("tag_id", _L))

DETAIL_COLUMNS = [f.name for f in APP_COMBINED_DETAILS.fields]
METRIC_COLUMNS = [f.name for f in PLAYER_METRICS.fields]

# The six core tables, their primary keys, and how each is cut from the
# two tag tables.
CORE_TABLES = ("app_combined_details", "genres", "categories", "app_genre", "app_category",
               "player_metrics")
PRIMARY_KEYS = {
    "app_combined_details": ("appid",),
    "genres": ("genre_id",),
    "categories": ("category_id",),
    "app_genre": ("appid", "genre_id"),
    "app_category": ("appid", "category_id"),
    "player_metrics": ("appid", "month"),
}
TAG_KINDS = {"genre": ("genres", "app_genre", "genre_id"),
             "category": ("categories", "app_category", "category_id")}
