"""The 21 analytics views as stored SQL, for reporting clients in any session of the catalog.

They build on each other and on the core layer, whose names always show the latest snapshot. So they are
stored once, and a new snapshot changes all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gamepulse.functions.columns import FREE_TIER, PRICE_TIERS, TOP_TIER
from gamepulse.operators.analytics import ALL_GAMES, FIRST_MONTH, GENRE_MIN_GAMES, LAST_MONTH, OVERALL_MIN_GAMES
from gamepulse.operators.quality import row_counts
from gamepulse.plans import collect
from gamepulse.plans.load import load_core, workspace
from gamepulse.plans.runs import FULL_RUN, merge_answers
from gamepulse.sources.staging import load_staging
from gamepulse.sources.store import Workspace

PROFILE = ("p.appid, p.name, p.is_free, p.price, p.review_ratio, p.lifetime_avg_players, p.lifetime_peak_players, "
           "p.player_volatility, p.months_tracked")


def _tier(price: str) -> str:
    below = " ".join(f"WHEN {price} < {bound} THEN '{label}'" for bound, label in PRICE_TIERS)
    return f"CASE WHEN is_free THEN '{FREE_TIER}' {below} ELSE '{TOP_TIER}' END"


def _tagged(column: str, value: str) -> str:
    return f"""
        SELECT l.appid, {value} AS {column}, l.months_since_release, l.avg_players
        FROM analytics.lifecycle l JOIN core.app_combined_details d ON l.appid = d.appid"""


def _first_years(view: str) -> str:
    return f"SELECT * FROM analytics.{view} WHERE months_since_release BETWEEN {FIRST_MONTH} AND {LAST_MONTH}"


def _curve(view: str, column: str, name: str) -> str:
    return f"""
        SELECT {column} AS {name}, months_since_release, avg(avg_players) AS avg_players, count(DISTINCT appid) AS games_sampled
        FROM analytics.{view} GROUP BY {column}, months_since_release HAVING count(DISTINCT appid) >= {GENRE_MIN_GAMES}"""


def _chart(view: str, column: str) -> str:
    return f"""
        SELECT {column} AS series, months_since_release, avg_players FROM analytics.{view}
        UNION ALL SELECT '{ALL_GAMES}', months_since_release, avg_players FROM analytics.overall_lifecycle_curve"""


#: Every view's query, those that it reads first.
QUERIES = {
    "game_metrics": """
        SELECT m.appid, d.name, d.is_free, d.price_usd, d.review_score, m.month, m.avg_players, m.peak_players, m.percent_gain
        FROM core.player_metrics m JOIN core.app_combined_details d ON m.appid = d.appid""",
    "game_lifecycle": """
        SELECT appid, count(*) AS months_tracked, avg(avg_players) AS lifetime_avg_players, max(peak_players) AS lifetime_peak_players,
               stddev_samp(avg_players) AS player_volatility, min(month) AS first_month, max(month) AS last_month
        FROM core.player_metrics GROUP BY appid""",
    "game_profile": """
        SELECT d.appid, d.name, d.is_free, d.price_usd AS price, try_divide(CAST(d.total_positive AS DOUBLE), d.total_reviews) AS review_ratio,
               l.lifetime_avg_players, l.lifetime_peak_players, l.player_volatility, l.months_tracked
        FROM core.app_combined_details d JOIN analytics.game_lifecycle l ON d.appid = l.appid""",
    "genre_profile": f"""
        SELECT {PROFILE}, g.genre_id, g.description AS genre
        FROM analytics.game_profile p JOIN core.app_genre a ON p.appid = a.appid JOIN core.genres g ON a.genre_id = g.genre_id""",
    "category_profile": f"""
        SELECT {PROFILE}, c.category_id, c.description AS category
        FROM analytics.game_profile p JOIN core.app_category a ON p.appid = a.appid JOIN core.categories c ON a.category_id = c.category_id""",
    "pricing_profile": f"""
        SELECT {PROFILE}, {_tier('price')} AS price_bucket, try_divide(lifetime_avg_players, CAST(price AS DOUBLE)) AS engagement_per_dollar,
               try_divide(CAST(lifetime_peak_players AS DOUBLE), CAST(price AS DOUBLE)) AS peak_per_dollar
        FROM analytics.game_profile p""",
    # Whole months between two dates, counted down where the month lies before the release.
    "lifecycle": """
        WITH dated AS (
            SELECT m.appid, m.avg_players, m.month, d.release_date AS released,
                   12 * (year(m.month) - year(d.release_date)) + month(m.month) - month(d.release_date) AS months
            FROM core.player_metrics m JOIN core.app_combined_details d ON m.appid = d.appid WHERE d.release_date IS NOT NULL)
        SELECT appid, avg_players, CAST(CASE WHEN month >= released THEN months - if(add_months(released, months) > month, 1, 0)
                                             ELSE months + if(add_months(month, -months) > released, 1, 0) END AS INT) AS months_since_release
        FROM dated""",
    "lifecycle_with_genre": """
        SELECT l.appid, g.description AS genre, l.months_since_release, l.avg_players
        FROM analytics.lifecycle l JOIN core.app_genre a ON l.appid = a.appid JOIN core.genres g ON a.genre_id = g.genre_id""",
    "lifecycle_36m": _first_years("lifecycle_with_genre"),
    "genre_lifecycle_curve": _curve("lifecycle_36m", "genre", "genre"),
    "overall_lifecycle_curve": f"""
        SELECT months_since_release, avg(avg_players) AS avg_players, count(DISTINCT appid) AS games_sampled FROM analytics.lifecycle
        WHERE months_since_release BETWEEN {FIRST_MONTH} AND {LAST_MONTH}
        GROUP BY months_since_release HAVING count(DISTINCT appid) >= {OVERALL_MIN_GAMES}""",
    "lifecycle_chart": _chart("genre_lifecycle_curve", "genre"),
    "lifecycle_with_price": _tagged("price_bucket", _tier("price_usd")),
    "lifecycle_price_36m": _first_years("lifecycle_with_price"),
    "price_lifecycle_curve": _curve("lifecycle_price_36m", "price_bucket", "series"),
    "lifecycle_price_chart": _chart("price_lifecycle_curve", "series"),
    "lifecycle_with_model": _tagged("model", "if(d.is_free, 'Free', 'Paid')"),
    "lifecycle_model_36m": _first_years("lifecycle_with_model"),
    "model_lifecycle_curve": _curve("lifecycle_model_36m", "model", "series"),
    "lifecycle_model_chart": _chart("model_lifecycle_curve", "series"),
    "scatter_review_peak": """
        SELECT appid, name, review_ratio, lifetime_peak_players FROM analytics.game_profile
        WHERE review_ratio IS NOT NULL AND lifetime_peak_players IS NOT NULL""",
}


def store_views(spark: SparkSession) -> None:
    """Store every view in the analytics database; storing them again changes nothing."""
    for name, query in QUERIES.items():
        spark.sql(f"CREATE OR REPLACE VIEW analytics.{name} AS {query}")


def _counts(session: SparkSession) -> list[tuple[str, int]]:
    counts = row_counts({name: session.table(f"analytics.{name}") for name in QUERIES})
    return [tuple(r) for r in counts.select("table_name", "n_rows").collect()]


def stored_views(spark: SparkSession, root: str, run_month: str = collect.DEFAULT_RUN, ws: Workspace | None = None) -> DataFrame:
    """Load core and store the views, then merge a finished run; each view's rows before and after, as another session counts them."""
    ws = ws or workspace(spark, "stored_views")
    staging = load_staging(spark, root, FULL_RUN)
    load_core(ws, staging, root)
    store_views(spark)
    reader = spark.newSession()
    before = spark.createDataFrame(_counts(reader), "view_name string, n_rows long")
    merge_answers(ws, staging, run_month)
    return before.join(spark.createDataFrame(_counts(reader), "view_name string, n_rows_merged long"), "view_name")
