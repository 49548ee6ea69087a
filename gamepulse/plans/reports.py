"""Report jobs over the core model built from a folder of staging tables.

Each function takes a session and the folder holding the staging tables
(``<table>.parquet``) and returns a DataFrame. The core model is built
from staging on the fly; :mod:`gamepulse.plans.load` writes it as a
validated snapshot instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gamepulse.operators import analytics as A
from gamepulse.operators import backtest as B
from gamepulse.operators import peers as P
from gamepulse.operators import stats as S
from gamepulse.operators import trends as R
from gamepulse.operators.core import Core, core_from_staging
from gamepulse.session import new_work_dir
from gamepulse.sources.staging import load_staging


def core(spark: SparkSession, root: str) -> Core:
    return core_from_staging(load_staging(spark, root))


def _report(fn):
    def job(spark: SparkSession, root: str) -> DataFrame:
        return fn(core(spark, root))
    job.__name__ = fn.__name__
    job.__qualname__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


game_metrics = _report(A.game_metrics)
top_average_players = _report(A.top_average_players)
monthly_platform_totals = _report(A.monthly_platform_totals)
retention_by_month = _report(A.retention_by_month)
game_lifecycle = _report(A.game_lifecycle)
game_profile = _report(A.game_profile)
genre_profile = _report(A.genre_profile)
category_profile = _report(A.category_profile)
pricing_profile = _report(A.pricing_profile)
lifecycle = _report(A.lifecycle)
lifecycle_with_genre = _report(A.lifecycle_with_genre)
lifecycle_36m = _report(A.lifecycle_36m)
genre_lifecycle_curve = _report(A.genre_lifecycle_curve)
overall_lifecycle_curve = _report(A.overall_lifecycle_curve)
lifecycle_chart = _report(A.lifecycle_chart)
lifecycle_with_price = _report(A.lifecycle_with_price)
lifecycle_price_36m = _report(A.lifecycle_price_36m)
price_lifecycle_curve = _report(A.price_lifecycle_curve)
lifecycle_price_chart = _report(A.lifecycle_price_chart)
lifecycle_with_model = _report(A.lifecycle_with_model)
lifecycle_model_36m = _report(A.lifecycle_model_36m)
model_lifecycle_curve = _report(A.model_lifecycle_curve)
lifecycle_model_chart = _report(A.lifecycle_model_chart)
scatter_review_peak = _report(A.scatter_review_peak)
category_lifecycle_curve = _report(A.category_lifecycle_curve)
genre_price_lifecycle_curve = _report(A.genre_price_lifecycle_curve)
release_cohort_curve = _report(A.release_cohort_curve)
monthly_totals_by_genre = _report(A.monthly_totals_by_genre)
releases_by_year_genre = _report(A.releases_by_year_genre)
top_games_by_genre = _report(A.top_games_by_genre)
studio_profile = _report(A.studio_profile)
review_ratio_by_price_tier = _report(A.review_ratio_by_price_tier)
free_paid_summary = _report(A.free_paid_summary)
genre_retention_index = _report(A.genre_retention_index)
player_history_gaps = _report(A.player_history_gaps)
gain_consistency_check = _report(A.gain_consistency_check)
lifecycle_median_curve_approx = _report(S.lifecycle_median_curve_approx)
monthly_active_games_approx = _report(S.monthly_active_games_approx)
peak_review_regression = _report(S.peak_review_regression)
review_peak_correlation = _report(S.review_peak_correlation)
lifecycle_shape_clusters = _report(S.lifecycle_shape_clusters)
player_count_forecast = _report(S.player_count_forecast)
anniversary_spikes = _report(R.anniversary_spikes)
game_survival_curve = _report(R.game_survival_curve)
lifecycle_recovery = _report(R.lifecycle_recovery)
studio_lifecycle_curve = _report(R.studio_lifecycle_curve)
category_retention_index = _report(R.category_retention_index)
game_peer_rank = _report(P.game_peer_rank)
retention_drivers = _report(P.retention_drivers)


def core_app_details(spark: SparkSession, root: str) -> DataFrame:
    """One cleaned details row per app with parsed date, dollar price and reviews."""
    return core(spark, root).details


def core_player_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The fact table: latest load per app and month, orphans dropped."""
    return core(spark, root).metrics


def core_tag_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """Genre and category dimensions with one description per id."""
    return core(spark, root).dims


def core_tag_links(spark: SparkSession, root: str) -> DataFrame:
    """Distinct app-tag links that satisfy both foreign keys."""
    return core(spark, root).links


def forecast_backtest(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The error of past forecasts by price tier and horizon; every forecast is kept in a new folder."""
    folder = folder or new_work_dir(spark, "forecast_backtest")
    B.past_forecasts(core(spark, root)).write.parquet(folder)
    return B.forecast_errors(spark.read.parquet(folder))
