"""Reports and lifecycle curves over the core model.

Each function takes a :class:`~gamepulse.operators.core.Core` (or frames
built from one) and returns a DataFrame; composed, they form one logical
plan that Catalyst optimizes end to end. The views published for SQL
clients are these functions under the same names.

A *curve* is the mean of non-null ``avg_players`` and the number of
distinct apps (rows with null means included) per group and month since
release. Distinct counting is exact: it decides which points survive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gamepulse.functions.columns import (free_or_paid, months_since, price_bucket, safe_ratio,
                                         strip_ws)
from gamepulse.operators.core import Core
from gamepulse.schemas import DETAIL_COLUMNS

ALL_GAMES = "All Games"
# Month windows and support thresholds of the curves.
GENRE_MIN_GAMES = 10
OVERALL_MIN_GAMES = 25
FIRST_MONTH, LAST_MONTH = 1, 36


# ---------------------------------------------------------------- helpers

def curve(df: DataFrame, by: list[str], min_games: int, months: tuple[int, int] | None = None,
          msr: str = "months_since_release") -> DataFrame:
    """Mean players and distinct apps per group and month, kept above a support.

    ``months`` restricts the month range (inclusive); ``min_games`` is the
    least number of distinct apps a point needs.
    """
    if months is not None:
        df = df.filter(F.col(msr).between(*months))
    out = df.groupBy(*by, msr).agg(F.avg("avg_players").alias("avg_players"),
                                   F.count_distinct("appid").alias("games_sampled"))
    return out.filter(F.col("games_sampled") >= min_games)


def with_overall(series: DataFrame, overall: DataFrame) -> DataFrame:
    """A chart: the given series followed by the 'All Games' curve."""
    cols = ["series", "months_since_release", "avg_players"]
    return series.select(*cols).unionByName(
        overall.select(F.lit(ALL_GAMES).alias("series"), "months_since_release", "avg_players"))


# ---------------------------------------------------------------- A1-A3

def game_metrics(core: Core) -> DataFrame:
    """Each monthly fact with its app's name, price and review score."""
    d = core.details.select("appid", "name", "is_free", "price_usd", "review_score")
    return core.metrics.join(d, "appid").select(
        "appid", "name", "is_free", "price_usd", "review_score", "month", "avg_players",
        "peak_players", "percent_gain")


def top_average_players(core: Core) -> DataFrame:
    """Mean monthly players per game name, highest first, nulls first, no limit.

    Apps sharing a name merge into one row, weighted by their months.
    """
    return (game_metrics(core).groupBy("name").agg(F.avg("avg_players").alias("avg"))
            .orderBy(F.col("avg").desc_nulls_first(), F.col("name").asc_nulls_first()))


def monthly_platform_totals(core: Core) -> DataFrame:
    """Sum of mean players and active apps per month, in month order; facts are unique by app and month."""
    return (core.metrics.groupBy("month")
            .agg(F.sum("avg_players").alias("total_players"),
                 F.count("appid").alias("active_games"))
            .orderBy("month"))


# ---------------------------------------------------------------- lifecycle

def lifecycle_base(core: Core) -> DataFrame:
    """Facts of released apps with their month age and app attributes.

    Carries ``is_free``, ``price_usd`` and ``release_date`` so the price and
    model tags need no second join.
    """
    d = core.details.filter(F.col("release_date").isNotNull()).select(
        "appid", "release_date", "is_free", "price_usd")
    return core.metrics.join(d, "appid").select(
        "appid", months_since("month", "release_date").alias("months_since_release"),
        "avg_players", "is_free", "price_usd", "release_date")


def lifecycle(core: Core) -> DataFrame:
    """Every fact of a released app at its whole-month age since release."""
    return lifecycle_base(core).select("appid", "months_since_release", "avg_players")


def lifecycle_with_genre(core: Core) -> DataFrame:
    """Each lifecycle row once per genre of its app."""
    g = core.tags("genre").select("appid", F.col("description").alias("genre"))
    return lifecycle(core).join(g, "appid").select("appid", "genre", "months_since_release",
                                                   "avg_players")


def _first_years(df: DataFrame) -> DataFrame:
    return df.filter(F.col("months_since_release").between(FIRST_MONTH, LAST_MONTH))


def lifecycle_36m(core: Core) -> DataFrame:
    """Genre-tagged lifecycle rows of months 1 to 36."""
    return _first_years(lifecycle_with_genre(core))


def genre_lifecycle_curve(core: Core) -> DataFrame:
    """Curve per genre description, points with at least 10 apps."""
    return curve(lifecycle_36m(core), ["genre"], GENRE_MIN_GAMES)


def overall_lifecycle_curve(core: Core) -> DataFrame:
    """Curve over all released apps for months 1 to 36, at least 25 apps."""
    return curve(lifecycle(core), [], OVERALL_MIN_GAMES, (FIRST_MONTH, LAST_MONTH))


def lifecycle_chart(core: Core) -> DataFrame:
    """Genre curves followed by the 'All Games' curve: the flagship chart."""
    g = genre_lifecycle_curve(core).withColumnRenamed("genre", "series")
    return with_overall(g, overall_lifecycle_curve(core))


def lifecycle_with_price(core: Core) -> DataFrame:
    """Each lifecycle row with its app's price tier."""
    return lifecycle_base(core).select(
        "appid", price_bucket("is_free", "price_usd").alias("price_bucket"),
        "months_since_release", "avg_players")


def lifecycle_price_36m(core: Core) -> DataFrame:
    return _first_years(lifecycle_with_price(core))


def price_lifecycle_curve(core: Core) -> DataFrame:
    """Curve per price tier, points with at least 10 apps."""
    return (curve(lifecycle_price_36m(core), ["price_bucket"], GENRE_MIN_GAMES)
            .select(F.col("price_bucket").alias("series"), "months_since_release", "avg_players",
                    "games_sampled"))


def lifecycle_price_chart(core: Core) -> DataFrame:
    return with_overall(price_lifecycle_curve(core), overall_lifecycle_curve(core))


def lifecycle_with_model(core: Core) -> DataFrame:
    """Each lifecycle row tagged 'Free' or 'Paid'."""
    return lifecycle_base(core).select("appid", free_or_paid("is_free").alias("model"),
                                       "months_since_release", "avg_players")


def lifecycle_model_36m(core: Core) -> DataFrame:
    return _first_years(lifecycle_with_model(core))


def model_lifecycle_curve(core: Core) -> DataFrame:
    """Curve for free and for paid apps, points with at least 10 apps."""
    return (curve(lifecycle_model_36m(core), ["model"], GENRE_MIN_GAMES)
            .select(F.col("model").alias("series"), "months_since_release", "avg_players",
                    "games_sampled"))


def lifecycle_model_chart(core: Core) -> DataFrame:
    return with_overall(model_lifecycle_curve(core), overall_lifecycle_curve(core))


def retention_by_month(core: Core) -> DataFrame:
    """Overall curve for months 0 to 36 with more than 25 apps, in month order."""
    return (curve(lifecycle(core), [], OVERALL_MIN_GAMES + 1, (0, LAST_MONTH))
            .orderBy("months_since_release"))


# ---------------------------------------------------------------- profiles

def game_lifecycle(core: Core) -> DataFrame:
    """Per app: months tracked, mean, peak, sample deviation, first and last month."""
    return core.metrics.groupBy("appid").agg(
        F.count("*").alias("months_tracked"),
        F.avg("avg_players").alias("lifetime_avg_players"),
        F.max("peak_players").alias("lifetime_peak_players"),
        F.stddev_samp("avg_players").alias("player_volatility"),
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"))


PROFILE_COLUMNS = ["appid", "name", "is_free", "price", "review_ratio", "lifetime_avg_players",
                   "lifetime_peak_players", "player_volatility", "months_tracked"]


def game_profile(core: Core) -> DataFrame:
    """Attributes, positive review ratio and lifetime stats of apps with history."""
    d = core.details.select("appid", "name", "is_free", F.col("price_usd").alias("price"),
                            safe_ratio("total_positive", "total_reviews").alias("review_ratio"))
    return d.join(game_lifecycle(core), "appid").select(*PROFILE_COLUMNS)


def game_overview(core: Core) -> DataFrame:
    """Every app's details, its numbers of months, genres and categories, and its lifetime mean and peak players."""
    history = game_lifecycle(core).select("appid", F.col("months_tracked").alias("n_months"), "lifetime_avg_players", "lifetime_peak_players")
    tags = core.links.groupBy("appid").agg(F.count_if(F.col("kind") == "genre").alias("n_genres"), F.count_if(F.col("kind") == "category").alias("n_categories"))
    counts = [F.coalesce(n, F.lit(0)).alias(n) for n in ("n_months", "n_genres", "n_categories")]
    return (core.details.join(history, "appid", "left").join(tags, "appid", "left")
            .select(*DETAIL_COLUMNS, *counts, "lifetime_avg_players", "lifetime_peak_players"))


def genre_profile(core: Core) -> DataFrame:
    """Each profile once per genre of its app."""
    g = core.tags("genre").select("appid", F.col("tag_id").alias("genre_id"),
                                  F.col("description").alias("genre"))
    return game_profile(core).join(g, "appid").select(*PROFILE_COLUMNS, "genre_id", "genre")


def category_profile(core: Core) -> DataFrame:
    """Each profile once per store category of its app."""
    c = core.tags("category").select("appid", F.col("tag_id").alias("category_id"),
                                     F.col("description").alias("category"))
    return game_profile(core).join(c, "appid").select(*PROFILE_COLUMNS, "category_id", "category")


def pricing_profile(core: Core) -> DataFrame:
    """Profiles with price tier and players per dollar (null when price is null or 0)."""
    p = game_profile(core)
    return p.select(
        *PROFILE_COLUMNS,
        price_bucket("is_free", "price").alias("price_bucket"),
        safe_ratio("lifetime_avg_players", "price").alias("engagement_per_dollar"),
        safe_ratio("lifetime_peak_players", "price").alias("peak_per_dollar"))


def scatter_review_peak(core: Core) -> DataFrame:
    """Apps with both a review ratio and a lifetime peak."""
    return (game_profile(core)
            .filter(F.col("review_ratio").isNotNull() & F.col("lifetime_peak_players").isNotNull())
            .select("appid", "name", "review_ratio", "lifetime_peak_players"))


# ---------------------------------------------------------------- more reports

def category_lifecycle_curve(core: Core) -> DataFrame:
    """Curve per store category for months 1 to 36, at least 10 apps."""
    c = core.tags("category").select("appid", F.col("description").alias("category"))
    rows = _first_years(lifecycle(core)).join(c, "appid")
    return curve(rows, ["category"], GENRE_MIN_GAMES)


def genre_price_lifecycle_curve(core: Core) -> DataFrame:
    """Curve per genre and price tier together, at least 10 apps."""
    g = core.tags("genre").select("appid", F.col("description").alias("genre"))
    rows = _first_years(lifecycle_with_price(core)).join(g, "appid")
    return curve(rows, ["genre", "price_bucket"], GENRE_MIN_GAMES)


def release_cohort_curve(core: Core) -> DataFrame:
    """Curve per release year for months 1 to 36, at least 10 apps."""
    rows = _first_years(lifecycle_base(core)).withColumn("release_year",
                                                         F.year("release_date"))
    return curve(rows, ["release_year"], GENRE_MIN_GAMES)


def monthly_totals_by_genre(core: Core) -> DataFrame:
    """Sum of mean players and distinct active apps per genre and month."""
    g = core.tags("genre").select("appid", F.col("description").alias("genre"))
    return (core.metrics.join(g, "appid").groupBy("genre", "month")
            .agg(F.sum("avg_players").alias("total_players"),
                 F.count_distinct("appid").alias("active_games")))


def releases_by_year_genre(core: Core) -> DataFrame:
    """Released apps per year and genre, and how many of them are free."""
    g = core.tags("genre").select("appid", F.col("description").alias("genre"))
    d = core.details.filter(F.col("release_date").isNotNull()).select(
        "appid", F.year("release_date").alias("release_year"), "is_free")
    return (d.join(g, "appid").groupBy("release_year", "genre")
            .agg(F.count_distinct("appid").alias("n_games"),
                 F.count_distinct(F.when(F.col("is_free") == F.lit(True), F.col("appid")))
                 .alias("n_free")))


def top_k_per_group(df: DataFrame, group: str, order: list[Column], k: int,
                    salt_buckets: int = 64, salt_col: str = "appid") -> DataFrame:
    """The first ``k`` rows of each group by ``order``, numbered 1..k as ``rank``.

    Runs in two steps so a group holding a large share of the rows is not
    sorted in one task: each (group, salt) bucket keeps its own top ``k``,
    then the at most ``k * salt_buckets`` survivors per group are ranked.
    ``order`` must be a total order for the result to be unique.
    """
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(salt_col), F.lit(salt_buckets)))
    local = Window.partitionBy(group, "_salt").orderBy(*order)
    pre = salted.withColumn("_r", F.row_number().over(local)).filter(F.col("_r") <= k)
    final = Window.partitionBy(group).orderBy(*order)
    return (pre.withColumn("rank", F.row_number().over(final)).filter(F.col("rank") <= k)
            .drop("_salt", "_r"))


def top_games_by_genre(core: Core, k: int = 10) -> DataFrame:
    """The ``k`` apps with the highest lifetime mean players in each genre."""
    rows = genre_profile(core).filter(F.col("lifetime_avg_players").isNotNull())
    ranked = top_k_per_group(rows, "genre",
                             [F.col("lifetime_avg_players").desc(), F.col("appid").asc()], k)
    return ranked.select("genre", F.col("rank").cast("int"), "appid", "name",
                         "lifetime_avg_players")


def studio_names(field: str) -> Column:
    """Distinct non-empty stripped names of a ';'-joined studio field."""
    parts = F.transform(F.split(F.coalesce(F.col(field), F.lit("")), ";"), strip_ws)
    return F.array_distinct(F.filter(parts, lambda x: x != ""))


def studio_profile(core: Core) -> DataFrame:
    """Developers and publishers compared by their games' engagement and reviews."""
    d = core.details.select(
        "appid",
        F.array(F.struct(F.lit("developer").alias("role"), studio_names("developers").alias("names")),
                F.struct(F.lit("publisher").alias("role"), studio_names("publishers").alias("names")))
        .alias("roles"))
    studios = (d.select("appid", F.explode("roles").alias("r"))
               .select("appid", "r.role", F.explode("r.names").alias("studio")))
    prof = game_profile(core).select("appid", "lifetime_avg_players", "lifetime_peak_players",
                                     "review_ratio")
    return (studios.join(prof, "appid").groupBy("role", "studio")
            .agg(F.count_distinct("appid").alias("n_games"),
                 F.avg("lifetime_avg_players").alias("mean_lifetime_avg_players"),
                 F.max("lifetime_peak_players").alias("max_lifetime_peak_players"),
                 F.avg("review_ratio").alias("mean_review_ratio")))


def review_ratio_by_price_tier(core: Core) -> DataFrame:
    """Review ratio and engagement summarized per price tier."""
    return pricing_profile(core).groupBy("price_bucket").agg(
        F.count("*").alias("n_games"),
        F.count("review_ratio").alias("n_reviewed"),
        F.avg("review_ratio").alias("mean_review_ratio"),
        F.avg("lifetime_avg_players").alias("mean_lifetime_avg_players"),
        F.avg(F.col("lifetime_peak_players").cast("double")).alias("mean_lifetime_peak_players"))


def free_paid_summary(core: Core) -> DataFrame:
    """Free and paid apps compared on reviews, engagement and volatility."""
    return (game_profile(core).withColumn("model", free_or_paid("is_free")).groupBy("model")
            .agg(F.count("*").alias("n_games"),
                 F.avg("review_ratio").alias("mean_review_ratio"),
                 F.avg("lifetime_avg_players").alias("mean_lifetime_avg_players"),
                 F.avg("player_volatility").alias("mean_player_volatility"),
                 F.avg("months_tracked").alias("mean_months_tracked")))


def relative_to_first_month(points: DataFrame, series: str) -> DataFrame:
    """Each point over its series' mean players in month 1; series without such a value drop out."""
    base = (points.filter((F.col("months_since_release") == 1) & F.col("avg_players").isNotNull()
                          & (F.col("avg_players") != 0))
            .select(series, F.col("avg_players").alias("_base")))
    return points.join(base, series).select(
        series, "months_since_release", (F.col("avg_players") / F.col("_base")).alias("retention_index"))


def genre_retention_index(core: Core) -> DataFrame:
    """Each chart series relative to its month-1 mean players."""
    return relative_to_first_month(lifecycle_chart(core), "series")


def player_history_gaps(core: Core) -> DataFrame:
    """Months missing strictly inside each app's history, one row per month.

    Each fact is compared with the app's previous fact; the months between
    two consecutive facts are generated from that pair, so no app's whole
    calendar is materialized and no anti join is needed.
    """
    w = Window.partitionBy("appid").orderBy("month")
    prev = core.metrics.select("appid", "month", F.lag("month").over(w).alias("_prev"))
    gaps = prev.filter(F.add_months("_prev", 1) < F.col("month"))
    return gaps.select("appid", F.explode(F.sequence(F.add_months("_prev", 1),
                                                     F.add_months("month", -1),
                                                     F.expr("interval 1 month"))).alias("month"))


def gain_consistency_check(core: Core) -> DataFrame:
    """Scraped gain against the gain recomputed from consecutive monthly means."""
    w = Window.partitionBy("appid").orderBy("month")
    m = core.metrics.select("appid", "month", "gain", "avg_players",
                            F.lag("month").over(w).alias("_pm"),
                            F.lag("avg_players").over(w).alias("_pa"))
    m = m.filter((F.col("_pm") == F.add_months("month", -1)) & F.col("avg_players").isNotNull()
                 & F.col("_pa").isNotNull())
    computed = F.col("avg_players") - F.col("_pa")
    return m.select("appid", "month", "gain", computed.alias("computed_gain"),
                    (F.col("gain") - computed).alias("difference"))
