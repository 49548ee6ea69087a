"""How games age: spikes at anniversaries, survival, recovery after launch, and studios' curves."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gamepulse.functions.columns import months_since, price_bucket
from gamepulse.operators import analytics as A
from gamepulse.operators.core import Core
from gamepulse.operators.stats import running_counts

ANNIVERSARIES = (12, 24, 36)


def _released(core: Core) -> DataFrame:
    """Released apps with their price tier."""
    return core.details.where("release_date is not null").select(
        "appid", "release_date", price_bucket("is_free", "price_usd").alias("price_bucket"))


def grouped_median(df: DataFrame, groups: list[str], value: str, out: str) -> DataFrame:
    """Exact median of the non-null values of each group; of an even number, the mean of the middle two.

    Values are counted and numbered in ranges, so no task sorts a whole group.
    """
    numbered = running_counts(df.where(F.col(value).isNotNull()), groups, value)
    sizes = numbered.groupBy(*groups).agg(F.max("upto").alias("_size"))
    low, high = F.floor((F.col("_size") + 1) / 2), F.floor(F.col("_size") / 2) + 1
    middle = numbered.join(sizes, groups).select(*groups, value, *[
        ((F.col("upto") - F.col("n") < place) & (place <= F.col("upto"))).alias(name)
        for name, place in (("_low", low), ("_high", high))])
    return middle.where("_low or _high").groupBy(*groups).agg(
        ((F.max(F.when(F.col("_low"), F.col(value))) + F.max(F.when(F.col("_high"), F.col(value)))) / 2).alias(out))


def anniversary_spikes(core: Core) -> DataFrame:
    """Players in anniversary months against the months around them, for each price tier.

    A game's spike is its mean players in the calendar month 12, 24 or 36 months after that of its
    release, divided by the mean of the months before and after; tiers need 10 games with a spike.
    """
    age = ((F.year("month") - F.year("release_date")) * 12 + F.month("month") - F.month("release_date")).cast("int")
    near = core.metrics.join(_released(core), "appid").withColumn("_age", age).withColumn(
        "anniversary", (F.round(F.col("_age") / 12) * 12).cast("int")).where(
        F.col("anniversary").isin(*ANNIVERSARIES) & (F.abs(F.col("_age") - F.col("anniversary")) <= 1))
    before, at, after = (F.max(F.when(F.col("_age") - F.col("anniversary") == step, F.col("avg_players"))) for step in (-1, 0, 1))
    around = (F.col("_before") + F.col("_after")) / 2
    spikes = (near.groupBy("appid", "price_bucket", "anniversary")
              .agg(before.alias("_before"), at.alias("_at"), after.alias("_after"))
              .where((around > 0) & F.col("_at").isNotNull())
              .select("price_bucket", "anniversary", (F.col("_at") / around).alias("spike")))
    groups = ["price_bucket", "anniversary"]
    means = spikes.groupBy(*groups).agg(F.count("*").alias("n_games"), F.avg("spike").alias("mean_spike"))
    return means.where(F.col("n_games") >= A.GENRE_MIN_GAMES).join(grouped_median(spikes, groups, "spike", "median_spike"), groups)


def game_survival_curve(core: Core) -> DataFrame:
    """Kaplan-Meier share of games still played by months since release, for each price tier.

    A game's lifetime is its age in its last month with a player row. It retired if that month is
    before the newest month of all games, else it still runs and only counts as at risk.
    """
    newest = core.metrics.agg(F.max("month")).scalar()
    lives = (core.metrics.groupBy("appid").agg(F.max("month").alias("_last")).join(_released(core), "appid")
             .withColumn("months_since_release", months_since("_last", "release_date"))
             .where("months_since_release >= 0").withColumn("_retired", (F.col("_last") < newest).cast("int")))
    ends = lives.groupBy("price_bucket", "months_since_release").agg(
        F.count("*").alias("_ended"), F.sum("_retired").alias("retired"))
    # One row for each tier and month from here on.
    ages = Window.partitionBy("price_bucket").orderBy("months_since_release")
    later = ages.rowsBetween(0, Window.unboundedFollowing)
    so_far = ages.rowsBetween(Window.unboundedPreceding, 0)
    return (ends.withColumn("at_risk", F.sum("_ended").over(later))
            .withColumn("survival", F.product(1 - F.col("retired") / F.col("at_risk")).over(so_far))
            .select("price_bucket", "months_since_release", "at_risk", "retired", "survival"))


def lifecycle_recovery(core: Core) -> DataFrame:
    """How far each charted series falls after its first month, and how near it comes to that level again."""
    charts = {"genre": A.lifecycle_chart, "price": A.lifecycle_price_chart, "model": A.lifecycle_model_chart}
    points = reduce(DataFrame.unionByName, [chart(core).withColumn("chart", F.lit(name)) for name, chart in charts.items()])
    month, players = F.col("months_since_release"), F.col("avg_players")
    # A series has at most 36 points.
    series = points.where(players.isNotNull()).groupBy("chart", "series").agg(
        F.max(F.when(month == A.FIRST_MONTH, players)).alias("launch_players"),
        F.min(F.struct(players.alias("players"), month.alias("month"))).alias("_low"),
        F.collect_list(F.struct((-players).alias("less"), month.alias("month"))).alias("_points"))
    best = F.array_min(F.filter("_points", lambda p: p["month"] >= F.col("_low.month")))
    return series.where("launch_players != 0").withColumn("_best", best).select(
        "chart", "series", "launch_players", F.col("_low.month").alias("low_month"),
        (F.col("_low.players") / F.col("launch_players")).alias("low_ratio"),
        F.col("_best.month").alias("recovery_month"),
        (-F.col("_best.less") / F.col("launch_players")).alias("recovery_ratio"))


def studio_lifecycle_curve(core: Core) -> DataFrame:
    """Curve for each publisher for months 1 to 36, at least 10 apps."""
    publishers = core.details.select("appid", F.explode(A.studio_names("publishers")).alias("publisher"))
    rows = A.lifecycle(core).join(publishers, "appid")
    return A.curve(rows, ["publisher"], A.GENRE_MIN_GAMES, (A.FIRST_MONTH, A.LAST_MONTH))


def category_retention_index(core: Core) -> DataFrame:
    """Each store category's curve relative to its month-1 mean players."""
    return A.relative_to_first_month(A.category_lifecycle_curve(core), "category")
