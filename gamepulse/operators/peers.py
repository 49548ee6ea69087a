"""Games against their peers, and what goes with the players they keep."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamepulse.operators import analytics as A
from gamepulse.operators.core import Core
from gamepulse.operators.stats import running_counts
from gamepulse.operators.trends import grouped_median

#: The tier that the others are compared with, and how many apps must have a genre, and lack it, to give it a term.
BASE_TIER, LEAST_GAMES = "Budget", 10


def _genres(core: Core) -> DataFrame:
    """Each app with each of its different genre descriptions."""
    return core.tags("genre").select("appid", F.col("description").alias("genre")).distinct()


def game_peer_rank(core: Core) -> DataFrame:
    """Each game's place among games of the same genre, price tier and release year.

    `peak_rank` and `review_rank` are the share of the peers with a smaller lifetime peak or review ratio,
    plus half the share with an equal one; null without an own value or a peer's. `median_players` is the
    median of lifetime mean players of the game and its peers.
    """
    groups = ["genre", "price_bucket", "release_year"]
    years = core.details.where("release_date is not null").select("appid", F.year("release_date").alias("release_year"))
    rows = (A.pricing_profile(core).join(years, "appid").join(_genres(core), "appid")
            .select("appid", *groups, "lifetime_peak_players", "review_ratio", "lifetime_avg_players"))
    sizes = (rows.groupBy(*groups).agg(F.count("*").alias("_size"), F.count("lifetime_peak_players").alias("_peaks"), F.count("review_ratio").alias("_reviews"))
             .join(grouped_median(rows, groups, "lifetime_avg_players", "median_players"), groups, "left"))
    out = rows.join(sizes, groups)
    for value, total, rank in (("lifetime_peak_players", "_peaks", "peak_rank"), ("review_ratio", "_reviews", "review_rank")):
        counts = running_counts(rows.where(F.col(value).isNotNull()), groups, value)
        smaller = F.col("upto") - F.col("n") + (F.col("n") - 1) / 2
        out = (out.join(counts, [*groups, value], "left")
               .withColumn(rank, F.when(F.col(total) > 1, smaller / (F.col(total) - 1))).drop("n", "upto"))
    return out.select("appid", *groups, (F.col("_size") - 1).alias("n_peers"), "peak_rank", "review_rank", "median_players")


def least_squares(rows: DataFrame) -> tuple[list[tuple[str, str]], np.ndarray, np.ndarray | None, np.ndarray | None]:
    """Fit y on the terms of each row: the terms, how many rows have each, coefficients and standard errors.

    `rows` have y and `terms`, an array of (factor, name, value) without zeros. Spark sums up the products of
    terms, so the fit is solved from a table with a row for each pair of terms. Coefficients are None if the fit
    isn't unique, standard errors also if there are no more rows than terms.
    """
    every = F.concat("terms", F.array(F.struct(F.lit("").alias("factor"), F.lit("y").alias("name"), F.col("y").alias("value"))))
    pairs = rows.select(every.alias("b"), F.explode(every).alias("a")).select("a", F.explode("b").alias("b"))
    sums = (pairs.groupBy("a.factor", "a.name", F.col("b.factor").alias("other_factor"), F.col("b.name").alias("other"))
            .agg(F.sum(F.col("a.value") * F.col("b.value")).alias("total"), F.count("*").alias("n")).collect())
    found = {((r.factor, r.name), (r.other_factor, r.other)): (r.total, r.n) for r in sums}
    y = ("", "y")
    terms = sorted({a for a, _ in found} - {y})
    if not terms:
        return [], np.zeros(0, int), None, None
    gram = np.array([[found.get((a, b), (0.0, 0))[0] for b in terms] for a in terms])
    counts = np.array([found[a, a][1] for a in terms])
    scale = np.sqrt(np.diag(gram))
    if np.linalg.matrix_rank(gram / np.outer(scale, scale), tol=1e-9) < len(terms):
        return terms, counts, None, None
    inverse = np.linalg.inv(gram / np.outer(scale, scale)) / np.outer(scale, scale)
    products = np.array([found.get((a, y), (0.0, 0))[0] for a in terms])
    coefficients = inverse @ products
    total, n = found[y, y]
    free = n - len(terms)
    variance = max(0.0, total - coefficients @ products) / free if free > 0 else None
    return terms, counts, coefficients, None if variance is None else np.sqrt(variance * np.diag(inverse))


def retention_drivers(core: Core) -> DataFrame:
    """How price, genres and reviews each go with the share of players a game keeps over its first year.

    A least-squares fit over games with a review ratio and players one and twelve months after release; every
    term holds the others equal. One row per term: factor, name, n_games, coefficient and std_error.
    """
    at = lambda age: F.max(F.when(F.col("months_since_release") == age, F.col("avg_players")))
    kept = (A.lifecycle(core).where("months_since_release in (1, 12) and avg_players >= 0").groupBy("appid").agg(at(1).alias("first"), at(12).alias("later"))
            .select("appid", F.log((F.col("later") + 1) / (F.col("first") + 1)).alias("y")).where("y is not null"))
    games = A.pricing_profile(core).where("review_ratio is not null").select("appid", "review_ratio", "price_bucket").join(kept, "appid").checkpoint()
    total = games.count()
    genres = games.join(_genres(core), "appid").select("appid", "genre")
    common = genres.groupBy("genre").count().where(F.col("count").between(LEAST_GAMES, total - LEAST_GAMES)).select("genre")
    own = genres.join(common, "genre").groupBy("appid").agg(F.collect_list("genre").alias("genres"))

    def term(factor: str, name, value):
        return F.struct(F.lit(factor).alias("factor"), name.alias("name"), value.cast("double").alias("value"))

    one, none = F.lit(1), F.lit("")
    terms = F.concat(F.array(term("intercept", none, one), term("review_ratio", none, F.col("review_ratio"))),
                     F.when(F.col("price_bucket") != BASE_TIER, F.array(term("price_bucket", F.col("price_bucket"), one))).otherwise(F.array()),
                     F.transform(F.coalesce("genres", F.array().cast("array<string>")), lambda g: term("genre", g, one)))
    found, counts, coefficients, errors = least_squares(games.join(own, "appid", "left").select("y", terms.alias("terms")))
    rows = [(factor, name, int(counts[i]), None if coefficients is None else float(coefficients[i]), None if errors is None else float(errors[i]))
            for i, (factor, name) in enumerate(found)]
    return core.details.sparkSession.createDataFrame(rows, "factor string, name string, n_games long, coefficient double, std_error double")
