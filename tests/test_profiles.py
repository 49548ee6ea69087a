"""Profiles and reports on made-up games, each worked out again row by row."""

import datetime as dt
import math
from collections import defaultdict
from statistics import mean, median, stdev

import numpy as np
import pytest
from pyspark.sql import functions as F

from gamepulse.operators import analytics as A
from gamepulse.operators import peers
from gamepulse.operators import quality as Q
from gamepulse.operators.core import Core, combine_details
from gamepulse.schemas import APP_DETAILS, APP_REVIEWS

from helpers import made_up_core, rows_equal


@pytest.fixture(scope="module")
def core(spark):
    made = made_up_core(spark, range(90), 5)
    return Core(*(df.coalesce(1).persist() for df in (made.details, made.metrics, made.dims, made.links)))


class Games:
    """The same rows in Python."""

    def __init__(self, core):
        self.details = {r.appid: r for r in core.details.collect()}
        self.facts = defaultdict(list)
        for r in core.metrics.collect():
            self.facts[r.appid].append(r)
        names = {(r.kind, r.tag_id): r.description for r in core.dims.collect()}
        self.tags = [(r.kind, r.appid, r.tag_id, names[r.kind, r.tag_id]) for r in core.links.collect()]
        self.profiles = {a: self.profile(a) for a in self.facts}

    def profile(self, app):
        d, rows = self.details[app], self.facts[app]
        players = [r.avg_players for r in rows if r.avg_players is not None]
        ratio = d.total_positive / d.total_reviews if d.total_positive is not None and d.total_reviews else None
        return (app, d.name, d.is_free, d.price_usd, ratio, mean(players) if players else None, max((r.peak_players for r in rows if r.peak_players is not None), default=None),
                stdev(players) if len(players) > 1 else None, len(rows))

    def tier(self, app):
        d = self.details[app]
        return "Free" if d.is_free else next((t for bound, t in ((10, "Budget"), (30, "Mid-Tier"), (60, "Premium")) if d.price_usd is not None and d.price_usd < bound), "High-End")


@pytest.fixture(scope="module")
def games(core):
    return Games(core)


def check(df, want):
    same, why = rows_equal(df.collect(), want)
    assert want and same, why


def test_metrics_and_lifetimes(core, games):
    check(A.game_metrics(core), [(a, d.name, d.is_free, d.price_usd, d.review_score, r.month, r.avg_players, r.peak_players, r.percent_gain)
                                 for a, rows in games.facts.items() for d in [games.details[a]] for r in rows])
    check(A.game_lifecycle(core), [(a, p[8], p[5], p[6], p[7], min(r.month for r in games.facts[a]), max(r.month for r in games.facts[a])) for a, p in games.profiles.items()])
    by_name = defaultdict(list)
    for a, rows in games.facts.items():
        by_name[games.details[a].name] += [r.avg_players for r in rows if r.avg_players is not None]
    got = A.top_average_players(core).collect()
    check(A.top_average_players(core), [(n, mean(v) if v else None) for n, v in by_name.items()])
    assert [r.avg for r in got] == sorted((r.avg for r in got), key=lambda x: (x is not None, -(x or 0)))


def test_profiles(core, games):
    check(A.game_profile(core), list(games.profiles.values()))
    for kind, df in (("genre", A.genre_profile(core)), ("category", A.category_profile(core))):
        check(df, [(*games.profiles[a], i, name) for k, a, i, name in games.tags if k == kind])
    per_dollar = lambda x, price: x / float(price) if x is not None and price else None
    check(A.pricing_profile(core), [(*p, games.tier(a), per_dollar(p[5], p[3]), per_dollar(p[6], p[3])) for a, p in games.profiles.items()])
    check(A.scatter_review_peak(core), [(p[0], p[1], p[4], p[6]) for p in games.profiles.values() if p[4] is not None and p[6] is not None])


def test_summaries(core, games):
    def average(values):
        values = [float(v) for v in values if v is not None]
        return mean(values) if values else None

    tiers, models, genres, months = defaultdict(list), defaultdict(list), defaultdict(dict), defaultdict(dict)
    for a, p in games.profiles.items():
        tiers[games.tier(a)].append(p)
        models["Free" if p[2] else "Paid"].append(p)
    check(A.review_ratio_by_price_tier(core), [(t, len(ps), sum(p[4] is not None for p in ps), *(average(p[i] for p in ps) for i in (4, 5, 6))) for t, ps in tiers.items()])
    check(A.free_paid_summary(core), [(m, len(ps), *(average(p[i] for p in ps) for i in (4, 5, 7, 8))) for m, ps in models.items()])
    releases = defaultdict(set)
    for kind, a, i, name in games.tags:
        if kind == "genre":
            genres[name][a, i] = games.profiles[a]
            for r in games.facts[a]:
                months[name, r.month][a, i] = r.avg_players
            if games.details[a].release_date:
                releases[games.details[a].release_date.year, name].add(a)
    check(A.releases_by_year_genre(core), [(*k, len(apps), sum(bool(games.details[a].is_free) for a in apps)) for k, apps in releases.items()])
    check(A.monthly_totals_by_genre(core), [(*k, sum(x for x in v.values() if x is not None) if any(x is not None for x in v.values()) else None, len({a for a, _ in v}))
                                            for k, v in months.items()])
    only = Core(core.details, core.metrics, core.dims.where("tag_id != 2"), core.links)  # no description repeats
    best = {g: sorted((p for (a, i), p in ps.items() if i != 2 and p[5] is not None), key=lambda p: (-p[5], p[0]))[:10] for g, ps in genres.items()}
    check(A.top_games_by_genre(only), [(g, i + 1, p[0], p[1], p[5]) for g, ps in best.items() for i, p in enumerate(ps)])


def test_studios(spark, core, games):
    named = core.details.withColumn("developers", F.when(F.col("appid") < 9, " A;b;;A\t").when(F.col("appid") < 12, "b")).withColumn("publishers", F.when(F.col("appid") < 3, "b"))
    want = []
    for role, studio, apps in (("developer", "A", range(9)), ("developer", "b", range(12)), ("publisher", "b", range(3))):
        ps = [games.profiles[a] for a in apps]
        of = lambda i: [p[i] for p in ps if p[i] is not None]
        want.append((role, studio, len(ps), mean(of(5)), max(of(6)), mean(of(4))))
    check(A.studio_profile(Core(named, core.metrics, core.dims, core.links)), want)


def test_ranks_among_peers(core, games):
    groups, want = defaultdict(dict), []
    for kind, a, _, name in games.tags:
        if kind == "genre" and games.details[a].release_date:
            groups[name, games.tier(a), games.details[a].release_date.year][a] = games.profiles[a]
    for key, members in groups.items():
        middle = [p[5] for p in members.values() if p[5] is not None]
        for a, own in members.items():
            ranks = []
            for i in (6, 4):
                others = [p[i] for b, p in members.items() if b != a and p[i] is not None]
                ranks.append(None if own[i] is None or not others else (sum(x < own[i] for x in others) + sum(x == own[i] for x in others) / 2) / len(others))
            want.append((a, *key, len(members) - 1, *ranks, median(middle) if middle else None))
    check(peers.game_peer_rank(core), want)


def test_drivers_of_retention(spark, monkeypatch):
    """Made-up games whose players follow a known rule exactly, but for small noise."""
    monkeypatch.setattr(peers, "LEAST_GAMES", 3)
    core, rng = made_up_core(spark, range(60), 8), np.random.default_rng(1)
    details = core.details.withColumn("release_date", F.lit(dt.date(2020, 1, 1))).withColumn("total_positive", F.col("appid") % 10 + 1).withColumn("total_reviews", F.lit(20))
    names = {r.tag_id: r.description for r in core.dims.where("kind = 'genre'").collect()}
    genres = {(r.appid, names[r.tag_id]) for r in core.links.where("kind = 'genre'").collect()}
    tier = {r.appid: Games.tier(type("G", (), {"details": {r.appid: r}}), r.appid) for r in details.collect()}
    terms = [("genre", "Action"), ("genre", "Puzzle"), ("intercept", ""), *(("price_bucket", t) for t in sorted(set(tier.values()) - {"Budget"})), ("review_ratio", "")]
    x = np.array([[(a, n) in genres if f == "genre" else 1 if f == "intercept" else tier[a] == n if f == "price_bucket" else (a % 10 + 1) / 20 for f, n in terms] for a in range(60)], float)
    y = x @ np.arange(1, len(terms) + 1) / 5 + rng.normal(0, 0.1, 60)
    facts = [(a, month, float(v), None, None, 1) for a in range(60) for month, v in ((dt.date(2020, 2, 1), 99.0), (dt.date(2021, 1, 1), 100 * math.exp(y[a]) - 1))]
    got = peers.retention_drivers(Core(details, spark.createDataFrame(facts, core.metrics.schema), core.dims, core.links))
    b, (rest,), *_ = np.linalg.lstsq(x, y, rcond=None)
    errors = np.sqrt(rest / (60 - len(terms)) * np.diag(np.linalg.inv(x.T @ x)))
    check(got, [(*t, int(np.count_nonzero(x[:, i])), float(b[i]), float(errors[i])) for i, t in enumerate(terms)])
    same = details.withColumn("total_positive", F.lit(5))  # the ratio can't be told from the intercept
    unclear = peers.retention_drivers(Core(same, spark.createDataFrame(facts, core.metrics.schema), core.dims, core.links)).collect()
    assert len(unclear) == len(terms) and all(r.coefficient is None and r.std_error is None for r in unclear)
    assert peers.retention_drivers(Core(details, core.metrics.limit(0), core.dims, core.links)).count() == 0


def test_details_and_key_checks(spark):
    """Two rows of an app, the last one counting with its nulls; links without their app or tag."""
    details = spark.createDataFrame([(1, "old", "game", True, False, "2021", 100, 5, "x", "y"), (1, "new", "game", None, False, "Mar 5, 2021", 1299, None, "x;z", None), (2, "b", None, None, None, "soon", None, None, None, None)],
                                    APP_DETAILS).coalesce(1).withColumn("_seq", F.monotonically_increasing_id())
    reviews = spark.createDataFrame([(1, 20, 9, 5, 1, 6), (1, 20, None, 7, None, 8), (3, 1, 1, 1, 1, 1)], APP_REVIEWS).coalesce(1).withColumn("_seq", F.monotonically_increasing_id())
    combined = combine_details(details, reviews)
    check(combined, [(1, "new", None, False, dt.date(2021, 3, 5), 12.99, None, None, 7, None, 8, "x;z", None), (2, "b", *[None] * 11)])
    ids = spark.createDataFrame([(1,), (1,), (7,), (8,), (8,), (None,)], "appid long")
    assert Q.duplicate_detail_keys(details.drop("_seq")).collect()[0].appid == 1
    found = {r.constraint_name: r.violations for r in Q.foreign_key_check([("a", ids, "appid", combined, "appid"), ("b", combined, "appid", combined, "appid")]).collect()}
    assert found == {"a": 3, "b": 0}


def test_tags_and_counts(spark, workdir):
    """Repeated and unknown ids; the first description of a tag counts."""
    from gamepulse.operators.core import core_tag_dimensions, core_tag_links
    from gamepulse.sources.files import write_catalog_csv

    def stored(rows, column):
        return spark.createDataFrame(rows, f"{column} long, description string").coalesce(1).withColumn("_seq", F.monotonically_increasing_id())

    genres, categories = stored([(1, "Action"), (1, "action "), (2, "Puzzle")], "genre_id"), stored([(1, "Solo")], "category_id")
    check(core_tag_dimensions(genres, categories), [("genre", 1, "Action"), ("genre", 2, "Puzzle"), ("category", 1, "Solo")])
    apps = spark.createDataFrame([(1,), (1,), (2,)], "appid long")
    bridge = lambda column, rows: spark.createDataFrame(rows, f"appid long, {column} long")
    links = core_tag_links(bridge("genre_id", [(1, 1), (1, 1), (2, 9), (3, 1)]), bridge("category_id", [(2, 1)]), apps, genres, categories)
    check(links, [("genre", 1, 1), ("category", 2, 1)])
    players = spark.createDataFrame([(1, "2020-01"), (1, "2020-02"), (5, "2020-01"), (5, "2020-01"), (None, "2020-01")], "appid long, month string")
    check(Q.tracked_app_count(players), [(2,)])
    check(Q.orphan_player_apps(players, apps), [(5, 2)])
    check(Q.duplicate_player_keys(players), [(5, dt.date(2020, 1, 1), 2)])
    names = [(30, 'say "hi", ok'), (4, "a\nb"), (5, " c ")]
    write_catalog_csv(spark.createDataFrame(names, "appid long, name string"), f"{workdir}/list")
    read = spark.read.options(header=True, escape='"', multiLine=True).csv(f"{workdir}/list")
    assert sorted((int(r.appid), r.name) for r in read.collect()) == sorted(names)


def test_source_coverage_groups_ids_once(spark):
    """Repeated, null and unknown ids; no join, whose tasks would hold every source's ids side by side."""
    catalog, details, reviews, players = (spark.createDataFrame([(i,) for i in ids], "appid long") for ids in (
        [1, 2, 3, 4], [1, 1, 2, 9, None], [2, 8], [1, 3, 3, 9, 7, None]))
    found = Q.source_coverage(catalog, details, reviews, players)
    check(found, [(4, 3, 2, 4, 2, 1, 2, 2)])
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()
