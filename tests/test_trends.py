"""Reports on how games age, on small cores whose results are worked out by hand."""

import datetime as dt
import math
import statistics

import pytest

from gamepulse.operators import analytics as A
from gamepulse.operators import trends as R
from gamepulse.operators.core import Core
from gamepulse.schemas import APP_COMBINED_DETAILS, PLAYER_METRICS, TAG_DIMENSION, TAG_LINK

RELEASED = dt.date(2020, 3, 15)


def month(age):
    """The calendar month ``age`` months after that of the release."""
    return dt.date(2020 + (2 + age) // 12, (2 + age) % 12 + 1, 1)


def make_core(spark, apps, facts, dims=(), links=()):
    """``apps`` are (appid, is_free, release_date, publishers), ``facts`` (appid, month, avg_players)."""
    details = [(a, f"game {a}", free, False, released, None, None, None, None, None, None, None, publishers)
               for a, free, released, publishers in apps]
    metrics = [(a, m, players, None, None, 10) for a, m, players in facts]
    return Core(spark.createDataFrame(details, APP_COMBINED_DETAILS), spark.createDataFrame(metrics, PLAYER_METRICS),
                spark.createDataFrame(list(dims), TAG_DIMENSION), spark.createDataFrame(list(links), TAG_LINK))


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_anniversary_spikes(spark):
    # Ten free games with spikes 1 to 10; an eleventh lacks the month after. Nine paid games are too few.
    apps = [(a, a < 20, RELEASED, None) for a in [*range(1, 12), *range(20, 29)]]
    facts = [(a, month(age), 4.0 * (a if age == 12 else 1)) for a, *_ in apps for age in (11, 12, 13) if (a, age) != (11, 13)]
    assert rows(R.anniversary_spikes(make_core(spark, apps, facts))) == [("Free", 12, 10, 5.5, 5.5)]


def test_survival(spark):
    # Last months: ages 2 and 5 retired, 5 and 9 still running in the newest month; the last came out too late.
    apps = [(1, True, RELEASED, None), (2, True, RELEASED, None), (3, True, dt.date(2020, 7, 1), None),
            (4, True, dt.date(2020, 3, 1), None), (5, True, dt.date(2022, 1, 1), None), (6, True, None, None)]
    facts = [(1, month(3), 1.0), (2, month(6), None), (3, month(9), 1.0), (4, month(9), 1.0), (5, month(9), 1.0), (6, month(9), 1.0)]
    assert rows(R.game_survival_curve(make_core(spark, apps, facts))) == [
        ("Free", 2, 4, 1, 0.75), ("Free", 5, 3, 1, 0.5), ("Free", 9, 1, 0, 0.5)]


@pytest.fixture(scope="module")
def ten_games(spark):
    """Ten free games of one publisher and genre: level 8 in month 1, then 2, none, 2 and 4; nine games reach month 6."""
    apps = [(a, True, dt.date(2020, 3, 1), " North ;South;North" if a < 10 else "North") for a in range(1, 11)]
    players = {1: 8.0, 2: 2.0, 3: None, 4: 2.0, 5: 4.0, 6: 9.0}
    facts = [(a, month(age), p) for a, *_ in apps for age, p in players.items() if age < 6 or a < 10]
    return make_core(spark, apps, facts, [("genre", 1, "Puzzle"), ("category", 7, "Solo")],
                     [(kind, a, tag) for a, *_ in apps for kind, tag in (("genre", 1), ("category", 7))])


def test_recovery_takes_the_earliest_of_ties(ten_games):
    assert rows(R.lifecycle_recovery(ten_games)) == [
        ("genre", "Puzzle", 8.0, 2, 0.25, 5, 0.5), ("model", "Free", 8.0, 2, 0.25, 5, 0.5), ("price", "Free", 8.0, 2, 0.25, 5, 0.5)]


def test_curves_need_ten_games(ten_games):
    points = [(1, 8.0), (2, 2.0), (3, None), (4, 2.0), (5, 4.0)]
    assert rows(R.studio_lifecycle_curve(ten_games)) == [("North", m, p, 10) for m, p in points]
    assert rows(A.genre_lifecycle_curve(ten_games)) == [("Puzzle", m, p, 10) for m, p in points]
    assert rows(A.lifecycle_chart(ten_games)) == [("Puzzle", m, p) for m, p in points]
    assert rows(A.price_lifecycle_curve(ten_games)) == rows(A.model_lifecycle_curve(ten_games)) == [("Free", m, p, 10) for m, p in points]
    assert rows(R.category_retention_index(ten_games)) == [("Solo", m, None if p is None else p / 8) for m, p in points]


@pytest.mark.parametrize("games, overall, retention", [(24, 0, 0), (25, 1, 0), (26, 1, 2)])
def test_overall_curve_and_retention_limits(spark, games, overall, retention):
    apps = [(a, None, RELEASED, None) for a in range(games)]
    # Two rows of one game fall into month 0: that of the release and the one after.
    core = make_core(spark, apps, [(a, month(age), float(age)) for a in range(games) for age in (0, 1, 2)])
    assert len(rows(A.overall_lifecycle_curve(core))) == overall
    assert rows(A.retention_by_month(core)) == [(0, 0.5, games), (1, 2.0, games)][:retention]
