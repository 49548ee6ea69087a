"""Gap and gain checks on a small history built here."""

import datetime as dt

from gamepulse.operators.analytics import gain_consistency_check, player_history_gaps
from gamepulse.operators.core import Core
from gamepulse.schemas import PLAYER_METRICS

D = dt.date


def core_with(spark, rows):
    metrics = spark.createDataFrame(rows, PLAYER_METRICS)
    empty = spark.createDataFrame([], "appid bigint")
    return Core(details=empty, metrics=metrics, dims=empty, links=empty)


def test_gaps_inside_history_only(spark):
    rows = [(1, D(2020, 1, 1), 10.0, None, None, 20), (1, D(2020, 4, 1), 12.0, 2.0, 20.0, 25),
            (1, D(2020, 5, 1), None, None, None, None), (2, D(2021, 12, 1), 5.0, None, None, 9),
            (2, D(2022, 2, 1), 7.0, 1.0, 10.0, 9), (3, D(2019, 6, 1), 1.0, None, None, 1)]
    got = sorted(tuple(r) for r in player_history_gaps(core_with(spark, rows)).collect())
    assert got == [(1, D(2020, 2, 1)), (1, D(2020, 3, 1)), (2, D(2022, 1, 1))]


def test_gain_recomputed_for_consecutive_months(spark):
    rows = [(1, D(2020, 1, 1), 10.0, None, None, 20), (1, D(2020, 2, 1), 12.5, 2.0, 20.0, 25),
            (1, D(2020, 3, 1), None, 1.0, None, 25), (1, D(2020, 4, 1), 13.0, None, None, 25),
            (1, D(2020, 6, 1), 9.0, -4.0, None, 25)]
    got = [tuple(r) for r in gain_consistency_check(core_with(spark, rows)).collect()]
    assert got == [(1, D(2020, 2, 1), 2.0, 2.5, -0.5)]
