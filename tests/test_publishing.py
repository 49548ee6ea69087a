"""Publishing by several jobs, runs merged in another order, stored views and charts kept current, on made-up games."""

import re

import pytest

from gamepulse.operators import analytics as A
from gamepulse.operators.core import Core
from gamepulse.plans import load, views
from gamepulse.schemas import  CORE_TABLES
from gamepulse.sources.store import SnapshotConflict, Workspace

from helpers import made_up_core, rows_equal


@pytest.fixture(scope="module")
def core(spark):
    made = made_up_core(spark, range(120), 1)
    return Core(*(df.coalesce(1).persist() for df in (made.details, made.metrics, made.dims, made.links)))


def test_of_two_jobs_the_second_starts_again(spark, core, workdir):
    ws = Workspace(spark, workdir)
    load.commit_snapshot(ws, core)
    base = ws.snapshot()
    with pytest.raises(SnapshotConflict):
        ws.publish(base.tables, base)
        ws.publish(base.tables, base)
    calls = []

    def change(now, snapshot):
        if not calls:  # another job deletes app 1 meanwhile
            load.update_core(ws, None, lambda c, _: (load.delete_apps(c, spark.createDataFrame([(1,)], "appid long")), CORE_TABLES))
        calls.append(snapshot.version)
        return load.delete_apps(now, spark.createDataFrame([(2,)], "appid long")), CORE_TABLES

    left = {r.appid for r in load.update_core(ws, None, change).details.collect()}
    assert left == set(range(120)) - {1, 2} and calls == [2, 3]


def test_stored_views_answer_in_other_sessions(spark, core, workdir):
    ws = Workspace(spark, workdir)
    load.create_layers(spark, ws)
    load.commit_snapshot(ws, core)
    views.store_views(spark)
    views.store_views(spark)
    reader = spark.newSession()
    assert set(views.QUERIES) == set(load.VIEWS)
    for smaller in (None, load.delete_apps(core, core.details.where("appid % 4 = 0"))):
        now = core if smaller is None else load.commit_snapshot(ws, smaller)
        for name in views.QUERIES:
            want, stored = getattr(A, name)(now), reader.table(f"analytics.{name}")
            same, why = rows_equal(stored.select(*want.columns).collect(), want.collect())
            assert same, (name, why)
