"""Core snapshots: published only when keys hold, deletes cascade or are refused."""

import pytest
from pyspark.sql import functions as F

from gamepulse.operators import core as core_tables
from gamepulse.operators.core import Core, core_from_staging
from gamepulse.plans import load
from gamepulse.sources.staging import load_staging
from gamepulse.sources.store import Workspace


def test_core_load_counts_and_publish(spark, sf001, workdir):
    ws = Workspace(spark, workdir)
    counts = {r.table_name: r.n_rows for r in load.core_load(spark, sf001, ws=ws).collect()}
    core = core_from_staging(load_staging(spark, sf001))
    assert counts["app_combined_details"] == core.details.count()
    assert counts["player_metrics"] == core.metrics.count()
    assert ws.current_snapshot() is not None
    stored = load.read_core(spark, ws.current_snapshot())
    assert load.validate(stored) == []
    assert spark.table("core.player_metrics").count() == counts["player_metrics"]


def test_rerun_gives_same_snapshot(spark, sf001, workdir):
    ws = Workspace(spark, workdir)
    load.core_load(spark, sf001, ws=ws)
    first = load.read_core(spark, ws.current_snapshot())
    load.core_load(spark, sf001, ws=ws)
    second = load.read_core(spark, ws.current_snapshot())
    for name in ("details", "metrics", "dims", "links"):
        a, b = getattr(first, name), getattr(second, name)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_violation_blocks_publishing(spark, sf001, workdir):
    ws = Workspace(spark, workdir)
    core = core_from_staging(load_staging(spark, sf001))
    broken = Core(core.details.unionByName(core.details.limit(1)), core.metrics, core.dims, core.links)
    with pytest.raises(load.CoreValidationError):
        load.commit_snapshot(ws, broken)
    assert ws.current_snapshot() is None


def test_delete_cascade_leaves_no_orphans(spark, sf001, workdir):
    ws = Workspace(spark, workdir)
    core = core_from_staging(load_staging(spark, sf001))
    victims = [r.appid for r in core.metrics.select("appid").distinct().limit(5).collect()]
    out = {r.table_name: (r.n_before, r.n_after)
           for r in load.delete_apps_cascade(spark, sf001, appids=victims, ws=ws).collect()}
    after = load.read_core(spark, ws.current_snapshot())
    assert load.validate(after) == []
    assert after.details.filter(F.col("appid").isin(victims)).count() == 0
    assert out["player_metrics"][1] == core.metrics.filter(~F.col("appid").isin(victims)).count()
    assert out["app_combined_details"] == (core.details.count(), core.details.count() - 5)


def test_delete_tags_restrict(spark, sf001, workdir):
    ws = Workspace(spark, workdir)
    load.core_load(spark, sf001, ws=ws)
    before = ws.current_snapshot()
    rows = load.delete_tags_restrict(spark, sf001, "genre", [3, 999999], ws=ws).collect()
    assert ws.current_snapshot() == before
    assert {r.tag_id: (r.linked_apps > 0, r.deleted) for r in rows} == {3: (True, False), 999999: (False, False)}
    rows = load.delete_tags_restrict(spark, sf001, "genre", [999999], ws=Workspace(spark, workdir + "-b")).collect()
    assert [(r.tag_id, r.linked_apps, r.deleted) for r in rows] == [(999999, 0, True)]


def test_cluster_keeps_rows(spark, sf001, workdir):
    out = load.cluster_core_tables(spark, sf001, ws=Workspace(spark, workdir))
    core = core_from_staging(load_staging(spark, sf001))
    assert out.exceptAll(core.metrics).count() == 0 and core.metrics.exceptAll(out).count() == 0


def test_tasks_follow_the_number_of_facts(spark, monkeypatch):
    monkeypatch.setattr(core_tables, "ROWS_A_TASK", 10)
    rows = spark.range(95).selectExpr("id AS appid", "'2020-01' AS month", "id AS load_seq", "1.0D AS avg_players", "0.0D AS gain", "0.0D AS percent_gain", "1 AS peak_players")
    facts = core_tables.load_player_metrics(rows)
    assert facts.rdd.getNumPartitions() == 10
    assert facts.count() == 95
