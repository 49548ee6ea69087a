"""Ledger, resume and restart safety of the collection jobs."""

from pyspark.sql import functions as F
from pyspark.sql import types as T

from gamepulse.operators import extract as X
from gamepulse.plans import collect
from gamepulse.sources.staging import read_table
from gamepulse.sources.store import Workspace

REJECTS = T.StructType([T.StructField("appid", T.LongType()), T.StructField("fetch_seq", T.LongType()), T.StructField("error", T.StringType())])


def ids(df):
    return sorted(r.appid for r in df.select("appid").collect())


def test_pending_ids(spark, sf001):
    work = collect.catalog_ids(read_table(spark, sf001, "payloads"))
    ledger = read_table(spark, sf001, "fetch_ledger")
    done = {r.appid for r in ledger.filter("run_month = '2027-01' AND kind = 'details' AND appid IS NOT NULL")
            .collect()}
    want = sorted(r.appid for r in work.collect() if r.appid not in done)
    assert ids(collect.pending_ids(spark, sf001)) == want
    # A run without ledger rows leaves the whole list pending.
    assert ids(collect.pending_ids(spark, sf001, run_month="1999-01")) == ids(work)


def test_advance_ledger_is_idempotent(spark, sf001, workdir):
    ws = Workspace(spark, workdir)
    first = ids(collect.advance_ledger(spark, sf001, ws=ws))
    second = ids(collect.advance_ledger(spark, sf001, ws=ws))
    assert first == second
    outcomes = collect.fetch_outcomes(spark, sf001).filter("kind = 'details'")
    failed_only = (outcomes.groupBy("appid").agg(F.collect_set("status").alias("s"))
                   .filter(F.array_contains("s", "ok") == F.lit(False))
                   .filter(F.array_contains("s", "no_data") == F.lit(False)))
    base = read_table(spark, sf001, "fetch_ledger").filter("run_month = '2027-01' AND kind = 'details'")
    still_pending = failed_only.join(base, "appid", "left_anti")
    assert set(ids(still_pending)).isdisjoint(first)
    # Each id appended once.
    appended = ws.ledger(base.limit(0))
    assert appended.count() == appended.select("appid").distinct().count()


def test_ingest_rerun_gives_same_rows(spark, sf001, workdir):
    ws = Workspace(spark, workdir)
    a = sorted(tuple(r) for r in collect.players_ingest(spark, sf001, ws=ws).collect())
    b = sorted(tuple(r) for r in collect.players_ingest(spark, sf001, ws=ws).collect())
    assert a == b and len(a) > 0
    rejects = ws.read_run("rejects_players", REJECTS, "2027-01")
    assert rejects.count() > 0
    assert rejects.filter("error IS NULL").count() == 0


def test_resume_equals_advance(spark, sf001, workdir):
    state = collect.resume_collection_run(spark, sf001, ws=Workspace(spark, workdir))
    for kind in X.PER_APP_KINDS:
        done = set(ids(state.filter((F.col("kind") == kind) & (F.col("state") == "done"))))
        work = set(ids(collect.catalog_ids(read_table(spark, sf001, "payloads"))))
        led = set(ids(collect.advance_ledger(spark, sf001, kind=kind,
                                             ws=Workspace(spark, workdir + "-" + kind))))
        assert done == led & work


def test_collection_progress_adds_up(spark, sf001):
    for r in collect.collection_progress(spark, sf001).collect():
        assert r.n_ok + r.n_no_data + r.n_failed == r.n_apps


def test_outcome_errors(spark, sf001):
    out = collect.fetch_outcomes(spark, sf001)
    assert out.filter("status = 'failed' AND error IS NULL").count() == 0
    assert out.filter("status <> 'failed' AND error IS NOT NULL").count() == 0
