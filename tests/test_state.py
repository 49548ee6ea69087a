"""Stored state: changes build on each other, refusals and failures change nothing, reruns are safe."""

import os

import pytest
from pyspark.sql import functions as F

from gamepulse.operators import extract as X
from gamepulse.operators.core import load_player_metrics
from gamepulse.plans import collect
from gamepulse.sources.staging import STAGING, load_staging, read_table
from gamepulse.sources.store import Workspace

from helpers import rows_equal

RUN = "2027-01"


def test_an_empty_rerun_replaces_the_rows(spark, sf001, workdir):
    ws, staging = Workspace(spark, workdir), load_staging(spark, sf001)
    for kind, (name, schema) in collect.RUN_OUTPUTS.items():
        parsed = collect.run_answers(staging.payloads, RUN, kind)
        collect.write_answers(ws, staging, parsed, RUN, kind)
        assert ws.read_run(name, schema, RUN).count() > 0
        collect.write_answers(ws, staging, parsed.limit(0), RUN, kind)
        assert ws.read_run(name, schema, RUN).count() == 0


def test_resumed_run_keeps_all_rows(spark, sf001, workdir):
    """Answers land in two parts, with a resume after each."""
    root = f"{workdir}/tables"
    payloads = read_table(spark, sf001, "payloads")
    for part in (0, 1):
        mine = payloads if part else payloads.where("kind = 'catalog' or appid % 2 = 0")
        source = f"{root}{part}"
        mine.write.parquet(f"{source}/payloads.parquet")
        for table in set(STAGING) - {"payloads"}:
            os.symlink(f"{sf001}/{table}.parquet", f"{source}/{table}.parquet")
    ws, whole = Workspace(spark, f"{workdir}/parts"), Workspace(spark, f"{workdir}/whole")
    collect.resume_collection_run(spark, f"{root}0", ws=ws)
    state = collect.resume_collection_run(spark, f"{root}1", ws=ws)
    want = collect.resume_collection_run(spark, sf001, ws=whole)
    assert rows_equal(state.collect(), want.collect())[0]
    for name, schema in collect.RUN_OUTPUTS.values():
        got, full = (w.read_run(name, schema, RUN) for w in (ws, whole))
        assert full.count() > 0
        assert rows_equal(got.collect(), full.collect())[0], name
    for kind in X.PER_APP_KINDS:
        added = ws.ledger(read_table(spark, sf001, "fetch_ledger").limit(0)).where(F.col("kind") == kind)
        assert added.count() == added.distinct().count()
