"""Resumable collection: pending work, outcomes and the fetch ledger.

A run's ledger lists, per collector kind, the ids that are finished.
Answers are written before their ids are marked, so a stop between the two
repeats work but never loses it; marking is idempotent because only ids not
yet in the ledger are appended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def ledger_ids(ledger: DataFrame, run_month: str, kind: str) -> DataFrame:
    """Distinct non-null ids finished for (run_month, kind)."""
    return (ledger.filter((F.col("run_month") == run_month) & (F.col("kind") == kind)
                          & F.col("appid").isNotNull())
            .select("appid").distinct())


def pending_ids(work_list: DataFrame, ledger: DataFrame, run_month: str, kind: str) -> DataFrame:
    """Ids of the work list without a ledger row for (run_month, kind)."""
    return work_list.select("appid").join(ledger_ids(ledger, run_month, kind), "appid", "left_anti")


def finished_ids(outcomes: DataFrame, run_month: str, kind: str) -> DataFrame:
    """Ids with at least one ok or no_data answer for (run_month, kind)."""
    return (outcomes.filter((F.col("run_month") == run_month) & (F.col("kind") == kind)
                            & F.col("status").isin("ok", "no_data") & F.col("appid").isNotNull())
            .select("appid").distinct())


def ledger_additions(ledger: DataFrame, outcomes: DataFrame, run_month: str, kind: str) -> DataFrame:
    """Ledger rows to append: finished ids not yet in the ledger."""
    new = finished_ids(outcomes, run_month, kind).join(ledger_ids(ledger, run_month, kind), "appid",
                                                       "left_anti")
    return new.select(F.lit(run_month).alias("run_month"), F.lit(kind).alias("kind"), "appid")


def advanced_ledger(ledger: DataFrame, outcomes: DataFrame, run_month: str, kind: str) -> DataFrame:
    """The ledger of (run_month, kind) once the run's finished ids are marked."""
    ids = ledger_ids(ledger, run_month, kind).unionByName(finished_ids(outcomes, run_month, kind)).distinct()
    return ids.select(F.lit(run_month).alias("run_month"), F.lit(kind).alias("kind"), "appid")


def collection_progress(outcomes: DataFrame) -> DataFrame:
    """Per (run_month, kind): fetches, apps, and apps by the status of their latest answer."""
    latest = (outcomes.groupBy("run_month", "kind", "appid")
              .agg(F.count("*").alias("_n"), F.max_by("status", "fetch_seq").alias("_s")))
    return latest.groupBy("run_month", "kind").agg(
        F.sum("_n").cast("bigint").alias("n_fetches"),
        F.count_distinct("appid").alias("n_apps"),
        *[F.count(F.when(F.col("appid").isNotNull() & (F.col("_s") == s), 1)).alias(f"n_{s}")
          for s in ("ok", "no_data", "failed")])
