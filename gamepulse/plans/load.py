"""Loading staging into a validated core snapshot, and changing snapshots.

A load writes each of the six core tables to a new folder, reads them back,
checks every primary and foreign key on the written data, and only then
publishes the folders as a snapshot. A failed check leaves the previous
snapshot current and readable. Deletes and upserts start from the current
snapshot, write only the tables, and the years of facts, that they change and
carry the others over. If another job publishes meanwhile, they start again.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gamepulse.operators import analytics as A
from gamepulse.operators import quality as Q
from gamepulse.operators.core import Core, core_from_staging, deal
from gamepulse.schemas import (APP_COMBINED_DETAILS, CORE_TABLES, PLAYER_METRICS,
                               PRIMARY_KEYS, TAG_DIMENSION, TAG_KINDS, TAG_LINK)
from gamepulse.session import new_work_dir
from gamepulse.sources.files import lookup_options, write_clustered
from gamepulse.sources.staging import STAGING, load_staging, table_path
from gamepulse.sources.store import Snapshot, SnapshotConflict, Workspace


class CoreValidationError(RuntimeError):
    """A written snapshot broke a primary or foreign key; it was not published."""


def workspace(spark: SparkSession, job: str) -> Workspace:
    return Workspace(spark, new_work_dir(spark, job))


# ---------------------------------------------------------------- layout

def write_facts(metrics: DataFrame, path: str) -> None:
    """Facts partitioned by year of month, range-clustered and sorted by appid inside.

    A range of months prunes year folders; one appid touches one narrow
    file per year, found through Parquet min/max statistics and Bloom filters.
    """
    (metrics.withColumn("year", F.year("month")).repartitionByRange("year", "appid")
     .sortWithinPartitions("year", "appid", "month")
     .write.mode("overwrite").options(**lookup_options("appid")).partitionBy("year").parquet(path))


def read_facts(spark: SparkSession, path: str, first: date | None = None, last: date | None = None) -> DataFrame:
    """Stored facts, of the months from ``first`` to ``last`` if given; other years' folders aren't read."""
    schema = T.StructType(PLAYER_METRICS.fields + [T.StructField("year", T.IntegerType())])
    facts = spark.read.schema(schema).parquet(path)
    if first is not None:
        facts = facts.where((F.col("year") >= first.year) & (F.col("month") >= first))
    if last is not None:
        facts = facts.where((F.col("year") <= last.year) & (F.col("month") <= last))
    return facts.select(*[f.name for f in PLAYER_METRICS.fields])


FACTS = "player_metrics"


def year_key(year: int) -> str:
    """The name of one year of facts in a snapshot, which lists a folder for each."""
    return f"{FACTS}/year={year}"


def changed_years(rows: DataFrame) -> list[str]:
    """The snapshot's names of the years in which there are rows; one for each year at most."""
    return [year_key(r.year) for r in rows.select(F.year("month").alias("year")).distinct().collect() if r.year is not None]


def _write_years(facts: DataFrame, path: str, years: list[int] | None) -> dict[str, str]:
    """Write facts, of some years only if given, and return the folder of each year that has any."""
    if years is not None:
        # The range reaches the scan; rows without a month are kept for the key check to find.
        near = F.col("month").between(date(min(years), 1, 1), date(max(years), 12, 31)) & F.year("month").isin(years) if years else F.lit(False)
        facts = facts.where(near | F.col("month").isNull())
    write_facts(facts, path)
    files = facts.sparkSession.read.schema(PLAYER_METRICS).parquet(path).inputFiles()
    found = {m[1] for m in (re.search(r"/year=([^/]+)/", f) for f in files) if m}
    return {f"{FACTS}/year={year}": f"{path}/year={year}" for year in found}


def write_tables(ws: Workspace, core: Core, tables: dict[str, str], changed: Iterable[str]) -> dict[str, str]:
    """Write the changed tables, or years of facts, clustered by key; return the snapshot's folders with the new ones."""
    names, years = {c.split("/")[0] for c in changed}, [int(c.split("=")[1]) for c in changed if "/" in c]
    tables = {n: folder for n, folder in tables.items() if n not in changed and not (FACTS in changed and n.startswith(FACTS))}
    for name in names:
        folder = ws.new_table(name)
        if name == FACTS:
            tables |= _write_years(core.metrics, folder, None if FACTS in changed else years)
        else:
            write_clustered(core.table(name), folder, list(PRIMARY_KEYS[name]))
            tables[name] = folder
    return tables


def stored_facts(spark: SparkSession, tables: dict[str, str], only: Iterable[str] = (FACTS,)) -> DataFrame:
    """The facts of a snapshot, of some years only if named."""
    folders = [folder for name, folder in sorted(tables.items()) if name.startswith(FACTS) and (FACTS in only or name in only)]
    return spark.read.schema(PLAYER_METRICS).parquet(*folders) if folders else spark.createDataFrame([], PLAYER_METRICS)


def stored_schema(name: str) -> T.StructType:
    """The columns of a core table as stored; tag tables name their own id."""
    if name in ("app_combined_details", FACTS):
        return APP_COMBINED_DETAILS if name == "app_combined_details" else PLAYER_METRICS
    column, schema = next((column, TAG_DIMENSION if name == dim else TAG_LINK) for dim, link, column in TAG_KINDS.values() if name in (dim, link))
    return T.StructType([T.StructField(column, f.dataType) if f.name == "tag_id" else f for f in schema.fields if f.name != "kind"])


def read_core(spark: SparkSession, tables: dict[str, str]) -> Core:
    """The core model stored in a snapshot's folders."""
    def tagged(name: str, kind: str, column: str, schema: T.StructType) -> DataFrame:
        return (spark.read.schema(stored_schema(name)).parquet(tables[name]).withColumnRenamed(column, "tag_id")
                .withColumn("kind", F.lit(kind)).select(*schema.fieldNames()))

    dims = [tagged(dim, kind, column, TAG_DIMENSION) for kind, (dim, _, column) in TAG_KINDS.items()]
    links = [tagged(link, kind, column, TAG_LINK) for kind, (_, link, column) in TAG_KINDS.items()]
    return Core(details=spark.read.schema(APP_COMBINED_DETAILS).parquet(tables["app_combined_details"]),
                metrics=stored_facts(spark, tables),
                dims=dims[0].unionByName(dims[1]), links=links[0].unionByName(links[1]))


# ---------------------------------------------------------------- checks

FOREIGN_KEYS = [
    ("players_game", "player_metrics", "appid", "app_combined_details", "appid"),
    ("genre_game", "app_genre", "appid", "app_combined_details", "appid"),
    ("app_genre", "app_genre", "genre_id", "genres", "genre_id"),
    ("category_game", "app_category", "appid", "app_combined_details", "appid"),
    ("app_category", "app_category", "category_id", "categories", "category_id"),
]


def core_checks(core: Core, changed: Iterable[str] = CORE_TABLES, new_facts: DataFrame | None = None) -> tuple[DataFrame, list[DataFrame]]:
    """Key check of the changed tables, and the foreign keys that touch one of them.

    `new_facts` are the years of facts that changed. A key never spans two years, so the other
    years needn't be read, unless apps may have gone.
    """
    names, facts = {c.split("/")[0] for c in changed}, core.metrics if new_facts is None else new_facts
    keys = Q.primary_key_check({t: (deal(facts.select("appid", "month"), "appid") if t == FACTS else core.table(t), list(PRIMARY_KEYS[t])) for t in CORE_TABLES if t in names})
    touched = [(n, facts if c == FACTS and p not in names else core.table(c), ck, core.table(p), pk)
               for n, c, ck, p, pk in FOREIGN_KEYS if c in names or p in names]
    return keys, [Q.foreign_key_check(touched)] if touched else []


def validate(core: Core, changed: Iterable[str] = CORE_TABLES, new_facts: DataFrame | None = None) -> list[str]:
    """Problems of a core model; empty when every key holds.

    The check results have one row per table or constraint, so collecting
    them is bounded.
    """
    keys, foreign = core_checks(core, changed, new_facts)
    problems = [f"{r.table_name}: {r.null_keys} null keys, {r.duplicate_keys} duplicate keys"
                for r in keys.collect() if not r.ok]
    return problems + [f"{r.constraint_name}: {r.violations} violations" for f in foreign for r in f.collect() if r.violations]


def commit_snapshot(ws: Workspace, core: Core, changed: Iterable[str] = CORE_TABLES, base: Snapshot | None = None,
                    run: str | None = None) -> Core:
    """Write what changed, check keys, and publish it with what didn't; return the stored core.

    `changed` names tables, or years of facts (see :func:`year_key`). The first snapshot of a workspace
    writes all tables. `base` is the snapshot from which `core` was made, the current one by default.
    Published views and core tables of the catalog follow the new snapshot.
    """
    base, changed = base or ws.snapshot(), list(changed)
    if not changed:
        return core
    if not base.tables:
        changed = list(CORE_TABLES)
    tables = write_tables(ws, core, base.tables, changed)
    stored = read_core(ws.spark, tables)
    problems = validate(stored, changed, stored_facts(ws.spark, tables, changed))
    if problems:
        raise CoreValidationError("snapshot not published: " + "; ".join(problems))
    show_snapshot(ws, ws.publish(tables, base, run))
    return stored


def show_snapshot(ws: Workspace, latest: Snapshot) -> None:
    """Let the core layer and the published views follow the latest snapshot, also if jobs publish at once."""
    shown = None
    while latest != shown:
        if ws.spark.catalog.databaseExists("core"):
            register_core_tables(ws.spark, latest.tables)
        if ws.spark.catalog.tableExists(VIEWS[-1]):
            register_views(read_core(ws.spark, latest.tables))
        shown, latest = latest, ws.snapshot()


def update_core(ws: Workspace, staging, change: Callable[[Core, Snapshot], tuple[Core, Iterable[str]]], run: str | None = None,
                start: Snapshot | None = None) -> Core:
    """Publish a change of the current core tables; before the first snapshot, of what staging would load.

    `change` gets the core model and its snapshot, and returns the new model and what changed in it. It is
    called again if another job has published in the meantime, so neither job's work is lost. `start` is
    the snapshot to begin with, if not the current one; `run` is logged as merged.
    """
    while True:
        base, start = start or ws.snapshot(), None
        core = read_core(ws.spark, base.tables) if base.tables else core_from_staging(staging)
        try:
            return commit_snapshot(ws, *change(core, base), base, run)
        except SnapshotConflict:
            continue


# ---------------------------------------------------------------- views

# The published views; each is the analytics function of the same name.
VIEWS = ("game_metrics", "game_lifecycle", "game_profile", "genre_profile", "category_profile",
         "pricing_profile", "lifecycle", "lifecycle_with_genre", "lifecycle_36m",
         "genre_lifecycle_curve", "overall_lifecycle_curve", "lifecycle_chart",
         "lifecycle_with_price", "lifecycle_price_36m", "price_lifecycle_curve",
         "lifecycle_price_chart", "lifecycle_with_model", "lifecycle_model_36m",
         "model_lifecycle_curve", "lifecycle_model_chart", "scatter_review_peak")


def register_views(core: Core) -> None:
    """Register every view over ``core`` as a temporary view of the session; each is a lazy plan."""
    for name in VIEWS:
        getattr(A, name)(core).createOrReplaceTempView(name)


def table_counts(core: Core, names=CORE_TABLES) -> DataFrame:
    return Q.row_counts({t: core.table(t) for t in names})


# ---------------------------------------------------------------- layers

LAYERS = ("staging", "core", "analytics")


def create_layers(spark: SparkSession, ws: Workspace, staging_root: str | None = None) -> None:
    """Create the staging, core and analytics databases, and external tables over the landed files."""
    for layer in LAYERS:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer} LOCATION '{ws.path('layers', layer)}'")
    for table in STAGING if staging_root else ():
        if table not in ("payloads", "fetch_ledger"):
            spark.sql(f"DROP TABLE IF EXISTS staging.{table}")
            spark.sql(f"CREATE TABLE staging.{table} USING parquet LOCATION '{table_path(staging_root, table)}'")


def register_core_tables(spark: SparkSession, tables: dict[str, str]) -> None:
    """Let the core layer show a snapshot; only catalog entries change.

    Sessions remember where a table's files lie. So each version of a table gets an entry of its own, and
    the published name is a view of the latest one: every session sees the new snapshot at once, and
    reports that run meanwhile end on the old one.
    """
    for name in CORE_TABLES:
        folders = {n: f for n, f in sorted(tables.items()) if n.split("/")[0] == name}
        version = f"core.{name}_{hashlib.md5(repr(folders).encode()).hexdigest()[:16]}"
        schema = stored_schema(name)
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)
        if name != FACTS:
            spark.sql(f"CREATE TABLE IF NOT EXISTS {version} ({columns}) USING parquet LOCATION '{folders[name]}'")
        else:
            place = f"LOCATION '{next(iter(folders.values())).rsplit('/', 1)[0]}'" if folders else ""
            spark.sql(f"CREATE TABLE IF NOT EXISTS {version} ({columns}, year string) USING parquet PARTITIONED BY (year) {place}")
            if folders:
                years = " ".join(f"PARTITION (year='{n.split('=')[1]}') LOCATION '{f}'" for n, f in folders.items())
                spark.sql(f"ALTER TABLE {version} ADD IF NOT EXISTS {years}")
        spark.sql(f"CREATE OR REPLACE VIEW core.{name} AS SELECT {', '.join(schema.fieldNames())} FROM {version}")


# ---------------------------------------------------------------- jobs

@dataclass
class LoadResult:
    core: Core
    counts: DataFrame


def load_core(ws: Workspace, staging, staging_root: str | None = None) -> LoadResult:
    """Staging checks, then a validated, published core snapshot."""
    details_raw = staging.app_details
    checks = {
        "staging_row_counts": Q.row_counts({t: staging.table(t) for t in Q.STAGING_COUNTED})
        if hasattr(staging, "table") else None,
        "duplicate_detail_keys": Q.duplicate_detail_keys(details_raw.drop("_seq")),
        "duplicate_player_keys": Q.duplicate_player_keys(staging.app_players),
        "orphan_player_apps": Q.orphan_player_apps(staging.app_players, details_raw),
    }
    folder = ws.new_table("staging_checks")
    for name, df in checks.items():
        if df is not None:
            df.write.mode("append").parquet(f"{folder}/{name}")
    create_layers(ws.spark, ws, staging_root)
    stored = update_core(ws, staging, lambda *_: (core_from_staging(staging), CORE_TABLES))
    return LoadResult(stored, table_counts(stored))


def core_load(spark: SparkSession, root: str, ws: Workspace | None = None) -> DataFrame:
    """Load staging into a validated core snapshot; row count per core table."""
    ws = ws or workspace(spark, "core_load")
    return load_core(ws, load_staging(spark, root), root).counts


def cluster_core_tables(spark: SparkSession, root: str, ws: Workspace | None = None) -> DataFrame:
    """Rewrite the fact and link tables clustered; return the facts as stored."""
    ws = ws or workspace(spark, "cluster_core_tables")
    core = core_from_staging(load_staging(spark, root))
    write_facts(core.metrics, ws.path("clustered", "player_metrics"))
    write_clustered(core.links, ws.path("clustered", "tag_links"), ["appid", "kind", "tag_id"])
    return read_facts(spark, ws.path("clustered", "player_metrics"))


def _demo_apps(staging) -> DataFrame:
    """Apps whose last stored details row has type 'demo'."""
    last = (staging.app_details.groupBy("appid").agg(F.max_by("type", "_seq").alias("type")))
    return last.filter(F.col("type") == "demo").select("appid")


def delete_apps(core: Core, ids: DataFrame) -> Core:
    """The core model without the given apps, their facts and their links."""
    ids = ids.select("appid").distinct()
    return Core(details=core.details.join(ids, "appid", "left_anti"),
                metrics=core.metrics.join(ids, "appid", "left_anti"),
                dims=core.dims,
                links=core.links.join(ids, "appid", "left_anti"))


CASCADE_TABLES = ("app_combined_details", "app_genre", "app_category", FACTS)


def delete_apps_cascade(spark: SparkSession, root: str, appids: list[int] | None = None,
                        ws: Workspace | None = None) -> DataFrame:
    """Delete apps with their facts and links from the current snapshot; counts before and after.

    Without ``appids`` the apps whose last details row has type 'demo' are
    deleted.
    """
    ws = ws or workspace(spark, "delete_apps_cascade")
    staging, counts = load_staging(spark, root), {}
    ids = (spark.createDataFrame([(int(a),) for a in appids], "appid bigint") if appids is not None
           else _demo_apps(staging))

    def change(core: Core, _: Snapshot) -> tuple[Core, list[str]]:
        counts["before"] = table_counts(core, CASCADE_TABLES)
        return delete_apps(core, ids), [*CASCADE_TABLES[:-1], *changed_years(core.metrics.join(ids, "appid", "left_semi"))]

    after = table_counts(update_core(ws, staging, change), CASCADE_TABLES).withColumnRenamed("n_rows", "n_after")
    return (counts["before"].withColumnRenamed("n_rows", "n_before").join(after, "table_name")
            .select("table_name", "n_before", "n_after"))


def delete_tags_restrict(spark: SparkSession, root: str, kind: str = "genre",
                         tag_ids: list[int] | None = None, ws: Workspace | None = None) -> DataFrame:
    """Delete tags only if no app links to any of them; otherwise change nothing."""
    ws = ws or workspace(spark, "delete_tags_restrict")
    tag_ids = [102, 108] if tag_ids is None else tag_ids
    req = spark.createDataFrame([(int(t),) for t in tag_ids], "tag_id bigint").distinct()
    found = {}

    def change(core: Core, _: Snapshot) -> tuple[Core, list[str]]:
        linked = (core.links.filter(F.col("kind") == kind).join(req, "tag_id", "left_semi").groupBy("tag_id")
                  .agg(F.count_distinct("appid").alias("linked_apps")))
        found["result"] = req.join(linked, "tag_id", "left").select(
            F.lit(kind).alias("kind"), "tag_id", F.coalesce("linked_apps", F.lit(0)).cast("bigint").alias("linked_apps"))
        found["blocked"] = not found["result"].filter(F.col("linked_apps") > 0).isEmpty()
        dims = core.dims.join(req.withColumn("kind", F.lit(kind)), ["kind", "tag_id"], "left_anti")
        return Core(core.details, core.metrics, dims, core.links), [] if found["blocked"] else [TAG_KINDS[kind][0]]

    update_core(ws, load_staging(spark, root), change)
    return found["result"].withColumn("deleted", F.lit(not found["blocked"]))
