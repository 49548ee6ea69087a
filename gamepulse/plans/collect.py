"""Collection jobs: from landed answers to staging rows, restart-safe.

Every job reads the ``payloads`` and ``fetch_ledger`` tables of a folder.
Jobs that write take a :class:`~gamepulse.sources.store.Workspace`; the
``(spark, root)`` forms give each call a fresh workspace below the shared
folder named by ``spark.checkpoint.dir``.

An ingest run, per collector kind:

1. classify every answer of the run (ok / no_data / failed);
2. per app choose the usable answer with the greatest fetch_seq;
3. write the rows of the ok choices, the failed answers and all outcomes as
   the run's new outputs (``write_answers``);
4. only then append the newly finished ids to the ledger (``mark_written``).

A stop anywhere before step 4 leaves the ledger unchanged, and step 3
replaces whole outputs, so running again gives the same rows. Jobs that load
the rows into core tables mark the ledger after the snapshot is published.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gamepulse.operators import extract as X
from gamepulse.operators import incremental as I
from gamepulse.schemas import APP_DETAILS, APP_PLAYERS, APP_REVIEWS, TAG_DIMENSION, TAG_LINK
from gamepulse.session import new_work_dir
from gamepulse.sources.files import listed_ids, write_catalog_csv
from gamepulse.sources.staging import load_staging, table_path
from gamepulse.sources.store import Workspace

DEFAULT_RUN = "2027-01"
DEFAULT_KIND = "details"
KINDS = X.PER_APP_KINDS


def workspace(spark: SparkSession, job: str) -> Workspace:
    return Workspace(spark, new_work_dir(spark, job))


# ---------------------------------------------------------------- catalog

def catalog_ids(payloads: DataFrame) -> DataFrame:
    """The sorted, de-duplicated (appid, name) list of the landed catalog pages."""
    return X.dedupe_catalog(X.parse_catalog_pages(payloads))


def catalog_refresh(spark: SparkSession, root: str, ws: Workspace | None = None) -> DataFrame:
    """Rebuild the id list that drives every collector, and write it as CSV.

    The list replaces the previous one at ``<workspace>/catalog/app_list``
    (one CSV file with a header, ids ascending).
    """
    ws = ws or workspace(spark, "catalog_refresh")
    ids = catalog_ids(load_staging(spark, root).payloads)
    write_catalog_csv(ids, ws.path("catalog", "app_list"))
    return ids


def catalog_renames(spark: SparkSession, root: str) -> DataFrame:
    """Apps whose catalog entries carry more than one name."""
    return X.catalog_renames(X.parse_catalog_pages(load_staging(spark, root).payloads))


def catalog_page_cursors(spark: SparkSession, root: str) -> DataFrame:
    """Size and cursor of every landed catalog page."""
    return X.catalog_page_cursors(load_staging(spark, root).payloads)


def source_coverage(spark: SparkSession, root: str) -> DataFrame:
    """How much of the catalog each staging source covers."""
    from gamepulse.operators.quality import source_coverage as coverage
    s = load_staging(spark, root)
    return coverage(catalog_ids(s.payloads), s.table("app_details"), s.table("app_reviews"), s.app_players)


# ---------------------------------------------------------------- outcomes

def fetch_outcomes(spark: SparkSession, root: str, run_month: str = DEFAULT_RUN) -> DataFrame:
    """ok / no_data / failed for every per-app answer of one run."""
    p = load_staging(spark, root).payloads.filter(F.col("run_month") == run_month)
    return X.classify_outcomes(p)


def collection_progress(spark: SparkSession, root: str) -> DataFrame:
    """Per run and collector: fetches, apps, and apps by latest outcome."""
    return I.collection_progress(X.classify_outcomes(load_staging(spark, root).payloads))


def pending_ids(spark: SparkSession, root: str, run_month: str = DEFAULT_RUN,
                kind: str = DEFAULT_KIND) -> DataFrame:
    """Catalog ids a collector still has to fetch in a run."""
    s = load_staging(spark, root)
    return I.pending_ids(catalog_ids(s.payloads), s.fetch_ledger, run_month, kind)


def advance_ledger(spark: SparkSession, root: str, run_month: str = DEFAULT_RUN,
                   kind: str = DEFAULT_KIND, ws: Workspace | None = None) -> DataFrame:
    """Write the run's rows of one kind, mark its finished ids, and return that ledger."""
    ws = ws or workspace(spark, "advance_ledger")
    s = load_staging(spark, root)
    write_run_answers(ws, s, run_month, kind)
    mark_written(ws, s.fetch_ledger, run_month, kind)
    return ledger_of(ws, s.fetch_ledger, run_month, kind)


def mark_written(ws: Workspace, base_ledger: DataFrame, run_month: str, kind: str) -> None:
    """Append the ids whose answers were written and usable to the workspace ledger."""
    outcomes = ws.read_run(f"outcomes_{kind}", OUTCOMES, run_month)
    ws.append_ledger(I.ledger_additions(ws.ledger(base_ledger), outcomes, run_month, kind))


def ledger_of(ws: Workspace, base_ledger: DataFrame, run_month: str, kind: str) -> DataFrame:
    ids = I.ledger_ids(ws.ledger(base_ledger), run_month, kind)
    return ids.select(F.lit(run_month).alias("run_month"), F.lit(kind).alias("kind"), "appid")


# ---------------------------------------------------------------- ingest

OUTCOMES = T.StructType([T.StructField("run_month", T.StringType()), T.StructField("kind", T.StringType()),
                         T.StructField("appid", T.LongType()), T.StructField("fetch_seq", T.LongType()),
                         T.StructField("status", T.StringType()), T.StructField("error", T.StringType())])
RUN_OUTPUTS = {"details": ("app_details", APP_DETAILS), "reviews": ("app_reviews", APP_REVIEWS),
               "players": ("app_players", T.StructType([f for f in APP_PLAYERS.fields if f.name != "load_seq"]))}


def run_answers(payloads: DataFrame, run_month: str, kind: str) -> DataFrame:
    return X.parse_answers(payloads.filter(F.col("run_month") == run_month), kind)


def known_tag_ids(genres: DataFrame, categories: DataFrame) -> DataFrame:
    return (genres.select(F.lit("genre").alias("kind"), F.col("genre_id").alias("tag_id"))
            .unionByName(categories.select(F.lit("category").alias("kind"),
                                           F.col("category_id").alias("tag_id"))))


def write_answers(ws: Workspace, staging, parsed: DataFrame, run_month: str, kind: str, replaces: bool = True) -> None:
    """Write the rows, rejects and outcomes of parsed answers; the ledger stays as it is."""
    chosen = X.choose_answers(parsed)
    if kind == "details":
        ws.write_run("app_details", chosen.select(*X.DETAIL_FIELDS), run_month, replaces)
        tags, known = X.extract_tags(chosen), known_tag_ids(staging.genres, staging.categories)
        if not replaces:
            known = known.unionByName(ws.read_run("tag_dimensions", TAG_DIMENSION, run_month).select("kind", "tag_id"))
        ws.write_run("tag_dimensions", X.build_tag_dimension(tags, known), run_month, replaces)
        ws.write_run("tag_links", X.build_tag_links(tags), run_month, replaces)
    elif kind == "reviews":
        ws.write_run("app_reviews", chosen.select(*X.REVIEW_FIELDS), run_month, replaces)
    else:
        ws.write_run("app_players", X.player_rows(chosen).select(*X.PLAYER_FIELDS), run_month, replaces)
    ws.write_run(f"rejects_{kind}", parsed.filter(F.col("status") == "failed").select("appid", "fetch_seq", "error"), run_month, replaces)
    ws.write_run(f"outcomes_{kind}", parsed.select(*X.OUTCOME_COLUMNS), run_month, replaces)


def write_run_answers(ws: Workspace, staging, run_month: str, kind: str) -> DataFrame:
    """Write all outputs of one run and kind, parsing each answer once; return the staging rows."""
    parsed = run_answers(staging.payloads, run_month, kind).persist()
    write_answers(ws, staging, parsed, run_month, kind)
    parsed.unpersist()
    return ws.read_run(*RUN_OUTPUTS[kind], run_month)


def ingest(ws: Workspace, staging, run_month: str, kind: str) -> DataFrame:
    """Write one run's rows of one kind, then mark the ledger."""
    rows = write_run_answers(ws, staging, run_month, kind)
    mark_written(ws, staging.fetch_ledger, run_month, kind)
    return rows


def details_ingest(spark: SparkSession, root: str, run_month: str = DEFAULT_RUN,
                   ws: Workspace | None = None) -> DataFrame:
    """Parse one run's details answers into staging rows (see module doc)."""
    return ingest(ws or workspace(spark, "details_ingest"), load_staging(spark, root), run_month, "details")


def reviews_ingest(spark: SparkSession, root: str, run_month: str = DEFAULT_RUN,
                   ws: Workspace | None = None) -> DataFrame:
    """Parse one run's review answers into one summary row per app."""
    return ingest(ws or workspace(spark, "reviews_ingest"), load_staging(spark, root), run_month, "reviews")


def players_ingest(spark: SparkSession, root: str, run_month: str = DEFAULT_RUN,
                   ws: Workspace | None = None) -> DataFrame:
    """Parse one run's player pages into monthly rows, page by page."""
    return ingest(ws or workspace(spark, "players_ingest"), load_staging(spark, root), run_month, "players")


def tag_dimensions_from_payloads(spark: SparkSession, root: str,
                                 run_month: str = DEFAULT_RUN) -> DataFrame:
    """New genre and category rows of one run's details answers."""
    s = load_staging(spark, root)
    tags = X.extract_tags(X.choose_answers(run_answers(s.payloads, run_month, "details")))
    return X.build_tag_dimension(tags, known_tag_ids(s.genres, s.categories)).select(
        *[f.name for f in TAG_DIMENSION.fields])


def tag_links_from_payloads(spark: SparkSession, root: str, run_month: str = DEFAULT_RUN) -> DataFrame:
    """One link per qualifying tag occurrence of one run's details answers."""
    tags = X.extract_tags(X.choose_answers(run_answers(load_staging(spark, root).payloads, run_month, "details")))
    return X.build_tag_links(tags).select(*[f.name for f in TAG_LINK.fields])


# ---------------------------------------------------------------- id lists

def collect_listed(ws: Workspace, staging, listed: DataFrame, run_month: str) -> DataFrame:
    """Take in a run's answers for the listed apps alone; return kind and appid of what is still to be fetched.

    Rows, rejects and outcomes are written as for a whole run, and the ledger is marked last.
    """
    pending = []
    for kind in KINDS:
        parsed = run_answers(staging.payloads.join(listed, "appid", "left_semi"), run_month, kind).persist()
        write_answers(ws, staging, parsed, run_month, kind)
        parsed.unpersist()
        mark_written(ws, staging.fetch_ledger, run_month, kind)
        left = I.pending_ids(listed, ws.ledger(staging.fetch_ledger), run_month, kind)
        pending.append(left.select(F.lit(kind).alias("kind"), "appid"))
    return reduce(DataFrame.unionByName, pending)


def collect_listed_apps(spark: SparkSession, root: str, run_month: str = DEFAULT_RUN, ws: Workspace | None = None) -> DataFrame:
    """Collect just the apps that the collectors' CSV files name; what each collector still has to fetch of them."""
    ws = ws or workspace(spark, "collect_listed_apps")
    listed = listed_ids(spark.read.parquet(table_path(root, "collector_csv")))
    return collect_listed(ws, load_staging(spark, root, ("payloads", "payloads_rest")), listed, run_month)


# ---------------------------------------------------------------- resume

def resume_collection_run(spark: SparkSession, root: str, run_month: str = DEFAULT_RUN,
                          ws: Workspace | None = None) -> DataFrame:
    """Resume a run pass after pass until a pass marks no id; report each id's state.

    Each pass takes the landed answers of still-pending ids, adds their staging
    rows to the run's, and then marks the ids with a usable answer. Answers are
    parsed once for a kind. Stopped and resumed, with or without new answers
    landed in between, a run keeps the rows of every id it has marked.
    """
    ws = ws or workspace(spark, "resume_collection_run")
    s = load_staging(spark, root)
    work = catalog_ids(s.payloads).select("appid")
    states = []
    for kind in KINDS:
        parsed = run_answers(s.payloads, run_month, kind).persist()
        while True:
            pending = I.pending_ids(work, ws.ledger(s.fetch_ledger), run_month, kind)
            answered = parsed.join(pending, "appid", "left_semi")
            if answered.where(F.col("status") != "failed").isEmpty():
                break
            write_answers(ws, s, answered, run_month, kind, replaces=False)
            mark_written(ws, s.fetch_ledger, run_month, kind)
        parsed.unpersist()
        done = I.ledger_ids(ws.ledger(s.fetch_ledger), run_month, kind).withColumn("_done", F.lit(True))
        states.append(work.join(done, "appid", "left").select(
            F.lit(kind).alias("kind"), "appid",
            F.when(F.col("_done"), "done").otherwise("pending").alias("state")))
    return states[0].unionByName(states[1]).unionByName(states[2])
