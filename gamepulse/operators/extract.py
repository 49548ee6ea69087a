"""Parsing landed collector answers into staging rows.

JSON answers are decoded once into Spark's VARIANT type
(``try_parse_json``) and fields are read with ``try_variant_get``, so ids
sent as text or numbers, missing keys and explicit nulls all read the same
way and nothing leaves the JVM. Player pages are HTML; only their table
structure is read in Python (:mod:`gamepulse.functions.html`) and the rest
is Spark expressions.

Every answer gets an outcome -- ``ok``, ``no_data`` or ``failed`` with a
reason -- so one bad answer never stops a batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamepulse.functions.columns import MONTH_NAMES, clean_numeric, join_name_list, month_number
from gamepulse.functions.html import page_reader
from gamepulse.operators.core import keep_last

PER_APP_KINDS = ("details", "reviews", "players")


def _get(v: Column | str, path: str, typ: str) -> Column:
    v = F.col(v) if isinstance(v, str) else v
    return F.try_variant_get(v, path, typ)


def http_error(status: Column) -> Column:
    """Failure reason from the HTTP status, null for 200."""
    return (F.when(status.isNull(), F.lit("timeout"))
            .when(status != 200, F.concat(F.lit("http "), status.cast("string"))))


def json_body(payloads: DataFrame) -> DataFrame:
    """Adds ``_v``, the body decoded as VARIANT (null when not valid JSON)."""
    return payloads.withColumn("_v", F.try_parse_json(F.col("body")))


# ---------------------------------------------------------------- catalog

def catalog_page_cursors(payloads: DataFrame) -> DataFrame:
    """Size and paging cursor of every landed catalog page."""
    p = json_body(payloads.filter(F.col("kind") == "catalog"))
    resp = _get("_v", "$.response", "map<string,variant>")
    parsed = (F.col("http_status") == 200) & F.col("_v").isNotNull() & resp.isNotNull()
    parsed = F.coalesce(parsed, F.lit(False))
    apps = _get("_v", "$.response.apps", "array<variant>")
    return p.select(
        "run_month", "fetch_seq", parsed.alias("parsed"),
        F.when(parsed, F.coalesce(F.size(apps), F.lit(0))).cast("int").alias("n_apps"),
        F.when(parsed, F.coalesce(_get("_v", "$.response.have_more_results", "boolean"),
                                  F.lit(False))).alias("have_more_results"),
        F.when(parsed, _get("_v", "$.response.last_appid", "bigint")).alias("last_appid"))


def parse_catalog_pages(payloads: DataFrame) -> DataFrame:
    """Every catalog entry of the readable pages: appid, name, _seq.

    Pages with status 200 and valid JSON count. ``_seq`` is
    (fetch_seq, position in the page). Entries without an id are dropped;
    id 0 stays; a missing or null name reads as ''.
    """
    p = json_body(payloads.filter((F.col("kind") == "catalog") & (F.col("http_status") == 200)))
    p = p.filter(F.col("_v").isNotNull())
    apps = _get("_v", "$.response.apps", "array<variant>")
    entries = p.select("fetch_seq", F.posexplode(apps).alias("pos", "e"))
    return entries.select(
        _get("e", "$.appid", "bigint").alias("appid"),
        F.coalesce(_get("e", "$.name", "string"), F.lit("")).alias("name"),
        F.struct("fetch_seq", "pos").alias("_seq")).filter(F.col("appid").isNotNull())


def dedupe_catalog(entries: DataFrame) -> DataFrame:
    """One row per app id with its last name, in id order."""
    return keep_last(entries, ["appid"], "_seq", ["name"]).orderBy("appid")


def catalog_renames(entries: DataFrame) -> DataFrame:
    """Apps whose catalog entries carry two or more distinct names."""
    return (entries.groupBy("appid").agg(
        F.count_distinct("name").alias("n_names"),
        F.min_by("name", "_seq").alias("first_name"),
        F.max_by("name", "_seq").alias("last_name"))
        .filter(F.col("n_names") >= 2))


# ---------------------------------------------------------------- details

def _truthy_flag(c: Column) -> Column:
    return F.coalesce(c.isin("true", "1"), F.lit(False))


def parse_details(payloads: DataFrame) -> DataFrame:
    """Outcome and fields of every details answer.

    Returns run_month, kind, appid, fetch_seq, status, error, the ten
    staging columns (appid first) and ``_genres`` / ``_categories``, the raw
    tag arrays as VARIANT arrays.
    """
    p = json_body(payloads.filter(F.col("kind") == "details"))
    entry = F.try_element_at(_get("_v", "$", "map<string,variant>"), F.col("appid").cast("string"))
    p = p.withColumn("_e", entry)
    err = F.coalesce(http_error(F.col("http_status")),
                     F.when(F.col("_v").isNull(), F.lit("invalid json")))
    success = _truthy_flag(_get("_e", "$.success", "string"))
    status = (F.when(err.isNotNull(), "failed")
              .when(F.col("_e").isNull() | ~success, "no_data").otherwise("ok"))
    return p.select(
        "run_month", "kind", "appid", "fetch_seq", "fetched_on", status.alias("status"),
        err.alias("error"),
        _get("_e", "$.data.name", "string").alias("name"),
        _get("_e", "$.data.type", "string").alias("type"),
        _get("_e", "$.data.is_free", "boolean").alias("is_free"),
        _get("_e", "$.data.release_date.coming_soon", "boolean").alias("coming_soon"),
        _get("_e", "$.data.release_date.date", "string").alias("release_date"),
        _get("_e", "$.data.price_overview.initial", "int").alias("price"),
        _get("_e", "$.data.recommendations.total", "int").alias("recommendations"),
        join_name_list(_get("_e", "$.data.developers", "array<string>")).alias("developers"),
        join_name_list(_get("_e", "$.data.publishers", "array<string>")).alias("publishers"),
        _get("_e", "$.data.genres", "array<variant>").alias("_genres"),
        _get("_e", "$.data.categories", "array<variant>").alias("_categories"))


DETAIL_FIELDS = ["appid", "name", "type", "is_free", "coming_soon", "release_date", "price",
                 "recommendations", "developers", "publishers"]


def extract_tags(chosen_details: DataFrame) -> DataFrame:
    """Qualifying tag occurrences of details answers: kind, appid, tag_id, description, _seq.

    A tag qualifies when its id is present, not '' or 0, and reads as a
    whole number, and its description is a non-empty string. ``_seq`` is
    (fetch_seq, position in the array).
    """
    def one(col: str, kind: str) -> DataFrame:
        t = chosen_details.select("appid", "fetch_seq", F.posexplode(col).alias("pos", "t"))
        tag_id = _get("t", "$.id", "string").try_cast("bigint")
        desc = _get("t", "$.description", "string")
        is_text = F.schema_of_variant(_get("t", "$.description", "variant")) == "STRING"
        ok = tag_id.isNotNull() & (tag_id != 0) & is_text & (desc != "")
        return t.filter(ok).select(F.lit(kind).alias("kind"), "appid", tag_id.alias("tag_id"),
                                   desc.alias("description"), F.struct("fetch_seq", "pos").alias("_seq"))
    return one("_genres", "genre").unionByName(one("_categories", "category"))


def build_tag_dimension(tags: DataFrame, existing: DataFrame) -> DataFrame:
    """New (kind, tag_id, description) rows: first description wins, known ids left out.

    ``existing`` holds (kind, tag_id) of ids already in the dimensions.
    """
    first = tags.groupBy("kind", "tag_id").agg(F.min_by("description", "_seq").alias("description"))
    return first.join(existing.select("kind", "tag_id"), ["kind", "tag_id"], "left_anti")


def build_tag_links(tags: DataFrame) -> DataFrame:
    """One (kind, appid, tag_id) link per qualifying occurrence, repeats kept."""
    return tags.select("kind", "appid", "tag_id")


# ---------------------------------------------------------------- reviews

REVIEW_FIELDS = ["appid", "num_reviews", "review_score", "total_positive", "total_negative",
                 "total_reviews"]


def parse_reviews(payloads: DataFrame) -> DataFrame:
    """Outcome and summary counters of every review answer."""
    p = json_body(payloads.filter(F.col("kind") == "reviews"))
    err = F.coalesce(http_error(F.col("http_status")),
                     F.when(F.col("_v").isNull(), F.lit("invalid json")))
    success = _truthy_flag(_get("_v", "$.success", "string"))
    status = F.when(err.isNotNull(), "failed").when(~success, "no_data").otherwise("ok")
    return p.select(
        "run_month", "kind", "appid", "fetch_seq", "fetched_on", status.alias("status"),
        err.alias("error"),
        *[_get("_v", f"$.query_summary.{c}", "int").alias(c) for c in REVIEW_FIELDS[1:]])


# ---------------------------------------------------------------- players

PLAYER_FIELDS = ["appid", "month", "avg_players", "gain", "percent_gain", "peak_players"]
LAST_30_DAYS = "last 30 days"
_MONTH_LABEL = r"^(?i:(" + "|".join(MONTH_NAMES) + r"))\s+(\d{4})\z"


def _label_month(label: Column, fetched_on: Column) -> Column:
    """'YYYY-MM' for a month label; null when the label is not readable."""
    year = F.regexp_extract(label, _MONTH_LABEL, 2)
    named = F.when(label.rlike(_MONTH_LABEL) & (year.try_cast("int") > 0),
                   F.concat(year, F.lit("-"),
                            F.lpad(month_number(F.regexp_extract(label, _MONTH_LABEL, 1))
                                   .cast("string"), 2, "0")))
    return F.when(F.lower(label) == LAST_30_DAYS, F.date_format(fetched_on, "yyyy-MM")).otherwise(named)


def parse_player_pages(payloads: DataFrame) -> DataFrame:
    """Outcome of every player page, with its usable rows as ``_rows``.

    A page fails on an HTTP error, without a common-table table, without a
    tbody in it, or when a row of five or more cells has an unreadable
    month label; it has no data when no row has five cells. ``_rows`` holds
    the 5-cell rows in order: (label month, avg, gain, percent, peak) text.
    """
    read = page_reader()
    p = payloads.filter(F.col("kind") == "players")
    p = p.withColumn("_t", read(F.when(F.col("http_status") == 200, F.col("body"))))
    rows = F.filter(F.col("_t.rows"), lambda r: F.size(r) >= 5)
    p = p.withColumn("_r5", rows)
    bad_label = F.exists("_r5", lambda r: _label_month(F.element_at(r, 1), F.col("fetched_on")).isNull())
    err = F.coalesce(
        http_error(F.col("http_status")),
        F.when(F.col("_t.status") == "no_table", F.lit("no common-table table")),
        F.when(F.col("_t.status") == "no_tbody", F.lit("no tbody")),
        F.when(bad_label, F.lit("unreadable month label")))
    status = F.when(err.isNotNull(), "failed").when(F.size("_r5") == 0, "no_data").otherwise("ok")
    return p.select("run_month", "kind", "appid", "fetch_seq", "fetched_on", status.alias("status"),
                    err.alias("error"), F.col("_r5").alias("_rows"))


def player_rows(pages: DataFrame, keep: list[str] = ()) -> DataFrame:
    """One staging row for each month of a player page; the last one listed counts, nulls included.

    ``keep`` names page columns to carry onto every row.
    """
    keep = list(keep)
    r = pages.select(*keep, "appid", "fetched_on", F.posexplode("_rows").alias("_pos", "_c"))

    def cell(i: int) -> Column:
        return F.element_at(F.col("_c"), i)

    rows = r.select(
        *keep, "appid", _label_month(cell(1), F.col("fetched_on")).alias("month"),
        clean_numeric(cell(2)).alias("avg_players"),
        clean_numeric(cell(3)).alias("gain"),
        clean_numeric(cell(4)).alias("percent_gain"),
        clean_numeric(cell(5)).try_cast("int").alias("peak_players"),
        "_pos")
    return rows.groupBy(*keep, "appid", "month").agg(
        *[F.max_by(c, "_pos").alias(c) for c in ("avg_players", "gain", "percent_gain", "peak_players")])


# ---------------------------------------------------------------- outcomes

def parse_answers(payloads: DataFrame, kind: str) -> DataFrame:
    if kind == "details":
        return parse_details(payloads)
    if kind == "reviews":
        return parse_reviews(payloads)
    if kind == "players":
        return parse_player_pages(payloads)
    raise ValueError(kind)


OUTCOME_COLUMNS = ["run_month", "kind", "appid", "fetch_seq", "status", "error"]


def classify_outcomes(payloads: DataFrame) -> DataFrame:
    """ok / no_data / failed for every per-app answer, with a failure reason."""
    parts = [parse_answers(payloads, k).select(*OUTCOME_COLUMNS) for k in PER_APP_KINDS]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def choose_answers(parsed: DataFrame) -> DataFrame:
    """Per (run_month, appid) the usable (ok or no_data) answer with the greatest fetch_seq.

    Only ok choices are returned; their parsed columns come along.
    """
    usable = parsed.filter(F.col("status").isin("ok", "no_data"))
    latest = usable.groupBy("run_month", "appid").agg(F.max("fetch_seq").alias("fetch_seq"))
    chosen = usable.join(latest, ["run_month", "appid", "fetch_seq"], "left_semi")
    return chosen.filter(F.col("status") == "ok")
