"""Parsing landed answers: hand-built edge cases and a brute-force check on the tables.

All payload bodies below are made up for the tests.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from gamepulse.functions.html import page_reader, read_first_table, table_reader
from gamepulse.operators import extract as X
from gamepulse.plans import collect
from gamepulse.schemas import PAYLOADS
from gamepulse.sources.staging import read_table
from gamepulse.sources.store import Workspace

FETCHED = dt.date(2021, 4, 10)


def payloads(spark, rows):
    full = [(r.get("run", "2027-01"), r["kind"], r.get("appid"), r["seq"], r.get("on", FETCHED),
             r.get("status", 200), r.get("body")) for r in rows]
    return spark.createDataFrame(full, PAYLOADS)


PAGE = """<html><body><table class="wide common-table"><tbody>
  <tr><td>Last 30 Days</td><td>1,250.50</td><td>+250.5</td><td>+25.05%</td><td>2,100</td></tr>
  <tr><td> March 2021 </td><td>1,000.00</td><td>-250.0</td><td>-20.00%</td><td>1,800</td></tr>
  <tr><td>February 2021</td><td>1,250.00</td><td>-</td><td>-</td><td>3,000</td></tr>
  <tr><td colspan="5">skipped: too few cells</td></tr>
</tbody></table></body></html>"""


def test_player_page_rows(spark):
    df = payloads(spark, [{"kind": "players", "appid": 7, "seq": 1, "body": PAGE}])
    pages = X.parse_player_pages(df)
    assert pages.select("status").first()[0] == "ok"
    rows = sorted((tuple(r) for r in X.player_rows(pages).select(*X.PLAYER_FIELDS).collect()), key=lambda r: r[1], reverse=True)
    assert rows == [(7, "2021-04", 1250.5, 250.5, 25.05, 2100), (7, "2021-03", 1000.0, -250.0, -20.0, 1800),
                    (7, "2021-02", 1250.0, None, None, 3000)]


@pytest.mark.parametrize("body,status,error", [
    ("<html><p>no table here</p></html>", "failed", "no common-table table"),
    ("", "failed", "no common-table table"),
    (None, "failed", "no common-table table"),
    ('<table class="common-table"><tr><td>March 2021</td><td>1</td><td>1</td><td>1</td><td>1</td></tr></table>',
     "failed", "no tbody"),
    (PAGE.replace("February 2021", "Sept 2020"), "failed", "unreadable month label"),
    (PAGE.replace("March 2021", "&nbsp;"), "failed", "unreadable month label"),
    ('<table class="common-table"><tbody><tr><td colspan="5">No data yet</td></tr></tbody></table>',
     "no_data", None),
    ('<table class="common-table"><tbody></tbody></table>' + PAGE, "no_data", None),
])
def test_player_page_outcomes(spark, body, status, error):
    df = payloads(spark, [{"kind": "players", "appid": 7, "seq": 1, "body": body}])
    r = X.parse_player_pages(df).select("status", "error").first()
    assert (r[0], r[1]) == (status, error)


def test_player_page_http_errors(spark):
    df = payloads(spark, [{"kind": "players", "appid": 1, "seq": 1, "status": 404, "body": "<p>nf</p>"},
                          {"kind": "players", "appid": 2, "seq": 2, "status": None, "body": None},
                          {"kind": "players", "appid": 3, "seq": 3, "status": 503, "body": None}])
    got = {r.appid: (r.status, r.error) for r in X.parse_player_pages(df).collect()}
    assert got == {1: ("failed", "http 404"), 2: ("failed", "timeout"), 3: ("failed", "http 503")}


def test_table_reader_entities_and_nesting():
    page = ('<table class="x common-table y"><tbody><tr><td> A&amp;B </td><td>1&nbsp;</td>'
            '<td><b>2</b>,5</td><td></td><td>x</td><td>extra</td></tr></tbody></table>')
    status, rows = read_first_table(page)
    assert status == "ok" and rows == [["A&B", "1", "2,5", "", "x", "extra"]]
    assert read_first_table('<table class="common-tables"><tbody></tbody></table>')[0] == "no_table"


def details_body(appid, success=True, **data):
    return json.dumps({str(appid): {"success": success, "data": data}})


def test_details_fields_and_outcomes(spark):
    rows = [
        {"kind": "details", "appid": 1, "seq": 1, "body": details_body(
            1, name="One", type="game", is_free=False, developers=[" Dev A ", "Dev B"], publishers=[],
            price_overview={"initial": 1299}, recommendations={"total": 5},
            release_date={"coming_soon": False, "date": "Mar 5, 2021"},
            genres=[{"id": "1", "description": "Action"}, {"id": 23, "description": "Indie"},
                    {"id": "0", "description": "Zero"}, {"id": None, "description": "None"},
                    {"id": "5", "description": ""}, {"id": "", "description": "Empty"}],
            categories=[{"id": 2, "description": "Multi-player"}])},
        {"kind": "details", "appid": 2, "seq": 2, "body": details_body(2, success=False)},
        {"kind": "details", "appid": 3, "seq": 3, "body": details_body(99, name="other id")},
        {"kind": "details", "appid": 4, "seq": 4, "body": '{"4": {"success": true, "data": {"name": "trunc'},
        {"kind": "details", "appid": 5, "seq": 5, "status": 429, "body": "Too Many Requests"},
        {"kind": "details", "appid": 6, "seq": 6, "body": json.dumps(
            {"6": {"success": 1, "data": {"name": None, "price_overview": None, "release_date": None,
                                          "developers": None}}})},
    ]
    parsed = X.parse_details(payloads(spark, rows))
    got = {r.appid: (r.status, r.error) for r in parsed.collect()}
    assert got == {1: ("ok", None), 2: ("no_data", None), 3: ("no_data", None),
                   4: ("failed", "invalid json"), 5: ("failed", "http 429"), 6: ("ok", None)}
    one = parsed.filter("appid = 1").select(*X.DETAIL_FIELDS).first()
    assert tuple(one) == (1, "One", "game", False, False, "Mar 5, 2021", 1299, 5, "Dev A;Dev B", "")
    six = parsed.filter("appid = 6").select(*X.DETAIL_FIELDS).first()
    assert tuple(six) == (6, None, None, None, None, None, None, None, "", "")
    tags = [tuple(r) for r in X.extract_tags(X.choose_answers(parsed))
            .select("kind", "appid", "tag_id", "description").collect()]
    assert sorted(tags) == [("category", 1, 2, "Multi-player"), ("genre", 1, 1, "Action"),
                            ("genre", 1, 23, "Indie")]


def test_tag_dimension_first_description_wins(spark):
    rows = [{"kind": "details", "appid": 1, "seq": 5, "body": details_body(
                1, genres=[{"id": "70", "description": "Later"}])},
            {"kind": "details", "appid": 2, "seq": 2, "body": details_body(
                2, genres=[{"id": 70, "description": "First"}, {"id": "1", "description": "Known"}])}]
    tags = X.extract_tags(X.choose_answers(X.parse_details(payloads(spark, rows))))
    known = spark.createDataFrame([("genre", 1)], "kind string, tag_id bigint")
    got = [tuple(r) for r in X.build_tag_dimension(tags, known).collect()]
    assert got == [("genre", 70, "First")]
    assert X.build_tag_links(tags).count() == 3


def test_reviews(spark):
    s = {"num_reviews": 20, "review_score": 8, "total_positive": 9, "total_negative": 1, "total_reviews": 10}
    rows = [{"kind": "reviews", "appid": 1, "seq": 1, "body": json.dumps({"success": 1, "query_summary": s})},
            {"kind": "reviews", "appid": 2, "seq": 2, "body": json.dumps({"success": True})},
            {"kind": "reviews", "appid": 3, "seq": 3, "body": json.dumps({"success": 2, "query_summary": s})},
            {"kind": "reviews", "appid": 4, "seq": 4, "body": json.dumps({"success": 1, "query_summary": None})}]
    parsed = X.parse_reviews(payloads(spark, rows))
    got = {r.appid: (r.status,) + tuple(r[c] for c in X.REVIEW_FIELDS[1:]) for r in parsed.collect()}
    assert got == {1: ("ok", 20, 8, 9, 1, 10), 2: ("ok",) + (None,) * 5, 3: ("no_data", 20, 8, 9, 1, 10),
                   4: ("ok",) + (None,) * 5}


def test_catalog_pages(spark):
    p1 = {"response": {"apps": [{"appid": 0, "name": ""}, {"appid": 5, "name": "Five"},
                                {"appid": None, "name": "x"}, {"appid": 7}], "have_more_results": True,
                       "last_appid": 7}}
    p2 = {"response": {"apps": [{"appid": 5, "name": "Five (renamed)"}, {"appid": 7, "name": None}]}}
    rows = [{"kind": "catalog", "seq": 1, "body": json.dumps(p1)},
            {"kind": "catalog", "seq": 2, "body": json.dumps(p2)},
            {"kind": "catalog", "seq": 3, "status": 500, "body": "error"},
            {"kind": "catalog", "seq": 4, "body": '{"response": {"apps": [{"appid": 9'}]
    df = payloads(spark, rows)
    ids = [tuple(r) for r in collect.catalog_ids(df).collect()]
    assert ids == [(0, ""), (5, "Five (renamed)"), (7, "")]
    renames = [tuple(r) for r in X.catalog_renames(X.parse_catalog_pages(df)).collect()]
    assert renames == [(5, 2, "Five", "Five (renamed)")]
    cursors = {r.fetch_seq: tuple(r)[2:] for r in X.catalog_page_cursors(df).collect()}
    assert cursors == {1: (True, 4, True, 7), 2: (True, 2, False, None), 3: (False, None, None, None),
                       4: (False, None, None, None)}


def g(o, *keys):
    for k in keys:
        o = o.get(k) if isinstance(o, dict) else None
    return o


def names(v):
    return ";".join(x.strip() for x in v if x is not None) if isinstance(v, list) else ""


def _py_details(run_rows):
    """Brute-force details ingest with the json module."""
    chosen = {}
    for r in sorted(run_rows, key=lambda r: r["fetch_seq"]):
        if r["http_status"] != 200:
            continue
        try:
            body = json.loads(r["body"])
        except (TypeError, ValueError):
            continue
        entry = body.get(str(r["appid"])) if isinstance(body, dict) else None
        ok = isinstance(entry, dict) and (entry.get("success") is True
                                          or (entry.get("success") == 1 and entry.get("success") is not True
                                              and not isinstance(entry.get("success"), bool)))
        chosen[r["appid"]] = (ok, entry)
    out = {}
    for appid, (ok, entry) in chosen.items():
        if not ok:
            continue
        d = entry.get("data") or {}
        out[appid] = (appid, g(d, "name"), g(d, "type"), g(d, "is_free"), g(d, "release_date", "coming_soon"),
                      g(d, "release_date", "date"), g(d, "price_overview", "initial"),
                      g(d, "recommendations", "total"), names(g(d, "developers")), names(g(d, "publishers")))
    return out


def test_details_ingest_matches_brute_force(spark, sf001, workdir):
    raw = read_table(spark, sf001, "payloads").filter("kind = 'details' AND run_month = '2027-01'")
    want = _py_details([r.asDict() for r in raw.collect()])
    got = collect.details_ingest(spark, sf001, ws=Workspace(spark, workdir))
    got = {r.appid: tuple(r) for r in got.collect()}
    assert got == want


def test_pages_are_read_a_few_at_a_time():
    import pandas as pd
    page = '<table class="common-table"><tbody><tr><td>a</td></tr></tbody></table>'  # made up for this test
    frames = list(table_reader(at_once=4).func(iter([pd.Series([page] * 9 + [None]), pd.Series([], dtype=object)])))
    assert [len(f) for f in frames] == [4, 4, 2]
    assert pd.concat(frames)["status"].tolist() == ["ok"] * 9 + ["no_table"]


CELLS = '<tr class="odd"><td class="a b"> 1 </td>\n<td>2,5</td></tr>'


@pytest.mark.parametrize("page,rows", [
    ("<tbody>" + CELLS * 3 + "</tbody>", [["1", "2,5"]] * 3),
    ("<tbody>" + CELLS + "<tr><td>A&amp;B</td><td><b>x</b>y</td></tr>" + CELLS + "</tbody>", [["1", "2,5"], ["A&B", "xy"], ["1", "2,5"]]),
    ("<tbody>" + CELLS + "<tr><td>open" + CELLS + "</tbody>" + CELLS, [["1", "2,5"], ["open"], ["1", "2,5"]]),
    ("<!-- <tbody>" + CELLS + " --><tbody>" + CELLS + "</tbody>", [["1", "2,5"]]),
    ("<script>'<tbody>" + CELLS + "'</script><tbody></tbody>", []),
    ('<tbody title=">"><table><tbody>' + CELLS + "</tbody></table></tbody>", []),
    ("<tbody><tr><th>h</th><td>1</td></tr><tr></tr>" + CELLS, [["1"], [], ["1", "2,5"]]),
])
def test_rows_of_plain_cells_read_like_all_others(page, rows):
    assert read_first_table('<table class="common-table">' + page + "</table>") == ("ok", rows)


def test_workers_get_few_pages_at_once(spark):
    """An Arrow batch would hand a worker thousands of pages; otherwise it is a hundred, however many are stored together."""
    from pyspark.util import PythonEvalType

    assert page_reader().evalType == PythonEvalType.SQL_BATCHED_UDF
    df = payloads(spark, [{"kind": "players", "appid": 7, "seq": 1, "body": PAGE}])
    assert "ArrowEvalPython" not in X.parse_player_pages(df)._jdf.queryExecution().toString()
