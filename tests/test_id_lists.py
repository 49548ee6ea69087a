"""Id lists in CSV files, and collecting only the apps on them; all rows are made up."""

from gamepulse.operators import incremental as I
from gamepulse.plans import collect
from gamepulse.schemas import FETCH_LEDGER, PAYLOADS
from gamepulse.sources.files import listed_ids, read_id_column
from gamepulse.sources.store import Workspace


def test_ids_of_lists(spark):
    files = ['appid,name\r\n1,"a, b"\r\n x,b\r\n +2 ,c\r\n-3,\r\n,\r\n1,again\r\n4.0,d\r\n99999999999999999999,e\r\n', "name,appid\nz,5\nshort\n\n\"\n\",6\n", "genre_id\n7\n", "", None]
    table = spark.createDataFrame([(t,) for t in files], "content string")
    assert sorted(r.appid for r in listed_ids(table).collect()) == [-3, 1, 2, 5, 6]
    assert listed_ids(table, column="genre_id").columns == ["genre_id"]
    assert listed_ids(table.limit(0)).count() == 0


def test_ids_of_files(spark, workdir):
    for name, text in (("a.csv", "appid,name\n1,x\n2,\"y\nz\"\n"), ("b.csv", "name,appid\nq,2\nq,3\n")):
        with open(f"{workdir}/{name}", "w") as f:
            f.write(text)
    assert sorted(r.appid for r in read_id_column(spark, workdir).collect()) == [1, 2, 3]
    assert read_id_column(spark, f"{workdir}/none.csv", missing_ok=True).count() == 0


def test_only_listed_apps_are_collected(spark, workdir):
    class Staging:
        payloads = spark.createDataFrame(
            [("r", "reviews", a, i, None, status, body) for i, (a, status, body) in enumerate([
                (1, 200, '{"success": 1, "query_summary": {"total_reviews": 5}}'), (2, 200, '{"success": 2}'), (3, 500, None), (4, 200, "{"), (9, 200, '{"success": 1}')])], PAYLOADS)
        fetch_ledger = spark.createDataFrame([("r", "reviews", 5), ("r", "details", 1), ("q", "reviews", 6)], FETCH_LEDGER)
        genres, categories = (spark.createDataFrame([], f"{c} long") for c in ("genre_id", "category_id"))

    ws, listed = Workspace(spark, workdir), spark.createDataFrame([(i,) for i in range(1, 7)], "appid long")
    left = {(r.kind, r.appid) for r in collect.collect_listed(ws, Staging, listed, "r").collect()}
    assert left == {("reviews", i) for i in (3, 4, 6)} | {("details", i) for i in range(2, 7)} | {("players", i) for i in range(1, 7)}
    assert [r.total_reviews for r in ws.read_run(*collect.RUN_OUTPUTS["reviews"], "r").collect()] == [5]
    assert {r.appid for r in I.ledger_ids(ws.ledger(Staging.fetch_ledger), "r", "reviews").collect()} == {1, 2, 5}
