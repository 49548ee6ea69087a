"""Archives, vectors and tool calls on small made-up rows with odd ones among them."""

import hashlib

import numpy as np

from gamepulse.llm import neighbours, toolcalls, vectordup, warc


def test_archives_round_trip(spark, workdir, monkeypatch):
    monkeypatch.setattr(warc, "BLOCK", 7)
    page = "<p>é</p>\r\n\r\n" * 20
    rows = [(5, "http://www.a.example/x?q=1#top", page), (3, "https://b.example", page), (9, None, page), (4, "http://b.example/", None),
            (6, "http://b.example/", "short"), (7, "http://b.example/", "short"), (8, "", ""), *((100 + i, f"http://s{i % 3}.example/{i}", f"{i}" * 80) for i in range(40))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    files = warc.write_index(warc.write_archives(pages, workdir), workdir)
    got = {int(r.id): r for r in warc.lookup(workdir, files, pages, key="page_id").collect()}
    assert len(got) == len(rows)
    for i, _, html in rows:
        data = (html or "").encode()
        kind = ("revisit", "3") if html == page and i != 3 else ("response", None)
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert (got[i].record_type, got[i].refers_to) == kind
        assert got[i].payload == (None if kind[0] == "revisit" else html or "")
    wanted = spark.createDataFrame([("https://www.b.example/",), ("http://nowhere.example/",)], "url string")
    assert sorted(int(r.id) for r in warc.lookup(workdir, files, wanted).collect()) == [3, 4, 6, 7]


def vectors(spark):
    rng = np.random.default_rng(0)
    base = rng.standard_normal((150, 16))
    base[50:90] = base[0] + 0.04 * rng.standard_normal((40, 16))
    rows = [(i, [float(x) for x in v], i % 2) for i, v in enumerate(base)] + [(200 + i, [float(x) for x in base[0]], 0) for i in range(12)]
    odd = [(300, None, 0), (301, [0.0] * 16, 0), (302, [float("nan")] * 16, 0), (303, [1.0], 0), (304, rows[0][1], None), (305, [None] * 16, 0)]
    return rows, odd, spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")


def test_near_vectors_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vectordup, "BLOCK", 10)  # long lists are dealt as pairs of blocks
    rows, odd, table = vectors(spark)
    got = {r.vec_id: r for r in vectordup.near_vectors(table).collect()}
    x = np.array([v for _, v, _ in rows])
    x /= np.linalg.norm(x, axis=1)[:, None]
    label = np.array([g for *_, g in rows])
    near = (x @ x.T >= 0.98) & (label[:, None] == label)
    for i, (key, *_) in enumerate(rows):
        assert got[key].n_links == near[i].sum() - 1
        reach = near[i]
        while (near[reach].any(0) != reach).any():
            reach = near[reach].any(0)
        assert got[key].component_id == min(rows[j][0] for j in np.flatnonzero(reach))
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i, *_ in odd)


def test_two_near_vectors_are_linked(spark):
    table = spark.createDataFrame([(1, [1.0, 0.0], "a"), (2, [1.0, 0.04], "a")], "vec_id long, embedding array<double>, label string")
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in vectordup.near_vectors(table).collect()) == [(1, 1, 1), (2, 1, 1)]


def test_the_neighbour_graph_settles(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 32)  # first neighbours are poor, as in a large table
    monkeypatch.setattr(neighbours, "DEGREE", 8)
    x = np.random.default_rng(5).standard_normal((3000, 6))
    nodes = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "node long, vector array<double>")
    links = neighbours.neighbour_graph(nodes).toPandas()
    x /= np.linalg.norm(x, axis=1)[:, None]
    score = x @ x.T
    np.fill_diagonal(score, -1)
    nearest = np.argpartition(-score, 8, axis=1)[:, :8]
    found = np.mean([len(set(g) & set(nearest[i])) / 8 for i, g in links.groupby("node").other])
    assert found > 0.9, found


def test_neighbours_equal_brute_force(spark):
    rows, _, table = vectors(spark)
    got = neighbours.nearest_neighbours(table, table.where("vec_id % 50 = 0")).toPandas()
    usable = [*rows, (304, rows[0][1], None)]
    x, ids = np.array([v for _, v, _ in usable]), np.array([i for i, *_ in usable])
    x /= np.linalg.norm(x, axis=1)[:, None]
    for q in (0, 50, 100, 200):
        score = (x @ x[ids == q][0]).round(12)
        order = [i for i in np.lexsort((ids, -score)) if ids[i] != q][:5]
        assert got[got.query_id == q].sort_values("rank").vec_id.tolist() == ids[order].tolist()


def test_tied_neighbours_go_to_the_smallest_ids(spark):
    rng = np.random.default_rng(3)
    rows = [(i, [1.0, *(np.eye(60)[i] * 2)]) for i in range(60)] + [(100, [1.0] + [0.0] * 60)]
    table = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in (rows[j] for j in rng.permutation(61))], "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(table, table.where("vec_id = 100")).orderBy("rank").collect()
    assert [r.vec_id for r in got] == [0, 1, 2, 3, 4]


def test_tool_calls_are_ordered_and_checked(spark):
    """Some calls are deliberately broken."""
    calls = spark.createDataFrame(
        [(1, "a", 1, "f", '{"y": 1, "x": "q"}', None), (1, "b", 2, "f", '{"x": "1", "y": 2.5}', ["a"]), (1, "c", 3, "f", '{"x": 3}', ["b", "a"]),
         (1, "d", 4, "g", "{}", ["e"]), (1, "e", 4, "g", "{}", ["d"]), (1, "h", 5, "nope", "{}", []), (2, "k", 1, "g", "{}", ["zz"]),
         (2, "m", 1, "g", " { } ", []), (2, "m", 7, "g", "{", []), (2, "n", 1, "f", "{", []), (None, "o", 1, "g", "{}", None), (3, "p", 1, "g", '{"z": 1}', None),
         (3, "q", 1, "f", "{}", None), (3, "r", 1, "g", "{}", None)],
        "conv_id long, call_id string, turn long, name string, arguments string, needs array<string>")
    results = spark.createDataFrame([(1, "a", 2, 'ok "x"'), (1, "b", 3, None), (2, "m", 9, "z"), (9, "a", 1, "stray")], "conv_id long, call_id string, turn long, content string")
    schemas = spark.createDataFrame([("f", "x", "string", True), ("f", "y", "number", False), ("g", None, None, None)], "name string, parameter string, type string, required boolean")
    got = {(r.conv_id, r.call_id): r for r in toolcalls.link_tool_calls(calls, results, schemas).collect()}
    assert {k[1]: (r.level, r.status) for k, r in got.items()} == {
        "a": (0, "ok"), "b": (1, "ok"), "c": (2, "wrong_type"), "d": (None, "cycle"), "e": (None, "cycle"), "h": (0, "unknown_tool"), "k": (0, "missing_need"),
        "m": (0, "ok"), "n": (0, "invalid_json"), "p": (0, "unknown_argument"), "q": (0, "missing_argument"), "r": (0, "no_result")}
    assert got[1, "a"].record == '{"arguments":{"x":"q","y":1},"id":"a","name":"f","needs":[],"result":"ok \\"x\\"","status":"ok"}'
