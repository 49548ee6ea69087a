"""The stages of the corpus pipeline, and all operators on empty tables, on made-up rows with odd ones among them."""

import os
import random

import pytest

import corpus_pipeline
from gamepulse.llm import bpe, licences, mixing, neardup, neighbours, quality, toolcalls, toxicity, vectordup, warc

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, "
          "tokens int, rate string, membership int, perplexity string, threshold int, accepted int, _text int, _score int, ids int")


def documents():
    """Made-up prose; every tenth text carries an invented insult, every tenth is noise, and some are copies."""
    rng, rows = random.Random(3), []
    for i in range(300):
        text = " ".join("".join(rng.choices(["ta", "ro", "mi", "en", "lu"], k=rng.randint(1, 3))) for _ in range(rng.randint(30, 60)))
        text = text + " grobnak vile grobnak" if i % 10 == 0 else "#|$%& 77 " * 50 if i % 10 == 5 else text
        rows.append((i, text, "en" if i % 2 else "de"))
    rows += [(300 + i, rows[1][1] + " x" * i, "en") for i in range(3)]
    odd = [(400, None, "en"), (401, "", None), (402, " \n ", "de"), (None, "rota mien lulu taro miro", "en"), (403, "mita roen " * 30_000, "de")]
    return rows + odd + [rows[2], rows[2]]


def test_stages_handle_odd_rows_and_clashing_columns(spark, workdir):
    rows = documents()
    docs = spark.createDataFrame([(*r, "made up", 9, 1, "r", 2, "p", 3, 4, 5, 6, 7) for r in rows], SCHEMA)
    spark.createDataFrame([(i, int(i % 10 == 0), int(i % 10 != 5)) for i in range(300)], "doc_id long, toxic int, quality int").write.parquet(f"{workdir}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES:
        empty = stage(spark, docs.limit(0), workdir)
        assert empty.count() == 0, name
        stage(spark, docs, workdir).write.parquet(f"{workdir}/{name}")
        columns = docs.columns
        docs = spark.read.parquet(f"{workdir}/{name}")
        if name != "tokens":
            assert docs.columns == columns
            assert docs.select("tokens", "rate", "perplexity", "_text", "_score", "ids").distinct().collect() == [(1, "r", "p", 5, 6, 7)]
        kept = [r.doc_id for r in docs.select("doc_id").collect()]
        assert {400, 401} <= set(kept), name
        if name == "toxicity":
            assert not any(i % 10 == 0 for i in kept if i is not None and i < 300)
        if name == "quality":
            assert not any(i % 10 == 5 for i in kept if i is not None and i < 300)
        if name == "near_duplicates":
            assert kept.count(2) == 1 and kept.count(1) == 1 and not {300, 301, 302} & set(kept)
    assert len({i for i in kept if i is not None and i < 300}) > 220


def test_copies_similar_by_four_fifths_are_dropped(spark, workdir):
    text = [f"word{i}" for i in range(104)]
    docs = spark.createDataFrame([(1, " ".join(text), "en"), (2, " ".join(text[:86]), "en"), (3, " ".join(text[:60]), "en")], "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in corpus_pipeline.drop_near_copies(spark, docs, workdir).collect()) == [1, 3]


def test_operators_on_empty_tables(spark, workdir):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label string")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    calls = spark.createDataFrame([], "conv_id long, call_id string, turn long, name string, arguments string, needs array<string>")
    results = spark.createDataFrame([], "conv_id long, call_id string, turn long, content string")
    schemas = spark.createDataFrame([], "name string, parameter string, type string, required boolean")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    labelled = docs.selectExpr("doc_id", "lang as domain", "1 as toxic")
    for found in (warc.lookup(workdir, warc.write_index(warc.write_archives(pages, workdir), workdir), pages, key="page_id"),
                  quality.fit_quality(docs, labelled).judge(docs), toxicity.fit_toxicity(docs, labelled).score(docs), licences.scan_licences(docs),
                  mixing.mix(docs, labelled, {"en": 1.0}), neardup.near_duplicates(docs), neighbours.nearest_neighbours(vectors, vectors),
                  bpe.decode(bpe.encode(docs, path), path), vectordup.near_vectors(vectors), toolcalls.link_tool_calls(calls, results, schemas)):
        assert found.count() == 0


@pytest.mark.parametrize("column", ["node", "vector", "id", "score", "n_links"])
def test_vector_operators_ignore_other_columns(spark, column):
    table = spark.createDataFrame([(i, [1.0, float(i % 3)], "a", "other") for i in range(9)], f"vec_id long, embedding array<double>, label string, {column} string")
    assert vectordup.near_vectors(table).where("n_links = 2").count() == 9
    if column == "node":
        assert neighbours.nearest_neighbours(table, table, k=2).count() == 18
