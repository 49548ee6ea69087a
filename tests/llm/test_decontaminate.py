"""Benchmark passages in made-up texts, against a search that tries every window at every word."""

import random
import re

import pytest

from gamepulse.llm import decontaminate

WORD = re.compile("[0-9a-z\x80-\U0010ffff]+")


def brute(text, items):
    words = list(WORD.finditer(re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")))
    hit, found = set(), set()
    for key, item in items:
        asked = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), item or ""))
        size = min(10, len(asked))
        windows = {tuple(asked[i:i + size]) for i in range(len(asked) - size + 1)} if asked else set()
        for i in range(len(words) - size + 1):
            if tuple(w[0] for w in words[i:i + size]) in windows:
                hit |= set(range(i, i + size))
                found.add(key)
    return len(words), len(hit), sorted(found), [(words[i].start(), words[max(j for j in range(i, len(words)) if set(range(i, j + 1)) <= hit)].end())
                                                 for i in sorted(hit) if i - 1 not in hit]


@pytest.mark.parametrize("part", [1 << 20, 60])
def test_passages_equal_brute_force(spark, monkeypatch, part):
    monkeypatch.setattr(decontaminate, "PART_BYTES", part)  # the smaller one makes several automata
    rng = random.Random(3)
    items = [(f"q{i}", " ".join(rng.choices(["Ab", "é", "c3", "dd"], k=rng.choice([4, 9, 10, 14])))) for i in range(12)]
    texts = [" ".join(rng.choices(["ab", "É", "é", "C3", "dd"], k=60)) for _ in range(60)]
    texts += [f"{a[1]}!" for a in items] + [items[0][1].replace(" ", " -- "), "x" + items[1][1], "one two " * 30_000 + items[2][1].upper().replace("É", "é")]
    texts += ["Ab é", "c3 dd Ab é", None, "", " .,\n"]  # neighbours in the table that only together hold an item
    items += [("odd", None), ("odd", ""), ("odd", "?!"), (None, "ab"), ("q0", items[0][1]), ("one", "Ab é c3")]
    docs = spark.createDataFrame([(i, t, "kept", i) for i, t in enumerate(texts)], "id long, body string, lang string, items long").coalesce(1)
    got = decontaminate.find_passages(docs, spark.createDataFrame(items, "item_id string, text string"), text="body").collect()
    assert len(got) == len(texts)
    for r in got:
        expected = brute(r.body, [(k, t) for k, t in items if k is not None]) if len(r.body or "") < 10_000 else None
        if expected:
            assert (r.n_words, r.n_hit, r["items"], [tuple(p) for p in r.passages]) == expected
        else:
            assert r.n_words > 60_000 and r.n_hit >= 4 and "q2" in r["items"]
        assert r.lang == "kept"


def test_empty_tables_and_large_benchmarks(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "some text")], "item_id long, text string")
    assert [(r.n_words, r.n_hit, r["items"]) for r in decontaminate.find_passages(docs, items.limit(0)).collect()] == [(2, 0, [])]
    assert decontaminate.find_passages(docs.limit(0), items).count() == 0
    monkeypatch.setattr(decontaminate, "MOST_BYTES", 5)
    with pytest.raises(ValueError):
        decontaminate.find_passages(docs, items)
