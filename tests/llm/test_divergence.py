"""The word use of made-up sources, against whole-number arithmetic term by term."""

import random
import re
from collections import Counter, defaultdict

import pytest

from gamepulse.llm import divergence


def brute(rows):
    """The expected rows; `rows` are (lang, source, text)."""
    counts, docs, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for lang, source, text in rows:
        lang, source = lang or "", source or ""
        terms = re.findall("[a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        counts[lang, source].update(terms)
        docs[lang].update(set(terms))
        groups[lang].add(source)
    out = []
    for lang, sources in groups.items():
        kept = [t for t, n in docs[lang].items() if n >= 3]
        total = {s: sum(counts[lang, s][t] for t in kept) + len(kept) for s in sources}
        share = {s: {t: 1 + 10**9 * (counts[lang, s][t] + 1) // total[s] for t in kept} for s in sources}
        everywhere = {t: 1 + 10**9 * (sum(counts[lang, s][t] for s in sources) + 1) // (sum(total.values()) - len(kept) * (len(sources) - 1)) for t in kept}
        for s in sources:
            pairs = [(o, sum((share[s][t] - share[o][t])**2 // share[o][t] for t in kept)) for o in sources if o != s]
            terms = [(t, (share[s][t] - q)**2 // q) for t, q in everywhere.items() if counts[lang, s][t] and share[s][t] > q]
            for part, found, most in (("pair", pairs, len(pairs)), ("term", terms, divergence.TOP_TERMS)):
                found = sorted(found, key=lambda x: (-x[1], x[0].encode()))[:most]
                out += [(lang, s, part, item, value, i + 1) for i, (item, value) in enumerate(found)]
    return sorted(out)


@pytest.mark.parametrize("block, tile, top", [(8192, 64, 200), (16, 2, 5)])
def test_divergence_equals_term_by_term_sums(spark, monkeypatch, block, tile, top):
    for name, value in (("BLOCK", block), ("TILE", tile), ("TOP_TERMS", top)):
        monkeypatch.setattr(divergence, name, value)  # small ones make several blocks and tiles
    rng = random.Random(2)
    terms = ["".join(rng.choices("abÉé", k=rng.randint(1, 4))) for _ in range(90)]
    rows = [(rng.choice(["aa", "aa", "bb"]), f"s{min(rng.randrange(9), 5)}", " ".join(rng.choices(terms[:rng.choice([20, 90])], k=30)) + "! 12 A.B") for _ in range(80)]
    rows += [("aa", "s1", rows[0][2])] * 3 + [("aa", "new", None), (None, None, "x y"), (None, "s1", ""), ("cc", "alone", "one two " * 20_000), ("dd", "", "?")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, source string, text string, term int")
    got = sorted((r.lang, r.source, r.part, r.item, r.value, r["rank"]) for r in divergence.source_divergence(docs).collect())
    assert got == brute(rows)


def test_no_documents(spark):
    assert divergence.source_divergence(spark.createDataFrame([], "lang string, source string, text string")).count() == 0


def test_shares_of_very_large_counts():
    import numpy as np
    counts, total = np.array([0, 5 * 10**12, 10**14 - 1]), np.int64(10**14)
    assert divergence.shares(counts, total).tolist() == [1 + 10**9 * (int(c) + 1) // 10**14 for c in counts]
