"""Hard negatives among made-up vectors, against sorting all pairs."""

import numpy as np
import pytest

from gamepulse.llm import hardnegatives


def brute(rows, anchors):
    out = []
    for a, label, v in rows:
        if a not in anchors:
            continue
        scored = sorted(((-int(np.dot(v, w)), key, other) for key, other, w in rows if key != a))
        positives = [(key, -s) for s, key, other in scored if other == label][:5]
        for positive, high in positives:
            fit = [(key, -s) for s, key, other in scored if other != label and 50 * high <= -100 * s <= 95 * high][:3]
            out += [(a, positive, i + 1, key, high, s) for i, (key, s) in enumerate(fit)]
    return sorted(out)


@pytest.mark.parametrize("length, blocks", [(5, (7, 30)), (70, (1000, 1000))])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, length, blocks):
    monkeypatch.setattr(hardnegatives, "ANCHORS", blocks[0])
    monkeypatch.setattr(hardnegatives, "ROWS", blocks[1])
    monkeypatch.setattr(hardnegatives, "PAIRS", 500)
    rng = np.random.default_rng(1)
    centres = rng.normal(0, 60, (6, length))
    rows = [(i, "ab"[i % 2] if i % 9 else "c", np.rint(centres[i % 6] + rng.normal(0, 40, length)).astype(int).tolist()) for i in range(150)]
    rows += [(200 + i, "ab"[i % 2], rows[0][2]) for i in range(12)] + [(300, "a", [0] * length), (301, "alone", rows[1][2]), (302, "a", [10**6] * length)]  # ties, a zero vector, a large one
    odd = [rows[5], (400, None, rows[0][2]), (401, "a", None), (402, "a", [None] * length), (403, "a", [1]), (None, "a", rows[0][2]), (404, "a", [])]
    table = spark.createDataFrame([(*r, 0) for r in rows + odd], "vec_id long, label string, vector array<long>, score int")
    got = sorted(tuple(r) for r in hardnegatives.hard_negatives(table, table["vec_id"] % 4 == 0).collect())
    expected = brute(rows, {i for i, *_ in rows if i % 4 == 0})
    assert expected and got == expected
    assert hardnegatives.hard_negatives(table.limit(0), table["vec_id"] % 4 == 0).count() == 0


def test_codes_bound_the_scores_and_rule_rows_out():
    import pyarrow as pa
    rng = np.random.default_rng(2)
    vectors = np.rint(rng.normal(0, 40, (400, 96))).astype(np.int64)
    vectors[1:20] = vectors[0] + rng.integers(-9, 9, (19, 96))

    def coded(codes):
        bits, aligned, rest = hardnegatives.encode(vectors, codes)
        return hardnegatives.Coded(pa.table({"key": np.arange(400), "label": np.zeros(400), "vector": pa.array(vectors.tolist()), "aligned": pa.array(aligned.tolist()),
                                             "bits": [b.tobytes() for b in bits], "rest": rest}))

    estimate, slack = coded(6).estimates(slice(0, 400), coded(4))
    exact = vectors @ vectors.T
    assert (abs(exact - estimate) <= slack).all()
    assert (estimate + slack)[0, 20:].max() < exact[0, :20].min()
