import math
from decimal import Decimal


def norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    return v


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def sort_key(row):
    return [(x is None, str(type(x).__name__) if not isinstance(x, (int, float)) else "num",
             round(x, 6) if isinstance(x, float) else x) if not isinstance(x, str) else (False, "str", x)
            for x in row]


def rows_equal(left, right):
    """Multiset equality of rows, floats compared with a relative tolerance."""
    a = sorted([tuple(norm(v) for v in r) for r in left], key=lambda r: [str(k) for k in sort_key(r)])
    b = sorted([tuple(norm(v) for v in r) for r in right], key=lambda r: [str(k) for k in sort_key(r)])
    if len(a) != len(b):
        return False, f"{len(a)} rows vs {len(b)}"
    for x, y in zip(a, b):
        if len(x) != len(y) or not all(_close(p, q) for p, q in zip(x, y)):
            return False, f"{x} != {y}"
    return True, ""


def made_up_core(spark, apps, seed):
    """A core model of made-up games: five to nine months each, with nulls, shared names and repeated genre descriptions."""
    import datetime as dt
    import random

    from gamepulse.operators.core import Core
    from gamepulse.schemas import APP_COMBINED_DETAILS, PLAYER_METRICS, TAG_DIMENSION, TAG_LINK

    rng = random.Random(seed)

    def maybe(value, share=0.15):
        return None if rng.random() < share else value

    details = [(a, maybe(f"game {a % 7}"), maybe(rng.random() < 0.4), None, maybe(dt.date(2020, 1, 1) + dt.timedelta(rng.randint(0, 150))),
                maybe(Decimal(rng.choice([0, 5, 10, 25, 30, 59, 60]))), maybe(rng.randint(0, 99)), maybe(rng.randint(0, 9)), maybe(rng.randint(0, 50)),
                maybe(rng.randint(0, 50)), maybe(rng.choice([0, 50, 100])), "one;two", None) for a in apps]
    metrics = [(a, dt.date(2020 + (m + 5) // 12, (m + 5) % 12 + 1, 1), maybe(rng.randint(0, 4000) / 4), None, maybe(1.5), maybe(rng.randint(0, 9000)))
               for a in apps for m in rng.sample(range(14), rng.randint(5, 9))]
    dims = [("genre", 1, "Action"), ("genre", 2, "Action"), ("genre", 3, "Puzzle"), ("category", 1, "Solo")]
    links = [(kind, a, i) for a in apps for kind, i, _ in dims if rng.random() < 0.7]
    return Core(*(spark.createDataFrame(rows, schema) for rows, schema in ((details, APP_COMBINED_DETAILS), (metrics, PLAYER_METRICS), (dims, TAG_DIMENSION), (links, TAG_LINK))))
