"""Edge cases of the column rules, on rows built here."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from gamepulse.functions.columns import (cents_to_dollars, clean_numeric, free_or_paid, join_name_list,
                                         months_since, parse_release_date, price_bucket)

D = dt.date


@pytest.mark.parametrize("text,want", [
    (None, None), ("", None), ("COMING SOON", None), ("To be announced", None), ("TBA", None),
    ("2021", D(2021, 1, 1)), ("Q1 2021", D(2021, 1, 1)), ("Q4 2021", D(2021, 10, 1)),
    ("March 2021", D(2021, 3, 1)), ("march 2021", D(2021, 3, 1)), ("March  2021", D(2021, 3, 1)),
    ("Mar 5, 2021", D(2021, 3, 5)), ("Mar 05, 2021", D(2021, 3, 5)), ("MAR 5, 2021", D(2021, 3, 5)),
    ("Sep  18, 2025", D(2025, 9, 18)),
    ("5 Mar, 2021", None), ("March 5, 2021", None), ("q1 2021", None), ("Q5 2021", None),
    ("2021\n", None), (" Oct 12, 2024", None), ("Dec 28, 2026\n", None),
    ("Spring 2021", None), ("Mar 2021", None), ("Feb 30, 2021", None), ("0000", None),
    ("Q1 0000", None), ("Feb 29, 2024", D(2024, 2, 29)), ("Feb 29, 2023", None),
    ("2016年5月17日", None), ("3 févr. 2026", None),
])
def test_release_dates(spark, text, want):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_release_date("t")).first()[0] == want


@pytest.mark.parametrize("release,month,want", [
    (D(2020, 3, 15), D(2020, 2, 1), -1), (D(2020, 3, 15), D(2020, 3, 1), 0),
    (D(2020, 3, 15), D(2020, 4, 1), 0), (D(2020, 3, 15), D(2020, 5, 1), 1),
    (D(2020, 3, 15), D(2023, 4, 1), 36), (D(2020, 3, 15), D(2023, 5, 1), 37),
    (D(2020, 3, 1), D(2020, 2, 1), -1), (D(2020, 3, 1), D(2020, 3, 1), 0),
    (D(2020, 3, 1), D(2020, 4, 1), 1), (D(2020, 1, 31), D(2020, 3, 1), 1),
    (D(2020, 3, 31), D(2020, 4, 1), 0), (D(2021, 6, 10), D(2019, 1, 1), -29),
])
def test_months_since_release(spark, release, month, want):
    df = spark.createDataFrame([(release, month)], "r date, m date")
    assert df.select(months_since("m", "r")).first()[0] == want


def test_months_since_matches_definition(spark):
    """Against the definition by repeated month addition, over many pairs."""
    import calendar

    def add(d, n):
        y, m = divmod(d.month - 1 + n, 12)
        y += d.year
        return D(y, m + 1, min(d.day, calendar.monthrange(y, m + 1)[1]))

    def brute(month, release):
        if month >= release:
            n = 0
            while add(release, n + 1) <= month:
                n += 1
            return n
        n = 0
        while add(month, n + 1) <= release:
            n += 1
        return -n

    pairs = [(D(2019, 1, 1) + dt.timedelta(days=7 * i), D(2018 + i % 4, 1 + i % 12, 1)) for i in range(300)]
    df = spark.createDataFrame(pairs, "r date, m date")
    got = [r[0] for r in df.select(months_since("m", "r")).collect()]
    assert got == [brute(m, r) for r, m in pairs]


@pytest.mark.parametrize("is_free,price,tier,model", [
    (True, None, "Free", "Free"), (True, "19.99", "Free", "Free"),
    (False, "0.00", "Budget", "Paid"), (False, "9.99", "Budget", "Paid"),
    (False, "10.00", "Mid-Tier", "Paid"), (False, "29.99", "Mid-Tier", "Paid"),
    (False, "30.00", "Premium", "Paid"), (False, "59.99", "Premium", "Paid"),
    (False, "60.00", "High-End", "Paid"), (False, None, "High-End", "Paid"),
    (None, "5.00", "Budget", "Paid"),
])
def test_price_tier_and_model(spark, is_free, price, tier, model):
    df = spark.createDataFrame([(is_free, Decimal(price) if price else None)], "f boolean, p decimal(10,2)")
    r = df.select(price_bucket("f", "p"), free_or_paid("f")).first()
    assert (r[0], r[1]) == (tier, model)


@pytest.mark.parametrize("text,want", [
    ("1,234.5", 1234.5), ("+12.3%", 12.3), ("-4.5%", -4.5), ("+Inf%", float("inf")),
    ("-inf", float("-inf")), ("2,100", 2100.0), ("+250.5", 250.5),
    ("-", None), ("", None), ("n/a", None), ("NaN", None), ("1d", None), (None, None),
])
def test_clean_numeric(spark, text, want):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(clean_numeric("t")).first()[0] == want


def test_cents_to_dollars_exact(spark):
    df = spark.createDataFrame([(1299,), (0,), (None,), (5999,), (100000000,)], "c int")
    got = [r[0] for r in df.select(cents_to_dollars("c")).collect()]
    assert got == [Decimal("12.99"), Decimal("0.00"), None, Decimal("59.99"), Decimal("1000000.00")]


def test_join_name_list(spark):
    rows = [(["  Studio A ", "B\t"],), ([],), (None,), (["Ünï Côdé", None, " x"],)]
    df = spark.createDataFrame(rows, "a array<string>")
    assert [r[0] for r in df.select(join_name_list("a")).collect()] == ["Studio A;B", "", "", "Ünï Côdé;x"]


def test_no_python_in_core_plans(spark, sf001):
    """Report plans stay inside the JVM: no Python evaluation, no cartesian product."""
    from gamepulse.plans import reports
    for job in (reports.lifecycle_chart, reports.pricing_profile, reports.studio_profile):
        plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_scan_prunes_columns(spark, sf001):
    from gamepulse.plans import reports
    plan = reports.monthly_platform_totals(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<appid:bigint,month:string,avg_players:double,load_seq:bigint>" in plan
