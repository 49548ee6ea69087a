"""The collectors' CSV files: records, typed rows, loading, and writing a run's answers."""

import csv
import glob
import io
import math
from hypothesis import strategies as st
from pyspark.sql import functions as F
from gamepulse.functions.columns import parse_release_date
from gamepulse.functions.sql import register_functions
from gamepulse.plans.load import read_core
from gamepulse.sources.staging import load_staging

FIELD = st.text(st.sampled_from('ab,"\n\r\\ é'), max_size=6)


def test_sql_function_agrees_with_the_column_form(spark, sf001):
    register_functions(spark)
    # Texts made up for this test, besides the stored ones.
    odd = ["0000", "2020", "2020\n", "Q1 2020", "Q4  0000", "q1 2020", "May 2020", "mAY 2020", "Mayo 2020", "Feb 29, 2021", "feb 29, 2020", "Jun 31, 2020", "", None]
    texts = load_staging(spark, sf001).table("app_details").select("release_date").union(spark.createDataFrame([(t,) for t in odd], "t string"))
    both = texts.select("release_date", F.expr("format_release_date(release_date)").alias("a"), parse_release_date("release_date").alias("b"))
    assert both.where("not a <=> b").collect() == []
    assert both.where("a is not null").count() > 100
