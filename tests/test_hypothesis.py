"""Hypothesis-generated batches: Spark expressions agree with plain Python."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import brute
from tickbook.functions.labels import money_label, plain_label
from tickbook.functions.numbers import decimal_text_to_double

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(st.text(alphabet="0123456789.eE+- \t,xN", max_size=10), min_size=1, max_size=300))
def test_decimal_text_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(decimal_text_to_double(F.col("t")), decimal_text_to_double(F.col("t"), True)).collect()
    assert [tuple(r) for r in got] == [(brute.decimal_text(t), brute.decimal_text(t, blanks=True)) for t in texts]


@SETTINGS
@given(st.lists(st.one_of(st.floats(min_value=-1e12, max_value=1e12), st.just(float("nan"))),
                min_size=1, max_size=300))
def test_labels_match_python_formatting(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = df.select(plain_label(F.col("v")), money_label(F.col("v"))).collect()
    want = [("nan", "$nan") if math.isnan(v) else (f"{v:.2f}", f"${v:,.2f}") for v in values]
    assert [tuple(r) for r in got] == want
