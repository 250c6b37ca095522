"""Column functions against Python: rounding, percentage change and number text."""

from __future__ import annotations

import math

from hypothesis import given, settings
from hypothesis import strategies as st

from yearwise.functions.numeric import (
    format_fixed,
    format_short,
    pct_change_diff,
    pct_change_ratio,
    round_exact,
)

finite = st.floats(min_value=-1e12, max_value=1e12, allow_nan=False, allow_infinity=False)


@settings(max_examples=5, deadline=None)
@given(st.lists(finite, min_size=50, max_size=400))
def test_round_exact_equals_python_round(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(round_exact("x")).collect()]
    assert got == [round(v, 2) + 0.0 for v in values]


@settings(max_examples=5, deadline=None)
@given(st.lists(finite, min_size=50, max_size=400))
def test_fixed_text_equals_python_formatting(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(format_fixed("x")).collect()]
    want = []
    for v in values:
        text = f"{v:.2f}"
        want.append(text[1:] if text in ("-0.00",) else text)
    assert got == want


def test_short_text_equals_printing_the_rounded_float(spark):
    values = [47.9, 45.89, 9.8, 3.0, -0.33, 0.0, 100.0, 91.84, 1234.5, -12.1, 0.05]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(format_short("x")).collect()]
    assert got == [str(round(v, 2)) for v in values]


def test_special_values(spark):
    df = spark.createDataFrame([(float("nan"),), (float("inf"),), (float("-inf"),), (None,)],
                               "x double")
    rounded = [r[0] for r in df.select(round_exact("x")).collect()]
    assert math.isnan(rounded[0]) and rounded[1:3] == [float("inf"), float("-inf")]
    assert rounded[3] is None
    assert [r[0] for r in df.select(format_fixed("x")).collect()] == ["nan", "inf", "-inf", "n/a"]


def test_percentage_changes_are_null_on_a_zero_or_missing_base(spark):
    rows = [(2.0, 3.0), (0.0, 3.0), (None, 3.0), (2.0, None), (-0.0, 1.0)]
    df = spark.createDataFrame(rows, "a double, b double")
    got = df.select(pct_change_ratio("a", "b").alias("r"), pct_change_diff("a", "b").alias("d"))
    out = [(r["r"], r["d"]) for r in got.collect()]
    assert out[0] == (50.0, 50.0)
    assert out[1:] == [(None, None)] * 4
