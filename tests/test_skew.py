"""Operators on data where one key holds a third of all rows (values made up for the test)."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from yearwise.operators import compare, releases, stats


def _skewed(spark, n=30000):
    rng = random.Random(5)
    rows = []
    for i in range(n):
        key = 1 if i % 3 == 0 else 2 + i % 50
        rows.append((key, 2017 + i % 7, round(rng.uniform(0, 20), 2), i % 4 + 1))
    return rows, spark.createDataFrame(rows, "k int, year int, v double, release int")


def test_grouped_means_with_a_hot_key(spark):
    rows, df = _skewed(spark)
    got = {r["k"]: r for r in compare.before_after(df, "v", "year", 2022, by=["k"],
                                                   digits=None).collect()}
    hot = [v for k, y, v, _ in rows if k == 1]
    hot_before = [v for k, y, v, _ in rows if k == 1 and y < 2022]
    assert len(hot) == 10000
    assert math.isclose(got[1]["mean_before"], sum(hot_before) / len(hot_before), rel_tol=1e-9)


def test_latest_rows_with_a_hot_key(spark):
    rows, df = _skewed(spark)
    got = {(r["k"], r["year"]): r for r in releases.latest_rows(
        df, ("k", "year"), ("release", "v")).collect()}
    want = {}
    for k, y, v, rel in rows:
        if (k, y) not in want or (rel, v) > want[(k, y)]:
            want[(k, y)] = (rel, v)
    assert {key: (r["release"], r["v"]) for key, r in got.items()} == want


def test_quantiles_of_a_hot_group_ranked_across_partitions(spark):
    rows, df = _skewed(spark)
    counts = stats.value_counts(df, ["k"], "v")
    ranked = stats.ranked_values(counts.repartition(8), ["k"])
    hot = sorted(v for k, _, v, _ in rows if k == 1)
    got = sorted((r["lo"], r["hi"], r["value"]) for r in ranked.where(F.col("k") == 1).collect())
    assert got[0][0] == 1 and got[-1][1] == len(hot)
    for lo, hi, value in got:
        assert hot[lo - 1] == value and hot[hi - 1] == value
    q = stats.exact_quantiles(df, ["k"], "v", [0.5]).where(F.col("k") == 1).collect()[0]
    assert math.isclose(q["q0"], float(np.quantile(hot, 0.5)), rel_tol=1e-12)
