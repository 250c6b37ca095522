"""Order statistics, sketches and iterative trimming against brute-force versions.

Values are generated here with a fixed seed and include repeated values,
a heavy group and a group with a single value.
"""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from yearwise.operators import stats


def _data(spark):
    rng = random.Random(11)
    rows = []
    for g, n in ((1, 400), (2, 37), (3, 1), (4, 120)):
        for _ in range(n):
            v = 0.0 if rng.random() < 0.2 else round(rng.expovariate(0.3), 3)
            rows.append((g, v))
    return rows, spark.createDataFrame(rows, "g int, v double")


def _by_group(rows):
    out = {}
    for g, v in rows:
        out.setdefault(g, []).append(v)
    return out


def test_exact_quantiles_match_linear_interpolation(spark):
    rows, df = _data(spark)
    got = {r["g"]: r for r in stats.exact_quantiles(df, ["g"], "v", [0.25, 0.5, 0.75]).collect()}
    for g, values in _by_group(rows).items():
        want = np.quantile(np.array(values), [0.25, 0.5, 0.75], method="linear")
        assert got[g]["n"] == len(values)
        for i in range(3):
            assert math.isclose(got[g][f"q{i}"], want[i], rel_tol=1e-12, abs_tol=1e-12)


def test_lower_median_is_the_value_at_half_rank(spark):
    rows, df = _data(spark)
    got = {r["g"]: r["value"] for r in stats.lower_median(df, ["g"], "v").collect()}
    for g, values in _by_group(rows).items():
        ordered = sorted(values)
        assert got[g] == ordered[math.ceil(len(ordered) / 2) - 1]


def test_top_share_sums_the_largest_tenth(spark):
    rows, df = _data(spark)
    got = {r["g"]: r for r in stats.top_share(df, ["g"], "v", 0.1).collect()}
    for g, values in _by_group(rows).items():
        ordered = sorted(values, reverse=True)
        k = math.ceil(len(values) * 0.1)
        assert math.isclose(got[g]["top_sum"], sum(ordered[:k]), rel_tol=1e-9, abs_tol=1e-12)
        assert math.isclose(got[g]["total"], sum(values), rel_tol=1e-9, abs_tol=1e-12)


def test_line_fit_matches_numpy(spark):
    pts = [(1, 2017 + i, 5.0 + 0.3 * i + (0.1 if i % 2 else -0.1)) for i in range(7)]
    pts += [(2, 2017, 1.0), (2, 2019, 1.0)]
    df = spark.createDataFrame(pts, "g int, year int, m double")
    got = {r["g"]: r for r in stats.line_fit(df, ["g"], "year", "m", x0=2017).collect()}
    x = np.array([p[1] - 2017 for p in pts if p[0] == 1], dtype=float)
    y = np.array([p[2] for p in pts if p[0] == 1])
    slope, intercept = np.polyfit(x, y, 1)
    assert got[1]["slope"] == pytest.approx(slope) and got[1]["intercept"] == pytest.approx(
        intercept)
    assert got[1]["r2"] == pytest.approx(np.corrcoef(x, y)[0, 1] ** 2)
    assert got[2]["r2"] is None and got[2]["slope"] == pytest.approx(0.0)


def test_pairwise_correlation_skips_missing_pairs(spark):
    rows = [(float(i), 2.0 * i + 1, None if i == 3 else float(i % 4), float("nan") if i == 5
             else 1.0) for i in range(10)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    got = {(r["measure_a"], r["measure_b"]): r for r in
           stats.pairwise_correlation(df, ["a", "b", "c", "d"]).collect()}
    assert got[("a", "b")]["n"] == 10 and got[("a", "b")]["r"] == pytest.approx(1.0)
    assert got[("a", "c")]["n"] == 9
    assert got[("a", "d")]["n"] == 9 and got[("a", "d")]["r"] is None


def test_trimming_matches_a_brute_force_loop(spark, sf0001):
    from yearwise.plans import survey

    got = {r["year"]: r for r in survey.trimmed_year_means(spark, sf0001).collect()}
    points = survey._indexed_in_span(spark, sf0001).select("year", "index").collect()
    by_year = {}
    for r in points:
        by_year.setdefault(r["year"], []).append(r["index"])
    for year, values in by_year.items():
        kept, rounds = np.array(values), 0
        while True:
            m, sd = kept.mean(), kept.std()
            if sd == 0:
                break
            nxt = kept[np.abs(kept - m) <= 3 * sd]
            if len(nxt) == len(kept):
                break
            kept, rounds = nxt, rounds + 1
        assert (got[year]["n_start"], got[year]["n_kept"], got[year]["rounds"]) == (
            len(values), len(kept), rounds)
        assert got[year]["trimmed_mean"] == pytest.approx(kept.mean(), rel=1e-9)


def test_approx_distinct_is_exact_for_small_groups(spark, sf0001):
    from yearwise.plans import survey
    from yearwise.sources.tables import survey_responses

    got = survey.approx_distinct_respondents(spark, sf0001).collect()
    raw = survey_responses(spark, sf0001)
    exact_year = {(r[0], r[1]): r[2] for r in raw.groupBy("territory_id", "year").agg(
        F.count_distinct("respondent_id")).collect()}
    exact_all = {r[0]: r[1] for r in raw.groupBy("territory_id").agg(
        F.count_distinct("respondent_id")).collect()}
    assert len(got) == len(exact_year) + len(exact_all)
    for r in got:
        want = exact_all[r["territory_id"]] if r["all_years"] else exact_year[
            (r["territory_id"], r["year"])]
        if want <= 100:
            assert r["estimate"] == want
        assert abs(r["estimate"] - want) <= 0.15 * want


def test_sampled_means_cover_the_exact_mean(spark, sf001):
    from yearwise.plans import survey

    got = {r["year"]: r for r in survey.sampled_year_means(spark, sf001).collect()}
    exact = survey._indexed_in_span(spark, sf001).groupBy("year").agg(
        F.avg("index").alias("m"), F.count(F.lit(1)).alias("n")).collect()
    for r in exact:
        s = got[r["year"]]
        assert abs(s["mean_est"] - r["m"]) <= 4 * s["std_err"]
        assert abs(s["n_sample"] - 0.01 * r["n"]) <= 5 * math.sqrt(0.01 * r["n"]) + 5


def test_ranks_across_partitions_equal_ranks_by_window(spark):
    rows, df = _data(spark)
    counts = stats.value_counts(df, ["g"], "v")
    for descending in (False, True):
        order = F.col("value").desc() if descending else F.col("value").asc()
        hi = F.sum("cnt").over(Window.partitionBy("g").orderBy(order).rowsBetween(
            Window.unboundedPreceding, 0))
        want = counts.withColumn("hi", hi).select("g", "value", "cnt", (F.col("hi") - F.col("cnt") + 1), "hi")
        for given in (counts, counts.repartition(7)):
            got = stats.ranked_values(given, ["g"], descending)
            assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
