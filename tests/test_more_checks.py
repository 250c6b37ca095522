"""Further jobs against plain-Python versions over the sf0.01 tables."""

from __future__ import annotations

import math

import numpy as np
import pyarrow.parquet as pq

from yearwise.config import BEVERAGE_SHARES, BEVERAGES


def _index(values):
    total = None
    for (name, w) in BEVERAGE_SHARES:
        v = values[name]
        if v is None:
            return None
        total = v * w if total is None else total + v * w
    return total


def test_approximate_deciles_are_within_one_percent_of_rank(spark, sf001):
    from yearwise.plans import survey

    rows = survey._indexed_in_span(spark, sf001).select("territory_id", "year", "index").collect()
    groups = {}
    for r in rows:
        groups.setdefault((r["territory_id"], r["year"]), []).append(r["index"])
    got = survey.approx_index_quantiles(spark, sf001).collect()
    assert len(got) == 9 * len(groups)
    for r in got:
        values = sorted(groups[(r["territory_id"], r["year"])])
        n = len(values)
        assert r["n"] == n
        lo = np.searchsorted(values, r["value"], side="left") + 1
        hi = np.searchsorted(values, r["value"], side="right")
        target = r["q"] * n
        assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_correlations_match_numpy(spark, sf001):
    from yearwise.plans import panel

    table = pq.read_table(f"{sf001}/annual_panel.parquet").to_pylist()
    got = {(r["measure_a"], r["measure_b"]): r for r in
           panel.beverage_correlation(spark, sf001).collect()}
    for i, a in enumerate(BEVERAGES):
        for b in BEVERAGES[i + 1:]:
            pairs = [(r[a], r[b]) for r in table
                     if r[a] is not None and r[b] is not None
                     and not math.isnan(r[a]) and not math.isnan(r[b])]
            x, y = np.array(pairs).T
            assert got[(a, b)]["n"] == len(pairs)
            assert math.isclose(got[(a, b)]["r"], np.corrcoef(x, y)[0, 1], rel_tol=1e-9)


def test_csv_report_numbers_match_plain_python(spark, sf001):
    from tests.test_uploads_brute_force import _decimal, brute_force
    from yearwise.plans.reports import csv_consumption_report

    parsed, _ = brute_force(f"{sf001}/csv_uploads.parquet", decimal_comma=False,
                            check_keys=False)
    rows = list(parsed.values())
    got = {(r["section"], r["subject"], r["statistic"]): r["value"]
           for r in csv_consumption_report(spark, sf001).collect()}
    assert _decimal("3,55") == 3.55
    idx = [(r["year"], _index(r)) for r in rows if r["year"] is not None]

    def mean(values):
        values = [v for v in values if v is not None]
        return sum(values) / len(values) if values else None

    before = mean(v for y, v in idx if y < 2022)
    after = mean(v for y, v in idx if y >= 2022)
    assert got[("summary", "index", "mean_before")] == round(before, 2)
    assert got[("summary", "index", "mean_after")] == round(after, 2)
    assert got[("summary", "index", "pct_change")] == round((after / before - 1) * 100, 2)
    for year in range(2017, 2024):
        assert got[("yearly_mean", str(year), "mean")] == round(
            mean(v for y, v in idx if y == year), 2)
