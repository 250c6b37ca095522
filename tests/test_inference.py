"""Fits, tests, break years, vintages and merged panels against plain Python."""

from __future__ import annotations

import itertools
import math
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from yearwise.config import BEVERAGE_SHARES, BEVERAGES
from yearwise.operators import compare, regression, releases, resampling, series
from yearwise.operators.report import ReportSpec
from yearwise.plans import panel, reports, survey
from yearwise.sinks.workspace import publish

ROOTS = ["odd", "sf0.01"]


def _table(data_root, name, table):
    return pd.read_parquet(f"{data_root}/{name}/{table}.parquet")


def _panel(data_root, name):
    """Panel rows with the index, infinite values as missing."""
    rows = _table(data_root, name, "annual_panel")
    rows["index"] = sum(rows[m] * share for m, share in BEVERAGE_SHARES)
    return rows.replace([np.inf, -np.inf], np.nan)


def _same(got, want):
    return (got is None and (want is None or math.isnan(want))) or got == pytest.approx(want, rel=1e-8, abs=1e-10)


@pytest.mark.parametrize("name", ROOTS)
def test_fitted_shares_equal_numpy(spark, data_root, name):
    got = {r["measure"]: r for r in panel.fitted_alcohol_shares(spark, f"{data_root}/{name}").collect()}
    rows = _panel(data_root, name).dropna(subset=[*BEVERAGES, "total_pure_alcohol"])
    x, y = rows[list(BEVERAGES)].to_numpy(), rows["total_pure_alcohol"].to_numpy()
    shares, squares, _, _ = np.linalg.lstsq(x, y)
    errors = np.sqrt(squares[0] / (len(x) - 7) * np.diag(np.linalg.inv(x.T @ x)))
    for m, (column, assumed) in enumerate(BEVERAGE_SHARES):
        row = got.pop(column)
        assert _same(row["fitted_share"], shares[m]) and _same(row["std_error"], errors[m])
        assert row["assumed_share"] == assumed and row["n_rows"] == len(x)
    assert not got


def test_fits_that_are_exact_or_undetermined(spark):
    rng = np.random.default_rng(4)
    x = rng.random((60, 3)).round(2)
    rows = [(*map(float, r), float(r @ [0.5, -2.0, 1.5]), float(r[0] - r[1])) for r in x]
    df = spark.createDataFrame([*rows, (None, 1.0, 1.0, 9.0, 9.0), (float("nan"), 1.0, 1.0, 9.0, 9.0)],
                               "a double, b double, c double, y double, d double")
    fit = regression.fit_linear(df, "y", ["a", "b", "c"])
    assert fit.rows == 60 and fit.coefficients == pytest.approx([0.5, -2.0, 1.5], abs=1e-12) and max(fit.errors) < 1e-12
    assert regression.fit_linear(df, "y", ["a", "b", "d"]).coefficients is None
    assert regression.fit_linear(df.withColumn("b", F.lit(0.0)), "y", ["a", "b"]).coefficients is None
    few = regression.fit_linear(df.limit(3), "y", ["a", "b", "c"])
    assert few.rows == 3 and few.coefficients is not None and few.errors is None
    assert regression.fit_linear(df.limit(2), "y", ["a", "b", "c"]).coefficients is None
    assert regression.fit_linear(df.limit(0), "y", ["a", "b", "c"]).rows == 0


@pytest.mark.parametrize("name", ROOTS)
def test_change_within_units_equals_pandas(spark, data_root, name):
    rows = _panel(data_root, name)
    got = panel.unit_change_test(spark, f"{data_root}/{name}").collect()
    assert [r["subject"] for r in got] == [*BEVERAGES, "index"]
    for r in got:
        before, after = (rows[rows.year.between(*span)].groupby("unit_id")[r["subject"]].mean()
                         for span in ((2017, 2021), (2022, 2023)))
        d = (after - before).dropna()
        error = d.std() / math.sqrt(len(d))
        want = (len(d), d.mean(), error, d.mean() / error, d.mean() - 1.96 * error, d.mean() + 1.96 * error)
        assert all(map(_same, tuple(r)[1:], want))


def test_change_of_one_unit_and_without_spread(spark):
    rows = [(1, 2017, 1.0), (1, 2022, 3.0), (2, 2018, 2.0), (2, 2023, 4.0), (3, 2018, 5.0), (4, 2022, float("nan"))]
    df = spark.createDataFrame(rows, "unit long, year int, v double")

    def test(df):
        return tuple(compare.paired_change(df, {"v": F.col("v")}, "unit", "year", (2017, 2021), (2022, 2023)).first())

    assert test(df) == ("v", 2, 2.0, 0.0, None, 2.0, 2.0)
    assert test(df.where("unit = 1")) == ("v", 1, 2.0, None, None, None, None)
    assert test(df.limit(0)) == ("v", 0, None, None, None, None, None)


def _year_values(data_root, name):
    """Values by territory (None: all rows), subject and year."""
    rows = _panel(data_root, name).merge(_table(data_root, name, "reporting_units")[["unit_id", "territory_id"]],
                                         on="unit_id", how="left")
    rows = rows[rows.year.between(2017, 2023)]
    out = defaultdict(dict)
    for subject in (*BEVERAGES, "index"):
        known = rows.dropna(subset=[subject])
        for year, part in known.groupby("year"):
            out[None, subject][int(year)] = part[subject].to_numpy()
        for (territory, year), part in known.groupby(["territory_id", "year"]):
            out[int(territory), subject][int(year)] = part[subject].to_numpy()
    return out


def test_excess_over_trend_equals_numpy(spark, data_root):
    got = {tuple(r)[:3]: tuple(r)[3:] for r in panel.excess_over_trend(spark, f"{data_root}/odd").collect()}
    for (territory, subject), years in _year_values(data_root, "odd").items():
        points = [(y, v.mean()) for y, v in years.items() if y <= 2021]
        for year in {2022, 2023} & years.keys() if len(points) >= 3 else ():
            x, y = np.array(points).T
            slope, start = np.polyfit(x - 2017, y, 1)
            actual, expected = years[year].mean(), start + slope * (year - 2017)
            row = got.pop((territory, subject, year))
            assert row[0] == len(points) and row[1:] == pytest.approx((actual, expected, actual / expected * 100), rel=1e-6)
    assert not got


def test_break_years_equal_all_splits(spark, data_root):
    got = {(r["territory_id"], r["subject"], r["n_breaks"]): r
           for r in panel.break_years(spark, f"{data_root}/odd").collect()}

    def error(years, cuts):
        parts = np.split(np.array(years), [years.index(c) for c in cuts])
        return sum(((v - v.mean()) ** 2).sum() for v in (np.concatenate([values[y] for y in p]) for p in parts))

    for (territory, subject), values in _year_values(data_root, "odd").items():
        years = sorted(values)
        whole, single = error(years, []), error(years, years[1:])
        for breaks in range(1, min(3, len(years) - 1) + 1):
            row = got.pop((territory, subject, breaks))
            errors = {cuts: error(years, list(cuts)) for cuts in itertools.combinations(years[1:], breaks)}
            least = min(errors.values())
            assert errors[tuple(row["break_years"])] <= least + 2e-9 * whole
            if whole - single > 1e-9:
                assert row["explained"] == pytest.approx((whole - least) / (whole - single), abs=1e-6)
                if years[0] < 2022 <= years[-1]:
                    cut = min(y for y in years if y >= 2022)
                    assert row["explained_2022"] == pytest.approx((whole - error(years, [cut])) / (whole - single), abs=1e-6)
                else:
                    assert row["explained_2022"] is None
    assert not got


def test_ties_take_the_earliest_years_and_flat_series_explain_nothing(spark):
    df = spark.createDataFrame([("a", 2017 + i, v) for i, v in enumerate([1.0, 2.0, 1.0, 2.0])]
                               + [("b", 2017 + i, 3.3) for i in range(3) for _ in range(i + 1)], "g string, year int, v double")
    found = series.break_years(series.yearly_series(df, {"v": F.col("v")}, "year", "g", (2017, 2023)), 2)
    rows = {(r["group"], r["n_breaks"]): r for r in found.collect()}
    assert rows["a", 1]["break_years"] == [2018] and rows["a", 1]["explained"] == pytest.approx(1 / 3)
    assert rows["b", 1]["explained"] is None and rows["b", 2]["break_years"] == [2018, 2019]
    assert rows["a", 1]["explained_cutoff"] is None and (None, 1) in rows


def _report(rows):
    """The report numbers of some rows in plain Python, changes of measures from rounded means."""
    def mean(column, low, high):
        values = [x for x in rows.loc[rows.year.between(low, high), column] if not math.isnan(x)]
        return math.fsum(values) / len(values) if values else None

    def near(x):
        return None if x is None else round(x, 2)

    out = {}
    for section, subject, ranges, digits in [("summary", "index", ((0, 2021), (2022, 9999)), None),
                                             *[("measures", m, ((2017, 2021), (2022, 2023)), 2) for m in BEVERAGES]]:
        b, a = (mean(subject, *r) for r in ranges)
        out[section, subject, "mean_before"], out[section, subject, "mean_after"] = near(b), near(a)
        b, a = (b, a) if digits is None else (near(b), near(a))
        out[section, subject, "pct_change"] = near((a / b - 1) * 100) if a is not None and b else None
    years = {y: mean("index", y, y) for y in range(2016, 2024)}
    for y in range(2017, 2024):
        out["yearly_mean", str(y), "mean"] = near(years[y])
        if y > 2017:
            a, b = years[y], years[y - 1]
            out["yearly_change", str(y), "pct_change"] = near((a - b) / b * 100) if a is not None and b else None
    return out


def test_vintages_equal_reports_of_earlier_releases(spark, data_root):
    got = defaultdict(dict)
    for r in reports.report_vintages(spark, f"{data_root}/odd").collect():
        got[r["vintage"]][r["section"], r["subject"], r["statistic"]] = r["value"]
    rows = _panel(data_root, "odd")
    order = ["release_no", "published_at", *BEVERAGES]
    years = rows.published_at.dt.year
    assert set(got) == set(years)
    for vintage, numbers in got.items():
        seen = rows[(years <= vintage) & rows.year.notna()].sort_values(order, na_position="first")
        want = _report(seen.groupby(["unit_id", "year"], as_index=False).nth(-1))
        assert numbers.keys() == want.keys() and len(want) == 37
        assert all((numbers[k] is None) == (v is None) and (v is None or abs(numbers[k] - v) < 0.0101) for k, v in want.items())
        assert sum(numbers[k] != v for k, v in want.items()) <= 1  # a tie in the last digit


def test_later_releases_leave_earlier_vintages_alone(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/odd/annual_panel.parquet")
    keys, order = ("unit_id", "year"), ("release_no", "published_at")
    early = releases.by_vintage(rows.where("published_at < '2021-01-01'"), keys, order)
    late = releases.by_vintage(rows, keys, order).where("vintage <= 2020")
    assert early.exceptAll(late).count() == late.exceptAll(early).count() == 0 < late.count()


def test_a_rerun_replaces_the_published_table(spark):
    for rows in (5, 3):
        assert publish(spark.range(rows), "published_numbers").count() == rows
        assert spark.table("published_numbers").count() == rows


def test_ranges_by_redrawing_match_theory_and_reruns(spark, data_root):
    rng = np.random.default_rng(6)
    rows = [(u, y, float(rng.normal(5 + (y > 2021), 1))) for u in range(400) for y in range(2017, 2024)]
    df = spark.createDataFrame(rows, "unit long, year int, index double")
    spec = ReportSpec(index="index", measures=["index"], labels=["m"], period="year", cutoff=2022, before=(2017, 2021),
                      after=(2022, 2023), span=(2017, 2023), digits=None, every_year=True)
    found = resampling.report_uncertainty(df, spec, "unit").collect()
    numbers = {(r["section"], r["subject"], r["statistic"]): r for r in found}
    again = resampling.report_uncertainty(df.repartition(7), spec, "unit").collect()
    for r in again:
        assert tuple(r)[3:] == pytest.approx(tuple(numbers[tuple(r)[:3]])[3:], rel=1e-9)
    values = np.array([v for _, y, v in rows if y == 2020])
    row, error = numbers["yearly_mean", "2020", "mean"], values.std() / 20
    assert row["value"] == pytest.approx(values.mean()) and row["std_error"] == pytest.approx(error, rel=0.1)
    assert row["low"] == pytest.approx(values.mean() - 1.96 * error, abs=error / 4)
    assert row["high"] == pytest.approx(values.mean() + 1.96 * error, abs=error / 4)
    real = reports.report_uncertainty(spark, f"{data_root}/odd")
    assert real.count() == 37 and real.where("value between low and high").count() >= 35


def _clean_answers(spark, data_root):
    rows = survey.survey_ingest_dedup(spark, f"{data_root}/odd").toPandas()
    rows[list(BEVERAGES)] = rows[list(BEVERAGES)].replace([np.inf, -np.inf], np.nan)
    return rows.mask(rows[list(BEVERAGES)].reindex(columns=rows.columns) < 0)


def test_drinkers_and_amounts_add_up_to_the_change(spark, data_root):
    rows = _clean_answers(spark, data_root)
    rows["index"] = sum(rows[m] * share for m, share in BEVERAGE_SHARES)
    got = {tuple(r)[:2]: tuple(r)[2:] for r in survey.drinkers_or_amounts(spark, f"{data_root}/odd").collect()}
    parts = [(None, rows), *[(int(t), part) for t, part in rows.groupby("territory_id")]]
    for territory, part in parts:
        for subject in (*BEVERAGES, "index"):
            before, after = (part.loc[part.year.between(*s), subject].dropna() for s in ((2017, 2021), (2022, 2023)))
            if not len(before) or not len(after):
                continue
            found = got.pop((territory, subject))
            want = ((before > 0).mean(), (after > 0).mean(), before[before > 0].mean(), after[after > 0].mean())
            assert all(map(_same, found[:4], want))
            if None not in found:
                assert found[4] + found[5] == pytest.approx(after.mean() - before.mean(), abs=1e-9)
    assert not got


def test_moves_between_main_beverages_equal_pandas(spark, data_root):
    rows = _clean_answers(spark, data_root).dropna(subset=list(BEVERAGES))
    for m, share in BEVERAGE_SHARES:
        rows[m] *= share
    before, after = (rows[rows.year.between(*s)].groupby("respondent_id")[list(BEVERAGES)].mean()
                     for s in ((2017, 2021), (2022, 2023)))
    both = before.index.intersection(after.index)
    before, after = before.loc[both].round(9), after.loc[both].round(9)
    moves = pd.DataFrame({"b": before.idxmax(axis=1).mask((before == 0).all(axis=1), "none"),
                          "a": after.idxmax(axis=1).mask((after == 0).all(axis=1), "none"),
                          "change": after.sum(axis=1) - before.sum(axis=1)})
    want = moves.groupby(["b", "a"]).change.agg(["count", "mean"])
    got = survey.beverage_switching(spark, f"{data_root}/odd").collect()
    assert len(got) == len(want)
    for r in got:
        count, mean = want.loc[(r["main_before"], r["main_after"])]
        assert r["n_respondents"] == count and r["mean_change"] == pytest.approx(mean, abs=1e-8)
        assert r["share"] == pytest.approx(count / (moves.b == r["main_before"]).sum())
