"""Sums per period that later steps combine, and yearly series built from them.

Rows are summed up once per group and period.  Means over any range of periods,
trend lines and break years then come from these few rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yearwise.functions.expressions import col, in_range


def finite(value: Column) -> Column:
    """The value as a double, or null if it is NaN, infinite or no number."""
    v = value.try_cast("double")
    return F.when(F.abs(v) < F.lit(float("inf")), v)


def period_sums(df: DataFrame, values: Sequence[Column], period: Column, by: Sequence[str] = ()) -> DataFrame:
    """``by..., period, rows`` and three sums for each value, by its place ``i``.

    ``s<i>`` adds up values as decimals with ten places, so the order of rows never
    changes it; ``o<i>`` adds up those that decimals can't hold, such as NaN; ``n<i>``
    counts both.
    """
    aggs = []
    for i, value in enumerate(values):
        v = value.try_cast("double")
        fits = F.abs(v) < F.lit(1e17)
        aggs += [F.sum(F.when(fits, v.try_cast("decimal(28,10)"))).alias(f"s{i}"),
                 F.sum(F.when(~fits, v)).alias(f"o{i}"), F.count(v).alias(f"n{i}")]
    return df.groupBy(*[col(c) for c in by], period.alias("period")).agg(F.count(F.lit(1)).alias("rows"), *aggs)


def mean_over(i: int, where: Column) -> Column:
    """Mean of value ``i`` over the periods that match ``where``, as an aggregate of ``period_sums``."""
    exact, other, n = (F.sum(F.when(where, col(f"{kind}{i}"))) for kind in "son")
    return F.try_divide(F.coalesce(exact.cast("double"), F.lit(0.0)) + F.coalesce(other, F.lit(0.0)), n)


def yearly_series(df: DataFrame, values: dict[str, Column], period: str, group: str,
                  span: tuple[int, int]) -> DataFrame:
    """Yearly figures of each subject, per group and for all rows together.

    ``values`` maps subjects to columns; null, NaN and infinite values are left
    out.  Output: ``group, whole, subject, year, n, mean, spread``.  ``whole`` marks the
    series of all rows, whose group is null; rows without a group count only
    there.  ``spread`` is the sum of squared distances from the year's mean.
    """
    rows = df.where(in_range(col(period), span)).select(
        col(group).alias("group"), col(period).cast("int").alias("year"),
        *[finite(v).alias(f"v{i}") for i, v in enumerate(values.values())])
    sums = [a for i in range(len(values)) for a in (
        F.count(f"v{i}").alias(f"n{i}"), F.avg(f"v{i}").alias(f"m{i}"), F.var_pop(f"v{i}").alias(f"q{i}"))]
    cells = rows.groupingSets([["group", "year"], ["year"]], "group", "year").agg(
        (F.grouping("group") == 1).alias("whole"), *sums).where(col("whole") | col("group").isNotNull())
    return cells.select("group", "whole", "year", F.inline(F.array(*[F.struct(
        F.lit(name).alias("subject"), col(f"n{i}").alias("n"), col(f"m{i}").alias("mean"),
        (col(f"q{i}") * col(f"n{i}")).alias("spread")) for i, name in enumerate(values)]))).where("n > 0")


def excess_over_line(series: DataFrame, fit: tuple[int, int], years: tuple[int, int], least: int = 3) -> DataFrame:
    """How far the means of ``years`` depart from the straight line through those of ``fit``.

    ``series`` is that of ``yearly_series``.  Each year is one point of the
    least-squares line; series with fewer than ``least`` points give no rows.
    Output: ``group, whole, subject, year, n_years, actual, expected,
    pct_of_expected``, the last null where nothing is expected.
    """
    w = Window.partitionBy("group", "whole", "subject")
    x = (col("year") - F.lit(fit[0])).cast("double")  # small numbers keep the line exact
    y = F.when(in_range(col("year"), fit), col("mean"))
    lines = series.select("group", "whole", "subject", "year", F.count(y).over(w).cast("int").alias("n_years"),
                          col("mean").alias("actual"),
                          (F.regr_intercept(y, x).over(w) + F.regr_slope(y, x).over(w) * x).alias("expected"))
    return lines.where(in_range(col("year"), years) & (col("n_years") >= F.lit(least))).withColumn(
        "pct_of_expected", F.try_divide(col("actual"), col("expected")) * 100)


def best_split(n: np.ndarray, mean: np.ndarray, breaks: int, slack: float) -> tuple[list[int], float]:
    """Places where the best split of a series into ``breaks + 1`` periods begins a new one, and its error.

    The error adds up, over all values, the squared distance from their period's
    mean, less what lies within years.  ``rest[k][i]`` is the least error of the years
    from place i on, cut k times.  Of splits whose error exceeds the least by no
    more than ``slack``, the earliest is taken.
    """
    years = len(n)
    error = np.full((years, years + 1), np.inf)
    for i in range(years):
        weight, total = np.cumsum(n[i:]), np.cumsum(n[i:] * (mean[i:] - mean[i]))
        square = np.cumsum(n[i:] * (mean[i:] - mean[i]) ** 2)
        error[i, i + 1:] = np.maximum(square - total**2 / weight, 0.0)
    rest = [error[:, years]]
    for _ in range(breaks):
        rest.append(np.array([min((error[i, j] + rest[-1][j] for j in range(i + 1, years)), default=np.inf)
                              for i in range(years)]))
    at, spent, out, limit = 0, 0.0, [], rest[breaks][0] + slack
    for left in range(breaks - 1, -1, -1):
        following = next(j for j in range(at + 1, years) if spent + error[at, j] + rest[left][j] <= limit)
        spent += error[at, following]
        at = following
        out.append(at)
    return out, spent + error[at, years]


def _find_breaks(most: int, cutoff: int):
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for row in batch.itertuples(index=False):
                year, n, mean = (np.array([p[k] for p in row.points]) for k in ("year", "n", "mean"))
                within = sum(p["spread"] for p in row.points)
                centre = (n * mean).sum() / n.sum()
                between = (n * (mean - centre) ** 2).sum()
                # Means of equal values may differ in their last digit.
                between = between if between > 1e-26 * (n * mean**2).sum() else 0.0
                after = year >= cutoff
                known = 0 < after.sum() < len(year) and between
                sides = sum(n[s].sum() * ((n[s] * mean[s]).sum() / n[s].sum() - centre) ** 2
                            for s in (after, ~after)) if known else 0.0
                for breaks in range(1, min(most, len(year) - 1) + 1):
                    places, error = best_split(n, mean, breaks, 1e-9 * (within + between))
                    out.append((row.group, row.whole, row.subject, breaks, year[places].tolist(),
                                1 - error / between if between else None, sides / between if known else None))
            if out:
                yield pd.DataFrame(out, columns=["group", "whole", "subject", "n_breaks", "break_years", "explained",
                                                 "explained_cutoff"]).astype({"explained": float, "explained_cutoff": float})
    return find


def break_years(series: DataFrame, most: int = 3, cutoff: int = 2022) -> DataFrame:
    """The years that split each series best into two, three and more periods.

    ``series`` is that of ``yearly_series``.  Output, for 1 to ``most`` breaks
    where there are more years: ``group, whole, subject, n_breaks, break_years,
    explained, explained_cutoff``.  ``explained`` is the share of the difference
    between years that the periods account for, null where years don't differ;
    ``explained_cutoff`` is that of one break at ``cutoff``, null if a side is empty.
    """
    points = series.groupBy("group", "whole", "subject").agg(
        F.sort_array(F.collect_list(F.struct("year", "n", "mean", "spread"))).alias("points"))
    group = series.schema["group"].dataType.simpleString()
    return points.mapInPandas(_find_breaks(most, cutoff), f"group {group}, whole boolean, subject string, n_breaks int, "
                              "break_years array<int>, explained double, explained_cutoff double")
