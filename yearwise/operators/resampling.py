"""Standard errors and ranges of report numbers by drawing units anew."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearwise.functions.expressions import col, in_range
from yearwise.operators.report import ReportSpec, numbers_from_means
from yearwise.operators.series import finite

REDRAWS = 1000
#: How likely a unit is drawn at most 0, 1, 2, … times.
_AT_MOST = np.cumsum([np.exp(-1.0) / max(1, np.prod(np.arange(1.0, k + 1))) for k in range(12)])


def draws(units: np.ndarray, redraws: int) -> np.ndarray:
    """How often each redraw takes each unit, ``units x redraws``, by hashes of the unit.

    Column 0 takes every unit once.  The others are Poisson numbers with mean 1,
    so tasks need not know one another's units.
    """
    x = units.astype(np.uint64)[:, None] + np.arange(redraws + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    taken = np.searchsorted(_AT_MOST, (x ^ (x >> np.uint64(31))) / 2.0**64, side="right").astype(np.float64)
    taken[:, 0] = 1
    return taken


def _redraw(redraws: int, names: list[str]):
    def redraw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((redraws + 1, len(names)))
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.iloc[at:at + 1000]
                total += draws(part["unit"].to_numpy(), redraws).T @ part[names].to_numpy(np.float64)
        yield pd.DataFrame(total, columns=names).assign(redraw=np.arange(redraws + 1))
    return redraw


def report_uncertainty(df: DataFrame, spec: ReportSpec, unit: str, redraws: int = REDRAWS) -> DataFrame:
    """``section, subject, statistic, value, std_error, low, high`` for each number of a report.

    A redraw takes units at random, each with all its rows, and ``low`` and ``high`` hold
    the middle 95 % of a number over all redraws that have one.  Null, NaN and
    infinite values are left out.  Rows are summed up by unit; tasks then send one row
    of sums for each redraw, whatever their units.  Runs agree.
    """
    p = col(spec.period)
    sides = {"ib": (spec.index, p < spec.cutoff), "ia": (spec.index, p >= spec.cutoff)}
    for k, m in enumerate(spec.measures):
        sides |= {f"mb{k}": (m, in_range(p, spec.before)), f"ma{k}": (m, in_range(p, spec.after))}
    sides |= {f"ym{y}": (spec.index, p == y) for y in range(spec.span[0], spec.span[1] + 1)}
    values = {name: F.when(where, finite(col(value))) for name, (value, where) in sides.items()}
    units = df.groupBy(F.xxhash64(col(unit)).alias("unit")).agg(
        *[F.coalesce(F.sum(v), F.lit(0.0)).alias(f"s_{name}") for name, v in values.items()],
        *[F.count(v).alias(f"n_{name}") for name, v in values.items()])
    names = units.columns[1:]
    sums = units.mapInPandas(_redraw(redraws, names), ", ".join(f"{n} double" for n in names) + ", redraw long")
    sums = sums.groupBy("redraw").agg(*[F.sum(n).alias(n) for n in names])
    means = sums.select("redraw", *[F.try_divide(f"s_{name}", f"n_{name}").alias(name) for name in sides],
                        *[F.col(f"n_{name}").alias(name.replace("ym", "yn")) for name in sides if name[:2] == "ym"])
    numbers = numbers_from_means(means, spec, ["redraw"])
    drawn = F.when(F.col("redraw") > 0, F.col("value"))
    return numbers.groupBy("section", "subject", "statistic").agg(
        F.max(F.when(F.col("redraw") == 0, F.col("value"))).alias("value"), F.stddev_pop(drawn).alias("std_error"),
        F.percentile(drawn, F.lit(0.025)).alias("low"), F.percentile(drawn, F.lit(0.975)).alias("high"))
