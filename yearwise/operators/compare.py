"""Comparisons of means across a cutoff or between two period ranges.

Every comparison is one aggregation over the input: conditional ``avg``s for
each side are computed together, so each analysis scans its input once and
Spark runs a partial (map-side) aggregate before the shuffle.  With ``by``
columns the shuffle is keyed on them; without, only one row per task crosses
the network.  Means are unweighted over rows: every row counts once, and
shared partial results carry sums and counts, never means of means.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yearwise.functions.expressions import all_present, col, exact_mean, in_range, weighted_sum
from yearwise.functions.numeric import pct_change_diff, pct_change_ratio, round_exact
from yearwise.operators.series import finite


def _by(by: Sequence[str]) -> list[Column]:
    return [col(c) for c in by]


def _agg(df: DataFrame, by: Sequence[str], *aggs: Column) -> DataFrame:
    return df.groupBy(*_by(by)).agg(*aggs) if by else df.agg(*aggs)


def slice_mean(
    df: DataFrame, value: str, where: Column, by: Sequence[str] = (), digits: int | None = 2
) -> DataFrame:
    """Unweighted mean of ``value`` over the rows matching ``where``."""
    out = _agg(df, by, exact_mean(F.when(where, col(value))).alias("mean"))
    return out.select(*_by(by), round_exact("mean", digits).alias("mean"))


def before_after(
    df: DataFrame,
    value: str,
    period: str,
    cutoff: int,
    by: Sequence[str] = (),
    digits: int | None = 2,
) -> DataFrame:
    """Mean of ``value`` before and from ``cutoff`` and the change between them.

    ``pct_change = (mean_after / mean_before - 1) * 100`` uses the unrounded
    means; it is null when a side is empty or ``mean_before`` is 0.  Rows with a
    null period count on neither side; null values are skipped by ``avg``.
    """
    p, v = col(period), col(value)
    out = _agg(
        df,
        by,
        exact_mean(F.when(p < F.lit(cutoff), v)).alias("mean_before"),
        exact_mean(F.when(p >= F.lit(cutoff), v)).alias("mean_after"),
    )
    return out.select(
        *_by(by),
        round_exact("mean_before", digits).alias("mean_before"),
        round_exact("mean_after", digits).alias("mean_after"),
        round_exact(pct_change_ratio("mean_before", "mean_after"), digits).alias("pct_change"),
    )


def measure_means(
    df: DataFrame,
    measures: Sequence[str],
    period: str,
    before: tuple[int, int],
    after: tuple[int, int],
    by: Sequence[str] = (),
    digits: int | None = 2,
) -> DataFrame:
    """Mean of each measure over two closed period ranges, one row per measure.

    Output: ``by..., position, measure, mean_before, mean_after``.  A row with
    some null measures still counts for the others.  All measures are averaged
    in one aggregate; the result is unpivoted afterwards, so the input is not
    multiplied by the number of measures before the shuffle.
    """
    p = col(period)
    in_before, in_after = in_range(p, before), in_range(p, after)
    aggs = []
    for i, m in enumerate(measures):
        aggs.append(exact_mean(F.when(in_before, col(m))).alias(f"b{i}"))
        aggs.append(exact_mean(F.when(in_after, col(m))).alias(f"a{i}"))
    wide = _agg(df.where(in_before | in_after), by, *aggs)
    entries = [
        F.struct(
            F.lit(i + 1).cast("int").alias("position"),
            F.lit(m).alias("measure"),
            col(f"b{i}").alias("mean_before"),
            col(f"a{i}").alias("mean_after"),
        )
        for i, m in enumerate(measures)
    ]
    # Rounding runs once per unpivoted row, so the code does not grow with the
    # number of measures.
    return wide.select(*_by(by), F.inline(F.array(*entries))).select(
        *_by(by), "position", "measure",
        round_exact("mean_before", digits).alias("mean_before"),
        round_exact("mean_after", digits).alias("mean_after"))


def measure_change(
    df: DataFrame,
    measures: Sequence[str],
    period: str,
    before: tuple[int, int],
    after: tuple[int, int],
    by: Sequence[str] = (),
    digits: int | None = 2,
    round_inputs: bool = True,
) -> DataFrame:
    """``measure_means`` plus ``pct_change = (after - before) / before * 100``.

    By default the change is computed from the already rounded means, so it
    agrees with the means as reported; a rounded ``mean_before`` of 0 gives
    null.
    ``round_inputs=False`` uses the full-precision means instead.
    """
    means = measure_means(df, measures, period, before, after, by,
                          digits if round_inputs else None)
    change = round_exact(pct_change_diff("mean_before", "mean_after"), digits)
    return means.select(
        *_by(by),
        "position",
        "measure",
        round_exact("mean_before", digits).alias("mean_before"),
        round_exact("mean_after", digits).alias("mean_after"),
        change.alias("pct_change"),
    )


def paired_change(df: DataFrame, values: dict[str, Column], unit: str, period: str, before: tuple[int, int],
                  after: tuple[int, int]) -> DataFrame:
    """Whether values changed between two ranges by more than chance, comparing each unit with itself.

    A unit's change is its mean over ``after`` less that over ``before``; units
    without a value on either side drop for that subject.  Null, NaN and infinite
    values are left out.  Output, one row per subject of ``values``: ``subject,
    n_units, mean_change, std_error, t, ci_low, ci_high``.  Errors need two
    units, and ``t`` a change that differs between them.
    """
    p = col(period)
    sides = [F.avg(F.when(in_range(p, side), finite(v))) for v in values.values() for side in (before, after)]
    units = _agg(df.where(in_range(p, before) | in_range(p, after)), [unit], *[
        (sides[2 * i + 1] - sides[2 * i]).alias(f"d{i}") for i in range(len(values))])
    wide = units.agg(*[a for i in range(len(values)) for a in (
        F.count(f"d{i}").alias(f"n{i}"), F.avg(f"d{i}").alias(f"m{i}"), F.stddev_samp(f"d{i}").alias(f"s{i}"))])
    rows = wide.select(F.inline(F.array(*[F.struct(
        F.lit(name).alias("subject"), col(f"n{i}").alias("n_units"), col(f"m{i}").alias("mean_change"),
        (col(f"s{i}") / F.sqrt(F.greatest(col(f"n{i}"), F.lit(1)))).alias("std_error")) for i, name in enumerate(values)])))
    reach = F.lit(1.96) * col("std_error")
    return rows.select("*", F.try_divide("mean_change", "std_error").alias("t"),
                       (col("mean_change") - reach).alias("ci_low"), (col("mean_change") + reach).alias("ci_high"))


def top_movers(changes: DataFrame, k: int = 3, by: Sequence[str] = (),
               value: str = "pct_change") -> DataFrame:
    """The ``k`` measures with the largest ``value``, per ``by`` group.

    Null and NaN rank after every number; ties keep measure order (``position``).
    The window sees one row per measure and group, never raw input rows.
    """
    v = col(value)
    missing = (v.isNull() | F.isnan(v)).cast("int")
    w = Window.partitionBy(*_by(by)).orderBy(missing.asc(), v.desc(), col("position").asc())
    ranked = changes.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(col("rank") <= F.lit(k)).select(*_by(by), "rank", "measure", value)


def index_contribution(
    df: DataFrame,
    weights: Sequence[tuple[str, float]],
    period: str,
    cutoff: int,
    by: Sequence[str] = (),
) -> DataFrame:
    """Split the change of the weighted index's mean across ``cutoff`` by term.

    Uses rows whose period and every weighted column are present and finite.
    ``contribution = weight * (mean_after - mean_before)`` per column, and
    ``contribution_pct`` relates it to the index mean before the cutoff.  The
    contributions add up to the change of the index mean over the same rows.
    """
    names = [n for n, _ in weights]
    p = col(period)
    rows = df.where(p.isNotNull() & all_present(names, finite=True))
    before, after = p < F.lit(cutoff), p >= F.lit(cutoff)
    aggs = [exact_mean(F.when(before, weighted_sum(weights))).alias("base")]
    for i, m in enumerate(names):
        aggs.append(exact_mean(F.when(before, col(m))).alias(f"b{i}"))
        aggs.append(exact_mean(F.when(after, col(m))).alias(f"a{i}"))
    wide = _agg(rows, by, *aggs)
    entries = []
    for i, (m, w) in enumerate(weights):
        contribution = F.lit(float(w)) * (col(f"a{i}") - col(f"b{i}"))
        entries.append(F.struct(
            F.lit(i + 1).cast("int").alias("position"),
            F.lit(m).alias("measure"),
            col(f"b{i}").alias("mean_before"),
            col(f"a{i}").alias("mean_after"),
            contribution.alias("contribution"),
            (F.try_divide(contribution, col("base")) * F.lit(100.0)).alias("contribution_pct"),
        ))
    return wide.select(*_by(by), F.inline(F.array(*entries)))
