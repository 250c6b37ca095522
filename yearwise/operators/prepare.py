"""Row-level preparation: renaming, the weighted index, period labels and slices.

Each function is a narrow transformation (no shuffle) that Catalyst folds into
the scan's projection and, for the filters, pushes into the Parquet reader.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearwise.config import BEVERAGE_SHARES, INDEX_COLUMN
from yearwise.functions.expressions import col, in_range, weighted_sum


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename columns by exact name; entries whose source is absent change nothing."""
    present = {src: dst for src, dst in mapping.items() if src in df.columns}
    return df.withColumnsRenamed(present) if present else df


def weighted_index(
    df: DataFrame,
    weights: Sequence[tuple[str, float]] | dict[str, float] = BEVERAGE_SHARES,
    name: str = INDEX_COLUMN,
) -> DataFrame:
    """Add ``name`` = Σ column × weight; null if any term is null, NaN propagates.

    The weights are used as given and are not normalised.
    """
    return df.withColumn(name, weighted_sum(weights))


def cutoff_split(df: DataFrame, period: str = "year", cutoff: int = 2022,
                 name: str = "phase") -> DataFrame:
    """Label rows ``before`` (period < cutoff) or ``after`` (period >= cutoff).

    Both sides are open-ended; a null period gets a null label.
    """
    p = col(period)
    return df.withColumn(
        name,
        F.when(p < F.lit(cutoff), F.lit("before")).when(p >= F.lit(cutoff), F.lit("after")),
    )


def period_range(df: DataFrame, period: str, start: int, end: int) -> DataFrame:
    """Keep rows with ``start <= period <= end``; null periods drop."""
    return df.where(in_range(col(period), (start, end)))


def period_slice(df: DataFrame, period: str, at: int) -> DataFrame:
    """Keep rows of one period."""
    return df.where(col(period) == F.lit(at))


def preview(df: DataFrame, n: int = 5, order_by: Sequence[str] = ()) -> DataFrame:
    """The first ``n`` rows in a repeatable order (nulls first, ascending).

    Spark plans ``orderBy(...).limit(n)`` as a top-k: each task keeps its n best
    rows and only those are merged, so no full sort or shuffle of the table.
    """
    if order_by:
        df = df.orderBy(*[col(c).asc_nulls_first() for c in order_by])
    return df.limit(n)


def to_long(
    df: DataFrame,
    ids: Sequence[str],
    measures: Sequence[str],
    value_name: str = "value",
    measure_name: str = "measure",
    position_name: str = "position",
) -> DataFrame:
    """Unpivot wide measure columns into one row per id and measure.

    ``position`` is the 1-based place of the measure in ``measures``; null and
    NaN values still give rows.
    """
    entries = [
        F.struct(
            F.lit(i).cast("int").alias(position_name),
            F.lit(m).alias(measure_name),
            col(m).cast("double").alias(value_name),
        )
        for i, m in enumerate(measures, start=1)
    ]
    return df.select(*[col(c) for c in ids], F.inline(F.array(*entries)))
