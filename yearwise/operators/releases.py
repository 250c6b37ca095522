"""Release handling for the panel: the current row per key and revisions between releases.

Publishers issue corrections as later releases of the same unit-year.  The
current panel keeps, per key, the row of the highest ``release_no`` with the
latest ``published_at`` on ties.  It is computed with ``max(struct(...))`` as a
partial + final aggregate (sort-based, since the struct holds strings): Spark
reduces each key map-side before the shuffle, so a key with many releases or
copies never gathers its rows in one place, and the
result is the same for any row order or batch split (max is associative and
idempotent), which is what makes merging new releases into an existing
current table safe to repeat.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yearwise.functions.expressions import col


def latest_rows(
    df: DataFrame,
    keys: Sequence[str] = ("unit_id", "year"),
    order: Sequence[str] = ("release_no", "published_at"),
) -> DataFrame:
    """One row per ``keys``: the greatest by ``order``, ties broken by the other columns.

    Rows with a null key are left out.  Columns and their order are unchanged.
    """
    columns = df.columns
    rest = [c for c in columns if c not in order and c not in keys]
    present = df
    for k in keys:
        present = present.where(col(k).isNotNull())
    best = F.max(F.struct(*[col(c) for c in order], *[col(c) for c in rest])).alias("best")
    # The keys come from the grouping itself, so filters on them reach the scan.
    return present.groupBy(*[col(k) for k in keys]).agg(best).select(
        *[col(c) if c in keys else F.col("best").getField(c).alias(c) for c in columns])


def merge_latest(current: DataFrame, releases: DataFrame,
                 keys: Sequence[str] = ("unit_id", "year"),
                 order: Sequence[str] = ("release_no", "published_at")) -> DataFrame:
    """Upsert ``releases`` into ``current``: the result is ``latest_rows`` of both.

    Merging the same releases again leaves the table unchanged.
    """
    return latest_rows(current.unionByName(releases.select(*current.columns)), keys, order)


def first_and_last(df: DataFrame, keys: Sequence[str] = ("unit_id", "year"),
                   order: Sequence[str] = ("release_no", "published_at")) -> DataFrame:
    """Per key with more than one distinct release: the first and the latest row.

    Output: ``keys..., first, last`` where both are structs of all columns.
    """
    columns = df.columns
    rest = [c for c in columns if c not in order]
    packed = F.struct(*[col(c) for c in order], *[col(c) for c in rest])
    rows = df
    for k in keys:
        rows = rows.where(col(k).isNotNull())
    return (
        rows.groupBy(*[col(k) for k in keys])
        .agg(F.min(packed).alias("first"), F.max(packed).alias("last"))
        .where(F.col("first").getField(order[0]) != F.col("last").getField(order[0]))
    )


def by_vintage(df: DataFrame, keys: Sequence[str], order: Sequence[str], published: str = "published_at") -> DataFrame:
    """The rows that were the latest release of their key at the end of each calendar year.

    Adds ``vintage``, the year.  A row holds from the year it appeared until a later
    release takes its place, so one pass serves all vintages.  ``order`` ranks
    releases, nulls lowest.  Rows with a null key hold in their own year only,
    which keeps years without any other row.  There is a vintage for every year
    with a publication; these years, a few dozen, are read first.
    """
    year = F.year(col(published))
    vintages = sorted(r[0] for r in df.select(year).where(year.isNotNull()).distinct().collect())
    if not vintages:
        return df.withColumn("vintage", year)
    known = F.lit(True)
    for key in keys:
        known = known & col(key).isNotNull()
    better = Window.partitionBy(*[col(k) for k in keys]).orderBy(
        *[col(c).desc_nulls_last() for c in order]).rowsBetween(Window.unboundedPreceding, -1)
    last = F.lit(vintages[-1] + 1)
    spans = df.where(known).withColumn("_from", year).withColumn(
        "_until", F.coalesce(F.min("_from").over(better), last))
    spans = spans.unionByName(df.where(~known).withColumn("_from", year).withColumn("_until", year + 1))
    held = F.filter(F.array(*map(F.lit, vintages)), lambda v: (v >= col("_from")) & (v < col("_until")))
    return spans.withColumn("vintage", F.explode(held)).drop("_from", "_until")


def fill_gaps(main: DataFrame, other: DataFrame, keys: Sequence[str], values: Sequence[str],
              names: tuple[str, str]) -> DataFrame:
    """``main`` completed by ``other``, cell by cell: ``keys..., values..., source, n_filled``.

    Both have one row per key.  A value of ``main`` stays unless it is null.
    ``n_filled`` counts the values taken from ``other``; ``source`` is the name of
    the only table used, or ``both``.
    """
    a = main.select(*[col(k) for k in keys], F.struct(*[col(v) for v in values]).alias("_a"))
    b = other.select(*[col(k) for k in keys], F.struct(*[col(v) for v in values]).alias("_b"))
    joined = a.join(b, list(keys), "full_outer")
    filled = sum((col("_a").getField(v).isNull() & col("_b").getField(v).isNotNull()).cast("int") for v in values)
    source = F.when(col("_a").isNull(), F.lit(names[1])).when(col("n_filled") > 0, F.lit("both")).otherwise(F.lit(names[0]))
    return joined.withColumn("n_filled", filled).select(*[col(k) for k in keys], *[
        F.coalesce(col("_a").getField(v), col("_b").getField(v)).alias(v) for v in values], source.alias("source"), "n_filled")
