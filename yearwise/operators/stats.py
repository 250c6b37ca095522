"""Statistics over groups: correlation, straight-line trends, outliers, order statistics.

All of them are aggregations Spark can combine map-side.  Order statistics
(quantiles, top shares) first collapse rows to ``(group, value, count)`` so
that the per-group work is bounded by the number of distinct values rather
than by the number of rows, which keeps a hot group from landing whole on one
task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yearwise.functions.expressions import col


def _by(by: Sequence[str]) -> list[Column]:
    return [col(c) for c in by]


def _finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c)


def pairwise_correlation(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Pearson correlation of every unordered pair of ``measures``.

    For each pair only rows where both values are present and finite count.
    ``r`` is null when fewer than two rows remain or either side has zero
    variance.  All pairs are computed in one aggregate over one scan; ``r`` is
    formed from the population covariance and variances, which never divides
    by zero.
    """
    aggs, pairs = [], []
    for i, a in enumerate(measures):
        for j in range(i + 1, len(measures)):
            b = measures[j]
            both = _finite(col(a)) & _finite(col(b))
            x, y = F.when(both, col(a)), F.when(both, col(b))
            k = f"{i}_{j}"
            aggs += [
                F.count(x).alias(f"n{k}"),
                F.covar_pop(x, y).alias(f"c{k}"),
                F.var_pop(x).alias(f"vx{k}"),
                F.var_pop(y).alias(f"vy{k}"),
            ]
            pairs.append((i, a, j, b, k))
    wide = df.agg(*aggs)
    entries = []
    for i, a, j, b, k in pairs:
        defined = (col(f"n{k}") >= 2) & (col(f"vx{k}") > 0) & (col(f"vy{k}") > 0)
        entries.append(F.struct(
            F.lit(i + 1).cast("int").alias("position_a"),
            F.lit(a).alias("measure_a"),
            F.lit(j + 1).cast("int").alias("position_b"),
            F.lit(b).alias("measure_b"),
            col(f"n{k}").alias("n"),
            F.when(defined, F.try_divide(col(f"c{k}"), F.sqrt(col(f"vx{k}") * col(f"vy{k}"))))
            .alias("r"),
        ))
    return wide.select(F.inline(F.array(*entries)))


def line_fit(points: DataFrame, by: Sequence[str], x: str, y: str,
             x0: float = 0.0) -> DataFrame:
    """Ordinary least-squares line ``y = intercept + slope * (x - x0)`` per group.

    ``points`` has one row per point.  Output: ``by..., n, slope, intercept,
    r2, sse`` where ``sse`` is the residual sum of squares.  Sums of powers are
    aggregated in one pass and combined in closed form.
    """
    xc = col(x).cast("double") - F.lit(float(x0))
    yc = col(y).cast("double")
    s = points.groupBy(*_by(by)).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(xc).alias("mx"),
        F.avg(yc).alias("my"),
        F.var_pop(xc).alias("vx"),
        F.var_pop(yc).alias("vy"),
        F.covar_pop(xc, yc).alias("cxy"),
    )
    slope = F.try_divide(col("cxy"), col("vx"))
    intercept = col("my") - slope * col("mx")
    # r² = cov² / (var_x var_y); residual SS = n (var_y - cov² / var_x).
    r2 = F.when(col("vy") > 0, F.try_divide(col("cxy") * col("cxy"), col("vx") * col("vy")))
    sse = col("n") * (col("vy") - F.try_divide(col("cxy") * col("cxy"), col("vx")))
    return s.select(
        *_by(by),
        col("n").cast("int").alias("n"),
        slope.alias("slope"),
        intercept.alias("intercept"),
        r2.alias("r2"),
        F.greatest(sse, F.lit(0.0)).alias("sse"),
    )


def value_counts(df: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Collapse rows to ``by..., value, cnt``: one row per group and distinct value."""
    return df.groupBy(*_by(by), col(value).alias("value")).agg(F.count(F.lit(1)).alias("cnt"))


def stored_counts(df: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """``value_counts`` written once to the shared output folder and read back.

    The order statistics read the counts several times (size check, ranks,
    group totals); storing them keeps the input from being recomputed.
    """
    from yearwise.sinks.workspace import materialize

    return materialize(value_counts(df, by, value), "value-counts")


def _keys_match(left: str, right: str, keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}"))
    return cond


def ranked_values(counts: DataFrame, by: Sequence[str], descending: bool = False) -> DataFrame:
    """Give each distinct value the rank range ``lo..hi`` its rows cover in its group.

    ``counts`` holds ``by..., value, cnt``.  The values are range-partitioned on
    ``(by..., value)``, each partition ranks its own slice, and a small table of
    per-partition totals supplies every slice's offset within its group, so no
    group is gathered in one task.  Output: ``by..., value, cnt, lo, hi``.
    """
    order = col("value").desc() if descending else col("value").asc()
    from yearwise.sinks.workspace import materialize

    sliced = counts.repartitionByRange(*_by(by), order).withColumn(
        "part", F.spark_partition_id())
    within = Window.partitionBy("part", *_by(by)).orderBy(order).rowsBetween(
        Window.unboundedPreceding, 0)
    # Stored once, so the partition numbers seen by both passes agree.
    local = materialize(sliced.withColumn("cum", F.sum("cnt").over(within)), "ranked-slices")
    totals = local.groupBy(*_by(by), "part").agg(F.sum("cnt").alias("part_n"))
    # One row per group and partition: at most the partition count per group.
    before = Window.partitionBy(*_by(by)).orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.withColumn("offset", F.coalesce(F.sum("part_n").over(before), F.lit(0)))
    joined = local.alias("l").join(
        offsets.alias("o"), _keys_match("l", "o", [*by, "part"]), "inner")
    hi = F.col("o.offset") + F.col("l.cum")
    return joined.select(*[F.col(f"l.{k}").alias(k) for k in by], F.col("l.value").alias("value"),
                         F.col("l.cnt").alias("cnt"), (hi - F.col("l.cnt") + 1).alias("lo"),
                         hi.alias("hi"))


def _values_at(ranked: DataFrame, targets: DataFrame, by: Sequence[str]) -> DataFrame:
    """Join wanted ranks (``by..., tag, rank``) to the value covering them."""
    found = targets.alias("t").join(
        ranked.alias("r"),
        _keys_match("t", "r", by) & (F.col("t.rank") >= F.col("r.lo"))
        & (F.col("t.rank") <= F.col("r.hi")),
        "inner")
    return found.select(*[F.col(f"t.{k}").alias(k) for k in by], F.col("t.tag").alias("tag"),
                        F.col("r.value").alias("value"))


def exact_quantiles(df: DataFrame, by: Sequence[str], value: str,
                    qs: Sequence[float]) -> DataFrame:
    """Exact quantiles by linear interpolation at rank ``1 + (n - 1) q``.

    Output: ``by..., n, q<i>`` for each quantile in order.  Rows are first
    reduced to distinct values with counts, ranked without gathering a group
    in one task (``ranked_values``), and each quantile reads the values at its
    floor and ceiling ranks.
    """
    counts = stored_counts(df.where(_finite(col(value))), by, value)
    ranked = ranked_values(counts, by)
    totals = counts.groupBy(*_by(by)).agg(F.sum("cnt").alias("n"))
    wanted = []
    for i, q in enumerate(qs):
        pos = F.lit(1.0) + (col("n") - F.lit(1)) * F.lit(float(q))
        wanted.append(F.struct(F.lit(f"lo{i}").alias("tag"), F.floor(pos).cast("long").alias("rank")))
        wanted.append(F.struct(F.lit(f"hi{i}").alias("tag"), F.ceil(pos).cast("long").alias("rank")))
    targets = totals.select(*_by(by), F.inline(F.array(*wanted)))
    found = _values_at(ranked, targets, by)
    tags = [f"{e}{i}" for i in range(len(qs)) for e in ("lo", "hi")]
    ends = found.groupBy(*_by(by)).pivot("tag", tags).agg(F.first("value"))
    out = totals.alias("a").join(ends.alias("b"), _keys_match("a", "b", by), "inner")
    cols = []
    for i, q in enumerate(qs):
        pos = F.lit(1.0) + (F.col("a.n") - F.lit(1)) * F.lit(float(q))
        frac = pos - F.floor(pos)
        lo, hi = F.col(f"b.lo{i}"), F.col(f"b.hi{i}")
        cols.append((lo + (hi - lo) * frac).alias(f"q{i}"))
    return out.select(*[F.col(f"a.{k}").alias(k) for k in by], F.col("a.n").alias("n"), *cols)


def top_share(df: DataFrame, by: Sequence[str], value: str, fraction: float) -> DataFrame:
    """Share of the group total held by its ``ceil(n * fraction)`` largest values.

    Output: ``by..., n, total, top_sum, zeros``, the last one being the number
    of values that are zero.  Works on distinct values with counts:
    values fully inside the top k add ``value * cnt``; the value straddling rank
    k adds only its part.
    """
    counts = stored_counts(df, by, value)
    totals = counts.groupBy(*_by(by)).agg(
        F.sum("cnt").alias("n"), F.sum(col("value") * col("cnt")).alias("total"),
        F.sum(F.when(col("value") == 0, col("cnt")).otherwise(0)).alias("zeros"))
    ranked = ranked_values(counts, by, descending=True)
    joined = ranked.alias("r").join(totals.alias("t"), _keys_match("r", "t", by), "inner")
    k = F.ceil(F.col("t.n") * F.lit(float(fraction)))
    taken = F.greatest(F.least(F.col("r.hi"), k) - F.col("r.lo") + F.lit(1), F.lit(0))
    return joined.groupBy(*[F.col(f"r.{c}").alias(c) for c in by]).agg(
        F.first("t.n").alias("n"),
        F.first("t.total").alias("total"),
        F.sum(F.col("r.value") * taken).alias("top_sum"),
        F.first("t.zeros").alias("zeros"),
    )


def lower_median(df: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Per group, the value at rank ``ceil(n / 2)`` in ascending order: ``by..., value``."""
    counts = stored_counts(df.where(col(value).isNotNull()), by, value)
    totals = counts.groupBy(*_by(by)).agg(F.sum("cnt").alias("n"))
    targets = totals.select(*_by(by), F.lit("median").alias("tag"),
                            F.ceil(col("n") / F.lit(2)).cast("long").alias("rank"))
    return _values_at(ranked_values(counts, by), targets, by).select(*_by(by), "value")
