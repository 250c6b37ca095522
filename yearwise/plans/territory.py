"""Panel analyses per territory and federal district.

Panel rows reach their territory through ``reporting_units`` (unit → territory)
and, for districts, ``territories``.  Both are dimension tables joined on their
key; Spark broadcasts them when their measured size is under
``spark.sql.autoBroadcastJoinThreshold`` and shuffles otherwise.  Every
grouping key is aggregated map-side first, so a territory holding a large
share of the units does not slow one task down.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yearwise.config import (
    AFTER_RANGE,
    BEFORE_RANGE,
    BEVERAGE_SHARES,
    BEVERAGES,
    CUTOFF_YEAR,
    INDEX_COLUMN,
    YEAR_SPAN,
)
from yearwise.functions.expressions import col, in_range
from yearwise.operators import compare, prepare, stats, trend
from yearwise.sources.tables import annual_panel, reporting_units, territories


def panel_with_territory(spark: SparkSession, root: str) -> DataFrame:
    """Indexed panel rows of known units, with their ``territory_id``."""
    units = reporting_units(spark, root).select("unit_id", "territory_id")
    panel = prepare.weighted_index(annual_panel(spark, root), BEVERAGE_SHARES, INDEX_COLUMN)
    return panel.join(units, "unit_id")


def _finite_index_points(spark: SparkSession, root: str) -> DataFrame:
    """Per territory and year 2017–2023, the mean of the finite index values."""
    rows = panel_with_territory(spark, root)
    v = col(INDEX_COLUMN)
    rows = rows.where(v.isNotNull() & ~F.isnan(v) & in_range(col("year"), YEAR_SPAN))
    return rows.groupBy("territory_id", "year").agg(F.avg(v).alias("m"))


def before_after_by_territory(spark: SparkSession, root: str) -> DataFrame:
    """Mean index before and from 2022, and the change, for every territory."""
    return compare.before_after(panel_with_territory(spark, root), INDEX_COLUMN, "year",
                                CUTOFF_YEAR, by=["territory_id"])


def measure_change_by_district(spark: SparkSession, root: str) -> DataFrame:
    """Per federal district and beverage: range means and their change."""
    districts = territories(spark, root).select("territory_id", "federal_district")
    rows = panel_with_territory(spark, root).join(districts, "territory_id")
    return compare.measure_change(rows, BEVERAGES, "year", BEFORE_RANGE, AFTER_RANGE,
                                  by=["federal_district"])


def period_change_by_territory(spark: SparkSession, root: str) -> DataFrame:
    """Per territory, yearly mean index and change from the previous year."""
    return trend.period_change(panel_with_territory(spark, root), INDEX_COLUMN, "year",
                               YEAR_SPAN, by=["territory_id"])


def top_movers_by_territory(spark: SparkSession, root: str) -> DataFrame:
    """Per territory, the three beverages whose mean rose most across the ranges."""
    changes = compare.measure_change(panel_with_territory(spark, root), BEVERAGES, "year",
                                     BEFORE_RANGE, AFTER_RANGE, by=["territory_id"])
    return compare.top_movers(changes, k=3, by=["territory_id"])


def trend_runs_by_territory(spark: SparkSession, root: str) -> DataFrame:
    """Per territory, unbroken runs of rising, falling or flat yearly means."""
    changes = trend.period_change(panel_with_territory(spark, root), INDEX_COLUMN, "year",
                                  YEAR_SPAN, by=["territory_id"], digits=None)
    return trend.trend_runs(changes, by=["territory_id"])


def territory_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Territory-years whose mean index is over two standard deviations from the year's."""
    points = _finite_index_points(spark, root)
    per_year = points.groupBy("year").agg(
        F.avg("m").alias("mu"), F.stddev_samp("m").alias("sd"), F.count(F.lit(1)).alias("k"))
    joined = points.join(per_year.where((col("k") >= 3) & (col("sd") > 0)), "year")
    return joined.where(F.abs(col("m") - col("mu")) > F.lit(2.0) * col("sd")).select(
        "territory_id",
        col("year").alias("period"),
        col("m").alias("mean_index"),
        ((col("m") - col("mu")) / col("sd")).alias("z"),
    )


def linear_trend_slope(spark: SparkSession, root: str) -> DataFrame:
    """Per territory, the least-squares line of the yearly mean index over 2017–2023."""
    fit = stats.line_fit(_finite_index_points(spark, root), ["territory_id"], "year", "m",
                         x0=YEAR_SPAN[0])
    return fit.where(col("n") >= 2).select(
        "territory_id", "slope", "intercept", col("n").alias("n_years"), "r2")


def trend_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Per territory with three or more years, the trend line's value for 2024."""
    fit = stats.line_fit(_finite_index_points(spark, root), ["territory_id"], "year", "m",
                         x0=YEAR_SPAN[0])
    steps = float(YEAR_SPAN[1] + 1 - YEAR_SPAN[0])
    return fit.where(col("n") >= 3).select(
        "territory_id",
        col("n").alias("n_years"),
        (col("intercept") + col("slope") * F.lit(steps)).alias("forecast_2024"),
        F.sqrt(col("sse") / (col("n") - F.lit(2))).alias("residual_sd"),
    )


def territory_rank_shift(spark: SparkSession, root: str) -> DataFrame:
    """How each territory's rank by mean index moved from before to after 2022."""
    rows = panel_with_territory(spark, root)
    v = col(INDEX_COLUMN)
    means = compare.before_after(rows.where(v.isNotNull() & ~F.isnan(v)), INDEX_COLUMN,
                                 "year", CUTOFF_YEAR, by=["territory_id"], digits=None)
    both = means.where(col("mean_before").isNotNull() & col("mean_after").isNotNull())
    # One row per territory: the ranking window sees at most the territory count.
    rb = F.rank().over(Window.orderBy(col("mean_before").desc()))
    ra = F.rank().over(Window.orderBy(col("mean_after").desc()))
    ranked = both.select("territory_id", "mean_before", "mean_after",
                         rb.cast("int").alias("rank_before"), ra.cast("int").alias("rank_after"))
    return ranked.withColumn("shift", (col("rank_before") - col("rank_after")).cast("int"))


def unit_coverage_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Reporting units missing panel figures for some years of 2017–2023."""
    covered = (annual_panel(spark, root).where(in_range(col("year"), YEAR_SPAN))
               .groupBy("unit_id").agg(F.collect_set("year").alias("years")))
    units = reporting_units(spark, root).select("unit_id", "territory_id")
    span = F.sequence(F.lit(YEAR_SPAN[0]), F.lit(YEAR_SPAN[1]))
    years = F.coalesce(col("years"), F.array().cast("array<int>"))
    joined = units.join(covered, "unit_id", "left").select(
        "unit_id", "territory_id",
        F.size(years).cast("int").alias("n_years"),
        F.array_sort(F.array_except(span, years)).alias("missing_years"),
    )
    return joined.where(F.size("missing_years") > 0)


def _match_form_udf():
    """Pandas UDF giving the comparison form of a region name.

    The form is: Unicode NFKC; the Cyrillic look-alikes а е о с р х С О К Т
    written as the Latin a e o c p x C O K T; commas removed; runs of white
    space made one space; trimmed; case-folded.  Everything the function needs
    is local, so Python workers can run it without importing this package.
    """
    lookalikes = str.maketrans("аеосрхСОКТ", "aeocpxCOKT")

    def form(name):
        if name is None:
            return None
        text = unicodedata.normalize("NFKC", name).translate(lookalikes).replace(",", "")
        return " ".join(text.split()).casefold()

    @F.pandas_udf("string")
    def match_form(names: pd.Series) -> pd.Series:
        return names.map(form)

    return match_form


def territory_name_match(spark: SparkSession, root: str) -> DataFrame:
    """Map each distinct raw region text of the panel to its territory.

    Raw texts are reduced to distinct values before the Python helper runs,
    so it sees each spelling once, however many rows carry it.
    """
    raw = (annual_panel(spark, root).where(col("region").isNotNull())
           .groupBy(col("region").alias("region_raw")).agg(F.count(F.lit(1)).alias("n_rows")))
    match_form = _match_form_udf()
    keyed = raw.withColumn("key", match_form(col("region_raw")))
    names = territories(spark, root).select("territory_id", "name").withColumn(
        "key", match_form(col("name")))
    return keyed.join(names, "key", "left").select(
        "region_raw",
        "territory_id",
        F.coalesce(col("region_raw") == col("name"), F.lit(False)).alias("exact"),
        "n_rows",
    )
