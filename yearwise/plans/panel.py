"""Jobs over the official annual panel, every row counted as given.

Each job takes a Spark session and the folder holding the tables and returns a
lazy DataFrame.  They compose the operators with the project's parameters: the
seven beverages and their pure-alcohol shares, the 2022 cutoff, the ranges
2017–2021 and 2022–2023 and the years 2017–2023.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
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
from yearwise.functions.expressions import col, weighted_sum
from yearwise.operators import compare, prepare, series, stats, trend
from yearwise.operators.regression import fit_linear
from yearwise.sources.tables import annual_panel, read_table, reporting_units


def subjects() -> dict[str, Column]:
    """Each beverage and the index, by name."""
    return {**{m: col(m) for m in BEVERAGES}, "index": weighted_sum(BEVERAGE_SHARES)}


def indexed_panel(spark: SparkSession, root: str) -> DataFrame:
    """The panel with the weighted pure-alcohol index added to every row."""
    return prepare.weighted_index(annual_panel(spark, root), BEVERAGE_SHARES, INDEX_COLUMN)


def weighted_index(spark: SparkSession, root: str) -> DataFrame:
    """Every panel row with its pure-alcohol index (weights not normalised)."""
    return indexed_panel(spark, root)


def rename_total(spark: SparkSession, root: str) -> DataFrame:
    """The panel with its publisher total renamed to the short ``consumption_l``."""
    return prepare.rename_columns(annual_panel(spark, root),
                                  {"total_pure_alcohol": "consumption_l"})


def cutoff_split(spark: SparkSession, root: str) -> DataFrame:
    """Each panel row labelled before or after the 2022 cutoff."""
    df = prepare.cutoff_split(annual_panel(spark, root), "year", CUTOFF_YEAR)
    return df.select("unit_id", "year", "release_no", "phase")


def before_range_rows(spark: SparkSession, root: str) -> DataFrame:
    """Panel rows of the closed range 2017–2021."""
    return prepare.period_range(annual_panel(spark, root), "year", *BEFORE_RANGE)


def cutoff_year_rows(spark: SparkSession, root: str) -> DataFrame:
    """Panel rows of the cutoff year alone."""
    return prepare.period_slice(annual_panel(spark, root), "year", CUTOFF_YEAR)


def vodka_mean_after_cutoff(spark: SparkSession, root: str) -> DataFrame:
    """Mean vodka litres per capita over the rows from the cutoff year on."""
    return compare.slice_mean(annual_panel(spark, root), "vodka",
                              F.col("year") >= F.lit(CUTOFF_YEAR))


def panel_preview(spark: SparkSession, root: str) -> DataFrame:
    """The first five indexed rows by unit, year, release and publication time."""
    return prepare.preview(indexed_panel(spark, root), 5,
                           ("unit_id", "year", "release_no", "published_at"))


def panel_long(spark: SparkSession, root: str) -> DataFrame:
    """Distinct panel rows as one row per beverage: unit, year, release, litres."""
    distinct = annual_panel(spark, root).dropDuplicates()
    return prepare.to_long(distinct, ["unit_id", "year", "release_no", "published_at"],
                           BEVERAGES, value_name="litres")


def index_before_after(spark: SparkSession, root: str) -> DataFrame:
    """Mean index before and from 2022 and its percentage change, rounded to cents."""
    return compare.before_after(indexed_panel(spark, root), INDEX_COLUMN, "year", CUTOFF_YEAR)


def unit_index_before_after(spark: SparkSession, root: str) -> DataFrame:
    """``index_before_after`` for every reporting unit."""
    return compare.before_after(indexed_panel(spark, root), INDEX_COLUMN, "year",
                                CUTOFF_YEAR, by=["unit_id"])


def beverage_means(spark: SparkSession, root: str) -> DataFrame:
    """Mean litres of each beverage over 2017–2021 and 2022–2023."""
    return compare.measure_means(annual_panel(spark, root), BEVERAGES, "year",
                                 BEFORE_RANGE, AFTER_RANGE)


def beverage_change(spark: SparkSession, root: str) -> DataFrame:
    """Per beverage, the two range means and the change between the rounded means."""
    return compare.measure_change(annual_panel(spark, root), BEVERAGES, "year",
                                  BEFORE_RANGE, AFTER_RANGE)


def top_rising_beverages(spark: SparkSession, root: str) -> DataFrame:
    """The three beverages whose mean rose most across the ranges."""
    return compare.top_movers(beverage_change(spark, root), k=3)


def index_contribution_change(spark: SparkSession, root: str) -> DataFrame:
    """Each beverage's part in the change of the mean index across the cutoff."""
    return compare.index_contribution(annual_panel(spark, root), BEVERAGE_SHARES, "year",
                                      CUTOFF_YEAR)


def yearly_index_means(spark: SparkSession, root: str) -> DataFrame:
    """Mean index per year 2017–2023, rounded to cents."""
    return trend.period_means(indexed_panel(spark, root), INDEX_COLUMN, "year", YEAR_SPAN)


def yearly_index_change(spark: SparkSession, root: str) -> DataFrame:
    """Mean index per year and its change from the previous calendar year."""
    return trend.period_change(indexed_panel(spark, root), INDEX_COLUMN, "year", YEAR_SPAN)


def _unrounded_changes(spark: SparkSession, root: str) -> DataFrame:
    return trend.period_change(indexed_panel(spark, root), INDEX_COLUMN, "year", YEAR_SPAN,
                               digits=None)


def index_trend_runs(spark: SparkSession, root: str) -> DataFrame:
    """Unbroken runs of years in which the mean index rose, fell or stayed flat."""
    return trend.trend_runs(_unrounded_changes(spark, root))


def beverage_year_means(spark: SparkSession, root: str) -> DataFrame:
    """Unrounded mean litres of each beverage per year 2017–2023."""
    return trend.measure_period_means(annual_panel(spark, root), BEVERAGES, "year", YEAR_SPAN)


def beverage_year_change(spark: SparkSession, root: str) -> DataFrame:
    """Year-over-year change of each beverage's mean litres."""
    return trend.measure_period_change(beverage_year_means(spark, root))


def _unrounded_means(spark: SparkSession, root: str) -> DataFrame:
    return trend.period_means(indexed_panel(spark, root), INDEX_COLUMN, "year", YEAR_SPAN,
                              digits=None)


def rolling_three_year_mean(spark: SparkSession, root: str) -> DataFrame:
    """Average of the yearly mean index over each year and the two before it."""
    return trend.rolling_mean(_unrounded_means(spark, root), years=3)


def index_relative_to_first_year(spark: SparkSession, root: str) -> DataFrame:
    """Yearly mean index relative to 2017 = 100."""
    return trend.base_period_index(_unrounded_means(spark, root), YEAR_SPAN[0])


def beverage_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of every pair of beverage columns over the panel rows."""
    return stats.pairwise_correlation(annual_panel(spark, root), BEVERAGES)


def fitted_alcohol_shares(spark: SparkSession, root: str) -> DataFrame:
    """Each beverage's assumed pure-alcohol share beside the one that explains the publisher's totals best."""
    fit = fit_linear(annual_panel(spark, root), "total_pure_alcohol", BEVERAGES)
    missing = [None] * len(BEVERAGES)
    shares, errors = (missing if x is None else x.tolist() for x in (fit.coefficients, fit.errors))
    rows = spark.createDataFrame([(*row, fit.rows) for row in zip(BEVERAGES, shares, errors, strict=True)],
                                 "measure string, fitted_share double, std_error double, n_rows long")
    types = read_table(spark, root, "beverage_types").select(
        F.col("beverage_code").alias("measure"), F.col("pure_alcohol_share").alias("assumed_share"))
    return rows.join(types, "measure", "left").select(
        "measure", "assumed_share", "fitted_share", "std_error", "n_rows")


def unit_change_test(spark: SparkSession, root: str) -> DataFrame:
    """Change of the index and each beverage within units, with its error and range."""
    return compare.paired_change(annual_panel(spark, root), subjects(), "unit_id", "year", BEFORE_RANGE, AFTER_RANGE)


def _territory_series(spark: SparkSession, root: str) -> DataFrame:
    """Yearly figures of each subject per territory and for the whole panel, unknown units included."""
    units = reporting_units(spark, root).select("unit_id", "territory_id")
    rows = annual_panel(spark, root).join(units, "unit_id", "left")
    return series.yearly_series(rows, subjects(), "year", "territory_id", YEAR_SPAN)


def excess_over_trend(spark: SparkSession, root: str) -> DataFrame:
    """Consumption from 2022 on against what the straight line of 2017–2021 led to expect."""
    found = series.excess_over_line(_territory_series(spark, root), BEFORE_RANGE, AFTER_RANGE)
    return found.select(F.col("group").alias("territory_id"), "subject", "year", "n_years", "actual", "expected",
                        "pct_of_expected")


def break_years(spark: SparkSession, root: str) -> DataFrame:
    """The years at which consumption shifted most, and how well 2022 does as the only one."""
    found = series.break_years(_territory_series(spark, root), 3, CUTOFF_YEAR)
    return found.select(F.col("group").alias("territory_id"), "subject", "n_breaks", "break_years", "explained",
                        F.col("explained_cutoff").alias("explained_2022"))
