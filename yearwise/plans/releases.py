"""Jobs on panel releases: the current panel, incremental merges, revisions, latency.

The current panel holds, per unit and year, the latest release.  A full merge
publishes it as one table.  Incremental runs add the new releases of each run to
a table and note how far they came; the panel is that table read by latest
release, so merging again changes nothing.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearwise.config import BEVERAGE_SHARES, BEVERAGES, INDEX_COLUMN, YEAR_SPAN
from yearwise.functions.expressions import col, in_range, weighted_sum
from yearwise.operators import releases, stats
from yearwise.sinks.workspace import new_run_dir, publish
from yearwise.sources.tables import annual_panel, reporting_units

PANEL_KEYS = ("unit_id", "year")
# Column order of the current-panel table: its key first.
CURRENT_COLUMNS = (
    "unit_id", "year", "region", *BEVERAGES, "total_pure_alcohol", "release_no", "published_at",
)
RELEASE_ORDER = ("release_no", "published_at")


def current_panel(spark: SparkSession, root: str) -> DataFrame:
    """Per unit and non-null year, the row of the highest release, latest on ties."""
    return releases.latest_rows(annual_panel(spark, root), PANEL_KEYS, RELEASE_ORDER)


def merge_new_releases(spark: SparkSession, releases_df: DataFrame, table_dir: str,
                       until=None) -> bool:
    """Merge releases published after the last run's (and up to ``until``) into ``table_dir``.

    The releases are written first, as a run of their own, and then one row with
    the run and its latest publication time.  A run that stopped in between isn't
    listed; it is left out on reading and its releases are merged again.  Only new
    releases are written.  Returns False when there were none.
    """
    runs = _merged_runs(spark, table_dir)
    mark = runs.agg(F.max("high")).first()[0]
    batch = releases_df
    if mark is not None:
        batch = batch.where(col("published_at") > F.lit(mark))
    if until is not None:
        batch = batch.where(col("published_at") <= F.lit(until))
    high = batch.agg(F.max("published_at")).first()[0]
    if high is None:
        return False
    run = uuid.uuid4().hex
    releases.latest_rows(batch, PANEL_KEYS, RELEASE_ORDER).withColumn("run", F.lit(run)).write.mode("append").parquet(
        f"{table_dir}/releases")
    spark.createDataFrame([(run, high)], _RUNS).coalesce(1).write.mode("append").parquet(f"{table_dir}/runs")
    return True


_RUNS = "run string, high timestamp_ntz"


def _merged_runs(spark: SparkSession, table_dir: str) -> DataFrame:
    try:
        return spark.read.schema(_RUNS).parquet(f"{table_dir}/runs")
    except AnalysisException:  # the first run
        return spark.createDataFrame([], _RUNS)


def read_current(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current panel kept by ``merge_new_releases`` under ``table_dir``."""
    merged = spark.read.parquet(f"{table_dir}/releases").join(_merged_runs(spark, table_dir), "run", "left_semi")
    return releases.latest_rows(merged.drop("run"), PANEL_KEYS, RELEASE_ORDER)


def panel_current_merge(spark: SparkSession, root: str) -> DataFrame:
    """The current panel as a table; rows without a year are set aside in another."""
    panel = annual_panel(spark, root)
    publish(panel.where(col("year").isNull()).dropDuplicates(), "current_panel_set_aside")
    return publish(current_panel(spark, root).select(*CURRENT_COLUMNS), "current_panel")


def panel_incremental_merge(spark: SparkSession, root: str) -> DataFrame:
    """Merge the panel release by release, one publication year per run."""
    panel = annual_panel(spark, root)
    table_dir = new_run_dir(spark, "current_panel_incremental")
    years = [r[0] for r in panel.select(F.year("published_at").alias("y")).distinct()
             .orderBy("y").collect()]
    for y in years:
        merge_new_releases(spark, panel, table_dir, until=dt.datetime(y, 12, 31, 23, 59, 59, 999999))
    return read_current(spark, table_dir).select(*CURRENT_COLUMNS)


def release_revision_diff(spark: SparkSession, root: str) -> DataFrame:
    """Per unit, year and beverage: how the latest release changed the first one."""
    pairs = releases.first_and_last(annual_panel(spark, root), PANEL_KEYS,
                                    RELEASE_ORDER)
    entries = [
        F.struct(
            F.lit(i).cast("int").alias("position"),
            F.lit(m).alias("measure"),
            F.col("first").getField(m).alias("first_value"),
            F.col("last").getField(m).alias("last_value"),
        )
        for i, m in enumerate(BEVERAGES, start=1)
    ]
    long = pairs.select(
        "unit_id", "year",
        F.col("first").getField("release_no").alias("first_release"),
        F.col("last").getField("release_no").alias("last_release"),
        F.inline(F.array(*entries)),
    )
    return long.where(~col("first_value").eqNullSafe(col("last_value"))).select(
        "unit_id", "year", "position", "measure", "first_release", "last_release",
        "first_value", "last_value", (col("last_value") - col("first_value")).alias("delta"),
    )


def release_latency(spark: SparkSession, root: str) -> DataFrame:
    """Days from each year's end to the first publication, per territory and year.

    The lower median is taken over distinct day counts with their frequencies,
    so a large territory never gathers its units' rows in one task.
    """
    units = reporting_units(spark, root).select("unit_id", "territory_id")
    first = (annual_panel(spark, root).where(col("year").isNotNull())
             .groupBy("unit_id", "year").agg(F.min("published_at").alias("first_pub")))
    year_end = F.make_date(col("year") + F.lit(1), F.lit(1), F.lit(1))
    lags = first.join(units, "unit_id").select(
        "territory_id", "year",
        F.datediff(F.to_date("first_pub"), year_end).alias("lag_days"))
    by = ["territory_id", "year"]
    summary = lags.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_units"), F.max("lag_days").cast("int").alias("max_lag_days"))
    median = stats.lower_median(lags, by, "lag_days").withColumnRenamed("value", "median_lag_days")
    return summary.join(median, by).select(
        "territory_id", "year", "n_units",
        col("median_lag_days").cast("int").alias("median_lag_days"), "max_lag_days")


def population_weighted_year_index(spark: SparkSession, root: str) -> DataFrame:
    """National index per year weighting each unit's current value by its population."""
    units = reporting_units(spark, root).select("unit_id", "population")
    idx = weighted_sum(BEVERAGE_SHARES)
    rows = current_panel(spark, root).select("unit_id", "year", idx.alias(INDEX_COLUMN)).join(
        units, "unit_id")
    rows = rows.where(col("population").isNotNull() & col(INDEX_COLUMN).isNotNull()
                      & ~F.isnan(col(INDEX_COLUMN)) & in_range(col("year"), YEAR_SPAN))
    return rows.groupBy(col("year").alias("period")).agg(
        F.try_divide(F.sum(col(INDEX_COLUMN) * col("population")), F.sum("population")).alias(
            "weighted_index"),
        F.sum("population").cast("long").alias("population_covered"),
        F.count(F.lit(1)).alias("n_units"),
    )


def revision_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per year and beverage: how many unit-years later releases revised, and by how much.

    Built on ``release_revision_diff``: ``n_revised`` counts revised unit-years,
    ``mean_abs_delta`` and ``max_abs_delta`` measure the size of the revisions
    where both values are present.
    """
    diffs = release_revision_diff(spark, root)
    return diffs.groupBy("year", "position", "measure").agg(
        F.count(F.lit(1)).alias("n_revised"),
        F.avg(F.abs("delta")).alias("mean_abs_delta"),
        F.max(F.abs("delta")).alias("max_abs_delta"),
    )
