"""The project's whole job as reports: from panel tables or uploaded CSV files.

``report_numbers`` holds every number once; ``number_lines`` renders them in
four sections.  Jobs that must leave a file behind write into a fresh run
folder under the session's shared output folder and return what they wrote,
read back.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yearwise.config import (
    AFTER_RANGE,
    BEFORE_RANGE,
    BEVERAGE_SHARES,
    BEVERAGES,
    CUTOFF_YEAR,
    INDEX_COLUMN,
    PUBLISHED_BEVERAGES,
    PUBLISHED_SHARES,
    PUBLISHED_TOTAL,
    YEAR_SPAN,
)
from yearwise.operators import prepare
from yearwise.operators import resampling
from yearwise.operators.releases import by_vintage
from yearwise.operators.report import ReportSpec, number_lines, report_numbers
from yearwise.plans.releases import PANEL_KEYS, RELEASE_ORDER, current_panel
from yearwise.sinks.text_report import read_lines, write_lines
from yearwise.sinks.workspace import new_run_dir, publish
from yearwise.sources.csv_files import read_csv_table
from yearwise.sources.tables import annual_panel, csv_uploads, reporting_units
from yearwise.sources.uploads import ingest_uploads

PANEL_REPORT = ReportSpec(
    index=INDEX_COLUMN, measures=BEVERAGES, labels=BEVERAGES, period="year",
    cutoff=CUTOFF_YEAR, before=BEFORE_RANGE, after=AFTER_RANGE, span=YEAR_SPAN)

# CSV uploads keep the published beverage names as report subjects.
UPLOAD_REPORT = ReportSpec(
    index=INDEX_COLUMN, measures=BEVERAGES, labels=PUBLISHED_BEVERAGES, period="year",
    cutoff=CUTOFF_YEAR, before=BEFORE_RANGE, after=AFTER_RANGE, span=YEAR_SPAN, every_year=True)

# The current-panel report lists a change for every year after the first.
CURRENT_PANEL_REPORT = ReportSpec(
    index=INDEX_COLUMN, measures=BEVERAGES, labels=BEVERAGES, period="year",
    cutoff=CUTOFF_YEAR, before=BEFORE_RANGE, after=AFTER_RANGE, span=YEAR_SPAN,
    change_for_every_year=True)

# Every number of the report, with or without data: rounded for vintages, whole for their errors.
FULL_REPORT = replace(PANEL_REPORT, every_year=True)
WHOLE_NUMBERS = replace(FULL_REPORT, digits=None)

NUMBER_COLUMNS = ("section", "subject", "statistic", "value")


def _indexed(df: DataFrame) -> DataFrame:
    return prepare.weighted_index(df, BEVERAGE_SHARES, INDEX_COLUMN)


def panel_report_numbers(spark: SparkSession, root: str) -> DataFrame:
    """All report numbers of the panel, every row counted as given."""
    numbers = report_numbers(_indexed(annual_panel(spark, root)), PANEL_REPORT)
    return numbers.select(*NUMBER_COLUMNS, "sort")


def report_lines(spark: SparkSession, root: str) -> DataFrame:
    """The panel report as ordered lines in four sections."""
    numbers = report_numbers(_indexed(annual_panel(spark, root)), PANEL_REPORT)
    return number_lines(numbers, PANEL_REPORT)


def report_sink(spark: SparkSession, root: str) -> DataFrame:
    """Write the panel report as one text file in a new folder and read it back."""
    path = new_run_dir(spark, "report")
    write_lines(report_lines(spark, root), path, mode="overwrite")
    return read_lines(spark, path)


def current_panel_report(spark: SparkSession, root: str) -> DataFrame:
    """Report numbers of the current panel (latest release per unit and year), kept as a table."""
    numbers = report_numbers(_indexed(current_panel(spark, root)), CURRENT_PANEL_REPORT)
    return publish(numbers.select(*NUMBER_COLUMNS), "current_panel_report")


def report_vintages(spark: SparkSession, root: str) -> DataFrame:
    """The report as it stood at the end of each publication year, kept as a table."""
    rows = by_vintage(annual_panel(spark, root), PANEL_KEYS, (*RELEASE_ORDER, *BEVERAGES))
    numbers = report_numbers(_indexed(rows), FULL_REPORT, by=["vintage"])
    return publish(numbers.select("vintage", *NUMBER_COLUMNS), "report_vintages")


def report_uncertainty(spark: SparkSession, root: str) -> DataFrame:
    """Every number of the panel report with its standard error and 95 % range."""
    return resampling.report_uncertainty(_indexed(annual_panel(spark, root)), WHOLE_NUMBERS, "unit_id")


def consumption_report_by_territory(spark: SparkSession, root: str) -> DataFrame:
    """Report numbers per territory; one text report per territory is written.

    Reports go to a new folder partitioned by ``territory_id``.
    """
    units = reporting_units(spark, root).select("unit_id", "territory_id")
    rows = _indexed(annual_panel(spark, root)).join(units, "unit_id")
    run = new_run_dir(spark, "territory_reports")
    # The numbers are stored once; the reports and the result both read them.
    numbers = publish(report_numbers(rows, PANEL_REPORT, by=["territory_id"]), "territory_report_numbers")
    lines = number_lines(numbers, PANEL_REPORT, by=["territory_id"])
    write_lines(lines, f"{run}/reports", partition_by=["territory_id"])
    return numbers.select("territory_id", *NUMBER_COLUMNS)


def upload_rows_for_report(spark: SparkSession, root: str) -> DataFrame:
    """Uploaded lines as typed rows for the report.

    Lines are matched to columns by header name; empty, comment, repeated
    header and wrong-width lines are skipped, and measure cells that are not
    plain decimals are null.
    """
    rows, _ = ingest_uploads(csv_uploads(spark, root), decimal_comma=False, check_keys=False)
    return rows


def csv_consumption_report(spark: SparkSession, root: str) -> DataFrame:
    """The whole job on uploaded CSV files: numbers with ``line_no``, report written."""
    run = new_run_dir(spark, "csv_report")
    # The numbers are stored once; the report file and the result both read them.
    numbers = publish(report_numbers(_indexed(upload_rows_for_report(spark, root)), UPLOAD_REPORT), "upload_report_numbers")
    write_lines(number_lines(numbers, UPLOAD_REPORT), f"{run}/report")
    # A few dozen numbers: the ordering window runs in one task by design.
    order = Window.orderBy("sort")
    return numbers.select(F.row_number().over(order).cast("int").alias("line_no"),
                          *NUMBER_COLUMNS)


# The published file layout: published beverage headers and the publisher's
# long total column, which the job renames and then does not use.
PUBLISHED_REPORT = ReportSpec(
    index=INDEX_COLUMN, measures=PUBLISHED_BEVERAGES, labels=PUBLISHED_BEVERAGES, period="Year",
    cutoff=CUTOFF_YEAR, before=BEFORE_RANGE, after=AFTER_RANGE, span=YEAR_SPAN)


def full_report(spark: SparkSession, csv_path: str, output_path: str,
                schema=None, mode: str = "overwrite") -> DataFrame:
    """The whole job on published CSV files: read, index, compare, write the report.

    Reads every CSV file under ``csv_path`` with its header, renames the long
    total column, adds the pure-alcohol index from the published beverage
    columns, computes the four analyses in one aggregate and writes the
    ordered report as one text file under ``output_path``.  Returns the lines.
    """
    table = read_csv_table(spark, csv_path, schema)
    table = prepare.rename_columns(table, {PUBLISHED_TOTAL: "consumption (l)"})
    table = prepare.weighted_index(table, PUBLISHED_SHARES, INDEX_COLUMN)
    lines = number_lines(report_numbers(table, PUBLISHED_REPORT), PUBLISHED_REPORT)
    write_lines(lines, output_path, mode=mode)
    return read_lines(spark, output_path)


def published_csv_report(spark: SparkSession, root: str) -> DataFrame:
    """The whole job on CSV files in the published layout, derived from the panel.

    The current panel is exported as CSV files with the published header (one
    folder per year); ``full_report`` then reads that folder as a CSV table,
    renames the total, adds the index, compares and writes the report.
    Returns the report lines read back from the written file.
    """
    from yearwise.plans.quality import export_csv

    run = new_run_dir(spark, "published_csv_report")
    export_csv(current_panel(spark, root), f"{run}/csv")
    return full_report(spark, f"{run}/csv", f"{run}/report")
