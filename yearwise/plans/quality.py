"""Data checks on the panel, quarantine of bad rows and the CSV export of the current panel."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yearwise.config import BEVERAGES, PUBLISHED_HEADER, YEAR_SPAN
from yearwise.functions.expressions import col, in_range, quote
from yearwise.plans.releases import current_panel
from yearwise.sinks.workspace import new_run_dir
from yearwise.sources.tables import annual_panel, reporting_units

PANEL_CHECKS = (
    "null_year", "year_out_of_range", "null_measure", "nan_measure", "negative_measure",
    "null_region", "unknown_unit", "exact_copy", "conflicting_release",
)

# Order in which quarantine rules are tried; a row is labelled with the first it breaks.
QUARANTINE_RULES = ("null_year", "year_out_of_range", "nan_measure", "negative_measure",
                    "null_measure")


def _any(cond) -> Column:
    out = F.lit(False)
    for m in BEVERAGES:
        out = out | F.coalesce(cond(col(m)), F.lit(False))
    return out


def row_rules() -> dict[str, Column]:
    """Per-row rule columns: true when the row breaks the rule."""
    y = col("year")
    return {
        "null_year": y.isNull(),
        "year_out_of_range": y.isNotNull() & ~in_range(y, YEAR_SPAN),
        "null_measure": _any(lambda c: c.isNull()),
        "nan_measure": _any(lambda c: F.isnan(c)),
        "negative_measure": _any(lambda c: c < F.lit(0.0)),
        "null_region": col("region").isNull(),
    }


def panel_quality_checks(spark: SparkSession, root: str) -> DataFrame:
    """Rows failing each of nine panel checks, every row counted, zeros included."""
    panel = annual_panel(spark, root)
    units = reporting_units(spark, root).select("unit_id", F.lit(True).alias("known"))
    rules = row_rules()
    flagged = panel.join(units, "unit_id", "left").select(
        *[v.alias(k) for k, v in rules.items()], col("known").isNull().alias("unknown_unit"))
    counts = flagged.agg(*[F.count(F.when(col(k), 1)).alias(k)
                           for k in [*rules, "unknown_unit"]])
    distinct = panel.groupBy(*[quote(c) for c in panel.columns]).agg(
        F.count(F.lit(1)).alias("k"))
    copies = distinct.agg(F.coalesce(F.sum(col("k") - 1), F.lit(0)).alias("exact_copy"))
    per_key = distinct.groupBy("unit_id", "year", "release_no").agg(
        F.count(F.lit(1)).alias("variants"), F.sum("k").alias("rows"))
    conflicts = per_key.agg(F.coalesce(F.sum(F.when(col("variants") > 1, col("rows"))),
                                       F.lit(0)).alias("conflicting_release"))
    def long(wide: DataFrame) -> DataFrame:
        entries = [F.struct(F.lit(c).alias("check"), col(c).cast("long").alias("n_rows"))
                   for c in wide.columns]
        return wide.select(F.inline(F.array(*entries)))

    out = long(counts).unionByName(long(copies)).unionByName(long(conflicts))
    order = {c: i for i, c in enumerate(PANEL_CHECKS)}
    position = F.coalesce(*[F.when(col("check") == F.lit(c), F.lit(i)) for c, i in order.items()])
    return out.orderBy(position)


def quarantine_reason() -> Column:
    """The first quarantine rule a row breaks, or null for a clean row."""
    rules = row_rules()
    reason = F.lit(None).cast("string")
    for name in reversed(QUARANTINE_RULES):
        reason = F.when(rules[name], F.lit(name)).otherwise(reason)
    return reason


def split_quarantine(panel: DataFrame) -> DataFrame:
    """Distinct panel rows with ``reason``: null for clean rows."""
    return panel.dropDuplicates().withColumn("reason", quarantine_reason())


def panel_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Distinct panel rows labelled with their first broken rule.

    Clean rows go to the clean panel table and the others, with their reason,
    to a quarantine table; the result is both read back.
    """
    labelled = split_quarantine(annual_panel(spark, root))
    return write_quarantine(labelled, new_run_dir(spark, "panel_quarantine"))


def write_quarantine(labelled: DataFrame, path: str) -> DataFrame:
    """Replace the tables ``clean`` and ``quarantine`` under ``path``; returns both read back.

    ``labelled`` has a ``reason``, null for clean rows; the clean table goes without it.
    """
    reason, spark = col("reason"), labelled.sparkSession
    labelled.where(reason.isNull()).drop("reason").write.mode("overwrite").parquet(f"{path}/clean")
    labelled.where(reason.isNotNull()).write.mode("overwrite").parquet(f"{path}/quarantine")
    clean = spark.read.parquet(f"{path}/clean").withColumn("reason", F.lit(None).cast("string"))
    return clean.unionByName(spark.read.parquet(f"{path}/quarantine"))


def export_csv(df: DataFrame, path: str, partition_column: str = "period") -> None:
    """Write panel rows as CSV files with the published header, one folder per year.

    White space around values is kept and values are quoted, so region names with
    commas, quotes or surrounding spaces read back unchanged.  Spark quotes all
    values of a file or only those that need it; rows without a region name go to
    files of the second kind, where a null is an empty cell and an empty name a
    pair of quotes.
    """
    published = [col(c).alias(name) for name, c in PUBLISHED_HEADER]
    out = df.select(*published, col("year").alias(partition_column))
    region = col(PUBLISHED_HEADER[1][0])
    named = F.coalesce(region != F.lit(""), F.lit(False))
    for rows, quote_all in ((out.where(named), True), (out.where(~named), False)):
        (rows.repartitionByRange(partition_column, quote(PUBLISHED_HEADER[0][0])).write.mode("append")
         .partitionBy(partition_column).option("header", True).option("quoteAll", quote_all)
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read an export back into panel columns, by header name."""
    types = {"unit_id": "bigint", "region": "string", "year": "int"}
    schema = ", ".join(f"{quote(name)} {types.get(c, 'double')}" for name, c in PUBLISHED_HEADER)
    raw = (spark.read.option("header", True).option("enforceSchema", False)
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .option("nullValue", "\0")  # anything but the empty text, which names a region
           .option("multiLine", True).schema(schema).csv(path))
    return raw.select(*[col(name).alias(c) for name, c in PUBLISHED_HEADER])


def panel_csv_export(spark: SparkSession, root: str) -> DataFrame:
    """Export the current panel as CSV by year and read it back."""
    path = new_run_dir(spark, "panel_export")
    export_csv(current_panel(spark, root), path)
    return read_export(spark, path)
