"""Readers for the Parquet tables the analyses run on.

Each reader returns a lazy DataFrame; Catalyst prunes columns and pushes the
analyses' filters into the Parquet scan, so a query that needs two columns of
a wide table reads only those two.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``: a ``name.parquet`` file or folder."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table stored under ``root``."""
    return spark.read.parquet(table_path(root, name))


def annual_panel(spark: SparkSession, root: str) -> DataFrame:
    """Official yearly figures per unit, one row per unit, year and release."""
    return read_table(spark, root, "annual_panel")


def reporting_units(spark: SparkSession, root: str) -> DataFrame:
    """Municipal units that publish statistics, with their territory."""
    return read_table(spark, root, "reporting_units")


def territories(spark: SparkSession, root: str) -> DataFrame:
    """Regions of the country with their federal district."""
    return read_table(spark, root, "territories")


def survey_responses(spark: SparkSession, root: str) -> DataFrame:
    """Raw household survey answers, copies and corrections included."""
    return read_table(spark, root, "survey_responses")


def csv_uploads(spark: SparkSession, root: str) -> DataFrame:
    """Uploaded CSV files, one row per physical line."""
    return read_table(spark, root, "csv_uploads")
