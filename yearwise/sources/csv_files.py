"""Reading CSV files from a folder as one table, and listing their schema.

This is the plain file route: every data file under a path is read by Spark's
CSV reader with a header.  Types are inferred in a distributed pass unless a
schema is given; with a schema, Spark checks each file's header against it
(``enforceSchema=False``), so a file whose columns are in another order fails
the read instead of being silently mixed up by position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_csv_table(spark: SparkSession, path: str, schema: StructType | str | None = None
                   ) -> DataFrame:
    """All CSV files under ``path`` (a file or a folder) as one table with a header."""
    reader = spark.read.option("header", True).option("enforceSchema", False)
    if schema is None:
        reader = reader.option("inferSchema", True)
    else:
        reader = reader.schema(schema)
    return reader.csv(path)


def schema_rows(spark: SparkSession, df: DataFrame) -> DataFrame:
    """The schema of ``df`` as rows: ``position, name, type, nullable``."""
    rows = [(i, f.name, f.dataType.simpleString(), f.nullable)
            for i, f in enumerate(df.schema.fields, start=1)]
    return spark.createDataFrame(rows, "position int, name string, type string, nullable boolean")


def csv_schema(spark: SparkSession, path: str) -> DataFrame:
    """Infer and list the columns of the CSV files under ``path``."""
    return schema_rows(spark, read_csv_table(spark, path))
