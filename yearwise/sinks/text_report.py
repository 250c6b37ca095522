"""Writing report lines as ordered text files, and reading them back.

A Spark write produces a folder of part files.  To get one ordered file the
lines (a report is a few dozen lines per group, whatever the input size) are
brought into one partition per report and sorted there before writing.  With
``partition_by`` every group gets its own sub-folder holding one file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def write_lines(lines: DataFrame, path: str, mode: str = "overwrite",
                partition_by: Sequence[str] = ()) -> None:
    """Write the ``line`` column in ``line_no`` order as one text file per report.

    ``mode`` is Spark's save mode: ``overwrite`` replaces the folder's content,
    ``append`` adds a further file next to the existing ones.
    """
    keys = list(partition_by)
    if keys:
        ordered = lines.repartition(*keys).sortWithinPartitions(*keys, "line_no")
        ordered.select(*keys, "line").write.mode(mode).partitionBy(*keys).text(path)
    else:
        ordered = lines.repartition(1).sortWithinPartitions("line_no")
        ordered.select("line").write.mode(mode).text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the text files under ``path`` with their 1-based position.

    Files are taken in the order they were written (by modification time, then
    name) and lines in file order; ``line_no`` counts across files.
    """
    raw = spark.read.text(path).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_modification_time").alias("mtime"),
        F.col("_metadata.file_name").alias("file"),
        F.monotonically_increasing_id().alias("pos"),
    )
    order = Window.orderBy("mtime", "file", "pos")
    return raw.select(F.row_number().over(order).cast("int").alias("line_no"), "line")
