"""Plumbing shared by the streaming jobs: reading tables as streams, running to completion, results.

Spark may run a micro-batch again after a failure.  What a batch writes therefore
carries the batch's number, and readers count each number once.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yearwise.functions.expressions import col
from yearwise.sources.tables import read_table, table_path


#: Files of about 1 GB together make a micro-batch.  Every batch has fixed costs, and a table may have many small files.
BATCH_BYTES = 1 << 30


def stream_table(spark: SparkSession, root: str, name: str, files_per_batch: int | None = None,
                 bytes_per_batch: int | None = None) -> DataFrame:
    """A Parquet table under ``root`` as a stream of its files.

    Micro-batches take all files, or as many as either limit allows.
    """
    reader = spark.readStream.schema(read_table(spark, root, name).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    # As a pattern: streams take plain paths of folders only, and a table may be one file.
    return reader.parquet(table_path(root, name).removesuffix("parquet") + "{parquet}")


def run_to_end(writer, checkpoint: str) -> None:
    """Process what has arrived since the checkpoint, then stop; errors are raised."""
    writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def add_batch(batch: DataFrame, batch_id: int, path: str) -> None:
    """Append what a micro-batch gives to the table at ``path``, with its number as ``batch``."""
    batch.withColumn("batch", F.lit(batch_id)).write.mode("append").parquet(path)


def store_rows(rows: DataFrame, batch_id: int, path: str) -> DataFrame:
    """Add rows of a micro-batch to the table at ``path`` and read these back.

    A repeated batch adds its rows again, under the same number in ``batch``.
    """
    attempt = f"{path}/batch={batch_id}/attempt={uuid.uuid4().hex}"
    rows.write.parquet(attempt)
    return rows.sparkSession.read.parquet(attempt)


def earlier_rows(spark: SparkSession, batch_id: int, path: str) -> DataFrame:
    """What ``store_rows`` stored for the batches before this one."""
    return spark.read.parquet(path).where(col("batch") < F.lit(batch_id)).drop("batch", "attempt")


def same_keys(a: DataFrame, b: DataFrame, keys: Sequence[str]) -> Column:
    """Join condition: equal keys, nulls among them."""
    return reduce(and_, [a[k].eqNullSafe(b[k]) for k in keys])


def new_rows(rows: DataFrame, batch_id: int, path: str) -> DataFrame:
    """Distinct rows of a micro-batch that no earlier batch had; the table at ``path`` remembers them.

    The table is joined like any other, so what has been seen needn't fit in memory.
    """
    rows = rows.distinct()
    if batch_id:
        seen = earlier_rows(rows.sparkSession, batch_id, path)
        rows = rows.join(seen, same_keys(rows, seen, rows.columns), "left_anti")
    return store_rows(rows, batch_id, path)


def add_to_result(changes: DataFrame, keys: Sequence[str], totals: Sequence[Column], batch_id: int, path: str) -> None:
    """Add a micro-batch's changes to the newest earlier result and write the new one to ``path``.

    ``totals`` are aggregates that keep their column's name.  Results are small and
    go to one file, so each is there whole or not at all.
    """
    if batch_id:
        before = newest_result(changes.sparkSession, path, batch_id)
        changes = changes.unionByName(before)
    add_batch(changes.groupBy(*keys).agg(*totals).coalesce(1), batch_id, path)


def newest_result(spark: SparkSession, path: str, before: int | None = None) -> DataFrame:
    """The result that ``add_to_result`` wrote last, or last before a batch."""
    results = spark.read.parquet(path)
    if before is not None:
        results = results.where(col("batch") < F.lit(before))
    last = results.agg(F.max("batch")).first()[0]
    return results.where(col("batch") == F.lit(last)).drop("batch").dropDuplicates()
