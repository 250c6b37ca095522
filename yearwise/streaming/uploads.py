"""Streaming ingest of uploaded CSV files into the typed panel table.

Each micro-batch holds whole uploads and is parsed exactly like the batch ingest
(``yearwise.sources.uploads.ingest_uploads``).  Accepted rows, quarantined lines and
refused files are added to their tables.  Rows are read once per upload and
line, so a batch that Spark repeats after a failure changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yearwise.plans.uploads import PANEL_ROW_COLUMNS
from yearwise.sinks.workspace import new_run_dir
from yearwise.sources.uploads import ingest_uploads, rejected_files
from yearwise.streaming.common import add_batch, run_to_end, stream_table


def ingest_upload_stream(stream: DataFrame, run: str) -> None:
    """Parse each micro-batch of upload lines and add it to ``run/rows``, ``quarantine`` and ``rejected``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        rows, quarantine = ingest_uploads(batch)
        add_batch(rows.select(*PANEL_ROW_COLUMNS), batch_id, f"{run}/rows")
        add_batch(quarantine, batch_id, f"{run}/quarantine")
        add_batch(rejected_files(batch), batch_id, f"{run}/rejected")

    run_to_end(stream.writeStream.foreachBatch(write), f"{run}/checkpoint")


def read_ingested_rows(spark: SparkSession, run: str) -> DataFrame:
    """Accepted rows of all processed files, each line once."""
    return spark.read.parquet(f"{run}/rows").drop("batch").dropDuplicates(["upload_id", "line_no"])


def csv_upload_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Stream uploaded files into the typed panel table.

    All files of the source come in one batch, so none of its uploads is cut.
    """
    run = new_run_dir(spark, "csv_upload_stream")
    ingest_upload_stream(stream_table(spark, root, "csv_uploads"), run)
    return read_ingested_rows(spark, run)
