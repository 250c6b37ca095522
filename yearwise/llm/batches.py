"""How much text goes to Python at a time."""

from __future__ import annotations

from pyspark.sql import SparkSession

BATCH_BYTES = "4m"
_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def bound_batches(spark: SparkSession) -> None:
    """Send about 4 MB of rows to Python at a time, unless the session has a limit of its own.

    Spark's own limits suit short rows.  Several copies of a batch exist at once, in
    Java and in Python, so batches of whole texts fill an executor's memory.
    """
    if spark.conf.get(_SETTING, None) is None:
        spark.conf.set(_SETTING, BATCH_BYTES)
