"""Where jobs keep the tables they write: a shared folder named by the session.

Jobs that must write (a merged table, a report, a stream's checkpoint) put
their output under the folder the cluster names in ``spark.checkpoint.dir``,
which every executor can reach.  ``yearwise.output.dir`` overrides it.  Only a
local-mode session without either setting gets a fresh folder of its own.
Each run writes into a new sub-folder, so no earlier output is touched;
``publish`` then points a table's name to the new rows.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_OUTPUT_CONF = "yearwise.output.dir"
_CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The folder under which jobs write; set up for local sessions when unset."""
    root = spark.conf.get(_OUTPUT_CONF, None) or spark.conf.get(_CHECKPOINT_CONF, None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    existing = sc.getCheckpointDir()
    if existing:
        return existing.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {_CHECKPOINT_CONF} (or {_OUTPUT_CONF}) to a folder all executors share")
    local = tempfile.mkdtemp(prefix="yearwise-")
    sc.setCheckpointDir(local)
    spark.conf.set(_OUTPUT_CONF, local)
    return local


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, not yet existing folder for one run of ``job``."""
    return f"{shared_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"



def materialize(df, job: str):
    """Write ``df`` once to a fresh folder in the shared output folder and read it back.

    This cuts the lineage: later steps read the stored rows instead of
    recomputing them, and every reader sees exactly the same rows.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def publish(df, name: str, partition_by: tuple[str, ...] = ()):
    """Write ``df`` as the table ``name``, in place of what an earlier run wrote, and read it back.

    The rows go to a new folder, and the view ``name`` of the session's catalog is
    switched to it once they are complete.  Readers see the old table or the new
    one, never a part, and a stopped run changes nothing.  Earlier folders are not
    deleted.
    """
    spark, path = df.sparkSession, new_run_dir(df.sparkSession, name)
    df.write.partitionBy(*partition_by).parquet(path)
    spark.sql(f"CREATE OR REPLACE VIEW `{name}` AS SELECT * FROM parquet.`{path}`")
    return spark.read.parquet(path)
