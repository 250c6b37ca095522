"""From raw documents to a training mix, in five stages.

Each stage takes ``(spark, docs, root)`` and returns a DataFrame, which is stored
and read again as the next one's documents.  ``root`` holds the labels and the
benchmark.

Null texts have nothing to find or cut: they pass every stage until the mix, which
takes them with size 0.  Empty texts pass likewise, unless cutting lines emptied
them.  Columns besides those of documents are dropped.  Rows that repeat a doc_id
and its text are one document and stay or go together.  A null source is a source
of its own.  Empty tables give empty results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearwise.llm import decontamination, line_dedup, mixing, shingle_join, toxicity
from yearwise.llm.batches import bound_batches
from yearwise.sinks.workspace import materialize
from yearwise.sources.tables import read_table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the classifier doesn't call toxic."""
    bound_batches(spark)
    model = toxicity.fit_toxicity(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
    return toxicity.score_toxicity(docs, model, keep=COLUMNS[1:]).where("predicted = 0").select(*COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without line runs that an earlier one has; those with nothing left go."""
    bound_batches(spark)
    cut = line_dedup.drop_repeated_lines(docs.select(*COLUMNS))
    emptied = (F.col("n_removed") > 0) & (F.trim("text") == "")
    return cut.where(~F.coalesce(emptied, F.lit(False))).withColumn(
        "n_chars", F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))).select(*COLUMNS)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    bound_batches(spark)
    found = shingle_join.near_duplicates(docs)
    gone = found.where("not kept").select("doc_id", "text_hash").distinct()
    same = docs["doc_id"].eqNullSafe(gone["doc_id"]) & (F.xxhash64(docs["text"]) == gone["text_hash"])
    return docs.join(gone, same, "left_anti").select(*COLUMNS)


def drop_benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without any benchmark item."""
    bound_batches(spark)
    return decontamination.without_benchmark(docs, read_table(spark, root, "benchmark")).select(*COLUMNS)


def mix_to_weights(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The mix: each document as often as it is taken, numbered by ``copy``."""
    taken = mixing.mix_sources(docs, keep=("text", "lang", "n_chars")).where("copies > 0")
    return taken.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(*COLUMNS, "copy")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark),
    ("mixing", mix_to_weights),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the table ``documents`` under ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
