"""Streaming survey jobs: the deduplicated answer table and running aggregates.

Answers arrive as files, copies and later corrections included.  Every job reads
them with a checkpoint, runs until it has caught up and can be stopped and
restarted at any point: the checkpoint says which files were processed, and
what a repeated micro-batch writes counts once.

* ``dedup_answers`` adds each batch to a table that is read merged on
  ``response_id``, the latest received version winning.
* ``year_means`` compares a batch's answers with their earlier versions and adds
  the differences per year, so a late correction moves the year it belongs to.
* ``territory_counts`` and ``late_arrivals`` count what earlier batches didn't have
  and write the whole result after each batch.
* ``daily_interviews`` closes each collection day once the watermark passes it
  and drops answers arriving later than that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearwise.config import BEVERAGE_SHARES, YEAR_SPAN
from yearwise.functions.expressions import col, in_range, weighted_sum
from yearwise.operators.releases import latest_rows
from yearwise.operators.survey import clean_values, latest_answers
from yearwise.plans.survey import ANSWER_COLUMNS
from yearwise.sinks.workspace import new_run_dir
from yearwise.streaming.common import (
    BATCH_BYTES,
    add_batch,
    add_to_result,
    earlier_rows,
    new_rows,
    newest_result,
    run_to_end,
    same_keys,
    store_rows,
    stream_table,
)

LATE_AFTER_DAYS = 30
DAY_MICROS = 86_400_000_000


def _answers(spark: SparkSession, root: str) -> DataFrame:
    return stream_table(spark, root, "survey_responses", bytes_per_batch=BATCH_BYTES)


def dedup_answers(stream: DataFrame, table: str, checkpoint: str) -> None:
    """Merge streamed answers into the answer table at ``table``.

    Spark's file sink adds every batch once, and ``read_answer_table`` shows the
    newest version of each answer.
    """
    run_to_end(clean_values(stream).writeStream.format("parquet").option("path", table), checkpoint)


def read_answer_table(spark: SparkSession, table: str) -> DataFrame:
    """The answer table: the latest version per ``response_id``."""
    return latest_answers(spark.read.parquet(table))


def survey_stream_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Stream the survey into a deduplicated answer table."""
    run = new_run_dir(spark, "survey_stream_dedup")
    dedup_answers(_answers(spark, root), f"{run}/answers", f"{run}/checkpoint")
    return read_answer_table(spark, f"{run}/answers").select(*ANSWER_COLUMNS)


def year_means(stream: DataFrame, table: str, checkpoint: str) -> None:
    """Keep answer counts and index sums per survey year current from an answer stream.

    ``table/versions`` holds the versions seen and ``table/changes`` what each
    batch changed per year: its new versions less those that they replace.
    """
    spark = stream.sparkSession
    versions = clean_values(stream).select("response_id", "received_at", "year",
                                           weighted_sum(BEVERAGE_SHARES).alias("index"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        new = store_rows(latest_rows(batch, ("response_id",), ("received_at",)), batch_id, f"{table}/versions")
        seen = earlier_rows(spark, batch_id, f"{table}/versions").join(
            new.select("response_id"), "response_id", "left_semi")
        old = latest_rows(seen, ("response_id",), ("received_at",))
        pairs = new.select("response_id", F.struct(*new.columns).alias("new")).join(
            old.select("response_id", F.struct(*old.columns).alias("old")), "response_id", "left")
        pairs = pairs.where("old is null or new.received_at > old.received_at")
        changes = pairs.select(F.lit(1).alias("sign"), "new.year", "new.index").unionByName(
            pairs.where("old is not null").select(F.lit(-1).alias("sign"), "old.year", "old.index"))
        sums = changes.groupBy("year").agg(
            F.sum("sign").alias("n_answers"), F.sum(F.when(col("index").isNotNull(), col("sign"))).alias("n_indexed"),
            F.sum(col("sign") * col("index")).alias("sum_index"))
        add_batch(sums.coalesce(1), batch_id, f"{table}/changes")

    run_to_end(versions.writeStream.foreachBatch(merge), checkpoint)


def read_year_means(spark: SparkSession, table: str) -> DataFrame:
    """Per year: answers, indexed answers and the unrounded mean index."""
    changes = spark.read.parquet(f"{table}/changes").dropDuplicates(["batch", "year"])
    sums = changes.where(in_range(col("year"), YEAR_SPAN)).groupBy("year").agg(*[
        F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n_answers", "n_indexed", "sum_index")])
    return sums.where("n_answers > 0").select(
        "year", "n_answers", "n_indexed", F.try_divide("sum_index", "n_indexed").alias("mean_index"))


def survey_stream_year_means(spark: SparkSession, root: str) -> DataFrame:
    """Stream the survey and keep the mean index per survey year current."""
    run = new_run_dir(spark, "survey_stream_year_means")
    year_means(_answers(spark, root), f"{run}/years", f"{run}/checkpoint")
    return read_year_means(spark, f"{run}/years")


def territory_counts(stream: DataFrame, table: str, checkpoint: str) -> None:
    """Keep distinct answers and respondents and the latest arrival per territory current.

    ``table/seen`` remembers the answers and respondents of each territory and
    ``table/counts`` has the result after each batch.
    """
    ids = {"answer": col("response_id"), "respondent": col("respondent_id")}
    counts = {f"n_{kind}s": F.count(F.when(col("kind") == kind, 1)) for kind in ids}

    def merge(batch: DataFrame, batch_id: int) -> None:
        seen = new_rows(batch.select("territory_id", F.inline(F.array(*[
            F.struct(F.lit(kind).alias("kind"), key.alias("key")) for kind, key in ids.items()]))),
            batch_id, f"{table}/seen")
        added = seen.groupBy("territory_id").agg(
            *[n.alias(name) for name, n in counts.items()], F.lit(None).cast("timestamp_ntz").alias("last_received"))
        arrived = batch.groupBy("territory_id").agg(
            *[F.lit(0).cast("long").alias(name) for name in counts], F.max("received_at").alias("last_received"))
        add_to_result(added.unionByName(arrived), ["territory_id"], [
            *[F.sum(name).alias(name) for name in counts], F.max("last_received").alias("last_received")],
            batch_id, f"{table}/counts")

    run_to_end(stream.writeStream.foreachBatch(merge), checkpoint)


def survey_stream_territory_counts(spark: SparkSession, root: str) -> DataFrame:
    """Running distinct answers and respondents per territory from the answer stream."""
    run = new_run_dir(spark, "survey_stream_territory_counts")
    territory_counts(_answers(spark, root), f"{run}/territories", f"{run}/checkpoint")
    return newest_result(spark, f"{run}/territories/counts")


def _delay(stream: DataFrame) -> DataFrame:
    micros = F.timestamp_diff("MICROSECOND", col("collected_at"), col("received_at"))
    late = col("collected_at").isNotNull() & (
        col("received_at") > col("collected_at") + F.expr(f"INTERVAL {LATE_AFTER_DAYS} DAYS"))
    return stream.withColumn("delay_days", F.floor(micros / F.lit(DAY_MICROS)).cast("int")) \
        .withColumn("late", F.coalesce(late, F.lit(False)))


def late_arrivals(stream: DataFrame, run: str) -> DataFrame:
    """Late rows to their own table; counts per year and lateness flag.

    ``run/seen`` remembers the answers of each year and flag, and ``run/counts``
    has the result after each batch.
    """
    spark, rows, keys = stream.sparkSession, _delay(stream), ["year", "late"]
    run_to_end(rows.where(col("late")).drop("late", "delay_days").writeStream.format("parquet").option(
        "path", f"{run}/late_rows"), f"{run}/checkpoint-late")

    def merge(batch: DataFrame, batch_id: int) -> None:
        seen = new_rows(batch.select(*keys, "response_id"), batch_id, f"{run}/seen").groupBy(*keys).agg(
            F.count(F.lit(1)).alias("n_answers"))
        totals = batch.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"), F.max("delay_days").alias("max_delay_days"))
        changes = totals.join(seen, same_keys(totals, seen, keys), "left").select(
            *[totals[k] for k in keys], "n_rows", F.coalesce("n_answers", F.lit(0)).alias("n_answers"), "max_delay_days")
        add_to_result(changes, keys, [F.sum("n_rows").alias("n_rows"), F.sum("n_answers").alias("n_answers"),
                                      F.max("max_delay_days").alias("max_delay_days")], batch_id, f"{run}/counts")

    run_to_end(rows.select(*keys, "response_id", "delay_days").writeStream.foreachBatch(merge), f"{run}/checkpoint")
    return newest_result(spark, f"{run}/counts")


def survey_stream_late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Stream answers, set late ones aside and count rows and answers per year and flag."""
    return late_arrivals(_answers(spark, root), new_run_dir(spark, "survey_stream_late_arrivals"))


def daily_interviews(stream: DataFrame, out: str, checkpoint: str,
                     delay: str = "30 days") -> None:
    """Interviews per collection day, each day closed once the watermark passes it.

    The watermark trails the latest interview time seen by ``delay``.  A day is
    written out in the micro-batch in which the watermark passes its end;
    answers for it that arrive in a later micro-batch are dropped.  Copies and
    corrections of an answer count once.
    """
    # Interview times carry no zone; read as UTC, days are the same in every session.
    timed = stream.where(col("collected_at").isNotNull()).select("response_id", F.from_utc_timestamp(
        col("collected_at").cast("timestamp"), F.current_timezone()).alias("collected"))
    day = F.floor(F.unix_seconds(F.col("window").getField("start")) / 86_400).cast("int")
    counts = (timed.withWatermark("collected", delay)
              .dropDuplicates(["response_id", "collected"])
              .groupBy(F.window("collected", "1 day"))
              .agg(F.count(F.lit(1)).alias("n_interviews"))
              .select(F.date_from_unix_date(day).alias("day"),
                      "n_interviews"))
    run_to_end(counts.writeStream.outputMode("append").format("parquet").option("path", out), checkpoint)


def survey_stream_daily_interviews(spark: SparkSession, root: str) -> DataFrame:
    """Closed collection days with their interview counts, from the answer stream.

    The table's files come in one batch, since their order needn't be that of
    the interviews.
    """
    run = new_run_dir(spark, "survey_stream_daily_interviews")
    daily_interviews(stream_table(spark, root, "survey_responses"), f"{run}/days", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/days")
