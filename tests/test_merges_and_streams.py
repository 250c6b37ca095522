"""Current-panel merges and streaming jobs: order, batching and restarts change nothing."""

from __future__ import annotations

import datetime as dt
import math
import os
import uuid

import pytest
from pyspark.sql import functions as F

from yearwise.operators import releases
from yearwise.operators.survey import clean_answers, with_index
from yearwise.plans import releases as release_jobs
from yearwise.plans.survey import ANSWER_COLUMNS
from yearwise.sinks.workspace import shared_root
from yearwise.sources.tables import annual_panel, survey_responses
from yearwise.streaming import survey as survey_stream
from yearwise.streaming.common import newest_result, stream_table


def _rows(df, keys):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple(
        (v is None, v) for v in (r[k] for k in keys)))


def _run_dir(spark, name):
    return f"{spark.conf.get('spark.checkpoint.dir')}/{name}-{uuid.uuid4().hex[:8]}"


def test_merging_batches_in_any_order_gives_the_current_panel(spark, sf0001):
    panel = annual_panel(spark, sf0001)
    expected = _rows(releases.latest_rows(panel), [0, 2])
    parts = panel.randomSplit([1.0, 1.0, 1.0], seed=7)
    current = releases.latest_rows(parts[2])
    for part in (parts[0], parts[1], parts[0]):
        current = releases.merge_latest(current, part)
    assert _rows(current, [0, 2]) == expected


def test_incremental_merge_resumes_after_a_stop(spark, sf0001):
    panel = annual_panel(spark, sf0001)
    table_dir = _run_dir(spark, "incremental")
    years = sorted(r[0] for r in panel.select(F.year("published_at")).distinct().collect())
    half = len(years) // 2
    for y in years[:half]:
        release_jobs.merge_new_releases(spark, panel, table_dir,
                                        until=dt.datetime(y, 12, 31, 23, 59, 59))
    # A new run picks up from the stored mark; repeating a run adds nothing.
    for y in years:
        release_jobs.merge_new_releases(spark, panel, table_dir,
                                        until=dt.datetime(y, 12, 31, 23, 59, 59))
    assert not release_jobs.merge_new_releases(spark, panel, table_dir)
    # A run that stopped before it was noted leaves rows that don't count.
    panel.withColumn("release_no", F.lit(99)).withColumn("run", F.lit("stopped")).write.mode("append").parquet(
        f"{table_dir}/releases")
    final = release_jobs.read_current(spark, table_dir).select(*panel.columns)
    assert _rows(final, [0, 2]) == _rows(releases.latest_rows(panel), [0, 2])


def test_a_late_release_with_a_lower_number_never_replaces(spark):
    schema = "unit_id bigint, year int, v double, release_no int, published_at timestamp_ntz"
    first = spark.createDataFrame([(1, 2020, 2.0, 2, dt.datetime(2021, 1, 1))], schema)
    late = spark.createDataFrame([(1, 2020, 1.0, 1, dt.datetime(2025, 1, 1))], schema)
    merged = releases.merge_latest(releases.latest_rows(first), late).collect()
    assert [(r["v"], r["release_no"]) for r in merged] == [(2.0, 2)]


@pytest.fixture
def arriving(spark, sf0001):
    """The survey in six files of rising arrival time, of which ``arrive`` lets some land."""
    source, run = survey_responses(spark, sf0001), _run_dir(spark, "arriving")
    source.repartitionByRange(6, "received_at").write.parquet(f"{run}/staged")
    files = sorted(f for f in os.listdir(f"{run}/staged") if f.endswith(".parquet"))
    os.makedirs(f"{run}/survey_responses.parquet")

    def arrive(part):
        for name in files[part]:
            os.link(f"{run}/staged/{name}", f"{run}/survey_responses.parquet/{name}")
        return stream_table(spark, run, "survey_responses", 2)

    return source, run, arrive


def test_stream_dedup_survives_a_restart_and_equals_the_batch_table(spark, arriving):
    source, run, arrive = arriving
    for part in (slice(0, 3), slice(3, 6), slice(6, 6)):
        survey_stream.dedup_answers(arrive(part), f"{run}/answers", f"{run}/checkpoint")
    table = survey_stream.read_answer_table(spark, f"{run}/answers")
    expected = clean_answers(source).select(*ANSWER_COLUMNS)
    assert _rows(table.select(*ANSWER_COLUMNS), [0]) == _rows(expected, [0])


def test_year_means_survive_restarts_and_repeated_batches(spark, arriving):
    source, run, arrive = arriving
    for part in (slice(3, 6), slice(0, 3)):  # corrections before what they correct
        survey_stream.year_means(arrive(part), f"{run}/years", f"{run}/checkpoint")
    changes = spark.read.parquet(f"{run}/years/changes").where("batch = 1")
    spark.createDataFrame(changes.collect(), changes.schema).write.mode("append").parquet(f"{run}/years/changes")
    got = {r["year"]: r for r in survey_stream.read_year_means(spark, f"{run}/years").collect()}
    answers = with_index(clean_answers(source), "i").where("year between 2017 and 2023")
    expected = answers.groupBy("year").agg(F.count(F.lit(1)), F.count("i"), F.avg("i")).collect()
    assert len(got) == len(expected)
    for year, *numbers in expected:
        assert tuple(got[year])[1:] == pytest.approx(tuple(numbers), rel=1e-9)


def test_stream_year_means_count_late_corrections(spark, sf0001):
    got = {r["year"]: r for r in survey_stream.survey_stream_year_means(spark, sf0001).collect()}
    answers = with_index(clean_answers(survey_responses(spark, sf0001)), "i")
    expected = answers.where(F.col("year").between(2017, 2023)).groupBy("year").agg(
        F.count(F.lit(1)).alias("n"), F.count("i").alias("k"), F.avg("i").alias("m")).collect()
    assert sorted(got) == sorted(r["year"] for r in expected)
    for r in expected:
        g = got[r["year"]]
        assert (g["n_answers"], g["n_indexed"]) == (r["n"], r["k"])
        assert math.isclose(g["mean_index"], r["m"], rel_tol=1e-9)


def test_counts_survive_restarts(spark, arriving):
    source, run, arrive = arriving
    for part in (slice(3, 6), slice(0, 3), slice(6, 6)):
        stream = arrive(part)
        survey_stream.territory_counts(stream, f"{run}/territories", f"{run}/checkpoint")
        late = survey_stream.late_arrivals(stream, f"{run}/late")
    expected = source.groupBy("territory_id").agg(
        F.count_distinct("response_id"), F.count_distinct("respondent_id"), F.max("received_at"))
    assert _rows(newest_result(spark, f"{run}/territories/counts"), [0]) == _rows(expected, [0])
    flag = F.expr("coalesce(received_at > collected_at + INTERVAL 30 DAYS, false)")
    expected = source.groupBy("year", flag.alias("late")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("response_id").alias("n_answers"))
    assert sorted(map(str, late.select(*expected.columns).collect())) == sorted(map(str, expected.collect()))
    assert spark.read.parquet(f"{run}/late/late_rows").count() == source.where(flag).count()


def test_many_small_files_are_one_batch(spark, arriving):
    _, run, arrive = arriving
    arrive(slice(0, 6))
    survey_stream.survey_stream_year_means(spark, run)
    jobs = f"{shared_root(spark)}/survey_stream_year_means"
    newest = max((os.path.join(jobs, name) for name in os.listdir(jobs)), key=os.path.getmtime)
    batches = [name for name in os.listdir(f"{newest}/checkpoint/commits") if name.isdigit()]
    assert batches == ["0"]


def test_stream_territory_counts_equal_batch_counts(spark, sf0001):
    got = _rows(survey_stream.survey_stream_territory_counts(spark, sf0001), [0])
    src = survey_responses(spark, sf0001)
    expected = _rows(src.groupBy("territory_id").agg(
        F.count_distinct("response_id"), F.count_distinct("respondent_id"),
        F.max("received_at")), [0])
    assert got == expected


def test_daily_counts_close_days_and_drop_later_arrivals(spark, tmp_path):
    # Answers made up for the test: interviews on consecutive days, then one
    # answer for the first day arriving a batch after that day was closed.
    schema = ("response_id bigint, respondent_id bigint, territory_id bigint, "
              "collected_at timestamp_ntz, received_at timestamp_ntz")
    start = dt.datetime(2020, 1, 1, 12)
    first = [(i, i, 1, start + dt.timedelta(days=i // 2), start + dt.timedelta(days=i // 2))
             for i in range(80)]
    more = [(500 + i, i, 1, start + dt.timedelta(days=45 + i), start + dt.timedelta(days=45 + i))
            for i in range(3)]
    late = [(1000, 1000, 1, start, start + dt.timedelta(days=60))]
    after = [(2000 + i, i, 1, start + dt.timedelta(days=70 + i), start + dt.timedelta(days=70 + i))
             for i in range(3)]
    landing = str(tmp_path / "landing.parquet")
    for rows in (first, more, late, after):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)
    stream = stream_table(spark, str(tmp_path), "landing", 1)
    out = str(tmp_path / "days")
    survey_stream.daily_interviews(stream, out, str(tmp_path / "checkpoint"), delay="30 days")
    days = {r["day"]: r["n_interviews"] for r in spark.read.parquet(out).collect()}
    assert days[start.date()] == 2
    assert all(n == 2 for d, n in days.items() if d < (start + dt.timedelta(days=40)).date())
    assert max(days) < (start + dt.timedelta(days=70)).date()


def test_a_repeated_full_merge_replaces_both_tables(spark, sf0001):
    panel = annual_panel(spark, sf0001)
    first = _rows(release_jobs.panel_current_merge(spark, sf0001), [0, 1])
    assert _rows(release_jobs.panel_current_merge(spark, sf0001), [0, 1]) == first == _rows(spark.table("current_panel"), [0, 1])
    aside = spark.table("current_panel_set_aside")
    assert aside.count() == panel.where(F.col("year").isNull()).dropDuplicates().count()
