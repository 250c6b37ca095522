"""Physical plans of the core analyses: pruned scans, pushed filters, JVM-only expressions."""

from __future__ import annotations

from yearwise.operators import compare
from yearwise.plans import panel, reports, survey


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _scans(plan: str, table: str) -> int:
    return plan.count(f"{table}.parquet")


def test_before_after_reads_only_the_needed_columns(spark, sf001):
    plan = _plan(panel.index_before_after(spark, sf001))
    read = [line for line in plan.split("\n") if "ReadSchema" in line or "FileScan" in line]
    assert read and all("region" not in line and "published_at" not in line for line in read)
    assert _scans(plan, "annual_panel") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_range_filters_reach_the_scan(spark, sf001):
    df = compare.measure_means(spark.read.parquet(f"{sf001}/annual_panel.parquet"),
                               ["wine"], "year", (2017, 2021), (2022, 2023))
    plan = _plan(df)
    assert "PushedFilters: [" in plan and "GreaterThanOrEqual(year,2017)" in plan


def test_the_whole_report_scans_the_panel_once(spark, sf001):
    numbers = reports.panel_report_numbers(spark, sf001)
    plan = numbers._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 1
    assert "PythonUDF" not in plan


def test_survey_analyses_stay_in_the_jvm(spark, sf001):
    for job in (survey.survey_before_after, survey.heavy_drinker_share,
                survey.survey_median_index, survey.consumption_concentration):
        plan = _plan(job(spark, sf001))
        assert "Python" not in plan, job.__name__


def test_paired_changes_shuffle_the_index_instead_of_the_volumes(spark, sf001):
    plan = _plan(survey.paired_respondent_change(spark, sf001))
    versions = [line for line in plan.split("\n") if "max(struct(received_at" in line]
    assert versions and all("index" in line and "wine" not in line for line in versions)
