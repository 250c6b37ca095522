"""Written outputs and data checks: CSV export round trip, per-territory reports, quality counts.

Region names with surrounding spaces, quotes and commas are made up for the
export test.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import uuid
from collections import Counter

from yearwise.config import BEVERAGES
from yearwise.plans import quality
from yearwise.sources.tables import annual_panel, reporting_units


def test_csv_export_reads_back_exactly(spark, tmp_path):
    regions = [" leading", "trailing ", 'with "quote"', "a, b", "tab\there", None, "", "Сity"]
    rows = [(40000000000000 + i, r, 2017 + i % 3, *[float(i) + k / 100 for k in range(7)],
             None if i == 2 else 1.25, 1, dt.datetime(2020, 1, 1)) for i, r in enumerate(regions)]
    rows[3] = rows[3][:3] + (float("nan"),) + rows[3][4:]
    schema = ("unit_id bigint, region string, year int, " + ", ".join(
        f"{m} double" for m in BEVERAGES) + ", total_pure_alcohol double, release_no int, "
              "published_at timestamp_ntz")
    df = spark.createDataFrame(rows, schema)
    path = str(tmp_path / "export")
    quality.export_csv(df, path)
    folders = sorted(f for f in os.listdir(path) if f.startswith("period="))
    assert folders == ["period=2017", "period=2018", "period=2019"]
    back = {r["unit_id"]: r for r in quality.read_export(spark, path).collect()}
    for r in df.collect():
        got = back[r["unit_id"]]
        for c in ("region", "year", *BEVERAGES, "total_pure_alcohol"):
            a, b = r[c], got[c]
            if isinstance(a, float) and math.isnan(a):
                assert math.isnan(b)
            else:
                assert a == b, (c, a, b)


def test_territory_reports_are_one_ordered_file_each(spark, sf0001):
    from yearwise.operators.report import number_lines, report_numbers
    from yearwise.plans.reports import PANEL_REPORT, _indexed
    from yearwise.sinks.text_report import write_lines

    units = reporting_units(spark, sf0001).select("unit_id", "territory_id")
    rows = _indexed(annual_panel(spark, sf0001)).join(units, "unit_id")
    lines = number_lines(report_numbers(rows, PANEL_REPORT, by=["territory_id"]), PANEL_REPORT,
                         by=["territory_id"])
    out = os.path.join(spark.conf.get("spark.checkpoint.dir"), "territory-report-test")
    write_lines(lines, out, partition_by=["territory_id"])
    expected = {}
    for r in lines.orderBy("territory_id", "line_no").collect():
        expected.setdefault(r["territory_id"], []).append(r["line"])
    folders = [f for f in os.listdir(out) if f.startswith("territory_id=")]
    assert len(folders) == len(expected)
    for folder in folders:
        files = [f for f in os.listdir(os.path.join(out, folder)) if f.endswith(".txt")]
        assert len(files) == 1
        with open(os.path.join(out, folder, files[0]), encoding="utf-8") as fh:
            text = fh.read().splitlines()
        assert text == expected[int(folder.split("=")[1])]


def _norm(v):
    return "<nan>" if isinstance(v, float) and math.isnan(v) else v


def test_quality_counts_match_a_plain_python_count(spark, odd_root):
    got = {r["check"]: r["n_rows"] for r in quality.panel_quality_checks(spark, odd_root).collect()}
    rows = [r.asDict() for r in annual_panel(spark, odd_root).collect()]
    known = {r["unit_id"] for r in reporting_units(spark, odd_root).collect()}
    values = [[r[m] for m in BEVERAGES] for r in rows]
    copies = Counter(tuple(_norm(v) for v in r.values()) for r in rows)
    variants = {}
    for key, n in copies.items():
        r = dict(zip(rows[0].keys(), key))
        variants.setdefault((r["unit_id"], r["year"], r["release_no"]), []).append(n)
    want = {
        "null_year": sum(r["year"] is None for r in rows),
        "year_out_of_range": sum(r["year"] is not None and not 2017 <= r["year"] <= 2023
                                 for r in rows),
        "null_measure": sum(any(v is None for v in vs) for vs in values),
        "nan_measure": sum(any(v is not None and math.isnan(v) for v in vs) for vs in values),
        "negative_measure": sum(any(v is not None and v < 0 for v in vs) for vs in values),
        "null_region": sum(r["region"] is None for r in rows),
        "unknown_unit": sum(r["unit_id"] not in known for r in rows),
        "exact_copy": sum(n - 1 for n in copies.values()),
        "conflicting_release": sum(sum(ns) for ns in variants.values() if len(ns) > 1),
    }
    assert got == want


def test_clean_and_quarantined_rows_go_to_their_own_tables(spark, odd_root):
    path = f"{spark.conf.get('spark.checkpoint.dir')}/quarantine-{uuid.uuid4().hex[:8]}"
    labelled = quality.split_quarantine(annual_panel(spark, odd_root))
    for _ in range(2):  # a second run replaces the tables
        both = quality.write_quarantine(labelled, path)
    clean, bad = spark.read.parquet(f"{path}/clean"), spark.read.parquet(f"{path}/quarantine")
    assert clean.columns == annual_panel(spark, odd_root).columns
    assert bad.where("reason is null").count() == 0 and bad.count() > 0
    assert both.columns == labelled.columns
    assert clean.count() + bad.count() == both.count() == labelled.count()


def test_quarantine_partitions_the_distinct_rows(spark, odd_root):
    labelled = quality.split_quarantine(annual_panel(spark, odd_root))
    assert labelled.count() == annual_panel(spark, odd_root).dropDuplicates().count()
    reasons = {r[0] for r in labelled.select("reason").distinct().collect()}
    assert reasons <= {None, *quality.QUARANTINE_RULES}
    bad = labelled.where("reason = 'null_year'").where("year is not null").count()
    assert bad == 0


def test_survey_checks_match_a_plain_python_count(spark, odd_root):
    from yearwise.plans import survey
    from yearwise.sources.tables import survey_responses

    got = {(r["year"], r["check"]): r["n_rows"]
           for r in survey.survey_quality_checks(spark, odd_root).collect()}
    rows = [r.asDict() for r in survey_responses(spark, odd_root).collect()]
    units = {r["unit_id"]: r["territory_id"] for r in reporting_units(spark, odd_root).collect()}
    copies = Counter(tuple(_norm(v) for v in r.values()) for r in rows)
    arrivals = {}
    for r in rows:
        arrivals.setdefault(r["response_id"], set()).add(r["received_at"])
    want = Counter()
    for r in rows:
        y, vols = r["year"], [r[m] for m in BEVERAGES]
        want[(y, "null_volume")] += any(v is None for v in vols)
        want[(y, "code_volume")] += any(v in (-1.0, 999.0) for v in vols)
        want[(y, "null_unit")] += r["unit_id"] is None
        want[(y, "unknown_unit")] += r["unit_id"] is not None and r["unit_id"] not in units
        want[(y, "unit_territory_mismatch")] += (r["unit_id"] in units
                                                 and units[r["unit_id"]] != r["territory_id"])
        want[(y, "null_collected")] += r["collected_at"] is None
        want[(y, "received_before_collected")] += (r["collected_at"] is not None
                                                   and r["received_at"] < r["collected_at"])
        want[(y, "corrected")] += len(arrivals[r["response_id"]]) > 1
    for key, n in copies.items():
        want[(dict(zip(rows[0].keys(), key))["year"], "exact_copy")] += n - 1
    years = {r["year"] for r in rows}
    assert {y for y, _ in got} == years
    for (y, check), n in got.items():
        assert n == want[(y, check)], (y, check, n, want[(y, check)])
