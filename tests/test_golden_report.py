"""The whole report computed from a small CSV file.

The fourteen rows below are made up for the test.  The expected values are the
report's 37 numbers for them, which pin the formulas and the stages at which
values are rounded.  The last column holds decoy totals that must play no part.
"""

from __future__ import annotations

from yearwise.config import PUBLISHED_BEVERAGES, PUBLISHED_SHARES, PUBLISHED_TOTAL
from yearwise.operators import prepare
from yearwise.operators.report import ReportSpec, number_lines, report_numbers
from yearwise.sinks.text_report import read_lines, write_lines
from yearwise.sources.csv_files import read_csv_table

HEADER = "Region,Year," + ",".join(PUBLISHED_BEVERAGES) + "," + PUBLISHED_TOTAL
ROWS = """North,2017,3.55,50.03,6.11,1.25,0.87,0.58,0.59,9.00
North,2018,3.63,51.43,6.28,1.29,0.91,0.61,0.62,9.00
North,2019,3.63,51.37,6.27,1.28,0.89,0.60,0.60,9.00
North,2020,3.78,53.21,6.50,1.32,0.92,0.62,0.62,9.00
North,2021,3.79,53.41,6.52,1.31,0.92,0.61,0.62,9.00
North,2022,3.84,52.94,6.62,1.46,1.02,0.66,1.03,9.00
North,2023,3.98,54.85,6.85,1.52,1.04,0.66,1.08,9.00
South,2017,2.75,38.04,4.32,0.86,0.57,0.38,0.35,7.00
South,2018,2.84,39.44,4.49,0.89,0.61,0.42,0.38,7.00
South,2019,2.83,39.38,4.48,0.89,0.60,0.41,0.37,7.00
South,2020,2.98,41.22,4.70,0.92,0.62,0.42,0.39,7.00
South,2021,2.99,41.41,4.72,0.92,0.63,0.41,0.39,7.00
South,2022,3.05,40.95,4.83,1.06,0.72,0.46,0.80,7.00
South,2023,3.18,42.85,5.06,1.12,0.74,0.47,0.85,7.00"""

SPEC = ReportSpec(index="pure_alcohol_consumption", measures=PUBLISHED_BEVERAGES,
                  labels=PUBLISHED_BEVERAGES, period="Year", cutoff=2022,
                  before=(2017, 2021), after=(2022, 2023), span=(2017, 2023))

SUMMARY = (5.42, 5.88, 8.4)
MEASURES = [
    ("Wine", 3.28, 3.51, 7.01),
    ("Beer", 45.89, 47.9, 4.38),
    ("Vodka", 5.44, 5.84, 7.35),
    ("Sparkling wine", 1.09, 1.29, 18.35),
    ("Brandy", 0.75, 0.88, 17.33),
    ("Сider", 0.51, 0.56, 9.8),
    ("Liqueurs", 0.49, 0.94, 91.84),
]
YEARLY = {2017: 5.20, 2018: 5.37, 2019: 5.36, 2020: 5.58, 2021: 5.60, 2022: 5.76, 2023: 5.99}
CHANGES = {2018: 3.39, 2019: -0.33, 2020: 4.09, 2021: 0.36, 2022: 2.95, 2023: 3.97}


def _table(spark, tmp_path):
    path = tmp_path / "panel.csv"
    path.write_text(HEADER + "\n" + ROWS + "\n", encoding="utf-8")
    df = read_csv_table(spark, str(path))
    df = prepare.rename_columns(df, {PUBLISHED_TOTAL: "consumption (l)"})
    return prepare.weighted_index(df, PUBLISHED_SHARES, "pure_alcohol_consumption")


def test_report_numbers(spark, tmp_path):
    numbers = report_numbers(_table(spark, tmp_path), SPEC).orderBy("sort").collect()
    values = [r["value"] for r in numbers]
    assert len(values) == 37
    assert tuple(values[:3]) == SUMMARY
    for k, (name, before, after, change) in enumerate(MEASURES):
        rows = numbers[3 + 3 * k: 6 + 3 * k]
        assert {r["subject"] for r in rows} == {name}
        assert [r["value"] for r in rows] == [before, after, change]
    yearly = {int(r["subject"]): r["value"] for r in numbers if r["section"] == "yearly_mean"}
    assert yearly == YEARLY
    changes = {int(r["subject"]): r["value"] for r in numbers if r["section"] == "yearly_change"}
    assert changes == CHANGES


def test_change_from_unrounded_inputs_differs(spark, tmp_path):
    from yearwise.operators.compare import measure_change

    df = _table(spark, tmp_path)
    exact = {r["measure"]: r["pct_change"] for r in measure_change(
        df, PUBLISHED_BEVERAGES, "Year", (2017, 2021), (2022, 2023), round_inputs=False
    ).collect()}
    assert exact["Liqueurs"] == 90.67
    assert exact["Wine"] == 7.19


def test_report_layout_and_round_trip(spark, tmp_path):
    lines = number_lines(report_numbers(_table(spark, tmp_path), SPEC), SPEC)
    rows = lines.orderBy("line_no").collect()
    assert len(rows) == 46
    assert [r["line_no"] for r in rows] == list(range(1, 47))
    text = [r["line"] for r in rows]
    assert text[3] == text[31] == text[39] == "-" * 10
    assert [i for i, t in enumerate(text) if t == "."] == [7, 11, 15, 19, 23, 27]
    assert rows[0]["number"] == "5.42" and rows[2]["number"] == "8.4"
    assert text[2].endswith("8.4 %")
    assert rows[9]["number"] == "47.9"
    assert rows[32]["number"] == "5.20"
    assert text[-1].endswith("3.97%")
    out = str(tmp_path / "report")
    write_lines(lines, out)
    back = read_lines(spark, out).orderBy("line_no").collect()
    assert [(r["line_no"], r["line"]) for r in back] == [(r["line_no"], r["line"]) for r in rows]
    write_lines(lines, out, mode="overwrite")
    assert read_lines(spark, out).count() == 46
    write_lines(lines, out, mode="append")
    twice = [r["line"] for r in read_lines(spark, out).orderBy("line_no").collect()]
    assert twice == text + text


def test_full_report_from_a_csv_folder(spark, tmp_path):
    from yearwise.plans.reports import full_report

    folder = tmp_path / "data"
    folder.mkdir()
    (folder / "panel.csv").write_text(HEADER + "\n" + ROWS + "\n", encoding="utf-8")
    lines = full_report(spark, str(folder), str(tmp_path / "output")).orderBy("line_no").collect()
    assert len(lines) == 46
    assert lines[0]["line"].endswith("5.42 litres") and lines[-1]["line"].endswith("3.97%")


def test_csv_report_agrees_with_the_current_panel_numbers(spark, sf001):
    from yearwise.plans.reports import current_panel_report, published_csv_report

    lines = [r["line"] for r in published_csv_report(spark, sf001).orderBy("line_no").collect()]
    numbers = {(r["section"], r["subject"], r["statistic"]): r["value"]
               for r in current_panel_report(spark, sf001).collect()}
    assert lines[0].endswith(f"{numbers[('summary', 'index', 'mean_before')]:.2f} litres")
    assert lines[1].endswith(f"{numbers[('summary', 'index', 'mean_after')]:.2f} litres")
    assert lines[32].endswith(f"{numbers[('yearly_mean', '2017', 'mean')]:.2f} litres")
