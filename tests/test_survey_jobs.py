"""Survey jobs on answers with gaps, codes, copies and corrections (all made up for the test)."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from yearwise.config import BEVERAGE_SHARES, BEVERAGES
from yearwise.plans import survey

SCHEMA = ("response_id long, respondent_id long, territory_id long, unit_id long, year int, "
          "collected_at timestamp, received_at timestamp, "
          + ", ".join(f"{m} double" for m in BEVERAGES) + ", total_reported double, channel string, note string")

NAMES = [part.split()[0] for part in SCHEMA.split(", ")]


def _answer(response_id, respondent_id, territory_id, year, volumes, received=0, **more):
    day = datetime(2020, 1, 1)
    return {"response_id": response_id, "respondent_id": respondent_id, "territory_id": territory_id,
            "unit_id": 1, "year": year, "collected_at": day, "received_at": day + timedelta(hours=received),
            **dict(zip(BEVERAGES, volumes, strict=True)), "total_reported": None, "channel": "web", "note": None} | more


def _store(spark, path, rows):
    data = [tuple(r[n] for n in NAMES) for r in rows]
    spark.createDataFrame(data, SCHEMA).repartition(3).write.parquet(f"{path}/survey_responses.parquet")
    return str(path)


def test_paired_changes_match_a_plain_python_version(spark, tmp_path):
    rng = random.Random(3)
    rows = []
    for i in range(600):
        # Respondent 0 gives a fifth of the answers; one person in three moves between territories.
        person = 0 if i % 5 == 0 else rng.randrange(60)
        place = rng.choice([None, 1, 2]) if person % 3 == 0 else 1 + person % 2
        volumes = [rng.choice([0.0, 0.5, 2.0, 4.5]) for _ in BEVERAGES]
        volumes[rng.randrange(7)] = rng.choice([1.0, 1.0, 1.0, 1.0, None, -1.0, 999.0])
        year = rng.choice([None, 2016, *range(2017, 2024), 2024])
        rows.append(_answer(i, rng.choice([person] * 20 + [None]), place, year, volumes))
        if i % 7 == 0:
            rows.append(dict(rows[-1]))
        if i % 4 == 0:
            rows.append(_answer(i, person, place, rng.choice([2018, 2023, None]), [1.0 + i % 3] * 7, received=i))
    rows.append(_answer(None, 1, 1, 2018, [1.0] * 7))

    latest = {}
    for r in rows:
        known = latest.get(r["response_id"])
        if r["response_id"] is not None and (known is None or r["received_at"] > known["received_at"]):
            latest[r["response_id"]] = r
    sides = defaultdict(lambda: ([], []))
    for r in latest.values():
        if r["year"] in range(2017, 2024) and not {r[m] for m in BEVERAGES} & {None, -1.0, 999.0}:
            index = sum(r[m] * share for m, share in BEVERAGE_SHARES)
            for key in ((r["respondent_id"], "place", r["territory_id"]), (r["respondent_id"], "all", None)):
                sides[key][r["year"] >= 2022].append(index)
    want = defaultdict(list)
    for (_, _, place), (before, after) in sides.items():
        if before and after:
            want[place].append(sum(after) / len(after) - sum(before) / len(before))

    got = {r["territory_id"]: r for r in survey.paired_respondent_change(spark, _store(spark, tmp_path, rows)).collect()}
    assert set(got) == set(want) == {None, 1, 2}
    for place, changes in want.items():
        assert got[place]["n_respondents"] == len(changes)
        assert got[place]["mean_change"] == pytest.approx(sum(changes) / len(changes))
        # Equal means may differ in their last bit.
        assert got[place]["share_up"] == pytest.approx(sum(c > 0 for c in changes) / len(changes), abs=0.02)


def test_paired_changes_of_an_empty_table_are_empty(spark, tmp_path):
    assert survey.paired_respondent_change(spark, _store(spark, tmp_path, [])).collect() == []


def _quality(spark, path, rows, units):
    root = _store(spark, path, rows)
    spark.createDataFrame(units, "unit_id long, territory_id long").write.parquet(f"{path}/reporting_units.parquet")
    return survey.survey_quality_checks(spark, root)


def test_quality_checks_tell_copies_from_rows_that_differ_in_one_cell(spark, tmp_path):
    one = _answer(1, 1, 1, 2018, [0.5] * 7)
    rows = [one, dict(one), dict(one),
            one | {"wine": None}, one | {"beer": None}, one | {"note": ""}, one | {"note": "x"}, one | {"channel": None},
            _answer(2, 1, 1, 2019, [0.0] * 7), _answer(2, 1, 1, 2019, [-0.0] * 7),
            _answer(3, 1, 1, 2019, [float("nan")] * 7), _answer(3, 1, 1, 2019, [float("nan")] * 7),
            _answer(4, 1, 2, 2018, [999.0] * 7), _answer(4, 1, 2, None, [1.0] * 7, received=5),
            _answer(4, 1, 2, None, [1.0] * 7, received=5),
            _answer(None, 1, 1, 2020, [1.0] * 7, unit_id=None), _answer(None, 2, 1, 2020, [1.0] * 7, received=-9, unit_id=7)]
    found = {(r["year"], r["check"]): r["n_rows"] for r in _quality(spark, tmp_path, rows, [(1, 1)]).collect()}
    assert len(found) == 4 * 9
    assert {k: n for k, n in found.items() if n} == {
        (2018, "exact_copy"): 2, (2018, "null_volume"): 2, (2018, "code_volume"): 1, (2018, "corrected"): 1,
        (2018, "unit_territory_mismatch"): 1, (2019, "exact_copy"): 2,
        (None, "exact_copy"): 1, (None, "corrected"): 2, (None, "unit_territory_mismatch"): 2,
        (2020, "corrected"): 2, (2020, "null_unit"): 1, (2020, "unknown_unit"): 1, (2020, "received_before_collected"): 1}


def test_quality_checks_shuffle_no_answer_cells(spark, tmp_path):
    rows = [_answer(i, i, 1, 2018, [0.5] * 7) for i in range(9)]
    plan = _quality(spark, tmp_path, rows, [(1, 1)])._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.split("\n") if "Exchange hashpartitioning(response_id" in line]
    assert shuffles and all("note" not in line and "wine" not in line for line in shuffles)


def test_quality_checks_of_an_empty_table_are_empty(spark, tmp_path):
    assert _quality(spark, tmp_path, [], [(1, 1)]).collect() == []
