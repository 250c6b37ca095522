"""Edge cases of the operators on small tables built here (values made up for the tests)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from yearwise.functions.numeric import format_fixed, format_short, round_exact
from yearwise.operators import compare, prepare

CUTOFF, BEFORE, AFTER = 2022, (2017, 2021), (2022, 2023)


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return tuple(rows[0])


def test_one_null_measure_nulls_the_index_but_not_the_other_measures(spark):
    df = spark.createDataFrame([(2021, 1.0, 2.0), (2021, 3.0, None), (2022, 2.0, 4.0)],
                               "period int, a double, b double")
    idx = prepare.weighted_index(df, {"a": 0.5, "b": 0.25}, "i")
    assert [r["i"] for r in idx.collect()] == [1.0, None, 2.0]
    assert one(compare.before_after(idx, "i", "period", CUTOFF)) == (1.0, 2.0, 100.0)
    means = compare.measure_means(idx, ["a", "b"], "period", BEFORE, AFTER).orderBy("position")
    assert [r["mean_before"] for r in means.collect()] == [2.0, 2.0]


def test_cutoff_is_open_ended_and_ranges_are_closed(spark):
    df = spark.createDataFrame([(2016, 10.0), (2021, 2.0), (2022, 3.0), (2024, 9.0),
                                (None, 100.0)], "period int, v double")
    assert one(compare.before_after(df, "v", "period", CUTOFF)) == (6.0, 6.0, 0.0)
    change = compare.measure_change(df, ["v"], "period", BEFORE, AFTER)
    assert [tuple(r)[2:] for r in change.collect()] == [(2.0, 3.0, 50.0)]
    phases = prepare.cutoff_split(df, "period", CUTOFF).orderBy(F.col("v")).collect()
    assert [r["phase"] for r in phases] == ["before", "after", "after", "before", None]


def test_a_mean_that_rounds_to_zero_gives_no_change(spark):
    df = spark.createDataFrame([(2021, 0.004), (2022, 0.008)], "period int, v double")
    change = compare.measure_change(df, ["v"], "period", BEFORE, AFTER).collect()[0]
    assert (change["mean_before"], change["mean_after"], change["pct_change"]) == (0.0, 0.01, None)
    assert one(compare.before_after(df, "v", "period", CUTOFF)) == (0.0, 0.01, 100.0)


def test_an_empty_side_gives_null(spark):
    df = spark.createDataFrame([(2021, 1.0)], "period int, v double")
    assert one(compare.before_after(df, "v", "period", CUTOFF)) == (1.0, None, None)


def test_every_row_has_equal_weight(spark):
    df = spark.createDataFrame([(2020, 1.0), (2020, 1.0), (2020, 1.0), (2021, 5.0),
                                (2022, 4.0)], "period int, v double")
    assert one(compare.before_after(df, "v", "period", CUTOFF)) == (2.0, 4.0, 100.0)


def test_rounding_follows_the_exact_binary_value(spark):
    values = [2.675, 0.125, 2.665, 1.005, 12345678.9, None, -0.001]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(round_exact("x")).collect()]
    assert got == [2.67, 0.12, 2.67, 1.0, 12345678.9, None, 0.0]
    assert got == [None if v is None else round(v, 2) + 0.0 for v in values]


def test_rounding_matches_python_on_many_ties(spark):
    values = [k / 1000 + 0.005 for k in range(0, 20000, 7)] + [k / 8 for k in range(-50, 50)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(round_exact("x")).collect()]
    assert got == [round(v, 2) + 0.0 for v in values]


def test_number_styles(spark):
    df = spark.createDataFrame([(47.9,), (5.2,), (9.8,), (3.0,), (None,), (1234567.5,)], "x double")
    rows = df.select(format_fixed("x").alias("f"), format_short("x").alias("s")).collect()
    assert [r["f"] for r in rows] == ["47.90", "5.20", "9.80", "3.00", "n/a", "1234567.50"]
    assert [r["s"] for r in rows] == ["47.9", "5.2", "9.8", "3.0", "n/a", "1234567.5"]


def test_nan_propagates_into_means(spark):
    df = spark.createDataFrame([(2021, float("nan")), (2021, 1.0), (2022, 2.0)],
                               "period int, v double")
    before, after, change = one(compare.before_after(df, "v", "period", CUTOFF))
    assert before != before and after == 2.0 and change != change


def test_renaming_an_absent_column_changes_nothing(spark):
    df = spark.createDataFrame([(1, 2.0)], "a int, `long name (x)` double")
    assert prepare.rename_columns(df, {"missing": "m"}).columns == df.columns
    renamed = prepare.rename_columns(df, {"long name (x)": "short"})
    assert renamed.columns == ["a", "short"]


def test_cyrillic_column_name_resolves_only_as_written(spark):
    df = spark.createDataFrame([(2021, 1.0)], "Year int, `Сider` double")
    assert prepare.weighted_index(df, {"Сider": 0.05}, "i").collect()[0]["i"] == 0.05
    with pytest.raises(Exception):
        prepare.weighted_index(df, {"Cider": 0.05}, "i").collect()


def test_reordered_csv_headers_fail_with_a_schema(spark, tmp_path):
    from yearwise.sources.csv_files import read_csv_table

    folder = tmp_path / "files"
    folder.mkdir()
    (folder / "a.csv").write_text("Year,A,B\n2021,1.0,2.0\n", encoding="utf-8")
    (folder / "b.csv").write_text("Year,B,A\n2022,3.0,4.0\n", encoding="utf-8")
    with pytest.raises(Exception):
        read_csv_table(spark, str(folder), "Year int, A double, B double").collect()


def test_unparsable_csv_cells_make_a_string_column_and_a_null_index(spark, tmp_path):
    from yearwise.sources.csv_files import read_csv_table

    path = tmp_path / "bad.csv"
    path.write_text('Year,A\n2021,1.5\n2021,n/a\n2021,"3,5"\n', encoding="utf-8")
    df = read_csv_table(spark, str(path))
    assert dict(df.dtypes)["A"] == "string"
    idx = prepare.weighted_index(df, {"A": 0.5}, "i")
    assert [r["i"] for r in idx.collect()] == [0.75, None, None]


def test_doubling_the_weights_doubles_the_index_and_keeps_changes(spark):
    rows = [(2017 + k % 7, float(k % 5), float(k % 3)) for k in range(60)]
    df = spark.createDataFrame(rows, "period int, a double, b double")
    one_x = prepare.weighted_index(df, {"a": 0.5, "b": 0.25}, "i")
    two_x = prepare.weighted_index(df, {"a": 1.0, "b": 0.5}, "i")
    assert [2 * r["i"] for r in one_x.collect()] == [r["i"] for r in two_x.collect()]
    c1 = one(compare.before_after(one_x, "i", "period", CUTOFF, digits=None))
    c2 = one(compare.before_after(two_x, "i", "period", CUTOFF, digits=None))
    assert c1[2] == pytest.approx(c2[2])


def test_grouped_result_equals_separate_runs(spark):
    rows = [(g, 2017 + k % 7, float((k * g) % 5)) for g in (1, 2, 3) for k in range(30)]
    df = spark.createDataFrame(rows, "g int, period int, v double")
    grouped = {r["g"]: tuple(r)[1:] for r in
               compare.before_after(df, "v", "period", CUTOFF, by=["g"]).collect()}
    for g in (1, 2, 3):
        assert grouped[g] == one(compare.before_after(df.where(F.col("g") == g), "v", "period",
                                                      CUTOFF))


def test_grouped_means_do_not_depend_on_row_order(spark):
    rows = [(k % 40, 2017 + k % 7, ((k * 37) % 400) / 100, ((k * 91) % 700) / 100) for k in range(4000)]
    df = spark.createDataFrame(rows, "g int, period int, a double, b double")
    results = set()
    for seed in range(3):
        shuffled = df.orderBy(F.rand(seed)).repartition(3 + seed)
        changes = compare.measure_change(shuffled, ["a", "b"], "period", (2017, 2021), (2022, 2023), by=["g"])
        results.add(tuple(sorted(map(tuple, changes.collect()))))
    assert len(results) == 1


def test_a_mean_on_a_rounding_tie_follows_its_exact_value(spark):
    df = spark.createDataFrame([(2021, 0.1), (2021, 0.2), (2021, 2.76), (2021, 0.0)], "period int, a double")
    assert one(compare.slice_mean(df, "a", F.lit(True)))[0] == round(3.06 / 4, 2)
