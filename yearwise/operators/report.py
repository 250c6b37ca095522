"""The four-part period report: numbers, rendered lines and their order.

The report answers four questions about a weighted index and its measures:
the mean index before and from a cutoff with its change (summary), the mean
of each measure over two ranges with its change (measures), the mean index
per year (yearly_mean) and its change from the previous year (yearly_change).

Rows are first summed up per year, and every mean is formed from these few sums
and counts, so it is the plain mean over rows, summed exactly as the standalone
analyses sum it.  The whole report costs one scan and one shuffle of a partial
row per task, group and year.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yearwise.functions.expressions import col, in_range
from yearwise.functions.numeric import (
    format_fixed,
    format_short,
    pct_change_diff,
    pct_change_ratio,
    round_exact,
)
from yearwise.operators.series import mean_over, period_sums

SECTIONS = ("summary", "measures", "yearly_mean", "yearly_change")


@dataclass(frozen=True)
class ReportSpec:
    """Parameters of a report: the index column, measures and periods."""

    index: str
    measures: Sequence[str]
    labels: Sequence[str]
    period: str
    cutoff: int
    before: tuple[int, int]
    after: tuple[int, int]
    span: tuple[int, int]
    digits: int | None = 2
    # False: a yearly change only for years whose previous year has a mean.
    # True: a change row for every year after the first, null when there is
    # nothing to compare with.
    change_for_every_year: bool = False
    # True: yearly rows for every year of the span, null for years without rows.
    every_year: bool = False


def _by(by: Sequence[str]) -> list[Column]:
    return [col(c) for c in by]


def report_numbers(df: DataFrame, spec: ReportSpec, by: Sequence[str] = ()) -> DataFrame:
    """Every number of the report: ``by..., section, subject, statistic, value, sort``.

    ``sort`` orders the numbers within a group as the report prints them.
    Values are rounded to ``spec.digits``.  The summary and yearly changes use
    unrounded means; the measure changes use the rounded means printed beside
    them.  Empty sides and zero bases give null; years without rows give no
    yearly rows.
    """
    return numbers_from_means(report_means(df, spec, by), spec, by)


def report_means(df: DataFrame, spec: ReportSpec, by: Sequence[str] = ()) -> DataFrame:
    """One row per group with every mean of the report.

    ``ib`` and ``ia`` are those of the index on both sides of the cutoff, ``mb<k>`` and
    ``ma<k>`` those of measure k in both ranges; ``ym<year>`` is a year's mean index and
    ``yn<year>`` its number of rows.
    """
    sums = period_sums(df, [col(spec.index), *[col(m) for m in spec.measures]], col(spec.period), by)
    p = col("period")
    aggs = [mean_over(0, p < F.lit(spec.cutoff)).alias("ib"), mean_over(0, p >= F.lit(spec.cutoff)).alias("ia")]
    for k in range(len(spec.measures)):
        aggs += [mean_over(k + 1, in_range(p, spec.before)).alias(f"mb{k}"),
                 mean_over(k + 1, in_range(p, spec.after)).alias(f"ma{k}")]
    for y in range(spec.span[0], spec.span[1] + 1):
        aggs += [mean_over(0, p == F.lit(y)).alias(f"ym{y}"),
                 F.coalesce(F.sum(F.when(p == F.lit(y), col("rows"))), F.lit(0)).alias(f"yn{y}")]
    return sums.groupBy(*_by(by)).agg(*aggs) if by else sums.agg(*aggs)


def numbers_from_means(sides: DataFrame, spec: ReportSpec, by: Sequence[str] = ()) -> DataFrame:
    """The numbers of ``report_numbers`` from the means of ``report_means``."""
    d = spec.digits
    years = list(range(spec.span[0], spec.span[1] + 1))

    # One row per number with the means it needs, from the one aggregate row of a
    # group; rounding then runs on plain columns.
    def number(section: int, subject: str, statistic: str, how: str, b: str | None, a: str | None,
               sort: int, keep: Column | bool = True) -> Column:
        def mean(name: str | None) -> Column:
            return col(name) if name else F.lit(None).cast("double")
        return F.struct(
            F.lit(SECTIONS[section]).alias("section"), F.lit(subject).alias("subject"),
            F.lit(statistic).alias("statistic"), F.lit(how).alias("how"), mean(b).alias("b"),
            mean(a).alias("a"), F.lit(section * 1_000_000 + sort).cast("long").alias("sort"),
            (F.lit(keep) if isinstance(keep, bool) else keep).alias("keep"))

    numbers = []
    pairs = [(0, "index", "ratio", "ib", "ia", 0)]
    pairs += [(1, label, "rounded", f"mb{k}", f"ma{k}", k * 10) for k, label in enumerate(spec.labels)]
    for section, subject, how, b, a, sort in pairs:
        numbers += [number(section, subject, "mean_before", "mean", b, None, sort),
                    number(section, subject, "mean_after", "mean", a, None, sort + 1),
                    number(section, subject, "pct_change", how, b, a, sort + 2)]
    for y in years:
        seen = F.lit(True) if spec.every_year else col(f"yn{y}") > 0
        numbers.append(number(2, str(y), "mean", "mean", f"ym{y}", None, y * 10, seen))
        if y > years[0]:
            known = (col(f"yn{y - 1}") > 0) & col(f"ym{y - 1}").isNotNull()
            numbers.append(number(3, str(y), "pct_change", "change", f"ym{y - 1}", f"ym{y}", y * 10,
                                  seen if spec.change_for_every_year or spec.every_year else seen & known))
    rows = sides.select(*_by(by), F.inline(F.array(*numbers))).where(col("keep"))
    how = col("how")
    # The index change uses the unrounded means, a measure change the rounded ones.
    value = (F.when(how == "mean", col("b")).when(how == "ratio", pct_change_ratio("b", "a"))
             .when(how == "rounded", pct_change_diff(round_exact("b", d), round_exact("a", d)))
             .otherwise(pct_change_diff("b", "a")))
    return rows.select(*_by(by), "section", "subject", "statistic", value.alias("value"), "sort").withColumn(
        "value", round_exact("value", d))


def number_lines(numbers: DataFrame, spec: ReportSpec, by: Sequence[str] = (),
                 templates: dict[str, str] | None = None) -> DataFrame:
    """Render report numbers as ordered lines: ``by..., line_no, section, number, line``.

    Summary means, yearly means and yearly changes print with two decimals;
    summary and measure changes and measure means print the rounded value
    without trailing zeros.  A null prints ``n/a``.  A line of ten dashes
    ends each of the first three sections; a ``.`` line separates measures.
    """
    t = dict(DEFAULT_TEMPLATES, **(templates or {}))
    sec, stat = col("section"), col("statistic")
    fixed = (sec == F.lit("summary")) & (stat != F.lit("pct_change")) | sec.isin(
        "yearly_mean", "yearly_change")
    number = F.when(fixed, format_fixed("value", spec.digits)).otherwise(
        format_short("value", spec.digits))
    b0, b1 = spec.before
    a0, a1 = spec.after

    def to_format(template: str) -> str:
        text = template.replace("%", "%%").replace("{cutoff}", str(spec.cutoff))
        text = text.replace("{before}", f"{b0}–{b1}").replace("{after}", f"{a0}–{a1}")
        return (text.replace("{subject}", "%1$s").replace("{number}", "%2$s")
                .replace("{previous}", "%3$s"))

    fmt = F.lit(None).cast("string")
    for (section, statistic), template in t.items():
        fmt = F.when((sec == F.lit(section)) & (stat == F.lit(statistic)),
                     F.lit(to_format(template))).otherwise(fmt)
    previous = (col("subject").try_cast("int") - F.lit(1)).cast("string")
    # The number is computed once and then placed into its line's template.
    numbered = numbers.select(*_by(by), "section", "subject", "sort", fmt.alias("fmt"),
                              previous.alias("previous"), number.alias("number"))
    text = F.printf(col("fmt"), col("subject"), col("number"), col("previous"))
    # Separators: dashes end sections 1-3; "." precedes every measure but the first.
    last = F.max("sort").over(Window.partitionBy(*_by(by), "section"))
    placed = numbered.select(*_by(by), "section", "number", text.alias("line"), "sort",
                             (sec.isin(*SECTIONS[:3]) & (col("sort") == last)).alias("ends"),
                             ((sec == F.lit(SECTIONS[1])) & ((col("sort") % 10) == 0)
                              & (col("sort") != F.lit(1_000_000))).alias("starts"))

    def line(number: Column, line: Column, shift: int, keep: Column) -> Column:
        return F.struct(number.alias("number"), line.alias("line"), (col("sort") + F.lit(shift)).alias("sort"),
                        keep.alias("keep"))

    nothing = F.lit(None).cast("string")
    lines = placed.select(*_by(by), "section", F.inline(F.array(
        line(nothing, F.lit("."), -1, col("starts")), line(col("number"), col("line"), 0, F.lit(True)),
        line(nothing, F.lit("-" * 10), 5, col("ends"))))).where(col("keep"))
    order = Window.partitionBy(*_by(by)).orderBy("sort")
    return lines.select(*_by(by), F.row_number().over(order).cast("int").alias("line_no"),
                        "section", "number", "line")


DEFAULT_TEMPLATES: dict[tuple[str, str], str] = {
    ("summary", "mean_before"): "Mean pure alcohol per capita before {cutoff}: {number} litres",
    ("summary", "mean_after"): "Mean pure alcohol per capita from {cutoff}: {number} litres",
    ("summary", "pct_change"): "Change of mean pure alcohol from {cutoff} against before: {number} %",
    ("measures", "mean_before"): "Mean per capita consumption of {subject} in {before}: {number}",
    ("measures", "mean_after"): "Mean per capita consumption of {subject} in {after}: {number}",
    ("measures", "pct_change"): "Change of {subject} from {before} to {after}: {number} %",
    ("yearly_mean", "mean"): "Mean pure alcohol per capita in {subject}: {number} litres",
    ("yearly_change", "pct_change"): "Change of mean pure alcohol from {previous} to {subject}: {number}%",
}
