"""Survey jobs: the clean answer table and analyses of the household survey.

Most analyses start from the clean answers (latest version per answer, codes
as nulls) and the answer's pure-alcohol index, which is null when any of the
seven volumes is missing.  Grouped results are plain aggregates; the order
statistics work on distinct values with counts so that a heavily populated
year or territory never has to be held in one task.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yearwise.config import (
    AFTER_RANGE,
    BEVERAGE_SHARES,
    BEFORE_RANGE,
    BEVERAGES,
    CUTOFF_YEAR,
    YEAR_SPAN,
)
from yearwise.functions.expressions import col, exact_mean, in_range, weighted_sum
from yearwise.functions.numeric import pct_change_ratio, round_exact
from yearwise.operators import compare, stats, trend
from yearwise.operators.series import finite
from yearwise.operators.survey import clean_answers, latest_answers, with_index
from yearwise.plans.releases import current_panel
from yearwise.sinks.workspace import publish
from yearwise.sources.tables import reporting_units, survey_responses

ANSWER_COLUMNS = (
    "response_id", "respondent_id", "territory_id", "unit_id", "year", "collected_at",
    "received_at", *BEVERAGES, "total_reported", "channel", "note",
)

# An index above this many litres of pure alcohol a year counts as heavy drinking.
HEAVY_THRESHOLD = 12.0


# Columns the analyses read.  Answers that share response_id and received_at
# are exact copies, so keeping the latest version of these columns alone picks
# the same version as keeping whole rows, while the shuffle carries no notes.
ANALYSIS_COLUMNS = ("respondent_id", "territory_id", "unit_id", "year", *BEVERAGES,
                    "total_reported", "channel")


def answers(spark: SparkSession, root: str,
            columns: tuple[str, ...] | None = ANALYSIS_COLUMNS,
            derive: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Clean answers: one per ``response_id``, latest received, codes as nulls.

    ``columns`` limits the answer to the columns a job reads (besides the id
    and arrival time); ``None`` keeps every column.  ``derive`` is passed on to
    ``clean_answers``.
    """
    raw = survey_responses(spark, root)
    if columns is not None:
        raw = raw.select("response_id", "received_at", *columns)
    return clean_answers(raw, derive)


def indexed_answers(spark: SparkSession, root: str,
                    columns: tuple[str, ...] | None = None) -> DataFrame:
    """Clean answers with their pure-alcohol ``index``.

    With ``columns``, answers hold these and the index only.  The index is then
    formed before the latest version is chosen, and takes the place of the seven
    volumes in the shuffle.
    """
    if columns is None:
        return with_index(answers(spark, root))
    return answers(spark, root, (*columns, *BEVERAGES),
                   lambda rows: with_index(rows).drop(*BEVERAGES))


def _indexed_in_span(spark: SparkSession, root: str,
                     columns: tuple[str, ...] | None = None) -> DataFrame:
    rows = indexed_answers(spark, root, columns)
    return rows.where(col("index").isNotNull() & in_range(col("year"), YEAR_SPAN))


def survey_ingest_dedup(spark: SparkSession, root: str) -> DataFrame:
    """The clean answers, kept as a table partitioned by survey year."""
    return publish(answers(spark, root, columns=None), "survey_answers", ("year",)).select(*ANSWER_COLUMNS)


def survey_territory_panel(spark: SparkSession, root: str) -> DataFrame:
    """Survey answers rolled up to the panel's shape: per territory and year."""
    rows = indexed_answers(spark, root).where(in_range(col("year"), YEAR_SPAN))
    return rows.groupBy("territory_id", "year").agg(
        F.count(F.lit(1)).alias("n_answers"),
        *[F.avg(col(m)).alias(m) for m in BEVERAGES],
        F.avg("index").alias("index_mean"),
    )


def survey_before_after(spark: SparkSession, root: str) -> DataFrame:
    """Mean survey index before and from 2022 per territory, plus a national row.

    ``rollup`` computes the territory rows and the national row in one
    aggregate over one scan.
    """
    rows = indexed_answers(spark, root)
    p, v = col("year"), col("index")
    out = rows.rollup("territory_id").agg(
        exact_mean(F.when(p < F.lit(CUTOFF_YEAR), v)).alias("mean_before"),
        exact_mean(F.when(p >= F.lit(CUTOFF_YEAR), v)).alias("mean_after"),
    )
    return out.select(
        "territory_id",
        round_exact("mean_before").alias("mean_before"),
        round_exact("mean_after").alias("mean_after"),
        round_exact(pct_change_ratio("mean_before", "mean_after")).alias("pct_change"),
    )


def survey_period_change(spark: SparkSession, root: str) -> DataFrame:
    """Per territory, yearly mean survey index and its change from the year before."""
    out = trend.period_change(indexed_answers(spark, root), "index", "year", YEAR_SPAN,
                              by=["territory_id"], digits=None)
    return out.withColumnRenamed("period", "year")


def survey_measure_change(spark: SparkSession, root: str) -> DataFrame:
    """Per beverage, national survey means in both ranges and their change."""
    return compare.measure_change(answers(spark, root), BEVERAGES, "year", BEFORE_RANGE,
                                  AFTER_RANGE)


def paired_respondent_change(spark: SparkSession, root: str) -> DataFrame:
    """Within-person change of the index for respondents seen before and from 2022.

    Per territory only that territory's answers of a respondent count; the
    national row uses all of them, added up from the sums per territory.
    """
    rows = _indexed_in_span(spark, root, ("respondent_id", "territory_id", "year"))
    sides = {"before": in_range(col("year"), BEFORE_RANGE), "after": in_range(col("year"), AFTER_RANGE)}
    per_territory = rows.groupBy("respondent_id", "territory_id").agg(
        *[F.sum(F.when(where, col("index"))).alias(f"{side}_sum") for side, where in sides.items()],
        *[F.count_if(where).alias(f"{side}_n") for side, where in sides.items()])
    national = per_territory.groupBy("respondent_id").agg(*[
        F.sum(f"{side}_{part}").alias(f"{side}_{part}") for side in sides for part in ("sum", "n")]).withColumn(
        "territory_id", F.lit(None).cast("long"))
    pairs = per_territory.unionByName(national).select("territory_id", *[
        F.try_divide(f"{side}_sum", f"{side}_n").alias(side) for side in sides]).where(
        col("before").isNotNull() & col("after").isNotNull())
    return pairs.groupBy("territory_id").agg(
        F.count(F.lit(1)).alias("n_respondents"),
        F.avg(col("after") - col("before")).alias("mean_change"),
        F.avg((col("after") > col("before")).cast("double")).alias("share_up"),
    )


def respondent_retention(spark: SparkSession, root: str) -> DataFrame:
    """Per year: active, new and returning respondents and the retention rate."""
    # One answer per response_id: its latest version says who answered and when.
    latest = latest_answers(survey_responses(spark, root).select(
        "response_id", "received_at", "respondent_id", "year"))
    active = (latest.where(in_range(col("year"), YEAR_SPAN))
              .select("respondent_id", "year").distinct())
    # After the distinct each respondent has at most one row per year.
    w = Window.partitionBy("respondent_id").orderBy("year")
    flagged = active.withColumn("prev_year", F.lag("year").over(w))
    per_year = flagged.groupBy("year").agg(
        F.count(F.lit(1)).alias("active"),
        F.count(F.when(col("prev_year").isNull(), 1)).alias("new"),
        F.count(F.when(col("prev_year") == col("year") - 1, 1)).alias("returning"),
    )
    prev_active = trend.with_previous(per_year.withColumnRenamed("year", "period"),
                                      value="active", name="prev_active")
    return prev_active.select(
        col("period").alias("year"), "active", "new", "returning",
        F.try_divide(col("returning").cast("double"), col("prev_active")).alias("retention"),
    )


def heavy_drinker_share(spark: SparkSession, root: str) -> DataFrame:
    """Per territory and year, the share of answers with an index over 12 litres."""
    rows = _indexed_in_span(spark, root)
    return rows.groupBy("territory_id", "year").agg(
        F.count(F.lit(1)).alias("n_indexed"),
        F.count(F.when(col("index") > F.lit(HEAVY_THRESHOLD), 1)).alias("n_heavy"),
    ).withColumn("share", col("n_heavy") / col("n_indexed"))


def consumption_concentration(spark: SparkSession, root: str) -> DataFrame:
    """Per year, the share of all surveyed alcohol reported by the top tenth of answers."""
    top = stats.top_share(_indexed_in_span(spark, root), ["year"], "index", 0.1)
    return top.select(
        "year",
        col("n").alias("n_answers"),
        F.try_divide(col("top_sum"), col("total")).alias("top_share"),
        (col("zeros") / col("n")).alias("zero_share"),
    )


def channel_mix(spark: SparkSession, root: str) -> DataFrame:
    """Answers per normalised collection channel and year, with the year's share."""
    counts = answers(spark, root).groupBy("year", "channel").agg(
        F.count(F.lit(1)).alias("n_answers"))
    # The window runs over the aggregated rows: a handful of channels per year.
    total = F.sum("n_answers").over(Window.partitionBy("year"))
    return counts.withColumn("share", col("n_answers") / total)


def survey_total_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Per year, how often a respondent's own total disagrees strongly with the index."""
    rows = _indexed_in_span(spark, root).where(col("total_reported").isNotNull())
    diff = F.abs(col("total_reported") - col("index"))
    top = F.greatest(col("index"), col("total_reported"))
    mismatch = (diff > F.lit(0.5) * top) & (top > F.lit(1.0))
    return rows.groupBy("year").agg(
        F.count(F.lit(1)).alias("n_compared"),
        F.count(F.when(mismatch, 1)).alias("n_mismatch"),
        F.avg(diff).alias("mean_abs_diff"),
    ).select("year", "n_compared", "n_mismatch",
             (col("n_mismatch") / col("n_compared")).alias("share"), "mean_abs_diff")


def survey_median_index(spark: SparkSession, root: str) -> DataFrame:
    """Exact quartiles of the survey index per year, by linear interpolation."""
    q = stats.exact_quantiles(_indexed_in_span(spark, root), ["year"], "index",
                              [0.25, 0.5, 0.75])
    return q.select("year", "n", col("q0").alias("q1"), col("q1").alias("median"),
                    col("q2").alias("q3"))


def approx_index_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate deciles of the index per territory and year from a bounded sketch."""
    qs = [round(0.1 * i, 1) for i in range(1, 10)]
    rows = _indexed_in_span(spark, root)
    sk = rows.groupBy("territory_id", "year").agg(
        F.percentile_approx("index", qs, 10000).alias("values"),
        F.count(F.lit(1)).alias("n"),
    )
    return sk.select(
        "territory_id", "year",
        F.inline(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"),
                              col("values").alias("value"))),
        "n",
    )


def approx_distinct_respondents(spark: SparkSession, root: str, size: int = 12) -> DataFrame:
    """Approximate distinct respondents per territory and year, and per territory.

    Theta sketches are built once per territory and year and merged for all
    years.  A sketch keeps up to ``2**size`` hashes: groups below that are exact,
    larger ones have a relative standard error of about ``2**(-size / 2)``.
    """
    per_year = survey_responses(spark, root).groupBy("territory_id", "year").agg(
        F.theta_sketch_agg("respondent_id", size).alias("sketch"))
    merged = per_year.rollup("territory_id", "year").agg(
        F.theta_union_agg("sketch", size).alias("sketch"), F.grouping_id().alias("level"))
    return merged.where(col("level") < 2).select(
        "territory_id", "year", (col("level") == 1).alias("all_years"),
        F.theta_sketch_estimate("sketch").alias("estimate"))


def sampled_year_means(spark: SparkSession, root: str, fraction: float = 0.01,
                       seed: int = 20170101) -> DataFrame:
    """Estimate of the yearly mean index from a seeded 1 % Bernoulli sample.

    Each answer's draw is a hash of its id and the seed mapped to [0, 1), so
    the sample does not depend on partitioning and reruns agree.
    """
    scale = 1 << 53
    draw = F.pmod(F.xxhash64(F.lit(seed), col("response_id")), F.lit(scale)) / F.lit(float(scale))
    rows = _indexed_in_span(spark, root).where(draw < F.lit(fraction))
    return rows.groupBy("year").agg(
        F.count(F.lit(1)).alias("n_sample"),
        F.avg("index").alias("mean_est"),
        (F.stddev_samp("index") / F.sqrt(F.count(F.lit(1)))).alias("std_err"),
    )


def index_histogram(spark: SparkSession, root: str, top_bin: int = 30) -> DataFrame:
    """Answers per year in one-litre bins of the index; the last bin is open-ended."""
    rows = _indexed_in_span(spark, root)
    b = F.when(col("index") >= F.lit(float(top_bin)), F.lit(top_bin)).otherwise(
        F.floor("index")).cast("int")
    return rows.groupBy("year", b.alias("bin")).agg(F.count(F.lit(1)).alias("n_answers"))


def trimmed_year_means(spark: SparkSession, root: str, k: float = 3.0) -> DataFrame:
    """Yearly mean index after repeatedly dropping values beyond ``k`` standard deviations.

    The answers are reduced once to stored ``(year, value, count)`` rows, so a
    pass costs distinct values, not answers.  The kept values of a year always
    form a closed interval; each pass takes one small aggregate over the rows
    inside the current per-year bounds, and only per-year figures (one row per
    year) come back to the driver between passes.  Sums run over distances from
    the mean of the pass before, which keeps the variance accurate.
    """
    counts = stats.stored_counts(_indexed_in_span(spark, root), ["year"], "index")
    inf = float("inf")
    bounds = {}
    state = {}
    while True:
        active = [y for y in bounds if not state[y]["done"]]
        if state and not active:
            break
        kept = counts
        if state:
            # The bounds of the still active years (at most one per year of the
            # span) become a literal filter, so no table has to be shipped.
            keep = F.lit(False)
            for y in active:
                lo, hi = bounds[y]
                keep = keep | ((col("year") == F.lit(y))
                               & col("value").between(F.lit(lo), F.lit(hi)))
            kept = counts.where(keep)
        centre = F.lit(0.0)
        for y in active:
            centre = F.when(col("year") == F.lit(y), F.lit(state[y]["mean"])).otherwise(centre)
        off = col("value") - centre
        sums = kept.groupBy("year").agg(
            F.sum("cnt").alias("n"), F.sum(off * col("cnt")).alias("off"),
            F.sum(off * off * col("cnt")).alias("squares"))
        for r in sums.collect():
            y, n, shift = r["year"], r["n"], r["off"] / r["n"]
            m = state[y]["mean"] + shift if y in state else shift
            sd = math.sqrt(max(r["squares"] / n - shift * shift, 0.0))
            s = state.setdefault(y, {"n_start": n, "rounds": 0, "done": False, "n": None})
            if s["n"] is not None and n != s["n"]:
                s["rounds"] += 1
            if s["n"] is not None and n == s["n"]:
                s["done"] = True
            s["n"], s["mean"] = n, m
            if sd == 0:
                s["done"] = True
            if not s["done"]:
                lo, hi = bounds.get(y, (-inf, inf))
                bounds[y] = (max(lo, m - k * sd), min(hi, m + k * sd))
            elif y not in bounds:
                bounds[y] = (-inf, inf)
    result = [(y, s["n_start"], s["n"], s["rounds"], s["mean"]) for y, s in state.items()]
    return spark.createDataFrame(
        result, "year int, n_start long, n_kept long, rounds int, trimmed_mean double")


def _unit_territories(spark: SparkSession, root: str) -> DataFrame:
    return reporting_units(spark, root).select(
        "unit_id", col("territory_id").alias("unit_territory_id"))


def survey_quality_checks(spark: SparkSession, root: str) -> DataFrame:
    """Count the survey's data problems per year and check, zeros included.

    What a row shows by itself is counted where it is read.  Only finding copies
    and corrections brings rows together, and then just their ids, years and a hash.
    """
    raw = survey_responses(spark, root)
    codes = F.lit(False)
    nulls = F.lit(False)
    for m in BEVERAGES:
        nulls = nulls | col(m).isNull()
        codes = codes | F.coalesce(col(m).isin(-1.0, 999.0), F.lit(False))
    in_row = {
        "null_volume": nulls,
        "code_volume": codes,
        "null_unit": col("unit_id").isNull(),
        "null_collected": col("collected_at").isNull(),
        "received_before_collected": col("received_at") < col("collected_at"),
    }
    by_unit = {
        "unknown_unit": col("known_unit").isNull(),
        "unit_territory_mismatch": col("unit_territory_id") != col("territory_id"),
    }
    counts = raw.groupBy("year").agg(*[F.count_if(c).alias(name) for name, c in in_row.items()])
    units = _unit_territories(spark, root).withColumnRenamed("unit_id", "known_unit")
    # Answers are counted per unit before units are looked up, so a frequent unit joins as a few rows.
    placed = raw.where(col("unit_id").isNotNull()).groupBy("year", "unit_id", "territory_id").agg(
        F.count(F.lit(1)).alias("n")).join(units, col("unit_id") == col("known_unit"), "left").groupBy("year").agg(
        *[F.sum(F.when(c, col("n"))).alias(name) for name, c in by_unit.items()])
    # A hash passes over nulls, so it also takes which columns are null.
    content = F.xxhash64(*[x for c in raw.columns for x in (col(c).isNull(), col(c))])
    copies = raw.groupBy("response_id", "year", content.alias("content")).agg(
        F.count(F.lit(1)).alias("n")).groupBy("year").agg(F.sum(col("n") - 1).alias("exact_copy"))
    # Corrected answers: rows are first reduced to one per answer and year, so
    # an answer sent many times never fills one task.
    per_answer = raw.groupBy("response_id", "year").agg(
        F.count(F.lit(1)).alias("n"), F.min("received_at").alias("first"),
        F.max("received_at").alias("last"))
    per_id = Window.partitionBy("response_id")
    spans = per_answer.withColumn(
        "changed", F.min("first").over(per_id) != F.max("last").over(per_id))
    corrected = spans.where(col("changed")).groupBy("year").agg(F.sum("n").alias("corrected"))
    wide = counts.alias("c").join(
        copies.alias("d"), F.col("c.year").eqNullSafe(F.col("d.year"))).join(
        placed.alias("u"), F.col("c.year").eqNullSafe(F.col("u.year")), "left").join(
        corrected.alias("k"), F.col("c.year").eqNullSafe(F.col("k.year")), "left").select(
        "c.*", "d.exact_copy", *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in [*by_unit, "corrected"]])
    entries = [F.struct(F.lit(c).alias("check"), col(c).cast("long").alias("n_rows"))
               for c in [*in_row, *by_unit, "corrected", "exact_copy"]]
    return wide.select("year", F.inline(F.array(*entries)))


def survey_vs_official_gap(spark: SparkSession, root: str) -> DataFrame:
    """Survey mean index against the official current panel's, per territory and year."""
    survey = survey_territory_panel(spark, root).select(
        "territory_id", "year", col("index_mean").alias("survey_index"))
    units = reporting_units(spark, root).select("unit_id", "territory_id")
    official = current_panel(spark, root).select(
        "unit_id", "year", weighted_sum(BEVERAGE_SHARES).alias("v")).join(units, "unit_id")
    official = official.where(col("v").isNotNull() & ~F.isnan("v")
                              & in_range(col("year"), YEAR_SPAN)).groupBy(
        "territory_id", "year").agg(F.avg("v").alias("official_index"))
    both = survey.join(official, ["territory_id", "year"]).where(
        col("survey_index").isNotNull() & col("official_index").isNotNull())
    return both.select(
        "territory_id", "year", "survey_index", "official_index",
        (col("survey_index") - col("official_index")).alias("gap"),
        F.try_divide(col("survey_index"), col("official_index")).alias("ratio"),
    )


def survey_channel_index(spark: SparkSession, root: str) -> DataFrame:
    """Mean survey index per normalised collection channel and year.

    Shows whether answers collected on the web, by phone or on paper report
    different consumption, which matters when the channel mix shifts.
    """
    rows = indexed_answers(spark, root).where(in_range(col("year"), YEAR_SPAN))
    return rows.groupBy("year", "channel").agg(
        F.count(F.lit(1)).alias("n_answers"),
        F.count("index").alias("n_indexed"),
        F.avg("index").alias("mean_index"),
    )


def drinkers_or_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Change of each beverage's mean split into more drinkers and larger amounts, per territory and nationally.

    Both parts add up to the change of the mean over all answers, zeros included.
    The national rows have a null territory.
    """
    volume = {m: F.when(finite(col(m)) >= 0, col(m)) for m in BEVERAGES}
    rows = answers(spark, root, ("territory_id", "year", *BEVERAGES)).select(
        "territory_id", (col("year") >= F.lit(AFTER_RANGE[0])).alias("after"), "year",
        *[v.alias(m) for m, v in volume.items()]).where(
        in_range(col("year"), BEFORE_RANGE) | in_range(col("year"), AFTER_RANGE))
    subjects = [*BEVERAGES, "index"]
    # Grouping sets count every answer once for its territory and once for all.
    sides = with_index(rows).groupingSets([["territory_id", "after"], ["after"]], "territory_id", "after").agg(
        (F.grouping("territory_id") == 1).alias("whole"), *[a for m in subjects for a in (
            F.count(m).alias(f"n_{m}"), F.count_if(col(m) > 0).alias(f"d_{m}"),
            F.avg(F.when(col(m) > 0, col(m))).alias(f"a_{m}"))])
    long = sides.select("territory_id", "whole", "after", F.inline(F.array(*[F.struct(
        F.lit(m).alias("subject"), F.try_divide(f"d_{m}", f"n_{m}").alias("share"), col(f"a_{m}").alias("amount"))
        for m in subjects])))
    both = long.groupBy("territory_id", "whole", "subject").agg(*[
        F.max(F.when(col("after") == F.lit(after), col(c))).alias(f"{c}_{name}")
        for c in ("share", "amount") for after, name in ((False, "before"), (True, "after"))])
    drinkers = (col("share_after") - col("share_before")) * (col("amount_before") + col("amount_after")) / 2
    amount = (col("amount_after") - col("amount_before")) * (col("share_before") + col("share_after")) / 2
    return both.where("share_before is not null and share_after is not null").select(
        "territory_id", "subject", "share_before", "share_after", "amount_before", "amount_after",
        drinkers.alias("by_drinkers"), amount.alias("by_amount"))


def _main_beverage(side: str) -> Column:
    """The beverage with the most pure alcohol on a side, the first of equal ones, or ``none``."""
    amounts = F.array(*[F.round(col(f"{m}_{side}"), 9) for m in BEVERAGES])
    names = F.array(*map(F.lit, BEVERAGES))
    most = F.array_max(amounts)
    return F.when(most == 0, F.lit("none")).otherwise(
        F.element_at(names, F.array_position(amounts, most).cast("int")))


def beverage_switching(spark: SparkSession, root: str) -> DataFrame:
    """From which main beverage to which other one respondents seen on both sides of 2022 moved."""
    rows = answers(spark, root, ("respondent_id", "year", *BEVERAGES))
    for m in BEVERAGES:
        rows = rows.where(finite(col(m)) >= 0)
    sides = {"before": in_range(col("year"), BEFORE_RANGE), "after": in_range(col("year"), AFTER_RANGE)}
    people = rows.groupBy("respondent_id").agg(*[
        F.avg(F.when(where, col(m) * F.lit(share))).alias(f"{m}_{side}")
        for side, where in sides.items() for m, share in BEVERAGE_SHARES])
    people = people.where(F.col("wine_before").isNotNull() & F.col("wine_after").isNotNull())
    total = {side: sum((col(f"{m}_{side}") for m in BEVERAGES), F.lit(0.0)) for side in sides}
    moves = people.select(_main_beverage("before").alias("main_before"), _main_beverage("after").alias("main_after"),
                          (total["after"] - total["before"]).alias("change"))
    pairs = moves.groupBy("main_before", "main_after").agg(
        F.count(F.lit(1)).alias("n_respondents"), F.avg("change").alias("mean_change"))
    everyone = F.sum("n_respondents").over(Window.partitionBy("main_before"))
    return pairs.select("main_before", "main_after", "n_respondents", (col("n_respondents") / everyone).alias("share"),
                        "mean_change")
