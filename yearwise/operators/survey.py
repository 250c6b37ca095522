"""Cleaning of survey answers: one row per answer, codes and spellings normalised.

Answers can arrive twice as exact copies and can be corrected by a later row
with the same ``response_id``.  The clean table keeps, per answer, the row
received last.  Volume codes for "refused" and "does not know" become nulls,
and the collection channel is trimmed and lower-cased.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearwise.config import BEVERAGE_SHARES, BEVERAGES, SURVEY_VOLUME_CODES
from yearwise.functions.expressions import col, strip_ws, weighted_sum
from yearwise.operators.releases import latest_rows


def volume_or_null(c: Column, codes: Sequence[float] = SURVEY_VOLUME_CODES) -> Column:
    """The volume, or null when the cell holds one of the non-volume ``codes``."""
    return F.when(c.isin(*[F.lit(float(x)) for x in codes]), F.lit(None).cast("double")) \
        .otherwise(c)


def normalise_channel(c: Column) -> Column:
    """Channel spelling without surrounding white space, in lower case."""
    return F.lower(strip_ws(c))


def clean_values(df: DataFrame, measures: Sequence[str] = BEVERAGES) -> DataFrame:
    """Null the volume codes of ``measures`` and normalise ``channel``; order kept.

    Measures missing from ``df`` are skipped.
    """
    present = [m for m in measures if m in df.columns]
    out = df.withColumns({m: volume_or_null(col(m)) for m in present}) if present else df
    if "channel" in df.columns:
        out = out.withColumn("channel", normalise_channel(col("channel")))
    return out


def latest_answers(df: DataFrame) -> DataFrame:
    """One row per ``response_id``: the one received last (copies count once)."""
    return latest_rows(df, ("response_id",), ("received_at",))


def clean_answers(df: DataFrame,
                  derive: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Latest version of every answer with codes nulled and channel normalised.

    ``derive`` turns clean rows one by one into what a job needs of them, keeping
    ``response_id`` and ``received_at``.  It runs before versions are compared, so
    only its columns are shuffled.
    """
    if derive is None:
        return clean_values(latest_answers(df))
    return latest_answers(derive(clean_values(df)))


def with_index(df: DataFrame, name: str = "index") -> DataFrame:
    """Add the pure-alcohol index of the answer; null if any volume is null."""
    return df.withColumn(name, weighted_sum(BEVERAGE_SHARES))
