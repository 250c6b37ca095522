"""Mixing sources to target weights by systematic sampling, in DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yearwise.sinks.workspace import materialize

WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MOST_COPIES = 2.0
#: Rows of a source are numbered in so many independent parts per size class.
PARTS = 64
#: Offsets tried for each source.
OFFSETS = 16
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                   most: float = MOST_COPIES) -> DataFrame:
    """Target words of each source, from ``source_key, is_null, source_size``.

    Sources in code-point order, null last, take the weights in turn.  Together
    they get ``share`` of all words by weight; a target stops at ``most`` times
    its source's size and the excess goes to the others by weight.  Sources are
    ordered by the level at which they stop; those below the common level are
    full.  There is one row per source, so these windows stay small.
    """
    ordered = Window.orderBy("is_null", "source_key")
    weight = F.element_at(F.array(*map(F.lit, weights)),
                          ((F.row_number().over(ordered) - 1) % len(weights) + 1).cast("int"))
    full = F.col("source_size") * F.lit(most)
    by_level = Window.orderBy("stop", "source_key")
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    rows = (sizes.withColumn("weight", weight).withColumn("stop", full / F.col("weight"))
            .withColumn("left", F.lit(share) * F.sum("source_size").over(everything)
                        - F.coalesce(F.sum(full).over(before), F.lit(0.0)))
            .withColumn("weight_left", F.sum("weight").over(everything)
                        - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
            .withColumn("level", F.col("left") / F.col("weight_left")))
    common = F.min(F.when(F.col("level") <= F.col("stop"), F.struct("stop", "source_key", "level"))
                   ).over(everything)["level"]
    return rows.select("source_key", "source_size",
                       F.least(full, F.coalesce(common, F.col("stop")) * F.col("weight")).alias("target"))


def _copies(number: Column, rate: Column, offset: Column) -> Column:
    """Integers crossed between ``number - 1`` and ``number`` expected copies."""
    return (F.floor(number * rate + offset) - F.floor((number - 1) * rate + offset)).cast("long")


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                most: float = MOST_COPIES, seed: int = 0, keep: tuple[str, ...] = ()) -> DataFrame:
    """How often the mix takes each document.

    Needs ``doc_id, text, source``.  Returns ``doc_id, source, size,
    source_size, target, copies, taken`` and the columns in ``keep``; size
    counts words between white space.  Within a source every document expects
    ``target / source_size`` copies.  Running sums of these, shifted by one
    random offset per source, give a copy for each integer crossed, so counts
    differ from the expected ones by less than one over any stretch.  The sum
    runs by size, so words come as near the target.  Of some offsets, the one
    that comes nearest is used, which matters where few documents hold most
    words.  Sums are built per part, so a source of any size spreads over many tasks.

    Null and empty texts have size 0; null is a source of its own; repeated rows
    count separately.  An empty table gives no rows.  Runs with one seed agree.
    """
    null = F.col("source").isNull()
    rows = docs.select(
        "doc_id", "source", *keep,
        F.when(null, F.lit("null")).otherwise(F.concat(F.lit("="), "source")).alias("source_key"),
        F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long").alias("size"),
        F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(PARTS)).alias("part"))
    rows = materialize(rows.withColumn("class", F.floor(F.log2(F.col("size") + 1) * 4)), "mixing")
    key = ["source_key", "class", "part"]
    parts = rows.groupBy(*key).agg(F.count("*").alias("n"), F.sum("size").alias("words"),
                                   F.first(F.col("source").isNull()).alias("is_null"))
    targets = source_targets(parts.groupBy("source_key").agg(
        F.first("is_null").alias("is_null"), F.sum("words").alias("source_size")), weights, share, most)
    earlier = Window.partitionBy("source_key").orderBy("class", "part").rowsBetween(
        Window.unboundedPreceding, -1)
    parts = parts.select(*key, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("earlier")).join(
        targets, "source_key")
    number = F.col("earlier") + F.row_number().over(Window.partitionBy(*key).orderBy("size", "doc_id"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    start = F.pmod(F.xxhash64("source_key", F.lit(seed)), F.lit(1024)) / 1024
    tried = [(start + (k + 0.5) / OFFSETS) % 1 for k in range(OFFSETS)]
    # What each offset would take, from sizes alone; the nearest to the target is used.
    taken = rows.select(*key, "size", "doc_id").join(parts, key).select(
        "source_key", "size", "target", number.alias("number"), rate.alias("rate")).groupBy("source_key").agg(*[
            F.struct(F.abs(F.sum(_copies(F.col("number"), F.col("rate"), offset) * F.col("size")) - F.first("target")).alias("miss"),
                     F.first(offset).alias("offset")).alias(f"o{k}") for k, offset in enumerate(tried)])
    best = taken.select("source_key", F.least(*[f"o{k}" for k in range(OFFSETS)])["offset"].alias("offset"))
    return (rows.join(parts.join(best, "source_key"), key).withColumn("copies", _copies(number, rate, F.col("offset")))
            .select("doc_id", "source", *keep, "size", "source_size", "target", "copies",
                    (F.col("copies") * F.col("size")).alias("taken")))
