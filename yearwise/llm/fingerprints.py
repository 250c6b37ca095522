"""Fingerprints of texts that add up: equal for equal paragraphs in any order.

Every paragraph has a wide vector, and a text's fingerprint is the sum of its
paragraphs' vectors, each component modulo 2**32.  Adding a paragraph to a text
or taking one out is therefore a sum or a difference of fingerprints.  Four
components come from a hash of the whole paragraph and tell different texts
apart.  The others count the hash bits of its word pairs: each is a random
projection of the pairs' counts, so products of two fingerprints estimate how
much of their wording two texts share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Components: number of word pairs, whole paragraphs, hash bits of word pairs.
PARAGRAPH_LANES, PAIR_LANES = 4, 128
_LOW = (1 << 32) - 1
#: Every word of up to 16 characters with the next one; longer words count as several.
PAIR = r"(?=(\S{1,16}+(?:\s*+\S{1,16}+)?))\S{1,16}+"


def fingerprint_texts(texts: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """``keys..., fingerprint`` (``array<long>``) for each text.

    Rows with equal keys are one text: their paragraphs add up.  Paragraphs are
    the lines of a text, empty ones included; a null text is an empty one.  Sums
    form within tasks before rows move, so a long text or a frequent key is no burden.
    """
    lines = texts.select(*keys, F.explode(F.split(F.coalesce(F.col(text), F.lit("")), "\n")).alias("_line"))
    parts = lines.select(*keys, F.posexplode(F.concat(
        F.array("_line"), F.regexp_extract_all("_line", F.lit(PAIR), F.lit(1)))).alias("_at", "_part"))
    hashed = parts.select(*keys, (F.col("_at") == 0).alias("_whole"), *[
        F.xxhash64(F.lit(seed), "_part").alias(f"_h{seed}") for seed in range(2)])
    # Two bits at a time: bit k in the lower half of a sum, bit k + 32 in the upper.
    bits = F.when(F.col("_whole"), F.lit(0).cast("long")).otherwise(F.lit(1 << 32 | 1))
    hashed = hashed.withColumn("_bits", bits)
    pairs = [F.sum(F.shiftright(f"_h{seed}", k).bitwiseAND(F.col("_bits"))) for seed in range(2) for k in range(32)]
    whole = [F.sum(F.when(F.col("_whole"), half)) for seed in range(2)
             for half in (F.col(f"_h{seed}").bitwiseAND(_LOW), F.shiftrightunsigned(f"_h{seed}", 32))]
    sums = hashed.groupBy(*keys).agg(
        F.count_if(~F.col("_whole")).alias("_n"), *[w.alias(f"_w{i}") for i, w in enumerate(whole)],
        *[p.alias(f"_p{i}") for i, p in enumerate(pairs)])
    lanes = [F.col("_n"), *[F.col(f"_w{i}") for i in range(len(whole))],
             *[half for i in range(len(pairs)) for half in (F.col(f"_p{i}"), F.shiftrightunsigned(f"_p{i}", 32))]]
    return sums.select(*keys, F.transform(F.array(*lanes), lambda x: x.bitwiseAND(_LOW)).alias("fingerprint"))


def with_paragraphs(fingerprint: Column, added: Column) -> Column:
    """Fingerprint of a text after paragraphs with the fingerprint ``added`` came in, anywhere."""
    return F.zip_with(fingerprint, added, lambda x, y: (x + y).bitwiseAND(_LOW))


def without_paragraphs(fingerprint: Column, removed: Column) -> Column:
    """Fingerprint of a text after paragraphs with the fingerprint ``removed`` were taken out."""
    return F.zip_with(fingerprint, removed, lambda x, y: (x - y).bitwiseAND(_LOW))


def likeness(a: Column, b: Column) -> Column:
    """Share of word pairs that two texts have in common, from 0 to 1, by their fingerprints.

    Estimates twice the common weight over the summed weight; each pair weighs the
    square of its count.  Equal fingerprints give 1; the standard error is below 0.09.
    """
    def centred(x: Column) -> Column:
        n = F.element_at(x, 1)
        return F.transform(F.slice(x, 2 + PARAGRAPH_LANES, PAIR_LANES), lambda v: (v * 2 - n).cast("double"))

    def product(x: Column, y: Column) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda v, w: v * w), F.lit(0.0), lambda total, v: total + v)

    both = product(centred(a), centred(b)) * 2
    share = F.try_divide(both, product(centred(a), centred(a)) + product(centred(b), centred(b)))
    return F.when(a == b, F.lit(1.0)).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.coalesce(share, F.lit(0.0)))))


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as lower-case hexadecimal text, eight digits a component."""
    return F.lower(F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(x), 8, "0")), ""))
