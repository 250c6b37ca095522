"""Near-duplicate texts: MinHash banding, then exact Jaccard on all word shingles.

Every distinct text gets ``BANDS`` hashes of ``ROWS`` minima each.  At a Jaccard
similarity of 0.8 a pair misses all bands with probability
``(1 - 0.8**ROWS)**BANDS``, below one in a thousand.  Texts that share a band
hang on the smallest one there, which joins all candidates into groups without
listing pairs.  Only these texts are read again for their full shingle sets, told
by a bitmap of fixed size.  Groups are cut into tiles of bounded size, so a large
one spreads over tasks; a tile compares its texts on their sets and returns
counts and a few links per text, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearwise.llm.components import connected_components
from yearwise.llm.text_hashing import mix, shingles, word_hashes
from yearwise.sinks.workspace import materialize

WIDTH, SIMILARITY = 5, 0.8
ROWS, BANDS = 8, 40
#: Texts and shingles of a block; a tile compares two blocks.
BLOCK_TEXTS, BLOCK_SHINGLES = 512, 1 << 19
#: Size of the bitmap of candidates.  More candidates than bits cost time, not results.
BITMAP_BITS = 1 << 26
_MULTIPLIERS = np.random.default_rng(5).integers(0, 1 << 31, ROWS * BANDS, dtype=np.uint32) * 2 + 1


def band_hashes(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``texts x BANDS`` hashes for shingles of texts that all have some."""
    starts = np.cumsum(counts) - counts
    small = (hashes >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(counts), BANDS), dtype=np.uint64)
    for band in range(BANDS):
        total = np.full(len(counts), band + 1, dtype=np.uint64)
        for m in _MULTIPLIERS[band * ROWS:(band + 1) * ROWS]:
            scattered = small * m
            scattered ^= scattered >> np.uint32(15)
            total = total * np.uint64(0xD6E8FEB86659FD93) + np.minimum.reduceat(scattered * m, starts)
        out[:, band] = mix(total)
    return out


def _sign(width: int):
    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first, words, counts in word_hashes(batch["text"].tolist()):
                hashes, counts = shingles(words, counts, width)
                full = np.flatnonzero(counts)
                if len(full):
                    rows = batch.iloc[first + full]
                    yield pd.DataFrame({"doc_id": rows["doc_id"], "key": rows["key"], "size": counts[full],
                                        "bands": list(band_hashes(hashes, counts[full]).view(np.int64))})
    return sign


def _place() -> Column:
    """The bit that stands for a text and the id it is read under."""
    return F.pmod(F.xxhash64("key", "first_id"), F.lit(BITMAP_BITS))


def _candidate_bitmap(texts: DataFrame) -> np.ndarray:
    """One bit for each ``key, first_id``, built by the tasks in parts of 4 kB."""
    parts = texts.groupBy(F.shiftright(_place(), 15).alias("part")).agg(
        F.bitmap_construct_agg(_place().bitwiseAND(32767)).alias("bits")).toLocalIterator()
    bitmap = np.zeros((BITMAP_BITS >> 15, 4096), np.uint8)
    for part in parts:
        bitmap[part["part"]] = np.frombuffer(part["bits"], np.uint8)
    return bitmap.ravel()


def _shingle_sets(width: int, bitmap: np.ndarray):
    """A task that gives the shingle sets of the texts that the bitmap names."""
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            place = batch["place"].to_numpy()
            batch = batch[(bitmap[place >> 3] >> (place & 7) & 1).astype(bool)]
            for first, words, counts in word_hashes(batch["text"].tolist()):
                hashes, counts = shingles(words, counts, width)
                rows = batch.iloc[first:first + len(counts)]
                yield pd.DataFrame({"key": rows["key"], "first_id": rows["first_id"],
                                    "shingles": [np.unique(s).view(np.int64) for s in np.split(hashes, np.cumsum(counts)[:-1])]})
    return find


def _compare(similarity: float):
    def compare(tile: pd.DataFrame) -> pd.DataFrame:
        tile = tile.drop_duplicates("key").sort_values("key")
        sets = tile["shingles"].tolist()
        sizes = np.array([len(s) for s in sets], dtype=np.float32)
        owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        _, number, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        shared = seen[number] > 1
        column = np.cumsum(seen > 1)[number[shared]] - 1
        owner, order = owner[shared], np.argsort(column, kind="stable")
        owner, column = owner[order], column[order]
        common = np.zeros((len(sets), len(sets)), dtype=np.float32)
        last = int(column[-1]) + 1 if len(column) else 0
        for low in range(0, last, 4096):
            at = slice(*np.searchsorted(column, (low, low + 4096)))
            part = np.zeros((len(sets), 4096), dtype=np.float32)
            part[owner[at], column[at] - low] = 1
            common += part @ part.T
        linked = common >= np.float32(similarity) * (sizes[:, None] + sizes - common) - 1e-3
        np.fill_diagonal(linked, False)
        block = tile["block"].to_numpy()
        if tile["one"].iloc[0] != tile["two"].iloc[0]:
            linked &= block[:, None] != block
        root = np.arange(len(sets))
        while True:
            lower = np.minimum(root, np.where(linked, root, len(sets)).min(axis=1))
            if (lower == root).all():
                break
            root = lower
        keys = tile["key"].to_numpy()
        return pd.DataFrame({"key": keys, "linked": linked @ tile["copies"].to_numpy(), "root": keys[root]})
    return compare


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, width: int = WIDTH) -> DataFrame:
    """``doc_id, text_hash, class_id, n_links, kept`` for each row of ``doc_id, text``.

    Texts link when the sets of their runs of ``width`` words have a Jaccard
    similarity of at least ``similarity``.  A class is what links reach and has
    its smallest ``doc_id`` as ``class_id``; ``n_links`` counts the other rows
    linked directly, equal texts included.  Shorter texts have one shingle of all their words.  Texts
    without words, null ones among them, link with nothing.  ``kept`` marks one
    id of each class; null ids come last, and rows that repeat an id share its mark.
    """
    texts = docs.select("doc_id", F.xxhash64("text").alias("key"), "text")
    signed = materialize(texts.mapInPandas(_sign(width), "doc_id long, key long, size long, bands array<long>"), "signatures")
    first = F.min(F.coalesce("doc_id", F.lit((1 << 63) - 1)))
    classes = signed.groupBy("key").agg(first.alias("first_id"), F.count("*").alias("copies"),
                                        F.first("size").alias("size"), F.first("bands").alias("bands"))
    classes = materialize(classes, "texts")
    filed = classes.select("key", F.explode("bands").alias("band"))
    smallest = filed.groupBy("band").agg(F.min("key").alias("root"), F.max("key").alias("other")).where(
        "root != other").select("band", "root")
    candidates = connected_components(filed.join(smallest, "band").select("key", "root").distinct())
    candidates = materialize(candidates.toDF("key", "group").join(
        classes.select("key", "first_id", "copies", "size"), "key"), "candidates")
    blocks = candidates.groupBy("group").agg(F.ceil(F.greatest(
        F.count("*") / BLOCK_TEXTS, F.sum("size") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    members = candidates.join(blocks, "group").withColumn("block", F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int"))
    own = F.coalesce("doc_id", F.lit((1 << 63) - 1))
    chosen = texts.withColumn("first_id", own).select("key", "first_id", _place().alias("place"), "text")
    sets = materialize(chosen.mapInPandas(_shingle_sets(width, _candidate_bitmap(candidates)),
                                          "key long, first_id long, shingles array<long>"), "shingles")
    tiles = sets.join(members, ["key", "first_id"]).withColumn(
        "with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "group", F.least("block", "with").alias("one"), F.greatest("block", "with").alias("two"),
        "block", "key", "copies", "shingles")
    compared = materialize(tiles.groupBy("group", "one", "two").applyInPandas(
        _compare(similarity), "key long, linked long, root long"), "compared")
    links = compared.groupBy("key").agg(F.sum("linked").alias("linked"))
    groups = connected_components(compared.select("key", "root"))
    found = classes.select("key", "first_id", "copies").join(groups.toDF("key", "component"), "key", "left").withColumn(
        "component", F.coalesce("component", "key"))
    ids = found.groupBy("component").agg(F.min("first_id").alias("class_id"))
    found = found.join(ids, "component").join(links, "key", "left").select(
        "key", "class_id", (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return (docs.select("doc_id", F.xxhash64("text").alias("key")).join(found, "key", "left")
            .select("doc_id", F.col("key").alias("text_hash"),
                    F.coalesce("class_id", "doc_id").alias("class_id"),
                    F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    (F.col("class_id").isNull() | (F.col("class_id") == own)).alias("kept")))
