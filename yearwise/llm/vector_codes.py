"""Short codes for vectors: every part of a vector becomes the number of its nearest codebook entry.

The nearest entry is found by equal-average search.  Entries are sorted by the
sum of their components; the squared gap between two sums, divided by the number
of components, never exceeds the squared distance.  So the search starts at a
part's own sum, goes outwards in both directions and stops once that bound is
strictly above the best distance.  The result is exact, ties included.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearwise.sinks.workspace import materialize

PARTS, ENTRIES, ROUNDS, SCALE = 16, 64, 2, 256
_NONE = 1 << 31  # a gap larger than any, where no entry is left in a direction


def scaled_parts(vectors: np.ndarray, parts: int = PARTS, scale: float = SCALE) -> np.ndarray:
    """``rows x parts x components`` integers: scaled components, rounded down.

    They are cut to a size whose sums of squares fit 64 bits, about a million
    before scaling for parts of four components.
    """
    largest = (1 << 28) // max(1, vectors.shape[1] // parts)
    whole = np.floor(np.clip(vectors * scale, -largest, largest)).astype(np.int64)
    return whole.reshape(len(vectors), parts, -1)


def nearest_entries(vectors: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Entry number and squared distance of each part, from ``rows x parts x components``.

    ``book`` is ``parts x entries x components``.  Ties go to the lower number.
    """
    rows, parts, size = vectors.shape
    entries = book.shape[1]
    sums = book.sum(axis=2)
    order = np.argsort(sums, axis=1, kind="stable")
    sums = np.take_along_axis(sums, order, 1)
    own = vectors.sum(axis=2)
    above = np.stack([np.searchsorted(sums[p], own[:, p]) for p in range(parts)], axis=1).ravel()
    below = above - 1
    vectors, own, part = vectors.reshape(-1, size), own.ravel(), np.tile(np.arange(parts), rows)
    best, found = np.full(len(own), (1 << 61) // size), np.zeros(len(own), np.int64)
    at = np.arange(len(own))
    while len(at):
        p, low, high = part[at], below[at], above[at]
        down = np.where(low >= 0, own[at] - sums[p, np.maximum(low, 0)], _NONE)
        up = np.where(high < entries, sums[p, np.minimum(high, entries - 1)] - own[at], _NONE)
        near = np.minimum(down, up) ** 2 <= best[at] * size
        at, p, lower = at[near], p[near], (down <= up)[near]
        entry = order[p, np.where(lower, low[near], high[near])]
        below[at] -= lower
        above[at] += ~lower
        distance = ((vectors[at] - book[p, entry]) ** 2).sum(axis=1)
        better = (distance < best[at]) | ((distance == best[at]) & (entry < found[at]))
        best[at[better]], found[at[better]] = distance[better], entry[better]
    return found.reshape(rows, parts), best.reshape(rows, parts)


def _batches(frames: Iterator[pd.DataFrame], parts: int, scale: float, size: int = 4096
             ) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    for frame in frames:
        for at in range(0, len(frame), size):
            rows = frame.iloc[at:at + size]
            yield rows, scaled_parts(np.stack(rows["vector"].tolist()), parts, scale)


def _sum_up(book: np.ndarray, scale: float):
    """A task that adds up the parts nearest to each entry, and their number, in one row for each sum."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts, entries, size = book.shape
        total = np.zeros((parts * entries, size + 1), np.int64)
        for _, vectors in _batches(frames, parts, scale):
            entry = nearest_entries(vectors, book)[0] + np.arange(parts) * entries
            np.add.at(total, entry.ravel(), np.insert(vectors.reshape(-1, size), size, 1, axis=1))
        used = np.flatnonzero(total)
        yield pd.DataFrame({"place": used, "total": total.ravel()[used]})
    return run


def _assign(book: np.ndarray, scale: float):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, vectors in _batches(frames, len(book), scale):
            entry, distance = nearest_entries(vectors, book)
            yield pd.DataFrame({"vec_id": rows["vec_id"], "label": rows["label"],
                                "code": ["".join(f"{e:02x}" for e in row) for row in entry.tolist()],
                                "error": distance.sum(axis=1)})
    return run


def finite(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))), F.lit(False))


def fit_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
                  scale: float = SCALE) -> np.ndarray:
    """Codebooks, ``parts x entries x components``, for rows of ``vec_id, vector``.

    They start as the vectors with the smallest ids.  Each round assigns all
    parts and replaces every entry by the mean of its parts, rounded down;
    entries without parts stay.  Tasks send sums only, as many as the codebooks
    have components.
    """
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).toPandas()
    book = scaled_parts(np.stack(first["vector"].tolist()), parts, scale).transpose(1, 0, 2)
    for _ in range(rounds):
        found = vectors.mapInPandas(_sum_up(book, scale), "place long, total long").groupBy("place").agg(
            F.sum("total").alias("total")).toPandas()
        total = np.zeros(book.shape[0] * book.shape[1] * (book.shape[2] + 1), np.int64)
        total[found["place"]] = found["total"]
        total = total.reshape(*book.shape[:2], -1)
        count = total[..., -1:]
        book = np.where(count > 0, total[..., :-1] // np.maximum(count, 1), book)
    return book


def codebook_text(book: np.ndarray) -> str:
    """All components by part, entry and position, with commas."""
    return ",".join(map(str, book.ravel().tolist()))


def encode_vectors(embeddings: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
                   scale: float = SCALE) -> DataFrame:
    """``vec_id, label, code, error, label_error, codebooks`` for rows of ``vec_id, embedding, label``.

    Components are multiplied by ``scale`` and rounded down.  ``code`` has two
    hexadecimal digits for each part, ``error`` adds up the squared distances
    and ``label_error`` the errors of rows with an equal label, null being one.
    ``codebooks`` is the text of the final codebooks.  Vectors that are null or
    hold null or non-finite components are left out.  Codes are for vectors of one
    length, a multiple of ``parts``: that of the smallest such id; others have a null
    code.  Repeated rows and null ids are coded alike; an empty table stays empty.
    """
    rows = embeddings.where(finite(F.col("embedding"))).select(
        "vec_id", "label", F.col("embedding").cast("array<double>").alias("vector"))
    size = F.size("vector")
    first = rows.where((size > 0) & (size % parts == 0)).orderBy(F.col("vec_id").asc_nulls_last()).select(size).first()
    length = first[0] if first else 0
    other = rows.where(size != length).select("vec_id", "label", F.lit(None).cast("string").alias("code"),
                                              F.lit(None).cast("long").alias("error"))
    if not length:
        return other.select("*", F.lit(None).cast("long").alias("label_error"), F.lit("").alias("codebooks"))
    rows = rows.where(size == length)
    book = fit_codebooks(rows, parts, entries, rounds, scale)
    label = rows.schema["label"].dataType.simpleString()
    coded = materialize(rows.mapInPandas(
        _assign(book, scale), f"vec_id long, label {label}, code string, error long").unionByName(other), "codes")
    # Stored before the join, so that a frequent label's rows can be spread over tasks.
    sums = materialize(coded.groupBy("label").agg(F.try_sum("error").alias("label_error")), "label-errors")
    return coded.join(sums.withColumnRenamed("label", "_label"), F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "label", "code", "error", "label_error", F.lit(codebook_text(book)).alias("codebooks"))
