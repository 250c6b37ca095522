"""Removal of byte strings of a threshold length that occur more than once.

Suffixes are sorted by most-significant digits and only as deep as the
threshold; what is still equal then is a repeat.  The first digit is a short
string chosen inside each window of ``LENGTH`` bytes by its content, so equal
windows have equal first digits and one row stands for all neighbouring windows
that chose the same string.  Rows alone with their digit are unique and leave.
The second digit is the whole stretch those windows cover: where it recurs, all
of them repeat.  Only what is left between the two, mostly at the ends of
repeated passages, is sorted window by window.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearwise.llm.text_hashing import mix, prefix_hashes, span_hashes
from yearwise.sinks.workspace import materialize

LENGTH, DIGIT = 200, 156
#: Bytes hashed at a time; longer texts go in pieces that overlap by a window.
PIECE = 1 << 21


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def _bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode(), dtype=np.uint8)


def first_digits(data: np.ndarray, length: int = LENGTH, digit: int = DIGIT) -> Iterator[np.ndarray]:
    """Per piece, columns: digit hash, stretch hash, first and last window start."""
    for at in range(0, len(data) - length + 1, PIECE):
        part = data[at:at + PIECE + length - 1]
        prefix, starts = prefix_hashes(part), np.arange(len(part) - digit + 1)
        hashes = span_hashes(prefix, starts, starts + digit)
        ordered = (hashes & ~np.uint64(0xFFFFFF)) | starts.astype(np.uint64)
        chosen = (_smallest(ordered, length - digit + 1) & np.uint64(0xFFFFFF)).astype(np.int64)
        last = np.append(np.flatnonzero(np.diff(chosen)), len(chosen) - 1)
        first = np.append(0, last[:-1] + 1)
        stretch = span_hashes(prefix, first, last + length) + (chosen[first] - first).astype(np.uint64)
        yield np.column_stack([hashes[chosen[first]].view(np.int64), mix(stretch).view(np.int64),
                               first + at, last + at])


def _digits(length: int, digit: int):
    def digits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            held, keys, size = [], [], 0
            for key, text in zip(batch["key"], batch["text"], strict=True):
                for rows in first_digits(_bytes(text), length, digit):
                    held.append(rows)
                    keys.append(np.full(len(rows), key))
                    size += len(rows)
                if size > 50_000:
                    yield _frame(keys, held)
                    held, keys, size = [], [], 0
            if held:
                yield _frame(keys, held)
    return digits


def _frame(keys: list[np.ndarray], held: list[np.ndarray]) -> pd.DataFrame:
    out = pd.DataFrame(np.concatenate(held), columns=["digit", "stretch", "first", "last"])
    out.insert(0, "key", np.concatenate(keys))
    return out


def _windows(length: int):
    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, text, spans in zip(batch["key"], batch["text"], batch["spans"], strict=True):
                data = _bytes(text)
                for low in range(0, len(data), PIECE):
                    part = data[low:low + PIECE + length - 1]
                    mine = [(max(s["first"], low) - low, min(s["last"], low + PIECE - 1) - low, s["open"])
                            for s in spans if s["last"] >= low and s["first"] < low + PIECE]
                    if not mine:
                        continue
                    starts = np.concatenate([np.arange(a, b + 1) for a, b, _ in mine])
                    hashes = span_hashes(prefix_hashes(part), starts, starts + length)
                    yield pd.DataFrame({
                        "window": hashes.view(np.int64), "key": key, "start": starts + low,
                        "open": np.repeat([o for _, _, o in mine], [b - a + 1 for a, b, _ in mine])})
    return windows


def _remove(length: int):
    def remove(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        out = []
        for text, found in zip(texts, spans, strict=True):
            data = _bytes(text)
            if found is None or not len(found):
                out.append((len(data), 0, 0, hashlib.sha256(data).hexdigest()))
                continue
            edges = np.zeros(len(data) + 1, dtype=np.int32)
            np.add.at(edges, [s["first"] for s in found], 1)
            np.add.at(edges, [s["last"] + length for s in found], -1)
            gone = np.cumsum(edges[:-1]) > 0
            runs = int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1]))
            out.append((len(data), int(gone.sum()), runs, hashlib.sha256(data[~gone]).hexdigest()))
        return pd.DataFrame(out, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256"])
    return remove


def repeated_spans(texts: DataFrame, length: int = LENGTH, digit: int = DIGIT) -> DataFrame:
    """``key, spans`` of the texts with repeats: first and last start of repeated windows.

    ``texts`` has ``key, text``; equal texts have equal keys.
    """
    rows = texts.mapInPandas(_digits(length, digit), "key long, digit long, stretch long, first long, last long")
    # Stored before the join, so that a frequent digit's rows can be spread over tasks.
    shared = materialize(rows.groupBy("digit").agg(F.count("*").alias("n")).where("n > 1").select("digit"), "shared-digits")
    rows = materialize(rows.join(shared, "digit"), "digits")
    stretches = materialize(rows.groupBy("digit", "stretch").agg(
        F.count("*").alias("n"), F.min(F.struct("key", "first", "last")).alias("at")), "stretches")
    mixed = stretches.groupBy("digit").agg(F.count("*").alias("kinds")).where("kinds > 1").select("digit")
    open_spans = stretches.join(mixed, "digit").groupBy("at.key").agg(F.collect_list(F.struct(
        "at.first", "at.last", (F.col("n") == 1).alias("open"))).alias("spans"))
    windows = materialize(texts.join(open_spans, "key").mapInPandas(
        _windows(length), "window long, key long, start long, open boolean"), "windows")
    place = F.xxhash64("key", "start")
    again = windows.groupBy("window").agg(F.min(place).alias("a"), F.max(place).alias("b")).where("a != b")
    single = windows.where("open").join(again.select("window"), "window").select(
        "key", F.col("start").alias("first"), F.col("start").alias("last"))
    whole = rows.join(stretches.where("n > 1").select("digit", "stretch"), ["digit", "stretch"]).select(
        "key", "first", "last")
    return whole.union(single).groupBy("key").agg(F.collect_set(F.struct("first", "last")).alias("spans"))


def remove_repeats(docs: DataFrame, length: int = LENGTH, digit: int = DIGIT) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256`` for each row of ``doc_id, text``.

    A byte goes if it lies in a string of ``length`` bytes that also starts
    elsewhere, in the same text or another; overlaps count, and the input decides.
    ``n_spans`` counts the maximal removed runs.  Null texts are empty; repeated
    rows are texts of their own, so long ones vanish.
    """
    texts = docs.select("doc_id", F.xxhash64("text").alias("key"), "text")
    spans = repeated_spans(texts.select("key", "text"), length, digit)
    cut = F.pandas_udf(_remove(length), "n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    return texts.join(spans, "key", "left").select("doc_id", cut("text", "spans").alias("cut")).select(
        "doc_id", "cut.*")
