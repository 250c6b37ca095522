"""Removal of line runs that repeat earlier text, found by hashing stretches of lines.

From every line the shortest stretch with ``min_words`` words is hashed forwards,
and to every line the shortest that ends there.  Together these stretches cover
any run of at least that length exactly: a line too close to the run's end for
the first kind is reached by the second, and one too close to both ends lies in
the stretch that starts the run.  All but the first place of equal stretches go,
so a repeat goes from its first line to its last.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearwise.llm.text_hashing import powers, span_hashes
from yearwise.sinks.workspace import materialize

MIN_WORDS = 50


def line_windows(text: str | None, min_words: int) -> np.ndarray:
    """Rows ``run hash, first line, last line`` of each shortest stretch from or to a line of a text."""
    lines = [line.split() for line in (text or "").split("\n")]
    total = np.cumsum([0] + [len(line) for line in lines])
    if total[-1] < min_words:
        return np.zeros((0, 3), np.int64)
    hashes = np.array([xxhash.xxh3_64_intdigest(" ".join(line)) for line in lines], dtype=np.uint64)
    prefix = np.append(np.uint64(0), np.cumsum(hashes * powers(len(hashes))))
    ends = np.searchsorted(total, total[:-1] + min_words)
    firsts = np.searchsorted(total, total[1:] - min_words, side="right") - 1
    number, size = np.arange(len(lines)), len(lines) + 1
    spans = np.append((number * size + ends)[ends <= len(lines)], (firsts * size + number + 1)[firsts >= 0])
    first, end = np.divmod(np.unique(spans), size)
    return np.column_stack([span_hashes(prefix, first, end) >> np.uint64(1), first, end - 1]).astype(np.int64)


def _windows(min_words: int):
    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at:at + 500]
                found = [line_windows(text, min_words) for text in part["text"]]
                doc = np.repeat(np.arange(len(part)), [len(w) for w in found])
                run, first, last = np.vstack(found).T
                yield pd.DataFrame({"place": part["place"].to_numpy()[doc], "text_hash": part["text_hash"].to_numpy()[doc],
                                    "run": run, "first": first, "last": last})
    return windows


def repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``place, text_hash, runs`` of the texts with line runs that occurred earlier.

    Places are ordered by ``place`` (null last), text hash and line.
    """
    rows = docs.select(F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("place"),
                       F.xxhash64("text").alias("text_hash"), "text")
    rows = materialize(rows.mapInPandas(
        _windows(min_words), "place long, text_hash long, run long, first int, last int"), "lines")
    where = F.struct("place", "text_hash", "first")
    earliest = rows.groupBy("run").agg(F.min(where).alias("earliest"), F.max(where).alias("latest"))
    # Stored before the join, so that a frequent run's rows can be spread over tasks.
    earliest = materialize(earliest.where("earliest != latest").drop("latest"), "repeated-runs")
    return rows.join(earliest, "run").where(where != F.col("earliest")).groupBy(
        "place", "text_hash").agg(F.collect_list(F.struct("first", "last")).alias("runs"))


def drop_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The rows of ``docs`` with later copies of line runs cut out of ``text``.

    A run is one or more whole lines with at least ``min_words`` words together;
    white space within lines does not matter.  ``n_lines`` and ``n_removed``
    are added and other columns kept.  The first place of a run, by ``doc_id``,
    stays; equal rows are one place and stay alike.  Null texts stay null with no
    lines, and an empty text is one line.
    """
    columns = [F.col(f"d.`{c}`") for c in docs.columns]
    place = F.coalesce("d.doc_id", F.lit((1 << 63) - 1))
    found = repeated_runs(docs, min_words).alias("r")
    joined = docs.alias("d").join(
        found, (place == F.col("r.place")) & (F.xxhash64("d.text") == F.col("r.text_hash")), "left")
    # Spark repeats a deterministic function for filters on its result, in a second Python worker.
    cut = F.pandas_udf(_cut, "text string, n_lines long, n_removed long").asNondeterministic()(
        F.col("d.text"), F.col("r.runs"))
    added = [c for c in ("n_lines", "n_removed")]
    return joined.select(*columns, cut.alias("_cut")).select(
        *[F.col("_cut.text").alias(c) if c == "text" else F.col(f"`{c}`") for c in docs.columns if c not in added],
        *[F.col(f"_cut.{c}") for c in added])


def _cut(texts: pd.Series, runs: pd.Series) -> pd.DataFrame:
    out = []
    for text, found in zip(texts, runs, strict=True):
        if text is None:
            out.append((None, 0, 0))
            continue
        lines = text.split("\n")
        if found is None or not len(found):
            out.append((text, len(lines), 0))
            continue
        edges = np.zeros(len(lines) + 1, dtype=np.int64)
        np.add.at(edges, [run["first"] for run in found], 1)
        np.add.at(edges, [run["last"] + 1 for run in found], -1)
        stay = np.cumsum(edges[:-1]) == 0
        out.append(("\n".join(compress(lines, stay)), len(lines), int((~stay).sum())))
    return pd.DataFrame(out, columns=["text", "n_lines", "n_removed"])
