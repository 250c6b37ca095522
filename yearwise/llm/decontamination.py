"""Search for benchmark items in documents by their rarest word pairs.

A text similar to an item lacks only a bounded share of its words and word pairs,
so it holds at least one of the item's rarest pairs, if one more than that share
is looked up.  Around such a pair, windows of the item's length are compared by
the exact weighted similarity wherever enough of their words and pairs are the
item's.  No similar window is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearwise.llm.text_hashing import mix, word_hashes
from yearwise.sinks.workspace import materialize

SIMILARITY = 0.8
#: Items per pass over the documents; their hashes travel with the tasks.
BLOCK_ITEMS = 20_000


def _pairs(words: np.ndarray) -> np.ndarray:
    return mix(words[:-1] * np.uint64(0xD6E8FEB86659FD93) + words[1:])


def _contains(ordered: np.ndarray, values: np.ndarray) -> np.ndarray:
    at = np.searchsorted(ordered, values)
    return ordered[np.minimum(at, len(ordered) - 1)] == values


def _running_count(positions: np.ndarray, size: int) -> np.ndarray:
    """How many of the positions lie before each place."""
    out = np.zeros(size + 1, dtype=np.int64)
    out[positions + 1] = 1
    return np.cumsum(out)


class ItemIndex:
    """Items by their rarest word pairs, and the pairs of all of them.

    Finds all windows with a similarity of more than a half; less similar ones
    need not share a pair.
    """

    def __init__(self, ids: list[int], words: list[np.ndarray], similarity: float = SIMILARITY):
        kept = [(i, w) for i, w in zip(ids, words, strict=True) if len(w) > 1]
        self.similarity = similarity
        self.ids = [i for i, _ in kept]
        self.features = [_features(w) for _, w in kept]
        self.values = [np.array(sorted(f), dtype=np.uint64) for f in self.features]
        self.lengths = np.array([len(w) for _, w in kept], dtype=np.int64)
        found = [_pairs(w) for _, w in kept]
        self.pairs, counts = np.unique(np.concatenate(found or [np.zeros(0, np.uint64)]), return_counts=True)
        rarest = []
        for pairs in found:
            lacking = int((1 - similarity) * (2 * len(pairs) + 1) + 1e-9)
            order = np.lexsort((pairs, counts[np.searchsorted(self.pairs, pairs)]))
            rarest.append(np.unique(pairs[order[:lacking + 1]]))
        keys = np.concatenate(rarest or [np.zeros(0, np.uint64)])
        order = np.argsort(keys, kind="stable")
        self.keys, self.items = keys[order], np.repeat(np.arange(len(kept)), [len(r) for r in rarest])[order]
        self.seen = np.zeros(1 << 22, dtype=bool)
        self.seen[self.pairs >> np.uint64(42)] = True

    def matches(self, words: np.ndarray) -> dict[int, tuple[float, int]]:
        """Item → best similarity and its first word, over all windows of one text."""
        best: dict[int, tuple[float, int]] = {}
        if len(words) < 2:
            return best
        pairs = _pairs(words)
        near = np.flatnonzero(self.seen[pairs >> np.uint64(42)])
        near = near[_contains(self.pairs, pairs[near])] if len(near) else near
        if not len(near):
            return best
        first, last = (np.searchsorted(self.keys, pairs[near], side) for side in ("left", "right"))
        counts = last - first
        at = np.repeat(near, counts)
        item = self.items[np.arange(len(at)) + np.repeat(first - np.cumsum(counts) + counts, counts)]
        width, common = self._needed(self.lengths[item], len(words))
        at, item, width, common = (x[width > 1] for x in (at, item, width, common))
        # Single words give at most the width; the rest must be pairs of items around this one.
        known = _running_count(near, len(pairs))
        around = known[np.minimum(at + width - 1, len(pairs))] - known[np.maximum(at - width + 2, 0)]
        likely = around >= common - width
        at, item = at[likely], item[likely]
        order = np.argsort(item, kind="stable")
        at, item = at[order], item[order]
        for places in np.split(np.arange(len(at)), np.flatnonzero(np.diff(item)) + 1):
            if len(places):
                self._search(words, pairs, int(item[places[0]]), at[places], best)
        return best

    def _needed(self, length: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Words in a window for items of a length, or 0, and the least weight it has in common with them."""
        # A text shorter than the item is its own only window, if it is long enough to be similar.
        width = np.minimum(length, size)
        width = np.where(2 * width - 1 >= self.similarity * (2 * length - 1) - 1e-9, width, 0)
        return width, np.ceil(self.similarity / (1 + self.similarity) * 2 * (width + length - 1) - 1e-9)

    def _search(self, words: np.ndarray, pairs: np.ndarray, item: int, at: np.ndarray,
                best: dict[int, tuple[float, int]]) -> None:
        """Add the item's best window around the given pairs to ``best``."""
        width, common = (int(n) for n in self._needed(self.lengths[item], len(words)))
        features, values, name = self.features[item], self.values[item], self.ids[item]
        for group in np.split(at, np.flatnonzero(np.diff(at) >= width) + 1):
            low, high = max(int(group[0]) - width + 2, 0), min(int(group[-1]), len(words) - width)
            one = _running_count(np.flatnonzero(_contains(values, words[low:high + width])), high + width - low)
            two = _running_count(np.flatnonzero(_contains(values, pairs[low:high + width - 1])), high + width - 1 - low)
            shared = one[width:] - one[:-width] + two[width - 1:] - two[:len(two) - width + 1]
            for start in (low + np.flatnonzero(shared >= common)).tolist():
                value = _similarity(_features(words[start:start + width]), features)
                if value >= self.similarity and value > best.get(name, (0.0, 0))[0]:
                    best[name] = (value, start)


def _features(words: np.ndarray) -> dict[int, int]:
    """Counts of words and word pairs."""
    values, counts = np.unique(np.concatenate([words, _pairs(words)]), return_counts=True)
    return dict(zip(values.tolist(), counts.tolist(), strict=True))


def _similarity(a: dict[int, int], b: dict[int, int]) -> float:
    """Common weight over joint weight."""
    common = sum(min(n, b[k]) for k, n in a.items() if k in b)
    return common / (sum(a.values()) + sum(b.values()) - common)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY,
                      block_items: int = BLOCK_ITEMS) -> DataFrame:
    """``doc_id, text_hash, item_id, similarity, first_word`` of items found in documents.

    One row for each document and item, at its most similar window.  The items
    are read in blocks of ``block_items``, each compared with all documents and its
    matches stored before the next is read, so only one block is held at a time.  Items or texts that are null, empty or
    of a single word match nothing; repeated items and rows match each.
    """
    schema = "doc_id long, text_hash long, item_id long, similarity double, first_word long"
    rows, out = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text"), None
    for items in batched(benchmark.select("item_id", "text").toLocalIterator(), block_items):
        ids = [r["item_id"] for r in items]
        words = [w for _, hashes, counts in word_hashes([r["text"] for r in items])
                 for w in np.split(hashes, np.cumsum(counts)[:-1])]

        def find(batches, ids=ids, words=words):
            index = ItemIndex(ids, words, similarity)
            for batch in batches:
                found = []
                for first, hashes, counts in word_hashes(batch["text"].tolist()):
                    for at, part in enumerate(np.split(hashes, np.cumsum(counts)[:-1]), first):
                        found += [(at, item, *value) for item, value in index.matches(part).items()]
                at = [f[0] for f in found]
                yield pd.DataFrame({
                    "doc_id": batch["doc_id"].iloc[at].to_numpy(), "text_hash": batch["text_hash"].iloc[at].to_numpy(),
                    "item_id": pd.array([f[1] for f in found], dtype="Int64"),
                    "similarity": [float(f[2]) for f in found], "first_word": [f[3] for f in found]})

        found = materialize(rows.mapInPandas(find, schema), "benchmark-matches")
        out = found if out is None else out.union(found)
    return out if out is not None else docs.sparkSession.createDataFrame([], schema)


def without_benchmark(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The rows of ``docs``, all columns kept, whose text holds no benchmark item."""
    found = benchmark_matches(docs, benchmark, similarity).select("text_hash").distinct()
    return docs.join(found, F.xxhash64(docs["text"]) == found["text_hash"], "left_anti")
