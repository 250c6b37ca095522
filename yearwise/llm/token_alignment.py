"""Which tokens of two tokenizers cover the same text, by sparse matrix products.

A token and the bytes it covers are a row of a sparse token-byte matrix.  The
product of one tokenizer's matrix with the transpose of the other's counts the
bytes that two tokens share, which links tokens that overlap.  Where both
tokenizers end a token at one byte, the text is cut into groups; the product of
the two token-group matrices links all tokens of a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearwise.llm.token_counts import load_encoding
from yearwise.sinks.workspace import materialize

#: Bytes whose matrix rows are multiplied at a time, and characters encoded at a time.
BLOCK_BYTES, BATCH_CHARS = 1 << 18, 1 << 18
#: So many of the most frequent pairs are sent to every task; the others are joined by shuffle.
FREQUENT_PAIRS = 1 << 17


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix by rows: row ``i`` has ``columns`` and ``values`` at ``starts[i]:starts[i + 1]``."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    @classmethod
    def of_spans(cls, sizes: np.ndarray, width: int, first: int = 0) -> SparseRows:
        """Ones where consecutive rows cover ``sizes`` consecutive columns each."""
        starts = np.append(0, np.cumsum(sizes))
        return cls(starts, np.arange(first, first + starts[-1]), np.ones(starts[-1], np.int64), width)

    @classmethod
    def of_labels(cls, labels: np.ndarray, width: int) -> SparseRows:
        """A one in each row, at the row's label."""
        return cls(np.arange(len(labels) + 1), labels, np.ones(len(labels), np.int64), width)

    def rows(self) -> np.ndarray:
        """The row of every entry."""
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))

    def transposed(self) -> SparseRows:
        order = np.argsort(self.columns, kind="stable")
        starts = np.append(0, np.cumsum(np.bincount(self.columns, minlength=self.width)))
        return SparseRows(starts, self.rows()[order], self.values[order], len(self.starts) - 1)

    def times(self, other: SparseRows) -> SparseRows:
        """The matrix product: each entry of a row adds its multiple of a row of ``other``."""
        sizes = np.diff(other.starts)[self.columns]
        before = np.cumsum(sizes) - sizes
        at = np.arange(sizes.sum()) + np.repeat(other.starts[self.columns] - before, sizes)
        place = np.repeat(self.rows() * other.width, sizes) + other.columns[at]
        values = np.repeat(self.values, sizes) * other.values[at]
        if (place[1:] < place[:-1]).any():
            order = np.argsort(place, kind="stable")
            place, values = place[order], values[order]
        first = np.flatnonzero(np.diff(place, prepend=-1))
        rows, columns = np.divmod(place[first], max(other.width, 1))
        starts = np.searchsorted(rows, np.arange(len(self.starts)))
        return SparseRows(starts, columns, np.add.reduceat(values, first) if len(first) else values, other.width)


def overlap_links(ends_a: np.ndarray, ends_b: np.ndarray, block: int = BLOCK_BYTES) -> np.ndarray:
    """Rows ``a, b, shared bytes`` of all overlapping tokens, by the byte where each token ends.

    Both tokenizers cover the same bytes.  Rows of the product are independent,
    so they are computed in blocks of about ``block`` bytes.
    """
    found, at = [np.zeros((0, 3), np.int64)], 0
    while at < len(ends_a):
        low = int(ends_a[at - 1]) if at else 0
        stop = max(at + 1, int(np.searchsorted(ends_a, low + block, side="right")))
        high = int(ends_a[stop - 1])
        a = SparseRows.of_spans(np.diff(ends_a[at:stop], prepend=low), high - low)
        first, last = np.searchsorted(ends_b, (low, high - 1), side="right")
        b = SparseRows.of_spans(np.diff(np.minimum(ends_b[first:last + 1], high), prepend=low), high - low)
        shared = a.times(b.transposed())
        found.append(np.column_stack([shared.rows() + at, shared.columns + first, shared.values]))
        at = stop
    return np.concatenate(found)


def group_numbers(ends: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """The group of each token, for groups that end at ``cuts``."""
    return np.searchsorted(cuts, ends)


def group_links(ends_a: np.ndarray, ends_b: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Rows ``a, b`` of all tokens that lie in one group."""
    a, b = (SparseRows.of_labels(group_numbers(ends, cuts), len(cuts)) for ends in (ends_a, ends_b))
    shared = a.times(b.transposed())
    return np.column_stack([shared.rows(), shared.columns])


@lru_cache(maxsize=2)
def _byte_level(path: str):
    """Encoder and token bytes of a byte-level BPE file; special strings are plain text."""
    encoding = load_encoding(path)
    special = {encoding.encode_single_token(s) for s in encoding.special_tokens_set}
    table = [b"" if i in special else encoding.decode_single_token_bytes(i) for i in range(encoding.n_vocab)]
    return lambda text: encoding.encode_ordinary(" " + text), table


@lru_cache(maxsize=2)
def _pieces(path: str):
    """Encoder and token bytes of a sentencepiece model, which adds the leading space itself."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    table = [bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i)
             else model.id_to_piece(i).replace("▁", " ").encode() for i in range(model.vocab_size())]
    return lambda text: model.encode(text), table


def tokens_of_both(text: str | None, a, b) -> tuple[list[int], list[int]]:
    """Token ids of a text by both encoders; none where either doesn't give back the text's bytes."""
    if not text:
        return [], []
    want = b" " + text.encode()
    ids = a[0](text), b[0](text)
    if any(b"".join(map(table.__getitem__, found)) != want for found, (_, table) in zip(ids, (a, b), strict=True)):
        return [], []
    return ids


def _flat(tokens: list[list[int]]) -> np.ndarray:
    return np.fromiter(chain.from_iterable(tokens), np.int64, sum(map(len, tokens)))


@lru_cache(maxsize=4)
def _written_ids(size: int, after: str) -> list[str]:
    """Ids below ``size`` as text, followed by each of the two characters in turn."""
    return [f"{i}{c}" for c in after for i in range(size)]


def _slices(texts: list[str | None]) -> Iterator[slice]:
    first, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text or "") > BATCH_CHARS:
            yield slice(first, i)
            first, size = i, 0
        size += len(text or "")
    yield slice(first, len(texts))


def _tokens(vocabulary_a: str, vocabulary_b: str, build):
    """A task that calls ``build`` with the tokens of a few texts at a time and the sizes of both vocabularies' tokens."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        a, b = _byte_level(vocabulary_a), _pieces(vocabulary_b)
        sizes = [np.array([*map(len, table)], np.int64) for _, table in (a, b)]
        for batch in batches:
            texts = batch["text"].tolist()
            for part in _slices(texts):
                ids = [tokens_of_both(text, a, b) for text in texts[part]]
                rows = build([x for x, _ in ids], [y for _, y in ids], *sizes)
                rows.insert(0, "doc_id", batch["doc_id"].iloc[part].take(rows.pop("text")).to_numpy())
                yield rows
    return run


def _aligned(tokens_a: list[list[int]], tokens_b: list[list[int]], sizes_a: np.ndarray,
             sizes_b: np.ndarray) -> pd.DataFrame:
    """Groups and linked id pairs of several texts, whose bytes are numbered through."""
    ids_a, ids_b = _flat(tokens_a), _flat(tokens_b)
    ends_a, ends_b = np.cumsum(sizes_a[ids_a]), np.cumsum(sizes_b[ids_b])
    links = overlap_links(ends_a, ends_b)
    last_a, last_b = links[ends_a[links[:, 0]] == ends_b[links[:, 1]], :2].T
    written = _in_groups(ids_a, ids_b, last_a, last_b, len(sizes_a), len(sizes_b))
    pairs = ids_a[last_a] << 32 | ids_b[last_b]
    stops_a, stops_b = (np.cumsum([len(ids) for ids in tokens]) for tokens in (tokens_a, tokens_b))
    out, at, token = [], 0, 0
    for text, (stop, tokens) in enumerate(zip(np.searchsorted(last_a, stops_a).tolist(), (stops_a + stops_b).tolist(), strict=True)):
        found, times = np.unique(pairs[at:stop], return_counts=True)
        out.append((text, len(tokens_a[text]), len(tokens_b[text]), stop - at, "".join(written[token:tokens])[:-1], found, times))
        at, token = stop, tokens
    return pd.DataFrame(out, columns=["text", "n_a", "n_b", "n_links", "groups", "pairs", "times"])


def _in_groups(ids_a: np.ndarray, ids_b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray,
               size_a: int, size_b: int) -> list[str]:
    """Ids as text with the character that follows each, group by group: ``a1,`` ``a2|`` ``b1;``."""
    out = np.empty(len(ids_a) + len(ids_b), np.int64)
    widths_a, widths_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
    ids_a, ids_b = ids_a.copy(), ids_b + 2 * size_a
    ids_a[last_a] += size_a
    ids_b[last_b] += size_b
    # Before a token come those of its own tokenizer and the other's in earlier groups or in its own.
    out[np.arange(len(ids_a)) + np.repeat(last_b + 1 - widths_b, widths_a)] = ids_a
    out[np.arange(len(ids_b)) + np.repeat(last_a + 1, widths_b)] = ids_b
    table = _written_ids(size_a, ",|") + _written_ids(size_b, ",;")
    return [table[i] for i in out.tolist()]


def align_tokens(docs: DataFrame, vocabulary_a: str, vocabulary_b: str) -> DataFrame:
    """``doc_id, n_a, n_b, n_links, groups, pairs, times`` for each row of ``doc_id, text``.

    ``vocabulary_a`` is a byte-level BPE file, which gets a space before each text,
    and ``vocabulary_b`` a sentencepiece model; every executor has both.
    ``groups`` writes token ids as ``a1,a2|b1;a3|b2,b3``: a group ends where both
    tokenizers end a token.  The two last tokens of a group are linked; ``pairs``
    holds their ids as ``a << 32 | b``, each once, and ``times`` how often.  Texts
    that are null or empty, or that a tokenizer changes, have no tokens.  Repeated
    rows and null ids stay as they are.
    """
    return docs.select("doc_id", "text").mapInPandas(
        _tokens(vocabulary_a, vocabulary_b, _aligned),
        "doc_id long, n_a long, n_b long, n_links long, groups string, pairs array<long>, times array<long>")


def _linked(tokens_a: list[list[int]], tokens_b: list[list[int]], sizes_a: np.ndarray,
            sizes_b: np.ndarray) -> pd.DataFrame:
    """All links of several texts; tokens are numbered within their text."""
    ids_a, ids_b = _flat(tokens_a), _flat(tokens_b)
    ends_a, ends_b = np.cumsum(sizes_a[ids_a]), np.cumsum(sizes_b[ids_b])
    overlaps, size = overlap_links(ends_a, ends_b), len(ends_b)
    one, two = group_links(ends_a, ends_b, np.intersect1d(ends_a, ends_b)).T
    shared = np.zeros(len(one), np.int64)
    shared[np.searchsorted(one * size + two, overlaps[:, 0] * size + overlaps[:, 1])] = overlaps[:, 2]
    first_a, first_b = (np.append(0, np.cumsum([len(t) for t in tokens])) for tokens in (tokens_a, tokens_b))
    text = np.searchsorted(first_a, one, side="right") - 1
    return pd.DataFrame({"text": text, "at_a": one - first_a[text], "at_b": two - first_b[text], "id_a": ids_a[one],
                         "id_b": ids_b[two], "shared_bytes": shared, "same_end": ends_a[one] == ends_b[two]})


def token_links(docs: DataFrame, vocabulary_a: str, vocabulary_b: str) -> DataFrame:
    """``doc_id, at_a, at_b, id_a, id_b, shared_bytes, same_end``: every link, for ``doc_id, text``.

    Tokens of one group are linked, and ``shared_bytes`` tells how far they
    overlap.  Vocabularies, groups and texts without tokens are those of
    ``align_tokens``; positions count from 0 within a text.
    """
    return docs.select("doc_id", "text").mapInPandas(
        _tokens(vocabulary_a, vocabulary_b, _linked),
        "doc_id long, at_a long, at_b long, id_a long, id_b long, shared_bytes long, same_end boolean")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``pair, n, best``: links of each id pair over all rows, and whether its second id has no larger."""
    counts = aligned.select(F.explode(F.arrays_zip("pairs", "times")).alias("p")).groupBy(
        F.col("p.pairs").alias("pair")).agg(F.sum("p.times").alias("n"))
    counts = materialize(counts.withColumn("b", F.col("pair").bitwiseAND(0xFFFFFFFF)), "pairs")
    # One row for each id of the second vocabulary.
    most = counts.groupBy("b").agg(F.max("n").alias("most"))
    return counts.join(F.broadcast(most), "b").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def link_strength(aligned: DataFrame, frequent: int = FREQUENT_PAIRS) -> DataFrame:
    """``aligned`` without its pairs, with ``n_best, count_sum``: how usual each row's links are.

    ``count_sum`` adds up how often each link's pair is linked in all rows, and
    ``n_best`` counts the links whose pair is the most frequent one of its
    second id.  A few pairs make up most links of every text, so the most
    frequent ones, a bounded number, are sent to the tasks.
    """
    aligned = materialize(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned")
    counts = materialize(pair_counts(aligned), "pair-counts")
    top = F.broadcast(materialize(counts.orderBy(F.desc("n"), "pair").limit(frequent), "frequent-pairs"))
    links = aligned.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("p")).select(
        "row", F.col("p.pairs").alias("pair"), F.col("p.times").alias("times"))
    known = links.join(top, "pair").unionByName(links.join(top, "pair", "left_anti").join(counts, "pair"))
    sums = known.groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("times"))).alias("n_best"),
                                    F.sum(F.col("times") * F.col("n")).alias("count_sum"))
    return aligned.drop("pairs", "times").join(sums, "row", "left").drop("row").fillna(0, ["n_best", "count_sum"])
