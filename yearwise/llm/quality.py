"""Quality scores from a small convolutional network over bytes, in numpy.

A text is cut into overlapping chunks of bytes that cover all of it.  Learned
filters slide over each chunk, their largest responses describe it, and the
mean of the chunks' logits gives the text's one probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearwise.llm.labelled import held_out, labelled_sample

SAMPLE_ROWS = 6_000
THRESHOLD = 0.7
CHUNK, OVERLAP = 256, 32
WIDTH, STRIDE, FILTERS = 8, 2, 24
TRAINING_CHUNKS = 6
_BLOCK = 64


def chunks_of(text: str | None) -> np.ndarray:
    """Overlapping chunks of the text's bytes; zero bytes fill up the last one."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), dtype=np.uint8)
    step = CHUNK - OVERLAP
    n = max(1, -(-(len(data) - OVERLAP) // step))
    padded = np.zeros(OVERLAP + n * step, dtype=np.uint8)
    padded[:len(data)] = data
    return np.lib.stride_tricks.sliding_window_view(padded, CHUNK)[::step]


@dataclass
class ByteNetwork:
    """Filter responses per position and byte, and how chunks are judged by them."""

    filters: np.ndarray  # WIDTH x 256 x FILTERS
    offsets: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(cls, seed: int = 0) -> ByteNetwork:
        rng = np.random.default_rng(seed)
        return cls(rng.normal(0, 0.3, (WIDTH, 256, FILTERS)).astype(np.float32),
                   np.zeros(FILTERS, np.float32), rng.normal(0, 0.3, FILTERS).astype(np.float32),
                   np.zeros(1, np.float32))

    def pooled(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Largest response of each filter in each chunk, and where it was."""
        last = CHUNK - WIDTH + 1
        out = self.filters[0][chunks[:, 0:last:STRIDE]]
        for k in range(1, WIDTH):
            out += self.filters[k][chunks[:, k:last + k:STRIDE]]
        where = out.argmax(axis=1)
        return np.take_along_axis(out, where[:, None], 1)[:, 0] + self.offsets, where * STRIDE

    def logits(self, chunks: np.ndarray) -> np.ndarray:
        last = CHUNK - WIDTH + 1
        out = []
        for i in range(0, len(chunks), _BLOCK):
            part = chunks[i:i + _BLOCK]
            total = self.filters[0][part[:, 0:last:STRIDE]]
            for k in range(1, WIDTH):
                total += self.filters[k][part[:, k:last + k:STRIDE]]
            out.append(np.maximum(total.max(axis=1) + self.offsets, 0) @ self.weights + self.bias)
        return np.concatenate(out)

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """One probability per text; short texts share the matrix operations."""
        out, held, counts = [], [], []
        for text in texts:
            chunks = chunks_of(text)
            held.append(chunks)
            counts.append(len(chunks))
            if sum(counts) >= _BLOCK:
                out.append(self._means(held, counts))
                held, counts = [], []
        if held:
            out.append(self._means(held, counts))
        logits = np.concatenate(out) if out else np.zeros(0)
        return 1 / (1 + np.exp(-np.clip(logits.astype(np.float64), -30, 30)))

    def _means(self, held: list[np.ndarray], counts: list[int]) -> np.ndarray:
        starts = np.cumsum([0, *counts[:-1]])
        return np.add.reduceat(self.logits(np.concatenate(held)), starts) / counts


def train_network(chunks: np.ndarray, target: np.ndarray, batches: int = 1200, batch: int = 64,
                  rate: float = 0.01, seed: int = 0) -> ByteNetwork:
    """Fit on ``texts x chunks x bytes`` by Adam; only the largest responses get a gradient."""
    net, rng = ByteNetwork.untrained(seed), np.random.default_rng(seed)
    parts = [net.filters, net.offsets, net.weights, net.bias]
    first, second = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
    columns, steps = np.arange(FILTERS), 0
    per_text = chunks.shape[1]
    epochs = -(-batches // -(-len(chunks) // batch))
    for epoch in range(epochs):
        order = rng.permutation(len(chunks))
        for at in range(0, len(order), batch):
            rows = order[at:at + batch]
            data = chunks[rows].reshape(-1, CHUNK)
            pooled, where = net.pooled(data)
            active = np.maximum(pooled, 0)
            logit = (active @ net.weights + net.bias).reshape(-1, per_text).mean(axis=1)
            error = (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - target[rows]) / len(rows)
            error = np.repeat(error / per_text, per_text).astype(np.float32)
            back = error[:, None] * net.weights * (pooled > 0)
            slope = np.zeros_like(net.filters)
            for k in range(WIDTH):
                seen = np.take_along_axis(data, where + k, 1)
                np.add.at(slope[k], (seen, columns), back)
            slopes = [slope + 1e-5 * net.filters, back.sum(0), active.T @ error, error.sum(keepdims=True)]
            steps += 1
            pace = rate * (1 - epoch / epochs) * np.sqrt(1 - 0.999 ** steps) / (1 - 0.9 ** steps)
            for p, g, a, b in zip(parts, slopes, first, second, strict=True):
                a += 0.1 * (g - a)
                b += 0.001 * (g * g - b)
                p -= (pace * a / (np.sqrt(b) + 1e-8)).astype(np.float32)
    return net


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality",
                sample_rows: int = SAMPLE_ROWS, seed: int = 0) -> ByteNetwork:
    """Fit on at most ``sample_rows`` labelled documents outside the held-out quarter.

    Tasks cut the texts and send a few chunks of each, spread over the whole
    text, so the training data is bounded whatever the texts' lengths.  Without
    labels the network stays untrained.
    """
    def spread(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            chunks = chunks_of(text)
            at = np.linspace(0, len(chunks) - 1, TRAINING_CHUNKS).round().astype(int)
            out.append(chunks[at].tobytes())
        return pd.Series(out)

    rows = labelled_sample(docs, labels, label, sample_rows).select(
        F.pandas_udf(spread, "binary")("text").alias("chunks"), "target").toPandas()
    if rows.empty:
        return ByteNetwork.untrained(seed)
    rows = rows.sort_values(["chunks", "target"])  # the same network whatever order rows arrive in
    data = np.frombuffer(b"".join(rows["chunks"]), dtype=np.uint8).reshape(-1, TRAINING_CHUNKS, CHUNK)
    return train_network(data, (rows["target"] > 0).to_numpy(np.float32), seed=seed)


def score_quality(docs: DataFrame, network: ByteNetwork, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row, from its whole text alone.

    Null and empty texts are scored as one chunk of zero bytes; repeated rows
    and null ids are scored alike.
    """
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(network.scores(list(texts)), dtype="float64")

    scored = docs.select("doc_id", held_out().alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
