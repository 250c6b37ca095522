"""Near-duplicate embeddings by shared random directions.

Directions are sums of one codeword from each of two random sets, so eight
thousand codewords make sixteen million directions; larger labels get more.  Every
vector is filed under the directions it points along most, after taking away what all
vectors of a large label have in common; the less remains of a vector, the more
directions it gets.

Vectors that share a busy direction form a cell.  Cells with two directions in common
are compared whole, block by block, and each comparison returns numbers of links and
one link per vector.  Linked vectors share about 30 directions, others rarely more than one.  A dense group thus takes few rows, however many links it has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearwise.llm.batches import bound_batches
from yearwise.llm.components import connected_components
from yearwise.sinks.workspace import materialize

COSINE = 0.93
#: Directions of a vector whose links have a cosine of 0.93.  Two such vectors share about 30.
FILTERS = 100
CODEWORDS = 4096
#: Directions that cells have in common before they are compared.
SHARED = 2
SEED = 11
#: Labels with fewer vectors keep what these have in common.
LARGE_LABEL = 1000
#: Vectors compared with as many others at a time.
BLOCK = 128
#: Filed under by all vectors of which too little remains to tell directions apart.
CENTRE = tuple(range(-SHARED, 0))
SPACE = ["label", "size"]


def codebook(dimensions: int, size: int = CODEWORDS, seed: int = SEED) -> np.ndarray:
    """Two sets of codewords of length one; a direction is the sum of one of each."""
    book = np.random.default_rng(seed).normal(size=(2, size, dimensions))
    return book / np.linalg.norm(book, axis=2, keepdims=True)


def codewords(vectors: int) -> int:
    """Codewords in each set for a label of so many vectors.

    Directions grow with the label, so each vector shares one by chance with as many
    others as in a small label.
    """
    return CODEWORDS * 2 ** max(0, int(np.log2(max(vectors, 1) / 1250) // 2))


def _best(products: np.ndarray, count: int) -> np.ndarray:
    if count < products.shape[1]:
        best = np.argpartition(-products, count, axis=1)[:, :count]
    else:
        best = np.tile(np.arange(products.shape[1]), (len(products), 1))
    return np.take_along_axis(best, np.argsort(-np.take_along_axis(products, best, 1), axis=1, kind="stable"), 1)


def highest_filters(vectors: np.ndarray, book: np.ndarray, count: int = FILTERS) -> np.ndarray:
    """Numbers of the ``count`` directions with the largest products, largest first, for each row.

    The sum of the i-th and j-th best codewords has at least i * j - 1 others
    above it, so only pairs with i * j up to ``count`` are tried.
    """
    one, two = vectors @ book[0].T, vectors @ book[1].T
    best, other = _best(one, count), _best(two, count)
    size = best.shape[1]
    i, j = np.array([(i, j) for i in range(size) for j in range(min(size, count // (i + 1)))]).T
    sums = np.take_along_axis(one, best, 1)[:, i] + np.take_along_axis(two, other, 1)[:, j]
    top = np.argsort(-sums, axis=1, kind="stable")[:, :count]
    return np.take_along_axis(best, i[top], 1) * book.shape[1] + np.take_along_axis(other, j[top], 1)


def filter_counts(remaining: np.ndarray, cosine: float, filters: int) -> tuple[np.ndarray, np.ndarray]:
    """How many directions vectors need, by their squared length, and which go to the centre as well.

    Linked unit vectors lie as far apart after a shift as before it, so what remains
    of them has a lower cosine.  The growth was measured on random vectors.
    """
    left = 1 - (1 - cosine) / np.maximum(remaining, 1e-9)
    return np.ceil(filters * np.exp(5.2 * (0.93 - np.clip(left, 0.3, 0.93)))).astype(int), left < 0.3


def _file(cosine: float, filters: int):
    def file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        books: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            for space, rows in batch.groupby(["size", batch["vectors"].map(codewords)]):
                size, words = space
                if space not in books:
                    books[space] = codebook(size, words)
                step = max(1, 2**20 // words)
                for at in range(0, len(rows), step):
                    part = rows.iloc[at:at + step]
                    vectors = np.stack(part["vector"].tolist())
                    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
                    vectors -= np.stack([np.zeros(size) if c is None else c for c in part["centre"]])
                    counts, central = filter_counts((vectors**2).sum(axis=1), cosine, filters)
                    found = highest_filters(vectors, books[space], counts.max())
                    yield part[["label", "size", "key"]].assign(filters=[
                        np.append(row[:n], CENTRE) if c else row[:n]
                        for row, n, c in zip(found, counts, central, strict=True)])
    return file


def _sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for (label, size), rows in batch.groupby(SPACE):
            vectors = np.stack(rows["vector"].tolist())
            total = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).sum(axis=0)
            yield pd.DataFrame({"label": label, "size": size, "at": np.arange(size), "x": total})


def _compare(cosine: float):
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [block_links(*row, cosine) for row in batch.itertuples(index=False)]
            keys, linked, roots = (np.concatenate([f[i] for f in found] or [[]]).astype(np.int64) for i in range(3))
            yield pd.DataFrame({"key": keys, "linked": linked, "root": roots})
    return compare


def block_links(a: np.ndarray, a_copies: np.ndarray, a_vectors: np.ndarray,
                b: np.ndarray, b_copies: np.ndarray, b_vectors: np.ndarray, cosine: float) -> tuple:
    """Keys with links between two blocks, how many vectors each links to, and one key of its group.

    Vectors come one after the other in one array.  A block may be compared with itself.
    """
    one, two = a_vectors.reshape(len(a), -1), b_vectors.reshape(len(b), -1)
    lengths = np.outer((one * one).sum(axis=1), (two * two).sum(axis=1))
    links = one @ two.T >= cosine * np.sqrt(lengths)
    same = a[0] == b[0]
    if same:
        np.fill_diagonal(links, False)
    if not links.any():
        return a[:0], a[:0], a[:0]
    a_root, b_root, last = a.copy(), b.copy(), np.iinfo(np.int64).max
    while True:
        lower = np.minimum(a_root, np.where(links, b_root, last).min(axis=1))
        other = np.minimum(b_root, np.where(links, lower[:, None], last).min(axis=0))
        if (lower == a_root).all() and (other == b_root).all():
            break
        a_root, b_root = lower, other
    rows, columns = links.any(axis=1), links.any(axis=0) & (not same)
    return (np.append(a[rows], b[columns]), np.append((links @ b_copies)[rows], (a_copies @ links)[columns]),
            np.append(a_root[rows], b_root[columns]))


def _centres(classes: DataFrame) -> DataFrame:
    """``label, size, vectors, centre``: number and mean direction of the vectors of each large label."""
    large = materialize(classes.groupBy(SPACE).agg(F.count("*").alias("vectors")).where(
        F.col("vectors") >= LARGE_LABEL), "large-labels")
    sums = classes.join(large.select(SPACE), SPACE).select(*SPACE, "vector").mapInPandas(
        _sums, f"label {dict(classes.dtypes)['label']}, size int, at int, x double")
    means = sums.groupBy(*SPACE, "at").agg(F.sum("x").alias("x")).join(large, SPACE).withColumn(
        "x", F.col("x") / F.col("vectors"))
    return materialize(means.groupBy(*SPACE, "vectors").agg(F.transform(
        F.sort_array(F.collect_list(F.struct("at", "x"))), lambda part: part["x"]).alias("centre")), "centres")


def _cells(classes: DataFrame, cosine: float, filters: int) -> DataFrame:
    """``key, cell, directions`` of the vectors that share a direction with another one.

    Directions are hashed together with the label.  The cell is the one that most vectors share.
    """
    label = dict(classes.dtypes)["label"]
    filed = classes.select(*SPACE, "key", "vector").join(_centres(classes), SPACE, "left").fillna(0, ["vectors"])
    filed = materialize(filed.mapInPandas(
        _file(cosine, filters), f"label {label}, size int, key long, filters array<long>"), "directions")
    entries = filed.select(*SPACE, "key", F.explode("filters").alias("filter")).select(
        "key", F.xxhash64(*SPACE, "filter").alias("direction"))
    busy = materialize(entries.groupBy("direction").agg(F.count("*").alias("vectors")).where("vectors > 1"), "busy")
    return materialize(entries.join(busy, "direction").groupBy("key").agg(
        F.max(F.struct("vectors", "direction"))["direction"].alias("cell"),
        F.collect_list("direction").alias("directions")), "cells")


def _near_cells(cells: DataFrame) -> DataFrame:
    """``a, b``: cells to compare, those of several vectors with themselves as well."""
    shared = materialize(cells.select("cell", F.explode("directions").alias("direction")).distinct(), "cell-directions")
    near = shared.withColumnRenamed("cell", "a").join(shared.withColumnRenamed("cell", "b"), "direction").where(
        "a < b").groupBy("a", "b").agg(F.count("*").alias("shared")).where(F.col("shared") >= SHARED)
    full = cells.groupBy("cell").agg(F.count("*").alias("vectors")).where("vectors > 1")
    return materialize(near.select("a", "b").union(full.select("cell", "cell")), "cell-pairs")


def _links(classes: DataFrame, cosine: float, filters: int) -> DataFrame:
    """``key, linked, root``: links of each vector in each comparison, and a vector they lead to."""
    cells = _cells(classes, cosine, filters)
    near = _near_cells(cells)
    compared = near.select("a").union(near.select("b")).distinct().toDF("cell")
    sizes = materialize(cells.join(compared, "cell", "left_semi").groupBy("cell").agg(
        F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")), "cell-sizes")
    members = cells.select("cell", "key").join(sizes, "cell").withColumn(
        "block", F.pmod(F.xxhash64("key"), "blocks")).join(classes, "key")
    rows = F.sort_array(F.collect_list(F.struct("key", "copies", "vector")))
    blocks = materialize(members.groupBy(*SPACE, "cell", "block").agg(rows.alias("rows")).select(
        *SPACE, "cell", F.col("rows")[0]["key"].alias("id"), F.col("rows.key").alias("keys"),
        F.col("rows.copies").alias("copies"), F.flatten("rows.vector").alias("vectors")), "blocks")
    names = blocks.select(*SPACE, "cell", "id")
    pairs = near.join(names.toDF(*SPACE, "a", "one"), "a").join(
        names.toDF(*SPACE, "b", "two"), [*SPACE, "b"]).where("a < b or one <= two").select("one", "two")
    payload = blocks.select("id", "keys", "copies", "vectors")
    pairs = pairs.join(payload.toDF("one", "a", "a_copies", "a_vectors"), "one").join(
        payload.toDF("two", "b", "b_copies", "b_vectors"), "two").drop("one", "two")
    return materialize(pairs.mapInPandas(_compare(cosine), "key long, linked long, root long"), "vector-links")


def _scaled(vector: str) -> Column:
    """A vector divided by a power of two, so that squares stay in range and cosines as they are."""
    largest = F.array_max(F.transform(vector, F.abs))
    return F.transform(vector, lambda x: x / F.pow(F.lit(2.0), F.floor(F.log2(largest))))


def similar_vectors(embeddings: DataFrame, cosine: float = COSINE, filters: int = FILTERS) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for each row of ``vec_id, embedding, label``.

    Vectors link when their labels are equal and not null and their cosine in
    double precision is at least ``cosine``.  Equal vectors are compared once and
    counted as often as they occur.  Vectors that are null, empty, zero or hold
    null or non-finite components link with nothing, and neither do null ids.
    ``component_id`` is the smallest id that links reach.  Rows with the same id
    are other vectors to each other.
    """
    bound_batches(embeddings.sparkSession)
    vector = F.col("embedding").cast("array<double>")
    usable = (F.col("label").isNotNull() & F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()
              & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists("embedding", lambda x: x != 0))
    rows = embeddings.select("vec_id", "label", vector.alias("vector"),
                             F.coalesce(usable, F.lit(False)).alias("usable"))
    rows = rows.withColumn("key", F.when(F.col("usable"), F.xxhash64("label", "vector")))
    classes = materialize(rows.where("usable").groupBy("label", "key").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("vector").alias("vector")).withColumn(
        "size", F.size("vector")).withColumn("vector", _scaled("vector")), "vectors")
    links = _links(classes, cosine, filters)
    counts = links.groupBy("key").agg(F.sum("linked").alias("linked"))
    groups = classes.select("key", "id", "copies").join(
        connected_components(links.select("key", "root")).toDF("key", "component"), "key", "left").withColumn(
        "component", F.coalesce("component", "key"))
    smallest = groups.groupBy("component").agg(F.min("id").alias("component_id"))
    found = groups.join(smallest, "component").join(counts, "key", "left").select(
        "key", (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    out = rows.select("vec_id", "key").join(found, "key", "left")
    component = F.coalesce("component_id", "vec_id")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                      component.alias("component_id"), component.eqNullSafe(F.col("vec_id")).alias("kept"))
