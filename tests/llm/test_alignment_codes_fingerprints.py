"""Token alignment, vector codes and fingerprints against brute force, odd rows included.

All texts and vectors here are made up for the tests.
"""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from yearwise.llm import fingerprints, token_alignment, vector_codes

A, B = (os.path.join(os.environ.get("TOKENIZER_DIR", ""), name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
TEXTS = ["The quick brown fox", "  two  spaces\n\tand a tab ", None, "", " ", "naïve café 東京タワー 🙂🙂", "x" * 3000,
         "a▁b", "<s> and <|endoftext|> are plain", "The quick brown fox", "12345 + 67890 = ?", "\x00\x01", "word " * 500]


def _ends(ids, table):
    out, at = {}, 0
    for i, token in enumerate(ids):
        at += len(table[token])
        out[at] = i
    return out


def _expected_alignment(texts):
    a, b = token_alignment._byte_level(A), token_alignment._pieces(B)
    rows, counts = [], Counter()
    for text in texts:
        ids_a, ids_b = (a[0](text), b[0](text)) if text else ([], [])
        if any(b"".join(t[i] for i in ids) != f" {text}".encode() for ids, t in ((ids_a, a[1]), (ids_b, b[1]))):
            ids_a, ids_b = [], []
        one, two = _ends(ids_a, a[1]), _ends(ids_b, b[1])
        cuts, groups, i, j = sorted(one.keys() & two.keys()), [], 0, 0
        links = [(ids_a[one[c]], ids_b[two[c]]) for c in cuts]
        for c in cuts:
            groups.append("|".join([",".join(map(str, ids_a[i:one[c] + 1])), ",".join(map(str, ids_b[j:two[c] + 1]))]))
            i, j = one[c] + 1, two[c] + 1
        counts.update(links)
        rows.append((len(ids_a), len(ids_b), len(links), ";".join(groups), links))
    best = {}
    for (_, y), n in counts.items():
        best[y] = max(best.get(y, 0), n)
    return [(*row, sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links)) for *row, links in rows]


@pytest.mark.parametrize("frequent", [3, 1000])
def test_aligned_tokens_equal_brute_force(spark, frequent):
    docs = spark.createDataFrame([*enumerate(TEXTS), (None, TEXTS[0])], "doc_id long, text string").withColumn("n", F.lit("x"))
    aligned = token_alignment.link_strength(token_alignment.align_tokens(docs.repartition(3), A, B), frequent)
    got = aligned.select("n_a", "n_b", "n_links", "groups", "n_best", "count_sum").collect()
    want = _expected_alignment([*TEXTS, TEXTS[0]])
    assert sorted(map(tuple, got)) == sorted(want) and want[7][0] == 0 < want[8][0]
    assert token_alignment.link_strength(token_alignment.align_tokens(docs.limit(0), A, B)).count() == 0


def test_links_tell_shared_bytes(spark):
    docs = spark.createDataFrame([(7, None), (8, TEXTS[5]), (9, TEXTS[0])], "doc_id long, text string")
    got = {(r["doc_id"], r["at_a"], r["at_b"]): r for r in token_alignment.token_links(docs, A, B).collect()}
    a, b = token_alignment._byte_level(A), token_alignment._pieces(B)
    for doc, text in ((8, TEXTS[5]), (9, TEXTS[0])):
        one, two = (np.cumsum([0, *(len(t[i]) for i in encode(text))]) for encode, t in (a, b))
        for i in range(len(one) - 1):
            for j in range(len(two) - 1):
                shared = min(one[i + 1], two[j + 1]) - max(one[i], two[j])
                link = got.get((doc, i, j))
                assert (link["shared_bytes"] if link else 0) == max(0, shared)
                assert bool(link and link["same_end"]) == (one[i + 1] == two[j + 1])


def test_overlaps_do_not_depend_on_the_block():
    rng = np.random.default_rng(3)
    one, two = (np.append(np.flatnonzero(rng.random(999) < rate) + 1, 1000) for rate in (0.3, 0.2))
    whole = token_alignment.overlap_links(one, two)
    assert whole[:, 2].sum() == 1000
    assert all((token_alignment.overlap_links(one, two, block) == whole).all() for block in (1, 7, 100))


def test_sparse_products_equal_dense_ones():
    rng = np.random.default_rng(5)
    dense = [rng.integers(0, 3, shape) * (rng.random(shape) < 0.4) for shape in ((6, 9), (9, 5))]
    sparse = [token_alignment.SparseRows(np.append(0, np.cumsum((m > 0).sum(axis=1))), np.nonzero(m)[1], m[m > 0], m.shape[1])
              for m in dense]
    product = sparse[0].times(sparse[1])
    out = np.zeros((6, 5), int)
    out[product.rows(), product.columns] = product.values
    assert (out == dense[0] @ dense[1]).all()
    back = sparse[0].transposed()
    out = np.zeros((9, 6), int)
    out[back.rows(), back.columns] = back.values
    assert (out == dense[0].T).all()


def _plain_codes(vectors, parts, entries, rounds):
    data = [[[int(np.floor(256 * x)) for x in v[i:i + len(v) // parts]] for i in range(0, len(v), len(v) // parts)] for v in vectors]
    book = [[row[p] for row in data[:entries]] for p in range(parts)]

    def nearest(part, p):
        return min((sum((x - y) ** 2 for x, y in zip(part, e)), i) for i, e in enumerate(book[p]))

    for _ in range(rounds):
        found = [[nearest(row[p], p)[1] for p in range(parts)] for row in data]
        for p in range(parts):
            for e in range(len(book[p])):
                mine = [row[p] for row, f in zip(data, found) if f[p] == e]
                if mine:
                    book[p][e] = [sum(c) // len(mine) for c in zip(*mine)]
    found = [[nearest(row[p], p) for p in range(parts)] for row in data]
    return ["".join(f"{i:02x}" for _, i in row) for row in found], [sum(d for d, _ in row) for row in found], book


def test_codes_equal_a_plain_search(spark):
    rng = np.random.default_rng(2)
    vectors = [v.tolist() for v in np.vstack([rng.normal(size=(150, 8)), rng.integers(-2, 3, (150, 8)) / 256])]
    rows = [(i, v, i % 3 if i % 5 else None) for i, v in enumerate(vectors)]
    odd = [(900, None, 1), (901, [1.0] * 7 + [None], 1), (902, [float("nan")] * 8, 1), (903, [float("inf")] * 8, 2),
           (904, [1.0] * 5, 1), (905, [], None)]
    table = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>, label long")
    got = vector_codes.encode_vectors(table.repartition(4), parts=4, entries=8).orderBy("vec_id").collect()
    codes, errors, book = _plain_codes(vectors, 4, 8, 2)
    assert [r["code"] for r in got] == [*codes, None, None] and [r["error"] for r in got] == [*errors, None, None]
    by_label = Counter()
    for (_, _, label), error in zip(rows, errors):
        by_label[label] += error
    assert all(r["label_error"] == by_label[r["label"]] for r in got)
    assert got[0]["codebooks"] == ",".join(str(x) for part in book for entry in part for x in entry)
    assert vector_codes.encode_vectors(table.limit(0)).count() == 0
    assert vector_codes.encode_vectors(table.where("vec_id < 3"), parts=4).count() == 3


def test_extreme_components_keep_their_order():
    huge = vector_codes.scaled_parts(np.array([[1e300, -1e300, 0.0, 1e300], [0.5, 0.0, -0.001, 7.0]]), parts=1)
    found, distance = vector_codes.nearest_entries(huge, huge.transpose(1, 0, 2))
    assert found.ravel().tolist() == [0, 1] and not distance.any()


@pytest.fixture(scope="module")
def prints(spark):
    rng = random.Random(8)
    lines = [" ".join(str(rng.randrange(900)) for _ in range(60)) for _ in range(12)]
    texts = ["\n".join(lines[:8]), "\n".join(reversed(lines[:8])), "\n".join(lines[:7]), lines[7], "\n".join(lines[4:]),
             None, "", "\n", lines[0] + " ", "日本語" * 400, "日本語" * 300 + "別の文" * 100]
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, size string")
    return fingerprints.fingerprint_texts(rows, ["doc_id"])


def test_fingerprints_add_up(prints):
    own = {r["doc_id"]: r["fingerprint"] for r in prints.collect()}
    assert len(own) == 11 and own[0] == own[1] and own[5] == own[6] != own[7]
    assert len({tuple(f) for f in own.values()}) == 9
    both = prints.where("doc_id = 2").select(F.col("fingerprint").alias("a")).crossJoin(
        prints.where("doc_id = 3").select(F.col("fingerprint").alias("b")))
    whole = fingerprints.with_paragraphs(F.col("a"), F.col("b"))
    row = both.select(whole.alias("whole"), fingerprints.without_paragraphs(whole, F.col("b")).alias("rest")).first()
    assert row["whole"] == own[0] and row["rest"] == own[2]


def test_likeness_estimates_common_wording(prints):
    a = prints.select(F.col("doc_id").alias("i"), F.col("fingerprint").alias("a"))
    b = prints.select(F.col("doc_id").alias("j"), F.col("fingerprint").alias("b"))
    found = a.crossJoin(b).select("i", "j", fingerprints.likeness(F.col("a"), F.col("b")).alias("near"),
                                  F.length(fingerprints.as_text(F.col("a"))).alias("length")).collect()
    near = {(r["i"], r["j"]): r["near"] for r in found}
    assert near[0, 1] == near[5, 6] == near[3, 3] == 1.0 and near[0, 6] == 0.0
    assert near[0, 2] == pytest.approx(14 / 15, abs=0.1) and near[0, 4] == pytest.approx(0.5, abs=0.25)
    assert near[0, 9] < 0.3 < near[9, 10] and near[2, 3] < 0.3
    assert {r["length"] for r in found} == {8 * (1 + fingerprints.PARAGRAPH_LANES + fingerprints.PAIR_LANES)}
