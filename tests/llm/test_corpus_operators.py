"""Corpus operators against brute force, round trips and held-out labels, odd rows included.

All texts, pages and vectors here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import io
import os
import random
import time
import tracemalloc
from collections import Counter

import numpy as np
import pandas as pd
import pytest
import zstandard
from pyspark.sql import functions as F

from yearwise.llm import (
    decontamination,
    embedding_dedup,
    line_dedup,
    mixing,
    quality,
    repeated_bytes,
    shingle_join,
    token_counts,
    toxicity,
    web_archive,
)

DOCS = "doc_id long, text string, lang string, source string, n_chars long, n_links string, size string"


def _words(rng, n):
    return " ".join(rng.choice("abcdefghij") + str(rng.randrange(400)) for _ in range(n))


def _docs(spark, texts):
    """Rows with a source, columns whose names clash with results, a repeated row and null ids."""
    rows = [(i, t, "en", f"s{i % 3}" if i % 7 else None, None, "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], (None, texts[0], None, None, None, None, None)], DOCS)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    base, passage = _words(rng, 120), _words(rng, 60)
    near = base.split()
    near[50] = "changed"
    return [base, " ".join(near), base, _words(rng, 90) + "\n" + passage, passage + "\n" + _words(rng, 30),
            None, "", " ", "one", "x" * 700, _words(rng, 3000), "é" * 150 + _words(rng, 40), "one"]


def _shingle_set(text):
    words = (text or "").split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_a_large_group_of_near_copies_equals_brute_force(spark):
    rng = random.Random(12)
    base, texts = _words(rng, 200).split(), []
    for i in range(1300):
        copy = list(base)
        for _ in range(i % 4):
            copy[rng.randrange(200)] = f"new{rng.randrange(99)}"
        texts.append(" ".join(copy))
    texts += [_words(rng, 30) for _ in range(40)] + ["", None]
    sets = [_shingle_set(t) for t in texts]
    number = {s: i for i, s in enumerate(set().union(*sets))}
    has = np.zeros((len(sets), len(number)), np.float32)
    for i, found in enumerate(sets):
        has[i, [number[s] for s in found]] = 1
    common, sizes = has @ has.T, has.sum(axis=1)
    near = (common > 0) & (common * 1.8 >= 0.8 * (sizes + sizes[:, None]) - 1e-3)
    np.fill_diagonal(near, False)
    links, root = near.sum(axis=1).tolist(), np.arange(len(sets))
    for _ in range(20):
        root = np.minimum(root, np.where(near, root, len(sets)).min(axis=1))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(6)
    got = sorted(map(tuple, shingle_join.near_duplicates(docs).select("doc_id", "class_id", "n_links").collect()))
    assert got == list(zip(range(len(texts)), root.tolist(), links, strict=True)) and max(links) > 1000


def test_near_duplicates_and_odd_texts(spark, texts):
    docs = _docs(spark, texts)
    got = {r["doc_id"]: r for r in shingle_join.near_duplicates(docs).collect()}
    assert len(got) == len(texts) + 1
    assert got[0]["class_id"] == got[1]["class_id"] == got[2]["class_id"] == 0
    assert got[0]["n_links"] == 4 and not got[1]["kept"] and got[0]["kept"] and not got[None]["kept"]
    assert got[12]["class_id"] == 8 and got[5]["n_links"] == got[6]["n_links"] == 0
    assert all(got[i]["kept"] and got[i]["class_id"] == i for i in (3, 4, 5, 6, 7, 8, 9, 10, 11))
    assert shingle_join.near_duplicates(docs.limit(0)).count() == 0


def test_removed_bytes_equal_brute_force(spark, texts):
    docs = _docs(spark, texts)
    data = [(r["doc_id"], (r["text"] or "").encode()) for r in docs.collect()]
    seen = Counter(b[i:i + 200] for _, b in data for i in range(len(b) - 199))
    want = []
    for doc, b in data:
        gone = bytearray(len(b))
        for i in range(len(b) - 199):
            if seen[b[i:i + 200]] > 1:
                gone[i:i + 200] = b"\1" * 200
        kept = bytes(x for x, g in zip(b, gone) if not g)
        want.append((doc, len(b), sum(gone), len([r for r in bytes(gone).split(b"\0") if r]),
                     hashlib.sha256(kept).hexdigest()))
    got = repeated_bytes.remove_repeats(docs).collect()
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert repeated_bytes.remove_repeats(docs.limit(0)).count() == 0


def test_benchmark_items_are_found_with_small_changes(spark, texts):
    rng = random.Random(9)
    items = [_words(rng, 25), _words(rng, 40), None, "", "word"]
    changed = items[1].split()
    changed[20] = "other"
    docs = _docs(spark, [*texts, texts[3] + " " + items[0], " ".join(changed) + " " + texts[10]])
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontamination.benchmark_matches(docs, benchmark, block_items=2)
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(13, 0), (14, 1)}
    clean = decontamination.without_benchmark(docs, benchmark)
    assert clean.columns == docs.columns and clean.count() == docs.count() - 2
    assert decontamination.benchmark_matches(docs, benchmark.limit(0)).count() == 0


def test_edited_benchmark_items_are_all_found(spark):
    rng = random.Random(5)
    items, texts = [], []
    for size, changes in [(30, 2), (50, 3), (100, 7)] * 80:
        items.append(_words(rng, size))
        words = items[-1].split()
        for at in rng.sample(range(1, size - 1, 2), changes):
            words[at] = "other"
        texts.append(" ".join([_words(rng, 40), *words, _words(rng, 40)]))
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontamination.benchmark_matches(_docs(spark, texts), benchmark).where("doc_id = item_id").collect()
    assert {r["doc_id"] for r in found} == set(range(len(items)))
    assert all(0.8 <= r["similarity"] < 0.86 and r["first_word"] == 40 for r in found)


def test_benchmark_matches_equal_a_search_of_all_windows(spark):
    rng = random.Random(21)
    items = [" ".join(rng.choice("abcdefgh") for _ in range(rng.randrange(2, 14))) for _ in range(25)]
    texts = []
    for i in range(60):
        words = [rng.choice("abcdefgh") for _ in range(rng.randrange(0, 30))]
        found = items[i % 25].split()
        for _ in range(i % 3):
            found[rng.randrange(len(found))] = "x"
        texts.append(" ".join([*words[:9], *found, *words[9:]]))

    def weights(words):
        return Counter([*words, *zip(words, words[1:])])

    want = {}
    for doc, text in enumerate(texts):
        words = text.split()
        for item, other in enumerate(map(str.split, items)):
            width, b = min(len(other), len(words)), weights(other)
            for start in range(len(words) - width + 1):
                a = weights(words[start:start + width])
                value = (a & b).total() / (a | b).total()
                if width > 1 and value >= 0.8 - 1e-12 and value > want.get((doc, item), 0):
                    want[doc, item] = value
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontamination.benchmark_matches(docs, benchmark).collect()
    assert {(r["doc_id"], r["item_id"]): round(r["similarity"], 9) for r in found} == {k: round(v, 9) for k, v in want.items()}


def test_a_text_shorter_than_its_item_is_found(spark):
    words = _words(random.Random(6), 50).split()
    benchmark = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    docs = _docs(spark, ["none", " ".join(words[:20] + words[21:]), " ".join(words[1:]), " ".join(words[:35])])
    found = decontamination.benchmark_matches(docs, benchmark).collect()
    assert {r["doc_id"]: r["first_word"] for r in found} == {1: 0, 2: 0}


def test_matches_do_not_hold_the_benchmark(spark, texts):
    benchmark = spark.createDataFrame([(i, texts[i]) for i in (0, 3, 4)], "item_id long, text string")
    found = decontamination.benchmark_matches(_docs(spark, texts), benchmark, block_items=1)
    assert "MapInPandas" not in found._jdf.queryExecution().toString()
    assert {r["item_id"] for r in found.collect()} == {0, 3, 4}


def test_later_line_runs_are_cut(spark, texts):
    docs = _docs(spark, texts)
    got = {r["doc_id"]: r for r in line_dedup.drop_repeated_lines(docs).collect()}
    passage = texts[4].split("\n")[0]
    assert passage in got[3]["text"] and passage not in got[4]["text"] and got[4]["n_removed"] == 1
    assert got[0]["text"] == texts[0] and got[2]["text"] == "" and got[5]["text"] is None
    assert got[4]["text"] == texts[4].split("\n")[1] and got[12]["text"] == "one"
    assert line_dedup.drop_repeated_lines(docs.limit(0)).count() == 0


def test_many_blank_lines_take_no_time(spark):
    text = "\n".join([_words(random.Random(3), 30), *[""] * 100_000, _words(random.Random(4), 30)])
    docs = spark.createDataFrame([(1, text), (2, text), (3, "a\n" + text + "\nb")], "doc_id long, text string")
    started = time.monotonic()
    got = {r["doc_id"]: r for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert time.monotonic() - started < 20
    assert got[1]["text"] == text and got[2]["text"] == "" and got[3]["text"] == "a\nb" and got[3]["n_removed"] == 100_002


def test_a_run_of_short_lines_counts_as_one_passage(spark):
    rng = random.Random(2)
    lines = [_words(rng, 12) for _ in range(6)]
    docs = _docs(spark, ["\n".join(["first", *lines, "end"]), "\n".join(["other", *lines, "tail"]), "\n".join(lines[:3])])
    got = {r["doc_id"]: r["text"] for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert got[1] == "other\ntail" and got[2] == "\n".join(lines[:3])


def test_repeats_are_cut_to_their_last_line(spark):
    rng = random.Random(4)
    pool = [_words(rng, n) for n in (60, 10, 3, 30, 25, 49, 1, 50)] + [""]
    texts = ["\n".join([pool[0], pool[1]]), "\n".join([pool[0], pool[1], "tail"])]
    texts += ["\n".join(rng.choices(pool, k=rng.randint(1, 9))) for _ in range(60)]
    lines = [text.split("\n") for text in texts]
    sizes = [[len(line.split()) for line in doc] for doc in lines]
    seen, want = set(), []
    for doc, size in zip(lines, sizes, strict=True):
        gone = set()
        for first in range(len(doc)):  # every run of 50 words or more, of any length
            runs = [end for end in range(first + 1, len(doc) + 1) if sum(size[first:end]) >= 50]
            for end in runs:
                if tuple(doc[first:end]) in seen:
                    gone.update(range(first, end))
            seen.update(tuple(doc[first:end]) for end in runs)
        want.append("\n".join(line for i, line in enumerate(doc) if i not in gone))
    got = {r["doc_id"]: r["text"] for r in line_dedup.drop_repeated_lines(_docs(spark, texts)).collect()}
    assert got[1] == "tail" and [got[i] for i in range(len(texts))] == want


def test_the_mix_meets_its_targets(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").withColumn(
        "source", F.when(F.col("doc_id") % 3 == 0, "hot").when(F.col("doc_id") % 3 == 1, "b"))
    got = mixing.mix_sources(docs).toPandas()
    assert got.copies.max() <= 2 and (got.taken <= 2 * got["size"]).all()
    groups = got.groupby(got.source.fillna("~")).agg({"size": "sum", "source_size": "first", "target": "first", "taken": "sum"})
    assert (groups["size"] == groups.source_size).all()
    # b, hot and null weigh 5, 2 and 1: b stops at twice its size and the others share the rest.
    total, b = groups.source_size.sum(), groups.source_size["b"]
    rest = 1.5 * total - min(2 * b, 1.5 * total * 5 / 8)
    hot = min(2 * groups.source_size["hot"], rest * 2 / 3)
    assert groups.target.tolist() == pytest.approx([1.5 * total - rest, hot, rest - hot])
    assert (abs(groups.taken - groups.target) <= 0.1 * groups.target).all()
    again = mixing.mix_sources(docs.repartition(5)).toPandas()
    assert dict(zip(got.doc_id, got.taken)) == dict(zip(again.doc_id, again.taken))


def test_a_source_with_one_huge_document_comes_near_its_target(spark):
    rng = random.Random(7)
    texts = [("big", _words(rng, 3000)), *[("big", _words(rng, rng.randrange(20, 400))) for _ in range(40)],
             *[("other", _words(rng, 100)) for _ in range(300)]]
    docs = spark.createDataFrame([(i, t, s) for i, (s, t) in enumerate(texts)], "doc_id long, text string, source string")
    got = mixing.mix_sources(docs).toPandas().groupby("source").agg({"target": "first", "taken": "sum"})
    assert (abs(got.taken - got.target) < 0.1 * got.target).all()


def test_mixing_takes_odd_rows(spark, texts):
    docs = _docs(spark, texts)
    assert mixing.mix_sources(docs).count() == docs.count() and mixing.mix_sources(docs.limit(0)).count() == 0


def test_token_counts_equal_the_tokenizer(spark, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    own = Tokenizer.from_file(path)
    odd = ["<|endoftext|> a  b\n\n c's", "日本語 🙂 don't  \t x", " a" * 500 + "  " + "ab" * 300]
    docs = _docs(spark, [*texts, *odd])
    for chunk in (64, 1 << 16):
        got = token_counts.token_counts(docs, path, chunk=chunk).collect()
        want = [(r["doc_id"], len(own.encode(r["text"] or "", add_special_tokens=False).ids)) for r in docs.collect()]
        assert sorted(((r["doc_id"], r["n_tokens"]) for r in got), key=str) == sorted(want, key=str)


def test_long_texts_without_spaces_are_counted_in_linear_time():
    encoding = token_counts.load_encoding(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for text in ("東京は日本の首都です。人口は約千四百万人。" * 50_000, "don't!!'s 12ab\x1c \n\n" * 30_000, "ab1" * 200_000):
        started = time.monotonic()
        count = token_counts.count_tokens(encoding, text)
        assert time.monotonic() - started < 10 and count == len(encoding.encode_ordinary(text))


def test_similar_vectors_against_all_pairs(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(40, 64))
    vectors = np.vstack([c + 0.2 * rng.normal(size=(5, 64)) for c in centres])
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(vectors)]
    odd = [(900, None, 1), (901, [0.0] * 64, 1), (902, [float("nan")] * 64, 1), (903, vectors[0].tolist(), None),
           (904, vectors[0].tolist(), 0), (None, vectors[0].tolist(), 0), (905, [None] * 64, 0), (906, [], 0)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    got = {r["vec_id"]: r for r in embedding_dedup.similar_vectors(df).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    near = (unit @ unit.T >= 0.93) & (np.arange(200)[:, None] % 2 == np.arange(200) % 2)
    want = near.sum(axis=1) - 1 + near[:, 0] * 1  # vector 904 repeats vector 0
    links = np.array([got[i]["n_links"] for i in range(200)])
    assert (links <= want).all() and links.sum() >= 0.9 * want.sum() > 0
    assert got[904]["component_id"] == 0 and not got[904]["kept"]
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in (900, 901, 902, 903, 905, 906))
    assert embedding_dedup.similar_vectors(df.limit(0)).count() == 0


def test_uneven_vectors_keep_their_links(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(1000, 64)) * np.repeat([3, 1], 32)  # most of the length in one half
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    aside = rng.normal(size=vectors.shape)
    aside -= (aside * vectors).sum(axis=1)[:, None] * vectors
    aside /= np.linalg.norm(aside, axis=1)[:, None]
    copies = 0.935 * vectors + np.sqrt(1 - 0.935**2) * aside
    rows = [(i, v.tolist(), i % 1000) for i, v in enumerate(np.vstack([vectors, copies]))]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = embedding_dedup.similar_vectors(df)
    assert got.where("n_links = 1 and component_id = vec_id % 1000").count() == 2000


def test_vectors_with_a_common_direction_and_dense_groups_keep_their_links(spark):
    rng = np.random.default_rng(5)
    common, apart = np.eye(64)[0], rng.normal(size=(1200, 64))
    apart /= np.linalg.norm(apart, axis=1)[:, None]
    alike = np.sqrt(0.75) * common + 0.5 * apart  # cosines of about 0.75
    alike = np.vstack([alike, alike[:200] + 0.025 * rng.normal(size=(200, 64))])
    dense = common + 0.034 * rng.normal(size=(600, 64))  # cosines around 0.93
    vectors, label = np.vstack([alike, dense * 1e200]), np.repeat([0, 1], [1400, 600])
    df = spark.createDataFrame([(i, v.tolist(), int(one)) for i, (v, one) in enumerate(zip(vectors, label, strict=True))],
                               "vec_id long, embedding array<double>, label int")
    got = embedding_dedup.similar_vectors(df).toPandas().sort_values("vec_id")
    want = []
    for part in (alike, dense):
        unit = part / np.linalg.norm(part, axis=1)[:, None]
        want.append((unit @ unit.T >= 0.93).sum(axis=1) - 1)
    links, want = got["n_links"].to_numpy(), np.concatenate(want)
    assert (links <= want).all() and links[:1400].sum() >= 0.98 * want[:1400].sum() > 300
    assert links[1400:].sum() >= 0.999 * want[1400:].sum() > 100_000


def test_few_unrelated_vectors_are_compared_in_a_large_label(spark):
    vectors = np.random.default_rng(7).normal(size=(6000, 64))
    df = spark.createDataFrame([(i, i, 1, v.tolist(), 1, 64) for i, v in enumerate(vectors)],
                               "key long, id long, copies long, vector array<double>, label int, size int")
    cells = embedding_dedup._cells(df, 0.93, embedding_dedup.FILTERS)
    assert embedding_dedup._near_cells(cells).count() < 6000


def test_block_links_follow_chains():
    # Each vector is near the next one only, and blocks hold every other one.
    angles = np.arange(8) * 0.3
    vectors, keys = np.column_stack([np.cos(angles), np.sin(angles)]), np.arange(10, 18)
    one, two = ((keys[i::2], np.array([1, 1, 5, 1]), vectors[i::2].ravel()) for i in (0, 1))
    found, linked, roots = embedding_dedup.block_links(*one, *two, 0.93)
    assert dict(zip(found.tolist(), linked.tolist(), strict=True)) == {
        10: 1, 12: 2, 14: 6, 16: 6, 11: 2, 13: 6, 15: 6, 17: 1}
    assert set(roots.tolist()) == {10} and not len(embedding_dedup.block_links(*one, *one, 0.93)[0])


def test_classifiers_on_held_out_labels(spark, sf001, texts):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    for model, score, label, least in (
            (toxicity.fit_toxicity(docs, labels), toxicity.score_toxicity, "toxic", 0.9),
            (quality.fit_quality(docs, labels), quality.score_quality, "quality", 0.9)):
        got = score(docs, model).join(labels, "doc_id").where("held_out").toPandas()
        assert (got.predicted == got[label]).mean() >= least
        odd = score(_docs(spark, texts), model).toPandas()
        assert len(odd) == len(texts) + 2 and odd.score.between(0, 1).all()


def test_toxicity_without_labels_in_some_or_all_tasks(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    few = labels.where("doc_id < 60")
    model = toxicity.fit_toxicity(docs.repartition(64), few)
    lexicon = toxicity.fit_toxicity(docs, labels.limit(0))
    assert model.weights and set(lexicon.weights) == {f"={w}" for w in toxicity.INSULTS}
    assert toxicity.score_toxicity(docs.limit(5), lexicon).where("score between 0 and 1").count() == 5


def test_toxicity_fit_holds_few_cues_at_a_time():
    rng = random.Random(8)
    texts = [" ".join(f"{rng.randrange(1 << 40):x}" for _ in range(300)) for _ in range(400)]
    batch = pd.DataFrame({"text": texts, "target": [i % 2 for i in range(400)]})
    cues = [toxicity.text_cues(t) for t in texts]
    names = sorted(cues[0])[:50]
    places = [[i for i, name in enumerate(names) if name in found] for found in cues]
    expected = [Counter(c for found in cues[i::2] for c in found) for i in (0, 1)]
    del cues
    tracemalloc.start()
    try:
        found = [p for part in toxicity._look_up(names)(iter([batch])) for p in part["found"]]
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    sizes, counted = [], [Counter(), Counter()]
    for part in toxicity._count_cues(iter([batch])):
        sizes.append(len(part))
        for total, column in zip(counted, ("clean", "toxic"), strict=True):
            total.update(dict(zip(part["cue"], part[column].tolist(), strict=True)))
    assert found == places and peak < 2_000_000
    assert [+c for c in counted] == expected and max(sizes) < 2 * toxicity.HELD_CUES


def test_held_out_ranking_of_toxic_and_good_texts(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    # Few toxic texts of each language are labelled here.
    for fit, score, label, least, caught in (
            (toxicity.fit_toxicity, toxicity.score_toxicity, "toxic", 0.8, 0.65),
            (quality.fit_quality, quality.score_quality, "quality", 0.9, 0.8)):
        got = score(docs.repartition(16), fit(docs.repartition(16), labels)).join(labels, "doc_id").where("held_out").toPandas()
        ranks, marked = got.score.rank(), got[label] == 1
        n, m = marked.sum(), (~marked).sum()
        area = (ranks[marked].sum() - n * (n + 1) / 2) / (n * m)
        assert area > least and got.predicted[marked].mean() > caught and got.predicted[~marked].mean() < 0.2


def test_archives_round_trip(spark, tmp_path):
    big = 2**60 + 1
    rows = [(1, "http://a/\nb", "<p>é\u008f</p>"), (2, None, "same"), (7, "u", "same"), (big, "v", "same"), (3, "w", None),
            (4, "w", ""), (None, "w", "same"), (None, "n", "alone"), (5, "x", "y" * 300_000), (5, "x", "y" * 300_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    path = str(tmp_path / "archives")
    web_archive.write_archives(pages.coalesce(1), path, frame_bytes=1000)
    got = web_archive.read_archives(spark, path).collect()
    by_id = {r["page_id"]: r for r in got}
    assert len(got) == len(rows)
    assert (by_id[2]["record_type"], by_id[2]["refers_to"]) == ("revisit", big) and by_id[3]["refers_to"] == 4
    assert by_id[big]["record_type"] == "response" and by_id[big]["payload"] == b"same"
    assert by_id[1]["payload"].decode() == rows[0][2] and by_id[2]["payload_bytes"] == 4
    assert by_id[4]["payload_digest"] == web_archive.payload_digest(b"")
    for file in (tmp_path / "archives").glob("part-*"):
        data = file.read_bytes()
        archive = web_archive.Archive(data)
        plain = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(data), read_across_frames=True).read()
        records = list(web_archive.parse_records(plain))
        for fields, block in records:
            page = fields["WARC-Record-ID"].rpartition(":")[2].rstrip(">")
            if page:
                assert archive.record(int(page)) == (fields, block)


def test_large_tasks_write_several_archives(spark, tmp_path):
    pages = spark.range(50).selectExpr("id as page_id", "'u' as url", "repeat(cast(id as string), 400) as html").coalesce(1)
    path = str(tmp_path / "archives")
    web_archive.write_archives(pages.repartition(1), path, frame_bytes=2000, frames=4)
    files = list((tmp_path / "archives").glob("part-*"))
    assert len(files) > 5 and sum(len(list(web_archive.Archive(f.read_bytes()))) for f in files) == 50
    got = web_archive.read_archives(spark, path)
    assert got.count() == 50 and got.where("cast(payload as string) = repeat(cast(page_id as string), 400)").count() == 50
