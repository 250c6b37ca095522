"""The corpus pipeline on a few documents, each made up to meet one of its stages."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score string, copies string"


def _words(rng, n):
    return " ".join(f"{rng.choice('abcdefghij')}{rng.randrange(900)}" for _ in range(n))


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    rng, folder = random.Random(11), str(tmp_path_factory.mktemp("corpus"))
    texts = {i: _words(rng, 80) for i in range(200)}
    near = texts[1].split()
    near[40] = "changed"
    passage, item = _words(rng, 70), _words(rng, 60)
    texts |= {
        201: "you are an idiot and a pathetic loser " + _words(rng, 40), 202: " ".join(near), 203: texts[2],
        204: f"{_words(rng, 30)}\n{passage}", 205: f"{passage}\n{_words(rng, 90)}", 206: f"{_words(rng, 50)} {item}",
        207: None, 208: "", 209: _words(rng, 150_000)}
    # Labelled texts teach the toxicity model.
    texts |= {i: ("you stupid idiot " if i % 2 else "") + _words(rng, 30) for i in range(300, 400)}
    rows = [(i, t, "en" if i % 9 else None, f"s{i % 3}" if i % 7 else None, len(t or ""), "x", "y") for i, t in texts.items()]
    spark.createDataFrame(rows, DOCS).repartition(5).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, i % 2) for i in range(300, 400)], "doc_id long, quality int, toxic int").write.parquet(
        f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, texts


def test_every_stage_acts_on_what_the_others_kept(spark, root):
    folder, texts = root
    docs, left = spark.read.parquet(f"{folder}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.materialize(stage(spark, docs, folder), "pipeline-test")
        left.append({r["doc_id"]: r["text"] for r in docs.select("doc_id", "text").collect()})
        assert docs.columns[:5] == list(corpus_pipeline.COLUMNS)
    clean, lines, single, unseen, mixed = left
    assert 201 not in clean and {i for i in clean if i >= 300} == set(range(300, 400, 2)) and len(clean) == 200 + 8 + 50
    assert texts[204].split("\n")[1] in lines[204] and lines[205] == texts[205].split("\n")[1] and 203 not in lines
    assert lines.keys() - single.keys() == {202} and single.keys() - unseen.keys() == {206}
    assert unseen[207] is None and unseen[208] == "" and unseen[209] == texts[209]
    assert mixed.keys() <= unseen.keys() and docs.columns[5:] == ["copy"]


def test_stages_take_empty_tables(spark, root):
    docs = spark.read.parquet(f"{root[0]}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, root[0])
    assert docs.count() == 0


def test_lines_are_cut_once_for_each_document(spark, root, capsys):
    docs = spark.read.parquet(f"{root[0]}/documents.parquet")
    corpus_pipeline.drop_repeated_lines(spark, docs, root[0]).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
