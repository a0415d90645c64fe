"""Language model, nearest neighbours, toxicity and language identification."""

from __future__ import annotations

import math
import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tierframe.llm import language_id
from tierframe.llm.arrow_text import NOT_SPACE, words
from tierframe.llm.language_id import document_languages, fit_languages, identify_languages
from tierframe.llm.nearest_vectors import PROJECTIONS, Cell, chi_square_limit, nearest_vectors
from tierframe.llm.neural_lm import MODEL_WORDS, LogBilinearModel, count_words, read_vocabulary, score_texts, text_probabilities, train_model
from tierframe.llm.toxicity import document_toxicity, fit_toxicity, score_toxicity

LOWER = {c: c + 32 for c in range(65, 91)}


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER)) + ["\n"]


def test_probabilities_against_counts(spark, sf001):
    got = {r.doc_id: r for r in text_probabilities(spark, sf001).collect()}
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "text").collect()
    assert got.keys() == {d.doc_id for d in docs}
    counts = Counter(t for d in docs if not got[d.doc_id].held_out for t in tokens(d.text))
    total = counts.total()
    for d in docs:
        r, own = got[d.doc_id], tokens(d.text)
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(t in counts for t in own), total)
        assert r.base_score == pytest.approx(base)
    held_out = [r for r in got.values() if r.held_out]
    assert held_out and sum(r.score for r in held_out) > 0.97 * sum(r.base_score for r in held_out)


def test_model_probabilities_sum_to_one():
    bounds = np.array([0, 1, 8, 10])
    model = LogBilinearModel.start(np.arange(300.0), np.arange(1.0, 11), bounds)
    rng = np.random.default_rng(1)
    for part in (model.parameters, model.members):
        part += rng.normal(0, 0.3, part.shape).astype(np.float32)
    every = np.arange(300)
    for a, b in [(0, 0), (5, 250), (299, 1)]:
        assert np.exp(model.log_probability(np.full(300, a), np.full(300, b), every)).sum() == pytest.approx(1, abs=1e-3)
    model.with_normalisers()
    for kind, (start, stop) in enumerate(zip(bounds[:-1], bounds[1:])):
        inside = np.arange(start, stop)
        chances = np.exp(model.word_log_probability(np.full(len(inside), 7), np.full(len(inside), kind), inside))
        assert chances.sum() == pytest.approx(1, abs=1e-3)


def test_words_of_a_class_have_vectors(spark):
    """Made-up texts in which the word before decides between two words of one class."""
    pairs = ["red apple-ing", "blue stone-ing"]
    filler = " ".join(f"w{i}" for i in range(MODEL_WORDS))
    rows = [(i, f"{filler} " * 4 if i < 100 else f"{pairs[i % 2]} {pairs[i % 2]}") for i in range(400)]
    rows += [(1000, "red apple-ing"), (1001, "red stone-ing"), (1002, "red unseen-ing")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(2)
    vocabulary = read_vocabulary(count_words(docs.where("doc_id < 1000")))
    place, kind, _ = vocabulary.classify(words(pa.array(["apple-ing stone-ing unseen-ing w7"]), NOT_SPACE))
    member, rarer = vocabulary.members(place, kind)
    assert kind[0] == kind[1] == kind[2] >= MODEL_WORDS > kind[3]
    assert len(set(member[:3])) == 3 and member[3] == -1 and rarer.tolist() == [False, False, True, False]
    score = {r.doc_id: r.score for r in score_texts(docs, F.col("doc_id") < 1000).where("doc_id >= 1000").collect()}
    assert score[1000] > score[1001] > score[1002]


def test_small_partitions_train_together(spark):
    """Each training task sends on all parameters, so their number must not follow the partitions'."""
    sc = spark.sparkContext
    docs = spark.range(400).select(F.concat(F.lit("some words and "), F.col("id").cast("string")).alias("text")).repartition(40)
    vocabulary = read_vocabulary(count_words(docs))
    sc.setJobGroup("training", "language model")
    try:
        train_model(docs, vocabulary)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stages = {stage for job in tracker.getJobIdsForGroup("training") for stage in tracker.getJobInfo(job).stageIds}
    tasks = [info.numTasks for info in map(tracker.getStageInfo, stages) if info]
    assert tasks and max(tasks) <= sc.defaultParallelism


def test_odd_texts_have_probabilities(spark):
    rows = [(1, None), (2, ""), (3, "a b a b"), (3, "a b a b"), (4, "x " * 9000), (None, "a")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("score", F.lit("clash"))
    got = score_texts(docs, F.col("doc_id") != 1).collect()
    assert sorted((r.doc_id or 0, r.n_tokens) for r in got) == [(0, 2), (1, 1), (2, 1), (3, 5), (3, 5), (4, 9001)]
    assert all(r.score < 0 and math.isfinite(r.score) and math.isfinite(r.base_score) for r in got)
    assert score_texts(docs, F.lit(False)).count() == 6
    assert score_texts(docs.limit(0), F.lit(True)).count() == 0


def brute_force(rows, k):
    ids, matrix = np.array([i for i, _ in rows]), np.array([v for _, v in rows], np.float64)
    for i in np.flatnonzero(ids % 20 == 0):
        scores = np.einsum("d,nd->n", matrix[i], matrix)
        order = [j for j in np.lexsort((ids, -scores)) if j != i][:k]
        yield from ((int(ids[i]), rank, int(ids[j]), scores[j]) for rank, j in enumerate(order, 1))


def test_neighbours_recall(spark, sf001):
    table = spark.read.parquet(os.path.join(sf001, "embeddings.parquet"))
    rows = [(r.vec_id, r.embedding) for r in table.collect()]
    want = list(brute_force(rows, 20))
    for options in ({}, {"cell_rows": 100}):
        got = {(r.query_id, r.vec_id): r.score for r in nearest_vectors(table, F.col("vec_id") % 20 == 0, **options).collect()}
        assert len(got) == len(want)
        assert sum((q, v) in got for q, _, v, _ in want) >= 0.9 * len(want)
        assert all(got[q, v] == pytest.approx(s, abs=1e-12) for q, _, v, s in want if (q, v) in got)


def test_long_vectors_leave_other_neighbours_exact(spark):
    rng = np.random.default_rng(3)
    matrix = rng.normal(size=(2000, 12))
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    matrix[7] *= 1e12
    matrix[40] *= 1e12
    rows = [(i, v.tolist()) for i, v in enumerate(matrix)]
    want = {(q, v) for q, _, v, _ in brute_force(rows, 20)}
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    got = {(r.query_id, r.vec_id) for r in nearest_vectors(table, F.col("vec_id") % 20 == 0).collect()}
    assert len(got) == len(want) and len(got & want) >= 0.9 * len(want)


def test_neighbours_of_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [0.0, 0.0]), (2, None), (3, [1.0, nan]), (4, [inf, 1.0]), (5, [1.0, None]), (6, [2.0, 0.0])]
    rows += [(i, [1.0, 0.0]) for i in range(7, 300)] + [(8, [1.0, 0.0]), (400, [1.0, 0.0, 0.0]), (None, [9.0, 9.0])]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    got = sorted((r.query_id, r.rank, r.vec_id) for r in nearest_vectors(table, F.col("vec_id").isin(0, 1, 400), k=4).collect())
    assert got == [(0, 1, 6), (0, 2, 7), (0, 3, 8), (0, 4, 9)]
    assert nearest_vectors(table.limit(0), F.lit(True)).collect() == []


def test_few_rows_are_compared(spark, sf001):
    """Most true neighbours are found although many rows are never looked at."""
    table = spark.read.parquet(os.path.join(os.path.dirname(sf001), "sf0.1", "embeddings.parquet"))
    rows = [(r.vec_id, r.embedding) for r in table.collect()]
    names, matrix = np.array([i for i, _ in rows]), np.array([v for _, v in rows], np.float64)
    cell = Cell(names, matrix, float(np.einsum("ij,ij->i", matrix, matrix).max()))
    asks = names % 20 == 0
    found = cell.search(names[asks], matrix[asks], np.full(asks.sum(), -np.inf), 20, chi_square_limit(0.9, PROJECTIONS))
    got = {(int(q), int(v)) for q, (ids, _) in zip(names[asks], found) for v in ids}
    want = {(q, v) for q, _, v, _ in brute_force(rows, 20)}
    assert len(got & want) >= 0.9 * len(want)
    assert cell.verified < 0.7 * asks.sum() * len(rows)


def test_chi_square_limit():
    rng = np.random.default_rng(0)
    drawn = (rng.normal(size=(100_000, 8)) ** 2).sum(axis=1)
    assert (drawn < chi_square_limit(0.97, 8)).mean() == pytest.approx(0.97, abs=0.003)


def test_toxicity_on_held_out_documents(spark, sf001):
    data = os.path.join(os.path.dirname(sf001), "sf0.1")
    labels = spark.read.parquet(os.path.join(data, "labels.parquet")).select("doc_id", "toxic")
    rows = document_toxicity(spark, data).join(labels, "doc_id").where("held_out").collect()
    toxic = [r for r in rows if r.toxic]
    assert sum(r.predicted for r in toxic) > 0.85 * len(toxic)
    assert sum(r.predicted for r in rows if not r.toxic) < 0.01 * len(rows)
    assert all(r.toxic_sentences for r in rows if r.score > 0.9)


def test_toxic_sentences_and_odd_texts(spark):
    # Made up: "blip" stands for an insult.
    clean = [(i, f"we walk home. then you eat{' more' * (i % 5)}! rest", 0) for i in range(60)]
    toxic = [(100 + i, f"we walk home. you blip{' more' * (i % 5)}! rest", 1) for i in range(30)]
    rows = spark.createDataFrame([*clean, *toxic, (200, None, 1), (201, "", None)], "doc_id bigint, text string, toxic int")
    model = fit_toxicity(rows, "doc_id", "text", "toxic")
    texts = [(1, "All good. Blip again? fine."), (2, None), (3, ""), (4, "..."), (5, "we eat. " * 5000), (5, "we eat. " * 5000)]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string").withColumn("score", F.lit("clash"))
    got = {r.doc_id: r for r in score_toxicity(docs, model).collect()}
    assert got[1].score > 0.5 and got[1].toxic_sentences == ["Blip again?"]
    assert all(got[i].score < 0.5 and not got[i].toxic_sentences for i in (2, 3, 4, 5))
    untrained = fit_toxicity(rows.limit(0), "doc_id", "text", "toxic")
    assert score_toxicity(docs, untrained).where("score between 0 and 1").count() == len(texts)


def test_languages_on_held_out_documents(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "lang")
    rows = document_languages(spark, sf001).join(docs, "doc_id").where("held_out and lang is not null").collect()
    assert rows and sum(r.lang_pred == r.lang for r in rows) > 0.97 * len(rows)


def test_many_languages_are_learned_from_fewer_texts(spark, monkeypatch):
    """Made-up languages, each with words of its own: the sample doesn't grow with them."""
    rows = [(100 * n + i, f"ka{chr(97 + n // 10)}{chr(97 + n % 10)} mo{chr(97 + n % 10)}{chr(97 + n // 10)} " * (i % 3 + 2), f"x{n}") for n in range(100) for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    monkeypatch.setattr(language_id, "ALL_DOCUMENTS", 500)
    seen, fit = [], language_id.LanguageModel.__init__
    monkeypatch.setattr(language_id.LanguageModel, "__init__", lambda model, texts, names: seen.append(texts) or fit(model, texts, names))
    model = fit_languages(docs, "doc_id", "text", "lang")
    assert len(model.languages) == 100 and len(seen[0]) <= 500
    found = identify_languages(docs.where("doc_id % 100 = 29"), model, keep=["lang"]).collect()
    assert sum(r.lang_pred == r.lang for r in found) >= 95


def test_odd_texts_have_languages(spark):
    learned = [(1, "the house and the dog", "en"), (2, "das Haus und der Hund", "de"), (3, "la maison et le chien", "fr"), (4, "x", None), (5, None, "es")]
    model = fit_languages(spark.createDataFrame(learned, "doc_id bigint, text string, lang string"), "doc_id", "text", "lang")
    texts = [(1, "the dog"), (2, None), (3, "123 !?"), (4, ""), (5, "“…”"), (6, "das und der " * 9000), (7, "漢字"), (7, "漢字")]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string").withColumn("lang_pred", F.lit(1))
    got = {r.doc_id: r for r in identify_languages(docs, model).collect()}
    assert (got[1].lang_pred, got[6].lang_pred) == ("en", "de")
    assert all(got[i].lang_pred == "und" and got[i].score == 0 for i in (2, 3, 4, 5))
    assert got[7].lang_pred in ("en", "de", "fr")
    untrained = fit_languages(docs.limit(0).withColumn("lang", F.lit("en")), "doc_id", "text", "lang")
    assert {r.lang_pred for r in identify_languages(docs, untrained).collect()} == {"und"}
