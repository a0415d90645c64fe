"""The stages of the corpus pipeline, on built rows and on the small tables."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

import corpus_pipeline

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def test_stages_on_odd_rows(spark, sf001):
    item = spark.read.parquet(os.path.join(sf001, "benchmark.parquet")).where("item_id = 0").first().text
    texts = ["the first plain document of all", "the first plain document of all", None, "", "12 34", f"See: {item}", "more plain words are here"]
    rows = [(i, t, "en" if t else None, "s", None) for i, t in enumerate(texts)] + [(6, texts[6], "en", "s", None), (None, texts[6], None, None, None)]
    docs = spark.createDataFrame(rows, COLUMNS)
    kept = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, sf001).collect(), COLUMNS)
        kept.append(sorted(-1 if r.doc_id is None else r.doc_id for r in docs.collect()))
    assert kept == [[-1, 0, 1, 2, 3, 4, 5, 6, 6], [-1, 0, 1, 5, 6, 6], [0, 5, 6], [0, 6]]
    assert {r.doc_id for r in corpus_pipeline.mix_to_weights(spark, docs, sf001).collect()} == {0, 6}


def test_empty_documents_pass_all_stages(spark, sf001):
    docs = spark.createDataFrame([], COLUMNS)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, sf001)
        assert docs.count() == 0


def test_whole_run_keeps_clean_documents(spark, sf001):
    mix = corpus_pipeline.run(spark, sf001)
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    assert set(docs.columns) <= set(mix.columns)
    assert 0.5 * docs.count() < mix.select("doc_id").distinct().count() < docs.count()
    assert mix.groupBy("doc_id").count().agg(F.max("count")).first()[0] <= 3
    assert mix.where("taken < 1 or finish_time is null or finish_time > 1").count() == 0


def test_no_text_is_lost_without_languages_or_unique_ids(spark, sf001):
    """Made-up documents: two texts share an id, and each has a near copy elsewhere."""
    first = " ".join(f"harbour{i} boats come in" for i in range(60))
    second = " ".join(f"mountain{i} paths go up" for i in range(60))
    rows = [(7, first), (7, second), (8, first + " now"), (9, second + " now"), (None, second), (None, "quite another text")]
    docs = spark.createDataFrame([(i, t, None, "s", None) for i, t in rows], COLUMNS)
    known = corpus_pipeline.keep_known_languages(spark, docs, sf001)
    assert known.count() == len(rows)
    kept = corpus_pipeline.drop_near_duplicates(spark, known, sf001)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [(0, "quite another text"), (7, first), (7, second)]


def test_unknown_languages_go_and_clean_documents_stay(spark, sf001):
    """Held-out documents stay; long texts in a language that none is in go."""
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    foreign = "人人生而自由，在尊严和权利上一律平等。他们赋有理性和良心，并应以兄弟关系的精神相对待。" * 5
    new = docs.where("doc_id % 5 = 0").withColumn("lang", F.lit(None).cast("string"))
    mixed = " ".join(r.text[:400] for r in docs.where("lang in ('de', 'fr') and length(text) > 400").orderBy("lang", "doc_id").limit(400).collect()[::399])
    strange = spark.createDataFrame([(-1, foreign, None, "s", 0), (-2, foreign[:30], None, "s", 0), (-3, mixed, None, "s", 0)], docs.schema)
    kept = corpus_pipeline.keep_known_languages(spark, docs.where("doc_id % 5 != 0").unionByName(new).unionByName(strange), sf001)
    ids = {r.doc_id for r in kept.select("doc_id").collect()}
    assert -1 not in ids and {-2, -3} <= ids
    assert len(ids) - 2 >= docs.count() - 1
