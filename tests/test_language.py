"""Language tagging: the marker rule exactly, the model by held-out accuracy."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.compare import duckdb_rows
from tierframe.operators import language as lg
from tierframe.plans import language_jobs as jobs


def test_held_out_accuracy(spark, sf001):
    scored = jobs.language_model(spark, sf001)
    stats = scored.agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("correct").cast("int")).alias("ok")).collect()[0]
    assert stats.n > 100
    assert stats.ok / stats.n >= 0.85


def test_tag_language_rule_and_accuracy(spark, sf001):
    tagged = {(r.recording_id, r.seq): (r.label, r.by_marker) for r in jobs.tag_language(spark, sf001).collect()}
    _, rows = duckdb_rows(
        """SELECT DISTINCT t.recording_id, t.seq, t.text, l.text FROM tier_intervals t
           LEFT JOIN (SELECT DISTINCT recording_id, seq, text FROM tier_intervals WHERE tier_idx = 1) l
             USING (recording_id, seq) WHERE t.tier_idx = 0""",
        sf001,
    )
    judged = agree = 0
    for rec, seq, text, gold in rows:
        label, by_marker = tagged[(rec, seq)]
        if text is None or text.lower() == "":
            assert label is None
        elif any(c in text.lower() for c in "¡¿áéíóúñü"):
            assert (label, by_marker) == ("Spanish", True)
        else:
            assert by_marker is False and label in ("English", "Spanish", "Unknown")
            if gold in ("English", "Spanish"):
                judged += 1
                agree += label == gold
    assert judged > 100 and agree / judged >= 0.85


def test_marker_examples(spark):
    rows = spark.createDataFrame([(0, "¿Qué?"), (1, "the café"), (2, "hello"), (3, ""), (4, None), (5, "123")],
                                 "seq long, text string")
    got = {r.seq: r.label for r in lg.tag_language(rows, None, ["seq"]).collect()}
    assert got == {0: "Spanish", 1: "Spanish", 2: "Unknown", 3: None, 4: None, 5: "Unknown"}


def test_ngrams_skip_short_words(spark):
    row = spark.range(1).select(lg.letter_ngrams(F.lit("Ab, c!")).alias("g")).collect()[0]
    assert sorted(row.g) == sorted(["a", "b", "ab", "c"])
