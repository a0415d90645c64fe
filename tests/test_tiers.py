"""Tier and overlap jobs against their reference SQL, plus worked cases."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows
from tierframe.plans import tier_jobs as jobs

CASES = [
    (jobs.select_tier, jobs.SELECTED_TIER_SQL),
    (jobs.to_tier, jobs.TO_TIER_SQL),
    (jobs.to_utterances, jobs.TO_UTTERANCES_SQL),
    (jobs.filter_valid_intervals, jobs.VALIDITY_SQL),
    (jobs.tier_extent, jobs.TIER_EXTENT_SQL),
    (jobs.distinct_labels, jobs.DISTINCT_LABELS_SQL),
    (jobs.append_tier, jobs.APPENDED_TIER_SQL),
    (jobs.split_by_label, jobs.SPLIT_BY_LABEL_SQL),
    (jobs.concat_transcript, jobs.CONCAT_TRANSCRIPT_SQL),
    (jobs.drop_marks, jobs.DROPPED_MARKS_SQL),
    (jobs.find_overlaps, jobs.OVERLAPS_SQL),
    (jobs.nudge_overlapping, jobs.NUDGED_INTERVALS_SQL),
    (jobs.nudge_touching, jobs.NUDGED_WORDS_SQL),
    (jobs.normalize_tokens, jobs.NORMALIZED_TOKENS_SQL),
    (jobs.language_mix_by_recording, jobs.LANGUAGE_MIX_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf001, job, sql):
    assert assert_same_rows(job(spark, sf001), sql, sf001) > 0


def test_negative_tier_index(spark, sf001):
    last = jobs.select_tier(spark, sf001, -1)
    per_rec = {r.recording_id: r.tier_idx for r in last.select("recording_id", "tier_idx").distinct().collect()}
    ext = jobs.tier_extent(spark, sf001).groupBy("recording_id").agg({"tier_idx": "max"}).collect()
    assert per_rec == {r[0]: r[1] for r in ext}


def test_split_keeps_empty_label_tiers(spark):
    rows = spark.createDataFrame(
        [
            ("r", 0, "Utterances", 0, 0, 1, "hi"),
            ("r", 0, "Utterances", 1, 1, 2, ""),
            ("r", 0, "Utterances", 2, 2, 3, "sí"),
            ("r", 0, "Utterances", 3, 3, 4, "extra"),
            ("r", 1, "Language", 0, 0, 1, "English"),
            ("r", 1, "Language", 1, 1, 2, ""),
            ("r", 1, "Language", 2, 2, 3, "Spanish"),
            ("r", 1, "Language", 5, 5, 6, "Unknown"),
        ],
        "recording_id string, tier_idx int, tier string, seq long, start_us long, end_us long, text string",
    )
    from tierframe.operators import tiers as tr
    from pyspark.sql import functions as F

    first = rows.groupBy("recording_id").agg((F.max("tier_idx") + 1).alias("first_idx"))
    tiers, intervals = tr.split_by_label(rows.where("tier_idx = 0"), rows.where("tier_idx = 1"), first)
    assert sorted((r.tier_idx, r.tier) for r in tiers.collect()) == [
        (2, "English Utterances"), (3, "Spanish Utterances"), (4, "Unknown Utterances")]
    assert sorted((r.tier, r.text) for r in intervals.collect()) == [
        ("English Utterances", "hi"), ("Spanish Utterances", "sí")]
