"""Statistics, vocabulary, speaker and coverage jobs."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows, duckdb_rows
from tierframe.plans import corpus_stats_jobs as jobs

CASES = [
    (jobs.oov_rate_by_recording, jobs.OOV_RATE_SQL),
    (jobs.speech_rate, jobs.SPEECH_RATE_SQL),
    (jobs.top_words_by_language, jobs.TOP_WORDS_SQL),
    (jobs.word_confidence_summary, jobs.WORD_CONFIDENCE_SQL),
    (jobs.filter_vocabulary, jobs.FILTERED_VOCABULARY_SQL),
    (jobs.vocabulary_token_counts, jobs.VOCABULARY_COUNTS_SQL),
    (jobs.validate_corpus, jobs.VALIDATION_SQL),
    (jobs.assign_speakers, jobs.ASSIGNED_SPEAKERS_SQL),
    (jobs.speaker_talk_time, jobs.TALK_TIME_SQL),
    (jobs.recording_coverage, jobs.COVERAGE_SQL),
    (jobs.overlapping_speech_time, jobs.OVERLAPPING_SPEECH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf001, job, sql):
    assert assert_same_rows(job(spark, sf001), sql, sf001) > 0


def test_approx_distinct_within_five_percent(spark, sf001):
    got = {(r.recording_id, r.source): (r.n_types, r.n_words) for r in jobs.approx_distinct_word_types(spark, sf001).collect()}
    _, exact = duckdb_rows(
        """SELECT recording_id, source, count(DISTINCT lower(text)), count(*) FROM
           (SELECT DISTINCT * FROM aligned_words WHERE text NOT IN ('sil', '<unk>', ''))
           GROUP BY recording_id, source""",
        sf001,
    )
    assert len(got) == len(exact)
    for rec, src, n_types, n_words in exact:
        est, n = got[(rec, src)]
        assert n == n_words
        assert abs(est - n_types) <= 0.05 * n_types


def test_short_recordings_have_exact_word_types(spark, scratch_dir):
    """Made-up recordings: a sketch of few types is a short list of them, so it counts exactly."""
    words = spark.range(40 * 150).selectExpr(
        "id AS word_id", "concat('r', id % 40) AS recording_id", "'nfa' AS source", "id AS seq", "id / 2D AS start_s",
        "0.5D AS duration_s", "concat('w', id) AS text", "0.5D AS conf", "timestamp'2024-01-01' AS loaded_at")
    words.write.parquet(f"{scratch_dir}/aligned_words.parquet")
    rows = jobs.approx_distinct_word_types(spark, scratch_dir).collect()
    assert [(r.n_types, r.n_words) for r in rows] == [(150, 150)] * 40


def test_duration_quantiles_within_one_percent_rank(spark, sf001):
    got = {r.condition: r for r in jobs.utterance_duration_quantiles(spark, sf001).collect()}
    _, rows = duckdb_rows(
        """SELECT r.condition, t.end_us - t.start_us FROM (SELECT DISTINCT * FROM tier_intervals
           WHERE tier_idx = 0 AND start_us < end_us) t JOIN recordings r USING (recording_id)""",
        sf001,
    )
    by_cond: dict[str, list[int]] = {}
    for cond, d in rows:
        by_cond.setdefault(cond, []).append(d)
    assert set(got) == set(by_cond)
    for cond, ds in by_cond.items():
        ds.sort()
        n = len(ds)
        assert got[cond].n == n
        for q, v in ((0.5, got[cond].p50_us), (0.9, got[cond].p90_us)):
            lo = sum(1 for d in ds if d < v)
            hi = sum(1 for d in ds if d <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def _brute_overlap(turns):
    """Per recording, count active distinct speakers at every microsecond."""
    out = {}
    for rec in {t[0] for t in turns}:
        mine = [t for t in turns if t[0] == rec and t[2] < t[3]]
        if not mine:
            continue
        lo, hi = min(t[2] for t in mine), max(t[3] for t in mine)
        speech = overlap = 0
        for x in range(lo, hi):
            k = len({t[1] for t in mine if t[2] <= x < t[3]})
            speech += k >= 1
            overlap += k >= 2
        out[rec] = (len({t[1] for t in mine}), speech, overlap)
    return out
