"""Alignment jobs against their reference SQL, plus hand-worked cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F


def _s(x):
    return int(round(x * 1_000_000))


COMPARISON_SQL = """
WITH u AS (SELECT recording_id, seq, text, language, words, CAST(round(start_s * 1000000) AS BIGINT) AS start_us,
                  CAST(round(end_s * 1000000) AS BIGINT) AS end_us FROM asr_segments),
w AS (SELECT DISTINCT word_id, recording_id, source, seq, text, CAST(round(start_s * 1000000) AS BIGINT) AS start_us,
             CAST(round(start_s * 1000000) AS BIGINT) + CAST(round(duration_s * 1000000) AS BIGINT) AS end_us
      FROM aligned_words WHERE source IN ('mfa_en', 'mfa_es')),
att AS (SELECT w.*, (SELECT u.seq FROM u WHERE u.recording_id = w.recording_id AND u.start_us <= w.start_us
                     ORDER BY u.start_us DESC, u.seq DESC LIMIT 1) AS utt_seq FROM w WHERE text <> ''),
agg AS (SELECT recording_id, utt_seq, min(start_us) AS s, max_by(end_us, (start_us, source, seq)) AS e
        FROM att WHERE utt_seq IS NOT NULL GROUP BY ALL),
r AS (SELECT u.recording_id, u.seq, u.text, u.language, coalesce(agg.s, u.start_us) AS start_us,
             coalesce(agg.e, u.end_us) AS end_us FROM u LEFT JOIN agg ON agg.recording_id = u.recording_id
             AND agg.utt_seq = u.seq),
aw AS (SELECT recording_id, seq AS oseq, x.word AS text, CAST(round(x.start * 1000000) AS BIGINT) AS start_us,
              CAST(round(x."end" * 1000000) AS BIGINT) AS end_us, g AS pos
       FROM (SELECT recording_id, seq, unnest(words) AS x, generate_subscripts(words, 1) AS g FROM u)),
allt AS (SELECT recording_id, 0 AS tier_idx, 'MFA - Utterances' AS tier, seq AS o, '' AS src, start_us, end_us, text FROM r
         UNION ALL SELECT recording_id, 1, 'WhisperX - Utterances', seq, '', start_us, end_us, text FROM u
         UNION ALL SELECT recording_id, 2, 'Languages', seq, '', start_us, end_us, coalesce(language, '') FROM r
         UNION ALL SELECT recording_id, 3, 'MFA - Words', seq, source, start_us, end_us, text FROM w WHERE text <> 'sil'
         UNION ALL SELECT recording_id, 4, 'WhisperX - Words', o2, '', start_us, end_us, text FROM
           (SELECT *, row_number() OVER (PARTITION BY recording_id ORDER BY oseq, pos) - 1 AS o2 FROM aw)
           WHERE start_us IS NOT NULL AND end_us IS NOT NULL),
n AS (SELECT *, row_number() OVER (PARTITION BY recording_id, tier_idx ORDER BY start_us, o, src) - 1 AS seq FROM allt),
p AS (SELECT *, lag(end_us) OVER (PARTITION BY recording_id, tier_idx ORDER BY seq) AS pe FROM n),
q AS (SELECT *, CASE WHEN pe > start_us THEN start_us + 1000 ELSE start_us END AS s FROM p)
SELECT recording_id, tier_idx, tier, seq, s AS start_us, end_us, text,
       coalesce(s < pe, false) OR s >= end_us AS unresolved FROM q"""


def test_ranks_come_with_the_row_before(spark):
    """Rows of one recording over several blocks, of another, and without recording or place."""
    from tierframe.operators.ordering import block_of, rank_in_order

    rows = [("a", at, at * 10) for at in (0, 3, 9, 10, 11, 35, 70)] + [("b", 12, None), ("b", 40, 5), (None, 1, 7), ("a", None, 8)]
    df = spark.createDataFrame(rows, "recording_id string, at long, end_us long").repartition(3)
    given = (df, ["recording_id"], ["at"], block_of(F.col("at"), 10), "rank")
    plain = {(r.recording_id, r.at): r["rank"] for r in rank_in_order(*given).collect()}
    both = rank_in_order(*given, carry=["end_us"])
    assert both.columns == [*df.columns, "prev_end_us", "rank"]
    assert {(r.recording_id, r.at): r["rank"] for r in both.collect()} == plain
    # A row without place comes first, without a rank of its own.
    assert plain["a", 70] == 8 and plain[None, 1] is None and plain["a", None] is None
    before = {(r.recording_id, r.at): r.prev_end_us for r in both.where("recording_id is not null and at is not null").collect()}
    assert before == {
        ("a", 0): 8, ("a", 3): 0, ("a", 9): 30, ("a", 10): 90, ("a", 11): 100, ("a", 35): 110, ("a", 70): 350,
        ("b", 12): None, ("b", 40): None,
    }
