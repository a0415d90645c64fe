"""Corpus statistics, vocabulary checks, speakers and coverage.

Each job takes ``(spark, data_dir)``.  SQL constants state the exact results
for DuckDB; approximate jobs are tested against exact counts instead.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierframe.functions.text import lower_chars
from tierframe.operators import intervals as iv
from tierframe.operators import vocabulary as vb
from tierframe.operators.canonical import aligner_words, asr_utterances, dictionary_words, tier_rows
from tierframe.functions.time import seconds_to_us
from tierframe.tables import read_table

_SQL_DISTINCT_MFA = """(SELECT DISTINCT * FROM aligned_words WHERE source IN ('mfa_en', 'mfa_es'))"""

OOV_RATE_SQL = f"""
SELECT recording_id, source, count(*) AS n_words, count(*) FILTER (WHERE text = '<unk>') AS n_oov,
       count(*) FILTER (WHERE text = '<unk>') / count(*) AS oov_rate
FROM {_SQL_DISTINCT_MFA} WHERE text <> 'sil' GROUP BY recording_id, source"""


def oov_rate_by_recording(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of dictionary-aligner words marked unknown, per recording and source."""
    words = dictionary_words(read_table(spark, data_dir, "aligned_words")).where(F.col("text") != "sil")
    return words.groupBy("recording_id", "source").agg(
        F.count(F.lit(1)).alias("n_words"),
        F.count_if(F.col("text") == "<unk>").alias("n_oov"),
        (F.count_if(F.col("text") == "<unk>") / F.count(F.lit(1))).alias("oov_rate"),
    )


SPEECH_RATE_SQL = f"""
SELECT recording_id, source, n_words, speech_us,
       CASE WHEN speech_us <> 0 THEN n_words * 60000000 / speech_us END AS words_per_minute
FROM (SELECT recording_id, source,
             count(*) FILTER (WHERE text NOT IN ('sil', '<unk>', '')) AS n_words,
             CAST(coalesce(sum(CAST(round(duration_s * 1000000) AS BIGINT))
                           FILTER (WHERE text NOT IN ('sil', '<unk>', '')), 0) AS BIGINT) AS speech_us
      FROM {_SQL_DISTINCT_MFA} GROUP BY recording_id, source)"""


def speech_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words per minute of speech per recording and aligner language."""
    words = dictionary_words(read_table(spark, data_dir, "aligned_words"))
    spoken = ~F.col("text").isin("sil", "<unk>", "")
    per = words.groupBy("recording_id", "source").agg(
        F.count_if(spoken).alias("n_words"),
        F.coalesce(F.sum(F.when(spoken, F.col("end_us") - F.col("start_us"))), F.lit(0)).cast("long").alias(
            "speech_us"
        ),
    )
    return per.withColumn(
        "words_per_minute",
        F.when(F.col("speech_us") != 0, F.col("n_words") * F.lit(60_000_000) / F.col("speech_us")),
    )


def approx_distinct_word_types(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct lower-cased word types per recording and source
    (HyperLogLog sketches), with the exact number of distinct rows.

    ``rsd`` is the relative standard deviation of an estimate.  A sketch starts small
    and grows with the types it has seen, so many short recordings take little memory.
    """
    words = aligner_words(read_table(spark, data_dir, "aligned_words")).where(
        ~F.col("text").isin("sil", "<unk>", "")
    )
    # A sketch of 2^k registers deviates by 1.04 / sqrt(2^k).
    registers = min(max(math.ceil(2 * math.log2(1.04 / rsd)), 4), 21)
    return words.groupBy("recording_id", "source").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(lower_chars(F.col("text")), registers)).alias("n_types"),
        F.count(F.lit(1)).alias("n_words"),
    )


def utterance_duration_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of tier-0 utterance duration per
    recording condition; ``n`` is exact."""
    rows = tier_rows(read_table(spark, data_dir, "tier_intervals"), 0).where(F.col("start_us") < F.col("end_us"))
    recs = read_table(spark, data_dir, "recordings").select("recording_id", "condition")
    durations = rows.join(recs, "recording_id").select(
        "condition", (F.col("end_us") - F.col("start_us")).alias("d")
    )
    q = F.percentile_approx("d", [0.5, 0.9], accuracy)
    return durations.groupBy("condition").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "condition", "n", F.col("_q")[0].cast("long").alias("p50_us"), F.col("_q")[1].cast("long").alias("p90_us")
    )


TOP_WORDS_SQL = f"""
SELECT source, CAST(rank AS INTEGER) AS rank, word, n FROM (
  SELECT source, word, n, row_number() OVER (PARTITION BY source ORDER BY n DESC, word) AS rank
  FROM (SELECT source, lower(text) AS word, count(*) AS n FROM {_SQL_DISTINCT_MFA}
        WHERE text NOT IN ('sil', '<unk>', '') GROUP BY source, lower(text)))
WHERE rank <= 10"""

# Words are spread over this many groups per source before the first top-k.
TOP_K_SPREAD = 64


def top_words_by_language(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent lower-cased words of each aligner language.

    Top-k runs in two steps: per ``(source, hash group)`` and then per source
    over at most ``k * TOP_K_SPREAD`` candidates, so no task ranks a whole
    vocabulary.
    """
    words = dictionary_words(read_table(spark, data_dir, "aligned_words")).where(
        ~F.col("text").isin("sil", "<unk>", "")
    )
    counts = words.groupBy("source", lower_chars(F.col("text")).alias("word")).agg(F.count(F.lit(1)).alias("n"))
    order = [F.col("n").desc(), F.col("word")]
    spread = F.pmod(F.xxhash64("word"), F.lit(TOP_K_SPREAD))
    local = counts.withColumn("_g", spread).withColumn(
        "_r", F.row_number().over(Window.partitionBy("source", "_g").orderBy(*order))
    ).where(F.col("_r") <= k)
    ranked = local.withColumn("rank", F.row_number().over(Window.partitionBy("source").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select("source", F.col("rank").cast("int"), "word", "n")


WORD_CONFIDENCE_SQL = """
SELECT recording_id, w.speaker AS speaker, count(*) AS n_words,
       count(*) FILTER (WHERE w.start IS NULL OR w."end" IS NULL) AS n_untimed,
       avg(w.score) AS mean_score,
       CASE WHEN count(w.score) > 0 THEN count(*) FILTER (WHERE w.score < 0.5) / count(w.score) END AS low_share
FROM (SELECT recording_id, unnest(words) AS w FROM asr_segments) GROUP BY recording_id, w.speaker"""


def word_confidence_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recogniser word confidence per recording and word speaker."""
    words = read_table(spark, data_dir, "asr_segments").select("recording_id", F.explode("words").alias("w"))
    score = F.col("w.score")
    return words.groupBy("recording_id", F.col("w.speaker").alias("speaker")).agg(
        F.count(F.lit(1)).alias("n_words"),
        F.count_if(F.col("w.start").isNull() | F.col("w.end").isNull()).alias("n_untimed"),
        F.avg(score).alias("mean_score"),
        F.when(F.count(score) > 0, F.count_if(score < 0.5) / F.count(score)).alias("low_share"),
    )


FILTERED_VOCABULARY_SQL = """
SELECT DISTINCT a.word_id, a.recording_id, a.source, a.seq, a.text
FROM aligned_words a WHERE upper(a.text) IN (SELECT upper(form) FROM vocabulary)"""


def filter_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aligner words whose whole text is a target form, ignoring case."""
    words = aligner_words(read_table(spark, data_dir, "aligned_words"))
    vocab = read_table(spark, data_dir, "vocabulary")
    return vb.filter_vocabulary(words, vocab).select("word_id", "recording_id", "source", "seq", "text")


VOCABULARY_COUNTS_SQL = f"""
SELECT a.recording_id, v.language, count(*) AS n_tokens, count(DISTINCT upper(a.text)) AS n_types
FROM {_SQL_DISTINCT_MFA} a JOIN (SELECT DISTINCT language, upper(form) AS f FROM vocabulary) v
  ON upper(a.text) = v.f
GROUP BY a.recording_id, v.language"""


def vocabulary_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-vocabulary words per recording and language of the form."""
    words = dictionary_words(read_table(spark, data_dir, "aligned_words"))
    return vb.vocabulary_token_counts(words, read_table(spark, data_dir, "vocabulary"))


VALIDATION_SQL = r"""
WITH t AS (SELECT DISTINCT * FROM tier_intervals WHERE tier_idx = 0),
r AS (SELECT * FROM recordings),
dict AS (SELECT DISTINCT lower(text) AS token FROM aligned_words WHERE text NOT IN ('sil', '<unk>')
         UNION SELECT lower(form) FROM vocabulary),
toks AS (SELECT recording_id, unnest(regexp_extract_all(
            regexp_replace(lower(text), '[!-/:-@\[-`{-~¿¡]', '', 'g'),
            '[^\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) AS token
         FROM t WHERE text IS NOT NULL)
SELECT 'text_without_audio' AS kind, recording_id, CAST(NULL AS VARCHAR) AS detail, CAST(1 AS BIGINT) AS n
FROM (SELECT DISTINCT recording_id FROM t)
WHERE recording_id NOT IN (SELECT recording_id FROM r WHERE audio_path IS NOT NULL)
UNION ALL
SELECT 'audio_without_text', recording_id, NULL, 1 FROM r
WHERE audio_path IS NOT NULL AND recording_id NOT IN (SELECT recording_id FROM t)
UNION ALL
SELECT 'oov', recording_id, token, count(*) FROM toks WHERE token NOT IN (SELECT token FROM dict)
GROUP BY recording_id, token"""


def validate_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Findings before alignment: transcripts without audio, audio without
    transcripts, and utterance tokens missing from the aligners' dictionary."""
    utterances = tier_rows(read_table(spark, data_dir, "tier_intervals"), 0)
    recs = read_table(spark, data_dir, "recordings")
    with_text = utterances.select("recording_id").distinct()
    with_audio = recs.where(F.col("audio_path").isNotNull()).select("recording_id")
    no_audio = with_text.join(with_audio, "recording_id", "left_anti")
    no_text = with_audio.join(with_text, "recording_id", "left_anti")
    dictionary = vb.dictionary_from(
        read_table(spark, data_dir, "aligned_words").select("text"), read_table(spark, data_dir, "vocabulary")
    )
    oov = vb.out_of_vocabulary(utterances.where(F.col("text").isNotNull()), dictionary)
    nul = F.lit(None).cast("string")
    one = F.lit(1).cast("long")
    return (
        no_audio.select(F.lit("text_without_audio").alias("kind"), "recording_id", nul.alias("detail"), one.alias("n"))
        .unionByName(no_text.select(F.lit("audio_without_text").alias("kind"), "recording_id",
                                    nul.alias("detail"), one.alias("n")))
        .unionByName(oov.select(F.lit("oov").alias("kind"), "recording_id", F.col("token").alias("detail"), "n"))
    )


ASSIGNED_SPEAKERS_SQL = """
WITH u AS (SELECT recording_id, seq, CAST(round(start_s * 1000000) AS BIGINT) AS s,
                  CAST(round(end_s * 1000000) AS BIGINT) AS e FROM asr_segments),
t AS (SELECT recording_id, speaker, CAST(round(start_s * 1000000) AS BIGINT) AS s,
             CAST(round(end_s * 1000000) AS BIGINT) AS e FROM speaker_turns),
o AS (SELECT u.recording_id, u.seq, t.speaker, sum(least(u.e, t.e) - greatest(u.s, t.s)) AS ov
      FROM u JOIN t ON u.recording_id = t.recording_id AND least(u.e, t.e) > greatest(u.s, t.s)
      GROUP BY u.recording_id, u.seq, t.speaker),
b AS (SELECT *, row_number() OVER (PARTITION BY recording_id, seq ORDER BY ov DESC, speaker) AS rk FROM o)
SELECT u.recording_id, u.seq, b.speaker, CAST(coalesce(b.ov, 0) AS BIGINT) AS overlap_us
FROM u LEFT JOIN b ON b.recording_id = u.recording_id AND b.seq = u.seq AND b.rk = 1"""


def assign_speakers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each recognised utterance labelled with its most-overlapping speaker."""
    utterances = asr_utterances(read_table(spark, data_dir, "asr_segments")).select(
        "recording_id", "seq", "start_us", "end_us"
    )
    turns = read_table(spark, data_dir, "speaker_turns").select(
        "recording_id",
        "speaker",
        seconds_to_us(F.col("start_s")).alias("start_us"),
        seconds_to_us(F.col("end_s")).alias("end_us"),
    )
    labelled = iv.label_by_overlap(utterances, turns, ["recording_id", "seq"], "recording_id", "speaker")
    return labelled.select("recording_id", "seq", "speaker", "overlap_us")


# Union length per group, written as a sweep with a running largest end.
TALK_TIME_SQL = """
WITH t AS (SELECT turn_id, recording_id, speaker, CAST(round(start_s * 1000000) AS BIGINT) AS s,
                  CAST(round(end_s * 1000000) AS BIGINT) AS e FROM speaker_turns WHERE start_s < end_s),
talk AS (SELECT recording_id, speaker, count(*) AS n_turns, sum(gain) AS talk_us FROM (
           SELECT *, greatest(0, e - greatest(s, coalesce(max(e) OVER (PARTITION BY recording_id, speaker
                      ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), s))) AS gain FROM t)
         GROUP BY recording_id, speaker),
p AS (SELECT a.recording_id, a.speaker, greatest(a.s, b.s) AS s, least(a.e, b.e) AS e
      FROM t a JOIN t b ON a.recording_id = b.recording_id AND a.speaker <> b.speaker
                        AND a.s < b.e AND b.s < a.e),
shared AS (SELECT recording_id, speaker, sum(gain) AS overlap_us FROM (
             SELECT *, greatest(0, e - greatest(s, coalesce(max(e) OVER (PARTITION BY recording_id, speaker
                        ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), s))) AS gain FROM p)
           GROUP BY recording_id, speaker)
SELECT talk.recording_id, talk.speaker, talk.n_turns, CAST(talk.talk_us AS BIGINT) AS talk_us,
       CAST(coalesce(shared.overlap_us, 0) AS BIGINT) AS overlap_us
FROM talk LEFT JOIN shared ON shared.recording_id = talk.recording_id AND shared.speaker = talk.speaker"""


def speaker_talk_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per speaker and recording: turns, talk time with overlaps counted once,
    and the part of it shared with another speaker."""
    turns = read_table(spark, data_dir, "speaker_turns").select(
        "recording_id",
        "speaker",
        seconds_to_us(F.col("start_s")).alias("start_us"),
        seconds_to_us(F.col("end_s")).alias("end_us"),
    )
    return iv.talk_and_overlap(turns)


# Each speaker's turns merged into islands, then a +1/-1 sweep of all islands
# of a recording: time with one or more, and with two or more, speakers.
OVERLAPPING_SPEECH_SQL = """
WITH t AS (SELECT recording_id, speaker, CAST(round(start_s * 1000000) AS BIGINT) AS s,
                  CAST(round(end_s * 1000000) AS BIGINT) AS e FROM speaker_turns),
v AS (SELECT * FROM t WHERE s < e),
g AS (SELECT *, CASE WHEN max(e) OVER (PARTITION BY recording_id, speaker ORDER BY s, e
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) >= s THEN 0 ELSE 1 END AS fresh
      FROM v),
i AS (SELECT *, sum(fresh) OVER (PARTITION BY recording_id, speaker ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS island
      FROM g),
isl AS (SELECT recording_id, speaker, min(s) AS s, max(e) AS e FROM i GROUP BY recording_id, speaker, island),
ev AS (SELECT recording_id, s AS t, 1 AS d FROM isl UNION ALL SELECT recording_id, e AS t, -1 AS d FROM isl),
sw AS (SELECT recording_id, sum(d) OVER (PARTITION BY recording_id ORDER BY t, d ROWS UNBOUNDED PRECEDING) AS act,
              coalesce(lead(t) OVER (PARTITION BY recording_id ORDER BY t, d) - t, 0) AS span FROM ev),
k AS (SELECT recording_id, CAST(sum(CASE WHEN act >= 1 THEN span ELSE 0 END) AS BIGINT) AS speech_us,
             CAST(sum(CASE WHEN act >= 2 THEN span ELSE 0 END) AS BIGINT) AS overlap_us FROM sw GROUP BY recording_id),
n AS (SELECT recording_id, CAST(count(DISTINCT speaker) AS BIGINT) AS n_speakers FROM v GROUP BY recording_id)
SELECT n.recording_id, n.n_speakers, k.speech_us, k.overlap_us,
       CASE WHEN k.speech_us > 0 THEN k.overlap_us / k.speech_us END AS overlap_share
FROM n JOIN k USING (recording_id)"""


def overlapping_speech_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per recording: how many diarized speakers, how long anyone speaks, and
    how long two or more speakers talk at once (with its share of speech).
    Overlapping talk is a turn-taking measure for parent-child sessions."""
    turns = read_table(spark, data_dir, "speaker_turns").select(
        "recording_id",
        "speaker",
        seconds_to_us(F.col("start_s")).alias("start_us"),
        seconds_to_us(F.col("end_s")).alias("end_us"),
    )
    return iv.overlapping_speech(turns)


COVERAGE_SQL = """
WITH t AS (SELECT DISTINCT * FROM tier_intervals WHERE tier_idx = 0 AND start_us < end_us),
c AS (SELECT recording_id, count(*) AS n, sum(gain) AS covered FROM (
        SELECT *, greatest(0, end_us - greatest(start_us, coalesce(max(end_us) OVER (PARTITION BY recording_id
                   ORDER BY start_us, end_us ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), start_us))) AS gain
        FROM t) GROUP BY recording_id)
SELECT r.recording_id, coalesce(c.n, 0) AS n_utterances, CAST(coalesce(c.covered, 0) AS BIGINT) AS covered_us,
       r.duration_us, CASE WHEN r.duration_us <> 0 THEN coalesce(c.covered, 0) / r.duration_us END AS coverage
FROM recordings r LEFT JOIN c ON c.recording_id = r.recording_id"""


def recording_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each recording the hand-corrected utterances cover."""
    rows = tier_rows(read_table(spark, data_dir, "tier_intervals"), 0).where(F.col("start_us") < F.col("end_us"))
    covered = iv.union_length(rows, ["recording_id"])
    counts = rows.groupBy("recording_id").agg(F.count(F.lit(1)).alias("_n"))
    recs = read_table(spark, data_dir, "recordings").select("recording_id", "duration_us")
    out = recs.join(counts, "recording_id", "left").join(covered, "recording_id", "left")
    cov = F.coalesce("union_us", F.lit(0)).cast("long")
    return out.select(
        "recording_id",
        F.coalesce("_n", F.lit(0)).cast("long").alias("n_utterances"),
        cov.alias("covered_us"),
        "duration_us",
        F.when(F.col("duration_us") != 0, cov / F.col("duration_us")).alias("coverage"),
    )
