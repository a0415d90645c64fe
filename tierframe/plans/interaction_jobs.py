"""Jobs on how child and caregivers talk: turn-taking, language switching,
recogniser quality, development by age, and naming toys in play."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierframe.functions.text import normalize, tokens
from tierframe.functions.time import seconds_to_us
from tierframe.operators.canonical import dictionary_words, latest_corrections
from tierframe.operators.intervals import overlapping_pairs, union_length
from tierframe.operators.ordering import TIME_BLOCK_US, block_of, with_previous
from tierframe.operators.turns import response_gaps
from tierframe.operators.vocabulary import filter_vocabulary
from tierframe.plans.coding_jobs import synced_transcripts
from tierframe.plans.corpus_stats_jobs import speech_rate
from tierframe.plans.tier_jobs import language_mix_by_recording
from tierframe.session import new_state_dir
from tierframe.streaming.arrivals import read_word_stream
from tierframe.streaming.episodes import episodes, run_episodes, single_turns
from tierframe.tables import read_table

PLAY_COLUMN = "object_play"
PLAY_BUCKET_MS = 60_000
_FIRST_CODE_UNIT = 0x1000


def _turns(spark: SparkSession, data_dir: str) -> DataFrame:
    start, end = seconds_to_us(F.col("start_s")), seconds_to_us(F.col("end_s"))
    rows = read_table(spark, data_dir, "speaker_turns").where(F.col("start_s") < F.col("end_s"))
    return rows.select("recording_id", "speaker", start.alias("start_us"), end.alias("end_us"))


def _with_role(spark: SparkSession, data_dir: str, rows: DataFrame) -> DataFrame:
    """Add the speaker's ``role``; 'unknown' where nobody told it."""
    roles = read_table(spark, data_dir, "speaker_roles").select("recording_id", "speaker", "role").distinct()
    return rows.join(roles, ["recording_id", "speaker"], "left").withColumn("role", F.coalesce("role", F.lit("unknown")))


def response_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and spread of the gaps between one speaker's turn and another's
    answer, per recording."""
    turns = _turns(spark, data_dir)
    quartile = F.percentile("gap_us", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    gaps = response_gaps(turns).groupBy("recording_id").agg(F.count("*").alias("n"), quartile.alias("q"))
    return turns.select("recording_id").distinct().join(gaps, "recording_id", "left").select(
        "recording_id",
        F.coalesce("n", F.lit(0)).cast("long").alias("n_gaps"),
        F.get("q", F.lit(1)).alias("median_us"),
        (F.get("q", F.lit(2)) - F.get("q", F.lit(0))).alias("iqr_us"),
    )


def interaction_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Talk time and response latency of child, caregivers and others; all
    speakers of one role in a recording count as one."""
    turns = _with_role(spark, data_dir, _turns(spark, data_dir))
    keys = ["recording_id", "role"]
    answers = (
        response_gaps(turns, label="role")
        .select("recording_id", F.explode("answered_by").alias("role"), "gap_us")
        .groupBy(*keys)
        .agg(F.count("*").alias("n_answers"), F.percentile("gap_us", F.lit(0.5)).alias("median_us"))
    )
    counts = turns.groupBy(*keys).agg(F.count("*").alias("n_turns"))
    return counts.join(union_length(turns, keys), keys).join(answers, keys, "left").select(
        *keys, "n_turns", F.col("union_us").alias("talk_us"), F.coalesce("n_answers", F.lit(0)).alias("n_answers"), "median_us"
    )


LANGUAGE_SWITCHING_SQL = """
WITH r AS (SELECT DISTINCT recording_id, speaker, role FROM speaker_roles),
u AS (SELECT s.recording_id, s.seq, s.language, coalesce(r.role, 'unknown') AS role,
             CAST(round(s.start_s * 1000000) AS BIGINT) AS t
      FROM asr_segments s LEFT JOIN r ON r.recording_id = s.recording_id AND r.speaker = s.speaker
      WHERE s.language IS NOT NULL),
p AS (SELECT *, lag(role) OVER w AS from_role, lag(language) OVER w AS before
      FROM u WINDOW w AS (PARTITION BY recording_id ORDER BY t, seq))
SELECT recording_id, from_role, role AS to_role, count(*) AS n_pairs,
       count(*) FILTER (WHERE language <> before) AS n_switches,
       count(*) FILTER (WHERE language <> before) / count(*) AS switch_rate
FROM p WHERE from_role IS NOT NULL GROUP BY recording_id, from_role, role"""


def language_switching_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the language changes from one utterance to the next, by the roles
    of their speakers."""
    spoken = read_table(spark, data_dir, "asr_segments").where("language is not null")
    rows = _with_role(spark, data_dir, spoken.select("recording_id", "speaker", "seq", "language", seconds_to_us(F.col("start_s")).alias("start_us")))
    pairs = with_previous(
        rows, ["recording_id"], ["start_us", "seq"], block_of(F.col("start_us"), TIME_BLOCK_US), carry=["role", "language"]
    ).where("prev_role is not null")
    switched = F.count_if(F.col("language") != F.col("prev_language"))
    return pairs.groupBy("recording_id", F.col("prev_role").alias("from_role"), F.col("role").alias("to_role")).agg(
        F.count("*").alias("n_pairs"), switched.alias("n_switches"), (switched / F.count("*")).alias("switch_rate")
    )


def token_errors(said: Column, heard: Column) -> Column:
    """Fewest token insertions, deletions and replacements between two token
    arrays: each distinct token becomes one character, so the edit distance of
    strings counts tokens."""
    distinct = F.array_distinct(F.concat(said, heard))

    def coded(words: Column) -> Column:
        units = F.transform(
            words, lambda w: F.lpad(F.hex(F.array_position(distinct, w) + _FIRST_CODE_UNIT), 4, "0")
        )
        return F.decode(F.unhex(F.array_join(units, "")), "UTF-16BE")

    return F.levenshtein(coded(said), coded(heard))


def checked_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each segment checked by hand, with the words really said (``n``) and the
    recogniser's ``errors``: ``recording_id, seq, language, corrected_at, n, errors``."""
    truth = latest_corrections(read_table(spark, data_dir, "text_corrections"))
    segments = read_table(spark, data_dir, "asr_segments").select("recording_id", "seq", "language", "text")
    checked = segments.join(truth, ["recording_id", "seq"]).select(
        "recording_id",
        "seq",
        "language",
        "corrected_at",
        tokens(normalize(F.col("true_text"))).alias("said"),
        tokens(normalize(F.coalesce("text", F.lit("")))).alias("heard"),
    )
    return checked.select(
        "recording_id", "seq", "language", "corrected_at", F.size("said").alias("n"), token_errors(F.col("said"), F.col("heard")).alias("errors")
    )


def recogniser_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word error rate of the recogniser against texts corrected by hand, per
    recording and language of the segment."""
    counted = checked_segments(spark, data_dir)
    return (
        counted.groupBy("recording_id", "language")
        .agg(
            F.count("*").alias("n_segments"),
            F.count_if(F.col("errors") == 0).alias("n_exact"),
            F.sum("n").alias("n_tokens"),
            F.sum("errors").alias("n_errors"),
        )
        .withColumn("error_rate", F.when(F.col("n_tokens") > 0, F.col("n_errors") / F.col("n_tokens")))
    )


def speech_by_age_band(spark: SparkSession, data_dir: str, months: int = 6) -> DataFrame:
    """Speech rate, target vocabulary and language mix of the corpus by the child's
    age, pooled over the recordings of each band of ``months``."""
    ages = read_table(spark, data_dir, "session_ages").where("age_months is not null")
    bands = ages.select("recording_id", (F.col("age_months") - F.col("age_months") % months).cast("int").alias("age_from"))
    spoken = speech_rate(spark, data_dir).join(bands, "recording_id").groupBy("age_from")
    spoken = spoken.agg(F.sum("n_words").alias("n_words"), F.sum("speech_us").alias("speech_us"))
    words = filter_vocabulary(
        dictionary_words(read_table(spark, data_dir, "aligned_words")), read_table(spark, data_dir, "vocabulary")
    )
    target = words.join(bands, "recording_id").groupBy("age_from")
    target = target.agg(F.count("*").alias("n_target"), F.count_distinct(F.upper("text")).alias("n_target_types"))
    label_us = {name: F.sum(F.when(F.col("label") == name, F.col("speech_us")).otherwise(0)) for name in ("English", "Spanish")}
    mix = language_mix_by_recording(spark, data_dir).join(bands, "recording_id").groupBy("age_from")
    mix = mix.agg(*((us / F.sum("speech_us")).alias(f"{name.lower()}_share") for name, us in label_us.items()))
    all_bands = bands.groupBy("age_from").agg(F.count("*").alias("n_recordings"))
    zero = F.lit(0).cast("long")
    return (
        all_bands.join(spoken, "age_from", "left")
        .join(target, "age_from", "left")
        .join(mix, "age_from", "left")
        .select(
            "age_from",
            "n_recordings",
            F.coalesce("n_words", zero).alias("n_words"),
            F.when(F.col("speech_us") > 0, F.col("n_words") * 60_000_000 / F.col("speech_us")).alias("words_per_minute"),
            F.coalesce("n_target", zero).alias("n_target"),
            F.coalesce("n_target_types", zero).alias("n_target_types"),
            "english_share",
            "spanish_share",
        )
    )


def speech_episodes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each recording's stretches of talk, split where nobody speaks for over 5 s.

    The turns are also read as a stream, whose stretches and progress are kept under
    ``out_dir``; running the job again there takes in new files only.
    """
    out_dir = out_dir or new_state_dir(spark, "speech_episodes")
    arriving = read_word_stream(spark, data_dir, "speaker_turns.parquet")
    streamed = run_episodes(arriving, out_dir, f"{out_dir}/progress")
    streamed.write.mode("overwrite").parquet(f"{out_dir}/episodes")
    return episodes(single_turns(read_table(spark, data_dir, "speaker_turns")))


def object_naming_in_play(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often a toy is named, and how often while the child plays with it.

    Words are shifted onto the video clock and matched to the plays of the object
    they name in buckets of media time.
    """
    clocks = synced_transcripts(spark, data_dir).select("project_id", "recording_id", "adjust_ms").distinct()
    toy = F.col("codes")["object"]
    plays = (
        read_table(spark, data_dir, "coding_cells")
        .where((F.col("column_name") == PLAY_COLUMN) & (F.col("onset_ms") < F.col("offset_ms")) & (toy != ""))
        .join(clocks.select("project_id").distinct(), "project_id", "left_semi")
        .select(
            "cell_id", "project_id", toy.alias("object"), F.struct("project_id", toy.alias("object")).alias("toy"),
            F.col("onset_ms").alias("start_us"), F.col("offset_ms").alias("end_us"),
        )
    )
    words = dictionary_words(read_table(spark, data_dir, "aligned_words")).where(F.col("source") == "mfa_en")
    words = filter_vocabulary(words, read_table(spark, data_dir, "vocabulary")).join(clocks, "recording_id")
    at = F.expr("(start_us + adjust_ms * 1000) div 1000")
    objects = plays.select("project_id", "object", "toy").distinct()
    naming = (
        words.select("project_id", "word_id", "text", at.alias("at_ms"))
        .join(objects, "project_id")
        .where(F.upper("text").startswith(F.upper("object")))
        .select("word_id", "toy", F.col("at_ms").alias("start_us"), (F.col("at_ms") + 1).alias("end_us"))
    )
    meetings = overlapping_pairs(naming, plays.select("cell_id", "toy", "start_us", "end_us"), "toy", PLAY_BUCKET_MS)
    met = meetings.groupBy(F.col("l.toy").alias("toy")).agg(
        F.count_distinct("r.cell_id").alias("n_named_plays"), F.count_distinct("l.word_id").alias("n_words_in_play")
    )
    named = naming.groupBy("toy").agg(F.count("*").alias("n_words"))
    return (
        plays.groupBy("toy")
        .agg(F.count("*").alias("n_plays"))
        .join(met, "toy", "left")
        .join(named, "toy", "left")
        .na.fill(0)
        .select("toy.project_id", "toy.object", "n_plays", "n_named_plays", "n_words", "n_words_in_play")
    )
