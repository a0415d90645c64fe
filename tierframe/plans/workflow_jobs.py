"""Where each recording stands in the workflow: transcribe, correct by hand, align, merge
into the coding project."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierframe.operators.coding import TRANSCRIPT_COLUMN
from tierframe.plans.coding_jobs import match_transcripts
from tierframe.plans.interaction_jobs import checked_segments
from tierframe.tables import read_table


def next_step_by_recording(spark: SparkSession, data_dir: str) -> DataFrame:
    """The step that is due next for every recording, so that a bulk run takes only what
    is left.

    ``n_stale`` counts segments whose text was corrected after the words were aligned.
    """
    segments = read_table(spark, data_dir, "asr_segments").groupBy("recording_id").agg(F.count("*").alias("n_segments"))
    aligned = read_table(spark, data_dir, "aligned_words").groupBy("recording_id").agg(F.max("loaded_at").alias("aligned_at"))
    late = (F.col("errors") > 0) & (F.col("corrected_at") > F.col("aligned_at"))
    checked = checked_segments(spark, data_dir).join(aligned, "recording_id", "left").groupBy("recording_id").agg(
        F.count("*").alias("n_checked"), F.count_if(late).alias("n_stale")
    )
    matched = match_transcripts(spark, data_dir).where("recording_id is not null and project_id is not null")
    merged = read_table(spark, data_dir, "coding_columns").where(F.col("column_name") == TRANSCRIPT_COLUMN).select("project_id").distinct()
    unmerged = matched.join(merged, "project_id", "left_anti").select("recording_id", F.lit(True).alias("unmerged")).distinct()
    rows = read_table(spark, data_dir, "recordings").select("recording_id", F.col("audio_path").isNotNull().alias("has_audio"))
    for counts in (segments, checked, aligned, unmerged):
        rows = rows.join(counts, "recording_id", "left")
    rows = rows.na.fill(0, ["n_segments", "n_checked", "n_stale"])
    step = (
        F.when(F.col("n_segments") == 0, "transcribe")
        .when(F.col("n_checked") == 0, "correct")
        .when(F.col("aligned_at").isNull() | (F.col("n_stale") > 0), "align")
        .when(F.col("unmerged"), "merge")
        .otherwise("none")
    )
    return rows.select("recording_id", "has_audio", "n_segments", "n_checked", "n_stale", step.alias("next_step"))
