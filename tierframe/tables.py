"""Access to the corpus tables stored as Parquet under one folder.

Every reader returns a lazy DataFrame, so Catalyst prunes columns and pushes
filters into the Parquet scan of whatever the job asks for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CORPUS_TABLES = (
    "recordings",
    "tier_intervals",
    "asr_segments",
    "aligned_words",
    "speaker_turns",
    "coding_columns",
    "coding_cells",
    "vocabulary",
    "raw_files",
    "session_ages",
    "speaker_roles",
    "text_corrections",
    "annotator_files",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read corpus table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))
