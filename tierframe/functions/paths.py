"""File-path expressions: names, stems, recording keys and file kinds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Delivered transcript kinds by lower-cased extension.
KIND_BY_EXTENSION = {
    "textgrid": "textgrid",
    "vtt": "vtt",
    "txt": "tier_table",
    "ctm": "ctm",
    "json": "asr_json",
}

# A long recording delivered in pieces carries this suffix on its stem.
CHUNK_SUFFIX_PATTERN = r"_chunk[0-9]{2}$"


def file_name(path: Column) -> Column:
    """The part of the path after the last ``/``."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def extension(name: Column) -> Column:
    """Text after the last dot of a file name, '' when there is no dot."""
    return F.when(name.contains("."), F.substring_index(name, ".", -1)).otherwise(F.lit(""))


def stem(name: Column) -> Column:
    """File name without its last ``.extension``; a name without a dot is kept."""
    return F.regexp_replace(name, r"\.[^.]*$", "")


def recording_from_stem(stem_col: Column) -> Column:
    """Recording key: the stem less a trailing ``_chunkNN``."""
    return F.regexp_replace(stem_col, CHUNK_SUFFIX_PATTERN, "")


def participant_of(recording_id: Column) -> Column:
    """The text before the first ``_`` of a recording key."""
    return F.substring_index(recording_id, "_", 1)


def kind_of(name: Column) -> Column:
    ext = F.lower(extension(name))
    expr = F.lit("other")
    for key, kind in reversed(list(KIND_BY_EXTENSION.items())):
        expr = F.when(ext == key, F.lit(kind)).otherwise(expr)
    return expr
