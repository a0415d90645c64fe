"""Coding sheets exported as CSV (one file per project) back to cells.

Each file's header names fields ``<column>.<field>``; a column's cells are the
data lines whose ``<column>.ordinal`` is not empty.  Files are read through a
files DataFrame and split with quote-aware patterns, so values holding commas,
quotes or line breaks survive, and each file binds its own header.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierframe.functions.paths import file_name, stem
from tierframe.sources.files import utf8_text

# A record: quoted fields (which may hold line breaks) and other characters up
# to a line break.  Quoted text is an unrolled loop to keep recursion shallow.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
RECORD_PATTERN = rf'(?:{_QUOTED}|[^"\r\n]++)++'
# One field after a leading comma: quoted, or plain up to the next comma.
FIELD_PATTERN = rf',({_QUOTED}|[^,]*+)'


def _fields(record):
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD_PATTERN), 1)


def _unquoted(field):
    """The text of a field: quotes removed and halved; NULL if it is bare and empty."""
    inner = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"'), inner).when(field != "", field)


def read_coding_csv(files: DataFrame) -> DataFrame:
    """Cells of CSV coding sheets: ``project_id`` (the file stem),
    ``column_name``, ``ordinal``, ``onset_ms``, ``offset_ms`` and ``codes``
    (code name to value; an empty unquoted value is NULL, ``""`` is '')."""
    csv = files.where(F.lower(file_name(F.col("path"))).endswith(".csv")).select(
        stem(file_name(F.col("path"))).alias("project_id"),
        F.regexp_extract_all(utf8_text(), F.lit(RECORD_PATTERN), 0).alias("R"),
    )
    header = csv.select("project_id", F.posexplode(_fields(F.get(F.col("R"), 0))).alias("i", "field"))
    header = header.withColumn("field", _unquoted(F.col("field"))).select(
        "project_id",
        "i",
        F.substring_index("field", ".", 1).alias("column_name"),
        F.expr("substring(field, length(substring_index(field, '.', 1)) + 2)").alias("part"),
    )
    body = csv.select(
        "project_id", F.posexplode(F.slice("R", 2, F.greatest(F.size("R") - 1, F.lit(0)))).alias("row", "record")
    ).select("project_id", "row", F.posexplode(_fields(F.col("record"))).alias("i", "raw"))
    cells = body.withColumn("value", _unquoted(F.col("raw"))).join(header, ["project_id", "i"])
    fixed = F.col("part").isin("ordinal", "onset", "offset")
    per_cell = cells.groupBy("project_id", "row", "column_name").agg(
        F.max(F.when(F.col("part") == "ordinal", F.col("value"))).alias("_ordinal"),
        F.max(F.when(F.col("part") == "onset", F.col("value"))).alias("_onset"),
        F.max(F.when(F.col("part") == "offset", F.col("value"))).alias("_offset"),
        F.map_from_entries(
            F.collect_list(F.when(~fixed, F.struct(F.col("part"), F.col("value"))))
        ).alias("codes"),
    )
    return per_cell.where(F.col("_ordinal").isNotNull()).select(
        "project_id",
        "column_name",
        F.col("_ordinal").cast("long").alias("ordinal"),
        F.col("_onset").cast("long").alias("onset_ms"),
        F.col("_offset").cast("long").alias("offset_ms"),
        "codes",
    )
