"""Delivered files: scanning, cataloguing, decoding and quarantine.

A *files* DataFrame has ``file_id, path, length, content`` (plus anything
else).  ``scan_files`` builds one from a folder with Spark's ``binaryFile``
source; the stored ``raw_files`` table already has that shape.  Parsers take a
files DataFrame, so files are parsed in parallel, one task per file split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierframe.functions.paths import file_name, kind_of, participant_of, recording_from_stem, stem

HEADER_NAMES = ("tmin", "tier", "text", "tmax")


def scan_files(spark: SparkSession, path: str, glob: str | None = None, recursive: bool = True) -> DataFrame:
    """Files under ``path`` as ``file_id, path, modified_at, length, content``.

    ``file_id`` is a hash of the path relative to ``path``.  Spark's binary
    source itself skips files whose names start with ``.`` or ``_``.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", str(recursive).lower())
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    root = path.rstrip("/") + "/"
    files = reader.load(path)
    rel = F.regexp_replace(F.col("path"), r"^(?:file:)?/*" + root.lstrip("/").replace(".", r"\."), "")
    return files.select(
        F.xxhash64(rel).alias("file_id"),
        rel.alias("path"),
        F.col("modificationTime").alias("modified_at"),
        "length",
        "content",
    )


def with_names(files: DataFrame) -> DataFrame:
    """Add ``name``, ``stem``, ``kind``, ``recording_id`` and ``participant``."""
    name = file_name(F.col("path"))
    rec = recording_from_stem(stem(name))
    return (
        files.withColumn("name", name)
        .withColumn("stem", stem(F.col("name")))
        .withColumn("kind", kind_of(F.col("name")))
        .withColumn("recording_id", rec)
        .withColumn("participant", participant_of(rec))
    )


def skip_reason() -> Column:
    """Why a file is not catalogued at all: hidden, temporary or empty."""
    return (
        F.when(F.col("name").startswith("."), F.lit("hidden"))
        .when(F.col("name").startswith("_"), F.lit("temporary"))
        .when(F.col("length") <= 0, F.lit("empty"))
    )


def catalog_files(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(catalogue, skipped)``: delivered files with kind and recording, and
    hidden, temporary and empty files with their reason."""
    named = with_names(files).withColumn("_skip", skip_reason())
    catalogue = named.where(F.col("_skip").isNull()).select(
        "file_id", "path", "kind", "stem", "recording_id", "participant", "length"
    )
    skipped = named.where(F.col("_skip").isNotNull()).select("file_id", "path", F.col("_skip").alias("reason"))
    return catalogue, skipped


def utf16_mark() -> Column:
    """'LE' or 'BE' when the content starts with a UTF-16 byte-order mark."""
    head = F.hex(F.substring(F.col("content"), 1, 2))
    return F.when(head == "FFFE", F.lit("LE")).when(head == "FEFF", F.lit("BE"))


def valid_utf8() -> Column:
    return F.expr("is_valid_utf8(cast(content AS STRING))")


def valid_utf16() -> Column:
    """For content with a UTF-16 byte-order mark: an even number of bytes and
    no unpaired surrogate.

    The bytes after the mark are written as hex with a space after every code
    unit (4 hex digits), so a pattern ending in that space can only match a
    whole unit.  A high surrogate not followed by a low one, or a low one not
    preceded by a high one, is unpaired.  Native regular expressions only, so
    the cost is linear in the file."""
    mark = utf16_mark()
    spaced = F.regexp_replace(F.hex(F.expr("substring(content, 3)")), "([0-9A-F]{4})", "$1 ")

    def unpaired(high: str, low: str) -> Column:
        return spaced.rlike(f"{high}(?!{low})|(?<!{high}){low}")

    # Surrogate units: high D800-DBFF, low DC00-DFFF; little-endian units put
    # the low byte first.
    bad = F.when(mark == "LE", unpaired("[0-9A-F]{2}D[89AB] ", "[0-9A-F]{2}D[C-F] ")).otherwise(
        unpaired("D[89AB][0-9A-F]{2} ", "D[C-F][0-9A-F]{2} ")
    )
    return F.when(mark.isNotNull(), (F.length("content") % 2 == 0) & ~bad)


def tier_table_encoding() -> Column:
    """UTF-16 with a byte-order mark, else UTF-8 when valid, else ISO-8859-1."""
    return (
        F.when(utf16_mark().isNotNull(), F.lit("UTF-16"))
        .when(valid_utf8(), F.lit("UTF-8"))
        .otherwise(F.lit("ISO-8859-1"))
    )


def decoded_text(encoding: Column) -> Column:
    """Content decoded by ``encoding``; NULL when it cannot be decoded.  The
    UTF-16 decoder drops the byte-order mark.

    The decoders raise on malformed input, and Spark may evaluate a shared
    subexpression ahead of the CASE that guards it, so the bytes themselves
    are withheld (NULL) from a decoder that would fail."""
    content = F.col("content")
    utf16 = F.decode(F.when((encoding == "UTF-16") & F.coalesce(valid_utf16(), F.lit(False)), content), "UTF-16")
    utf8 = F.decode(F.when((encoding == "UTF-8") & valid_utf8(), content), "UTF-8")
    latin1 = F.decode(F.when(encoding == "ISO-8859-1", content), "ISO-8859-1")
    return F.coalesce(utf16, utf8, latin1)


def utf8_text() -> Column:
    """Content as UTF-8 text, NULL when it is not valid UTF-8."""
    return F.decode(F.when(valid_utf8(), F.col("content")), "UTF-8")


def lines_of(text: Column) -> Column:
    """Lines split at ``\\n`` with one trailing ``\\r`` removed; a final empty
    piece after a closing newline is left out."""
    body = F.regexp_replace(text, r"\r?\n$", "")
    return F.transform(F.split(body, "\n", -1), lambda ln: F.regexp_replace(ln, r"\r$", ""))


def header_missing(header: Column, names: Sequence[str] = HEADER_NAMES) -> Column:
    """True when the tab-separated header lacks one of ``names``.  The header
    is referenced once, so the decoding that produced it runs once."""
    fields = F.split(header, "\t", -1)
    return F.size(F.array_except(F.array(*[F.lit(n) for n in names]), fields)) > 0


ASR_JSON_SCHEMA = (
    "segments array<struct<start:double,end:double,text:string,language:string,speaker:string,"
    "words:array<struct<word:string,start:double,end:double,score:double,speaker:string>>>>"
)


def quarantine_reason() -> Column:
    """Why a delivered file cannot be loaded, tested in order; NULL when it can.
    Needs the columns added by ``with_names``."""
    kind = F.col("kind")
    first_line = F.element_at(lines_of(decoded_text(tier_table_encoding())), 1)
    parsed = F.from_json(utf8_text(), ASR_JSON_SCHEMA)
    return (
        skip_reason()
        .when(kind == "other", F.lit("unknown_kind"))
        .when((kind != "tier_table") & ~valid_utf8(), F.lit("bad_encoding"))
        .when((kind == "tier_table") & (utf16_mark().isNotNull()) & ~F.coalesce(valid_utf16(), F.lit(False)),
              F.lit("bad_encoding"))
        .when((kind == "tier_table") & F.coalesce(header_missing(first_line), F.lit(True)), F.lit("bad_header"))
        .when((kind == "asr_json") & parsed.getField("segments").isNull(), F.lit("bad_json"))
    )


def quarantine(files: DataFrame) -> DataFrame:
    """Every file that is not loaded, with one reason (``file_id, path, reason``)."""
    named = with_names(files).withColumn("reason", quarantine_reason())
    return named.where(F.col("reason").isNotNull()).select("file_id", "path", "reason")


def loadable(files: DataFrame, kind: str) -> DataFrame:
    """Files of ``kind`` that pass every quarantine test, with their names."""
    named = with_names(files)
    return named.where((F.col("kind") == kind)).withColumn("_reason", quarantine_reason()).where(
        F.col("_reason").isNull()
    ).drop("_reason")
