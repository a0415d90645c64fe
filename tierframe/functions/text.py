"""Text expressions: normalisation, tokens, markers, tags and field quoting.

All are JVM-side column expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII punctuation plus the Spanish opening marks, deleted by normalisation.
PUNCTUATION_PATTERN = r"[\p{Punct}¿¡]"

# Characters whose presence marks a text as Spanish (lower-case forms).
SPANISH_MARKERS = "¡¿áéíóúñü"

# One token: a maximal run of non-whitespace (Unicode whitespace).
TOKEN_PATTERN = r"(?U)\S+"

# A WebVTT voice tag around text on one line: <v SpeakerN>...</v>.
VOICE_TAG_PATTERN = r"<v Speaker[0-9]+>([^\n\r]*?)</v>"


# Upper-case letters whose whole-string lower-casing differs from the
# per-character mapping: dotted capital I and capital sigma.
_CONTEXT_FREE_LOWER = ("İΣ", "iσ")


def lower_chars(text: Column) -> Column:
    """Lower-case per character (no context-dependent or multi-character
    mappings), as a code-point table would."""
    return F.lower(F.translate(text, *_CONTEXT_FREE_LOWER))


def normalize(text: Column) -> Column:
    """Lower-case, then delete ASCII punctuation and ``¿¡``."""
    return F.regexp_replace(lower_chars(text), PUNCTUATION_PATTERN, "")


def tokens(text: Column) -> Column:
    """Array of whitespace-separated tokens; never holds an empty token."""
    return F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0)


def token_count(text: Column) -> Column:
    return F.size(tokens(text))


def first_token(text: Column) -> Column:
    """First whitespace-separated run, NULL when there is none."""
    tok = F.regexp_extract(text, TOKEN_PATTERN, 0)
    return F.when(tok != "", tok)


def has_spanish_marker(text: Column) -> Column:
    return lower_chars(text).rlike(f"[{SPANISH_MARKERS}]")


def strip_voice_tags(text: Column) -> Column:
    """Unwrap every ``<v SpeakerN>inner</v>`` that does not cross a line break."""
    return F.regexp_replace(text, VOICE_TAG_PATTERN, "$1")


def strip_speaker_prefix(text: Column) -> Column:
    """Drop everything through the first ``:`` and trim Unicode whitespace."""
    tail = F.regexp_extract(text, r"(?s)^[^:]*:(.*)$", 1)
    trimmed = F.regexp_replace(tail, r"(?U)^\s+|\s+$", "")
    return F.when(text.contains(":"), trimmed).otherwise(text)


def quote_field(value: Column, separator: str) -> Column:
    """Quote a delimited-file field when it holds the separator, a quote or a
    line break; inner quotes are doubled.  Other fields are written bare."""
    needs = value.contains(separator) | value.contains('"') | value.rlike("[\r\n]")
    quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(needs, quoted).otherwise(value)
