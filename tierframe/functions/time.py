"""Time conversions as native column expressions.

Times are kept as integer microseconds (``LongType``) inside the engine, so
boundary tests are exact; seconds exist only in delivered files.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

US_PER_SECOND = 1_000_000

# A subtitle time: two-digit hours, minutes and seconds, then 1-3 fraction digits.
TIMECODE_PATTERN = r"(\d{2}):(\d{2}):(\d{2})\.(\d{1,3})"


def seconds_to_us(seconds: Column) -> Column:
    """Seconds (double) to microseconds, rounded to the nearest integer; NULL for
    values that are no time (NaN, infinite or out of range)."""
    return F.round(seconds * F.lit(US_PER_SECOND)).try_cast("long")


def text_seconds_to_us(text: Column) -> Column:
    """Decimal seconds held in a string to microseconds; NULL when not a number."""
    return seconds_to_us(text.try_cast("double"))


def us_to_seconds_text(us: Column) -> Column:
    """Microseconds to decimal seconds text without trailing zeros or exponent.

    ``100`` gives ``0.0001``, ``2500000`` gives ``2.5`` and ``2000000`` gives ``2``.
    """
    abs_us = F.abs(us)
    whole = F.floor(abs_us / F.lit(US_PER_SECOND)).cast("long")
    frac = F.lpad((abs_us % F.lit(US_PER_SECOND)).cast("string"), 6, "0")
    frac = F.regexp_replace(frac, "0+$", "")
    body = F.when(frac == "", whole.cast("string")).otherwise(
        F.concat(whole.cast("string"), F.lit("."), frac)
    )
    return F.when(us < 0, F.concat(F.lit("-"), body)).otherwise(body)


def timecode_to_us(text: Column) -> Column:
    """``HH:MM:SS.f`` to microseconds (``.5`` is 500 ms); NULL unless the whole
    string is such a time."""
    ok = text.rlike(f"^{TIMECODE_PATTERN}$")
    h = F.regexp_extract(text, TIMECODE_PATTERN, 1).cast("long")
    m = F.regexp_extract(text, TIMECODE_PATTERN, 2).cast("long")
    s = F.regexp_extract(text, TIMECODE_PATTERN, 3).cast("long")
    ms = F.rpad(F.regexp_extract(text, TIMECODE_PATTERN, 4), 3, "0").cast("long")
    return F.when(ok, ((h * 3600 + m * 60 + s) * 1000 + ms) * 1000)
