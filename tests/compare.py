"""Compare a Spark result with DuckDB running a reference statement."""

from __future__ import annotations

import math
import os
from datetime import datetime, timezone

import duckdb
from pyspark.sql import DataFrame, Row

TABLES = (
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


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, Row):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return round(v, 6) if not math.isnan(v) else "nan"
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def assert_same_rows(df: DataFrame, sql: str, data_dir: str) -> int:
    """Both sides hold the same multiset of rows, with the same column names."""
    cols, expected = duckdb_rows(sql, data_dir)
    assert list(df.columns) == cols, (df.columns, cols)
    got = sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)
    exp = sorted((tuple(_norm(x) for x in r) for r in expected), key=_key)
    if got != exp:
        missing = [r for r in exp if r not in set(got)][:5]
        extra = [r for r in got if r not in set(exp)][:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(exp)} expected; missing {missing}; unexpected {extra}"
        )
    return len(got)
