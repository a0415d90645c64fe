"""Export jobs: reference SQL, written files read back, and gap filling."""

from __future__ import annotations

import json
import os

import pytest


def _brute_fill(rows):
    """Sequential keep rule and gap filling, one tier at a time."""
    out = {}
    grid = {}
    for (rec, tier), items in rows.items():
        grid[rec] = max(grid.get(rec, 0), max(e for _, _, e, _ in items))
    for (rec, tier), items in rows.items():
        last, res = 0, []
        for seq, s, e, t in sorted(items):
            if s >= last:
                if s > last:
                    res.append((last, s, "", True))
                res.append((s, e, t, False))
                last = e
        if last < grid[rec]:
            res.append((last, grid[rec], "", True))
        out[(rec, tier)] = res
    return out


def test_long_contents_travel_in_pieces(spark, scratch_dir, monkeypatch):
    """Made-up contents: one far longer than a piece, one empty, one missing."""
    from tierframe.sinks import files

    long = "año \U0001f600\r\n" * 5_000
    written = []
    monkeypatch.setattr(files, "write_lines", lambda lines, *a, _write=files.write_lines, **k: written.append(lines) or _write(lines, *a, **k))
    contents = spark.createDataFrame([("a.json", long), ("b.json", ""), ("c.json", None)], "relative_path string, content string")
    summary = {r.relative_path: (r.n_lines, r.n_bytes) for r in files.write_contents(contents, scratch_dir).collect()}
    assert summary == {"a.json": (1, len(long.encode())), "b.json": (1, 0), "c.json": (1, 0)}
    with open(f"{scratch_dir}/a.json", "rb") as file:
        assert file.read() == long.encode()
    assert max(len(r.line or "") for r in written[0].collect()) <= files.PIECE_CHARS
