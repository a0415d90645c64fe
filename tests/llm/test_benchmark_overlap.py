"""Wu-Manber search against a plain search for every window."""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from tierframe.llm.benchmark_overlap import PatternTable, find_benchmark_words

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def split(text):
    return WORD.findall((text or "").translate(LOWER))


def expected(docs, items, window=10):
    """Per document: words, hit words, item ids and spans, by comparing lists."""
    windows = {}
    for item, text in items:
        words = split(text)
        for i in range(max(1, len(words) - window + 1) if words else 0):
            windows.setdefault(tuple(words[i : i + window]), set()).add(item)
    lengths = {len(w) for w in windows}
    out = []
    for _, text in docs:
        words = split(text)
        hit, found = [False] * len(words), set()
        for n in lengths:
            for i in range(len(words) - n + 1):
                if (items_of := windows.get(tuple(words[i : i + n]))) is not None:
                    hit[i : i + n] = [True] * n
                    found |= items_of
        spans = [(m.start(), m.end()) for m in re.finditer("1+", "".join("01"[h] for h in hit))]
        out.append((len(words), sum(hit), sorted(str(i) for i in found if i is not None), spans))
    return out


def check(spark, docs, items, **options):
    table = spark.createDataFrame(docs, "doc_id bigint, text string")
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    got = find_benchmark_words(table.coalesce(1), benchmark, **options).collect()
    rows = [(r.n_words, r.n_hit, r.hit_items, [(s.start, s.end) for s in r.hit_spans]) for r in got]
    assert rows == expected(docs, items)
    return rows


ODD_ITEMS = [
    (1, "one two three four five six seven eight nine ten eleven twelve"),
    (2, "Short item"),
    (3, None),
    (4, " .,! "),
    (12, "two three four five six seven eight nine ten eleven"),
    (12, "two three four five six seven eight nine ten eleven"),
    (None, "nameless words here"),
    (5, "solo"),
]
ODD_DOCS = [
    (1, "ONE, two three-four five six seven eight nine ten eleven twelve thirteen"),
    (2, "a short ITEM and a short item"),
    (3, None),
    (4, ""),
    (5, "two three four five six seven eight nine ten"),
    (6, "nameless words here solo solo"),
    (6, "nameless words here solo solo"),
    (7, "ends with short"),
    (8, "item begins; été solo x"),
    (9, "x " * 3000 + "one two three four five six seven eight nine ten " * 40),
]


def test_odd_rows(spark):
    assert any(row[1] for row in check(spark, ODD_DOCS, ODD_ITEMS))


def test_benchmark_in_several_blocks_gives_the_same(spark):
    check(spark, ODD_DOCS, ODD_ITEMS, block_bytes=60)


def test_empty_tables(spark):
    check(spark, ODD_DOCS, [])
    check(spark, [], ODD_ITEMS)


def test_real_tables(spark, sf001):
    docs, items = (pq.read_table(os.path.join(sf001, f"{t}.parquet")).to_pylist() for t in ("documents", "benchmark"))
    rows = check(spark, [(d["doc_id"], d["text"]) for d in docs], [(i["item_id"], i["text"]) for i in items])
    assert any(row[1] for row in rows)


@pytest.mark.parametrize("length", [1, 2, 3, 10])
def test_search_finds_every_occurrence_in_a_small_alphabet(length):
    rng = np.random.default_rng(length)
    text = rng.integers(0, 3, 3000).astype(np.int32)
    patterns = np.unique(rng.integers(0, 3, (20, length)), axis=0).astype(np.int32)
    rows, starts = PatternTable(patterns).search(text)
    windows = np.lib.stride_tricks.sliding_window_view(text, length)
    want = {(p, s) for p in range(len(patterns)) for s in np.flatnonzero((windows == patterns[p]).all(axis=1)).tolist()}
    assert sorted(zip(rows.tolist(), starts.tolist())) == sorted(want)
