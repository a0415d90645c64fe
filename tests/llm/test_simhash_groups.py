"""SimHash fingerprints, Golay keys and groups against plain computations."""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow.parquet as pq
import xxhash

from tierframe.llm.components import connected_components
from tierframe.llm.simhash_groups import SEGMENTS, near_duplicate_groups, near_links, nearby_codewords

LOWER = {c: c + 32 for c in range(65, 91)}


def fingerprint(text, size=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(rows, bits=3):
    """Smallest id reachable from each row, by comparing every two fingerprints."""
    prints = np.array([fingerprint(text) for _, text in rows], np.uint64)
    names = np.array([i for i, _ in rows])
    while True:
        low = np.array([names[np.bitwise_count(prints ^ p) <= bits].min() for p in prints])
        if (low == names).all():
            return prints, names
        names = np.minimum(names, low)


def check(spark, rows, **options):
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = sorted((r.doc_id, r.fingerprint % 2**64, r.component_id) for r in near_duplicate_groups(table, **options).collect())
    prints, names = groups(rows)
    assert got == sorted(zip([i for i, _ in rows], prints.tolist(), names.tolist()))
    return got


def test_odd_rows(spark):
    text = "the quick brown fox jumps over the lazy dog and runs far away from here"
    check(spark, [(5, text), (3, text.upper()), (9, None), (7, ""), (8, " \n\t"), (4, "one"), (6, "One two"), (6, "One two"), (2, "é x y z")])


def test_empty_table(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []


def test_documents_without_an_id(spark):
    rows = [(None, "a b c d"), (4, "a b c d"), (None, "nothing like it at all")]
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [(0, 0), (0, 4), (4, 4)]


def test_real_documents(spark, sf001):
    docs = pq.read_table(os.path.join(sf001, "documents.parquet")).to_pylist()
    got = check(spark, [(d["doc_id"], d["text"]) for d in docs])
    assert any(component != doc for doc, _, component in got)


def test_words_at_most_one_bit_apart_share_a_codeword():
    rng = np.random.default_rng(3)
    one = rng.integers(0, 1 << 23, 20000)
    other = one ^ (1 << rng.integers(0, 23, len(one)))
    own, near = nearby_codewords(one)[:, 0], nearby_codewords(other)
    assert (near == own[:, None]).any(axis=1).all()


def clusters(count, copies, seed=5):
    """Fingerprints around random centres, 0 to 3 bits away from each."""
    rng = np.random.default_rng(seed)
    centres = np.repeat(rng.integers(0, 1 << 63, count, dtype=np.uint64) * np.uint64(2), copies)
    for _ in range(3):
        flips = np.uint64(1) << rng.integers(0, 64, len(centres), dtype=np.uint64)
        centres = np.where(rng.random(len(centres)) < 0.7, centres ^ flips, centres)
    return np.unique(centres)


def linked(spark, prints, **options):
    rows = [(int(p), i) for i, p in enumerate(prints.view(np.int64).tolist())]
    links = near_links(spark.createDataFrame(rows, "fingerprint bigint, id bigint"), **options)
    found = {r.node: r.component for r in connected_components(links).collect()}
    return [found.get(i, i) for i in range(len(prints))], links.count()


def test_links_join_all_that_a_chain_joins(spark):
    prints = np.concatenate([clusters(150, 4), clusters(1, 900, 6)])
    near = np.bitwise_count(prints[:, None] ^ prints) <= 3
    names = np.arange(len(prints))
    while (low := np.where(near, names, len(names)).min(axis=1)).tolist() != names.tolist():
        names = low
    got, links = linked(spark, prints)
    assert got == names.tolist()
    assert links < 40 * len(prints)
    assert linked(spark, prints, key_block=50)[0] == names.tolist()


def test_segments_cover_the_fingerprint():
    assert [a for a, _ in SEGMENTS] == [0, 23, 46] and sum(n for _, n in SEGMENTS) == 64


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (3, None), (5, 4), (4, 5)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert got == {**{i: 10 for i in range(11, 41)}, **{i: 100 for i in range(101, 160)}, 5: 4}
