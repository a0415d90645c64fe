"""Near-duplicate groups by SimHash fingerprints and Golay-code keys.

A document's 64-bit fingerprint has bit *i* set when more than half of its
shingle hashes have it set.  Two documents are linked when their fingerprints
differ in at most ``max_bits`` (up to 3) bits.

Candidates come from the perfect binary Golay code, in which every 23-bit word
lies within 3 bits of exactly one codeword.  A fingerprint is cut into segments
of 23, 23 and 18 bits.  Three errors spread over three segments leave two
segments with at most one error each, and two 23-bit words that differ in at most
one bit always share a codeword within 4 bits of both.  So each pair of segments
gives keys made of one segment's own codeword and the other's nearby codewords
(one or six), 32 keys in all on average, and linked fingerprints share a key.

Fingerprints that share a key are compared exactly.  Equal fingerprints are
merged first, each key's links are reduced to a spanning forest where they are
found, and a key with very many fingerprints is cut into blocks that are compared
block against block in separate tasks, so no task holds or emits all pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierframe.llm.arrow_text import NOT_SPACE, add_columns, map_batches, words
from tierframe.llm.components import connected_components
from tierframe.session import cut_lineage
from tierframe.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
KEY_BLOCK = 8192

#: First bit and length of the three fingerprint segments.
SEGMENTS = ((0, 23), (23, 23), (46, 18))
#: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1, which generates the (23, 12) Golay code.
GENERATOR = 0b110001110101


def _fingerprints(shingle: int):
    def compute(texts: pa.Array) -> list[pa.Array]:
        found = words(texts, NOT_SPACE, spaced=True)
        data, digest = found.data.tobytes(), xxhash.xxh64_intdigest
        prints = np.zeros(len(texts), np.uint64)
        for row in np.flatnonzero(np.diff(found.bounds)):
            first, last = found.bounds[row], found.bounds[row + 1]
            size = min(shingle, last - first)
            starts, ends = found.starts[first : last - size + 1].tolist(), found.ends[first + size - 1 : last].tolist()
            hashes = np.fromiter((digest(data[a:b], SEED) for a, b in zip(starts, ends)), ">u8", len(starts))
            ones = np.zeros(64, np.int64)
            for at in range(0, len(hashes), 1 << 16):
                part = hashes[at : at + (1 << 16)]
                ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int32)
            prints[row] = np.packbits(2 * ones > len(hashes)).view(">u8")[0]
        return [pa.array(prints.view(np.int64))]

    return compute


def with_fingerprints(docs: DataFrame, text: str = "text", shingle: int = SHINGLE_WORDS, keep=None) -> DataFrame:
    """``docs`` with ``fingerprint``, the 64 SimHash bits as a long.

    Shingles are ``shingle`` lower-cased white-space separated words, repeats
    counted, joined by a space and hashed with XXH64 (seed 42).  A shorter text
    is one shingle; a null or blank one has fingerprint zero.
    """
    return add_columns(docs, text, "fingerprint bigint", _fingerprints(shingle), keep)


@lru_cache(maxsize=1)
def _golay_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Remainders of the low 12 and high 11 bits, and per remainder the error
    patterns of up to 4 bits: one or six, the first repeated to fill the row."""

    def remainders(values: np.ndarray) -> np.ndarray:
        left = values.copy()
        for bit in range(22, 10, -1):
            left ^= ((left >> bit) & 1) * (GENERATOR << (bit - 11))
        return left

    low, high = remainders(np.arange(1 << 12)), remainders(np.arange(1 << 11) << 12)
    near: list[list[int]] = [[] for _ in range(1 << 11)]
    for weight in range(5):
        errors = np.array([sum(1 << b for b in bits) for bits in combinations(range(23), weight)])
        for error, rest in zip(errors.tolist(), remainders(errors).tolist()):
            near[rest].append(error)
    width = max(map(len, near))
    return low, high, np.array([row + row[:1] * (width - len(row)) for row in near])


def nearby_codewords(segment: np.ndarray) -> np.ndarray:
    """Numbers of the Golay codewords within 4 bits of each 23-bit word, its own
    codeword (within 3 bits) first."""
    low, high, near = _golay_tables()
    return (segment[:, None] ^ near[low[segment & 0xFFF] ^ high[segment >> 12]]) >> 11


def _keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints, ids = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        bits = prints.view(np.uint64)
        near = [nearby_codewords(((bits >> np.uint64(a)) & np.uint64((1 << n) - 1)).astype(np.int64)) for a, n in SEGMENTS]
        keys = []
        for pair, (i, j) in enumerate(combinations(range(3), 2)):
            both = [(near[i][:, :1], near[j]), (near[i], near[j][:, :1])]
            keys += [(pair << 24) | (a << 12) | b for a, b in both]
        table = np.sort(np.concatenate(keys, axis=1), axis=1)
        fresh = np.ones(table.shape, bool)
        fresh[:, 1:] = table[:, 1:] != table[:, :-1]
        row = np.nonzero(fresh)[0]
        columns = [pa.array(table[fresh].astype(np.int32)), pa.array(prints[row]), pa.array(ids[row])]
        yield pa.RecordBatch.from_arrays(columns, names=["key", "fingerprint", "id"])


def spanning_links(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all fingerprints which a chain of near pairs joins, one
    fewer than each chain has members: a walk that takes, at each step, all
    fingerprints near the current one that it has not seen."""
    left, source, target = np.arange(len(prints)), [], []
    while len(left):
        waiting, left = [int(left[0])], left[1:]
        while waiting and len(left):
            here = waiting.pop()
            close = np.bitwise_count(prints[left] ^ prints[here]) <= max_bits
            if close.any():
                found, left = left[close], left[~close]
                source.append(np.full(len(found), here))
                target.append(found)
                waiting.extend(found.tolist())
    if not source:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return np.concatenate(source), np.concatenate(target)


def _compare(max_bits: int):
    """Compare the fingerprints of each key; rows come sorted by key."""

    def links_of(keys: np.ndarray, prints: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]).any(axis=1)]))
        sizes = np.diff(np.append(starts, len(keys)))
        group = np.repeat(np.arange(len(starts)), sizes)
        small = np.flatnonzero(sizes[group] <= 16)
        pairs = [(np.empty(0, np.int64), np.empty(0, np.int64))]
        for step in range(1, 16):
            here = small[small + step < len(keys)]
            here = here[group[here + step] == group[here]]
            if not len(here):
                break
            here = here[np.bitwise_count(prints[here] ^ prints[here + step]) <= max_bits]
            pairs.append((here, here + step))
        for at in np.flatnonzero(sizes > 16):
            a, b = spanning_links(prints[starts[at] : starts[at] + sizes[at]], max_bits)
            pairs.append((a + starts[at], b + starts[at]))
        a, b = (np.concatenate([p[k] for p in pairs]) for k in (0, 1))
        ends = np.unique(np.sort(np.stack([ids[a], ids[b]], axis=1), axis=1), axis=0)
        return pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], names=["a", "b"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[list[np.ndarray]] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = np.stack([batch.column(k).to_numpy() for k in range(3)], axis=1)
            rows = [keys, batch.column(3).to_numpy().view(np.uint64), batch.column(4).to_numpy()]
            last = np.flatnonzero((keys != keys[-1]).any(axis=1))
            cut = int(last[-1]) + 1 if len(last) else 0
            if cut or (waiting and (waiting[-1][0][-1] != keys[0]).any()):
                waiting.append([r[:cut] for r in rows])
                yield links_of(*(np.concatenate(part) for part in zip(*waiting)))
                waiting = []
            waiting.append([r[cut:] for r in rows])
        if waiting:
            yield links_of(*(np.concatenate(part) for part in zip(*waiting)))

    return run


def near_links(prints: DataFrame, max_bits: int = MAX_BITS, key_block: int = KEY_BLOCK) -> DataFrame:
    """Links ``a, b`` (ids) between distinct fingerprints at most ``max_bits``
    apart, enough to join every two that a chain of such links joins.

    ``prints`` has one row per distinct ``fingerprint`` with an ``id``.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("the Golay keys find fingerprints that differ in 0 to 3 bits")
    keys = map_batches(prints.select("fingerprint", "id"), _keys, "key int, fingerprint bigint, id bigint")
    crowded = keys.groupBy("key").count().where(F.col("count") > key_block)
    crowded = crowded.select("key", F.ceil(F.col("count") / key_block).cast("int").alias("blocks"))
    blocks = F.coalesce("blocks", F.lit(1))
    own = F.pmod(F.xxhash64("fingerprint"), blocks).cast("int")
    dealt = (
        keys.join(crowded, "key", "left")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .select("key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "fingerprint", "id")
        .repartition("key", "low", "high")
        .sortWithinPartitions("key", "low", "high")
    )
    return map_batches(dealt, _compare(max_bits), "a bigint, b bigint").distinct()


def _linked(prints: DataFrame, max_bits: int) -> DataFrame:
    """``fingerprint, group`` for every fingerprint; those that a chain of links joins
    share their group, which is the smallest of them."""
    distinct = cut_lineage(prints.select("fingerprint", F.col("fingerprint").alias("id")).distinct())
    found = connected_components(near_links(distinct, max_bits))
    return distinct.join(found, distinct["id"] == found["node"], "left").select(
        "fingerprint", F.coalesce("component", "id").alias("group")
    )


def near_duplicate_groups(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """The near-duplicate group of each document: ``doc_id, fingerprint,
    component_id``.

    ``component_id`` is the smallest document id that a chain of links reaches,
    the document's own included.  Null and blank texts share fingerprint zero
    and are linked like any other.  Documents that share an id are grouped each
    by its own text.  A document without an id gets the smallest id of its group, or
    null where none has one.  Other columns don't matter, whatever their names.
    """
    prints = cut_lineage(with_fingerprints(docs, text, shingle, keep=[doc_id]))
    least = prints.groupBy("fingerprint").agg(F.min(doc_id).alias("least"))
    linked = cut_lineage(_linked(prints, max_bits).join(least, "fingerprint"))
    first = linked.groupBy("group").agg(F.min("least").cast("bigint").alias("component_id"))
    return prints.join(linked.join(first, "group").select("fingerprint", "component_id"), "fingerprint").select(
        doc_id, "fingerprint", "component_id"
    )


def one_of_each_group(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """One document of each near-duplicate group, with all its columns.

    The one with the smallest id stays, documents without an id coming last.  Groups are
    made of texts, never of ids, so no text is lost because its id occurs twice.
    """
    same = [F.xxhash64(doc_id, text).alias("_key_a"), F.xxhash64(F.lit(1), text, doc_id).alias("_key_b")]
    keyed = docs.select("*", *same)
    prints = cut_lineage(with_fingerprints(keyed, text, shingle, keep=[doc_id, "_key_a", "_key_b"]))
    first = F.min(F.struct(F.isnull(doc_id).alias("nameless"), F.col(doc_id).alias("id"), "_key_a", "_key_b")).alias("first")
    found = prints.groupBy("fingerprint").agg(first).join(_linked(prints, max_bits), "fingerprint")
    kept = found.groupBy("group").agg(F.min("first").alias("first")).select("first._key_a", "first._key_b")
    keys = ["_key_a", "_key_b"]
    return keyed.join(kept, keys, "left_semi").dropDuplicates(keys).select(*(keyed[c] for c in docs.columns))


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document, with its fingerprint in hex."""
    docs = read_table(spark, data_dir, "documents")
    groups = near_duplicate_groups(docs)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
