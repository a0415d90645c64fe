"""Benchmark decontamination by Wu-Manber multi-pattern search over words.

Every run of ``window`` consecutive words of a benchmark item is a pattern; an
item with fewer words is one shorter pattern.  Patterns of equal length share
one search table:

* a *shift table*, indexed by the hash of the last two words read, tells how far
  the search may move on without missing a pattern;
* where the shift is zero, *suffix buckets* list the patterns that end in words
  of that hash;
* a direct comparison of all their words confirms each occurrence.

Words are compared as numbers given to the exact benchmark words, so equal
numbers mean equal words.  The tables come from the benchmark, not from the
documents; a benchmark of any size is cut into blocks of bounded size, one
broadcast and one pass over the documents each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierframe.llm.arrow_text import ALPHANUMERIC, add_columns, lists, words
from tierframe.session import cut_lineage
from tierframe.tables import read_table

WINDOW = 10
BLOCK_BYTES = 8 << 20
_LANE = 512

HIT_COLUMNS = "n_words bigint, n_hit bigint, hit_items array<string>, hit_spans array<struct<start:int,end:int>>"


class PatternTable:
    """Wu-Manber tables for patterns of one length: rows of word numbers."""

    def __init__(self, patterns: np.ndarray):
        self.patterns = patterns
        count, self.length = patterns.shape
        self.block = min(2, self.length)
        self.mask = np.int64((1 << max(12, int(np.ceil(np.log2(count * self.length + 1))) + 2)) - 1)
        self.shift = np.full(int(self.mask) + 1, self.length - self.block + 1, np.int32)
        for last in range(self.block - 1, self.length):
            np.minimum.at(self.shift, self._hash(patterns, last), self.length - 1 - last)
        suffix = self._hash(patterns, self.length - 1)
        self.bucket = np.argsort(suffix, kind="stable")
        self.first = np.searchsorted(suffix[self.bucket], np.arange(int(self.mask) + 2))

    def _hash(self, rows: np.ndarray, last: int) -> np.ndarray:
        return self._mix(rows[:, last - self.block + 1], rows[:, last])

    def _mix(self, before: np.ndarray, here: np.ndarray) -> np.ndarray:
        mixed = here.astype(np.int64) * 0x9E3779B1
        if self.block == 2:
            mixed += before.astype(np.int64) * 0x85EBCA6B
        return (mixed ^ (mixed >> 15)) & self.mask

    def search(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All occurrences in ``text``: pattern rows and their first positions.

        The text is read in lanes that advance together, each by its own
        shift; a lane covers the occurrences that end inside it.
        """
        at = np.arange(self.length - 1, len(text), _LANE)
        until = np.minimum(at + _LANE, len(text))
        found: list[tuple[np.ndarray, np.ndarray]] = []
        while len(at):
            key = self._mix(text[at - 1] if self.block == 2 else text[at], text[at])
            move = self.shift[key]
            stop = move == 0
            if stop.any():
                low, ends = self.first[key[stop]], at[stop]
                sizes = self.first[key[stop] + 1] - low
                places = np.repeat(low - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
                candidates, starts = self.bucket[places], np.repeat(ends, sizes) - self.length + 1
                for k in range(self.length):
                    same = self.patterns[candidates, k] == text[starts + k]
                    candidates, starts = candidates[same], starts[same]
                found.append((candidates, starts))
            at = at + np.maximum(move, 1)
            more = at < until
            at, until = at[more], until[more]
        if not found:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


class BenchmarkBlock:
    """Patterns of some benchmark items, ready to search documents for them."""

    def __init__(self, items: pa.Array, texts: pa.Array, window: int = WINDOW):
        found = words(texts, ALPHANUMERIC)
        coded = found.strings().dictionary_encode()
        self.vocabulary, numbers = coded.dictionary, coded.indices.to_numpy(zero_copy_only=False).astype(np.int32)
        self.items = items.to_pylist()
        of_item = np.repeat(np.arange(len(items)), np.diff(found.bounds))
        lengths = np.diff(found.bounds)[of_item] if len(of_item) else np.empty(0, np.int64)
        self.tables: list[tuple[PatternTable, np.ndarray, np.ndarray]] = []
        for length in range(1, window + 1):
            if length < window:
                starts = found.bounds[:-1][np.diff(found.bounds) == length]
            else:
                left = found.bounds[of_item + 1] - np.arange(len(of_item)) if len(of_item) else lengths
                starts = np.flatnonzero((lengths >= window) & (left >= window))
            if not len(starts):
                continue
            rows = numbers[starts[:, None] + np.arange(length)]
            patterns, which = np.unique(rows, axis=0, return_inverse=True)
            which = which.reshape(-1)
            order = np.argsort(which, kind="stable")
            bounds = np.searchsorted(which[order], np.arange(len(patterns) + 1))
            self.tables.append((PatternTable(patterns), of_item[starts][order], bounds))

    def mark(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Word bounds per text, the marks of hit words, and the distinct
        (text, item) pairs; then the bounds of those pairs per text."""
        found = words(texts, ALPHANUMERIC)
        n = len(texts)
        numbers = pc.fill_null(pc.index_in(found.strings(), value_set=self.vocabulary), len(self.vocabulary))
        numbers = numbers.to_numpy(zero_copy_only=False).astype(np.int32)
        # One place after each text holds a word no pattern has, so nothing spans two texts.
        of_text = np.repeat(np.arange(n), np.diff(found.bounds))
        place = np.arange(len(numbers)) + of_text
        line = np.full(len(numbers) + n, len(self.vocabulary), np.int32)
        line[place] = numbers
        text_of_place = np.repeat(np.arange(n), np.diff(found.bounds) + 1)
        change = np.zeros(len(line) + 1, np.int64)
        pairs = [np.empty(0, np.int64)]
        for table, item_of, bounds in self.tables:
            pattern, start = table.search(line)
            np.add.at(change, start, 1)
            np.add.at(change, start + table.length, -1)
            seen = np.unique(text_of_place[start] * np.int64(len(bounds)) + pattern)
            text, pattern = seen // len(bounds), seen % len(bounds)
            sizes = bounds[pattern + 1] - bounds[pattern]
            places = np.repeat(bounds[pattern] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            pairs.append(np.repeat(text, sizes) * np.int64(max(1, len(self.items))) + item_of[places])
        hit = (np.cumsum(change[:-1]) > 0)[place]
        pair = np.unique(np.concatenate(pairs))
        text, item = np.divmod(pair, max(1, len(self.items)))
        return found.bounds, hit, item, np.searchsorted(text, np.arange(n + 1)), of_text


def benchmark_blocks(
    benchmark: DataFrame, item: str, text: str, window: int, block_bytes: int
) -> Iterator[BenchmarkBlock]:
    """Read the benchmark in blocks of about ``block_bytes`` of text; the driver
    holds one block at a time."""
    ids: list[str | None] = []
    texts: list[str] = []
    size, read = 0, 0
    rows = benchmark.select(F.col(item).cast("string"), F.col(text)).where(F.col(text).isNotNull())
    for name, body in rows.toLocalIterator():
        ids.append(name)
        texts.append(body)
        size, read = size + len(body), read + 1
        if size >= block_bytes:
            yield BenchmarkBlock(pa.array(ids, pa.string()), pa.array(texts, pa.string()), window)
            ids, texts, size = [], [], 0
    if ids or not read:
        yield BenchmarkBlock(pa.array(ids, pa.string()), pa.array(texts, pa.string()), window)


def _search_with(block: Broadcast):
    def compute(texts: pa.Array) -> list[pa.Array]:
        marks = block.value
        bounds, hit, item, item_bounds, of_text = marks.mark(texts)
        total = np.concatenate([[0], np.cumsum(hit)])
        alone = np.concatenate([[True], (of_text[1:] != of_text[:-1]) | ~(hit[1:] & hit[:-1]), [True]])
        opens, closes = np.flatnonzero(hit & alone[: len(hit)]), np.flatnonzero(hit & alone[1 : len(hit) + 1]) + 1
        base = bounds[of_text[opens]]
        spans = pa.StructArray.from_arrays(
            [pa.array(opens - base, pa.int32()), pa.array(closes - base, pa.int32())], names=["start", "end"]
        )
        names = pa.array(marks.items, pa.string()).take(pa.array(item, pa.int64()))
        return [
            pa.array(np.diff(bounds), pa.int64()),
            pa.array(total[bounds[1:]] - total[bounds[:-1]], pa.int64()),
            lists(names, item_bounds),
            lists(spans, np.searchsorted(opens, bounds)),
        ]

    return compute


def find_benchmark_words(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Mark the words of each document that repeat a benchmark item.

    Returns ``docs`` with ``n_words``, ``n_hit`` (words inside an occurrence),
    ``hit_items`` (ids of the items with occurrences, as distinct strings in
    string order) and ``hit_spans`` (merged word ranges, end excluded).  Columns
    of ``docs`` with these names are replaced.

    Words are lower-cased runs of digits, letters a-z and non-ASCII characters.
    A null or wordless document has no words and no hits; a null or wordless
    item and an empty benchmark hit nothing.  An item without an id marks words
    but is not listed.  Repeated documents are marked each, repeated items once.
    """
    spark = docs.sparkSession
    marked = None
    for block in benchmark_blocks(benchmark, item, item_text, window, block_bytes):
        shared = spark.sparkContext.broadcast(block)
        if marked is None:
            marked = add_columns(docs, text, HIT_COLUMNS, _search_with(shared))
        else:
            marked = _merge_hits(cut_lineage(marked), text, _search_with(shared))
    items = F.array_sort(F.array_distinct(F.filter("hit_items", lambda i: i.isNotNull())))
    return marked.withColumn("hit_items", items)


def _merge_hits(marked: DataFrame, text: str, compute) -> DataFrame:
    """Search once more and join the new hits with those found so far."""
    earlier = {"hit_items": "__items", "hit_spans": "__spans"}
    again = add_columns(marked.withColumnsRenamed(earlier), text, HIT_COLUMNS, compute)
    spans = F.array_sort(F.concat("__spans", "hit_spans"))
    start = F.struct(F.lit(0).alias("start"), F.lit(0).alias("end"))
    merged = F.aggregate(
        spans,
        F.struct(F.slice(F.array(start), 1, 0).alias("done"), F.lit(None).cast("struct<start:int,end:int>").alias("open")),
        lambda state, span: F.when(
            state.open.isNull(), F.struct(state.done.alias("done"), span.alias("open"))
        )
        .when(
            span.start <= state.open.end,
            F.struct(
                state.done.alias("done"),
                F.struct(state.open.start.alias("start"), F.greatest(state.open.end, span.end).alias("end")).alias("open"),
            ),
        )
        .otherwise(F.struct(F.concat(state.done, F.array(state.open)).alias("done"), span.alias("open"))),
        lambda state: F.when(state.open.isNull(), state.done).otherwise(F.concat(state.done, F.array(state.open))),
    )
    return (
        again.withColumn("hit_spans", merged)
        .withColumn("hit_items", F.concat("__items", "hit_items"))
        .withColumn("n_hit", F.aggregate("hit_spans", F.lit(0).cast("bigint"), lambda n, s: n + s.end - s.start))
        .drop("__items", "__spans")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items, one row per document:
    word counts, the items found and a digest of their ids."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    marked = find_benchmark_words(docs, read_table(spark, data_dir, "benchmark"))
    return marked.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("hit_items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "hit_spans",
    )
