"""Passes over groups of rows that must be read in order, in bounded memory.

A digest of a whole conversation, or of a long list of ids, needs its parts one after
the other.  Rows are brought together by key and sorted within their partitions, where
Spark can spill, and then stream through one function that remembers only where it is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from tierframe.llm.arrow_text import map_batches


def in_order(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """``df`` with the rows of each key in one partition, together and in ``order``."""
    return df.repartition(*keys).sortWithinPartitions(*keys, *order)


def joined_digests(ordered: DataFrame, keys: Sequence[str], part: str, separator: str, out: str) -> DataFrame:
    """Per key the lower-case SHA-256 of its ``part`` strings joined by ``separator``.

    The rows of a key must follow one another, as ``in_order`` leaves them.
    """
    schema = StructType([*(ordered.schema[key] for key in keys), StructField(out, StringType())])
    between = separator.encode()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            done = []
            columns = [batch.column(i).to_pylist() for i in range(len(keys))]
            for *key, text in zip(*columns, batch.column(len(keys)).to_pylist()):
                if key == current:
                    digest.update(between)
                else:
                    if digest is not None:
                        done.append((*current, digest.hexdigest()))
                    current, digest = key, hashlib.sha256()
                digest.update(text.encode())
            yield _rows(done, batch.schema)
        if digest is not None:
            yield _rows([(*current, digest.hexdigest())], batch.schema)

    def _rows(rows: list[tuple], given: pa.Schema) -> pa.RecordBatch:
        types = [*(given.field(i).type for i in range(len(keys))), pa.string()]
        columns = zip(*rows) if rows else [[] for _ in types]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=schema.names)

    return map_batches(ordered.select(*keys, part), run, schema)
