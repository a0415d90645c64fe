"""Arrow helpers shared by the text operators.

Documents reach Python as Arrow batches.  The helpers here cut a batch into
slices of bounded text size, find the words of a slice with whole-array
operations on its UTF-8 bytes, and hand the computed columns back to Spark, so
no step holds more than one slice of texts at a time or loops over characters.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tierframe.session import ship_package

#: Temporary arrays take up to about 50 bytes per byte of a slice.
SLICE_BYTES = 1 << 20
SLICE_ROWS = 1024

_BYTES = np.arange(256)
#: A-Z become a-z, every other byte stays as it is.
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
#: Bytes of white-space separated words: all but space, tab, line breaks, VT and FF.
NOT_SPACE = ~((_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13)))
#: Bytes of alphanumeric words after lower-casing: 0-9, a-z and all non-ASCII characters.
ALPHANUMERIC = ((_BYTES >= 48) & (_BYTES <= 57)) | ((LOWER >= 97) & (LOWER <= 122)) | (_BYTES >= 128)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of ``texts`` one after the other, and where each text
    starts (with the total length last).  A null counts as an empty text."""
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(texts.buffers()[1], kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    body = texts.buffers()[2]
    data = np.frombuffer(body, np.uint8)[offsets[0] : offsets[-1]] if body is not None and body.size else np.empty(0, np.uint8)
    return data, offsets - offsets[0]


class Words(NamedTuple):
    """The words of a slice of texts.

    Word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` has the words
    ``bounds[t]`` to ``bounds[t + 1]``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def strings(self) -> pa.Array:
        """The words as an Arrow array; only for words found without ``spaced``."""
        offsets = np.append(self.starts, len(self.data)).astype(np.int32)
        return pa.Array.from_buffers(pa.string(), len(self.starts), [None, pa.py_buffer(offsets), pa.py_buffer(self.data)])


def words(texts: pa.Array, inside_word: np.ndarray, spaced: bool = False, lower: bool = True) -> Words:
    """Find the maximal runs of bytes that ``inside_word`` marks, with A-Z in lower
    case unless ``lower`` is off.

    With ``spaced`` one space follows each word in ``data``, so that
    neighbouring words of a text can be read as one string.
    """
    data, offsets = text_bytes(texts)
    inside = inside_word[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    openings = offsets[:-1][offsets[:-1] < len(data)]
    first[openings] = inside[openings]
    bounds = np.searchsorted(np.flatnonzero(first), offsets)
    kept = inside
    if spaced:
        kept = inside.copy()
        kept[1:] |= inside[:-1]
    buffer = LOWER[data] if lower else data.copy()
    if spaced:
        buffer[~inside] = 32
    buffer = buffer[kept]
    starts = np.flatnonzero(first[kept])
    if not spaced:
        return Words(buffer, starts, np.append(starts[1:], len(buffer)) if len(starts) else starts, bounds)
    # A word ends where its bytes stop: at its space, or at the next text's first word.
    within = inside[kept]
    last = within.copy()
    last[:-1] &= ~within[1:] | first[kept][1:]
    return Words(buffer, starts, np.flatnonzero(last) + 1, bounds)


def slices(texts: pa.Array, most_bytes: int = SLICE_BYTES, most_rows: int = SLICE_ROWS) -> Iterator[tuple[int, int]]:
    """Row ranges ``(start, stop)`` of up to ``most_bytes`` of text and
    ``most_rows`` rows each; a longer single text is a range of its own."""
    _, offsets = text_bytes(texts)
    start = 0
    while start < len(texts):
        stop = int(np.searchsorted(offsets, offsets[start] + most_bytes, side="right")) - 1
        stop = min(max(stop, start + 1), start + most_rows, len(texts))
        yield start, stop
        start = stop


def map_batches(df: DataFrame, function: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema) -> DataFrame:
    """``mapInArrow`` with this package importable on the executors."""
    ship_package(df.sparkSession)
    return df.mapInArrow(function, schema)


def add_columns(
    df: DataFrame,
    text: str,
    new: str,
    compute: Callable[[pa.Array], Sequence[pa.Array]],
    keep: Sequence[str] | None = None,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns ``new`` (a DDL string) that ``compute`` makes from slices
    of column ``text``.

    ``keep`` names the input columns to return, by default all.  An input
    column with the name of a new one is replaced.
    """
    fields = StructType.fromDDL(new)
    kept = [c for c in (df.columns if keep is None else keep) if c not in fields.names]
    schema = StructType([df.schema[c] for c in kept] + fields.fields)
    source = df.select(*dict.fromkeys([*kept, text]))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(batch.schema.get_field_index(text))
            for start, stop in slices(column, slice_bytes):
                made = compute(column.slice(start, stop - start))
                rows = batch.slice(start, stop - start)
                arrays = [rows.column(rows.schema.get_field_index(c)) for c in kept]
                yield pa.RecordBatch.from_arrays([*arrays, *made], names=schema.names)

    return map_batches(source, run, schema)


def lists(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """A list column: row ``i`` holds ``values[bounds[i]:bounds[i + 1]]``."""
    values = values if isinstance(values, pa.Array) else pa.array(values)
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)
