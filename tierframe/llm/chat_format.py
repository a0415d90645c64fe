"""Formatting conversations for training, with a loss mask aligned by offsets.

A conversation is rendered as one string, encoded once, and the tokens' character
offsets are matched with the sorted spans of the assistant's texts by binary
search.  Every turn reads

    <|im_start|>role<|im_sep|>text<|im_end|>

The three marks are tokens of their own, so no token reaches over the edge of a
text.  Inside roles and texts, ``<|`` is written with a backslash between its two
characters (and one more where there are some already), so a text that quotes a
mark can't end its turn, and ``unescape`` gives back the exact text.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierframe.llm.arrow_text import lists, map_batches, slices

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
LOSS_ROLES = ("assistant",)
TOKENIZER_FILE = "byte_bpe_50k.json"


def escape(text: Column) -> Column:
    """``text`` with a backslash added to each ``<|``, ``<\\|``, ``<\\\\|`` and so on."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def render_conversations(
    turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``roles``.

    Turns are in order of ``turn``, nulls first; ties are ordered by role and
    text, so reruns agree, and repeated rows are turns each.  A null role or text
    is empty.  Rows without a conversation id form one conversation.
    """
    said = F.struct(
        F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text")
    )
    rendered = F.concat(F.lit(START), escape(F.col("t.role")), F.lit(SEPARATOR), escape(F.col("t.text")), F.lit(END))
    return (
        turns.select(F.col(conv_id).alias("conv_id"), said.alias("t"))
        .withColumn("t", F.struct("t.turn", "t.role", "t.text", rendered.alias("rendered")))
        .groupBy("conv_id")
        .agg(F.array_sort(F.collect_list("t")).alias("t"))
        .select("conv_id", F.array_join("t.rendered", "").alias("formatted"), F.col("t.role").alias("roles"))
    )


@lru_cache(maxsize=2)
def _tokenizer(definition: str):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.add_special_tokens([START, SEPARATOR, END])
    return tokenizer


def loss_spans(formatted: str, roles: list[str], loss_roles: tuple[str, ...]) -> np.ndarray:
    """Start and end of each text whose role counts for the loss, in order."""
    spans, at = [], 0
    for role in roles:
        start = formatted.index(SEPARATOR, at) + len(SEPARATOR)
        end = formatted.index(END, start)
        if role in loss_roles and end > start:
            spans.append((start, end))
        at = end + len(END)
    return np.array(spans, np.int64).reshape(-1, 2)


def loss_mask(offsets: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Which tokens (``offsets``: start and end) overlap one of the sorted spans."""
    if not len(spans) or not len(offsets):
        return np.zeros(len(offsets), bool)
    following = np.searchsorted(spans[:, 1], offsets[:, 0], side="right")
    inside = np.minimum(following, len(spans) - 1)
    return (following < len(spans)) & (spans[inside, 0] < offsets[:, 1])


def encode_conversations(rendered: DataFrame, tokenizer_file: str, loss_roles: tuple[str, ...] = LOSS_ROLES) -> DataFrame:
    """Rendered conversations with ``token_ids``, ``loss_mask`` (per token) and
    ``loss_spans``, the merged character ranges that the masked tokens cover.

    ``tokenizer_file`` is a byte-level BPE in the tokenizers library's format; it is
    read here and broadcast.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = rendered.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition.value)
        for batch in batches:
            for start, stop in slices(batch.column(1), 1 << 20):
                rows = batch.slice(start, stop - start)
                texts, roles = rows.column(1).to_pylist(), rows.column(2).to_pylist()
                ids, masks, covered = [], [], []
                for text, spoken, encoding in zip(texts, roles, tokenizer.encode_batch(texts, add_special_tokens=False)):
                    offsets = np.array(encoding.offsets, np.int64).reshape(-1, 2)
                    mask = loss_mask(offsets, loss_spans(text, spoken, loss_roles))
                    ids.append(np.array(encoding.ids, np.int32))
                    masks.append(mask)
                    covered.append(_merged(offsets[mask]))
                ends = np.concatenate([[0], np.cumsum([len(x) for x in ids])])
                parts = np.concatenate(covered)
                spans = pa.StructArray.from_arrays([pa.array(parts[:, k], pa.int32()) for k in (0, 1)], names=["start", "end"])
                yield pa.RecordBatch.from_arrays(
                    [
                        *rows.columns[:2],
                        lists(np.concatenate(ids), ends),
                        lists(np.concatenate(masks), ends),
                        lists(spans, np.concatenate([[0], np.cumsum([len(x) for x in covered])])),
                    ],
                    names=["conv_id", "formatted", "token_ids", "loss_mask", "loss_spans"],
                )

    kind = rendered.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {kind}, formatted string, token_ids array<int>, loss_mask array<boolean>, loss_spans array<struct<start:int,end:int>>"
    return map_batches(rendered.select("conv_id", "formatted", "roles"), run, schema)


def _merged(offsets: np.ndarray) -> np.ndarray:
    """Sorted ranges joined where they touch or share a character."""
    if not len(offsets):
        return offsets
    reach = np.maximum.accumulate(offsets[:, 1])
    first = np.concatenate([[True], offsets[1:, 0] > reach[:-1]])
    return np.stack([offsets[first, 0], reach[np.append(np.flatnonzero(first)[1:] - 1, len(offsets) - 1)]], axis=1)


def format_conversations(turns: DataFrame, tokenizer_dir: str | None = None, **columns) -> DataFrame:
    """Conversations ready for training: ``conv_id, formatted, token_ids,
    loss_mask, loss_spans``.

    The tokenizer file lies in ``tokenizer_dir``, by default the folder that the
    environment variable TOKENIZER_DIR names.  ``columns`` and the rules for odd
    rows are those of ``render_conversations``; no turns give no rows.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return encode_conversations(render_conversations(turns, **columns), os.path.join(folder, TOKENIZER_FILE))


def read_back(formatted: DataFrame) -> DataFrame:
    """What formatted conversations say, read from the strings alone: ``conv_id,
    n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars``.

    The digests are of the turns (role, line break, text, line break each) and of
    all text under the loss mask, both unescaped.
    """
    pieces = F.split("formatted", r"<\|im_start\|>")
    turns = F.slice(pieces, F.lit(2), F.size(pieces) - 1)

    def turn(piece: Column) -> Column:
        body = F.substring_index(piece, END, 1)
        role = F.substring_index(body, SEPARATOR, 1)
        return F.concat(unescape(role), F.lit("\n"), unescape(F.substring_index(body, SEPARATOR, -1)), F.lit("\n"))

    under_mask = F.transform(
        "loss_spans", lambda span: unescape(F.substring(F.col("formatted"), span.start + 1, span.end - span.start))
    )
    return formatted.withColumn("_loss", F.array_join(under_mask, "")).select(
        "conv_id",
        F.size(turns).cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(F.transform(turns, turn), ""), 256).alias("turns_sha256"),
        F.length("_loss").cast("bigint").alias("loss_chars"),
        F.sha2("_loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
