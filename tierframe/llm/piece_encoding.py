"""SentencePiece encoding that keeps track of the original text, and decoding.

A SentencePiece model rewrites a text before it splits it: its compiled character map
replaces, from left to right, the longest entry that starts at each place, and then
spaces are trimmed, written as the word-start sign and added in front.  Here that
normalisation is done apart from the splitting, so that it can record where every
byte it writes comes from.  The model, with its own normalisation switched off, splits
the result; the length of each piece then leads back to the bytes of the original text.

No piece of the usual models holds a word start after another character.  A word is then
split the same way wherever it stands, so each task splits its distinct words once.
"""

from __future__ import annotations

import os
import re
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from sentencepiece import sentencepiece_model_pb2

from tierframe.llm.arrow_text import add_columns, lists, map_batches
from tierframe.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"
WORD_START = "▁"
#: A task remembers the pieces of words of up to so many characters, and forgets them
#: all when they add up to more than the second number.
LONGEST_KEPT = 64
MOST_KEPT = 1 << 22
#: Bytes of text, and tokens, that a task works on at a time.
SLICE_BYTES = 1 << 19
SLICE_TOKENS = 1 << 18

_USER_DEFINED = sentencepiece_model_pb2.ModelProto.SentencePiece.USER_DEFINED


def _character_starts(data: np.ndarray) -> np.ndarray:
    """For each byte of UTF-8 ``data``, where its character starts."""
    return np.maximum.accumulate(np.where((data & 0xC0) != 0x80, np.arange(len(data)), 0))


class Normaliser:
    """A model's normalisation of texts, with the origin of every byte."""

    def __init__(self, model: sentencepiece_model_pb2.ModelProto):
        self.spec = model.normalizer_spec
        self.prefix = self.spec.add_dummy_prefix
        self.suffix = model.trainer_spec.treat_whitespace_as_suffix
        self.space = (WORD_START if self.spec.escape_whitespaces else " ").encode()
        # A symbol of the user's stays as it is, even where a longer entry of the map starts.
        kept = tuple(piece.piece for piece in model.pieces if piece.type == _USER_DEFINED)
        rules = []
        if self.spec.precompiled_charsmap:
            library = sentencepiece.SentencePieceNormalizer(model_proto=model.SerializeToString())
            rules = [(old, new) for old, new in library.decompile() if not old.startswith(kept)]
        self.rules = None
        if rules or kept:
            self.rules = ahocorasick.Automaton()
            for old, new in [*rules, *((symbol, symbol) for symbol in kept)]:
                self.rules.add_word(old, (len(old), new))
            self.rules.make_automaton()

    def _map(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The text after the character map, and the origin of its bytes."""
        source = np.frombuffer(text.encode(), np.uint8)
        origin = _character_starts(source)
        if self.rules is None:
            return source, origin
        starts = np.append(np.flatnonzero((source & 0xC0) != 0x80), len(source))
        written, origins, done = [], [], 0
        for last, (length, new) in self.rules.iter_long(text):
            first, end = starts[last + 1 - length], starts[last + 1]
            new = np.frombuffer(new.encode(), np.uint8)
            written += [source[done:first], new]
            origins += [origin[done:first], np.full(len(new), first)]
            done = end
        return np.concatenate([*written, source[done:]]), np.concatenate([*origins, origin[done:]])

    def __call__(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The normalised text's bytes, and for each of them and for the end the byte of
        ``text`` that it comes from."""
        data, origin = self._map(text)
        end = len(text.encode())
        blank = data == 32
        trim = self.spec.remove_extra_whitespaces
        if trim:
            repeated = blank & np.append(True, blank)[:-1]
            data, origin, blank = data[~repeated], origin[~repeated], blank[~repeated]
        signed = self.prefix and (len(data) or (text and not trim))
        # Every space becomes the bytes of the space sign, all of the same origin.
        sign = np.frombuffer(self.space, np.uint8)
        widths = np.where(blank, len(sign), 1)
        places = (np.cumsum(widths) - widths)[blank]
        data, origin = np.repeat(data, widths), np.repeat(origin, widths)
        for k, byte in enumerate(sign):
            data[places + k] = byte
        if signed and not self.suffix:
            first = origin[0] if trim else 0
            data, origin = np.append(sign, data), np.append([first] * len(sign), origin)
        while trim and data[-len(sign) :].tobytes() == self.space:
            end, data, origin = origin[-len(sign)], data[: -len(sign)], origin[: -len(sign)]
        if signed and self.suffix:
            data, origin = np.append(data, sign), np.append(origin, [end] * len(sign))
        return data, np.append(origin, end).astype(np.int32)


class PieceEncoder:
    """Encodes and decodes with one model; pickled as the model file's bytes."""

    def __init__(self, definition: bytes):
        self.definition = definition
        self.library = sentencepiece.SentencePieceProcessor(model_proto=definition)
        model = sentencepiece_model_pb2.ModelProto.FromString(definition)
        self.normalise = Normaliser(model)
        self.cut_at_words = not any(re.search(f"[^{WORD_START}]{WORD_START}", piece.piece) for piece in model.pieces)
        plain = sentencepiece_model_pb2.ModelProto.FromString(definition)
        plain.normalizer_spec.Clear()
        plain.normalizer_spec.name = "identity"
        for setting in ("add_dummy_prefix", "remove_extra_whitespaces", "escape_whitespaces"):
            setattr(plain.normalizer_spec, setting, False)
        self.splitter = sentencepiece.SentencePieceProcessor(model_proto=plain.SerializeToString())
        ids = range(len(self.library))
        self.widths = np.array([1 if self.library.is_byte(i) else len(self.library.id_to_piece(i).encode()) for i in ids])
        self.unknown = self.library.unk_id()
        self.known: dict[str, bytes] = {}
        self.kept = 0

    def __reduce__(self):
        return PieceEncoder, (self.definition,)

    def _split(self, words: list[str]) -> list[bytes]:
        """Ids and widths in bytes of each word's pieces, as pairs of 32-bit numbers."""
        if self.kept > MOST_KEPT:
            self.known.clear()
            self.kept = 0
        known = self.known
        new = [word for word in words if word not in known]
        found = self.splitter.encode(new, num_threads=1)
        counts = [len(ids) for ids in found]
        ids = np.fromiter(chain.from_iterable(found), np.int32, sum(counts))
        widths = self.widths[ids]
        if self.unknown in ids:
            pieces = chain.from_iterable(self.splitter.encode(new, out_type=str, num_threads=1))
            widths = np.where(ids == self.unknown, [len(piece.encode()) for piece in pieces], widths)
        pairs = np.stack([ids, widths], axis=1).astype(np.int32).tobytes()
        made, end = {}, 0
        for word, count in zip(new, counts):
            start, end = end, end + 8 * count
            if len(word) > LONGEST_KEPT:
                made[word] = pairs[start:end]
            else:
                known[word] = pairs[start:end]
                self.kept += len(word)
        return [known[word] if word in known else made[word] for word in words]

    def _word_starts(self, data: np.ndarray, texts: np.ndarray) -> np.ndarray:
        """Where the parts of normalised texts begin that can be split alone."""
        if not self.cut_at_words:
            return texts
        first, second, third = WORD_START.encode()
        signs = np.flatnonzero((data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third))
        begins = np.zeros(len(data), bool)
        begins[signs] = True
        begins[signs[1:][np.diff(signs) == 3]] = False
        begins[texts] = True
        return np.flatnonzero(begins)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Token ids of ``texts`` one after the other, each with the end id last; the
        byte of its text at which each token starts, which is where the one before ends;
        and where each text's tokens start (with the number of tokens last)."""
        normal = [self.normalise(text) for text in texts]
        data = np.concatenate([data for data, _ in normal])
        origin = np.concatenate([origin for _, origin in normal])
        bounds = np.concatenate([[0], np.cumsum([len(data) for data, _ in normal])])
        starts = self._word_starts(data, bounds[:-1][np.diff(bounds) > 0])
        offsets = np.append(starts, len(data)).astype(np.int32)
        words = pa.Array.from_buffers(pa.string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
        coded = words.dictionary_encode()
        split = self._split(coded.dictionary.to_pylist())
        sizes = np.array([len(pairs) // 8 for pairs in split], np.int64)
        pairs = np.frombuffer(b"".join(split), np.int32).reshape(-1, 2)

        # Lay the pieces of the words out in the order in which the words stand.
        codes = coded.indices.to_numpy(zero_copy_only=False)
        counts = sizes[codes]
        ends = np.cumsum(counts)
        shift = (np.cumsum(sizes) - sizes)[codes] - (ends - counts)
        ids, widths = pairs[np.arange(counts.sum()) + np.repeat(shift, counts)].T
        reach = np.cumsum(widths, dtype=np.int64)

        # Each text has one more token, and one more origin, than its pieces and bytes.
        tokens = np.searchsorted(reach, bounds, side="right")
        number = np.repeat(np.arange(len(texts)), np.diff(tokens))
        firsts = tokens + np.arange(len(texts) + 1)
        place = np.arange(len(ids)) + number
        all_ids = np.full(firsts[-1], self.library.eos_id(), np.int32)
        starts = np.empty(firsts[-1], np.int32)
        all_ids[place] = ids
        starts[place] = origin[reach - widths + number]
        starts[firsts[1:] - 1] = origin[bounds[1:] + np.arange(len(texts))]
        return all_ids, starts, firsts

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """The text that the library makes of each run of ``ids`` between two bounds."""
        return pa.array([self.library.decode(ids[a:b].tolist()) if b > a else "" for a, b in zip(bounds, bounds[1:])], pa.string())


def encode_texts(docs: DataFrame, model: bytes, text: str = "text", keep=None, with_decoded: bool = False) -> DataFrame:
    """``docs`` with ``token_ids`` and ``token_starts``, the byte of the UTF-8 text at
    which each token starts.  A token ends where the next one starts.

    The ids are those of the SentencePiece library without sampling, with the end id
    alone added; it starts where the last token ends.  A character split into byte
    tokens belongs to their last one.  A null or empty text has the end id only.

    ``with_decoded`` adds ``decoded``, the text that the ids decode to, which saves a pass
    of ``decode_tokens``.  Columns of ``docs`` with these names are replaced; repeated rows
    are encoded each.  ``model`` is the content of a model file; it is broadcast.
    """
    shared = docs.sparkSession.sparkContext.broadcast(PieceEncoder(model))

    def compute(texts: pa.Array) -> list[pa.Array]:
        ids, starts, bounds = shared.value.encode([value or "" for value in texts.to_pylist()])
        return [lists(ids, bounds), lists(starts, bounds)] + ([shared.value.decode(ids, bounds)] if with_decoded else [])

    new = "token_ids array<int>, token_starts array<int>" + (", decoded string" if with_decoded else "")
    return add_columns(docs, text, new, compute, keep, SLICE_BYTES)


def decode_tokens(encoded: DataFrame, model: bytes, token_ids: str = "token_ids") -> DataFrame:
    """``encoded`` with ``decoded``, the text that the library makes of ``token_ids``.

    No ids, or null, give an empty text.  A column named ``decoded`` is replaced.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(PieceEncoder(model))
    source = encoded.drop("decoded")
    schema = StructType.fromDDL("decoded string")
    schema = StructType([*source.schema.fields, *schema.fields])

    def run(batches):
        for batch in batches:
            column = batch.column(batch.schema.get_field_index(token_ids))
            bounds = np.append(0, np.cumsum(column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)))
            ids, start = column.flatten().to_numpy(), 0
            while start < len(batch):
                stop = max(start + 1, int(np.searchsorted(bounds, bounds[start] + SLICE_TOKENS, side="right")) - 1)
                texts = shared.value.decode(ids, bounds[start : stop + 1])
                yield pa.RecordBatch.from_arrays([*batch.slice(start, stop - start).columns, texts], names=schema.names)
                start = stop

    return map_batches(source, run, schema)


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the text
    that they decode to.

    The model file lies in ``tokenizer_dir``, by default the folder that the
    environment variable TOKENIZER_DIR names.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        model = file.read()
    encoded = encode_texts(read_table(spark, data_dir, "documents"), model, keep=["doc_id"], with_decoded=True)
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
