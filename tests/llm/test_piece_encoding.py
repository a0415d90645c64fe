"""SentencePiece encoding with source spans, against the library's own."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2

from tierframe.llm import piece_encoding
from tierframe.llm.piece_encoding import PieceEncoder, decode_tokens, document_tokens, encode_texts

ALPHABET = "abc e  \t\nＡé́̈é ﷺ▁ｶﾞガ①½�中國🙂­​​x<s></s>1 2"


@pytest.fixture(scope="module")
def model() -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], piece_encoding.MODEL_FILE), "rb") as file:
        return file.read()


def with_rules(model: bytes, rules: str | None, prefix: bool, trim: bool, suffix: bool = False, symbols: tuple[str, ...] = ()) -> bytes:
    """The model with another normalisation, for instance one with a character map."""
    changed = sentencepiece_model_pb2.ModelProto.FromString(model)
    if rules:
        normaliser = sentencepiece.SentencePieceNormalizer(rule_name=rules).serialized_model_proto()
        changed.normalizer_spec.CopyFrom(sentencepiece_model_pb2.ModelProto.FromString(normaliser).normalizer_spec)
    changed.normalizer_spec.add_dummy_prefix = prefix
    changed.normalizer_spec.remove_extra_whitespaces = trim
    changed.trainer_spec.treat_whitespace_as_suffix = suffix
    for piece in changed.pieces:
        if piece.piece in symbols:
            piece.type = piece.USER_DEFINED
    return changed.SerializeToString()


@pytest.mark.parametrize(
    "changes",
    [
        (None, True, False),
        (None, False, True),
        ("nmt_nfkc", True, True),
        ("nmt_nfkc_cf", True, False),
        ("nfkc", False, True, True),
        ("nfkc", True, True, True),
        ("nmt_nfkc", True, True, False, ("ab", "e", "x", "</")),
    ],
)
def test_ids_and_spans_are_the_librarys(model, changes):
    encoder = PieceEncoder(with_rules(model, *changes))
    dice = random.Random(3)
    texts = ["".join(dice.choices(ALPHABET, k=dice.randrange(14))) for _ in range(2000)]
    all_ids, all_starts, bounds = encoder.encode(texts)
    for text, start, end in zip(texts, bounds, bounds[1:]):
        ids, starts = all_ids[start:end].tolist(), all_starts[start:end].tolist()
        pieces = encoder.library.encode(text, return_type="proto").pieces
        assert ids == [piece.id for piece in pieces] + [encoder.library.eos_id()], text
        assert list(zip(starts, starts[1:])) == [(piece.begin, piece.end) for piece in pieces], text


def test_few_words_are_remembered(model, monkeypatch):
    """Neither forgetting words nor models whose pieces span words change the result."""
    encoder = PieceEncoder(model)
    dice = random.Random(5)
    texts = ["".join(dice.choices(ALPHABET + "    ", k=2000)) + "x" * 500 for _ in range(5)]
    ids, starts, bounds = encoder.encode(texts)
    assert ids.tolist() == [i for text in texts for i in encoder.library.encode(text, add_eos=True)]
    assert encoder.kept > 1000
    monkeypatch.setattr(piece_encoding, "MOST_KEPT", 100)
    monkeypatch.setattr(piece_encoding, "LONGEST_KEPT", 3)
    again = [encoder.encode([text]) for text in texts]
    assert np.array_equal(np.concatenate([found[0] for found in again]), ids) and encoder.kept < 1000
    encoder.cut_at_words = False
    whole = encoder.encode(texts)
    assert all(np.array_equal(a, b) for a, b in zip(whole, (ids, starts, bounds)))


def test_odd_rows(spark, model):
    rows = [(1, None, "x"), (2, "", "x"), (3, "  é 中 \n", "x"), (3, "  é 中 \n", "x"), (None, "▁a", "x"), (5, "ab " * 60_000, "x")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, token_ids string")
    got = decode_tokens(encode_texts(docs, model), model).collect()
    library = PieceEncoder(model).library
    assert sorted((str(r.doc_id), r.token_ids, r.decoded) for r in got) == sorted(
        (str(i), library.encode(text or "", add_eos=True), (text or "").replace("▁", " ")) for i, text, _ in rows
    )
    # The sign in front goes with the first space, the second space with the letter.
    assert next(r.token_starts for r in got if r.doc_id == 3) == [0, 1, 4, 5, 8, 9, 10]
    both = encode_texts(docs, model, with_decoded=True).select("token_ids", "decoded").collect()
    assert sorted(both) == sorted((r.token_ids, r.decoded) for r in got)
    odd = spark.createDataFrame([(None,), ([],), (got[0].token_ids,)], "token_ids array<int>")
    assert {r.decoded for r in decode_tokens(odd, model).collect()} == {"", got[0].decoded}
    none = encode_texts(docs.where("false"), model, keep=["doc_id"])
    assert none.columns == ["doc_id", "token_ids", "token_starts"] and decode_tokens(none, model).collect() == []


def test_documents(spark, sf0001, model):
    library = PieceEncoder(model).library
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(os.path.join(sf0001, "documents.parquet")).collect()}
    got = document_tokens(spark, sf0001).collect()
    assert len(got) == len(texts)
    for row in got:
        ids = library.encode(texts[row.doc_id], add_eos=True)
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()
