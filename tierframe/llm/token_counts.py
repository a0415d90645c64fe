"""Token counts under a unigram vocabulary, without making the tokens.

A unigram tokenizer splits each word into the pieces whose scores have the
largest sum.  An Aho-Corasick automaton lists every vocabulary piece that ends at
each character in one pass over the word, and dynamic programming carries the best
score and its number of pieces from one character to the next.  The tokenizer's
tie rules hold: of equal sums the one whose last piece starts first wins, and a
character that no piece covers alone may be an unknown piece, scored 10 below the
lowest piece and written as its UTF-8 bytes.

A word is split the same way wherever it stands, so each task remembers the counts of
the words it has split.  Text without spaces is one long word; such words are split anew
each time and take a few bytes of memory per character.
"""

from __future__ import annotations

import os
from array import array

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tierframe.llm.arrow_text import NOT_SPACE, add_columns, words
from tierframe.tables import read_table

UNKNOWN_PENALTY = 10.0
WORD_START = "▁"
MODEL_FILE = "piece_bpe_32k.model"
#: A task remembers words of up to so many characters, and forgets them all when they add
#: up to more than the second number.
LONGEST_KEPT = 64
MOST_KEPT = 1 << 22


def read_pieces(model_file: str) -> list[tuple[str, float]]:
    """The ordinary pieces of a SentencePiece model file with their scores."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    other = (model.is_control, model.is_unknown, model.is_byte, model.is_unused)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(len(model)) if not any(is_other(i) for is_other in other)]


class PieceCounter:
    """Counts the pieces of words; pickled as its vocabulary alone."""

    def __init__(self, pieces: list[tuple[str, float]]):
        self.pieces = pieces
        self.known: dict[str, int] = {}
        self.kept = 0
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min((score for _, score in pieces), default=0.0) - UNKNOWN_PENALTY

    def __reduce__(self):
        return PieceCounter, (self.pieces,)

    def count(self, word: str) -> int:
        """Pieces of ``word``, which starts with the word-start sign."""
        best, pieces = array("d", [0.0]), array("q", [0])
        found = self.automaton.iter(word)
        end, match = next(found, (-1, None))
        for last, character in enumerate(word):
            matches = []
            while end == last:
                matches.append(match)
                end, match = next(found, (-1, None))
            top, count, alone = None, 0, False
            for length, score in sorted(matches, reverse=True) if len(matches) > 1 else matches:
                total = best[last + 1 - length] + score
                alone |= length == 1
                if top is None or total > top:
                    top, count = total, pieces[last + 1 - length] + 1
            if not alone and (top is None or best[last] + self.unknown > top):
                top, count = best[last] + self.unknown, pieces[last] + len(character.encode())
            best.append(top)
            pieces.append(count)
        return pieces[-1]

    def counts(self, distinct: list[str]) -> np.ndarray:
        if self.kept > MOST_KEPT:
            self.known.clear()
            self.kept = 0
        found = np.zeros(len(distinct), np.int64)
        for i, word in enumerate(distinct):
            count = self.known.get(word)
            if count is None:
                count = self.count(WORD_START + word)
                if len(word) <= LONGEST_KEPT:
                    self.known[word] = count
                    self.kept += len(word)
            found[i] = count
        return found


def count_tokens(docs: DataFrame, pieces: list[tuple[str, float]], text: str = "text", keep=None) -> DataFrame:
    """``docs`` with ``n_words`` (white-space separated) and ``n_tokens``, the
    pieces that the unigram vocabulary ``pieces`` splits them into.

    Case counts.  A null or blank text has none of either.  Columns of ``docs``
    with these names are replaced; repeated rows are counted each.  The
    vocabulary is broadcast: its size is that of a tokenizer's file.
    """
    shared = docs.sparkSession.sparkContext.broadcast(PieceCounter(pieces))

    def compute(texts: pa.Array) -> list[pa.Array]:
        found = words(texts, NOT_SPACE, lower=False)
        coded = found.strings().dictionary_encode()
        each = shared.value.counts(coded.dictionary.to_pylist())
        total = np.concatenate([[0], np.cumsum(each[coded.indices.to_numpy(zero_copy_only=False)])])
        return [pa.array(np.diff(found.bounds), pa.int64()), pa.array(total[found.bounds[1:]] - total[found.bounds[:-1]], pa.int64())]

    return add_columns(docs, text, "n_words bigint, n_tokens bigint", compute, keep)


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Words and tokens of every document, one row each.

    The vocabulary file lies in ``tokenizer_dir``, by default the folder that
    the environment variable TOKENIZER_DIR names.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    pieces = read_pieces(os.path.join(folder, MODEL_FILE))
    return count_tokens(read_table(spark, data_dir, "documents"), pieces, keep=["doc_id"])
