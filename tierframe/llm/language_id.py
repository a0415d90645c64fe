"""Language identification by hierarchical discrimination.

A text's language family is predicted first; within the family, one linear
support vector machine for each pair of languages votes.  Closely related languages
are thus told apart by machines that look at nothing but their differences.

Features are frequencies of three-byte sequences of the lower-cased letters, hashed
to a fixed number, so any script works and a text of any length has features of
the same size.  The machines are fitted in numpy on a bounded sample per language.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierframe.llm.arrow_text import LOWER, add_columns, text_bytes
from tierframe.session import cut_lineage
from tierframe.tables import read_table

FEATURES = 2048
#: Texts to learn from, at most: for each language, and for all of them together.
TRAINING_DOCUMENTS = 1000
ALL_DOCUMENTS = 16_000
STEPS = 200
UNKNOWN = "und"
#: A feature is usual in a language if it makes this much of a text's on average; less
#: will do where a language is learned from fewer texts than the second number.
USUAL = 0.02
FEW_TEXTS = 50

#: Language families by ISO 639-1 code.  Any other language is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tr", "uz"),
    "uralic": ("et", "fi", "hu"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "dravidian": ("kn", "ml", "ta", "te"),
    "semitic": ("ar", "he", "mt"),
}

_BYTES = np.arange(256)
#: Letters a-z and non-ASCII bytes stay, all else reads as a space.
LETTERS = np.where(((LOWER >= 97) & (LOWER <= 122)) | (_BYTES >= 128), LOWER, 32).astype(np.uint8)


def family_of(language: str) -> str:
    return next((family for family, members in FAMILIES.items() if language in members), language)


def letter_features(texts: pa.Array) -> np.ndarray:
    """One row of unit length per text; zeros for a text without letters."""
    data, offsets = text_bytes(texts)
    letters = LETTERS[data].astype(np.int64)
    counts = np.zeros((len(texts), FEATURES), np.float32)
    if len(letters) >= 3:
        codes = (letters[:-2] * 0x3D4D51 + letters[1:-1] * 0x1F1F + letters[2:] * 0x2F) * 0x9E3779B1 >> 16 & FEATURES - 1
        text = np.repeat(np.arange(len(texts)), np.diff(offsets))
        whole = (text[:-2] == text[2:]) & (letters[1:-1] != 32)
        counts += np.bincount(text[:-2][whole] * FEATURES + codes[whole], minlength=counts.size).reshape(counts.shape)
    counts = np.sqrt(counts)
    return counts / np.maximum(np.sqrt(np.einsum("ij,ij->i", counts, counts)), 1e-9)[:, None]


def has_letter(texts: pa.Array) -> np.ndarray:
    """Whether each text holds a letter of any script."""
    data, offsets = text_bytes(texts)
    plain = np.concatenate([[0], np.cumsum((LETTERS[data] != 32) & (data < 128))])[offsets]
    found = np.diff(plain) > 0
    for row in np.flatnonzero(~found):
        body = data[offsets[row] : offsets[row + 1]].tobytes().decode("utf-8", "replace")
        found[row] = regex.search(r"\p{L}", body) is not None
    return found


def fit_machine(rows: np.ndarray, positive: np.ndarray, steps: int = STEPS) -> np.ndarray:
    """Weights and bias of a linear support vector machine: squared hinge loss with
    both sides weighing the same, by accelerated gradient steps."""
    sign = np.where(positive, 1.0, -1.0).astype(np.float32)
    share = np.where(positive, 0.5 / max(1, positive.sum()), 0.5 / max(1, (~positive).sum())).astype(np.float32)
    w = ahead = np.zeros(rows.shape[1] + 1, np.float32)
    for step in range(steps):
        gap = np.maximum(0, 1 - sign * (rows @ ahead[:-1] + ahead[-1])) * sign * share
        gradient = 1e-4 * ahead - 2 * np.append(gap @ rows, gap.sum())
        before, w = w, ahead - 0.2 * gradient
        ahead = w + step / (step + 3) * (w - before)
    return w


class LanguageModel:
    """Machines for each pair of families and for each pair of languages in one."""

    def __init__(self, rows: np.ndarray, languages: np.ndarray):
        self.languages = sorted(set(languages.tolist()))
        self.families: dict[str, list[str]] = {}
        for language in self.languages:
            self.families.setdefault(family_of(language), []).append(language)
        self.usual = np.zeros(FEATURES, bool)
        for language in self.languages:
            own = rows[languages == language]
            self.usual |= own.mean(axis=0) > USUAL * min(1, len(own) / FEW_TEXTS)
        family = np.array([family_of(x) for x in languages])
        self.machines: dict[tuple[str, str], np.ndarray] = {}
        self._fit(rows, family, list(self.families))
        for members in self.families.values():
            self._fit(rows, languages, members)

    def _fit(self, rows: np.ndarray, names: np.ndarray, choices: list[str]) -> None:
        for a, b in combinations(choices, 2):
            either = (names == a) | (names == b)
            self.machines[a, b] = fit_machine(rows[either], names[either] == a)

    def _vote(self, rows: np.ndarray, choices: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The choice with most votes for each row (ties: the larger margins), and
        how surely its closest vote was won, from 0 to 1."""
        votes = np.zeros((len(rows), len(choices)))
        least = np.full(votes.shape, np.inf)
        for (i, a), (j, b) in combinations(enumerate(choices), 2):
            w = self.machines[a, b]
            margin = rows @ w[:-1] + w[-1]
            votes[:, i] += (margin > 0) + 1e-3 * np.tanh(margin)
            votes[:, j] += (margin <= 0) - 1e-3 * np.tanh(margin)
            least[:, i], least[:, j] = np.minimum(least[:, i], margin), np.minimum(least[:, j], -margin)
        won = votes.argmax(axis=1)
        return won, 1 / (1 + np.exp(-4 * np.minimum(least[np.arange(len(rows)), won], 10)))

    def predict(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each row's language (a number in ``languages``) and its sureness."""
        families = list(self.families)
        family, sure = self._vote(rows, families)
        language = np.zeros(len(rows), np.int64)
        for number, name in enumerate(families):
            mine = np.flatnonzero(family == number)
            won, within = self._vote(rows[mine], self.families[name])
            language[mine] = np.array([self.languages.index(x) for x in self.families[name]])[won]
            sure[mine] = np.minimum(sure[mine], within)
        return language, sure


def fit_languages(docs: DataFrame, doc_id: str, text: str, language: str, documents: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Fit on at most ``documents`` texts of each language, drawn by a hash of
    their ids, and on fewer where many languages would make more than ALL_DOCUMENTS.
    Rows without a language or text teach nothing.

    Only the features of these texts reach the driver, 8 KB each.
    """
    named = docs.where(F.col(language).isNotNull() & F.col(text).isNotNull())
    sizes = cut_lineage(named.groupBy(language).agg(F.count("*").alias("docs")))
    documents = min(documents, max(2, ALL_DOCUMENTS // max(1, sizes.count())))
    spot = F.xxhash64(F.lit("language"), F.col(doc_id)) / F.lit(2.0**64) + 0.5
    # Half as many again as needed by the even hash, then exactly as many in order.
    likely = named.join(F.broadcast(sizes), language).where(spot * F.col("docs") <= 1.5 * documents + 50)
    order = Window.partitionBy(language).orderBy(F.xxhash64(F.lit("language"), F.col(doc_id)), doc_id)
    ids = likely.select(doc_id, language).withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= documents)
    sample = named.join(F.broadcast(ids.select(doc_id).distinct()), doc_id, "left_semi")

    def compute(texts: pa.Array) -> list[pa.Array]:
        rows = letter_features(texts)
        return [pa.FixedSizeListArray.from_arrays(pa.array(rows.reshape(-1)), FEATURES).cast(pa.list_(pa.float32()))]

    table = add_columns(sample, text, "features array<float>", compute, keep=[language]).toArrow()
    rows = table["features"].combine_chunks().flatten().to_numpy().reshape(-1, FEATURES)
    return LanguageModel(rows, np.array(table[language].to_pylist(), object))


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text", keep=None) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (how surely its closest decision was made,
    0 to 1) and ``likeness`` (how much of the text is made of letter sequences that are
    usual in a known language, 0 to 1; high for texts that mix such languages too).

    A null text or one without letters is ``und`` with score and likeness 0, as is every
    text if the model knows no language.  Columns of ``docs`` with these names are
    replaced; repeated rows are identified each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(texts: pa.Array) -> list[pa.Array]:
        known = shared.value
        if not known.languages:
            return [pa.array([UNKNOWN] * len(texts)), *[pa.array(np.zeros(len(texts)))] * 2]
        rows = letter_features(texts)
        language, sure = known.predict(rows)
        spoken = has_letter(texts)
        names = np.array([*known.languages, UNKNOWN], object)[np.where(spoken, language, len(known.languages))]
        like = np.where(spoken, rows**2 @ known.usual, 0)
        return [pa.array(names.tolist(), pa.string()), pa.array(np.where(spoken, sure, 0.0).astype(np.float64)), pa.array(like.astype(np.float64))]

    return add_columns(docs, text, "lang_pred string, score double, likeness double", compute, keep)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out: Column = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = fit_languages(docs.where(~held_out), "doc_id", "text", "lang")
    found = identify_languages(docs, model, keep=["doc_id"])
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
