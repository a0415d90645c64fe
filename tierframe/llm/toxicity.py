"""Toxicity by multiple-instance learning.

Labels say whether a document is toxic, not which of its sentences are.  Each
sentence gets a probability from its words, and a document is toxic if any of its
sentences is: noisy-or, one minus the product of the sentences' chances of being
clean.  Training against the documents' labels through this formula leads the
sentence model to the sentences that make documents toxic, so it can also name them.

The model is fitted in numpy on a bounded sample of labelled documents, then scores
all documents in Arrow batches.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierframe.llm.arrow_text import ALPHANUMERIC, add_columns, lists, map_batches, slices, text_bytes, words
from tierframe.session import cut_lineage
from tierframe.tables import read_table

FEATURES = 1 << 22
#: Bytes of the word beginnings that are features besides whole words, so an
#: insult is known by its stem in forms that no label has shown.
BEGINNINGS = (4, 5, 6, 7)
PER_WORD = 1 + len(BEGINNINGS)
TRAINING_DOCUMENTS = 8000
STEPS = 250
#: Highest logit of a sentence without evidence.
NEUTRAL = -8.0
THRESHOLD = 0.5
#: Bytes that end a sentence: line break, exclamation mark, full stop, question mark.
SENTENCE_ENDS = np.isin(np.arange(256), [10, 33, 46, 63])


def word_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Features of all words (PER_WORD each; 0 stands for none), the first feature
    of each sentence that has words, each text's range of such sentences, and the
    sentences' byte ranges."""
    data, offsets = text_bytes(texts)
    found = words(texts, ALPHANUMERIC)
    size = found.ends - found.starts
    power = np.cumprod(np.full(max(1, size.max(initial=1)), 1_000_003, np.uint64))
    place = np.arange(len(found.data)) - np.repeat(found.starts, size)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum((found.data + np.uint64(1)) * power[place])])
    features = np.zeros((len(size), PER_WORD), np.int32)
    for column, length in enumerate((None, *BEGINNINGS)):
        whole = length is None
        rows = slice(None) if whole else np.flatnonzero(size > length)
        starts = found.starts[rows]
        code = total[found.ends if whole else starts + length] - total[starts] + np.uint64(column * 7919)
        code = (code ^ (code >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
        features[rows, column] = 1 + (code >> np.uint64(40)) % np.uint64(FEATURES - 1)
    inside = ALPHANUMERIC[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    opens[edges] = inside[edges]
    places = np.flatnonzero(opens)
    breaks = np.unique(np.concatenate([offsets, np.flatnonzero(SENTENCE_ENDS[data]) + 1]))
    sentence = np.searchsorted(breaks, places, side="right") - 1
    first = np.flatnonzero(np.diff(sentence, prepend=-1))
    own = sentence[first]
    spans = np.stack([breaks[own], breaks[np.minimum(own + 1, len(breaks) - 1)]], axis=1)
    return features.reshape(-1), first * PER_WORD, np.searchsorted(places[first], offsets), spans


def noisy_or(logits: np.ndarray, evident: np.ndarray, bounds: np.ndarray, neutral: float) -> np.ndarray:
    """Chance that any sentence of each text is toxic.

    Sentences without evidence count as one neutral sentence together, so a
    long clean text is as clean as a short one.
    """
    clean = np.concatenate([[0.0], np.cumsum(np.where(evident, -np.logaddexp(0, logits), 0.0))])
    return -np.expm1(np.minimum(clean[bounds[1:]] - clean[bounds[:-1]], 0) - np.logaddexp(0, neutral))


class SentenceModel:
    """Word weights and a bias; a sentence's logit is their sum over its words."""

    def __init__(self, weights: np.ndarray, bias: float):
        self.weights, self.bias = weights, bias

    @classmethod
    def fit(
        cls, useful: np.ndarray, words: np.ndarray, sizes: np.ndarray, bounds: np.ndarray, toxic: np.ndarray, steps: int = STEPS
    ) -> SentenceModel:
        """Maximise the labels' likelihood by proximal Adam steps.

        ``words`` are places in ``useful``, the features that may speak for
        toxicity, sentence by sentence; ``sizes`` tells how many each sentence has
        and ``bounds`` where each text's sentences start.  No feature can speak
        against toxicity, so kind words never excuse a sentence.  A small L1 penalty
        clears features that the labels don't need.
        """
        weights, bias = np.zeros(FEATURES, np.float32), NEUTRAL
        if not toxic.any() or toxic.all() or not len(words):
            return cls(weights, -bias if len(toxic) and toxic.all() else bias)
        sentence = np.repeat(np.arange(len(sizes)), sizes)
        evident = np.ones(len(sizes), bool)
        w, mean, square = (np.zeros(len(useful) + 1) for _ in range(3))
        w[-1] = bias
        doc = np.repeat(np.arange(len(toxic)), np.diff(bounds))
        penalty = 0.05 / len(toxic)
        for step in range(1, steps + 1):
            logits = w[-1] + np.bincount(sentence, w[words], minlength=len(sizes))
            p = 1 / (1 + np.exp(-np.clip(logits, -30, 30)))
            chance = np.clip(noisy_or(logits, evident, bounds, w[-1]), 1e-9, 1)
            pull = np.where(toxic, (1 - chance) / chance, -1.0)[doc] * p
            gradient = np.append(np.bincount(words, pull[sentence], minlength=len(useful)), pull.sum()) / len(toxic)
            gradient[:-1] -= penalty
            mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
            w += 0.2 * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
            w[:-1], w[-1] = np.maximum(w[:-1], 0), min(w[-1], NEUTRAL)
        weights[useful] = w[:-1]
        return cls(weights, float(w[-1]))

    def logits(self, features: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each sentence's logit, and whether any word speaks for toxicity."""
        evidence = np.add.reduceat(self.weights[features], first) if len(first) else np.empty(0)
        return self.bias + evidence, evidence > 0


def _count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts, and in how many toxic ones, each feature of a slice is."""
    for batch in batches:
        texts, toxic = batch.column(0), batch.column(1).to_numpy() > 0
        for start, stop in slices(texts):
            features, first, bounds, _ = word_features(texts.slice(start, stop - start))
            ends = np.append(first, len(features))[bounds]
            text = np.repeat(np.arange(stop - start), np.diff(ends))
            once = np.unique(text * FEATURES + features)
            found, place, seen = np.unique(once % FEATURES, return_inverse=True, return_counts=True)
            seen_toxic = np.bincount(place, toxic[start:stop][once // FEATURES], minlength=len(found)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (found, seen, seen_toxic)], names=["feature", "seen", "seen_toxic"])


def useful_features(sample: DataFrame) -> np.ndarray:
    """Features of ``sample`` (a text and its label, 0 or 1) that may speak for
    toxicity, in order: those in two toxic texts at least, and twice as often in
    toxic texts as in all."""
    share = sample.agg(F.avg(sample.columns[1])).first()[0] or 0.0
    counts = map_batches(sample, _count_features, "feature bigint, seen bigint, seen_toxic bigint")
    totals = counts.groupBy("feature").agg(F.sum("seen").alias("seen"), F.sum("seen_toxic").alias("seen_toxic"))
    telling = (F.col("seen_toxic") > 1) & (F.col("seen_toxic") > 2 * share * F.col("seen")) & (F.col("feature") > 0)
    return np.sort(totals.where(telling).select("feature").toArrow()["feature"].to_numpy())


def fit_toxicity(labelled: DataFrame, doc_id: str, text: str, toxic: str, documents: int = TRAINING_DOCUMENTS) -> SentenceModel:
    """Fit on at most ``documents`` labelled texts, drawn by a hash of their ids.

    Of these texts only the features that may speak for toxicity reach the driver.
    """
    drawn = labelled.where(F.col(toxic).isNotNull() & F.col(text).isNotNull()).select(doc_id).distinct()
    drawn = drawn.orderBy(F.xxhash64(doc_id), doc_id).limit(documents)
    sample = labelled.join(F.broadcast(drawn), doc_id, "left_semi").where(F.col(toxic).isNotNull())
    sample = cut_lineage(sample.select(F.col(text).alias("text"), F.col(toxic).cast("int").alias("toxic")))
    useful = useful_features(sample)

    def compute(texts: pa.Array) -> list[pa.Array]:
        features, first, bounds, _ = word_features(texts)
        at = np.flatnonzero(np.isin(features, useful))
        sentence, sizes = np.unique(np.searchsorted(first, at, side="right") - 1, return_counts=True)
        ends = np.append(first, len(features))[bounds]
        return [
            lists(np.searchsorted(useful, features[at]).astype(np.int32), np.searchsorted(at, ends)),
            lists(sizes.astype(np.int32), np.searchsorted(sentence, bounds)),
        ]

    table = add_columns(sample, "text", "words array<int>, sizes array<int>", compute, keep=["toxic"]).toArrow()
    sizes = table["sizes"].combine_chunks()
    return SentenceModel.fit(
        useful,
        table["words"].combine_chunks().flatten().to_numpy(),
        sizes.flatten().to_numpy(),
        np.concatenate([[0], np.cumsum(sizes.value_lengths().to_numpy())]).astype(np.int64),
        table["toxic"].to_numpy() > 0,
    )


def score_toxicity(docs: DataFrame, model: SentenceModel, text: str = "text", keep=None) -> DataFrame:
    """``docs`` with ``score`` (chance of being toxic) and ``toxic_sentences``,
    the sentences more likely toxic than not, in order.

    Null, empty and wordless texts get the score of a neutral sentence.  Columns
    of ``docs`` with these names are replaced; repeated rows are scored each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(texts: pa.Array) -> list[pa.Array]:
        features, first, bounds, spans = word_features(texts)
        logits, evident = shared.value.logits(features, first)
        data, _ = text_bytes(texts)
        bad = np.flatnonzero(evident & (logits > 0))
        named = [data[a:b].tobytes().decode("utf-8", "replace").strip() for a, b in spans[bad].tolist()]
        return [
            pa.array(noisy_or(logits, evident, bounds, shared.value.bias)),
            lists(pa.array(named, pa.string()), np.searchsorted(bad, bounds)),
        ]

    return add_columns(docs, text, "score double, toxic_sentences array<string>", compute, keep)


def labelled_documents(docs: DataFrame, labels: DataFrame, training: Column) -> DataFrame:
    """Texts of ``docs`` that ``training`` marks, with their ``toxic`` labels."""
    known = labels.select(F.col("doc_id"), F.col("toxic").alias("is_toxic")).where("is_toxic is not null")
    return docs.where(training).select("doc_id", "text").join(known, "doc_id")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labelled = labelled_documents(docs, read_table(spark, data_dir, "labels"), ~held_out)
    scored = score_toxicity(docs, fit_toxicity(labelled, "doc_id", "text", "is_toxic"), keep=["doc_id"])
    return scored.select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
        "toxic_sentences",
    )
