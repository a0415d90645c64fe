"""Scoring texts with a log-bilinear neural language model.

The model predicts a word in two steps: first its class, then the word within it.

*Class*: the vectors of the two words before, each multiplied by a matrix of its
place, add up to a predicted vector, whose product with a class's output vector plus
its bias is the class's score.  Each of the most frequent words and the end of a text
is a class of its own; all other words fall into classes by their last letters.

*Word*: every word seen MODEL_COUNT times or more has an output vector of its own, so
their number grows with the training texts.  Its product with the vector that the
word before predicts is the word's score within its class.  A class's rarer words
share one such vector, and among them a word has its share of smoothed counts.

*Training* is noise-contrastive: the model learns to tell real next words from
words drawn by frequency, which needs no sum over the vocabulary.  Every task
trains on all its texts from the same start, and the results are averaged.  As each
task sends on all parameters, there are only as many tasks as keep the cores busy,
or give each of them TASK_TOKENS tokens to learn from.

*Scoring* gives normalised probabilities.  As the score of a class is a sum over
places, the normaliser of every pair of preceding classes comes from one product of
two matrices; so does that of every class's words after each preceding class.  After
that, a token costs a few lookups and one product of two short vectors.

Word counts cover all training texts.  Those of the most frequent words are
broadcast (a fixed number of words), the others joined by word.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierframe.llm.arrow_text import NOT_SPACE, Words, add_columns, lists, map_batches, slices, words
from tierframe.session import cut_lineage
from tierframe.tables import read_table

#: The end of a text as a word; no word holds a line break.
END = "\n"
MODEL_WORDS = 1536
ENDING_CLASSES = 512
#: Words of the ending classes have their own vectors if training texts hold them this often.
MODEL_COUNT = 50
COMMON_WORDS = 1 << 18
DIMENSIONS = 32
NOISE_WORDS = 64
BATCH = 4096
LEARNING_RATE = 0.1
#: Keeps the first steps of rare classes small; gradients are sums over a batch.
FIRST_SQUARES = 17.0
ROUNDS = 1
#: With more tokens than this for every core, further tasks train, each on at least so many.
TASK_TOKENS = 1 << 25
#: Looking up words prepares the common words once per slice, so slices are larger here.
SLICE_BYTES = 4 << 20
SMOOTHING = 0.1
#: Word vectors that are multiplied with all contexts at a time.
_WORD_BLOCK = 512
#: Tokens whose words are learned at a time, so that each class gets a fair number.
_WORD_TOKENS = 1 << 20
#: Parameters are averaged in pieces of this many numbers, first over groups of tasks.
_PIECE = 1 << 19
_TASK_GROUPS = 8


def ending_class(found: Words) -> np.ndarray:
    """A class from the last two bytes of each word."""
    last = found.data[found.ends - 1].astype(np.int64)
    second = np.where(found.ends - found.starts > 1, found.data[np.maximum(found.ends - 2, 0)], 0).astype(np.int64)
    return ((last * 251 + second) * 0x9E3779B1 >> 7) % ENDING_CLASSES


def with_ends(values: np.ndarray, bounds: np.ndarray, end: float) -> np.ndarray:
    """``values`` per word with ``end`` added after each text's last word."""
    return np.insert(values, bounds[1:], end)


def add_by_row(change: np.ndarray, rows: np.ndarray, gradient: np.ndarray) -> None:
    """Add each line of ``gradient`` to its row of ``change``; rows may repeat."""
    order = np.argsort(rows.astype(np.uint16) if len(change) < 1 << 16 else rows, kind="stable")
    ordered = rows[order]
    firsts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    change[ordered[firsts]] += np.add.reduceat(gradient[order], firsts, axis=0)


def tell_from_noise(
    guess: np.ndarray, predicted: np.ndarray, bias: np.ndarray, target: np.ndarray, drawn: np.ndarray, noise: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """How far the scores of real targets must rise and those of drawn ones change."""
    log_noise = np.log(noise * NOISE_WORDS + 1e-12).astype(np.float32)
    real = np.einsum("ij,ij->i", guess, predicted[target]) + bias[target] - log_noise[target]
    false = guess @ predicted[drawn].T + (bias - log_noise)[drawn]
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(real)), -1 / (1 + np.exp(-false))


@dataclass
class Vocabulary:
    """Common words with their training counts; the first are the model's."""

    common: pa.Array
    counts: np.ndarray
    total: int
    distinct: int
    class_counts: np.ndarray = field(default_factory=lambda: np.empty(0))
    class_words: np.ndarray = field(default_factory=lambda: np.empty(0))
    #: The members of all ending classes, class by class: first one for the rarer words,
    #: then each word with a vector.  Per member its count, per common word its member.
    member_counts: np.ndarray = field(default_factory=lambda: np.empty(0))
    member_bounds: np.ndarray = field(default_factory=lambda: np.zeros(ENDING_CLASSES + 1, np.int64))
    member_of: np.ndarray = field(default_factory=lambda: np.empty(0, np.int32))
    #: The smoothed count of all rarer words of each ending class, unseen ones included.
    rarer_mass: np.ndarray = field(default_factory=lambda: np.empty(0))

    @property
    def model_words(self) -> int:
        return min(MODEL_WORDS, len(self.common))

    @property
    def classes(self) -> int:
        return MODEL_WORDS + ENDING_CLASSES

    def classify(self, found: Words) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Each word's place among the common words (-1: none), its class, and the words."""
        strings = found.strings()
        place = pc.fill_null(pc.index_in(strings, value_set=self.common), -1).to_numpy(zero_copy_only=False).astype(np.int32)
        kind = np.where((place >= 0) & (place < self.model_words), place, MODEL_WORDS + ending_class(found))
        return place, kind.astype(np.int32), strings

    def list_members(self) -> None:
        """Give each frequent enough word of an ending class its place in the class."""
        places = np.arange(self.model_words, len(self.common))
        places = places[self.counts[places] >= MODEL_COUNT]
        kind = self.classify(words(self.common.take(pa.array(places)), NOT_SPACE))[1] - MODEL_WORDS
        places, kind = places[np.argsort(kind, kind="stable")], np.sort(kind)
        sizes = np.bincount(kind, minlength=ENDING_CLASSES)
        self.member_bounds = np.concatenate([[0], np.cumsum(sizes + 1)])
        own = np.arange(len(places)) + kind + 1
        modelled = np.bincount(kind, self.counts[places], ENDING_CLASSES)
        rarer = self.class_counts[MODEL_WORDS:] - modelled
        self.rarer_mass = rarer + SMOOTHING * (self.class_words[MODEL_WORDS:] - sizes + 1)
        self.member_counts = np.zeros(self.member_bounds[-1])
        self.member_counts[self.member_bounds[:-1]], self.member_counts[own] = self.rarer_mass, self.counts[places]
        self.member_of = np.full(len(self.common), -1, np.int32)
        self.member_of[places] = own

    def members(self, place: np.ndarray, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each word's member of its ending class (-1: a class of its own), and whether
        that member stands for all rarer words."""
        own = np.where(place >= 0, self.member_of[place], -1)
        rarer = (kind >= MODEL_WORDS) & (own < 0)
        return np.where(rarer, self.member_bounds[np.maximum(kind - MODEL_WORDS, 0)], own), rarer

    @cached_property
    def end(self) -> int:
        return self.common.index(END).as_py()


class LogBilinearModel:
    """Vectors and biases of a log-bilinear model over word classes and their words.

    ``members`` has a line for each member of the ending classes, which lie between
    ``bounds``: its vector and its bias.
    """

    def __init__(self, parameters: np.ndarray, members: np.ndarray, bounds: np.ndarray):
        self.parameters, self.members, self.bounds = parameters, members, bounds
        self.classes = len(parameters) - DIMENSIONS

    @classmethod
    def start(cls, class_counts: np.ndarray, member_counts: np.ndarray, bounds: np.ndarray) -> LogBilinearModel:
        """Small random vectors, and biases that give the frequencies of classes and words."""
        n, d = len(class_counts), DIMENSIONS
        rows = np.random.default_rng(0).normal(0, 0.1, (n + d, 2 * d + 1)).astype(np.float32)
        rows[:n, 2 * d] = np.log((class_counts + 1) / (class_counts + 1).sum())
        rows[n:, :d], rows[n:, d : 2 * d], rows[n:, 2 * d] = np.eye(d), np.eye(d), 0
        members = np.zeros((len(member_counts), d + 1), np.float32)
        members[:, d] = np.log(member_counts / np.repeat(np.add.reduceat(member_counts, bounds[:-1]), np.diff(bounds)))
        return cls(rows, members, bounds)

    def with_values(self, values: np.ndarray) -> LogBilinearModel:
        """A model of the same shape with all ``values`` in a row, as ``values()`` gives them."""
        cut = self.parameters.size
        parts = values[:cut].reshape(self.parameters.shape), values[cut:].reshape(self.members.shape)
        return LogBilinearModel(*(part.astype(np.float32) for part in parts), self.bounds)

    def values(self) -> np.ndarray:
        return np.concatenate([self.parameters.ravel(), self.members.ravel()])

    def parts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Input vectors, output vectors, biases and the matrices of both places."""
        n, d, p = self.classes, DIMENSIONS, self.parameters
        return p[:n, :d], p[:n, d : 2 * d], p[:n, 2 * d], p[n:, :d], p[n:, d : 2 * d]

    @cached_property
    def tables(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """What the word before and the one before that add to each class's score,
        and the logarithm of the normaliser of each such pair."""
        given, predicted, bias, near, far = self.parts()
        first, second = (given @ near) @ predicted.T, (given @ far) @ predicted.T + bias
        top = first.max(axis=1, keepdims=True), second.max(axis=1, keepdims=True)
        total = np.exp(first - top[0]) @ np.exp(second - top[1]).T
        return first, second, np.log(total) + top[0] + top[1].T

    def log_probability(self, before: np.ndarray, earlier: np.ndarray, target: np.ndarray) -> np.ndarray:
        """Natural logarithm of each target class's probability after two classes."""
        first, second, normaliser = self.tables
        return (first[before, target] + second[earlier, target] - normaliser[before, earlier]).astype(np.float64)

    def word_context(self) -> np.ndarray:
        """What each class predicts for the word after it, beyond what all classes do.

        Without the common part, which the biases hold, the words' vectors are learned
        more surely.
        """
        given, _, bias, near, _ = self.parts()
        context, share = given @ near, np.exp(bias - bias.max())
        return context - share / share.sum() @ context

    def with_normalisers(self) -> LogBilinearModel:
        """Add what each class predicts, and the logarithm of the sum over each ending
        class's members after it.  Made once, both go to all tasks with the model.
        """
        context, d = self.word_context(), DIMENSIONS
        found = np.full((self.classes, len(self.bounds) - 1), -np.inf, np.float32)
        for kind, (start, stop) in enumerate(zip(self.bounds[:-1], self.bounds[1:])):
            for at in range(start, stop, _WORD_BLOCK):
                block = self.members[at : min(at + _WORD_BLOCK, stop)]
                scores = context @ block[:, :d].T + block[:, d]
                top = scores.max(axis=1)
                total = np.log(np.exp(scores - top[:, None]).sum(axis=1)) + top
                found[:, kind] = np.logaddexp(found[:, kind], total)
        self.context_of_words, self.word_normalisers = context, found
        return self

    def word_log_probability(self, before: np.ndarray, kind: np.ndarray, member: np.ndarray) -> np.ndarray:
        """Natural logarithm of each member's probability within its ending class."""
        line = self.members[member]
        score = np.einsum("ij,ij->i", self.context_of_words[before], line[:, :DIMENSIONS]) + line[:, DIMENSIONS]
        return (score - self.word_normalisers[before, kind]).astype(np.float64)

    def learn_words(self, before: np.ndarray, kind: np.ndarray, member: np.ndarray, noise: np.ndarray, rng, squares: np.ndarray) -> None:
        """Noise-contrastive steps on the words of each ending class, with noise from that class.

        The vectors that the words before predict stay as they are; ``learn`` trains them.
        """
        context, d = self.word_context(), DIMENSIONS
        order = np.argsort(kind.astype(np.uint16), kind="stable")
        cuts = np.searchsorted(kind[order], np.arange(len(self.bounds)))
        for start, stop, first, last in zip(self.bounds[:-1], self.bounds[1:], cuts[:-1], cuts[1:]):
            if stop - start < 2:
                continue
            own, past = self.members[start:stop], squares[start:stop]
            chance = noise[start:stop] / noise[start:stop].sum()
            steps = np.cumsum(chance)
            for at in range(first, last, BATCH):
                chosen = order[at : min(at + BATCH, last)]
                guess, target = context[before[chosen]], member[chosen] - start
                # Evenly spread draws: frequent words come up as often as they should.
                drawn = np.searchsorted(steps, (np.arange(NOISE_WORDS) + rng.random()) / NOISE_WORDS)
                drawn = np.minimum(drawn, stop - start - 1)
                up, down = tell_from_noise(guess, own[:, :d], own[:, d], target, drawn, chance)
                change = np.zeros_like(own)
                add_by_row(change, target, np.column_stack([up[:, None] * guess, up]))
                add_by_row(change, drawn, np.column_stack([down.T @ guess, down.sum(axis=0)]))
                past += change**2
                own += LEARNING_RATE * change / np.sqrt(past)

    def learn(self, before: np.ndarray, earlier: np.ndarray, target: np.ndarray, noise: np.ndarray, rng, squares: np.ndarray) -> None:
        """One noise-contrastive step on a batch; ``noise`` has the classes'
        probabilities as noise and ``squares`` the gradients' past squares."""
        n, d = self.classes, DIMENSIONS
        given, predicted, bias, near, far = self.parts()
        drawn = rng.choice(n, NOISE_WORDS, p=noise)
        one, two = given[before], given[earlier]
        guess = one @ near + two @ far
        up, down = tell_from_noise(guess, predicted, bias, target, drawn, noise)
        to_guess = up[:, None] * predicted[target] + down @ predicted[drawn]
        change = np.zeros_like(self.parameters)
        for rows, gradient, columns in (
            (before, to_guess @ near.T, slice(0, d)),
            (earlier, to_guess @ far.T, slice(0, d)),
            (target, np.column_stack([up[:, None] * guess, up]), slice(d, 2 * d + 1)),
            (drawn, np.column_stack([down.T @ guess, down.sum(axis=0)]), slice(d, 2 * d + 1)),
        ):
            add_by_row(change[:, columns], rows, gradient)
        change[n:, :d], change[n:, d : 2 * d] = one.T @ to_guess, two.T @ to_guess
        squares += change**2
        self.parameters += LEARNING_RATE * change / np.sqrt(squares)


def contexts(kinds: np.ndarray, bounds: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each token (ends included): the class before it, the one before that,
    and its own.  Ends stand for what would lie before a text."""
    target = with_ends(kinds, bounds, end)
    starts = (bounds + np.arange(len(bounds)))[:-1]
    before = np.concatenate([[end], target[:-1]])
    earlier = np.concatenate([[end, end], target[:-2]])[: len(target)]
    earlier[starts] = end
    return before, earlier, target


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """``word, count`` over all texts, their ends included."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(0)
            parts = [words(column.slice(a, b - a), NOT_SPACE).strings() for a, b in slices(column, SLICE_BYTES)]
            counted = pa.chunked_array([*parts, pa.array([END] * len(column), pa.string())]).value_counts()
            yield pa.RecordBatch.from_arrays([counted.field(0), counted.field(1)], names=["word", "count"])

    return map_batches(docs.select(text), run, "word string, count bigint").groupBy("word").agg(F.sum("count").alias("count"))


def read_vocabulary(counts: DataFrame) -> Vocabulary:
    """Totals of a word count and its most frequent words, at most COMMON_WORDS."""
    total, distinct = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    # Words are counted by steps of their frequency, so no task has to order them all.
    step = F.floor(F.log2("count") * 16)
    least, so_far = 0, 0
    for level, size in sorted(counts.groupBy(step).count().collect(), reverse=True):
        so_far += size
        if so_far > COMMON_WORDS:
            least = level + 1
            break
    common = counts.where((step >= least) | (F.col("word") == END)).select("word", "count").toArrow()
    common = common.sort_by([("count", "descending"), ("word", "ascending")])
    strings, numbers = common["word"].combine_chunks().cast(pa.string()), common["count"].to_numpy()
    first = np.argsort(np.not_equal(strings.to_numpy(zero_copy_only=False), END), kind="stable")
    found = Vocabulary(strings.take(pa.array(first)), numbers[first], total, distinct)
    model = counts.sparkSession.sparkContext.broadcast(found)

    def kinds(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            end = pc.equal(batch.column(0), END).to_numpy(zero_copy_only=False)
            kind = np.full(batch.num_rows, model.value.end if end.any() else 0, np.int32)
            kind[~end] = model.value.classify(words(batch.column(0), NOT_SPACE))[1]
            yield pa.RecordBatch.from_arrays([pa.array(kind), batch.column(1)], names=["kind", "count"])

    rows = map_batches(counts.select("word", "count"), kinds, "kind int, count bigint")
    found.class_counts, found.class_words = np.zeros(found.classes), np.zeros(found.classes)
    for kind, count, size in rows.groupBy("kind").agg(F.sum("count"), F.count("*")).collect():
        found.class_counts[kind], found.class_words[kind] = count, size
    found.list_members()
    return found


def train_model(docs: DataFrame, vocabulary: Vocabulary, text: str = "text", rounds: int = ROUNDS) -> LogBilinearModel:
    """Train on all texts: in each round every task learns from its own, and the
    parameters are averaged by the tokens they were learned from.

    The averages are made on the executors, piece by piece in two steps; the driver
    gets one set of parameters.
    """
    spark = docs.sparkSession
    cores = spark.sparkContext.defaultParallelism
    texts = docs.select(text).coalesce(cores * max(1, vocabulary.total // (cores * TASK_TOKENS)))
    words_of = spark.sparkContext.broadcast(vocabulary)
    model = LogBilinearModel.start(vocabulary.class_counts, vocabulary.member_counts, vocabulary.member_bounds)
    noise = (vocabulary.class_counts + 1) / (vocabulary.class_counts + 1).sum()
    schema = "piece int, weight double, parameters binary"

    def pieces(found: Iterable[tuple[int, float, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        for piece, weight, values in found:
            arrays = [pa.array([piece], pa.int32()), pa.array([float(weight)]), pa.array([values.astype(np.float32).tobytes()], pa.binary())]
            yield pa.RecordBatch.from_arrays(arrays, names=["piece", "weight", "parameters"])

    def average(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, totals = Counter(), {}
        for batch in batches:
            for piece, tokens, values in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                weights[piece] += tokens
                totals[piece] = totals.get(piece, 0.0) + tokens * np.frombuffer(values.as_buffer(), np.float32).astype(np.float64)
        yield from pieces((piece, weights[piece], total / weights[piece]) for piece, total in totals.items())

    for _ in range(rounds):
        initial = spark.sparkContext.broadcast(model)

        def train(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own, known = initial.value.with_values(initial.value.values()), words_of.value
            rng, tokens = np.random.default_rng(1), 0
            waiting, n_waiting = [], 0
            squares, word_squares = (np.full_like(part, FIRST_SQUARES) for part in (own.parameters, own.members))
            for batch in batches:
                for start, stop in slices(batch.column(0), SLICE_BYTES):
                    found = words(batch.column(0).slice(start, stop - start), NOT_SPACE)
                    place, kind, _ = known.classify(found)
                    seen = contexts(kind, found.bounds, known.end)
                    order = rng.permutation(len(seen[0]))
                    for at in range(0, len(order), BATCH):
                        own.learn(*(part[order[at : at + BATCH]] for part in seen), noise, rng, squares)
                    member = with_ends(known.members(place, kind)[0], found.bounds, -1)
                    inside = np.flatnonzero(member >= 0)
                    waiting.append(np.stack([seen[0][inside], seen[2][inside] - MODEL_WORDS, member[inside]]))
                    n_waiting += len(inside)
                    if n_waiting >= _WORD_TOKENS:
                        own.learn_words(*np.concatenate(waiting, axis=1), known.member_counts, rng, word_squares)
                        waiting, n_waiting = [], 0
                    tokens += len(order)
            if tokens:
                own.learn_words(*np.concatenate(waiting or [np.empty((3, 0), np.int32)], axis=1), known.member_counts, rng, word_squares)
                values = own.values()
                yield from pieces((at // _PIECE, tokens, values[at : at + _PIECE]) for at in range(0, len(values), _PIECE))

        learned = map_batches(texts, train, schema)
        grouped = learned.withColumn("task_group", F.spark_partition_id() % _TASK_GROUPS)
        by_group = map_batches(grouped.repartition("piece", "task_group").drop("task_group"), average, schema)
        averages = map_batches(by_group.repartition("piece"), average, schema).orderBy("piece").collect()
        if averages:
            model = model.with_values(np.concatenate([np.frombuffer(row.parameters, np.float32) for row in averages]))
    return model.with_normalisers()


def score_texts(docs: DataFrame, training: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probability of each text under a model of those that ``training`` marks.

    Returns ``doc_id, in_training, n_tokens, n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (smoothed word frequencies alone) and
    ``score`` (the neural model).  A text's tokens are its lower-cased white-space
    separated words and its end, so a null or blank text has one.

    Every row is scored, repeated ones too.  Other columns don't matter, whatever their
    names.  Without training texts every word is unseen and all classes are equally likely.
    """
    spark = docs.sparkSession
    rows = docs.select(
        F.col(doc_id).alias("doc_id"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
        F.coalesce(training, F.lit(False)).alias("in_training"),
    )
    seen = rows.where("in_training")
    counts = cut_lineage(count_words(seen))
    vocabulary = read_vocabulary(counts)
    shared = spark.sparkContext.broadcast((vocabulary, train_model(seen, vocabulary) if vocabulary.total else None))
    all_mass = np.log10(vocabulary.total + SMOOTHING * (vocabulary.distinct + 1))

    def compute(texts: pa.Array) -> list[pa.Array]:
        known, model = shared.value
        found = words(texts, NOT_SPACE)
        place, kind, strings = known.classify(found)
        rare = place < 0
        n_rare = np.concatenate([[0], np.cumsum(rare)])[found.bounds]
        tokens = found.bounds + np.arange(len(found.bounds))
        end = known.end if model else 0
        counted = np.log10((known.counts if len(known.counts) else np.zeros(1)) + SMOOTHING)
        frequency = with_ends(np.where(rare, 0.0, counted[place]), found.bounds, counted[end])
        if model:
            before, earlier, target = contexts(kind, found.bounds, end)
            chance = model.log_probability(before, earlier, target) / np.log(10)
            member, rarer = known.members(place, kind)
            inner = np.where(rarer, np.where(rare, 0.0, counted[place]) - np.log10(known.rarer_mass)[np.maximum(kind - MODEL_WORDS, 0)], 0.0)
            inside = np.flatnonzero(member >= 0)
            after = np.delete(before, tokens[1:] - 1)[inside]
            inner[inside] += model.word_log_probability(after, kind[inside] - MODEL_WORDS, member[inside]) / np.log(10)
            inner = with_ends(inner, found.bounds, 0.0)
        else:
            chance, inner = frequency - all_mass, np.zeros(len(frequency))
        sums = [np.add.reduceat(part, tokens[:-1]) for part in (frequency - all_mass, chance + inner)]
        n_tokens = np.diff(tokens)
        return [
            pa.array(n_tokens, pa.int64()),
            pa.array(n_tokens - np.diff(n_rare) - (0 if model else 1), pa.int64()),
            *(pa.array(part) for part in sums),
            lists(strings.filter(pa.array(rare)), n_rare),
        ]

    new = "n_tokens bigint, n_common bigint, base_part double, score_part double, rare array<string>"
    keyed = rows.withColumn("text_key", F.xxhash64("text"))
    parts = add_columns(keyed, "text", new, compute, keep=["doc_id", "in_training", "text_key"], slice_bytes=SLICE_BYTES)
    # Each text's own sums go with its first rare word, so one pass gives both.
    spread = parts.select("*", F.posexplode_outer("rare").alias("at", "word")).drop("rare")
    first = F.coalesce(F.col("at"), F.lit(0)) == 0
    # A text without rare words looks up something that is no word, and not the same for all.
    lookup = F.coalesce("word", F.concat(F.lit(END), F.col("text_key").cast("string")))
    smoothed = F.when(F.col("word").isNotNull(), F.log10(F.coalesce("count", F.lit(0)) + SMOOTHING)).otherwise(0.0)

    def once(name: str) -> Column:
        return F.sum(F.when(first, F.col(name)).otherwise(0)) / F.sum(first.cast("int"))

    rare_part = F.sum(smoothed) / F.sum(first.cast("int"))
    rare_known = F.sum((F.col("count") > 0).cast("int")) / F.sum(first.cast("int"))
    return (
        spread.withColumn("lookup", lookup)
        .join(counts.withColumnRenamed("word", "lookup"), "lookup", "left")
        .groupBy("doc_id", "text_key", "in_training")
        .agg(
            F.sum(first.cast("int")).alias("copies"),
            once("n_tokens").cast("bigint").alias("n_tokens"),
            F.round(once("n_common") + F.coalesce(rare_known, F.lit(0))).cast("bigint").alias("n_known"),
            F.lit(vocabulary.total).cast("bigint").alias("train_tokens"),
            (once("base_part") + rare_part).alias("base_score"),
            (once("score_part") + rare_part).alias("score"),
        )
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
        .drop("text_key", "copies", "copy")
    )


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model trained on nine tenths of them."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    return score_texts(docs, ~held_out).select(
        "doc_id", (~F.col("in_training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
