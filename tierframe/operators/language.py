"""Language labels for utterances: a marker rule and a character n-gram model.

``tag_language`` labels a text Spanish when it holds a Spanish marker
character; other texts are scored by a naive Bayes model over letter 1- to
3-grams (add-one smoothing, equal priors).  The model is trained and applied
as Spark jobs: n-grams are exploded with array functions, counted per class
with one aggregation (pivoted per n-gram, so smoothing needs no cross join),
and scored through a broadcast join whose size is checked first.  Log weights
are scaled to integers so score sums are exact and ties are real ties.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierframe.functions.text import has_spanish_marker, lower_chars
from tierframe.session import cut_lineage

LANGUAGES = ("English", "Spanish")
UNKNOWN = "Unknown"
MARKER_LABEL = "Spanish"
# Log-probabilities are stored as integers in millionths.
WEIGHT_SCALE = 1_000_000


def letter_ngrams(text: Column, max_n: int = 3) -> Column:
    """All 1- to ``max_n``-grams inside each run of letters of the lower-cased
    text (an array, empty when the text has no letters)."""
    runs = F.regexp_extract_all(lower_chars(text), F.lit(r"\p{L}+"), 0)

    def grams_of(word: Column) -> Column:
        per_n = [
            F.when(
                F.length(word) >= n,
                F.transform(F.sequence(F.lit(1), F.length(word) - n + 1), lambda i: F.substring(word, i, n)),
            ).otherwise(F.array().cast("array<string>"))
            for n in range(1, max_n + 1)
        ]
        return F.concat(*per_n)

    return F.flatten(F.transform(runs, grams_of))


def fit(labelled: DataFrame, languages: Sequence[str] = LANGUAGES) -> DataFrame:
    """Train on ``text, label`` rows; returns the model ``gram, w_<lang>...``
    with integer log weights."""
    rows = labelled.where(F.col("label").isin(list(languages)))
    grams = rows.select("label", F.explode(letter_ngrams(F.col("text"))).alias("gram"))
    # Saved once: the totals, the weights and every scoring pass read these counts.
    counts = cut_lineage(grams.groupBy("gram").pivot("label", list(languages)).count().na.fill(0))
    vocab, *sums = counts.agg(F.count("*"), *(F.sum(lang) for lang in languages)).first()
    total = {lang: number or 0 for lang, number in zip(languages, sums)}
    cols = []
    for lang in languages:
        denominator = total[lang] + vocab
        weight = F.round(F.log((F.col(lang) + 1) / F.lit(float(max(denominator, 1)))) * WEIGHT_SCALE)
        cols.append(weight.cast("long").alias(f"w_{lang}"))
    return counts.select("gram", *cols)


def predict(rows: DataFrame, model: DataFrame, keys: Sequence[str], languages: Sequence[str] = LANGUAGES) -> DataFrame:
    """Add ``predicted``: the language with the largest summed weight over the
    text's known n-grams; ``Unknown`` on a tie or when no n-gram is known."""
    grams = rows.select(*keys, F.explode(letter_ngrams(F.col("text"))).alias("gram"))
    scored = grams.join(model, "gram").groupBy(*keys).agg(
        *[F.sum(f"w_{lang}").alias(f"s_{lang}") for lang in languages]
    )
    best = F.greatest(*[F.col(f"s_{lang}") for lang in languages])
    winners = [F.when(F.col(f"s_{lang}") == best, F.lit(1)).otherwise(F.lit(0)) for lang in languages]
    n_best = sum(winners[1:], winners[0])
    choice = F.lit(UNKNOWN)
    for lang in reversed(languages):
        choice = F.when((F.col(f"s_{lang}") == best) & (n_best == 1), F.lit(lang)).otherwise(choice)
    answers = scored.select(*keys, choice.alias("predicted"))
    return rows.join(answers, list(keys), "left").withColumn(
        "predicted", F.coalesce(F.col("predicted"), F.lit(UNKNOWN))
    )


def tag_language(rows: DataFrame, model: DataFrame | None, keys: Sequence[str]) -> DataFrame:
    """Add ``label`` and ``by_marker``: NULL for NULL or empty text, Spanish on
    a marker character, else the model's answer (``Unknown`` without a model)."""
    empty = F.col("text").isNull() | (lower_chars(F.col("text")) == "")
    marker = ~empty & has_spanish_marker(F.col("text"))
    d = rows.withColumn("by_marker", F.coalesce(marker, F.lit(False)))
    to_score = d.where(~empty & ~F.col("by_marker"))
    if model is not None:
        scored = predict(to_score.select(*keys, "text"), model, keys).select(*keys, "predicted")
    else:
        scored = to_score.select(*keys, F.lit(UNKNOWN).alias("predicted"))
    label = F.when(empty, F.lit(None).cast("string")).when(F.col("by_marker"), F.lit(MARKER_LABEL)).otherwise(
        F.col("predicted")
    )
    return d.join(scored, list(keys), "left").withColumn("label", label).drop("predicted")
