"""Target-vocabulary matching and dictionary checks.

The vocabulary is a short list of forms; adaptive execution broadcasts it when its
measured size allows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierframe.functions.text import normalize, tokens


def vocabulary_matches(words: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Word rows joined to every vocabulary form they equal ignoring case
    (upper-cased whole texts; no trimming, accents matter).  Adds
    ``form_language``."""
    forms = vocabulary.select(F.upper("form").alias("_form"), F.col("language").alias("form_language")).distinct()
    return words.join(forms, F.upper(F.col("text")) == F.col("_form")).drop("_form")


def filter_vocabulary(words: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Semi join: words whose whole text is a vocabulary form, ignoring case."""
    forms = vocabulary.select(F.upper("form").alias("_form")).distinct()
    return words.join(forms, F.upper(F.col("text")) == F.col("_form"), "left_semi")


def vocabulary_token_counts(words: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Per recording and form language: matching words and distinct matched
    texts (upper-cased)."""
    return (
        vocabulary_matches(words, vocabulary)
        .groupBy("recording_id", F.col("form_language").alias("language"))
        .agg(
            F.count(F.lit(1)).alias("n_tokens"),
            F.count_distinct(F.upper("text")).alias("n_types"),
        )
    )


def dictionary_from(words: DataFrame, vocabulary: DataFrame, skip=("sil", "<unk>")) -> DataFrame:
    """Known tokens: lower-cased word texts the aligner produced (marks left
    out) and lower-cased vocabulary forms."""
    from tierframe.functions.text import lower_chars

    seen = words.where(~F.col("text").isin(list(skip))).select(lower_chars(F.col("text")).alias("token"))
    listed = vocabulary.select(lower_chars(F.col("form")).alias("token"))
    return seen.unionByName(listed).distinct()


def out_of_vocabulary(utterances: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Per recording, tokens of normalised utterance text missing from the
    dictionary, with counts (``recording_id, token, n``).  Counting happens
    before the anti join, so each distinct token is looked up once."""
    counted = (
        utterances.select("recording_id", F.explode(tokens(normalize(F.col("text")))).alias("token"))
        .groupBy("recording_id", "token")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return counted.join(dictionary, "token", "left_anti")


def _without_one(word: Column) -> Column:
    """``word`` itself and ``word`` without each of its characters."""
    places = F.sequence(F.lit(1), F.length(word))
    rest = F.transform(places, lambda i: F.concat(F.substring(word, F.lit(1), i - 1), F.substring(word, i + 1, F.length(word))))
    return F.array_distinct(F.concat(F.array(word), rest))


def one_typing_error(word: Column, form: Column) -> Column:
    """Whether one character inserted, left out or replaced, or two neighbours swapped,
    turn ``word`` into ``form``."""
    places = F.filter(F.sequence(F.lit(1), F.length(word)), lambda i: i < F.length(word))
    swapped = F.exists(
        places,
        lambda i: (F.substring(word, i, F.lit(1)) != F.substring(word, i + 1, F.lit(1)))
        & (form == F.concat(
            F.substring(word, F.lit(1), i - 1), F.substring(word, i + 1, F.lit(1)), F.substring(word, i, F.lit(1)),
            F.substring(word, i + 2, F.length(word)),
        )),
    )
    return (F.levenshtein(word, form) == 1) | swapped


def near_forms(words: DataFrame, forms: DataFrame) -> DataFrame:
    """``word, form`` for every distinct word that one typing error separates from a form.

    Two such strings always share one of the strings that are left when one character
    of either, or none, is taken away, so they are found by an equal join and then
    compared.  Words much longer or shorter than every form are never taken apart.
    """
    lengths = forms.select(F.explode(F.array(*(F.length("form") + d for d in (-1, 0, 1)))).alias("_length")).distinct()
    likely = words.select("word").distinct().join(lengths, F.length("word") == F.col("_length"), "left_semi")
    pieces = [t.select(c, F.explode(_without_one(F.col(c))).alias("_piece")) for t, c in ((likely, "word"), (forms.select("form").distinct(), "form"))]
    pairs = pieces[0].join(pieces[1], "_piece").select("word", "form").distinct()
    return pairs.where(one_typing_error(F.col("word"), F.col("form")))
