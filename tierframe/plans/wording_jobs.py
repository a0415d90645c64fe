"""Jobs that look for words and phrases: misspelt target words, concordances, words said
together, and vocabulary that groups of children share."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierframe.functions.text import lower_chars, normalize, tokens
from tierframe.operators.canonical import DICTIONARY_SOURCES, tier_rows
from tierframe.operators.vocabulary import dictionary_from, near_forms
from tierframe.session import new_state_dir
from tierframe.tables import read_table

PHRASES = ("look at", "do you", "good job", "muy bien", "dónde fue")

# White space as the engine's word pattern sees it, and the punctuation it deletes.
_SQL_SPACE = r"\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"


def _sql_tokens(text: str) -> str:
    return rf"regexp_extract_all(regexp_replace(lower({text}), '[!-/:-@\[-`{{-~¿¡]', '', 'g'), '[^{_SQL_SPACE}]+')"


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return tier_rows(read_table(spark, data_dir, "tier_intervals"), 0).where("text is not null")


MISSPELT_VOCABULARY_SQL = f"""
WITH w AS (SELECT recording_id, word, count(*) AS n FROM (
             SELECT recording_id, unnest({_sql_tokens('text')}) AS word
             FROM (SELECT DISTINCT * FROM tier_intervals WHERE tier_idx = 0)) GROUP BY ALL),
f AS (SELECT DISTINCT array_to_string({_sql_tokens('form')}, ' ') AS form FROM vocabulary),
d AS (SELECT lower(text) AS word FROM aligned_words WHERE text NOT IN ('sil', '<unk>') UNION SELECT lower(form) FROM vocabulary)
SELECT recording_id, word, form, n, word IN (SELECT word FROM d) AS known
FROM w JOIN f ON damerau_levenshtein(word, form) = 1
WHERE form <> '' AND word NOT IN (SELECT form FROM f)"""


def misspelt_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of the hand-corrected texts that one typing error separates from a target
    form, with their number and whether the aligners' dictionary knows them."""
    said = _texts(spark, data_dir).select("recording_id", F.explode(tokens(normalize(F.col("text")))).alias("word"))
    counted = said.groupBy("recording_id", "word").agg(F.count("*").alias("n"))
    vocabulary = read_table(spark, data_dir, "vocabulary")
    forms = vocabulary.select(normalize(F.col("form")).alias("form")).where("form != ''").distinct()
    strange = counted.select("word").distinct().join(forms, F.col("word") == F.col("form"), "left_anti")
    listed = dictionary_from(read_table(spark, data_dir, "aligned_words").select("text"), vocabulary)
    near = near_forms(strange, forms).join(listed.select(F.col("token").alias("word"), F.lit(True).alias("known")), "word", "left")
    return counted.join(near, "word").select("recording_id", "word", "form", "n", F.coalesce("known", F.lit(False)).alias("known"))


def phrase_concordance(
    spark: SparkSession, data_dir: str, phrases: Sequence[str] = PHRASES, with_vocabulary: bool = True, context: int = 5
) -> DataFrame:
    """Every place in the hand-corrected texts where one of ``phrases`` or a target form
    occurs, with up to ``context`` words before and after it.

    The places of each phrase's first word are looked up first; only their texts are
    compared word by word.
    """
    sought = spark.createDataFrame([(p,) for p in phrases], "phrase string")
    if with_vocabulary:
        sought = sought.unionByName(read_table(spark, data_dir, "vocabulary").select(F.col("form").alias("phrase")))
    sought = sought.select(tokens(normalize(F.col("phrase"))).alias("sought")).where(F.size("sought") > 0).distinct()
    texts = _texts(spark, data_dir).select(
        "interval_id", "recording_id",
        F.filter(tokens(F.col("text")), lambda word: normalize(word) != "").alias("words"),
        tokens(normalize(F.col("text"))).alias("norms"),
    )
    places = texts.select("interval_id", F.posexplode("norms").alias("pos", "first"))
    hits = places.join(sought.withColumn("first", F.get("sought", F.lit(0))), "first").drop("first")
    length = F.size("sought")

    def words(start, count):
        return F.array_join(F.slice("words", start, count), " ")

    before = F.least(F.col("pos"), F.lit(context))
    return (
        texts.join(hits, "interval_id")
        .where(F.slice("norms", F.col("pos") + 1, length) == F.col("sought"))
        .select(
            F.array_join("sought", " ").alias("phrase"), "interval_id", "recording_id", "pos",
            words(F.col("pos") - before + 1, before).alias("before"),
            words(F.col("pos") + 1, length).alias("found"),
            words(F.col("pos") + length + 1, F.lit(context)).alias("after"),
        )
    )


#: Fewer common utterances tell nothing; chance reaches this score once in a thousand.
LEAST_TOGETHER = 5
LEAST_SCORE = 10.83

_SQL_CELLS = " + ".join(
    f"CASE WHEN {seen} > 0 THEN ({seen}) * ln(({seen}) * total / nullif(CAST({expected} AS DOUBLE), 0)) ELSE 0 END"
    for seen, expected in [
        ("n_both", "n_a * n_b"),
        ("n_a - n_both", "n_a * (total - n_b)"),
        ("n_b - n_both", "n_b * (total - n_a)"),
        ("total - n_a - n_b + n_both", "(total - n_a) * (total - n_b)"),
    ]
)

WORD_COLLOCATIONS_SQL = f"""
WITH u AS (SELECT segment_id, coalesce(language, '') AS k, language, list_distinct({_sql_tokens('text')}) AS words FROM asr_segments),
w AS (SELECT segment_id, k, language, unnest(words) AS word FROM u),
n AS (SELECT k, word, count(*) AS n FROM w GROUP BY ALL),
t AS (SELECT k, count(*) AS total FROM u WHERE len(words) > 0 GROUP BY k),
p AS (SELECT a.k, a.language, a.word AS word_a, b.word AS word_b, count(*) AS n_both
      FROM w a JOIN w b ON a.segment_id = b.segment_id AND a.word < b.word GROUP BY ALL HAVING count(*) >= {LEAST_TOGETHER}),
c AS (SELECT p.*, a.n AS n_a, b.n AS n_b, total FROM p JOIN t USING (k)
      JOIN n a ON a.k = p.k AND a.word = word_a JOIN n b ON b.k = p.k AND b.word = word_b),
s AS (SELECT *, 2 * ({_SQL_CELLS}) AS score FROM c)
SELECT language, word_a, word_b, n_both, n_a, n_b, score FROM s WHERE n_both * total > n_a * n_b AND score >= {LEAST_SCORE}"""


def word_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word pairs that one utterance holds together more often than chance explains, per
    language, by a log-likelihood test."""
    said = read_table(spark, data_dir, "asr_segments").select("language", F.array_distinct(tokens(normalize(F.col("text")))).alias("words"))
    # The language as a value that equals itself where nobody knows it.
    said = said.where(F.size("words") > 0).withColumn("spoken", F.struct("language"))
    total = said.groupBy("spoken").agg(F.count("*").alias("total"))
    single = said.select("spoken", F.explode("words").alias("word")).groupBy("spoken", "word").agg(F.count("*").alias("n"))
    firsts = said.select("spoken", "words", F.explode("words").alias("word_a"))
    pairs = firsts.select("spoken", "word_a", F.explode(F.filter("words", lambda word: word > F.col("word_a"))).alias("word_b"))
    counted = pairs.groupBy("spoken", "word_a", "word_b").agg(F.count("*").alias("n_both")).where(F.col("n_both") >= LEAST_TOGETHER)
    for side in ("a", "b"):
        counted = counted.join(single.select("spoken", F.col("word").alias(f"word_{side}"), F.col("n").alias(f"n_{side}")), ["spoken", f"word_{side}"])
    both, a, b, n = (F.col(c).cast("double") for c in ("n_both", "n_a", "n_b", "total"))
    cells = [(both, a * b), (a - both, a * (n - b)), (b - both, b * (n - a)), (n - a - b + both, (n - a) * (n - b))]
    score = 2 * sum((F.when(seen > 0, seen * F.ln(seen * n / F.when(seen > 0, expected))).otherwise(0.0) for seen, expected in cells), F.lit(0.0))
    return (
        counted.join(total, "spoken")
        .withColumn("score", score)
        .where((both * n > a * b) & (F.col("score") >= LEAST_SCORE))
        .select("spoken.language", "word_a", "word_b", "n_both", "n_a", "n_b", "score")
    )


#: Size of the vocabulary summaries: estimates are within about one per cent.
SKETCH_SIZE = 14


def vocabulary_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """A small summary of the word types of each recording: ``recording_id, types``."""
    words = read_table(spark, data_dir, "aligned_words").where(
        F.col("source").isin(list(DICTIONARY_SOURCES)) & ~F.col("text").isin("sil", "<unk>", "")
    )
    return words.groupBy("recording_id").agg(F.theta_sketch_agg(lower_chars(F.col("text")), SKETCH_SIZE).alias("types"))


def vocabulary_overlap(summaries: DataFrame, groups: DataFrame, group: str) -> DataFrame:
    """How many word types each two groups of recordings share, from summaries alone.

    ``groups`` names the ``group`` of each ``recording_id``.  One row per pair of groups:
    ``a, b, n_a, n_b, n_shared, n_total``.
    """
    whole = summaries.join(groups.where(F.col(group).isNotNull()), "recording_id").groupBy(group)
    whole = whole.agg(F.theta_union_agg("types", SKETCH_SIZE).alias("types"))
    one, other = (whole.select(F.col(group).alias(side), F.col("types").alias(f"types_{side}")) for side in "ab")
    size = F.theta_sketch_estimate
    return one.join(other, F.col("a") < F.col("b")).select(
        "a", "b", size("types_a").alias("n_a"), size("types_b").alias("n_b"),
        size(F.theta_intersection("types_a", "types_b")).alias("n_shared"),
        size(F.theta_union("types_a", "types_b", SKETCH_SIZE)).alias("n_total"),
    )


def shared_vocabulary(spark: SparkSession, data_dir: str, months: int = 6, out_dir: str | None = None) -> DataFrame:
    """Vocabulary that children of different age bands share.

    The summaries are saved under ``out_dir``; ``vocabulary_overlap`` answers any other
    grouping from them without reading the words again.
    """
    path = f"{out_dir or new_state_dir(spark, 'shared_vocabulary')}/summaries"
    vocabulary_summaries(spark, data_dir).write.mode("overwrite").parquet(path)
    ages = read_table(spark, data_dir, "session_ages").where("age_months is not null")
    bands = ages.select("recording_id", (F.col("age_months") - F.col("age_months") % months).cast("int").alias("age_from"))
    found = vocabulary_overlap(spark.read.parquet(path), bands, "age_from")
    return found.withColumnsRenamed({"a": "age_from_a", "b": "age_from_b"})
