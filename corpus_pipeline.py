"""From raw documents to a training mix, in five stages.

Each stage takes what the one before it kept, in the columns of ``documents``, and
its result is written as Parquet and read again.  ``run`` does this under the shared
folder that ``spark.checkpoint.dir`` names, so a lost executor never sends a stage
back to an earlier one.

1. toxicity: documents more likely toxic than not are dropped;
2. language: documents without letters or unlike every known language are dropped;
3. near duplicates: one document of each group of near copies stays;
4. benchmark: documents that repeat a passage of a benchmark item are dropped;
5. mix: the rest is mixed to the sources' target weights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierframe.llm import benchmark_overlap, language_id, simhash_groups, source_mixing, toxicity
from tierframe.session import new_state_dir
from tierframe.tables import read_table

#: Characters from which a text's likeness to known languages is trusted, and the least
#: likeness to stay.
LONG_TEXT = 200
LEAST_LIKE = 0.6


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the toxicity model, learned from the labels, accepts."""
    labelled = toxicity.labelled_documents(docs, read_table(spark, sf_dir, "labels"), F.lit(True))
    model = toxicity.fit_toxicity(labelled, "doc_id", "text", "is_toxic")
    named = docs.select(F.struct("*").alias("doc"), "text")
    scored = toxicity.score_toxicity(named, model, keep=["doc"])
    return scored.where(F.col("score") < toxicity.THRESHOLD).select("doc.*")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters, and longer ones that are like no known language.

    Held-out documents of LONG_TEXT characters or more lie above LEAST_LIKE, those that
    mix known languages too, and texts in other scripts or languages mostly below it;
    shorter ones can't be told apart.  Where no document has a language, all stay.
    """
    model = language_id.fit_languages(docs, "doc_id", "text", "lang")
    if not model.languages:
        return docs
    named = docs.select(F.struct("*").alias("doc"), "text")
    found = language_id.identify_languages(named, model, keep=["doc"])
    known = (F.col("lang_pred") != language_id.UNKNOWN) & ((F.col("likeness") >= LEAST_LIKE) | (F.length("doc.text") < LONG_TEXT))
    return found.where(known).select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group, the one with the smallest id."""
    return simhash_groups.one_of_each_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which a passage of a benchmark item occurs."""
    named = docs.select(F.struct("*").alias("doc"), "text")
    marked = benchmark_overlap.find_benchmark_words(named, read_table(spark, sf_dir, "benchmark"))
    return marked.where(F.col("n_hit") == 0).select("doc.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mix in reading order, with each copy's number and words taken."""
    return source_mixing.mix_sources(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark", drop_contaminated),
    ("mix", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the mix."""
    docs = read_table(spark, sf_dir, "documents")
    folder = new_state_dir(spark, "corpus-pipeline")
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
