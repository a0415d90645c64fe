"""Licence scan by canonical digests.

A text is brought to a canonical form in which copies of one licence are equal:
lower case, no punctuation, no copyright lines, one spelling of words that
licences spell in several ways, single spaces.  Whole documents are then matched
to known licences by a hash join on the digests of these forms.  The lines of a
document are looked up by the same digests, which finds notices such as "Released
under the MIT License."
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierframe.llm.license_texts import KNOWN_LICENSES, LICENSE_DIGESTS
from tierframe.tables import read_table

#: What follows "copyright" where a line of licence wording happens to start with it.
WORDING = (
    r"holders?|owners?|ownership|notices?|licen[cs]es?|laws?|interests?|permissions?|statements?|disclaimers?"
    r"|doctrines?|treat(?:y|ies)|resulting|and|or|of|on|in|is|are|if|the(?=\s*$|\s+(?:software|library|program)\b)"
)
#: A copyright notice; "(c)" alone needs a year, as it also numbers clauses.
COPYRIGHT_LINE = (
    r"(?m)^[^\p{L}\n]*(?:copyright(?![\p{L}.,;\"]|[^\p{L}\p{N}\n]*(?:$|(?:" + WORDING + r")(?!\p{L})))"
    r"|copyright,?[^\p{L}\n]*\d{4}|\(c\)[^\n]*\b(?:19|20)\d\d\b|©|all rights reserved)[^\n]*$"
)

#: What known licence texts speak of; a line without any of it can't be a notice.
NOTICE_WORDS = r"(?i)licen[cs]e|permi[st]|software|warrant|redistribut"

#: Words that licences spell in several ways, with the spelling used here.
EQUIVALENT_SPELLINGS = (
    ("licence", "license"),
    ("licenced", "licensed"),
    ("sublicence", "sublicense"),
    ("acknowledgement", "acknowledgment"),
    ("favour", "favor"),
    ("organisation", "organization"),
    ("recognise", "recognize"),
    ("non infringement", "noninfringement"),
    ("merchantibility", "merchantability"),
    ("copyright owner", "copyright holder"),
    ("copyright owners", "copyright holders"),
    ("per cent", "percent"),
    ("https", "http"),
    # The Free Software Foundation's licences state its address, which has changed.
    ("51 franklin st", "51 franklin street"),
    ("59 temple place suite 330 boston ma 02111 1307 usa", "51 franklin street fifth floor boston ma 02110 1301 usa"),
    ("675 mass ave cambridge ma 02139 usa", "51 franklin street fifth floor boston ma 02110 1301 usa"),
)


def canonical_text(text: Column) -> Column:
    """The form in which copies of one licence text are equal."""
    kept = F.regexp_replace(F.lower(text), COPYRIGHT_LINE, "")
    spaced = F.concat(F.lit(" "), F.regexp_replace(kept, r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    for other, usual in EQUIVALENT_SPELLINGS:
        spaced = F.replace(spaced, F.lit(f" {other} "), F.lit(f" {usual} "))
    return F.trim(spaced)


def scan_licenses(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    licenses: Sequence[tuple[str, str]] = KNOWN_LICENSES,
    whole_digests: Sequence[tuple[str, str]] = LICENSE_DIGESTS,
) -> DataFrame:
    """Licences of each document: ``doc_id``, ``digest`` (of its canonical text),
    ``license`` (of the document as a whole, null if it is no known licence) and
    ``notices`` (sorted licences of its lines).

    A null or blank text and one of copyright lines alone have no digest and no
    licence.  Repeated rows are looked up each.  ``licenses`` lists pairs of name
    and text, ``whole_digests`` pairs of name and digest for texts that only whole
    documents have; all digests, a few bytes each, are broadcast.
    """
    known = docs.sparkSession.createDataFrame(list(licenses), "license string, text string")
    known = known.select(F.sha2(canonical_text(F.col("text")), 256).alias("digest"), "license").dropDuplicates(["digest"])
    by_digest = F.create_map(*chain.from_iterable((F.lit(d), F.lit(name)) for d, name in known.collect()))
    long_texts = docs.sparkSession.createDataFrame(list(whole_digests), "license string, digest string")
    known = known.unionByName(long_texts).dropDuplicates(["digest"])
    lines = F.filter(F.split(text, r"\n"), lambda line: line.rlike(NOTICE_WORDS))
    found = F.transform(lines, lambda line: F.try_element_at(by_digest, F.sha2(canonical_text(line), 256)))
    notices = F.array_sort(F.array_distinct(F.array_compact(found)))
    digests = docs.select(
        F.col(doc_id).alias("doc_id"),
        F.sha2(F.nullif(canonical_text(F.col(text)), F.lit("")), 256).alias("digest"),
        F.coalesce(notices, F.array().cast("array<string>")).alias("notices"),
    )
    return digests.join(F.broadcast(known), "digest", "left").select("doc_id", "digest", "license", "notices")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that every document is or names, one row each."""
    return scan_licenses(read_table(spark, data_dir, "documents"))
