"""Licences found by looking up digests of canonical texts.

A text is brought to a canonical form: lower case, one spelling for words that
licences spell in several ways, no copyright notices, line breaks or
punctuation.  Two texts with the same form have the same digest, so one hash
join finds every text that is a known licence.  Whole documents are looked up,
and so is every line, since notices also stand inside other texts.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lpretain.llm.licence_texts import AFTER_NOTICES, known_texts
from lpretain.sources.landed import table_path

#: Spellings that count as the same word.
SPELLINGS = {
    "licence": "license", "licenced": "licensed", "licences": "licenses", "sub license": "sublicense",
    "non infringement": "noninfringement", "copyright owner": "copyright holder", "copyright owners": "copyright holders",
    "favour": "favor", "organisation": "organization", "programme": "program", "whilst": "while",
    "http": "https",
}
_NEXT = "|".join(sorted({r"\s+".join(re.findall(r"[a-z0-9]+", x.lower())) for x in AFTER_NOTICES}))
_SIGNED = r"(?:\bcopyright\s+(?=©|\d{4}\b|yyyy\b|year\b)|(?<!\S)©(?=\s+\d{4}\b))"
_NAMED = r"\bcopyright\s++(?!(?:holders?|owners?|notices?|laws?|licenses?|statements?|lines?|interest|and|or|in|on|to|is|also|like)\b)"
_PARAGRAPH = r"[^\n]*?(?:\n(?!\s*\n)[^\n]*?)*?"  # as little as possible, and never past the end of a paragraph
#: Copyright notices, which end at the words that follow one in a licence.  With a sign or year they also end with their paragraph.
#: Without, they begin a line; elsewhere "copyright" is mostly part of a sentence, and only a short stretch up to such words is a notice.
NOTICES = (
    rf"(?s){_SIGNED}{_PARAGRAPH}(?=\s+(?:{_NEXT})\b|\s*(?:\n\s*\n|$))"
    rf"|(?:^|(?<=\n\s{{0,4}})){_NAMED}{_PARAGRAPH}(?=\s+(?:{_NEXT})\b)"
    rf"|{_NAMED}[^\n]{{0,80}}?(?=\s+(?:{_NEXT})\b)"
    r"|\ball\s+rights\s+reserved\b"
)


#: Numbers, letters and signs that mark the points of a list; another copy may mark them otherwise.
LIST_MARKS = r"(?<!\S)\(?(?:\d{1,2}|[a-z])[.)](?=\s+\S)"


def _words(text: Column) -> Column:
    """Lower-case words with white space around them; line breaks stay, and list marks don't."""
    words = F.regexp_replace(F.replace(F.lower(text), F.lit("(c)"), F.lit("©")), LIST_MARKS, " ")
    return F.replace(F.regexp_replace(words, r"[^\p{L}\p{N}©\n]+", " "), F.lit("\n"), F.lit(" \n "))


def _without_notices(words: Column) -> Column:
    """Words without copyright notices; the pattern is only tried on texts that hold one of its words."""
    may_hold = words.contains("copyright") | words.contains("©") | words.contains("reserved")
    return F.when(may_hold, F.regexp_replace(words, NOTICES, " ")).otherwise(words)


def _spelled(words: Column) -> Column:
    words = F.concat(F.lit(" "), words, F.lit(" "))
    for other, one in SPELLINGS.items():
        words = F.replace(words, F.lit(f" {other} "), F.lit(f" {one} "))
    return words


def canonical_text(text: Column) -> Column:
    """A whole text in the form in which equal licences are equal, however their lines are broken and whoever holds the copyright."""
    return F.trim(_spelled(F.regexp_replace(_without_notices(_words(text)), r"\s+", " ")))


def canonical_lines(text: Column) -> Column:
    """The lines of a text that have words, each in the form in which equal notices are equal."""
    return F.filter(F.transform(F.split(_spelled(_words(text)), "\n"), lambda line: F.trim(line)), lambda line: line != "")


def known_digests(spark: SparkSession, known: list[tuple[str, str]]) -> DataFrame:
    """(digest, licence) of known texts; of two licences with one digest the first by name stays."""
    texts = spark.createDataFrame(known, "licence string, text string")
    return texts.groupBy(F.sha2(canonical_text(F.col("text")), 256).alias("digest")).agg(F.min("licence").alias("licence"))


def licences_of(docs: DataFrame, known: list[tuple[str, str]] | None = None) -> DataFrame:
    """Known licences of every row of docs (doc_id, text).

    Returns doc_id, whole_text (the licence that the entire text is, or null)
    and licences (sorted distinct identifiers of the entire text and of all
    its lines that are one).  Null, empty and unlicensed texts
    have null and an empty array.  Each row of docs gives a row, and rows that
    share a doc_id share what is found.  An empty table gives no rows, and other
    columns are not read.
    """
    digests = known_digests(docs.sparkSession, known_texts() if known is None else known)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    units = rows.select("doc_id", F.posexplode(F.concat(F.array(canonical_text(F.col("text"))), canonical_lines(F.col("text")))).alias("place", "unit")) \
        .where("unit <> ''")
    units = units.select("doc_id", F.sha2("unit", 256).alias("digest"), (F.col("place") == 0).alias("whole"))
    # The known texts are a fixed list, so their digests always fit in a broadcast.
    found = units.join(F.broadcast(digests), "digest").groupBy(F.col("doc_id").alias("found_id")).agg(
        F.min(F.when(F.col("whole"), F.col("licence"))).alias("whole_text"), F.sort_array(F.collect_set("licence")).alias("licences"))
    return rows.select("doc_id").join(found, F.col("doc_id").eqNullSafe(F.col("found_id")), "left").select(
        "doc_id", "whole_text", F.coalesce("licences", F.array().cast("array<string>")).alias("licences"))


def licences_in_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Known licences in all `documents`."""
    return licences_of(spark.read.parquet(table_path(folder, "documents")))
