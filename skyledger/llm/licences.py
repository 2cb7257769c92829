"""Licence detection by hashing normalised text, using only built-in Spark functions.

Known licence texts and documents are normalised the same way, loosely following the SPDX matching
guidelines, and then joined on their SHA-256 digests. Only whole documents, paragraphs or lines are
matched, so a text with a changed or added word, such as "not", is never mistaken for the licence.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    col,
    collect_list,
    concat,
    explode,
    lit,
    lower,
    nullif,
    posexplode_outer,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    struct,
)

from skyledger.llm.documents import broadcast_if_small, document_key
from skyledger.llm.known_licences import builtin_licences, long_licence_digests
from skyledger.sources.scratch import materialize

# Spelling variants mapped to their canonical form. These also match inside words.
SPELLING_VARIANTS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "behaviour": "behavior",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "organis": "organiz",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "version": "v",
    "whilst": "while",
    "wilful": "willful",
}

# Equivalent phrases, matched after spaces and punctuation have been stripped.
_PHRASE_VARIANTS = {
    "copyrightowner": "copyrightholder",
    "copyright\nowner": "copyright\nholder",
}

_SCOPES = ["document", "paragraph", "line"]

# Match a list number or copyright statement at the start of a line, after any comment markers. A
# statement runs to the end of its line or the start of a licence notice, and includes any
# "all rights reserved" that starts the next line.
_LINE_PREFIX = r"[^\p{L}\p{N}\n]{0,40}?"
_LIST_NUMBER = r"(?:\d{1,2}|[a-z])[.)][ \t]"
_COPYRIGHT = (
    r"(?:copyright:?[ \t]*(?:\(c\)|©|\d{4}|[<\[{])|©|\(c\)[ \t]*\d{4})"
    r".*?(?=(?:this \w+ is )?(?:licen[cs]ed|released|distributed|available) under|$)"
    rf"(?:\n{_LINE_PREFIX}all rights reserved)?"
)
# A number after one of these is part of a line-wrapped cross-reference, not a list number.
_CROSS_REFERENCE = (
    r"(?:sections?|clauses?|paragraphs?|exhibit|version|through|\d,? (?:and|or))\r?\n"
)
_IGNORED = rf"(?md)\n(?:{_LINE_PREFIX}{_COPYRIGHT}|(?<!{_CROSS_REFERENCE}){_LINE_PREFIX}{_LIST_NUMBER})"

# Punctuation and list markers such as "(b)", stripped everywhere so line wrapping has no effect.
_PUNCTUATION = r"[^a-z\n&(\p{L}\p{N}]+|\((?:(?:\d{1,2}|[a-z])\))?"


def normalise_lines(text: Column) -> Column:
    """Lower-case the text, normalise its spelling and keep only letters, digits and line feeds."""
    text = regexp_replace(concat(lit("\n"), lower(text)), _IGNORED, "\n")
    text = replace(_normalise_spelling(text, SPELLING_VARIANTS), lit(" "))
    return _normalise_spelling(regexp_replace(text, _PUNCTUATION, ""), _PHRASE_VARIANTS)


def _normalise_spelling(text: Column, replacements: dict[str, str]) -> Column:
    for variant, canonical in replacements.items():
        text = replace(text, lit(variant), lit(canonical))
    return text


def licence_digests(texts: DataFrame) -> DataFrame:
    """Hash ``licence, text`` rows into distinct ``licence, digest`` rows, skipping blank texts."""
    normalised = replace(normalise_lines(col("text")), lit("\n"))
    digest = sha2(nullif(normalised, lit("")), 256).alias("digest")
    return materialize(texts.select("licence", digest).distinct()).dropna()


def scan_licences(
    docs: DataFrame, known_licences: DataFrame | None = None
) -> DataFrame:
    """Return ``doc_id, licences, findings`` for every input row.

    ``known_licences`` has columns ``licence, text`` and defaults to the built-in licences.
    ``licences`` holds the sorted, distinct names of the matched licences. ``findings`` lists each
    as ``licence, scope``, using its widest matching scope: ``document``, ``paragraph`` or ``line``.

    Both arrays are empty when nothing matches, including for null or empty text. A text shared by
    several licences matches all of them. Long texts are scanned in full, and duplicate rows and
    null ids are preserved. Other columns are ignored, and empty input returns no rows.
    """
    spark = docs.sparkSession
    if known_licences is None:
        digests = licence_digests(builtin_licences(spark)).union(
            long_licence_digests(spark)
        )
    else:
        digests = licence_digests(known_licences)

    canonical = btrim(normalise_lines(col("text")), lit("\n")).alias("canonical")
    findings = sort_array(collect_list(struct("licence", "scope"))).alias("findings")
    findings_by_key = (
        docs.select(document_key(), canonical)
        .select(
            "key", posexplode_outer(_parts(col("canonical"))).alias("level", "parts")
        )
        .select("key", "level", explode("parts").alias("part"))
        .select("key", "level", sha2(replace("part", lit("\n")), 256).alias("digest"))
        .join(broadcast_if_small(digests), "digest")
        .groupBy("key", "licence")
        .agg(lit(_SCOPES)[F.min("level")].alias("scope"))
        .groupBy("key")
        .agg(findings)
    )
    return (
        docs.select(document_key())
        .join(findings_by_key, "key", "left")
        .selectExpr("key.doc_id", "coalesce(findings, array()) AS findings")
        .selectExpr(
            "doc_id", "array_distinct(findings.licence) AS licences", "findings"
        )
    )


def _parts(text: Column) -> Column:
    """Split the text into the segments to match per scope. One-line paragraphs count as lines."""
    paragraphs = F.filter(
        split(text, "\n\n+"), lambda part: part.contains("\n") & (part != text)
    )
    return array(array(text), paragraphs, split(text, "\n"))
