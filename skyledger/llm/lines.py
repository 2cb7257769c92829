"""Removing boilerplate: lines that many documents share. Built-in functions only."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    sequence,
    size,
    split,
    transform,
    translate,
    when,
)

from skyledger.llm.documents import WHITESPACE, document_key, to_keyed_rows
from skyledger.operators.skew import salted_join
from skyledger.sources.scratch import IntermediateTables, materialize


def dedup_lines(
    docs: DataFrame, min_documents: int = 10, min_chars: int = 1
) -> DataFrame:
    """Report ``doc_id, n_lines, n_dropped`` and the remaining ``text`` of every document.

    Texts are split at line feeds. Lines are compared without their outer whitespace and with A-Z
    lower-cased. A line of at least ``min_chars`` characters that occurs in at least
    ``min_documents`` documents is dropped everywhere; the others keep their order and spelling.

    A null or empty text is one empty line. Rows with the same id, null included, and the same text
    count as one document, and each is reported. Time is linear in a text's length. Other columns
    are ignored, and an empty table gives no rows.
    """
    cleaned = _remove_common_lines(
        docs.select("doc_id", "text"), min_documents, min_chars
    )
    return cleaned.select("row.doc_id", "n_lines", "n_dropped", "text")


def drop_common_lines(
    docs: DataFrame, min_documents: int = 10, min_chars: int = 1
) -> DataFrame:
    """Every document with its text cleaned as by ``dedup_lines``. A null text stays null."""
    text = when(col("row.text").isNotNull(), col("text"))
    cleaned = _remove_common_lines(docs, min_documents, min_chars)
    return cleaned.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _remove_common_lines(
    docs: DataFrame, min_documents: int, min_chars: int
) -> DataFrame:
    kept = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    return (
        to_keyed_rows(docs)
        .join(
            _find_common_line_positions(docs, min_documents, min_chars), "key", "left"
        )
        .select(
            "row",
            _split_lines("row.text").alias("lines"),
            coalesce("dropped", array().cast("array<int>")).alias("dropped"),
        )
        .select(
            "row",
            size("lines").cast("long").alias("n_lines"),
            size("dropped").cast("long").alias("n_dropped"),
            array_join(transform(kept, lambda at: col("lines")[at]), "\n").alias(
                "text"
            ),
        )
    )


def _find_common_line_positions(
    docs: DataFrame, min_documents: int, min_chars: int
) -> DataFrame:
    """The positions to drop in each document that has any. Only 128-bit hashes are shuffled."""
    with IntermediateTables() as steps:
        lines = steps.keep(
            docs.select(document_key(), "text")
            .select("key", posexplode(_split_lines("text")).alias("position", "line"))
            .withColumn("line", btrim("line", lit(WHITESPACE)))
            .filter(length("line") >= min_chars)
            .withColumn("line", _ascii_lower(col("line")))
            .selectExpr(
                "key", "position", "xxhash64(line) AS high", "xxhash64(1, line) AS low"
            )
        )
        common = steps.keep(
            lines.groupBy("high", "low")
            .agg(count_distinct("key").alias("documents"), count("*").alias("count"))
            .filter(col("documents") >= min_documents)
        )
        hits = salted_join(
            lines, common, ["high", "low"], "key", "left_semi", sizes=common
        )
        return materialize(
            hits.groupBy("key").agg(collect_set("position").alias("dropped"))
        )


def _split_lines(text: str) -> Column:
    return split(coalesce(text, lit("")), "\n")


def _ascii_lower(text: Column) -> Column:
    """``lower`` is far faster than ``translate``, and gives the same for pure ASCII."""
    plain = length(text) == octet_length(text)
    return when(plain, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )
