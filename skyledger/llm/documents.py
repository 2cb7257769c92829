"""Helpers for joining results computed on narrow tables back to the full document rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, min_by, struct, to_json, xxhash64

# Tab, line feed, vertical tab, form feed, carriage return and space.
WHITESPACE = "\t\n\x0b\x0c\r "

# Broadcast threshold for tables of fixed-width rows (tens of megabytes at this row count).
MAX_BROADCAST_ROWS = 500_000


def document_key(*extra_cols: str) -> Column:
    """Build a join key from ``doc_id`` and a content hash, as ids can be null or duplicated."""
    return struct("doc_id", xxhash64("text", *extra_cols).alias("content")).alias("key")


def to_keyed_rows(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Pack each document into ``key`` and ``row`` structs to avoid name collisions in joins."""
    return docs.select(document_key(*extra_cols), struct("*").alias("row"))


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Count a materialised table of fixed-width rows and add a broadcast hint if it is small."""
    return broadcast(table) if table.count() <= MAX_BROADCAST_ROWS else table


def deduplicate_by_key(keyed_rows: DataFrame, duplicate_keys: DataFrame) -> DataFrame:
    """Keep one ``row`` per ``key`` in ``duplicate_keys``. Other rows bypass the aggregation."""
    if duplicate_keys.isEmpty():
        return keyed_rows
    duplicate_keys = broadcast_if_small(duplicate_keys.select("key"))
    first_row = min_by("row", to_json("row")).alias("row")
    deduplicated = (
        keyed_rows.join(duplicate_keys, "key", "left_semi")
        .groupBy("key")
        .agg(first_row)
    )
    return keyed_rows.join(duplicate_keys, "key", "left_anti").union(deduplicated)
