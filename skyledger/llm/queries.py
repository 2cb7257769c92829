"""Corpus operators with production settings, each exposed as a function of ``(spark, data_dir)``.

``data_dir`` contains the Parquet tables ``documents``, ``benchmark`` and ``pages``. If an operator
returns full texts, its query returns their digests instead.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    array_max,
    coalesce,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
)

from skyledger.llm.content_archive import ContentArchive
from skyledger.llm.decontamination import find_contamination
from skyledger.llm.languages import identify_languages, train_language_filters
from skyledger.llm.licences import scan_licences
from skyledger.llm.lines import dedup_lines
from skyledger.llm.mixing import cyclic_weights, plan_mix
from skyledger.llm.near_duplicates import near_duplicate_groups
from skyledger.llm.repeats import remove_repeats
from skyledger.llm.tokens import count_tokens
from skyledger.llm.warc import capture_pages, index_records
from skyledger.sources.scratch import create_scratch_folder

# Weights assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)
FOLDS = 5


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether the document is kept."""
    return near_duplicate_groups(read_corpus_table(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled per document for a mix the same size as the corpus."""
    plan = plan_mix(read_corpus_table(spark, data_dir), cyclic_weights(SOURCE_WEIGHTS))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark and the items it matches."""
    report = find_contamination(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    item_ids = array_distinct(array_compact("matches.item_id"))
    return report.select(
        *("doc_id", "n_words", "n_hit"),
        size(item_ids).cast("long").alias("n_items"),
        sha2(array_join(item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
        coalesce(array_max("matches.length"), lit(0)).alias("longest_match"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing lines that occur in ten or more documents."""
    cleaned = dedup_lines(read_corpus_table(spark, data_dir))
    return cleaned.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(text, 256) AS kept_sha256"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unigram tokens in each document."""
    return count_tokens(read_corpus_table(spark, data_dir))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on 80% of the corpus and holding out the rest."""
    docs = read_corpus_table(spark, data_dir)
    held_out = (crc32(col("doc_id").cast("string")) % FOLDS == 0).alias("held_out")
    predictions = identify_languages(
        docs, train_language_filters(docs.filter(~held_out))
    )
    return predictions.select("doc_id", held_out, "lang_pred", "score")


def warc_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page as a WARC record, then index the records read back from the archive."""
    archive = ContentArchive(spark, create_scratch_folder(spark, "archive"))
    archive.store(
        capture_pages(read_corpus_table(spark, data_dir, "pages"), datetime.now(UTC))
    )
    return index_records(archive.records())


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licences whose text or notice appears in each document."""
    scanned = scan_licences(read_corpus_table(spark, data_dir))
    return scanned.select(
        "doc_id",
        size("licences").cast("long").alias("n_licences"),
        array_join("licences", ",").alias("licences"),
        array_contains("findings.scope", "document").alias("is_licence_text"),
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 400-byte substrings that occur more than once."""
    return remove_repeats(read_corpus_table(spark, data_dir)).select(
        *("doc_id", "n_bytes"),
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
