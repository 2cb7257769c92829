"""Remove every long substring that occurs more than once in a corpus, using prefix-free parsing.

The corpus suffixes are sorted in independent buckets (see ``phrases``), and only where needed:

1. Parse every text and use core hashes to filter out cores that occur only once in the corpus.
2. Extract the remaining contexts, then deduplicate and count them so each is sorted only once.
3. Bucket the contexts by core. Each bucket combines its dictionary and parse suffix arrays into
   corpus suffix order, and finds repeats by comparing adjacent suffixes.
4. Join the repeats back to every occurrence of their context and remove them from the texts.

Cores and contexts are identified by 128-bit hashes; the bytes around a core are compared directly.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    expr,
    lit,
    pmod,
    xxhash64,
)
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from skyledger.llm.arrays import merge_spans, slice_text_batches
from skyledger.llm.documents import document_key
from skyledger.llm.phrases import (
    TRIGGER_BYTES,
    band_width,
    split_contexts,
    find_repeated_windows,
)
from skyledger.operators.skew import salted_join
from skyledger.sources.scratch import IntermediateTables, materialize

CONTEXTS_PER_BUCKET = 4096
_SLICE_BYTES = 1 << 20


def remove_repeats(
    docs: DataFrame, length: int = 400, bucket_contexts: int = CONTEXTS_PER_BUCKET
) -> DataFrame:
    """Return ``doc_id, n_bytes, spans, kept`` for every row.

    A byte of UTF-8 text is removed if it is part of a ``length``-byte substring that also occurs
    elsewhere, in the same text or another. All copies are removed, and copies may overlap.
    ``spans`` lists the maximal removed ranges as half-open intervals. ``kept`` is the remaining
    text, as binary because a span boundary can fall inside a multibyte character.

    Null text is treated as empty. Duplicate rows count as copies, regardless of id. Memory use is
    bounded by ``bucket_contexts`` and the longest text. Other columns are ignored, and empty
    input returns no rows.
    """
    if length < 2 * TRIGGER_BYTES:
        raise ValueError(f"Repeats must be at least {2 * TRIGGER_BYTES} bytes long.")
    docs = docs.select(col("doc_id").cast("long"), "text").select(
        document_key(), coalesce("text", lit("")).cast("binary").alias("text")
    )
    eligible_docs = docs.filter(F.length("text") >= length)
    with IntermediateTables() as intermediates:
        candidates = _find_shared_cores(eligible_docs, length, intermediates)
        occurrences = intermediates.keep(
            _find_context_occurrences(eligible_docs.join(candidates, "key"), length)
        )
        contexts = intermediates.keep(
            occurrences.groupBy("context", "core", "head", "tail").agg(
                F.sum("copies").alias("copies"), count("*").alias("count")
            )
        )
        repeats = intermediates.keep(
            _find_repeats(contexts, length, bucket_contexts, intermediates)
        )
        # A context's windows start less than ``length`` apart, so its repeats cover a single span.
        span = expr(
            f"struct(first - farthest AS start, last - nearest + {length} AS end)"
        )
        spans = materialize(
            salted_join(occurrences, repeats, ["context"], "key", sizes=contexts)
            .groupBy("key")
            .agg(collect_set(span).alias("spans"))
        )
    return _remove_spans(docs.join(spans, "key", "left"))


def _hash_cores(text: bytes, anchors: np.ndarray, length: int) -> np.ndarray:
    core_size = length - band_width(length) + 1
    hashes = (
        xxh3_64_intdigest(text[anchor : anchor + core_size]) for anchor in anchors.data
    )
    return np.fromiter(hashes, np.uint64, len(anchors)).view(np.int64)


def _find_shared_cores(
    docs: DataFrame, length: int, intermediates: IntermediateTables
) -> DataFrame:
    """Return the hashes of cores that repeat in the corpus, for each document containing any."""

    def count_cores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            core_counts = [
                np.unique_counts(
                    _hash_cores(text, split_contexts(text, length)[1], length)
                )
                for text in batch["text"].to_pylist()
            ]
            rows = np.repeat(
                np.arange(len(batch)), [len(result.values) for result in core_counts]
            )
            hashes, copies = map(np.concatenate, zip(*core_counts))
            keys = batch["key"].take(rows)
            yield pa.record_batch({"key": keys, "hash": hashes, "copies": copies})

    schema = "key struct<doc_id: bigint, content: bigint>, hash bigint, copies bigint"
    cores = intermediates.keep(docs.mapInArrow(count_cores, schema))
    shared_cores = intermediates.keep(
        cores.groupBy("hash").agg(F.sum("copies").alias("count")).filter("count > 1")
    )
    candidates = intermediates.keep(
        salted_join(
            cores, shared_cores, ["hash"], "key", "left_semi", sizes=shared_cores
        )
        .groupBy("key")
        .agg(collect_set("hash").alias("shared"))
    )
    intermediates.release(cores, shared_cores)
    return candidates


def _find_context_occurrences(candidates: DataFrame, length: int) -> DataFrame:
    """Extract each document's contexts around shared cores, with ``first`` and ``last`` anchors.

    Overlapping ``copies`` of a context, as in periodic text of any length, are merged into one row.
    """
    core_size = length - band_width(length) + 1
    column_names = ["context", "core", "head", "tail", "copies", "first", "last"]

    def iter_contexts(text: bytes, shared_hashes: np.ndarray) -> Iterator[tuple]:
        starts, anchors = split_contexts(text, length)
        is_shared = np.isin(_hash_cores(text, anchors, length), shared_hashes)
        runs = {}
        for start, anchor in zip(starts[is_shared].data, anchors[is_shared].data):
            core = xxh3_128_digest(text[anchor : anchor + core_size])
            head = text[start:anchor]
            tail = text[anchor + core_size : anchor + length]
            context = xxh3_128_digest(core + head + tail, len(head)), core, head, tail
            copies, first, last = runs.get(context, (0, anchor, anchor))
            if not last <= anchor <= last + length:
                yield *context, copies, first, last
                copies, first = 0, anchor
            runs[context] = copies + 1, first, anchor
        for context, run in runs.items():
            yield *context, *run

    def extract_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            occurrences = [
                (row, *context)
                for row, (text, shared_hashes) in enumerate(
                    zip(batch["text"], batch["shared"])
                )
                for context in iter_contexts(
                    text.as_py(), shared_hashes.values.to_numpy()
                )
            ]
            rows, *columns = map(pa.array, zip(*occurrences))
            yield pa.record_batch(
                [batch["key"].take(rows), *columns], ["key", *column_names]
            )

    return candidates.mapInArrow(
        extract_contexts,
        """key struct<doc_id: bigint, content: bigint>, context binary, core binary,
        head binary, tail binary, copies bigint, first bigint, last bigint""",
    )


def _find_repeats(
    contexts: DataFrame,
    length: int,
    bucket_contexts: int,
    intermediates: IntermediateTables,
) -> DataFrame:
    """Find how far before the anchor each context's ``nearest`` and ``farthest`` repeats start."""

    def find_bucket_repeats(bucket: pa.Table) -> pa.Table:
        rows, lookbacks = find_repeated_windows(bucket, length)
        by_row = pa.table({"row": rows, "back": lookbacks}).group_by(
            "row", use_threads=False
        )
        bounds = by_row.aggregate([("back", "min"), ("back", "max")])
        context = bucket["context"].take(bounds["row"])
        return pa.table(
            [context, *bounds.columns[1:]], ["context", "nearest", "farthest"]
        )

    skewed_cores = intermediates.keep(
        contexts.groupBy("core").count().filter(col("count") > bucket_contexts)
    )
    contexts = contexts.drop("count")
    regular_contexts = contexts
    if has_skew := not skewed_cores.isEmpty():
        regular_contexts = salted_join(
            contexts, skewed_cores, ["core"], "context", "left_anti", sizes=skewed_cores
        )
    num_buckets = max(1, math.ceil(contexts.count() / bucket_contexts))
    repeats = (
        regular_contexts.withColumn("bucket", pmod(xxhash64("core"), lit(num_buckets)))
        .groupBy("bucket")
        .applyInArrow(
            find_bucket_repeats, "context binary, nearest bigint, farthest bigint"
        )
    )
    if not has_skew:
        return repeats
    skewed_contexts = salted_join(
        contexts, skewed_cores, ["core"], "context", "left_semi", sizes=skewed_cores
    )
    return repeats.union(
        _find_repeats_by_window(skewed_contexts, length, intermediates)
    )


def _find_repeats_by_window(
    contexts: DataFrame, length: int, intermediates: IntermediateTables
) -> DataFrame:
    """Find repeats for skewed cores that overflow a bucket, as at the edge of a common passage.

    Each suffix is keyed by its full window, so repeats can be counted without sorting.
    """
    max_lookback = band_width(length) - 1
    window_expr = f"core, substring(head, length(head) - back + 1), substring(tail, 1, {max_lookback} - back)"
    windows = intermediates.keep(
        contexts.selectExpr(
            "*",
            f"explode(sequence({max_lookback} - length(tail), length(head))) AS back",
        ).selectExpr(
            *("context", "copies", "bigint(back) AS back"),
            *(f"xxhash64({window_expr}) AS high", f"xxhash64(1, {window_expr}) AS low"),
        )
    )
    duplicates = intermediates.keep(
        windows.groupBy("high", "low")
        .agg(F.sum("copies").alias("count"))
        .filter("count > 1")
    )
    return (
        salted_join(
            windows,
            duplicates,
            ["high", "low"],
            "context",
            "left_semi",
            sizes=duplicates,
        )
        .groupBy("context")
        .agg(F.min("back").alias("nearest"), F.max("back").alias("farthest"))
    )


def _remove_spans(docs_with_spans: DataFrame) -> DataFrame:
    spans_type = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))

    def clean_text(text: bytes, spans: pa.StructArray | None) -> tuple[list, bytes]:
        if spans is None:
            return [], text
        starts, ends = (
            bounds.tolist() for bounds in merge_spans(*map(np.asarray, spans.flatten()))
        )
        cleaned = b"".join(text[a:b] for a, b in zip([0, *ends], [*starts, len(text)]))
        return list(zip(starts, ends)), cleaned

    def clean_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            raw_spans = (
                spans.values if spans.is_valid else None for spans in batch["spans"]
            )
            spans, cleaned = zip(*map(clean_text, batch["text"].to_pylist(), raw_spans))
            yield (
                batch.select(["doc_id", "n_bytes"])
                .append_column("spans", pa.array(spans, spans_type))
                .append_column("kept", pa.array(cleaned, pa.binary()))
            )

    docs_with_spans = docs_with_spans.selectExpr(
        "key.doc_id", "bigint(length(text)) AS n_bytes", "text", "spans"
    )
    schema = (
        "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>"
    )
    return docs_with_spans.mapInArrow(clean_batches, f"{schema}, kept binary")
