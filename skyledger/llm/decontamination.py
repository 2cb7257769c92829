"""Benchmark decontamination using suffix arrays built over the training text.

Each task splits its documents into shards and builds a word-level suffix array per shard. Every
suffix of every benchmark item is binary-searched in that array, one word at a time, which gives the
length and position of every exact match. The corpus is never shuffled, and words are compared
exactly rather than by hash.

The benchmark is broadcast in size-bounded blocks, with one pass over the corpus per block.
"""

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    flatten,
    get,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
    zip_with,
)

from skyledger.llm.arrays import (
    list_array,
    merge_spans,
    counts_to_offsets,
    concat_ranges,
    run_start_mask,
    split_words,
    slice_text_batches,
)
from skyledger.llm.documents import broadcast_if_small, document_key, to_keyed_rows
from skyledger.llm.suffix_arrays import sort_suffixes
from skyledger.sources.scratch import materialize

# Word separators: every ASCII character except digits and lower-case letters.
SEPARATORS = bytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])

SHARD_BYTES = 2 << 20
BLOCK_BYTES = 8 << 20

_MATCH_SCHEMA = """n_words bigint, spans array<struct<start: bigint, end: bigint>>,
    matches array<struct<item_id: string, item_start: bigint, start: bigint, length: bigint>>"""


class _BenchmarkIndex(NamedTuple):
    """A tokenised block of benchmark items and the suffixes long enough to produce a match."""

    item_ids: pa.Array
    words: pa.DictionaryArray
    starts: np.ndarray
    items: np.ndarray
    item_starts: np.ndarray
    lengths: np.ndarray
    needed: np.ndarray


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: int = 5,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id, n_words, n_hit, contaminated, spans, matches`` for every input row.

    ``benchmark`` must have ``item_id`` and ``text`` columns. A match is at least ``window``
    consecutive words of an item, or the whole item if it is shorter. ``spans`` are the half-open
    word ranges covered by matches, and ``n_hit`` is the number of words in them. A document is
    contaminated if ``n_hit`` is positive and at least ``min_percent`` percent of ``n_words``.
    ``matches`` holds each item's longest match (the earliest on ties) as ``item_id`` (a string),
    ``item_start, start, length``.

    Null texts have zero words. Duplicate rows get identical results, and duplicate items have no
    effect. Items with a null id are still matched. A text larger than the shard size gets its own
    shard. Other columns are ignored, and empty input returns no rows.
    """
    return _build_report(docs, benchmark, window, min_percent, block_bytes).drop("key")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, min_percent: int = 5
) -> DataFrame:
    """Drop the documents that ``find_contamination`` flags as contaminated."""
    report = _build_report(docs, benchmark, window, min_percent, BLOCK_BYTES)
    contaminated_keys = broadcast_if_small(
        materialize(report.filter("contaminated").select("key"))
    )
    return (
        to_keyed_rows(docs).join(contaminated_keys, "key", "left_anti").select("row.*")
    )


def longest_matches(report: DataFrame) -> DataFrame:
    """Return the matching row count and the longest match in the corpus for each matched item."""
    best = expr(
        "min(struct(-length AS rank, doc_id, start, item_start, length))"
    ).alias("best")
    return (
        report.selectExpr("doc_id", "inline(matches)")
        .groupBy("item_id")
        .agg(count("*").alias("n_documents"), best)
        .select("item_id", "n_documents", "best.*")
        .drop("rank")
    )


def _build_report(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int,
    min_percent: int,
    block_bytes: int,
) -> DataFrame:
    docs = docs.select(document_key(), "text")
    items = benchmark.select(col("item_id").cast("string"), "text").distinct()
    n_blocks = math.ceil(
        (items.agg(F.sum(octet_length("text"))).first()[0] or 1) / block_bytes
    )

    def search(block_id: int) -> DataFrame:
        block_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block_id
        )
        return _search_block(
            docs, _build_benchmark_index(block_items.toArrow(), window)
        )

    results = search(0)
    if n_blocks > 1:
        other_results = (
            search(block_id).filter("size(spans) > 0")
            for block_id in range(1, n_blocks)
        )
        results = _merge_block_results(
            results, reduce(DataFrame.union, map(materialize, other_results))
        )
    n_hit = aggregate(
        "spans", lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return results.withColumn("n_hit", n_hit).selectExpr(
        *("key", "key.doc_id", "n_words", "n_hit"),
        f"n_hit > 0 AND 100 * n_hit >= {min_percent} * n_words AS contaminated",
        *("spans", "sort_array(matches) AS matches"),
    )


def _merge_block_results(
    first_results: DataFrame, other_results: DataFrame
) -> DataFrame:
    """Merge the spans and matches from the remaining blocks into the first block's results."""
    columns = ("spans", "matches")
    others_by_key = other_results.groupBy("key").agg(
        *(flatten(collect_set(name)).alias(f"more_{name}") for name in columns)
    )
    spans, matches = (
        expr(f"concat({name}, coalesce(more_{name}, array()))") for name in columns
    )
    return (
        first_results.join(others_by_key, "key", "left")
        .select("key", "n_words", matches.alias("matches"), spans.alias("spans"))
        .withColumns(
            {"starts": sort_array("spans.start"), "ends": sort_array("spans.end")}
        )
        .withColumn("spans", _merge_sorted_spans(col("starts"), col("ends")))
    )


def _merge_sorted_spans(starts: Column, ends: Column) -> Column:
    """Merge overlapping or adjacent spans, like ``merge_spans``, from pre-sorted array columns."""
    merged_starts = F.filter(
        starts, lambda start, i: start > coalesce(get(ends, i - 1), lit(-1))
    )
    merged_ends = F.filter(
        ends, lambda end, i: end < coalesce(get(starts, i + 1), end + 1)
    )
    return zip_with(
        merged_starts,
        merged_ends,
        lambda a, b: struct(a.alias("start"), b.alias("end")),
    )


def _build_benchmark_index(items: pa.Table, window: int) -> _BenchmarkIndex:
    words, word_counts = split_words(items["text"].combine_chunks(), SEPARATORS)
    n_windows = np.maximum(word_counts - window + 1, word_counts > 0)
    item_idx = np.repeat(np.arange(len(word_counts)), n_windows)
    item_start = concat_ranges(0, n_windows)
    return _BenchmarkIndex(
        item_ids=items["item_id"].combine_chunks(),
        words=words.dictionary_encode(),
        starts=counts_to_offsets(word_counts)[item_idx] + item_start,
        items=item_idx,
        item_starts=item_start,
        lengths=word_counts[item_idx] - item_start,
        needed=np.minimum(word_counts[item_idx], window),
    )


def _search_block(docs: DataFrame, block: _BenchmarkIndex) -> DataFrame:
    broadcast_block = docs.sparkSession.sparkContext.broadcast(tuple(block))

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        benchmark = _BenchmarkIndex(*broadcast_block.value)
        for shard in slice_text_batches(batches, SHARD_BYTES):
            words, word_counts = split_words(shard["text"], SEPARATORS)
            words = words.dictionary_encode()
            vocab_map = pc.index_in(
                benchmark.words.dictionary, words.dictionary
            ).fill_null(-2)
            query_words = vocab_map.take(benchmark.words.indices).to_numpy()
            hits = _find_maximal_matches(
                words.indices.to_numpy(), word_counts, query_words, benchmark
            )
            spans, matches = _aggregate_by_document(hits, word_counts, benchmark)
            yield pa.record_batch(
                {
                    "key": shard["key"],
                    "n_words": word_counts,
                    "spans": spans,
                    "matches": matches,
                }
            )

    return docs.mapInArrow(
        search_partition,
        f"key {docs.schema['key'].dataType.simpleString()}, {_MATCH_SCHEMA}",
    )


def _find_maximal_matches(
    words: np.ndarray,
    word_counts: np.ndarray,
    query_words: np.ndarray,
    benchmark: _BenchmarkIndex,
) -> np.ndarray:
    """Return the benchmark suffix, shard position and length of each sufficiently long match.

    Each additional word narrows a benchmark suffix's range in the suffix array. Entries that drop
    out of the range at a given depth match exactly that many words.
    """
    suffix_array, _ = sort_suffixes(words, word_counts)
    doc_ends = np.repeat(np.cumsum(word_counts), word_counts)

    def lower_bound(
        low: np.ndarray, high: np.ndarray, depth: int, target: np.ndarray
    ) -> np.ndarray:
        low, high = low.copy(), high.copy()
        while len(pending := np.flatnonzero(low < high)):
            mid = (low[pending] + high[pending]) // 2
            pos = suffix_array[mid]
            word = np.where(
                pos + depth < doc_ends[pos], words.take(pos + depth, mode="clip"), -1
            )
            is_less = word < target[pending]
            low[pending[is_less]], high[pending[~is_less]] = (
                mid[is_less] + 1,
                mid[~is_less],
            )
        return low

    suffix = np.arange(len(benchmark.starts))
    low, high = np.zeros_like(suffix), np.full_like(suffix, len(words))
    hits, depth = [np.zeros((3, 0), np.int64)], 0
    while len(suffix):
        next_word = query_words.take(benchmark.starts[suffix] + depth, mode="clip")
        word = np.where(depth < benchmark.lengths[suffix], next_word, -2)
        next_low = lower_bound(low, high, depth, word)
        next_high = lower_bound(next_low, high, depth, word + 1)
        for start, stop in ((low, next_low), (next_high, high)):
            if len(
                ended := np.flatnonzero(
                    (start < stop) & (depth >= benchmark.needed[suffix])
                )
            ):
                # Suffixes of a repetitive item can yield the same range, so deduplicate them.
                ranges = np.column_stack(
                    [benchmark.items[suffix[ended]], start[ended], stop[ended]]
                )
                ended = ended[np.unique(ranges, axis=0, return_index=True)[1]]
                sizes = stop[ended] - start[ended]
                pos = suffix_array[concat_ranges(start[ended], sizes)]
                hits.append(
                    [np.repeat(suffix[ended], sizes), pos, np.full_like(pos, depth)]
                )
        # Prune a suffix once all of its matches are contained in those of the previous suffix.
        is_subsumed = (np.diff(suffix) == 1) & (
            (high - low)[1:] == (next_high - next_low)[:-1]
        )
        active = next_low < next_high
        active[1:] &= ~(is_subsumed & (benchmark.item_starts[suffix[1:]] > 0))
        suffix, low, high, depth = (
            suffix[active],
            next_low[active],
            next_high[active],
            depth + 1,
        )
    return np.concatenate(hits, axis=1)


def _aggregate_by_document(
    hits: np.ndarray, word_counts: np.ndarray, benchmark: _BenchmarkIndex
) -> tuple[pa.Array, pa.Array]:
    """Return each document's merged spans and its longest match per benchmark item."""
    suffix, pos, length = hits
    offsets = counts_to_offsets(word_counts)
    doc_idx = np.searchsorted(offsets, pos, "right") - 1
    item_idx = benchmark.items[suffix]
    start = pos - offsets[doc_idx]

    def group_by_document(
        doc_indices: np.ndarray, **fields: np.ndarray | pa.Array
    ) -> pa.Array:
        entries = pa.record_batch(fields).to_struct_array()
        return list_array(entries, np.bincount(doc_indices, minlength=len(word_counts)))

    # Use a stride longer than any document so that spans never merge across documents.
    stride = int(word_counts.max()) + 1
    starts, ends = merge_spans(
        doc_idx * stride + start, doc_idx * stride + start + length
    )
    spans = group_by_document(
        starts // stride, start=starts % stride, end=ends % stride
    )

    order = np.lexsort([suffix, start, -length, item_idx, doc_idx])
    longest = order[run_start_mask(doc_idx[order]) | run_start_mask(item_idx[order])]
    return spans, group_by_document(
        doc_idx[longest],
        item_id=benchmark.item_ids.take(item_idx[longest]),
        item_start=benchmark.item_starts[suffix[longest]],
        start=start[longest],
        length=length[longest],
    )
