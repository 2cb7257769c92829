"""Compute word shingle sets and MinHash signatures for documents."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from skyledger.llm.arrays import (
    GOLDEN_RATIO_64,
    binary_array,
    hash_words,
    list_array,
    counts_to_offsets,
    concat_ranges,
    run_start_mask,
    mix64,
    split_words,
    slice_text_batches,
)
from skyledger.llm.documents import WHITESPACE, document_key

# Small enough for a slice's shingles to stay in the CPU cache across all permutations.
_SLICE_BYTES = 1 << 19


def shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    """Return ``doc_id, size, shingles``: the distinct 64-bit hashes of each text's word n-grams."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            sets = _build_shingle_sets(batch["text"], width)
            sizes = np.array([len(hashes) for hashes in sets])
            shingles = list_array(pa.array(np.concatenate(sets).view(np.int64)), sizes)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "size": sizes, "shingles": shingles}
            )

    return docs.mapInArrow(
        shingle_batches, "doc_id bigint, size bigint, shingles array<bigint>"
    )


def minhash_sketches(
    docs: DataFrame, width: int, num_trees: int, depth: int
) -> DataFrame:
    """Return each document's ``key``, shingle set ``size`` and ``digest``, and LSH ``labels``.

    There is one label per tree: the tree index and ``depth`` MinHash digits, two bytes each.
    """
    seeds = mix64(
        np.arange(1, num_trees * depth + 1, dtype=np.uint64) * GOLDEN_RATIO_64
    )
    multipliers = seeds.astype(np.uint32) | 1

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            sets = _build_shingle_sets(batch["text"], width)
            sizes = np.array([len(hashes) for hashes in sets])
            labels = np.zeros((len(sets), num_trees, 1 + depth), np.uint16)
            labels[:, :, 0] = np.arange(num_trees)
            digits = _minhash_digits(
                np.concatenate(sets), sizes[sizes > 0], multipliers
            )
            labels[sizes > 0, :, 1:] = digits.reshape(-1, num_trees, depth)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "content": batch["content"],
                    "size": sizes,
                    "digest": [
                        xxhash.xxh3_128_digest(hashes.tobytes()) for hashes in sets
                    ],
                    "labels": binary_array(
                        labels, np.arange(len(sets) + 1) * labels[0].nbytes
                    ),
                }
            )

    schema = "doc_id bigint, content bigint, size bigint, digest binary, labels binary"
    return (
        docs.select("doc_id", document_key()["content"].alias("content"), "text")
        .mapInArrow(sketch_batches, schema)
        .selectExpr(
            "doc_id", "struct(doc_id, content) AS key", "size", "digest", "labels"
        )
    )


def _build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Build each text's shingle set, zero-padding so that a short text yields a single shingle."""
    words, counts = split_words(texts, WHITESPACE.encode())
    starts = counts_to_offsets(counts + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], counts)] = hash_words(words)
    shingles = np.zeros(starts[-1], np.uint64)
    for offset in range(width):
        shingles = shingles * GOLDEN_RATIO_64 + padded[offset : offset + len(shingles)]
    shingles = mix64(shingles)
    ends = starts[:-1] + np.maximum(counts - width + 1, counts > 0)
    sorted_shingles = (np.sort(shingles[start:end]) for start, end in zip(starts, ends))
    return [hashes[run_start_mask(hashes)] for hashes in sorted_shingles]


def _minhash_digits(
    shingles: np.ndarray, sizes: np.ndarray, multipliers: np.ndarray
) -> np.ndarray:
    """Return a 16-bit hash of each set's minimum shingle under each permutation."""
    values = shingles.astype(np.uint32)
    starts = counts_to_offsets(sizes)[:-1]
    permuted = np.empty_like(values)
    minima = [
        np.minimum.reduceat(np.multiply(values, m, permuted), starts)
        for m in multipliers
    ]
    return (np.array(minima).T.astype(np.uint64) * GOLDEN_RATIO_64) >> 48
