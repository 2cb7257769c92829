"""Suffix sorting with prefix-free parsing (Boucher et al., 2019).

A trigger is an eight-byte sequence whose rolling hash is below a threshold. Triggers split a text
into phrases, with adjacent phrases overlapping on the trigger. No phrase suffix that contains a
trigger is a prefix of another, so text suffixes are ordered by their phrase suffixes, with ties
broken by the following suffixes of the parse. Only the distinct phrases are sorted bytewise, and
repetitive text has few of them.

Only the first ``length`` bytes of a suffix matter here, so the text is stored as contexts. A
context represents a band of consecutive suffixes of one phrase, the last starting at its anchor:

    |-- head --|------------ core ------------|-- tail --|
               ^ anchor

Each of its windows starts in the head, spans the core, and ends in the tail. Anchors depend only on
a window's content, so all copies of a window have the same core, and each core can be sorted
independently, using a short identifier in place of its bytes.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skyledger.llm.arrays import (
    GOLDEN_RATIO_64,
    binary_array,
    flatten_bytes,
    sliding_uint64,
    counts_to_offsets,
    concat_ranges,
)
from skyledger.llm.suffix_arrays import sort_suffixes

TRIGGER_BYTES = 8


def band_width(length: int) -> int:
    """Return the maximum number of suffixes that one context represents."""
    return length // 4


def find_triggers(data: np.ndarray, length: int) -> np.ndarray:
    """Return trigger start offsets. A window of ``length`` bytes contains about eight triggers."""
    threshold = np.uint64(2**64 // max(2, length // 8))
    return np.flatnonzero(
        (sliding_uint64(data)[: 1 - TRIGGER_BYTES] ^ GOLDEN_RATIO_64) * GOLDEN_RATIO_64
        < threshold
    )


def split_contexts(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each context's head and anchor offsets. Every window is in exactly one context."""
    last_start = len(text) - length
    phrase_ends = np.append(
        find_triggers(np.frombuffer(text, np.uint8), length), len(text) + length
    )
    phrase_starts = np.append(0, phrase_ends[:-1] + 1)
    # A window that starts before this offset does not contain the trigger and is its own anchor.
    banded_starts = np.maximum(phrase_starts, phrase_ends + TRIGGER_BYTES - length)
    self_anchored = concat_ranges(
        phrase_starts,
        np.maximum(np.minimum(banded_starts, last_start + 1) - phrase_starts, 0),
    )

    band_size = band_width(length)
    band_counts = (phrase_ends - banded_starts) // band_size + 1
    anchors = np.repeat(phrase_ends, band_counts) - band_size * concat_ranges(
        0, band_counts
    )
    head_starts = np.maximum(
        np.repeat(banded_starts, band_counts), anchors - band_size + 1
    )
    in_bounds = head_starts <= last_start
    return np.append(self_anchored, head_starts[in_bounds]), np.append(
        self_anchored, anchors[in_bounds]
    )


def find_repeated_windows(
    contexts: pa.Table, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the context row index and the distance before the anchor of each repeated window.

    ``contexts`` must be distinct, have ``core, head, tail, copies`` columns, and include every
    context for each core present. Their suffixes are sorted in corpus suffix order, which makes
    equal windows adjacent.
    """
    cores, heads, tails = (
        contexts[name].combine_chunks() for name in ("core", "head", "tail")
    )
    max_lookback = band_width(length) - 1
    min_lookbacks = max_lookback - pc.binary_length(tails).to_numpy()
    window_counts = pc.binary_length(heads).to_numpy() - min_lookbacks + 1
    rows = np.repeat(np.arange(len(contexts)), window_counts)
    lookbacks = concat_ranges(min_lookbacks, window_counts)

    core_ids = cores.dictionary_encode().indices.to_numpy()
    parse_ranks = _parse_ranks(core_ids, tails, length)
    dictionary_ranks = _dictionary_ranks(heads, rows, lookbacks)
    order = np.argsort(dictionary_ranks * (parse_ranks.max() + 1) + parse_ranks[rows])
    rows = rows[order]
    lookbacks = lookbacks[order]
    dictionary_ranks = dictionary_ranks[order]

    pairs = np.flatnonzero(
        (np.diff(dictionary_ranks) == 0) & (np.diff(core_ids[rows]) == 0)
    )
    prefix_lengths = _common_prefix_lengths(
        tails, rows[pairs], rows[pairs + 1], max_lookback
    )
    pairs = pairs[lookbacks[pairs] + prefix_lengths >= max_lookback]
    is_repeated = contexts["copies"].to_numpy()[rows] > 1
    is_repeated[pairs] = is_repeated[pairs + 1] = True
    return rows[is_repeated], lookbacks[is_repeated]


def _dictionary_ranks(
    heads: pa.Array, rows: np.ndarray, lookbacks: np.ndarray
) -> np.ndarray:
    """Rank the head suffixes of length ``lookbacks`` in the suffix array of the distinct heads."""
    encoded = heads.dictionary_encode()
    data, offsets = flatten_bytes(encoded.dictionary)
    ranks = np.append(sort_suffixes(data, np.diff(offsets))[1] + 1, 0)
    return ranks[
        np.where(
            lookbacks > 0, offsets[encoded.indices.to_numpy()[rows] + 1] - lookbacks, -1
        )
    ]


def _parse_ranks(core_ids: np.ndarray, tails: pa.Array, length: int) -> np.ndarray:
    """Rank the suffix starting at each anchor in the suffix array of the parse.

    A context's parse is one symbol for its core, followed by the ranks of its tail's phrases.
    """
    data, offsets = flatten_bytes(tails)
    triggers = find_triggers(data, length)
    tail_indices = np.searchsorted(offsets, triggers, "right") - 1
    is_interior = (triggers > offsets[tail_indices]) & (
        triggers + TRIGGER_BYTES <= offsets[tail_indices + 1]
    )
    triggers = triggers[is_interior]
    phrase_counts = np.bincount(tail_indices[is_interior], minlength=len(core_ids)) + 1
    starts = np.sort(np.append(offsets[:-1], triggers))
    sizes = np.sort(np.append(offsets[1:], triggers + TRIGGER_BYTES)) - starts
    phrases = binary_array(data[concat_ranges(starts, sizes)], counts_to_offsets(sizes))
    symbols = pc.rank(phrases, tiebreaker="dense").to_numpy().astype(np.int64)
    parse = np.insert(
        symbols, counts_to_offsets(phrase_counts)[:-1], core_ids + len(symbols) + 1
    )
    return sort_suffixes(parse, phrase_counts + 1)[1][
        counts_to_offsets(phrase_counts + 1)[:-1]
    ]


def _common_prefix_lengths(
    tails: pa.Array, left: np.ndarray, right: np.ndarray, width: int
) -> np.ndarray:
    """Return the common prefix length of each pair of tails, comparing each distinct pair once."""
    data, offsets = flatten_bytes(tails)
    sizes = np.diff(offsets)
    padded = np.zeros((len(tails), width + 1), np.uint8)
    padded[np.arange(width + 1) < sizes[:, None]] = data
    unique_pairs, inverse = np.unique(left * len(tails) + right, return_inverse=True)
    left, right = np.divmod(unique_pairs, len(tails))
    mismatches = padded[left] != padded[right]
    mismatches[np.arange(len(unique_pairs)), np.minimum(sizes[left], sizes[right])] = (
        True
    )
    return mismatches.argmax(axis=1)[inverse]
