"""Build suffix arrays for the strings in one shard by prefix doubling (Manber and Myers, 1993)."""

import numpy as np

from skyledger.llm.arrays import run_start_mask


def sort_suffixes(
    symbols: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort all suffixes of concatenated strings of non-negative symbols.

    Each suffix stops at the end of its own string. Returns the positions in suffix order and each
    position's rank; equal suffixes share their minimum rank. Each pass sorts only the suffixes
    that are still tied.
    """
    size = len(symbols)
    suffix_lengths = np.repeat(np.cumsum(lengths), lengths) - np.arange(size)
    keys, depth = _pack_leading_symbols(symbols, suffix_lengths)
    order = np.arange(size)
    rank = np.zeros(size, np.int64)
    slots = np.arange(size)
    while len(slots):
        key_order = np.argsort(keys)
        tied = order[slots] = order[slots][key_order]
        is_run_start = run_start_mask(keys[key_order])
        rank[tied] = np.maximum.accumulate(slots * is_run_start)
        unresolved = ~(is_run_start & np.append(is_run_start[1:], True)) & (
            suffix_lengths[tied] >= depth
        )
        slots, tied = slots[unresolved], tied[unresolved]
        next_rank = np.where(
            suffix_lengths[tied] > depth, rank.take(tied + depth, mode="clip") + 1, 0
        )
        keys = rank[tied] * (size + 1) + next_rank
        depth = 2 * depth
    return order, rank


def _pack_leading_symbols(
    symbols: np.ndarray, suffix_lengths: np.ndarray
) -> tuple[np.ndarray, int]:
    """Pack as many leading symbols of each suffix as fit into one integer sort key."""
    bits = (int(symbols.max(initial=0)) + 1).bit_length()
    depth = min(63 // bits, 8)
    padded = np.concatenate([symbols.astype(np.int64) + 1, np.zeros(depth, np.int64)])
    keys = np.zeros(len(symbols), np.int64)
    for offset in range(depth):
        keys <<= bits
        keys |= padded[offset : offset + len(symbols)] * (suffix_lengths > offset)
    return keys, depth
