import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm.arrays import (
    hash_words,
    merge_spans,
    split_words,
    slice_text_batches,
)
from skyledger.llm.suffix_arrays import sort_suffixes

property_test_settings = settings(max_examples=200, deadline=None, database=None)
TEXTS = st.lists(st.none() | st.text("aAbÉ \n\x00😀", max_size=40), max_size=8)


@property_test_settings
@given(
    st.lists(st.lists(st.integers(0, 2), max_size=40), max_size=6),
    st.sampled_from([1, 2**29]),
)
def test_suffixes_are_sorted_and_ties_share_a_rank(strings, scale):
    suffixes = [string[start:] for string in strings for start in range(len(string))]
    symbols = np.array(
        [symbol * scale for string in strings for symbol in string], np.int64
    )
    order, rank = sort_suffixes(symbols, np.array(list(map(len, strings)), np.int64))
    expected = sorted(suffixes)
    assert [suffixes[i] for i in order] == expected
    assert rank.tolist() == [expected.index(suffix) for suffix in suffixes]


@property_test_settings
@given(TEXTS)
def test_splits_words_at_separators_and_row_boundaries(texts):
    tokens, counts = split_words(pa.array(["cut off", *texts], pa.string())[1:], b" \n")
    expected = [
        re.findall(rb"[^ \n]+", (text or "").encode().lower()) for text in texts
    ]
    assert counts.tolist() == list(map(len, expected))
    assert tokens.to_pylist() == [word for row_words in expected for word in row_words]
    hash_pairs = set(zip(tokens.to_pylist(), hash_words(tokens).tolist()))
    assert (
        len(hash_pairs)
        == len({word for word, _ in hash_pairs})
        == len({word_hash for _, word_hash in hash_pairs})
    )


def test_batch_slicing_does_not_split_rows():
    texts = ["a" * 5000, None, "b" * 100, "c" * 100, "d" * 900]
    slices = slice_text_batches([pa.record_batch({"text": texts})], 1000)
    assert [batch["text"].to_pylist() for batch in slices] == [
        texts[:1],
        texts[1:4],
        texts[4:],
    ]


def test_merges_adjacent_and_nested_spans():
    starts, ends = merge_spans(np.array([9, 0, 1, 5]), np.array([10, 5, 2, 8]))
    assert (starts.tolist(), ends.tolist()) == ([0, 9], [8, 10])
