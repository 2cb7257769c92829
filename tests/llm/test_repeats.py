import random
import re
from collections import Counter

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm import queries
from skyledger.llm.phrases import band_width, split_contexts, find_repeated_windows
from skyledger.llm.repeats import remove_repeats
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    write_data_folder,
    digest,
    make_df,
    assign_ids,
    generate_text,
    collect_sorted_rows,
    read_sample_rows,
    sort_rows,
)


def sliding_windows(text, length):
    return [text[offset : offset + length] for offset in range(len(text) - length + 1)]


def brute_force(rows, length):
    texts = [(row[0], (row[1] or "").encode()) for row in rows]
    window_counts = Counter(
        hash(window) for _, text in texts for window in sliding_windows(text, length)
    )
    for doc_id, text in texts:
        removal_mask = bytearray(len(text))
        for offset, window in enumerate(sliding_windows(text, length)):
            if window_counts[hash(window)] > 1:
                removal_mask[offset : offset + length] = b"x" * length
        retained_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        yield doc_id, len(text), [
            run.span() for run in re.finditer(b"x+", removal_mask)
        ], retained_bytes


def generate_overlapping_texts(count, length, seed):
    """Build texts from substrings of one source, sized around the minimum repeat length."""
    rng = random.Random(seed)
    source = generate_text(5 * length, seed).replace("e", "é")

    def sample_substring():
        start = rng.randrange(len(source))
        return source[start : start + rng.randint(length // 2, 2 * length)]

    return [
        "".join(sample_substring() for _ in range(rng.randint(1, 4)))
        for _ in range(count)
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.integers(16, 40),
    st.integers(0, 10**6),
    st.sampled_from([b"ab", b"aaab", b"\0\0\0a"]),
)
def test_finds_exactly_the_repeated_windows(length, seed, alphabet):
    rng = random.Random(seed)
    core_length = length - band_width(length) + 1
    source = bytes(rng.choices(alphabet, k=150))
    text = source + b"".join(
        source[rng.randrange(100) :][: rng.randrange(60)] for _ in range(8)
    )
    context_bounds = list(zip(*split_contexts(text, length)))
    windows = sliding_windows(text, length)
    assert sorted(
        offset
        for a, b in context_bounds
        for offset in range(a, b + 1)
        if offset < len(windows)
    ) == list(range(len(windows)))
    context_parts = [
        (text[b : b + core_length], text[a:b], text[b + core_length : b + length])
        for a, b in context_bounds
    ]
    context_counts = Counter(context_parts)
    contexts = pa.table(
        [*zip(*context_counts), list(context_counts.values())],
        ["core", "head", "tail", "copies"],
    )
    repeat_offsets = {
        context_bounds[context_parts.index(list(context_counts)[row])][1] - lookback
        for row, lookback in zip(*find_repeated_windows(contexts, length))
    }
    expected = {window for window, count in Counter(windows).items() if count > 1}
    assert {windows[offset] for offset in repeat_offsets} == expected


def test_repeat_removal_matches_brute_force(spark, tmp_path, test_data):
    exact_text, short_text, split_text = (
        generate_text(200, seed) for seed in ("exact", "short", "split")
    )
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(
            f"<{exact_text[:400]}>",
            exact_text[:400],
            f"<{short_text[:399]}>",
            f"[{short_text[:399]}]",
        ),
        *(split_text[:600], split_text[:300], split_text[300:600]),
        *(
            "a" * 400,
            "b" * 401,
            "cd" * 3000,
            generate_text(90, "twice") * 2,
            generate_text(60_000, "long") + exact_text,
        ),
        *generate_overlapping_texts(30, 400, 0),
    ]
    id_edge_cases = [(7_000, generate_text(90, "row"))] * 2 + [
        (7_000, generate_text(90, "other")),
        (None, exact_text),
    ]
    rows = read_sample_rows(test_data) + assign_ids(texts) + id_edge_cases
    expected = [
        (doc_id, size, size - len(retained_bytes), len(spans), digest(retained_bytes))
        for doc_id, size, spans, retained_bytes in brute_force(rows, 400)
    ]
    result = queries.repeated_substrings(spark, write_data_folder(tmp_path, rows))
    assert collect_sorted_rows(result) == sort_rows(expected)


def test_splitting_skewed_buckets_does_not_miss_repeats(spark):
    passage = generate_text(30, "passage")
    texts = [
        f"{generate_text(9, seed)}{passage[:58]}{generate_text(9, -seed)}"
        for seed in range(1, 300)
    ]
    rows = assign_ids(texts + generate_overlapping_texts(40, 60, 1))
    result = remove_repeats(make_df(spark, rows), length=60, bucket_contexts=16)
    assert collect_sorted_rows(result) == sort_rows(brute_force(rows, 60))


def test_removes_long_periodic_text_as_single_span(spark):
    result = remove_repeats(make_df(spark, [(1, f"<{'na ' * 1_000_000}>")]))
    assert collect_sorted_rows(result) == [(1, 3_000_002, [(1, 3_000_001)], b"<>")]
