import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm.fingerprints import (
    find_changed_documents,
    compare_texts,
    fingerprint_documents,
    merkle_tree,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_df,
    assign_ids,
    generate_text,
    collect_sorted_rows,
    with_conflicting_columns,
)


@settings(max_examples=300, deadline=None, database=None)
@given(st.sets(st.text("aé.! \n", max_size=8), max_size=20))
def test_merkle_leaves_cover_text_and_root_hashes_are_unique(texts):
    trees = {text: merkle_tree(text) for text in texts}
    assert all(
        tree[-1].bounds[-1] == len(text.encode()) for text, tree in trees.items()
    )
    assert len({tree[0].digests[0] for tree in trees.values()}) == len(texts)


def test_fingerprint_is_merkle_root_for_every_row(spark):
    rows = assign_ids([*EDGE_CASE_TEXTS, "A line.\n" * 50_000]) * 2 + [(None, "x")]
    fingerprints = fingerprint_documents(with_conflicting_columns(make_df(spark, rows)))
    expected = [
        (doc_id, merkle_tree(text or "")[0].digests[0].hex()) for doc_id, text in rows
    ]
    assert collect_sorted_rows(fingerprints, "doc_id", "fingerprint") == sorted(
        expected, key=repr
    )
    assert fingerprint_documents(make_df(spark, [])).isEmpty()


def test_locates_edits_from_stored_merkle_trees(spark):
    paragraphs = [
        f"{generate_text(6, seed)}. {generate_text(6, -seed)}.\n"
        for seed in range(1, 100)
    ]
    prefix = "".join(paragraphs[:40])
    suffix = "".join(paragraphs[40:])
    old_rows = [
        (1, prefix + suffix),
        (2, f"{prefix}Old. Same.\n{suffix}"),
        (3, suffix),
        (4, None),
    ]
    new_rows = [
        (1, f"{prefix}Née.\n{suffix}"),
        (2, f"{prefix}Newer. Same.\n{suffix}"),
        (3, suffix),
        (4, ""),
    ]
    before, after = (
        fingerprint_documents(make_df(spark, rows * 2)) for rows in (old_rows, new_rows)
    )
    offset = len(prefix)
    assert collect_sorted_rows(
        find_changed_documents(before, after), "doc_id", "removed", "added"
    ) == [
        (1, [], [(offset, offset + 6)]),
        (2, [(offset, offset + 5)], [(offset, offset + 7)]),
    ]


def test_similarity_is_fraction_of_matching_bytes(spark):
    pairs = [(None, ""), ("aa.\nbb.\n", "bb.\naa.\n"), ("aa. bb.\n", "aa. cc.\n")]
    pairs += [("a\n" * 3, "a\n"), ("a", None)]
    pairs_df = spark.createDataFrame(pairs, "text string, other string")
    comparisons = compare_texts(with_conflicting_columns(pairs_df), ["other"]).collect()
    assert [row.other.likeness for row in comparisons] == pytest.approx(
        [1, 1, 0.5, 0.5, 0]
    )
    assert [row.text == row.other.fingerprint for row in comparisons] == [True] + [
        False
    ] * 4
