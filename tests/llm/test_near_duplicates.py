import random
from itertools import combinations

import pytest

from skyledger.llm import near_duplicates, queries
from skyledger.llm.forest import LSHForestConfig, walk_trees
from skyledger.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from skyledger.llm.shingles import minhash_sketches
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    write_data_folder,
    make_df,
    assign_ids,
    generate_text,
    collect_sorted_rows,
    read_sample_rows,
    sort_rows,
    with_conflicting_columns,
    words,
)


def shingles(text):
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[start : start + 5])
        for start in range(max(len(tokens) - 4, bool(tokens)))
    }


def brute_force(rows):
    shingle_sets = [(row[0], shingles(row[1])) for row in rows]
    group_ids = {doc_id: doc_id for doc_id, _ in shingle_sets}
    for (a, shingles_a), (b, shingles_b) in combinations(shingle_sets, 2):
        if (
            None not in (a, b)
            and shingles_a
            and 100 * len(shingles_a & shingles_b) >= 75 * len(shingles_a | shingles_b)
        ):
            low, high = sorted([group_ids[a], group_ids[b]])
            group_ids = {
                doc_id: low if label == high else label
                for doc_id, label in group_ids.items()
            }
    return sort_rows(
        (doc_id, len(shingle_set), group_ids[doc_id], group_ids[doc_id] == doc_id)
        for doc_id, shingle_set in shingle_sets
    )


def apply_random_edits(original_words, edit_count, seed):
    rng = random.Random(seed)
    edited_words = list(original_words)
    for word in words(edit_count, seed):
        edited_words[rng.randrange(len(edited_words))] = word
    return " ".join(edited_words)


def make_template_pages():
    """Return a template and pages that are near-duplicates of it, but not of each other."""
    template = generate_text(104, "template")
    return [f"{template} {generate_text(30, page)}" for page in range(150)] + [template]


def test_groups_match_brute_force(spark, tmp_path, test_data):
    base_words = words(120, "base")
    chain_words = words(400, "chain")
    long_doc_words = words(150_000, "long")
    at_threshold = words(104, "at")
    below_threshold = words(105, "below")
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(
            "One  two",
            "one\ttwo",
            "one two three",
            "É b c d e",
            "é b c d e",
            "a " * 9,
            "a " * 5,
        ),
        *(
            " ".join(tokens)
            for tokens in (
                at_threshold,
                at_threshold[:79],
                below_threshold,
                below_threshold[:79],
            )
        ),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)),
        *(apply_random_edits(base_words, 1 + seed % 6, seed) for seed in range(120)),
        *[generate_text(30, "copied")] * 60,
        *(apply_random_edits(long_doc_words, 50, seed) for seed in range(2)),
    ]
    random.Random(0).shuffle(texts)
    id_edge_cases = [
        (None, generate_text(30, "copied")),
        (None, None),
        (-5, generate_text(9, 1)),
        (-5, generate_text(9, 1)),
    ]
    shared_id_rows = [(90_000, generate_text(9, 2)), (90_000, generate_text(9, 3))]
    shared_id_rows += [(-7, generate_text(9, 2)), (90_001, generate_text(9, 3))]
    rows = (
        read_sample_rows(test_data) + assign_ids(texts) + id_edge_cases + shared_id_rows
    )
    assert collect_sorted_rows(
        queries.near_duplicates(spark, write_data_folder(tmp_path, rows))
    ) == brute_force(rows)


def test_recovers_missed_links_in_dense_buckets_with_small_tiles(spark, monkeypatch):
    original_hidden_links = near_duplicates.hidden_links
    link_counts = []

    def spy_on_hidden_links(*args):
        links = original_hidden_links(*args)
        link_counts.append(links.count())
        return links

    monkeypatch.setattr(near_duplicates, "hidden_links", spy_on_hidden_links)
    passage = generate_text(104, "passage")
    rows = assign_ids(
        make_template_pages()
        + [f"{passage} {generate_text(30, -page)}" for page in range(1, 80)]
    )
    groups = near_duplicate_groups(make_df(spark, rows), tile_shingles=4096)
    assert collect_sorted_rows(groups) == brute_force(rows)
    assert 0 < link_counts[0] < 2 * len(rows)


def test_candidate_pair_count_is_linear_in_group_size(spark):
    base_words = words(200, "base")
    config = LSHForestConfig()
    docs = make_df(
        spark,
        assign_ids(apply_random_edits(base_words, 1, seed) for seed in range(1500)),
    )
    sketches = minhash_sketches(
        docs, config.shingle_words, config.trees, config.max_depth
    )
    candidates = walk_trees(sketches, config).filter("b IS NOT NULL").toArrow()
    assert len(candidates) < 1500 * config.trees * 2
    assert set(candidates["depth"].to_pylist()) == {4, 5, 6, 7, 8}


def test_keeps_one_row_per_group_with_all_columns(spark):
    text = generate_text(60, 0)
    rows = [
        (2, text + " more"),
        (1, text),
        (1, text),
        (3, None),
        (4, None),
        (None, text),
    ]
    docs = with_conflicting_columns(make_df(spark, rows))
    assert collect_sorted_rows(drop_near_duplicates(docs)) == collect_sorted_rows(
        docs.filter("NOT doc_id <=> 2").distinct()
    )


def test_min_depth_depends_on_similarity_threshold():
    assert [LSHForestConfig(percent=percent).min_depth for percent in (50, 75, 90)] == [
        1,
        4,
        8,
    ]
    with pytest.raises(ValueError, match="add trees"):
        LSHForestConfig(percent=20)
