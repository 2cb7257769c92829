from zlib import crc32

import numpy as np
import pytest

from skyledger.llm import queries
from skyledger.llm.languages import (
    drop_unidentified,
    identify_languages,
    train_language_filters,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    write_data_folder,
    make_df,
    assign_ids,
    generate_text,
    collect_sorted_rows,
    read_sample_rows,
    with_conflicting_columns,
)


def generate_cjk_text(language_index, word_count, seed):
    """Generate synthetic words in the CJK code point range selected by ``language_index``."""
    char_map = {
        code: 0x4E00 + 30 * language_index + code
        for code in range(ord("a"), ord("z") + 1)
    }
    return generate_text(word_count, seed).translate(char_map)


@pytest.fixture(scope="module")
def eleven(spark):
    rows = [(i, generate_cjk_text(i, 20_000, i), f"l{i:02}") for i in range(11)]
    return train_language_filters(
        make_df(spark, [*rows, (20, None, "none"), (21, "text", None)])
    )


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, tmp_path, test_data
):
    sample = read_sample_rows(test_data, scale="sf0.01")
    true_labels = {
        row[0]: row[2] for row in sample if crc32(str(row[0]).encode()) % 5 == 0
    }
    rows = [
        (row[0], row[1], "leaked" if row[0] in true_labels else row[2])
        for row in sample
    ]
    edge_case_rows = assign_ids(EDGE_CASE_TEXTS) * 2 + [(None, "the and of")]
    result = queries.language_id(
        spark, write_data_folder(tmp_path, rows + edge_case_rows)
    ).collect()
    predictions = {row.doc_id: row for row in result}
    assert len(result) == len(rows + edge_case_rows)
    assert {row[0] for row in sample if predictions[row[0]].held_out} == set(
        true_labels
    )
    assert (
        np.mean(
            [
                predictions[doc_id].lang_pred == lang
                for doc_id, lang in true_labels.items()
            ]
        )
        > 0.97
    )
    assert all(0 <= row.score <= 1 and row.lang_pred != "leaked" for row in result)
    for doc_id, text in edge_case_rows:
        assert (predictions[doc_id].lang_pred == "und") != any(
            map(str.isalpha, text or "")
        )


def test_classifies_full_text_with_more_than_eight_languages(spark, eleven):
    rows = [(i, generate_cjk_text(i, 20, "unseen")) for i in range(11)]
    mixed_language_text = (
        generate_cjk_text(0, 30_000, 1) + " " + generate_cjk_text(9, 50_000, 2)
    )
    predictions = identify_languages(
        make_df(spark, [*rows, (9, mixed_language_text)]), eleven
    ).collect()
    assert all(row.lang_pred == f"l{row.doc_id:02}" for row in predictions)


def test_false_positives_do_not_favour_saturated_bloom_filter(spark, eleven):
    slots = eleven.slots.copy()
    rates = eleven.false_positive_rates.copy()
    slots[0] |= np.random.default_rng(0).random(slots.shape[1]) < 0.97
    rates[0] = (slots[0] & 1).mean() ** 3
    saturated_filters = eleven._replace(slots=slots, false_positive_rates=rates)
    prediction = identify_languages(
        make_df(spark, [(1, generate_cjk_text(3, 500, "new"))]), saturated_filters
    ).first()
    assert prediction.lang_pred == "l03" and prediction.score < rates[0]


def test_keeps_only_documents_in_trained_languages(spark, eleven):
    texts = [
        generate_cjk_text(2, 30, "kept"),
        generate_text(30, "foreign"),
        None,
        "12 34",
    ]
    docs = with_conflicting_columns(make_df(spark, assign_ids(texts, 1)))
    assert collect_sorted_rows(drop_unidentified(docs, eleven)) == collect_sorted_rows(
        docs.filter("doc_id = 1")
    )


def test_handles_ties_small_samples_and_empty_training_set(spark):
    docs = make_df(spark, [(1, "same words", "b"), (2, "same words", "a")])
    tied_filters = train_language_filters(docs, sample_bytes=1)
    assert (
        collect_sorted_rows(
            identify_languages(docs, tied_filters), "lang_pred", "score"
        )
        == [("a", 1.0)] * 2
    )
    empty_filters = train_language_filters(docs.limit(0))
    assert collect_sorted_rows(identify_languages(docs, empty_filters)) == [
        (1, "und", 0.0),
        (2, "und", 0.0),
    ]
    assert (
        drop_unidentified(
            make_df(spark, assign_ids(EDGE_CASE_TEXTS)), empty_filters
        ).count()
        == 2
    )
