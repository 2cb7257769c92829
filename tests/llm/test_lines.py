from collections import Counter

from skyledger.llm import queries
from skyledger.llm.lines import drop_common_lines
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    write_data_folder,
    digest,
    make_df,
    assign_ids,
    collect_sorted_rows,
    read_sample_rows,
    sort_rows,
    with_conflicting_columns,
)


def brute_force(rows):
    def split_lines(text):
        return (text or "").encode().split(b"\n")

    doc_frequency = Counter(
        key
        for _, text in {row[:2] for row in rows}
        for key in {line.strip().lower() for line in split_lines(text)} - {b""}
    )
    for doc_id, text, *_ in rows:
        retained_lines = [
            line
            for line in split_lines(text)
            if doc_frequency[line.strip().lower()] < 10
        ]
        yield doc_id, len(split_lines(text)), len(split_lines(text)) - len(
            retained_lines
        ), digest(b"\n".join(retained_lines))


def test_line_dedup_matches_brute_force(spark, tmp_path, test_data):
    texts = [
        *EDGE_CASE_TEXTS * 10,
        *(f"\x0b In Ten é\r\nown {i}\n\nin ten É" for i in range(5)),
        *(f"in TEN é\t\n in ten é\nown {i}\n" for i in range(5)),
        *["in nine\nin nine"] * 9,
        "\n".join(f"line {i}\nin ten é" for i in range(100_000)),
    ]
    id_edge_cases = [(7_000, "repeated row")] * 12 + [(None, "in ten é\nrest")] * 2
    rows = read_sample_rows(test_data) + assign_ids(texts) + id_edge_cases
    result = queries.line_dedup(spark, write_data_folder(tmp_path, rows))
    assert collect_sorted_rows(result) == sort_rows(brute_force(rows))


def test_drop_common_lines_modifies_only_text_column(spark):
    input_rows = [(1, "Menu\nfirst"), (2, "second\n menu"), (3, "MENU"), (4, None)]
    expected_rows = [(1, "first"), (2, "second"), (3, ""), (4, None)]
    cleaned = drop_common_lines(
        with_conflicting_columns(make_df(spark, input_rows)), min_documents=3
    )
    assert collect_sorted_rows(cleaned) == collect_sorted_rows(
        with_conflicting_columns(make_df(spark, expected_rows))
    )
