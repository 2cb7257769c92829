import random
import re
from collections import defaultdict

from skyledger.llm import queries
from skyledger.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    longest_matches,
)
from tests.llm.corpora import (
    BENCHMARK_SCHEMA,
    EDGE_CASE_TEXTS,
    write_data_folder,
    digest,
    make_df,
    assign_ids,
    get_executed_plan,
    generate_text,
    collect_sorted_rows,
    read_sample_rows,
    sort_rows,
    with_conflicting_columns,
    words,
)


def split(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force(rows, items):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        tokens = split(text)
        for start in range(max(len(tokens) - 12, bool(tokens))):
            ngram_index[tokens[start : start + 13]].add(item_id)
    for doc_id, text, *_ in rows:
        tokens = split(text)
        matched_positions = set()
        matched_ids = set()
        for size in set(map(len, ngram_index)):
            for start in range(len(tokens) - size + 1):
                if item_ids := ngram_index.get(tokens[start : start + size]):
                    matched_positions.update(range(start, start + size))
                    matched_ids.update(map(str, item_ids - {None}))
        contaminated = bool(matched_positions) and 20 * len(matched_positions) >= len(
            tokens
        )
        yield doc_id, len(tokens), len(matched_positions), len(matched_ids), digest(
            ",".join(sorted(matched_ids))
        ), contaminated


def generate_repetitive_texts(count, seed):
    rng = random.Random(seed)
    return [" ".join(rng.choices("aab", k=rng.randint(6, 60))) for _ in range(count)]


def test_contamination_report_matches_brute_force(spark, tmp_path, test_data):
    item_words = words(40, "item")
    ngram = " ".join(item_words[:13])
    short_item = "Two Words"
    items = read_sample_rows(test_data, "benchmark") + [
        (900, short_item),
        (900, short_item),
        (None, "no id"),
    ]
    items.append((901, generate_text(10_000, "long")))
    items += assign_ids(
        [
            " ".join(item_words),
            ngram,
            *EDGE_CASE_TEXTS,
            "z " * 300,
            *generate_repetitive_texts(20, 0),
        ],
        995,
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            " ".join(item_words[:12]),
            item_words[12],
            "-".join(item_words[5:30]).upper(),
            "two",
            "words",
            "no id",
        ),
        *(f"{ngram} {generate_text(size, size)}" for size in (247, 248)),
        f"{generate_text(400_000, 'long')} TWO, words!",
        "z " * 20_000,
        *generate_repetitive_texts(60, 1),
    ]
    rows = (
        read_sample_rows(test_data)
        + assign_ids(texts)
        + [(None, ngram), (-1, ngram), (-1, ngram)]
    )
    report = queries.benchmark_contamination(
        spark, write_data_folder(tmp_path, rows, items)
    )
    assert collect_sorted_rows(report.drop("longest_match")) == sort_rows(
        brute_force(rows, items)
    )
    assert "Exchange" not in get_executed_plan(report)


def test_report_is_independent_of_benchmark_block_size(spark):
    docs = make_df(spark, assign_ids([None, *generate_repetitive_texts(40, 2)]) * 2)
    items = make_df(
        spark, assign_ids(generate_repetitive_texts(30, 3)), BENCHMARK_SCHEMA
    )
    multi_block_report = find_contamination(docs, items, block_bytes=700)
    assert collect_sorted_rows(multi_block_report) == collect_sorted_rows(
        find_contamination(docs, items)
    )


def test_locates_longest_match(spark):
    item_words = words(50, "item")
    rows = [
        (1, " ".join(item_words[:14])),
        (2, " ".join([*item_words[:15], "gap", *item_words[20:45]])),
        (3, "own"),
    ]
    docs = with_conflicting_columns(make_df(spark, rows))
    items = make_df(spark, [(7, " ".join(item_words))], BENCHMARK_SCHEMA)
    report = find_contamination(docs, items)
    assert collect_sorted_rows(longest_matches(report)) == [("7", 2, 2, 16, 20, 25)]
    assert report.filter("doc_id = 2").first().spans == [(0, 15), (16, 41)]
    assert collect_sorted_rows(drop_contaminated(docs, items)) == collect_sorted_rows(
        docs.filter("doc_id = 3")
    )


def test_drops_nothing_for_empty_benchmark_or_null_text(spark):
    docs = make_df(spark, assign_ids(EDGE_CASE_TEXTS))
    items = make_df(spark, [(1, "x")], BENCHMARK_SCHEMA)
    assert drop_contaminated(docs, items.limit(0)).count() == len(EDGE_CASE_TEXTS)
    assert drop_contaminated(docs.filter("text IS NULL"), items).count() == 1
