from collections import Counter

import pytest

import corpus_pipeline
from skyledger.llm import queries
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    write_data_folder,
    assign_ids,
    generate_text,
    collect_sorted_rows,
    read_sample_rows,
)
from tests.llm.test_decontamination import brute_force as contamination
from tests.llm.test_near_duplicates import brute_force as groups


def test_each_stage_processes_previous_stage_output(spark, tmp_path, test_data):
    sample = read_sample_rows(test_data)
    items = read_sample_rows(test_data, "benchmark")
    rows = [(row[0], f"{row[1]}\nOn every page", *row[2:]) for row in sample]
    rows += [
        *assign_ids(EDGE_CASE_TEXTS),
        rows[2],
        (None, sample[5][1]),
        (20_000, items[0][1]),
    ]
    data_dir = write_data_folder(tmp_path, rows, items)
    docs = queries.read_corpus_table(spark, data_dir)
    input_dtypes, outputs = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        docs = spark.read.parquet(f"{data_dir}/{name}")
        assert docs.dtypes == input_dtypes
        outputs[name] = collect_sorted_rows(docs, "doc_id", "text", "n_chars")
    id_counts = {
        name: Counter(row[0] for row in stage_rows)
        for name, stage_rows in outputs.items()
    }

    assert all(any(map(str.isalpha, text)) for _, text, _ in outputs["language_id"])
    assert set(id_counts["language_id"]) >= {row[0] for row in sample} | {None, 20_000}
    assert id_counts["line_dedup"] == id_counts["language_id"]
    assert all(
        "On every" not in text and n_chars == len(text)
        for _, text, n_chars in outputs["line_dedup"]
    )
    assert id_counts["near_dedup"] == Counter(
        {row[0] for row in groups(outputs["line_dedup"]) if row[-1]}
    )
    uncontaminated_ids = Counter(
        row[0] for row in contamination(outputs["near_dedup"], items) if not row[-1]
    )
    assert (
        id_counts["decontamination"] == uncontaminated_ids
        and 20_000 not in uncontaminated_ids
    )
    assert set(id_counts["source_mix"]) < set(uncontaminated_ids) and max(
        id_counts["source_mix"].values()
    ) in (2, 3)


def test_cli_resumes_from_work_dir(spark, tmp_path, capsys):
    rows = [(i, generate_text(60, i % 5), "en", f"source {i % 2}") for i in range(8)]
    data_dir = write_data_folder(tmp_path, rows)
    for output in ("first", "second"):
        corpus_pipeline.main(
            [data_dir, f"{data_dir}/{output}", "--work-dir", f"{data_dir}/work"], spark
        )
    report = capsys.readouterr().out.splitlines()
    assert report[2] == "near_dedup: 5 documents"
    assert report[5:] == [f"{line}, from an earlier run" for line in report[:5]]
    first_run, second_run = (
        collect_sorted_rows(spark.read.parquet(f"{data_dir}/{out}"))
        for out in ("first", "second")
    )
    assert first_run and first_run == second_run


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.near_duplicates,
        queries.source_mix,
        queries.benchmark_contamination,
        queries.line_dedup,
        queries.token_counts,
        queries.language_id,
        queries.warc_archive,
        queries.licence_scan,
        queries.repeated_substrings,
    ],
)
def test_empty_tables_give_empty_results(spark, tmp_path, query):
    assert query(spark, write_data_folder(tmp_path)).collect() == []
