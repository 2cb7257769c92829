"""Check queries with exact results against their SQL definitions."""

from concurrent.futures import ThreadPoolExecutor

import duckdb
import pytest

from skyledger.llm import queries
from skyledger.llm.definitions import load_sql_definitions
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    write_data_folder,
    assign_ids,
    generate_text,
)

DEFINITIONS = load_sql_definitions()


def write_edge_case_folder(data_dir):
    passage = generate_text(120, 1)
    item = generate_text(30, 2)
    html = f"<p>{generate_text(200, 3)} é</p>"
    texts = [
        *EDGE_CASE_TEXTS,
        passage,
        passage.upper(),
        f"{passage} one more",
        f"é{passage}\n{passage}",
    ]
    footers = enumerate([" Next PAGE\r", "next page"] * 6, start=10)
    texts += [f"{generate_text(40, seed)}\n{footer}" for seed, footer in footers]
    texts += [
        f"{generate_text(700, 4)} {item}",
        item.replace(" ", ", "),
        "A short item!",
        "ab" * 300,
    ]
    documents = [
        *assign_ids(texts),
        (10_008, passage),
        (10_009, generate_text(9, 5)),
        (None, passage),
    ]
    benchmark = [
        (9, item),
        (10, item),
        (10, item),
        (11, "short item"),
        (12, None),
        (None, "x"),
    ]
    pages = [
        (1, "a b", html),
        (3, None, html),
        (2, "", html),
        (2, "", html),
        (None, "é\t", html),
    ]
    pages += [
        (4, "small", "<p>"),
        (5, "small", "<p>"),
        (6, "none", None),
        (7, "none", ""),
    ]
    return write_data_folder(data_dir, documents, benchmark, pages)


@pytest.fixture(scope="module", params=["sample", "awkward"])
def corpus_dir(request, test_data, tmp_path_factory) -> str:
    if request.param == "sample":
        return str(test_data / "sf0.01")
    return write_edge_case_folder(tmp_path_factory.mktemp("corpus"))


@pytest.fixture(scope="module")
def corpus_results(spark, corpus_dir):
    """Run the queries concurrently, since query planning dominates runtime on small data."""

    def run_query(name):
        return getattr(queries, name)(spark, corpus_dir).toArrow()

    with ThreadPoolExecutor() as pool:
        yield {name: pool.submit(run_query, name) for name in DEFINITIONS}


@pytest.mark.parametrize("name", sorted(DEFINITIONS))
def test_query_matches_sql_definition(name, corpus_results, corpus_dir):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "pages"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{corpus_dir}/{table}.parquet'"
            )
        expected = connection.sql(DEFINITIONS[name]).to_arrow_table()
    assert_same_rows(corpus_results[name].result(), expected)
