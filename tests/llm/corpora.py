"""Helpers for building small synthetic test corpora."""

import random
from hashlib import sha256
from string import ascii_lowercase

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
BENCHMARK_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})
PAGES_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "x",
    "\x00",
    "ÉÀ İ ß  K 😀 中文",
    "42 !?",
]

# Column names that the operators also use internally.
CONFLICTING_COLUMNS = [
    "key",
    "row",
    "size",
    "count",
    "copies",
    "guess",
    "lines",
    "dropped",
    "kept",
    "a.b",
]


def make_arrow_table(rows, schema=DOCUMENTS_SCHEMA):
    """Build an Arrow table from tuples, filling omitted trailing columns with nulls."""
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_df(spark, rows, schema=DOCUMENTS_SCHEMA):
    return spark.createDataFrame(make_arrow_table(rows, schema))


def with_conflicting_columns(docs):
    return docs.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def write_data_folder(data_dir, documents=(), benchmark=(), pages=()):
    """Write the query input tables as Parquet, adding ``CONFLICTING_COLUMNS`` to each."""
    for name, rows, schema in (
        ("documents", documents, DOCUMENTS_SCHEMA),
        ("benchmark", benchmark, BENCHMARK_SCHEMA),
        ("pages", pages, PAGES_SCHEMA),
    ):
        table = make_arrow_table(rows, schema)
        for column in CONFLICTING_COLUMNS:
            table = table.append_column(column, pa.repeat(column, len(table)))
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def read_sample_rows(test_data, table_name="documents", scale="sf0.001"):
    rows = pq.read_table(test_data / scale / f"{table_name}.parquet").to_pylist()
    return [tuple(row.values()) for row in rows]


def assign_ids(texts, start=10_000):
    return list(enumerate(texts, start))


def words(count, seed):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(ascii_lowercase, k=rng.randint(3, 11)))
        for _ in range(count)
    ]


def generate_text(word_count, seed):
    return " ".join(words(word_count, seed))


def digest(content):
    return sha256(content.encode() if isinstance(content, str) else content).hexdigest()


def collect_sorted_rows(df, *columns):
    return sort_rows((df.select(*columns) if columns else df).collect())


def sort_rows(rows):
    return sorted(map(tuple, rows), key=repr)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
