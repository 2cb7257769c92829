"""Test that exports round-trip and that one failed export does not affect the others."""

import csv
import json
from collections import Counter
from datetime import UTC, date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from skyledger.operators import skew
from skyledger.operators.analyses import sql_analysis, standard_analyses
from skyledger.operators.findings import city_findings
from skyledger.queries.analyses import export_history_csv
from skyledger.sources.exports import FORMATS, export_path, read_export, write_export
from tests.awkward_data import EDGE_CASE_NAMES, generate_edge_case_tables, write_tables
from tests.builders import at_hour, collect_multiset, make_df, history

READINGS_PER_TASK = sql_analysis(
    "SELECT count(*) AS n FROM (SELECT spark_partition_id() AS task FROM weather) GROUP BY task"
)


@pytest.mark.parametrize("file_format", FORMATS)
def test_round_trip_overwrites_previous_export(spark, workspace, file_format):
    names = [
        *EDGE_CASE_NAMES,
        None,
        "\r",
        '"',
        '""',
        'a\\"b',
        "﻿a",
        "a\x00b",
        "\t",
        "city",
    ]
    rows = [(name, at_hour(0), date(2024, 2, 1), 0.1 + 0.2, True) for name in names]
    rows += [
        ("x", datetime(1969, 12, 31, 23, 59, 59, 70, UTC), None, 1e-300, None),
        (None,) * 5,
    ]
    source_df = make_df(
        spark, rows, "city string, at timestamp, day date, x double, b boolean"
    )
    write_export(source_df.limit(1), workspace.exports, "result", file_format)
    write_export(source_df, workspace.exports, "result", file_format)
    actual_df = read_export(
        spark, workspace.exports, "result", file_format, source_df.schema
    )
    assert collect_multiset(actual_df) == Counter(rows)


@pytest.fixture
def long_history(spark, monkeypatch):
    """Return ten readings for each of 200 cities, far more than the target rows per task."""
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 100)
    return history(
        spark, [(f"{n % 200:03d}", n // 200, float(n // 200)) for n in range(2_000)]
    )


@pytest.fixture
def large_file(spark, tmp_path):
    """Yield 400 readings for each of two cities from a Parquet file zero-padded to 80 MB."""
    table = history(
        spark, [("AB"[n % 2], n // 2, n // 2 / 10) for n in range(800)]
    ).toArrow()
    padded = table.append_column("padding", pa.array([bytes(100_000)] * 800))
    path = str(tmp_path / "large.parquet")
    pq.write_table(
        padded, path, row_group_size=10, compression="none", use_dictionary=False
    )
    # Simulate a history with one file per core, where Spark has no need to split this file.
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    yield spark.read.parquet(path).drop("padding")
    spark.conf.unset("spark.sql.files.minPartitionNum")


@pytest.mark.parametrize(
    "name, file_format", [("../history", "csv"), ("", "csv"), ("a", "xml")]
)
def test_export_path_rejects_unsafe_name_or_unknown_format(name, file_format):
    with pytest.raises(ValueError):
        export_path("/exports", name, file_format)


def test_history_export_loses_only_fractional_seconds(spark, tmp_path):
    history_rows = generate_edge_case_tables(seed=2)["weather_history"]
    exported_df = export_history_csv(
        spark, write_tables(tmp_path, weather_history=history_rows)
    )
    assert collect_multiset(exported_df) == Counter(
        (
            row_id,
            city,
            f"{timestamp:%Y-%m-%d %H:%M:%S}+00:00",
            *values,
            f"{loaded_at:%Y-%m-%d %H:%M:%S}",
        )
        for row_id, city, timestamp, *values, loaded_at in history_rows
    )
