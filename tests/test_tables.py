"""Tests for table loads, upserts and maintenance, including recovery from interrupted jobs."""

import re
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, expr

from skyledger.operators.cleaning import clean_feed, get_latest_readings
from skyledger.plans.maintenance import (
    DailySummaryTable,
    compact,
    partition_by_date,
    reflag,
)
from skyledger.queries import common
from skyledger.queries.loads import load_new_readings
from skyledger.schemas import READING_KEY, READING_COLUMNS
from skyledger.settings import Bounds
from skyledger.sources import dated_table
from skyledger.sources.dated_table import DatePartitionedTable
from skyledger.sources.files import Folder
from skyledger.sources.history import HistoryTable
from tests.builders import (
    at_hour,
    collect_multiset,
    make_clean_batch,
    executed_plans,
    make_feed,
    history,
    collect_rows,
)


class Stopped(Exception):
    """Raised to simulate a killed job."""


@pytest.fixture
def table(spark, workspace) -> HistoryTable:
    return HistoryTable(spark, workspace.history)


def list_data_files(path: str) -> set[Path]:
    return set(Path(path).glob("utc_*/*.parquet"))


def read_temperatures(table: HistoryTable) -> dict:
    rows = collect_rows(table.read(), "timestamp", "temperature_c", "id")
    assert len({row[0] for row in rows}) == len({row[2] for row in rows}) == len(rows)
    return {timestamp: temperature for timestamp, temperature, _ in rows}


def test_overlapping_loads_keep_the_first_write(spark, table):
    first_batch_df = make_clean_batch(spark, [("A", 0, 5.0), ("A", 1, 6.0)])
    assert table.read().isEmpty()
    assert table.load(first_batch_df, loaded_at=at_hour(9)).inserted == 2
    rows_before = collect_multiset(table.read())
    files_before = list_data_files(table.path)

    assert (
        table.load(first_batch_df).inserted
        == table.load(make_clean_batch(spark, [])).inserted
        == 0
    )
    assert (collect_multiset(table.read()), list_data_files(table.path)) == (
        rows_before,
        files_before,
    )

    result = table.load(
        make_clean_batch(spark, [("A", 1, 9.0), ("A", 2, 70.0), ("A", -9000, 1.0)]),
        at_hour(10),
    )
    assert result.inserted == 2
    assert read_temperatures(table) == {
        at_hour(0): 5.0,
        at_hour(1): 6.0,
        at_hour(2): 70.0,
        at_hour(-9000): 1.0,
    }
    inserted_df = table.read().filter(result.is_inserted())
    assert collect_multiset(inserted_df, "anomaly_flag", "loaded_at") == {
        (1, at_hour(10)): 1,
        (0, at_hour(10)): 1,
    }


def test_load_drops_duplicate_and_null_keys_from_uncleaned_batch(spark, table):
    readings_df = make_clean_batch(
        spark, [("A", 0, 1.0), ("A", 0, 1.0), (None, 1, 2.0), ("A", 2, 3.0)]
    )
    uncleaned_df = readings_df.withColumn(
        "timestamp", expr("if(temperature_c = 3, NULL, timestamp)")
    )
    assert table.load(uncleaned_df).inserted == 1
    assert read_temperatures(table) == {at_hour(0): 1.0}


def test_rerun_completes_interrupted_load(spark, table, monkeypatch):
    table.load(make_clean_batch(spark, [("A", 0, 0.0)]))
    readings_df = make_clean_batch(
        spark, [("A", hour, 1.0) for hour in range(0, 96, 12)]
    )
    original_append = table._append

    def append_half_then_fail(df):
        original_append(df.filter(col("timestamp") < at_hour(48)))
        raise Stopped

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(table, "_append", append_half_then_fail)
        table.load(readings_df)
    assert table.load(readings_df).inserted == 4
    assert len(read_temperatures(table)) == 8


def test_rerun_does_not_commit_orphaned_task_output_from_killed_job(spark, table):
    readings_df = make_clean_batch(spark, [("A", 0, 1.0)])
    orphaned_task_path = f"{table.path}/_temporary/0/task_202402010000_0001_m_000000"
    HistoryTable(spark, orphaned_task_path).load(readings_df)
    assert table.load(readings_df).inserted == 1
    assert read_temperatures(table) == {at_hour(0): 1.0}


def test_write_task_retries_do_not_duplicate_ids_or_double_count(
    spark, table, monkeypatch
):
    def fail_at_end_of_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost on purpose")

    def flaky_append(df):
        original_append(df.mapInArrow(fail_at_end_of_first_attempt, df.schema))

    original_append = table._append
    monkeypatch.setattr(table, "_append", flaky_append)
    assert (
        table.load(
            make_clean_batch(spark, [("A", hour, 1.0) for hour in range(100)])
        ).inserted
        == 100
    )
    assert len(read_temperatures(table)) == 100


def test_load_prunes_partitions_outside_batch(spark, table):
    table.adopt(history(spark, [("A", hour, 1.0) for hour in (0, 24, 2000)]))
    readings_df = make_clean_batch(spark, [("A", 1, 1.0)])
    assert len(table.unseen(readings_df, table.days_of(readings_df)).inputFiles()) == 1


def test_finds_new_rows_in_both_broadcast_and_shuffled_partitions(
    spark, table, monkeypatch
):
    monkeypatch.setattr("skyledger.sources.dated_table._BROADCAST_ROWS", 2)
    table.adopt(history(spark, [("A", hour, 1.0) for hour in (-9000, -8999, 0, 1)]))
    readings_df = make_clean_batch(
        spark, [("A", hour, 2.0) for hour in (-8999, -8998, 1, 2, 3)]
    )
    days = table.days_of(readings_df)
    assert dated_table._select_days_to_broadcast(days) == {f"{at_hour(-8999):%Y-%m-%d}"}
    new_rows = sorted(collect_rows(table.unseen(readings_df, days), "timestamp"))
    assert new_rows == [(at_hour(h),) for h in (-8998, 2, 3)]


def test_upsert_rewrites_only_partitions_with_replaced_rows(spark, table):
    table.adopt(history(spark, [("A", hour, 1.0) for hour in (0, 24, 48, 72)]))
    first_file, *other_files = sorted(list_data_files(table.path))
    updated_record = (1, "A", 0, 2.0, 5, 3)
    stale_record = (2, "A", 24, 2.0, 5, 0)
    new_record = (3, "A", 49, 2.0)
    with executed_plans(spark) as plans:
        table.upsert(
            get_latest_readings(
                make_feed(spark, [updated_record, stale_record, new_record])
            )
        )
    assert sum("InsertIntoHadoopFsRelation" in plan for plan in plans) == 1
    assert not first_file.exists() and all(file.exists() for file in other_files)
    assert len(list_data_files(table.path)) == len(read_temperatures(table)) == 5
    assert not list(Path(table.path, "_staged").iterdir())


def test_load_joins_and_writes_once(spark, table):
    table.adopt(history(spark, [("A", 0, 1.0)]))
    with executed_plans(spark) as plans:
        table.load(make_clean_batch(spark, [("A", 0, 2.0), ("A", 1, 2.0)]))
    (join_plan,) = (plan for plan in plans if "LeftAnti" in plan)
    assert (
        "InsertIntoHadoopFsRelation" in join_plan
        and "rangepartitioning" not in join_plan
    )
    assert not any("Scan parquet" in plan for plan in plans if plan is not join_plan)


def test_load_keeps_first_row_per_key_without_extra_shuffle(spark, table):
    table.adopt(history(spark, [("A", 0, 1.0)]))
    readings_df = make_clean_batch(
        spark, [("A", hour, run) for run in (4.0, 2.0, 3.0) for hour in (0, 1)]
    )
    with executed_plans(spark) as plans:
        table.load(readings_df.withColumn("run", col("temperature_c")), order=["run"])
    assert read_temperatures(table) == {at_hour(0): 1.0, at_hour(1): 2.0}
    (join_plan,) = (plan for plan in plans if "LeftAnti" in plan)
    assert (
        "Exchange"
        not in join_plan[join_plan.index("Window") : join_plan.index("LeftAnti")]
    )


def test_writer_deletes_only_files_it_committed(spark, table):
    table.adopt(history(spark, [("A", 0, 1.0)]))
    (original_file,) = list_data_files(table.path)
    for upper_bound in (0, 60, 0):
        reflag(table, Bounds(high=upper_bound))
    assert [file.name for file in Path(table.path).glob("_*/**/*.parquet")] == [
        original_file.name
    ]


def test_compaction_merges_only_fragmented_partitions(spark, table):
    for hour in (0, 1, 2, 24):
        table.load(
            make_clean_batch(spark, [(f"city {i}", hour, 1.0) for i in range(50)])
        )
    rows_before = collect_multiset(table.read())
    unfragmented_file = max(list_data_files(table.path))
    target_bytes = 2 * unfragmented_file.stat().st_size
    assert sorted(collect_rows(compact(table, target_bytes).drop("date"))) == [
        (1, 1),
        (3, 3),
    ]
    assert sorted(collect_rows(compact(table), "files_before", "files_after")) == [
        (1, 1),
        (3, 1),
    ]
    compacted_files = list_data_files(table.path)
    compact(table)
    assert (collect_multiset(table.read()), list_data_files(table.path)) == (
        rows_before,
        compacted_files,
    ) and unfragmented_file in compacted_files
    table.repack({"2024-02-01": 4})
    assert (collect_multiset(table.read()), len(list_data_files(table.path))) == (
        rows_before,
        5,
    )


def test_load_is_idempotent_for_out_of_range_timestamps(spark, table):
    boundary_time_expr = (
        "if(reading_id = 1, '0001-01-01T00:00+05:00', '9999-12-31T23:00-05:00')"
    )
    feed_df = make_feed(spark, [(1, "A", 0, 1.0), (2, "A", 0, 1.0)]).withColumn(
        "time", expr(boundary_time_expr)
    )
    assert [table.load(clean_feed(feed_df)).inserted for _ in range(2)] == [2, 0]


def test_create_rejects_schema_mismatch(spark, workspace):
    HistoryTable(spark, workspace.history).create()
    with pytest.raises(ValueError, match="holds"):
        DatePartitionedTable(
            spark, workspace.history, "date date", ["date"], "date"
        ).create()


def test_upsert_replaces_only_rows_loaded_before_fetch_time(spark, table):
    table.adopt(history(spark, [("A", hour, 1.0) for hour in (0, 1, 2, 5000)]))
    records = [(1, "A", 0, 2.0, 5, 3), (2, "A", 0, 70.0, 5, 4), (3, "A", 1, 2.0, 5, 1)]
    latest_df = get_latest_readings(
        make_feed(spark, [*records, (4, "A", 3, 2.0, 5, 0)])
    )
    result = table.upsert(latest_df)
    assert (result.inserted, result.replaced) == (1, 1)
    assert read_temperatures(table) == {
        at_hour(0): 70.0,
        at_hour(1): 1.0,
        at_hour(2): 1.0,
        at_hour(3): 2.0,
        at_hour(5000): 1.0,
    }
    replaced_df = table.read().filter(result.action() == "replaced")
    assert collect_rows(replaced_df, "id", "humidity_pct", "anomaly_flag") == [
        (1, None, 1)
    ]

    rows_before = collect_multiset(table.read())
    rerun_result = table.upsert(latest_df)
    assert (
        rerun_result.inserted,
        rerun_result.replaced,
        collect_multiset(table.read()),
    ) == (0, 0, rows_before)


@pytest.mark.parametrize("moves", range(3))
def test_interrupted_partition_swap_loses_no_data(spark, table, monkeypatch, moves):
    table.adopt(history(spark, [("A", 0, 1.0), ("A", 1, 1.0), ("A", 24, 1.0)]))
    records = [(1, "A", 0, 2.0, 5, 3), (2, "A", 2, 2.0), (3, "A", 25, 2.0)]
    latest_df = get_latest_readings(make_feed(spark, records))
    original_move = Folder.move
    remaining_moves = [True] * moves

    def move_or_fail(*args):
        if not remaining_moves:
            raise Stopped
        remaining_moves.pop()
        original_move(*args)

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(Folder, "move", move_or_fail)
        table.upsert(latest_df)
    expected = {
        at_hour(0): 2.0,
        at_hour(1): 1.0,
        at_hour(2): 2.0,
        at_hour(24): 1.0,
        at_hour(25): 2.0,
    }
    assert read_temperatures(table) == expected
    table.upsert(latest_df)
    assert read_temperatures(table) == expected
    assert spark.read.parquet(table.path).count() == 5


def test_table_rejects_path_with_glob_characters(spark, tmp_path):
    with pytest.raises(ValueError, match="as a glob"):
        HistoryTable(spark, f"{tmp_path}/[a]")


def test_reflag_updates_only_anomaly_flags(spark, table):
    history_df = history(
        spark, [("A", 0, -50.0), ("A", 1, 65.0), ("A", 2, 70.0), ("A", 5000, -40.0)]
    )
    table.adopt(history_df)
    unchanged_file = max(list_data_files(table.path))
    bounds = Bounds(-40.0, 65.0)
    assert collect_multiset(reflag(table, bounds), "id", "old_flag", "new_flag") == {
        (1, 0, 1): 1,
        (2, 1, 0): 1,
    }
    assert collect_multiset(table.read().drop("anomaly_flag")) == collect_multiset(
        history_df.drop("anomaly_flag")
    )
    assert dict(collect_rows(table.read(), "id", "anomaly_flag")) == {
        1: 1,
        2: 0,
        3: 1,
        4: 0,
    }
    assert unchanged_file.exists()
    assert reflag(table, bounds).isEmpty()


def test_partition_by_date_resumes_and_validates_row_count(spark, workspace):
    history_df = history(spark, [("A", hour, 1.0) for hour in (0, 1, 24, 49)])
    partition_by_date(history_df.filter("id = 2"), workspace.history)
    manifest_df = partition_by_date(history_df, workspace.history)
    assert sorted(collect_rows(manifest_df, "row_count")) == [(1,), (1,), (2,)]
    assert collect_multiset(
        HistoryTable(spark, workspace.history).read()
    ) == collect_multiset(history_df)
    partition_dirs = {file.parent.name for file in list_data_files(workspace.history)}
    assert partition_dirs == {f"utc_date=2024-02-0{day}" for day in (1, 2, 3)}
    with pytest.raises(
        RuntimeError, match=re.escape("holds 4 rows, but its source has 1")
    ):
        partition_by_date(history_df.filter("id = 2"), workspace.history)


def test_incremental_summary_update_matches_full_rebuild(spark, table, tmp_path):
    table.adopt(
        history(spark, [("A", 0, 1.0), ("A", 1, 99.0), ("B", 0, 1.0), ("A", 48, 1.0)])
    )
    summary, rebuilt_summary = (
        DailySummaryTable(spark, str(tmp_path / name)) for name in ("kept", "fresh")
    )
    summary.build(table.read())
    readings_df = make_clean_batch(
        spark, [("A", 1, 5.0), ("A", 2, 2.01), ("A", 24, 3.0), ("B", 1, 99.0)]
    )

    table.load(readings_df)
    changes_df = summary.update(table, readings_df)
    assert sorted(
        collect_rows(changes_df, "added", "readings", "avg_temp_c", "action")
    ) == [
        (1, 1, 3.0, "inserted"),
        (1, 2, 1.51, "updated"),
    ]
    table.load(readings_df)
    assert summary.update(table, readings_df).isEmpty()
    rebuilt_summary.build(table.read())
    assert collect_multiset(summary.read()) == collect_multiset(rebuilt_summary.read())


def test_feed_load_inserts_exactly_the_new_readings(spark, test_data):
    data_dir = str(test_data / "sf0.001")
    history_df = common.history(spark, data_dir)
    result_df = load_new_readings(spark, data_dir)
    expected_new_df = clean_feed(common.read_feed(spark, data_dir)).join(
        history_df, READING_KEY, "left_anti"
    )
    assert collect_multiset(
        result_df.filter("NOT is_new").drop("is_new")
    ) == collect_multiset(history_df)
    assert collect_multiset(
        result_df.filter("is_new AND loaded_at IS NOT NULL"), *READING_COLUMNS
    ) == collect_multiset(expected_new_df)
    new_ids = collect_rows(result_df.filter("is_new"), "id")
    assert len(set(new_ids)) == len(new_ids) and min(new_ids) > max(
        collect_rows(history_df, "id")
    )
