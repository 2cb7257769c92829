"""Streaming tests covering duplicate, late and invalid rows, and recovery from mid-batch failures."""

import os
import time
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from skyledger import cli, schemas
from skyledger.operators.analyses import hottest_coldest_hours
from skyledger.sources.history import HistoryTable
from skyledger.sources.partitions import Partitions
from skyledger.streaming import ingest, live_tables
from skyledger.streaming.runner import Schedule, backfill, read_landing
from tests.builders import (
    at_hour,
    collect_multiset,
    make_feed,
    make_df,
    history,
    make_payload,
    read_quarantine,
    collect_rows,
)


class FailBeforeCommit(Schedule):
    """Schedule that processes a micro-batch and fails before the commit, forcing a replay."""

    def start(self, stream, process_batch, mode="append"):
        def process_then_fail(batch, batch_id):
            process_batch(batch, batch_id)
            raise RuntimeError("stopped on purpose")

        return super().start(stream, process_then_fail, mode)


@dataclass
class StreamHarness:
    folder: Path
    start: Callable

    def deliver(self, df: DataFrame, interrupted: bool = False) -> None:
        """Append rows to the landing directory and restart from the checkpoint to process them."""
        landing_dir = str(self.folder / "landing")
        checkpoint_dir = str(self.folder / "checkpoint")
        df.coalesce(1).write.mode("append").parquet(landing_dir)
        stream = read_landing(df.sparkSession, landing_dir, df.schema)
        if interrupted:
            with pytest.raises(StreamingQueryException, match="stopped on purpose"):
                self.start(
                    stream, FailBeforeCommit(checkpoint_dir, None)
                ).awaitTermination()
        self.start(stream, Schedule(checkpoint_dir, None)).awaitTermination()


@pytest.fixture
def keeping(spark, tmp_path):
    def make_table_and_harness(open_table, start_query):
        table = open_table(spark, str(tmp_path / "table"))
        return table, StreamHarness(
            tmp_path, lambda stream, schedule: start_query(stream, table, schedule)
        )

    return make_table_and_harness


def test_payload_ingest_handles_malformed_files_and_restarts(
    spark, workspace, tmp_path
):
    harness = StreamHarness(
        tmp_path,
        lambda files, schedule: ingest.ingest_payload_files(files, workspace, schedule),
    )
    # Synthetic truncated file.
    malformed_files = [("a_20240201.json", at_hour(0), '{"cut')]
    initial_files = [
        (f"{temp}_20240201.json", at_hour(1), make_payload("A", {0: temp}))
        for temp in (9, 1)
    ]
    late_files = [("a_20240202.json", at_hour(30), make_payload("A", {0: 9, -9000: 2}))]
    for files in (malformed_files, initial_files, late_files):
        harness.deliver(
            make_df(spark, files, schemas.PAYLOAD_FILES_SCHEMA),
            interrupted=files is not late_files,
        )
    history_df = HistoryTable(spark, workspace.history).read()
    assert collect_multiset(history_df, "timestamp", "temperature_c") == {
        (at_hour(0), 1.0): 1,
        (at_hour(-9000), 2.0): 1,
    }
    assert collect_rows(read_quarantine(spark, workspace, "payloads"), "reason") == [
        ("unreadable",)
    ]


def test_first_batch_does_not_wait_for_trigger_interval(spark, workspace, tmp_path):
    landing_dir = str(tmp_path / "landing")
    make_feed(spark, [(1, "A", 0, 1.0)]).write.parquet(landing_dir)
    schedule = Schedule(workspace.checkpoints)
    query = ingest.ingest_feed(
        read_landing(spark, landing_dir, schemas.FEED_SCHEMA), workspace, schedule
    )
    try:
        deadline = time.monotonic() + 120
        while not query.lastProgress and query.isActive and time.monotonic() < deadline:
            time.sleep(0.1)
        assert schedule.every == "6 hours" and query.isActive
        assert HistoryTable(spark, workspace.history).read().count() == 1
    finally:
        query.stop()


def test_cli_follow_ingests_old_and_hidden_files(spark, workspace, tmp_path):
    landing_dir = tmp_path / "landing"
    for run, (slug, days_old) in enumerate([("a", 0), ("a", 400), ("_b", 0)]):
        file = landing_dir / str(run) / f"{slug}_20240201.json"
        file.parent.mkdir(parents=True)
        file.write_text(make_payload("A", {run: 1.0}))
        os.utime(file, (time.time() - days_old * 86_400,) * 2)
        assert (
            cli.main(
                ["follow", str(tmp_path), str(landing_dir), "--once", "--no-analyse"]
            )
            == 0
        )
    assert HistoryTable(spark, workspace.history).read().count() == 3


def test_backfill_delivers_rows_exactly_once_in_order(spark, tmp_path):
    batches = []
    schedule = Schedule(str(tmp_path / "checkpoint"), None)
    values = [*range(20), *[7] * 10, 2**62, 2**62 + 1, -(2**63)]

    def start_query(stream):
        return schedule.start(
            stream, lambda batch, _: batches.append(sorted(collect_rows(batch)))
        )

    backlog = make_df(spark, [(n,) for n in values], "n bigint").repartition(3)
    backfill(
        backlog, ["n"], str(tmp_path / "landing"), start_query, 1_200, rows_per_file=5
    )
    assert len(batches) > 2
    assert [n for batch in batches for (n,) in batch] == sorted(values)


def test_backfill_keeps_first_record_per_key_across_batches(spark, tmp_path):
    table = live_tables.summary_table(spark, str(tmp_path / "table"))
    schedule = Schedule(str(tmp_path / "checkpoint"), None)
    backlog = make_feed(spark, [(n, "A", n % 2, n) for n in range(6, 0, -1)])
    start_query = partial(
        live_tables.follow_daily_summary, table=table, schedule=schedule
    )
    backfill(
        backlog,
        ["reading_id"],
        str(tmp_path / "landing"),
        start_query,
        1,
        rows_per_file=2,
    )
    assert len(list((tmp_path / "checkpoint/commits").glob("[0-9]"))) == 3
    assert collect_rows(table.read(), "readings", "min_temp_c", "max_temp_c") == [
        (2, 1.0, 2.0)
    ]


def test_daily_summary_counts_only_first_record_per_key(spark, keeping):
    table, harness = keeping(
        live_tables.summary_table, live_tables.follow_daily_summary
    )
    first_batch = [(1, "A", 0, 6.1), (2, "A", 1, 99), (3, "A", 30, 1), (4, "A", 900, 1)]
    harness.deliver(make_feed(spark, first_batch))
    (unchanged_file,) = Path(table.path).glob("utc_date=2024-02-02/*.parquet")
    second_batch = [
        first_batch[0],
        (5, "A", 0, 50),
        (6, "A", 1, 5),
        (7, "A", 2, 16.11),
        (8, "A", -9000, 2),
    ]
    harness.deliver(make_feed(spark, second_batch), interrupted=True)
    assert collect_rows(
        table.read().orderBy("date"), "readings", "avg_temp_c", "wide_range"
    ) == [
        (1, 2.0, False),
        (2, 11.11, True),
        (1, 1.0, False),
        (1, 1.0, False),
    ]
    assert unchanged_file.exists()


def test_windiest_city_is_replaced_when_outranked(spark, keeping):
    table, harness = keeping(
        live_tables.leader_table, live_tables.follow_windiest_cities
    )
    harness.deliver(make_feed(spark, [(1, "A", 0, 1, 10), (2, "A", 24, 1, 3)]))
    second_batch = [(3, "A", 0, 1, 90), (4, "B", 0, 99, 20.004), (5, "C", 1, 1, 19.995)]
    harness.deliver(make_feed(spark, second_batch), interrupted=True)
    windiest_cities = sorted(collect_rows(table.read(), "city", "max_wind_kmh"))
    assert windiest_cities == [("A", 3.0), ("B", 20.0), ("C", 20.0)]


def test_anomaly_alerts_are_deduplicated(spark, keeping):
    table, harness = keeping(live_tables.alert_table, live_tables.raise_anomaly_alerts)
    harness.deliver(make_feed(spark, [(1, "A", 0, 60), (2, "A", 1, -90.1)]))
    second_batch = [
        (4, "A", 0, 999),
        (3, "A", 0, 60.1),
        (5, "A", 1, 70),
        (6, "A", 1, 5),
    ]
    harness.deliver(make_feed(spark, second_batch), interrupted=True)
    assert sorted(collect_rows(table.read(), "reading_id", "kind")) == [
        (2, "too_cold"),
        (3, "too_hot"),
    ]


def test_heavy_rain_totals_accumulate_across_batches(spark, keeping):
    table, harness = keeping(
        live_tables.heavy_rain_table, live_tables.follow_heavy_rain
    )
    harness.deliver(
        history(spark, [("A", 23, 1.0, 5.0, 19.99), ("B", 9000, 1.0, 5.0, 20.0)])
    )
    second_batch = [
        ("A", 0, 1.0, 5.0, 0.005),
        ("B", 9001, 1.0, 5.0, 1.0),
        ("B", 9002, 1.0, 5.0, -5.0),
    ]
    harness.deliver(history(spark, second_batch), interrupted=True)
    periods = collect_multiset(table.read(), "city", "wet_hours", "total_mm")
    assert periods == {("A", 2, 20.0): 1, ("B", 2, 21.0): 4}


def test_fetch_health_deduplicates_attempts(spark, keeping):
    table, harness = keeping(live_tables.health_table, live_tables.follow_fetch_health)
    responses = [(1, None, None), (2, 429, "{}"), (3, 200, "{"), (4, 200, "{}")]
    response_log = [
        (n, at_hour(0), 1, n, at_hour(0.01), status, n, body)
        for n, status, body in responses
    ]
    harness.deliver(make_df(spark, response_log[1:] * 2, schemas.RESPONSES_SCHEMA))
    harness.deliver(
        make_df(spark, response_log[:2], schemas.RESPONSES_SCHEMA), interrupted=True
    )
    assert collect_rows(table.read()) == [(at_hour(0), 4, 1, 1, 1, 1, 3, 4)]


def test_late_record_does_not_overwrite_newer_reading(spark, keeping):
    path, harness = keeping(lambda _, path: path, live_tables.follow_current_conditions)
    harness.deliver(
        make_feed(spark, [(5, "A", 9, 1.0), (6, "B", 9, 1.0), (7, "C", 9, 1.0)])
    )
    older = (8, "A", 8, 2.0, 5, 20)
    forecast = (9, "A", 12, 2.0, 5, 11)
    too_hot = (10, "A", 13, 99)
    second_batch = [
        older,
        forecast,
        too_hot,
        (11, "B", 9, 2.0, 5, 10),
        (1, "C", 9, 3.0),
    ]
    harness.deliver(make_feed(spark, second_batch), interrupted=True)
    current_conditions = live_tables.read_current_conditions(spark, path)
    assert sorted(collect_rows(current_conditions, "city", "temperature_c")) == [
        ("A", 1.0),
        ("B", 2.0),
        ("C", 3.0),
    ]


def test_current_conditions_remain_readable_after_failed_write(
    spark, keeping, monkeypatch
):
    path, harness = keeping(lambda _, path: path, live_tables.follow_current_conditions)
    original_publish = Partitions.publish

    def publish_with_failure(partitions, write, replacing):
        def write_then_fail(output_dir):
            write(output_dir)
            raise RuntimeError("stopped on purpose")

        original_publish(partitions, write_then_fail, replacing)

    def read_current_temperatures():
        return dict(
            collect_rows(
                live_tables.read_current_conditions(spark, path),
                "city",
                "temperature_c",
            )
        )

    harness.deliver(make_feed(spark, [(1, "A", 0, 1.0), (2, "B", 0, 1.0)]))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Partitions, "publish", publish_with_failure)
        harness.deliver(make_feed(spark, [(3, "A", 1, 2.0)]))
    assert read_current_temperatures() == {"A": 1.0, "B": 1.0}
    harness.deliver(make_feed(spark, []))
    assert read_current_temperatures() == {"A": 2.0, "B": 1.0}
