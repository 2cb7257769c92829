"""Run each streaming query over all available input in a data folder and return its output table.

Streams that keep the first record to arrive are backfilled in arrival order. The others stream
directly from their input table.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from skyledger.operators.analyses import standard_analyses
from skyledger.plans.analyse import read_result
from skyledger.plans.transform import FILE_ORDER
from skyledger.queries import common
from skyledger.schemas import READING_COLUMNS
from skyledger.settings import Workspace
from skyledger.sources.dated_table import DatePartitionedTable
from skyledger.sources.scratch import create_scratch_folder
from skyledger.sources.tables import read_table, stream_table
from skyledger.streaming import ingest, live_tables
from skyledger.streaming.runner import Schedule, backfill


def scheduled_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the payload files into a copy of the history and return the inserted rows."""
    workspace, table = common.create_workspace_with_history(spark, data_dir)
    previous_max_id = table.last_id()
    schedule = _create_catch_up_schedule(spark)
    backfill(
        read_table(spark, data_dir, "raw_files"),
        FILE_ORDER,
        create_scratch_folder(spark, "landing"),
        lambda files_df: ingest.ingest_payload_files(files_df, workspace, schedule),
    )
    return table.read().filter(f"id > {previous_max_id}").select(READING_COLUMNS)


def scheduled_result_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into a copy of the history and return the refreshed temperature extremes."""
    workspace, _ = common.create_workspace_with_history(spark, data_dir)
    ingest_and_refresh = partial(ingest.ingest_feed, analyses=standard_analyses())
    _backfill_feed(spark, data_dir, ingest_and_refresh, workspace)
    return read_result(spark, workspace.exports, "hottest_coldest_hours")


def stream_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and return a daily temperature summary with wide ranges flagged."""
    table = live_tables.summary_table(spark, create_scratch_folder(spark, "table"))
    _backfill_feed(spark, data_dir, live_tables.follow_daily_summary, table)
    return table.read()


def stream_anomaly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and return temperature anomaly alerts, one per city and timestamp."""
    table = live_tables.alert_table(spark, create_scratch_folder(spark, "table"))
    _backfill_feed(spark, data_dir, live_tables.raise_anomaly_alerts, table)
    return table.read()


def stream_windiest_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and return the windiest cities for each date."""
    table = live_tables.leader_table(spark, create_scratch_folder(spark, "table"))
    _backfill_feed(spark, data_dir, live_tables.follow_windiest_cities, table)
    return table.read()


def stream_current_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and return the latest observed reading for each city."""
    feed_df = stream_table(spark, data_dir, "raw_readings")
    path = create_scratch_folder(spark, "table")
    live_tables.follow_current_conditions(
        feed_df, path, _create_catch_up_schedule(spark)
    ).awaitTermination()
    return live_tables.read_current_conditions(spark, path)


def stream_heavy_rain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the history and return the 24-hour sliding windows with heavy precipitation."""
    history_df = stream_table(spark, data_dir, "weather_history")
    table = live_tables.heavy_rain_table(spark, create_scratch_folder(spark, "table"))
    live_tables.follow_heavy_rain(
        history_df, table, _create_catch_up_schedule(spark)
    ).awaitTermination()
    return table.read()


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the API responses and return failures, retries and latency per five-minute window."""
    responses_df = stream_table(spark, data_dir, "api_responses")
    table = live_tables.health_table(spark, create_scratch_folder(spark, "table"))
    live_tables.follow_fetch_health(
        responses_df, table, _create_catch_up_schedule(spark)
    ).awaitTermination()
    return table.read()


def _create_catch_up_schedule(spark: SparkSession) -> Schedule:
    return Schedule(create_scratch_folder(spark, "checkpoint"), every=None)


def _backfill_feed(
    spark: SparkSession,
    data_dir: str,
    start: Callable[..., StreamingQuery],
    target: DatePartitionedTable | Workspace,
) -> None:
    feed_df = read_table(spark, data_dir, "raw_readings")
    schedule = _create_catch_up_schedule(spark)
    landing_path = create_scratch_folder(spark, "landing")
    backfill(
        feed_df,
        ["reading_id"],
        landing_path,
        lambda stream_df: start(stream_df, target, schedule),
    )
