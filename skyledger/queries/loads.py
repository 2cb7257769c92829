"""Queries that load, correct, rebuild and partition the history table."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.utc import DAY, EPOCH, period_index
from skyledger.operators.cleaning import clean_feed, get_latest_readings
from skyledger.plans import corrections, maintenance, recovery
from skyledger.queries import common
from skyledger.schemas import READING_COLUMNS
from skyledger.session import cached, run_concurrently
from skyledger.settings import Bounds
from skyledger.sources.scratch import create_scratch_folder
from skyledger.sources.tables import read_for_parsing


def load_new_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new feed readings into a copy of the history; return all rows with ``is_new``."""
    _, table = common.create_workspace_with_history(spark, data_dir)
    load = table.load(clean_feed(common.read_feed(spark, data_dir)))
    return table.read().withColumn("is_new", load.is_inserted())


def upsert_latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest readings into a copy of the history; return all rows with ``action``."""
    _, table = common.create_workspace_with_history(spark, data_dir)
    load = table.upsert(get_latest_readings(common.read_feed(spark, data_dir)))
    return table.read().select(*READING_COLUMNS, load.action().alias("action"))


def resume_load_from_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load snapshots of interrupted runs into a copy of the history; return the inserted rows."""
    workspace, _ = common.create_workspace_with_history(spark, data_dir)
    files_df = read_for_parsing(spark, data_dir, "snapshot_files")
    return recovery.resume_from_snapshots(files_df, workspace)


def rebuild_history_from_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the history from the archive alone; return file and row counts per archive date."""
    files_df = common.read_payload_files(spark, data_dir)
    return recovery.rebuild_history(files_df, common.create_workspace(spark))


def incremental_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily summary, load the feed and refresh the summary; return the changed rows."""
    summary = maintenance.DailySummaryTable(
        spark, create_scratch_folder(spark, "summary")
    )
    (_, table), _ = run_concurrently(
        spark,
        lambda: common.create_workspace_with_history(spark, data_dir),
        lambda: summary.build(common.history(spark, data_dir)),
    )
    with cached(clean_feed(common.read_feed(spark, data_dir))) as batch_df:
        table.load(batch_df)
        return summary.update(table, batch_df)


def reflag_history(
    spark: SparkSession, data_dir: str, bounds: Bounds = Bounds()
) -> DataFrame:
    """Recompute anomaly flags in a copy of the history; return the rows whose flag changed."""
    _, table = common.create_workspace_with_history(spark, data_dir)
    return maintenance.reflag(table, bounds)


def partition_history_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the history to a date-partitioned table and validate it; return its manifest."""
    path = common.create_workspace(spark).history
    return maintenance.partition_by_date(common.history(spark, data_dir), path)


def undo_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back the latest day's loads in a copy of the history; return deletions per month."""
    workspace, table = common.create_workspace_with_history(spark, data_dir)
    last_day = (
        common.history(spark, data_dir)
        .agg(F.max(period_index("loaded_at", DAY)))
        .first()[0]
    )
    start = EPOCH + timedelta(last_day or 0)
    return corrections.undo_loads(table, workspace, start, start + timedelta(1))


def merge_city_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise city names in a copy of the history; return it with the original spellings."""
    workspace, table = common.create_workspace_with_history(spark, data_dir)
    return corrections.merge_spellings(table, workspace)
