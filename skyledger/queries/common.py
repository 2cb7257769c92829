"""Shared helpers for reading input tables and creating temporary workspaces."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators.analyses import standard_analyses
from skyledger.schemas import HISTORY_SCHEMA
from skyledger.settings import Workspace
from skyledger.sources.history import HistoryTable
from skyledger.sources.scratch import create_scratch_folder
from skyledger.sources.service import RecordedService
from skyledger.sources.tables import empty_table, read_for_parsing, read_table


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the weather history table."""
    return read_table(spark, data_dir, "weather_history")


def locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the table of locations to fetch."""
    return read_table(spark, data_dir, "locations")


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw feed of flattened records from overlapping fetches."""
    return read_for_parsing(spark, data_dir, "raw_readings")


def read_payload_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the table of archived payloads, with one row per file."""
    return read_for_parsing(spark, data_dir, "raw_files")


def load_recorded_service(spark: SparkSession, data_dir: str) -> RecordedService:
    """Return a service that replays recorded API responses."""
    return RecordedService(read_for_parsing(spark, data_dir, "api_responses"))


def create_workspace(spark: SparkSession) -> Workspace:
    """Create an empty workspace that lasts for the lifetime of the Spark application."""
    return Workspace.under(create_scratch_folder(spark, "workspace"))


def create_workspace_with_history(
    spark: SparkSession, data_dir: str
) -> tuple[Workspace, HistoryTable]:
    """Return a new workspace and its history table, seeded with the history in ``data_dir``."""
    workspace = create_workspace(spark)
    table = HistoryTable(spark, workspace.history)
    table.adopt(history(spark, data_dir))
    return workspace, table


def create_empty_result(spark: SparkSession, analysis_name: str) -> DataFrame:
    """Return an empty DataFrame with the output schema of a standard analysis."""
    return standard_analyses()[analysis_name](empty_table(spark, HISTORY_SCHEMA))
