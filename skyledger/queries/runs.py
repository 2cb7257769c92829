"""Queries for the end-to-end ETL job and its stages: fetch, archive, clean and load."""

from contextlib import suppress
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from skyledger.operators import fetching
from skyledger.plans.extract import extract, fetch, list_archive
from skyledger.plans.gaps import GAP_REPORT_SCHEMA, fill_gaps
from skyledger.plans.reports import RUN_REPORT_SCHEMA, reports_to_dataframe
from skyledger.plans.run import JobReport, RunAborted, run_job
from skyledger.plans.transform import FILE_ORDER, transformed
from skyledger.queries import common
from skyledger.schemas import READING_COLUMNS
from skyledger.settings import Workspace
from skyledger.sources.archive import Archive, with_archive_date
from skyledger.sources.history import HistoryTable
from skyledger.sources.scratch import create_scratch_folder
from skyledger.sources.snapshots import read_snapshots


def full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all recorded runs to a copy of the history and return the exported daily averages."""
    workspace, _ = common.create_workspace_with_history(spark, data_dir)
    try:
        report = _apply_recorded_runs(spark, data_dir, workspace, analyse=True)
    except RunAborted:
        return common.create_empty_result(spark, "avg_daily_temp")
    return report.exports.read("avg_daily_temp")


def ingest_only_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all recorded runs to an empty workspace without analysis and return its history."""
    workspace = common.create_workspace(spark)
    with suppress(RunAborted):
        _apply_recorded_runs(spark, data_dir, workspace, analyse=False)
    return HistoryTable(spark, workspace.history).read().select(READING_COLUMNS)


def replay_run(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Replay one archived day (default: the latest) and return the exported high-variance days."""
    workspace, _ = common.create_workspace_with_history(spark, data_dir)
    files_df = with_archive_date(common.read_payload_files(spark, data_dir))
    day = day or files_df.agg(F.max("archive_date")).first()[0]
    Archive(spark, workspace.archive).store(files_df.filter(col("archive_date") == day))
    try:
        report = run_job(spark, workspace, fetch=False, replay_day=day)
    except RunAborted:
        return common.create_empty_result(spark, "high_variance_days")
    return report.exports.read("high_variance_days")


def backfill_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill gaps in a copy of the history from each recorded run and return the gap reports."""
    workspace, _ = common.create_workspace_with_history(spark, data_dir)
    locations_df = common.locations(spark, data_dir)
    service = common.load_recorded_service(spark, data_dir)
    reports_path = create_scratch_folder(spark, "reports")
    # Run sequentially, because each run's requests depend on what the previous run loaded.
    for run_at in service.run_times():
        report_df = fill_gaps(locations_df, workspace, service.during(run_at), run_at)
        report_df.write.parquet(reports_path, mode="append")
    return spark.read.schema(GAP_REPORT_SCHEMA).parquet(reports_path)


def run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all recorded runs to a copy of the history and return each run's counts by stage."""
    workspace, _ = common.create_workspace_with_history(spark, data_dir)
    try:
        run_reports = _apply_recorded_runs(
            spark, data_dir, workspace, analyse=False
        ).runs
    except RunAborted as exc:
        run_reports = exc.runs
    return reports_to_dataframe(spark, run_reports, RUN_REPORT_SCHEMA)


def request_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the API request parameters for each configured location."""
    return fetching.build_requests(common.locations(spark, data_dir))


def extract_and_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch and archive all recorded runs and return the outcome of each request."""
    outcomes_df = _extract_recorded_runs(
        spark, data_dir, common.create_workspace(spark)
    )
    return outcomes_df.drop("error", "body")


def raw_archive_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all recorded runs and list the payloads that remain after all overwrites."""
    workspace = common.create_workspace(spark)
    _extract_recorded_runs(spark, data_dir, workspace)
    return list_archive(Archive(spark, workspace.archive))


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requested, fetched and skipped locations and hourly records per recorded run."""
    return (
        _fetch_recorded_runs(spark, data_dir)
        .groupBy("run_at")
        .agg(*fetching.request_counts())
    )


def failing_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the locations that failed in the latest recorded runs, each with its last error."""
    return fetching.find_failing_locations(_fetch_recorded_runs(spark, data_dir))


def transform_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean all archived payloads as one batch and read back the resulting CSV snapshot."""
    workspace = common.create_workspace(spark)
    files_df = with_archive_date(common.read_payload_files(spark, data_dir))
    payloads_df = files_df.select(
        lit(datetime.now(UTC)).alias("run_at"), *FILE_ORDER, "body"
    )
    with transformed(payloads_df, FILE_ORDER, workspace):
        return read_snapshots(spark, workspace.snapshots)


def _fetch_recorded_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    service = common.load_recorded_service(spark, data_dir)
    return fetch(common.locations(spark, data_dir), service, service.run_times())


def _extract_recorded_runs(
    spark: SparkSession, data_dir: str, workspace: Workspace
) -> DataFrame:
    service = common.load_recorded_service(spark, data_dir)
    return extract(
        common.locations(spark, data_dir), service, service.run_times(), workspace
    )[0]


def _apply_recorded_runs(
    spark: SparkSession, data_dir: str, workspace: Workspace, analyse: bool
) -> JobReport:
    service = common.load_recorded_service(spark, data_dir)
    return run_job(
        spark,
        workspace,
        analyse=analyse,
        locations=common.locations(spark, data_dir),
        service=service,
        run_times=service.run_times(),
    )
