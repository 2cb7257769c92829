"""Validation and cleaning queries for the inputs: locations, payload files and the raw feed."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import cleaning, locations, payloads, revisions
from skyledger.plans.recovery import validate_files
from skyledger.queries import common
from skyledger.schemas import READING_KEY, MEASURES
from skyledger.sources.archive import with_archive_date
from skyledger.sources.quarantine import write_quarantine


def validate_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag locations for missing names, invalid coordinates, duplicates and slug collisions."""
    return locations.validate_locations(common.locations(spark, data_dir))


def validate_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status of every archive file and quarantine the malformed ones."""
    return validate_files(
        common.read_payload_files(spark, data_dir), common.create_workspace(spark)
    )


def flatten_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the hourly arrays of valid payloads into typed rows, without cleaning them."""
    parsed_df = payloads.unpack_payloads(
        with_archive_date(common.read_payload_files(spark, data_dir))
    )
    return payloads.hourly_records(parsed_df).select(
        "file_name", "pos", *READING_KEY, *MEASURES
    )


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the hourly arrays and units per archive date to detect API schema drift."""
    return payloads.schema_drift(
        with_archive_date(common.read_payload_files(spark, data_dir))
    )


def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first complete feed record per city and timestamp, typed and anomaly-flagged."""
    return cleaning.clean_feed(common.read_feed(spark, data_dir))


def rejected_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the feed records rejected by cleaning and read back their rejection reasons."""
    rejected_df = cleaning.get_rejected_records(common.read_feed(spark, data_dir))
    write_result = write_quarantine(
        rejected_df, common.create_workspace(spark).quarantine, "records"
    )
    quarantined_df = spark.read.schema(rejected_df.schema).parquet(write_result.path)
    return quarantined_df.select(
        "reading_id", "city", "time", "reason", "kept_reading_id"
    )


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the dropped, duplicate, kept and flagged rows in each six-hour batch of the feed."""
    return cleaning.cleaning_report(common.read_feed(spark, data_dir))


def reconcile_feed_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report feed readings that are missing or mismatched in the history, per city and date."""
    return revisions.reconcile(
        common.read_feed(spark, data_dir), common.history(spark, data_dir)
    )


def reading_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change history of each reading across overlapping fetches."""
    return revisions.build_reading_versions(common.read_feed(spark, data_dir))


def forecast_error_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute temperature forecast error against later fetches, by lead time in hours."""
    return revisions.forecast_error_by_lead(common.read_feed(spark, data_dir))
