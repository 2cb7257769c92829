"""Run and export reports, and helpers for collecting job metrics."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import unix_micros
from pyspark.sql.types import StructType

from skyledger.functions.utc import from_micros
from skyledger.sources.tables import empty_table

RunCounts = dict[datetime, dict[str, int]]

RUN_REPORT_SCHEMA = (
    "run_at timestamp, status string, requested bigint, fetched bigint, malformed_payloads bigint, "
    "raw_rows bigint, missing_measure bigint, missing_key bigint, duplicates bigint, kept bigint, "
    "flagged bigint, cities bigint, inserted bigint"
)
EXPORT_REPORT_SCHEMA = "analysis string, format string, status string, row_count bigint"


@dataclass(frozen=True)
class RunReport:
    """Metrics for one run, from requests to inserted rows. Replays make no requests."""

    run_at: datetime
    requested: int = 0
    fetched: int = 0
    skipped: int = 0
    hourly_records: int = 0
    payloads: int = 0
    malformed_payloads: int = 0
    raw_rows: int = 0
    missing_measure: int = 0
    missing_key: int = 0
    kept: int = 0
    flagged: int = 0
    cities: int = 0
    inserted: int = 0

    @property
    def duplicates(self) -> int:
        return self.raw_rows - self.missing_measure - self.missing_key - self.kept

    @property
    def status(self) -> str:
        """Return 'loaded' or the abort reason: 'no_payloads' or 'no_clean_rows'."""
        if self.kept:
            return "loaded"
        return "no_clean_rows" if self.payloads else "no_payloads"

    def cleaning_summary(self) -> str:
        return (
            f"run {self.run_at}: {self.missing_measure + self.missing_key} rows dropped, "
            f"{self.duplicates} duplicates, {self.kept} kept for {self.cities} cities, "
            f"{self.flagged} flagged"
        )


@dataclass(frozen=True)
class ExportReport:
    """Result of exporting one analysis in one format."""

    analysis: str
    format: str
    row_count: int | None = None
    error: str | None = None

    @property
    def status(self) -> str:
        return "ok" if self.error is None else "failed"


def reports_to_dataframe(
    spark: SparkSession, reports: Collection[RunReport | ExportReport], columns: str
) -> DataFrame:
    """Convert reports to a DataFrame using ``RUN_REPORT_SCHEMA`` or ``EXPORT_REPORT_SCHEMA``."""
    if not reports:
        return empty_table(spark, columns)
    schema = StructType.fromDDL(columns)
    values = {
        name: [getattr(report, name) for report in reports] for name in schema.names
    }
    return spark.createDataFrame(pa.table(values), schema)


def collect_run_counts(df: DataFrame, aggregates: list[Column]) -> RunCounts:
    """Aggregate by ``run_at`` and collect the result, one row per run, to the driver."""
    counts_df = df.groupBy(unix_micros("run_at")).agg(*aggregates)
    names = counts_df.columns[1:]
    return {
        from_micros(micros): dict(zip(names, values))
        for micros, *values in counts_df.collect()
    }


def combine_counts(*step_counts: RunCounts) -> RunCounts:
    """Merge the per-run counts from several pipeline steps, oldest run first."""
    return {
        run_at: {
            name: n
            for counts in step_counts
            for name, n in counts.get(run_at, {}).items()
        }
        for run_at in sorted(set().union(*step_counts))
    }
