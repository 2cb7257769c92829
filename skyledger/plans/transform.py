"""Transform step: clean payloads, quarantine bad records, write snapshots and collect metrics."""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame

from skyledger.operators.cleaning import clean, reading_counts, record_counts
from skyledger.operators.payloads import hourly_records, payload_counts, unpack_payloads
from skyledger.plans.reports import (
    RunCounts,
    RunReport,
    combine_counts,
    collect_run_counts,
)
from skyledger.schemas import READING_COLUMNS
from skyledger.session import cached, run_concurrently
from skyledger.settings import Settings, Workspace
from skyledger.sources.quarantine import write_quarantine
from skyledger.sources.snapshots import write_snapshots

log = logging.getLogger(__name__)

# Sort columns that define the arrival order of archived files.
FILE_ORDER = ("saved_at", "file_name")


class MalformedInput(ValueError):
    """Raised in strict mode when a malformed payload or timestamp is quarantined."""


@dataclass(frozen=True)
class CleanBatch:
    """Readings deduplicated by ``run_at``, city and timestamp, with per-run counts."""

    readings: DataFrame
    counts: RunCounts


def quarantine_payloads(
    parsed_df: DataFrame, root: str, strict: bool = False, label: str | None = None
) -> None:
    """Quarantine entire malformed payloads and individual records with unparseable timestamps."""
    invalid_df = parsed_df.filter("reason IS NOT NULL").drop(*READING_COLUMNS[1:])
    count = write_quarantine(invalid_df, root, "payloads", label).count
    if count and strict:
        raise MalformedInput(
            f"{count} malformed payloads or times were set aside under {root}"
        )


@contextmanager
def transformed(
    payloads: DataFrame,
    order_cols: Sequence[str],
    workspace: Workspace,
    settings: Settings = Settings(),
) -> Iterator[CleanBatch]:
    """Clean payloads (``run_at``, ``body`` and ``order_cols``) and yield the cached batch.

    The JSON is parsed once. On entry, malformed input is quarantined and each run's clean rows
    are written to a snapshot. The readings stay cached until the context exits.
    """
    with cached(unpack_payloads(payloads)) as parsed_df:
        quarantine_payloads(parsed_df, workspace.quarantine, settings.strict)
        records_df = hourly_records(parsed_df)
        cleaned_df = clean(
            records_df, [*order_cols, "pos"], settings.bounds, ["run_at"]
        )
        with cached(cleaned_df.select("run_at", *READING_COLUMNS)) as readings_df:
            _, *step_counts = run_concurrently(
                payloads.sparkSession,
                lambda: write_snapshots(readings_df, workspace.snapshots),
                lambda: collect_run_counts(parsed_df, payload_counts()),
                lambda: collect_run_counts(records_df, record_counts()),
                lambda: collect_run_counts(
                    readings_df, reading_counts(settings.bounds)
                ),
            )
            counts = combine_counts(*step_counts)
            for run_at, run_counts in counts.items():
                log.info(
                    "Cleaned %s", RunReport(run_at, **run_counts).cleaning_summary()
                )
            yield CleanBatch(readings_df, counts)
