"""Fetch payloads and write them to the archive."""

import logging
from collections.abc import Sequence
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from skyledger.functions.naming import archive_file_name
from skyledger.functions.parsing import parse_json_object, variant_string, with_parsed
from skyledger.functions.utc import to_micros
from skyledger.operators.fetching import (
    build_requests,
    request_counts,
    resolve_requests,
)
from skyledger.plans.reports import RunCounts, collect_run_counts
from skyledger.session import run_concurrently
from skyledger.settings import MAX_RUNS, Settings, Workspace
from skyledger.sources.archive import Archive
from skyledger.sources.quarantine import write_quarantine
from skyledger.sources.scratch import materialize
from skyledger.sources.service import Service

log = logging.getLogger(__name__)


def fetch(
    locations: DataFrame,
    service: Service,
    run_times: Sequence[datetime],
    settings: Settings = Settings(),
) -> DataFrame:
    """Request every location once per run and return each request's outcome.

    The result is lazy. Materialize it before reuse to avoid duplicate requests to a live service.
    """
    if len(run_times) > MAX_RUNS:
        raise ValueError(f"One job takes at most {MAX_RUNS} runs.")
    run_timestamps = pa.array(map(to_micros, run_times), pa.timestamp("us", "UTC"))
    runs = locations.sparkSession.createDataFrame(pa.table({"run_at": run_timestamps}))
    requests = build_requests(locations, settings.request).crossJoin(broadcast(runs))
    return resolve_requests(
        requests, service.answers(requests, settings.retry), settings.retry
    )


def extract(
    locations: DataFrame,
    service: Service,
    run_times: Sequence[datetime],
    workspace: Workspace,
    settings: Settings = Settings(),
) -> tuple[DataFrame, RunCounts]:
    """Fetch once, archive the payloads and quarantine each failed request with its last error.

    Payloads are archived by city slug and run date, in order of run and location.
    Returns the outcomes of :func:`fetch` and their counts per run.
    """
    spark = locations.sparkSession
    outcomes = materialize(fetch(locations, service, run_times, settings))
    files = outcomes.filter("fetched").withColumns(
        {"file_name": archive_file_name("city", "run_at"), "saved_at": col("run_at")}
    )
    failed_requests = outcomes.filter("NOT fetched").select(
        "run_at", "location_id", "city", "error"
    )
    run_counts, *_ = run_concurrently(
        spark,
        lambda: collect_run_counts(outcomes, request_counts()),
        lambda: Archive(spark, workspace.archive).store(files, "location_id"),
        lambda: write_quarantine(failed_requests, workspace.quarantine, "requests"),
    )
    for run_at, counts in run_counts.items():
        log.info(
            "Run %s fetched %d of %d", run_at, counts["fetched"], counts["requested"]
        )
    return outcomes, run_counts


def list_archive(archive: Archive) -> DataFrame:
    """List each archive entry with a summary of its current payload and its write count."""
    payload = parse_json_object(
        "body", "_city variant, hourly struct<time: array<string>>"
    )
    return with_parsed(archive.read(), payload=payload).select(
        "file_name",
        variant_string("payload._city").alias("city"),
        col("saved_at").alias("run_at"),
        expr("coalesce(array_size(payload.hourly.time), 0) AS hourly_records"),
        "writes",
    )
