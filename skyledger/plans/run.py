"""End-to-end pipeline: fetch or replay, clean, load and analyse."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from skyledger.functions.utc import from_micros, to_micros
from skyledger.operators.analyses import Analysis
from skyledger.plans.analyse import Results, export_analyses
from skyledger.plans.extract import extract
from skyledger.plans.reports import (
    RunCounts,
    RunReport,
    combine_counts,
    collect_run_counts,
)
from skyledger.plans.transform import FILE_ORDER, CleanBatch, transformed
from skyledger.session import repartition_small_scan
from skyledger.settings import Settings, Workspace
from skyledger.sources.archive import Archive
from skyledger.sources.history import HistoryTable
from skyledger.sources.service import HttpService, Service
from skyledger.sources.tables import default_locations

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class JobReport:
    """Run reports and export results from one :func:`run_job` call."""

    runs: list[RunReport]
    exports: Results


class RunAborted(RuntimeError):
    """Raised when no run produces a clean row. The history and exports are left unchanged."""

    def __init__(self, runs: list[RunReport]):
        super().__init__(
            "; ".join(f"{run.run_at}: {run.status}" for run in runs) or "no runs"
        )
        self.runs = runs


def run_job(
    spark: SparkSession,
    workspace: Workspace,
    *,
    fetch: bool = True,
    analyse: bool = True,
    locations: DataFrame | None = None,
    service: Service = HttpService(),
    run_times: Sequence[datetime] | None = None,
    replay_day: date | None = None,
    analyses: Mapping[str, Analysis] | None = None,
    settings: Settings = Settings(),
) -> JobReport:
    """Run the pipeline to update a workspace's history table and exports.

    If ``fetch`` is true, call the service for every location and archive the responses.
    Otherwise, replay the archived payloads from ``replay_day`` (the run date by default).

    By default there is one run at the current time. Pass ``run_times`` to backfill several. They
    are processed as one batch, but cleaned and counted per run, and the earliest run takes
    precedence on duplicate keys, so the result matches running them sequentially. A run with no
    payloads or no clean rows is aborted and loads nothing. If every run is aborted,
    :class:`RunAborted` is raised.
    """
    requested_times = [datetime.now(UTC)] if run_times is None else run_times
    run_times = [
        from_micros(micros) for micros in sorted(set(map(to_micros, requested_times)))
    ]
    if not run_times:
        raise RunAborted([])
    latest_run_at = run_times[-1]
    if fetch:
        locations_df = default_locations(spark) if locations is None else locations
        responses_df, fetch_counts = extract(
            locations_df, service, run_times, workspace, settings
        )
        payloads_df = responses_df.filter("fetched")
        order_cols = ("location_id",)
    else:
        archived_df = Archive(spark, workspace.archive).payloads(
            replay_day or latest_run_at.date()
        )
        fetch_counts = {}
        payloads_df = archived_df.withColumn("run_at", lit(latest_run_at))
        order_cols = FILE_ORDER

    history = HistoryTable(spark, workspace.history)
    payloads_df = repartition_small_scan(
        payloads_df.select("run_at", *order_cols, "body"), *order_cols
    )
    with transformed(payloads_df, order_cols, workspace, settings) as batch:
        counts = combine_counts(fetch_counts, batch.counts, _load_runs(batch, history))
    runs = [RunReport(run_at, **counts.get(run_at, {})) for run_at in run_times]
    for run in runs:
        log.info(
            "Run %s ended as %s with %d new rows", run.run_at, run.status, run.inserted
        )
    if not any(run.kept for run in runs):
        raise RunAborted(runs)
    if not analyse:
        return JobReport(runs, Results(spark, workspace.exports))
    return JobReport(
        runs, export_analyses(history.read(), workspace.exports, settings, analyses)
    )


def _load_runs(batch: CleanBatch, history: HistoryTable) -> RunCounts:
    """Load all runs as one batch, attributing each insert to the earliest run with that key."""
    if not any(counts.get("kept") for counts in batch.counts.values()):
        return {}
    insert_counts = {}
    aggregates = [count("*").alias("inserted")]
    # Keys are unique within a run, so the join against existing keys can deduplicate across runs.
    history.load(
        batch.readings,
        inspect=lambda df: insert_counts.update(collect_run_counts(df, aggregates)),
        order=["run_at"],
    )
    return insert_counts
