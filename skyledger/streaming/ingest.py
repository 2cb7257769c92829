"""Recurring ingestion job that loads new data and refreshes the exports.

Readings are deduplicated against the history table. A watermark would drop late readings and miss
duplicates from earlier loads, whereas insert-if-absent accepts readings of any age and makes batch
replays idempotent.
"""

import zlib
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from skyledger.operators.analyses import Analysis
from skyledger.operators.cleaning import clean, clean_feed
from skyledger.operators.payloads import unpack_payloads
from skyledger.plans.analyse import export_analyses
from skyledger.plans.transform import FILE_ORDER, quarantine_payloads
from skyledger.schemas import READING_COLUMNS
from skyledger.session import cached
from skyledger.settings import Settings, Workspace
from skyledger.sources.archive import with_archive_date
from skyledger.sources.history import HistoryTable
from skyledger.streaming.runner import Schedule


def ingest_payload_files(
    files: DataFrame,
    workspace: Workspace,
    schedule: Schedule,
    analyses: Mapping[str, Analysis] | None = None,
    settings: Settings = Settings(),
) -> StreamingQuery:
    """Clean and load a stream of ``file_name, saved_at, body``, then export any ``analyses``."""
    stream_id = f"{zlib.crc32(schedule.checkpoint.encode()):08x}"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(unpack_payloads(with_archive_date(batch_df))) as unpacked_df:
            label = f"stream_{stream_id}_{batch_id}"
            quarantine_payloads(
                unpacked_df, workspace.quarantine, settings.strict, label
            )
            readings = clean(unpacked_df, [*FILE_ORDER, "pos"], settings.bounds)
            _load_and_export(
                readings.select(READING_COLUMNS), workspace, analyses, settings
            )

    return schedule.start(files, process_batch)


def ingest_feed(
    feed: DataFrame,
    workspace: Workspace,
    schedule: Schedule,
    analyses: Mapping[str, Analysis] | None = None,
    settings: Settings = Settings(),
) -> StreamingQuery:
    """Clean and load a stream of flat records, then export any ``analyses``."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        _load_and_export(
            clean_feed(batch_df, settings.bounds), workspace, analyses, settings
        )

    return schedule.start(feed, process_batch)


def _load_and_export(
    readings: DataFrame,
    workspace: Workspace,
    analyses: Mapping[str, Analysis] | None,
    settings: Settings,
) -> None:
    history = HistoryTable(readings.sparkSession, workspace.history)
    history.load(readings)
    # Export even if no rows were inserted: a previous attempt may have stopped after the load.
    if analyses:
        export_analyses(history.read(), workspace.exports, settings, analyses)
