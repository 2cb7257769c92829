"""Helpers for reading landing folders, starting streaming queries and running backfills."""

import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from skyledger.settings import REFRESH_INTERVAL
from skyledger.sources.files import Folder, ManagedFolder
from skyledger.sources.tables import BYTES_PER_BATCH, create_file_stream_reader

_ROWS_PER_FILE = 1_000_000


@dataclass(frozen=True)
class Schedule:
    """Checkpoint location and trigger interval for a streaming query.

    A query processes available data as soon as it starts. With ``every=None`` it then stops.
    When restarted from the same checkpoint, it replays any unfinished micro-batch and resumes.
    """

    checkpoint: str
    every: str | None = REFRESH_INTERVAL

    def start(
        self,
        stream: DataFrame,
        handler: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Start a query passing each micro-batch and ID to ``handler``, which must be idempotent."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = stream.writeStream.outputMode(mode).option(
            "checkpointLocation", self.checkpoint
        )
        return writer.foreachBatch(handler).trigger(**trigger).start()


def read_landing(
    spark: SparkSession,
    landing_dir: str,
    schema: str | StructType,
    file_format: str = "parquet",
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Stream files from a landing folder. Each file must be moved in under a unique name."""
    return (
        create_file_stream_reader(spark, bytes_per_batch)
        .format(file_format)
        .schema(schema)
        .load(landing_dir)
    )


def backfill(
    df: DataFrame,
    order_cols: Sequence[str],
    landing_dir: str,
    start_query: Callable[[DataFrame], StreamingQuery],
    bytes_per_batch: int = BYTES_PER_BATCH,
    rows_per_file: int = _ROWS_PER_FILE,
) -> None:
    """Replay historical rows through a streaming query, ordered by ``order_cols``.

    The rows are sorted and staged once. Because the file source orders only by modification time,
    files are moved to the landing folder in batches, each fully processed before the next.
    ``start_query`` must start a query that terminates after processing all available data.
    """
    spark = df.sparkSession
    staging = ManagedFolder(spark, landing_dir, "_backlog")
    target = Folder(spark, landing_dir)
    try:
        writer = df.orderBy(*order_cols).write.option(
            "maxRecordsPerFile", rows_per_file
        )
        writer.parquet(staging.path, mode="append")
        stream = read_landing(
            spark, landing_dir, df.schema, bytes_per_batch=bytes_per_batch
        )
        for names in _batch_files_by_size(staging.sizes("part-*"), bytes_per_batch):
            for name in names:
                staging.move(name, target)
            start_query(stream).awaitTermination()
    finally:
        staging.remove()


def _batch_files_by_size(
    file_sizes: Mapping[str, int], max_bytes: int
) -> Iterator[list[str]]:
    """Yield ordered batches of ``part-<task>-<job>-c<number>`` files, up to ``max_bytes`` each.

    A file larger than the limit gets its own batch.
    """

    def sort_key(name: str) -> tuple[int, ...]:
        return tuple(map(int, re.match(r"part-(\d+)-.*-c(\d+)\.", name).groups()))

    batch, batch_bytes = [], 0
    for name in sorted(file_sizes, key=sort_key):
        if batch and batch_bytes + file_sizes[name] > max_bytes:
            yield batch
            batch, batch_bytes = [], 0
        batch.append(name)
        batch_bytes += file_sizes[name]
    yield batch
