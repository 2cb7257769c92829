"""A file-based table partitioned by UTC date. Batches read and write only affected partitions."""

import json
import secrets
from collections.abc import Iterable, Mapping, Sequence
from itertools import accumulate

import numpy as np
from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    from_json,
    lit,
    pmod,
    regexp_extract,
)
from pyspark.sql.types import DateType, StructType

from skyledger.functions.utc import DAY, utc_date
from skyledger.session import cached
from skyledger.sources.files import Folder
from skyledger.sources.partitions import Partitions
from skyledger.sources.tables import empty_table

# A batch's row count per UTC day, keyed by ISO date.
RowCountsByDate = Mapping[str, int]

PARTITION_COLUMN = "utc_date"

_BROADCAST_ROWS = 100_000


class DatePartitionedTable:
    """A table that is unique on ``key`` and partitioned by the UTC date of ``date_column``.

    Concurrent writers are not supported. Any interrupted write is safe to retry.
    """

    file_format = "parquet"
    file_options: Mapping[str, str] = {}

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        key: Sequence[str],
        date_column: str,
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.key = list(key)
        is_date = self.schema[date_column].dataType == DateType()
        self.date = col(date_column) if is_date else utc_date(date_column)
        self._day_number = (
            f"unix_date({date_column})"
            if is_date
            else f"floor(unix_seconds({date_column}) / {DAY})"
        )
        self._folder = Folder(spark, path)
        self._partitions = Partitions(spark, path, PARTITION_COLUMN)
        if self._folder.has_match("utc_month=*"):
            raise ValueError(
                f"{path} is laid out by month. Copy its rows into a new table."
            )

    def create(self) -> None:
        """Create the table if needed, validate its schema and complete any interrupted rewrite."""
        expected_schema = self.schema.simpleString()
        stored_schema = self._folder.read_note("_schema")
        if not stored_schema:
            self._folder.write_note("_schema", expected_schema)
        elif stored_schema != expected_schema:
            raise ValueError(
                f"{self.path} holds {stored_schema}, not {expected_schema}"
            )
        self._partitions.finish()

    def days_of(self, df: DataFrame) -> RowCountsByDate:
        """Count rows per day. The result has one row per date, so it is safe to collect."""
        counts_df = df.groupBy(self.date.alias("day")).count()
        return dict(counts_df.selectExpr("string(day)", "count").collect())

    def read(self, days: Iterable[str] | None = None) -> DataFrame:
        """Read the whole table or only the given days, without listing other partitions' files."""
        paths = self._partitions.paths(days)
        return (
            self._reader().load(paths)
            if paths
            else empty_table(self.spark, self.schema)
        )

    def files(self) -> DataFrame:
        """List the partition ``date`` and size in ``bytes`` of each data file without opening it."""
        paths = self._partitions.paths()
        if not paths:
            return empty_table(self.spark, "date date, bytes bigint")
        date = regexp_extract("path", f"{PARTITION_COLUMN}=([^/]+)/[^/]+$", 1).cast(
            "date"
        )
        files_df = self.spark.read.format("binaryFile").load(paths)
        return files_df.select(date.alias("date"), col("length").alias("bytes"))

    def read_around(
        self, df: DataFrame, days: RowCountsByDate, join_keys: Sequence[str]
    ) -> DataFrame:
        """Return a superset of the existing rows that match ``df`` on date and ``join_keys``.

        A few late-arriving rows can touch most partitions. For the days with the fewest batch rows,
        up to a total row limit, a broadcast semi join filters existing rows during the scan. This
        keeps the shuffle proportional to the batch size rather than the table size.
        """
        broadcast_days = _select_days_to_broadcast(days)
        keys_df = df.filter(self.on_days(broadcast_days)).select(*join_keys)
        matched_df = self.read(broadcast_days).join(
            broadcast(keys_df), list(join_keys), "left_semi"
        )
        return self.read(days.keys() - broadcast_days).unionByName(matched_df)

    def on_days(self, days: Iterable[str]) -> Column:
        """Return a predicate that matches rows on the given days."""
        # Unlike ``datetime``, NumPy supports years 0 and 10000, which a UTC offset can produce.
        epoch_days = ", ".join(
            map(str, np.array(list(days), "datetime64[D]").astype(int))
        )
        return expr(f"{self._day_number} IN ({epoch_days})" if epoch_days else "false")

    def unseen(
        self, df: DataFrame, days: RowCountsByDate, key: Sequence[str] | None = None
    ) -> DataFrame:
        """Return the rows of ``df`` whose key is not already in the table."""
        key = list(key or self.key)
        if not self._partitions.paths(days):
            return df
        existing_keys_df = self.read_around(df, days, key).select(key)
        return df.join(existing_keys_df.hint("merge"), key, "left_anti")

    def insert_unseen(self, df: DataFrame) -> RowCountsByDate:
        """Append rows with new keys and return per-day row counts for the entire input."""
        self.create()
        with cached(df):
            if days := self.days_of(df):
                self._append(self._arrange(self.unseen(df, days)))
        return days

    def merge(self, df: DataFrame) -> None:
        """Upsert rows by key, leaving all other rows unchanged."""
        self.create()
        with cached(df):
            days = self.days_of(df)
            unchanged_df = self.read(days).join(
                df.select(self.key), self.key, "left_anti"
            )
            self.rewrite(unchanged_df.unionByName(df.select(self.schema.names)), days)

    def rewrite(self, df: DataFrame, days: RowCountsByDate) -> None:
        """Replace the given partitions with ``df``, which may read from them or leave some empty."""
        if days:
            self._rewrite(self._arrange(df), days)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, with no backup for failure recovery.

        Intended for results that a retried batch recomputes from full partitions of another table.
        """
        self.create()
        self._writer(self._arrange(df), "overwrite").save(self.path)

    def repack(self, file_counts: Mapping[str, int]) -> None:
        """Compact each day into the given number of evenly sized files, validating row counts."""
        self.create()
        df = self.read(file_counts)
        expected_counts = self.days_of(df)
        offsets = accumulate(file_counts.values(), initial=0)
        task_ranges = {
            day: [offset, count]
            for (day, count), offset in zip(file_counts.items(), offsets)
        }
        task_range = from_json(lit(json.dumps(task_ranges)), "map<string, array<int>>")[
            self.date.cast("string")
        ]
        # Each task writes one file per day it receives, so days can share a small number of tasks.
        num_tasks = max(
            self.spark.sparkContext.defaultParallelism, *file_counts.values()
        )
        task_id = (task_range[0] + pmod(F.hash(*self.key), task_range[1])) % num_tasks
        partitioned_df = df.withColumn(PARTITION_COLUMN, self.date).repartitionById(
            num_tasks, task_id
        )

        def write_and_validate(path: str) -> None:
            self._writer(
                partitioned_df.sortWithinPartitions(PARTITION_COLUMN, *self.key),
                "append",
            ).save(path)
            if self.days_of(self._reader().load(path)) != expected_counts:
                raise RuntimeError(
                    f"The new files of {self.path} do not hold all of its rows."
                )

        self._partitions.publish(write_and_validate, file_counts)

    def _arrange(self, df: DataFrame) -> DataFrame:
        """Rebalance by date and sort within partitions. AQE splits skewed dates across tasks."""
        partitioned_df = df.withColumn(PARTITION_COLUMN, self.date).hint(
            "rebalance", PARTITION_COLUMN
        )
        return partitioned_df.sortWithinPartitions(PARTITION_COLUMN, *self.key)

    def _append(self, partitioned_df: DataFrame) -> None:
        self._writer(partitioned_df, "append").save(self.path)

    def _rewrite(self, partitioned_df: DataFrame, days: Iterable[str]) -> None:
        """Replace the partitions for the given days. Rows for other days are appended."""
        self._partitions.publish(self._writer(partitioned_df, "append").save, days)

    def _reader(self) -> DataFrameReader:
        reader = self.spark.read.format(self.file_format)
        return reader.options(**self.file_options).schema(self.schema)

    def _writer(self, partitioned_df: DataFrame, mode: str) -> DataFrameWriter:
        return (
            partitioned_df.select(*self.schema.names, PARTITION_COLUMN)
            .write.format(self.file_format)
            .options(partitionOverwriteMode="dynamic", **self.file_options)
            # Use a random attempt id to avoid committing leftover task output from a killed job.
            .option("mapreduce.job.application.attempt.id", secrets.randbelow(2**31))
            .partitionBy(PARTITION_COLUMN)
            .mode(mode)
        )


def _select_days_to_broadcast(days: RowCountsByDate) -> set[str]:
    """Return the days with the fewest rows, up to a total of ``_BROADCAST_ROWS`` rows."""
    sorted_days = sorted(days, key=days.get)
    running_totals = accumulate(days[day] for day in sorted_days)
    return {
        day
        for day, total in zip(sorted_days, running_totals)
        if total <= _BROADCAST_ROWS
    }
