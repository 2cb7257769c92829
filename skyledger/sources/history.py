"""The history table of all loaded readings, with one row per city and timestamp."""

import logging
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from skyledger.operators.cleaning import keep_first
from skyledger.schemas import HISTORY_SCHEMA, READING_KEY, MEASURES
from skyledger.session import cached
from skyledger.sources.dated_table import DatePartitionedTable, RowCountsByDate

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadResult:
    """Summary of a single load. Inserted rows have ids greater than ``previous_id``."""

    loaded_at: datetime
    previous_id: int
    days: RowCountsByDate
    inserted: int = 0
    replaced: int = 0

    def is_inserted(self) -> Column:
        """Return a predicate for the rows this load inserted. Valid only until the next load."""
        return col("id") > self.previous_id

    def action(self) -> Column:
        """Return a column labelling each row as 'inserted', 'replaced' or 'kept' by this load."""
        was_written = col("loaded_at") == self.loaded_at
        return (
            when(self.is_inserted(), "inserted")
            .when(was_written, "replaced")
            .otherwise("kept")
        )


class HistoryTable(DatePartitionedTable):
    """Table of cleaned readings, each with a unique ``id`` and a load timestamp."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, HISTORY_SCHEMA, READING_KEY, "timestamp")

    def adopt(self, source_df: DataFrame) -> int:
        """Import rows unchanged from another history table, skipping those already imported.

        Returns the number of rows in the source.
        """
        self.create()
        daily_stats = source_df.groupBy(self.date.alias("day")).agg(
            F.count("*"), F.max("id")
        )
        daily_stats = daily_stats.withColumn("day", col("day").cast("string")).collect()
        days = {day: count for day, count, _ in daily_stats}
        last_id = max([self.last_id(), *(max_id for *_, max_id in daily_stats)])
        self._folder.write_note("_last_id", str(last_id))
        if days:
            self._append(self._arrange(self.unseen(source_df, days, ["id"])))
        return sum(days.values())

    def load(
        self,
        batch_df: DataFrame,
        loaded_at: datetime | None = None,
        inspect: Callable[[DataFrame], None] | None = None,
        order: Sequence[str] = (),
    ) -> LoadResult:
        """Insert the readings in a cleaned batch that are not yet in the table, regardless of age.

        Existing rows are never updated, so overlapping batches are safe and a rerun completes an
        interrupted load. Rows with a null key are dropped. The rest are deduplicated by key,
        keeping the first by ``order``, or an arbitrary row if no order is given. If ``inspect`` is
        provided, the rows to insert are cached and passed to it before the write.
        """
        self.create()
        loaded_at = loaded_at or datetime.now(UTC)
        with cached(batch_df):
            valid_df = batch_df.dropna(subset=READING_KEY)
            days = self.days_of(valid_df)
            new_df = self.unseen(valid_df, days)
            deduped_df = (
                keep_first(new_df, order)
                if order
                else new_df.dropDuplicates(READING_KEY)
            )
            with cached(deduped_df) if inspect else nullcontext():
                if inspect:
                    inspect(deduped_df)
                output_df = deduped_df.withColumns(_build_storage_columns(loaded_at))
                return self._store(output_df, days, loaded_at, self._append)

    def upsert(
        self, batch_df: DataFrame, loaded_at: datetime | None = None
    ) -> LoadResult:
        """Insert new readings and replace those loaded before the incoming row's ``fetched_at``.

        A replaced row keeps its id and takes every measure from the batch, including nulls. Only
        partitions with replaced rows are rewritten; the others keep their existing files.
        """
        self.create()
        loaded_at = loaded_at or datetime.now(UTC)
        values = struct(*MEASURES, "anomaly_flag", "loaded_at")
        with cached(batch_df):
            days = self.days_of(batch_df)
            existing_df = self.read(days).select(
                *READING_KEY, "id", values.alias("stored")
            )
            incoming_df = batch_df.withColumns(
                _build_storage_columns(loaded_at)
            ).select(*READING_KEY, "fetched_at", values.alias("offered"))
            merged_df = (
                existing_df.join(incoming_df, READING_KEY, "full")
                .withColumn("replaced", expr("fetched_at > stored.loaded_at"))
                .withColumn(
                    "winner", expr("if(id IS NULL OR replaced, offered, stored)")
                )
                .select("id", *READING_KEY, "winner.*", "replaced")
            )
            with cached(merged_df):
                updated_days = self.days_of(merged_df.filter("replaced"))
                output_df = merged_df.filter(
                    col("id").isNull() | self.on_days(updated_days)
                )
                return self._store(
                    output_df,
                    days,
                    loaded_at,
                    partial(self._rewrite, days=updated_days),
                )

    def last_id(self) -> int:
        """Return the highest assigned id from the metadata file, falling back to a table scan."""
        if stored_id := self._folder.read_note("_last_id"):
            return int(stored_id)
        return (
            (self.read().agg(F.max("id")).first()[0] or 0)
            if self._partitions.paths()
            else 0
        )

    def _store(
        self,
        df: DataFrame,
        days: RowCountsByDate,
        loaded_at: datetime,
        write: Callable[[DataFrame], None],
    ) -> LoadResult:
        """Assign missing ids and collect load metrics while writing the rows.

        Both happen in the write tasks, after the last shuffle, so task retries cannot produce
        duplicate ids or double-count rows.
        """
        previous_id = self.last_id()
        if not days:
            return LoadResult(loaded_at, previous_id, days)
        observation = Observation()
        new_id = monotonically_increasing_id() + (previous_id + 1)
        with_ids_df = self._arrange(df).withColumn("id", coalesce("id", new_id))
        observed_df = with_ids_df.observe(
            observation,
            greatest(F.max("id"), lit(previous_id)).alias("last_id"),
            count_if(col("id") > previous_id).alias("inserted"),
            count_if("replaced").alias("replaced"),
        )
        self._folder.write_note("_last_id", "")
        write(observed_df)
        metrics = observation.get
        self._folder.write_note("_last_id", str(metrics["last_id"]))
        log.info(
            "Inserted %d readings and replaced %d",
            metrics["inserted"],
            metrics["replaced"],
        )
        return LoadResult(
            loaded_at, previous_id, days, metrics["inserted"], metrics["replaced"]
        )


def _build_storage_columns(loaded_at: datetime) -> dict[str, Column]:
    """Return the columns needed to store a cleaned reading. ``id`` is null until write time."""
    return {
        "id": lit(None).cast("bigint"),
        "anomaly_flag": col("anomaly_flag").cast("int"),
        "loaded_at": lit(loaded_at),
        "replaced": lit(False),
    }
