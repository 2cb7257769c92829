"""Maintenance jobs for the history table and its daily summary table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, struct

from skyledger.functions.utc import day_start, utc_date
from skyledger.operators.analyses import daily_summary
from skyledger.operators.cleaning import is_implausible, keep_first
from skyledger.session import cached
from skyledger.settings import Bounds
from skyledger.sources.dated_table import DatePartitionedTable
from skyledger.sources.history import HistoryTable
from skyledger.sources.scratch import materialize

TARGET_FILE_BYTES = 128 * 2**20


def reflag(history: HistoryTable, bounds: Bounds = Bounds()) -> DataFrame:
    """Recompute all anomaly flags with the given bounds and return the rows whose flag changed.

    Only the affected date partitions are rewritten.
    """
    history.create()
    flag = is_implausible(bounds).cast("int")
    flag_cols = [col("anomaly_flag").alias("old_flag"), flag.alias("new_flag")]
    comparison_df = history.read().select(
        "id", "city", "timestamp", "temperature_c", *flag_cols
    )
    changes_df = materialize(comparison_df.filter("old_flag <> new_flag"))
    days = history.days_of(changes_df)
    history.rewrite(history.read(days).withColumn("anomaly_flag", flag), days)
    return changes_df


def compact(
    table: DatePartitionedTable, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact the small files written by loads and return ``date, files_before, files_after``.

    A partition is rewritten only if its two smallest files total less than half the target size.
    Compacted files can be smaller than expected, so partitions are rechecked after each pass.
    """
    table.create()

    def count_files(alias: str) -> DataFrame:
        return materialize(table.files().groupBy("date").agg(count("*").alias(alias)))

    before_df = count_files("files_before")
    while compaction_plan := _plan_compaction(table.files(), target_bytes):
        table.repack(compaction_plan)
    return before_df.join(count_files("files_after"), "date")


def _plan_compaction(files: DataFrame, target_bytes: int) -> dict[str, int]:
    """Return each fragmented partition's target file count, always below its current count."""
    smallest_by_date = keep_first(files, ["bytes"], ["date"], count=2).groupBy("date")
    fragmentation_df = smallest_by_date.agg(
        expr(f"count(*) = 2 AND 2 * sum(bytes) < {target_bytes} AS small")
    )
    target_count = expr(
        f"least(ceil(sum(bytes) / {target_bytes}), count(*) - 1) AS files"
    )
    plan_df = (
        files.groupBy("date")
        .agg(target_count)
        .join(fragmentation_df.filter("small"), "date", "left_semi")
    )
    return dict(plan_df.selectExpr("string(date)", "files").collect())


def partition_by_date(history: DataFrame, path: str) -> DataFrame:
    """Copy the history to a date-partitioned table, validate its row count and return a manifest.

    Rerunning after an interruption copies only the missing rows.
    """
    table = HistoryTable(history.sparkSession, path)
    expected_count = table.adopt(history)
    manifest_df = materialize(
        table.read()
        .groupBy(utc_date().alias("date"))
        .agg(
            count("*").alias("row_count"),
            count_distinct("city").alias("cities"),
            expr("count_if(anomaly_flag <> 0) AS flagged"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )
    actual_count = manifest_df.agg(F.sum("row_count")).first()[0] or 0
    if actual_count != expected_count:
        raise RuntimeError(
            f"{path} holds {actual_count} rows, but its source has {expected_count}"
        )
    return manifest_df


class DailySummaryTable(DatePartitionedTable):
    """Count, mean, minimum and maximum of valid temperatures per city and date."""

    def __init__(self, spark: SparkSession, path: str):
        schema = (
            "city string, date date, readings bigint, "
            "avg_temp_c double, min_temp_c double, max_temp_c double"
        )
        super().__init__(spark, path, schema, ["city", "date"], "date")

    def build(self, history: DataFrame) -> None:
        """Aggregate the full history and upsert the result into the summary table."""
        self.merge(daily_summary(history).select(self.schema.names))

    def update(self, history: HistoryTable, batch: DataFrame) -> DataFrame:
        """Incrementally refresh the summary after a batch load and return the changed rows.

        Aggregates for the batch's (city, date) keys are recomputed from the history and compared
        with the stored values. There are no running totals, so retrying a load or an update
        cannot double-count a reading.
        """
        metric_cols = ["readings", "avg_temp_c", "min_temp_c", "max_temp_c"]
        with cached(
            batch.select("city", utc_date().alias("date")).distinct()
        ) as batch_keys_df:
            days = self.days_of(batch_keys_df)
            day_starts_df = batch_keys_df.withColumn("timestamp", day_start("date"))
            existing_df = self.read(days).select(
                *self.key, struct(metric_cols).alias("stored")
            )
            changes_df = materialize(
                daily_summary(history.read_around(day_starts_df, days, ["city"]))
                .join(batch_keys_df, self.key, "left_semi")
                .join(existing_df, self.key, "left")
                .filter(~struct(metric_cols).eqNullSafe(col("stored")))
                .selectExpr(
                    *self.key,
                    "readings - coalesce(stored.readings, 0) AS added",
                    *metric_cols,
                    "if(stored IS NULL, 'inserted', 'updated') AS action",
                )
            )
        self.merge(changes_df.select(self.schema.names))
        return changes_df
