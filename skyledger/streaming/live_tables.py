"""Tables maintained by streaming queries. Late data is always accepted.

Small aggregates use Spark's state store. Queries that must track every key ever seen use a
*ledger*: a date-partitioned table of the first record received for each key. Each micro-batch reads
only the affected dates from the ledger and recomputes their results, so replays are idempotent.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, pmod, when, window, xxhash64
from pyspark.sql.streaming import StreamingQuery

from skyledger.functions.exact import exact_sum, round_double, round_total
from skyledger.functions.utc import utc_date
from skyledger.operators.analyses import daily_summary, windiest_city_per_day
from skyledger.operators.cleaning import (
    is_implausible,
    keep_first,
    get_complete_records,
)
from skyledger.operators.fetching import REQUEST_KEY, fetch_health, classify_attempts
from skyledger.schemas import CURRENT_CONDITIONS_SCHEMA, READING_KEY, MEASURES
from skyledger.session import cached
from skyledger.settings import WIDE_RANGE_C, Bounds
from skyledger.sources.dated_table import DatePartitionedTable
from skyledger.sources.partitions import Partitions
from skyledger.sources.scratch import IntermediateTables
from skyledger.sources.tables import empty_table
from skyledger.streaming.runner import Schedule

_CITY_BUCKETS = 16


def summary_table(spark: SparkSession, path: str) -> DatePartitionedTable:
    """Return the sink table for :func:`follow_daily_summary`."""
    schema = (
        "city string, date date, readings bigint, avg_temp_c double, min_temp_c double, "
        "max_temp_c double, temp_range_c double, wide_range boolean"
    )
    return DatePartitionedTable(spark, path, schema, ["city", "date"], "date")


def follow_daily_summary(
    feed: DataFrame,
    table: DatePartitionedTable,
    schedule: Schedule,
    bounds: Bounds = Bounds(),
    threshold_c: float = WIDE_RANGE_C,
) -> StreamingQuery:
    """Deduplicate readings by first arrival, then aggregate the plausible ones by city and day."""
    flag = is_implausible(bounds).cast("int").alias("anomaly_flag")
    readings = get_complete_records(feed).select(
        *READING_KEY, "reading_id", "temperature_c", flag
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        ledger = _get_ledger_table(table, batch_df, READING_KEY, "timestamp")
        with cached(keep_first(batch_df, ["reading_id"])) as deduped_df:
            dates = ledger.insert_unseen(deduped_df)
            affected_keys = deduped_df.select(
                "city", utc_date().alias("date")
            ).distinct()
            summary = daily_summary(
                ledger.read_around(deduped_df, dates, ["city"]), threshold_c
            )
            table.merge(summary.join(affected_keys, table.key, "left_semi"))

    return schedule.start(readings, process_batch)


def leader_table(spark: SparkSession, path: str) -> DatePartitionedTable:
    """Return the sink table for :func:`follow_windiest_cities`."""
    schema = "city string, date date, max_wind_kmh double"
    return DatePartitionedTable(spark, path, schema, ["date", "city"], "date")


def follow_windiest_cities(
    feed: DataFrame, table: DatePartitionedTable, schedule: Schedule
) -> StreamingQuery:
    """Maintain the windiest cities for each date, removing any outranked by a late reading."""
    readings = get_complete_records(feed).select(
        *READING_KEY, "reading_id", "wind_speed_kmh"
    )
    process_batch = _make_ledger_batch_handler(
        READING_KEY, "reading_id", "timestamp", windiest_city_per_day, table
    )
    return schedule.start(readings, process_batch)


def health_table(spark: SparkSession, path: str) -> DatePartitionedTable:
    """Return the sink table for :func:`follow_fetch_health`."""
    schema = (
        "period_start timestamp, attempts bigint, succeeded bigint, timeouts bigint, "
        "throttled bigint, other_failures bigint, retries bigint, max_elapsed_ms int"
    )
    return DatePartitionedTable(spark, path, schema, ["period_start"], "period_start")


def follow_fetch_health(
    responses: DataFrame, table: DatePartitionedTable, schedule: Schedule
) -> StreamingQuery:
    """Deduplicate request attempts and count their outcomes per five-minute window."""
    key_cols = [*REQUEST_KEY, "attempt"]
    process_batch = _make_ledger_batch_handler(
        key_cols, "received_at", "received_at", fetch_health, table
    )
    return schedule.start(classify_attempts(responses), process_batch)


def alert_table(spark: SparkSession, path: str) -> DatePartitionedTable:
    """Return the append-only sink table for :func:`raise_anomaly_alerts`."""
    schema = (
        "city string, timestamp timestamp, temperature_c double, kind string, "
        "reading_id bigint, fetched_at timestamp"
    )
    return DatePartitionedTable(spark, path, schema, READING_KEY, "timestamp")


def raise_anomaly_alerts(
    feed: DataFrame,
    table: DatePartitionedTable,
    schedule: Schedule,
    bounds: Bounds = Bounds(),
) -> StreamingQuery:
    """Append an alert for the first implausible temperature received per city and timestamp."""
    kind = when(col("temperature_c") < bounds.low, "too_cold").otherwise("too_hot")
    anomalies = (
        get_complete_records(feed)
        .filter(is_implausible(bounds))
        .withColumn("kind", kind)
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        table.insert_unseen(keep_first(batch_df, ["reading_id"]))

    return schedule.start(anomalies.select(table.schema.names), process_batch)


def heavy_rain_table(spark: SparkSession, path: str) -> DatePartitionedTable:
    """Return the sink table for :func:`follow_heavy_rain`."""
    schema = (
        "city string, period_start timestamp, period_end timestamp, wet_hours bigint, "
        "total_mm double, peak_mm double"
    )
    return DatePartitionedTable(
        spark, path, schema, ["city", "period_start"], "period_start"
    )


def follow_heavy_rain(
    history: DataFrame,
    table: DatePartitionedTable,
    schedule: Schedule,
    min_total_mm: float = 20.0,
) -> StreamingQuery:
    """Upsert each city's heavy rain periods, using 24-hour windows that slide every 6 hours.

    Totals only increase, so rows never need to be deleted.
    """
    window_totals = (
        history.filter("precipitation_mm > 0")
        .groupBy("city", window("timestamp", "24 hours", "6 hours"))
        .agg(
            count("*").alias("wet_hours"),
            exact_sum("precipitation_mm").alias("total"),
            F.max("precipitation_mm").alias("peak"),
        )
        .select(
            "city",
            col("window.start").alias("period_start"),
            col("window.end").alias("period_end"),
            "wet_hours",
            round_total("total").alias("total_mm"),
            round_double("peak").alias("peak_mm"),
        )
    )
    heavy_rain_df = window_totals.filter(col("total_mm") >= min_total_mm)
    return schedule.start(
        heavy_rain_df, lambda batch_df, _: table.merge(batch_df), "update"
    )


def follow_current_conditions(
    feed: DataFrame, path: str, schedule: Schedule, bounds: Bounds = Bounds()
) -> StreamingQuery:
    """Upsert each city's latest plausible, non-forecast reading, regardless of arrival order.

    Each micro-batch overwrites only the affected buckets, after their new files are fully written.
    """
    # The bitwise complement breaks ties by the lowest reading_id.
    latest_expr = f"max(struct(timestamp, fetched_at, ~reading_id, {', '.join(MEASURES)})) AS newest"
    latest_readings = (
        get_complete_records(feed)
        .filter(~is_implausible(bounds) & expr("timestamp <= fetched_at"))
        .groupBy("city")
        .agg(expr(latest_expr))
        .select(
            "city",
            *(f"newest.{name}" for name in ["timestamp", *MEASURES, "fetched_at"]),
        )
    )
    partitions = _get_city_partitions(feed.sparkSession, path)
    bucket_col = (
        pmod(xxhash64("city"), lit(_CITY_BUCKETS)).cast("string").alias("bucket")
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        partitions.finish()
        with IntermediateTables() as intermediates:
            updates = intermediates.keep(batch_df)
            if affected_buckets := [
                row.bucket for row in updates.select(bucket_col).distinct().collect()
            ]:
                existing_df = _read_cities(
                    updates.sparkSession, partitions.paths(affected_buckets)
                )
                merged_df = existing_df.join(updates, "city", "left_anti").unionByName(
                    updates
                )
                bucketed_df = merged_df.select("*", bucket_col).hint(
                    "rebalance", "bucket"
                )
                partitions.publish(
                    bucketed_df.write.partitionBy("bucket").mode("append").parquet,
                    affected_buckets,
                )

    return schedule.start(latest_readings, process_batch, "update")


def read_current_conditions(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of :func:`follow_current_conditions`, empty before its first micro-batch."""
    return _read_cities(spark, _get_city_partitions(spark, path).paths())


def _get_city_partitions(spark: SparkSession, path: str) -> Partitions:
    return Partitions(spark, path, "bucket")


def _read_cities(spark: SparkSession, paths: list[str]) -> DataFrame:
    if not paths:
        return empty_table(spark, CURRENT_CONDITIONS_SCHEMA)
    return spark.read.schema(CURRENT_CONDITIONS_SCHEMA).parquet(*paths)


def _get_ledger_table(
    table: DatePartitionedTable,
    batch_df: DataFrame,
    key_cols: Sequence[str],
    time_col: str,
) -> DatePartitionedTable:
    return DatePartitionedTable(
        batch_df.sparkSession,
        f"{table.path}/_ledger/rows",
        batch_df.schema,
        key_cols,
        time_col,
    )


def _make_ledger_batch_handler(
    key_cols: Sequence[str],
    order_col: str,
    time_col: str,
    transform: Callable[[DataFrame], DataFrame],
    table: DatePartitionedTable,
) -> Callable[[DataFrame, int], None]:
    """Build a batch handler that deduplicates against the ledger and recomputes affected dates.

    Each date's result must depend only on that date's deduplicated records.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        ledger = _get_ledger_table(table, batch_df, key_cols, time_col)
        dates = ledger.insert_unseen(keep_first(batch_df, [order_col], key_cols))
        table.overwrite(transform(ledger.read(dates)))

    return process_batch
