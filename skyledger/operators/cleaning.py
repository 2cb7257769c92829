"""Clean raw records: cast, drop incomplete rows, deduplicate and flag anomalies, in that order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, desc, expr, first, lag, when

from skyledger.functions.parsing import (
    parse_code,
    parse_timestamp,
    parse_number,
    with_parsed,
)
from skyledger.functions.utc import HOUR, period_start
from skyledger.operators.skew import (
    MAX_ROWS_PER_KEY,
    find_skewed_keys,
    estimate_partition_count,
)
from skyledger.schemas import READING_KEY, READING_COLUMNS
from skyledger.settings import Bounds
from skyledger.sources.scratch import materialize

# The first rejection reason that applies to a typed record, or null if the record is complete.
REJECTION_REASON_SQL = """
    CASE WHEN temperature_c IS NULL THEN 'no_temperature'
         WHEN wind_speed_kmh IS NULL THEN 'no_wind'
         WHEN city IS NULL THEN 'no_city'
         WHEN timestamp IS NULL THEN 'bad_time'
    END"""
_HAS_MEASURES = "temperature_c IS NOT NULL AND wind_speed_kmh IS NOT NULL"
_HAS_KEY = "city IS NOT NULL AND timestamp IS NOT NULL"


def cast_records(records: DataFrame) -> DataFrame:
    """Add typed columns parsed from the API's string fields. Unparseable values become null."""
    parsed = with_parsed(
        records,
        timestamp=parse_timestamp("time"),
        temperature_c=parse_number("temperature_2m"),
        wind_speed_kmh=parse_number("wind_speed_10m"),
    )
    return parsed.withColumns(
        {
            "humidity_pct": parse_number("relative_humidity_2m"),
            "precipitation_mm": parse_number("precipitation"),
            "weather_code": parse_code("weathercode"),
        }
    )


def drop_incomplete(typed_records: DataFrame) -> DataFrame:
    """Drop records with a null city, timestamp, temperature or wind speed."""
    return typed_records.filter(f"{_HAS_MEASURES} AND {_HAS_KEY}")


def get_complete_records(feed: DataFrame) -> DataFrame:
    """Cast the feed and drop incomplete records, without deduplicating."""
    return drop_incomplete(cast_records(feed))


def keep_first(
    df: DataFrame,
    order_by: Sequence[str | Column],
    keys: Sequence[str] = tuple(READING_KEY),
    count: int = 1,
) -> DataFrame:
    """Keep the first ``count`` rows per key, ordered by ``order_by``.

    Spark applies the limit both before and after the shuffle, so each task shuffles at most
    ``count`` rows per key, even for skewed keys.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_place", row_number).filter(f"_place <= {count}").drop("_place")
    )


def is_implausible(bounds: Bounds = Bounds()) -> Column:
    """Return a boolean column that is true when the temperature is out of bounds."""
    return ~col("temperature_c").between(bounds.low, bounds.high)


def clean(
    typed_records: DataFrame,
    order_by: Sequence[str | Column],
    bounds: Bounds = Bounds(),
    batch_keys: Sequence[str] = (),
) -> DataFrame:
    """Drop incomplete records, deduplicate by city and timestamp, and flag anomalies.

    The first complete record by ``order_by`` is kept, even if its temperature is out of bounds.
    The ``batch_keys`` columns identify batches, each of which is cleaned independently.
    """
    deduplicated = keep_first(
        drop_incomplete(typed_records), order_by, [*batch_keys, *READING_KEY]
    )
    return deduplicated.withColumn("anomaly_flag", is_implausible(bounds))


def clean_feed(feed: DataFrame, bounds: Bounds = Bounds()) -> DataFrame:
    """Clean the feed as a single batch, keeping the first record received for each key."""
    return clean(cast_records(feed), ["reading_id"], bounds).select(READING_COLUMNS)


def get_latest_readings(feed: DataFrame, bounds: Bounds = Bounds()) -> DataFrame:
    """Clean the feed as a single batch, keeping each key's latest fetch and its ``fetched_at``."""
    latest = clean(cast_records(feed), [desc("fetched_at"), "reading_id"], bounds)
    return latest.select(*READING_COLUMNS, "fetched_at")


def get_rejected_records(
    feed: DataFrame, max_rows_per_key: int = MAX_ROWS_PER_KEY
) -> DataFrame:
    """Return the records that :func:`clean_feed` drops, with their raw values and a ``reason``.

    For duplicates, ``kept_reading_id`` identifies the retained record. Rows that share a
    ``reading_id`` are copies of the same record and count once.

    Records are shuffled once, by city, so that rows from the same fetch stay colocated and
    compress well. A city with more than ``max_rows_per_key`` records is salted by timestamp. A
    timestamp that also exceeds the limit is salted by ``reading_id``, and its retained record is
    precomputed.
    """
    city_counts = materialize(feed.groupBy("city").count())
    skewed_cities = find_skewed_keys(
        city_counts, ["city"], max_rows_per_key
    ).selectExpr("city", "true AS _crowded")
    retained_ids = (
        get_complete_records(feed.join(skewed_cities, "city", "left_semi"))
        .groupBy(READING_KEY)
        .agg(F.min("reading_id").alias("_winner"), F.count("*").alias("count"))
    )
    salt_sql = """
        CASE WHEN city IS NOT NULL AND _crowded IS NULL THEN 0
             WHEN timestamp IS NOT NULL AND _winner IS NULL THEN unix_seconds(timestamp)
             ELSE reading_id
        END"""
    window = Window.partitionBy("city", "_share", "timestamp").orderBy(
        "reading_id", "fetch_id"
    )
    first_id = first("reading_id").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    dedup_cols = {
        "kept_reading_id": when(col("_fault").isNull(), coalesce("_winner", first_id)),
        "_previous": lag("reading_id").over(window),
    }
    return (
        cast_records(feed)
        .withColumn("_fault", expr(REJECTION_REASON_SQL))
        .withColumn("timestamp", expr("if(_fault IS NULL, timestamp, NULL)"))
        .join(skewed_cities, "city", "left")
        .join(
            find_skewed_keys(retained_ids, READING_KEY, max_rows_per_key).drop("count"),
            READING_KEY,
            "left",
        )
        .withColumn("_share", expr(salt_sql))
        .repartition(estimate_partition_count(feed), "city", "_share")
        .withColumns(dedup_cols)
        .filter("NOT reading_id <=> kept_reading_id AND NOT reading_id <=> _previous")
        .selectExpr(
            *feed.columns, "coalesce(_fault, 'duplicate') AS reason", "kept_reading_id"
        )
    )


def record_counts() -> list[Column]:
    """Return aggregates that count all typed records and those dropped as incomplete."""
    return [
        expr("count(*) AS raw_rows"),
        expr(f"count_if(NOT ({_HAS_MEASURES})) AS missing_measure"),
        expr(f"count_if({_HAS_MEASURES} AND NOT ({_HAS_KEY})) AS missing_key"),
    ]


def reading_counts(bounds: Bounds = Bounds()) -> list[Column]:
    """Return aggregates that count cleaned readings, flagged readings and distinct cities."""
    return [
        F.count("temperature_c").alias("kept"),
        count_if(is_implausible(bounds)).alias("flagged"),
        expr("count(DISTINCT if(temperature_c IS NULL, NULL, city)) AS cities"),
    ]


def cleaning_report(
    feed: DataFrame, batch_hours: int = 6, bounds: Bounds = Bounds()
) -> DataFrame:
    """Reconcile the feed's row counts, cleaning each ``fetched_at`` interval as a separate batch.

    ``raw_rows = missing_measure + missing_key + duplicates + kept``. The feed is scanned once:
    each key is aggregated to its record counts and the temperature of its retained record, if any.
    """
    retained_temp = (
        f"min_by(temperature_c, if({_HAS_MEASURES} AND {_HAS_KEY}, reading_id, NULL))"
    )
    count_cols = ("raw_rows", "missing_measure", "missing_key")
    duplicates_sql = "raw_rows - missing_measure - missing_key - kept AS duplicates"
    return (
        cast_records(feed)
        .groupBy(
            period_start("fetched_at", batch_hours * HOUR).alias("batch_start"),
            *READING_KEY,
        )
        .agg(*record_counts(), expr(f"{retained_temp} AS temperature_c"))
        .groupBy("batch_start")
        .agg(*(F.sum(name).alias(name) for name in count_cols), *reading_counts(bounds))
        .selectExpr(
            "batch_start", *count_cols, duplicates_sql, "kept", "flagged", "cities"
        )
    )
