"""Track revisions across overlapping fetches and reconcile them with the stored history."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    when,
)

from skyledger.functions.utc import HOUR, HOUR_MICROS, period_index, utc_date
from skyledger.operators.cleaning import (
    is_implausible,
    keep_first,
    get_latest_readings,
    get_complete_records,
)
from skyledger.operators.skew import MAX_ROWS_PER_KEY, salted_join
from skyledger.schemas import READING_KEY
from skyledger.settings import Bounds
from skyledger.sources.scratch import materialize

_VALUE_COLUMNS = ["temperature_c", "wind_speed_kmh"]
_VERSION_COLUMNS = [
    *READING_KEY,
    "version",
    *_VALUE_COLUMNS,
    "valid_from",
    "valid_to",
    "fetches",
]
_SAMPLED_PER_HOT_KEY = 100
_MAX_HOT_KEYS = 10_000


def reconcile(feed: DataFrame, history: DataFrame) -> DataFrame:
    """Compare the latest fetched readings with the stored ones, per city and date.

    A forecast is stale if it was loaded before its timestamp and has since been revised.
    """
    fetched = get_latest_readings(feed).select(*READING_KEY, *_VALUE_COLUMNS)
    stored = history.selectExpr(
        *READING_KEY,
        "temperature_c AS stored_c",
        "wind_speed_kmh AS stored_kmh",
        "loaded_at",
    )
    values_match = "(temperature_c = stored_c AND wind_speed_kmh = stored_kmh)"
    return (
        fetched.join(stored, READING_KEY, "left")
        .groupBy("city", utc_date().alias("date"))
        .agg(
            expr("count(*) AS feed_hours"),
            expr("count_if(loaded_at IS NULL) AS not_stored"),
            expr(f"count_if({values_match}) AS same"),
            expr(f"count_if(NOT {values_match}) AS different"),
            expr(
                f"count_if(NOT {values_match} AND timestamp > loaded_at) AS stale_forecasts"
            ),
        )
    )


def build_reading_versions(
    feed: DataFrame, group_limit: int = MAX_ROWS_PER_KEY
) -> DataFrame:
    """Build SCD Type 2 versions of each reading, with validity intervals in fetch time.

    Rows are shuffled once, on city and timestamp. Only hot keys, with roughly ``group_limit`` rows
    or more, are versioned per hour of fetch time and then merged, which gives the same result.
    """
    records = get_complete_records(feed)
    hot_keys = _find_hot_keys(feed, group_limit)
    if hot_keys.isEmpty():
        return _build_block_versions(records).select(_VERSION_COLUMNS)
    regular_records, hot_records = (
        records.join(broadcast(hot_keys), READING_KEY, how) for how in ("anti", "semi")
    )
    # Deduplicate first so that duplicates within a single fetch cannot overload one task.
    hot_records = keep_first(hot_records, ["reading_id"], [*READING_KEY, "fetched_at"])
    block_versions = _build_block_versions(
        hot_records.withColumn("block", period_index("fetched_at", HOUR)), "block"
    )
    merged_versions = _merge_block_versions(block_versions).select(_VERSION_COLUMNS)
    return (
        _build_block_versions(regular_records)
        .select(_VERSION_COLUMNS)
        .union(merged_versions)
    )


def _find_hot_keys(feed: DataFrame, limit: int) -> DataFrame:
    """Sample the feed for keys with over ``limit / 2`` rows, keeping the top ``_MAX_HOT_KEYS``."""
    fraction = min(1.0, _SAMPLED_PER_HOT_KEY / max(limit, 1))
    sample_counts = (
        get_complete_records(feed.sample(fraction, seed=0)).groupBy(READING_KEY).count()
    )
    hot_keys = sample_counts.filter(col("count") > limit * fraction / 2).orderBy(
        desc("count")
    )
    return materialize(hot_keys.limit(_MAX_HOT_KEYS).select(READING_KEY))


def _is_revised(ordered_window: WindowSpec) -> Column:
    same_temperature, same_wind = (
        col(c).eqNullSafe(lag(c).over(ordered_window)) for c in _VALUE_COLUMNS
    )
    return ~(same_temperature & same_wind)


def _build_block_versions(records: DataFrame, *block_cols: str) -> DataFrame:
    """Build versions independently within each block of fetches."""
    key_window = Window.partitionBy(*READING_KEY, *block_cols)
    prev_fetched_at = lag("fetched_at").over(
        key_window.orderBy("fetched_at", "reading_id")
    )
    fetches = (
        records.withColumn("repeat", col("fetched_at").eqNullSafe(prev_fetched_at))
        .filter("NOT repeat")
        .select(
            *READING_KEY,
            *block_cols,
            *_VALUE_COLUMNS,
            col("fetched_at").alias("valid_from"),
        )
    )
    ordered_window = key_window.orderBy("valid_from")
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    version_starts = fetches.withColumns(
        {
            "revised": _is_revised(ordered_window),
            "place": row_number().over(ordered_window),
            "end": count("*").over(unbounded_window) + 1,
        }
    ).filter("revised")
    return version_starts.withColumns(
        {
            "version": row_number().over(ordered_window),
            "valid_to": lead("valid_from").over(ordered_window),
            "fetches": coalesce(lead("place").over(ordered_window), "end")
            - col("place"),
        }
    )


def _merge_block_versions(block_versions: DataFrame) -> DataFrame:
    """Merge versions that span block boundaries and renumber them consecutively.

    Only each block's first and last versions enter the cross-block partition, with a null ``lane``.
    """
    lane_window = Window.partitionBy(*READING_KEY, "lane").orderBy("valid_from")
    version_window = Window.partitionBy(*READING_KEY, "lane", "number")
    block_window = Window.partitionBy(*READING_KEY, "block")
    return (
        block_versions.withColumn(
            "lane", expr("if(version = 1 OR valid_to IS NULL, NULL, block)")
        )
        .withColumns(
            {
                "opens": (col("version") > 1) | _is_revised(lane_window),
                "valid_to": coalesce("valid_to", lead("valid_from").over(lane_window)),
            }
        )
        .withColumn(
            "number", expr("sum(greatest(version - 1, int(opens)))").over(lane_window)
        )
        .withColumns(
            {
                "fetches": F.sum("fetches").over(version_window),
                "valid_to": max_by("valid_to", "valid_from").over(version_window),
            }
        )
        .withColumn("first_number", min_by("number", "version").over(block_window))
        .filter("opens")
        .withColumn("version", expr("int(first_number + version - 1)"))
    )


def join_forecasts_to_actuals(
    feed: DataFrame, bounds: Bounds = Bounds(), known_before: Column | None = None
) -> DataFrame:
    """Join each forecast to ``settled_c``, the latest value fetched at or after its timestamp.

    ``known_c`` is the latest actual fetched before ``known_before``, or null if no cutoff is given.
    """
    # Bitwise NOT sorts the lowest id last and, unlike negation, cannot overflow.
    recency_key = expr("struct(fetched_at, ~reading_id, temperature_c)")
    value_at_cutoff = F.max(
        when(col("fetched_at") < known_before, recency_key)
    ).temperature_c
    # One pass yields a row per forecast, plus one null-id row for each key's observations.
    aggregated = materialize(
        get_complete_records(feed)
        .filter(~is_implausible(bounds))
        .groupBy(
            *READING_KEY,
            expr("if(timestamp > fetched_at, reading_id, NULL) AS forecast_id"),
        )
        .agg(F.max(recency_key).alias("latest"), value_at_cutoff.alias("known_c"))
        .select(
            *READING_KEY,
            "forecast_id",
            "latest.fetched_at",
            "latest.temperature_c",
            "known_c",
        )
    )
    actuals = aggregated.filter("forecast_id IS NULL").selectExpr(
        *READING_KEY, "temperature_c AS settled_c", "known_c"
    )
    lead_hours_sql = f"ceil((unix_micros(timestamp) - unix_micros(fetched_at)) / {HOUR_MICROS}) AS lead_hours"
    forecasts = aggregated.filter("forecast_id IS NOT NULL").selectExpr(
        "forecast_id AS reading_id",
        *READING_KEY,
        "fetched_at",
        "temperature_c AS forecast_c",
        lead_hours_sql,
    )
    return salted_join(forecasts, actuals, READING_KEY, "reading_id")


def forecast_error_by_lead(feed: DataFrame, bounds: Bounds = Bounds()) -> DataFrame:
    """Compute forecast bias, MAE and RMSE per hour of lead time."""
    errors = join_forecasts_to_actuals(feed, bounds).selectExpr(
        "lead_hours", "forecast_c - settled_c AS e"
    )
    return errors.groupBy("lead_hours").agg(
        expr("count(*) AS forecasts"),
        expr("avg(e) AS bias_c"),
        expr("avg(abs(e)) AS mae_c"),
        expr("sqrt(avg(e * e)) AS rmse_c"),
    )
