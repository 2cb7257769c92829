"""The six standard analyses of the weather history, plus user-defined SQL analyses."""

import uuid
from collections.abc import Callable, Mapping
from functools import partial, reduce
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    desc,
    expr,
    inline,
    lag,
    min_by,
    struct,
)

from skyledger.functions.exact import (
    add_totals,
    exact_sum,
    round_double,
    rounded_difference,
    rounded_mean,
    rounded_mean_change,
)
from skyledger.functions.utc import DAY, MICROS, month_label, period_index, utc_date
from skyledger.operators.skew import (
    MAX_ROWS_PER_KEY,
    apply_by_city_size,
    rank_descending,
    estimate_partition_count,
)
from skyledger.settings import WIDE_RANGE_C

Analysis = Callable[[DataFrame], DataFrame]

# Short enough that one million millidegrees times the period in microseconds fits in 64 bits.
_PERIOD = 30 * DAY


def filter_valid_readings(history: DataFrame) -> DataFrame:
    """Return the readings that were not flagged as anomalous when they were stored."""
    return history.filter("anomaly_flag = 0")


def daily_temperatures(history: DataFrame) -> DataFrame:
    """Aggregate valid readings by city and date.

    Returns the count (``readings``), exact sum (``total``), minimum (``low``) and maximum
    (``high``). Most reports build on this result. It has one row per city and calendar day
    regardless of the number of readings, so windows partitioned by city stay small.
    """
    return (
        filter_valid_readings(history)
        .groupBy("city", utc_date().alias("date"))
        .agg(
            count("*").alias("readings"),
            exact_sum("temperature_c").alias("total"),
            F.min("temperature_c").alias("low"),
            F.max("temperature_c").alias("high"),
        )
    )


def temperature_rollup_aggregates() -> list[Column]:
    """Return aggregate expressions that roll up :func:`daily_temperatures` to longer periods."""
    return [
        F.sum("readings").alias("readings"),
        add_totals("total").alias("total"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
    ]


def monthly_temperatures(history: DataFrame) -> DataFrame:
    """Roll up :func:`daily_temperatures` by city and ``month`` (``yyyy-MM``)."""
    daily = daily_temperatures(history)
    return daily.groupBy("city", month_label("date").alias("month")).agg(
        *temperature_rollup_aggregates()
    )


def temperature_statistics() -> list[Column]:
    """Return rounded mean, minimum and maximum columns for :func:`daily_temperatures` rows."""
    return [
        rounded_mean("total", "readings").alias("avg_temp_c"),
        round_double("low").alias("min_temp_c"),
        round_double("high").alias("max_temp_c"),
    ]


def daily_summary(history: DataFrame, threshold_c: float = WIDE_RANGE_C) -> DataFrame:
    """Compute the reading count and temperature mean, min, max and range per city and date.

    Ranges above ``threshold_c`` are flagged in ``wide_range``. The result is unordered.
    """
    temp_range = rounded_difference("high", "low").alias("temp_range_c")
    return (
        daily_temperatures(history)
        .select("city", "date", "readings", *temperature_statistics(), temp_range)
        .withColumn("wide_range", col("temp_range_c") > threshold_c)
    )


def avg_daily_temp(history: DataFrame) -> DataFrame:
    """Compute the mean, minimum and maximum temperature per city and date."""
    daily = daily_temperatures(history)
    return daily.select("city", "date", *temperature_statistics()).orderBy(
        "city", "date"
    )


def hottest_coldest_hours(history: DataFrame) -> DataFrame:
    """Return each city's hottest and coldest readings, breaking ties by earliest timestamp.

    A reading that is both appears once, labelled as the hottest.
    """
    extremes = (
        _extremes_by_period(filter_valid_readings(history))
        .groupBy("city")
        .agg(
            expr(
                "min(struct(-temperature_c AS order, timestamp, temperature_c)) AS hottest"
            ),
            expr(
                "min(struct(temperature_c AS order, timestamp, temperature_c)) AS coldest"
            ),
        )
    )
    return (
        extremes.selectExpr(
            "*", "stack(2, 'hottest', hottest, 'coldest', coldest) AS (label, it)"
        )
        .filter("label = 'hottest' OR coldest.temperature_c < hottest.temperature_c")
        .select("city", "it.timestamp", "it.temperature_c", "label")
        .orderBy("city", "label")
    )


def _extremes_by_period(readings: DataFrame) -> DataFrame:
    """Return candidates for each city's earliest hottest and coldest readings per 30-day period.

    Spark sorts all rows in a task to compute the minimum of a struct, but not of a number. To
    avoid that sort, the temperature in whole millidegrees and the time offset within the period
    are packed into one numeric key. Temperatures that cannot be packed are grouped by value, so
    each distinct value remains a candidate.
    """
    millidegrees = "rint(temperature_c * 1000)"
    is_packable = (
        f"(abs(temperature_c) < 1000 AND {millidegrees} / 1000 = temperature_c)"
    )
    temp_key = f"if({is_packable}, bigint({millidegrees}), 0) * {_PERIOD * MICROS}"
    time_key = f"coalesce(pmod(unix_micros(timestamp), {_PERIOD * MICROS}), 0)"

    def first_by(sort_key: str) -> Column:
        columns = "timestamp", "temperature_c"
        return struct(*(min_by(name, expr(sort_key)).alias(name) for name in columns))

    group_keys = expr(is_packable), expr(f"if({is_packable}, NULL, temperature_c)")
    extremes = array(
        first_by(f"{time_key} - {temp_key}"), first_by(f"{time_key} + {temp_key}")
    )
    grouped = readings.groupBy("city", period_index("timestamp", _PERIOD), *group_keys)
    return grouped.agg(extremes.alias("extremes")).select("city", inline("extremes"))


def windiest_city_per_day(history: DataFrame) -> DataFrame:
    """Return the city with the highest rounded wind speed on each date, including ties.

    Flagged readings are included because the anomaly flag only applies to temperature.
    """
    daily = history.groupBy("city", utc_date().alias("date")).agg(
        round_double(F.max("wind_speed_kmh")).alias("max_wind_kmh")
    )
    # One row per calendar date regardless of the number of cities, so it is safe to broadcast.
    peaks = daily.groupBy(col("date").alias("day")).agg(
        F.max("max_wind_kmh").alias("peak")
    )
    join_condition = expr("date <=> day AND max_wind_kmh <=> peak")
    return daily.join(broadcast(peaks), join_condition, "left_semi").orderBy(
        "date", "city"
    )


def monthly_temp_trend(history: DataFrame) -> DataFrame:
    """Compute each city's monthly mean and its change from the previous month with data."""
    prev = lag(struct("total", "readings")).over(
        Window.partitionBy("city").orderBy("month")
    )
    change = rounded_mean_change(
        "total", "readings", "earlier.total", "earlier.readings"
    )
    return (
        monthly_temperatures(history)
        .repartitionByRange("city")
        .withColumn("earlier", prev)
        .select(
            "city",
            "month",
            rounded_mean("total", "readings").alias("avg_temp_c"),
            change.alias("mom_change_c"),
        )
        .orderBy("city", "month")
    )


def hourly_temp_rank(
    history: DataFrame, group_limit: int = MAX_ROWS_PER_KEY
) -> DataFrame:
    """Rank valid readings within each city by descending temperature. Ties share a rank."""
    readings = filter_valid_readings(history).select(
        "city", "timestamp", "temperature_c"
    )
    rank_col = "temp_rank_in_city"
    num_partitions = estimate_partition_count(readings)

    def rank_with_window(df: DataFrame) -> DataFrame:
        hottest_first = desc("temperature_c")
        rank = F.rank().over(Window.partitionBy("city").orderBy(hottest_first))
        # Range-partition by city so the window and the output order share one shuffle and sort.
        return (
            df.repartitionByRange(num_partitions, "city")
            .sortWithinPartitions("city", hottest_first, "timestamp")
            .withColumn(rank_col, rank.cast("bigint"))
        )

    def rank_from_counts(df: DataFrame) -> DataFrame:
        return rank_descending(
            df, "temperature_c", rank_col, "timestamp", within=["city"]
        )

    def sort_rows(df: DataFrame) -> DataFrame:
        sort_cols = "city", rank_col, "timestamp"
        return df.repartitionByRange(num_partitions, *sort_cols).sortWithinPartitions(
            *sort_cols
        )

    ranked = apply_by_city_size(
        readings, rank_with_window, rank_from_counts, group_limit, sort_rows
    )
    return ranked.select(*readings.columns, rank_col)


def high_variance_days(
    history: DataFrame, threshold_c: float = WIDE_RANGE_C
) -> DataFrame:
    """Return the city-days whose rounded temperature range exceeds the threshold, widest first."""
    return (
        daily_summary(history, threshold_c)
        .filter("wide_range")
        .select("city", "date", "temp_range_c", "max_temp_c", "min_temp_c")
        .orderBy(desc("temp_range_c"), "city", "date")
    )


def standard_analyses(threshold_c: float = WIDE_RANGE_C) -> dict[str, Analysis]:
    """Return the analyses that every run exports, keyed by name."""
    return {
        "avg_daily_temp": avg_daily_temp,
        "hottest_coldest_hours": hottest_coldest_hours,
        "windiest_city_per_day": windiest_city_per_day,
        "monthly_temp_trend": monthly_temp_trend,
        "hourly_temp_rank": hourly_temp_rank,
        "high_variance_days": partial(high_variance_days, threshold_c=threshold_c),
    }


def sql_analysis(sql: str, *parameter_sets: Mapping[str, Any]) -> Analysis:
    """Build an analysis from a Spark SQL query over ``weather`` (the history plus a UTC ``date``).

    Parameters are bound to ``:name`` markers, never interpolated into the SQL. With multiple
    parameter sets, the query runs once per set and the results are unioned.
    """

    def run_analysis(history: DataFrame) -> DataFrame:
        spark = history.sparkSession
        view_name = f"weather_{uuid.uuid4().hex}"
        query = f"WITH weather AS (TABLE {view_name}) (\n{sql.strip().rstrip(';')}\n)"
        history.withColumn("date", utc_date()).createTempView(view_name)
        try:
            results = [
                spark.sql(query, args=dict(params)) for params in parameter_sets or [{}]
            ]
            return reduce(DataFrame.unionByName, results)
        finally:
            spark.catalog.dropTempView(view_name)

    return run_analysis
