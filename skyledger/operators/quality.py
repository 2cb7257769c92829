"""Data quality checks for the history table."""

from math import inf

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, expr, stddev_samp, when

from skyledger.functions.utc import month_label, utc_month
from skyledger.operators.skew import salted_join
from skyledger.schemas import READING_KEY
from skyledger.settings import Bounds
from skyledger.sources.scratch import materialize

VALID_RANGES = {
    "temperature_c": Bounds(),
    "humidity_pct": Bounds(0.0, 100.0),
    "wind_speed_kmh": Bounds(0.0, inf),
    "precipitation_mm": Bounds(0.0, inf),
    "weather_code": Bounds(0.0, 99.0),
}


def profile_history(history: DataFrame) -> DataFrame:
    """Compute min, max and row, null, distinct and out-of-range counts per month and measure."""
    measures = [col(measure).cast("double") for measure in VALID_RANGES]
    frequencies = (
        history.select(utc_month().alias("first_day"), *measures)
        .unpivot("first_day", list(VALID_RANGES), "measure", "value")
        .groupBy("first_day", "measure", "value")
        .agg(count("*").alias("n"))
    )
    is_out_of_range = coalesce(
        *(
            when(
                col("measure") == measure,
                ~col("value").between(bounds.low, bounds.high),
            )
            for measure, bounds in VALID_RANGES.items()
        )
    )
    return frequencies.groupBy(month_label("first_day").alias("month"), "measure").agg(
        F.sum("n").alias("row_count"),
        expr("sum(if(value IS NULL, n, 0)) AS null_count"),
        count("value").alias("distinct_values"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.sum(when(is_out_of_range, col("n")).otherwise(0)).alias("out_of_range"),
    )


def find_wind_anomalies(history: DataFrame, min_z_score: float = 4.0) -> DataFrame:
    """Return readings whose wind speed z-score, computed per city, exceeds ``min_z_score``."""
    city_stats = materialize(
        history.groupBy("city")
        .agg(
            count("*").alias("count"),
            avg("wind_speed_kmh").alias("mean_kmh"),
            stddev_samp("wind_speed_kmh").alias("stddev_kmh"),
            expr("min(wind_speed_kmh) < max(wind_speed_kmh) AS varies"),
        )
        .filter("varies")
    )
    # Most readings are below every city's threshold, so filter them out before the join.
    threshold = col("mean_kmh") + min_z_score * col("stddev_kmh")
    min_threshold = city_stats.agg(F.min(threshold)).first()[0]
    candidates = history.select(*READING_KEY, "wind_speed_kmh").filter(
        col("wind_speed_kmh") >= min_threshold
    )
    z_score = expr("try_divide(wind_speed_kmh - mean_kmh, stddev_kmh) AS z_score")
    return (
        salted_join(candidates, city_stats, ["city"], "timestamp", sizes=city_stats)
        .select(*candidates.columns, "mean_kmh", "stddev_kmh", z_score)
        .filter(col("z_score") > min_z_score)
    )
