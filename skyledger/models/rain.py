"""Predict the probability of precipitation in the next hour."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from skyledger.functions.utc import HOUR, HOUR_MICROS
from skyledger.models.training import PRIOR_WEIGHT, Backtest, backtest, holdout_start
from skyledger.operators.skew import split_into_time_blocks
from skyledger.schemas import READING_KEY

# A reading's state combines three bucketed features, most predictive first. Bucket 0 is unknown.
_RAIN_BUCKET_SQL = """CASE WHEN precipitation_mm > 1 THEN 3 WHEN precipitation_mm > 0 THEN 2
                WHEN precipitation_mm = 0 THEN 1 ELSE 0 END"""
_CONDITION_BUCKET_SQL = (
    "if(weather_code BETWEEN 0 AND 99, if(weather_code < 50, 1, 2), 0)"
)
_HUMIDITY_BUCKET_SQL = (
    "if(humidity_pct BETWEEN 0 AND 100, int(humidity_pct / 10) + 1, 0)"
)
_STATE_SHAPE = (4, 3, 12)


def rain_next_hour(history: DataFrame, test_days: int = 7) -> Backtest:
    """Predict rain probability from the previous hour's reading; the baseline is the base rate.

    That reading is bucketed into one of 144 states by precipitation, weather code and humidity. The
    model is the smoothed next-hour rain rate per state, so training is a single aggregation.
    """
    cutoff = holdout_start(history, "timestamp", test_days)
    train_df = _build_examples(history.filter(col("timestamp") < cutoff))
    wet_counts = np.zeros(_STATE_SHAPE)
    totals = np.zeros(_STATE_SHAPE)
    for state, *counts in (
        train_df.groupBy("state").agg(count_if("wet"), count("*")).collect()
    ):
        wet_counts.flat[state], totals.flat[state] = counts
    base_rate = float(wet_counts.sum() / max(totals.sum(), 1))
    rates_sql = ", ".join(
        f"{float(rate)!r}D"
        for rate in _smooth_rain_rates(wet_counts, totals, base_rate).flat
    )

    holdout_df = _build_examples(
        history.filter(col("timestamp") >= cutoff - expr("INTERVAL 1 HOUR"))
    )
    predictions = holdout_df.selectExpr(
        *READING_KEY, "wet", f"array({rates_sql})[state] AS probability"
    )
    return backtest(predictions, "mse", "int(wet)", "probability", f"{base_rate!r}D")


def _build_examples(history: DataFrame) -> DataFrame:
    """Pair each reading's ``wet`` label with the city's ``state`` exactly one hour earlier."""
    state_sql = f"(({_RAIN_BUCKET_SQL}) * {_STATE_SHAPE[1]} + {_CONDITION_BUCKET_SQL}) * {_STATE_SHAPE[2]} + {_HUMIDITY_BUCKET_SQL}"
    readings = history.selectExpr(
        *READING_KEY, "precipitation_mm > 0 AS wet", f"{state_sql} AS own_state"
    )
    block_window = Window.partitionBy("city", "block").orderBy("micros")
    previous_hour_window = block_window.rangeBetween(-HOUR_MICROS, -HOUR_MICROS)
    return (
        split_into_time_blocks(readings, look_back=HOUR)
        .withColumn("state", F.max("own_state").over(previous_hour_window))
        .filter("own AND wet IS NOT NULL AND state IS NOT NULL")
    )


def _smooth_rain_rates(
    wet_counts: np.ndarray, totals: np.ndarray, base_rate: float
) -> np.ndarray:
    """Smooth rain rates hierarchically, shrinking sparse states towards their parent's rate."""
    rates = base_rate
    for sum_axes in [(1, 2), (2,), ()]:
        wet_hours, hours = (
            counts.sum(sum_axes, keepdims=True) for counts in (wet_counts, totals)
        )
        rates = (wet_hours + PRIOR_WEIGHT * rates) / (hours + PRIOR_WEIGHT)
    return rates
