"""Next-day mean temperature forecasts and bias correction for the weather service's forecasts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, unix_date

from skyledger.functions.utc import day_start, utc_date
from skyledger.models.training import (
    PRIOR_WEIGHT,
    Backtest,
    backtest,
    clip_symmetric,
    fit_linear,
    holdout_start,
)
from skyledger.operators.analyses import filter_valid_readings
from skyledger.operators.revisions import join_forecasts_to_actuals
from skyledger.operators.skew import salted_join
from skyledger.schemas import READING_KEY
from skyledger.settings import Bounds
from skyledger.sources.scratch import materialize

# Trailing averages that exclude the current date: (source column, window length in days).
_LOOKBACK_WINDOWS = {
    "previous_c": ("actual_c", 1),
    "two_days": ("actual_c", 2),
    "week": ("actual_c", 7),
    "month": ("actual_c", 28),
    "last_closing": ("closing", 1),
    "usual_closing": ("closing", 14),
}
_FEATURES = {
    "to_two_days": "two_days - previous_c",
    "to_week": "week - previous_c",
    "to_month": "month - previous_c",
    "odd_closing": "last_closing - usual_closing",
}
_MAX_DAILY_CHANGE_C = 8
_MAX_FORECAST_ERROR_C = 4
_MAX_LEAD_HOURS = 48


def next_day_temperature(history: DataFrame, test_days: int = 7) -> Backtest:
    """Forecast each city's daily mean from prior days; the baseline is the previous day's mean.

    A single linear model for all cities predicts the day-over-day change. Its features compare the
    previous day with the 2-, 7- and 28-day averages and measure how anomalous its last reading was.
    """
    is_holdout = day_start("date") >= holdout_start(history, "timestamp", test_days)
    examples = materialize(_build_daily_examples(history))
    change = clip_symmetric("actual_c - previous_c", _MAX_DAILY_CHANGE_C)
    model = fit_linear(
        examples.filter(~is_holdout).withColumn("change", change), _FEATURES, "change"
    )
    predicted = col("previous_c") + model.prediction()
    predictions = (
        examples.filter(is_holdout)
        .withColumn("predicted_c", predicted)
        .drop(*_FEATURES)
    )
    return backtest(predictions, "rmse", "actual_c", "predicted_c", "previous_c")


def _build_daily_examples(history: DataFrame) -> DataFrame:
    """Build one example per city and date with prior-day data, using only lagged features."""
    city_window = Window.partitionBy("city").orderBy(unix_date("date"))
    trailing_averages = {
        name: avg(column).over(city_window.rangeBetween(-days, -1))
        for name, (column, days) in _LOOKBACK_WINDOWS.items()
    }
    features = (
        clip_symmetric(expr, _MAX_DAILY_CHANGE_C).alias(name)
        for name, expr in _FEATURES.items()
    )
    return (
        filter_valid_readings(history)
        .groupBy("city", utc_date().alias("date"))
        .agg(
            F.expr("avg(temperature_c) AS actual_c"),
            F.expr("max_by(temperature_c, timestamp) - avg(temperature_c) AS closing"),
        )
        .withColumns(trailing_averages)
        .filter("previous_c IS NOT NULL")
        .select("city", "date", "actual_c", "previous_c", *features)
    )


def correct_forecasts(
    feed: DataFrame, test_days: int = 4, bounds: Bounds = Bounds()
) -> Backtest:
    """Bias-correct the weather service's forecasts; the baseline is the uncorrected forecast.

    The bias is modelled as a linear function of lead time plus a per-city offset. Both are fitted
    only on revisions that arrived before the holdout period.
    """
    cutoff = holdout_start(feed, "fetched_at", test_days)
    forecasts = materialize(
        join_forecasts_to_actuals(feed, bounds, known_before=cutoff)
    )
    forecasts = forecasts.withColumn(
        "lead", clip_symmetric("lead_hours", _MAX_LEAD_HOURS)
    )
    train_df = forecasts.filter("known_c IS NOT NULL").withColumn(
        "error", clip_symmetric("forecast_c - known_c", _MAX_FORECAST_ERROR_C)
    )
    lead_bias = fit_linear(train_df, ["lead"], "error").prediction()
    offset = F.sum(col("error") - lead_bias) / (count("*") + PRIOR_WEIGHT)
    city_offsets = train_df.groupBy("city").agg(offset.alias("offset"))

    holdout_df = forecasts.filter(col("fetched_at") >= cutoff)
    corrected = col("forecast_c") - lead_bias - coalesce("offset", lit(0.0))
    predictions = salted_join(
        holdout_df, city_offsets, ["city"], "reading_id", "left"
    ).select(
        "reading_id",
        *READING_KEY,
        "forecast_c",
        "settled_c",
        corrected.alias("corrected_c")
    )
    return backtest(predictions, "mae", "settled_c", "corrected_c", "forecast_c")
