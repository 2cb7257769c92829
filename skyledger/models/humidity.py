"""Impute humidity from the other measurements."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, expr, greatest, least, lit

from skyledger.functions.utc import utc_date
from skyledger.models.training import (
    Backtest,
    backtest,
    clip_symmetric,
    fit_linear,
    holdout_start,
)
from skyledger.operators.analyses import filter_valid_readings
from skyledger.operators.skew import salted_join
from skyledger.schemas import READING_KEY
from skyledger.sources.scratch import IntermediateTables

_VALID_HUMIDITY_SQL = "if(humidity_pct BETWEEN 0 AND 100, humidity_pct, NULL)"

# Binary indicator features. The ranges follow the WMO weather codes.
_CONDITIONS = {
    "clear": "weather_code = 0",
    "mainly_clear": "weather_code = 1",
    "partly_cloudy": "weather_code = 2",
    "overcast": "weather_code = 3",
    "haze_or_fog": "weather_code BETWEEN 4 AND 49",
    "drizzle": "weather_code BETWEEN 50 AND 59",
    "rain": "weather_code BETWEEN 60 AND 69",
    "snow": "weather_code BETWEEN 70 AND 79",
    "showers_or_thunder": "weather_code BETWEEN 80 AND 99",
    "wet": "precipitation_mm > 0",
    "wet_without_code": "precipitation_mm > 0 AND weather_code IS NULL",
}
_FEATURES = [*_CONDITIONS, "warmth"]


def impute_humidity(history: DataFrame, test_days: int = 7) -> Backtest:
    """Estimate humidity where it is missing or out of range, and for the entire holdout period.

    A linear model uses the weather code, precipitation indicators and the temperature's deviation
    from the city's daily mean. No feature depends on humidity. There are only a few thousand
    feature combinations, so the model is fitted on their mean humidity, weighted by row count. The
    baseline is the training mean.
    """
    is_holdout = col("timestamp") >= holdout_start(history, "timestamp", test_days)
    readings = filter_valid_readings(history).withColumns(
        {"date": utc_date(), "known": expr(_VALID_HUMIDITY_SQL)}
    )
    needs_estimate = is_holdout | col("known").isNull()
    with IntermediateTables() as intermediates:
        daily_stats = intermediates.keep(
            readings.groupBy("city", "date").agg(
                avg("temperature_c").alias("day_mean"), count("*").alias("count")
            )
        )
        train_df = intermediates.keep(
            _with_features(readings.filter(~needs_estimate), daily_stats)
            .groupBy(_FEATURES)
            .agg(avg("known").alias("known"), count("*").alias("n"))
        )
        mean = train_df.selectExpr("coalesce(sum(known * n) / sum(n), 50D)").first()[0]
        model = fit_linear(train_df, _FEATURES, "known", weight="n", fallback=mean)
        estimate = greatest(least(model.prediction(), lit(100.0)), lit(0.0))
        predictions = _with_features(
            readings.filter(needs_estimate), daily_stats
        ).select(*READING_KEY, "humidity_pct", estimate.alias("estimated_pct"))
        return backtest(
            predictions, "mae", _VALID_HUMIDITY_SQL, "estimated_pct", f"{mean!r}D"
        )


def _with_features(readings: DataFrame, days: DataFrame) -> DataFrame:
    """Add the feature columns; ``warmth`` is the temperature anomaly in whole tenths of a degree."""
    # The epsilon keeps the rounding of halfway values independent of summation order.
    temp_anomaly = clip_symmetric("rint((temperature_c - day_mean) * 10 + 1e-6)", 100)
    indicators = {
        name: expr(f"if({predicate}, 1, 0)") for name, predicate in _CONDITIONS.items()
    }
    joined = salted_join(readings, days, ["city", "date"], "timestamp", sizes=days)
    return joined.withColumns({**indicators, "warmth": temp_anomaly})
