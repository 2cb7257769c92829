"""Sketch and ML model queries. Each model logs its test error against a naive baseline."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.models import baselines, clusters, forecasts, humidity, rain
from skyledger.operators import sketches
from skyledger.queries import common
from skyledger.sources.tables import read_table


def approx_monthly_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly temperature and wind percentiles for setting thresholds."""
    return sketches.monthly_percentiles(common.history(spark, data_dir))


def approx_fetch_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct readings per fetch date and cumulatively, for sizing loads and storage."""
    return sketches.fetch_overlap(common.read_feed(spark, data_dir))


def approx_most_fetched_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cities that make up at least 1% of the feed, with approximate row counts."""
    return sketches.most_fetched_cities(read_table(spark, data_dir, "raw_readings"))


def clipped_temp_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's baseline temperature and spread after removing outliers."""
    return baselines.clipped_baseline(common.history(spark, data_dir))


def city_temp_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each city's temperature level, trend and daily amplitude."""
    return baselines.fit_trend(common.history(spark, data_dir))


def climate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster cities into five climate types by temperature, daily range and wind."""
    return clusters.climate_clusters(common.history(spark, data_dir))


def next_day_temp_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each city's daily mean temperature for the last week, training on earlier data."""
    return forecasts.next_day_temperature(common.history(spark, data_dir)).predictions


def rain_next_hour_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict next-hour rain probability for the last week, training on earlier data."""
    return rain.rain_next_hour(common.history(spark, data_dir)).predictions


def humidity_imputation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict humidity for the last week and impute all missing or invalid values."""
    return humidity.impute_humidity(common.history(spark, data_dir)).predictions


def forecast_bias_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bias-correct the last four days of forecasts using revisions to earlier forecasts."""
    return forecasts.correct_forecasts(common.read_feed(spark, data_dir)).predictions
