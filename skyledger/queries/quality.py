"""Data quality queries that detect gaps and anomalies in the history table."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import geography, quality, series
from skyledger.queries import common


def history_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each measure by month: nulls, invalid values, range and cardinality."""
    return quality.profile_history(common.history(spark, data_dir))


def history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every gap in each city's hourly time series."""
    return series.history_gaps(common.history(spark, data_dir))


def refetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the configured cities with missing hours that can still be backfilled."""
    locations_df = common.locations(spark, data_dir)
    history_df = common.history(spark, data_dir)
    return series.refetch_plan(locations_df, history_df)


def fill_short_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a regular hourly temperature and wind series with gaps of up to 6 hours filled."""
    return series.fill_short_gaps(common.history(spark, data_dir))


def wind_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings whose wind speed is far above their city's baseline."""
    return quality.find_wind_anomalies(common.history(spark, data_dir))


def suspect_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect temperature spikes and stuck values that fall within the plausibility bounds."""
    return series.suspect_temperatures(common.history(spark, data_dir))


def neighbour_temp_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each city's daily mean with its nearest neighbours to detect incorrect locations."""
    history_df = common.history(spark, data_dir)
    locations_df = common.locations(spark, data_dir)
    return geography.neighbour_check(history_df, locations_df)
