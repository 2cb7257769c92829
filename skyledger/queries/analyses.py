"""Queries that run and export the six standard analyses."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.functions.utc import format_utc_timestamp
from skyledger.operators import analyses, findings
from skyledger.plans.analyse import export_analyses
from skyledger.plans.reports import EXPORT_REPORT_SCHEMA, reports_to_dataframe
from skyledger.queries import common
from skyledger.schemas import MEASURES
from skyledger.settings import Settings
from skyledger.sources.exports import read_export, write_export

# Example of a user-defined SQL analysis, parameterised by :threshold_c.
WIDE_DAYS_PER_CITY = """
WITH days AS (
    SELECT city, max(temperature_c) AS high, min(temperature_c) AS low
    FROM weather
    WHERE anomaly_flag = 0
    GROUP BY city, date
),
ranges AS (
    SELECT city,
           try_cast(high AS decimal(37, 18)) - try_cast(low AS decimal(37, 18)) AS exact_range,
           coalesce(double(round(exact_range, 2)), high - low) AS range_c
    FROM days
)
SELECT double(:threshold_c) AS threshold_c,
       city,
       count(*) AS days,
       count_if(range_c > :threshold_c) AS wide_days,
       max(range_c) FILTER (WHERE range_c > :threshold_c) AS widest_range_c
FROM ranges
GROUP BY city
"""


def avg_daily_temp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, minimum and maximum temperature per city and date."""
    return analyses.avg_daily_temp(common.history(spark, data_dir))


def hottest_coldest_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hottest and coldest reading for each city."""
    return analyses.hottest_coldest_hours(common.history(spark, data_dir))


def windiest_city_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cities with the highest wind speed on each date."""
    return analyses.windiest_city_per_day(common.history(spark, data_dir))


def monthly_temp_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's monthly mean temperature and month-over-month change."""
    return analyses.monthly_temp_trend(common.history(spark, data_dir))


def hourly_temp_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank valid readings within each city by descending temperature."""
    return analyses.hourly_temp_rank(common.history(spark, data_dir))


def high_variance_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (city, date) pairs whose temperature range exceeds 10 degrees."""
    return analyses.high_variance_days(common.history(spark, data_dir))


def analyse_and_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the six analyses as CSV and Parquet and return each export's status and row count."""
    export_dir = common.create_workspace(spark).exports
    reports = export_analyses(
        common.history(spark, data_dir), export_dir, read_back=True
    )
    return reports_to_dataframe(spark, reports, EXPORT_REPORT_SCHEMA)


def city_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the six analyses, read them back by name and summarise them in one row per city."""
    results = export_analyses(
        common.history(spark, data_dir), common.create_workspace(spark).exports
    )
    return findings.city_findings(results.read)


def parameterised_analysis(
    spark: SparkSession,
    data_dir: str,
    thresholds_c: tuple[float, ...] = (5.0, 10.0, 15.0),
) -> DataFrame:
    """Run ``WIDE_DAYS_PER_CITY`` once per threshold, export the result and read it back."""
    name = "wide_days_per_city"
    export_dir = common.create_workspace(spark).exports
    history_df = common.history(spark, data_dir)
    parameters = ({"threshold_c": threshold} for threshold in thresholds_c)
    analysis = analyses.sql_analysis(WIDE_DAYS_PER_CITY, *parameters)
    return export_analyses(history_df, export_dir, analyses={name: analysis}).read(name)


def export_results_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the six analyses as JSON Lines and read back the monthly trend."""
    workspace = common.create_workspace(spark)
    json_settings = Settings(export_formats=("json",))
    results = export_analyses(
        common.history(spark, data_dir), workspace.exports, json_settings
    )
    return results.read("monthly_temp_trend", "json")


def export_history_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the full history as CSV with timestamps formatted as strings and read it back."""
    export_dir = common.create_workspace(spark).exports
    export_df = common.history(spark, data_dir).select(
        "id",
        "city",
        format_utc_timestamp("timestamp", fraction=False).alias("timestamp_text"),
        *MEASURES,
        "anomaly_flag",
        format_utc_timestamp("loaded_at", suffix="", fraction=False).alias(
            "loaded_at_text"
        ),
    )
    write_export(export_df, export_dir, "weather_history", "csv")
    return read_export(spark, export_dir, "weather_history", "csv")
