"""Summarize the six standard analyses in one row per city."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, min_by

# Aggregate expressions applied to each analysis result, grouped by city.
_AGGREGATES_BY_ANALYSIS = {
    "avg_daily_temp": [
        "sum(days) AS days",
        "min_by(date, struct(-avg_temp_c, date)) AS warmest_date",
    ],
    "hottest_coldest_hours": [
        "max(temperature_c) AS hottest_c",
        "min(temperature_c) AS coldest_c",
    ],
    "windiest_city_per_day": ["count(*) AS windiest_days"],
    "monthly_temp_trend": [
        "max(month) AS latest_month",
        "max_by(mom_change_c, month) AS mom_change_c",
    ],
    "hourly_temp_rank": [
        "count(*) AS readings",
        "count_if(temp_rank_in_city = 1) AS hottest_hours",
    ],
    "high_variance_days": ["count(*) AS wide_days"],
}
_COUNT_COLUMNS = ["days", "windiest_days", "readings", "hottest_hours", "wide_days"]


def city_findings(get_result: Callable[[str], DataFrame]) -> DataFrame:
    """Aggregate each analysis result by city and join the summaries.

    ``get_result`` looks up a result by analysis name. Counts default to 0 for cities that are
    missing from a result.
    """
    results = {name: get_result(name) for name in _AGGREGATES_BY_ANALYSIS}
    results["avg_daily_temp"] = _warmest_days(results["avg_daily_temp"])
    summaries = (
        results[name].groupBy("city").agg(*map(expr, aggregates))
        for name, aggregates in _AGGREGATES_BY_ANALYSIS.items()
    )
    return reduce(
        lambda left, right: left.join(right, "city", "full"), summaries
    ).fillna(0, _COUNT_COLUMNS)


def _warmest_days(days: DataFrame) -> DataFrame:
    """Return candidates for each city's earliest warmest day, with each group's count of ``days``.

    Spark sorts all rows in a task to compute the minimum by a struct, but not by a number. To
    avoid that sort, the mean in whole hundredths of a degree and the date are packed into one
    numeric key. Means that cannot be packed are grouped by value, so each distinct value remains
    a candidate.
    """
    centidegrees = "rint(avg_temp_c * 100)"
    is_packable = f"(abs(avg_temp_c) < 1000 AND {centidegrees} / 100 = avg_temp_c)"
    temp_key = f"if({is_packable}, bigint({centidegrees}), 0) * {2**32}"
    sort_key = expr(f"coalesce(unix_date(date), {-(2**31)}) - {temp_key}")
    group_keys = expr(is_packable), expr(f"if({is_packable}, NULL, avg_temp_c)")
    warmest_cols = (
        min_by(name, sort_key).alias(name) for name in ("date", "avg_temp_c")
    )
    return days.groupBy("city", *group_keys).agg(
        count("*").alias("days"), *warmest_cols
    )
