"""Daily, weekly, monthly and yearly reports. Each pre-aggregates readings by city and date."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, unix_date, when

from skyledger.functions.exact import (
    add_totals,
    exact_formula,
    exact_sum,
    round_double,
    rounded_mean,
    round_total,
)
from skyledger.functions.utc import month_label, utc_date
from skyledger.operators.analyses import (
    daily_temperatures,
    temperature_rollup_aggregates,
    monthly_temperatures,
    temperature_statistics,
)


def daily_conditions(history: DataFrame) -> DataFrame:
    """Compute humidity, wind, precipitation and the most frequent weather code per city and date.

    Ties between codes resolve to the highest (most severe). All stored readings are included,
    even those flagged as anomalous.
    """
    by_code = history.groupBy("city", utc_date().alias("date"), "weather_code").agg(
        count("*").alias("readings"),
        expr("count_if(precipitation_mm > 0) AS wet_hours"),
        exact_sum("humidity_pct").alias("humidity"),
        count("humidity_pct").alias("humidity_count"),
        exact_sum("wind_speed_kmh").alias("wind"),
        F.max("wind_speed_kmh").alias("peak_wind"),
        exact_sum("precipitation_mm").alias("rain"),
        count("precipitation_mm").alias("rain_count"),
    )
    count_cols = ("readings", "wet_hours", "humidity_count", "rain_count")
    most_frequent = (
        "max(if(weather_code IS NULL, NULL, struct(readings, weather_code)))"
    )
    daily = by_code.groupBy("city", "date").agg(
        expr(f"{most_frequent}.weather_code AS prevailing_code"),
        *(F.sum(name).alias(name) for name in count_cols),
        *(add_totals(name).alias(name) for name in ("humidity", "wind", "rain")),
        F.max("peak_wind").alias("peak_wind"),
    )
    return daily.select(
        "city",
        "date",
        "readings",
        "wet_hours",
        rounded_mean("humidity", "humidity_count").alias("avg_humidity_pct"),
        rounded_mean("wind", "readings").alias("avg_wind_kmh"),
        round_double("peak_wind").alias("max_wind_kmh"),
        when(col("rain_count") > 0, round_total("rain")).alias(
            "total_precipitation_mm"
        ),
        "prevailing_code",
    )


def period_rollup(history: DataFrame) -> DataFrame:
    """Roll up temperature statistics by month, year and 'all', per city and overall (null city)."""
    monthly = monthly_temperatures(history).selectExpr(
        "*", "left(month, length(month) - 3) AS year"
    )
    grouping_sets = [
        [*keys, *grain]
        for keys in (["city"], [])
        for grain in (["month"], ["year"], [])
    ]
    period = expr("coalesce(month, year, 'all') AS period")
    return (
        monthly.groupingSets(grouping_sets, "city", "year", "month")
        .agg(*temperature_rollup_aggregates())
        .select("city", period, "readings", *temperature_statistics())
    )


def rolling_temperatures(history: DataFrame, days: int = 7) -> DataFrame:
    """Compute rolling statistics per city over the ``days`` calendar days ending on each date."""
    window = (
        Window.partitionBy("city").orderBy(unix_date("date")).rangeBetween(1 - days, 0)
    )
    rolling = daily_temperatures(history).withColumns(
        {
            "days_present": count("*").over(window).cast("int"),
            "week_readings": F.sum("readings").over(window),
            "week_total": add_totals("total", window),
            "week_low": F.min("low").over(window),
            "week_high": F.max("high").over(window),
        }
    )
    return rolling.select(
        "city",
        "date",
        "days_present",
        rounded_mean("total", "readings").alias("avg_temp_c"),
        rounded_mean("week_total", "week_readings").alias("week_avg_c"),
        round_double("week_low").alias("week_min_c"),
        round_double("week_high").alias("week_max_c"),
    )


def record_days(history: DataFrame) -> DataFrame:
    """Return the days on which a city broke its previous record high or low temperature."""
    window = (
        Window.partitionBy("city")
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_prior_extremes = daily_temperatures(history).withColumns(
        {
            "top": expr("min(struct(-high, date, high))").over(window),
            "bottom": expr("min(struct(low, date))").over(window),
        }
    )
    unpivot_sql = """stack(2,
        'high', high, top.high, top.date, high > top.high,
        'low', low, bottom.low, bottom.date, low < bottom.low
    ) AS (kind, record_c, previous_record_c, previous_date, beaten)"""
    return (
        with_prior_extremes.selectExpr("city", "date", unpivot_sql)
        .filter("beaten")
        .drop("beaten")
    )


def warm_spells(
    history: DataFrame, percentile: int = 80, min_days: int = 3
) -> DataFrame:
    """Find runs of consecutive days whose high exceeds the given percentile of the city's highs."""
    city_window = Window.partitionBy("city")
    row_number = F.row_number().over(city_window.orderBy("high"))
    meets_percentile = row_number * 100 >= count("*").over(city_window) * percentile
    warm_days = (
        daily_temperatures(history)
        .withColumn("upper", when(meets_percentile, col("high")))
        .withColumn("threshold_c", F.min("upper").over(city_window))
        .filter("high > threshold_c")
    )
    # Gaps and islands: the date minus the row number is constant across consecutive dates.
    spell_id = unix_date("date") - F.row_number().over(city_window.orderBy("date"))
    return (
        warm_days.withColumn("spell", spell_id)
        .groupBy("city", "spell")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            count("*").cast("int").alias("days"),
            F.min("threshold_c").alias("threshold_c"),
            F.max("high").alias("peak_c"),
        )
        .filter(col("days") >= min_days)
        .drop("spell")
    )


def degree_days(history: DataFrame, base_c: float = 18.0) -> DataFrame:
    """Compute monthly heating and cooling degree days from the midpoint of daily lows and highs."""
    # Twice the midpoint's deviation from the base; the sums are halved when they are rounded.
    deviation = f"({{0}} + {{1}} - 2 * {base_c:.6f})"
    daily = daily_temperatures(history).withColumns(
        {
            "heating": exact_formula(f"greatest(-{deviation}, 0)", "low", "high"),
            "cooling": exact_formula(f"greatest({deviation}, 0)", "low", "high"),
        }
    )
    monthly = daily.groupBy("city", month_label("date").alias("month")).agg(
        expr("int(count(*)) AS days"),
        expr("int(count_if(low < 0)) AS frost_days"),
        add_totals("heating").alias("heating"),
        add_totals("cooling").alias("cooling"),
    )
    return monthly.select(
        "city",
        "month",
        "days",
        "frost_days",
        rounded_mean("heating", "2").alias("heating_degree_days"),
        rounded_mean("cooling", "2").alias("cooling_degree_days"),
    )
