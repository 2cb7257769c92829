"""Geospatial reports. Readings are aggregated before they are joined to city coordinates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    unix_date,
    var_pop,
)

from skyledger.functions.exact import add_totals, exact_sum, rounded_mean
from skyledger.functions.sphere import to_cartesian
from skyledger.functions.utc import utc_date, utc_hour
from skyledger.operators.analyses import filter_valid_readings
from skyledger.operators.locations import HAS_VALID_COORDINATES, get_city_coordinates
from skyledger.operators.proximity import cluster_by_proximity, find_nearest_neighbours
from skyledger.operators.skew import rank_descending, salted_join

# Salting threshold for the neighbour join. Cities at the same coordinates share the same few
# neighbours, and each match fans out to one row per day.
_FOLLOWERS_PER_TASK = 1_000


def _aggregate_by_local_hour(history: DataFrame, locations: DataFrame) -> DataFrame:
    """Aggregate temperatures by city and local hour (UTC plus one hour per 15 degrees east)."""
    hourly = (
        filter_valid_readings(history)
        .groupBy("city", utc_hour().alias("hour"))
        .agg(
            count("*").alias("readings"),
            exact_sum("temperature_c").alias("total"),
            F.sum("temperature_c").alias("sum_c"),
            var_pop("temperature_c").alias("variance"),
        )
    )
    local_hour = expr("int(pmod(hour + floor(longitude / 15 + 0.5D), 24))")
    return hourly.join(get_city_coordinates(locations), "city").withColumn(
        "local_hour", local_hour
    )


def _daily_means(history: DataFrame) -> DataFrame:
    return (
        filter_valid_readings(history)
        .groupBy("city", utc_date().alias("date"))
        .agg(
            avg("temperature_c").alias("avg_temp_c"),
            F.min("temperature_c").alias("low"),
            F.max("temperature_c").alias("high"),
        )
    )


def daytime_ranking(
    history: DataFrame, locations: DataFrame, first_hour: int = 6, last_hour: int = 17
) -> DataFrame:
    """Rank cities by mean temperature during local daytime hours, warmest first."""
    means = (
        _aggregate_by_local_hour(history, locations)
        .filter(col("local_hour").between(first_hour, last_hour))
        .groupBy("city")
        .agg(F.sum("readings").alias("readings"), add_totals("total").alias("total"))
        .select(
            "city",
            "readings",
            rounded_mean("total", "readings").alias("avg_daytime_temp_c"),
        )
    )
    ranked = rank_descending(means, "avg_daytime_temp_c", "temp_rank", spread_by="city")
    return ranked.select(*means.columns, "temp_rank")


def variance_by_local_hour(history: DataFrame, locations: DataFrame) -> DataFrame:
    """Compute the mean temperature and pooled within-city variance for each local hour."""
    variance_sql = (
        "try_divide(sum(variance * readings), sum(readings - 1)) AS pooled_variance"
    )
    return (
        _aggregate_by_local_hour(history, locations)
        .groupBy("local_hour")
        .agg(
            F.sum("readings").alias("readings"),
            count("*").alias("cities"),
            expr("sum(sum_c) / sum(readings) AS avg_temp_c"),
            expr(variance_sql),
        )
    )


def grid_temperatures(history: DataFrame, locations: DataFrame) -> DataFrame:
    """Aggregate daily temperatures by one-degree grid cell, weighting each city equally."""
    cells = get_city_coordinates(locations).selectExpr(
        "city", "int(floor(latitude)) AS cell_lat", "int(floor(longitude)) AS cell_lon"
    )
    return (
        _daily_means(history)
        .join(cells, "city")
        .groupBy("cell_lat", "cell_lon", "date")
        .agg(
            count("*").alias("cities"),
            avg("avg_temp_c").alias("avg_temp_c"),
            F.min("low").alias("min_temp_c"),
            F.max("high").alias("max_temp_c"),
        )
    )


def neighbour_check(
    history: DataFrame,
    locations: DataFrame,
    num_neighbours: int = 5,
    max_metres: int = 100_000,
    min_reporting: int = 3,
) -> DataFrame:
    """Compare each city's daily mean with the median daily mean of its nearest neighbours."""
    points = get_city_coordinates(locations).select(
        "city", col("location_id").alias("id"), to_cartesian().alias("at")
    )
    index = row_number().over(Window.partitionBy("id").orderBy("neighbour_id")) - 1
    neighbours = find_nearest_neighbours(points, num_neighbours, max_metres).withColumn(
        "seat", index
    )
    daily = (
        _daily_means(history)
        .join(points, "city")
        .select("id", "city", "date", "avg_temp_c")
    )
    # Pivoting the few neighbours into columns is much faster than the built-in median aggregate.
    pivot_sql = ", ".join(
        f"max(if(seat = {n}, avg_temp_c, NULL))" for n in range(num_neighbours)
    )
    neighbour_daily = daily.selectExpr("id AS neighbour_id", "date", "avg_temp_c")
    neighbour_means = (
        salted_join(
            neighbours,
            neighbour_daily,
            ["neighbour_id"],
            "id",
            limit=_FOLLOWERS_PER_TASK,
        )
        .groupBy("id", "date")
        .agg(
            expr("int(count(*)) AS n"),
            expr(f"sort_array(array({pivot_sql}), false) AS means"),
        )
        .filter(col("n") >= min_reporting)
    )
    median_sql = (
        "(means[int((n - 1) / 2)] + means[int(n / 2)]) / 2 AS neighbour_median_c"
    )
    joined = daily.join(neighbour_means, ["id", "date"])
    return joined.selectExpr(
        "city", "date", "avg_temp_c", "n AS neighbours", median_sql
    )


def location_groups(locations: DataFrame, max_metres: int = 20_000) -> DataFrame:
    """Cluster locations transitively by proximity, using each cluster's lowest id as its group id."""
    points = locations.filter(HAS_VALID_COORDINATES).select(
        col("location_id").alias("id"),
        "name",
        to_cartesian().alias("at"),
        lit(0).alias("slot"),
    )
    members = cluster_by_proximity(points, max_metres)
    groups = members.groupBy("component").agg(
        F.min("id").alias("group_id"), count("*").alias("group_size")
    )
    joined = salted_join(members, groups, ["component"], "id")
    return joined.selectExpr("id AS location_id", "name", "group_id", "group_size")


def storm_systems(
    history: DataFrame,
    locations: DataFrame,
    min_wind_kmh: float = 40.0,
    max_metres: int = 50_000,
) -> DataFrame:
    """Cluster windy city-days into storms by linking those within ``max_metres`` and one day."""
    windy_days = (
        history.filter(col("wind_speed_kmh") >= min_wind_kmh)
        .groupBy("city", utc_date().alias("date"))
        .agg(F.max("wind_speed_kmh").alias("peak"))
    )
    points = windy_days.join(get_city_coordinates(locations), "city").select(
        *windy_days.columns,
        monotonically_increasing_id().alias("id"),
        to_cartesian().alias("at"),
        unix_date("date").alias("slot"),
    )
    city_stats = (
        cluster_by_proximity(points, max_metres, max_slots=1)
        .groupBy("component", "city")
        .agg(
            F.min("date").alias("arrived"),
            F.max("date").alias("departed"),
            count("*").alias("days"),
            F.max("peak").alias("peak"),
        )
    )
    storms = city_stats.groupBy("component").agg(
        F.min("arrived").alias("start_date"),
        expr("min(struct(arrived, city)).city AS first_city"),
        F.max("departed").alias("end_date"),
        count("*").alias("cities"),
        F.sum("days").alias("city_days"),
        F.max("peak").alias("peak_wind_kmh"),
    )
    return storms.drop("component")
