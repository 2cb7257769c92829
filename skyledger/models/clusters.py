"""Cluster cities into climate types by temperature, daily range and wind speed."""

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit

from skyledger.functions.utc import utc_date
from skyledger.operators.analyses import filter_valid_readings
from skyledger.session import cached
from skyledger.sources.scratch import materialize

_FEATURES = ("avg_temp_c", "avg_daily_range_c", "avg_wind_kmh")

# Round means to this many decimal places to remove differences caused by summation order.
_PLACES = 9
_MAX_FIT_ATTEMPTS = 10


def climate_clusters(
    history: DataFrame, num_clusters: int = 5, seed: int = 1
) -> DataFrame:
    """Return each city's climate features and ``cluster``, numbered from coldest to warmest.

    Runs k-means on the standardised features. Identical points are deduplicated and weighted by
    count. There are fewer than ``num_clusters`` clusters only if there are fewer distinct points.
    """
    cities = materialize(_build_climate_features(history))
    scaled = cities.withColumn("point", _standardise_features(cities))
    points = (
        scaled.groupBy("point")
        .count()
        .withColumn("features", array_to_vector(col("point")))
    )
    with cached(points):
        k = min(num_clusters, points.count())
        if k < 2:
            return cities.withColumn("cluster", lit(0))
        model = _fit_kmeans(points, k, seed)
    temperature_ranks = np.argsort(
        np.argsort([centre[0] for centre in model.clusterCenters()])
    )
    assignments = model.transform(
        scaled.withColumn("features", array_to_vector(col("point")))
    )
    cluster = lit(temperature_ranks.tolist())[col("prediction")]
    return assignments.select(*cities.columns, cluster.alias("cluster"))


def _build_climate_features(history: DataFrame) -> DataFrame:
    daily_stats = (
        filter_valid_readings(history)
        .groupBy("city", utc_date())
        .agg(
            count("*").alias("readings"),
            F.sum("temperature_c").alias("temperature"),
            F.sum("wind_speed_kmh").alias("wind"),
            F.expr("max(temperature_c) - min(temperature_c) AS spread"),
        )
    )
    return daily_stats.groupBy("city").agg(
        F.expr("sum(temperature) / sum(readings) AS avg_temp_c"),
        F.expr("avg(spread) AS avg_daily_range_c"),
        F.expr("sum(wind) / sum(readings) AS avg_wind_kmh"),
    )


def _standardise_features(cities: DataFrame) -> Column:
    feature_exprs = [f"round({feature}, {_PLACES})" for feature in _FEATURES]
    stats_exprs = (
        f"struct(avg({e}), stddev_pop({e}), min({e}) < max({e}))" for e in feature_exprs
    )
    stats = cities.selectExpr(*stats_exprs).first()
    return array(
        *(
            (F.expr(expr) - mean) / stddev if has_variance else lit(0.0)
            for expr, (mean, stddev, has_variance) in zip(feature_exprs, stats)
        )
    )


def _fit_kmeans(points: DataFrame, k: int, seed: int) -> KMeansModel:
    """Fit k-means, retrying with a new seed in the rare case that a cluster is empty."""
    k_means = KMeans(k=k, weightCol="count", initSteps=4, maxIter=100)
    for attempt in range(_MAX_FIT_ATTEMPTS):
        model = k_means.setSeed(seed + attempt).fit(points)
        if np.count_nonzero(model.summary.clusterSizes) == k:
            return model
    raise RuntimeError(
        f"k-means left a cluster empty in each of {_MAX_FIT_ATTEMPTS} starts"
    )
