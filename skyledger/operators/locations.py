"""Validate the manually maintained location list and look up city coordinates."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from skyledger.functions.naming import slugify
from skyledger.operators.cleaning import keep_first
from skyledger.operators.skew import salted_join

HAS_VALID_COORDINATES = "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"


def validate_locations(locations: DataFrame) -> DataFrame:
    """Flag missing names, invalid coordinates, duplicate names and archive slug collisions."""
    with_slugs = locations.withColumn("slug", slugify("name"))
    aggregates = {
        "name": "min(location_id) AS first_id",
        "slug": "min(name) < max(name) AS clash",
    }
    joined = with_slugs
    for key, aggregate in aggregates.items():
        groups = with_slugs.groupBy(key).agg(expr(aggregate), count("*").alias("count"))
        joined = salted_join(
            joined, groups.drop("count"), [key], "location_id", "left", groups
        )
    return joined.selectExpr(
        "location_id",
        "name",
        "slug",
        "coalesce(trim(name) = '', true) AS missing_name",
        f"NOT coalesce({HAS_VALID_COORDINATES}, false) AS bad_coordinates",
        "coalesce(first_id < location_id, false) AS repeated_name",
        "coalesce(clash, false) AS slug_clash",
    )


def get_city_coordinates(locations: DataFrame) -> DataFrame:
    """Return each city's first location with valid coordinates, by ``location_id``."""
    valid_locations = locations.filter(f"name IS NOT NULL AND {HAS_VALID_COORDINATES}")
    return keep_first(
        valid_locations.withColumnRenamed("name", "city"), ["location_id"], ["city"]
    )
