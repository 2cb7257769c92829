"""Map spelling variants of a city name to a canonical name."""

import unicodedata

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, count, lower, min_by, translate, trim


def build_canonical_name_map(history: DataFrame) -> DataFrame:
    """Return ``city, name, count`` for each spelling of a city that has multiple spellings.

    Spellings match if they differ only in case, Unicode form, underscores for spaces, or leading
    and trailing spaces. The canonical ``name`` is the spelling that was stored first.
    """

    # Spark has no Unicode normalisation. The UDF processes one row per spelling, not per reading.
    @arrow_udf("string")
    def normalize_nfc(texts: pa.Array) -> pa.Array:
        return pa.array(
            [unicodedata.normalize("NFC", text.as_py()) for text in texts], "string"
        )

    place_window = Window.partitionBy("place")
    return (
        history.groupBy("city")
        .agg(F.min("id").alias("first_id"), count("*").alias("count"))
        .withColumn("place", trim(translate(normalize_nfc(lower("city")), "_", " ")))
        .withColumn("name", min_by("city", "first_id").over(place_window))
        .withColumn("spellings", count("*").over(place_window))
        .filter("spellings > 1")
        .select("city", "name", "count")
    )
