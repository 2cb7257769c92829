"""Data skew helpers that keep a large city or hot key from overloading a single task."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr, unix_micros

from skyledger.functions.utc import DAY, period_index

# Groups with more rows than this (about eleven years of hourly data) are split across tasks.
MAX_ROWS_PER_KEY = 100_000

# Approximate maximum number of rows per sort task, regardless of table size.
ROWS_PER_TASK = 1_000_000

# Windows over a city's readings are partitioned by time block. Shorter blocks split a skewed
# city more finely, while longer blocks have fewer boundary rows.
BLOCK_SECONDS = 2 * DAY

_MAX_COLLECTED_CITIES = 1_000
_MAX_SALTED_KEYS = 10_000
_MAX_SALT_BUCKETS = 50_000


def estimate_partition_count(df: DataFrame) -> int:
    """Estimate a sort's partition count so that partition size stays bounded as the table grows.

    Adaptive query execution sizes partitions by compressed bytes, which for readings is a small
    fraction of the memory a sort needs, and never exceeds ``spark.sql.shuffle.partitions``.
    """
    row_count = df.count()
    cores = df.sparkSession.sparkContext.defaultParallelism
    task_waves = math.ceil(row_count / (cores * ROWS_PER_TASK))
    return max(2, min(task_waves * cores, math.ceil(20 * row_count / ROWS_PER_TASK)))


def find_skewed_keys(
    sizes: DataFrame, key: Sequence[str], limit: int = MAX_ROWS_PER_KEY
) -> DataFrame:
    """Return the rows of ``sizes`` whose ``count`` exceeds ``limit``, with a broadcast hint.

    The result is capped at the 10,000 largest keys; any other has under 0.01 percent of the rows.
    """
    skewed_keys = sizes.filter(col("count") > limit)
    return broadcast(skewed_keys.orderBy(desc("count"), *key).limit(_MAX_SALTED_KEYS))


def apply_by_city_size(
    df: DataFrame,
    ordinary: Callable[[DataFrame], DataFrame],
    crowded: Callable[[DataFrame], DataFrame],
    limit: int = MAX_ROWS_PER_KEY,
    after_split: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Apply a skew-aware transform to large cities and a cheaper per-city transform to the rest.

    ``ordinary`` never receives a city with more than ``limit`` rows; those go to ``crowded``.
    Finding them scans the city column, and if there are too many to collect, ``crowded`` handles
    every city. Whenever ``crowded`` is used, ``after_split`` is applied to the whole result.
    """
    city_counts = df.filter("city IS NOT NULL").groupBy("city").count()
    skewed_cities = [
        row.city
        for row in city_counts.filter(col("count") > limit).take(
            _MAX_COLLECTED_CITIES + 1
        )
    ]
    if not skewed_cities:
        return ordinary(df)
    if len(skewed_cities) > _MAX_COLLECTED_CITIES:
        return after_split(crowded(df))
    is_skewed = col("city").isin(skewed_cities)
    regular_rows = df.filter(~is_skewed | col("city").isNull())
    return after_split(
        ordinary(regular_rows).unionByName(crowded(df.filter(is_skewed)))
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    spread_by: str,
    how: str = "inner",
    sizes: DataFrame | None = None,
    limit: int = MAX_ROWS_PER_KEY,
) -> DataFrame:
    """Join ``df`` to a lookup table with few rows per key, salting the skewed join keys.

    A key's lookup rows are replicated once per ``limit`` rows in ``df``, and each row's salt is
    derived from the hash of ``spread_by``. Null keys are spread across salt buckets. Pass ``sizes``
    with a precomputed ``count`` per key to save a scan. Only the bucket counts of the 10,000
    largest keys are broadcast; any other key has under 0.01 percent of the rows.

    Adaptive query execution is no substitute: it does not split a join fed directly by an aggregate.
    """
    key = list(key)
    bucket_counts = broadcast(
        (df.groupBy(key).count() if sizes is None else sizes)
        .filter(col("count") > limit)
        .selectExpr(
            *key, f"least(ceil(count / {limit}), {_MAX_SALT_BUCKETS}) AS _shares"
        )
        .orderBy(desc("_shares"), *key)
        .limit(_MAX_SALTED_KEYS)
    )
    has_null_key = " OR ".join(f"{column} IS NULL" for column in key)
    row_salt_sql = f"pmod(xxhash64({spread_by}), if({has_null_key}, {_MAX_SALT_BUCKETS}, coalesce(_shares, 1)))"
    all_salts_sql = "explode(sequence(0L, coalesce(_shares, 1) - 1))"
    salted, replicated_lookup = (
        side.join(bucket_counts, key, "left")
        .withColumn("_salt", expr(salt_sql))
        .drop("_shares")
        for side, salt_sql in ((df, row_salt_sql), (lookup, all_salts_sql))
    )
    return salted.join(replicated_lookup, [*key, "_salt"], how).drop("_salt")


def rank_descending(
    df: DataFrame, value_col: str, name: str, spread_by: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add a descending SQL ``rank()`` without shuffling a whole group to one task.

    Rows are first counted per value. The counts are then accumulated within unit-width bands and
    across the bands, of which a group has at most 2,001.
    """
    band = expr(f"floor(greatest(least({value_col}, 1000), -1000))")
    value_counts = df.groupBy(*within, value_col).count().withColumn("_band", band)
    band_offsets = (
        value_counts.groupBy(*within, "_band")
        .agg(F.sum("count").alias("count"))
        .select(
            *within,
            "_band",
            _count_rows_above("_band", within).alias("_in_higher_bands"),
        )
    )
    rank = (
        _count_rows_above(value_col, [*within, "_band"]) + col("_in_higher_bands") + 1
    )
    ranks = value_counts.join(band_offsets, [*within, "_band"]).select(
        *within, value_col, rank.alias(name)
    )
    return salted_join(df, ranks, [*within, value_col], spread_by, sizes=value_counts)


def _count_rows_above(value_col: str, within: Sequence[str]) -> Column:
    descending_window = Window.partitionBy(*within).orderBy(desc(value_col))
    return F.sum("count").over(descending_window) - col("count")


def split_into_time_blocks(
    readings: DataFrame, look_back: int = 0, look_ahead: int = 0
) -> DataFrame:
    """Split each city's time series into blocks that can be windowed independently.

    Adds ``block``, ``micros`` (epoch microseconds) and ``own``. Each block also gets copies, with
    ``own`` false, of the readings up to ``look_back`` seconds before its start and up to
    ``look_ahead`` seconds after its end.
    """
    first_block_sql = (
        f"floor((unix_seconds(timestamp) - {look_ahead}) / {BLOCK_SECONDS})"
    )
    last_block_sql = f"floor((unix_seconds(timestamp) + {look_back}) / {BLOCK_SECONDS})"
    primary_block = period_index("timestamp", BLOCK_SECONDS)
    block = (
        expr(f"explode(sequence({first_block_sql}, {last_block_sql}))")
        if look_back or look_ahead
        else primary_block
    )
    return readings.withColumn("block", block).withColumns(
        {"micros": unix_micros("timestamp"), "own": col("block") == primary_block}
    )
