"""Approximate aggregates using mergeable sketches. Tasks shuffle small sketches instead of rows.

A scan with a million tasks yields too many sketches for one task to merge, so they are merged in
two stages: first within groups of a thousand tasks, then across the groups.
"""

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_sketch_agg_double,
    lit,
    xxhash64,
)

from skyledger.functions.parsing import parse_timestamp, with_parsed
from skyledger.functions.utc import month_label, utc_date, utc_month
from skyledger.schemas import READING_KEY

_QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}
_TASKS_PER_MERGE = 1_000


def _task_group_id() -> Column:
    return expr(f"spark_partition_id() div {_TASKS_PER_MERGE}")


def monthly_percentiles(history: DataFrame, sketch_size: int = 8_192) -> DataFrame:
    """Estimate monthly quantiles of valid temperatures and of all wind speeds.

    KLL sketches of the default size have a rank error below 0.04 percent at 99 percent confidence.
    """
    values = history.select(
        utc_month().alias("first_day"),
        expr("if(anomaly_flag = 0, temperature_c, NULL) AS temperature_c"),
        "wind_speed_kmh",
    ).unpivot("first_day", None, "measure", "value")
    probabilities_sql = ", ".join(
        f"{probability}D" for probability in _QUANTILES.values()
    )
    quantiles_sql = f"kll_sketch_get_quantile_double(kll_merge_agg_double(sketch), array({probabilities_sql}))"
    return (
        values.filter("value IS NOT NULL")
        .groupBy("first_day", "measure", _task_group_id())
        .agg(
            count("*").alias("n"),
            kll_sketch_agg_double("value", sketch_size).alias("sketch"),
        )
        .groupBy(month_label("first_day").alias("month"), "measure")
        .agg(F.sum("n").alias("readings"), expr(quantiles_sql).alias("quantiles"))
        .selectExpr(
            "*",
            *(f"quantiles[{index}] AS {name}" for index, name in enumerate(_QUANTILES)),
        )
        .drop("quantiles")
    )


def fetch_overlap(feed: DataFrame, precision: int = 15) -> DataFrame:
    """Count rows and estimate daily and cumulative distinct keys per fetch date.

    HyperLogLog sketches with 2**15 registers have a standard error near 0.6 percent.
    """
    daily_sketches = (
        with_parsed(feed, timestamp=parse_timestamp("time"))
        .dropna(subset=READING_KEY)
        .groupBy(utc_date("fetched_at").alias("fetch_date"), _task_group_id())
        .agg(
            count("*").alias("n"),
            hll_sketch_agg(xxhash64(*READING_KEY), precision).alias("keys"),
        )
        .groupBy("fetch_date")
        .agg(F.sum("n").alias("row_count"), hll_union_agg("keys").alias("keys"))
    )
    # The unpartitioned window is safe because it holds only one sketch per date.
    cumulative_sketch = hll_union_agg("keys").over(Window.orderBy("fetch_date"))
    return daily_sketches.select(
        "fetch_date",
        "row_count",
        hll_sketch_estimate("keys").alias("day_keys"),
        hll_sketch_estimate(cumulative_sketch).alias("keys_so_far"),
    )


def most_fetched_cities(feed: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return every city with at least ``min_share`` of the feed's rows, and none below half that.

    A frequent-items sketch with 32/min_share counters has an error below a quarter of ``min_share``
    regardless of row order, so the threshold is three quarters of ``min_share``.
    """
    num_counters = ceil(32 / min_share)
    top_k = ceil(2 / min_share)
    return (
        feed.filter("city IS NOT NULL")
        .groupBy(_task_group_id())
        .agg(
            count("*").alias("n"),
            expr(f"approx_top_k_accumulate(city, {num_counters}) AS part"),
        )
        # Without a grouping key, this merge fails in any task that has no sketch to merge.
        .groupBy(lit("all"))
        .agg(
            expr(f"approx_top_k_combine(part, {num_counters}) AS sketch"),
            F.sum("n").alias("n"),
        )
        .selectExpr(f"inline(approx_top_k_estimate(sketch, {top_k}))", "n")
        .toDF("city", "estimated_rows", "total_rows")
        .filter(col("estimated_rows") >= col("total_rows") * (0.75 * min_share))
    )
