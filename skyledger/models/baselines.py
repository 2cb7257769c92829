"""Per-city temperature baselines: mean, standard deviation, trend and daily cycle."""

from collections.abc import Callable
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, count_if, covar_pop

from skyledger.functions.utc import DAY, MICROS, period_index, utc_hour
from skyledger.operators.analyses import filter_valid_readings
from skyledger.operators.skew import MAX_ROWS_PER_KEY, apply_by_city_size, salted_join
from skyledger.sources.scratch import materialize

# Prevents floating-point error from clipping constant series or values exactly at the threshold.
_CLIPPING_TOLERANCE = 1e-6
_ZERO_TOLERANCE = 1e-5

_AddSums = Callable[[DataFrame, dict[str, str]], DataFrame]


def clipped_baseline(
    history: DataFrame,
    num_stddevs: float = 3.0,
    max_passes: int = 10,
    group_limit: int = MAX_ROWS_PER_KEY,
) -> DataFrame:
    """Compute each city's mean and standard deviation after iterative sigma clipping.

    ``rounds`` counts the passes that removed outliers. Clipping runs on each city's distinct
    temperatures, typically a few hundred, so all passes share a single shuffle. Cities with more
    than ``group_limit`` distinct values use a distributed aggregation per pass instead.
    """
    value_counts = materialize(
        history.groupBy("city", F.col("temperature_c").alias("value")).agg(
            count("*").alias("n")
        )
    ).selectExpr("*", "bigint(NULL) AS readings", "bigint(NULL) AS kept", "0 AS rounds")
    is_inlier = (
        F.expr("abs(value - mean_c)")
        <= num_stddevs * F.col("stddev_c") + _CLIPPING_TOLERANCE
    )

    def clip_with_windows(df: DataFrame) -> DataFrame:
        for _ in range(max_passes):
            df = _add_city_stats(df, _add_sums_by_window).filter(is_inlier)
        return _add_city_stats(df, _add_sums_by_window)

    def clip_with_joins(df: DataFrame) -> DataFrame:
        df = materialize(_add_city_stats(df, _add_sums_by_join))
        for _ in range(max_passes):
            if df.filter(~is_inlier).isEmpty():
                break
            df = materialize(_add_city_stats(df.filter(is_inlier), _add_sums_by_join))
        return df

    return (
        apply_by_city_size(
            value_counts, clip_with_windows, clip_with_joins, group_limit
        )
        .groupBy("city")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("readings", "kept", "rounds", "mean_c")
            ),
            F.expr("if(min(value) = max(value), 0D, max(stddev_c)) AS stddev_c"),
            F.min("value").alias("min_c"),
            F.max("value").alias("max_c"),
        )
    )


def _add_city_stats(value_counts: DataFrame, add_sums: _AddSums) -> DataFrame:
    """Add the count, mean and standard deviation of each city's remaining values to its rows."""
    with_totals = add_sums(value_counts, {"size": "n", "total": "n * value"})
    return add_sums(
        with_totals, {"squares": "n * pow(value - total / size, 2)"}
    ).selectExpr(
        "city",
        "value",
        "n",
        "coalesce(readings, size) AS readings",
        "size AS kept",
        "rounds + if(size < kept, 1, 0) AS rounds",
        "total / size AS mean_c",
        "sqrt(squares / size) AS stddev_c",
    )


def _add_sums_by_window(df: DataFrame, terms: dict[str, str]) -> DataFrame:
    window = Window.partitionBy("city")
    return df.withColumns(
        {name: F.expr(f"sum({t})").over(window) for name, t in terms.items()}
    )


def _add_sums_by_join(df: DataFrame, terms: dict[str, str]) -> DataFrame:
    sums = df.groupBy("city").agg(
        *(F.expr(f"sum({t}) AS {name}") for name, t in terms.items())
    )
    return salted_join(df, sums, ["city"], "value")


def fit_trend(history: DataFrame) -> DataFrame:
    """Fit an intercept, a linear trend and a 24-hour sinusoid per city by least squares.

    A city must have readings for every hour of the day on at least two dates. The fit needs only
    covariances, which are partially aggregated before the shuffle. The time origin is arbitrary: it
    shifts the phase but not the amplitude, and the intercept is reported at the first reading.
    """
    readings = filter_valid_readings(history)
    moments = _compute_moments(readings).join(
        _find_cities_with_hourly_coverage(readings), "city", "left_semi"
    )
    # Solve for the three slopes with Cramer's rule, then derive the intercept from the means.
    regressors = ["x", "sin", "cos"]
    slopes = {
        f"per_{regressor}": _determinant(regressors, replaced=regressor)
        / _determinant(regressors)
        for regressor in regressors
    }
    output_exprs = {
        "level_c": "mean_y - per_x * (mean_x - origin) - per_sin * mean_sin - per_cos * mean_cos",
        "trend_c_per_day": f"per_x * {DAY * MICROS}",
        "daily_amplitude_c": "hypot(per_sin, per_cos)",
        "rmse_c": "sqrt(greatest(y_y - per_x * x_y - per_sin * sin_y - per_cos * cos_y, 0))",
    }
    output_cols = (
        _zero_if_negligible(expr).alias(name) for name, expr in output_exprs.items()
    )
    return moments.withColumns(slopes).select("city", "readings", *output_cols)


def _find_cities_with_hourly_coverage(readings: DataFrame) -> DataFrame:
    day = period_index("timestamp", DAY)
    return (
        readings.groupBy("city", utc_hour())
        .agg((F.min(day) < F.max(day)).alias("repeated"))
        .groupBy("city")
        .agg(count_if("repeated").alias("hours"))
        .filter("hours = 24")
    )


def _compute_moments(readings: DataFrame) -> DataFrame:
    """Compute per-city means and covariances of time ``x``, daily sin/cos and temperature ``y``."""
    angle = f"2 * pi() * pmod(unix_micros(timestamp), {DAY * MICROS}) / {DAY * MICROS}"
    variables = {
        "x": F.expr("double(unix_micros(timestamp))"),
        "sin": F.expr(f"sin({angle})"),
        "cos": F.expr(f"cos({angle})"),
        "y": F.col("temperature_c"),
    }
    pairs = combinations_with_replacement(variables, 2)
    return (
        readings.withColumns(variables)
        .groupBy("city")
        .agg(
            count("*").alias("readings"),
            F.min("x").alias("origin"),
            *(avg(name).alias(f"mean_{name}") for name in variables),
            *(covar_pop(a, b).alias(_covariance_column_name(a, b)) for a, b in pairs),
        )
    )


def _covariance_column_name(a: str, b: str) -> str:
    return "_".join(sorted([a, b]))


def _determinant(regressors: list[str], replaced: str | None = None) -> Column:
    """Return the 3x3 covariance determinant, using ``y`` for the ``replaced`` column if given."""
    columns = ["y" if name == replaced else name for name in regressors]
    a, b, c, d, e, f, g, h, i = (
        _covariance_column_name(row, col) for row in regressors for col in columns
    )
    return F.expr(f"""{a} * ({e} * {i} - {f} * {h})
                    - {b} * ({d} * {i} - {f} * {g})
                    + {c} * ({d} * {h} - {e} * {g})""")


def _zero_if_negligible(expr: str) -> Column:
    return F.expr(f"if(abs({expr}) < {_ZERO_TOLERANCE}, 0D, {expr})")
