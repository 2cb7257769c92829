"""Deterministic sums and means that do not depend on partitioning.

Readings have one decimal place, so their means often fall exactly between two hundredths, where
floating-point error would decide the rounding. Each double is treated as its shortest decimal
representation, and results are rounded half away from zero to two places.

A *total* is a struct that can be re-aggregated. Its ``exact`` field is a decimal with scale 18.
Its ``huge`` field holds fill values such as 1e36 that overflow the decimal, and is normally 0.
"""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

_DECIMAL = "decimal(31, 18)"
_DECIMAL_LIMIT = "1e13"


def _build_total(exact: str, overflow: str) -> Column:
    return expr(
        f"""named_struct(
        'exact', cast(coalesce({exact}, 0) AS decimal(38, 18)), 'huge', coalesce({overflow}, 0D))"""
    )


def _round_with_fallback(exact: str, approximate: str, use_exact: str) -> Column:
    return expr(f"if({use_exact}, double(round({exact}, 2)), round({approximate}, 2))")


def exact_sum(value: str) -> Column:
    """Sum doubles into a total struct.

    Casting a double to a decimal costs more than the rest of the aggregation, so small values with
    at most three decimal places are summed as integer thousandths and only the others are cast.
    """
    thousandths = f"rint({value} * 1000)"
    fits_fixed_point = f"(abs({value}) < 1e4 AND {thousandths} / 1000 = {value})"
    fixed_point_sum = (
        f"sum(CASE WHEN {fits_fixed_point} THEN bigint({thousandths}) END)"
    )
    decimal_sum = f"sum(CASE WHEN NOT {fits_fixed_point} THEN try_cast({value} AS {_DECIMAL}) END)"
    return _build_total(
        f"coalesce({fixed_point_sum}, 0) * 0.001 + coalesce(cast({decimal_sum} AS decimal(37, 18)), 0)",
        f"sum(CASE WHEN abs({value}) >= {_DECIMAL_LIMIT} THEN {value} END)",
    )


def exact_formula(formula: str, *values: str) -> Column:
    """Evaluate a formula such as ``"{0} + {1} - 36"`` over double columns as a per-row total."""
    exact = formula.format(*(f"try_cast({value} AS {_DECIMAL})" for value in values))
    fits_decimal = " AND ".join(f"abs({value}) < {_DECIMAL_LIMIT}" for value in values)
    return _build_total(
        f"if({fits_decimal}, {exact}, NULL)",
        f"if({fits_decimal}, NULL, {formula.format(*values)})",
    )


def add_totals(total: str, window: WindowSpec | None = None) -> Column:
    """Sum total structs per group or over a window."""
    sums = {field: F.sum(f"{total}.{field}") for field in ("exact", "huge")}
    return struct(
        *(
            (agg.over(window) if window else agg).alias(field)
            for field, agg in sums.items()
        )
    )


def round_double(value: str | Column) -> Column:
    """Round a double to two places using its shortest decimal representation."""
    return F.round(value, 2)


def round_total(total: str) -> Column:
    """Convert a total to a double rounded to two places."""
    return _round_with_fallback(
        f"{total}.exact", f"{total}.exact + {total}.huge", f"{total}.huge = 0"
    )


def rounded_mean(total: str, count: str) -> Column:
    """Divide a total by a count and round the result. Return null if the count is 0."""
    count = f"nullif({count}, 0)"
    return _round_with_fallback(
        f"{total}.exact / {count}",
        f"({total}.exact + {total}.huge) / {count}",
        f"{total}.huge = 0",
    )


def rounded_mean_change(
    total: str, count: str, previous_total: str, previous_count: str
) -> Column:
    """Subtract the previous mean from the current one, rounding only after the subtraction."""
    exact, overflow = (
        f"({total}.{field} / {count} - {previous_total}.{field} / {previous_count})"
        for field in ("exact", "huge")
    )
    return _round_with_fallback(exact, f"{exact} + {overflow}", f"{overflow} = 0")


def rounded_difference(high: str, low: str) -> Column:
    """Compute ``high - low`` in decimal arithmetic and round it, so 16.1 - 6.1 is exactly 10."""
    exact = f"try_cast({high} AS {_DECIMAL}) - try_cast({low} AS {_DECIMAL})"
    fits_decimal = f"greatest(abs({high}), abs({low})) < {_DECIMAL_LIMIT}"
    return _round_with_fallback(exact, f"{high} - {low}", fits_decimal)
