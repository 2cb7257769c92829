"""Strict string parsers that return null for invalid input and never raise."""

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, from_json, inline, struct, when

_NUMBER_PATTERN = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *\z"
_HOUR_MINUTE_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)

# Sentinel field name, randomized so that it cannot collide with an input field.
_END_MARKER = f"end_{secrets.token_hex(16)}"


def parse_number(text: str) -> Column:
    """Parse a finite decimal number with optional sign, exponent and surrounding spaces.

    A plain cast would also accept ``NaN``, ``Infinity``, ``3.5d`` and hexadecimal. The first branch
    is a fast path for the short numbers that make up nearly all input.
    """
    number = f"try_cast({text} AS double)"
    is_simple_number = (
        f"octet_length({text}) < 20 AND trim(TRAILING '0.123456789-' FROM {text}) = ''"
    )
    return expr(f"""
        CASE WHEN {is_simple_number} THEN {number}
             WHEN {text} RLIKE r'{_NUMBER_PATTERN}' AND abs({number}) < double('inf') THEN {number}
        END""")


def parse_code(text: str) -> Column:
    """Parse a number and truncate it to an integer. Return null if it does not fit in 32 bits."""
    return parse_number(text).try_cast("int")


def parse_timestamp(text: str, separator: str = "T") -> Column:
    """Parse ``yyyy-MM-ddTHH:mm[:ss]`` with an optional ``Z`` or ``+/-HH:mm`` offset (default UTC).

    Each field is read from a fixed position, which is several times faster than a formatter and
    independent of the session time zone. Whole hours without seconds or an offset, the format the
    service returns, use a map lookup instead of a regular expression.
    """
    pattern = (
        rf"\A\d{{4}}-\d\d-\d\d{separator}{_HOUR_MINUTE_PATTERN}"
        rf"(?::[0-5]\d)?(?:Z|[+-]{_HOUR_MINUTE_PATTERN})?\z"
    )

    def hhmm_to_seconds(position: int) -> str:
        hours, minutes = (
            f"int(substr({text}, {start}, 2))" for start in (position, position + 3)
        )
        return f"({hours} * 3600 + {minutes} * 60)"

    whole_hours = ", ".join(
        f"'{separator}{hour:02d}:00', {hour * 3600}" for hour in range(24)
    )
    seconds = f"if(substr({text}, 17, 1) = ':', int(substr({text}, 18, 2)), 0)"
    sign = f"substr({text}, -6, 1)"
    offset = f"CASE {sign} WHEN '+' THEN {hhmm_to_seconds(-5)} WHEN '-' THEN -{hhmm_to_seconds(-5)} ELSE 0 END"
    # The cast alone is lenient: it accepts one-digit months and days, and ignores trailing text.
    date_part = f"substr({text}, 1, 10)"
    has_dashes = f"substr({text}, 5, 1) = '-' AND substr({text}, 8, 1) = '-'"
    has_valid_chars = f"trim(TRAILING '0-213456789' FROM {date_part}) = ''"
    return expr(f"""
        CASE WHEN {text} >= '0001' AND {has_dashes} AND {has_valid_chars} THEN timestamp_seconds(
            unix_date(try_cast({date_part} AS date)) * 86400L + coalesce(
                map({whole_hours})[substr({text}, 11)],
                CASE WHEN {text} RLIKE r'{pattern}' THEN {hhmm_to_seconds(12)} + {seconds} - {offset} END))
        END""")


def is_json_object(text: str) -> Column:
    """Check whether the text is exactly one complete JSON object.

    Spark's parser stops after the first value and ignores trailing content. Wrapping the text in
    an array that ends with a sentinel forces it to parse the entire input.
    """
    wrapped = f"""concat('[', {text}, ',{{"{_END_MARKER}":true}}]')"""
    values = f"from_json({wrapped}, 'array<struct<{_END_MARKER}:boolean>>', {_STRICT_JSON_OPTIONS})"
    is_complete = f"size(v) = 2 AND get(v, 0) IS NOT NULL AND get(v, 1).{_END_MARKER}"
    return expr(f"coalesce(exists(array({values}), v -> {is_complete}), false)")


def parse_json_object(text: str, schema: str) -> Column:
    """Parse a JSON object using ``schema``. Mistyped fields and non-object input become null."""
    return when(is_json_object(text), from_json(text, schema))


def variant_string(variant: str) -> Column:
    """Extract a JSON string from a variant. Return null for any other JSON type."""
    return expr(
        f"CASE WHEN schema_of_variant({variant}) = 'STRING' THEN string({variant}) END"
    )


def with_parsed(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, evaluating each only once per row.

    Catalyst inlines a projected expression into every downstream filter on it. It does not inline
    through a generator, so the columns are produced by one that yields a single row.
    """
    parsed = struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", inline(array(parsed)))
