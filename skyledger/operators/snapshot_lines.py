"""Parse CSV snapshots that may have differing headers or be truncated by a partial write."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, regexp_extract_all, size

from skyledger.functions.parsing import (
    parse_code,
    parse_timestamp,
    parse_number,
    with_parsed,
)
from skyledger.operators.cleaning import REJECTION_REASON_SQL
from skyledger.schemas import READING_COLUMNS

# A quoted field may contain commas, newlines and escaped (doubled) quotes.
_FIELD_PATTERN = r'(?>"(?:[^"]++|"")*+"(?=,|\r?\n|\z)|[^,\n]*+)'
_LINE_PATTERN = rf"\G(?!\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\n?"


def _split_fields_sql(line_sql: str) -> str:
    """Build SQL that splits a line into unquoted fields, using a plain split if it has no quotes."""
    trimmed_sql = rf"trim(TRAILING '\r\n' FROM {line_sql})"
    unquote_sql = (
        """if(f LIKE '"%"', replace(substr(f, 2, length(f) - 2), '""', '"'), f)"""
    )
    quoted_split_sql = rf"transform(regexp_extract_all({trimmed_sql} || ',', r'\G({_FIELD_PATTERN}),'), f -> {unquote_sql})"
    return f"""if(contains({line_sql}, '"'), {quoted_split_sql}, split({trimmed_sql}, ','))"""


def parse_snapshots(files: DataFrame) -> DataFrame:
    """Parse each file into one typed row per data ``line``, matching columns by header name.

    Spark's CSV reader uses one header for all files and cannot detect a truncated last line, so
    files are read as text. ``reason`` holds the rejection reason, or null for a valid line.
    """
    positions_sql = ", ".join(
        f"nullif(int(array_position(header, '{name}')), 0) AS {name}"
        for name in READING_COLUMNS
    )
    lines = (
        with_parsed(files, lines=regexp_extract_all("body", lit(_LINE_PATTERN), 0))
        .transform(with_parsed, header=expr(_split_fields_sql("get(lines, 0)")))
        .transform(
            with_parsed, width=size("header"), at=expr(f"struct({positions_sql})")
        )
        .selectExpr("file_name", "width", "at", "posexplode(lines) AS (pos, line)")
        .filter("pos > 0")
        .transform(with_parsed, fields=expr(_split_fields_sql("line")))
        .select(
            "*",
            *(expr(f"get(fields, at.{c} - 1) AS {c}_text") for c in READING_COLUMNS),
        )
    )
    parsed = with_parsed(
        lines,
        city=expr("nullif(city_text, '')"),
        timestamp=parse_timestamp("timestamp_text", separator=" "),
        temperature_c=parse_number("temperature_c_text"),
        humidity_pct=parse_number("humidity_pct_text"),
        wind_speed_kmh=parse_number("wind_speed_kmh_text"),
        precipitation_mm=parse_number("precipitation_mm_text"),
        weather_code=parse_code("weather_code_text"),
        anomaly_flag=expr("map('True', true, 'False', false)[anomaly_flag_text]"),
    )
    reason_sql = rf"""
        CASE WHEN NOT endswith(line, '\n') THEN 'cut_off'
             WHEN size(fields) <> width THEN 'field_count'
             ELSE coalesce({REJECTION_REASON_SQL}, if(anomaly_flag IS NULL, 'no_flag', NULL))
        END AS reason"""
    return parsed.selectExpr("file_name", "pos", "line", *READING_COLUMNS, reason_sql)
