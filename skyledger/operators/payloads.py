"""Validate JSON payloads, explode their parallel arrays and detect schema drift."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    count_distinct,
    expr,
    posexplode_outer,
)

from skyledger.functions.naming import archive_date
from skyledger.functions.parsing import parse_json_object, variant_string, with_parsed
from skyledger.operators.cleaning import cast_records
from skyledger.schemas import HOURLY_FIELDS, PAYLOAD_SCHEMA
from skyledger.session import setting
from skyledger.sources.scratch import materialize

IS_MALFORMED = "status IN ('unreadable', 'no_city', 'uneven')"


def inspect_payloads(payloads: DataFrame) -> DataFrame:
    """Parse each ``body`` and add its ``city``, ``hourly`` arrays, ``status`` and ``records``.

    The status is the first that applies: 'unreadable' (not one JSON object), 'no_city' (no text
    in ``_city``), 'uneven' (known arrays of different lengths), 'empty' (no records) or 'ok'.
    """
    lengths_sql = ", ".join(
        f"array_size(payload.hourly.{field})" for field in HOURLY_FIELDS
    )
    record_count_sql = f"coalesce(greatest({lengths_sql}), 0)"
    status_sql = f"""
        CASE WHEN payload IS NULL THEN 'unreadable'
             WHEN city IS NULL THEN 'no_city'
             WHEN least({lengths_sql}) < {record_count_sql} THEN 'uneven'
             WHEN {record_count_sql} = 0 THEN 'empty'
             ELSE 'ok'
        END"""
    return (
        with_parsed(payloads, payload=parse_json_object("body", PAYLOAD_SCHEMA))
        .withColumns(
            {"city": variant_string("payload._city"), "hourly": col("payload.hourly")}
        )
        .withColumn("status", expr(status_sql))
        .withColumn("records", expr(f"if({IS_MALFORMED}, NULL, {record_count_sql})"))
        .drop("payload")
    )


def classify_files(files: DataFrame) -> DataFrame:
    """Assign a status to each archive file; files with an invalid entry name are 'ignored'."""
    inspected = inspect_payloads(files.withColumn("archive_date", archive_date()))
    return inspected.selectExpr(
        "file_name",
        "archive_date",
        "if(archive_date IS NULL, 'ignored', status) AS status",
        "if(archive_date IS NULL, NULL, city) AS city",
        "if(archive_date IS NULL, NULL, records) AS records",
        "saved_at",
        "body",
    )


def unpack_payloads(payloads: DataFrame) -> DataFrame:
    """Explode payloads into one typed row per array position ``pos``, keeping the other columns.

    A payload without usable records yields one row with a null ``pos``, so a single pass over the
    JSON supports cleaning, counting and quarantine. ``reason`` flags malformed payloads and
    unparseable timestamps, and ``content`` then holds the full payload or the raw record.
    """
    array_exprs = (
        f"coalesce(hourly.{field}, array()) AS {field}" for field in HOURLY_FIELDS
    )
    metadata_cols = [
        column for column in payloads.columns if column not in ("body", "city")
    ]
    exploded = (
        inspect_payloads(payloads)
        .selectExpr(
            *metadata_cols,
            "city",
            f"if({IS_MALFORMED}, status, NULL) AS reason",
            f"if({IS_MALFORMED}, body, NULL) AS content",
            "if(status = 'ok', hourly, NULL) AS hourly",
        )
        .select(
            "*",
            posexplode_outer(arrays_zip(*map(expr, array_exprs))).alias(
                "pos", "record"
            ),
        )
        .select(*metadata_cols, "city", "reason", "content", "pos", "record.*")
    )
    is_invalid_time = "pos IS NOT NULL AND timestamp IS NULL"
    raw_record_sql = f"to_json(struct({', '.join(HOURLY_FIELDS)}))"
    error_cols = {
        "reason": expr(f"if({is_invalid_time}, 'bad_time', reason)"),
        "content": expr(f"if({is_invalid_time}, {raw_record_sql}, content)"),
    }
    return cast_records(exploded).withColumns(error_cols).drop(*HOURLY_FIELDS)


def hourly_records(unpacked: DataFrame) -> DataFrame:
    """Filter the output of :func:`unpack_payloads` to rows with an array position."""
    return unpacked.filter("pos IS NOT NULL").drop("reason", "content")


def payload_counts() -> list[Column]:
    """Return aggregates counting total and malformed payloads in :func:`unpack_payloads` output."""
    return [
        expr("count_if(coalesce(pos, 0) = 0) AS payloads"),
        expr("count_if(pos IS NULL AND reason IS NOT NULL) AS malformed_payloads"),
    ]


def schema_drift(files: DataFrame) -> DataFrame:
    """Count files, elements, nulls and distinct units per ``archive_date`` and hourly array."""
    payload = parse_json_object(
        "body", "hourly variant, hourly_units variant"
    ).try_cast(
        "struct<hourly: map<string, variant>, hourly_units: map<string, variant>>"
    )
    # Emit an extra null-field row per file, used to count the total files for each date.
    explode_fields_sql = (
        "explode(array_append(map_keys(payload.hourly), NULL)) AS field"
    )
    array_stats = (
        with_parsed(files, payload=payload)
        .filter("payload.hourly IS NOT NULL")
        .selectExpr("archive_date", "payload", explode_fields_sql)
        .transform(
            with_parsed,
            elements=expr("try_cast(payload.hourly[field] AS array<variant>)"),
            unit=variant_string("payload.hourly_units[field]"),
        )
        .filter("field IS NULL OR elements IS NOT NULL")
        .selectExpr(
            "archive_date",
            "field",
            "unit",
            "array_size(elements) AS length",
            "array_size(filter(elements, e -> e IS NULL OR is_variant_null(e))) AS nulls",
        )
    )
    field_counts = array_stats.groupBy("archive_date", "field").agg(
        count("*").alias("files_with"),
        F.sum("length").alias("elements"),
        F.sum("nulls").alias("null_elements"),
        count_distinct("unit").alias("units"),
    )
    # Without this setting, a duplicate key at any depth would make the whole file unparseable.
    with setting(files.sparkSession, "spark.sql.variant.allowDuplicateKeys", "true"):
        field_counts = materialize(field_counts)
    files_per_date = field_counts.filter("field IS NULL").selectExpr(
        "archive_date", "files_with AS files"
    )
    return (
        field_counts.filter("field IS NOT NULL")
        .join(files_per_date, "archive_date")
        .select(
            "archive_date",
            "field",
            col("field").isin(HOURLY_FIELDS).alias("known"),
            "files_with",
            expr("files - files_with AS files_without"),
            "elements",
            "null_elements",
            "units",
        )
    )
