"""Build weather API requests and report on their outcomes."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    element_at,
    expr,
    lit,
    max_by,
    when,
)

from skyledger.functions.parsing import is_json_object, with_parsed
from skyledger.functions.utc import period_start
from skyledger.operators.cleaning import keep_first
from skyledger.settings import RequestSettings, RetryPolicy

REQUEST_KEY = ["run_at", "location_id"]


def build_requests(
    locations: DataFrame, settings: RequestSettings = RequestSettings()
) -> DataFrame:
    """Build one request per location, without validating its name or coordinates.

    A location's non-null ``past_days`` overrides the default in ``settings``.
    """
    past_days = lit(settings.past_days)
    if "past_days" in locations.columns:
        past_days = coalesce(col("past_days").cast("int"), past_days)
    return locations.select(
        "location_id",
        col("name").alias("city"),
        "latitude",
        "longitude",
        lit(",".join(settings.variables)).alias("hourly"),
        past_days.alias("past_days"),
        lit(settings.forecast_days).alias("forecast_days"),
        lit("UTC").alias("timezone"),
    )


def is_success() -> Column:
    """Check whether a response has status 200 and a body that is one complete JSON object."""
    return expr("http_status <=> 200") & is_json_object("body")


def record_count(body_col: str = "body") -> Column:
    """Return the length of a payload's ``hourly.time`` array, or 0 if it is missing."""
    times = f"from_json({body_col}, 'hourly struct<time: array<string>>').hourly.time"
    return expr(f"coalesce(array_size({times}), 0)")


def resolve_requests(
    requests: DataFrame, responses: DataFrame, policy: RetryPolicy = RetryPolicy()
) -> DataFrame:
    """Resolve each request to its first successful response, or otherwise its last error.

    All failures are retried, including client errors, and an attempt with no response counts as
    a failure. A ``_city`` field is appended to the payload in ``body``, which is otherwise the
    raw API response.
    """
    eligible = responses.filter(col("attempt").between(1, policy.attempts))
    first_success_or_last_failure = [
        desc("success"),
        expr("if(success, attempt, -attempt)"),
    ]
    error_sql = f"""
        CASE WHEN success OR attempt < {policy.attempts} THEN NULL
             WHEN http_status = 200 THEN 'the body is not a JSON object'
             ELSE concat_ws(': ', coalesce('status ' || http_status, 'no answer'), body)
        END AS error"""
    classified = with_parsed(eligible, success=is_success())
    final_attempts = keep_first(
        classified, first_success_or_last_failure, REQUEST_KEY
    ).select(
        *REQUEST_KEY,
        "success",
        "attempt",
        when(col("success"), record_count()).alias("hourly_records"),
        expr(error_sql),
        when(col("success"), _strip_closing_brace("body")).alias("opened"),
    )
    city_suffix = "substr(to_json(named_struct('_city', city), map('ignoreNullFields', 'false')), 2)"
    backoff_totals = accumulate(
        policy.wait_before(n) for n in range(1, policy.attempts + 1)
    )
    attempts = expr(f"if(success, attempt, {policy.attempts})")
    # Force a sort-merge join: bodies compress so well that Spark would otherwise underestimate
    # their size and broadcast them.
    return requests.join(final_attempts.hint("merge"), REQUEST_KEY, "left").select(
        *REQUEST_KEY,
        "city",
        expr("coalesce(success, false) AS fetched"),
        attempts.alias("attempts"),
        element_at(lit([round(s) for s in backoff_totals]), attempts).alias(
            "backoff_seconds"
        ),
        "hourly_records",
        expr("if(success, NULL, coalesce(error, 'no answer')) AS error"),
        expr(f"opened || {city_suffix} AS body"),
    )


def _strip_closing_brace(body_col: str) -> Column:
    """Strip a JSON object's closing brace and add a comma if needed, so a field can be appended."""
    json_prefix = rf"regexp_extract({body_col}, r'(?s)\{{.*(?=\}})', 0)"
    has_fields = f"""contains({body_col}, '"')"""
    return expr(f"{json_prefix} || if({has_fields}, ',', '')")


def request_counts() -> list[Column]:
    """Return aggregates that count requested, fetched and skipped locations and hourly records."""
    return [
        expr("count(*) AS requested"),
        expr("count_if(fetched) AS fetched"),
        expr("count_if(NOT fetched) AS skipped"),
        expr("coalesce(sum(hourly_records), 0) AS hourly_records"),
    ]


def find_failing_locations(outcomes: DataFrame) -> DataFrame:
    """Return the locations whose latest request failed.

    Includes the number of consecutive failed runs, when they started and the last error.
    """
    # Each window partition holds one row per run, regardless of the number of locations.
    last_fetched = expr("max(if(fetched, run_at, NULL))").over(
        Window.partitionBy("location_id")
    )
    return (
        outcomes.withColumn("last_fetched_at", last_fetched)
        .filter("last_fetched_at IS NULL OR run_at > last_fetched_at")
        .groupBy("location_id", "city", "last_fetched_at")
        .agg(
            count("*").alias("failed_runs"),
            F.min("run_at").alias("failing_since"),
            max_by("error", "run_at").alias("last_error"),
        )
    )


def classify_attempts(responses: DataFrame) -> DataFrame:
    """Select the metadata of logged responses, replacing the body with a ``success`` flag."""
    metadata_cols = [
        *REQUEST_KEY,
        "attempt",
        "received_at",
        "http_status",
        "elapsed_ms",
    ]
    return responses.select(*metadata_cols, is_success().alias("success"))


def fetch_health(attempts: DataFrame, minutes: int = 5) -> DataFrame:
    """Compute outcome counts, retry counts and maximum latency per ``minutes``-long interval.

    Expects attempts that are already classified and deduplicated.
    """
    return attempts.groupBy(
        period_start("received_at", minutes * 60).alias("period_start")
    ).agg(
        expr("count(*) AS attempts"),
        expr("count_if(success) AS succeeded"),
        expr("count_if(http_status IS NULL) AS timeouts"),
        expr("count_if(http_status = 429) AS throttled"),
        expr("count_if(NOT success AND http_status <> 429) AS other_failures"),
        expr("count_if(attempt > 1) AS retries"),
        expr("max(elapsed_ms) AS max_elapsed_ms"),
    )
