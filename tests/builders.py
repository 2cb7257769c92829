"""Helpers for building small test inputs and inspecting results."""

import json
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from skyledger import schemas
from skyledger.settings import Workspace
from tests.awkward_data import to_arrow_table

# Hour 0 falls on a boundary between the time blocks that series are split into.
START = datetime(2024, 2, 1, tzinfo=UTC)


def at_hour(hours: float) -> datetime:
    """Return the timestamp ``hours`` hours after ``START``."""
    return START + timedelta(hours=hours)


def format_api_time(hours: float) -> str:
    """Return ``at_hour(hours)`` in the API's timestamp format."""
    return f"{at_hour(hours):%Y-%m-%dT%H:%M}"


def make_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(rows, schema))


def history(spark: SparkSession, readings: list[tuple]) -> DataFrame:
    """Build a history DataFrame from ``(city, hour, temperature[, wind[, precipitation]])``."""
    rows = []
    for row_id, (city, hour, temperature, *optional) in enumerate(readings, start=1):
        wind, precipitation = [*optional, *(5.0, 0.0)[len(optional) :]]
        out_of_range = int(not -90 <= temperature <= 60)
        rows.append(
            (
                row_id,
                city,
                at_hour(hour),
                temperature,
                50.0,
                wind,
                precipitation,
                1,
                out_of_range,
                at_hour(hour),
            )
        )
    return make_df(spark, rows, schemas.HISTORY_SCHEMA)


def make_clean_batch(spark: SparkSession, readings: list[tuple]) -> DataFrame:
    """Build a clean batch from ``(city, hour, temperature)``."""
    rows = [
        (city, at_hour(hour), t, None, 5.0, None, None, t > 60)
        for city, hour, t in readings
    ]
    return make_df(spark, rows, schemas.CLEAN_BATCH_SCHEMA)


def make_feed(spark: SparkSession, records: list[tuple]) -> DataFrame:
    """Build feed rows from ``(reading_id, city, hour, temperature[, wind[, fetch hour]])``."""
    rows = []
    for reading_id, city, hour, temperature, *optional in records:
        wind, fetch_hour = [*optional, *(5.0, hour)[len(optional) :]]
        raw_values = (
            format_api_time(hour),
            str(temperature),
            None,
            str(wind),
            None,
            None,
        )
        rows.append((reading_id, 1, at_hour(fetch_hour), city, *raw_values))
    return make_df(spark, rows, schemas.FEED_SCHEMA)


def make_payload(
    city: str | None, temperatures: dict[float, object], **extra_fields: object
) -> str:
    """Build a JSON payload of hourly temperatures, omitting ``_city`` if ``city`` is None."""
    hourly = {
        "time": [format_api_time(hour) for hour in temperatures],
        "temperature_2m": list(temperatures.values()),
        "wind_speed_10m": [5.0] * len(temperatures),
    }
    return json.dumps(
        {"hourly": hourly, **extra_fields, **({} if city is None else {"_city": city})}
    )


def read_quarantine(spark: SparkSession, workspace: Workspace, kind: str) -> DataFrame:
    return spark.read.parquet(f"{workspace.quarantine}/{kind}")


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, preserving order and converting timestamps to UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    return list(
        zip(*(_normalise_timestamps(column.to_pylist()) for column in table.columns))
    )


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect rows into a multiset for order-insensitive comparison."""
    return Counter(collect_rows(df, *columns))


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the physical plans of queries run in the block. The list is populated on exit."""

    def get_recent_executions() -> list:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        store = spark._jsparkSession.sharedState().statusStore()
        recent = store.executionsList(max(0, store.executionsCount() - 50), 50)
        return [recent.apply(index) for index in range(recent.size())]

    plans = []
    prior_ids = {execution.executionId() for execution in get_recent_executions()}
    yield plans
    max_prior_id = max(prior_ids, default=-1)
    plans += [
        execution.physicalPlanDescription()
        for execution in get_recent_executions()
        if execution.executionId() > max_prior_id
    ]


def _normalise_timestamps(values: list) -> list:
    return [
        value.astimezone(UTC) if isinstance(value, datetime) else value
        for value in values
    ]
