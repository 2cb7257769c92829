"""Backfill job that fetches only the lookback window each location needs to fill its gaps."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from skyledger.functions.utc import from_micros, to_micros, utc_date
from skyledger.operators.cleaning import clean
from skyledger.operators.payloads import unpack_payloads
from skyledger.operators.series import missing_hours
from skyledger.plans.extract import extract
from skyledger.plans.transform import quarantine_payloads
from skyledger.schemas import READING_COLUMNS
from skyledger.session import cached
from skyledger.settings import Settings, Workspace
from skyledger.sources.history import HistoryTable
from skyledger.sources.scratch import IntermediateTables, materialize
from skyledger.sources.service import HttpService, Service
from skyledger.sources.tables import empty_table

GAP_REPORT_SCHEMA = (
    "run_at timestamp, location_id bigint, city string, past_days int, fetched boolean, "
    "missing_before bigint, inserted bigint, missing_after bigint"
)


def fill_gaps(
    locations: DataFrame,
    workspace: Workspace,
    service: Service = HttpService(),
    run_at: datetime | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Fetch, archive, clean and load readings for locations with missing hours in the fetch range.

    Returns one ``GAP_REPORT_SCHEMA`` row per requested location. Only partitions in the range are
    read, and records outside the requested window are dropped. This is a no-op without gaps.
    """
    spark = locations.sparkSession
    request = settings.request
    run_at = from_micros(to_micros(run_at or datetime.now(UTC)))
    offsets = range(-request.past_days, request.forecast_days)
    days = [(run_at.date() + timedelta(offset)).isoformat() for offset in offsets]
    history = HistoryTable(spark, workspace.history)

    def find_gaps() -> DataFrame:
        return missing_hours(locations, history.read(days), run_at.date(), request)

    with IntermediateTables() as staging:
        backfill_df = staging.keep(
            locations.drop("past_days").join(find_gaps(), expr("name = city"))
        )
        if backfill_df.isEmpty():
            return empty_table(spark, GAP_REPORT_SCHEMA)
        responses_df, _ = extract(backfill_df, service, [run_at], workspace, settings)
        start_dates_df = backfill_df.select(
            "location_id", utc_date("first_missing").alias("since")
        )
        payloads_df = responses_df.filter("fetched").select(
            "run_at", "location_id", "body"
        )
        with cached(
            unpack_payloads(payloads_df.join(start_dates_df, "location_id"))
        ) as parsed_df:
            quarantine_payloads(
                parsed_df.drop("since"), workspace.quarantine, settings.strict
            )
            records_df = parsed_df.filter(
                (utc_date() >= col("since")) & history.on_days(days)
            )
            readings_df = clean(records_df, ["location_id", "pos"], settings.bounds)
            insert_counts = []
            history.load(
                readings_df.select("location_id", *READING_COLUMNS),
                inspect=lambda df: insert_counts.append(
                    staging.keep(df.groupBy("location_id").count())
                ),
            )
        return materialize(
            backfill_df.join(
                responses_df.select("run_at", "location_id", "fetched"), "location_id"
            )
            .join(insert_counts[0], "location_id", "left")
            .join(
                find_gaps().selectExpr("city", "missing_hours AS still_missing"),
                "city",
                "left",
            )
            .selectExpr(
                *("run_at", "location_id", "city", "past_days", "fetched"),
                "missing_hours AS missing_before",
                "coalesce(count, 0) AS inserted",
                "coalesce(still_missing, 0) AS missing_after",
            )
        )
