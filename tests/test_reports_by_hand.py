"""Compare reports with hand-computed results, covering ties, boundaries, nulls and missing dates."""

from datetime import date, timedelta
from math import sqrt

from pyspark.sql.functions import lit
from pytest import approx

from skyledger import schemas
from skyledger.operators import climate, geography, quality, revisions
from skyledger.operators.fetching import find_failing_locations
from skyledger.operators.locations import validate_locations
from skyledger.operators.payloads import schema_drift
from skyledger.sources.archive import with_archive_date
from tests.builders import at_hour, make_feed, make_df, history, collect_rows


def day(offset: int) -> date:
    return date(2024, 2, 1) + timedelta(offset)


def make_daily_readings(city: str, temperatures: dict[int, float]) -> list[tuple]:
    return [
        (city, 24 * day_offset, temperature)
        for day_offset, temperature in temperatures.items()
    ]


def make_locations(spark, *locations):
    return make_df(
        spark,
        [(n, *location) for n, location in enumerate(locations, 1)],
        schemas.LOCATIONS_SCHEMA,
    )


def test_location_flags_are_independent(spark):
    locations = [
        ("A b", 90, -180),
        ("a_B", 90.01, 0),
        ("A b", 0, None),
        (" ", 0, 180.5),
    ]
    flags = validate_locations(
        make_locations(spark, *locations, (None, 0, 0), (None, 0, 0))
    )
    assert [row[2:] for row in sorted(collect_rows(flags))] == [
        ("a_b", False, False, False, True),
        ("a_b", False, True, False, True),
        ("a_b", False, True, True, True),
        ("_", True, True, False, False),
        (None, True, False, False, False),
        (None, True, False, False, False),
    ]


def test_schema_drift_counts_arrays_of_any_element_type(spark):
    # Synthetic edge-case payloads.
    bodies = [
        '{"hourly": {"time": [1], "x": [{"a": 1, "a": 2}], "y": [1, null]}}',
        '{"hourly": {"time": ["null", null], "x": "[1]"}, "hourly_units": {"time": "s", "x": "m"}}',
        '{"hourly": {"time": []}, "hourly_units": {"time": 5}}',
        '{"hourly": {}, "hourly_units": 7}',
        '{"hourly": [1]}',
        '{"hourly": {"time": [1]}',
    ]
    entries = [("a_20240201.json", at_hour(0), body) for body in bodies]
    files = make_df(spark, entries, schemas.PAYLOAD_FILES_SCHEMA)
    assert sorted(collect_rows(schema_drift(with_archive_date(files)))) == [
        (day(0), "time", True, 3, 1, 3, 1, 1),
        (day(0), "x", False, 1, 3, 1, 0, 0),
        (day(0), "y", False, 1, 3, 2, 1, 0),
    ]


def test_reconcile_compares_history_with_latest_fetch(spark):
    history_df = history(spark, [("A", hour, 1.0) for hour in range(3)])
    history_df = history_df.withColumn("loaded_at", lit(at_hour(1)))
    same_key_rows = [(1, "A", 0, 9, 5, 0), (2, "A", 0, 1, 5, 6), (3, "A", 0, 9, 5, 6)]
    other_rows = [
        (4, "A", 1, 1, 6),
        (5, "A", 2, 99),
        (6, "A", 3, 1),
        (7, "A", 24, 1),
        (8, "A", 4, "x"),
    ]
    assert sorted(
        collect_rows(
            revisions.reconcile(
                make_feed(spark, same_key_rows + other_rows), history_df
            )
        )
    ) == [
        ("A", day(0), 4, 1, 1, 2, 1),
        ("A", day(1), 1, 1, 0, 0, 0),
    ]


def test_forecast_error_deduplicates_rows_and_rounds_lead_time_up(spark):
    actuals = [(1, "A", 10, 0, 5, 10), (2, "A", 10, 5, 5, 12), (3, "A", 10, 7, 5, 12)]
    ignored = [(4, "A", 10, 61, 5, 13), (5, "A", 10, 99, 5, 9), (6, "A", 11, 1, 5, 9)]
    forecasts = [(7, "A", 10, 8, 5, 8.5)] * 2 + [
        (8, "A", 10, 1, 5, 8),
        (9, "A", 10, 5, 5, 9),
    ]
    errors = revisions.forecast_error_by_lead(
        make_feed(spark, actuals + ignored + forecasts)
    )
    assert sorted(collect_rows(errors)) == [
        (1, 1, 0, 0, 0),
        (2, 2, -0.5, 3.5, approx(sqrt(12.5))),
    ]


def test_failing_locations_count_only_failures_since_last_success(spark):
    run_patterns = {1: "x.xx", 2: "xxx.", 3: "xxxx"}
    outcomes = [
        (at_hour(run), location_id, "A", status == ".", f"error {run}")
        for location_id, pattern in run_patterns.items()
        for run, status in enumerate(pattern)
    ]
    schema = "run_at timestamp, location_id bigint, city string, fetched boolean, error string"
    assert sorted(
        collect_rows(find_failing_locations(make_df(spark, outcomes, schema)))
    ) == [
        (1, "A", at_hour(1), 2, at_hour(2), "error 3"),
        (3, "A", None, 4, at_hour(0), "error 3"),
    ]


def test_profile_treats_bounds_as_inclusive(spark):
    readings = [
        ("A", 0, 60.0, 0.0, None),
        ("A", 1, 60.1, -0.1, None),
        ("B", 0, -90.0, -0.0, None),
    ]
    assert sorted(
        row[1:]
        for row in collect_rows(quality.profile_history(history(spark, readings)))
    ) == [
        ("humidity_pct", 3, 0, 1, 50, 50, 0),
        ("precipitation_mm", 3, 3, 0, None, None, 0),
        ("temperature_c", 3, 0, 3, -90, 60.1, 1),
        ("weather_code", 3, 0, 1, 1, 1, 0),
        ("wind_speed_kmh", 3, 0, 2, -0.1, 0, 1),
    ]


def test_single_wind_outlier_requires_eighteen_readings(spark):
    sample_sizes = {"Enough": 18, "Few": 17, "Single": 1}
    readings = [
        (city, n, 99.0, 18.0 * (n == 0))
        for city, size in sample_sizes.items()
        for n in range(size)
    ]
    readings += [("Calm", n, 1.0, 0.1) for n in range(30)]
    anomalies = quality.find_wind_anomalies(history(spark, readings))
    assert collect_rows(anomalies) == [
        ("Enough", at_hour(0), 18, 1, approx(sqrt(18)), approx(17 / sqrt(18)))
    ]


def test_weather_code_mode_breaks_ties_by_severity(spark):
    values = [(0, 50.01, 0.005, 3), (1, 50.0, -1.0, 61), (2, None, 1.0, None)]
    readings = [
        (
            hour,
            "A",
            at_hour(hour),
            99.0,
            humidity,
            float(hour),
            rain,
            code,
            1,
            at_hour(0),
        )
        for hour, humidity, rain, code in [
            *values,
            (3, None, None, None),
            (24, None, None, None),
        ]
    ]
    assert sorted(
        collect_rows(
            climate.daily_conditions(make_df(spark, readings, schemas.HISTORY_SCHEMA))
        )
    ) == [
        ("A", day(0), 4, 2, 50.01, 1.5, 3.0, 0.01, 61),
        ("A", day(1), 1, 0, None, 24.0, 24.0, None, None),
    ]


def test_rollup_weights_readings_equally(spark):
    readings = [
        ("A", -745, 0.0),
        ("A", 0, 1.0),
        ("A", 1, 1.01),
        ("B", 0, 4.0),
        ("B", 1, 99.0),
    ]
    rollup = collect_rows(climate.period_rollup(history(spark, readings)))
    assert {row[:2]: row[2:4] for row in rollup} == {
        **{
            (city, period): (1, 0.0)
            for city in ("A", None)
            for period in ("2023", "2023-12")
        },
        **{("A", period): (2, 1.01) for period in ("2024", "2024-02")},
        **{("B", period): (1, 4.0) for period in ("2024", "2024-02", "all")},
        **{(None, period): (3, 2.0) for period in ("2024", "2024-02")},
        ("A", "all"): (3, 0.67),
        (None, "all"): (4, 1.5),
    }


def test_missing_dates_do_not_extend_rolling_window(spark):
    history_df = history(
        spark,
        make_daily_readings("A", {0: 1.0, 6: 4.0, 7: 9.0, 20: 2.0}) + [("A", 1, 2.0)],
    )
    assert sorted(
        row[1:] for row in collect_rows(climate.rolling_temperatures(history_df))
    ) == [
        (day(0), 1, 1.5, 1.5, 1, 2),
        (day(6), 2, 4, 2.33, 1, 4),
        (day(7), 2, 9, 6.5, 4, 9),
        (day(20), 1, 2, 2, 2, 2),
    ]


def test_tied_temperature_record_keeps_earliest_date(spark):
    history_df = history(
        spark,
        make_daily_readings("A", {0: 5.0, 1: 5.0, 2: 99.0, 5: 6.0}) + [("A", 121, 4.0)],
    )
    assert sorted(collect_rows(climate.record_days(history_df))) == [
        ("A", day(5), "high", 6, 5, day(0)),
        ("A", day(5), "low", 4, 5, day(0)),
    ]


def test_warm_spell_ends_at_missing_date_or_value_equal_to_threshold(spark):
    warm_days = {0: 11.0, 1: 13.0, 2: 12.0, 3: 10.0, 4: 20.0, 5: 20.0, 7: 20.0}
    history_df = history(
        spark, make_daily_readings("A", warm_days | dict.fromkeys(range(8, 31), 1.0))
    )
    assert collect_rows(climate.warm_spells(history_df)) == [
        ("A", day(0), day(2), 3, 10, 13)
    ]


def test_degree_days_use_midpoint_of_daily_min_and_max(spark):
    readings = make_daily_readings("A", {-1: 18.0, 0: 0.0, 5: -0.01, 9: 20.5})
    readings += [("A", 121, 30.0), ("A", 122, 29.0)]
    assert sorted(collect_rows(climate.degree_days(history(spark, readings)))) == [
        ("A", "2024-01", 1, 0, 0, 0),
        ("A", "2024-02", 3, 1, 21.01, 2.5),
    ]


def test_daytime_ranking_uses_first_valid_location(spark):
    locations = make_locations(
        spark, ("A", 91, 0), ("A", 0, 7.5), ("A", 0, 0), ("B", 0, -7.5), ("C", 0, 180)
    )
    readings = [("A", 4, 50.0), ("A", 5, 2.0), ("A", 16, 2.008), ("A", 17, 50.0)]
    readings += [("B", 5, 50.0), ("B", 6, 2.0), ("C", 18, 1.0), ("Unlisted", 12, 9.0)]
    ranking = geography.daytime_ranking(history(spark, readings), locations)
    assert sorted(collect_rows(ranking)) == [
        ("A", 2, 2, 1),
        ("B", 1, 2, 1),
        ("C", 1, 1, 3),
    ]


def test_variance_is_pooled_within_cities(spark):
    locations = make_locations(spark, ("A", 0, 0), ("B", 0, -15))
    readings = [
        ("A", 23, 1.0),
        ("A", 47, 5.0),
        ("B", 0, 30.0),
        ("A", 1, 7.0),
        ("A", 25, 99.0),
    ]
    hourly_variance = geography.variance_by_local_hour(
        history(spark, readings), locations
    )
    assert sorted(collect_rows(hourly_variance)) == [
        (1, 1, 1, 7, None),
        (23, 3, 2, approx(12), approx(8)),
    ]


def test_grid_cell_weights_cities_equally(spark):
    locations = make_locations(spark, ("A", -0.5, 10), ("B", -1, 10.99), ("C", 90, 180))
    readings = [
        ("A", 0, 1.0),
        ("A", 1, 3.0),
        ("B", 0, 8.0),
        ("B", 24, 99.0),
        ("C", 0, 0.0),
    ]
    assert sorted(
        collect_rows(geography.grid_temperatures(history(spark, readings), locations))
    ) == [
        (-1, 10, day(0), 2, 5, 1, 8),
        (90, 180, day(0), 1, 0, 0, 0),
    ]
