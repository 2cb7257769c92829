"""Test cleaning and the six analyses against hand-computed results for edge-case payloads."""

import json
import random
from collections import Counter
from datetime import UTC, date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr, lit

from skyledger.operators import analyses, cleaning, payloads
from skyledger.plans.reports import RunReport
from tests.builders import (
    at_hour,
    collect_multiset,
    make_feed,
    make_df,
    history,
    make_payload,
    collect_rows,
)

JAN, MAR = date(2024, 1, 31), date(2024, 3, 1)
RECORDS = {
    "A": [
        ("2024-01-31T00:00", None, 5),
        ("2024-01-31T00:00", 6.1, 20),
        ("2024-01-31T00:00", 9.9, 1),
        ("2024-01-31T01:00", 16.1, 3),
        ("2024-01-31T02:00", "n/a", 3),
        ("2024-03-01T00:00", 60.0, 4),
        ("2024-03-01T01:00", 6.1, 4),
        ("2024-03-01T02:00", 60.1, 99),
    ],
    "B": [
        ("2024-01-31T00:00", -90.0, 20),
        ("2024-01-31T01:00", 1.0, None),
        ("2024-03-01T00:00", -90.1, 2),
    ],
}


def utc_datetime(day: date, hour: int) -> datetime:
    return datetime(day.year, day.month, day.day, hour, tzinfo=UTC)


@pytest.fixture(scope="module")
def records(spark):
    fields = ("time", "temperature_2m", "wind_speed_10m")
    documents = [
        {"_city": city, "hourly": {**dict(zip(fields, zip(*values))), "extra": [1]}}
        for city, values in RECORDS.items()
    ]
    bodies = [(json.dumps(document),) for document in [*documents, {"_city": "C"}]]
    return payloads.hourly_records(
        payloads.unpack_payloads(make_df(spark, bodies, "body string"))
    )


@pytest.fixture(scope="module")
def stored(spark, records):
    cleaned_df = cleaning.clean(records, ["pos"]).withColumn(
        "anomaly_flag", expr("int(anomaly_flag)")
    )
    return spark.createDataFrame(cleaned_df.toArrow())


def test_counts_account_for_every_record(records, stored):
    before = records.agg(*cleaning.record_counts()).first().asDict()
    after = stored.agg(*cleaning.reading_counts()).first().asDict()
    assert before == {"raw_rows": 11, "missing_measure": 3, "missing_key": 0}
    assert after == {"kept": 7, "flagged": 2, "cities": 2}
    assert RunReport(at_hour(0), **before, **after).duplicates == 1


EXPECTED = {
    "avg_daily_temp": [
        ("A", JAN, 11.1, 6.1, 16.1),
        ("A", MAR, 33.05, 6.1, 60.0),
        ("B", JAN, -90.0, -90.0, -90.0),
    ],
    "hottest_coldest_hours": [
        ("A", utc_datetime(JAN, 0), 6.1, "coldest"),
        ("A", utc_datetime(MAR, 0), 60.0, "hottest"),
        ("B", utc_datetime(JAN, 0), -90.0, "hottest"),
    ],
    "windiest_city_per_day": [("A", JAN, 20.0), ("B", JAN, 20.0), ("A", MAR, 99.0)],
    "monthly_temp_trend": [
        ("A", "2024-01", 11.1, None),
        ("A", "2024-03", 33.05, 21.95),
        ("B", "2024-01", -90.0, None),
    ],
    "hourly_temp_rank": [
        ("A", utc_datetime(MAR, 0), 60.0, 1),
        ("A", utc_datetime(JAN, 1), 16.1, 2),
        ("A", utc_datetime(JAN, 0), 6.1, 3),
        ("A", utc_datetime(MAR, 1), 6.1, 3),
        ("B", utc_datetime(JAN, 0), -90.0, 1),
    ],
    "high_variance_days": [("A", MAR, 53.9, 60.0, 6.1)],
}


@pytest.mark.parametrize("name", EXPECTED)
def test_analysis_returns_expected_rows_in_order(stored, name):
    assert collect_rows(analyses.standard_analyses()[name](stored)) == EXPECTED[name]


def test_high_variance_days_applies_threshold_and_sorts_by_range_descending(stored):
    assert collect_rows(analyses.high_variance_days(stored, 9.99), "temp_range_c") == [
        (53.9,),
        (10.0,),
    ]


@pytest.mark.parametrize("group_limit", [1, 100, 10_000])
def test_ranks_are_independent_of_group_limit(spark, group_limit):
    rng = random.Random(2)
    temperatures = [
        0.0,
        -0.0,
        7.0,
        7.0,
        7.0,
        -1.0,
        -0.95,
        *(rng.uniform(-3, 3) for _ in range(9)),
    ]
    readings = [
        (rng.choice("AAAAAAB"), hour, rng.choice(temperatures)) for hour in range(300)
    ]
    expected = [
        (
            city,
            at_hour(hour),
            t,
            1 + sum(c == city and other > t for c, _, other in readings),
        )
        for city, hour, t in readings
    ]
    ranked_df = analyses.hourly_temp_rank(history(spark, readings), group_limit)
    assert collect_rows(ranked_df) == sorted(
        expected, key=lambda row: (row[0], row[3], row[1])
    )


def test_extremes_are_exact_for_any_temperature_and_time(spark):
    rng = random.Random(3)
    temperatures = [
        0.0,
        0.3,
        0.1 + 0.2,
        0.001,
        -0.001,
        -0.0011,
        999.999,
        -999.999,
        1e36,
        -1e36,
    ]
    hours = [-600_000, -1, 0, 0.0001, 1, 719, 720, 721, 9_000]
    readings_by_city = {
        f"{i:03d}": [(hour, rng.choice(candidates)) for hour in rng.sample(hours, 6)]
        for i, candidates in enumerate(rng.sample(temperatures, 3) for _ in range(100))
    }
    expected = []
    for city, readings in readings_by_city.items():
        coldest, hottest = (
            min(readings, key=lambda r: (sign * r[1], r[0])) for sign in (1, -1)
        )
        for (hour, temperature), label in {
            coldest: "coldest",
            hottest: "hottest",
        }.items():
            expected.append((city, at_hour(hour), temperature, label))
    history_df = history(
        spark,
        [
            (city, *reading)
            for city, readings in readings_by_city.items()
            for reading in readings
        ],
    )
    unflagged_df = history_df.withColumn("anomaly_flag", lit(0))
    assert collect_rows(analyses.hottest_coldest_hours(unflagged_df)) == expected


def test_sql_analysis_binds_parameters_and_leaves_no_temp_view(spark, stored):
    query = "SELECT DISTINCT date FROM weather WHERE city = :city ORDER BY date DESC -- newest\n;"
    # The second value simulates a SQL injection attempt.
    analysis = analyses.sql_analysis(query, {"city": "B"}, {"city": "x' OR '1' = '1"})
    assert collect_rows(analysis(stored)) == [(MAR,), (JAN,)]
    assert not [
        view for view in spark.catalog.listTables() if view.name.startswith("weather")
    ]


def test_payload_statuses(spark):
    # Synthetic malformed payloads.
    bodies = {
        make_payload("A", {0: "junk"}): ("ok", 1),
        make_payload("A", {0: 1})[:-1]: ("unreadable", None),
        '{"_city": "A", "hourly": {"time": [1, NaN]}}': ("unreadable", None),
        '{"_city": 7, "hourly": {"time": [1], "precipitation": []}}': ("no_city", None),
        '{"_city": "7", "hourly": {"time": [1], "precipitation": []}}': (
            "uneven",
            None,
        ),
        '{"_city": "", "hourly": {"time": "x", "precipitation": [[], {}]}}': ("ok", 2),
        '{"_city": "A", "hourly": {"Time": [1], "time": []}}': ("empty", 0),
        '{"hourly": [], "_city": "A"}': ("empty", 0),
    }
    inspected_df = payloads.inspect_payloads(
        make_df(spark, [(body,) for body in bodies], "body string")
    )
    assert {
        row[0]: row[1:]
        for row in collect_rows(inspected_df, "body", "status", "records")
    } == bodies


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["A", "a", None]),
            st.integers(0, 2),
            st.sampled_from([1.5, 61.0, "n/a"]),
        ),
        min_size=8,
        max_size=30,
    )
)
def test_each_record_is_either_kept_or_rejected(spark, values):
    feed_rows = [(reading_id, *value) for reading_id, value in enumerate(values)]
    first_valid_by_key = {}
    for reading_id, city, hour, temperature in feed_rows:
        if city and temperature != "n/a":
            first_valid_by_key.setdefault(
                (city, at_hour(hour)), (reading_id, temperature)
            )
    duplicated_df = make_feed(spark, feed_rows[::-1] + feed_rows).repartition(3)
    cleaned_rows = collect_multiset(
        cleaning.clean_feed(duplicated_df), "city", "timestamp", "temperature_c"
    )
    assert cleaned_rows == Counter(
        (*key, temperature) for key, (_, temperature) in first_valid_by_key.items()
    )
    rejected_ids = [
        row[0]
        for row in collect_rows(
            cleaning.get_rejected_records(duplicated_df), "reading_id"
        )
    ]
    assert sorted(
        rejected_ids + [reading_id for reading_id, _ in first_valid_by_key.values()]
    ) == list(range(len(values)))
