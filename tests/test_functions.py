"""Test the parsing, exact arithmetic, naming and UTC date/time functions."""

import random
import re
from collections import defaultdict
from datetime import UTC, date, datetime
from fractions import Fraction
from math import floor

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, unix_seconds

from skyledger.functions import exact, naming, parsing, utc
from tests.builders import make_df, collect_rows


def assert_maps(spark, column, cases: dict, data_type: str = "string"):
    input_df = make_df(
        spark, [(value,) for value in cases], f"x {data_type}"
    ).repartition(2)
    assert dict(collect_rows(input_df.select("x", column.alias("y")))) == cases


def round_half_away_from_zero(value: Fraction) -> float:
    return (-1 if value < 0 else 1) * floor(abs(value) * 100 + Fraction(1, 2)) / 100


def test_parse_number_accepts_only_finite_decimals(spark):
    valid = {
        " 3.5 ": 3.5,
        "+3.5": 3.5,
        "35e-1": 3.5,
        "-.5": -0.5,
        "5.": 5.0,
        "1E3": 1e3,
    }
    valid["0." + "3" * 40] = 1 / 3
    invalid = [
        None,
        "",
        " ",
        "n/a",
        "NaN",
        "inf",
        "--",
        "3,5",
        "3.5d",
        "3f",
        "0x1p3",
        "1e999",
    ]
    invalid += ["9" * 400, "1.2.3", "1-2", "3\n", "\t3", "٣", "1_0", "e5"]
    assert_maps(spark, parsing.parse_number("x"), valid | dict.fromkeys(invalid))


def test_parse_code_truncates_and_rejects_int32_overflow(spark):
    cases = {"3.0": 3, "3.9": 3, "-3.9": -3, "35e-1": 3, "2147483647.5": 2**31 - 1}
    cases |= {
        "-2147483648.5": -(2**31),
        "2147483648": None,
        "-2147483649": None,
        "x": None,
    }
    assert_maps(spark, parsing.parse_code("x"), cases)


def test_parse_timestamp_enforces_strict_format(spark):
    equivalent = ["2024-02-29T05:00", "2024-02-29T05:00:00", "2024-02-29T05:00Z"]
    equivalent += [
        "2024-02-29T10:30+05:30",
        "2024-02-28T23:00:00-06:00",
        "2024-02-29T04:30-00:30",
    ]
    invalid = [
        None,
        "",
        "n/a",
        "2023-02-29T05:00",
        "2024-13-01T07:00",
        "2024-02-29T24:00",
    ]
    invalid += ["2024-02-29", "0000-01-01T00:00", "12024-2-29T05:00", "2024-2-9T05:00"]
    invalid += [
        "2024-02-29T05:60",
        "2024-02-29T05:00:60",
        "2024-02-29 05:00",
        " 2024-02-29T05:00",
    ]
    invalid += ["2024-02-29T05:00\n", "2024-02-29T05:00:00.5", "2024-02-29T05:00+05"]
    invalid += [
        "2024-1-01 T05:00",
        "2024-1-1 xT05:00",
        "2024-01-1TT05:00",
        "2024-01-1 T05:00",
    ]
    cases = dict.fromkeys(
        equivalent, datetime(2024, 2, 29, 5, tzinfo=UTC)
    ) | dict.fromkeys(invalid)
    cases["1969-12-31T23:59:58Z"] = datetime(1969, 12, 31, 23, 59, 58, tzinfo=UTC)
    # This local time falls in the session time zone's DST gap.
    cases["2024-03-10T02:30"] = datetime(2024, 3, 10, 2, 30, tzinfo=UTC)
    assert_maps(spark, parsing.parse_timestamp("x"), cases)


def test_parse_timestamp_matches_python_on_fuzzed_input(spark):
    time_pattern = r"([01]\d|2[0-3]):[0-5]\d"
    timestamp_regex = re.compile(
        rf"\d{{4}}-\d\d-\d\dT{time_pattern}(:[0-5]\d)?(Z|[+-]{time_pattern})?", re.ASCII
    )

    def parse_epoch_seconds(text: str) -> int | None:
        try:
            timestamp = datetime.fromisoformat(
                text if timestamp_regex.fullmatch(text) else ""
            )
        except ValueError:
            return None
        return utc.to_micros(timestamp) // utc.MICROS

    rng, texts = random.Random(3), set()
    while len(texts) < 30_000:
        chars = list(
            "2024-01-01T05:00" + rng.choice(["", "", "", ":30", "Z", ":00-03:30"])
        )
        for _ in range(rng.randint(1, 3)):
            index = rng.randrange(len(chars))
            chars[index : index + rng.choice([0, 1, 1])] = rng.choice(
                [*"0129-+:TZ x\t٣", ""]
            )
        texts.add("".join(chars))
    assert_maps(
        spark,
        unix_seconds(parsing.parse_timestamp("x")),
        {t: parse_epoch_seconds(t) for t in texts},
    )


def test_is_json_object_requires_single_complete_object(spark):
    valid = ["{}", ' \n{"a": [1, {"b": null}]}\n', '{"a": 1, "a": 2}']
    # Synthetic malformed inputs.
    invalid = [
        None,
        "",
        "null",
        "5",
        '"x"',
        "[{}]",
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        '{"a": [1',
    ]
    invalid += [
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": [1,,2]}',
        '{"a": 1,}',
        '{"a": "b',
        '{"a": 01}',
    ]
    invalid += ['{"_city":"A"},{"_end_of_text":true}] junk']
    cases = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    assert_maps(spark, parsing.is_json_object("x"), cases)


def test_slugify_uses_full_unicode_lowercasing(spark):
    names = ["New York", " A  B ", "İSTANBUL", "ΟΔΟΣ", "A B"]
    assert_maps(
        spark,
        naming.slugify("x"),
        {name: name.lower().replace(" ", "_") for name in names},
    )


def test_archive_date_requires_valid_filename_and_date(spark):
    invalid = [
        "a_20230229.json",
        "a_20240229.JSON",
        "a_20240229.json.bak",
        "a20240229.json",
        "",
    ]
    cases = dict.fromkeys(["a_b_20240229.json", "_20240229.json"], date(2024, 2, 29))
    assert_maps(spark, naming.archive_date("x"), cases | dict.fromkeys(invalid))


def test_utc_functions_ignore_session_time_zone(spark):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 5, UTC),
        datetime(2024, 3, 10, 2, 30, tzinfo=UTC),
    ]
    timestamps += [datetime(2024, 11, 3, hour, 45, tzinfo=UTC) for hour in (0, 3, 4)]
    for column, reference_fn in [
        (utc.utc_date("x"), datetime.date),
        (utc.utc_hour("x"), lambda ts: ts.hour),
        (utc.format_utc_timestamp("x"), str),
        (naming.run_stamp("x"), lambda ts: f"{ts:%Y%m%d_%H%M%S}"),
    ]:
        assert_maps(
            spark, column, {ts: reference_fn(ts) for ts in timestamps}, "timestamp"
        )


def test_whole_hours_format_like_other_timestamps_in_any_year(spark):
    hours_df = spark.range(-17_259_900, 70_389_600, 87_649).union(
        spark.range(70_389_520, 70_389_540)
    )
    timestamps_df = hours_df.selectExpr(
        "timestamp_seconds(id * 3600) AS x", "x + INTERVAL 1 SECOND AS y"
    )
    for whole_hour, next_second in timestamps_df.select(
        utc.format_utc_timestamp("x"), utc.format_utc_timestamp("y")
    ).collect():
        assert whole_hour == next_second.replace(":00:01+", ":00:00+")


@pytest.mark.parametrize("partitions", [1, 7])
def test_sums_and_means_match_rational_arithmetic(spark, partitions):
    rng = random.Random(5)
    values = [
        (group, round(rng.uniform(-bound, bound), rng.choice(decimal_places)))
        for group, (bound, decimal_places) in enumerate(
            [(40, [1]), (40, [2, 3]), (1e7, [1, 5, 15])] * 100
        )
        for _ in range(rng.choice([1, 2, 4, 20]))
    ]
    values += [
        (-1, 1.005),
        (-2, -1.005),
        (-3, 0.0049999),
        (-3, 0.0000001),
        (-4, 0.004999999999999),
    ]
    groups = defaultdict(list)
    for group, value in values:
        groups[group].append(Fraction(repr(value)))
    totals_df = (
        make_df(spark, values, "g int, x double")
        .repartition(partitions)
        .groupBy("g", col("x") > 0)
        .agg(exact.exact_sum("x").alias("t"), count("*").alias("n"))
        .groupBy("g")
        .agg(exact.add_totals("t").alias("t"), F.sum("n").alias("n"))
    )
    result = totals_df.select("g", exact.round_total("t"), exact.rounded_mean("t", "n"))
    assert set(collect_rows(result)) == {
        (
            group,
            round_half_away_from_zero(sum(xs)),
            round_half_away_from_zero(sum(xs) / len(xs)),
        )
        for group, xs in groups.items()
    }


def test_handles_fill_values_that_overflow_decimal(spark):
    values_df = make_df(spark, [(9.96921e36,), (1.5,), (None,)], "x double")
    totals_df = values_df.agg(exact.exact_sum("x"), F.max("x"), F.min("x")).toDF(
        "t", "hi", "lo"
    )
    result = totals_df.withColumn(
        "f", exact.exact_formula("{0} + {1}", "hi", "lo")
    ).select(
        exact.rounded_mean("t", "2"),
        exact.rounded_difference("hi", "lo"),
        exact.round_total("f"),
    )
    assert collect_rows(result) == [(9.96921e36 / 2, 9.96921e36, 9.96921e36)]
