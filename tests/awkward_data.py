"""Generate a small edge-case test dataset. All data, including the corrupted text, is synthetic."""

import csv
import io
import json
import math
import random
from collections.abc import Iterator
from datetime import UTC, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from skyledger.schemas import HOURLY_FIELDS, INPUT_TABLE_SCHEMAS, READING_COLUMNS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}
EDGE_CASE_NAMES = [
    "Busy Port",
    "BUSY PORT",
    "busy_port",
    "",
    " ",
    ' Quay, "Old" ',
    "Two\nLines",
    "Two\r\nLines",
    "Café",
    "Café",
    "#a/b=c%20\\",
    "null",
    "Мыс \U0001f30a",
]
INVALID_NUMBERS = [
    None,
    "",
    "n/a",
    "NaN",
    "3,5",
    "3.5d",
    "1e999",
    "-inf",
    "0x1p3",
    "--",
    ".",
    "\t3",
]
EDGE_CASE_NUMBERS = [
    " 3.5 ",
    "+3.5",
    "35e-1",
    "5.",
    ".5",
    "-0.0",
    "60",
    "60.1",
    "-90",
    "-999",
    "3e9",
]
INVALID_TIMES = [
    None,
    "",
    "2024-02-30T05:00",
    "2024-02-28T24:00",
    "2024-02-28 05:00",
    "2024-02-28",
]
MALFORMED_BODIES = [
    "",
    "null",
    "[{}]",
    '"text"',
    "{} {}",
    '{"_city": "a"} x',
    "{'_city': 'a'}",
    "<html>",
]
END = datetime(2024, 3, 2, tzinfo=UTC)
HOUR = timedelta(hours=1)


class EdgeCaseRandom(random.Random):
    def mostly(self, default: object, *edge_cases: object, odds: float = 0.1) -> object:
        """Return a random edge case with probability ``odds``, otherwise ``default``."""
        return self.choice(edge_cases) if self.random() < odds else default


def to_arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    """Convert rows to an Arrow table using a flat Spark DDL schema."""
    fields = [
        (name, ARROW_TYPES[dtype]) for name, dtype in map(str.split, schema.split(","))
    ]
    names = [name for name, _ in fields]
    return pa.Table.from_pylist(
        [dict(zip(names, row)) for row in rows], pa.schema(fields)
    )


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write every input table to ``folder`` as Parquet. Omitted tables are written empty."""
    for name, schema in INPUT_TABLE_SCHEMAS.items():
        pq.write_table(
            to_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every input table, in random order."""
    rng = EdgeCaseRandom(seed)
    locations = _generate_locations(rng)
    tables = {
        "locations": locations,
        "api_responses": _generate_responses(rng, [row[0] for row in locations]),
        "raw_files": _generate_files(rng),
        "raw_readings": _generate_feed(rng),
        "snapshot_files": _generate_snapshots(rng),
        "weather_history": _generate_history(rng),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def _generate_locations(rng: EdgeCaseRandom) -> list[tuple]:
    def generate_coordinates() -> tuple[float, float]:
        near_date_line = rng.uniform(-0.3, 0.3), rng.choice([-1, 1]) * rng.uniform(
            179.7, 180
        )
        near_pole = rng.uniform(89.7, 90), rng.uniform(-180, 180)
        return rng.mostly(near_date_line, near_pole, odds=0.3)

    locations = list(zip(EDGE_CASE_NAMES, [None, 91.0, 0.0], [5.0, 0.0, -180.5]))
    locations += [(name, *generate_coordinates()) for name in EDGE_CASE_NAMES[:-1]]
    locations += [(None, 90.0, 0.0), ("Pole", 90.0, 77.0), (None, -90.0, -7.5)]
    locations += [("Busy Port", 0.0, 180.0), ("Line", 0.0, -180.0)]
    return [(7 * index - 20, *row) for index, row in enumerate(locations)]


def _generate_timestamps(rng: EdgeCaseRandom, hours: int) -> Iterator[datetime]:
    """Yield hourly timestamps with occasional gaps and off-the-hour values."""
    hour = END - hours * HOUR
    while hour < END:
        off_hour = hour + timedelta(minutes=30, microseconds=7)
        yield from rng.mostly([hour], [hour, off_hour], [off_hour], odds=0.03)
        hour += rng.mostly(1, *[3, 6, 7] * 12, 200, odds=0.03) * HOUR


def _generate_measures(rng: EdgeCaseRandom, hours: int) -> Iterator[tuple]:
    """Yield a time series with a daily cycle, stuck-sensor periods, spikes and sentinel values."""
    temperature, rain, stuck_remaining = 0.0, 0.0, 0
    for ts in _generate_timestamps(rng, hours):
        stuck_remaining = max(stuck_remaining - 1, 0) or rng.mostly(
            0, *[4, 5, 30] * 20, 400, odds=0.03
        )
        if not stuck_remaining:
            seasonality = 6 * math.sin(ts.hour / 3.8) + 12 * math.sin(
                ts.toordinal() / 5
            )
            temperature = round(
                8 + seasonality + rng.gauss(0, 1), rng.choice([0, 1, 1, 3, 7])
            )
        spike = 0 if stuck_remaining else rng.mostly(0, 12, -12, 900, odds=0.03)
        rain = rng.choice([0.0, 0.1, 2.005, 9.5]) if rain or rng.random() < 0.1 else 0.0
        yield (
            ts,
            round(temperature + spike, 7),
            rng.choice([None, -1.0, 255.0, 40.5, 71.0, 88.125]),
            rng.mostly(rng.choice([3.0, 8.005]), -1.0, 40.0, 95.0, odds=0.04),
            rng.mostly(rain, None, -0.1),
            rng.choice([None, 0, 3, 61, 255]),
        )


def _generate_history(rng: EdgeCaseRandom) -> list[tuple]:
    hours_per_city = [1700, 700, 1, 30, *[260] * 9]
    readings = [
        (city, *row)
        for city, n in zip(EDGE_CASE_NAMES, hours_per_city)
        for row in _generate_measures(rng, n)
    ]
    readings += [
        ("Constant", ts, 5.1, None, 5.1, None, None)
        for ts in _generate_timestamps(rng, 99)
    ]
    near_epoch = [
        datetime(1969, 12, 31, 21, 30, tzinfo=UTC),
        datetime(1970, 1, 1, 2, tzinfo=UTC),
    ]
    readings += [("Old", ts, 1.5, None, 2.0, 30.0, 1) for ts in near_epoch]
    rows = []
    for index, (city, ts, temperature, *other_measures) in enumerate(readings):
        flag = int(temperature > 60 or city == "" or rng.random() < 0.01)
        loaded_at = ts + rng.choice([-20, 3, 90]) * HOUR
        rows.append(
            (3 * index - 500, city, ts, temperature, *other_measures, flag, loaded_at)
        )
    return rows


def _generate_record(rng: EdgeCaseRandom, ts: datetime) -> list:
    """Generate a raw API record with a timestamp and five measures."""
    iso_time = f"{ts:%Y-%m-%dT%H:%M}"
    local_ts = ts.astimezone(timezone(timedelta(minutes=rng.choice([330, -300, -30]))))
    time_variants = [
        f"{iso_time}Z",
        f"{iso_time}:30",
        local_ts.isoformat(),
        local_ts.isoformat(timespec="minutes"),
    ]
    defaults = [
        rng.mostly(1.5, 14.205, odds=0.3),
        70,
        rng.mostly(4.0, 9.995, odds=0.3),
        0.2,
        61,
    ]
    measures = [
        rng.mostly(value, *INVALID_NUMBERS, *EDGE_CASE_NUMBERS) for value in defaults
    ]
    return [
        rng.mostly(iso_time, *time_variants, rng.choice(INVALID_TIMES), odds=0.3),
        *measures,
    ]


def _generate_records(rng: EdgeCaseRandom, fetched_at: datetime) -> list[list]:
    start = fetched_at.replace(minute=0) - 14 * HOUR
    return [
        _generate_record(rng, start + rng.mostly(hour, 0) * HOUR) for hour in range(22)
    ]


def _generate_feed(rng: EdgeCaseRandom) -> list[tuple]:
    rows = []
    for fetch_id in range(120):
        offset_hours = rng.choice([*range(-60, 40, 4), -9000]) + rng.choice([0, 0.25])
        fetched_at = END + offset_hours * HOUR
        city = rng.mostly("Busy Port", *EDGE_CASE_NAMES, None, "New", odds=0.6)
        for record in _generate_records(rng, fetched_at):
            values = [None if value is None else str(value) for value in record]
            rows += [
                (2 * len(rows) - 99, fetch_id, fetched_at, city, *values)
            ] * rng.mostly(1, 2, 5)
    return rows


def _generate_body(
    rng: EdgeCaseRandom, fetched_at: datetime, **extra_fields: object
) -> str:
    hourly = dict(zip(HOURLY_FIELDS, zip(*_generate_records(rng, fetched_at))))
    overrides = [
        {rng.choice(HOURLY_FIELDS): invalid}
        for invalid in (None, "x", {"a": [1]}, [1], [[1]] * 22)
    ]
    overrides += [{"Cloud.cover": [None, "null"]}, dict.fromkeys(hourly, [])]
    hourly |= rng.mostly({}, *overrides, odds=0.35)
    units = [
        {"temperature_2m": "°C"},
        {"temperature_2m": "°F", "time": 7},
        None,
        "none",
    ]
    payload = {
        "hourly_units": rng.choice(units),
        "hourly": rng.mostly(hourly, None, [hourly], {}),
    }
    text = json.dumps(payload | extra_fields, indent=rng.choice([None, 2]))
    return rng.mostly(
        rng.mostly(text, f"\n {text} \n"), text[:-9], "{ }", *MALFORMED_BODIES, odds=0.2
    )


def _generate_files(rng: EdgeCaseRandom) -> list[tuple]:
    rows = [("nothing_20200101.json", END, "")]
    invalid_suffixes = [
        "_20240230.json",
        "_20240301.JSON",
        "_20240301.json\n",
        "20240301.json",
    ]
    for index in range(90):
        saved_at = END + rng.choice([-9000, -30, -24, -6, 0, 6, 12]) * HOUR
        suffix = rng.mostly(f"_{saved_at:%Y%m%d}.json", *invalid_suffixes)
        body = _generate_body(
            rng, saved_at, _city=rng.choice([*EDGE_CASE_NAMES, None, 7])
        )
        rows.append((f"{rng.choice('aZé')}{index}{suffix}", saved_at, body))
    return rows


def _generate_responses(rng: EdgeCaseRandom, location_ids: list[int]) -> list[tuple]:
    outage_at = END + 48 * HOUR
    rows = [(0, outage_at, location_ids[0], 3, outage_at, 503, None, "down")]
    for run_at in (END - 6 * HOUR, END, END + 6 * HOUR):
        for location_id in [*location_ids, 9999]:
            for attempt in rng.choice([[1], [1, 2], [1, 2, 3, 4], [2, 3], [4], []]):
                received_at = run_at + timedelta(
                    seconds=rng.choice([0, 299, 300, 1000])
                )
                status = rng.mostly(200, None, 400, 429, 503, odds=0.5)
                response = (
                    status,
                    rng.choice([None, 5, 900]),
                    rng.mostly(_generate_body(rng, run_at), None),
                )
                row = (len(rows), run_at, location_id, attempt, received_at, *response)
                rows += [row] * rng.mostly(1, 2, odds=0.3)
    return rows


def _generate_snapshots(rng: EdgeCaseRandom) -> list[tuple]:
    rows = [
        ("cleaned_20240101_000000.csv", ""),
        ("cleaned_20240101_000001.csv", "city,timest"),
    ]
    for index in range(25):
        header = rng.sample([*READING_COLUMNS, "note"], rng.choice([9, 9, 8]))
        lines = [header]
        for hour in range(-8, 12):
            time = rng.mostly(str(END + hour * HOUR), "", "soon")
            flag = rng.mostly("False", "True", "True", "true", "", odds=0.2)
            values = [
                rng.choice(EDGE_CASE_NAMES),
                time,
                *_generate_record(rng, END)[1:],
                flag,
            ]
            fields = [dict(zip(READING_COLUMNS, values)).get(name) for name in header]
            lines.append(rng.mostly(fields, fields[1:], [*fields, "x"], []))
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="\n").writerows(lines)
        body = buffer.getvalue()[: rng.choice([None, None, -1, -30])]
        rows.append((f"cleaned_20240302_0000{index:02d}.csv", body))
    return rows
