"""Tests for the end-to-end job and its stages, using a stubbed network and synthetic bad payloads."""

import io
import json
import urllib.error
from collections import Counter
from dataclasses import dataclass, field
from datetime import date
from pathlib import Path
from urllib.parse import parse_qsl, urlsplit

import pytest

from skyledger import cli, schemas
from skyledger.operators.analyses import standard_analyses
from skyledger.operators.fetching import build_requests
from skyledger.plans.extract import extract, fetch, list_archive
from skyledger.plans.gaps import fill_gaps
from skyledger.plans.recovery import (
    rebuild_history,
    resume_from_snapshots,
    validate_files,
)
from skyledger.plans.run import RunAborted, run_job
from skyledger.plans.transform import MalformedInput
from skyledger.settings import RequestSettings, RetryPolicy, Settings, Workspace
from skyledger.sources.archive import Archive
from skyledger.sources.history import HistoryTable
from skyledger.sources.service import HttpService, RecordedService, http_get
from skyledger.sources.snapshots import read_snapshot_files
from skyledger.sources.tables import default_locations
from tests.builders import (
    at_hour,
    collect_multiset,
    executed_plans,
    make_df,
    history,
    make_payload,
    read_quarantine,
    collect_rows,
)

PAYLOAD_WITH_INVALID_TIME = make_payload(None, {0: 1.0, 1: 1.0}).replace("T01", "x")


@dataclass
class ScriptedResponses:
    """HTTP stub that returns each latitude's responses in order; ``None`` simulates a timeout."""

    answers: dict[float, list]
    calls: Counter = field(default_factory=Counter)

    def __call__(self, url: str, timeout: float) -> tuple[int, str]:
        latitude = float(dict(parse_qsl(urlsplit(url).query))["latitude"])
        response = self.answers[latitude][self.calls[latitude]]
        self.calls[latitude] += 1
        if response is None:
            raise TimeoutError(f"after {timeout} s")
        return response


def make_locations(spark, *names):
    rows = [
        (location_id, name, float(location_id), 0.0)
        for location_id, name in enumerate(names, start=1)
    ]
    return make_df(spark, rows, schemas.LOCATIONS_SCHEMA)


def make_recorded_service(spark, bodies: dict[tuple[int, int], str]) -> RecordedService:
    """Build a service that responds on the first attempt, from ``(run hour, location ID): body``."""
    responses = [
        (1, at_hour(hour), location_id, 1, at_hour(hour), 200, 5, body)
        for (hour, location_id), body in bodies.items()
    ]
    return RecordedService(make_df(spark, responses, schemas.RESPONSES_SCHEMA))


def readings(spark, workspace: Workspace) -> Counter:
    return collect_multiset(
        HistoryTable(spark, workspace.history).read(), *schemas.READING_COLUMNS
    )


def test_request_retries_with_backoff(spark):
    request = (
        build_requests(default_locations(spark))
        .filter("city = 'London'")
        .first()
        .asDict()
    )
    calls, delays = [], []
    service = HttpService(
        get=lambda *args: calls.append(args) or (404, "{}"), sleep=delays.append
    )
    assert len(list(service.attempts(request, RetryPolicy()))) == 3
    assert delays == [2.0, 4.0]
    url, timeout = calls[0]
    assert timeout == 15
    assert dict(parse_qsl(urlsplit(url).query)) == {
        "latitude": "51.5085",
        "longitude": "-0.1257",
        "hourly": "temperature_2m,relative_humidity_2m,wind_speed_10m,precipitation,weathercode",
        "past_days": "7",
        "forecast_days": "1",
        "timezone": "UTC",
    }


def test_http_get_returns_error_status_without_raising(monkeypatch):
    def raise_http_error(url, timeout):
        raise urllib.error.HTTPError(url, 429, "busy", {}, io.BytesIO(b"later"))

    monkeypatch.setattr("urllib.request.urlopen", raise_http_error)
    assert http_get("https://example.invalid", 1) == (429, "later")


def test_fetch_isolates_failures_per_location(spark):
    body = make_payload(None, {0: 1.0, 1: 2.0}, unknown={"kept": True})
    responses = {
        1: [None, (200, body[:-5]), (200, body)],
        2: [(200, "[]"), None, (503, "down")],
        3: [(200, " {} ")],
        4: [None] * 3,
    }
    service = HttpService(connections=2, get=ScriptedResponses(responses), sleep=float)
    outcomes = fetch(
        make_locations(spark, 'A "x"', "B", None, "D"), service, [at_hour(0)]
    )
    first_row, *other_rows = collect_rows(outcomes.orderBy("location_id"))
    assert first_row[:-1] == (at_hour(0), 1, 'A "x"', True, 3, 6, 2, None)
    assert json.loads(first_row[-1]) == json.loads(body) | {"_city": 'A "x"'}
    assert [row[2:] for row in other_rows] == [
        ("B", False, 3, 6, None, "status 503: down", None),
        (None, True, 1, 0, 0, None, '{"_city":null}'),
        ("D", False, 3, 6, None, "no answer: TimeoutError('after 15.0 s')", None),
    ]


def test_same_day_rerun_overwrites_only_refetched_files(spark, workspace):
    locations = make_locations(spark, "New York", "NEW YORK", "Other")
    original = make_payload(None, {0: 1.0})
    updated = make_payload(None, {0: 1.0, 1: 2.0})
    service = make_recorded_service(
        spark,
        {
            (0, 1): original,
            (0, 2): original,
            (0, 3): original,
            (6, 1): updated,
            (24, 3): updated,
        },
    )
    for hour in (0, 6, 24):
        extract(locations, service, [at_hour(hour)], workspace)
    assert sorted(collect_rows(list_archive(Archive(spark, workspace.archive)))) == [
        ("new_york_20240201.json", "New York", at_hour(6), 2, 3),
        ("other_20240201.json", "Other", at_hour(0), 1, 1),
        ("other_20240202.json", "Other", at_hour(24), 2, 1),
    ]
    assert collect_multiset(read_quarantine(spark, workspace, "requests"), "error") == {
        ("no answer",): 4
    }


def test_job_writes_all_outputs_and_is_idempotent(spark, workspace, tmp_path):
    bad_time_body = make_payload(None, {0: 9.0, 2: 70.0, 3: None, 4: 1.0}).replace(
        "T04:00", "T25:00"
    )
    uneven_body = '{"hourly": {"time": [1], "weathercode": []}}'
    valid_body = make_payload(None, {0: 1.0, 1: 2.0})
    bodies = {
        (0, 1): valid_body,
        (0, 2): uneven_body,
        (6, 1): bad_time_body,
        (12, 1): "{}",
    }
    job_kwargs = {
        "locations": make_locations(spark, " A, a ", "B"),
        "service": make_recorded_service(spark, bodies),
    }
    run_times = [at_hour(hour) for hour in (0, 6, 12, 18)]

    report = run_job(spark, workspace, run_times=run_times, **job_kwargs)
    counts = [
        (r.status, r.fetched, r.malformed_payloads, r.kept, r.inserted)
        for r in report.runs
    ]
    assert counts == [
        ("loaded", 2, 1, 2, 2),
        ("loaded", 1, 0, 2, 1),
        ("no_clean_rows", 1, 0, 0, 0),
        ("no_payloads", 0, 0, 0, 0),
    ]
    second_run = report.runs[1]
    assert (
        second_run.raw_rows,
        second_run.missing_measure,
        second_run.missing_key,
    ) == (4, 1, 1)
    assert second_run.flagged == 1
    assert Counter(export.status for export in report.exports) == {"ok": 12}
    exports = {path.name for path in Path(workspace.exports).iterdir()}
    assert exports == {
        f"{name}.{fmt}" for name in standard_analyses() for fmt in ("csv", "parquet")
    }
    quarantined = dict(
        collect_rows(read_quarantine(spark, workspace, "payloads"), "reason", "content")
    )
    assert (
        json.loads(quarantined["uneven"])["_city"] == "B"
        and "T25:00" in quarantined["bad_time"]
    )
    part_files = Path(workspace.snapshots).glob("cleaned=20240201_060000/*.csv")
    assert {
        line for part_file in part_files for line in part_file.read_text().splitlines()
    } == {
        ",".join(schemas.READING_COLUMNS),
        '" A, a ",2024-02-01 00:00:00+00:00,9.0,,5.0,,,False',
        '" A, a ",2024-02-01 02:00:00+00:00,70.0,,5.0,,,True',
    }

    stored_rows = collect_multiset(HistoryTable(spark, workspace.history).read())
    rerun_report = run_job(
        spark, workspace, run_times=run_times, analyse=False, **job_kwargs
    )
    assert not rerun_report.exports and not any(
        run.inserted for run in rerun_report.runs
    )
    assert (
        collect_multiset(HistoryTable(spark, workspace.history).read()) == stored_rows
    )

    incremental, resumed = (
        Workspace.under(str(tmp_path / name)) for name in ("in_turn", "resumed")
    )
    for run_at in run_times[:2]:
        run_job(spark, incremental, run_times=[run_at], analyse=False, **job_kwargs)
    assert not Path(incremental.exports).exists()
    resume_from_snapshots(read_snapshot_files(spark, workspace.snapshots), resumed)
    assert (
        readings(spark, incremental)
        == readings(spark, resumed)
        == readings(spark, workspace)
    )


@pytest.mark.parametrize(
    "body, settings, stop, message",
    [
        ("<html>", Settings(), RunAborted, "no_payloads"),
        (make_payload(None, {0: None}), Settings(), RunAborted, "no_clean_rows"),
        (
            PAYLOAD_WITH_INVALID_TIME,
            Settings(strict=True),
            MalformedInput,
            "1 malformed",
        ),
    ],
    ids=["no payloads", "no clean rows", "strict"],
)
def test_aborted_run_writes_no_history_or_exports(
    spark, workspace, body, settings, stop, message
):
    job_kwargs = {
        "locations": make_locations(spark, "A"),
        "service": make_recorded_service(spark, {(0, 1): body}),
    }
    with pytest.raises(stop, match=message):
        run_job(
            spark, workspace, run_times=[at_hour(0)], settings=settings, **job_kwargs
        )
    assert not Path(workspace.history).exists() and not Path(workspace.exports).exists()


def test_resumed_rebuild_reports_same_counts_as_full_rebuild(spark, workspace):
    entries = [
        ("b_20240202.json", at_hour(0), make_payload("A", {0: 2.0, 1: 2.0})),
        ("z_20240201.json", at_hour(5), make_payload("A", {0: 1.0})),
        ("a_20240201.json", at_hour(6), make_payload("A", {0: 3.0})),
        ("a_20240203.json", at_hour(7), "{"),
    ]
    files = make_df(spark, entries, schemas.PAYLOAD_FILES_SCHEMA)
    rebuild_history(files.filter("file_name LIKE '%01.json'"), workspace)
    assert sorted(collect_rows(rebuild_history(files, workspace))) == [
        (date(2024, 2, 1), 2, 0, 1, 1, 1),
        (date(2024, 2, 2), 1, 0, 2, 1, 2),
        (date(2024, 2, 3), 1, 1, 0, 0, 2),
    ]
    assert sorted(row[2] for row in readings(spark, workspace).elements()) == [1.0, 2.0]


def test_malformed_files_and_lines_are_quarantined_verbatim(spark, workspace):
    entries = [
        ("a_20240201.json", at_hour(0), '{"cut'),
        ("a_20240201.json.bak", at_hour(0), '{"cut'),
    ]
    validate_files(make_df(spark, entries, schemas.PAYLOAD_FILES_SCHEMA), workspace)
    quarantined_files = read_quarantine(spark, workspace, "files")
    assert collect_rows(quarantined_files, "status", "body") == [
        ("unreadable", '{"cut')
    ]

    values = "2024-02-01 00:00:00+00:00,1,2"
    reason_by_line = {
        f'5" Gauge,{values},False\r\n': None,
        f'"A\n""B"",",{values},True\n': None,
        f"C,{values}\n": "field_count",
        f"D,{values},maybe\n": "no_flag",
        f"E,{values},False": "cut_off",
    }
    body = "city,timestamp,temperature_c,wind_speed_kmh,anomaly_flag\r\n" + "".join(
        reason_by_line
    )
    files = make_df(
        spark, [("cleaned_20240201_000000.csv", body)], schemas.SNAPSHOT_FILES_SCHEMA
    )
    inserted = collect_rows(
        resume_from_snapshots(files, workspace), "city", "anomaly_flag"
    )
    assert sorted(inserted) == [('5" Gauge', 0), ('A\n"B",', 1)]
    quarantined_lines = collect_rows(
        read_quarantine(spark, workspace, "snapshot_lines"), "line", "reason"
    )
    assert dict(quarantined_lines) == {
        line: reason for line, reason in reason_by_line.items() if reason
    }
    assert resume_from_snapshots(files, workspace).isEmpty()


def test_cli_replays_directory_of_json_files(spark, workspace, tmp_path):
    replay_args = [
        "run",
        str(tmp_path),
        "--no-extract",
        "--no-analyze",
        "--day",
        "2024-02-01",
    ]
    assert cli.main(replay_args) == 1

    archive_dir = Path(workspace.archive)
    archive_dir.mkdir()
    (archive_dir / "a+b_100%_20240201.json").write_text(
        make_payload("A", {0: 1.0}).replace(",", ",\n")
    )
    (archive_dir / "a_20240202.json").write_text(make_payload("A", {1: 50.0}))
    (archive_dir / "a_20240201.json.bak").write_text(make_payload("A", {2: 3.0}))
    assert cli.main(replay_args) == 0
    assert [row[2] for row in readings(spark, workspace)] == [1.0]

    for command in (["resume"], ["rebuild"], ["reflag", "--bounds", "-5", "40"]):
        assert cli.main([*command, str(tmp_path)]) == 0
    assert sorted((row[2], row[-1]) for row in readings(spark, workspace)) == [
        (1.0, 0),
        (50.0, 1),
    ]
    assert cli.main(["analyse", str(tmp_path), "--formats", "json"]) == 0
    assert len(list(Path(workspace.exports).glob("*.json"))) == 6


@pytest.mark.parametrize(
    "command", ["run --no-fetch --no-analyse --day=2024-02-01", "rebuild"]
)
def test_cli_loads_files_spark_treats_as_hidden(spark, workspace, tmp_path, command):
    Path(workspace.archive).mkdir()
    cities = {"a": "A", "_b": " B", ".c": ".C", "": ""}
    for slug, city in cities.items():
        Path(workspace.archive, f"{slug}_20240201.json").write_text(
            make_payload(city, {0: 1.0})
        )
    assert cli.main([*command.split(), str(tmp_path)]) == 0
    assert {row[0] for row in readings(spark, workspace)} == set(cities.values())
    file_names = collect_multiset(
        Archive(spark, workspace.archive).payloads(), "file_name"
    )
    assert file_names == {(f"{slug}_20240201.json",): 1 for slug in cities}


def test_default_job_fetches_over_http_and_returns_results(spark, workspace):
    responses = {
        1: [(503, "down"), (200, make_payload(None, {0: 1.0, 1: 2.0}))],
        2: [None] * 3,
    }
    service = HttpService(get=ScriptedResponses(responses), sleep=float)
    report = run_job(
        spark, workspace, locations=make_locations(spark, "A", "B"), service=service
    )
    assert [(run.requested, run.fetched, run.inserted) for run in report.runs] == [
        (2, 1, 2)
    ]
    assert collect_rows(report.exports.read("avg_daily_temp")) == [
        ("A", date(2024, 2, 1), 1.5, 1.0, 2.0)
    ]


def test_cli_sets_fetch_range_and_variables(spark, workspace, tmp_path, monkeypatch):
    def echo_params(url, timeout):
        params = dict(parse_qsl(urlsplit(url).query))
        num_variables = len(params["hourly"].split(","))
        return 200, make_payload(
            None, {0: params["past_days"], 1: params["forecast_days"], 2: num_variables}
        )

    def run_job_with_stub(*args, **kwargs):
        return run_job(*args, **kwargs | {"service": HttpService(get=echo_params)})

    monkeypatch.setattr(cli, "run_job", run_job_with_stub)
    options = (
        "--past-days 30 --forecast-days 3 --variables temperature_2m wind_speed_10m"
    )
    assert cli.main(["run", str(tmp_path), "--no-analyse", *options.split()]) == 0
    assert {row[2] for row in readings(spark, workspace)} == {30.0, 3.0, 2.0}


def test_plan_size_does_not_grow_with_run_count(spark, tmp_path):
    def get_max_plan_length(num_runs: int) -> int:
        bodies = {
            (run, 1): make_payload(None, {run / 60: 1, (run + 1) / 60: 1})
            for run in range(num_runs)
        }
        service = make_recorded_service(spark, bodies)
        workspace = Workspace.under(f"{tmp_path}/{num_runs}")
        job_kwargs = {
            "locations": make_locations(spark, "A"),
            "service": service,
            "analyse": False,
        }
        with executed_plans(spark) as plans:
            report = run_job(
                spark, workspace, run_times=service.run_times(), **job_kwargs
            )
        assert [run.inserted for run in report.runs] == [2] + [1] * (num_runs - 1)
        return max(map(len, plans))

    assert get_max_plan_length(1_000) < 1.2 * get_max_plan_length(3)


def test_fill_gaps_requests_minimal_lookback(spark, workspace):
    settings = Settings(request=RequestSettings(past_days=1))
    hours_by_city = {"Whole": range(48), "Recent": range(46), "Down": range(1, 48)}
    stored_rows = [
        (city, hour, 1.0) for city, hours in hours_by_city.items() for hour in hours
    ]
    HistoryTable(spark, workspace.history).adopt(history(spark, stored_rows))

    def fake_get(url, timeout):
        params = dict(parse_qsl(urlsplit(url).query))
        body = make_payload(None, dict.fromkeys([0.5, 45, 45.5, 46, 48], 2.0))
        return (200 if params["past_days"] == "0" else 503), body

    locations = make_locations(spark, "Whole", "Recent", "Down", None, "Recent")
    service = HttpService(get=fake_get, sleep=float)
    assert sorted(
        collect_rows(fill_gaps(locations, workspace, service, at_hour(30), settings))
    ) == [
        (at_hour(30), 2, "Recent", 0, True, 2, 2, 1),
        (at_hour(30), 3, "Down", 1, False, 1, 0, 1),
        (at_hour(30), 5, "Recent", 0, True, 2, 0, 1),
    ]
    assert fill_gaps(
        make_locations(spark, "Whole"), workspace, service, at_hour(30), settings
    ).isEmpty()
    assert readings(spark, workspace).total() == len(stored_rows) + 2


def test_cli_exports_named_query(spark, test_data, tmp_path):
    data_dir = str(test_data / "sf0.001")
    assert (
        cli.main(["query", "request_parameters", data_dir, "--output", str(tmp_path)])
        == 0
    )
    exported = spark.read.parquet(str(tmp_path / "request_parameters.parquet"))
    assert (
        exported.count() == spark.read.parquet(f"{data_dir}/locations.parquet").count()
    )
