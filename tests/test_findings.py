"""Test that each city's warmest date is exact and is computed without sorting all of its days."""

from datetime import date

import pytest

from skyledger.operators.findings import city_findings
from skyledger.queries.common import create_empty_result
from skyledger.sources.exports import read_export, write_export
from tests.builders import collect_multiset, make_df

EARLY, LATE = date(1, 1, 1), date(9999, 12, 31)


@pytest.fixture
def findings_of(spark, workspace):
    """Compute findings from an export of ``(city, date, mean)`` rows, with all other results empty."""

    def compute_findings(daily_rows: list[tuple]):
        export_args = workspace.exports, "avg_daily_temp", "csv"
        write_export(
            make_df(spark, daily_rows, "city string, date date, avg_temp_c double"),
            *export_args
        )
        results = {"avg_daily_temp": read_export(spark, *export_args)}
        return city_findings(
            lambda name: results.get(name, create_empty_result(spark, name))
        )

    return compute_findings


def test_warmest_date_uses_hash_aggregate_without_sort(findings_of, capsys):
    findings_of([("A", EARLY, 1.0), ("A", LATE, 2.0)]).explain()
    scan_stage_plan = (
        capsys.readouterr().out.partition("FileScan")[0].rpartition("Exchange")[2]
    )
    assert "HashAggregate" in scan_stage_plan and "Sort" not in scan_stage_plan


def test_warmest_date_is_earliest_with_highest_mean(findings_of):
    cases = {
        "tie": (20.5, 20.5, EARLY),
        "a hundredth warmer": (20.56, 20.57, LATE),
        "frost": (-20.57, -20.56, LATE),
        "signed zero": (-0.0, 0.0, EARLY),
        "unrounded": (20.501, 20.502, LATE),
        "unrounded and colder": (20.5, 20.499, EARLY),
        "largest ordinary": (-999.99, 999.99, LATE),
        "fill value": (20.5, 1e36, LATE),
        "equal fill values": (1e36, 1e36, EARLY),
        "negative fill value": (-1e300, -80.0, LATE),
    }
    daily_rows = [
        row
        for city, (early_mean, late_mean, _) in cases.items()
        for row in [
            (city, LATE, late_mean),
            (city, EARLY, early_mean),
            (city, LATE, late_mean),
        ]
    ]
    actual = collect_multiset(findings_of(daily_rows), "city", "days", "warmest_date")
    assert actual == {
        (city, 3, warmest_date): 1 for city, (*_, warmest_date) in cases.items()
    }
