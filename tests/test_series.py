"""Tests for time series operators across time block boundaries."""

import random
from collections import Counter
from itertools import groupby

import pytest
from skyledger.operators.revisions import build_reading_versions
from skyledger.operators.skew import BLOCK_SECONDS
from tests.builders import START, at_hour, collect_multiset, make_feed, history

BLOCK_BOUNDARY_HOUR = BLOCK_SECONDS // 3600


def test_builder_start_time_is_on_block_boundary():
    assert START.timestamp() % BLOCK_SECONDS == 0


@pytest.mark.parametrize("group_limit", [1, 200, 10_000])
def test_versions_are_unchanged_when_skewed_keys_are_split(spark, group_limit):
    rng = random.Random(4)
    records = [
        (
            reading_id,
            rng.choice("AAAB"),
            rng.randrange(2),
            temperature,
            5.0,
            rng.randrange(160) / 8,
        )
        for reading_id, temperature in enumerate(
            rng.choices([0.0, -0.0, 0.0, 1.0], k=400)
        )
    ]
    deduplicated = {
        (city, hour, fetch_hour): temp
        for _, city, hour, temp, _, fetch_hour in reversed(records)
    }
    expected = Counter()
    for (city, hour), keys in groupby(sorted(deduplicated), lambda key: key[:2]):
        versions = [
            (temp, [at_hour(key[2]) for key in group])
            for temp, group in groupby(keys, deduplicated.get)
        ]
        end_times = [fetch_times[0] for _, fetch_times in versions[1:]] + [None]
        for version, ((temp, fetch_times), end_time) in enumerate(
            zip(versions, end_times), start=1
        ):
            expected[
                city,
                at_hour(hour),
                version,
                temp,
                5.0,
                fetch_times[0],
                end_time,
                len(fetch_times),
            ] = 1
    assert (
        collect_multiset(
            build_reading_versions(
                make_feed(spark, records + records[:50]), group_limit
            )
        )
        == expected
    )
