"""Test sketches against exact results, fits against NumPy, and models on held-out days."""

import random
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from skyledger.models import baselines, forecasts, humidity, rain
from skyledger.models.clusters import climate_clusters
from skyledger.operators import sketches
from skyledger.operators.cleaning import cast_records
from skyledger.queries import common
from skyledger.queries.definitions import build_sql_definition
from tests.awkward_data import generate_edge_case_tables, write_tables
from tests.builders import make_feed, history, collect_rows
from tests.comparison import assert_same_rows, run_sql


@pytest.fixture(scope="module", params=["sample", "awkward"])
def data_dir(request, test_data, tmp_path_factory) -> str:
    if request.param == "sample":
        return str(test_data / "sf0.01")
    return write_tables(
        tmp_path_factory.mktemp("estimates"), **generate_edge_case_tables(seed=2)
    )


@pytest.fixture(scope="module")
def stored(spark, data_dir):
    return common.history(spark, data_dir)


@pytest.fixture(scope="module")
def table(data_dir) -> pd.DataFrame:
    history_pdf = pd.read_parquet(f"{data_dir}/weather_history.parquet")
    holdout_start = history_pdf.timestamp.max().floor("D") - timedelta(days=6)
    return history_pdf.assign(
        date=history_pdf.timestamp.dt.date,
        held_out=history_pdf.timestamp >= holdout_start,
    )


@pytest.fixture(scope="module")
def is_weather(data_dir) -> bool:
    """Return whether the data has learnable patterns; the edge-case tables are noise."""
    return data_dir.endswith("sf0.01")


@pytest.fixture
def two_step_merges(monkeypatch):
    monkeypatch.setattr(sketches, "_TASKS_PER_MERGE", 2)


def keys(readings: pd.DataFrame) -> list[tuple]:
    return sorted(zip(readings.city, readings.timestamp))


def test_percentiles_are_within_rank_error(stored, table, two_step_merges):
    months = table.timestamp.dt.strftime("%Y-%m")
    result = collect_rows(sketches.monthly_percentiles(stored.repartition(5, "city")))
    assert len(result) == 2 * months.nunique()
    for month, measure, reading_count, *estimates in result:
        is_included = (table.anomaly_flag == 0) | (measure == "wind_speed_kmh")
        values = table[measure][(months == month) & is_included]
        assert reading_count == len(values) and estimates == sorted(estimates)
        for quantile, estimate in zip([0.01, 0.05, 0.5, 0.95, 0.99], estimates):
            assert (values < estimate).sum() <= (quantile + 0.002) * reading_count + 1
            assert (values <= estimate).sum() >= (quantile - 0.002) * reading_count - 1


def test_distinct_key_counts_are_within_five_percent(spark, data_dir, two_step_merges):
    records = common.read_feed(spark, data_dir)
    typed_rows = collect_rows(
        cast_records(records).select("fetched_at", "city", "timestamp").dropna()
    )
    result = sorted(collect_rows(sketches.fetch_overlap(records)))
    seen = set()
    assert [row[0] for row in result] == sorted({row[0].date() for row in typed_rows})
    for day, row_count, daily_distinct, cumulative_distinct in result:
        day_keys = [row[1:] for row in typed_rows if row[0].date() == day]
        seen |= set(day_keys)
        assert row_count == len(day_keys)
        assert daily_distinct == pytest.approx(len(set(day_keys)), rel=0.05, abs=2)
        assert cumulative_distinct == pytest.approx(len(seen), rel=0.05, abs=2)


def test_finds_frequent_cities_when_cardinality_exceeds_sketch_capacity(
    spark, two_step_merges
):
    city_expr = """CASE WHEN id % 100 = 0 THEN 'one percent' WHEN id % 250 = 1 THEN 'rare'
                   WHEN id > 140000 THEN 'flood' ELSE string(id) END AS city"""
    records = spark.range(200_000, numPartitions=5).selectExpr(city_expr)
    actual = collect_rows(
        sketches.most_fetched_cities(records.union(spark.sql("SELECT NULL")))
    )
    assert sorted(actual) == [
        ("flood", pytest.approx(59_160, abs=1000), 200_000),
        ("one percent", pytest.approx(2000, abs=1000), 200_000),
    ]


def test_trend_fit_matches_least_squares(stored, table):
    expected = {}
    for city, series in table[table.anomaly_flag == 0].groupby("city"):
        if (series.groupby(series.timestamp.dt.hour).date.nunique() >= 2).sum() < 24:
            continue
        x = ((series.timestamp - series.timestamp.min()) / timedelta(days=1)).to_numpy()
        design = np.column_stack(
            [np.ones_like(x), x, np.sin(2 * np.pi * x), np.cos(2 * np.pi * x)]
        )
        coeffs = np.linalg.lstsq(design, series.temperature_c)[0]
        rmse = np.sqrt(np.mean((design @ coeffs - series.temperature_c) ** 2))
        stats = [
            value * (abs(value) >= 1e-5)
            for value in (*coeffs[:2], np.hypot(*coeffs[2:]), rmse)
        ]
        expected[city] = pytest.approx([len(series), *stats], abs=1e-9)
    assert {
        city: stats for city, *stats in collect_rows(baselines.fit_trend(stored))
    } == expected


def test_trend_fit_has_zero_residual_on_noiseless_sinusoid(spark):
    readings = [
        ("A", h, float(3 + h / 48 + 20 * np.cos((h - 2) * np.pi / 12)))
        for h in range(48)
    ]
    ((_, _, *params, rmse),) = collect_rows(
        baselines.fit_trend(history(spark, readings).repartition(3))
    )
    assert params == pytest.approx([3, 0.5, 20], abs=1e-9) and rmse == 0


@pytest.mark.parametrize("group_limit", [5, 1000])
def test_sigma_clipping_matches_reference_implementation(spark, group_limit):
    temperatures_by_city = {
        "endless": [1.0, 2.0] * 20 + [9.0**n for n in range(1, 9)],
        "flat": [5.1] * 30 + [1e30],
    }
    expected = {}
    for city, values in temperatures_by_city.items():
        inliers, passes = np.array(values), 0
        while (
            passes < 3
            and (
                is_outlier := abs(inliers - inliers.mean()) > 3 * inliers.std() + 1e-6
            ).any()
        ):
            inliers, passes = inliers[~is_outlier], passes + 1
        stats = [
            len(values),
            len(inliers),
            passes,
            inliers.mean(),
            inliers.std(),
            inliers.min(),
            inliers.max(),
        ]
        expected[city] = pytest.approx(stats)
    readings = [
        (city, hour, t)
        for city, values in temperatures_by_city.items()
        for hour, t in enumerate(values)
    ]
    history_df = history(spark, readings)
    result = baselines.clipped_baseline(
        history_df, max_passes=3, group_limit=group_limit
    )
    assert {city: stats for city, *stats in collect_rows(result)} == expected


def test_clusters_are_compact_and_stable(stored, table):
    result = climate_clusters(stored).toPandas().set_index("city").sort_index()
    valid_pdf = table[table.anomaly_flag == 0]
    ranges = (
        valid_pdf.groupby(["city", "date"])
        .temperature_c.agg(np.ptp)
        .groupby("city")
        .mean()
    )
    means = valid_pdf.groupby("city")[["temperature_c", "wind_speed_kmh"]].mean()
    features = np.column_stack([means.temperature_c, ranges, means.wind_speed_kmh])
    np.testing.assert_allclose(result.iloc[:, :3], features, atol=1e-9)

    points = (features - features.mean(0)) / features.std(0)
    labels = result.cluster.to_numpy()
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == label].mean(0) for label in range(5)])
    distances = ((points[:, None] - centroids) ** 2).sum(-1)
    assert (distances.argmin(1) == labels).mean() >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= 0.6 * (points**2).sum()


@pytest.mark.parametrize(
    "levels", [[5.1], [5.1, 9.0], [0.0, 0.001, 0.002, 0.003, 50.0]]
)
def test_few_distinct_climates_form_separate_clusters(spark, levels):
    readings = [
        (f"{t} {n}", hour, t) for t in levels for n in (1, 3, 7) for hour in range(n)
    ]
    result = climate_clusters(history(spark, readings)).select(
        F.round("avg_temp_c", 6), "cluster"
    )
    assert set(collect_rows(result)) == {
        (t, cluster_id) for cluster_id, t in enumerate(levels)
    }


def test_next_day_forecasts_beat_persistence_baseline(stored, table, is_weather):
    evaluation = forecasts.next_day_temperature(stored)
    means = (
        table[table.anomaly_flag == 0]
        .groupby(["city", "date"])
        .temperature_c.mean()
        .to_dict()
    )
    expected = {
        (city, day): pytest.approx([mean, means[city, day - timedelta(1)]], abs=1e-9)
        for (city, day), mean in means.items()
        if day > table.date.max() - timedelta(7) and (city, day - timedelta(1)) in means
    }
    assert {
        row[:2]: list(row[2:4]) for row in collect_rows(evaluation.predictions)
    } == expected
    result = evaluation.predictions.toPandas()
    assert np.isfinite(result.predicted_c).all()
    assert evaluation.error**2 == pytest.approx(
        ((result.predicted_c - result.actual_c) ** 2).mean()
    )
    assert not is_weather or evaluation.error < 0.95 * evaluation.baseline_error


def test_rain_probabilities_beat_constant_baseline(stored, table, is_weather):
    evaluation = rain.rain_next_hour(stored)
    next_hour_keys = table[["city"]].assign(
        timestamp=table.timestamp + timedelta(hours=1)
    )
    examples = table.merge(next_hour_keys).dropna(subset="precipitation_mm")
    assert sorted(collect_rows(evaluation.predictions, "city", "timestamp")) == keys(
        examples[examples.held_out]
    )
    result = evaluation.predictions.toPandas()
    is_wet = examples.precipitation_mm > 0
    assert result.probability.between(0, 1).all()
    assert result.wet.sum() == is_wet[examples.held_out].sum()
    assert evaluation.error == pytest.approx(
        ((result.probability - result.wet) ** 2).mean()
    )
    base_rate = is_wet[~examples.held_out].mean()
    assert evaluation.baseline_error == pytest.approx(
        ((base_rate - result.wet) ** 2).mean()
    )
    assert not is_weather or evaluation.error <= 0.5 * evaluation.baseline_error


def test_humidity_estimates_beat_constant_baseline(stored, table, is_weather):
    evaluation = humidity.impute_humidity(stored)
    valid_pdf = table[table.anomaly_flag == 0]
    needs_estimate = valid_pdf.held_out | ~valid_pdf.humidity_pct.between(0, 100)
    assert sorted(collect_rows(evaluation.predictions, "city", "timestamp")) == keys(
        valid_pdf[needs_estimate]
    )
    result = evaluation.predictions.toPandas()
    labeled_pdf = result[result.humidity_pct.between(0, 100)]
    assert result.estimated_pct.between(0, 100).all()
    assert evaluation.error == pytest.approx(
        (labeled_pdf.estimated_pct - labeled_pdf.humidity_pct).abs().mean()
    )
    train_mean = valid_pdf.humidity_pct[~needs_estimate].mean()
    assert evaluation.baseline_error == pytest.approx(
        (train_mean - labeled_pdf.humidity_pct).abs().mean()
    )
    assert not is_weather or evaluation.error <= 0.5 * evaluation.baseline_error


def test_corrected_forecasts_beat_raw_forecasts(spark, data_dir, is_weather):
    evaluation = forecasts.correct_forecasts(common.read_feed(spark, data_dir))
    expected = run_sql(build_sql_definition("held_out_forecasts"), data_dir)
    assert_same_rows(evaluation.predictions.drop("corrected_c").toArrow(), expected)
    result = evaluation.predictions.toPandas()
    assert result.reading_id.is_unique and np.isfinite(result.corrected_c).all()
    assert evaluation.error == pytest.approx(
        (result.corrected_c - result.settled_c).abs().mean()
    )
    assert evaluation.baseline_error == pytest.approx(
        (result.forecast_c - result.settled_c).abs().mean()
    )
    assert not is_weather or evaluation.error <= 0.9 * evaluation.baseline_error


@pytest.mark.parametrize(
    "model, changed, output",
    [
        (forecasts.next_day_temperature, "temperature_c", "predicted_c"),
        (rain.rain_next_hour, "precipitation_mm", "probability"),
        (humidity.impute_humidity, "humidity_pct", "estimated_pct"),
    ],
)
def test_predictions_have_no_target_leakage(spark, model, changed, output):
    rng = random.Random(8)
    readings = [
        ("A", hour, rng.uniform(0, 9), 5.0, rng.choice([0.0, 2.0]))
        for hour in range(479)
    ]
    original_df = history(spark, [*readings, ("A", 479, 1.0)])
    altered_df = original_df.withColumn(
        changed, expr(f"{changed} + if(id = 480, 7, 0)")
    )
    before, after = (
        sorted(collect_rows(model(df).predictions, output))
        for df in (original_df, altered_df)
    )
    np.testing.assert_allclose(before, after, atol=1e-9)


def test_corrections_train_only_on_revisions_before_test_period(spark):
    train_rows = [(1, "A", 5, 3.0, 5, 0), (2, "A", 5, 2.0, 5, 6)]
    holdout_rows = [
        (3, "A", 5, 50.0, 5, 200),
        (4, "A", 205, 7.0, 5, 200),
        (5, "A", 205, 9.0, 5, 210),
    ]
    evaluation = forecasts.correct_forecasts(
        make_feed(spark, train_rows + holdout_rows * 2)
    )
    assert collect_rows(
        evaluation.predictions, "reading_id", "settled_c", "corrected_c"
    ) == [(4, 9.0, 6.0)]


@pytest.mark.parametrize(
    "model",
    [forecasts.next_day_temperature, rain.rain_next_hour, humidity.impute_humidity],
)
@pytest.mark.parametrize("days", [2, 9])
def test_models_return_finite_predictions_on_constant_data(spark, model, days):
    constant_df = history(spark, [("A", hour, 5.0) for hour in range(24 * days)])
    predictions = [row[-1] for row in collect_rows(model(constant_df).predictions)]
    assert predictions and np.isfinite(predictions).all()
