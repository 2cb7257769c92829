"""Tests for the query plan properties that determine scalability on a cluster."""

import re
from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from skyledger.operators import skew
from skyledger.operators.analyses import hourly_temp_rank
from skyledger.operators.cleaning import get_rejected_records
from skyledger.operators.revisions import build_reading_versions
from skyledger.queries import analyses, intake, quality
from skyledger.session import cached, repartition_small_scan
from skyledger.sources.scratch import IntermediateTables, materialize, get_shared_folder
from skyledger.sources.tables import read_table
from tests.builders import collect_multiset, make_feed, history, collect_rows


@pytest.fixture
def plan_of(spark, test_data, capsys):
    def get_final_plan(query) -> str:
        result = query(spark, str(test_data / "sf0.001"))
        result.collect()
        result.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return get_final_plan


@pytest.mark.parametrize(
    "query",
    [
        analyses.avg_daily_temp,
        analyses.hottest_coldest_hours,
        analyses.windiest_city_per_day,
        analyses.monthly_temp_trend,
        analyses.hourly_temp_rank,
        analyses.high_variance_days,
        quality.history_gaps,
        quality.suspect_temperatures,
    ],
)
def test_plan_has_one_pruned_scan_and_no_python_or_single_partition_stages(
    plan_of, query
):
    plan = plan_of(query)
    (columns,) = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    assert len(columns.split(",")) <= 4
    assert not re.search("Python|Arrow|SinglePartition|Cartesian|NestedLoop", plan)
    assert "anomaly_flag" not in columns or "EqualTo(anomaly_flag,0)" in plan


def test_extremes_use_hash_aggregate_without_sorting_readings(plan_of):
    scan_stage = plan_of(analyses.hottest_coldest_hours).rpartition("Exchange")[2]
    assert "HashAggregate" in scan_stage and "Sort" not in scan_stage


def test_ranking_unskewed_cities_uses_one_shuffle(plan_of):
    assert plan_of(analyses.hourly_temp_rank).count("Exchange") == 1


def test_ranking_unskewed_cities_uses_one_sort(plan_of):
    assert plan_of(analyses.hourly_temp_rank).count("Sort [") == 1


@pytest.mark.parametrize("cities", [1, 400])
def test_ranking_scales_partitions_with_row_count_and_preserves_order(
    spark, monkeypatch, cities
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 200)
    history_df = history(
        spark, [(str(n % cities), n, float(n % 7)) for n in range(4_000, 0, -1)]
    )
    ranked = collect_rows(
        hourly_temp_rank(history_df, 50).withColumn("task", spark_partition_id())
    )
    assert len(ranked) == 4_000
    assert ranked == sorted(ranked, key=lambda row: (row[0], row[3], row[1]))
    assert max(Counter(row[-1] for row in ranked).values()) < 400


def test_versioning_unskewed_keys_uses_one_shuffle_regardless_of_city_size(plan_of):
    def build_versions(spark, data_dir):
        return build_reading_versions(
            read_table(spark, data_dir, "raw_readings"), group_limit=400
        )

    assert plan_of(build_versions).count("Exchange") == 1


def test_cleaning_parses_once_and_deduplicates_before_shuffle(plan_of):
    plan = plan_of(intake.clean_readings)
    assert plan.count("RLIKE(time#") == 1
    assert re.search(
        r"Exchange hashpartitioning\(city.*\n.*WindowGroupLimit.*Partial", plan
    )


def test_rejected_records_query_shuffles_raw_values_once(plan_of):
    def get_rejected(spark, data_dir):
        return get_rejected_records(read_table(spark, data_dir, "raw_readings"))

    plan = plan_of(get_rejected)
    plan_above_full_scan, _ = re.split(
        r"FileScan parquet \[reading_id#\w+,fetch_id", plan
    )
    assert plan_above_full_scan.count("Exchange") == 1
    assert "Exchange hashpartitioning(city" in plan_above_full_scan


@pytest.mark.parametrize("group_limit", [1, 30, 10_000])
def test_rejected_records_are_unchanged_when_skewed_keys_are_split(spark, group_limit):
    records = [(n, "A", n % 4, 1.0) for n in range(4, 44)]
    records += [(n, "A", 0, 2.0) for n in range(50, 90)]
    records += [
        (0, "A", 0, "n/a"),
        (1, None, 0, 1.0),
        (2, "B", 0, 1.0),
        (3, "B", 0, 1.0),
    ]
    expected = [(0, "no_temperature", None), (1, "no_city", None), (3, "duplicate", 2)]
    expected += [(n, "duplicate", 4 + hour) for n, _, hour, _ in records if n >= 8]
    rejected = get_rejected_records(
        make_feed(spark, records[::-1] + records), group_limit
    )
    assert collect_multiset(
        rejected, "reading_id", "reason", "kept_reading_id"
    ) == Counter(expected)


@pytest.mark.parametrize("city, temperature", [("A", 1.0), ("A", "n/a"), (None, 1.0)])
def test_rejected_records_for_hot_key_are_spread_across_partitions(
    spark, monkeypatch, city, temperature
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 100)
    rejected = get_rejected_records(
        make_feed(spark, [(n, city, 0, temperature) for n in range(2_000)]), 50
    )
    assert max(collect_multiset(rejected.select(spark_partition_id())).values()) < 150


def test_salted_join_spreads_hot_and_null_keys_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    key_expr = "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id % 500 END AS key"
    skewed_df = session.range(30_000).selectExpr("id", key_expr)
    key_counts = skewed_df.dropna().groupBy("key").count()
    joined = skew.salted_join(skewed_df, key_counts, ["key"], "id", "left", limit=50)
    assert collect_multiset(joined) == collect_multiset(
        skewed_df.join(key_counts, "key", "left")
    )
    assert (
        max(collect_multiset(joined.select(spark_partition_id())).values()) < 30_000 / 5
    )


@pytest.mark.parametrize(
    "cities, expected", [(3, {True: 9, False: 1}), (1_001, {True: 3_004})]
)
def test_skewed_cities_always_use_skew_handling(spark, cities, expected):
    readings = spark.range(3 * cities + 1).selectExpr("string(id div 3) AS city")
    routed = skew.apply_by_city_size(
        readings,
        ordinary=lambda df: df.withColumn("split", lit(False)),
        crowded=lambda df: df.withColumn("split", lit(True)),
        limit=2,
    )
    assert dict(collect_rows(routed.groupBy("split").count())) == expected


def test_only_scans_with_few_partitions_are_repartitioned(spark):
    parallelism = spark.sparkContext.defaultParallelism
    partitioned_df = spark.range(100, numPartitions=parallelism)
    assert repartition_small_scan(partitioned_df, "id") is partitioned_df
    assert (
        repartition_small_scan(
            spark.range(100, numPartitions=1), "id"
        ).rdd.getNumPartitions()
        == parallelism
    )


def test_nested_cache_is_unpersisted_by_outermost_context(spark):
    df = spark.range(5)
    with cached(df):
        with cached(df):
            pass
        assert df.storageLevel.useDisk
    assert not df.storageLevel.useDisk


def test_materialize_writes_to_shared_folder(spark):
    shared_dir = Path(get_shared_folder(spark).removeprefix("file:"))
    files = materialize(spark.range(5)).inputFiles()
    assert files and all(
        Path(file.removeprefix("file:")).is_relative_to(shared_dir) for file in files
    )


def test_intermediate_tables_are_deleted_on_exit_unless_retained(spark):
    with IntermediateTables() as tables:
        intermediate_df = tables.keep(spark.range(5))
        result = tables.retain(tables.keep(intermediate_df.filter("id > 2")))
    assert not any(
        Path(file.removeprefix("file:")).exists()
        for file in intermediate_df.inputFiles()
    )
    assert result.count() == 2


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
