import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from skyledger.llm import queries
from skyledger.llm.cube import (
    run_flight_phase,
    run_landing_phase,
    find_fractional_indices,
)
from skyledger.llm.mixing import cyclic_weights, fixed_weights, mix_sources, plan_mix
from skyledger.session import setting
from tests.llm.corpora import (
    write_data_folder,
    make_df,
    collect_sorted_rows,
    with_conflicting_columns,
)


def make_sized_document(doc_id, word_count, source):
    return doc_id, "word\t" * word_count, None, source


@pytest.mark.parametrize(
    "sizes", [np.arange(300.0) ** 2, np.full(300, 7.0), np.arange(300.0) // 299]
)
def test_flight_phase_preserves_expected_count_and_total_size(sizes):
    probabilities = np.full(300, 0.37)
    rng = np.random.default_rng(1)
    run_flight_phase(sizes, probabilities, 0, rng)
    assert len(find_fractional_indices(probabilities)) <= 2
    assert probabilities.sum() == pytest.approx(0.37 * 300)
    assert probabilities @ sizes == pytest.approx(0.37 * sizes.sum())


def test_sampling_preserves_inclusion_probabilities(monkeypatch):
    monkeypatch.setattr("skyledger.llm.cube._CAREFUL_MOVES", 8)
    sizes = np.arange(30.0, 0, -1) ** 2
    initial_probabilities = np.linspace(0.1, 0.9, 30)
    probability_sums = np.zeros(30)
    for seed in range(1000):
        probabilities = initial_probabilities.copy()
        rng = np.random.default_rng(seed)
        run_flight_phase(sizes, probabilities, 0, rng)
        probability_sums += probabilities
        run_landing_phase(sizes, probabilities)
        assert set(probabilities) == {0, 1}
    assert abs(probability_sums / 1000 - initial_probabilities).max() < 0.06


def test_caps_targets_and_redistributes_excess(spark, tmp_path):
    # In code point order the weights are B 5, a 2, b 1, é 5 and null 2.
    source_sizes = {"a": 220, "B": 10, "b": 2770, "é": 0, None: 1000}
    rows = [
        make_sized_document(None, 10, source)
        for source, size in source_sizes.items()
        for _ in range(size // 10)
    ]
    rows = [(i if i % 7 else None, *row[1:]) for i, row in enumerate(rows)]
    rows += [(-1, None, None, "é"), (-2, " \n", None, "é"), (-3, "", None, "b")]
    plan = queries.source_mix(spark, write_data_folder(tmp_path, rows)).collect()
    assert Counter(row.doc_id for row in plan) == Counter(row[0] for row in rows)
    assert {row.source: row.source_size for row in plan} == source_sizes
    targets = {"B": 30, "a": 660, "b": 3310 / 3, "é": 0, None: 6620 / 3}
    assert {row.source: row.target for row in plan} == pytest.approx(targets)
    for source, target in targets.items():
        assert abs(sum(row.taken for row in plan if row.source == source) - target) <= 5
    assert all(0 <= row.taken <= 3 * row.size for row in plan)


def test_assigns_cyclic_weights_in_order_across_partitions(spark):
    sources = spark.range(100).selectExpr("string(id) AS source")
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        source_weights = collect_sorted_rows(cyclic_weights([5, 2, 1])(sources))
    assert [weight for _, weight in sorted(source_weights)] == [5, 2, 1] * 33 + [5]


def test_large_source_is_balanced_across_levels_regardless_of_partitioning(spark):
    rng = random.Random(0)
    rows = [
        make_sized_document(i, int(rng.lognormvariate(4, 1)), "ab"[i % 10 == 0])
        for i in range(3000)
    ]
    docs = make_df(spark, [*rows, make_sized_document(-1, 9000, "a")])
    weights = fixed_weights({"a": 6, "b": 1})
    plan = plan_mix(docs, weights, block_documents=64)
    rows_by_source = defaultdict(list)
    for row in plan.collect():
        rows_by_source[row.target, row.source_size].append(row)
    for (target, size), source_rows in rows_by_source.items():
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        assert (
            abs(
                sum(row.copies for row in source_rows)
                - len(source_rows) * target / size
            )
            < 2
        )
    repartitioned_plan = plan_mix(docs.repartition(5), weights, block_documents=64)
    assert collect_sorted_rows(repartitioned_plan) == collect_sorted_rows(plan)


def test_mix_upsamples_whole_documents(spark):
    rows = [
        make_sized_document(1, 10, "rare"),
        make_sized_document(1, 10, "rare"),
        make_sized_document(2, 500, "unwanted"),
    ]
    docs = with_conflicting_columns(
        make_df(spark, [*rows, make_sized_document(3, 0, "rare")])
    )
    mixed = mix_sources(docs, fixed_weights({"rare": 1}))
    assert (
        collect_sorted_rows(mixed) == collect_sorted_rows(docs.filter("doc_id = 1")) * 3
    )
