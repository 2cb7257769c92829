"""Mix sources to target weights using balanced sampling.

If a source's target is 1.4 times its size, each document is included once, and a second time with
probability 0.4. Independent sampling would miss the target because document sizes vary. The cube
method (see ``cube``) instead preserves each source's word and document totals. It runs on blocks of
bounded size; the few undecided documents in each block are regrouped into new blocks at the next
level, until a single block remains.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    expr,
    least,
    lit,
    regexp_count,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from skyledger.llm.cube import run_flight_phase, run_landing_phase
from skyledger.llm.documents import (
    WHITESPACE,
    document_key,
    to_keyed_rows,
    deduplicate_by_key,
)
from skyledger.operators.skew import salted_join
from skyledger.sources.scratch import IntermediateTables, materialize

# Adds a ``weight`` column to a DataFrame with ``source`` and ``source_size`` columns.
Weighting = Callable[[DataFrame], DataFrame]

DOCUMENTS_PER_BLOCK = 2048
_SHRINK_PER_LEVEL = 32


def fixed_weights(weights: Mapping[str | None, float]) -> Weighting:
    """Assign each listed source its given weight, and all other sources a weight of zero."""

    def add_weights(sources: DataFrame) -> DataFrame:
        rows = [(name, float(weight)) for name, weight in weights.items()]
        weight_lookup = sources.sparkSession.createDataFrame(
            rows, "name string, weight double"
        )
        joined = sources.join(weight_lookup, expr("source <=> name"), "left")
        return joined.drop("name").fillna({"weight": 0.0})

    return add_weights


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Assign weights round-robin to sources sorted in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        order = asc_nulls_last("source")
        partitioned = materialize(
            sources.orderBy(order).withColumn("part", spark_partition_id())
        )
        preceding_rows = F.sum("count").over(Window.orderBy("part")) - col("count")
        offsets = (
            partitioned.groupBy("part")
            .count()
            .select("part", preceding_rows.alias("before"))
        )
        index = (
            col("before")
            + row_number().over(Window.partitionBy("part").orderBy(order))
            - 1
        )
        weight = lit([float(weight) for weight in weights])[index % len(weights)]
        return partitioned.join(offsets, "part").select(
            *sources.columns, weight.alias("weight")
        )

    return add_weights


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    budget: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    block_documents: int = DOCUMENTS_PER_BLOCK,
) -> DataFrame:
    """Return ``doc_id, source, size, source_size, target, copies, taken`` for every row.

    Sizes are counts of whitespace-separated words (0 for null text). A total of ``budget`` times
    the corpus size is allocated to the sources by weight, treating null as its own source. Each
    target is capped at ``max_epochs`` times the source size, and the excess is redistributed.
    ``taken`` is ``copies * size``; its sum per source is within half a document of the target.

    Documents with no words are never sampled. Duplicate rows and rows with a null id are treated
    as regular documents. The result depends only on the rows and ``seed``, not on row order or
    partitioning. Long texts are never split or truncated. Other columns are ignored, and empty
    input returns no rows.
    """
    plan = _plan_copies(docs, weighting, budget, max_epochs, seed, block_documents)
    return (
        plan.withColumn("repeat", expr("explode(sequence(0L, repeats - 1))"))
        .withColumn("copies", expr("(copies + repeat) div repeats"))
        .selectExpr(
            *(
                "key.doc_id",
                "stratum.source",
                "size",
                "source_size",
                "target",
                "copies",
            ),
            "copies * size AS taken",
        )
    )


def mix_sources(
    docs: DataFrame,
    weighting: Weighting,
    budget: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return the mixed corpus, with as many copies of each document as ``plan_mix`` assigns."""
    plan = _plan_copies(docs, weighting, budget, max_epochs, seed, DOCUMENTS_PER_BLOCK)
    rows = deduplicate_by_key(to_keyed_rows(docs, "source"), plan.filter("repeats > 1"))
    sampled = rows.join(plan.filter("copies > 0").select("key", "copies"), "key")
    return sampled.selectExpr("row", "explode(sequence(1L, copies))").select("row.*")


def _plan_copies(
    docs: DataFrame,
    weighting: Weighting,
    budget: float,
    max_epochs: int,
    seed: int,
    block_documents: int,
) -> DataFrame:
    """Compute the ``copies`` to sample per distinct document, totalled across its ``repeats``."""
    if block_documents < 2 * _SHRINK_PER_LEVEL:
        raise ValueError(
            f"A block must hold at least {2 * _SHRINK_PER_LEVEL} documents."
        )
    word_count = coalesce(regexp_count("text", lit(f"[^{WHITESPACE}]+")), lit(0))
    # Wrap the join key in a struct so that joins do not drop the null source.
    stratum = struct("source").alias("stratum")
    with IntermediateTables() as intermediates:
        distinct_docs = intermediates.keep(
            docs.groupBy(
                document_key("source"), stratum, word_count.cast("long").alias("size")
            ).agg(count("*").alias("repeats"))
        )
        sources = distinct_docs.groupBy("stratum").agg(
            expr("sum(size * repeats) AS source_size"), count("*").alias("count")
        )
        sources = intermediates.keep(weighting(sources.select("*", "stratum.source")))
        targets = _compute_source_targets(sources, budget, max_epochs)
        pending = salted_join(
            distinct_docs, targets, ["stratum"], "key", sizes=sources
        ).selectExpr(
            *("key", "stratum", "size", "repeats", "source_size", "target", "count"),
            "if(size > 0, repeats * (target / source_size), 0) AS copies",
        )
        rounded = _round_copies(pending, seed, block_documents, intermediates)
        return materialize(rounded.withColumn("copies", col("copies").cast("long")))


def _compute_source_targets(
    sources: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Compute targets by increasing words per unit weight until no more sources hit their cap."""
    total_words = budget * (sources.agg(F.sum("source_size")).first()[0] or 0)
    cap = col("source_size") * max_epochs
    weight = col("weight")
    scale = 0.0
    while True:
        is_capped = weight * scale >= cap
        capped_words, uncapped_weight = sources.agg(
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight.cast("decimal(38,18)"))),
        ).first()
        next_scale = (
            (total_words - capped_words) / float(uncapped_weight)
            if uncapped_weight
            else scale
        )
        if next_scale <= scale:
            return sources.withColumn(
                "target", least(weight * scale, cap.cast("double"))
            )
        scale = next_scale


def _round_copies(
    pending: DataFrame,
    seed: int,
    block_documents: int,
    intermediates: IntermediateTables,
) -> DataFrame:
    """Round ``copies`` with the cube method. ``count`` is the pending row count per stratum."""

    def sample_block(block: pa.Table) -> pa.Table:
        block = block.sort_by([("size", "descending"), ("draw", "ascending")])
        sizes = block["size"].to_numpy().astype(float)
        probabilities, base_copies = np.modf(block["copies"].to_numpy())
        rng = np.random.default_rng(abs(block["draw"][0].as_py()))
        if block["count"][0].as_py() > block_documents:
            run_flight_phase(
                sizes, probabilities, block_documents // _SHRINK_PER_LEVEL, rng
            )
        else:
            run_flight_phase(sizes, probabilities, 0, rng)
            run_landing_phase(sizes, probabilities)
        return block.set_column(
            block.column_names.index("copies"), "copies", [base_copies + probabilities]
        )

    rounded_by_level = []
    while True:
        with_blocks = pending.withColumn(
            "draw", xxhash64("key", lit([seed, len(rounded_by_level)]))
        ).withColumn("block", expr(f"pmod(draw, ceil(count / {block_documents}))"))
        sampled = with_blocks.groupBy("stratum", "block").applyInArrow(
            sample_block, with_blocks.schema
        )
        sampled = intermediates.keep(sampled.drop("draw", "block", "count"))
        rounded_by_level.append(sampled.filter("copies = floor(copies)"))
        pending = sampled.filter("copies > floor(copies)")
        if pending.isEmpty():
            return reduce(DataFrame.unionByName, rounded_by_level)
        counts = intermediates.keep(pending.groupBy("stratum").count())
        pending = salted_join(pending, counts, ["stratum"], "key", sizes=counts)
