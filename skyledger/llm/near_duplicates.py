"""Group near-duplicate documents using MinHash and an LSH forest.

1. Deduplicate documents with identical shingle sets to one representative.
2. Use the forest to generate candidates: each representative's longest-common-prefix neighbours.
3. Verify each document's best candidates against the full shingle sets. Verify other candidates
   only if they would merge two groups, so a very large group needs just a few comparisons per
   member.
4. Run an exact search in dense regions that still contain multiple groups (see ``crowds``).

There are no false positives, barring 64-bit shingle hash collisions. A pair is missed only if its
documents share no region in any tree; ``Forest.miss_rate`` bounds that probability.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_intersect, col, count, expr, size

from skyledger.llm.crowds import SHINGLES_PER_TILE, hidden_links
from skyledger.llm.documents import (
    broadcast_if_small,
    to_keyed_rows,
    deduplicate_by_key,
)
from skyledger.llm.forest import LSHForestConfig, walk_trees
from skyledger.llm.shingles import minhash_sketches, shingle_sets
from skyledger.operators.components import connected_components
from skyledger.operators.skew import salted_join
from skyledger.sources.scratch import IntermediateTables, materialize


def near_duplicate_groups(
    docs: DataFrame,
    forest: LSHForestConfig = LSHForestConfig(),
    tile_shingles: int = SHINGLES_PER_TILE,
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` for every row.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle width
    yields one shingle; a text that is null or has no words yields none and matches nothing.
    ``component_id`` is the smallest id in the connected component, and that document is ``kept``.

    Rows with the same id belong to the same component. A row with a null id cannot be matched: it
    has no component and is kept. Long texts are shingled without truncation. Other columns are
    ignored, and empty input returns no rows.
    """
    return _build_duplicate_groups(docs, forest, tile_shingles).drop("key")


def drop_near_duplicates(
    docs: DataFrame, forest: LSHForestConfig = LSHForestConfig()
) -> DataFrame:
    """Return the documents kept by ``near_duplicate_groups``, with duplicate rows removed."""
    groups = _build_duplicate_groups(docs, forest, SHINGLES_PER_TILE)
    dropped_keys = broadcast_if_small(
        materialize(groups.filter("NOT kept").select("key").distinct())
    )
    duplicate_keys = materialize(
        groups.filter("kept").groupBy("key").count().filter("count > 1")
    )
    return deduplicate_by_key(
        to_keyed_rows(docs).join(dropped_keys, "key", "left_anti"), duplicate_keys
    ).select("row.*")


def _build_duplicate_groups(
    docs: DataFrame, forest: LSHForestConfig, tile_shingles: int
) -> DataFrame:
    docs = docs.select(col("doc_id").cast("long"), "text")
    with IntermediateTables() as intermediates:
        sketches = intermediates.keep(
            minhash_sketches(
                docs, forest.shingle_words, forest.trees, forest.max_depth
            ).withColumn(
                "digest", expr("if(size > 0 AND doc_id IS NOT NULL, digest, NULL)")
            )
        )
        representatives = intermediates.keep(
            sketches.filter("digest IS NOT NULL")
            .groupBy("digest", "size", "labels")
            .agg(F.min("doc_id").alias("doc_id"), count("*").alias("count"))
        )
        nodes = representatives.selectExpr("digest", "doc_id AS node")
        doc_nodes = intermediates.keep(
            salted_join(
                sketches, nodes, ["digest"], "key", "left", sizes=representatives
            ).selectExpr("doc_id", "key", "size", "coalesce(node, doc_id) AS node")
        )
        lsh_results = intermediates.keep(walk_trees(representatives, forest))
        intermediates.release(sketches, representatives)

        labels = _assign_components(
            docs,
            lsh_results,
            _build_shared_id_edges(doc_nodes, intermediates),
            forest,
            intermediates,
            tile_shingles,
        )
        labels = labels.withColumnRenamed("doc_id", "node")
        return materialize(
            salted_join(doc_nodes, labels, ["node"], "key", "left").selectExpr(
                "key",
                "doc_id",
                "size AS n_shingles",
                "coalesce(component, node) AS component_id",
                "doc_id <=> coalesce(component, node) AS kept",
            )
        )


def _build_shared_id_edges(
    doc_nodes: DataFrame, intermediates: IntermediateTables
) -> DataFrame:
    """Build edges between different texts that share a ``doc_id``."""
    shared_ids = intermediates.keep(
        doc_nodes.groupBy("doc_id")
        .agg(
            F.min("node").alias("a"),
            F.max("node").alias("last"),
            count("*").alias("count"),
        )
        .filter("a < last")
    )
    if shared_ids.isEmpty():
        return shared_ids.selectExpr("a", "last AS b")
    return salted_join(
        doc_nodes, shared_ids, ["doc_id"], "node", sizes=shared_ids
    ).selectExpr("a", "node AS b")


def _assign_components(
    docs: DataFrame,
    lsh_results: DataFrame,
    known_edges: DataFrame,
    forest: LSHForestConfig,
    intermediates: IntermediateTables,
    tile_shingles: int,
) -> DataFrame:
    """Assign a ``component`` to each ``doc_id`` in ``lsh_results`` or ``known_edges``."""
    candidates = intermediates.keep(
        lsh_results.filter("b IS NOT NULL")
        .groupBy("a", "b")
        .agg(F.sum("depth").alias("strength"))
    )
    nodes = (
        lsh_results.select("a", "b")
        .union(known_edges)
        .selectExpr("explode(array(a, b)) AS doc_id")
    )
    labels = intermediates.keep(
        nodes.dropna().distinct().withColumn("component", col("doc_id"))
    )
    candidate_docs = docs.join(
        broadcast_if_small(labels.select("doc_id")), "doc_id", "left_semi"
    )
    doc_shingles = intermediates.keep(
        shingle_sets(candidate_docs.distinct(), forest.shingle_words)
    )

    initial_edges = (
        _verify_candidates(_select_best_candidates(candidates), doc_shingles, forest)
        .select("a", "b")
        .union(known_edges)
    )
    labels = _merge_components(labels, initial_edges, intermediates)

    for side in ("a", "b"):
        candidates = candidates.join(labels.toDF(side, f"component_{side}"), side)
    cross_component_edges = _verify_candidates(
        candidates.filter("component_a <> component_b"), doc_shingles, forest
    )
    labels = _merge_components(
        labels,
        cross_component_edges.select("component_a", "component_b").toDF("a", "b"),
        intermediates,
    )

    region_members = lsh_results.filter("b IS NULL").selectExpr("region", "a AS doc_id")
    return _merge_components(
        labels,
        hidden_links(
            region_members, labels, doc_shingles, forest, intermediates, tile_shingles
        ),
        intermediates,
    )


def _select_best_candidates(candidates: DataFrame) -> DataFrame:
    """Select each document's best candidate with a smaller id and its best with a larger id."""
    return (
        candidates.selectExpr("*", "posexplode(array(a, b)) AS (side, doc_id)")
        .groupBy("doc_id", "side")
        .agg(expr("max_by(struct(a, b), struct(strength, xxhash64(a, b))) AS best"))
        .select("best.*")
        .distinct()
    )


def _verify_candidates(
    pairs: DataFrame, doc_shingles: DataFrame, forest: LSHForestConfig
) -> DataFrame:
    for side in ("b", "a"):
        pairs = pairs.join(
            doc_shingles.toDF(side, f"size_{side}", f"shingles_{side}"), side
        )
    intersection_size = size(array_intersect("shingles_a", "shingles_b")).cast("long")
    return pairs.filter(forest.links(intersection_size, col("size_a"), col("size_b")))


def _merge_components(
    labels: DataFrame, edges: DataFrame, intermediates: IntermediateTables
) -> DataFrame:
    """Merge components connected by ``edges``, keeping the smallest label."""
    edges = intermediates.keep(edges)
    if edges.isEmpty():
        return labels
    merged = connected_components(edges).toDF("component", "merged")
    joined = salted_join(labels, merged, ["component"], "doc_id", "left")
    return intermediates.keep(
        joined.selectExpr("doc_id", "coalesce(merged, component) AS component")
    )
