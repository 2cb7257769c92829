"""Merkle tree fingerprints: equal roots mean equal texts, and differing subtrees locate edits.

The levels are root, sections, paragraphs and sentences, where a paragraph is a single line. A
section ends at a blank line or at a boundary chosen by paragraph digest (content-defined chunking).
This keeps sections short in texts without blank lines, and keeps their boundaries stable when text
is inserted elsewhere. The leaves cover every byte of the text. Digests are 128-bit BLAKE2b,
personalised by level.
"""

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import lru_cache
from hashlib import blake2b
from itertools import accumulate, pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, struct
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from skyledger.llm.arrays import slice_text_batches

_DIGEST_BYTES = 16
_PARAGRAPHS_PER_SECTION = 8
_SLICE_BYTES = 1 << 20

_PARAGRAPH = re.compile(rb"[^\n]+\n*|\n+")
_SENTENCE = re.compile(rb"[^.!?]+[.!?\s]*|[.!?\s]+")

_LEVEL_TYPE = pa.struct(
    {"digests": pa.list_(pa.binary()), "bounds": pa.list_(pa.int32())}
)
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_DIFF_TYPE = pa.struct(
    {
        "fingerprint": pa.string(),
        "likeness": pa.float64(),
        "removed": _SPANS_TYPE,
        "added": _SPANS_TYPE,
    }
)


class MerkleLevel(NamedTuple):
    """One tree level. Node ``i`` covers ``bounds[i]:bounds[i + 1]`` of the child level or text."""

    digests: list[bytes]
    bounds: list[int]


# Levels in top-down order: root, sections, paragraphs, sentences.
MerkleTree = list[MerkleLevel]


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (the hex root digest) and ``tree`` for every input row.

    Null text is treated as empty, and tree size is proportional to text length. Duplicate rows and
    null ids are preserved. Other columns are ignored, and empty input returns no rows.
    """
    arrow_schema = pa.schema(
        {"fingerprint": pa.string(), "tree": pa.list_(_LEVEL_TYPE)}
    )

    def fingerprint_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            trees = [merkle_tree(text) for text in batch["text"].to_pylist()]
            result = pa.record_batch([list(map(_root, trees)), trees], arrow_schema)
            yield result.add_column(0, "doc_id", batch["doc_id"])

    schema = f"doc_id bigint, {from_arrow_schema(arrow_schema).toDDL()}"
    return docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        fingerprint_partition, schema
    )


def find_changed_documents(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two outputs of ``fingerprint_documents`` without reading the original texts.

    Returns ``doc_id, likeness, removed, added`` for ids present in both inputs whose fingerprints
    differ; see ``compare_texts`` for the fields. If an id has several trees, the one with the
    smallest fingerprint is used.
    """

    @arrow_udf(from_arrow_type(_DIFF_TYPE))
    def diff_trees_udf(old: pa.Array, new: pa.Array) -> pa.Array:
        return pa.array(
            map(_diff_trees, map(_deserialize_tree, old), map(_deserialize_tree, new)),
            _DIFF_TYPE,
        )

    old, new = (
        df.groupBy("doc_id").agg(F.min(struct("fingerprint", "tree")).alias(name))
        for df, name in ((before, "old"), (after, "new"))
    )
    return (
        old.join(new, "doc_id")
        .where("old.fingerprint <> new.fingerprint")
        .select("doc_id", diff_trees_udf("old.tree", "new.tree").alias("change"))
        .select("doc_id", "change.likeness", "change.removed", "change.added")
    )


def compare_texts(df: DataFrame, other_cols: Sequence[str]) -> DataFrame:
    """Replace ``text`` with its fingerprint, and each of ``other_cols`` with a diff against it.

    A diff is a struct of the other text's ``fingerprint``, the ``likeness`` score from 0 to 1 (the
    fraction of both texts' bytes covered by matching subtrees), and the half-open byte spans
    ``removed`` from ``text`` and ``added`` in the other text. Moved subtrees count as matching.
    """
    output_types = {"text": pa.string(), **dict.fromkeys(other_cols, _DIFF_TYPE)}
    typed_nulls = {
        name: lit(None).cast(from_arrow_type(dtype))
        for name, dtype in output_types.items()
    }

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Cache recent trees: consecutive rows often share a text, e.g. versions of one document.
        get_tree = lru_cache(2 * len(output_types))(merkle_tree)

        def compare_row(texts: dict[str, str | None]) -> tuple:
            base_tree, *other_trees = map(get_tree, texts.values())
            return _root(base_tree), *(
                _diff_trees(base_tree, other) for other in other_trees
            )

        for batch in slice_text_batches(batches, _SLICE_BYTES):
            results = map(compare_row, batch.select(list(output_types)).to_pylist())
            result_cols = dict(
                zip(output_types, pa.array(results, pa.struct(output_types)).flatten())
            )
            yield pa.record_batch(
                dict(zip(batch.column_names, batch.columns)) | result_cols
            )

    # Temporarily rename pass-through columns to their positions so that any column name is safe.
    renamed = df.toDF(
        *(name if name in output_types else str(i) for i, name in enumerate(df.columns))
    )
    return renamed.mapInArrow(
        compare_partition, renamed.withColumns(typed_nulls).schema
    ).toDF(*df.columns)


def merkle_tree(text: str | None) -> MerkleTree:
    paragraphs = _PARAGRAPH.findall((text or "").encode())
    sentence_groups = [_SENTENCE.findall(paragraph) for paragraph in paragraphs]
    sentences = [sentence for group in sentence_groups for sentence in group]
    leaves = MerkleLevel(
        _compute_digests(sentences, b"sentence"), [0, *accumulate(map(len, sentences))]
    )
    lines = _build_parent_level(
        leaves, [0, *accumulate(map(len, sentence_groups))], b"paragraph"
    )
    section_ends = {
        number
        for number, (paragraph, digest) in enumerate(
            zip(paragraphs, lines.digests), start=1
        )
        if paragraph.endswith(b"\n\n") or digest[0] % _PARAGRAPHS_PER_SECTION == 0
    }
    sections = _build_parent_level(
        lines, sorted({0, len(paragraphs), *section_ends}), b"section"
    )
    return [
        _build_parent_level(sections, [0, len(sections.digests)], b"root"),
        sections,
        lines,
        leaves,
    ]


def _compute_digests(chunks: list[bytes], level_name: bytes) -> list[bytes]:
    return [
        blake2b(chunk, digest_size=_DIGEST_BYTES, person=level_name).digest()
        for chunk in chunks
    ]


def _build_parent_level(
    children: MerkleLevel, bounds: list[int], level_name: bytes
) -> MerkleLevel:
    chunks = [b"".join(children.digests[start:end]) for start, end in pairwise(bounds)]
    return MerkleLevel(_compute_digests(chunks, level_name), bounds)


def _deserialize_tree(stored: pa.ListScalar) -> MerkleTree:
    return [MerkleLevel(**level) for level in stored.as_py()]


def _root(tree: MerkleTree) -> str:
    return tree[0].digests[0].hex()


def _diff_trees(old: MerkleTree, new: MerkleTree) -> tuple:
    """Diff two trees level by level, descending only into unmatched nodes."""
    removed, added = [(0, 1)], [(0, 1)]
    for left, right in zip(old, new):
        removed, added = _find_unmatched_spans(
            left, removed, right, added
        ), _find_unmatched_spans(right, added, left, removed)
    total_bytes = old[-1].bounds[-1] + new[-1].bounds[-1]
    changed_bytes = sum(end - start for start, end in removed + added)
    return _root(new), 1 - changed_bytes / max(total_bytes, 1), removed, added


def _find_unmatched_spans(
    level: MerkleLevel,
    spans: list[tuple[int, int]],
    other: MerkleLevel,
    other_spans: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return the child spans of the nodes in ``spans`` that have no match in ``other_spans``."""
    remaining = Counter(
        digest for start, end in other_spans for digest in other.digests[start:end]
    )
    boundaries: list[int] = []
    for start, end in spans:
        for node in range(start, end):
            if remaining.get(digest := level.digests[node]):
                remaining[digest] -= 1
            elif boundaries and boundaries[-1] == level.bounds[node]:
                boundaries[-1] = level.bounds[node + 1]
            else:
                boundaries += level.bounds[node : node + 2]
    return list(zip(boundaries[::2], boundaries[1::2]))
