"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic 2-grams and 4-grams. All filters share the
same hash functions and are stored together, one bit per language in every slot, so ANDing an
n-gram's slots gives a bitmask of the languages that contain it. A text's hits are counted per
language and corrected for that filter's false positive rate. The highest-scoring language is
predicted.
"""

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrow_udf,
    broadcast,
    col,
    explode,
    expr,
    lit,
    octet_length,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from skyledger.llm.arrays import GOLDEN_RATIO_64, counts_to_offsets, slice_text_batches

UNDETERMINED = "und"
MAX_LANGUAGES = 256
SAMPLE_BYTES = 8 << 20

_HASHES, _SLOT_BITS = 3, 21
_SPACE = ord(" ")

# Hits are counted in 16-bit lanes, one per mask bit. The slice size is capped to prevent overflow.
_SLICE_CHARS = (1 << 15) - 1
_LANES = (
    ((np.arange(256)[:, None] >> np.arange(8)) & 1)
    .astype(np.uint16)
    .view(np.uint64)
    .T.copy()
)


class LanguageFilters(NamedTuple):
    """Bloom filters, 2 MB per 8 languages. Language ``i`` is bit ``i % 8`` of ``slots[i // 8]``."""

    languages: list[str]
    slots: np.ndarray
    false_positive_rates: np.ndarray


def train_language_filters(
    labelled: DataFrame,
    sample_bytes: int = SAMPLE_BYTES,
    max_frequency_ratio: float = 3.0,
) -> LanguageFilters:
    """Train a Bloom filter per language on ``text`` and ``lang``, skipping rows null in either.

    Distinct whole texts are sampled by hash, up to roughly ``sample_bytes`` per language. An n-gram
    is added to a language's filter unless it is more than ``max_frequency_ratio`` times as frequent
    in another language, which excludes quoted passages and mislabelled texts.
    """
    labelled = labelled.select("lang", "text").dropna()
    language_stats = (
        labelled.groupBy("lang")
        .agg(F.sum(octet_length("text")), F.min(_text_hash_fraction()))
        .take(MAX_LANGUAGES + 1)
    )
    if len(language_stats) > MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages.")
    languages = sorted(row.lang for row in language_stats)
    bitsets = np.zeros((len(languages), (1 << _SLOT_BITS) // 64), np.int64)
    if languages:
        fractions = {
            lang: max(sample_bytes / (size or 1), min_hash)
            for lang, size, min_hash in language_stats
        }
        lang_idx = array_position(lit(languages), col("lang")) - 1
        is_sampled = (
            _text_hash_fraction()
            <= lit([fractions[lang] for lang in languages])[lang_idx]
        )
        sample = (
            labelled.filter(is_sampled)
            .select(lang_idx.alias("language"), "text")
            .distinct()
        )
        filter_words = _build_filter_words(sample, max_frequency_ratio).toArrow()
        bitsets[
            filter_words["language"].to_numpy(), filter_words["word"].to_numpy()
        ] = filter_words["bits"].to_numpy()

    slots = np.zeros((-(-len(languages) // 8), 1 << _SLOT_BITS), np.uint8)
    fp_rates = np.zeros(len(languages))
    for index, bitset in enumerate(bitsets):
        is_set = np.unpackbits(bitset.view(np.uint8), bitorder="little")
        slots[index // 8] |= is_set << (index % 8)
        fp_rates[index] = is_set.mean() ** _HASHES
    return LanguageFilters(languages, slots, fp_rates)


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Return ``doc_id, lang_pred, score`` for every input row, based only on its full text.

    ``score`` is the fraction of the text's n-grams found in the language's filter, corrected for
    false positives. Ties go to the language that sorts first. Texts that are null or contain no
    letters get ``und`` with score 0, as do all texts if ``filters`` has no languages. Long texts
    are processed in size-bounded chunks. Duplicate rows and null ids are preserved. Other columns
    are ignored, and empty input returns no rows.
    """
    prediction = _predict_language(docs.sparkSession, filters).alias("guess")
    return docs.select("doc_id", prediction).select("doc_id", "guess.*")


def drop_unidentified(
    docs: DataFrame, filters: LanguageFilters, min_score: float = 0.25
) -> DataFrame:
    """Keep the documents identified as a trained language with a score of at least ``min_score``.

    If ``filters`` has no languages, fall back to keeping every text that contains a letter.
    """
    if not filters.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    prediction = _predict_language(docs.sparkSession, filters).alias("guess")
    is_identified = (col("guess.lang_pred") != UNDETERMINED) & (
        col("guess.score") >= min_score
    )
    return (
        docs.select(struct("*").alias("row"), prediction)
        .filter(is_identified)
        .select("row.*")
    )


def _text_hash_fraction() -> Column:
    """Hash ``text`` to a value in [0, 1) for deterministic sampling."""
    return shiftrightunsigned(xxhash64("text"), 11) / float(1 << 53)


def _build_filter_words(sample: DataFrame, max_frequency_ratio: float) -> DataFrame:
    """Return the non-zero 64-bit words of each language's Bloom filter."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fold_table = _build_case_folding_table()
        for batch in slice_text_batches(batches, 32 * _SLICE_CHARS):
            chunks = [
                (np.repeat(rows, sizes)[is_valid], hashes[is_valid])
                for rows, sizes, hashes, is_valid in _hash_ngrams(
                    batch["text"], fold_table
                )
            ]
            rows, hashes = map(np.concatenate, zip(*chunks))
            table = pa.table(
                {"language": batch["language"].take(rows), "gram": hashes.view("i8")}
            )
            grouped = table.group_by(["language", "gram"], use_threads=False)
            yield from grouped.aggregate([([], "count_all")]).to_batches()

    counts = (
        sample.mapInArrow(
            count_ngrams, "language bigint, gram bigint, count_all bigint"
        )
        .groupBy("language", "gram")
        .agg(F.sum("count_all").alias("count"))
    )
    totals = broadcast(counts.groupBy("language").agg(F.sum("count").alias("total")))
    slot_indices = [
        shiftrightunsigned("gram", _SLOT_BITS * i).bitwiseAND((1 << _SLOT_BITS) - 1)
        for i in range(_HASHES)
    ]
    return (
        counts.join(totals, "language")
        .withColumn("rate", expr("count / total"))
        .withColumn("highest", F.max("rate").over(Window.partitionBy("gram")))
        .filter(col("rate") * max_frequency_ratio >= col("highest"))
        .select("language", explode(array(*slot_indices)).alias("slot"))
        .groupBy("language", expr("slot div 64").alias("word"))
        .agg(expr("bit_or(shiftleft(1L, int(slot % 64)))").alias("bits"))
    )


def _predict_language(spark: SparkSession, filters: LanguageFilters) -> Column:
    broadcast_filters = spark.sparkContext.broadcast(tuple(filters))

    @arrow_udf("lang_pred string, score double")
    def predict_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        languages, slots, fp_rates = broadcast_filters.value
        labels = pa.array([UNDETERMINED, *languages])
        fold_table = _build_case_folding_table()
        for texts in batches:
            ngram_counts, hits = _count_hits(texts, slots, fold_table)
            hit_rates = hits[:, : len(languages)] / np.maximum(ngram_counts, 1)[:, None]
            corrected_rates = (
                (hit_rates - fp_rates) / np.maximum(1 - fp_rates, 1e-9)
            ).clip(0, 1)
            scores = np.column_stack(
                [np.where(ngram_counts > 0, -1.0, 0.0), corrected_rates]
            )
            predictions = {
                "lang_pred": labels.take(scores.argmax(1)),
                "score": scores.max(1).clip(0),
            }
            yield pa.record_batch(predictions).to_struct_array()

    return predict_udf("text")


def _count_hits(
    texts: pa.Array, slots: np.ndarray, fold_table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's n-gram count and its number of Bloom filter hits per language."""
    ngram_counts = np.zeros(len(texts), np.int64)
    hits = np.zeros((len(texts), len(slots), 8), np.int64)
    for rows, sizes, hashes, is_valid in _hash_ngrams(texts, fold_table):
        starts, signed_hashes = counts_to_offsets(sizes)[:-1], hashes.view(np.int64)
        ngram_counts[rows] += np.add.reduceat(is_valid, starts, dtype=np.uint16)
        slot_indices = [
            (signed_hashes >> _SLOT_BITS * i) & (1 << _SLOT_BITS) - 1
            for i in range(_HASHES)
        ]
        for plane, plane_slots in enumerate(slots):
            masks = (
                np.bitwise_and.reduce([plane_slots.take(idx) for idx in slot_indices])
                * is_valid
            )
            counts = [np.add.reduceat(lanes.take(masks), starts) for lanes in _LANES]
            hits[rows, plane] += np.column_stack(counts).view(np.uint16)
    return ngram_counts, hits.reshape(len(texts), 8 * len(slots))


def _build_case_folding_table() -> np.ndarray:
    """Build a code point lookup table mapping letters to lower case and non-letters to a space."""
    chars = np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
    fold_table = np.where(np.strings.isalpha(chars), chars.view(np.uint32), _SPACE)
    uppercase = np.flatnonzero(np.strings.isupper(chars) & (fold_table != _SPACE))
    fold_table[uppercase] = [
        ord(chr(code_point).lower()[0]) for code_point in uppercase
    ]
    return fold_table


def _hash_ngrams(
    texts: pa.Array, fold_table: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Hash the 2-gram and 4-gram at every position, in size-bounded chunks.

    Yields a chunk's row indices, the number of positions per row, the hashes and a validity mask.
    An n-gram is valid if it lies within a single word, optionally including the word boundaries.
    """
    row_offset = 0
    for batch in slice_text_batches(
        [pa.record_batch({"text": texts.fill_null("")})], _SLICE_CHARS
    ):
        joined = " ".join(["", *batch["text"].to_pylist(), "   "])
        offsets = counts_to_offsets(pc.utf8_length(batch["text"]).to_numpy() + 1)
        for start in range(0, offsets[-1], _SLICE_CHARS):
            stop = min(start + _SLICE_CHARS, offsets[-1])
            sizes = np.diff(offsets.clip(start, stop))
            rows = row_offset + np.flatnonzero(sizes)
            sizes = sizes[sizes > 0]
            chars = fold_table.take(
                np.frombuffer(joined[start : stop + 3].encode("utf-32-le"), "<u4")
            )
            is_letter = chars != _SPACE
            bigrams = (chars[:-1].astype(np.uint64) << 21 | chars[1:]) * GOLDEN_RATIO_64
            bigrams ^= bigrams >> 32
            fourgrams = (bigrams[:-2] * GOLDEN_RATIO_64 + bigrams[2:]) * GOLDEN_RATIO_64
            yield rows, sizes, bigrams[:-2], is_letter[:-3] | is_letter[1:-2]
            yield rows, sizes, fourgrams, is_letter[1:-2] & is_letter[2:-1]
        row_offset += len(batch)
