"""Count tokens with a unigram vocabulary without materializing the tokens.

An Aho-Corasick automaton finds the pieces that end at each character, and the Viterbi recurrence
tracks only the best score and its piece count, with no backpointers. The counts match the
``tokenizers`` library's unigram model and follow its rules: ties go to the longest final piece, and
an out-of-vocabulary character scores 10 below the lowest-scoring piece. Such a character counts as
its UTF-8 bytes if the vocabulary has byte fallback, and otherwise merges with adjacent unknowns.

SentencePiece uses the same rules, but accumulates scores in single precision and resets the running
score to zero when its magnitude exceeds 100,000. It can pick a different segmentation when rounding
makes two paths tie; ``single_precision`` reproduces that behaviour.
"""

import json
import math
import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

TokenCounter = Callable[[str], int]

# (index of the piece's last character, (piece length, score))
Match = tuple[int, tuple[int, float]]

DEFAULT_MODEL = "piece_bpe_32k.model"
MAX_MODEL_BYTES = 64 << 20

_UNKNOWN_PENALTY = 10.0
_SCORE_RESET_THRESHOLD = 100_000.0
_WORD_CACHE_SIZE = 1 << 18
_MAX_CACHED_WORD_LENGTH = 64

# Matches a word together with its leading SentencePiece whitespace markers.
_WORD = re.compile("▁*[^▁]+|▁+")


def count_tokens(
    docs: DataFrame, model_file: str | None = None, single_precision: bool = False
) -> DataFrame:
    """Return ``doc_id, n_tokens`` for every row, excluding BOS and EOS tokens.

    ``model_file`` is a local path and defaults to a model in ``TOKENIZER_DIR``. It is either a
    unigram tokenizer's ``.json`` file or a SentencePiece model, whose pieces, scores and
    normalisation are used as a unigram model regardless of how it was trained. Special token
    strings are treated as plain text. ``single_precision`` is several times slower, because a
    word's count then depends on the preceding text and cannot be cached.

    Null or empty text has zero tokens. Time and memory are linear in text length. Duplicate rows
    and null ids are preserved. Other columns are ignored, and empty input returns no rows.
    """
    path = Path(model_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    if path.stat().st_size > MAX_MODEL_BYTES:
        raise ValueError(f"{path} is too large to send to every executor.")
    build_counter = (
        _build_json_counter if path.suffix == ".json" else _build_sentencepiece_counter
    )
    content = path.read_bytes()
    build_counter(
        content, single_precision
    )  # Fail fast on the driver if the model is invalid.
    broadcast_model = docs.sparkSession.sparkContext.broadcast(content)

    @arrow_udf("long")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = build_counter(broadcast_model.value, single_precision)
        for texts in batches:
            yield pa.array([counter(text.as_py() or "") for text in texts], pa.int64())

    return docs.select("doc_id", count_tokens_udf("text").alias("n_tokens"))


def _build_sentencepiece_counter(
    content: bytes, single_precision: bool
) -> TokenCounter:
    model = SentencePieceProcessor(model_proto=content)
    piece_ids = range(model.vocab_size())
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    scores = {
        model.id_to_piece(piece_id): model.get_score(piece_id)
        for piece_id in piece_ids
        if not any(check(piece_id) for check in special_checks)
    }
    viterbi = build_piece_counter(
        scores, any(map(model.is_byte, piece_ids)), single_precision
    )
    if single_precision or not all(map(_WORD.fullmatch, scores)):
        return lambda text: viterbi(model.normalize(text))
    # No piece crosses a word boundary, so words can be segmented and cached independently.
    return _build_cached_counter(
        viterbi, lambda text: _WORD.findall(model.normalize(text))
    )


def _build_json_counter(content: bytes, single_precision: bool) -> TokenCounter:
    config = json.loads(content)
    model = config["model"]
    if model.get("type") != "Unigram" or not all(
        tok["special"] for tok in config["added_tokens"]
    ):
        raise ValueError(
            "The tokenizer must be a unigram model that adds only special tokens."
        )
    tokenizer = Tokenizer.from_buffer(content)
    normalizer = tokenizer.normalizer
    splitter = tokenizer.pre_tokenizer

    def split_words(text: str) -> list[str]:
        text = normalizer.normalize_str(text) if normalizer else text
        return (
            [word for word, _ in splitter.pre_tokenize_str(text)]
            if splitter
            else [text]
        )

    scores = dict(model["vocab"])
    byte_fallback = model.get("byte_fallback", False)
    return _build_cached_counter(
        build_piece_counter(scores, byte_fallback, single_precision), split_words
    )


def _build_cached_counter(
    viterbi: TokenCounter, split_words: Callable[[str], list[str]]
) -> TokenCounter:
    cached_viterbi = lru_cache(_WORD_CACHE_SIZE)(viterbi)
    return lambda text: sum(
        cached_viterbi(word) if len(word) <= _MAX_CACHED_WORD_LENGTH else viterbi(word)
        for word in split_words(text)
    )


def build_piece_counter(
    scores: dict[str, float], byte_fallback: bool, single_precision: bool = False
) -> TokenCounter:
    """Return a function that counts the pieces in the best segmentation of normalised text."""
    automaton = ahocorasick.Automaton()
    for piece, score in scores.items():
        automaton.add_word(piece, (len(piece), score))
    automaton.make_automaton()
    alphabet = frozenset(piece for piece in scores if len(piece) == 1)
    unknown = (1, min(scores.values()) - _UNKNOWN_PENALTY)
    max_piece_length = max(map(len, scores))
    float32_buffer = array("f", [0])

    def count_pieces(text: str) -> int:
        # Matches are ordered by end index, longest first, so a strict > keeps the longest on ties.
        matches = automaton.iter(text)
        if not alphabet.issuperset(text):
            oov_matches = [
                (end, unknown) for end, char in enumerate(text) if char not in alphabet
            ]
            matches = sorted([*matches, *oov_matches], key=lambda match: match[0])
        best_scores = [0.0] + [-math.inf] * len(text)
        if single_precision:
            best_scores = array("f", best_scores)
            matches = _iter_with_score_resets(matches, best_scores, max_piece_length)
        piece_counts = [0] * len(best_scores)
        unknown_end = -1
        for last_idx, match in matches:
            end = last_idx + 1
            start = end - match[0]
            score = best_scores[start] + match[1]
            if single_precision:
                float32_buffer[0] = score
                score = float32_buffer[0]
            if score > best_scores[end]:
                best_scores[end], piece_counts[end] = score, piece_counts[start] + 1
                if match is unknown:
                    added = (
                        len(text[last_idx].encode())
                        if byte_fallback
                        else unknown_end != start
                    )
                    piece_counts[end], unknown_end = piece_counts[start] + added, end
        return piece_counts[-1]

    return count_pieces


def _iter_with_score_resets(
    matches: Iterable[Match], best_scores: array, max_piece_length: int
) -> Iterator[Match]:
    """Yield matches by start index, rebasing active path scores in place past the threshold."""
    for last_idx, match in sorted(matches, key=lambda item: item[0] - item[1][0]):
        start = last_idx + 1 - match[0]
        if abs(offset := best_scores[start]) > _SCORE_RESET_THRESHOLD:
            for i in range(start, min(start + max_piece_length, len(best_scores))):
                best_scores[i] -= offset
        yield last_idx, match
