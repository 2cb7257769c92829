import os
import random
import struct
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, normalizers, pre_tokenizers
from tokenizers.models import BPE, Unigram

from skyledger.llm import queries
from skyledger.llm.tokens import DEFAULT_MODEL, count_tokens, build_piece_counter
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    write_data_folder,
    make_df,
    assign_ids,
    generate_text,
    collect_sorted_rows,
    read_sample_rows,
    sort_rows,
)

# Appended to a SentencePiece model, this protobuf field sets its type to unigram.
UNIGRAM_MODEL_OVERRIDE = b"\x12\x02\x18\x01"


@pytest.fixture(scope="module")
def unigram():
    model_bytes = Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes()
    return SentencePieceProcessor(model_proto=model_bytes + UNIGRAM_MODEL_OVERRIDE)


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.dictionaries(
        st.text("abé", min_size=1, max_size=4), st.integers(-4, -1), min_size=1
    ),
    st.text("abé中", min_size=1, max_size=25),
    st.booleans(),
)
def test_piece_counter_matches_tokenizer_on_ties_and_unknown_characters(
    scores, text, byte_fallback
):
    special_tokens = ["<unk>", *(f"<0x{byte:02X}>" for byte in range(256))]
    model = Unigram(
        [*((piece, 0) for piece in special_tokens), *scores.items()], 0, byte_fallback
    )
    assert build_piece_counter(scores, byte_fallback)(text) == len(model.tokenize(text))


def test_counts_match_full_tokenization(spark, tmp_path, test_data, unigram):
    pieces = [
        (unigram.id_to_piece(i), unigram.get_score(i)) for i in range(len(unigram))
    ]
    model = Unigram(pieces, 0, True)
    texts = [
        *EDGE_CASE_TEXTS,
        "  a   b" + " " * 40,
        "th" * 20_000,
        generate_text(50_000, 0),
        "▁a▁▁",
    ]
    rows = read_sample_rows(test_data) + assign_ids(texts) + [(None, "same")] * 2
    expected = [
        (row[0], len(model.tokenize(unigram.normalize(row[1] or "")))) for row in rows
    ]
    assert collect_sorted_rows(
        queries.token_counts(spark, write_data_folder(tmp_path, rows))
    ) == sort_rows(expected)


def test_counts_match_sentencepiece_on_short_texts(spark, unigram):
    rows = assign_ids(generate_text(20, seed) for seed in range(200))
    expected = [(doc_id, len(unigram.encode(text))) for doc_id, text in rows]
    assert collect_sorted_rows(count_tokens(make_df(spark, rows))) == sort_rows(
        expected
    )


def test_single_precision_matches_sentencepiece_on_full_texts(
    spark, test_data, unigram
):
    rows = read_sample_rows(test_data) + assign_ids(
        [*EDGE_CASE_TEXTS, "a   b " * 50, generate_text(20_000, 0)]
    )
    expected = [(row[0], len(unigram.encode(row[1] or ""))) for row in rows]
    assert collect_sorted_rows(
        count_tokens(make_df(spark, rows), single_precision=True)
    ) == sort_rows(expected)


def test_single_precision_matches_sentencepiece_rounding_on_close_scores(
    spark, tmp_path
):
    def serialize_piece(piece, score, piece_type):
        """Serialize one piece as a protobuf entry of a SentencePiece model."""
        encoded = piece.encode()
        fields = struct.pack(
            f"<BB{len(encoded)}sBfBB",
            0x0A,
            len(encoded),
            encoded,
            0x15,
            score,
            0x18,
            piece_type,
        )
        return bytes([0x0A, len(fields)]) + fields

    # A synthetic vocabulary in which all segmentations score nearly the same.
    rng = random.Random(1)
    model_path = tmp_path / "close.model"
    pieces = sorted(
        {"".join(rng.choices("abc", k=rng.randint(1, 5))) for _ in range(300)} | {"▁"}
    )
    entries = [
        serialize_piece(piece, rng.uniform(-0.05, 0.05) - 3 * len(piece), 1)
        for piece in pieces
    ]
    model_path.write_bytes(b"".join([serialize_piece("<unk>", 0, 2), *entries]))
    model = SentencePieceProcessor(model_file=str(model_path))
    rows = assign_ids(
        "".join(rng.choices("abc z", [9, 9, 9, 1, 0.2], k=50_000)) for _ in range(5)
    )
    expected = [(doc_id, len(model.encode(text))) for doc_id, text in rows]
    assert (
        collect_sorted_rows(
            count_tokens(make_df(spark, rows), str(model_path), single_precision=True)
        )
        == expected
    )


@pytest.mark.parametrize("byte_fallback", [True, False])
def test_counts_match_tokenizer_file(
    spark, tmp_path, test_data, unigram, byte_fallback
):
    pieces = [
        (unigram.id_to_piece(i), unigram.get_score(i)) for i in range(len(unigram))
    ]
    tokenizer = Tokenizer(Unigram(pieces, 0, byte_fallback))
    model_path = str(tmp_path / "model.json")
    tokenizer.normalizer = normalizers.NFKC()
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace()
    tokenizer.save(model_path)
    rows = read_sample_rows(test_data) + assign_ids([*EDGE_CASE_TEXTS, "a <s> 😀😀 b"])
    expected = [(row[0], len(tokenizer.encode(row[1] or ""))) for row in rows]
    assert collect_sorted_rows(
        count_tokens(make_df(spark, rows), model_path)
    ) == sort_rows(expected)


def test_rejects_non_unigram_tokenizer_file(spark, tmp_path):
    Tokenizer(BPE()).save(model_path := str(tmp_path / "model.json"))
    with pytest.raises(ValueError, match="unigram"):
        count_tokens(make_df(spark, []), model_path)
