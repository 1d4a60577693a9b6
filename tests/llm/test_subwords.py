import os

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from tabwright.llm.merge_dropout import segment
from tabwright.llm.pieces import PieceTable
from tabwright.llm.subwords import DEFAULT_MODEL, decode_pieces, encode_pieces
from tabwright.llm.support.arrays import GOLDEN_GAMMA, mix64
from tests.llm.support import random_text
from tests.support import assert_rows_equal, table

SENTENCE = "Unbelievably, the international conference started without interruptions."
TEXTS = st.lists(
    st.text() | st.text("eth a\n") | st.sampled_from([SENTENCE, " " * 70, "the" * 40]),
    max_size=4,
)


@pytest.fixture(scope="module")
def model_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)


@pytest.fixture(scope="module")
def library(model_file):
    return sentencepiece.SentencePieceProcessor(model_file=model_file)


@pytest.fixture(scope="module")
def pieces(model_file) -> PieceTable:
    return PieceTable.load(model_file)


def reference_bpe_dropout(processor, text: str, key: int, dropout: float) -> list[int]:
    """Encode text with naive BPE-dropout, using one list of merge candidates for the whole text.

    Assumes that every character is in the vocabulary.
    """
    symbols = list(enumerate(f" {text}".replace(" ", "▁")))
    while True:
        candidates = []
        for i, ((position, left), (_, right)) in enumerate(zip(symbols, symbols[1:])):
            piece = processor.piece_to_id(left + right)
            salt = np.array(
                [(key + position + piece * GOLDEN_GAMMA) % 2**64], np.uint64
            )
            if piece != processor.unk_id() and mix64(salt)[0] / 2**64 >= dropout:
                candidates.append(
                    (-processor.get_score(piece), i, position, left + right)
                )
        if not candidates:
            return [processor.piece_to_id(piece) for _, piece in symbols]
        _, i, position, merged = min(candidates)
        symbols[i : i + 2] = [(position, merged)]


@settings(deadline=None)
@given(TEXTS)
def test_segmentation_without_dropout_matches_sentencepiece(library, pieces, texts):
    texts = [text.replace("▁", "") for text in texts]
    piece_ids = segment(pieces, texts, np.zeros(len(texts), np.uint64), 0)
    assert piece_ids.to_pylist() == [library.encode(text) for text in texts]


@settings(deadline=None)
@given(TEXTS, st.sampled_from([0.1, 0.5, 1]))
def test_any_segmentation_decodes_to_original_text(pieces, texts, dropout):
    texts = [*texts, "▁ <s> <0x41>\x00 ▁"]
    piece_ids = segment(pieces, texts, np.arange(len(texts), dtype=np.uint64), dropout)
    assert pieces.decode(piece_ids) == texts


@pytest.mark.parametrize("dropout", [0.1, 0.6])
def test_dropout_matches_reference_for_short_and_long_words(library, pieces, dropout):
    texts = [SENTENCE, "another" * 12 + " " * 9 + "one", SENTENCE]
    keys = [2**64 - 3, 5, 10**9]
    piece_ids = segment(pieces, texts, np.array(keys, np.uint64), dropout).to_pylist()
    assert piece_ids == [
        reference_bpe_dropout(library, text, key, dropout)
        for text, key in zip(texts, keys)
    ]
    assert library.decode(piece_ids) == texts


def test_encoding_depends_on_row_key_and_seed_but_not_partitioning(spark):
    def encode_docs(n_partitions: int, seed: int) -> dict:
        docs_df = table(
            spark, enumerate([SENTENCE] * 30), "doc_id int, text string", n_partitions
        )
        rows = encode_pieces(docs_df, seed=seed).collect()
        return {row.doc_id: tuple(row.piece_ids) for row in rows}

    baseline = encode_docs(1, seed=0)
    reseeded = encode_docs(1, seed=1)
    assert baseline == encode_docs(5, seed=0)
    assert (
        len(set(baseline.values())) > 25
        and sum(baseline[i] != reseeded[i] for i in baseline) > 25
    )


def test_edge_case_rows_round_trip(spark):
    rows = [(1, None), (2, ""), (None, " \n"), (3, "𓀀 ▁")]
    rows += [(4, random_text(0, 100_000)), (5, "a" * 50_000)]
    docs_df = table(
        spark, [(*row, 1) for row in rows * 2], "key int, body string, piece_ids int"
    )
    encoded_df = encode_pieces(docs_df, key_columns=("key",), text_column="body")
    decoded_df = decode_pieces(encoded_df).selectExpr(
        "key", "text", "lossless", "n_pieces > 0"
    )
    assert_rows_equal(
        decoded_df, [(key, text or "", True, bool(text)) for key, text in rows * 2]
    )


def test_decode_skips_control_and_invalid_ids(spark, library):
    word_ids = library.encode("word")
    byte_id = library.piece_to_id("<0xFF>")
    ids_df = table(
        spark,
        zip([None, [1, *word_ids, None, -1, 10**6, 2], [byte_id]]),
        "v array<int>",
    )
    assert_rows_equal(
        decode_pieces(ids_df, ids_column="v").select("text"), zip(["", "word", "�"])
    )
