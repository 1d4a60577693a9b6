"""Tests for language identification, using synthetic languages with overlapping alphabets."""

import numpy as np
import pytest

from tabwright.llm.language_id import LanguageIdentifier
from tabwright.llm.output_codes import LossWeightedDecoder, build_codewords, separation
from tests.llm.support import random_text
from tests.support import assert_rows_equal, table

LETTERS = {f"l{i}": "abcdefghijklmnopqrstuéßя語"[2 * i : 2 * i + 12] for i in range(7)}
SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark) -> LanguageIdentifier:
    rows = [
        (random_text(seed, 40, LETTERS[lang]), lang)
        for lang in LETTERS
        for seed in range(60)
    ]
    rows += [rows[0]] * 300 + [(None, "l0"), ("123", "digits"), ("unlabelled", None)]
    return LanguageIdentifier.fit(table(spark, rows, SCHEMA), training_rows=280)


@pytest.mark.parametrize("n_classes", [4, 5, 7, 40])
def test_decoding_corrects_bit_errors(n_classes):
    codewords = build_codewords(n_classes)
    classes = np.arange(n_classes)
    n_correctable = (separation(codewords) - 1) // 2
    assert n_correctable >= 1 and (np.abs(codewords.sum(axis=0)) < n_classes).all()
    margins = codewords * np.where(np.arange(codewords.shape[1]) < n_correctable, -3, 3)
    shares = LossWeightedDecoder.fit(codewords, codewords, classes).shares(margins)
    assert (shares.argmax(axis=1) == classes).all() and np.allclose(
        shares.sum(axis=1), 1
    )


def test_decoder_downweights_bits_that_are_unreliable_for_a_class():
    codewords = build_codewords(4)
    margins = np.repeat(codewords, 50, axis=0)
    margins[:50, 0] *= -1
    weighted_decoder = LossWeightedDecoder.fit(
        codewords, margins, np.repeat(np.arange(4), 50)
    )
    baseline_decoder = LossWeightedDecoder.fit(codewords, codewords, np.arange(4))
    assert (
        weighted_decoder.shares(margins[:1])[0, 0]
        > baseline_decoder.shares(margins[:1])[0, 0]
    )


def test_identifies_language_of_unseen_texts(spark, model):
    rows = [
        (random_text(seed, 25, LETTERS[lang]), lang)
        for lang in LETTERS
        for seed in range(100, 130)
    ]
    predictions = model.transform(table(spark, rows, SCHEMA)).toPandas()
    assert model.languages == tuple(LETTERS)
    assert (
        predictions.lang_pred == predictions.lang
    ).mean() >= 0.98 and predictions.ambiguous.mean() <= 0.02
    assert predictions.score.between(0, 1).all()


def test_handles_edge_case_texts_and_column_name_conflicts(spark, model):
    long_text = f"{random_text(0, 3000, LETTERS['l0'])} {random_text(0, 100_000, LETTERS['l5'])}"
    texts = [
        None,
        "",
        "12 + 3 😀",
        "ხმა",
        long_text,
        random_text(1, 30, LETTERS["l1"]).upper(),
    ]
    rows = [(i, text, "x") for i, text in enumerate(texts)] * 2
    df = table(spark, rows, "row int, t string, Score string")
    predictions = model.transform(df, "t").selectExpr(
        "row",
        "IF(row = 3, lang_pred LIKE 'l_', NULL)",
        "IF(row = 3, NULL, lang_pred)",
        "ambiguous",
    )
    expected = [(i, None, "und", True) for i in range(3)]
    expected += [(3, True, None, True), (4, None, "l5", False), (5, None, "l1", False)]
    assert_rows_equal(predictions, expected * 2)


@pytest.mark.parametrize(
    ("label", "expected"), [(None, ("und", 0.0, True)), ("only", ("only", 1.0, False))]
)
def test_fits_with_zero_or_one_language(spark, label, expected):
    df = table(spark, [("some words", label)], SCHEMA)
    assert_rows_equal(
        LanguageIdentifier.fit(df).transform(df).drop("text", "lang"), [expected]
    )
