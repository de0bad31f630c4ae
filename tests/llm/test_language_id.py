"""Test language identification on held-out documents and model fitting on synthetic data."""

import numpy as np
import pytest

from tapeline.llm import queries
from tapeline.llm.language_id import fit_language_identifier, fit_temperature
from tapeline.llm.linear import Ftrl, CsrMatrix, softmax
from tests.llm.corpus import (
    SYLLABLES,
    data_dir,
    generate_prose,
    table,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "doc_id long, text string, lang string"
SYLLABLES_BY_LANGUAGE = {
    "one": SYLLABLES,
    "two": "zy wq xü jj fh".split(),
    "three": list("語誤誠日本"),
}


def test_fits_and_predicts_on_edge_case_rows(spark):
    rows = [
        (n, generate_prose(n, 60, syllables), lang)
        for lang, syllables in SYLLABLES_BY_LANGUAGE.items()
        for n in range(15)
    ]
    rows += [
        (None, None, "one"),
        (1, "", "never"),
        (2, "123", "two"),
        (3, generate_prose(3, 50), None),
    ]
    model = fit_language_identifier(
        with_conflicting_columns(table(spark, rows * 2, LABELLED_SCHEMA), "draw")
    )
    assert model.languages == ["one", "three", "two"]

    mixed_language_text = f"{generate_prose(90, 30)} {generate_prose(91, 20_000, SYLLABLES_BY_LANGUAGE['two'])}"
    cases = {
        None: "und",
        "": "und",
        "12 + 3 😀": "und",
        "日本語": "three",
        mixed_language_text: "two",
    }
    docs = with_conflicting_columns(
        table(spark, [(None, text, "one") for text in cases], LABELLED_SCHEMA), "score"
    )
    predictions = model.predict(docs).collect()
    assert {row.text: row.lang_pred for row in predictions} == cases
    assert all(
        (row.score == 0) == (row.lang_pred == "und") and row.score <= 1
        for row in predictions
    )
    filtered_rows = model.keep(docs, languages=["three"]).collect()
    assert [(row.text, row.score) for row in filtered_rows] == [("日本語", "clutter")]


def test_no_training_labels_and_empty_input(spark):
    docs = table(spark, [(1, "some words", None)], LABELLED_SCHEMA)
    model = fit_language_identifier(docs)
    assert model.predict(docs).first()[-2:] == ("und", 0)
    assert model.keep(docs).collect() == model.predict(docs.limit(0)).collect() == []


def test_l1_penalty_zeroes_uninformative_weights():
    rng = np.random.default_rng(0)
    labels = rng.integers(3, size=600)
    column_indices = np.column_stack([labels, rng.integers(3, 400, size=600)]).ravel()
    features = CsrMatrix(np.arange(601) * 2, column_indices, np.ones(1200, np.float32))
    weights = Ftrl(l1=2.0).fit(features, np.eye(3)[labels], 400)
    assert (features.times(weights).argmax(axis=1) == labels).all()
    assert not weights[:, 3:].any()


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(5000, 3))
    targets = rng.multinomial(1, softmax(logits))
    assert fit_temperature(4 * logits, targets) == pytest.approx(4, rel=0.1)


def test_held_out_accuracy_and_calibration(spark):
    docs = queries.read_corpus(spark, data_dir())
    predictions = (
        queries.predicted_languages(spark, data_dir()).join(docs, "doc_id").collect()
    )
    held_out = [row for row in predictions if row.held_out]
    accuracy = np.mean([row.lang_pred == row.lang for row in held_out])
    assert len(predictions) == docs.count() and 200 < len(held_out) < 300
    assert accuracy > 0.98
    assert np.mean([row.score for row in held_out]) == pytest.approx(accuracy, abs=0.02)
