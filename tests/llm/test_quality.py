"""Test the quality rules and classifier against reference counts and labels not used in training."""

import random
from collections import Counter

import numpy as np
import pytest

from tapeline.llm import queries
from tapeline.llm.quality_classifier import fit_quality_scorer
from tapeline.llm.quality_rules import score_with_rules
from tapeline.llm.weak_labels import LabelModel
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    data_dir,
    generate_low_quality_text,
    generate_prose,
    table,
    with_conflicting_columns,
    split_words,
)

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def compute_expected_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def make_mixed_corpus():
    """Return clean documents with non-negative IDs and low-quality documents with negative IDs."""
    return [(n, generate_prose(n, 40 + n)) for n in range(160)] + [
        (-n, generate_low_quality_text(n)) for n in range(1, 41)
    ]


def test_edge_case_metrics_match_reference(spark):
    rng, fragments = random.Random(0), [
        "a ",
        "A ",
        "a ",
        "é#\n",
        "\n",
        " \n",
        "a\r\n",
        "<語> ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 90))) for _ in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        generate_prose(1, 20_000) + " " + generate_prose(1, 30),
        "x " * 8,
        "x " * 9,
    ]
    rows = [*enumerate(texts), (None, "no id"), (1, texts[1])]
    scored_df = score_with_rules(
        with_conflicting_columns(table(spark, rows), "votes", "n_words", "kept")
    )
    actual = Counter(map(tuple, scored_df.select("doc_id", *METRIC_COLUMNS).collect()))
    assert actual == Counter((n, *compute_expected_metrics(text)) for n, text in rows)
    assert scored_df.filter("kept and base_failed or kept is null").isEmpty()


def test_single_failed_rule_does_not_drop_document(spark):
    unpunctuated = generate_prose(999, 300).replace(".", "")
    result = score_with_rules(
        table(spark, [*make_mixed_corpus(), (999, unpunctuated)])
    ).collect()
    assert all(row.kept == (row.doc_id >= 0) for row in result)
    assert [row.objections for row in result if row.doc_id == 999] == [["sentences"]]


def test_keeps_all_documents_in_clean_corpus(spark):
    docs = table(spark, make_mixed_corpus()[:160])
    assert all(row.kept for row in score_with_rules(docs).collect())
    assert all(row.kept for row in fit_quality_scorer(docs).score(docs).collect())


def test_label_model_recovers_accuracies_from_votes_alone():
    rng = np.random.default_rng(0)
    accuracy_on_good = np.array([0.98, 0.9, 0.95, 0.7, 0.99])
    accuracy_on_bad = np.array([0.6, 0.7, 0.5, 0.4, 0.65])
    true_labels = np.where(rng.random((50_000, 1)) < 0.6, 1, -1)
    is_correct = rng.random((50_000, 5)) < np.where(
        true_labels == 1, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct, true_labels, -true_labels) * (
        rng.random((50_000, 5)) < 0.8
    )
    model = LabelModel.of_patterns(*np.unique(votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.6, abs=0.05)
    assert model.on_good == pytest.approx(accuracy_on_good, abs=0.05)
    assert model.on_bad == pytest.approx(accuracy_on_bad, abs=0.05)


def test_classifier_handles_unseen_and_edge_case_rows(spark):
    edge_case_rows = [
        *((None, text) for text in EDGE_CASE_TEXTS),
        (1, generate_prose(1, 41)),
    ]
    train_df = with_conflicting_columns(
        table(spark, make_mixed_corpus() + edge_case_rows), "draw", "good"
    )
    scorer = fit_quality_scorer(train_df)
    cases = {generate_prose(500 + n, 80): True for n in range(8)} | {
        generate_low_quality_text(600 + n): False for n in range(8)
    }
    cases |= {None: False, " ": False, generate_prose(700, 20_000): True}
    cases |= {generate_prose(701, 50) + generate_low_quality_text(4) * 100: False}
    docs = with_conflicting_columns(
        table(spark, [(1, text) for text in cases]), "score"
    )
    assert {row.text: row.kept for row in scorer.score(docs).collect()} == cases


def test_empty_input(spark):
    docs = table(spark, [])
    assert (
        score_with_rules(docs).collect()
        == fit_quality_scorer(docs).score(docs).collect()
        == []
    )


@pytest.mark.parametrize("query", [queries.quality_scores, queries.quality_verdicts])
def test_predictions_agree_with_labels(spark, query):
    labels_df = queries.read_corpus(spark, data_dir(), "labels").select(
        "doc_id", "quality"
    )
    label_by_id = dict(labels_df.collect())
    predictions = [
        row.asDict()
        for row in query(spark, data_dir()).collect()
        if row.doc_id in label_by_id
    ]
    eligible_rows = (row for row in predictions if not row.get("base_failed"))
    confusion_matrix = Counter(
        (label_by_id[row["doc_id"]], row["kept"]) for row in eligible_rows
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
