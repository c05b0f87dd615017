from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from cardwright.llm.lm_scoring import (
    END_TOKEN,
    LanguageModelSettings,
    score_texts,
    train_language_model,
)
from cardwright.llm.log_bilinear import LogBilinear, ModelShape, initialize_weights
from cardwright.llm.queries import language_model_scores
from tests.llm.corpora import assert_matches_sql, documents, make_edge_case_rows
from tests.support import sort_rows, collect_rows, sample_dir

SHAPE = ModelShape(units=7, dimensions=4, context=2)
UNIFORM = np.full(SHAPE.units, 1 / SHAPE.units)


def reference_logits(shape, weights, contexts):
    input_embeddings, position_weights, output_embeddings, biases = shape.split(
        weights.astype(float)
    )
    return (
        input_embeddings[contexts].reshape(len(contexts), -1)
        @ position_weights
        @ output_embeddings.T
        + biases
    )


def test_noise_contrastive_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    weights = rng.normal(0, 0.5, len(initialize_weights(SHAPE, UNIFORM)))
    contexts, targets, noise = (
        rng.integers(0, SHAPE.units, size) for size in ((6, 2), 6, (2, 5))
    )
    log_expected_noise = rng.normal(size=SHAPE.units)

    def log_likelihood(params):
        logits = reference_logits(SHAPE, params, contexts) - log_expected_noise
        noise_logits = np.take_along_axis(logits, noise.repeat(3, axis=0), axis=1)
        return (
            -np.logaddexp(0, -logits[np.arange(6), targets]).sum()
            - np.logaddexp(0, noise_logits).sum()
        )

    numerical_gradient = [
        (log_likelihood(weights + step) - log_likelihood(weights - step)) / 2e-5
        for step in 1e-5 * np.eye(len(weights))
    ]
    gradient = LogBilinear(SHAPE, weights).gradient(
        contexts, targets, noise, log_expected_noise
    )
    assert gradient == pytest.approx(numerical_gradient, abs=1e-4)


def test_model_learns_dependency_on_second_to_last_unit():
    rng = np.random.default_rng(0)
    contexts = rng.integers(0, SHAPE.units, (400_000, 2))
    model = LogBilinear(SHAPE, initialize_weights(SHAPE, UNIFORM))
    model.train(contexts, contexts[:, 1], UNIFORM, rng)
    assert (
        np.exp(model.log_probabilities(contexts[:100], contexts[:100, 1])).min() > 0.7
    )
    assert np.exp(
        model.log_probabilities(contexts[[0] * 7], np.arange(7))
    ).sum() == pytest.approx(1, abs=1e-5)


@pytest.mark.parametrize("corpus", ["sample", "odd_corpus"])
def test_counts_and_base_scores_match_sql(spark, request, corpus):
    assert_matches_sql(
        spark, language_model_scores, "unigram_scores", request.getfixturevalue(corpus)
    )


@pytest.mark.parametrize("max_broadcast_words", [0, 200])
def test_edge_case_scores_match_reference_regardless_of_broadcast_limit(
    spark, max_broadcast_words
):
    settings = LanguageModelSettings(
        frequent_words=20,
        ending_classes=8,
        rounds=1,
        max_broadcast_words=max_broadcast_words,
    )
    model = train_language_model(documents(spark, make_edge_case_rows()[2:]), settings)
    tokenized = [
        (doc_id, [*(text or "").encode().lower().split(), END_TOKEN])
        for doc_id, text, *_ in make_edge_case_rows()
    ]
    counts = Counter(token for _, tokens in tokenized[2:] for token in tokens)

    observed_mass = np.bincount(
        model.units.of(pa.array(list(counts))), np.array(list(counts.values())) + 0.1
    )
    assert model.mass - observed_mass == pytest.approx([0] * 20 + [0.1] * 8, abs=1e-6)
    expected = []
    for doc_id, tokens in tokenized:
        units = model.units.of(pa.array(tokens))
        padded = np.concatenate([[0, 0], units])
        exp_logits = np.exp(
            reference_logits(
                model.shape, model.weights, np.column_stack([padded[1:-1], padded[:-2]])
            )
        )
        within_unit_probs = (
            np.array([counts[token] for token in tokens]) + 0.1
        ) / model.mass[units]
        score = np.log10(
            exp_logits[np.arange(len(units)), units]
            / exp_logits.sum(axis=1)
            * within_unit_probs
        ).sum()
        expected.append(
            (doc_id, len(tokens), sum(token in counts for token in tokens), score)
        )

    actual = collect_rows(
        score_texts(documents(spark, make_edge_case_rows()), model),
        "doc_id",
        "n_tokens",
        "n_known",
        "score",
    )
    assert sort_rows(actual) == [
        (*row[:3], pytest.approx(row[3], rel=1e-5)) for row in sort_rows(expected)
    ]


def test_model_beats_unigram_baseline_on_held_out_text_and_is_sensitive_to_word_order(
    spark,
):
    held_out = (
        language_model_scores(spark, sample_dir("sf0.01")).filter("held_out").collect()
    )
    assert np.mean([row.score > row.base_score for row in held_out]) > 0.9

    rows = [(doc_id, "the cat sat on a mat " * 500) for doc_id in range(40)]
    model = train_language_model(documents(spark, rows))
    eval_df = documents(
        spark, [(1, "the cat sat on a mat"), (2, "mat a on sat cat the")]
    )
    ordered, reversed_ = score_texts(eval_df, model).orderBy("doc_id").collect()
    assert (
        ordered.base_score == pytest.approx(reversed_.base_score)
        and ordered.score > reversed_.score + 3
    )


def test_scores_text_with_empty_training_set(spark):
    (row,) = score_texts(
        documents(spark, [(1, "two words")]), train_language_model(documents(spark, []))
    ).collect()
    assert (row.n_tokens, row.n_known, row.base_score) == (3, 0, 0.0)
    assert row.score == pytest.approx(-3 * math.log10(257), rel=1e-5)
