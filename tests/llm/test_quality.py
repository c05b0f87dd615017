from __future__ import annotations

import random
from collections import Counter

import pytest

from cardwright.llm.quality import (
    ABSTAIN,
    AGAINST,
    FOR,
    LABELING_RULES,
    fit_label_model,
    score_quality,
)
from cardwright.llm.queries import document_quality
from tests.llm.corpora import (
    assert_matches_sql,
    documents,
    make_edge_case_rows,
    generate_text,
    read_rows,
)
from tests.support import sample_dir


@pytest.mark.parametrize("corpus", ["sample", "odd_corpus"])
def test_base_counts_match_sql(spark, request, corpus):
    assert_matches_sql(
        spark, document_quality, "quality_base_counts", request.getfixturevalue(corpus)
    )


def test_label_model_recovers_accuracies_without_labels():
    rng = random.Random(0)
    accuracies = (0.95, 0.9, 0.8, 0.7, 0.55)
    pattern_counts = Counter()
    for _ in range(30_000):
        correct_vote, incorrect_vote = (
            (FOR, AGAINST) if rng.random() < 0.7 else (AGAINST, FOR)
        )
        votes = (
            correct_vote if rng.random() < accuracy else incorrect_vote
            for accuracy in accuracies
        )
        pattern_counts[
            tuple(ABSTAIN if rng.random() < 0.2 else vote for vote in votes)
        ] += 1
    model = fit_label_model(pattern_counts, len(accuracies))
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracies() == pytest.approx(accuracies, abs=0.02)


def test_predictions_agree_with_unseen_labels(spark):
    input_dir = sample_dir("sf0.01")
    labels = dict(read_rows(input_dir, "labels", "doc_id", "quality"))
    rows = document_quality(spark, input_dir).collect()
    confusion_matrix = Counter(
        (labels[row.doc_id], row.kept)
        for row in rows
        if row.doc_id in labels and not row.base_failed
    )
    assert not any(row.kept for row in rows if row.base_failed)
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]


def test_tolerates_one_negative_vote_but_not_several(spark):
    clean_rows = [(doc_id, generate_text(doc_id, 100)) for doc_id in range(60)]
    # Deliberately corrupted text: symbols after every word.
    corrupted_rows = [
        (doc_id, generate_text(doc_id, 100).replace(" ", "$$$ "))
        for doc_id in range(60, 70)
    ]
    unpunctuated_row = (70, generate_text(70, 100).replace(".", ""))
    scored = {
        row.doc_id: row
        for row in score_quality(
            documents(spark, [*clean_rows, *corrupted_rows, unpunctuated_row])
        ).collect()
    }
    assert scored[70].votes.count(AGAINST) == 1
    assert [
        doc_id for doc_id in sorted(scored) if scored[doc_id].quality < 0.5
    ] == list(range(60, 70))


def test_positive_class_prior_is_near_one_for_clean_corpus():
    model = fit_label_model(
        {(FOR, FOR, FOR): 70_000, (ABSTAIN, ABSTAIN, FOR): 30_000}, 3
    )
    assert model.good_share > 0.999


def test_edge_case_rows_get_valid_probabilities_and_rules_abstain_without_words(spark):
    rows = score_quality(documents(spark, make_edge_case_rows())).collect()
    assert len(rows) == len(make_edge_case_rows()) and all(
        0 <= row.quality <= 1 for row in rows
    )
    assert [row.votes for row in rows if row.n_words == 0] == [
        [ABSTAIN] * len(LABELING_RULES)
    ] * 4
