from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest

from cardwright.llm.queries import repeated_passage_removal
from cardwright.llm.substring_dedup import level_lengths, remove_repeated_passages
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_rows,
    extract_words,
)
from tests.support import assert_same_rows, collect_rows, sample_dir


def brute_force_dedup(rows, window):
    """Yield (doc_id, word count, removed word count, space-joined remaining words) for each row."""
    tokenized = [(doc_id, extract_words(text)) for doc_id, text, *_ in rows]
    doc_ngrams = [
        list(zip(*(words[offset:] for offset in range(window))))
        for _, words in tokenized
    ]
    counts = Counter(ngram for ngrams in doc_ngrams for ngram in ngrams)
    for (doc_id, words), ngrams in zip(tokenized, doc_ngrams):
        removed = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(window)
        }
        remaining_words = [word for pos, word in enumerate(words) if pos not in removed]
        yield doc_id, len(words), len(removed), " ".join(remaining_words)


def assert_equals_brute_force(spark, rows, window):
    actual = collect_rows(
        remove_repeated_passages(documents(spark, rows), window).drop("spans")
    )
    assert_same_rows(
        [(*counts, " ".join(extract_words(text))) for *counts, text in actual],
        brute_force_dedup(rows, window),
    )


def test_level_lengths_double_up_to_window_size():
    assert [level_lengths(window) for window in (3, 5, 20, 35)] == [
        [3],
        [5],
        [5, 10, 20],
        [5, 10, 20, 35],
    ]


def test_sample_deduplication_matches_brute_force(spark):
    input_dir = sample_dir("sf0.01")
    expected = [
        (*counts, hashlib.sha256(deduplicated_text.encode()).hexdigest())
        for *counts, deduplicated_text in brute_force_dedup(
            read_rows(input_dir, "documents", "doc_id", "text"), 35
        )
    ]
    assert_same_rows(collect_rows(repeated_passage_removal(spark, input_dir)), expected)


@pytest.mark.parametrize("window", [1, 12, 21, 35])
def test_handles_two_word_vocabulary_with_repeats_at_every_level(spark, window):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    rng = random.Random(window)
    source_words = rng.choices("ab", k=400)
    passages = [
        source_words[rng.randrange(400) :][: rng.randrange(45)] for _ in range(150)
    ]
    rows = list(
        enumerate(
            " ".join(rng.choices("ab", k=rng.randrange(60)) + passage)
            for passage in passages
        )
    )
    assert_equals_brute_force(spark, rows, window)


def test_handles_edge_case_rows_and_self_overlapping_windows(spark):
    boundary_texts = [
        "x " * 35,
        "y " * 36,
        generate_text(20, 34),
        generate_text(20, 34),
        generate_text(21, 35),
        generate_text(21, 36),
    ]
    assert_equals_brute_force(
        spark, [*make_edge_case_rows(), *enumerate(boundary_texts, start=100)], 35
    )


def test_reports_removed_spans_and_preserves_remaining_whitespace(spark):
    rows = [(1, " Één\ttwo\n\na b c\nthree  a\tb c"), (2, "A b c, a b")]
    result_df = remove_repeated_passages(documents(spark, rows), 3).orderBy("doc_id")
    assert collect_rows(result_df, "spans", "text") == [
        ([(2, 5), (6, 9)], " Één\ttwo\n\nthree  "),
        ([], "A b c, a b"),
    ]
