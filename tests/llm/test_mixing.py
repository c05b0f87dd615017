from __future__ import annotations

import math
from collections import Counter
from fractions import Fraction
from itertools import cycle

import pytest

from cardwright.llm.mixing import MixConfig, count_copies, mix_sources
from cardwright.llm.queries import TRAINING_MIX, source_mix
from tests.llm.corpora import documents, make_edge_case_rows, read_rows, extract_words
from tests.support import assert_same_rows, collect_rows, sample_dir


def exact_targets(sizes):
    """Allocate a 150% budget by weights 5, 2, 1 in exact fractions, redistributing any excess over the 2x cap."""
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle((5, 2, 1))
        )
    )
    remaining_budget, targets = Fraction(3, 2) * sum(sizes.values()), {}
    while True:
        shares = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source for source, share in shares.items() if share > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            remaining_budget -= targets[source]
            del weights[source]


def expected_plan(rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(extract_words(text))
    targets = exact_targets(sizes)
    return [
        (doc_id, len(extract_words(text)), sizes[source], float(targets[source]))
        for doc_id, text, source in rows
    ]


def test_sampled_word_counts_are_close_to_source_targets(spark):
    input_dir = sample_dir("sf0.01")
    rows = read_rows(input_dir, "documents", "doc_id", "text", "source")
    actual = source_mix(spark, input_dir).collect()
    assert_same_rows([row[:4] for row in actual], expected_plan(rows))

    source_by_doc_id = {doc_id: source for doc_id, _, source in rows}
    sampled_words = Counter()
    for row in actual:
        rate = row.target / row.source_size
        assert math.floor(rate) <= row.copies <= math.ceil(rate) <= 2
        sampled_words[source_by_doc_id[row.doc_id], row.target] += row.taken
    assert all(
        word_count == pytest.approx(target, rel=0.05)
        for (_, target), word_count in sampled_words.items()
    )


def test_edge_case_mix_matches_plan_regardless_of_partitioning(spark):
    docs_df = documents(spark, make_edge_case_rows())
    copy_counts = count_copies(docs_df, TRAINING_MIX).collect()
    actual_plan = [
        (row.row.doc_id, row.size, row.source_size, row.target) for row in copy_counts
    ]
    assert_same_rows(
        actual_plan,
        expected_plan(
            [
                (doc_id, text, source)
                for doc_id, text, _, source in make_edge_case_rows()
            ]
        ),
    )

    mixed_df = mix_sources(docs_df.repartition(5), TRAINING_MIX)
    assert mixed_df.columns == docs_df.columns
    assert_same_rows(
        collect_rows(mixed_df),
        [tuple(row.row) for row in copy_counts for _ in range(row.copies)],
    )


def test_single_draw_rounds_sampling_rate_stochastically(spark):
    rows = [
        (doc_id, "one two", None, ("hot", "hot", "cold", "unnamed")[doc_id % 4])
        for doc_id in range(8000)
    ]
    config = MixConfig({"hot": 1, "cold": 3}, budget=0.5, draws=1)
    copy_histogram = Counter(
        collect_rows(
            count_copies(documents(spark, rows), config), "row.source", "copies"
        )
    )
    expected = {
        ("hot", 0): 3000,
        ("hot", 1): 1000,
        ("cold", 1): 1000,
        ("cold", 2): 1000,
        ("unnamed", 0): 2000,
    }
    assert copy_histogram == pytest.approx(expected, rel=0.08)


def test_caps_every_source_when_budget_exceeds_all_caps(spark):
    docs_df = documents(spark, [(1, "a b", None, "x"), (2, "c", None, "y")])
    assert_same_rows(
        collect_rows(count_copies(docs_df, MixConfig([1], 10, 3)), "target", "copies"),
        [(6.0, 3), (3.0, 3)],
    )
