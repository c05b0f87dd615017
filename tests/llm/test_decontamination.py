from __future__ import annotations

import random
from itertools import combinations

import regex

from cardwright.llm.decontamination import (
    TOKEN_SEPARATOR_PATTERN,
    OverlapRule,
    find_overlaps,
    remove_contaminated,
)
from cardwright.llm.queries import benchmark_contamination
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows, collect_sorted_values

RULE = OverlapRule()


def benchmark(spark, items):
    return with_conflicting_columns(
        spark.createDataFrame(items, "item_id long, text string")
    )


def tokens(text):
    return regex.sub(TOKEN_SEPARATOR_PATTERN, " ", (text or "").lower()).split()


def brute_force_alignments(doc, item):
    """Yield each shift at which some window of the item has enough tokens matching the document."""
    min_matches = min(RULE.min_matches, len(item))
    for shift in range(-len(doc), len(item)):
        matches = [
            0 <= pos - shift < len(doc) and doc[pos - shift] == token
            for pos, token in enumerate(item)
        ]
        if any(
            sum(matches[start : start + RULE.window]) >= min_matches
            for start in range(len(item))
        ):
            yield shift


def test_seed_masks_tolerate_any_four_substitutions():
    mask_positions = [
        {start + offset for offset, bit in enumerate(mask) if bit == "1"}
        for mask in RULE.masks
        for start in range(RULE.window - len(mask) + 1)
    ]
    for replaced in combinations(range(RULE.window), RULE.window - RULE.min_matches):
        assert any(positions.isdisjoint(replaced) for positions in mask_positions)


def test_overlaps_match_brute_force_when_seeds_are_batched(spark):
    rng = random.Random(0)
    items = [
        (i, generate_text(i, length))
        for i, length in enumerate((8, 11, 12, 16, 25, 40))
    ]
    rows = []
    for doc_id in range(120):
        noise_rate = rng.choice((0, 0.1, 0.25, 0.4))
        passage = [
            "other" if rng.random() < noise_rate else word
            for word in rng.choice(items)[1].split()
        ]
        prefix, suffix = (
            generate_text(1000 * side + doc_id, rng.randrange(12)) for side in (1, 2)
        )
        rows.append((doc_id, " ".join([prefix, *passage[rng.randrange(3) :], suffix])))
    expected = [
        (doc_id, item_id, shift)
        for doc_id, text in rows
        for item_id, item in items
        for shift in brute_force_alignments(tokens(text), tokens(item))
    ]
    overlaps_df = find_overlaps(
        documents(spark, rows), benchmark(spark, items), max_broadcast_seeds=150
    )
    assert 20 < len(expected) < 100
    assert_same_rows(
        collect_rows(
            overlaps_df.selectExpr("doc_id", "item_id", "item_start - doc_start")
        ),
        expected,
    )


def test_finds_overlap_despite_case_formatting_and_every_fourth_word_replaced(spark):
    item = generate_text(1, 31)
    perturbed = ",\n".join(
        "zzz" if pos % 4 == 3 else word.upper() for pos, word in enumerate(item.split())
    )
    docs_df = documents(
        spark,
        [
            (1, f"{generate_text(2, 7)} {perturbed} {generate_text(3, 9)}"),
            (2, "a short phrase of just seven words"),
        ],
    )
    benchmark_df = benchmark(
        spark, [(5, item), (5, item), (6, "a short phrase of just seven words")]
    )
    assert collect_rows(find_overlaps(docs_df, benchmark_df).drop("key")) == [
        (1, 5, 7, 0, 31)
    ]


def test_removes_edge_case_rows_only_if_their_own_text_is_contaminated(spark):
    docs_df = documents(spark, make_edge_case_rows())
    long_text_suffix = " ".join(generate_text(6, 30_000).split()[-14:])
    items = [
        (1, generate_text(7, 20)),
        (2, generate_text(9, 20)),
        (None, generate_text(10, 20)),
        (4, long_text_suffix),
        (5, None),
        (6, ""),
    ]
    clean_df = remove_contaminated(docs_df, benchmark(spark, items))
    contaminated_texts = {
        generate_text(6, 30_000),
        generate_text(7, 60),
        generate_text(9, 90),
        generate_text(10, 55),
    }
    assert clean_df.columns == docs_df.columns
    assert_same_rows(
        collect_rows(clean_df),
        [row for row in collect_rows(docs_df) if row[1] not in contaminated_texts],
    )


def test_empty_benchmark_removes_no_rows(spark):
    assert remove_contaminated(
        documents(spark, make_edge_case_rows()), benchmark(spark, [])
    ).count() == len(make_edge_case_rows())


def test_flags_sample_documents_containing_benchmark_items(spark, sample):
    items = [
        " ".join(tokens(text)) for (text,) in read_rows(sample, "benchmark", "text")
    ]
    texts = {
        doc_id: " ".join(tokens(text))
        for doc_id, text in read_rows(sample, "documents", "doc_id", "text")
    }
    contaminated_ids = sorted(
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    )
    report_df = benchmark_contamination(spark, sample)
    assert (
        contaminated_ids
        and collect_sorted_values(report_df.filter("contaminated"), "doc_id")
        == contaminated_ids
    )
    assert report_df.count() == len(texts)
