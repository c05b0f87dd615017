from __future__ import annotations

import random
from itertools import combinations

import pytest
import xxhash

from cardwright.llm import simhash
from cardwright.llm.queries import simhash_components
from cardwright.llm.simhash import (
    fingerprint,
    link_fingerprints,
    remove_near_duplicates,
)
from tests.llm.corpora import documents, make_edge_case_rows, generate_text, read_rows
from tests.support import assert_same_rows, collect_rows


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_close_pairs(fingerprints, max_distance=3):
    return [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def reference_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components |= dict.fromkeys(
                components[a] | components[b], components[a] | components[b]
            )
    return components


@pytest.mark.parametrize("corpus", ["sample", "odd_corpus"])
def test_fingerprints_and_components_match_brute_force(spark, request, corpus):
    input_dir = request.getfixturevalue(corpus)
    doc_fingerprints = [
        (doc_id, reference_simhash(text))
        for doc_id, text in read_rows(input_dir, "documents", "doc_id", "text")
    ]
    fingerprints = [fp for _, fp in doc_fingerprints]
    components = reference_connected_components(
        fingerprints, brute_force_close_pairs(fingerprints)
    )
    expected = []
    for doc_id, fp in doc_fingerprints:
        member_ids = [
            other_id
            for other_id, other_fp in doc_fingerprints
            if other_fp in components[fp] and other_id is not None
        ]
        expected.append((doc_id, f"{fp:016x}", min(member_ids, default=None)))
    assert_same_rows(collect_rows(simhash_components(spark, input_dir)), expected)


def test_fingerprint_handles_short_texts_tied_bits_and_multiple_batches(monkeypatch):
    monkeypatch.setattr(simhash, "SHINGLES_PER_TALLY", 7)
    for text in ("", "One", "one TWO", "a b c d", "É a b c", generate_text(1, 100)):
        assert fingerprint(text) % 2**64 == reference_simhash(text)


@pytest.mark.parametrize(("max_distance", "bucket_size"), [(3, 2048), (3, 1), (2, 5)])
def test_bucket_splitting_preserves_connected_components(
    spark, max_distance, bucket_size
):
    rng = random.Random(0)
    fingerprints = [rng.getrandbits(64) for _ in range(8)]
    while len(fingerprints) < 500:
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        )
    fingerprints = {fp - 2**63 for fp in fingerprints}
    fingerprints_df = spark.createDataFrame(
        [(fp,) for fp in fingerprints], "fingerprint long"
    )
    edges = collect_rows(link_fingerprints(fingerprints_df, max_distance, bucket_size))
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(
        fingerprints, brute_force_close_pairs(fingerprints, max_distance)
    )


def test_deduplication_keeps_exactly_one_row_per_component(spark):
    long_text = generate_text(6, 30_000)
    duplicates = [
        (doc_id, generate_text(1, 80).upper()) for doc_id in (None, *range(100, 400))
    ]
    docs_df = documents(
        spark,
        [*make_edge_case_rows(), *duplicates, (99, f"{long_text} and a little more")],
    )
    deduplicated_df = remove_near_duplicates(docs_df)
    expected_docs = {
        (doc_id, text)
        for doc_id, text, *_ in make_edge_case_rows()
        if doc_id == 3 or (text or "").strip()
    }
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        collect_rows(deduplicated_df),
        {row for row in collect_rows(docs_df) if row[:2] in expected_docs},
    )
