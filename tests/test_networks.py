"""Tests that compare the graph and overlap operators with brute-force results."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from cardwright.operators import overlap
from cardwright.operators.graph import (
    bipartite_page_rank,
    connected_components,
    compute_hop_distances,
)
from tests.support import assert_same_rows, collect_rows


@pytest.mark.parametrize("edges_per_batch", [3, 10_000])
def test_connected_components_of_chains_stars_and_cycles(spark, edges_per_batch):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", edges_per_batch)
    chain = [(n, n + 1) for n in range(300)]
    star = [(1200, n) for n in range(1000, 1200)]
    cycle = [(2000, 2001), (2001, 2002), (2002, 2000), (2001, 2000)]
    edges = chain + star + cycle + [(3000, 3000), (3001, None)]
    random.Random(0).shuffle(edges)
    components = (range(301), range(1000, 1201), range(2000, 2003))
    expected = [(node, nodes[0], len(nodes)) for nodes in components for node in nodes]
    assert_same_rows(
        collect_rows(
            connected_components(spark.createDataFrame(edges, "a int, b int"))
        ),
        expected,
    )


def test_hop_distance_is_measured_from_nearest_source(spark):
    chain = [(node, link) for link in range(9) for node in (link, link + 1)]
    memberships_df = spark.createDataFrame(
        [*chain, (50, 50), (51, 50)], "node int, link int"
    )
    sources_df = spark.createDataFrame([(0,), (8,), (99,)], "node int")
    expected = {**{node: min(node, abs(node - 8)) for node in range(10)}, 99: 0}
    assert dict(compute_hop_distances(sources_df, memberships_df).collect()) == expected


@pytest.mark.parametrize("iterations", [0, 3, 6])
def test_page_rank_matches_synchronous_power_iteration(spark, iterations):
    rng = random.Random(1)
    weights = {
        (user, rng.choice("aaaabcde")): rng.randint(1, 9)
        for user in list(range(40)) * 2
    }
    directed_edges = [
        (*endpoints, weight)
        for pair, weight in weights.items()
        for endpoints in (pair, pair[::-1])
    ]
    weighted_degree = Counter()
    for source, _, weight in directed_edges:
        weighted_degree[source] += weight
    scores = dict.fromkeys(weighted_degree, 1 / len(weighted_degree))
    for _ in range(iterations):
        previous_scores, scores = scores, dict.fromkeys(
            weighted_degree, 0.15 / len(weighted_degree)
        )
        for source, target, weight in directed_edges:
            scores[target] += (
                0.85 * previous_scores[source] * weight / weighted_degree[source]
            )

    edges_df = spark.createDataFrame(
        [(*pair, weight) for pair, weight in weights.items()], "u int, c string, w int"
    )
    actual = dict(
        collect_rows(bipartite_page_rank(edges_df, iterations, 0.85), "node", "score")
    )
    assert actual == pytest.approx({node: scores[node] for node in "abcde"}, rel=1e-12)


@pytest.mark.parametrize(
    ("hub_degree", "max_hubs", "min_shared"),
    [(1000, 63, 2), (100, 63, 2), (20, 63, 2), (20, 3, 2), (20, 63, 1), (1, 63, 3)],
    ids=[
        "no_hubs",
        "one_hub",
        "six_hubs",
        "more_hubs_than_bits",
        "one_shared",
        "all_bits",
    ],
)
def test_top_overlaps_match_brute_force_jaccard(
    spark, monkeypatch, hub_degree, max_hubs, min_shared
):
    monkeypatch.setattr(overlap, "MAX_HUBS", max_hubs)
    monkeypatch.setattr(overlap, "TILE_SIDE", 16)
    monkeypatch.setattr(overlap, "MASK_TILE_SIDE", 40)
    rng, sets = random.Random(2), defaultdict(set)
    for member, degree in enumerate(
        [120, 90, 70, 60, 40, 30] + [rng.randint(1, 5) for _ in range(90)]
    ):
        for item in rng.sample(range(120), degree):
            sets[f"item-{item}"].add(member)

    expected = []
    for item, members in sets.items():
        candidates = [
            (other, len(members & sets[other]), len(members | sets[other]))
            for other in sets
            if other != item
        ]
        ranked = sorted(
            (-shared / union_size, other, shared)
            for other, shared, union_size in candidates
            if shared >= min_shared
        )
        expected += [
            (item, other, rank, shared, -score)
            for rank, (score, other, shared) in enumerate(ranked[:5], 1)
        ]

    memberships_df = spark.createDataFrame(
        [(item, member) for item in sets for member in sets[item]],
        "item string, member long",
    )
    assert_same_rows(
        collect_rows(
            overlap.find_top_overlaps(memberships_df, 5, min_shared, hub_degree)
        ),
        expected,
    )


def test_top_overlaps_with_many_hubs_shuffle_few_pairs_per_item(spark, monkeypatch):
    item_count = 4000
    pair_counts = []
    original_closest = overlap._closest
    membership_matrix = np.random.default_rng(0).random((item_count, 40)) < 0.6

    def count_and_rank(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_closest(pairs_df, *args)

    monkeypatch.setattr(overlap, "_closest", count_and_rank)
    memberships_df = spark.createDataFrame(
        np.argwhere(membership_matrix).tolist(), "item long, member long"
    )
    actual = collect_rows(
        overlap.find_top_overlaps(memberships_df, 5, 2), "item", "other", "rank"
    )
    assert max(pair_counts) <= 18 * item_count

    shared = membership_matrix.astype(float) @ membership_matrix.T
    scores = shared / (
        shared.diagonal() + shared.diagonal()[:, None] - shared
    ) - np.eye(item_count)
    top_neighbors = np.argsort(-scores, axis=1, kind="stable")[:, :5]
    assert_same_rows(
        actual,
        [
            (item, int(other), index + 1)
            for (item, index), other in np.ndenumerate(top_neighbors)
        ],
    )
