"""Graph algorithms implemented as iterative joins and aggregations.

Intermediate results are written to the shared checkpoint directory to truncate lineage and tolerate
executor loss. A node's neighbours are never collected into a list or expanded into all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwright.operators.grouping import union_all
from cardwright.operators.joins import lookup
from cardwright.session import get_shuffle_partitions
from cardwright.sources.scratch import ScratchSpace, materialize

# Number of PageRank iterations chained into one Spark plan between checkpoints.
PASSES_PER_PLAN = 5
# A node's edges are sharded once they exceed 1 / SHARDS_PER_TASK of the target edge count per task.
SHARDS_PER_TASK = 8
MIN_EDGES_PER_TASK = 20_000


def build_star_edges(memberships: DataFrame) -> DataFrame:
    """Add ``hub``, the smallest node sharing the link, to each ``(node, link)`` row.

    These edges give the same connectivity as all pairs within each link. Links with a single node are dropped.
    """
    hubs = memberships.groupBy("link").agg(
        F.min("node").alias("hub"), F.max("node").alias("last")
    )
    return lookup(
        memberships, hubs.filter("hub != last").drop("last"), ["link"], "inner"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of undirected ``(a, b)`` edges, returning node, component and size.

    ``component`` is the smallest node in the component. Nodes that only have self-loops are excluded.
    The graph is contracted in pseudo-random order, which shrinks it by a constant factor per iteration regardless
    of topology, so a chain of n nodes takes at most about log n iterations (Bögeholz, Brand and Todor,
    "In-database connected component analysis", 2020).
    """
    with ScratchSpace(edges.sparkSession) as scratch:
        remaining_edges = scratch.keep(edges.toDF("a", "b").filter("a != b"))
        leader_maps = []
        while not leader_maps or remaining_edges.count():
            leader_maps.append(
                scratch.keep(_choose_leaders(remaining_edges, seed=len(leader_maps)))
            )
            remaining_edges = scratch.keep(
                _contract_edges(remaining_edges, leader_maps[-1])
            )

        # Compose the mappings in reverse, from smallest to largest, so the total join cost stays linear.
        roots = leader_maps.pop()
        for leaders in reversed(leader_maps):
            joined = leaders.join(roots.toDF("leader", "root"), "leader", "left")
            roots = joined.select("node", F.coalesce("root", "leader").alias("leader"))
        roots = materialize(roots)
    components = roots.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return lookup(roots, components, ["leader"]).drop("leader")


def compute_hop_distances(sources: DataFrame, memberships: DataFrame) -> DataFrame:
    """Compute the shortest distance from any source to each reachable node, returning node and hops.

    ``memberships`` holds distinct ``(node, link)`` rows, and nodes that share a link are one hop apart. A
    breadth-first search alternates between nodes and links until it finds no new nodes. The graph is checkpointed
    once, and each iteration writes only its frontier: the previous frontier's neighbours minus the last two frontiers.
    """
    with ScratchSpace(sources.sparkSession) as scratch:
        memberships = scratch.keep(memberships.toDF("node", "link"))
        shared_links = memberships.groupBy("link").count().filter("count > 1")
        edges = scratch.keep(lookup(memberships, shared_links, ["link"], "left_semi"))
        frontiers = [scratch.keep(sources.toDF("node").distinct())]
        while not frontiers[-1].isEmpty():
            # Materialized tables have size statistics, so Spark broadcasts a small frontier instead of shuffling edges.
            links = scratch.keep(
                edges.join(frontiers[-1], "node", "left_semi").select("link").distinct()
            )
            neighbours = (
                edges.join(links, "link", "left_semi").select("node").distinct()
            )
            frontiers.append(
                scratch.keep(
                    neighbours.join(union_all(frontiers[-2:]), "node", "left_anti")
                )
            )
        return materialize(
            union_all(
                df.withColumn("hops", F.lit(hops)) for hops, df in enumerate(frontiers)
            )
        )


def bipartite_page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute weighted PageRank for the right-hand nodes of distinct ``(left, right, weight)`` edges.

    Returns node, score and neighbours. Each side's scores depend only on the other side's scores from the
    previous iteration, so each iteration computes only the side needed for the final result. The edges are
    partitioned once per direction and cached; after that only scores are shuffled.
    """
    spark = edges.sparkSession
    with ScratchSpace(spark) as scratch:
        edges = scratch.keep(edges.toDF("left", "right", "weight"))
        edge_count, *node_counts = edges.agg(
            F.count("*"), F.count_distinct("left"), F.count_distinct("right")
        ).first()
        uniform_score = 1 / max(sum(node_counts), 1)
        num_partitions = min(
            get_shuffle_partitions(spark), edge_count // MIN_EDGES_PER_TASK + 2
        )
        num_shards = F.ceil(
            F.col("neighbours") / (edge_count // (num_partitions * SHARDS_PER_TASK) + 1)
        )
        degree_aggs = [
            F.sum("weight").alias("strength"),
            F.count("*").alias("neighbours"),
        ]

        # Indexed by the parity of the remaining iterations, so the last iteration scores the right-hand side.
        directed_edges = [
            edges.toDF("target", "node", "weight"),
            edges.toDF("node", "target", "weight"),
        ]
        sharded_edges = [
            lookup(df, df.groupBy("node").agg(*degree_aggs), ["node"])
            .select(
                *df.columns, F.pmod(F.xxhash64("target"), num_shards).alias("shard")
            )
            .repartition(num_partitions, "node", "shard")
            .persist()
            for df in directed_edges
        ]
        try:
            scores = (
                directed_edges[iterations % 2]
                .groupBy("node")
                .agg(F.lit(uniform_score).alias("score"), *degree_aggs)
            )
            score = (1 - damping) * uniform_score + damping * F.expr(
                "sum(score / strength * weight)"
            )
            for remaining in range(iterations, 0, -1):
                replicated_scores = scores.withColumn(
                    "shard", F.explode(F.sequence(F.lit(0), num_shards - 1))
                )
                replicated_scores = replicated_scores.repartition(
                    num_partitions, "node", "shard"
                ).hint("shuffle_hash")
                contributions = sharded_edges[remaining % 2].join(
                    replicated_scores, ["node", "shard"]
                )
                scores = contributions.groupBy(F.col("target").alias("node")).agg(
                    score.alias("score"), *degree_aggs
                )
                if remaining > 1 and remaining % PASSES_PER_PLAN == 1:
                    scores = scratch.keep(scores)
            return materialize(scores.select("node", "score", "neighbours"))
        finally:
            for cached_df in sharded_edges:
                cached_df.unpersist()


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Assign each node a leader: the node with the smallest hash connected to it within any batch of edges.

    Merging within a batch acts as a partial aggregation. It is never worse than considering only direct
    neighbours, and it eliminates most iterations once the graph is small.
    """

    def find_batch_leaders(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            endpoints = pa.concat_arrays([batch["a"], batch["b"]])
            hashes = np.concatenate([batch["hash_a"], batch["hash_b"]])
            hash_order = np.argsort(hashes)
            nodes = endpoints.take(hash_order).dictionary_encode()
            a, b = np.split(nodes.indices.to_numpy()[np.argsort(hash_order)], 2)
            node_hash = np.empty(len(nodes.dictionary), np.int64)
            node_hash[np.concatenate([a, b])] = hashes

            root = np.arange(len(node_hash))
            while (root[a] != root[b]).any():
                np.minimum.at(
                    root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
                )
                while (root != root[root]).any():
                    root = root[root]
            yield pa.record_batch(
                {
                    "a": nodes.dictionary,
                    "b": nodes.dictionary.take(root),
                    "hash_b": node_hash[root],
                }
            )

    hashed_edges = edges.withColumns(
        {f"hash_{endpoint}": F.xxhash64(F.lit(seed), endpoint) for endpoint in "ab"}
    )
    candidates = hashed_edges.mapInArrow(
        find_batch_leaders, hashed_edges.drop("hash_a").schema
    )
    return candidates.groupBy(F.col("a").alias("node")).agg(
        F.min(F.struct("hash_b", "b"))["b"].alias("leader")
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace each node with its leader and drop the resulting self-loops and duplicate edges."""
    joined = (
        edges.join(leaders.toDF("a", "new_a"), "a")
        .join(leaders.toDF("b", "new_b"), "b")
        .filter("new_a != new_b")
    )
    return joined.select(
        F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b")
    ).distinct()
