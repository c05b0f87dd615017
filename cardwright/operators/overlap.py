"""Exact k-nearest-neighbour search over sets by Jaccard similarity.

Candidate pairs are generated from shared members. That alone would be quadratic in the number of items
containing a hub (a high-degree member found in many of the sets), so hubs are handled separately:

* Each item's hubs are encoded as a bitmask. For two items that share a non-hub member, the
  shared hubs are counted from the masks.
* If two items share only hubs, their similarity is at most the fraction of hubs in either set. An item
  is pruned from further search if its k-th best similarity already exceeds its own bound.
* The remaining items are searched once per distinct mask and size, against the k + 1 smallest items of each
  mask. Masks are compared in memory in tiles, each emitting only the top k + 1 matches per row. In the worst
  case, where all masks differ, these bit operations are still quadratic in the number of items.

Nothing is capped or sampled; the result equals that of a brute-force all-pairs comparison.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from cardwright.operators.joins import lookup
from cardwright.session import get_shuffle_partitions
from cardwright.sources.scratch import materialize

# The number of non-sign bits in a bigint mask. Any further hubs use the tiled self-join, like non-hub members.
MAX_HUBS = 63
HUB_DEGREE = 256
TILE_SIDE = 128
MASK_TILE_SIDE = 1536


def find_top_overlaps(
    memberships: DataFrame, k: int, min_shared: int, hub_degree: int = HUB_DEGREE
) -> DataFrame:
    """Find each item's ``k`` nearest neighbours from distinct ``(item, member)`` rows.

    Returns item, other, rank, shared and overlap (Jaccard similarity). Pairs must share at least ``min_shared``
    members, which must be 1 or more. Ties are broken by ascending ``other``.
    """
    memberships = materialize(memberships.toDF("item", "member"))
    degrees = memberships.groupBy("member").agg(F.count("*").alias("degree"))
    hubs = (
        degrees.filter(F.col("degree") > hub_degree)
        .orderBy(F.desc("degree"), "member")
        .limit(MAX_HUBS)
        .collect()
    )
    hub_bit = F.coalesce(
        *(
            F.when(F.col("member") == hub.member, 1 << bit)
            for bit, hub in enumerate(hubs)
        ),
        F.lit(0),
    )
    memberships = memberships.withColumn("hub_bit", hub_bit.cast("bigint"))
    items = materialize(
        memberships.groupBy("item").agg(
            F.count("*").alias("size"), F.bit_or("hub_bit").alias("mask")
        )
    )

    pairs = _find_non_hub_pairs(
        memberships.filter("hub_bit = 0"), items, degrees, min_shared
    )
    top_k = _closest(pairs, ["item"], k)
    if len(hubs) >= min_shared:
        top_k = materialize(top_k)
        thresholds = top_k.filter(F.col("rank") == k).select("item", "overlap")
        may_improve = F.bit_count("mask") / F.col("size") >= F.coalesce(
            "overlap", F.lit(0)
        )
        query_items = (
            items.join(thresholds, "item", "left").filter(may_improve).drop("overlap")
        )
        pairs = top_k.unionByName(
            _find_top_hub_matches(query_items, items, k, min_shared)
        )
        # Deduplicate pairs found by both searches; the row from the non-hub search has the full shared count.
        top_k = _closest(
            pairs.groupBy("item", "other", "sizes").agg(
                F.max("shared").alias("shared")
            ),
            ["item"],
            k,
        )
    return top_k.select("item", "other", "rank", "shared", "overlap")


def _find_non_hub_pairs(
    non_hub_df: DataFrame, items: DataFrame, degrees: DataFrame, min_shared: int
) -> DataFrame:
    """Return qualifying pairs that share a non-hub member, in both directions. Shared counts include hubs."""
    entries = non_hub_df.join(items.filter(F.col("size") >= min_shared), "item")
    entries = entries.select("member", F.struct("item", "size", "mask").alias("entry"))
    return (
        _generate_tiled_pairs(entries, degrees.filter("degree > 1"))
        .filter("a.item < b.item")
        .groupBy(
            F.col("a.item").alias("a"),
            F.col("b.item").alias("b"),
            (F.col("a.size") + F.col("b.size")).alias("sizes"),
            _count_shared_hubs("a.mask", "b.mask").alias("shared_hubs"),
        )
        .agg((F.count("*") + F.col("shared_hubs")).alias("shared"))
        .filter(F.col("shared") >= min_shared)
        .selectExpr("stack(2, a, b, b, a) AS (item, other)", "sizes", "shared")
    )


def _find_top_hub_matches(
    query_items: DataFrame, items: DataFrame, k: int, min_shared: int
) -> DataFrame:
    """Find each query item's top matches by shared hubs only. Takes ``k + 1`` to allow for a self-match."""
    eligible = F.bit_count("mask") >= min_shared
    query_items = materialize(query_items.filter(eligible))
    queries = materialize(query_items.select("mask", "size").distinct())
    candidates = materialize(
        _top_k_per_group(
            items.filter(eligible), ["mask"], ["size", "item"], k + 1
        ).drop("rank")
    )
    n_rows, n_cols = (df.count() // MASK_TILE_SIDE + 1 for df in (queries, candidates))

    def tile(
        df: DataFrame,
        bucket_col: str,
        n_buckets: int,
        replica_col: str,
        n_replicas: int,
    ) -> GroupedData:
        df = df.withColumn(bucket_col, F.pmod(F.hash(*df.columns), n_buckets))
        df = df.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
        )
        return df.repartition(
            get_shuffle_partitions(df.sparkSession), "row", "column"
        ).groupBy("row", "column")

    def find_tile_matches(left: pa.Table, right: pa.Table) -> pa.Table:
        right = right.sort_by("item")
        shared = np.bitwise_count(
            left["mask"].to_numpy()[:, None] & right["mask"].to_numpy()
        )
        sizes = left["size"].to_numpy()[:, None] + right["size"].to_numpy()
        scores = np.where(shared >= min_shared, shared / (sizes - shared), 0)
        top_indices = np.argsort(-scores, axis=1, kind="stable")[:, : k + 1]
        row, rank = np.nonzero(np.take_along_axis(scores, top_indices, axis=1))
        pair = row, top_indices[row, rank]
        matches = {
            "other": right["item"].take(pair[1]),
            "sizes": sizes[pair],
            "shared": shared[pair].astype(np.int64),
        }
        return pa.table(
            {"mask": left["mask"].take(row), "size": left["size"].take(row), **matches}
        )

    schema = f"mask long, size long, other {dict(items.dtypes)['item']}, sizes long, shared long"
    tiles = tile(queries, "row", n_rows, "column", n_cols).cogroup(
        tile(candidates, "column", n_cols, "row", n_rows)
    )
    top_matches = _closest(
        tiles.applyInArrow(find_tile_matches, schema), ["mask", "size"], k + 1
    )
    return (
        lookup(query_items, top_matches, ["mask", "size"], "inner")
        .filter("item != other")
        .drop("mask", "size")
    )


def _closest(pairs: DataFrame, group: Sequence[str], k: int) -> DataFrame:
    scored_df = pairs.withColumn(
        "overlap", F.col("shared") / (F.col("sizes") - F.col("shared"))
    )
    return _top_k_per_group(scored_df, group, [F.desc("overlap"), "other"], k)


def _generate_tiled_pairs(entries: DataFrame, degrees: DataFrame) -> DataFrame:
    """Self-join entries on member into pairs ``a`` and ``b``, using tiles of bounded size spread over all tasks."""
    buckets = (
        lookup(entries, degrees, ["member"], "inner")
        .withColumn("strips", F.ceil(F.col("degree") / TILE_SIDE))
        .groupBy(
            "member",
            "strips",
            F.pmod(F.xxhash64("entry"), F.col("strips")).alias("strip"),
        )
        .agg(F.collect_list("entry").alias("entries"))
        .select(
            "member",
            "strip",
            F.explode(F.sequence(F.lit(0), F.col("strips") - 1)).alias("facing"),
            "entries",
        )
    )
    # Tiles are small until exploded; an explicit partition count stops AQE from coalescing them into a few tasks.
    tile_keys = ["member", "row", "column"]
    n_partitions = get_shuffle_partitions(entries.sparkSession)
    left = buckets.toDF("member", "row", "column", "a").repartition(
        n_partitions, *tile_keys
    )
    right = buckets.toDF("member", "column", "row", "b").repartition(
        n_partitions, *tile_keys
    )
    return (
        left.join(right, tile_keys)
        .select(F.explode("a").alias("a"), "b")
        .select("a", F.explode("b").alias("b"))
    )


def _count_shared_hubs(mask: str, other_mask: str) -> Column:
    return F.bit_count(F.col(mask).bitwiseAND(F.col(other_mask))).cast("bigint")


def _top_k_per_group(
    df: DataFrame, group: Sequence[str], order_by: Sequence[str | Column], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group with their rank. Spark also applies the limit before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(*group).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)
