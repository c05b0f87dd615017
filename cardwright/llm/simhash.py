"""Near-duplicate detection with 64-bit SimHash fingerprints and deletion-variant signatures.

Two fingerprints within Hamming distance 3 differ by at most one bit in one of their halves. Each half is
therefore indexed once per bit, with that bit as a wildcard, so such pairs always share a signature.
The self-join on signatures is implemented as a group-by: each bucket is verified as a whole and emits a
spanning forest rather than every matching pair.

Oversized buckets are split by applying the same scheme to the other half, using 16-bit and then 8-bit
segments. That leaves only 11 unconstrained bits, so no bucket can exceed 2,048 distinct fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwright.llm.batches import split_batches_by_size
from cardwright.llm.corpus import KEY_FIELD, document_key, text_or_empty
from cardwright.operators.graph import connected_components
from cardwright.operators.grouping import union_all
from cardwright.operators.joins import lookup
from cardwright.sources.scratch import ScratchSpace, materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
SEGMENT_BITS = (32, 16, 8)
BUCKET_SIZE = 2048
SHINGLES_PER_TALLY = 65_535
ROWS_PER_COMPARISON = 256


def remove_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each cluster from :func:`cluster_near_duplicates`, with all its columns.

    A null id is kept only if its cluster has no non-null id. Ties between rows with the same id are broken by content hash.
    """
    canonical_keys = (
        cluster_near_duplicates(docs, shingle_words, max_distance)
        .filter("is_keeper")
        .select("key")
    )
    keyed_docs = docs.select(document_key(), F.struct("*").alias("row"))
    row_number = F.row_number().over(
        Window.partitionBy("key").orderBy(F.xxhash64(F.col("row").cast("string")))
    )
    return (
        keyed_docs.withColumn("copy", row_number)
        .filter("copy = 1")
        .join(canonical_keys, "key", "left_semi")
        .select("row.*")
    )


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Cluster near-duplicates, returning key, doc_id, fingerprint, component_id and is_keeper for each input row.

    Documents share an edge if their :func:`fingerprint` values differ in at most ``max_distance`` bits.
    ``component_id`` is the smallest id in the document's connected component, and is null only if all ids in the
    component are null. Null and empty texts have fingerprint 0 and are clustered normally, as are
    duplicate rows. Other columns are ignored. Empty input returns an empty result.
    """
    texts = docs.select(document_key(), text_or_empty())
    fingerprints = materialize(
        texts.mapInArrow(
            partial(_compute_fingerprints, shingle_words),
            f"{KEY_FIELD}, fingerprint long",
        )
    )
    # Deduplicate fingerprints before indexing, so any number of exact duplicates becomes a single graph node.
    sort_key = F.struct(F.col("key.doc_id").isNull().alias("is_null"), "key")
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("senior"))
    )
    components = connected_components(
        link_fingerprints(nodes.select("fingerprint"), max_distance)
    )
    linked_nodes = components.select(
        F.col("node").alias("fingerprint"), "component"
    ).join(nodes, "fingerprint")
    component_min_keys = linked_nodes.groupBy("component").agg(
        F.min("senior").alias("eldest")
    )
    canonical_keys = nodes.join(
        lookup(linked_nodes.drop("senior"), component_min_keys, ["component"]),
        "fingerprint",
        "left",
    ).select("fingerprint", F.coalesce("eldest", "senior")["key"].alias("keeper"))
    return lookup(fingerprints, canonical_keys, ["fingerprint"]).select(
        "key",
        "key.doc_id",
        "fingerprint",
        F.col("keeper.doc_id").alias("component_id"),
        (F.col("key") == F.col("keeper")).alias("is_keeper"),
    )


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return edges ``(a, b)`` over distinct fingerprints, giving the same components as all pairs within ``max_distance``."""
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"two segments with one wildcard find distances of 0 to {MAX_DISTANCE} bits"
        )
    signature_cols = ["mask", "bits"]
    pending = fingerprints.select(
        "fingerprint", F.lit(0).cast("long").alias("mask"), F.lit(0).alias("free_from")
    )
    edges = []
    with ScratchSpace(fingerprints.sparkSession) as scratch:
        for width in SEGMENT_BITS:
            segments = _expand_segments(pending, width)
            members = scratch.keep(
                _get_variant_members(
                    segments, scratch.keep(_find_shared_variants(segments, width))
                )
            )
            is_oversized = (F.col("count") > bucket_size) & F.lit(
                width != SEGMENT_BITS[-1]
            )
            buckets = (
                members.filter(~is_oversized)
                .groupBy(*signature_cols)
                .agg(F.collect_list("fingerprint").alias("members"))
            )
            distinct_buckets = buckets.select(
                F.sort_array("members").alias("members")
            ).distinct()
            edges.append(
                distinct_buckets.mapInArrow(
                    partial(_verify_buckets, max_distance), "a long, b long"
                )
            )
            pending = members.filter(is_oversized)
            if pending.isEmpty():
                break
        return materialize(union_all(edges).distinct())


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return a text's SimHash as a signed integer. A bit is set if it is set in over half of the shingles' XXH64 hashes.

    Shingles are word n-grams, ASCII-lowercased and joined by spaces. A text with fewer words is a single shingle.
    """
    words = text.encode().lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while digests := b"".join(islice(hashes, SHINGLES_PER_TALLY)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles), "big", signed=True
    )


def _compute_fingerprints(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches):
        fingerprints = [
            fingerprint(text, shingle_words) for text in batch["text"].to_pylist()
        ]
        yield pa.record_batch(
            {"key": batch["key"], "fingerprint": pa.array(fingerprints, pa.int64())}
        )


def _expand_segments(df: DataFrame, width: int) -> DataFrame:
    """Emit a row for each of the two segments from bit ``free_from``, with the extended ``mask`` and masked ``value``."""
    return (
        df.select(
            "fingerprint",
            "mask",
            "free_from",
            F.explode(F.lit([0, width])).alias("offset"),
        )
        .selectExpr(
            "fingerprint",
            f"mask | shiftleft({2**width - 1}L, free_from + offset) AS mask",
            "free_from + offset AS segment_from",
            f"free_from + {width} - offset AS free_from",
        )
        .withColumn("value", F.expr("fingerprint & mask"))
    )


def _find_shared_variants(segments: DataFrame, width: int) -> DataFrame:
    """Return the single-wildcard variants shared by multiple fingerprints: mask, wildcard, remaining bits and count."""
    variants = segments.withColumn("place", F.explode(F.lit(list(range(width)))))
    variants = variants.withColumn(
        "wildcard", F.expr("shiftleft(1L, segment_from + place)")
    )
    return (
        variants.groupBy("mask", "wildcard", F.expr("value & ~wildcard").alias("bits"))
        .count()
        .filter("count > 1")
    )


def _get_variant_members(segments: DataFrame, shared: DataFrame) -> DataFrame:
    """Return each shared variant's fingerprints. Joining on its two possible values avoids reshuffling all variants."""
    variant_values = shared.withColumn(
        "value", F.expr("explode(array(bits, bits | wildcard))")
    )
    members = segments.join(variant_values, ["mask", "value"])
    return members.selectExpr(
        "fingerprint", "mask ^ wildcard AS mask", "bits", "free_from", "count"
    )


def _verify_buckets(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        edges = [np.empty((2, 0), np.int64)]
        for bucket in batch["members"]:
            members = bucket.values.to_numpy()
            roots = _find_component_roots(members.view(np.uint64), max_distance).view(
                np.int64
            )
            edges.append(np.array([roots, members])[:, roots != members])
        yield pa.record_batch(dict(zip("ab", np.hstack(edges))))


def _find_component_roots(fingerprints: np.ndarray, max_distance: int) -> np.ndarray:
    """Map each fingerprint to the first one in its connected component, using breadth-first search."""
    roots = fingerprints.copy()
    unvisited = np.arange(len(fingerprints))
    while len(unvisited) > 1:
        root = fingerprints[unvisited[0]]
        frontier = unvisited[:1]
        unvisited = unvisited[1:]
        while len(frontier) and len(unvisited):
            distances = np.bitwise_count(
                fingerprints[frontier[:ROWS_PER_COMPARISON], None]
                ^ fingerprints[unvisited]
            )
            is_neighbor = (distances <= max_distance).any(axis=0)
            roots[unvisited[is_neighbor]] = root
            frontier = np.concatenate(
                [frontier[ROWS_PER_COMPARISON:], unvisited[is_neighbor]]
            )
            unvisited = unvisited[~is_neighbor]
    return roots
