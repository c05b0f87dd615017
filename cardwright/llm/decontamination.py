"""Detect benchmark contamination in training documents with spaced seeds, using only Spark built-in functions.

A spaced seed hashes the tokens at a mask's 1 positions and ignores those at its 0 positions, so unlike a plain
n-gram it tolerates word substitutions (Ma, Tromp and Li, "PatternHunter", 2002). Matching seeds align a document
with a benchmark item, and each hit is then verified by comparing the surrounding tokens.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwright.llm.corpus import document_key, text_or_empty
from cardwright.operators.grouping import union_all
from cardwright.sources.scratch import ScratchSpace, materialize

TOKEN_SEPARATOR_PATTERN = r"[^\p{L}\p{M}\p{N}]+"
MAX_BROADCAST_SEEDS = 8_000_000


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as at least ``min_matches`` matching tokens within ``window`` aligned positions.

    Items shorter than ``min_matches`` must match in full. Items shorter than ``min_item_tokens`` are ignored as
    indistinguishable from ordinary language. The default masks are lossless: for any 4 substitutions in 16
    tokens, at least one mask still matches. Other thresholds require their own masks.
    """

    window: int = 16
    min_matches: int = 12
    min_item_tokens: int = 8
    masks: tuple[str, ...] = (
        "111111",
        "11101011",
        "11001000111",
        "11010011001",
        "1000001011011",
        "1100001000111",
    )

    @property
    def around_hit(self) -> range:
        """The token offsets, relative to the seed start, covered by all windows that contain the seed."""
        return range(min(map(len, self.masks)) - self.window, self.window)


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop the documents flagged by :func:`find_overlaps`, preserving all columns."""
    contaminated_keys = materialize(
        find_overlaps(docs, benchmark, rule).select("key").distinct()
    )
    return (
        docs.select(document_key(), F.struct("*").alias("row"))
        .join(contaminated_keys, "key", "left_anti")
        .select("row.*")
    )


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    max_broadcast_seeds: int = MAX_BROADCAST_SEEDS,
) -> DataFrame:
    """Return one row per alignment of a document and a benchmark item (item_id, text) that contains an overlap.

    The columns are key, doc_id, item_id, doc_start, item_start and length, the last three in tokens. Tokens are
    lowercased alphanumeric sequences, so case, punctuation and whitespace are ignored. Null and empty texts never
    match, duplicate rows in either table are reported once, and empty input produces an empty result.

    The corpus is filtered by a broadcast semi-join on seeds, so only hits are shuffled. If the benchmark has more
    than ``max_broadcast_seeds`` distinct seeds, they are split into hash buckets with one corpus scan each.
    """
    item_seeds = _generate_seeds(benchmark.select("item_id", _tokens()), rule).filter(
        F.size("tokens") >= rule.min_item_tokens
    )
    required_matches = F.least(F.size("tokens"), F.lit(rule.min_matches)).alias(
        "needed"
    )
    doc_seeds = _generate_seeds(docs.select(document_key(), _tokens()), rule)

    with ScratchSpace(docs.sparkSession) as scratch:
        item_seeds = scratch.keep(
            item_seeds.dropna(subset="seed").select(
                "seed", "item_id", required_matches, *_hit_context_columns("item", rule)
            )
        )
        distinct_seeds = scratch.keep(item_seeds.select("seed").distinct())
        num_buckets = distinct_seeds.count() // max_broadcast_seeds + 1
        hits = union_all(
            scratch.keep(
                doc_seeds.join(
                    F.broadcast(
                        distinct_seeds.filter(F.pmod("seed", num_buckets) == bucket)
                    ),
                    "seed",
                    "left_semi",
                ).select("seed", "key", *_hit_context_columns("doc", rule))
            )
            for bucket in range(num_buckets)
        ).withColumn("passage", F.xxhash64(F.col("doc_tokens").cast("string")))
        verified_hits = scratch.keep(_verify_hits(hits, item_seeds, rule))
        return materialize(
            _merge_alignments(
                hits.select("key", "doc_from", "passage")
                .distinct()
                .join(verified_hits, "passage")
            )
        )


def _tokens() -> Column:
    return F.array_remove(
        F.split(F.lower(text_or_empty()), TOKEN_SEPARATOR_PATTERN), ""
    ).alias("tokens")


def _generate_seeds(df: DataFrame, rule: OverlapRule) -> DataFrame:
    """Return one row per token position and mask. The seed is null if the mask extends past the end of the text."""
    position = F.col("position")
    hashes = F.col("hashes")

    def build_seed(mask: str) -> Column:
        selected_hashes = (
            F.get(hashes, position + offset)
            for offset, bit in enumerate(mask)
            if bit == "1"
        )
        return F.when(
            position + len(mask) <= F.size(hashes),
            F.xxhash64(F.lit(int(mask, 2)), *selected_hashes),
        )

    return (
        df.withColumn("hashes", F.transform("tokens", lambda token: F.xxhash64(token)))
        .select("*", F.posexplode_outer(hashes).alias("position", "hash"))
        .select(
            *df.columns,
            position,
            F.explode_outer(F.array(*map(build_seed, rule.masks))).alias("seed"),
        )
    )


def _hit_context_columns(prefix: str, rule: OverlapRule) -> list[Column]:
    """Return the start position and tokens of a seed's context window. Out-of-bounds tokens are null."""
    context = F.array(
        *(F.get("tokens", F.col("position") + offset) for offset in rule.around_hit)
    )
    return [
        (F.col("position") + rule.around_hit.start).alias(f"{prefix}_from"),
        context.alias(f"{prefix}_tokens"),
    ]


def _verify_hits(
    hits: DataFrame, item_seeds: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Return the first and last matching token offsets for each passage and item position that overlap.

    Passages are deduplicated, so each is compared once no matter how many documents contain it.
    """
    positions = F.lit(list(range(len(rule.around_hit))))
    matching_positions = F.filter(
        positions, lambda i: F.get("doc_tokens", i) == F.get("item_tokens", i)
    )
    spans = F.arrays_zip(
        F.col("equal").alias("first"),
        F.slice("equal", F.col("needed"), len(rule.around_hit)).alias("last"),
    )
    overlap_spans = F.filter(
        spans, lambda span: span["last"] - span["first"] < rule.window
    )
    # A passage has at most one seed per mask.
    passages = hits.groupBy("passage", "doc_tokens").agg(
        F.explode(F.collect_set("seed")).alias("seed")
    )
    return (
        passages.join(item_seeds, "seed")
        .withColumn("equal", matching_positions)
        .select("passage", "item_id", "item_from", F.inline(overlap_spans))
        .groupBy("passage", "item_id", "item_from")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
    )


def _merge_alignments(verified_hits: DataFrame) -> DataFrame:
    """Merge verified hits that share the same document, item and alignment offset."""
    start = F.min(F.col("doc_from") + F.col("first"))
    end = F.max(F.col("doc_from") + F.col("last"))
    return (
        verified_hits.withColumn("shift", F.col("item_from") - F.col("doc_from"))
        .groupBy("key", "item_id", "shift")
        .agg(
            start.alias("doc_start"),
            (start + F.col("shift")).alias("item_start"),
            (end - start + 1).alias("length"),
        )
        .select("key", "key.doc_id", "item_id", "doc_start", "item_start", "length")
    )
