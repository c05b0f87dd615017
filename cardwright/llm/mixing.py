"""Mix sources to target weights by upsampling and downsampling their documents.

Each source gets a target word count and a sampling rate, which is its target divided by its size. A document is
emitted floor(rate) times, plus once more with probability equal to the rate's fractional part. Planning shuffles
only per-source aggregates, so it tolerates arbitrarily skewed source sizes.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwright.llm.corpus import WORD_PATTERN, document_key, text_or_empty
from cardwright.operators.ordering import number_rows
from cardwright.sources.scratch import ScratchSpace, materialize

RANDOM_BITS = 53


@dataclass(frozen=True)
class MixConfig:
    """Source weights and sampling settings for a data mix.

    ``weights`` is either a mapping from source to weight (unlisted sources get 0) or a sequence cycled over the
    sources in code-point order, nulls last. ``budget`` times the total word count is allocated by weight. Each
    target is capped at ``max_rate`` times its source's size; the excess is redistributed to the others by weight.

    Extra copies are sampled with ``draws`` candidate seeds, starting at ``seed``, and each source uses the seed
    that gets it closest to its target. This matters for sources with few documents.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_rate: float = 4.0
    seed: int = 0
    draws: int = 32


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Emit each row, with all its columns, the number of times computed by :func:`count_copies`."""
    return (
        count_copies(docs, config)
        .select("row", F.explode(F.array_repeat(F.lit(0), "copies")))
        .select("row.*")
    )


def count_copies(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each input row as a ``row`` struct, with its size in words, source_size, source target and copies.

    Null is treated as a separate source. A null or empty text has size 0 and is sampled like any other, unless
    its entire source has no words and therefore gets no copies. Sampling depends only on the seed, the nullable
    id and the text, so reruns and duplicate rows get the same result. Empty input yields an empty result.
    """
    size = (
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long").alias("size")
    )
    sampling_columns = [
        F.struct("source").alias("origin"),
        size,
        F.xxhash64(document_key()).alias("lot"),
    ]
    with ScratchSpace(docs.sparkSession) as scratch:
        doc_sizes = scratch.keep(docs.select(*sampling_columns))
        sources = doc_sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
        targets = _allocate_targets(
            scratch.keep(_assign_source_weights(sources, config.weights)), config
        )
        sampling_plan = materialize(
            _choose_seeds(doc_sizes.join(targets, "origin"), config)
        )
    return (
        docs.select(F.struct("*").alias("row"), *sampling_columns)
        .join(sampling_plan, "origin")
        .select(
            "row",
            "size",
            "source_size",
            "target",
            _sample_copy_count(F.col("seed")).alias("copies"),
        )
    )


def _assign_source_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    source = F.col("origin.source")
    if isinstance(weights, Mapping):
        weight_cases = (
            F.when(source.eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn("weight", F.coalesce(*weight_cases, F.lit(0.0)))
    ranked = number_rows(
        sources.withColumn("is_null", source.isNull()), ["is_null", "origin"], "rank"
    )
    weight = F.get(
        F.lit([float(weight) for weight in weights]),
        ((F.col("rank") - 1) % len(weights)).cast("int"),
    )
    return ranked.select(*sources.columns, weight.alias("weight"))


def _allocate_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add ``target`` by water-filling: raise the words per unit of weight until no more sources reach their cap."""
    weight = F.col("weight")
    cap = F.when(weight > 0, F.col("source_size") * float(config.max_rate)).otherwise(
        0.0
    )
    words_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = cap <= words_per_weight * weight
        n_capped, remaining_words, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            config.budget * F.sum("source_size")
            - F.sum(F.when(is_capped, cap).otherwise(0.0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if n_capped == prev_n_capped or uncapped_weight is None:
            return sources.withColumn("target", F.least(cap, words_per_weight * weight))
        words_per_weight = max(words_per_weight, remaining_words / uncapped_weight)
        prev_n_capped = n_capped


def _choose_seeds(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Select the seed whose sampled word count is closest to each source's target, breaking ties by lowest seed."""
    seeds = F.lit(list(range(config.seed, config.seed + config.draws)))
    group_keys = ["origin", "source_size", "target"]
    sampled_sizes = (
        doc_sizes.withColumn("seed", F.explode(seeds))
        .groupBy(*group_keys, "seed")
        .agg(F.sum(F.col("size") * _sample_copy_count(F.col("seed"))).alias("taken"))
    )
    abs_error = F.abs(F.col("taken") - F.col("target"))
    return sampled_sizes.groupBy(*group_keys).agg(
        F.min_by("seed", F.struct(abs_error, "seed")).alias("seed")
    )


def _sample_copy_count(seed: Column) -> Column:
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    uniform = F.shiftrightunsigned(F.xxhash64(seed, "lot"), 64 - RANDOM_BITS) / float(
        2**RANDOM_BITS
    )
    return (F.floor(rate) + (uniform < rate - F.floor(rate)).cast("int")).cast("int")
