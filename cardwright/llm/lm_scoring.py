"""Score texts with a log-bilinear neural language model trained on the corpus.

A text is tokenized into ASCII-lowercased words followed by one end token. The model is class-based and predicts
units: each of the most frequent words has its own unit, and all other words are hashed into classes by suffix.
Within a class, a word's probability is proportional to its smoothed count, with mass reserved for an unseen word.
This keeps the network small while the model remains normalised over an arbitrarily large vocabulary.

The vocabulary remains a distributed table. Only its most frequent words are broadcast, which also removes all hot
keys from the join used to look up the remaining words.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwright.llm.batches import split_batches_by_size, split_words
from cardwright.llm.corpus import KEY_FIELD, document_key, text_or_empty
from cardwright.llm.log_bilinear import LogBilinear, ModelShape, initialize_weights
from cardwright.operators.joins import lookup
from cardwright.sources.scratch import materialize

# Words are never empty, so the end token cannot collide with one. It also pads the context at the start of a text.
END_TOKEN = b""
SMOOTHING = 0.1
SUFFIX_BYTES = 2
COUNT_BANDS_PER_OCTAVE = 8
COUNTING_BATCH_BYTES = 8 << 20


@dataclass(frozen=True)
class LanguageModelSettings:
    """Model and training hyperparameters.

    Training runs for one epoch, divided into ``rounds`` equal splits. In each round, every task trains a replica
    of the network on its partition, and the replica weights are averaged (McDonald, Hall and Mann, 2010).
    """

    frequent_words: int = 768
    ending_classes: int = 256
    dimensions: int = 16
    context: int = 2
    rounds: int = 3
    max_broadcast_words: int = 300_000


@dataclass(frozen=True)
class UnitVocabulary:
    """Maps words to unit ids: the ``frequent`` words (end token first), followed by the suffix classes."""

    frequent: list[bytes]
    classes: int

    def __len__(self) -> int:
        return len(self.frequent) + self.classes

    def of(self, words: pa.Array) -> np.ndarray:
        suffixes = pc.binary_reverse(
            pc.binary_slice(pc.binary_reverse(words), 0, SUFFIX_BYTES)
        ).dictionary_encode()
        class_ids = np.array(
            [
                zlib.crc32(suffix) % self.classes
                for suffix in suffixes.dictionary.to_pylist()
            ],
            np.int64,
        )
        frequent_ids = (
            pc.index_in(words, pa.array(self.frequent, pa.binary()))
            .fill_null(-1)
            .to_numpy()
        )
        return np.where(
            frequent_ids >= 0,
            frequent_ids,
            len(self.frequent) + class_ids[suffixes.indices.to_numpy()],
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``counts`` holds the training word counts, and ``mass`` the total smoothed count per unit."""

    settings: LanguageModelSettings
    counts: DataFrame
    tokens: int
    distinct_tokens: int
    units: UnitVocabulary
    mass: np.ndarray
    weights: np.ndarray

    @property
    def shape(self) -> ModelShape:
        return ModelShape(
            len(self.units), self.settings.dimensions, self.settings.context
        )


def train_language_model(
    docs: DataFrame, settings: LanguageModelSettings = LanguageModelSettings()
) -> LanguageModel:
    """Count words and train on every token of every row. Empty input yields a uniform distribution over units."""
    texts = docs.select(
        text_or_empty(), F.pmod(F.xxhash64("doc_id"), settings.rounds).alias("part")
    )
    partial_counts = texts.mapInArrow(_count_words, "word binary, count long")
    counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )

    top_words = (
        counts.filter(F.col("word") != END_TOKEN)
        .orderBy(F.desc("count"), "word")
        .limit(settings.frequent_words - 1)
    )
    units = UnitVocabulary(
        [END_TOKEN, *(bytes(row.word) for row in top_words.collect())],
        settings.ending_classes,
    )
    per_unit = counts.mapInArrow(
        partial(_map_counts_to_units, units), "unit long, count long"
    ).groupBy("unit")
    token_counts, distinct_counts = np.zeros((2, len(units)), np.int64)
    for unit, *totals in per_unit.agg(F.sum("count"), F.count("*")).collect():
        token_counts[unit], distinct_counts[unit] = totals
    is_class = np.arange(len(units)) >= len(units.frequent)
    mass = token_counts + SMOOTHING * np.where(is_class, distinct_counts + 1, 1)

    shape = ModelShape(len(units), settings.dimensions, settings.context)
    unigram = mass / mass.sum()
    weights = initialize_weights(shape, unigram)
    for part in range(settings.rounds):
        replica_weights = texts.filter(F.col("part") == part).mapInArrow(
            partial(_train_replica, units, shape, weights, unigram, part),
            "place long, weight double, tokens long",
        )
        weighted_mean = F.sum(F.col("weight") * F.col("tokens")) / F.sum("tokens")
        averaged = (
            replica_weights.groupBy("place")
            .agg(weighted_mean.alias("weight"))
            .toArrow()
        )
        weights = weights.copy()
        weights[averaged["place"].to_numpy()] = averaged["weight"].to_numpy()
    return LanguageModel(
        settings,
        counts,
        int(token_counts.sum()),
        int(distinct_counts.sum()),
        units,
        mass,
        weights,
    )


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return doc_id, n_tokens, n_known, base_score, score and perplexity for each input row.

    ``score`` is the model's log10 probability of the whole text including its end token; ``base_score`` is the
    smoothed unigram baseline. ``n_known`` counts the tokens seen in training. A null or empty text consists of
    just the end token. Null ids, duplicate rows and extra columns do not affect a row's result.
    """
    texts = docs.select(document_key(), text_or_empty())
    common = docs.sparkSession.sparkContext.broadcast(_select_common_words(model))
    scored = texts.mapInArrow(
        partial(
            _score_units, model.units, model.shape, model.weights, model.mass, common
        ),
        f"{KEY_FIELD}, n_tokens long, unit_score double, common_known long, common_score double",
    )

    rare = texts.mapInArrow(
        partial(_extract_rare_words, common),
        "doc_id long, version int, word binary, is_first boolean",
    )
    log_count = F.log10(F.coalesce("count", F.lit(0)) + SMOOTHING)
    # Duplicate rows share a key. Each flags exactly one first rare word, so the flags count the copies.
    n_copies = F.count_if("is_first")
    rare = (
        rare.join(model.counts, "word", "left")
        .groupBy("doc_id", "version")
        .agg(
            (F.count("count") / n_copies).alias("rare_known"),
            (F.sum(log_count) / n_copies).alias("rare_score"),
        )
        .select(
            F.struct("doc_id", "version").alias("key"),
            F.col("rare_known").cast("long"),
            "rare_score",
        )
    )

    log_count_sum = F.col("common_score") + F.coalesce("rare_score", F.lit(0.0))
    total_mass = model.tokens + SMOOTHING * (model.distinct_tokens + 1)
    score = F.col("unit_score") + log_count_sum
    return lookup(scored, rare, ["key"]).select(
        "key.doc_id",
        "n_tokens",
        (F.col("common_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        (log_count_sum - F.col("n_tokens") * F.log10(F.lit(total_mass))).alias(
            "base_score"
        ),
        score.alias("score"),
        F.pow(10.0, -score / F.col("n_tokens")).alias("perplexity"),
    )


def _select_common_words(model: LanguageModel) -> pa.Table:
    """Return the words and counts of the highest frequency bands that fit within ``max_broadcast_words``."""
    band = F.floor(F.log2("count") * COUNT_BANDS_PER_OCTAVE)
    band_sizes = sorted(
        model.counts.groupBy(band).agg(F.count("*")).collect(), reverse=True
    )
    totals = accumulate(n_words for _, n_words in band_sizes)
    top_bands = [
        band_id
        for (band_id, _), total in zip(band_sizes, totals)
        if total <= model.settings.max_broadcast_words
    ]
    return model.counts.filter(band.isin(top_bands)).toArrow().combine_chunks()


class _TokenizedBatch:
    """A batch's tokens, dictionary-encoded as indices into ``words``, with the source row index of each token."""

    def __init__(self, batch: pa.RecordBatch):
        split = split_words(pc.ascii_lower(batch["text"]))
        self.words = pa.concat_arrays(
            [split.distinct, pa.array([END_TOKEN], pa.binary())]
        )
        self.codes = np.insert(
            split.codes.astype(np.int64), split.offsets[1:], len(split.distinct)
        )
        self.counts = split.counts + 1
        self.owners = np.repeat(np.arange(len(batch)), self.counts)

    def examples(
        self, units: UnitVocabulary, context_size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's context (the preceding units in its text, nearest first) and target unit."""
        targets = units.of(self.words)[self.codes]
        contexts = np.zeros((len(targets), context_size), np.int64)
        for lag in range(1, context_size + 1):
            contexts[lag:, lag - 1] = targets[:-lag] * (
                self.owners[lag:] == self.owners[:-lag]
            )
        return contexts, targets

    def common_counts(self, common: pa.Table) -> np.ndarray:
        """Return the training count of each entry in ``words``, or 0 if it is not in ``common``."""
        indices = pc.index_in(common["word"], self.words).fill_null(-1).to_numpy()
        counts = np.zeros(len(self.words), np.int64)
        counts[indices[indices >= 0]] = common["count"].to_numpy()[indices >= 0]
        return counts

    def per_text(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.owners, values)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for tokens in map(
        _TokenizedBatch, split_batches_by_size(batches, COUNTING_BATCH_BYTES)
    ):
        yield pa.record_batch(
            {"word": tokens.words, "count": np.bincount(tokens.codes)}
        )


def _map_counts_to_units(
    units: UnitVocabulary, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch(
            {"unit": units.of(batch["word"]), "count": batch["count"]}
        )


def _train_replica(
    units: UnitVocabulary,
    shape: ModelShape,
    weights: np.ndarray,
    unigram: np.ndarray,
    part: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    network, n_tokens = LogBilinear(shape, weights), 0
    rng = np.random.default_rng([part, TaskContext.get().partitionId()])
    for tokens in map(_TokenizedBatch, split_batches_by_size(batches)):
        network.train(*tokens.examples(units, shape.context), unigram, rng)
        n_tokens += len(tokens.codes)
    if n_tokens:
        indices = np.arange(len(weights))
        trained_weights = network.weights.astype(float)
        yield pa.record_batch(
            {
                "place": indices,
                "weight": trained_weights,
                "tokens": np.full_like(indices, n_tokens),
            }
        )


def _score_units(
    units: UnitVocabulary,
    shape: ModelShape,
    weights: np.ndarray,
    mass: np.ndarray,
    common: Broadcast[pa.Table],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield unit and common-word scores per text, where P(token) = P(unit) / unit mass * smoothed token count."""
    network = LogBilinear(shape, weights)
    for batch in split_batches_by_size(batches):
        tokens = _TokenizedBatch(batch)
        contexts, targets = tokens.examples(units, shape.context)
        unit_scores = (
            network.log_probabilities(contexts, targets) - np.log(mass)[targets]
        ) / np.log(10)
        counts = tokens.common_counts(common.value)
        yield pa.record_batch(
            {
                "key": batch["key"],
                "n_tokens": tokens.counts,
                "unit_score": tokens.per_text(unit_scores),
                "common_known": tokens.per_text((counts > 0)[tokens.codes]).astype(
                    np.int64
                ),
                "common_score": tokens.per_text(
                    (np.log10(counts + SMOOTHING) * (counts > 0))[tokens.codes]
                ),
            }
        )


def _extract_rare_words(
    common: Broadcast[pa.Table], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, COUNTING_BATCH_BYTES):
        tokens = _TokenizedBatch(batch)
        is_rare = (tokens.common_counts(common.value) == 0)[tokens.codes]
        row_indices = tokens.owners[is_rare]
        doc_ids, versions = batch["key"].take(row_indices).flatten()
        words = tokens.words.take(tokens.codes[is_rare])
        is_first = np.diff(row_indices, prepend=-1) > 0
        yield pa.record_batch(
            {
                "doc_id": doc_ids,
                "version": versions,
                "word": words,
                "is_first": is_first,
            }
        )
