"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter is assigned a random vector of +1 and -1. Three consecutive letters are bound into a trigram vector by
rotating each by its position and multiplying element-wise. A text's profile is the sum of its trigram vectors,
and a language's prototype is the sum of its texts' profiles. Prediction picks the highest cosine similarity.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwright.errors import CardwrightError
from cardwright.llm.batches import split_batches_by_size, factorize
from cardwright.llm.corpus import KEY_FIELD, document_key, text_or_empty
from cardwright.sources.scratch import materialize

UNDETERMINED = "und"
DIMENSIONS = 2048
MAX_LANGUAGES = 2048
# Unrelated profiles have a cosine similarity of about 1 / sqrt(DIMENSIONS); this is over three times that.
MIN_SCORE = 0.075
GRAM_LETTERS = 3
CODE_POINT_BITS = 21
# Text is read in chunks and aggregated in text-by-trigram tiles to bound task memory.
SLAB_CHARACTERS = 1 << 20
TEXTS_PER_TILE = 128
GRAMS_PER_TILE = 1024


@dataclass(frozen=True)
class LanguageProfiles:
    """Language labels in code-point order, with one row of ``prototypes`` per language."""

    languages: tuple[str, ...]
    prototypes: np.ndarray


def fit_language_profiles(
    labelled_docs: DataFrame, dimensions: int = DIMENSIONS
) -> LanguageProfiles:
    """Aggregate texts with a non-null ``lang`` into one exact integer prototype per language.

    Each task pre-aggregates its own texts, so a dominant language does not cause skew. Raises
    ``CardwrightError`` if there are more than ``MAX_LANGUAGES`` distinct labels.
    """
    texts_df = labelled_docs.filter(F.col("lang").isNotNull()).select(
        "lang", text_or_empty()
    )
    languages = sorted(
        row.lang
        for row in texts_df.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(languages) > MAX_LANGUAGES:
        raise CardwrightError(f"lang has more than {MAX_LANGUAGES} distinct values")
    partial_sums = texts_df.mapInArrow(
        partial(_compute_partial_prototypes, languages, dimensions),
        "cell long, value long",
    )
    cell_totals = (
        partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    )
    prototypes = np.zeros((len(languages), dimensions), np.int64)
    prototypes.flat[cell_totals["cell"].to_numpy()] = cell_totals["value"].to_numpy()
    return LanguageProfiles(tuple(languages), prototypes)


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Return key, doc_id, lang_pred and score (cosine similarity clipped at 0) for each input row.

    Predictions use the full text and no other column. Ties go to the first language in code-point order. Texts
    that are null or have no letters get ``und`` with score 0, as do all texts if ``profiles`` has no languages.
    """
    broadcast_prototypes = docs.sparkSession.sparkContext.broadcast(profiles.prototypes)
    labels = pa.array([*profiles.languages, UNDETERMINED], pa.string())

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _ProfileEncoder(broadcast_prototypes.value.shape[1])
        unit_prototypes = _normalize(broadcast_prototypes.value)
        for batch in _split_into_tiles(batches):
            texts = batch["text"].to_pylist()
            similarities = np.full((len(texts), len(labels)), -np.inf)
            similarities[:, :-1] = (
                _normalize(encoder.profiles(texts, np.arange(len(texts))))
                @ unit_prototypes.T
            )
            has_letter = np.array([any(map(str.isalpha, text)) for text in texts])
            best_indices = np.where(
                has_letter, similarities.argmax(axis=1), len(labels) - 1
            )
            scores = (
                similarities[np.arange(len(texts)), best_indices].clip(0, 1).round(9)
            )
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "lang_pred": labels.take(best_indices),
                    "score": scores,
                }
            )

    texts_df = docs.select(document_key(), text_or_empty())
    predictions = texts_df.mapInArrow(
        predict, f"{KEY_FIELD}, lang_pred string, score double"
    )
    return predictions.select("key", "key.doc_id", "lang_pred", "score")


def filter_by_language(
    docs: DataFrame,
    profiles: LanguageProfiles,
    languages: Sequence[str] | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Keep rows predicted as one of ``languages`` (default: any) with at least ``min_score``, preserving all columns."""
    languages = [
        language
        for language in (profiles.languages if languages is None else languages)
        if language != UNDETERMINED
    ]
    is_accepted = F.col("lang_pred").isin(languages) & (F.col("score") >= min_score)
    rejected_keys = materialize(
        identify_languages(docs, profiles).filter(~is_accepted).select("key").distinct()
    )
    return (
        docs.select(document_key(), F.struct("*").alias("row"))
        .join(rejected_keys, "key", "left_anti")
        .select("row.*")
    )


def _compute_partial_prototypes(
    languages: list[str], dimensions: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = _ProfileEncoder(dimensions)
    language_to_index = {language: i for i, language in enumerate(languages)}
    prototypes = np.zeros((len(languages), dimensions), np.int64)
    for batch in _split_into_tiles(batches):
        language_indices, group_ids = factorize(
            np.array(
                [language_to_index[language] for language in batch["lang"].to_pylist()]
            )
        )
        prototypes[language_indices] += encoder.profiles(
            batch["text"].to_pylist(), group_ids
        )
    nonzero_indices = np.flatnonzero(prototypes)
    yield pa.record_batch(
        {"cell": nonzero_indices, "value": prototypes.flat[nonzero_indices]}
    )


def _split_into_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches):
        yield from (
            batch.slice(start, TEXTS_PER_TILE)
            for start in range(0, len(batch), TEXTS_PER_TILE)
        )


def _normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(1)


class _ProfileEncoder:
    """Encodes texts as profiles. Vectors are stored as bits, with 1 representing -1, so multiplication is XOR."""

    def __init__(self, dimensions: int):
        self._dimensions = dimensions
        self._letters: dict[int, np.ndarray] = {}

    def profiles(self, texts: list[str], group_ids: np.ndarray) -> np.ndarray:
        """Sum the trigram vectors of the texts in each group."""
        return sum(
            self._bundle(trigrams, group_ids[text_ids], group_ids.max() + 1)
            for trigrams, text_ids in _extract_trigrams(texts)
        )

    def _bundle(
        self, trigrams: np.ndarray, group_ids: np.ndarray, num_groups: int
    ) -> np.ndarray:
        distinct_trigrams, codes = factorize(trigrams)
        flat_indices, counts = np.unique(
            codes * np.int64(num_groups) + group_ids, return_counts=True
        )
        profiles = np.zeros((num_groups, self._dimensions))
        for start in range(0, len(distinct_trigrams), GRAMS_PER_TILE):
            sign_bits = self._bind(distinct_trigrams[start : start + GRAMS_PER_TILE])
            tile_slice = slice(
                *np.searchsorted(
                    flat_indices, np.array([start, start + len(sign_bits)]) * num_groups
                )
            )
            tile = np.zeros((len(sign_bits), num_groups), np.float32)
            tile.ravel()[flat_indices[tile_slice] - start * num_groups] = counts[
                tile_slice
            ]
            profiles += tile.sum(axis=0)[:, None] - 2 * (tile.T @ sign_bits)
        return profiles.astype(np.int64)

    def _bind(self, trigrams: np.ndarray) -> np.ndarray:
        bits = 0
        for position in range(GRAM_LETTERS):
            code_points, codes = factorize(
                trigrams >> position * CODE_POINT_BITS & (1 << CODE_POINT_BITS) - 1
            )
            bits ^= np.array(
                [
                    self._rotations(code_point)[position]
                    for code_point in code_points.tolist()
                ]
            )[codes]
        return np.unpackbits(bits, axis=1, count=self._dimensions).astype(np.float32)

    def _rotations(self, code_point: int) -> np.ndarray:
        """Return a letter's vector rotated by 0, 1 and 2 positions, seeded by code point to be identical across tasks."""
        if code_point not in self._letters:
            vector = np.random.PCG64(code_point).random_raw(self._dimensions) & 1 == 1
            self._letters[code_point] = np.packbits(
                [np.roll(vector, shift) for shift in range(GRAM_LETTERS)], axis=1
            )
        return self._letters[code_point]


def _extract_trigrams(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bit-packed trigrams and their text indices per chunk. Consecutive non-letters collapse to one space."""
    padded = [f" {unicodedata.normalize('NFC', text).lower()} " for text in texts]
    joined_text = "".join(padded)
    end_offsets = np.cumsum([len(text) for text in padded])
    code_points = text_ids = np.empty(0, np.int32)
    for start in range(0, len(joined_text), SLAB_CHARACTERS):
        chunk = _to_letter_code_points(joined_text[start : start + SLAB_CHARACTERS])
        chars_per_text = np.diff((end_offsets - start).clip(0, len(chunk)), prepend=0)
        code_points = np.concatenate([code_points[-2:], chunk])
        text_ids = np.concatenate(
            [
                text_ids[-2:],
                np.repeat(np.arange(len(texts), dtype=np.int32), chars_per_text),
            ]
        )
        is_space = code_points == ord(" ")
        keep_mask = np.append(
            True, ~(is_space[1:] & is_space[:-1]) | (text_ids[1:] != text_ids[:-1])
        )
        code_points = code_points[keep_mask]
        text_ids = text_ids[keep_mask]
        trigrams = (
            code_points[:-2] << CODE_POINT_BITS | code_points[1:-1]
        ) << CODE_POINT_BITS | code_points[2:]
        within_text = text_ids[:-2] == text_ids[2:]
        yield trigrams[within_text], text_ids[2:][within_text]


def _to_letter_code_points(text: str) -> np.ndarray:
    """Return the text's code points, replacing everything except letters and combining marks with spaces."""
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.int64)
    letters = [
        code
        for code in np.flatnonzero(np.bincount(code_points))
        if unicodedata.category(chr(code))[0] in "LM"
    ]
    lookup_table = np.full(code_points.max() + 1, ord(" "))
    lookup_table[letters] = letters
    return lookup_table[code_points]
