"""Helpers for the NumPy and Arrow code that runs inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import Any, Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

Built = TypeVar("Built")

BATCH_BYTES = 2 << 20


class WorkerSingleton(Generic[Built]):
    """An object built lazily from broadcast arguments, once per Python worker, and reused across the job's tasks."""

    def __init__(
        self, spark: SparkSession, factory: Callable[..., Built], *ingredients: Any
    ):
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"ingredients": ingredients})

    def get(self) -> Built:
        cache = self._shared.value
        if "built" not in cache:
            cache["built"] = self._build(*cache["ingredients"])
        return cache["built"]


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches to hold at most ``max_bytes`` of ``text`` each. An oversized row gets its own batch."""
    for batch in batches:
        byte_offsets = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())
        start = 0
        while start < len(batch):
            stop = max(
                start + 1,
                np.searchsorted(byte_offsets, byte_offsets[start] + max_bytes, "right")
                - 1,
            )
            yield batch.slice(start, stop - start)
            start = stop


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values and each input's index into them. Hashing makes this cheaper than sorting."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded texts. The words of text ``i`` are ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.BinaryArray
    codes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def spellings(self) -> list[bytes]:
        return self.distinct.to_numpy(zero_copy_only=False).tolist()


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split non-null texts on ASCII whitespace."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = (tokens if is_word.all() else tokens.filter(is_word)).dictionary_encode()
    offsets = lengths_to_offsets(is_word)[token_lists.offsets.to_numpy()]
    return TokenizedTexts(
        encoded.dictionary.cast(pa.binary()), encoded.indices.to_numpy(), offsets
    )
