"""Substring deduplication by iteratively doubling the window length.

A window of words can repeat only if its subwindows do. Short windows are therefore counted first, and only the
duplicates are doubled in length and counted again: 5, 10 and 20 words, and finally the full 35.

At the shorter levels, each full window is represented by one subwindow, its anchor. The anchor starts at the
minimizer: the minimum-length window with the smallest hash among the leading positions. Identical full windows
have identical anchors, so no duplicate is missed. Adjacent windows usually share an anchor, so the shorter
levels count only about one position in eight.

Each level reports the unique windows rather than the duplicates. A unique window has a single position, so a
count with map-side aggregation is enough, and even a passage in a third of all documents causes no data skew.
Windows are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwright.llm.batches import split_batches_by_size, expand_ranges, split_words
from cardwright.llm.corpus import KEY_FIELD, document_key, text_or_empty

WINDOW_WORDS = 35
MIN_WINDOW_WORDS = 5


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` consecutive words that occurs more than once.

    Returns one row per input row: doc_id, n_words, n_removed, the removed word ``spans`` (zero-based start,
    exclusive stop) and the remaining ``text``. Whitespace after a removed word is also removed; the rest is preserved.

    All occurrences are removed, including repeats within a document, and duplicate rows count as separate
    occurrences. Texts shorter than the window are unchanged, and null texts become empty strings. Null ids are
    allowed and other columns are ignored. Empty input returns an empty result.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    lengths = level_lengths(window)
    # The texts are shuffled once, by key, and all levels reuse that shuffle.
    texts = docs.select(document_key(), text_or_empty())
    for length in lengths:
        windows = texts.mapInArrow(
            partial(_emit_candidate_windows, lengths, length),
            "name long, doc_id long, version int, start int",
        )
        texts = texts.join(
            _find_unique_windows(windows).toDF("key", f"lone_{length}"), "key", "left"
        )
    cleaned = texts.mapInArrow(
        partial(_remove_duplicate_windows, lengths),
        f"{KEY_FIELD}, n_words long, n_removed long, spans array<struct<start long, stop long>>, text string",
    )
    return cleaned.select("key.doc_id", "n_words", "n_removed", "spans", "text")


def level_lengths(window: int) -> list[int]:
    """Return the window length for each level, doubling each time and capped at ``window``."""
    lengths = [min(MIN_WINDOW_WORDS, window)]
    while lengths[-1] < window:
        lengths.append(min(2 * lengths[-1], window))
    return lengths


def _find_unique_windows(windows: DataFrame) -> DataFrame:
    """Return the start positions of windows that occur exactly once, grouped by document."""
    # This is the largest shuffle, so pack version and start into a single long.
    position_aggs = [
        F.min("doc_id").alias("doc_id"),
        F.expr("min(shiftleft(bigint(version), 32) | start) AS place"),
    ]
    unique_windows = (
        windows.groupBy("name")
        .agg(F.count("*").alias("occurrences"), *position_aggs)
        .filter("occurrences = 1")
    )
    unique_windows = unique_windows.selectExpr(
        "doc_id",
        "int(shiftright(place, 32)) AS version",
        f"int(place & {2**31 - 1}) AS start",
    )
    return unique_windows.groupBy(F.struct("doc_id", "version")).agg(
        F.collect_list("start")
    )


def _emit_candidate_windows(
    lengths: Sequence[int], length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches):
        candidates = _CandidateWindows(batch, lengths)
        starts = np.unique(candidates.starts_at(length))
        doc_indices = np.searchsorted(candidates.offsets, starts, "right") - 1
        doc_ids, versions = batch["key"].take(doc_indices).flatten()
        yield pa.record_batch(
            {
                "name": candidates.names(starts, length).view(np.int64),
                "doc_id": doc_ids,
                "version": versions,
                "start": (starts - candidates.offsets[doc_indices]).astype(np.int32),
            }
        )


def _remove_duplicate_windows(
    lengths: Sequence[int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    span_type = pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()}))
    for batch in split_batches_by_size(batches):
        duplicates = _CandidateWindows(batch, lengths)
        offsets, starts = duplicates.offsets, duplicates.starts_at(lengths[-1])
        coverage_deltas = np.zeros(offsets[-1] + 1, np.int32)
        coverage_deltas[starts] += 1
        coverage_deltas[starts + lengths[-1]] -= 1
        is_covered = coverage_deltas.cumsum() > 0
        spans = [
            _find_true_runs(is_covered[start:stop]) for start, stop in pairwise(offsets)
        ]
        yield pa.record_batch(
            {
                "key": batch["key"],
                "n_words": np.diff(offsets),
                "n_removed": np.array([np.diff(runs).sum() for runs in spans]),
                "spans": pa.array(
                    [list(map(tuple, runs.tolist())) for runs in spans], span_type
                ),
                "text": pa.array(
                    map(_remove_word_spans, batch["text"].to_pylist(), spans),
                    pa.string(),
                ),
            }
        )


class _CandidateWindows:
    """Full windows in a batch that no level has yet marked as unique. Positions are relative to the batch."""

    def __init__(self, batch: pa.RecordBatch, lengths: Sequence[int]):
        words = split_words(batch["text"])
        self.offsets = words.offsets
        self._window = lengths[-1]
        self._hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words.spellings()), np.uint64
        )[words.codes]
        self._starts = expand_ranges(
            self.offsets[:-1], (words.counts - self._window + 1).clip(0)
        )

        # An anchor can start at any position where its longest extension still fits within the full window.
        num_anchor_positions = (
            self._window - max(lengths[:-1], default=self._window) + 1
        )
        shortest_window_hashes = self.names(
            np.arange(len(self._hashes) - lengths[0] + 1), lengths[0]
        )
        self._anchors = _sliding_argmin(shortest_window_hashes, num_anchor_positions)[
            self._starts
        ]

        for length in lengths:
            if f"lone_{length}" in batch.column_names:
                unique_starts = batch[f"lone_{length}"]
                text_starts = np.repeat(
                    self.offsets[:-1], pc.list_value_length(unique_starts).fill_null(0)
                )
                is_unique = np.zeros(len(self._hashes), bool)
                is_unique[text_starts + unique_starts.flatten().to_numpy()] = True
                is_candidate = ~is_unique[self.starts_at(length)]
                self._starts, self._anchors = (
                    self._starts[is_candidate],
                    self._anchors[is_candidate],
                )

    def starts_at(self, length: int) -> np.ndarray:
        """Return each candidate's start position at the full length, or its anchor position at shorter lengths."""
        return self._starts if length == self._window else self._anchors

    def names(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Hash each window by summing its word hashes, weighted by a fixed random odd multiplier per position."""
        window_hashes = np.zeros(len(starts), np.uint64)
        for position, multiplier in enumerate(
            np.random.PCG64(length).random_raw(length) | 1
        ):
            window_hashes += self._hashes[position:][starts] * multiplier
        return window_hashes


def _sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the first minimum in each window of ``width`` values, comparing only the upper 32 bits."""
    packed = values >> 32 << 32 | np.arange(len(values), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        packed = np.minimum(packed[:-step], packed[step:])
        current_width += step
    return (packed & 0xFFFFFFFF).astype(np.int64)


def _find_true_runs(mask: np.ndarray) -> np.ndarray:
    """Return a (start, stop) row for each run of true values."""
    padded = np.concatenate([[False], mask, [False]])
    return np.flatnonzero(padded[1:] != padded[:-1]).reshape(-1, 2)


def _remove_word_spans(text: str, spans: np.ndarray) -> str:
    if not len(spans):
        return text
    encoded = text.encode()
    byte_values = np.frombuffer(encoded, np.uint8)
    word_starts = _find_true_runs(
        (byte_values != 0x20) & ((byte_values < 0x09) | (byte_values > 0x0D))
    )[:, 0]
    boundaries = [0, *np.append(word_starts, len(encoded))[spans.ravel()], len(encoded)]
    return b"".join(
        encoded[start:stop] for start, stop in zip(boundaries[::2], boundaries[1::2])
    ).decode()
