"""An adaptive context-mixing range coder for blocks of token ids.

The probability of the next id is a mixture of three models: the frequencies of all ids seen so far (order 0), a
prediction from the previous id (order 1) and a prediction from the previous two ids (order 2). The mixture
weights are also adaptive. The decoder repeats the encoder's model updates, so no model is stored. The model is
reset for each block, so blocks can be decoded independently. Only integer arithmetic is used.

A block is split into lanes of consecutive ids. Lanes share the model but have their own coder state, and are
advanced together by vectorized NumPy operations. The block layout is (all integers are 32-bit little-endian):

    "CMR1" | id count | alphabet size | CRC-32 of the ids | code words | CRC-32 of all preceding bytes
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

MAGIC = b"CMR1"
HEADER = "<4sIII"
# Avoid a power of two, which would make all lanes compete for the same cache lines.
IDS_PER_LANE = 500
FREQUENCY_BITS = 20
WEIGHT_BITS = 10
PROBABILITY_BITS = FREQUENCY_BITS + WEIGHT_BITS
# Every id in the alphabet needs a frequency of at least 1, and half of the total is reserved for adaptation.
MAX_ALPHABET = 1 << (FREQUENCY_BITS - 1)
ORDER_2_SLOTS = 1 << 18
CONFIDENCE_BITS = 2
MAX_CONFIDENCE = (1 << CONFIDENCE_BITS) - 1
WEIGHT_UPDATE_INTERVAL = 16
WORD_BITS = 32
WORD_MASK = (1 << WORD_BITS) - 1


def encode_block(ids: np.ndarray) -> bytes:
    """Compress ids in the range 0 to ``MAX_ALPHABET - 1`` into a self-contained block."""
    alphabet = int(ids.max(initial=0)) + 1
    if alphabet > MAX_ALPHABET or ids.min(initial=0) < 0:
        raise ValueError(f"token ids must lie between 0 and {MAX_ALPHABET - 1}")
    num_lanes, num_steps = _layout(len(ids))
    padded = np.zeros(num_lanes * num_steps, np.int32)
    padded[: len(ids)] = ids
    model = _ContextMixingModel(alphabet, num_lanes)
    encoder = _RangeEncoder(num_lanes, num_steps)
    for column in padded.reshape(num_lanes, num_steps).T:
        column = column.astype(np.int64)
        encoder.narrow(*model.interval(column))
        model.learn(column)
    body = (
        struct.pack(HEADER, MAGIC, len(ids), alphabet, checksum(ids))
        + encoder.finish().tobytes()
    )
    return body + struct.pack("<I", zlib.crc32(body))


def decode_block(block: bytes) -> np.ndarray:
    """Decode a block into token ids. Raises ``ValueError`` if the block is corrupt."""
    body = block[:-4]
    if not body.startswith(MAGIC) or block[-4:] != struct.pack("<I", zlib.crc32(body)):
        raise ValueError("a token block does not match its checksum")
    _, num_ids, alphabet, expected_checksum = struct.unpack_from(HEADER, body)
    num_lanes, num_steps = _layout(num_ids)
    model = _ContextMixingModel(alphabet, num_lanes)
    decoder = _RangeDecoder(
        num_lanes, np.frombuffer(body, "<u4", -1, struct.calcsize(HEADER))
    )
    columns = np.empty((num_steps, num_lanes), np.int32)
    for step in range(num_steps):
        columns[step] = column = model.find(decoder.point())
        decoder.narrow(*model.interval(column))
        model.learn(column)
    ids = columns.T.ravel()[:num_ids]
    if checksum(ids) != expected_checksum:
        raise ValueError("the ids of a token block do not match their checksum")
    return ids


def checksum(ids: np.ndarray) -> int:
    """Return the CRC-32 of the ids serialized as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids.astype("<u4"))


def _layout(num_ids: int) -> tuple[int, int]:
    """Return the number of lanes in a block and the number of ids per lane, including padding."""
    num_lanes = max(1, -(-num_ids // IDS_PER_LANE))
    return num_lanes, -(-num_ids // num_lanes)


class _Predictor:
    """Tracks the predicted next id per context, with a confidence that rises on hits and falls on misses."""

    def __init__(self, num_contexts: int):
        self._table = np.zeros(num_contexts, np.int32)

    def predict(self, contexts: np.ndarray) -> None:
        self._contexts = contexts
        self._entries = self._table.take(contexts)
        self.guess, self.confidence = (
            self._entries >> CONFIDENCE_BITS,
            self._entries & MAX_CONFIDENCE,
        )

    def learn(self, ids: np.ndarray) -> None:
        is_hit = self.guess == ids
        entries = (
            self._entries + (is_hit & (self.confidence < MAX_CONFIDENCE)) - ~is_hit
        )
        entries += (~is_hit & (self.confidence == 0)) * (
            (ids << CONFIDENCE_BITS) - entries
        )
        # If several lanes share a context, the last write wins.
        self._table[self._contexts] = entries


class _ContextMixingModel:
    """Mixture distribution of each lane's next id, represented as intervals in ``[0, 2 ** PROBABILITY_BITS)``."""

    def __init__(self, alphabet: int, num_lanes: int):
        self._counts = np.zeros(alphabet, np.int64)
        self._order_1 = _Predictor(alphabet)
        self._order_2 = _Predictor(ORDER_2_SLOTS)
        # Counts how often each order was the highest correct one, by confidence pair and whether the predictions agree.
        self._credits = np.ones((2 << 2 * CONFIDENCE_BITS, 3), np.int64)
        self._weights = _pack_mixture_weights(self._credits)
        self._uncounted: list[np.ndarray] = []
        self._last = np.zeros(num_lanes, np.int64)
        self._steps = 0
        self._rescale()
        self._predict(self._last)

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and length of the probability interval for each lane's id."""
        start = self._starts.take(ids) * self._weight_0
        length = self._frequencies.take(ids) * self._weight_0
        ids_int32 = ids.astype(np.int32)
        for prediction, mass in (
            (self._order_1.guess, self._mass_1),
            (self._order_2.guess, self._mass_2),
        ):
            start += (prediction < ids_int32) * mass
            length += (prediction == ids_int32) * mass
        return start.astype(np.uint64), length.astype(np.uint64)

    def find(self, points: np.ndarray) -> np.ndarray:
        """Return the ids whose intervals contain the points. Subtracting both predictions' mass leaves an order-0 lookup."""
        if self._id_at is None:
            self._id_at = np.repeat(
                np.arange(len(self._counts), dtype=np.int32), self._frequencies
            )
        prediction_1 = self._order_1.guess
        prediction_2 = self._order_2.guess
        offset_1 = (
            points
            - self._starts.take(prediction_1) * self._weight_0
            - (prediction_2 < prediction_1) * self._mass_2
        )
        offset_2 = (
            points
            - self._starts.take(prediction_2) * self._weight_0
            - (prediction_1 <= prediction_2) * self._mass_1
        )
        predicted_mass = np.minimum(np.maximum(offset_1, 0), self._mass_1) + np.minimum(
            np.maximum(offset_2, 0), self._mass_2
        )
        return self._id_at.take((points - predicted_mass) // self._weight_0).astype(
            np.int64
        )

    def learn(self, ids: np.ndarray) -> None:
        ids_int32 = ids.astype(np.int32)
        if (
            self._steps < WEIGHT_UPDATE_INTERVAL
            or self._steps % WEIGHT_UPDATE_INTERVAL == 0
        ):
            self._reweigh(ids_int32)
        self._uncounted.append(ids)
        self._order_1.learn(ids_int32)
        self._order_2.learn(ids_int32)
        self._steps += 1
        if self._steps.bit_count() == 1:
            self._rescale()
        self._predict(ids)

    def _reweigh(self, ids: np.ndarray) -> None:
        """Count a hit for the highest correct order in each lane and recompute the weights from the counts."""
        best_order = np.maximum(
            self._order_1.guess == ids, (self._order_2.guess == ids) * np.int8(2)
        )
        self._credits += np.bincount(
            self._situations * 3 + best_order, minlength=self._credits.size
        ).reshape(-1, 3)
        self._weights = _pack_mixture_weights(self._credits)

    def _rescale(self) -> None:
        """Recompute the order-0 frequencies. This is worth the cost each time the counts have doubled."""
        while self._uncounted:
            np.add.at(self._counts, self._uncounted.pop(), 1)
        frequency_budget = (1 << FREQUENCY_BITS) - len(self._counts)
        smoothed_counts = (
            self._counts * len(self._counts) + np.count_nonzero(self._counts == 1) + 1
        )
        self._frequencies = (
            1 + smoothed_counts * frequency_budget // smoothed_counts.sum()
        ).astype(np.int32)
        self._starts = np.cumsum(self._frequencies, dtype=np.int32) - self._frequencies
        self._id_at = None

    def _predict(self, last_ids: np.ndarray) -> None:
        order_1, order_2 = self._order_1, self._order_2
        order_1.predict(last_ids)
        order_2.predict(
            ((self._last * 0x9E3779B1 >> 12) + last_ids) & (ORDER_2_SLOTS - 1)
        )
        self._last = last_ids
        confidences = order_1.confidence << CONFIDENCE_BITS | order_2.confidence
        self._situations = (confidences << 1 | (order_1.guess == order_2.guess)).astype(
            np.int64
        )
        weights = self._weights.take(self._situations)
        weight_mask = (1 << WEIGHT_BITS) - 1
        self._weight_0 = weights & weight_mask
        self._mass_1 = (weights >> WEIGHT_BITS & weight_mask) << FREQUENCY_BITS
        self._mass_2 = weights >> 2 * WEIGHT_BITS << FREQUENCY_BITS


def _pack_mixture_weights(hit_counts: np.ndarray) -> np.ndarray:
    """Convert each row of hit counts to three nonzero weights packed into one integer, order 0 in the low bits."""
    weights = 1 + hit_counts * ((1 << WEIGHT_BITS) - 3) // hit_counts.sum(
        axis=1, keepdims=True
    )
    return (weights << WEIGHT_BITS * np.arange(3)).sum(axis=1, dtype=np.int32)


class _RangeEncoder:
    """One 64-bit range encoder per lane. Output words are interleaved in the order the decoder reads them."""

    def __init__(self, num_lanes: int, num_steps: int):
        self._low = np.zeros(num_lanes, np.uint64)
        self._range = np.full(num_lanes, np.iinfo(np.uint64).max)
        self._words = np.zeros(num_lanes * (num_steps + 2), "<u4")
        # Track each word's predecessor in its lane, and the two word slots reserved for each lane's ``low``.
        self._previous = np.zeros(len(self._words), np.int32)
        self._upper, self._lower = np.arange(2 * num_lanes).reshape(2, num_lanes)
        self._used = 2 * num_lanes

    def narrow(self, start: np.ndarray, length: np.ndarray) -> None:
        unit = self._range >> PROBABILITY_BITS
        increment = unit * start
        self._low += increment
        self._range = unit * length
        overflowed = self._upper.take(np.flatnonzero(self._low < increment))
        while len(overflowed):
            carry_indices = self._previous.take(overflowed)
            self._words[carry_indices] = incremented_words = (
                self._words.take(carry_indices) + 1
            )
            overflowed = carry_indices[incremented_words == 0]

        renorm_lanes = np.flatnonzero(self._range <= WORD_MASK)
        upper = self._upper.take(renorm_lanes)
        lower = self._lower.take(renorm_lanes)
        low = self._low.take(renorm_lanes)
        self._words[upper] = low >> WORD_BITS
        self._previous[lower] = upper
        self._upper[renorm_lanes], self._lower[renorm_lanes] = lower, np.arange(
            self._used, self._used + len(renorm_lanes)
        )
        self._low[renorm_lanes], self._range[renorm_lanes] = (
            low << WORD_BITS,
            self._range.take(renorm_lanes) << WORD_BITS,
        )
        self._used += len(renorm_lanes)

    def finish(self) -> np.ndarray:
        self._words[self._upper], self._words[self._lower] = (
            self._low >> WORD_BITS,
            self._low & WORD_MASK,
        )
        return self._words[: self._used]


class _RangeDecoder:
    """Mirrors the encoder, tracking the offset of each lane's code value from the lower bound of its range."""

    def __init__(self, num_lanes: int, words: np.ndarray):
        upper, lower = words[: 2 * num_lanes].astype(np.uint64).reshape(2, num_lanes)
        self._offset = upper << WORD_BITS | lower
        self._range = np.full(num_lanes, np.iinfo(np.uint64).max)
        self._unread = words[2 * num_lanes :]

    def point(self) -> np.ndarray:
        return (self._offset // (self._range >> PROBABILITY_BITS)).astype(np.int32)

    def narrow(self, start: np.ndarray, length: np.ndarray) -> None:
        unit = self._range >> PROBABILITY_BITS
        self._offset -= unit * start
        self._range = unit * length
        renorm_lanes = np.flatnonzero(self._range <= WORD_MASK)
        self._offset[renorm_lanes] = (
            self._offset.take(renorm_lanes) << WORD_BITS
            | self._unread[: len(renorm_lanes)]
        )
        self._range[renorm_lanes] = self._range.take(renorm_lanes) << WORD_BITS
        self._unread = self._unread[len(renorm_lanes) :]
