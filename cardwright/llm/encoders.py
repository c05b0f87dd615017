"""Encode batches of text as token IDs with the ``tokenizers`` library."""

from __future__ import annotations

import os
import string
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from cardwright.llm.batches import lengths_to_offsets, split_words

ID_TYPE = "<u4"
# Per-worker word cache limit. There is no eviction, as the first words seen tend to be the frequent ones.
MAX_CACHE_BYTES = 64 << 20
WORDS_PER_CALL = 256


class TextEncoder:
    """Encoder that passes whole texts to the tokenizer."""

    batch_bytes = 256 << 10

    def __init__(self, description: str):
        # Spark already runs one worker per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(description)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token IDs and the token count of each text."""
        return self._encode_each(texts.to_pylist())

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        return np.fromiter(chain.from_iterable(ids), ID_TYPE), np.fromiter(
            map(len, ids), np.int64
        )


class WordEncoder(TextEncoder):
    """Caching encoder for tokenizers that encode each word independently. Only cache misses are tokenized."""

    batch_bytes = 6 << 20

    def __init__(self, description: str):
        super().__init__(description)
        vocabulary = self._tokenizer.get_vocab()
        word_suffix = self._tokenizer.model.end_of_word_suffix
        if not word_suffix:
            raise ValueError("this tokenizer does not mark the ends of words")
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(word_suffix)
            ]
        ] = True

        added_token_chars = "".join(
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        self._letters = _build_byte_mask_table(set(string.ascii_letters))
        self._punctuation = _build_byte_mask_table(
            set(string.punctuation) - set(added_token_chars)
        )
        self._known = pa.schema(
            {"word": pa.binary(), "ids": pa.list_(pa.uint32())}
        ).empty_table()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(self._detach_punctuation(texts))
        word_indices = pc.index_in(self._known["word"], words.distinct)
        cache_hits = word_indices.drop_null().to_numpy()
        cache_misses = np.flatnonzero(
            np.bincount(cache_hits, minlength=len(words.distinct)) == 0
        )
        cache_misses = cache_misses[
            pc.sort_indices(
                pc.utf8_is_alpha(words.distinct.take(cache_misses).cast(pa.string()))
            )
        ]
        new_entries = self._learn(words.distinct.take(cache_misses))

        ids_per_word = pa.concat_tables(
            [self._known.filter(word_indices.is_valid()), new_entries]
        )["ids"].combine_chunks()
        ids = ids_per_word.take(
            np.argsort(np.concatenate([cache_hits, cache_misses]))
        ).take(words.codes)
        if self._known.get_total_buffer_size() < MAX_CACHE_BYTES:
            self._known = pa.concat_tables([self._known, new_entries])
        return ids.flatten().to_numpy(), np.diff(ids.offsets.to_numpy()[words.offsets])

    def _detach_punctuation(self, texts: pa.Array) -> pa.Array:
        """Insert a space between a letter and trailing punctuation to greatly reduce the number of distinct words."""
        content = b"".join(texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False))
        is_letter = np.frombuffer(content.translate(self._letters), bool)
        is_punctuation = np.frombuffer(content.translate(self._punctuation), bool)
        split_points = np.flatnonzero(is_letter[:-1] & is_punctuation[1:]) + 1
        offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
        buffers = offsets + np.searchsorted(split_points, offsets), np.insert(
            np.frombuffer(content, np.uint8), split_points, ord(" ")
        )
        return pa.LargeStringArray.from_buffers(len(texts), *map(pa.py_buffer, buffers))

    def _learn(self, words: pa.Array) -> pa.Table:
        word_strings = words.cast(pa.string()).to_numpy(zero_copy_only=False)
        chunks = np.array_split(word_strings, len(word_strings) // WORDS_PER_CALL + 1)
        ids, lengths = map(
            np.concatenate,
            zip(*(self._encode_words(chunk.tolist()) for chunk in chunks)),
        )
        return pa.table(
            {
                "word": words,
                "ids": pa.ListArray.from_arrays(lengths_to_offsets(lengths), ids),
            }
        )

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode words, joining them for speed if all are alphabetic and each yields one end-of-word token."""
        if "".join(words).isalpha():
            ids, _ = self._encode_each([" ".join(words)])
            word_ends = np.flatnonzero(self._ends_word[ids])
            if len(word_ends) == len(words):
                return ids, np.diff(word_ends, prepend=-1)
        return self._encode_each(words)


def _build_byte_mask_table(characters: set[str]) -> bytes:
    """Build a ``bytes.translate`` table that maps the given characters to 1 and all others to 0."""
    return bytes(chr(byte) in characters for byte in range(256))
