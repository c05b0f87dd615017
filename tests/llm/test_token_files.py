from __future__ import annotations

import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from cardwright.llm.corpus import get_tokenizer_path
from cardwright.llm.encoders import TextEncoder, WordEncoder
from cardwright.llm.queries import (
    COUNTING_TOKENIZER,
    TRAINING_TOKENIZER,
    stored_token_index,
)
from cardwright.llm.range_coder import MAX_ALPHABET, decode_block, encode_block
from cardwright.llm.token_files import read_token_files, write_token_files
from tests.llm.corpora import documents, make_edge_case_rows, read_rows
from tests.support import assert_same_rows, collect_rows, collect_sorted_values

FRAGMENTS = [
    *" \n.,'=<|sdJİΣé1日\u00a0\u0301\u030c\u0338\x85\x00",
    "'ll",
    "the",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@pytest.fixture(scope="module")
def encoders():
    tokenizer_json = Path(get_tokenizer_path(TRAINING_TOKENIZER)).read_text("utf-8")
    return TextEncoder(tokenizer_json), WordEncoder(tokenizer_json)


def packed_ids(tokenizer, text, eos_id):
    return np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id], "<u4"
    ).tobytes()


def bits_per_id(ids):
    block = encode_block(ids)
    assert np.array_equal(decode_block(block), ids)
    return 8 * len(block) / len(ids)


@settings(max_examples=40, deadline=None, database=None)
@given(
    count=st.sampled_from([0, 1, 2, 499, 500, 501, 5000]),
    alphabet=st.sampled_from([1, 2, 300, MAX_ALPHABET]),
    skew=st.sampled_from([1, 30]),
    seed=st.integers(0, 1000),
)
def test_block_encoding_round_trips(count, alphabet, skew, seed):
    ids = (
        alphabet
        - 1
        - (alphabet * np.random.default_rng(seed).random(count) ** skew).astype(int)
    )
    assert np.array_equal(decode_block(encode_block(ids)), ids)


def test_each_context_order_improves_compression():
    rng = np.random.default_rng(0)
    assert bits_per_id(rng.integers(0, 16, 200_000) * 1000) < 4.4

    successors = rng.permutation(256)
    contexts = rng.integers(0, 256, 100_000)
    assert (
        bits_per_id(np.column_stack([contexts, 256 + successors[contexts]]).ravel()) < 5
    )

    contexts = rng.integers(0, 16, (70_000, 2))
    assert (
        bits_per_id(
            np.column_stack(
                [contexts + [0, 16], 32 + successors[contexts @ [16, 1]]]
            ).ravel()
        )
        < 4.3
    )


def test_rejects_corrupted_blocks_and_out_of_range_ids():
    block = encode_block(np.arange(1000))
    # Corrupt the block by flipping a bit in the header, payload or checksum, or by truncating it.
    flipped = [
        block[:offset] + bytes([block[offset] ^ 1]) + block[offset + 1 :]
        for offset in (5, 100, len(block) - 1)
    ]
    for corrupted in (*flipped, block[:-8], b""):
        with pytest.raises(ValueError, match="checksum"):
            decode_block(corrupted)
    for ids in ([-1], [MAX_ALPHABET]):
        with pytest.raises(ValueError, match="between"):
            encode_block(np.array(ids))


@settings(max_examples=300, deadline=None, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join) | st.text(),
        min_size=1,
    )
)
def test_word_encoder_matches_text_encoder(encoders, texts):
    by_text, by_word = (
        [part.tolist() for part in encoder.encode(pa.array(texts))]
        for encoder in encoders
    )
    assert by_word == by_text


def test_sample_token_index_matches_reference_tokenizer(spark, sample):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(TRAINING_TOKENIZER))
    expected, start = [], 0
    for doc_id, text in sorted(read_rows(sample, "documents", "doc_id", "text")):
        ids = packed_ids(tokenizer, text, 1)
        expected.append((doc_id, start, len(ids) // 4, zlib.crc32(ids)))
        start += len(ids) // 4
    assert_same_rows(collect_rows(stored_token_index(spark, sample)), expected)


@pytest.mark.parametrize(
    ("name", "word_by_word"), [(TRAINING_TOKENIZER, True), (COUNTING_TOKENIZER, False)]
)
def test_edge_case_rows_round_trip_in_order_across_shards_and_blocks(
    spark, output, name, word_by_word
):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    rows = [
        *make_edge_case_rows(),
        (20, "a ~ ~ b~\u0301 \u0301x <|startoftext|>\u00a0<|ENDOFTEXT|> ' s"),
    ]
    docs_df = documents(spark, rows)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    write_token_files(
        docs_df,
        output,
        get_tokenizer_path(name),
        7,
        word_by_word=word_by_word,
        block_ids=100,
    )
    stored = read_token_files(spark, output).orderBy("start").collect()

    assert [row.doc_id for row in stored] == collect_sorted_values(docs_df, "doc_id")
    assert [row.start for row in stored] == list(
        accumulate((row.n_tokens for row in stored[:-1]), initial=0)
    )
    expected = [(doc_id, packed_ids(tokenizer, text, 7)) for doc_id, text, *_ in rows]
    assert_same_rows([(row.doc_id, bytes(row.ids)) for row in stored], expected)
    block_keys = collect_rows(spark.read.parquet(output), "shard", "block")
    assert all(max(indices) > 0 for indices in zip(*block_keys))
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_token_files(docs_df, output, get_tokenizer_path(name), 7)
