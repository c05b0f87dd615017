from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cardwright.errors import CardwrightError
from cardwright.llm import transducer as transducer_module
from cardwright.llm.corpus import get_tokenizer_path
from cardwright.llm.queries import (
    COUNTING_TOKENIZER,
    TRAINING_TOKENIZER,
    document_token_counts,
)
from cardwright.llm.token_counts import count_tokens, running_token_counts
from cardwright.llm.transducer import START_STATE, CountingTransducer, read_bpe_rules
from tests.llm.corpora import documents, make_edge_case_rows, generate_text, read_rows
from tests.support import assert_same_rows, collect_rows

FRAGMENTS = [
    *" \n\t\r'stremlvdaS1.-=é日😀\u00a0\u0301\x1c\x85²",
    "  ",
    "\n\n",
    "'ll",
    "'re",
    "the",
    "000",
    "-" * 8,
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join) | st.text()


@pytest.fixture(scope="module")
def path() -> str:
    return get_tokenizer_path(COUNTING_TOKENIZER)


@pytest.fixture(scope="module")
def library_count(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False).ids)


@pytest.fixture(scope="module")
def transducer(path) -> CountingTransducer:
    return CountingTransducer(read_bpe_rules(path)[0])


@settings(max_examples=1500, deadline=None, database=None)
@given(text=TEXTS, width=st.integers(1, 9))
def test_composed_state_maps_match_reference_count_for_any_chunk_size(
    transducer, library_count, text, width
):
    state = total = 0
    for start in range(0, len(text), width):
        transitions = transducer.state_map(
            text[:start], text[start : start + width], start + width >= len(text)
        )
        assert len(dict(transitions)) == len(transitions)
        state, emitted = dict(transitions)[state]
        total += emitted
    assert total == library_count(text)


def test_transition_cache_eviction_preserves_counts(
    transducer, library_count, monkeypatch
):
    monkeypatch.setattr(transducer_module, "MAX_TRANSITIONS", 10)
    for text in (generate_text(1, 50), generate_text(2, 50)):
        state, count = transducer.run(START_STATE, text)
        assert count + transducer.finish(state) == library_count(text)


def test_sample_token_counts_match_reference_tokenizer(spark, sample, library_count):
    expected = [
        (doc_id, len(text.encode()), library_count(text), library_count(text) > 1024)
        for doc_id, text in read_rows(sample, "documents", "doc_id", "text")
    ]
    assert_same_rows(collect_rows(document_token_counts(spark, sample)), expected)


def test_handles_edge_case_rows_and_pretokens_spanning_chunks_and_blocks(
    spark, path, library_count
):
    long_pretokens = ["a" * 3001, " " * 1500 + "x", "日本語😀" * 150, "7" * 1300]
    rows = [
        *make_edge_case_rows(),
        *enumerate(
            [*long_pretokens, "<|endoftext|>" * 3, "a <|endoftext|><|end"], start=100
        ),
    ]
    expected = [
        (doc_id, len((text or "").encode()), library_count(text))
        for doc_id, text, *_ in rows
    ]
    assert_same_rows(
        collect_rows(count_tokens(documents(spark, rows), path, chunk_bytes=61)),
        expected,
    )


def test_running_counts_match_single_pass_counts(spark, path, transducer):
    text = generate_text(3, 1000)
    running_counts = dict(
        collect_rows(
            running_token_counts(documents(spark, [(1, text)]), path, 8),
            "chunk",
            "tokens",
        )
    )
    for chunk in (0, 1, 511, 512, 600):
        assert (
            running_counts[chunk]
            == transducer.run(START_STATE, text[: 8 * (chunk + 1)])[1]
        )


def test_rejects_unsupported_tokenizer():
    with pytest.raises(CardwrightError, match="byte-level"):
        read_bpe_rules(get_tokenizer_path(TRAINING_TOKENIZER))
