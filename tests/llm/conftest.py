from __future__ import annotations

import pyarrow as pa
import pytest

from tests.llm.corpora import (
    make_edge_case_rows,
    generate_text,
    make_documents_table,
    write_corpus,
)

BENCHMARK = pa.table(
    {
        "item_id": [1, None, 3],
        "text": [generate_text(1, 20), generate_text(99, 20), None],
    }
)


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    return write_corpus(
        tmp_path_factory.mktemp("odd_corpus"),
        documents=make_documents_table(make_edge_case_rows()),
        benchmark=BENCHMARK,
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    pages = pa.schema({"page_id": pa.int64(), "url": pa.string()}).empty_table()
    corpus_dir = tmp_path_factory.mktemp("empty_corpus")
    return write_corpus(
        corpus_dir,
        documents=make_documents_table([]),
        benchmark=BENCHMARK.slice(0, 0),
        pages=pages,
    )
