"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence
from importlib import resources
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwright.llm.corpus import WORD_PATTERN
from tests.support import assert_same_rows, collect_rows

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = (
    *(
        "key",
        "row",
        "version",
        "copy",
        "copies",
        "count",
        "size",
        "seed",
        "target",
        "origin",
        "score",
        "lang_pred",
    ),
    *(
        "tokens",
        "words",
        "position",
        "start",
        "fingerprint",
        "host",
        "path",
        "label",
        "chunk",
        "part",
        "a.b",
    ),
)


def extract_words(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def generate_text(seed: int, num_words: int, alphabet: str = "etaoinshrdlu") -> str:
    """Generate sentences of random words. Texts from different seeds have no passages in common."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(alphabet, k=rng.choice((2, 3, 3, 5, 6, 7, 8))))
        for _ in range(num_words)
    )
    return " ".join(word + "." * (i % 11 == 10) for i, word in enumerate(words))


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, empty and very long texts, unusual whitespace, and duplicate rows and ids."""
    return [
        (1, generate_text(1, 80), "aa", "web"),
        (2, generate_text(2, 120, "kpwzyüöä"), "bb", "books"),
        (3, None, "aa", "web"),
        (4, "", None, None),
        (5, " \t\n\x0b\x0c\r ", "bb", "blank"),
        (6, generate_text(6, 30_000), "aa", "Web"),
        (7, generate_text(7, 60), "aa", None),
        (7, generate_text(7, 60), "aa", None),
        (8, generate_text(8, 70), None, "web"),
        (8, generate_text(9, 90), "aa", "books"),
        (None, generate_text(10, 55), "aa", "web"),
        (None, None, None, None),
        (
            -9,
            "İI ΣΑΣ\u00a0x\u2003y\x1cz\x85 \x00 e\u0301 😀😀 日本語 ~ <|endoftext|> it's",
            "bb",
            "😀",
        ),
        (2**40, "12345 !!! ###", "aa", "\uffff"),
    ]


def make_documents_table(rows: Iterable[Sequence]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a two-partition DataFrame from ``(doc_id, text[, lang[, source]])`` rows, adding conflicting columns."""
    return with_conflicting_columns(
        spark.createDataFrame(make_documents_table(rows)).repartition(2)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def write_corpus(corpus_dir: Path, **tables: pa.Table) -> str:
    for name, table in tables.items():
        pq.write_table(table, corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def read_rows(input_dir: str, table_name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{input_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def assert_matches_sql(
    spark: SparkSession, job, query_name: str, input_dir: str
) -> None:
    """Assert that a job's output matches the named SQL query on all columns that the query returns."""
    with duckdb.connect() as connection:
        for table_name in ("documents", "pages"):
            if Path(input_dir, f"{table_name}.parquet").exists():
                connection.execute(
                    f"CREATE VIEW {table_name} AS FROM '{input_dir}/{table_name}.parquet'"
                )
        expected = connection.execute(
            (resources.files("cardwright.llm") / f"sql/{query_name}.sql").read_text(
                "utf-8"
            )
        )
        columns = [column[0] for column in expected.description]
        assert_same_rows(
            collect_rows(job(spark, input_dir), *columns), expected.fetchall()
        )
