"""Corpus table readers and column expressions shared by the operators."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwright.errors import CardwrightError

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
KEY_FIELD = "key struct<doc_id long, version int>"


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{input_dir}/{name}.parquet")


def get_tokenizer_path(name: str) -> str:
    """Return the path of a vocabulary file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise CardwrightError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit("")).alias("text")


def extract_words(text: Column) -> Column:
    """Split text into non-empty words on ASCII whitespace."""
    return F.array_remove(F.split(text, WHITESPACE_PATTERN), "")


def document_key() -> Column:
    """Build the ``key`` column used to join results back to documents, even with null or duplicate IDs."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.hash(text_or_empty()).alias("version"),
    ).alias("key")


def in_fold(fold: int, folds: int) -> Column:
    """Check whether a document hashes to the given fold. Folds are deterministic, uniform and exclude null IDs."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)
