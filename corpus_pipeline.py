"""A five-stage pipeline that converts raw documents into training tokens.

Each stage takes the Spark session, the previous stage's output and the input directory. All but the last
return input rows with all columns preserved; the last returns an index of the token files it wrote.
Nulls, duplicate rows, very long texts and extra columns are handled as documented by each stage's operator.
Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardwright.llm.corpus import read_table
from cardwright.llm.decontamination import remove_contaminated
from cardwright.llm.language_id import filter_by_language, fit_language_profiles
from cardwright.llm.mixing import mix_sources
from cardwright.llm.queries import TRAINING_MIX, write_and_index_tokens
from cardwright.llm.simhash import remove_near_duplicates
from cardwright.sources.scratch import ScratchSpace, materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit language profiles on the labelled documents, then drop documents with no letters or no matching profile."""
    return filter_by_language(docs, fit_language_profiles(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group (SimHash Hamming distance of at most 3)."""
    return remove_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table, even with some words replaced."""
    return remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its weight in the training mix. Repeated documents keep their ids."""
    return mix_sources(docs, TRAINING_MIX)


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, token_dir: str | None = None
) -> DataFrame:
    """Write each row as token ids and return an index of row locations and checksums, built from the files."""
    return write_and_index_tokens(docs, token_dir)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix_to_weights),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, token_dir: str | None = None) -> DataFrame:
    """Run the pipeline on the ``documents`` table, materializing each stage's output as Parquet for the next.

    Token files are written to ``token_dir``, which defaults to a new path in the shared checkpoint directory.
    """
    docs = read_table(spark, sf_dir, "documents")
    *selection_stages, (_, write_stage) = STAGES
    with ScratchSpace(spark) as scratch:
        for _, stage in selection_stages:
            docs = scratch.keep(stage(spark, docs, sf_dir))
        return materialize(write_stage(spark, docs, sf_dir, token_dir))
