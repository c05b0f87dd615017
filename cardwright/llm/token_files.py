"""Read and write a corpus as a single compressed stream of token ids.

Documents are stored in ascending ``doc_id`` order and range-partitioned into shards, one file per shard. Each
shard is split at document boundaries into blocks, which are compressed with the context-mixing range coder.
Parquet is used only as a container, so that Spark commits the files exactly once on any file system.
Each row holds one block:

    shard, block   position of the block in the stream
    offset         number of token ids in the shard before this block
    doc_ids        ids of the documents in the block
    lengths        number of token ids in each document
    payload        compressed token ids and their checksums; see :mod:`cardwright.llm.range_coder`
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwright.llm.batches import (
    WorkerSingleton,
    split_batches_by_size,
    lengths_to_offsets,
)
from cardwright.llm.corpus import text_or_empty
from cardwright.llm.encoders import ID_TYPE, TextEncoder, WordEncoder
from cardwright.llm.range_coder import decode_block, encode_block

BLOCK_SCHEMA = "shard int, block int, offset long, doc_ids array<long>, lengths array<long>, payload binary"
IDS_PER_BLOCK = 1 << 21


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    end_id: int,
    *,
    word_by_word: bool = False,
    block_ids: int = IDS_PER_BLOCK,
) -> None:
    """Tokenize each full text with a ``tokenizers`` file, append ``end_id`` and write the stream to a new directory.

    A null or empty text is stored as just ``end_id``. Null document ids sort first, duplicate rows are all written,
    and rows with the same id are ordered by a hash of their text. Other columns are not stored. Empty input produces
    a directory that reads back as empty. A block ends with the first document that brings it to at least
    ``block_ids`` token ids.

    Set ``word_by_word`` if the tokenizer discards whitespace, splits letters from trailing punctuation and
    marks the end of each word. Each distinct word is then tokenized once per worker rather than once per
    occurrence, which is many times faster.
    """
    encoder = WorkerSingleton(
        docs.sparkSession,
        WordEncoder if word_by_word else TextEncoder,
        Path(tokenizer_path).read_text("utf-8"),
    )
    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty()).orderBy(
        "doc_id", F.xxhash64("text")
    )
    blocks = texts.mapInArrow(
        partial(_encode_shard, encoder, end_id, block_ids), BLOCK_SCHEMA
    )
    # Rows are megabytes in size, so Parquet must check its buffer size after every row.
    options = {
        "parquet.enable.dictionary": "false",
        "parquet.page.size.row.check.min": "1",
    }
    blocks.write.options(**options).parquet(output_dir, compression="none")


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one row per stored document: doc_id, start (offset in the full stream), n_tokens and ids.

    ``ids`` is a binary column of little-endian unsigned 32-bit integers. A corrupt block fails the read.
    """
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(input_dir)
    # There is only one row per file, so the running total can be computed in a single task and broadcast.
    shard_sizes = (
        blocks.select("shard", F.explode("lengths"))
        .groupBy("shard")
        .agg(F.sum("col").alias("ids"))
    )
    shard_offset = F.sum("ids").over(Window.orderBy("shard")) - F.col("ids")
    blocks_with_offsets = blocks.join(
        F.broadcast(shard_sizes.select("shard", shard_offset.alias("earlier"))), "shard"
    )
    blocks_with_offsets = blocks_with_offsets.select(
        (F.col("earlier") + F.col("offset")).alias("start"),
        "doc_ids",
        "lengths",
        "payload",
    )
    return blocks_with_offsets.mapInArrow(
        _decode_blocks, "doc_id long, start long, n_tokens long, ids binary"
    )


def _encode_shard(
    encoder: WorkerSingleton[TextEncoder],
    end_id: int,
    block_ids: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def tokenize_documents() -> Iterator[tuple[int | None, np.ndarray]]:
        for batch in split_batches_by_size(batches, encoder.get().batch_bytes):
            ids, lengths = encoder.get().encode(batch["text"])
            sequences = np.split(
                np.insert(ids, lengths.cumsum(), end_id), (lengths + 1).cumsum()[:-1]
            )
            yield from zip(batch["doc_id"].to_pylist(), sequences)

    offset = 0
    for block_index, block in enumerate(
        _group_into_blocks(tokenize_documents(), block_ids)
    ):
        doc_ids, sequences = zip(*block)
        lengths = [len(ids) for ids in sequences]
        yield pa.record_batch(
            {
                "shard": pa.array([TaskContext.get().partitionId()], pa.int32()),
                "block": pa.array([block_index], pa.int32()),
                "offset": [offset],
                "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
                "lengths": [lengths],
                "payload": [encode_block(np.concatenate(sequences))],
            }
        )
        offset += sum(lengths)


def _group_into_blocks(
    documents: Iterator[tuple[int | None, np.ndarray]], block_ids: int
) -> Iterator[list[tuple]]:
    block, num_tokens = [], 0
    for doc_id, ids in documents:
        block.append((doc_id, ids))
        num_tokens += len(ids)
        if num_tokens >= block_ids:
            yield block
            block, num_tokens = [], 0
    if block:
        yield block


def _decode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in batch.to_struct_array():
            ids, lengths = (
                decode_block(block["payload"].as_py()).astype(ID_TYPE),
                block["lengths"].values,
            )
            offsets = lengths_to_offsets(lengths.to_numpy())
            if offsets[-1] != len(ids):
                raise ValueError(
                    "the lengths of a token block do not add up to its ids"
                )
            yield pa.record_batch(
                {
                    "doc_id": block["doc_ids"].values,
                    "start": block["start"].as_py() + offsets[:-1],
                    "n_tokens": lengths,
                    "ids": pa.array(
                        [
                            ids[start:stop].tobytes()
                            for start, stop in pairwise(offsets)
                        ],
                        pa.binary(),
                    ),
                }
            )
