"""Exact token counting with a finite-state transducer, without materializing tokens.

Texts are split into chunks at arbitrary byte offsets. Each chunk is independently reduced to a state map, which
maps every possible entry state of the transducer to an exit state and the number of tokens emitted.
State map composition is associative, so a parallel prefix scan turns the maps into running counts.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwright.llm.batches import WorkerSingleton
from cardwright.llm.corpus import KEY_FIELD, document_key, text_or_empty
from cardwright.llm.transducer import (
    START_STATE,
    CountingTransducer,
    read_bpe_rules,
    state_number,
)
from cardwright.operators.joins import lookup
from cardwright.sources.scratch import materialize

CHUNK_BYTES = 8192
CHUNKS_PER_BLOCK = 512
MAX_TEXT_BYTES = 2**31
# Bytes of preceding context passed to each chunk, many times more than a state can have pending.
CONTEXT_BYTES = 1024


def count_tokens(
    docs: DataFrame, tokenizer_path: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Return doc_id, n_bytes (UTF-8) and n_tokens for each input row. Counts match the ``tokenizers`` library.

    The tokenizer must be a byte-level BPE. No special tokens are added, and each one already in a text counts as
    one token. Null and empty texts have zero bytes and zero tokens. Very long texts are distributed across tasks.
    Null ids and duplicate rows are allowed, and other columns are ignored. Empty input returns an empty result.
    """
    chunk_counts = running_token_counts(docs, tokenizer_path, chunk_bytes)
    num_special_tokens = F.max("section")
    totals = (
        chunk_counts.filter("is_last")
        .groupBy("key")
        .agg((F.sum("tokens") + num_special_tokens).alias("n_tokens"))
    )
    sizes = docs.select(
        document_key(), F.octet_length(text_or_empty()).cast("long").alias("n_bytes")
    )
    return lookup(sizes, totals, ["key"]).select("key.doc_id", "n_bytes", "n_tokens")


def running_token_counts(
    docs: DataFrame, tokenizer_path: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Return the section's cumulative token count at the end of each chunk, for each distinct document.

    Sections are the spans of text between special tokens. Output columns are key, section, chunk, is_last and tokens.
    The prefix scan has two levels: over the chunks of each block, then over the blocks of each section.
    """
    merges, special_tokens = read_bpe_rules(tokenizer_path)
    transducer = WorkerSingleton(docs.sparkSession, CountingTransducer, merges)
    texts = docs.select(document_key(), text_or_empty())
    is_long = F.octet_length("text") > chunk_bytes * CHUNKS_PER_BLOCK
    short_text_chunks = _split_into_chunks(
        texts.filter(~is_long), special_tokens, chunk_bytes
    )
    long_text_chunks = _split_into_chunks(
        texts.filter(is_long), special_tokens, chunk_bytes
    ).repartition("key", "section", "chunk")
    state_maps = short_text_chunks.union(long_text_chunks).mapInArrow(
        partial(_compute_state_maps, transducer),
        f"{KEY_FIELD}, section int, chunk int, chunks int, "
        "moves array<struct<entry int, move struct<state int, tokens long>>>",
    )

    section_cols = ["key", "section", "chunks"]
    sorted_maps = F.sort_array(F.collect_set(F.struct("chunk", "moves")))["moves"]
    blocks = state_maps.groupBy(
        *section_cols, (F.col("chunk") / CHUNKS_PER_BLOCK).cast("int").alias("block")
    ).agg(
        F.transform(
            sorted_maps, lambda transitions: F.map_from_entries(transitions)
        ).alias("maps")
    )
    blocks = materialize(_prefix_scan(blocks, CHUNKS_PER_BLOCK))

    maps_by_block = F.map_from_entries(
        F.collect_list(F.struct("block", F.element_at("maps", -1)))
    )
    sections = (
        blocks.filter(F.col("chunks") > CHUNKS_PER_BLOCK)
        .groupBy(*section_cols)
        .agg(maps_by_block.alias("maps"))
    )
    sorted_maps = F.array_sort(
        F.map_entries("maps"), lambda left, right: left["key"] - right["key"]
    )["value"]
    sections = _prefix_scan(
        sections.withColumn("maps", sorted_maps),
        MAX_TEXT_BYTES // (chunk_bytes * CHUNKS_PER_BLOCK),
    )
    # Use an outer explode: for an inner one Spark infers a filter that doubles in size at each level it is pushed down.
    block_entry_states = sections.select(
        *section_cols, F.posexplode_outer("maps")
    ).select(
        *section_cols,
        (F.col("pos") + 1).alias("block"),
        F.col("col")[state_number(START_STATE)].alias("before"),
    )

    initial_transition = _make_transition(
        F.lit(state_number(START_STATE)), F.lit(0).cast("long")
    )
    chunk_index = F.col("block") * CHUNKS_PER_BLOCK + F.col("pos")
    token_count = _compose_transition(
        F.when(F.col("block") == 0, initial_transition).otherwise(F.col("before")),
        F.col("col"),
    )["tokens"]
    lookback_error = F.raise_error(
        f"the tokenizer looks back over more than {CONTEXT_BYTES} bytes"
    )
    return (
        blocks.join(block_entry_states, [*section_cols, "block"], "left")
        .select(*section_cols, "block", "before", F.posexplode("maps"))
        .select(
            "key",
            "section",
            chunk_index.alias("chunk"),
            (chunk_index == F.col("chunks") - 1).alias("is_last"),
            F.coalesce(token_count, lookback_error).alias("tokens"),
        )
    )


def _split_into_chunks(
    texts: DataFrame, special_tokens: Sequence[str], chunk_bytes: int
) -> DataFrame:
    """Split texts on special tokens, then into chunks of ``chunk_bytes``. An empty section yields one empty chunk."""
    pattern = "|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
    sections = F.split("text", pattern) if special_tokens else F.array("text")
    num_chunks = F.greatest(F.ceil(F.length("bytes") / chunk_bytes), F.lit(1)).cast(
        "int"
    )
    start = F.col("chunk") * chunk_bytes
    context_length = F.least(start, F.lit(CONTEXT_BYTES))
    return (
        texts.select("key", F.posexplode(sections).alias("section", "text"))
        .select(
            "key", "section", F.make_valid_utf8("text").cast("binary").alias("bytes")
        )
        .withColumn("chunk", F.explode(F.sequence(F.lit(0), num_chunks - 1)))
        .select(
            "key",
            "section",
            "chunk",
            num_chunks.alias("chunks"),
            F.substring("bytes", start - context_length + 1, context_length).alias(
                "before"
            ),
            F.substring("bytes", start + 1, chunk_bytes).alias("bytes"),
        )
    )


def _compute_state_maps(
    transducer: WorkerSingleton[CountingTransducer], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    transition_type = pa.struct(
        {
            "entry": pa.int32(),
            "move": pa.struct({"state": pa.int32(), "tokens": pa.int64()}),
        }
    )
    for batch in batches:
        state_maps = []
        for row in batch.select(
            ["before", "bytes", "chunk", "chunks"]
        ).to_struct_array():
            left_context, content, chunk_index, num_chunks = row.as_py().values()
            # A multi-byte character that spans a chunk boundary belongs to the chunk in which it ends.
            decode = codecs.getincrementaldecoder("utf-8")("ignore").decode
            state_maps.append(
                transducer.get().state_map(
                    decode(left_context), decode(content), chunk_index == num_chunks - 1
                )
            )
        yield batch.drop_columns(["before", "bytes"]).append_column(
            "moves", pa.array(state_maps, pa.list_(transition_type))
        )


def _prefix_scan(df: DataFrame, max_length: int) -> DataFrame:
    """Compose the state maps in the ``maps`` array with an inclusive prefix scan (Hillis and Steele, 1986)."""
    for level in range(max_length.bit_length()):
        df = df.withColumn("maps", _compose_at(2**level))
    return df


def _compose_at(distance: int) -> Column:
    def compose(state_map: Column, index: Column) -> Column:
        composed = F.transform_values(
            F.get("maps", index - distance),
            lambda _, transition: _compose_transition(transition, state_map),
        )
        return F.when(index < distance, state_map).otherwise(composed)

    return F.transform("maps", compose)


def _compose_transition(transition: Column, state_map: Column) -> Column:
    next_transition = state_map[transition["state"]]
    return _make_transition(
        next_transition["state"], transition["tokens"] + next_transition["tokens"]
    )


def _make_transition(state: Column, token_count: Column) -> Column:
    return F.struct(state.alias("state"), token_count.alias("tokens"))
