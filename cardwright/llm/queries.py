"""Corpus jobs with production settings. Each takes a session and an input directory and returns a per-row report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwright.llm.corpus import (
    document_key,
    in_fold,
    read_table,
    get_tokenizer_path,
    extract_words,
)
from cardwright.llm.decontamination import find_overlaps
from cardwright.llm.language_id import identify_languages, fit_language_profiles
from cardwright.llm.lm_scoring import score_texts, train_language_model
from cardwright.llm.mixing import MixConfig, count_copies
from cardwright.llm.quality import score_quality
from cardwright.llm.simhash import cluster_near_duplicates
from cardwright.llm.substring_dedup import remove_repeated_passages
from cardwright.llm.token_counts import count_tokens
from cardwright.llm.token_files import read_token_files, write_token_files
from cardwright.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from cardwright.operators.joins import lookup
from cardwright.sources.scratch import new_temp_location

COUNTING_TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024
TRAINING_TOKENIZER = "word_bpe_49k.json"
END_ID = 1
TRAINING_MIX = MixConfig(weights=(5, 2, 1), budget=1.5, max_rate=2)
URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)
# Advertising, gambling, drug and adult keywords. A URL containing one is labeled as spam for the template tree.
SPAM_WORDS = (
    "ads",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "viagra",
    "xxx",
)
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MIN_QUALITY = 0.5


def document_token_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    counts = count_tokens(
        read_table(spark, input_dir, "documents"),
        get_tokenizer_path(COUNTING_TOKENIZER),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def benchmark_contamination(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of matched benchmark items and longest overlap in tokens."""
    docs = read_table(spark, input_dir, "documents")
    overlaps = find_overlaps(docs, read_table(spark, input_dir, "benchmark"))
    overlap_stats = overlaps.groupBy("key").agg(
        F.count_distinct("item_id").alias("n_items"), F.max("length").alias("longest")
    )
    return lookup(docs.select(document_key()), overlap_stats, ["key"]).select(
        "key.doc_id",
        F.col("longest").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        F.coalesce("longest", F.lit(0)).cast("long").alias("longest_overlap"),
    )


def document_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are held out of training to measure accuracy."""
    docs = read_table(spark, input_dir, "documents")
    held_out = in_fold(2, folds=4)
    predictions = identify_languages(
        docs, fit_language_profiles(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def stored_token_index(
    spark: SparkSession, input_dir: str, token_dir: str | None = None
) -> DataFrame:
    """Write the documents as compressed token ids, then read back each document's offset, length and checksum."""
    return write_and_index_tokens(read_table(spark, input_dir, "documents"), token_dir)


def write_and_index_tokens(docs: DataFrame, token_dir: str | None = None) -> DataFrame:
    """Write token files and read back their index. ``token_dir`` defaults to a new temporary path in shared storage."""
    token_dir = token_dir or str(new_temp_location(docs.sparkSession))
    write_token_files(
        docs,
        token_dir,
        get_tokenizer_path(TRAINING_TOKENIZER),
        END_ID,
        word_by_word=True,
    )
    stored_tokens = read_token_files(docs.sparkSession, token_dir)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def repeated_passage_removal(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's number of words in repeated 35-word spans, and a digest of the remaining words."""
    cleaned = remove_repeated_passages(read_table(spark, input_dir, "documents"))
    digest = F.sha2(F.concat_ws(" ", extract_words(F.col("text"))), 256)
    return cleaned.select("doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))


def source_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, with its source's size and target."""
    copy_counts = count_copies(read_table(spark, input_dir, "documents"), TRAINING_MIX)
    sampled_words = F.col("size") * F.col("copies")
    return copy_counts.select(
        "row.doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "copies",
    )


def url_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each page's allow or block decision, the matching rule and its learned path template."""
    is_spam = F.lower("url").rlike(f"(?<![a-z])({'|'.join(SPAM_WORDS)})(?![a-z])")
    return classify_urls(
        read_table(spark, input_dir, "pages"), URL_RULES, F.when(is_spam, True)
    )


def document_quality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag each document as kept if it meets the length, repetition and quality score thresholds."""
    scored = score_quality(read_table(spark, input_dir, "documents"))
    n_words = F.col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    )
    return scored.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & (F.col("quality") >= MIN_QUALITY)).alias("kept"),
        "quality",
    )


def language_model_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's log10 probability under unigram and neural models, both trained with a 10% holdout."""
    docs = read_table(spark, input_dir, "documents")
    held_out = in_fold(0, folds=10)
    model = train_language_model(docs.filter(~held_out))
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def simhash_components(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate cluster."""
    clusters = cluster_near_duplicates(read_table(spark, input_dir, "documents"))
    return clusters.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )
