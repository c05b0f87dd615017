"""Duplicate cardholder detection (entity resolution).

Pairwise comparison is avoided by generating match keys that two records share if and only if a rule matches
them. Duplicate groups are the connected components of the shared-key graph. Two strings that differ by one typo
share a variant with at most one character deleted from each, which reduces fuzzy matching to an equality check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwright.functions.parsing import matches
from cardwright.functions.text import folded
from cardwright.operators.graph import connected_components, build_star_edges
from cardwright.operators.grouping import union_all
from cardwright.operators.joins import lookup
from cardwright.session import get_shuffle_partitions
from cardwright.sources.catalog import CARDHOLDERS
from cardwright.sources.inputs import Folders, read_rows
from cardwright.sources.scratch import materialize

_NON_NAME_CHARS_PATTERN = r"[^\p{L}\p{M}\p{N}]+"
# These rules are prone to false positives, so their matches need closer review.
WEAK_MATCH_RULES = ("name_only", "shared_mailbox")


def match_duplicate_cardholders(
    spark: SparkSession, input_dir: Folders, *, names_per_person: int = 3
) -> DataFrame:
    """Group likely duplicate cardholders for review before the migration.

    Returns each matched cardholder with the group id (the smallest id in the group), the group size and the
    matching rules in ``evidence``, one or more of:

    * same_mailbox: the same email address, ignoring case, separators and a ``+tag``;
    * similar_name: names at most one typo apart, and the same email local part at any domain;
    * similar_mailbox: the same name, and different addresses one typo apart with the same digits;
    * shared_mailbox: an address used with more than ``names_per_person`` names, e.g. an office or placeholder address;
    * name_only: similar names, where one record has no address to confirm or rule out the match.

    The last two rules are weak. ``core_id`` identifies the subgroup connected by strong rules alone, and is null
    for a cardholder with only weak matches. Adding cardholders can grow a group but never split it.
    """
    cardholders = read_rows(spark, input_dir, CARDHOLDERS)
    # Exploding variants multiplies the row count, so repartition even a small table to use all tasks.
    normalized = materialize(_normalize_cardholders(cardholders)).repartition(
        get_shuffle_partitions(spark), "id"
    )
    rule_matches = (
        _match_by_mailbox(normalized, names_per_person),
        _match_by_similar_name(normalized),
        _match_by_name_only(normalized),
        _match_by_mailbox_typo(normalized),
    )
    match_keys = union_all(rule_matches).select(
        F.col("id").alias("node"), F.struct("rule", "key").alias("link")
    )
    edges = materialize(
        build_star_edges(materialize(match_keys))
        .select("node", "hub", "link.rule")
        .distinct()
    )

    evidence = edges.groupBy("node").agg(
        F.array_join(F.sort_array(F.collect_set("rule")), ",").alias("evidence")
    )
    core_components = connected_components(
        edges.filter(~F.col("rule").isin(*WEAK_MATCH_RULES)).drop("rule")
    )
    return (
        connected_components(edges.drop("rule"))
        .join(evidence, "node")
        .join(
            core_components.selectExpr("node", "component AS core_id"), "node", "left"
        )
        .selectExpr(
            "node AS id",
            "component AS group_id",
            "size AS group_size",
            "core_id",
            "evidence",
        )
        .join(cardholders, "id")
    )


def _normalize_cardholders(cardholders: DataFrame) -> DataFrame:
    """Return each cardholder's id with a normalized full name and mailbox. Invalid values become null."""
    first_name, surname = (
        F.regexp_replace(folded(F.col(column)), _NON_NAME_CHARS_PATTERN, "")
        for column in ("first_name", "surname")
    )
    email = F.regexp_replace(folded(F.col("email")), r"\s+at\s+", "@")
    local_part = F.regexp_replace(F.substring_index(email, "@", 1), r"\+.*|[._-]", "")
    mailbox = F.concat(local_part, F.lit("@"), F.substring_index(email, "@", -1))
    return cardholders.select(
        "id",
        F.when(
            (first_name != "") & (surname != ""), F.concat_ws(" ", first_name, surname)
        ).alias("name"),
        F.when(matches(email, r"[^@\s]+@[^@\s]+"), mailbox).alias("mailbox"),
    )


def _match_by_mailbox(cardholders: DataFrame, names_per_person: int) -> DataFrame:
    mailbox_counts = cardholders.groupBy("mailbox").agg(
        F.count_distinct("name").alias("names"), F.count("*").alias("people")
    )
    rule = F.when(F.col("names") > names_per_person, "shared_mailbox").otherwise(
        "same_mailbox"
    )
    matched = lookup(
        cardholders, mailbox_counts.filter("people > 1"), ["mailbox"], "inner"
    )
    return matched.select("id", rule.alias("rule"), F.col("mailbox").alias("key"))


def _match_by_similar_name(cardholders: DataFrame) -> DataFrame:
    """Match similar names per email local part, so records with other local parts cannot affect a match."""
    cardholders = _filter_duplicated_values(
        cardholders.withColumn("account", F.substring_index("mailbox", "@", 1)),
        "account",
    )
    variants = cardholders.select("id", "account", _explode_deletion_variants("name"))
    return _find_shared_keys(
        "similar_name",
        variants.withColumn("key", F.concat_ws("@", "account", "key")),
        F.lit(True),
    )


def _match_by_name_only(cardholders: DataFrame) -> DataFrame:
    return _find_shared_keys(
        "name_only",
        cardholders.select("id", "mailbox", _explode_deletion_variants("name")),
        F.bool_or(F.isnull("mailbox")),
    )


def _match_by_mailbox_typo(cardholders: DataFrame) -> DataFrame:
    """Match similar mailboxes per name. Digits must be equal, since they distinguish people with the same name."""
    variants = _filter_duplicated_values(cardholders, "name").select(
        "id", "name", "mailbox", _explode_deletion_variants("mailbox")
    )
    match_key = F.concat_ws(
        " ", "name", F.regexp_replace("mailbox", "[^0-9]", ""), "key"
    )
    mailboxes_differ = F.min(F.xxhash64("mailbox")) != F.max(F.xxhash64("mailbox"))
    return _find_shared_keys(
        "similar_mailbox", variants.withColumn("key", match_key), mailboxes_differ
    )


def _filter_duplicated_values(df: DataFrame, column: str) -> DataFrame:
    return lookup(
        df, df.groupBy(column).count().filter("count > 1"), [column], "left_semi"
    )


def _find_shared_keys(
    rule: str, variants: DataFrame, agg_condition: Column
) -> DataFrame:
    """Return the id, rule and key of rows whose key is shared by multiple ids and satisfies ``agg_condition``.

    Nearly all variants are unique. They are filtered out by hash, since hashes are far cheaper to shuffle.
    """
    hashed = variants.withColumn("key_hash", F.struct(F.xxhash64("key"), F.hash("key")))
    is_shared = F.min(F.xxhash64("id")) != F.max(F.xxhash64("id"))
    shared_hashes = materialize(
        hashed.groupBy("key_hash")
        .agg((is_shared & agg_condition).alias("wanted"))
        .filter("wanted")
    )
    return hashed.join(shared_hashes, "key_hash", "left_semi").select(
        "id", F.lit(rule).alias("rule"), "key"
    )


def _explode_deletion_variants(column: str) -> Column:
    """Generate one ``key`` row for the original string and one for each single-character deletion."""
    positions = F.sequence(F.lit(1), F.length(column) + 1)
    return F.explode(
        F.transform(positions, lambda pos: F.overlay(column, F.lit(""), pos, 1))
    ).alias("key")
