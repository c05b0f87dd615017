"""Joins that handle skewed keys.

Spark broadcasts a side that it has measured to be small; otherwise it shuffles both, and adaptive query
execution (AQE) splits skewed partitions. :func:`salted_lookup` handles skew without relying on AQE.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwright.session import get_shuffle_partitions

# Use several salts per task so that hash partitioning distributes them more evenly.
SALTS_PER_TASK = 8

# Maximum Bloom filter size in :func:`prefilter_by_key`, in 64-bit words, regardless of the key count.
SIEVE_WORDS = 2**20
# Types with bytewise equality, which guarantees that equal keys have equal hashes.
PREFILTER_KEY_TYPES = ("string", "bigint", "int")


def prepare_for_skew_join(per_key: DataFrame, on: Sequence[str]) -> DataFrame:
    """Prepare an aggregate for a join so that AQE can split skewed partitions on the other side.

    Spark splits a skewed partition only if both sides come directly from the join's own shuffle. An
    aggregate is already partitioned by its key and would skip that shuffle. Applying an identity expression
    to the join key forces the shuffle, and costs nothing if the aggregate is broadcast instead.
    """
    return per_key.withColumns({name: F.least(name, name) for name in on})


def lookup(
    rows: DataFrame, per_key: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join potentially skewed rows to a per-key aggregate."""
    return rows.join(prepare_for_skew_join(per_key, on), list(on), how)


def salted_lookup(
    rows: DataFrame,
    per_key: DataFrame,
    on: Sequence[str],
    spread_by: str,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Run a left :func:`lookup`, salting hot keys (including null) by ``spread_by`` to spread them over all tasks.

    AQE detects skew by size in bytes, so it misses hot keys whose rows compress well. This counts rows per key
    in ``rows``, or in ``counted``, an optional DataFrame with the same keys that is cheaper to read. A key is hot
    if it exceeds one task's share of the rows, so there are fewer hot keys than tasks, and only they are broadcast.
    """
    n_tasks = get_shuffle_partitions(rows.sparkSession)
    counts = (
        (rows if counted is None else counted)
        .groupBy(F.struct(*on).alias("_hot"))
        .count()
    )
    hot_keys = F.broadcast(
        counts.filter(
            F.col("count") * n_tasks > counts.agg(F.sum("count")).scalar()
        ).select("_hot")
    )
    rows, per_key = (df.withColumn("_key", F.struct(*on)) for df in (rows, per_key))
    rows, per_key = (
        df.join(hot_keys, F.col("_key") == F.col("_hot"), "left")
        for df in (rows, per_key)
    )
    n_salts = F.when(F.col("_hot").isNull(), 1).otherwise(n_tasks * SALTS_PER_TASK)
    rows = rows.withColumn("_salt", F.pmod(F.hash(spread_by), n_salts)).drop(
        "_key", "_hot"
    )
    per_key = per_key.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    ).drop("_key", "_hot")
    return rows.join(per_key, [*on, "_salt"], "left").drop("_salt")


def flag_matches(
    rows: DataFrame, column: str, keys: DataFrame, flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` indicating whether ``column`` is in ``keys``, a single column of distinct values."""
    flagged_keys = keys.toDF(column).withColumn(flag_col, F.lit(True))
    return lookup(rows, flagged_keys, [column]).select(
        *rows.columns, F.col(flag_col).isNotNull().alias(flag_col)
    )


def distinct_keys(rows: DataFrame, column: str, name: str | None = None) -> DataFrame:
    """Return the distinct non-null values of a column. Each partition is deduplicated before the shuffle."""
    return rows.select(F.col(column).alias(name or column)).dropna().distinct()


def semi_join(rows: DataFrame, other_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` is in ``other_df``. If that side is small, ``rows`` is not shuffled."""
    return lookup(rows, distinct_keys(other_df, key), [key], "left_semi").select(
        rows.columns
    )


def prefilter_by_key(
    rows: DataFrame, other_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows, without shuffling them, into possible ``key`` matches in ``other_df`` and definite non-matches.

    Only the possible matches need an exact join. Uses a broadcast Bloom filter of bounded size: more keys
    raise the false positive rate, but there are no false negatives.
    """
    key_type = dict(rows.dtypes)[key]
    if key_type not in PREFILTER_KEY_TYPES or key_type != dict(other_df.dtypes)[key]:
        return rows, rows.limit(0)
    key_hash = F.xxhash64(key)
    word_index = F.pmod(key_hash, F.lit(SIEVE_WORDS))
    positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (40, 46, 52)
    )
    mask = reduce(
        Column.bitwiseOR,
        (F.call_function("shiftleft", F.lit(1).cast("long"), pos) for pos in positions),
    )
    bloom_filter = other_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    probed_df = rows.join(
        F.broadcast(bloom_filter), word_index == F.col("_word"), "left"
    )
    may_match = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return probed_df.filter(may_match).select(rows.columns), probed_df.filter(
        ~may_match
    ).select(rows.columns)


def filter_by_key_range(rows: DataFrame, other_df: DataFrame, key: str) -> DataFrame:
    """Filter rows to the min/max range of ``key`` in ``other_df``. The predicate is pushed down to Parquet scans."""
    min_key, max_key = other_df.agg(F.min(key), F.max(key)).first()
    return rows.filter(F.col(key).between(min_key, max_key))


def not_in(rows: DataFrame, column: str, excluded_df: DataFrame) -> DataFrame:
    """Apply SQL's ``column NOT IN (excluded_df)`` for a single-column exclusion list of any size.

    An empty list keeps every row, a list containing null keeps none, and any other keeps the rows
    with a non-null value that is not in the list. Spark's own ``NOT IN`` always broadcasts the list; this
    handles the two special cases with a scalar subquery and the rest with a regular anti join.
    """
    excluded_df = excluded_df.toDF(column)
    has_null = excluded_df.agg(F.bool_or(F.col(column).isNull())).scalar()
    is_empty = has_null.isNull()
    eligible = is_empty | (~has_null & F.col(column).isNotNull())
    return lookup(
        rows.filter(eligible), distinct_keys(excluded_df, column), [column], "left_anti"
    ).select(rows.columns)
