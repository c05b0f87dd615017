"""Aggregates of an ``amount`` column that can be merged and updated incrementally without rescanning the source.

Each aggregate has payment_count, amount_count and total_amount, which is null exactly when amount_count is 0.
Any other non-key column is a count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwright.operators.grouping import union_all

_TOTAL_TYPE = "decimal(24,2)"


def aggregate_amounts(
    df: DataFrame, keys: Sequence[str], **counted: Column
) -> DataFrame:
    """Aggregate amounts per key. Each keyword argument adds a column counting the rows that match its condition."""
    return df.groupBy(*keys).agg(
        F.count("*").alias("payment_count"),
        F.count("amount").alias("amount_count"),
        F.sum("amount").cast(_TOTAL_TYPE).alias("total_amount"),
        *(F.count_if(condition).alias(name) for name, condition in counted.items()),
    )


def merge_totals(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge partial totals per key, dropping keys with no remaining payments."""
    merged_df = totals.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in totals.columns if name not in keys)
    )
    total_amount = F.when(
        F.col("amount_count") > 0, F.col("total_amount").cast(_TOTAL_TYPE)
    )
    return merged_df.filter("payment_count > 0").withColumn(
        "total_amount", total_amount
    )


def update_totals(
    totals: DataFrame,
    keys: Sequence[str],
    added_df: DataFrame,
    retracted_df: DataFrame,
    **counted: Column,
) -> DataFrame:
    """Update totals incrementally by adding new rows and retracting previously counted ones."""
    additions, retractions = (
        aggregate_amounts(df, keys, **counted) for df in (added_df, retracted_df)
    )
    retractions = retractions.withColumns(
        {name: -F.col(name) for name in retractions.columns if name not in keys}
    )
    return merge_totals(
        union_all([totals.select(additions.columns), additions, retractions]), keys
    )
