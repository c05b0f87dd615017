"""Deduplicate and count rows with aggregations, so hot keys are partially aggregated before the shuffle."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def get_latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Return the latest row for each key according to ``order_by``."""
    values = F.struct(*(name for name in df.columns if name not in key_cols))
    latest_rows = df.groupBy(*key_cols).agg(
        F.max_by(values, F.struct(*order_by)).alias("_last")
    )
    return latest_rows.select(
        *(name if name in key_cols else f"_last.{name}" for name in df.columns)
    )


def deduplicate_feed(feed: DataFrame) -> DataFrame:
    """Deduplicate a change feed by ``seq_no``."""
    return feed.dropDuplicates(["seq_no"])


def count_rows(dfs_by_name: Mapping[str, Sequence[DataFrame]]) -> DataFrame:
    """Return a single row with one column per name, holding the total row count of that name's DataFrames."""
    labels = union_all(
        df.select(F.lit(name).alias("label"))
        for name, dfs in dfs_by_name.items()
        for df in dfs
    )
    return labels.agg(
        *(F.count_if(F.col("label") == name).alias(name) for name in dfs_by_name)
    )
