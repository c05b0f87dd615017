"""Schema and data profiling for the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwright.operators.grouping import union_all
from cardwright.operators.profiles import (
    estimated_column_counts,
    exact_column_counts,
    compute_key_coverage,
    count_references,
    table_size,
)
from cardwright.plans.entities import get_parent_keys
from cardwright.sources.catalog import FEEDS
from cardwright.sources.inputs import Folders, read_store, read_tables


def profile_tables(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """List the stored tables with their row and column counts."""
    return union_all(map(table_size, read_store(spark, input_dir).values()))


def profile_columns(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """Profile every stored column with exact null and distinct counts.

    column_key is PRI for a primary key and MUL for a foreign key. Nullability is as declared, not as observed.
    """
    return union_all(map(exact_column_counts, read_store(spark, input_dir).values()))


def approx_column_cardinality(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """Estimate the cardinality of every stored column, for tables too large to profile exactly."""
    return union_all(
        map(estimated_column_counts, read_store(spark, input_dir).values())
    )


def profile_foreign_keys(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """Count the matched, null and orphan rows for each foreign key of the payments table."""
    tables = read_store(spark, input_dir)
    payments = tables["payments"]
    return union_all(
        count_references(payments, fk, get_parent_keys(tables[fk.parent]))
        for fk in payments.spec.foreign_keys
    )


def discover_foreign_keys(
    spark: SparkSession, input_dir: Folders, *, min_coverage: float = 0.5
) -> DataFrame:
    """Infer foreign keys from the data in the stored tables and feeds.

    A string or bigint column is reported with each table whose ids cover at least ``min_coverage`` of the
    column's distinct values. These are the relationships in the ER diagram, whether declared or not.
    """
    stored_tables = read_store(spark, input_dir)
    feeds = read_tables(spark, input_dir, *FEEDS)
    parent_keys = {
        name: get_parent_keys(table) for name, table in stored_tables.items()
    }
    return compute_key_coverage(
        [*stored_tables.values(), *feeds.values()], parent_keys
    ).filter(F.col("coverage") >= min_coverage)
