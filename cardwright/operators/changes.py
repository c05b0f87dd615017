"""Batch inserts, updates and deletes. Each operation returns the new table state without writing it."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwright.operators.grouping import union_all
from cardwright.operators.joins import (
    distinct_keys,
    lookup,
    semi_join,
    prefilter_by_key,
)
from cardwright.sources.specs import Table, TableSpec


def conform_to_schema(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast ``df`` to the table schema. Missing columns are filled with null and unknown columns are rejected."""
    input_cols = {
        name: (
            F.col(name)
            if dtype == spec.column(name).type
            else _converted(F.col(name), spec, name)
        )
        for name, dtype in df.dtypes
    }
    return df.select(
        *(
            input_cols.get(c.name, F.lit(None).cast(c.type)).alias(c.name)
            for c in spec.columns
        )
    )


def insert_rows(table: Table, df: DataFrame) -> Table:
    """Append rows, filling missing columns with null."""
    return table.with_rows(table.rows.unionByName(conform_to_schema(df, table.spec)))


def upsert_rows(table: Table, df: DataFrame) -> Table:
    """Replace rows with matching keys and insert the rest. Keys must be unique in ``df``."""
    unchanged = table.with_rows(
        table.rows.join(df.select(table.key), table.key, "left_anti")
    )
    return insert_rows(unchanged, df)


def apply_patches(
    df: DataFrame, patches: Sequence[DataFrame], key_cols: Sequence[str]
) -> DataFrame:
    """Return each key's rows from the first patch containing it, falling back to ``df``. Matching is null-safe."""
    ranked = union_all(
        patch.withColumn("_age", F.lit(age)) for age, patch in enumerate(patches)
    )
    ranked, df = (
        frame.withColumn("_key", F.struct(*key_cols)) for frame in (ranked, df)
    )
    min_ages = ranked.groupBy("_key").agg(F.min("_age").alias("_age"))
    latest_rows = (
        ranked
        if len(patches) == 1
        else ranked.join(min_ages, ["_key", "_age"], "left_semi")
    )
    return (
        df.join(min_ages, "_key", "left_anti")
        .unionByName(latest_rows.drop("_age"))
        .drop("_key")
    )


def update_where(
    table: Table, condition: Column, values: Mapping[str, Column]
) -> Table:
    """Update columns where ``condition`` is true. All expressions are evaluated against the original row."""
    assignments = {
        name: F.when(condition, _converted(value, table.spec, name)).otherwise(
            F.col(name)
        )
        for name, value in values.items()
    }
    return table.with_rows(table.rows.withColumns(assignments))


def update_by_key(table: Table, updates: DataFrame) -> Table:
    """Update rows by key with the column values in ``updates``, including nulls.

    Unmatched keys are ignored. Multiple updates for the same existing row fail the job.
    """
    columns = [name for name in updates.columns if name != table.key]
    per_key = updates.groupBy(table.key).agg(
        F.first(F.struct(*columns)).alias("_new"), F.count("*").alias("_changes")
    )
    duplicate_error = F.raise_error(
        F.concat(F.lit(f"several changes for {table.name} row "), F.col(table.key))
    )
    is_matched = F.when(F.col("_changes") > 1, duplicate_error).otherwise(
        F.col("_changes") == 1
    )
    joined = Table(table.spec, table.rows.join(per_key, table.key, "left"))
    return update_where(
        joined, is_matched, {name: F.col("_new")[name] for name in columns}
    )


def delete_where(table: Table, condition: Column) -> tuple[Table, DataFrame]:
    """Delete rows matching ``condition`` and return (updated table, deleted rows). A null condition keeps the row."""
    return table.with_rows(
        table.rows.filter(~condition.eqNullSafe(True))
    ), table.rows.filter(condition)


def delete_keys(table: Table, keys: DataFrame) -> tuple[Table, DataFrame]:
    """Delete rows by key and return (updated table, deleted rows). Null, unmatched and duplicate keys are no-ops."""
    unique_keys = distinct_keys(keys.toDF(table.key), table.key)
    candidates, unmatched = prefilter_by_key(
        table.rows, keys.toDF(table.key), table.key
    )
    remaining = table.with_rows(
        unmatched.unionByName(candidates.join(unique_keys, table.key, "left_anti"))
    )
    return remaining, candidates.join(unique_keys, table.key, "left_semi")


def flag_duplicate_keys(
    df: DataFrame,
    key: str,
    order_col: str,
    is_eligible: Column,
    existing_df: DataFrame | None = None,
    join: Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame] = lookup,
) -> DataFrame:
    """Add a ``key_taken`` flag for rows whose key would already exist if inserted in ``order_col`` order.

    A key exists if it appears in ``existing_df`` or in an earlier eligible row, so a row rejected for another
    reason doesn't block a later one. ``join`` is used to join each key's first occurrence back to ``df``.
    """
    # Keys from existing rows are identified by a null order_col.
    occurrences = [df.filter(is_eligible).select(key, order_col)]
    if existing_df is not None:
        candidates, _ = prefilter_by_key(existing_df.select(key), df, key)
        occurrences.append(semi_join(candidates, df, key))
    first_occurrences = (
        union_all(occurrences)
        .groupBy(key)
        .agg(
            F.min(order_col).alias("_first"),
            F.bool_or(F.isnull(order_col)).alias("_stored"),
        )
    )
    is_duplicate = (F.col("_stored") | (F.col(order_col) > F.col("_first"))).eqNullSafe(
        True
    )
    return join(df, first_occurrences, [key]).select(
        *df.columns, is_duplicate.alias("key_taken")
    )


def _converted(value: Column, spec: TableSpec, name: str) -> Column:
    """Cast a value to the column's type. An invalid cast fails the job even when ANSI mode is off."""
    column = spec.column(name)
    cast_value = value.try_cast(column.type)
    cast_error = F.raise_error(
        F.lit(f"a value for {spec.name}.{name} doesn't fit {column.type}")
    )
    return F.coalesce(cast_value, F.when(value.isNotNull(), cast_error))
