"""Table profiling that combines schema metadata with statistics computed from the data."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwright.operators.grouping import union_all
from cardwright.operators.joins import distinct_keys
from cardwright.sources.specs import ColumnSpec, ForeignKey, Table, TableSpec

# 2**14 registers: at most 16 KB per sketch and a standard error of 0.8%.
SKETCH_PRECISION = 14


def table_size(table: Table) -> DataFrame:
    """Return a single row with table_name, row_count and column_count."""
    return table.rows.agg(
        F.lit(table.name).alias("table_name"),
        F.count("*").alias("row_count"),
        F.lit(len(table.spec.columns)).alias("column_count"),
    )


def describe(table: Table) -> DataFrame:
    """Return each column's metadata and the table's row count. For Parquet, the count comes from file footers."""
    return _aggregate_per_column(
        table,
        lambda column: [
            *_column_metadata(table.spec, column),
            F.count("*").alias("row_count"),
        ],
    )


def exact_column_counts(table: Table) -> DataFrame:
    """Return each column's metadata with exact null and distinct counts.

    Each column is read and shuffled separately. In a single aggregate, Spark would copy every row once per column.
    """
    return union_all(
        table.rows.agg(
            F.lit(table.name).alias("table_name"),
            F.lit(column.name).alias("column_name"),
            *_column_metadata(table.spec, column),
            F.count_if(F.isnull(column.name)).alias("null_count"),
            F.count_distinct(column.name).alias("distinct_count"),
        )
        for column in table.spec.columns
    )


def estimated_column_counts(table: Table) -> DataFrame:
    """Return each column's non-null count and approximate distinct count. Only HyperLogLog sketches are shuffled."""

    def build_metrics(column: ColumnSpec) -> list[Column]:
        # Hash first so the sketch accepts any type and counts empty strings, which it would otherwise skip.
        hashed = F.when(F.col(column.name).isNotNull(), F.xxhash64(column.name))
        estimate = F.hll_sketch_estimate(F.hll_sketch_agg(hashed, SKETCH_PRECISION))
        non_null_count = F.count(column.name)
        return [
            non_null_count.alias("non_null_count"),
            F.least(estimate, non_null_count).alias("approx_distinct"),
        ]

    return _aggregate_per_column(table, build_metrics)


def count_references(
    child: Table, foreign_key: ForeignKey, parent_keys: DataFrame
) -> DataFrame:
    """Return a single row counting the matched, null and orphaned child rows for a foreign key."""
    reference_counts = child.rows.groupBy(
        F.col(foreign_key.column).alias("reference")
    ).count()
    parents = distinct_keys(parent_keys.toDF("parent"), "parent")
    is_null = F.col("reference").isNull()
    is_matched = F.col("parent").isNotNull()
    is_orphan = ~is_null & ~is_matched

    def count_rows_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0))

    return reference_counts.join(
        parents, F.col("reference") == F.col("parent"), "left"
    ).agg(
        F.lit(foreign_key.name).alias("constraint_name"),
        F.lit(child.name).alias("table_name"),
        F.lit(foreign_key.column).alias("column_name"),
        F.lit(foreign_key.parent).alias("referenced_table_name"),
        F.lit(parent_keys.columns[0]).alias("referenced_column_name"),
        count_rows_where(is_matched).alias("matched_rows"),
        count_rows_where(is_null).alias("null_rows"),
        count_rows_where(is_orphan).alias("orphan_rows"),
        F.count_if(is_orphan).alias("orphan_keys"),
    )


def compute_key_coverage(
    tables: Iterable[Table], keys: Mapping[str, DataFrame]
) -> DataFrame:
    """For each non-primary-key string or bigint column, count its distinct values found in each of ``keys``.

    A single shuffle groups by value and collects the columns and keys that contain it (Kruse, Papenbrock
    and Naumann, "Scaling out the discovery of inclusion dependencies", 2015). The schema bounds both lists.
    """
    occurrences = [
        _tag_values_with_type(df).toDF("value").withColumn("parent", F.lit(name))
        for name, df in keys.items()
    ]
    for table in tables:
        names = [
            name
            for name in table.spec.value_names
            if table.spec.column(name).type in ("string", "bigint")
        ]
        tagged_df = _tag_values_with_type(table.rows.select(names))
        source = F.struct(F.lit(table.name).alias("table_name"), "column_name")
        occurrences.append(
            tagged_df.unpivot([], names, "column_name", "value").select(
                "value", source.alias("place")
            )
        )

    match_counts = {
        name: F.sum(F.when(F.array_contains("parents", name), F.col("count")))
        for name in keys
    }
    return (
        union_all(occurrences)
        .filter("value IS NOT NULL")
        .groupBy("value")
        .agg(
            *(
                F.sort_array(F.collect_set(name)).alias(f"{name}s")
                for name in ("place", "parent")
            )
        )
        .groupBy("places", "parents")
        .count()
        .select(F.inline("places"), "parents", "count")
        .groupBy("table_name", "column_name")
        .agg(
            F.sum("count").alias("distinct_values"),
            *(count.alias(name) for name, count in match_counts.items()),
        )
        .unpivot(
            ["table_name", "column_name", "distinct_values"],
            None,
            "referenced_table_name",
            "matched_values",
        )
        .withColumn("coverage", F.col("matched_values") / F.col("distinct_values"))
        .filter("matched_values > 0")
    )


def _tag_values_with_type(df: DataFrame) -> DataFrame:
    """Cast all values to strings prefixed with their type, so the string '7' doesn't match the number 7."""
    return df.select(
        *(
            F.concat(F.lit(dtype), F.col(name).cast("string")).alias(name)
            for name, dtype in df.dtypes
        )
    )


def _aggregate_per_column(
    table: Table, metrics_fn: Callable[[ColumnSpec], list[Column]]
) -> DataFrame:
    """Compute the metrics for all columns in a single pass and return one row per column."""
    structs = [
        F.struct(F.lit(column.name).alias("column_name"), *metrics_fn(column))
        for column in table.spec.columns
    ]
    metrics_df = table.rows.agg(F.array(*structs).alias("columns"))
    return metrics_df.select(F.lit(table.name).alias("table_name"), F.inline("columns"))


def _column_metadata(spec: TableSpec, column: ColumnSpec) -> list[Column]:
    key_types = {key.column: "MUL" for key in spec.foreign_keys} | {
        spec.primary_key: "PRI"
    }
    return [
        F.lit(spec.columns.index(column) + 1).alias("ordinal_position"),
        F.lit(column.type).alias("data_type"),
        F.lit("NO" if column.required else "YES").alias("is_nullable"),
        F.lit(key_types.get(column.name, "")).alias("column_key"),
    ]
