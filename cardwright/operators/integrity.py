"""Validation of table spec constraints, and placeholder rows for missing parents.

Each check returns its violations as a DataFrame. Jobs call :func:`validate_tables` and
:func:`validate_foreign_key` before writing; these trigger an action and raise on any violation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwright.errors import ConstraintViolation
from cardwright.operators.grouping import union_all
from cardwright.operators.joins import distinct_keys, lookup, prefilter_by_key
from cardwright.sources.specs import Table, TableSpec


def row_violation_conditions(spec: TableSpec) -> dict[str, Column]:
    """Map each row-level constraint name to the condition that is true when a row violates it."""
    missing = {
        f"missing_{c.name}": F.col(c.name).isNull() for c in spec.columns if c.required
    }
    too_long = {
        f"too_long_{c.name}": F.length(c.name) > c.max_length
        for c in spec.columns
        if c.max_length is not None
    }
    return missing | too_long


def first_matching_case(
    cases: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the name of the first true condition, or ``otherwise`` if none is true."""
    branches = (F.when(condition, name) for name, condition in cases.items())
    return F.coalesce(*branches, F.lit(otherwise).cast("string"))


def explode_findings(
    df: DataFrame, keep_cols: Sequence[str], checks: Sequence[tuple[Column, Column]]
) -> DataFrame:
    """Emit ``keep_cols`` and the struct's fields for each ``(condition, struct)`` check that a row matches."""
    findings = F.array_compact(
        F.array(*(F.when(condition, details) for condition, details in checks))
    )
    has_findings = F.coalesce(*(F.when(condition, True) for condition, _ in checks))
    return df.filter(has_findings).select(*keep_cols, F.inline(findings))


def find_null_violations(
    df: DataFrame, spec: TableSpec, keep_cols: Sequence[str]
) -> DataFrame:
    """Return one row per null in a required column, with ``keep_cols`` and ``column_name``."""
    checks = [
        (
            F.col(column.name).isNull() & F.lit(column.required),
            F.struct(F.lit(column.name).alias("column_name")),
        )
        for column in spec.columns
    ]
    return explode_findings(df, keep_cols, checks)


def find_length_violations(
    df: DataFrame, spec: TableSpec, keep_cols: Sequence[str]
) -> DataFrame:
    """Return one row per overlong value, with ``keep_cols``, ``column_name`` and the actual and maximum lengths."""
    checks = []
    for column in spec.columns:
        actual = F.length(column.name).alias("actual_length")
        limit = F.lit(column.max_length).cast("int").alias("max_length")
        checks.append(
            (
                actual > limit,
                F.struct(F.lit(column.name).alias("column_name"), actual, limit),
            )
        )
    return explode_findings(df, keep_cols, checks)


def find_key_conflicts(sources: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Return keys that are null or duplicated in the union of all sources, with a row count column per source."""
    tagged_df = union_all(
        df.select(key, F.lit(name).alias("_part")) for name, df in sources.items()
    )
    counts = tagged_df.groupBy(key).agg(
        *(F.count_if(F.col("_part") == name).alias(name) for name in sources)
    )
    return counts.filter(F.col(key).isNull() | (sum(map(F.col, sources)) > 1))


def orphan_rows(child: DataFrame, column: str, parent_keys: DataFrame) -> DataFrame:
    """Return the child rows that violate a foreign key. Null foreign keys are allowed."""
    missing_keys = orphan_keys(
        child, column, distinct_keys(parent_keys.toDF(column), column)
    ).dropna()
    candidates, _ = prefilter_by_key(
        child.filter(F.col(column).isNotNull()), missing_keys, column
    )
    return lookup(candidates, missing_keys, [column], "left_semi").select(child.columns)


def orphan_keys(child: DataFrame, column: str, parent_keys: DataFrame) -> DataFrame:
    """Return the distinct foreign key values with no parent, including null if present."""
    return (
        child.select(column)
        .distinct()
        .join(parent_keys.toDF(column), column, "left_anti")
    )


def build_placeholder_parents(
    parent: Table, child: DataFrame, column: str
) -> DataFrame:
    """Build a key-only parent row for each non-null orphaned foreign key value."""
    required = [
        c.name for c in parent.spec.columns if c.required and c.name != parent.key
    ]
    if required:
        raise ConstraintViolation(
            f"{parent.name} can't hold key-only rows: it requires {', '.join(required)}"
        )
    return (
        orphan_keys(child, column, parent.rows.select(parent.key))
        .dropna()
        .toDF(parent.key)
    )


def broken_rules(table: Table, by_hash: bool = False) -> DataFrame:
    """Count the violating rows per constraint in a single pass, omitting constraints with no violations.

    ``by_hash`` shuffles key hashes instead of keys. It never misses a duplicate, but may report false positives.
    """
    counts = {
        name: F.count_if(condition)
        for name, condition in row_violation_conditions(table.spec).items()
    }
    counts[f"repeated_{table.key}"] = F.greatest(F.count(table.key) - 1, F.lit(0))
    group_key = F.xxhash64(table.key) if by_hash else table.key
    per_key = table.rows.groupBy(group_key).agg(
        *(count.alias(name) for name, count in counts.items())
    )
    totals = per_key.agg(
        F.lit(table.name).alias("table_name"),
        *(F.sum(name).alias(name) for name in counts),
    )
    return totals.unpivot("table_name", list(counts), "rule", "row_count").filter(
        "row_count > 0"
    )


def validate_tables(*tables: Table) -> None:
    """Raise if any table violates its schema or its not-null, length or primary key constraints."""
    for table in tables:
        table.spec.require_layout(table.rows)
    if (
        not tables
        or not union_all(
            broken_rules(table, by_hash=_has_text_key(table)) for table in tables
        ).collect()
    ):
        return
    if violations := union_all(map(broken_rules, tables)).collect():
        raise ConstraintViolation(
            "; ".join(
                f"{name}: {rule} in {count} row(s)" for name, rule, count in violations
            )
        )


def validate_foreign_key(child: DataFrame, column: str, parent: Table) -> None:
    """Raise if any non-null value in ``column`` has no matching row in ``parent``."""
    orphan_count = (
        orphan_keys(child, column, parent.rows.select(parent.key)).dropna().count()
    )
    if orphan_count:
        raise ConstraintViolation(
            f"{orphan_count} value(s) of {column} have no row in {parent.name}"
        )


def _has_text_key(table: Table) -> bool:
    return table.spec.column(table.key).type == "string"
