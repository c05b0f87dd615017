"""Schema evolution: add, drop, rename and resize columns, or change their types.

A batch of changes compiles to a single projection, so the table is rewritten once however many columns change.
Values that violate the new column spec are never truncated. They either fail the whole batch
(:func:`alter_table`) or are set to null and reported (:meth:`TableAlteration.unfit_values`).
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwright.errors import ConstraintViolation, SchemaError
from cardwright.operators.integrity import explode_findings
from cardwright.sources.specs import ColumnSpec, Table, TableSpec


@dataclass(frozen=True)
class ColumnChange:
    """Base class for a change to the column ``name``. The default implementation is a no-op."""

    name: str

    def declare(self, column: ColumnSpec) -> ColumnSpec | None:
        """Return the new column spec, or None if the column is dropped."""
        return column

    def value(self) -> Column:
        """Return an expression for the new value, which is null if the old value is incompatible."""
        return F.col(self.name)

    def unfit(self) -> Column:
        """Return a condition that is true where the change would turn a non-null value into null."""
        return F.col(self.name).isNotNull() & self.value().isNull()

    @property
    def reason(self) -> str:
        return "unfit"


@dataclass(frozen=True)
class AddColumn(ColumnChange):
    """Append a column that is null in every row."""

    type: str

    def value(self) -> Column:
        return F.lit(None).cast(self.type)

    def unfit(self) -> Column:
        return F.lit(False)


@dataclass(frozen=True)
class DropColumn(ColumnChange):
    """Remove a column and its data."""

    def declare(self, column: ColumnSpec) -> None:
        return None


@dataclass(frozen=True)
class RenameColumn(ColumnChange):
    """Rename a column in place."""

    new_name: str

    def declare(self, column: ColumnSpec) -> ColumnSpec:
        return replace(column, name=self.new_name)


@dataclass(frozen=True)
class ResizeColumn(ColumnChange):
    """Change a column's maximum length. The column becomes nullable unless ``required`` is set."""

    max_length: int
    required: bool = False

    def declare(self, column: ColumnSpec) -> ColumnSpec:
        return ColumnSpec(
            self.name, "string", self.required, self.max_length, column.date_formats
        )

    def value(self) -> Column:
        text = F.col(self.name).cast("string")
        return F.when(F.length(text) <= self.max_length, text)

    @property
    def reason(self) -> str:
        return f"longer_than_{self.max_length}"


@dataclass(frozen=True)
class ChangeColumnType(ColumnChange):
    """Apply ``convert``, if given, then cast to ``type``. The column becomes nullable unless ``required`` is set."""

    type: str
    convert: Callable[[Column], Column] | None = None
    required: bool = False
    max_length: int | None = None

    def declare(self, column: ColumnSpec) -> ColumnSpec:
        return ColumnSpec(self.name, self.type, self.required, self.max_length)

    def value(self) -> Column:
        return self.converted(F.col(self.name))

    def converted(self, old_value: Column) -> Column:
        new_value = (self.convert(old_value) if self.convert else old_value).try_cast(
            self.type
        )
        return (
            new_value
            if self.max_length is None
            else F.when(F.length(new_value) <= self.max_length, new_value)
        )

    @property
    def reason(self) -> str:
        return "not_convertible"


class TableAlteration:
    """A batch of schema changes to one table, at most one per column. Column names are validated on construction."""

    def __init__(self, table: Table, changes: Sequence[ColumnChange]):
        self.table = table
        self.changes = tuple(changes)
        self._layout = _build_column_layout(table.spec, self.changes)
        self.spec = _build_altered_spec(table.spec, self._layout)

    def result(self) -> Table:
        """Return the table with the new schema, setting incompatible values to null."""
        columns = (change.value().alias(column.name) for change, column in self._layout)
        return Table(self.spec, self.table.rows.select(*columns))

    def unfit_values(self) -> DataFrame:
        """Return table_name, id, column_name, value and reason for each value that :meth:`result` sets to null."""
        findings = [
            (
                change.unfit(),
                F.struct(
                    F.lit(self.table.name).alias("table_name"),
                    F.col(self.table.key).cast("string").alias("id"),
                    F.lit(change.name).alias("column_name"),
                    F.when(change.unfit(), self._old_text(change)).alias("value"),
                    F.lit(change.reason).alias("reason"),
                ),
            )
            for change in self.changes
        ]
        return explode_findings(self.table.rows, [], findings)

    def blocking_rows(self) -> DataFrame:
        """Count the rows that block each change, returning table_name, column_name and unfit_rows.

        A row blocks a change if its value would be lost or a required column would be null. A primary key
        change is also blocked by every row that would end up with a duplicate key.
        """
        required_cols = {
            change.name for change, column in self._layout if column.required
        }
        counts = [
            F.count_if(
                change.value().isNull()
                if change.name in required_cols
                else change.unfit()
            ).alias(change.name)
            for change in self.changes
        ]
        changed_cols = [change.name for change in self.changes]
        key = self.table.spec.primary_key
        if key in changed_cols:
            new_key = self.changes[changed_cols.index(key)].value()
            per_key = self.table.rows.groupBy(new_key.alias("_key")).agg(
                F.count(new_key).alias("_rows"), *counts
            )
            per_key = per_key.withColumn(
                key, F.when(F.col("_rows") > 1, F.col("_rows")).otherwise(F.col(key))
            )
            totals = per_key.agg(
                *(
                    F.coalesce(F.sum(name), F.lit(0)).alias(name)
                    for name in changed_cols
                )
            )
        else:
            totals = self.table.rows.agg(*counts)
        totals = totals.withColumn("table_name", F.lit(self.table.name))
        return totals.unpivot("table_name", changed_cols, "column_name", "unfit_rows")

    def _old_text(self, change: ColumnChange) -> Column:
        return (
            F.lit(None) if isinstance(change, AddColumn) else F.col(change.name)
        ).cast("string")


def alter_table(table: Table, changes: Sequence[ColumnChange]) -> Table:
    """Apply all changes atomically, raising ``ConstraintViolation`` if any row blocks one of them."""
    alteration = TableAlteration(table, changes)
    if any(isinstance(change, ResizeColumn | ChangeColumnType) for change in changes):
        violations = alteration.blocking_rows().filter("unfit_rows > 0").collect()
        if violations:
            details = ", ".join(
                f"{row.column_name} ({row.unfit_rows})" for row in violations
            )
            raise ConstraintViolation(
                f"rows of {table.name} don't fit the change of {details}"
            )
    return alteration.result()


def _build_column_layout(
    spec: TableSpec, changes: Sequence[ColumnChange]
) -> list[tuple[ColumnChange, ColumnSpec]]:
    """Return a (change, new column spec) pair for each output column, in order."""
    _require_unique_names(
        [change.name for change in changes], f"{spec.name} is given several changes for"
    )
    added = [change for change in changes if isinstance(change, AddColumn)]
    altered = {
        spec.column(change.name): change
        for change in changes
        if not isinstance(change, AddColumn)
    }
    layout = []
    for column in spec.columns:
        change = altered.get(column, ColumnChange(column.name))
        new_col = change.declare(column)
        if new_col is not None:
            layout.append(
                (
                    change,
                    (
                        replace(new_col, required=True)
                        if column.name == spec.primary_key
                        else new_col
                    ),
                )
            )
    layout += [(change, ColumnSpec(change.name, change.type)) for change in added]
    _require_unique_names(
        [column.name for _, column in layout], f"{spec.name} already has a column"
    )
    return layout


def _build_altered_spec(
    spec: TableSpec, layout: Sequence[tuple[ColumnChange, ColumnSpec]]
) -> TableSpec:
    """Build the new table spec. Renames propagate to primary and foreign keys, and key columns can't be dropped."""
    new_names = {change.name: column.name for change, column in layout}
    for name in (spec.primary_key, *(key.column for key in spec.foreign_keys)):
        if name is not None and name not in new_names:
            raise SchemaError(
                f"{spec.name}.{name} belongs to a key and can't be dropped"
            )
    return TableSpec(
        spec.name,
        tuple(column for _, column in layout),
        new_names.get(spec.primary_key),
        tuple(replace(key, column=new_names[key.column]) for key in spec.foreign_keys),
    )


def _require_unique_names(names: Sequence[str], error_prefix: str) -> None:
    duplicates = [
        name for name, count in Counter(map(str.lower, names)).items() if count > 1
    ]
    if duplicates:
        raise SchemaError(f"{error_prefix} {', '.join(duplicates)}")
