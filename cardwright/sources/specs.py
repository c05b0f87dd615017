"""Table specs: columns, types, length limits and keys.

Parquet doesn't enforce these constraints, so they are kept as metadata alongside the data and
validated by :mod:`cardwright.operators.integrity`.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass, replace
from typing import Any

from pyspark.sql import DataFrame

from cardwright.errors import SchemaError


@dataclass(frozen=True)
class ColumnSpec:
    """A column definition. ``type`` is a Spark SQL type name and ``max_length`` counts code points.

    ``date_formats`` lists the date patterns of a string column. Leave it empty if only ``yyyy-MM-dd`` is used.
    """

    name: str
    type: str = "string"
    required: bool = False
    max_length: int | None = None
    date_formats: tuple[str, ...] = ()

    @classmethod
    def from_dict(cls, data: dict[str, Any]) -> ColumnSpec:
        return cls(**{**data, "date_formats": tuple(data.get("date_formats", ()))})


@dataclass(frozen=True)
class ForeignKey:
    """A named foreign key from ``column`` to the primary key of the ``parent`` table.

    An ``enforced`` key rejects new rows with no matching parent. Rows that predate it may still be orphans.
    """

    name: str
    column: str
    parent: str
    enforced: bool = True


@dataclass(frozen=True)
class TableSpec:
    """A table's name, ordered columns and keys."""

    name: str
    columns: tuple[ColumnSpec, ...]
    primary_key: str | None = None
    foreign_keys: tuple[ForeignKey, ...] = ()

    @property
    def column_names(self) -> list[str]:
        return [column.name for column in self.columns]

    @property
    def value_names(self) -> list[str]:
        """The names of all columns except the primary key."""
        return [name for name in self.column_names if name != self.primary_key]

    @property
    def enforced_keys(self) -> list[ForeignKey]:
        return [fk for fk in self.foreign_keys if fk.enforced]

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{column.name}` {column.type}" for column in self.columns)

    def column(self, name: str) -> ColumnSpec:
        for column in self.columns:
            if column.name == name:
                return column
        raise SchemaError(f"{self.name} has no column {name}")

    def with_column(self, new_column: ColumnSpec) -> TableSpec:
        """Return a copy of this spec with ``new_column`` replacing the column of the same name."""
        old_column = self.column(new_column.name)
        return replace(
            self,
            columns=tuple(
                new_column if column is old_column else column
                for column in self.columns
            ),
        )

    def require_layout(self, df: DataFrame) -> None:
        """Raise SchemaError if ``df`` has missing, mistyped or unknown columns. Column order is ignored."""
        actual_types = dict(df.dtypes)
        errors = [
            f"unknown column {name}"
            for name in actual_types
            if name not in self.column_names
        ]
        for column in self.columns:
            if column.name not in actual_types:
                errors.append(f"missing column {column.name}")
            elif actual_types[column.name] != column.type:
                errors.append(
                    f"column {column.name} is {actual_types[column.name]}, not {column.type}"
                )
        if errors:
            raise SchemaError(f"{self.name}: {'; '.join(errors)}")

    def to_dict(self) -> dict[str, Any]:
        return asdict(self)

    @classmethod
    def from_dict(cls, data: dict[str, Any]) -> TableSpec:
        return cls(
            data["name"],
            tuple(map(ColumnSpec.from_dict, data["columns"])),
            data["primary_key"],
            tuple(ForeignKey(**fk) for fk in data["foreign_keys"]),
        )


@dataclass(frozen=True)
class Table:
    """A table snapshot: a DataFrame and its spec."""

    spec: TableSpec
    rows: DataFrame

    @property
    def name(self) -> str:
        return self.spec.name

    @property
    def key(self) -> str:
        if self.spec.primary_key is None:
            raise SchemaError(f"{self.name} has no primary key")
        return self.spec.primary_key

    def with_rows(self, df: DataFrame) -> Table:
        """Return a table with the same spec and the rows of ``df``, dropping columns not in the spec."""
        return Table(self.spec, df.select(self.spec.column_names))

    def renamed(self, name: str) -> Table:
        return Table(replace(self.spec, name=name), self.rows)
