"""Diff two versions of a table, accounting for table renames, column renames and type changes."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from cardwright.operators.integrity import first_matching_case
from cardwright.sources.specs import Table

SCHEMA_DIFFERENCES = (
    "table_name string, column_name string, change string, old string, new string"
)


@dataclass(frozen=True)
class TableComparison:
    """Compares two versions of a table. Both mappings are keyed by the old column names.

    ``conversions`` map old values to their new representation and return null if a value can't be converted.
    A conversion of the key column must preserve uniqueness.
    """

    old: Table
    new: Table
    renamed: Mapping[str, str] = field(default_factory=dict)
    conversions: Mapping[str, Callable[[Column], Column]] = field(default_factory=dict)

    @property
    def shared_columns(self) -> dict[str, str]:
        """Mapping of old to new names for columns present in both versions, in the old column order."""
        new_names = self.new.spec.column_names
        name_map = {
            old: old if old in new_names else self.renamed.get(old)
            for old in self.old.spec.column_names
        }
        return {old: new for old, new in name_map.items() if new in new_names}

    def schema_differences(self) -> Iterator[tuple[str | None, ...]]:
        """Yield a ``SCHEMA_DIFFERENCES`` row for each rename, type change, dropped column and added column."""
        table_name = self.old.name
        shared_cols = self.shared_columns
        if self.new.name != table_name:
            yield table_name, None, "renamed", table_name, self.new.name
        for column in self.old.spec.columns:
            if column.name not in shared_cols:
                yield table_name, column.name, "dropped", column.type, None
                continue
            new_column = self.new.spec.column(shared_cols[column.name])
            if new_column.name != column.name:
                yield table_name, column.name, "renamed", column.name, new_column.name
            if new_column.type != column.type:
                yield table_name, column.name, "retyped", column.type, new_column.type
        for column in self.new.spec.columns:
            if column.name not in shared_cols.values():
                yield table_name, column.name, "added", None, column.type

    def row_differences(self) -> DataFrame:
        """Return table_name, id, change and changed_columns for each added, removed or changed row.

        Comparisons are null-safe, and an old value that can't be converted always counts as changed.
        """
        # Shuffle only the compared columns, plus the original key if a conversion may change its string form.
        value_cols = {
            old: new for old, new in self.shared_columns.items() if old != self.old.key
        }
        old_key = self._converted(self.old.key, F.col(self.old.key))
        raw_key = (
            [F.col(self.old.key).cast("string").alias("spelling")]
            if self.old.key in self.conversions
            else []
        )
        old_df = self.old.rows.select(
            old_key.alias("key"), F.struct(*value_cols).alias("old"), *raw_key
        )
        new_df = self.new.rows.select(
            F.col(self.new.key).alias("key"),
            F.struct(*value_cols.values()).alias("new"),
        )
        old_id = F.col("spelling") if raw_key else old_df["key"].cast("string")
        diff_cols = F.concat_ws(
            ",", *(F.when(self._differs(name), name) for name in value_cols)
        )
        change = first_matching_case(
            {
                "added": F.isnull("old"),
                "removed": F.isnull("new"),
                "changed": diff_cols != "",
            }
        )
        return (
            old_df.join(new_df, "key", "full")
            .select(
                F.lit(self.old.name).alias("table_name"),
                F.coalesce(old_id, F.col("key").cast("string")).alias("id"),
                change.alias("change"),
                F.when(change == "changed", diff_cols).alias("changed_columns"),
            )
            .dropna(subset="change")
        )

    def _differs(self, name: str) -> Column:
        old_value = F.col("old")[name]
        converted = self._converted(name, old_value)
        conversion_failed = old_value.isNotNull() & converted.isNull()
        return conversion_failed | ~converted.eqNullSafe(
            F.col("new")[self.shared_columns[name]]
        )

    def _converted(self, name: str, value: Column) -> Column:
        return self.conversions[name](value) if name in self.conversions else value


class RowCountDelta:
    """Tracks a signed row count with Spark observations, avoiding a separate count action."""

    def __init__(self) -> None:
        self._observations: list[Observation] = []

    def counting(self, df: DataFrame, sign: Column | int) -> DataFrame:
        """Return ``df`` with an observation that adds ``sign`` to the delta for each row read."""
        observation = Observation()
        self._observations.append(observation)
        return df.observe(observation, F.sum(F.lit(sign)).alias("balance"))

    def is_even(self) -> bool:
        """Return whether the delta is zero after the action. False is inconclusive: a rerun stage counts twice."""
        try:
            return (
                sum(
                    observation.get["balance"] or 0
                    for observation in self._observations
                )
                == 0
            )
        except (Py4JJavaError, KeyError):
            # Spark reports no metrics for parts of the plan it has pruned, e.g. around an empty table.
            return False
