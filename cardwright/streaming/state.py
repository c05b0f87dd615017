"""Versioned tables that persist streaming state across micro-batches.

A batch reads only versions written by earlier batches and writes under its own batch ID. Replays are
therefore idempotent: the batch sees the same state, and completed writes are not repeated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cardwright.operators.changes import apply_patches
from cardwright.sources.outputs import VersionedTable

# Compact patches into the base table once they reach this count or this fraction of its size.
MAX_PATCHES = 32
MAX_PATCH_SHARE = 0.5


class StreamTable:
    """A table updated by each micro-batch. Reads return ``initial`` until the first batch is written."""

    def __init__(self, table: VersionedTable, initial: DataFrame):
        self.columns = initial.columns
        self._table = table
        self._initial = initial

    def read(self, before: int | None = None) -> DataFrame:
        """Return the current state, or the state at the start of batch ``before``."""
        return self._table.read(before) if self._table.latest(before) else self._initial

    def replace(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Overwrite the table with a full snapshot for this batch."""
        snapshot_df = self._table.write(df.select(self.columns), number=batch_id)
        self._table.discard_superseded()
        return snapshot_df

    def merge(self, batch_id: int, df: DataFrame, key_columns: Sequence[str]) -> None:
        """Upsert ``df``, replacing all stored rows with matching keys.

        Only these rows are written, as a patch, until the accumulated patches justify a full rewrite.
        """
        if self._is_worth_patching(batch_id):
            self._table.write_patch(
                df.select(self.columns).sortWithinPartitions(*key_columns),
                key_columns,
                batch_id,
            )
        else:
            self.replace(
                batch_id,
                apply_patches(
                    self.read(batch_id), [df], key_columns
                ).sortWithinPartitions(*key_columns),
            )

    def _is_worth_patching(self, batch_id: int) -> bool:
        if self._table.latest(batch_id) is None:
            return False
        *patch_sizes, base_size = (
            layer.folder.size() for layer in self._table.layers(batch_id)
        )
        return (
            len(patch_sizes) < MAX_PATCHES
            and sum(patch_sizes) < MAX_PATCH_SHARE * base_size
        )
