"""Output tables: versioned (fully or partially replaced) and append-only.

Neither overwrites existing files. Spark's overwrite mode clears the target before writing, so an
interrupted run would lose the previous data, and a run that reads its own target would destroy it.
"""

from __future__ import annotations

import json
import logging
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from functools import cached_property
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardwright.operators.changes import apply_patches
from cardwright.sources.files import Location
from cardwright.sources.parquet import COMPRESSION, read_folders, read_partitions

log = logging.getLogger(__name__)

COMMIT_MARKER = "_version.json"
_VERSION_FOLDER_PATTERN = re.compile(r"v(\d{10})-[0-9a-f]{8}")


@dataclass(frozen=True)
class Version:
    """A committed version of a :class:`VersionedTable`."""

    number: int
    folder: Location

    @cached_property
    def notes(self) -> dict[str, Any]:
        """The metadata stored in the commit marker."""
        return json.loads((self.folder / COMMIT_MARKER).read_text())

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self.notes["schema"])

    @property
    def patch_key(self) -> list[str] | None:
        """The key columns used to replace earlier rows, or None if this version is not a patch."""
        return self.notes.get("patch_key")

    @property
    def only_partition(self) -> date | None:
        """The replaced partition, or None if this version is not a single-partition overwrite."""
        return (
            date.fromisoformat(self.notes["only_partition"])
            if "only_partition" in self.notes
            else None
        )

    def read(self) -> DataFrame:
        return self.folder.spark.read.schema(self.schema).parquet(str(self.folder))


class VersionedTable:
    """A table that stores each version in a numbered Parquet directory. Supports one writer at a time.

    A version is committed by its marker file, which is written last. Readers therefore see the previous
    version until the next one is complete, and never read partial output from an interrupted run.
    """

    def __init__(self, folder: Location):
        self.folder = folder
        self._written: list[Version] = []

    def versions(self, before: int | None = None) -> Iterator[Version]:
        """Yield committed versions, newest first, optionally only those numbered below ``before``."""
        for name in reversed(self.folder.names()):
            match = _VERSION_FOLDER_PATTERN.fullmatch(name)
            if (
                match
                and (before is None or int(match[1]) < before)
                and (self.folder / f"{name}/{COMMIT_MARKER}").exists()
            ):
                yield Version(int(match[1]), self.folder / name)

    def latest(self, before: int | None = None) -> Version | None:
        return next(self.versions(before), None)

    def current(self) -> Version:
        """Return the latest version, raising FileNotFoundError if the table doesn't exist."""
        return self.layers()[0]

    def layers(self, before: int | None = None) -> list[Version]:
        """Return the versions needed to read the table, newest first: any deltas, then their base snapshot."""
        layers = []
        for version in self.versions(before):
            layers.append(version)
            if not version.patch_key and not version.only_partition:
                return layers
        raise FileNotFoundError(f"{self.folder} holds no finished table")

    def read(self, before: int | None = None) -> DataFrame:
        """Read the table as of the latest version, or the latest one numbered below ``before``."""
        *deltas, snapshot = self.layers(before)
        df = snapshot.read()
        if deltas and deltas[0].patch_key:
            return apply_patches(
                df, [delta.read() for delta in deltas], deltas[0].patch_key
            )
        for delta in reversed(deltas):
            is_replaced = F.col(delta.notes["partitioned_by"]).eqNullSafe(
                delta.only_partition
            )
            df = df.filter(~is_replaced).unionByName(delta.read())
        return df

    def read_partition(self, value: date) -> DataFrame:
        """Read one partition of a table written by :meth:`write_partitions`, without scanning the others."""
        version = next(
            layer for layer in self.layers() if layer.only_partition in (None, value)
        )
        return read_partitions(
            version.folder, version.schema, version.notes["partitioned_by"], [value]
        )

    @contextmanager
    def new_version(
        self, notes: Mapping[str, Any] | None = None, number: int | None = None
    ) -> Iterator[Location]:
        """Yield a new version directory to write to, and commit it if the block succeeds."""
        if number is None:
            latest = self.latest()
            number = latest.number + 1 if latest else 0
        folder = self.folder / f"v{number:010d}-{uuid4().hex[:8]}"
        yield folder
        (folder / COMMIT_MARKER).create_text(json.dumps(notes or {}, indent=2))
        self._written.append(Version(number, folder))
        log.info("wrote %s", folder)

    def write(
        self,
        df: DataFrame,
        notes: Mapping[str, Any] | None = None,
        number: int | None = None,
    ) -> DataFrame:
        """Write a new version and return a DataFrame backed by its files.

        The write is skipped if version ``number`` is already committed, so replaying a batch is idempotent.
        """
        if number is not None:
            committed = self.latest(before=number + 1)
            if committed and committed.number == number:
                return committed.read()
        with self.new_version(
            {**(notes or {}), "schema": df.schema.jsonValue()}, number
        ) as folder:
            df.write.parquet(str(folder), compression=COMPRESSION)
        return self.folder.spark.read.schema(df.schema).parquet(str(folder))

    def write_notes(self, notes: Mapping[str, Any]) -> None:
        """Write a metadata-only version, such as a view definition."""
        with self.new_version(notes):
            pass

    def write_patch(
        self, df: DataFrame, key: Sequence[str], number: int | None = None
    ) -> None:
        """Write a patch version that affects only the rows whose ``key`` appears in ``df``."""
        self.write(df, {"patch_key": list(key)}, number)

    def write_partitions(
        self, df: DataFrame, partition_col: str, only_partition: date | None = None
    ) -> None:
        """Write a new version partitioned by a date column, replacing just ``only_partition`` if given."""
        notes = {"schema": df.schema.jsonValue(), "partitioned_by": partition_col}
        if only_partition is not None:
            if self.latest() is None:
                raise FileNotFoundError(
                    f"{self.folder} holds no table to replace a partition of"
                )
            df, notes["only_partition"] = (
                df.filter(F.col(partition_col) == only_partition),
                only_partition.isoformat(),
            )
        with self.new_version(notes) as folder:
            # Rebalancing coalesces a small partition into one file and splits a large one across tasks.
            df.hint("rebalance", partition_col).write.parquet(
                str(folder), partitionBy=partition_col
            )

    def discard_superseded(self) -> None:
        """Delete versions written by this instance that aren't needed to read the last two versions."""
        if len(self._written) > 2:
            oldest_needed = self.layers(before=self._written[-1].number)[-1]
            while self._written[0].number < oldest_needed.number:
                self._written.pop(0).folder.remove()


class AppendOnlyTable:
    """A plain Parquet table with idempotent appends: each ``key`` is stored only once.

    ``partition_by`` names a date column whose value must be the same for all duplicates of a row. An append
    then scans only the partitions it writes to, so its cost doesn't grow with the table's history.
    """

    def __init__(
        self,
        folder: Location,
        ddl: str,
        key: Sequence[str],
        partition_by: str | None = None,
    ):
        self.folder = folder
        self._schema = StructType.fromDDL(
            f"{ddl}, {partition_by} date" if partition_by else ddl
        )
        self._key = list(key)
        self._partition_by = partition_by

    def read(self, partitions: Iterable[date | str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        if partitions is not None:
            return read_partitions(
                self.folder, self._schema, self._partition_by, partitions
            )
        return read_folders(
            self.folder.spark,
            self._schema,
            [self.folder] if self.folder.exists() else [],
        )

    def append_missing(
        self, df: DataFrame, partitions: Iterable[date | str] | None = None
    ) -> None:
        """Append rows with new keys. ``df`` must be unique by key and fall within ``partitions``."""
        existing_keys = self.read(partitions).select(
            *(F.col(name).alias(f"_held_{name}") for name in self._key)
        )
        join_condition = [
            F.col(name).eqNullSafe(F.col(f"_held_{name}")) for name in self._key
        ]
        new_rows = df.join(existing_keys, join_condition, "left_anti").select(
            self._schema.names
        )
        partition_cols = [self._partition_by] if self._partition_by else []
        new_rows.hint("rebalance", *partition_cols).write.parquet(
            str(self.folder), "append", partitionBy=partition_cols
        )
