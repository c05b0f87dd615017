"""Input and output directories for a job run."""

from __future__ import annotations

import hashlib
from collections.abc import Mapping
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from cardwright.errors import UnsafeLocationError
from cardwright.session import run_concurrently
from cardwright.sources.files import Location
from cardwright.sources.inputs import Folders, input_folders, locate_table
from cardwright.sources.outputs import VersionedTable
from cardwright.sources.scratch import new_temp_location
from cardwright.sources.specs import Table, TableSpec


def compute_run_fingerprint(
    input_dir: Folders, tables: Mapping[str, Table], parameters: object = None
) -> str:
    """Hash a run's input file metadata and parameters so a restarted run can identify its own outputs."""
    digest = hashlib.sha256(repr(parameters).encode())
    for table in tables.values():
        source, _ = locate_table(table.rows.sparkSession, input_dir, table.spec)
        source_state = (
            sorted(table.rows.inputFiles())
            if source.is_folder()
            else source.modified_at()
        )
        digest.update(repr((str(source), source.size(), source_state)).encode())
    return digest.hexdigest()


class Workspace:
    """A job's output location, with one :class:`VersionedTable` per name under ``output_dir``.

    If ``output_dir`` is None, a new directory under the shared checkpoint directory is used. Resumable jobs pass
    the result of :func:`compute_run_fingerprint` as ``signature``, which is recorded with every write.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_dir: Folders,
        output_dir: str | None,
        signature: str | None = None,
    ):
        self.spark = spark
        self.input_dir = input_dir
        self.folder = (
            new_temp_location(spark)
            if output_dir is None
            else Location(spark, output_dir)
        )
        self.signature = signature
        if output_dir is not None:
            self.refuse_overlap(input_dir)

    def refuse_overlap(self, inputs: Folders) -> None:
        if any(map(self.folder.overlaps, input_folders(self.spark, inputs))):
            raise UnsafeLocationError(
                f"the output folder {self.folder} overlaps the input {inputs}"
            )

    def below(self, name: str) -> Workspace:
        """Return a workspace for the same run in a subdirectory."""
        return Workspace(
            self.spark, self.input_dir, str(self.folder / name), self.signature
        )

    def table(self, name: str) -> VersionedTable:
        return VersionedTable(self.folder / name)

    def is_finished(self, *names: str) -> bool:
        """Return whether all named tables were last written by a run with the same inputs and parameters."""
        versions = (self.table(name).latest() for name in names)
        return all(
            self.signature
            and latest
            and latest.notes.get("signature") == self.signature
            for latest in versions
        )

    def write(self, name: str, df: DataFrame, **notes: Any) -> DataFrame:
        """Write a new version of table ``name`` and return a DataFrame backed by its files."""
        return self.table(name).write(df, {"signature": self.signature, **notes})

    def write_all(self, outputs: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write independent tables concurrently."""
        return run_concurrently(
            self.spark,
            {name: partial(self.write, name, df) for name, df in outputs.items()},
        )

    def save(self, table: Table, **notes: Any) -> Table:
        """Write a new version of a table and store its spec in the version metadata."""
        return Table(
            table.spec,
            self.write(table.name, table.rows, spec=table.spec.to_dict(), **notes),
        )

    def load(self, name: str) -> Table:
        """Read a table written by :meth:`save`, with its saved spec."""
        version = self.table(name).current()
        return Table(TableSpec.from_dict(version.notes["spec"]), version.read())


def read_output(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """Read the current state of a table that a job has written to ``output_dir``."""
    return VersionedTable(Location(spark, output_dir) / name).read()
