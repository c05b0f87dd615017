"""Read catalog tables from input directories.

An input directory stores each table as ``<name>.parquet``, either a file or a directory of files. A previous
job's output directory is also a valid input. Multiple directories are searched in order and the first match
is used, so ``[earlier_output, original_input]`` continues from the earlier job's results.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cardwright.session import run_concurrently
from cardwright.sources.catalog import (
    COMPANIES,
    CREDIT_CARDS,
    PAYMENTS,
    USER_FK,
    stored_table,
)
from cardwright.sources.files import Location
from cardwright.sources.outputs import VersionedTable
from cardwright.sources.specs import Table, TableSpec

Folders = str | Sequence[str]


def input_folders(spark: SparkSession, input_dir: Folders) -> list[Location]:
    return [
        Location(spark, path)
        for path in (input_dir if isinstance(input_dir, list | tuple) else [input_dir])
    ]


def locate_table(
    spark: SparkSession, input_dir: Folders, spec: TableSpec
) -> tuple[Location, TableSpec]:
    """Return a table's location and spec: ``spec`` for plain Parquet, or the saved spec for a job's output."""
    for folder in input_folders(spark, input_dir):
        parquet_path = folder / f"{spec.name}.parquet"
        if parquet_path.exists():
            return parquet_path, spec
        version = VersionedTable(folder / spec.name).latest()
        if version is not None:
            return version.folder, TableSpec.from_dict(version.notes["spec"])
    raise FileNotFoundError(f"no table {spec.name} in {input_dir}")


def resolve_spec(spark: SparkSession, input_dir: Folders, spec: TableSpec) -> TableSpec:
    """Return the spec saved with a table, falling back to ``spec``. The table need not exist yet."""
    try:
        return locate_table(spark, input_dir, spec)[1]
    except FileNotFoundError:
        return spec


def read_table(spark: SparkSession, input_dir: Folders, spec: TableSpec) -> Table:
    """Read a table together with its spec.

    The file schema is validated against the spec first, because Spark would otherwise
    fill missing columns with nulls and ignore unexpected ones.
    """
    location, spec = locate_table(spark, input_dir, spec)
    spec.require_layout(spark.read.parquet(str(location)))
    return Table(spec, spark.read.schema(spec.ddl).parquet(str(location)))


def read_rows(spark: SparkSession, input_dir: Folders, spec: TableSpec) -> DataFrame:
    """Read a table and return only its DataFrame."""
    return read_table(spark, input_dir, spec).rows


def read_tables(
    spark: SparkSession, input_dir: Folders, *specs: TableSpec
) -> dict[str, Table]:
    """Read tables concurrently and return them keyed by name."""
    return run_concurrently(
        spark,
        {spec.name: partial(read_table, spark, input_dir, spec) for spec in specs},
    )


def read_store(spark: SparkSession, input_dir: Folders) -> dict[str, Table]:
    """Read payments and the three tables it references, before or after the migration."""
    return read_tables(
        spark,
        input_dir,
        PAYMENTS,
        COMPANIES,
        CREDIT_CARDS,
        resolve_users_spec(spark, input_dir),
    )


def resolve_users_spec(spark: SparkSession, input_dir: Folders) -> TableSpec:
    """Return the spec of the users table that payments references: cardholders, or data_user after migration."""
    payments_spec = resolve_spec(spark, input_dir, PAYMENTS)
    return stored_table(
        next(fk.parent for fk in payments_spec.foreign_keys if fk.name == USER_FK.name)
    )


def read_parent_tables(
    spark: SparkSession, input_dir: Folders, child_spec: TableSpec
) -> dict[str, Table]:
    """Read the tables referenced by the enforced foreign keys of ``child_spec``, keyed by name."""
    return read_tables(
        spark, input_dir, *(stored_table(fk.parent) for fk in child_spec.enforced_keys)
    )
