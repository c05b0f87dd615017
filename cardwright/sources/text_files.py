"""Lossless import and export of tables as CSV and JSON Lines files."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from cardwright.sources.files import Location
from cardwright.sources.outputs import VersionedTable
from cardwright.sources.specs import Table

# Comma-separated, with quotes escaped by doubling. A null is an empty field and an empty string is "".
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def stage_lines(lines: Table, staging: VersionedTable) -> DataFrame:
    """Stage numbered lines as JSON Lines files and read them back with their declared schema.

    Each line becomes one JSON record, so embedded quotes and line breaks can't corrupt adjacent
    records and the files remain splittable.
    """
    with staging.new_version() as folder:
        lines.rows.write.json(str(folder))
    return folder.spark.read.schema(lines.spec.ddl).json(str(folder), mode="FAILFAST")


def export_csv(df: DataFrame, target: VersionedTable) -> DataFrame:
    """Write one CSV file per partition, named in partition order, and return a DataFrame backed by the files."""
    with target.new_version({"schema": df.schema.jsonValue()}) as folder:
        df.write.options(**CSV_DIALECT).csv(str(folder))
    return read_csv(folder, df.schema, multi_line=True)


def read_csv(
    folder: Location, schema: StructType | str, multi_line: bool = False
) -> DataFrame:
    """Read CSV files using :data:`CSV_DIALECT`, failing on a header or type mismatch.

    Values containing line breaks require ``multi_line``, which makes the files non-splittable.
    """
    # Spark distinguishes an empty field from "" only if nullValue is a sentinel that never occurs in the data.
    reader = folder.spark.read.schema(schema).options(
        **CSV_DIALECT, nullValue=uuid4().hex
    )
    return reader.csv(
        str(folder), multiLine=multi_line, enforceSchema=False, mode="FAILFAST"
    )
