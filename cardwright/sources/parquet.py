"""Read selected directories or partitions of a Parquet table with a known schema."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardwright.sources.files import Location

# Random IDs make up most of the payment data. Spark's default codec doesn't shrink them; zstd halves their size.
COMPRESSION = "zstd"


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(0)
        .select(
            *(F.lit(None).cast(field.dataType).alias(field.name) for field in fields)
        )
        .limit(0)
    )


def read_folders(
    spark: SparkSession, schema: StructType, folders: Sequence[Location], **options: str
) -> DataFrame:
    """Read the given Parquet directories, or return an empty DataFrame if there are none."""
    if not folders:
        return empty_dataframe(spark, schema)
    return spark.read.schema(schema).options(**options).parquet(*map(str, folders))


def read_partitions(
    folder: Location,
    schema: StructType,
    partition_col: str,
    values: Iterable[date | str],
) -> DataFrame:
    """Read the given partitions without listing the files in other partitions."""
    existing_partitions = sorted(
        {f"{partition_col}={value}" for value in values}.intersection(folder.names())
    )
    return read_folders(
        folder.spark,
        schema,
        [folder / name for name in existing_partitions],
        basePath=str(folder),
    )
