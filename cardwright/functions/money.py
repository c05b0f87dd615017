"""Exact arithmetic on monetary amounts. Values remain decimals until the final output."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def exact_mean(total: Column, count: Column) -> Column:
    """Return the mean rounded half away from zero to 6 decimal places, or null if there are no amounts.

    Spark's built-in ``avg`` sums low-precision decimals as doubles, which can change the rounded result.
    """
    return F.round(F.try_divide(total.cast("decimal(24,2)"), count), 6)


def reported_mean(total: Column, count: Column) -> Column:
    """Return :func:`exact_mean` rounded again to 3 decimal places for reporting."""
    return F.round(exact_mean(total, count), 3)


def decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast all decimal columns to double for output."""
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns(
        {name: F.col(name).cast("double") for name in decimal_columns}
    )
