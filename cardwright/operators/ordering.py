"""Window functions and row numbers over groups that may be too large for one task.

A regular window sends an entire group to one task. :func:`scan_groups` samples the rows, splits each large
group into contiguous slices and evaluates the window per slice. State carried between slices is computed
from one summary row per slice and joined back. The sample only determines the slice boundaries; results
are exact and independent of those boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cardwright.session import get_shuffle_partitions
from cardwright.sources.scratch import checkpoint, materialize

# Use several slices per task so that hash partitioning distributes them more evenly.
SLICES_PER_TASK = 4
SAMPLES_PER_SLICE = 24
# Bounds the sample, the boundary list and both broadcasts, regardless of data size.
MAX_SLICES = 32_768
# Spark numbers output files with five digits; beyond that, file name order would no longer match row order.
MAX_NUMBERED_PARTITIONS = 100_000


@dataclass(frozen=True)
class WindowScan:
    """A window function that can be computed slice by slice.

    ``over`` is applied both to the rows of a slice and to the summaries of a group's slices.
    ``summarise`` aggregates a slice's values and sort keys into one value, and ``combine`` merges the
    result within the slice with the one carried over from the other slices.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summarise: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column] = F.coalesce


def previous_row(*columns: str) -> WindowScan:
    """Build a lag scan: a struct of the previous row's columns, or null for the first row of a group."""
    return WindowScan(
        F.struct(*columns), lambda value, window: F.lag(value).over(window), F.max_by
    )


def next_row(*columns: str) -> WindowScan:
    """Build a lead scan: a struct of the next row's columns, or null for the last row of a group."""
    return WindowScan(
        F.struct(*columns), lambda value, window: F.lead(value).over(window), F.min_by
    )


def last_non_null(column: Column) -> WindowScan:
    """Build a scan for the last non-null value among the preceding rows of the group."""
    return WindowScan(
        column,
        lambda value, window: F.last(value, ignorenulls=True).over(
            _preceding_rows_frame(window)
        ),
        lambda value, sort_key: F.max_by(value, F.when(value.isNotNull(), sort_key)),
    )


def sum_before(column: Column) -> WindowScan:
    """Build a scan for the running sum excluding the current row; 0 for the first row of a group."""
    return WindowScan(
        column,
        lambda value, window: F.sum(value).over(_preceding_rows_frame(window)),
        lambda value, sort_key: F.sum(value),
        lambda slice_sum, offset: F.coalesce(slice_sum, F.lit(0))
        + F.coalesce(offset, F.lit(0)),
    )


def count_before() -> WindowScan:
    """Build a scan that counts the preceding rows in the group."""
    return sum_before(F.lit(1))


def group_total(column: Column) -> WindowScan:
    """Build a scan that sums over the entire group."""
    return WindowScan(
        column,
        lambda value, window: F.sum(value).over(_unbounded_frame(window)),
        lambda value, sort_key: F.sum(value),
        lambda slice_sum, group_sum: F.coalesce(group_sum, slice_sum),
    )


def scan_groups(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], **scans: WindowScan
) -> DataFrame:
    """Add one column per named scan, partitioned by ``group_by`` and sorted by ``order_by`` ascending, nulls first.

    ``order_by`` must be unique within each group. The input is read up to four times and shuffled
    once, so pass a table scan or a materialized result.
    """
    boundaries = materialize(_choose_slice_boundaries(df, group_by, order_by))
    n_boundaries = boundaries.count()
    if n_boundaries == 0:
        group_window = Window.partitionBy(*group_by).orderBy(*order_by)
        return df.withColumns(
            {
                name: scan.combine(scan.over(scan.value, group_window), F.lit(None))
                for name, scan in scans.items()
            }
        )

    sort_cols = [*group_by, *order_by]
    skewed_groups = F.broadcast(boundaries.select(F.struct(*group_by).alias("_group")))
    skewed_df = df.join(
        skewed_groups, F.struct(*group_by) == F.col("_group"), "left_semi"
    )
    summaries = (
        _with_slice(skewed_df, sort_cols, boundaries, n_boundaries)
        .groupBy(F.struct(*group_by).alias("_group"), F.col("_slice").alias("_into"))
        .agg(
            *(
                scan.summarise(scan.value, F.struct(*order_by)).alias(name)
                for name, scan in scans.items()
            )
        )
    )
    summary_window = Window.partitionBy("_group").orderBy("_into")
    carried_state = F.struct(
        *(
            scan.over(F.col(name), summary_window).alias(name)
            for name, scan in scans.items()
        )
    )
    slice_window = Window.partitionBy(*group_by, "_slice").orderBy(*order_by)
    return (
        _with_slice(df, sort_cols, boundaries, n_boundaries)
        .withColumns(
            {name: scan.over(scan.value, slice_window) for name, scan in scans.items()}
        )
        .join(
            F.broadcast(
                summaries.select("_group", "_into", carried_state.alias("_carried"))
            ),
            (F.struct(*group_by) == F.col("_group"))
            & (F.col("_slice") == F.col("_into")),
            "left",
        )
        .select(
            *df.columns,
            *(
                scan.combine(F.col(name), F.col(f"_carried.{name}")).alias(name)
                for name, scan in scans.items()
            ),
        )
    )


def number_rows(df: DataFrame, order_by: Sequence[str], output_col: str) -> DataFrame:
    """Sort globally, nulls first, and assign row numbers from 1 without moving the data to a single partition.

    The result stays partitioned and sorted, so output files follow row number order.
    """
    if get_shuffle_partitions(df.sparkSession) <= MAX_NUMBERED_PARTITIONS:
        sorted_df = df.orderBy(*order_by)
    else:
        sorted_df = df.repartitionByRange(
            MAX_NUMBERED_PARTITIONS, *order_by
        ).sortWithinPartitions(*order_by)
    sorted_df = checkpoint(sorted_df).withColumns(
        {
            "_partition": F.spark_partition_id(),
            "_place": F.monotonically_increasing_id(),
        }
    )
    partition_stats = sorted(
        sorted_df.groupBy("_partition").agg(F.min("_place"), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    first_row_numbers = accumulate(
        (row_count for _, _, row_count in partition_stats), initial=1
    )
    for (partition, min_id, _), first_row_number in zip(
        partition_stats, first_row_numbers
    ):
        offsets[partition] = first_row_number - min_id
    offset = F.lit(offsets).cast("array<bigint>")[F.col("_partition")]
    return sorted_df.select((F.col("_place") + offset).alias(output_col), *df.columns)


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _choose_slice_boundaries(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Sample boundaries that evenly split each group exceeding one task's share of the rows."""
    sample_size = SAMPLES_PER_SLICE * min(
        SLICES_PER_TASK * get_shuffle_partitions(df.sparkSession), MAX_SLICES
    )
    sample_df = df.select(*group_by, *order_by).sample(
        sample_size / max(df.count(), sample_size), seed=0
    )
    group_window = Window.partitionBy(*group_by)
    is_large = F.count("*").over(group_window) > SLICES_PER_TASK * SAMPLES_PER_SLICE
    is_boundary = (
        F.row_number().over(group_window.orderBy(*order_by)) % SAMPLES_PER_SLICE == 0
    )
    return (
        sample_df.withColumn("_cut", is_large & is_boundary)
        .filter("_cut")
        .drop("_cut")
        .limit(2 * MAX_SLICES)
    )


def _with_slice(
    df: DataFrame, sort_cols: Sequence[str], boundaries: DataFrame, n_boundaries: int
) -> DataFrame:
    """Add ``_slice``, the number of boundaries at or before each row, using binary search."""
    sorted_boundaries = boundaries.agg(
        F.sort_array(F.collect_list(F.struct(*sort_cols)))
    ).scalar()
    sliced_df = df.withColumn("_slice", F.lit(0))
    for power in reversed(range(n_boundaries.bit_length())):
        in_upper_half = F.get(
            sorted_boundaries, F.col("_slice") + (2**power - 1)
        ) <= F.struct(*sort_cols)
        sliced_df = sliced_df.withColumn(
            "_slice", F.col("_slice") + F.when(in_upper_half, 2**power).otherwise(0)
        )
    return sliced_df
