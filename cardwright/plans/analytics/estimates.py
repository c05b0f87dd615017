"""Approximate aggregations using bounded-size sketches, for when exact results would need a full-table shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwright.functions.outcomes import is_accepted
from cardwright.functions.times import month_start
from cardwright.operators.profiles import SKETCH_PRECISION
from cardwright.plans.entities import with_company
from cardwright.session import get_shuffle_partitions
from cardwright.sources.catalog import COMPANIES, PAYMENTS
from cardwright.sources.inputs import Folders, read_rows
from cardwright.sources.workspace import Workspace

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# A quantile's rank error is at most the number of amounts divided by this value.
QUANTILE_ACCURACY = 10_000

# A sketch of this size overcounts by at most 0.022% of its rows, and a key outside its top k has at most
# 0.047% of them. A 0.45% threshold therefore finds every key with at least 0.5% and none with less than 0.4%.
TRACKED_KEYS = 10_000
TOP_KEYS_PER_SKETCH = 4_000
HEAVY_HITTER_THRESHOLD = 0.0045


def approx_amount_quantiles(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """Estimate the median and the 90th and 99th percentiles of accepted amounts per country."""
    payments = (
        read_rows(spark, input_dir, PAYMENTS)
        .filter(is_accepted())
        .filter("amount IS NOT NULL")
    )
    estimates = F.percentile_approx(
        F.col("amount").cast("double"), list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        with_company(payments, read_rows(spark, input_dir, COMPANIES), "country")
        .groupBy("country")
        .agg(F.count("*").alias("payment_count"), estimates.alias("estimates"))
        .withColumns(
            {name: F.col("estimates")[index] for index, name in enumerate(QUANTILES)}
        )
        .drop("estimates")
    )


def approx_active_users(
    spark: SparkSession, input_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Write HyperLogLog sketches of paying users per country and month, then estimate distinct users per period."""
    workspace = Workspace(spark, input_dir, output_dir)
    payments = read_rows(spark, input_dir, PAYMENTS).filter(is_accepted())
    sketches = (
        with_company(payments, read_rows(spark, input_dir, COMPANIES), "country")
        .filter("user_id IS NOT NULL AND paid_at IS NOT NULL AND country IS NOT NULL")
        .groupBy("country", month_start("paid_at").alias("pay_month"))
        .agg(
            F.count("*").alias("payment_count"),
            F.hll_sketch_agg("user_id", SKETCH_PRECISION).alias("users"),
        )
    )
    return active_users_by_period(workspace.write("monthly_user_sketches", sketches))


def active_users_by_period(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches into one row per country and period: month (yyyy-MM), year (yyyy) or 'all'."""
    month = F.col("pay_month").cast("string")
    periods = F.array(
        F.substring_index(month, "-", 2), F.substring_index(month, "-", 1), F.lit("all")
    )
    return (
        sketches.withColumn("period", F.explode(periods))
        .groupBy("country", "period")
        .agg(
            F.sum("payment_count").alias("payment_count"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("approx_users"),
        )
    )


def approx_heavy_keys(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """Find heavy hitters: companies, cards and users that account for about 0.5% or more of all payments.

    A single scan builds a frequent-items sketch per column and shard. The shards' top-k counts are then summed,
    so no single task has to merge all the sketches. The count error is at most 0.05% of the number of payments.
    """
    payments = read_rows(spark, input_dir, PAYMENTS)
    total_rows = payments.count()
    key_columns = [key.column for key in PAYMENTS.foreign_keys]
    top_k_exprs = [
        F.expr(
            f"approx_top_k(CAST({column} AS STRING), {TOP_KEYS_PER_SKETCH}, {TRACKED_KEYS})"
        ).alias(column)
        for column in key_columns
    ]
    return (
        payments.withColumn(
            "shard", F.spark_partition_id() % get_shuffle_partitions(spark)
        )
        .groupBy("shard")
        .agg(*top_k_exprs)
        .unpivot("shard", key_columns, "column_name", "leaders")
        .select("column_name", F.inline("leaders").alias("key_value", "count"))
        .groupBy("column_name", "key_value")
        .agg(
            F.sum("count").alias("approx_count"),
            F.lit(total_rows).cast("bigint").alias("total_rows"),
        )
        .filter(
            F.col("key_value").isNotNull()
            & (F.col("approx_count") >= HEAVY_HITTER_THRESHOLD * total_rows)
        )
    )
