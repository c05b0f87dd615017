"""Company performance metrics: top sales days, rolling sales, peak load and peer benchmarks."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwright.functions.money import decimals_to_double, reported_mean
from cardwright.functions.outcomes import is_accepted
from cardwright.operators.ordering import group_total, scan_groups, sum_before
from cardwright.operators.totals import aggregate_amounts
from cardwright.plans.entities import with_company
from cardwright.plans.reports import defaults
from cardwright.sources.catalog import COMPANIES, PAYMENTS
from cardwright.sources.inputs import Folders, read_rows
from cardwright.sources.scratch import materialize

TRAILING_DAYS = 30


def aggregate_daily_company_totals(payments: DataFrame) -> DataFrame:
    """Sum accepted payments per company_id and date as day_total.

    The result has at most one row per company per day, so regular windows over it are safe from skew.
    """
    sales = payments.filter(is_accepted()).filter(
        "company_id IS NOT NULL AND amount IS NOT NULL AND paid_at IS NOT NULL"
    )
    return sales.groupBy("company_id", F.to_date("paid_at").alias("date")).agg(
        F.sum("amount").alias("day_total")
    )


def top_days_per_company(
    spark: SparkSession, input_dir: Folders, *, top: int = defaults.TOP_DAYS
) -> DataFrame:
    """Return each company's top days by accepted payment total, breaking ties by earliest date."""
    day_rank = F.row_number().over(
        Window.partitionBy("company_id").orderBy(F.desc("day_total"), "date")
    )
    ranked = aggregate_daily_company_totals(
        read_rows(spark, input_dir, PAYMENTS)
    ).withColumn("day_rank", day_rank)
    top_n = with_company(
        ranked.filter(F.col("day_rank") <= top),
        read_rows(spark, input_dir, COMPANIES),
        "company_name",
    )
    return top_n.select(
        "company_id",
        "company_name",
        "day_rank",
        "date",
        F.col("day_total").cast("double").alias("total_sales"),
    )


def rolling_company_sales(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """Compute each company's daily, trailing 30-day and cumulative revenue, and days since its previous sales day."""
    window = Window.partitionBy("company_id").orderBy("day_number")
    metrics = {
        "total_30d": F.sum("day_total").over(window.rangeBetween(1 - TRAILING_DAYS, 0)),
        "running_total": F.sum("day_total").over(window),
        "days_since_previous": F.col("day_number") - F.lag("day_number").over(window),
    }
    daily_df = aggregate_daily_company_totals(
        read_rows(spark, input_dir, PAYMENTS)
    ).withColumn("day_number", F.unix_date("date"))
    return decimals_to_double(daily_df.withColumns(metrics).drop("day_number"))


def company_peak_load(
    spark: SparkSession, input_dir: Folders, *, hours: int = 24
) -> DataFrame:
    """Find each company's busiest window of ``hours`` that starts at one of its payments, for capacity planning.

    Uses a sweep line: a payment enters the sliding window ``hours`` before its timestamp and exits at that
    timestamp. The running sum of these events gives every window's count without a self-join.
    """
    payments = read_rows(spark, input_dir, PAYMENTS).filter(
        "company_id IS NOT NULL AND paid_at IS NOT NULL"
    )
    timestamp_counts = materialize(payments.groupBy("company_id", "paid_at").count())
    paid_at, count = F.col("paid_at"), F.col("count")
    entry_exit_events = F.stack(
        F.lit(2), paid_at - F.lit(timedelta(hours=hours)), count, paid_at, -count
    )
    events = timestamp_counts.select(
        "company_id", entry_exit_events.alias("moment", "change")
    )
    # Exit events sort before entry events at the same timestamp, which makes the window end exclusive.
    running_counts = scan_groups(
        events,
        ["company_id"],
        ["moment", "change"],
        in_span=sum_before(F.col("change")),
    )
    windows = running_counts.filter("change < 0").groupBy("company_id", "in_span")
    windows = windows.agg(
        F.min("moment").alias("start"), F.sum(-F.col("change")).alias("payments")
    )
    return windows.groupBy("company_id").agg(
        F.sum("payments").alias("payment_count"),
        F.max("in_span").alias("peak_count"),
        F.max_by("start", "in_span").alias("peak_start"),
    )


def peer_benchmark(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """Compare every company's accepted payments with those of the other companies in its country.

    Peer metrics are the country totals minus the company's own, which avoids a self-join. Companies with
    equal totals share a rank.
    """
    totals = aggregate_amounts(
        read_rows(spark, input_dir, PAYMENTS).filter(is_accepted()), ["company_id"]
    )
    companies = (
        read_rows(spark, input_dir, COMPANIES)
        .selectExpr("id AS company_id", "country")
        .dropna()
    )
    company_totals = materialize(
        companies.join(totals, "company_id", "left").selectExpr(
            "company_id",
            "country",
            "coalesce(amount_count, 0) AS payment_count",
            "coalesce(total_amount, 0) AS total_sales",
        )
    )
    tie_groups = company_totals.groupBy("country", "total_sales").agg(
        F.count("*").alias("tied"), F.sum("payment_count").alias("payments")
    )
    country_stats = scan_groups(
        tie_groups,
        ["country"],
        ["total_sales"],
        lower=sum_before(F.col("tied")),
        all_companies=group_total(F.col("tied")),
        all_payments=group_total(F.col("payments")),
        all_sales=group_total(F.col("total_sales") * F.col("tied")),
    )
    peer_average = reported_mean(
        F.expr("all_sales - total_sales"), F.expr("all_payments - payment_count")
    )
    benchmark = company_totals.join(country_stats, ["country", "total_sales"]).select(
        *company_totals.columns,
        F.expr("all_companies - 1").alias("peer_count"),
        peer_average.alias("peer_average"),
        F.expr("all_companies - lower - tied + 1").alias("country_rank"),
    )
    return decimals_to_double(benchmark)
