"""Sales metrics by country and period, and by user cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwright.functions.money import decimals_to_double, reported_mean
from cardwright.functions.outcomes import is_accepted, is_declined
from cardwright.functions.times import month_start
from cardwright.operators.changes import upsert_rows
from cardwright.operators.grouping import union_all
from cardwright.operators.joins import distinct_keys, semi_join
from cardwright.operators.totals import merge_totals, aggregate_amounts, update_totals
from cardwright.plans.entities import (
    get_latest_versions,
    get_removal_request_ids,
    with_company,
)
from cardwright.sources.catalog import (
    COMPANIES,
    COMPANY_FEED,
    PAYMENT_FEED,
    PAYMENTS,
    REMOVAL_REQUESTS,
)
from cardwright.sources.inputs import Folders, read_rows, read_tables
from cardwright.sources.workspace import Workspace, compute_run_fingerprint


def sales_rollup(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """Aggregate payments, declines, revenue and distinct users per country and month, with all subtotals.

    ``grain`` is month, year, country or all, and distinguishes a subtotal's null from a null country.
    """
    payments = read_rows(spark, input_dir, PAYMENTS).filter("paid_at IS NOT NULL")
    grain = (
        F.when(F.grouping("country") == 1, "all")
        .when(F.grouping("pay_year") == 1, "country")
        .when(F.grouping("pay_month") == 1, "year")
        .otherwise("month")
    )
    metrics = {
        "payment_count": F.count("*"),
        "declined_count": F.count_if(is_declined()),
        "accepted_total": F.coalesce(
            F.sum(F.when(is_accepted(), F.col("amount"))), F.lit(0)
        ).cast("double"),
        "user_count": F.count_distinct("user_id"),
    }
    return (
        with_company(payments, read_rows(spark, input_dir, COMPANIES), "country")
        .withColumns({"pay_year": F.year("paid_at"), "pay_month": F.month("paid_at")})
        .rollup("country", "pay_year", "pay_month")
        .agg(
            grain.alias("grain"),
            *(metric.alias(name) for name, metric in metrics.items()),
        )
        .select("grain", "country", "pay_year", "pay_month", *metrics)
    )


def user_cohort_retention(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """Compute monthly retention and sales per cohort, defined by the month of a user's first accepted payment."""
    payments = read_rows(spark, input_dir, PAYMENTS).filter(is_accepted())
    # Both windows run over monthly aggregates, so each user or cohort partition has at most one row per month.
    cohorts = (
        payments.filter("user_id IS NOT NULL AND paid_at IS NOT NULL")
        .groupBy("user_id", month_start("paid_at").alias("pay_month"))
        .agg(F.sum("amount").alias("spent"))
        .withColumn(
            "cohort_month", F.min("pay_month").over(Window.partitionBy("user_id"))
        )
        .groupBy("cohort_month", "pay_month")
        .agg(
            F.count("*").alias("active_users"),
            F.sum("spent").cast("double").alias("total_sales"),
        )
        .withColumn(
            "cohort_users",
            F.max("active_users").over(Window.partitionBy("cohort_month")),
        )
    )
    return cohorts.selectExpr(
        "cohort_month",
        "12 * (year(pay_month) - year(cohort_month)) + month(pay_month) - month(cohort_month) AS months_since",
        "cohort_users",
        "active_users",
        "active_users / cohort_users AS retention",
        "total_sales",
    )


def refresh_country_averages(
    spark: SparkSession, input_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the per-country averages from the payment feed, company feed and removal requests.

    Stored payments are aggregated once, per company, so totals can be reassigned when a company changes
    country. Each refresh starts from that saved baseline, retracts the stored payments that were updated
    or deleted and adds those from the feed, so reruns are idempotent.
    """
    tables = read_tables(spark, input_dir, PAYMENTS, COMPANIES)
    payments = tables["payments"].rows
    companies = tables["companies"]
    workspace = Workspace(
        spark, input_dir, output_dir, compute_run_fingerprint(input_dir, tables)
    )
    if not workspace.is_finished("stored/company_totals", "stored/country_averages"):
        totals = workspace.write(
            "stored/company_totals", aggregate_amounts(payments, ["company_id"])
        )
        workspace.write(
            "stored/country_averages", _compute_country_averages(totals, companies.rows)
        )

    feed = read_rows(spark, input_dir, PAYMENT_FEED)
    deleted_ids = get_removal_request_ids(
        read_rows(spark, input_dir, REMOVAL_REQUESTS), PAYMENTS.name
    ).toDF("id")
    added = get_latest_versions(feed).join(
        distinct_keys(deleted_ids, "id"), "id", "left_anti"
    )
    retracted = semi_join(payments, union_all([feed, deleted_ids]), "id")
    totals = update_totals(
        workspace.table("stored/company_totals").read(),
        ["company_id"],
        added,
        retracted,
    )

    company_updates = get_latest_versions(
        read_rows(spark, input_dir, COMPANY_FEED)
    ).select("id", "country")
    averages = _compute_country_averages(
        totals, upsert_rows(companies, company_updates).rows
    )
    return decimals_to_double(workspace.write("country_averages", averages))


def _compute_country_averages(
    company_totals: DataFrame, companies: DataFrame
) -> DataFrame:
    totals = merge_totals(
        with_company(company_totals, companies, "country").drop("company_id"),
        ["country"],
    )
    average = reported_mean(F.col("total_amount"), F.col("amount_count"))
    return totals.select(
        "country", "payment_count", "total_amount", average.alias("average")
    )
