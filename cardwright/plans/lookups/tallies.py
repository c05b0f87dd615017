"""Simple aggregate queries: counts, sums and means."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwright.functions.money import decimals_to_double, exact_mean, reported_mean
from cardwright.operators.totals import aggregate_amounts
from cardwright.plans.entities import with_company
from cardwright.plans.reports import defaults, sales
from cardwright.sources.catalog import COMPANIES, CREDIT_CARDS, PAYMENTS
from cardwright.sources.inputs import Folders, read_rows


def card_count(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """Count the cards."""
    return read_rows(spark, input_dir, CREDIT_CARDS).agg(
        F.count("*").alias("card_count")
    )


def paying_user_count(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """Count the distinct users referenced by payments."""
    return read_rows(spark, input_dir, PAYMENTS).agg(
        F.count_distinct("user_id").alias("user_count")
    )


def card_users(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """List the distinct (card, user) pairs in payments, including pairs with nulls."""
    return (
        read_rows(spark, input_dir, PAYMENTS)
        .select("credit_card_id", "user_id")
        .distinct()
    )


def amount_coverage_by_company(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """Count payments and non-null amounts per company id."""
    return aggregate_amounts(
        read_rows(spark, input_dir, PAYMENTS), ["company_id"]
    ).drop("total_amount")


def total_by_day(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """Sum all payments per calendar day."""
    return decimals_to_double(sales.daily_totals(read_rows(spark, input_dir, PAYMENTS)))


def mean_by_outcome(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """Compute the mean amount, to 6 decimal places, for each value of the declined flag."""
    mean = exact_mean(F.sum("amount"), F.count("amount"))
    return decimals_to_double(
        read_rows(spark, input_dir, PAYMENTS)
        .groupBy("declined")
        .agg(mean.alias("average"))
    )


def mean_by_user(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """Compute the mean amount per user, rounded to 3 decimal places as in the reports."""
    mean = reported_mean(F.sum("amount"), F.count("amount"))
    return decimals_to_double(
        read_rows(spark, input_dir, PAYMENTS)
        .groupBy("user_id")
        .agg(mean.alias("average"))
    )


def total_by_company_and_outcome(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """Count and sum payments per company and outcome. Companies with the same name are aggregated separately."""
    totals = (
        read_rows(spark, input_dir, PAYMENTS)
        .groupBy("company_id", "declined")
        .agg(F.count("*").alias("payment_count"), F.sum("amount").alias("total_amount"))
    )
    enriched = with_company(
        totals, read_rows(spark, input_dir, COMPANIES), "company_name"
    )
    return decimals_to_double(
        enriched.select("company_name", "declined", "payment_count", "total_amount")
    )


def card_volume_category(
    spark: SparkSession,
    input_dir: Folders,
    *,
    threshold: int = defaults.VOLUME_THRESHOLD,
) -> DataFrame:
    """Count payments per card id and label each card by whether its count exceeds the threshold."""
    label = sales.volume_label(F.count("*"), threshold)
    payments_by_card = read_rows(spark, input_dir, PAYMENTS).groupBy("credit_card_id")
    return payments_by_card.agg(
        F.count("*").alias("transactions_num"), label.alias("transaction_category")
    )
