"""Sales report transformations over the payment and company DataFrames, using exact decimal arithmetic.

Declined payments are included unless a report states otherwise. Company-level reports take the output of
:func:`company_totals` instead of raw payments. Pre-aggregating lets them share a single scan and avoids
skew in the subsequent join, even if one company has a third of all payments.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwright.functions.money import exact_mean, reported_mean
from cardwright.functions.outcomes import is_accepted
from cardwright.functions.times import is_on_dates
from cardwright.plans.entities import with_company


def filter_payments_by_companies(
    payments: DataFrame, companies: DataFrame
) -> DataFrame:
    """Return the payments made to any of the given companies."""
    return with_company(payments, companies, how="left_semi").select(payments.columns)


def filter_companies_with_totals(totals: DataFrame, companies: DataFrame) -> DataFrame:
    """Return the companies that have a row in ``totals``."""
    return companies.join(totals, F.col("id") == F.col("company_id"), "left_semi")


def company_totals(payments: DataFrame) -> DataFrame:
    """Aggregate payments by company_id, including null and unknown ids."""
    return payments.groupBy("company_id").agg(
        F.count("*").alias("payment_count"),
        F.count("amount").alias("amount_count"),
        F.sum("amount").alias("total_amount"),
        F.max("amount").alias("largest_amount"),
    )


def daily_totals(payments: DataFrame) -> DataFrame:
    """Sum payments by calendar day. Payments with a null timestamp are grouped under a null date."""
    return payments.groupBy(F.to_date("paid_at").alias("date")).agg(
        F.sum("amount").alias("total_sales")
    )


def lookup_company_value(
    companies: DataFrame, company_name: str, column: str
) -> Column:
    """Return a scalar subquery for the named company's ``column``: null if no match, an error if several."""
    ambiguous_name_error = F.raise_error(
        F.lit(f"several companies are called {company_name}")
    )
    value = F.when(F.count("*") > 1, ambiguous_name_error).otherwise(F.max(column))
    return companies.filter(F.col("company_name") == company_name).agg(value).scalar()


def filter_companies_in_same_country(
    companies: DataFrame, company_name: str
) -> DataFrame:
    """Return the companies in the same country as ``company_name``, including that company."""
    return companies.filter(
        F.col("country") == lookup_company_value(companies, company_name, "country")
    )


def volume_label(payment_count: Column, threshold: int) -> Column:
    """Return the volume category for a payment count. A count equal to the threshold is labeled 'Less than'."""
    return F.when(payment_count > threshold, f"More than {threshold}").otherwise(
        f"Less than {threshold}"
    )


def selling_countries(totals: DataFrame, companies: DataFrame) -> DataFrame:
    return filter_companies_with_totals(totals, companies).select("country").distinct()


def selling_country_count(totals: DataFrame, companies: DataFrame) -> DataFrame:
    return filter_companies_with_totals(totals, companies).agg(
        F.count_distinct("country").alias("country_num")
    )


def top_avg_company(totals: DataFrame, companies: DataFrame, top: int) -> DataFrame:
    average = reported_mean(F.col("total_amount"), F.col("amount_count"))
    return (
        with_company(totals, companies, "company_name")
        .select("company_name", "company_id", average.alias("average_sale"))
        .orderBy(F.desc("average_sale"), "company_id")
        .limit(top)
    )


def country_transactions(
    payments: DataFrame, companies: DataFrame, country: str
) -> DataFrame:
    return filter_payments_by_companies(
        payments, companies.filter(F.col("country") == country)
    )


def above_avg_companies(totals: DataFrame, companies: DataFrame) -> DataFrame:
    overall_mean = totals.agg(
        exact_mean(F.sum("total_amount"), F.sum("amount_count"))
    ).scalar()
    return filter_companies_with_totals(
        totals.filter(F.col("largest_amount") > overall_mean), companies
    )


def inactive_companies(totals: DataFrame, companies: DataFrame) -> DataFrame:
    return companies.join(totals, F.col("id") == F.col("company_id"), "left_anti")


def top_days(payments: DataFrame, top: int) -> DataFrame:
    return daily_totals(payments).orderBy(F.desc("total_sales"), "date").limit(top)


def top_company_days(payments: DataFrame, companies: DataFrame, top: int) -> DataFrame:
    accepted_payments = payments.filter(is_accepted()).filter(
        "amount IS NOT NULL AND paid_at IS NOT NULL"
    )
    daily_sales = accepted_payments.groupBy(
        "company_id", F.to_date("paid_at").alias("date")
    ).agg(F.sum("amount").alias("amount"))
    return (
        with_company(daily_sales, companies, "company_name")
        .groupBy("company_name", "date")
        .agg(F.sum("amount").alias("total_sales"))
        .orderBy(F.desc("total_sales"), "company_name", "date")
        .limit(top)
    )


def avg_by_country(totals: DataFrame, companies: DataFrame) -> DataFrame:
    return (
        with_company(totals, companies, "country")
        .groupBy("country")
        .agg(
            reported_mean(F.sum("total_amount"), F.sum("amount_count")).alias("average")
        )
        .orderBy(F.desc("average"), "country")
    )


def peers_by_name(payments: DataFrame, companies: DataFrame, rival: str) -> DataFrame:
    return filter_payments_by_companies(
        payments,
        filter_companies_in_same_country(companies, rival).filter(
            F.col("company_name") != rival
        ),
    )


def peers_by_id(payments: DataFrame, companies: DataFrame, rival: str) -> DataFrame:
    # At most one company has this name, so a null-safe comparison excludes only the competitor's id.
    return filter_payments_by_companies(
        payments,
        filter_companies_in_same_country(companies, rival).filter(
            ~F.col("company_name").eqNullSafe(rival)
        ),
    )


def amount_on_dates(
    payments: DataFrame,
    companies: DataFrame,
    days: Sequence[date],
    lowest: Decimal,
    highest: Decimal,
) -> DataFrame:
    filtered_payments = payments.filter(
        F.col("amount").between(lowest, highest) & is_on_dates(F.col("paid_at"), days)
    )
    return (
        with_company(filtered_payments, companies, "company_name", "phone", "country")
        .selectExpr(
            "company_name",
            "phone AS phone_number",
            "country",
            "to_date(paid_at) AS date",
            "amount",
        )
        .orderBy(F.desc("amount"))
    )


def volume_category(
    totals: DataFrame, companies: DataFrame, threshold: int
) -> DataFrame:
    return (
        with_company(totals, companies, "company_name")
        .groupBy("company_name")
        .agg(F.sum("payment_count").alias("transactions_num"))
        .withColumn(
            "transaction_category", volume_label(F.col("transactions_num"), threshold)
        )
        .orderBy(F.desc("transactions_num"), "company_name")
    )
