"""Standalone jobs for the standard sales reports. String comparisons are exact unless a job states otherwise."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from cardwright.functions.money import decimals_to_double
from cardwright.functions.text import collated
from cardwright.plans.entities import with_company
from cardwright.plans.reports import defaults, sales
from cardwright.sources.catalog import COMPANIES, PAYMENTS
from cardwright.sources.inputs import Folders, read_rows, read_tables

Report = Callable[..., DataFrame]


def report_selling_countries(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """List the countries whose companies have payments. A null country is returned as a separate row."""
    return _run_totals_report(spark, input_dir, sales.selling_countries)


def report_selling_country_count(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """Count the countries whose companies have payments. A null country is not counted."""
    return _run_totals_report(spark, input_dir, sales.selling_country_count)


def report_top_avg_company(
    spark: SparkSession, input_dir: Folders, *, top: int = defaults.TOP_COMPANIES
) -> DataFrame:
    """Find the company with the highest rounded mean payment. Ties are broken by smallest id."""
    return _run_totals_report(spark, input_dir, sales.top_avg_company, top)


def report_country_transactions(
    spark: SparkSession, input_dir: Folders, *, country: str = defaults.COUNTRY
) -> DataFrame:
    """List all payments to companies in the given country."""
    return _run_payments_report(spark, input_dir, sales.country_transactions, country)


def report_above_avg_companies(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """List the companies with at least one payment above the mean of all payments."""
    return _run_totals_report(spark, input_dir, sales.above_avg_companies)


def report_inactive_companies(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """List the companies with no payments, as candidates for removal."""
    return _run_totals_report(spark, input_dir, sales.inactive_companies)


def report_top_days(
    spark: SparkSession, input_dir: Folders, *, top: int = defaults.TOP_DAYS
) -> DataFrame:
    """Find the days with the largest payment total. Ties are broken by earliest date."""
    return decimals_to_double(
        sales.top_days(read_rows(spark, input_dir, PAYMENTS), top)
    )


def report_top_company_days(
    spark: SparkSession, input_dir: Folders, *, top: int = defaults.TOP_DAYS
) -> DataFrame:
    """Find the largest daily totals of accepted payments, grouped by company name."""
    return _run_payments_report(spark, input_dir, sales.top_company_days, top)


def report_avg_by_country(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """Compute the mean payment per country, highest first."""
    return _run_totals_report(spark, input_dir, sales.avg_by_country)


def report_peers_join(
    spark: SparkSession, input_dir: Folders, *, rival: str = defaults.COMPETITOR_NAME
) -> DataFrame:
    """List the payments to other named companies in a competitor's country.

    Companies with a null name are excluded. The job fails if multiple companies have the competitor's name.
    """
    return _run_payments_report(spark, input_dir, sales.peers_by_name, rival)


def report_peers_subquery(
    spark: SparkSession, input_dir: Folders, *, rival: str = defaults.COMPETITOR_NAME
) -> DataFrame:
    """List the payments to all other companies in a competitor's country, including those with a null name.

    The job fails if multiple companies have the competitor's name.
    """
    return _run_payments_report(spark, input_dir, sales.peers_by_id, rival)


def report_amount_on_dates(
    spark: SparkSession,
    input_dir: Folders,
    *,
    days: Sequence[date] = defaults.REPORT_DATES,
    lowest: Decimal = defaults.MIN_AMOUNT,
    highest: Decimal = defaults.MAX_AMOUNT,
) -> DataFrame:
    """List the payments in an amount range on the given dates with company contact details, largest first."""
    return _run_payments_report(
        spark, input_dir, sales.amount_on_dates, days, lowest, highest
    )


def report_volume_category(
    spark: SparkSession,
    input_dir: Folders,
    *,
    threshold: int = defaults.VOLUME_THRESHOLD,
) -> DataFrame:
    """Count payments per company name and assign a volume category for capacity planning, highest count first."""
    return _run_totals_report(spark, input_dir, sales.volume_category, threshold)


def country_payments_collated(
    spark: SparkSession, input_dir: Folders, *, country: str = defaults.COUNTRY
) -> DataFrame:
    """List a country's payments, ignoring case and accents in the country name.

    Only the company filter is collated; the join with payments still uses binary comparison.
    """
    companies = read_rows(spark, input_dir, COMPANIES).filter(
        collated("country") == country
    )
    payments = with_company(read_rows(spark, input_dir, PAYMENTS), companies, "country")
    return decimals_to_double(
        payments.select("id", "company_id", "country", "paid_at", "amount")
    )


def _run_payments_report(
    spark: SparkSession, input_dir: Folders, report_fn: Report, *args: object
) -> DataFrame:
    payments, companies = read_tables(spark, input_dir, PAYMENTS, COMPANIES).values()
    return decimals_to_double(report_fn(payments.rows, companies.rows, *args))


def _run_totals_report(
    spark: SparkSession, input_dir: Folders, report_fn: Report, *args: object
) -> DataFrame:
    payments, companies = read_tables(spark, input_dir, PAYMENTS, COMPANIES).values()
    return decimals_to_double(
        report_fn(sales.company_totals(payments.rows), companies.rows, *args)
    )
