"""Single-table queries that filter, project or sort rows."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwright.functions.money import decimals_to_double
from cardwright.functions.outcomes import is_declined
from cardwright.functions.text import collated
from cardwright.functions.times import is_on_dates
from cardwright.plans.entities import parse_card_expiries
from cardwright.plans.reports import defaults
from cardwright.sources.catalog import COMPANIES, CREDIT_CARDS, PAYMENTS, stored_table
from cardwright.sources.inputs import Folders, read_rows, read_table


def all_rows(
    spark: SparkSession, input_dir: Folders, *, table: str = "payments"
) -> DataFrame:
    """List every row of a stored table with all its columns."""
    return decimals_to_double(read_rows(spark, input_dir, stored_table(table)))


def company_contacts(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """List each company's contact details, aliased to the column names used in reports."""
    companies = read_rows(spark, input_dir, COMPANIES)
    return companies.selectExpr(
        "id AS company_id", "company_name", "phone AS phone_number", "country"
    )


def rows_with_value(
    spark: SparkSession,
    input_dir: Folders,
    *,
    table: str = "companies",
    column: str = "country",
    value: str = defaults.COUNTRY,
) -> DataFrame:
    """List a stored table's rows where ``column`` equals ``value``, such as companies by country or a card by id."""
    source_table = read_table(spark, input_dir, stored_table(table))
    return decimals_to_double(
        source_table.rows.filter(
            F.col(column) == F.lit(value).cast(source_table.spec.column(column).type)
        )
    )


def companies_in_country_collated(
    spark: SparkSession, input_dir: Folders, *, country: str = defaults.COUNTRY
) -> DataFrame:
    """List the companies in a country, using case- and accent-insensitive matching."""
    return read_rows(spark, input_dir, COMPANIES).filter(collated("country") == country)


def declined_payments(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """List the payments with any decline code. Payments with an unknown outcome are excluded."""
    return decimals_to_double(
        read_rows(spark, input_dir, PAYMENTS).filter(is_declined())
    )


def undated_payments(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """List the payments that have an amount but no timestamp, and so do not count towards any day's total."""
    return decimals_to_double(
        read_rows(spark, input_dir, PAYMENTS).filter(
            "amount IS NOT NULL AND paid_at IS NULL"
        )
    )


def payments_in_amount_band(
    spark: SparkSession,
    input_dir: Folders,
    *,
    lowest: Decimal = defaults.MIN_AMOUNT,
    highest: Decimal = defaults.MAX_AMOUNT,
) -> DataFrame:
    """List the payments with an amount between ``lowest`` and ``highest``, inclusive."""
    return decimals_to_double(
        read_rows(spark, input_dir, PAYMENTS).filter(
            F.col("amount").between(lowest, highest)
        )
    )


def payments_on_days(
    spark: SparkSession,
    input_dir: Folders,
    *,
    days: Sequence[date] = defaults.REPORT_DATES,
) -> DataFrame:
    """List the payments made on any of the given days."""
    return decimals_to_double(
        read_rows(spark, input_dir, PAYMENTS).filter(
            is_on_dates(F.col("paid_at"), days)
        )
    )


def payment_days(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """Derive each payment's booking date from its timestamp."""
    return read_rows(spark, input_dir, PAYMENTS).select(
        "id", "paid_at", F.to_date("paid_at").alias("date")
    )


def card_expiry_dates(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """Return each loaded card's expiry as a date, or null if it cannot be parsed."""
    return parse_card_expiries(read_table(spark, input_dir, CREDIT_CARDS))


def payments_by_amount(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """List all payments sorted by amount descending, nulls last."""
    return decimals_to_double(
        read_rows(spark, input_dir, PAYMENTS).orderBy(F.desc("amount"), "id")
    )


def largest_payments(
    spark: SparkSession, input_dir: Folders, *, top: int = 10
) -> DataFrame:
    """Return the top N payments by amount without a full sort. Ties are broken by ascending id."""
    return decimals_to_double(
        read_rows(spark, input_dir, PAYMENTS).orderBy(F.desc("amount"), "id").limit(top)
    )


def company_directory(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """List the companies with their phone numbers, sorted by country and name."""
    companies = read_rows(spark, input_dir, COMPANIES)
    return companies.orderBy("country", "company_name", "id").select(
        "country", "company_name", "phone"
    )
