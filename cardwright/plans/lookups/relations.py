"""Queries that filter or enrich a table using joins and subqueries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwright.functions.money import decimals_to_double, exact_mean
from cardwright.operators.joins import distinct_keys, not_in
from cardwright.plans.entities import as_migrated_users, with_card, with_company
from cardwright.plans.reports import defaults, sales
from cardwright.sources.catalog import COMPANIES, CREDIT_CARDS, PAYMENTS
from cardwright.sources.inputs import Folders, read_rows, read_table, resolve_users_spec


def payments_with_company(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """List the payments to known companies, with the company's name and country."""
    companies = read_rows(spark, input_dir, COMPANIES)
    payments = with_company(
        read_rows(spark, input_dir, PAYMENTS), companies, "company_name", "country"
    )
    return decimals_to_double(
        payments.select("id", "paid_at", "amount", "company_name", "country")
    )


def payments_with_iban(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """List all payments with their card's IBAN, null where no card matches."""
    cards = read_rows(spark, input_dir, CREDIT_CARDS)
    payments = with_card(
        read_rows(spark, input_dir, PAYMENTS), cards, "iban", how="left"
    )
    return decimals_to_double(payments.select("id", "credit_card_id", "iban", "amount"))


def fully_linked_payments(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """List the payments that have a matching user, card and company, with the columns needed for a receipt."""
    payments = with_card(
        read_rows(spark, input_dir, PAYMENTS),
        read_rows(spark, input_dir, CREDIT_CARDS),
        "iban",
    )
    payments = with_company(
        payments, read_rows(spark, input_dir, COMPANIES), "company_name"
    )
    users = as_migrated_users(
        read_table(spark, input_dir, resolve_users_spec(spark, input_dir))
    ).rows
    joined = payments.join(
        users.selectExpr("id AS user_id", "personal_email AS email"), "user_id"
    )
    return decimals_to_double(
        joined.select("id", "amount", "email", "iban", "company_name")
    )


def cards_in_use(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """List the cards that have at least one payment."""
    return _filter_cards_by_usage(spark, input_dir, "left_semi")


def unused_cards(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """List the cards that have no payment."""
    return _filter_cards_by_usage(spark, input_dir, "left_anti")


def payments_outside_country(
    spark: SparkSession, input_dir: Folders, *, country: str = defaults.COUNTRY
) -> DataFrame:
    """List the payments whose company_id is NOT IN a country's company ids. A null id evaluates to unknown."""
    company_ids = (
        read_rows(spark, input_dir, COMPANIES)
        .filter(F.col("country") == country)
        .select("id")
    )
    return decimals_to_double(
        not_in(read_rows(spark, input_dir, PAYMENTS), "company_id", company_ids)
    )


def payments_above_mean(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """List the payments whose amount exceeds the mean of all payments."""
    payments = read_rows(spark, input_dir, PAYMENTS)
    mean = payments.agg(exact_mean(F.sum("amount"), F.count("amount"))).scalar()
    return decimals_to_double(payments.filter(F.col("amount") > mean))


def companies_near_rival(
    spark: SparkSession, input_dir: Folders, *, rival: str = defaults.COMPETITOR_NAME
) -> DataFrame:
    """List the companies in a competitor's country, including the competitor. Fails if its name is not unique."""
    return sales.filter_companies_in_same_country(
        read_rows(spark, input_dir, COMPANIES), rival
    )


def _filter_cards_by_usage(
    spark: SparkSession, input_dir: Folders, how: str
) -> DataFrame:
    used_card_ids = distinct_keys(
        read_rows(spark, input_dir, PAYMENTS), "credit_card_id", "id"
    )
    return (
        read_rows(spark, input_dir, CREDIT_CARDS)
        .join(used_card_ids, "id", how)
        .select("id", "iban", "expiring_date")
    )
