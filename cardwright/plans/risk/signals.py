"""Risk signals that flag payments for review."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwright.functions.money import decimals_to_double
from cardwright.functions.outcomes import is_accepted
from cardwright.functions.places import great_circle_km, has_valid_coordinates
from cardwright.functions.times import seconds_between
from cardwright.operators.joins import lookup
from cardwright.operators.ordering import (
    group_total,
    previous_row,
    scan_groups,
    sum_before,
)
from cardwright.operators.sampling import stratified_sample
from cardwright.plans.entities import parse_card_expiries, with_company
from cardwright.sources.catalog import COMPANIES, CREDIT_CARDS, PAYMENTS
from cardwright.sources.inputs import Folders, read_rows, read_table
from cardwright.sources.scratch import materialize

SECONDS_PER_HOUR = 3600


def payments_on_expired_cards(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """Find payments accepted after the card's expiry date."""
    expired_card_payments = (
        read_rows(spark, input_dir, PAYMENTS)
        .filter(is_accepted())
        .join(
            parse_card_expiries(read_table(spark, input_dir, CREDIT_CARDS)),
            "credit_card_id",
        )
        .select("id", "credit_card_id", "paid_at", "amount", "expiring_date")
        .withColumn("days_expired", F.datediff(F.to_date("paid_at"), "expiring_date"))
        .filter("days_expired > 0")
    )
    return decimals_to_double(expired_card_payments)


def double_charges(
    spark: SparkSession, input_dir: Folders, *, within_seconds: int = 120
) -> DataFrame:
    """Find accepted payments made shortly after another with the same card, company and amount."""
    partition_cols = ["credit_card_id", "company_id", "amount"]
    order_cols = ["paid_at", "id"]
    charges = (
        read_rows(spark, input_dir, PAYMENTS)
        .filter(is_accepted())
        .filter(
            "amount > 0 AND credit_card_id IS NOT NULL AND company_id IS NOT NULL AND paid_at IS NOT NULL"
        )
        .select(*partition_cols, *order_cols)
    )
    gap_seconds = seconds_between(F.col("previous.paid_at"), F.col("paid_at"))
    duplicate_charges = (
        scan_groups(
            charges, partition_cols, order_cols, previous=previous_row("id", "paid_at")
        )
        .select(
            "id",
            F.col("previous.id").alias("previous_id"),
            *partition_cols,
            gap_seconds.alias("gap_seconds"),
        )
        .filter(F.col("gap_seconds") <= within_seconds)
    )
    return decimals_to_double(duplicate_charges)


def impossible_travel(
    spark: SparkSession,
    input_dir: Folders,
    *,
    min_km: float = 100.0,
    max_km_per_hour: float = 900.0,
) -> DataFrame:
    """Find consecutive payments on a card whose locations imply an impossible travel speed.

    Payments without valid coordinates are skipped and don't break a card's sequence.
    """
    lat = F.col("lat")
    longitude = F.col("longitude")
    previous = F.col("previous")
    payments = (
        read_rows(spark, input_dir, PAYMENTS)
        .filter(has_valid_coordinates(lat, longitude))
        .filter("credit_card_id IS NOT NULL AND paid_at IS NOT NULL")
        .select("credit_card_id", "paid_at", "id", "lat", "longitude")
    )
    previous_payment = previous_row("id", "paid_at", "lat", "longitude")
    payment_pairs = scan_groups(
        payments, ["credit_card_id"], ["paid_at", "id"], previous=previous_payment
    ).select(
        "id",
        previous["id"].alias("previous_id"),
        "credit_card_id",
        great_circle_km(previous["lat"], previous["longitude"], lat, longitude).alias(
            "distance_km"
        ),
        seconds_between(previous["paid_at"], F.col("paid_at")).alias("gap_seconds"),
    )
    reachable_km = F.col("gap_seconds") * max_km_per_hour / SECONDS_PER_HOUR
    return payment_pairs.filter(
        F.col("distance_km") > F.greatest(F.lit(min_km), reachable_km)
    )


def amount_outliers(
    spark: SparkSession, input_dir: Folders, *, min_payments: int = 20, spreads: int = 3
) -> DataFrame:
    """Find payments more than ``spreads`` interquartile ranges above their company's upper quartile.

    Only positive amounts are included, and companies with fewer than ``min_payments`` of them are skipped.
    Quartiles are exact and are computed from cumulative counts over each company's distinct amounts.
    """
    payments = read_rows(spark, input_dir, PAYMENTS).filter(
        "company_id IS NOT NULL AND amount > 0"
    )
    count = F.col("count")
    count_below = F.col("below")
    total_count = F.col("total")
    histogram = materialize(payments.groupBy("company_id", "amount").count())
    cumulative_counts = scan_groups(
        histogram,
        ["company_id"],
        ["amount"],
        below=sum_before(count),
        total=group_total(count),
    )

    def compute_quartile(n: int) -> Column:
        return F.min(
            F.when(4 * (count_below + count) >= n * total_count, F.col("amount"))
        ).alias(f"q{n}")

    quartiles = (
        cumulative_counts.filter(total_count >= min_payments)
        .groupBy("company_id")
        .agg(compute_quartile(1), compute_quartile(3))
    )
    upper_bound = F.col("q3") + spreads * (F.col("q3") - F.col("q1"))
    outliers = lookup(payments, quartiles, ["company_id"], "inner").filter(
        F.col("amount") > upper_bound
    )
    return decimals_to_double(outliers.select("id", "company_id", "amount", "q1", "q3"))


def audit_sample(
    spark: SparkSession, input_dir: Folders, *, one_in: int = 50, seed: int = 0
) -> DataFrame:
    """Draw a reproducible payment sample stratified by country and outcome, rounding each exact quota up."""
    companies = read_rows(spark, input_dir, COMPANIES)
    payments = with_company(
        read_rows(spark, input_dir, PAYMENTS), companies, "country", how="left"
    )
    payments = payments.select("id", "country", "declined", "paid_at", "amount")
    return decimals_to_double(
        stratified_sample(payments, ["country", "declined"], "id", one_in, seed)
    )
