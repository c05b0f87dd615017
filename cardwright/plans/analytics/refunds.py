"""Refund-to-purchase matching and company settlements net of refunds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwright.functions.money import decimals_to_double
from cardwright.functions.outcomes import is_accepted
from cardwright.functions.times import month_start
from cardwright.operators.integrity import first_matching_case
from cardwright.operators.joins import lookup
from cardwright.operators.ordering import last_non_null, scan_groups, sum_before
from cardwright.sources.catalog import PAYMENTS
from cardwright.sources.inputs import Folders, read_rows
from cardwright.sources.scratch import materialize


def match_refunds(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """Match each accepted refund to the latest accepted purchase with the same card and company (an as-of join).

    The status is no_purchase if there is no purchase at or before the refund, exceeds_purchase if the purchase's
    cumulative refunds (``refunded_total``) exceed its amount, and matched otherwise. The first two are indicators
    of refund fraud.
    """
    customer_keys = ["credit_card_id", "company_id"]
    payments = _read_accepted_payments(spark, input_dir).filter(
        "credit_card_id IS NOT NULL AND amount != 0"
    )
    candidates = lookup(
        payments,
        payments.filter("amount < 0").select(customer_keys).distinct(),
        customer_keys,
        "left_semi",
    )
    events = materialize(
        candidates.selectExpr(
            *customer_keys, "id", "paid_at", "amount", "amount < 0 AS is_refund"
        )
    )

    latest_purchase = last_non_null(
        F.when(~F.col("is_refund"), F.struct("id", "amount"))
    )
    refunds = scan_groups(
        events, customer_keys, ["paid_at", "is_refund", "id"], purchase=latest_purchase
    ).filter("is_refund")
    refunds = materialize(refunds.withColumn("purchase_id", F.col("purchase.id")))
    refunds = scan_groups(
        refunds,
        [*customer_keys, "purchase_id"],
        ["paid_at", "id"],
        earlier=sum_before(F.col("amount")),
    )
    refunded_total = F.when(
        F.col("purchase").isNotNull(), -F.col("earlier") - F.col("amount")
    )
    violations = {
        "no_purchase": F.isnull("purchase"),
        "exceeds_purchase": refunded_total > F.col("purchase.amount"),
    }
    matched = refunds.select(
        "id",
        *customer_keys,
        "amount",
        "purchase_id",
        F.col("purchase.amount").alias("purchase_amount"),
        refunded_total.alias("refunded_total"),
        first_matching_case(violations, "matched").alias("status"),
    )
    return decimals_to_double(matched)


def company_settlements(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """Compute each company's monthly payout: accepted sales minus refunds.

    If refunds exceed sales, the month's payout is zero and the debt is carried forward against later months.
    The cumulative payout therefore equals the running maximum of cumulative net sales, so no loop is needed.
    """
    company_window = Window.partitionBy("company_id").orderBy("pay_month")
    settlements = (
        _read_accepted_payments(spark, input_dir)
        .groupBy("company_id", month_start("paid_at").alias("pay_month"))
        .agg(
            F.expr("sum(greatest(amount, 0)) AS sales"),
            F.expr("sum(greatest(-amount, 0)) AS refunds"),
        )
        .withColumn(
            "earned", F.sum(F.col("sales") - F.col("refunds")).over(company_window)
        )
        .withColumn("paid", F.greatest(F.max("earned").over(company_window), F.lit(0)))
        .withColumn(
            "payout", F.col("paid") - F.lag("paid", default=0).over(company_window)
        )
        .withColumn("debt_carried", F.col("paid") - F.col("earned"))
    )
    return decimals_to_double(settlements.drop("earned", "paid"))


def _read_accepted_payments(spark: SparkSession, input_dir: Folders) -> DataFrame:
    payments = read_rows(spark, input_dir, PAYMENTS).filter(is_accepted())
    return payments.filter(
        "company_id IS NOT NULL AND paid_at IS NOT NULL AND amount IS NOT NULL"
    )
