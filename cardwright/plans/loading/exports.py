"""Exports of the payment table: CSV card statements and a copy partitioned by month."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwright.errors import ConstraintViolation
from cardwright.functions.money import decimals_to_double
from cardwright.functions.times import is_on_dates, month_start
from cardwright.operators.ordering import number_rows
from cardwright.plans.entities import with_card, with_company
from cardwright.sources.catalog import COMPANIES, CREDIT_CARDS, PAYMENTS
from cardwright.sources.files import Location
from cardwright.sources.inputs import Folders, read_rows
from cardwright.sources.outputs import VersionedTable
from cardwright.sources.text_files import export_csv
from cardwright.sources.workspace import Workspace

MONTHLY_COPY = "payments_by_month"


def export_card_statements(
    spark: SparkSession, input_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Export all payments as CSV files, with a global row number ordered by card, timestamp and id.

    The IBAN and company name are added where available. Reading the files in name order yields rows in
    row_no order. Returns the rows read back from the exported files.
    """
    workspace = Workspace(spark, input_dir, output_dir)
    payments = read_rows(spark, input_dir, PAYMENTS)
    payments = with_company(
        payments, read_rows(spark, input_dir, COMPANIES), "company_name", how="left"
    )
    payments = with_card(
        payments, read_rows(spark, input_dir, CREDIT_CARDS), "iban", how="left"
    )
    payments = payments.select(
        "id", "credit_card_id", "iban", "company_name", "paid_at", "amount"
    )
    numbered = number_rows(payments, ["credit_card_id", "paid_at", "id"], "row_no")
    return decimals_to_double(export_csv(numbered, workspace.table("card_statements")))


def partition_payments_by_month(
    spark: SparkSession,
    input_dir: Folders,
    output_dir: str | None = None,
    *,
    month: date | None = None,
) -> DataFrame:
    """Write a copy of the payments partitioned by month, so that date-filtered reports can prune partitions.

    With ``month``, only that partition of an existing copy is overwritten. Returns monthly control totals, read
    back from the copy and reconciled with the source row count. Payments without a timestamp have a null month.
    """
    workspace = Workspace(spark, input_dir, output_dir)
    target_table = workspace.table(MONTHLY_COPY)
    payments = read_rows(spark, input_dir, PAYMENTS).withColumn(
        "pay_month", month_start("paid_at")
    )
    target_month = month and month.replace(day=1)
    target_table.write_partitions(payments, "pay_month", target_month)

    metrics = [
        F.count("*").alias("row_count"),
        F.sum("amount").cast("double").alias("total_amount"),
        F.min("paid_at").alias("first_paid_at"),
        F.max("paid_at").alias("last_paid_at"),
    ]
    monthly_totals = workspace.write(
        "monthly_figures", target_table.read().groupBy("pay_month").agg(*metrics)
    )
    month_filter = F.col("pay_month") == target_month if target_month else F.lit(True)
    expected = payments.filter(month_filter).count()
    actual = monthly_totals.filter(month_filter).agg(F.sum("row_count")).first()[0]
    if expected != (actual or 0):
        raise ConstraintViolation(
            f"the monthly copy holds {actual} of {expected} payments"
        )
    return monthly_totals


def read_payments_of_day(spark: SparkSession, output_dir: str, day: date) -> DataFrame:
    """Read one day from the output of :func:`partition_payments_by_month`, scanning only that month's partition."""
    month_payments = VersionedTable(
        Location(spark, output_dir) / MONTHLY_COPY
    ).read_partition(day.replace(day=1))
    return month_payments.filter(is_on_dates(F.col("paid_at"), [day])).drop("pay_month")
