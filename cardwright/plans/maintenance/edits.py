"""Single-table data and schema changes that run independently of the full maintenance pipeline.

Each job writes and returns the updated table. When a column's type or length limit changes, incompatible
values are set to null and quarantined. With ``strict``, they fail the job instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwright.functions.money import decimals_to_double
from cardwright.functions.parsing import ISO_FORMAT, parse_cvv
from cardwright.operators.changes import (
    delete_where,
    insert_rows,
    update_by_key,
    update_where,
)
from cardwright.operators.evolution import (
    AddColumn,
    DropColumn,
    RenameColumn,
    ResizeColumn,
    ChangeColumnType,
)
from cardwright.plans.entities import make_expiry_parser, get_latest_versions
from cardwright.plans.maintenance.migration import (
    SCHEMA_CHANGES,
    expiry_to_iso_text,
    plan_alteration,
)
from cardwright.plans.steps import Step, publish
from cardwright.sources.catalog import (
    CARDHOLDERS,
    COMPANIES,
    COMPANY_FEED,
    CREDIT_CARDS,
    PAYMENTS,
)
from cardwright.sources.inputs import Folders, read_table, read_tables
from cardwright.sources.workspace import Workspace


def preregister_companies(
    spark: SparkSession, input_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Insert new companies from the feed with only id and name, leaving unconfirmed contact details null."""
    companies, feed = read_tables(spark, input_dir, COMPANIES, COMPANY_FEED).values()
    new_rows = (
        get_latest_versions(feed.rows)
        .join(companies.rows, "id", "left_anti")
        .select("id", "company_name")
    )
    step = Step(
        "preregister_companies",
        [insert_rows(companies, new_rows)],
        {"inserted/companies": new_rows},
    )
    return _apply_step(spark, input_dir, output_dir, step)


def update_company_phones(
    spark: SparkSession, input_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Update each existing company's phone number from its latest feed row, even if the new value is null."""
    companies, feed = read_tables(spark, input_dir, COMPANIES, COMPANY_FEED).values()
    phones = (
        get_latest_versions(feed.rows)
        .join(companies.rows, "id", "left_semi")
        .select("id", "phone")
    )
    step = Step(
        "update_company_phones",
        [update_by_key(companies, phones)],
        {"updated/companies": phones},
    )
    return _apply_step(spark, input_dir, output_dir, step)


def normalize_card_ibans(
    spark: SparkSession, input_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Normalize IBANs to electronic format: uppercase with no spaces."""
    cards = read_table(spark, input_dir, CREDIT_CARDS)
    needs_normalization = F.col("iban").rlike("[ a-z]")
    normalized = update_where(
        cards, needs_normalization, {"iban": F.upper(F.replace("iban", F.lit(" ")))}
    )
    records = {
        "updated/credit_cards": cards.rows.filter(needs_normalization).selectExpr(
            "id", "iban AS previous_iban"
        )
    }
    return _apply_step(
        spark,
        input_dir,
        output_dir,
        Step("normalize_card_ibans", [normalized], records),
    )


def delete_zero_payments(
    spark: SparkSession, input_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Delete zero-amount payments, which are only card verifications. Payments with a null amount are retained."""
    remaining, deleted = delete_where(
        read_table(spark, input_dir, PAYMENTS), F.col("amount") == 0
    )
    step = Step(
        "delete_zero_payments",
        [remaining],
        {"deleted/payments": deleted.select("id")},
        can_break_rules=False,
    )
    return _apply_step(spark, input_dir, output_dir, step)


def add_card_review_date(
    spark: SparkSession, input_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Add the date column fecha_actual to the card table, initialized to null."""
    cards = read_table(spark, input_dir, CREDIT_CARDS)
    step = plan_alteration(
        "add_card_review_date", cards, [AddColumn("fecha_actual", "date")], strict=True
    )
    return _apply_step(spark, input_dir, output_dir, step)


def drop_company_website(
    spark: SparkSession, input_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Drop the website column from the company table."""
    companies = read_table(spark, input_dir, COMPANIES)
    step = plan_alteration(
        "drop_company_website", companies, [DropColumn("website")], strict=True
    )
    return _apply_step(spark, input_dir, output_dir, step)


def rename_cardholder_email(
    spark: SparkSession, input_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Rename the cardholders' email column to personal_email."""
    users = read_table(spark, input_dir, CARDHOLDERS)
    step = plan_alteration(
        "rename_cardholder_email",
        users,
        [RenameColumn("email", "personal_email")],
        strict=True,
    )
    return _apply_step(spark, input_dir, output_dir, step)


def retype_expiry_to_date(
    spark: SparkSession,
    input_dir: Folders,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Convert the card expiry column from strings (month/day/year or yyyy-MM-dd) to dates."""
    cards = read_table(spark, input_dir, CREDIT_CARDS)
    change = ChangeColumnType(
        "expiring_date", "date", make_expiry_parser(cards.spec, ISO_FORMAT)
    )
    step = plan_alteration("retype_expiry_to_date", cards, [change], strict)
    return _apply_step(spark, input_dir, output_dir, step)


def retype_expiry_to_iso_text(
    spark: SparkSession,
    input_dir: Folders,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Convert the card expiry column from dates or date strings to yyyy-MM-dd strings."""
    cards = read_table(spark, input_dir, CREDIT_CARDS)
    step = plan_alteration(
        "retype_expiry_to_iso_text",
        cards,
        [expiry_to_iso_text(cards, ISO_FORMAT)],
        strict,
    )
    return _apply_step(spark, input_dir, output_dir, step)


def retype_cvv_to_int(
    spark: SparkSession,
    input_dir: Folders,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Convert the card table's cvv column to an integer. Leading zeros are lost."""
    cards = read_table(spark, input_dir, CREDIT_CARDS)
    step = plan_alteration(
        "retype_cvv_to_int", cards, [ChangeColumnType("cvv", "int", parse_cvv)], strict
    )
    return _apply_step(spark, input_dir, output_dir, step)


def resize_card_pin(
    spark: SparkSession,
    input_dir: Folders,
    output_dir: str | None = None,
    *,
    limit: int = 4,
    strict: bool = False,
) -> DataFrame:
    """Set the maximum length of the card table's pin column. Values are never truncated."""
    cards = read_table(spark, input_dir, CREDIT_CARDS)
    step = plan_alteration(
        "resize_card_pin", cards, [ResizeColumn("pin", limit)], strict
    )
    return _apply_step(spark, input_dir, output_dir, step)


def alter_card_columns(
    spark: SparkSession,
    input_dir: Folders,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Apply the five card schema changes in a single pass, retaining the PAN and the string expiry."""
    cards = read_table(spark, input_dir, CREDIT_CARDS)
    step = plan_alteration(
        "alter_card_columns", cards, SCHEMA_CHANGES["credit_cards"], strict
    )
    return _apply_step(spark, input_dir, output_dir, step)


def _apply_step(
    spark: SparkSession, input_dir: Folders, output_dir: str | None, step: Step
) -> DataFrame:
    (table,) = step.tables
    return decimals_to_double(
        publish(Workspace(spark, input_dir, output_dir), step)[table.name]
    )
