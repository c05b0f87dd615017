"""Insert feed rows, rejecting those that violate a constraint.

The result is equivalent to inserting row by row in seq_no order: redelivered rows are deduplicated, the
first valid row per id is inserted, and a rejected row does not block later rows with the same id.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwright.functions.parsing import ISO_FORMAT, parse_iso_date
from cardwright.operators.changes import flag_duplicate_keys, insert_rows
from cardwright.operators.grouping import union_all, deduplicate_feed
from cardwright.operators.integrity import first_matching_case, row_violation_conditions
from cardwright.plans.entities import (
    card_rejection_reason,
    with_card,
    with_company,
    with_payment_rejection_reason,
)
from cardwright.plans.steps import (
    Step,
    Tables,
    execute_step,
    filter_valid_rows,
    refused,
)
from cardwright.session import run_concurrently
from cardwright.sources.catalog import (
    CARD_FEED,
    COMPANIES,
    COMPANY_FEED,
    CREDIT_CARDS,
    PAYMENT_FEED,
    PAYMENTS,
)
from cardwright.sources.inputs import Folders, read_parent_tables, read_tables
from cardwright.sources.scratch import materialize
from cardwright.sources.specs import Table
from cardwright.sources.workspace import Workspace


def plan_card_inserts(tables: Tables) -> Step:
    """Plan card inserts validated against the table spec. For a string expiry, also record the feed's ISO format."""
    cards = tables["credit_cards"]
    flagged = _flag_duplicates(
        cards,
        _prepare_feed(tables["card_feed"], cards).withColumn(
            "reason", card_rejection_reason(cards.spec)
        ),
    )
    expiry_spec = cards.spec.column("expiring_date")
    if expiry_spec.date_formats and ISO_FORMAT not in expiry_spec.date_formats:
        expiry_spec = replace(
            expiry_spec, date_formats=(*expiry_spec.date_formats, ISO_FORMAT)
        )
    cards = insert_rows(
        Table(cards.spec.with_column(expiry_spec), cards.rows),
        filter_valid_rows(flagged).drop("seq_no"),
    )
    inserted = filter_valid_rows(flagged).withColumn(
        "expiring_date", parse_iso_date(F.col("expiring_date"))
    )
    return Step(
        "insert_cards",
        [cards],
        {"inserted/credit_cards": inserted, "quarantine/card_feed": refused(flagged)},
    )


def plan_company_inserts(tables: Tables) -> Step:
    companies = tables["companies"]
    reason = first_matching_case(row_violation_conditions(companies.spec))
    flagged = _flag_duplicates(
        companies,
        _prepare_feed(tables["company_feed"], companies).withColumn("reason", reason),
    )
    records = {
        "inserted/companies": filter_valid_rows(flagged),
        "quarantine/company_feed": refused(flagged),
    }
    return Step(
        "insert_companies",
        [insert_rows(companies, filter_valid_rows(flagged).drop("seq_no"))],
        records,
    )


def plan_inserts(tables: Tables) -> Step:
    """Plan card and company inserts, followed by the payment inserts that may reference them."""
    parent_tasks = {
        "cards": partial(plan_card_inserts, tables),
        "companies": partial(plan_company_inserts, tables),
    }
    card_step, company_step = run_concurrently(
        tables["payments"].rows.sparkSession, parent_tasks
    ).values()
    (cards,), (companies,) = card_step.tables, company_step.tables
    target = tables["payments"]
    updated_tables = {**tables, cards.name: cards, companies.name: companies}
    incoming = materialize(
        with_payment_rejection_reason(
            _prepare_feed(tables["payment_feed"], target), target.spec, updated_tables
        )
    )
    flagged = _flag_duplicates(target, incoming)
    payments = insert_rows(
        target, filter_valid_rows(flagged).drop("seq_no", "received_at")
    )
    records = {
        "inserted/payments": filter_valid_rows(flagged),
        "quarantine/payment_feed": refused(flagged),
    }
    return Step(
        "insert_payments_with_parents",
        [cards, companies, payments],
        {**card_step.records, **company_step.records, **records},
    )


def insert_cards(
    spark: SparkSession, input_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Append valid new cards from the card feed. Returns the inserted cards with the expiry parsed as a date."""
    workspace = Workspace(spark, input_dir, output_dir)
    outputs = execute_step(
        workspace,
        plan_card_inserts,
        read_tables(spark, input_dir, CREDIT_CARDS, CARD_FEED),
    )
    inserted = outputs["inserted/credit_cards"]
    return inserted.select(*inserted.drop("seq_no").columns, "seq_no")


def insert_companies(
    spark: SparkSession, input_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Append new companies from the company feed, leaving existing rows unchanged. Returns the full table."""
    workspace = Workspace(spark, input_dir, output_dir)
    tables = read_tables(spark, input_dir, COMPANIES, COMPANY_FEED)
    return execute_step(workspace, plan_company_inserts, tables)["companies"]


def insert_payments_with_parents(
    spark: SparkSession, input_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Insert new cards and companies, then the payments that reference them.

    Parent tables are written first, so readers never see a new payment without its parents. Returns each
    payment feed row with its status (inserted, missing_id, duplicate, unknown_card, unknown_company or, if the
    user foreign key is enforced, unknown_user). Inserted rows also include the IBAN and company name.
    """
    workspace = Workspace(spark, input_dir, output_dir)
    tables = read_tables(
        spark, input_dir, PAYMENTS, PAYMENT_FEED, CARD_FEED, COMPANY_FEED
    )
    outputs = execute_step(
        workspace,
        plan_inserts,
        tables | read_parent_tables(spark, input_dir, tables["payments"].spec),
    )

    inserted = with_card(
        outputs["inserted/payments"], outputs["credit_cards"], "iban", how="left"
    )
    inserted = with_company(inserted, outputs["companies"], "company_name", how="left")
    return union_all(
        [
            inserted.select(
                "seq_no",
                "id",
                F.lit("inserted").alias("status"),
                "iban",
                "company_name",
            ),
            outputs["quarantine/payment_feed"].select(
                "seq_no", "id", F.col("reason").alias("status")
            ),
        ]
    )


def _prepare_feed(feed: Table, target: Table) -> DataFrame:
    """Drop data columns that are no longer in the target schema and deduplicate the feed."""
    allowed_columns = {"seq_no", "received_at", *target.spec.column_names}
    return deduplicate_feed(
        feed.rows.select(
            *(name for name in feed.rows.columns if name in allowed_columns)
        )
    )


def _flag_duplicates(target: Table, feed: DataFrame) -> DataFrame:
    """Set ``reason`` to 'duplicate' for feed rows with a key conflict, overriding any other rejection reason."""
    flagged = flag_duplicate_keys(
        feed, target.key, "seq_no", F.col("reason").isNull(), target.rows
    )
    reason = F.when(F.col("key_taken"), "duplicate").otherwise(F.col("reason"))
    return materialize(flagged.withColumn("reason", reason).drop("key_taken"))
