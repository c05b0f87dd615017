"""Delete payments, cards and companies while preserving referential integrity."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwright.functions.money import decimals_to_double
from cardwright.functions.outcomes import is_declined
from cardwright.functions.times import start_of_day
from cardwright.operators.changes import delete_keys, delete_where
from cardwright.operators.grouping import union_all
from cardwright.operators.integrity import first_matching_case
from cardwright.operators.joins import distinct_keys
from cardwright.plans.entities import get_removal_request_ids
from cardwright.plans.reports.sales import company_totals, inactive_companies
from cardwright.plans.steps import Step, Tables, publish
from cardwright.sources.catalog import (
    CARD_FK,
    COMPANIES,
    COMPANY_FK,
    CREDIT_CARDS,
    PAYMENT_FEED,
    PAYMENTS,
    REMOVAL_REQUESTS,
)
from cardwright.sources.inputs import Folders, read_table, read_tables
from cardwright.sources.outputs import AppendOnlyTable
from cardwright.sources.scratch import materialize
from cardwright.sources.specs import ForeignKey, Table
from cardwright.sources.workspace import Workspace

ARCHIVE_BEFORE = date(2020, 1, 1)


def plan_payment_deletes(tables: Tables) -> Step:
    """Plan a hard delete of the requested payments. Only ids are recorded, so no other payment data is retained."""
    request_ids = distinct_keys(
        get_removal_request_ids(tables["removal_requests"].rows, "payments"),
        "row_id",
        "id",
    )
    remaining, deleted = delete_keys(tables["payments"], request_ids)
    deleted = materialize(deleted.select("id"))
    records = {
        "deleted/payments": deleted,
        "unmatched/removal_requests": request_ids.join(deleted, "id", "left_anti"),
    }
    return Step("delete_payments", [remaining], records, can_break_rules=False)


def delete_payments(
    spark: SparkSession, input_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Delete the payments listed in removal requests and return the remaining payments.

    The summary reports the number of deleted payments and unmatched request ids.
    """
    workspace = Workspace(spark, input_dir, output_dir)
    step = plan_payment_deletes(
        read_tables(spark, input_dir, PAYMENTS, REMOVAL_REQUESTS)
    )
    return decimals_to_double(publish(workspace, step)["payments"])


def archive_old_declines(
    spark: SparkSession,
    input_dir: Folders,
    output_dir: str | None = None,
    *,
    before: date = ARCHIVE_BEFORE,
) -> DataFrame:
    """Archive declined payments made before the cutoff date and return the remaining payments.

    Payments with an unknown outcome or timestamp are retained. The archive is written first and the append is
    idempotent by id, so rerunning after an interruption neither loses nor duplicates payments.
    """
    workspace = Workspace(spark, input_dir, output_dir)
    payments = read_table(spark, input_dir, PAYMENTS)
    remaining, deleted = delete_where(
        payments, is_declined() & (F.col("paid_at") < start_of_day(before))
    )
    AppendOnlyTable(
        workspace.folder / "archived_payments", payments.spec.ddl, [payments.key]
    ).append_missing(deleted)
    step = Step(
        "archive_old_declines",
        [remaining],
        {"deleted/payments": deleted.select("id")},
        can_break_rules=False,
    )
    return decimals_to_double(publish(workspace, step)["payments"])


def purge_inactive_companies(
    spark: SparkSession, input_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Delete companies not referenced by any stored or incoming payment and return the remaining companies."""
    workspace = Workspace(spark, input_dir, output_dir)
    companies, payments, feed = read_tables(
        spark, input_dir, COMPANIES, PAYMENTS, PAYMENT_FEED
    ).values()
    inactive = materialize(
        inactive_companies(
            company_totals(union_all([payments.rows, feed.rows])), companies.rows
        )
    )
    remaining, _ = delete_keys(companies, inactive.select("id"))
    step = Step(
        "purge_inactive_companies",
        [remaining],
        {"deleted/companies": inactive},
        can_break_rules=False,
    )
    return publish(workspace, step)["companies"]


def delete_parents_restricted(
    spark: SparkSession, input_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Apply all removal requests, retaining cards and companies that are still referenced (ON DELETE RESTRICT).

    Payment deletes are applied and written first. Returns each requested card and company with its outcome
    (deleted, blocked or not_found) and the number of remaining payments that reference it.
    """
    workspace = Workspace(spark, input_dir, output_dir)
    tables = read_tables(
        spark, input_dir, PAYMENTS, CREDIT_CARDS, COMPANIES, REMOVAL_REQUESTS
    )
    payment_step = plan_payment_deletes(tables)
    (payments,) = payment_step.tables
    foreign_keys = (CARD_FK, COMPANY_FK)
    decisions = materialize(
        union_all(
            _classify_delete_requests(
                tables["removal_requests"].rows, payments, fk, tables[fk.parent]
            )
            for fk in foreign_keys
        )
    )

    updated_tables = [payments]
    records = {**payment_step.records, "decided/removal_requests": decisions}
    for fk in foreign_keys:
        ids_to_delete = get_removal_request_ids(
            decisions.filter("outcome = 'deleted'"), fk.parent
        ).toDF("id")
        updated_tables.append(delete_keys(tables[fk.parent], ids_to_delete)[0])
        records[f"deleted/{fk.parent}"] = ids_to_delete
    step = Step(
        "delete_parents_restricted", updated_tables, records, can_break_rules=False
    )
    return publish(workspace, step)["decided/removal_requests"]


def _classify_delete_requests(
    requests: DataFrame, payments: Table, fk: ForeignKey, parent: Table
) -> DataFrame:
    request_ids = distinct_keys(
        get_removal_request_ids(requests, parent.name), "row_id"
    )
    reference_counts = payments.rows.groupBy(F.col(fk.column).alias("row_id")).count()
    outcome = first_matching_case(
        {"not_found": F.col("id").isNull(), "blocked": F.col("count") > 0}, "deleted"
    )
    return (
        request_ids.join(reference_counts, "row_id", "left")
        .join(parent.rows.select("id"), F.col("row_id") == F.col("id"), "left")
        .select(
            F.lit(parent.name).alias("target_table"),
            "row_id",
            outcome.alias("outcome"),
            F.coalesce("count", F.lit(0)).alias("blocking_payments"),
        )
    )
