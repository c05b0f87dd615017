"""Run the full maintenance pipeline as a single resumable job."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cardwright.operators.changes import delete_keys, insert_rows, update_by_key
from cardwright.operators.grouping import union_all
from cardwright.operators.joins import prefilter_by_key
from cardwright.plans.entities import get_removal_request_ids
from cardwright.plans.maintenance.cards import (
    plan_corrections,
    plan_onboarding,
    plan_pan_removal,
)
from cardwright.plans.maintenance.deletes import plan_payment_deletes
from cardwright.plans.maintenance.inserts import plan_inserts
from cardwright.plans.maintenance.migration import USERS_TABLE, plan_migration
from cardwright.plans.reports.views import (
    MARKETING_VIEW,
    TECHNICAL_VIEW,
    register_tables,
    save_view,
)
from cardwright.plans.steps import (
    SUMMARY_TABLE,
    Step,
    Tables,
    execute_step,
    is_published,
)
from cardwright.sources.catalog import FEEDS, STORED_TABLES
from cardwright.sources.inputs import Folders, read_tables
from cardwright.sources.scratch import materialize, scratch_scope
from cardwright.sources.specs import Table
from cardwright.sources.workspace import Workspace, compute_run_fingerprint

PREPARATORY_STEPS = {
    "1_onboard_cards": plan_onboarding,
    "2_correct_card_ibans": plan_corrections,
    "3_insert_payments_with_parents": plan_inserts,
    "4_drop_card_pan": plan_pan_removal,
    "5_delete_payments": plan_payment_deletes,
}
FINAL_TABLES = (USERS_TABLE, "companies", "credit_cards", "payments")


def maintenance_run(
    spark: SparkSession, input_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Run all maintenance steps, create the marketing and technical views, and return the technical view.

    Onboarding, IBAN corrections, inserts, PAN removal and deletes write under ``steps/``. The migration then
    writes the four final tables. A rerun with the same input files resumes after the last completed step.
    ``step_report`` contains each step's inserted, updated, deleted and rejected row counts.

    Until a table is written, its state is rebuilt by replaying the recorded changes on the input. Payments are
    therefore rewritten only once, and cards only after the PAN is dropped. Change records also exclude the
    PAN, so no file written by the run ever contains a card number.
    """
    tables = read_tables(spark, input_dir, *STORED_TABLES, *FEEDS)
    workspace = Workspace(
        spark, input_dir, output_dir, compute_run_fingerprint(input_dir, tables)
    )
    step_workspaces = [workspace.below(f"steps/{name}") for name in PREPARATORY_STEPS]
    if not all(map(is_published, (*step_workspaces, workspace))):
        with scratch_scope(spark):
            _run_pending_steps(step_workspaces, workspace, tables)

    summaries = union_all(
        ws.table(SUMMARY_TABLE).read() for ws in (*step_workspaces, workspace)
    )
    workspace.write(
        "step_report",
        summaries.select("step", "inserted", "updated", "deleted", "refused"),
    )
    register_tables(*map(workspace.load, FINAL_TABLES))
    save_view(workspace, MARKETING_VIEW)
    return save_view(workspace, TECHNICAL_VIEW)


def _run_pending_steps(
    step_workspaces: Sequence[Workspace], workspace: Workspace, tables: Tables
) -> None:
    """Run any unpublished steps: the preparatory steps in ``step_workspaces``, then the migration."""
    for step_workspace, plan in zip(step_workspaces, PREPARATORY_STEPS.values()):
        if plan is plan_payment_deletes:
            tables = _run_or_load_deletes(step_workspace, tables)
        else:
            tables = _run_or_load_step(plan, step_workspace, tables)
    if not is_published(workspace):
        execute_step(workspace, plan_migration, tables)


def _run_or_load_step(
    plan: Callable[[Tables], Step], workspace: Workspace, tables: Tables
) -> Tables:
    """Run a preparatory step unless it is already published, and return all tables with its changes applied."""
    if not is_published(workspace):
        execute_step(
            workspace,
            plan if plan is plan_pan_removal else partial(_plan_records_only, plan),
            tables,
        )
    return {
        **tables,
        **{
            table.name: table for table in _load_changed_tables(plan, workspace, tables)
        },
    }


def _run_or_load_deletes(workspace: Workspace, tables: Tables) -> Tables:
    """Like :func:`_run_or_load_step`, but apply deletes only to payments that may match a removal request.

    Each evaluation of a delete's result scans its input twice, and the migration reads the payments four times.
    The few retained candidates are therefore materialized once and then unioned with the other payments.
    """
    payments = tables["payments"]
    request_ids = get_removal_request_ids(
        tables["removal_requests"].rows, payments.name
    ).toDF(payments.key)
    candidates, unaffected = prefilter_by_key(payments.rows, request_ids, payments.key)
    filtered_tables = {
        **tables,
        payments.name: payments.with_rows(materialize(candidates)),
    }
    retained = _run_or_load_step(plan_payment_deletes, workspace, filtered_tables)[
        payments.name
    ]
    return {
        **tables,
        payments.name: insert_rows(
            payments.with_rows(unaffected), materialize(retained.rows)
        ),
    }


def _plan_records_only(plan: Callable[[Tables], Step], tables: Tables) -> Step:
    step = plan(tables)
    return replace(
        step,
        tables=[],
        records={name: df.drop("pan") for name, df in step.records.items()},
    )


def _load_changed_tables(
    plan: Callable[[Tables], Step], workspace: Workspace, input_tables: Tables
) -> Iterator[Table]:
    """Rebuild the tables changed by a completed step from its outputs. Onboarding is reapplied as an input filter."""
    if plan is plan_onboarding:
        yield from plan(input_tables).tables
    metadata = workspace.table(SUMMARY_TABLE).current().notes
    yield from map(workspace.load, metadata["tables"])
    for record in metadata["records"]:
        record_type, _, name = record.partition("/")
        if record_type == "inserted":
            yield insert_rows(
                input_tables[name],
                workspace.table(record).read().drop("seq_no", "received_at"),
            )
        elif record_type == "updated":
            yield update_by_key(
                input_tables[name], workspace.table(record).read().drop("previous_iban")
            )
        elif record_type == "deleted":
            yield delete_keys(input_tables[name], workspace.table(record).read())[0]
