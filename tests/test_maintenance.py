"""Tests for maintenance job outputs, idempotency and recovery from interruptions."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cardwright.errors import ConstraintViolation, SchemaError, UnsafeLocationError
from cardwright.operators.evolution import DropColumn
from cardwright.operators.integrity import validate_foreign_key, validate_tables
from cardwright.plans.analytics.markets import refresh_country_averages
from cardwright.plans.maintenance import (
    cards,
    companies,
    deletes,
    edits,
    inserts,
    migration,
)
from cardwright.plans.maintenance.full_run import FINAL_TABLES, maintenance_run
from cardwright.plans.maintenance.merges import merge_payment_changes
from cardwright.plans.quality.checks import check_foreign_key
from cardwright.plans.quality.profiles import profile_foreign_keys
from cardwright.plans.reports.views import MARKETING_VIEW, view_technical
from cardwright.sources.specs import ColumnSpec, ForeignKey
from cardwright.sources.workspace import Workspace, read_output
from tests.awkward_tables import make_edge_case_tables
from tests.support import (
    arrow_table,
    assert_matches_sql,
    assert_same_rows,
    get_file_mtimes,
    collect_rows,
    collect_sorted_values,
    write_inputs,
)

# Synthetic card data.
CARD = {
    "id": "C1",
    "iban": "XX01",
    "pan": "0000",
    "pin": "1234",
    "cvv": "007",
    "expiring_date": "1/31/30",
}


def read_summary(spark, output):
    return read_output(spark, output, "summary").first().asDict()


def feed(*rows):
    return [
        {"seq_no": seq_no, "received_at": "2025-01-01", **row}
        for seq_no, row in enumerate(rows)
    ]


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (cards.correct_card_ibans, "credit_cards"),
        (inserts.insert_cards, "credit_cards"),
        (companies.backfill_companies, "companies"),
        (companies.upsert_companies, "companies"),
        (companies.standardize_countries, "companies"),
        (companies.merge_duplicate_companies, "payments"),
        (deletes.delete_payments, "payments"),
        (deletes.archive_old_declines, "payments"),
        (deletes.purge_inactive_companies, "companies"),
        (deletes.delete_parents_restricted, "credit_cards"),
    ],
)
def test_job_is_idempotent(spark, awkward, tmp_path, job, table):
    first_output = str(tmp_path / "first")
    second_output = str(tmp_path / "second")
    input_mtimes = get_file_mtimes(awkward)
    job(spark, awkward, first_output)
    job(spark, [first_output, awkward], second_output)
    change_counts = [
        sum(map(read_summary(spark, run).get, ("inserted", "updated", "deleted")))
        for run in (first_output, second_output)
    ]
    assert change_counts[0] > 0 == change_counts[1]
    assert_same_rows(
        collect_rows(read_output(spark, second_output, table)),
        collect_rows(read_output(spark, first_output, table)),
    )
    assert get_file_mtimes(awkward) == input_mtimes


def test_job_rejects_input_dir_as_output(spark, awkward):
    with pytest.raises(UnsafeLocationError):
        deletes.delete_payments(spark, awkward, awkward)


def test_onboarding_reports_payments_with_missing_or_quarantined_cards(
    spark, tmp_path, output
):
    card_rows = [
        CARD,
        {**CARD, "id": "C2", "expiring_date": "2/30/30"},
        {**CARD, "id": "C3", "pin": "123456"},
    ]
    payments = [
        {"id": f"x{i}", "credit_card_id": card_id}
        for i, card_id in enumerate(["C1", "C2", "C9", None])
    ]
    cards.onboard_cards(
        spark,
        write_inputs(tmp_path / "input", credit_cards=card_rows, payments=payments),
        output,
    )
    quarantine_df = read_output(spark, output, "quarantine/credit_cards")
    assert dict(collect_rows(quarantine_df, "id", "reason")) == {
        "C2": "bad_expiry",
        "C3": "too_long",
    }
    assert collect_sorted_values(
        read_output(spark, output, "violations/card_transaction"), "id"
    ) == ["x1", "x2"]
    description = collect_rows(
        read_output(spark, output, "table_description"),
        "column_name",
        "data_type",
        "row_count",
    )
    assert ("expiring_date", "date", 1) in description


def test_invalid_corrections_are_quarantined_once_with_reason(spark, tmp_path, output):
    iban_updates = [
        ("C1", None),
        ("C1", "X" * 41),
        (None, "XX02"),
        ("C9", "XX02"),
        ("C1", "XX02"),
    ]
    corrections = feed(
        *({"credit_card_id": card_id, "iban": iban} for card_id, iban in iban_updates)
    )
    input_dir = write_inputs(
        tmp_path / "input", credit_cards=[CARD], card_corrections=corrections * 2
    )
    cards.correct_card_ibans(spark, input_dir, output)
    reasons = dict(
        collect_rows(
            read_output(spark, output, "quarantine/card_corrections"),
            "seq_no",
            "reason",
        )
    )
    assert reasons == {
        0: "missing_iban",
        1: "too_long_iban",
        2: "missing_card_id",
        3: "unknown_card",
    }


def test_dropped_pan_is_absent_from_all_output_files(spark, sample, tmp_path, output):
    cards.drop_card_pan(spark, sample, output)
    assert not [
        path
        for path in Path(output).rglob("*.parquet")
        if "pan" in pq.read_schema(path).names
    ]
    with pytest.raises(SchemaError, match="no column pan"):
        cards.drop_card_pan(spark, output, str(tmp_path / "again"))


def test_delete_reports_matched_and_unmatched_ids(spark, tmp_path, output):
    requests = feed(
        *(
            {"target_table": "payments", "row_id": key}
            for key in ["x1", "x1", "X2", "x9", "x9", None]
        )
    )
    input_dir = write_inputs(
        tmp_path / "input",
        payments=[{"id": "x1"}, {"id": "x2"}],
        removal_requests=requests,
    )
    deletes.delete_payments(spark, input_dir, output)
    assert {"written": 1, "deleted": 1, "unmatched": 2}.items() <= read_summary(
        spark, output
    ).items()


def test_parents_are_written_before_payments_and_rerun_adds_no_duplicates(
    spark, sample, output, stopped_at
):
    with stopped_at("output/payments/"):
        inserts.insert_payments_with_parents(spark, sample, output)
    workspace = Workspace(spark, sample, output)
    assert [name for name in FINAL_TABLES if workspace.table(name).latest()] == [
        "companies",
        "credit_cards",
    ]

    inserts.insert_payments_with_parents(spark, sample, output)
    validate_tables(*map(workspace.load, ("companies", "credit_cards", "payments")))
    validate_foreign_key(
        read_output(spark, output, "inserted/payments"),
        "credit_card_id",
        workspace.load("credit_cards"),
    )


def test_migration_writes_nothing_if_any_table_is_invalid(spark, tmp_path, output):
    input_dir = write_inputs(
        tmp_path / "input", credit_cards=[CARD], payments=[{"id": "x1"}, {"id": "x1"}]
    )
    with pytest.raises(ConstraintViolation, match="payments: repeated_id"):
        migration.migrate_schema(spark, input_dir, output)
    assert not get_file_mtimes(output)


def test_interrupted_archiving_does_not_lose_or_duplicate_payments(
    spark, sample, output, stopped_at
):
    with stopped_at("archived_payments"):
        deletes.archive_old_declines(spark, sample, output)
    remaining_ids = collect_sorted_values(
        deletes.archive_old_declines(spark, sample, output), "id"
    )
    archived_ids = collect_sorted_values(
        spark.read.parquet(f"{output}/archived_payments"), "id"
    )
    source_ids = collect_sorted_values(
        spark.read.parquet(f"{sample}/payments.parquet"), "id"
    )
    assert archived_ids and sorted(remaining_ids + archived_ids) == source_ids


def test_rejected_schema_change_preserves_existing_target(spark, tmp_path, output):
    migration.alter_tables_atomically(
        spark, write_inputs(tmp_path / "fit", credit_cards=[CARD]), output
    )
    mtimes_before = get_file_mtimes(f"{output}/credit_cards")
    invalid_dir = write_inputs(
        tmp_path / "unfit",
        credit_cards=[{**CARD, "pin": "12345"}],
        companies=[{"id": "b-1"}],
    )
    migration.alter_tables_atomically(spark, invalid_dir, output)
    assert get_file_mtimes(f"{output}/credit_cards") == mtimes_before
    assert collect_rows(read_output(spark, output, "credit_cards"), "pin", "cvv") == [
        ("1234", 7)
    ]
    assert collect_rows(read_output(spark, output, "companies")) == [
        ("b-1", None, None, None)
    ]
    with pytest.raises(SchemaError):
        migration.alter_tables_atomically(
            spark, invalid_dir, output, {"companies": [DropColumn("fax")]}
        )
    with pytest.raises(ConstraintViolation):
        edits.resize_card_pin(spark, invalid_dir, output, strict=True)


def test_card_migration_persists_new_column_constraints(spark, sample, output):
    migration.migrate_card_columns(spark, sample, output)
    assert Workspace(spark, sample, output).load("credit_cards").spec.columns == (
        ColumnSpec("id", required=True),
        ColumnSpec("iban", max_length=50),
        ColumnSpec("pin", max_length=4),
        ColumnSpec("cvv", "int"),
        ColumnSpec("expiring_date", max_length=20),
        ColumnSpec("fecha_actual", "date"),
    )


def test_merge_resumes_after_last_completed_day(spark, awkward, output, stopped_at):
    with stopped_at("output/payments/", occurrence=3):
        merge_payment_changes(spark, awkward, output, batches=5)
    assert_matches_sql(
        merge_payment_changes(spark, awkward, output, batches=1),
        merge_payment_changes,
        awkward,
    )
    assert [
        version.number
        for version in Workspace(spark, awkward, output).table("payments").versions()
    ] == [2, 1, 0]


def test_merge_restarts_on_late_arriving_changes(spark, tmp_path, output):
    tables = make_edge_case_tables(seed=2)
    recent_changes = [
        row
        for row in tables["payment_feed"]
        if row["received_at"] > datetime(2020, 1, 1)
    ]
    input_dir = write_inputs(
        tmp_path / "input", **{**tables, "payment_feed": recent_changes}
    )
    merge_payment_changes(spark, input_dir, output)
    pq.write_table(
        arrow_table("payment_feed", tables["payment_feed"]),
        f"{input_dir}/payment_feed.parquet",
    )
    assert_matches_sql(
        merge_payment_changes(spark, input_dir, output),
        merge_payment_changes,
        input_dir,
    )


def test_refresh_reuses_saved_summary_and_applies_each_change_once(
    spark, awkward, output
):
    refresh_country_averages(spark, awkward, output)
    mtimes_before = get_file_mtimes(f"{output}/stored")
    assert_matches_sql(
        refresh_country_averages(spark, awkward, output),
        refresh_country_averages,
        awkward,
    )
    assert get_file_mtimes(f"{output}/stored") == mtimes_before


def test_refresh_ignores_summary_partially_overwritten_by_another_input(
    spark, awkward, sample, output, stopped_at
):
    refresh_country_averages(spark, awkward, output)
    with stopped_at("stored/country_averages"):
        refresh_country_averages(spark, sample, output)
    assert_matches_sql(
        refresh_country_averages(spark, awkward, output),
        refresh_country_averages,
        awkward,
    )


def test_maintenance_run_interrupted_twice_matches_uninterrupted_run(
    spark, awkward, tmp_path, output, stopped_at
):
    baseline_output = str(tmp_path / "unbroken")
    maintenance_run(spark, awkward, baseline_output)
    with stopped_at("3_insert_payments_with_parents/inserted/companies"):
        maintenance_run(spark, awkward, output)
    correction_mtimes = get_file_mtimes(f"{output}/steps/2_correct_card_ibans")
    with stopped_at("output/credit_cards"):
        maintenance_run(spark, awkward, output)
    assert_matches_sql(
        maintenance_run(spark, awkward, output), maintenance_run, awkward
    )

    assert get_file_mtimes(f"{output}/steps/2_correct_card_ibans") == correction_mtimes
    for name in (*FINAL_TABLES, "step_report", "quarantine/values"):
        assert_same_rows(
            collect_rows(read_output(spark, output, name)),
            collect_rows(read_output(spark, baseline_output, name)),
        )

    workspace = Workspace(spark, awkward, output)
    assert workspace.load("credit_cards").rows.dtypes == [
        *((name, "string") for name in ("id", "iban", "pin")),
        ("cvv", "int"),
        ("expiring_date", "string"),
        ("fecha_actual", "date"),
    ]
    assert "2029-09-29" in collect_sorted_values(
        workspace.load("credit_cards").rows, "expiring_date"
    )
    assert (
        ForeignKey("user_transaction", "user_id", "data_user")
        in workspace.load("payments").spec.foreign_keys
    )
    validate_foreign_key(
        workspace.load("payments").rows, "user_id", workspace.load("data_user")
    )
    assert read_output(spark, output, "step_report").count() == 6
    assert not spark.table(MARKETING_VIEW).isEmpty()
