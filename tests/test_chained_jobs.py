"""Check that each job's output store is valid input for the next job. All card and personal data is synthetic."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cardwright.plans.lookups.relations import fully_linked_payments
from cardwright.plans.lookups.selections import card_expiry_dates
from cardwright.plans.maintenance import cards, companies, edits, inserts, migration
from cardwright.plans.maintenance.constraints import enforce_foreign_keys
from cardwright.plans.maintenance.full_run import maintenance_run
from cardwright.plans.maintenance.merges import merge_payment_changes
from cardwright.plans.maintenance.migrated_store import (
    diff_store_versions,
    insert_after_migration,
    reopen_saved_views,
)
from cardwright.plans.models.declines import predict_declines
from cardwright.plans.quality.checks import check_foreign_key, find_orphan_keys
from cardwright.plans.reports.standing import report_country_transactions
from cardwright.plans.reports.views import MARKETING_VIEW, TECHNICAL_VIEW, open_store
from cardwright.plans.risk.signals import payments_on_expired_cards
from cardwright.sources.catalog import PAYMENTS
from cardwright.sources.scratch import get_checkpoint_dir
from cardwright.sources.workspace import Workspace, read_output
from tests.support import (
    arrow_table,
    assert_same_rows,
    get_file_mtimes,
    collect_rows,
    collect_sorted_values,
    write_inputs,
)

CARD = {
    "id": "C1",
    "iban": "XX01",
    "pan": "0000",
    "pin": "1234",
    "cvv": "007",
    "expiring_date": "1/31/20",
}
NEW_CARD = {**CARD, "id": "C2", "expiring_date": "2075-01-31"}
PAYMENT = {
    "credit_card_id": "C1",
    "company_id": "a",
    "user_id": 1,
    "paid_at": "2024-01-01",
    "amount": 5,
    "declined": 0,
}


def feed(*rows):
    return [
        {"seq_no": seq_no, "received_at": "2025-01-01", **row}
        for seq_no, row in enumerate(rows)
    ]


@pytest.fixture(scope="module")
def original(tmp_path_factory) -> str:
    return write_inputs(
        tmp_path_factory.mktemp("original"),
        payments=[
            {**PAYMENT, "id": "p1"},
            {**PAYMENT, "id": "p2", "user_id": 9, "paid_at": "2020-01-31 23:00"},
        ],
        companies=[{"id": "a", "company_name": "Before", "country": "Germany"}],
        credit_cards=[
            CARD,
            {**CARD, "id": "C7", "pin": "12345", "cvv": "x"},
            {**CARD, "id": "C8", "pan": "0" * 21},
        ],
        cardholders=[{"id": "001", "email": "one@a.example"}],
        card_feed=feed(NEW_CARD, {**NEW_CARD, "id": None}),
        company_feed=feed({"id": "a", "company_name": "After", "website": "a.example"}),
        payment_feed=feed({**PAYMENT, "id": "p3", "credit_card_id": "C2"}),
        card_corrections=feed({"credit_card_id": "C7", "iban": "XX07"}),
    )


@pytest.fixture(scope="module")
def maintained(root_session, original, tmp_path_factory) -> str:
    output_dir = str(tmp_path_factory.mktemp("maintained"))
    maintenance_run(root_session.newSession(), original, output_dir)
    return output_dir


@pytest.fixture
def later_feeds(tmp_path) -> str:
    return write_inputs(
        tmp_path / "later",
        card_feed=feed(
            {"id": "C3", "pin": "12345"},
            {"id": "C3", "cvv": "1e3"},
            {"id": "C3", "cvv": "000123456"},
        ),
        company_feed=feed({"id": "b", "website": "b.example"}),
        payment_feed=feed(
            {"id": "p4", "user_id": 9},
            {"id": "p5", "user_id": 10},
            {"id": "p6", "user_id": 1},
        ),
    )


def test_downstream_jobs_preserve_inserted_card_expiry_and_century(
    spark, original, tmp_path, output
):
    inserts.insert_cards(spark, original, output)
    store = [output, original]
    expiry = date(2075, 1, 31)
    expected_by_job = {
        cards.onboard_cards: expiry,
        edits.retype_expiry_to_date: expiry,
        migration.migrate_card_columns: expiry.isoformat(),
    }
    for job, expected in expected_by_job.items():
        assert (
            dict(
                collect_rows(
                    job(spark, store, str(tmp_path / job.__name__)),
                    "id",
                    "expiring_date",
                )
            )["C2"]
            == expected
        )
    assert {("C1", date(2020, 1, 31)), ("C2", expiry)} <= set(
        collect_rows(card_expiry_dates(spark, store))
    )
    iso_expiry_df = edits.retype_expiry_to_iso_text(
        spark, str(tmp_path / "retype_expiry_to_date"), strict=True
    )
    assert set(collect_sorted_values(iso_expiry_df, "expiring_date")) == {
        "2020-01-31",
        "2075-01-31",
    }


def test_maintenance_run_output_has_no_pan_column(maintained):
    assert not [
        path
        for path in Path(maintained).rglob("*.parquet")
        if "pan" in pq.read_schema(path).names
    ]


@pytest.mark.parametrize("alone", [True, False])
def test_downstream_jobs_read_migrated_users_and_expiry_dates(
    spark, maintained, original, alone
):
    store = maintained if alone else [maintained, original]
    assert find_orphan_keys(spark, store).isEmpty()
    assert collect_sorted_values(fully_linked_payments(spark, store), "email") == [
        None,
        "one@a.example",
        "one@a.example",
    ]
    assert collect_sorted_values(payments_on_expired_cards(spark, store), "id") == [
        "p1"
    ]


def test_decline_model_accepts_migrated_cards(spark, maintained):
    assert collect_sorted_values(
        predict_declines(spark, maintained, cutoff=date(2021, 1, 1)), "id"
    ) == ["p1", "p3"]


def test_inserts_into_migrated_store_enforce_persisted_constraints(
    spark, maintained, later_feeds, output
):
    checkpoint_mtimes = get_file_mtimes(get_checkpoint_dir(spark).removeprefix("file:"))
    result_df = inserts.insert_payments_with_parents(
        spark, [maintained, later_feeds], output
    )
    assert dict(collect_rows(result_df, "id", "status")) == {
        "p4": "inserted",
        "p5": "unknown_user",
        "p6": "inserted",
    }
    assert collect_sorted_values(
        read_output(spark, output, "quarantine/card_feed"), "reason"
    ) == ["bad_cvv", "too_long_pin"]
    assert ("C3", None, None, 123456, None, None) in collect_rows(
        read_output(spark, output, "credit_cards")
    )
    assert ("b", None, None, None) in collect_rows(
        read_output(spark, output, "companies")
    )
    assert (
        get_file_mtimes(get_checkpoint_dir(spark).removeprefix("file:")).keys()
        <= checkpoint_mtimes.keys()
    )


def test_user_foreign_key_is_enforced_only_after_constraint_is_added(
    spark, original, later_feeds, output
):
    enforce_foreign_keys(spark, original, output)
    for name in ("payments", "companies", "credit_cards", "cardholders"):
        pq.write_table(
            pq.read_table(f"{original}/{name}.parquet"), f"{later_feeds}/{name}.parquet"
        )
    before_df, after_df = (
        inserts.insert_payments_with_parents(spark, [*store, later_feeds])
        for store in ([], [output])
    )
    assert collect_sorted_values(before_df.filter("status = 'inserted'"), "id") == [
        "p4",
        "p5",
        "p6",
    ]
    assert collect_sorted_values(after_df.filter("status = 'inserted'"), "id") == ["p6"]


def test_interrupted_insert_after_migration_completes_on_rerun(
    spark, original, output, stopped_at
):
    with stopped_at("output/payments/"):
        insert_after_migration(spark, original, output)
    migrated_mtimes = get_file_mtimes(f"{output}/migrated")
    insert_after_migration(spark, original, output)
    assert get_file_mtimes(f"{output}/migrated") == migrated_mtimes
    assert collect_sorted_values(read_output(spark, output, "payments"), "id") == [
        "p1",
        "p2",
        "p3",
    ]
    assert (
        len(Workspace(spark, original, output).load("payments").spec.enforced_keys) == 3
    )
    assert check_foreign_key(spark, output).isEmpty()
    assert not [
        path
        for path in Path(output).rglob("*.parquet")
        if "pan" in pq.read_schema(path).names
    ]


def test_saved_views_are_listed_and_queryable_in_new_session(
    spark, original, maintained, output
):
    reopen_saved_views(spark, original, output)
    assert not list(Path(output, "views").rglob("*.parquet"))
    for store, company_name in ((output, "After"), (maintained, "Before")):
        new_session = spark.newSession()
        assert open_store(new_session, store) == [MARKETING_VIEW, TECHNICAL_VIEW]
        assert collect_rows(
            new_session.sql(f"SELECT company_name, average FROM {MARKETING_VIEW}")
        ) == [(company_name, 5.0)]


def test_store_diff_handles_renames_and_type_changes(
    spark, original, maintained, output
):
    diff_df = diff_store_versions(spark, original, output, after=maintained)
    expected = [
        ("credit_cards", "C7", "changed", "iban,pin,cvv"),
        ("credit_cards", "C8", "removed", None),
        ("credit_cards", "C2", "added", None),
        ("payments", "p3", "added", None),
        ("cardholders", "9", "added", None),
    ]
    assert_same_rows(collect_rows(diff_df), expected)
    expected = [
        ("companies", "website", "dropped", "string", None),
        ("credit_cards", "pan", "dropped", "string", None),
        ("credit_cards", "cvv", "retyped", "string", "int"),
        ("credit_cards", "fecha_actual", "added", None, "date"),
        ("cardholders", None, "renamed", "cardholders", "data_user"),
        ("cardholders", "id", "retyped", "string", "bigint"),
        ("cardholders", "email", "renamed", "email", "personal_email"),
    ]
    assert_same_rows(
        collect_rows(read_output(spark, output, "schema_differences")), expected
    )
    for store in (original, maintained):
        assert diff_store_versions(spark, store, after=store).isEmpty()


def test_merge_writes_declared_columns_and_detects_corrected_feed(
    spark, tmp_path, output
):
    input_dir = write_inputs(
        tmp_path / "input", companies=[{"id": "a", "country": "Germany"}]
    )
    for amount in (5.0, 6.0):
        changes = arrow_table(
            "payment_feed", feed({**PAYMENT, "id": "p1", "amount": amount})
        )
        pq.write_table(changes, f"{input_dir}/payment_feed.parquet")
        assert collect_rows(
            merge_payment_changes(spark, input_dir, output), "amount", "source_seq_no"
        ) == [(amount, 0)]
    assert (
        report_country_transactions(spark, [output, input_dir]).columns
        == PAYMENTS.column_names
    )


def test_matching_ignores_case_and_accents_across_scripts_but_not_vowel_signs(
    spark, tmp_path
):
    equivalent_pairs = [
        ("ΟΔΟΣ", "οδοσ"),
        ("STRASSE", "Straße"),
        ("Lodz", " Łódź"),
        ("Café", "café"),
    ]
    pairs = [*equivalent_pairs, ("करण", "किरण"), ("กัน", "กิน")]
    rows = [
        {"id": f"{index}{suffix}", "phone": "1", "company_name": text, "country": text}
        for index, pair in enumerate(pairs)
        for suffix, text in zip("ab", pair)
    ]
    input_dir = write_inputs(tmp_path, companies=rows)
    expected = ["0b", "1b", "2b", "3b"]
    assert (
        collect_sorted_values(
            companies.merge_duplicate_companies(spark, input_dir).filter(
                "id != survivor_id"
            ),
            "id",
        )
        == expected
    )
    standardized_df = companies.standardize_countries(spark, input_dir).filter(
        "changed"
    )
    assert collect_sorted_values(standardized_df, "country") == sorted(
        map(min, equivalent_pairs)
    )
