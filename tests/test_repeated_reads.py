"""Tests that store-wide jobs avoid redundant scans of the payments table. All card and personal data is synthetic."""

from __future__ import annotations

from collections.abc import Callable
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.sql import SparkSession

from cardwright.errors import ConstraintViolation
from cardwright.operators import joins
from cardwright.plans.maintenance.full_run import maintenance_run
from cardwright.plans.maintenance.migrated_store import diff_store_versions
from cardwright.plans.maintenance.migration import migrate_schema
from cardwright.sources.scratch import get_checkpoint_dir
from cardwright.sources.workspace import read_output
from tests.support import (
    assert_matches_sql,
    get_file_mtimes,
    collect_rows,
    collect_sorted_values,
    write_inputs,
)

ROW_COUNT = 5000
CARD = {
    "id": "C1",
    "iban": "XX01",
    "pan": "0000",
    "pin": "1234",
    "cvv": "007",
    "expiring_date": "1/31/30",
}
PAYMENT = {"credit_card_id": "C1", "company_id": "a", "user_id": 1}
PAYMENTS = [{**PAYMENT, "id": f"p{number}"} for number in range(ROW_COUNT)]


def write_store(
    store_dir: Path, payments: list[dict], *ids_to_delete: str | None
) -> str:
    request = {"target_table": "payments", "received_at": "2025-01-01"}
    return write_inputs(
        store_dir,
        payments=payments,
        credit_cards=[CARD],
        companies=[{"id": "a"}],
        cardholders=[{"id": "1"}, {"id": "01"}, {"id": "x"}],
        removal_requests=[
            {**request, "seq_no": seq_no, "row_id": key}
            for seq_no, key in enumerate(ids_to_delete)
        ],
    )


def count_table_scans(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run an action and return the rows its tasks read from files, as a multiple of the payments row count."""
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setJobGroup(job_group, "")
    try:
        action()
    finally:
        sc._jsc.clearJobGroup()
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    rows_read = sum(
        status_store.lastStageAttempt(stage).inputRecords()
        for stage in filter(tracker.getStageInfo, stages)
    )
    return round(rows_read / ROW_COUNT)


def test_maintenance_does_not_recompute_deletes_for_each_payments_read(
    spark, tmp_path, output
):
    store = write_store(
        tmp_path / "input", [*PAYMENTS, {"id": "orphan", "credit_card_id": "C9"}], "p2"
    )
    assert (
        0 < count_table_scans(spark, lambda: maintenance_run(spark, store, output)) <= 9
    )
    assert count_table_scans(spark, lambda: maintenance_run(spark, store, output)) == 0


def test_maintenance_deletes_are_exact_with_saturated_prefilter_and_restart(
    spark, tmp_path, output, monkeypatch, stopped_at
):
    monkeypatch.setattr(joins, "SIEVE_WORDS", 4)
    edge_case_rows = [
        {"id": ""},
        *[{"id": "twice", "credit_card_id": "C9", "user_id": 9}] * 2,
    ]
    ids_to_delete = [row["id"] for row in PAYMENTS[:200:2]]
    store = write_store(
        tmp_path / "input",
        [*PAYMENTS[:200], *edge_case_rows],
        *ids_to_delete,
        "p0",
        "twice",
        "unknown",
        None,
    )
    checkpoint_dir = get_checkpoint_dir(spark).removeprefix("file:")
    mtimes_before = get_file_mtimes(checkpoint_dir)
    with stopped_at("output/inserted/data_user"):
        maintenance_run(spark, store, output)
    assert_matches_sql(maintenance_run(spark, store, output), maintenance_run, store)

    expected = {
        "payments": sorted(["", *(row["id"] for row in PAYMENTS[1:200:2])]),
        "data_user": [1],
        "steps/1_onboard_cards/violations/card_transaction": ["twice", "twice"],
        "steps/5_delete_payments/deleted/payments": sorted(
            [*ids_to_delete, "twice", "twice"]
        ),
        "steps/5_delete_payments/unmatched/removal_requests": ["unknown"],
    }
    assert {
        name: collect_sorted_values(read_output(spark, output, name), "id")
        for name in expected
    } == expected
    assert get_file_mtimes(checkpoint_dir).keys() <= mtimes_before.keys()


def test_maintenance_rejects_null_and_duplicate_ids_remaining_after_deletes(
    spark, tmp_path, output
):
    store = write_store(
        tmp_path / "input",
        [{"id": key} for key in (None, "a", "a", "b", "b")],
        None,
        "b",
    )
    with pytest.raises(
        ConstraintViolation,
        match="payments: missing_id in 1 row.*payments: repeated_id in 1 row",
    ):
        maintenance_run(spark, store, output)


def test_diff_scans_each_store_once(spark, tmp_path, output):
    store = write_store(
        tmp_path / "input",
        [*PAYMENTS, {"id": "odd", "credit_card_id": "C" * 21, "user_id": 9}],
    )
    migrated_store = str(tmp_path / "migrated")
    migrate_schema(spark, store, migrated_store)
    assert (
        count_table_scans(
            spark,
            lambda: diff_store_versions(spark, store, output, after=migrated_store),
        )
        == 2
    )
    differences = dict(
        collect_rows(read_output(spark, output, "row_differences"), "id", "change")
    )
    assert differences == {
        "01": "removed",
        "x": "removed",
        "9": "added",
        "odd": "changed",
    }


@pytest.mark.parametrize(
    ("old", "new", "changes"),
    [
        ([], [], []),
        ([], ["a"], ["added"]),
        ([None, "a", "a"], [None], ["added", "removed", "removed", "removed"]),
    ],
)
def test_diff_reconciles_empty_tables_and_unmatched_null_or_duplicate_ids(
    spark, tmp_path, old, new, changes
):
    before = write_store(tmp_path / "before", [{"id": key} for key in old])
    after = write_store(tmp_path / "after", [{"id": key} for key in new])
    assert (
        collect_sorted_values(diff_store_versions(spark, before, after=after), "change")
        == changes
    )


def test_diff_raises_when_row_counts_do_not_reconcile(spark, tmp_path):
    before = write_store(tmp_path / "before", [{"id": "a"}] * 2)
    with pytest.raises(ConstraintViolation, match="the rows of payments$"):
        diff_store_versions(
            spark, before, after=write_store(tmp_path / "after", [{"id": "a"}])
        )
