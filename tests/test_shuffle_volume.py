"""Test that small changes to a large table don't shuffle unaffected rows. All card and payment data is synthetic."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwright.errors import ConstraintViolation
from cardwright.operators import joins
from cardwright.operators.changes import delete_keys, flag_duplicate_keys, insert_rows
from cardwright.operators.comparison import TableComparison
from cardwright.operators.integrity import orphan_rows, validate_tables
from cardwright.plans.maintenance.full_run import maintenance_run
from cardwright.plans.maintenance.merges import merge_payment_changes
from cardwright.sources.specs import ColumnSpec, Table, TableSpec
from cardwright.sources.workspace import Workspace
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    collect_sorted_values,
    write_inputs,
)

ROW_COUNT = 2000
BYTES_PER_UNIT = {"B": 1, "KiB": 2**10, "MiB": 2**20}
ITEMS = TableSpec("items", (ColumnSpec("id"), ColumnSpec("label")), "id")
CARD = {
    "id": "C1",
    "iban": "XX01",
    "pan": "0000",
    "pin": "1234",
    "cvv": "007",
    "expiring_date": "1/31/30",
}
PAYMENT = {"credit_card_id": "C1", "company_id": "a", "user_id": 1}


@pytest.fixture
def spark(spark) -> SparkSession:
    """Disable automatic broadcast joins so the session plans joins as it would for large tables."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return spark


@pytest.fixture
def items(spark) -> Table:
    return Table(
        ITEMS,
        spark.range(ROW_COUNT).selectExpr(
            "string(id) AS id", "string(id % 20) AS label"
        ),
    )


@pytest.fixture
def store(tmp_path) -> str:
    return write_inputs(
        tmp_path / "input",
        payments=[
            {**PAYMENT, "id": f"p{i}", "user_id": i % 3} for i in range(ROW_COUNT)
        ],
        credit_cards=[CARD],
        companies=[{"id": "a"}],
        cardholders=[{"id": "1", "first_name": "One"}],
        payment_feed=[
            {
                **PAYMENT,
                "seq_no": 1,
                "id": "p1",
                "amount": 5,
                "received_at": "2025-01-01",
            },
            {**PAYMENT, "seq_no": 2, "id": "new", "received_at": "2025-01-02"},
        ],
        removal_requests=[
            {
                "seq_no": 1,
                "target_table": "payments",
                "row_id": "p2",
                "received_at": "2025-01-02",
            }
        ],
    )


@pytest.fixture
def saved_payments(monkeypatch) -> list[int]:
    """Record the number of large shuffles for each version of the payments table that a job saves."""
    original_save, shuffle_counts = Workspace.save, []

    def measure_and_save(workspace: Workspace, table: Table, **kwargs) -> Table:
        if table.name == "payments":
            shuffle_counts.append(len(measure_large_shuffles(table.rows)))
        return original_save(workspace, table, **kwargs)

    monkeypatch.setattr(Workspace, "save", measure_and_save)
    return shuffle_counts


def measure_large_shuffles(df: DataFrame) -> list[float]:
    """Execute the DataFrame and return the size in bytes of each shuffle with at least ROW_COUNT / 2 rows."""
    df.collect()
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    stages = re.findall(
        r"ShuffleQueryStage .*sizeInBytes=(\S+) (\w+), rowCount=([\d.E+]+)",
        plan.getvalue(),
    )
    return [
        float(size) * BYTES_PER_UNIT[unit]
        for size, unit, row_count in stages
        if float(row_count) >= ROW_COUNT / 2
    ]


def keys(spark, *values) -> DataFrame:
    return spark.createDataFrame([(value,) for value in values], "id string")


def test_delete_shuffles_only_candidate_rows(spark, items):
    remaining, deleted_df = delete_keys(items, keys(spark, "7", "7", "unknown", None))
    assert (
        measure_large_shuffles(remaining.rows)
        == measure_large_shuffles(deleted_df)
        == []
    )
    assert (remaining.rows.count(), collect_sorted_values(deleted_df, "id")) == (
        ROW_COUNT - 1,
        ["7"],
    )


@pytest.mark.parametrize("words", [1, 32])
def test_delete_is_exact_with_saturated_bloom_filter(spark, items, monkeypatch, words):
    monkeypatch.setattr(joins, "SIEVE_WORDS", words)
    even_ids, odd_ids = (
        sorted(map(str, range(start, ROW_COUNT, 2))) for start in (0, 1)
    )
    remaining, deleted_df = delete_keys(
        insert_rows(items, keys(spark, None, "0", "1")), keys(spark, None, *even_ids)
    )
    assert (
        collect_sorted_values(remaining.rows, "id"),
        collect_sorted_values(deleted_df, "id"),
    ) == ([None, "1", *odd_ids], ["0", *even_ids])


def test_delete_matches_keys_of_different_type_by_value(spark, items):
    remaining, deleted_df = delete_keys(items, spark.range(7, 8))
    assert (remaining.rows.count(), collect_sorted_values(deleted_df, "id")) == (
        ROW_COUNT - 1,
        ["7"],
    )


def test_duplicate_key_and_orphan_checks_do_not_shuffle_table(spark, items):
    flagged_df = flag_duplicate_keys(
        keys(spark, "7", "new").withColumn("at", F.lit(1)),
        "id",
        "at",
        F.lit(True),
        items.rows,
    )
    orphans_df = orphan_rows(items.rows, "label", keys(spark, *map(str, range(1, 20))))
    assert (
        measure_large_shuffles(flagged_df) == measure_large_shuffles(orphans_df) == []
    )
    assert collect_sorted_values(flagged_df.filter("key_taken"), "id") == ["7"]
    assert collect_sorted_values(orphans_df, "label") == ["0"] * (ROW_COUNT // 20)


def test_validation_distinguishes_duplicate_keys_from_hash_collisions(
    spark, items, monkeypatch
):
    monkeypatch.setattr(F, "xxhash64", F.length)
    validate_tables(items)
    with pytest.raises(ConstraintViolation, match=r"^items: repeated_id in 1 row"):
        validate_tables(insert_rows(items, keys(spark, "7")))


def test_maintenance_shuffles_full_payments_table_only_for_report(
    spark, store, output, saved_payments
):
    report_df = maintenance_run(spark, store, output)
    assert saved_payments == [0]
    assert len(measure_large_shuffles(report_df)) == 3
    assert_matches_sql(report_df, maintenance_run, store)
    footers = [
        pq.read_metadata(path) for path in Path(output, "payments").rglob("*.parquet")
    ]
    assert {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    } == {"ZSTD"}


def test_merge_does_not_shuffle_unchanged_payments(spark, store, saved_payments):
    merged_df = merge_payment_changes(spark, store)
    assert saved_payments == [0, 0]
    assert measure_large_shuffles(merged_df) == []
    assert_matches_sql(merged_df, merge_payment_changes, store)


def test_comparison_shuffles_each_key_once_per_side(items):
    key_length = 400
    old_table = items.with_rows(
        items.rows.withColumn("id", F.rpad("id", key_length, "x"))
    )
    new_table = old_table.with_rows(old_table.rows.replace("3", "three", "label"))
    diff_df = TableComparison(old_table, new_table).row_differences()
    shuffle_sizes = measure_large_shuffles(diff_df)
    assert len(shuffle_sizes) == 2 and max(shuffle_sizes) < 1.5 * key_length * ROW_COUNT
    expected = [
        ("items", str(i).ljust(key_length, "x"), "changed", "label")
        for i in range(3, ROW_COUNT, 20)
    ]
    assert_same_rows(collect_rows(diff_df), expected)


def test_comparison_supports_key_only_tables(spark):
    spec = TableSpec("items", (ColumnSpec("id"),), "id")
    old_table = Table(spec, keys(spark, "a", "b"))
    new_table = Table(spec, keys(spark, "b", "c"))
    diff_df = TableComparison(old_table, new_table).row_differences()
    assert_same_rows(
        collect_rows(diff_df, "id", "change"), [("a", "removed"), ("c", "added")]
    )
    assert TableComparison(old_table, old_table).row_differences().isEmpty()
