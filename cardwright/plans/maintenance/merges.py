"""Merge the payment feed and removal requests into the payment table in chronological order."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwright.functions.money import decimals_to_double
from cardwright.functions.times import is_in_date_range
from cardwright.operators.changes import delete_keys, insert_rows
from cardwright.operators.grouping import (
    get_latest_per_key,
    union_all,
    deduplicate_feed,
)
from cardwright.operators.joins import prefilter_by_key
from cardwright.sources.catalog import PAYMENT_FEED, PAYMENTS, REMOVAL_REQUESTS
from cardwright.sources.inputs import Folders, read_rows, read_tables
from cardwright.sources.specs import Table
from cardwright.sources.workspace import Workspace, compute_run_fingerprint

CHANGE_ORDER_COLUMNS = ["received_at", "is_removal", "source_seq_no"]


def merge_payment_changes(
    spark: SparkSession,
    input_dir: Folders,
    output_dir: str | None = None,
    *,
    batches: int = 2,
) -> DataFrame:
    """Apply upserts and deletes to the payment table, batched by received date.

    The latest change per id is applied, and deletes take precedence on timestamp ties. Every batch rewrites the
    table, so fewer batches are cheaper, while more batches lose less work on failure. The last applied date is
    checkpointed with the table and later runs process only subsequent dates. If the input payments or the
    changes for an applied date differ, all changes are reapplied to the input payments.

    Returns the written payments with source_seq_no, the sequence number of the feed row that last set each one.
    """
    if batches < 1:
        raise ValueError("batches must be at least 1")
    tables = read_tables(spark, input_dir, PAYMENTS)
    workspace = Workspace(
        spark, input_dir, output_dir, compute_run_fingerprint(input_dir, tables)
    )
    changes = _collect_changes(workspace)
    checksums = _compute_daily_checksums(changes)
    last_day = _find_last_applied_day(workspace, checksums)
    payments = (
        tables[PAYMENTS.name] if last_day is None else workspace.load(PAYMENTS.name)
    )

    pending_days = sorted(
        day for day in checksums if last_day is None or day > last_day
    )
    days_per_batch = max(1, math.ceil(len(pending_days) / batches))
    for start in range(0, len(pending_days), days_per_batch):
        days = pending_days[start : start + days_per_batch]
        batch = changes.filter(
            is_in_date_range(F.col("received_at"), days[0], days[-1])
        )
        checkpoint = {
            "last_day": days[-1].isoformat(),
            "changes_digest": _cumulative_checksum(days[-1], checksums),
        }
        payments = workspace.save(apply_changes(payments, batch), **checkpoint)
    if not checksums:
        payments = workspace.save(payments)
    source_seq_nos = get_latest_per_key(
        changes.select("id", *CHANGE_ORDER_COLUMNS), ["id"], CHANGE_ORDER_COLUMNS
    ).select("id", "source_seq_no")
    candidates, unaffected = prefilter_by_key(payments.rows, changes, "id")
    return decimals_to_double(
        union_all([candidates.join(source_seq_nos, "id", "left"), unaffected])
    )


def apply_changes(payments: Table, changes: DataFrame) -> Table:
    """Upsert or delete each payment according to the latest change for its id."""
    latest_changes = get_latest_per_key(changes, ["id"], CHANGE_ORDER_COLUMNS)
    unaffected, _ = delete_keys(payments, changes.select("id"))
    return insert_rows(
        unaffected,
        latest_changes.filter(~F.col("is_removal")).drop(*CHANGE_ORDER_COLUMNS),
    )


def _collect_changes(workspace: Workspace) -> DataFrame:
    """Union feed rows and removal requests into a common schema, quarantining rows with a null id."""
    feed = read_rows(workspace.spark, workspace.input_dir, PAYMENT_FEED)
    requests = read_rows(workspace.spark, workspace.input_dir, REMOVAL_REQUESTS)
    removals = requests.filter(F.col("target_table") == PAYMENTS.name)
    null_id_rows = {
        "payment_feed": feed.filter("id IS NULL"),
        "removal_requests": removals.filter("row_id IS NULL"),
    }
    for name, df in null_id_rows.items():
        workspace.write(
            f"quarantine/{name}",
            deduplicate_feed(df).withColumn("reason", F.lit("missing_id")),
        )
    upserts = feed.withColumnRenamed("seq_no", "source_seq_no").withColumn(
        "is_removal", F.lit(False)
    )
    deletes = removals.selectExpr("row_id AS id", "received_at", "true AS is_removal")
    return union_all([upserts, deletes]).filter("id IS NOT NULL")


def _compute_daily_checksums(changes: DataFrame) -> dict[date, int]:
    """Return a checksum of the changes for each received date."""
    row_hash = F.xxhash64(*changes.columns, *map(F.isnull, changes.columns)).cast(
        "decimal(28,0)"
    )
    return {
        day: int(total)
        for day, total in changes.groupBy(F.to_date("received_at"))
        .agg(F.sum(row_hash))
        .collect()
    }


def _find_last_applied_day(
    workspace: Workspace, checksums: dict[date, int]
) -> date | None:
    """Return the last checkpointed date, or None if there is no checkpoint or its checksum no longer matches."""
    checkpoint = (
        workspace.table(PAYMENTS.name).current().notes
        if workspace.is_finished(PAYMENTS.name)
        else {}
    )
    if "changes_digest" not in checkpoint:
        return None
    last_day = date.fromisoformat(checkpoint["last_day"])
    return (
        last_day
        if checkpoint["changes_digest"] == _cumulative_checksum(last_day, checksums)
        else None
    )


def _cumulative_checksum(last_day: date, checksums: dict[date, int]) -> int:
    return sum(checksum for day, checksum in checksums.items() if day <= last_day)
