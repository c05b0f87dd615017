"""Shared workflow for jobs that modify tables: plan a step, validate it, then write it."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwright.operators.grouping import count_rows
from cardwright.operators.integrity import validate_tables
from cardwright.sources.scratch import scratch_scope
from cardwright.sources.specs import Table
from cardwright.sources.workspace import Workspace

log = logging.getLogger(__name__)

SUMMARY_TABLE = "summary"
QUARANTINE_TABLE = "quarantine"

Tables = Mapping[str, Table]


@dataclass(frozen=True)
class Step:
    """A planned change that has not been published yet.

    ``tables`` holds the updated tables in the required write order. ``records`` holds the audit records
    for the change, keyed by ``type/subject``, such as ``inserted/payments`` or ``quarantine/card_feed``.
    Quarantined rows have a ``reason`` column. A step that cannot violate constraints, such as a delete,
    can set ``can_break_rules=False`` to skip validation, which shuffles all keys.
    """

    name: str
    tables: Sequence[Table]
    records: Mapping[str, DataFrame] = field(default_factory=dict)
    can_break_rules: bool = True


def publish(workspace: Workspace, step: Step) -> dict[str, DataFrame]:
    """Validate a step's tables, write its outputs and return them as read back from storage, keyed by name.

    Audit records are written first, so no row is removed from a table before it is recorded. The summary
    of row counts by type is written last and marks the step as complete.
    """
    if step.can_break_rules:
        validate_tables(*step.tables)
    audit_records = {
        name: (
            df.withColumn("step", F.lit(step.name))
            if _record_type(name) == QUARANTINE_TABLE
            else df
        )
        for name, df in step.records.items()
    }
    audit_records = workspace.write_all(audit_records)
    tables = {table.name: workspace.save(table).rows for table in step.tables}

    dfs_by_type = {
        "written": list(tables.values()),
        "inserted": [],
        "updated": [],
        "deleted": [],
        QUARANTINE_TABLE: [],
    }
    for name, df in audit_records.items():
        dfs_by_type.setdefault(_record_type(name), []).append(df)
    summary = (
        count_rows(dfs_by_type)
        .withColumnRenamed(QUARANTINE_TABLE, "refused")
        .select(F.lit(step.name).alias("step"), "*")
    )
    summary = workspace.write(
        SUMMARY_TABLE, summary, tables=list(tables), records=list(audit_records)
    )
    if log.isEnabledFor(logging.INFO):
        log.info("finished %s", summary.first().asDict())
    return {**audit_records, **tables, SUMMARY_TABLE: summary}


def execute_step(
    workspace: Workspace, plan_fn: Callable[[Tables], Step], tables: Tables
) -> dict[str, DataFrame]:
    """Plan and :func:`publish` a step, then clean up its intermediate results."""
    with scratch_scope(workspace.spark):
        return publish(workspace, plan_fn(tables))


def is_published(workspace: Workspace) -> bool:
    """Return whether a run with the same inputs completed its step and no other run has since overwritten it."""
    if not workspace.is_finished(SUMMARY_TABLE):
        return False
    metadata = workspace.table(SUMMARY_TABLE).current().notes
    return workspace.is_finished(*metadata["tables"], *metadata["records"])


def filter_valid_rows(df: DataFrame) -> DataFrame:
    """Return the rows with no rejection ``reason``, dropping that column."""
    return df.filter(F.col("reason").isNull()).drop("reason")


def refused(df: DataFrame) -> DataFrame:
    """Return the rows with a rejection ``reason``."""
    return df.filter(F.col("reason").isNotNull())


def _record_type(record_name: str) -> str:
    return record_name.partition("/")[0]
