"""Enforce the payment table's foreign keys on existing data that violates them."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwright.functions.money import decimals_to_double
from cardwright.operators.integrity import orphan_keys
from cardwright.operators.joins import flag_matches
from cardwright.plans.entities import get_parent_keys
from cardwright.plans.steps import Step, filter_valid_rows, publish, refused
from cardwright.sources.inputs import Folders, read_store
from cardwright.sources.scratch import materialize
from cardwright.sources.specs import Table
from cardwright.sources.workspace import Workspace


def enforce_foreign_keys(
    spark: SparkSession, input_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Quarantine payments that reference a missing company, card or user, and enforce all three foreign keys.

    Use this when placeholder parents are not an option, as with cards, which have required columns. Later inserts
    must satisfy all three keys. Returns the quarantined payments, with the violated keys listed in ``reason``.
    """
    workspace = Workspace(spark, input_dir, output_dir)
    tables = read_store(spark, input_dir)
    payments = tables["payments"]
    flagged = payments.rows
    for fk in payments.spec.foreign_keys:
        # There are usually far fewer missing keys than parent keys, so Spark can avoid shuffling the payments.
        missing_keys = materialize(
            orphan_keys(payments.rows, fk.column, get_parent_keys(tables[fk.parent]))
        )
        flagged = flag_matches(flagged, fk.column, missing_keys, fk.name)
    violations = F.concat_ws(
        ",", *(F.when(F.col(fk.name), fk.name) for fk in payments.spec.foreign_keys)
    )
    with_reason = flagged.select(
        *payments.spec.column_names, F.nullif(violations, F.lit("")).alias("reason")
    )

    enforced_keys = tuple(
        replace(fk, enforced=True) for fk in payments.spec.foreign_keys
    )
    valid = Table(
        replace(payments.spec, foreign_keys=enforced_keys),
        filter_valid_rows(with_reason),
    )
    step = Step(
        "enforce_foreign_keys",
        [valid],
        {"quarantine/payments": refused(with_reason)},
        can_break_rules=False,
    )
    return decimals_to_double(
        publish(workspace, step)["quarantine/payments"].drop("step")
    )
