"""Schema migration for the four stored tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwright.functions.parsing import parse_cvv, parse_user_number
from cardwright.operators.changes import insert_rows
from cardwright.operators.evolution import (
    AddColumn,
    TableAlteration,
    ColumnChange,
    DropColumn,
    RenameColumn,
    ResizeColumn,
    ChangeColumnType,
    alter_table,
)
from cardwright.operators.grouping import union_all
from cardwright.operators.integrity import (
    build_placeholder_parents,
    validate_foreign_key,
)
from cardwright.operators.joins import flag_matches
from cardwright.plans.entities import (
    make_expiry_parser,
    deduplicate_users_by_numeric_id,
)
from cardwright.plans.steps import Step, Tables, execute_step, publish
from cardwright.session import run_concurrently
from cardwright.sources.catalog import (
    CARDHOLDERS,
    CREDIT_CARDS,
    MIGRATED_USER_FK,
    MIGRATED_USERS,
    PAYMENTS,
    STORED_TABLES,
    USER_FK,
    stored_table,
)
from cardwright.sources.inputs import Folders, read_table, read_tables
from cardwright.sources.scratch import materialize
from cardwright.sources.specs import Table
from cardwright.sources.workspace import Workspace

USERS_TABLE = MIGRATED_USERS.name

# The target schema, expressed as column changes per table.
SCHEMA_CHANGES: Mapping[str, Sequence[ColumnChange]] = {
    "cardholders": (
        ChangeColumnType("id", "bigint", parse_user_number),
        RenameColumn("email", "personal_email"),
    ),
    "companies": (DropColumn("website"),),
    "payments": (ResizeColumn("credit_card_id", 20),),
    "credit_cards": (
        ResizeColumn("iban", 50),
        ResizeColumn("pin", 4),
        ChangeColumnType("cvv", "int", parse_cvv),
        ResizeColumn("expiring_date", 20),
        AddColumn("fecha_actual", "date"),
    ),
}


def expiry_to_iso_text(cards: Table, *extra_formats: str) -> ChangeColumnType:
    """Return the column change that converts a string or date card expiry directly to a yyyy-MM-dd string."""
    return ChangeColumnType(
        "expiring_date",
        "string",
        make_expiry_parser(cards.spec, *extra_formats),
        max_length=20,
    )


def plan_alteration(
    step_name: str, table: Table, changes: Sequence[ColumnChange], strict: bool = False
) -> Step:
    """Plan one table's column changes. Invalid values are nulled and quarantined, or raise if ``strict`` is set."""
    if strict:
        return Step(step_name, [alter_table(table, changes)])
    alteration = TableAlteration(table, changes)
    return Step(
        step_name,
        [alteration.result()],
        {"quarantine/values": alteration.unfit_values()},
    )


def plan_user_migration(tables: Tables) -> Step:
    """Convert user ids to numbers, add a placeholder user for each orphan payer id, and validate the foreign key."""
    cardholders = tables["cardholders"]
    changes = SCHEMA_CHANGES["cardholders"]
    inputs = {
        "users": deduplicate_users_by_numeric_id(cardholders.rows),
        "payers": tables["payments"].rows.select("user_id").distinct(),
    }
    actions = {name: partial(materialize, df) for name, df in inputs.items()}
    deduped_df, payer_ids = run_concurrently(
        cardholders.rows.sparkSession, actions
    ).values()
    deduped = cardholders.with_rows(deduped_df)
    users = TableAlteration(deduped, changes).result().renamed(USERS_TABLE)
    placeholders = materialize(
        build_placeholder_parents(users, payer_ids, USER_FK.column)
    )
    users = insert_rows(users, placeholders)
    validate_foreign_key(payer_ids, USER_FK.column, users)

    duplicates = cardholders.rows.filter(
        parse_user_number(F.col("id")).isNotNull()
    ).join(deduped.rows, "id", "left_anti")
    duplicates = duplicates.selectExpr(
        f"'{cardholders.name}' AS table_name",
        "id",
        "'id' AS column_name",
        "id AS value",
        "'same_number' AS reason",
    )
    rejected = (
        TableAlteration(cardholders, changes)
        .unfit_values()
        .unionByName(duplicates)
        .join(cardholders.rows, "id")
    )
    records = {
        "quarantine/cardholders": rejected,
        f"inserted/{USERS_TABLE}": placeholders,
    }
    return Step("backfill_users", [users], records)


def plan_migration(tables: Tables) -> Step:
    """Migrate all four tables and enforce the user foreign key, which holds once placeholder users are inserted."""
    user_step = plan_user_migration(tables)
    (users,) = user_step.tables
    alterations = [
        TableAlteration(tables[name], SCHEMA_CHANGES[name])
        for name in ("companies", "credit_cards", "payments")
    ]
    companies, cards, payments = (alteration.result() for alteration in alterations)

    foreign_keys = tuple(
        MIGRATED_USER_FK if fk.name == USER_FK.name else fk
        for fk in payments.spec.foreign_keys
    )
    payments = Table(replace(payments.spec, foreign_keys=foreign_keys), payments.rows)
    invalid_values = union_all(alteration.unfit_values() for alteration in alterations)
    records = {**user_step.records, "quarantine/values": invalid_values}
    return Step("migrate_schema", [users, companies, cards, payments], records)


def migrate_schema(
    spark: SparkSession, input_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Migrate all four tables to the new schema and establish the foreign key from payments to users.

    Users whose id is non-numeric, or parses to the same number as a shorter id, are quarantined, as are values
    that are invalid under the new schema. The orphan user ids are listed in ``inserted/data_user``. Every run
    starts from the unmodified inputs, so reruns are idempotent. Returns data_user with a placeholder
    flag and each user's payment count.
    """
    workspace = Workspace(spark, input_dir, output_dir)
    outputs = execute_step(
        workspace, plan_migration, read_tables(spark, input_dir, *STORED_TABLES)
    )
    payment_counts = (
        outputs["payments"]
        .groupBy(F.col("user_id").alias("id"))
        .agg(F.count("*").alias("payment_count"))
    )
    users = flag_matches(
        outputs[USERS_TABLE], "id", outputs[f"inserted/{USERS_TABLE}"], "placeholder"
    )
    return users.join(payment_counts, "id", "left").fillna({"payment_count": 0})


def backfill_users(
    spark: SparkSession, input_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Write only data_user: the users with numeric ids, plus an id-only placeholder for each orphan payer id."""
    workspace = Workspace(spark, input_dir, output_dir)
    return execute_step(
        workspace,
        plan_user_migration,
        read_tables(spark, input_dir, CARDHOLDERS, PAYMENTS),
    )[USERS_TABLE]


def migrate_card_columns(
    spark: SparkSession, input_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Migrate the loaded cards to their final schema in a single rewrite.

    Drops the PAN, updates the length limits, and converts cvv to an integer and the expiry to a yyyy-MM-dd string.
    Invalid values are quarantined and set to null; the card row is kept.
    """
    workspace = Workspace(spark, input_dir, output_dir)
    cards = read_table(spark, input_dir, CREDIT_CARDS)
    other_changes = [
        change
        for change in SCHEMA_CHANGES["credit_cards"]
        if change.name != "expiring_date"
    ]
    step = plan_alteration(
        "migrate_card_columns",
        cards,
        [DropColumn("pan"), expiry_to_iso_text(cards), *other_changes],
    )
    return publish(workspace, step)["credit_cards"]


def alter_tables_atomically(
    spark: SparkSession,
    input_dir: Folders,
    output_dir: str | None = None,
    changes: Mapping[str, Sequence[ColumnChange]] = SCHEMA_CHANGES,
) -> DataFrame:
    """Apply each table's column changes atomically, rejecting the table's whole batch if any row would be invalid.

    A rejected table is not written. Returns each change with the number of rows that block it and
    whether its table's batch was applied.
    """
    workspace = Workspace(spark, input_dir, output_dir)
    tables = read_tables(spark, input_dir, *map(stored_table, changes))
    alterations = {
        name: TableAlteration(tables[name], batch) for name, batch in changes.items()
    }
    violation_counts = union_all(
        alteration.blocking_rows() for alteration in alterations.values()
    )
    can_apply = F.max("unfit_rows").over(Window.partitionBy("table_name")) == 0
    report = workspace.write(
        "alteration_report", violation_counts.withColumn("applied", can_apply)
    )
    for name in sorted({row.table_name for row in report.collect() if row.applied}):
        workspace.save(alterations[name].result())
    return report
