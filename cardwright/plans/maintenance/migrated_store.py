"""Post-migration jobs: insert into the migrated store, read its views, and audit the changes."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwright.errors import ConstraintViolation
from cardwright.operators.comparison import (
    SCHEMA_DIFFERENCES,
    TableComparison,
    RowCountDelta,
)
from cardwright.operators.evolution import RenameColumn, ChangeColumnType
from cardwright.operators.grouping import union_all
from cardwright.plans.entities import (
    parse_card_expiries,
    deduplicate_users_by_numeric_id,
)
from cardwright.plans.maintenance.cards import plan_onboarding, plan_pan_removal
from cardwright.plans.maintenance.companies import plan_company_upserts
from cardwright.plans.maintenance.full_run import FINAL_TABLES, maintenance_run
from cardwright.plans.maintenance.inserts import plan_inserts
from cardwright.plans.maintenance.migration import (
    SCHEMA_CHANGES,
    USERS_TABLE,
    expiry_to_iso_text,
    plan_migration,
)
from cardwright.plans.reports.views import (
    MARKETING_VIEW,
    TECHNICAL_VIEW,
    open_store,
    register_tables,
    save_view,
)
from cardwright.plans.steps import Step, Tables, execute_step, is_published
from cardwright.sources.catalog import (
    CARD_FEED,
    CARDHOLDERS,
    COMPANY_FEED,
    CREDIT_CARDS,
    PAYMENT_FEED,
    STORED_TABLES,
)
from cardwright.sources.inputs import Folders, read_store, read_tables
from cardwright.sources.specs import Table
from cardwright.sources.workspace import Workspace, compute_run_fingerprint


def insert_after_migration(
    spark: SparkSession, input_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Migrate the store, then insert the three feeds under its new schema with all three foreign keys enforced.

    The store is first written to ``migrated/``, keeping only the cards that pass onboarding and dropping their PANs.
    The insert step reads its constraints only from that copy and writes a complete store to the output directory.
    Returns each feed row with its status, plus the card expiry and payer email read back from the output.
    """
    stored_tables = read_tables(spark, input_dir, *STORED_TABLES)
    workspace = Workspace(
        spark, input_dir, output_dir, compute_run_fingerprint(input_dir, stored_tables)
    )
    migrated = workspace.below("migrated")
    if not is_published(migrated):
        execute_step(migrated, _plan_onboarding_and_migration, stored_tables)
    feeds = read_tables(spark, input_dir, CARD_FEED, COMPANY_FEED, PAYMENT_FEED)
    outputs = execute_step(
        workspace,
        _plan_inserts_into_store,
        read_store(spark, str(migrated.folder)) | feeds,
    )

    expiries = parse_card_expiries(workspace.load("credit_cards")).toDF(
        "credit_card_id", "expiry"
    )
    emails = outputs[USERS_TABLE].selectExpr("id AS user_id", "personal_email")
    payments = (
        outputs["inserted/payments"]
        .join(expiries, "credit_card_id", "left")
        .join(emails, "user_id", "left")
    )
    inserted = {
        CARD_FEED.name: outputs["inserted/credit_cards"].join(
            expiries.toDF("id", "expiry"), "id"
        ),
        COMPANY_FEED.name: outputs["inserted/companies"],
        PAYMENT_FEED.name: payments,
    }
    results = union_all(
        df.withColumn("feed_name", F.lit(name))
        for name in feeds
        for df in (inserted[name].drop("expiring_date"), outputs[f"quarantine/{name}"])
    )
    is_invalid_card = (F.col("feed_name") == CARD_FEED.name) & ~F.col("reason").isin(
        "missing_id", "duplicate"
    )
    status = F.coalesce(F.when(is_invalid_card, "unfit"), "reason", F.lit("inserted"))
    return results.select(
        "feed_name", "seq_no", "id", status.alias("status"), "expiry", "personal_email"
    )


def reopen_saved_views(
    spark: SparkSession, input_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Migrate the store, save both views with it, upsert the company feed, and read the views in a new session.

    Only the views' SQL definitions are saved, so they reflect the upserted companies. Returns the union of both views.
    """
    workspace = Workspace(spark, input_dir, output_dir)
    execute_step(
        workspace, plan_migration, read_tables(spark, input_dir, *STORED_TABLES)
    )
    tables = {name: workspace.load(name) for name in FINAL_TABLES}
    register_tables(*tables.values())
    labels = {TECHNICAL_VIEW: "technical", MARKETING_VIEW: "marketing"}
    for name in labels:
        save_view(workspace, name)
    execute_step(
        workspace,
        plan_company_upserts,
        tables | read_tables(spark, input_dir, COMPANY_FEED),
    )

    new_session = spark.newSession()
    open_store(new_session, str(workspace.folder))
    return union_all(
        new_session.sql(f"SELECT '{label}' AS view_name, * FROM {name}")
        for name, label in labels.items()
    )


def diff_store_versions(
    spark: SparkSession,
    input_dir: Folders,
    output_dir: str | None = None,
    *,
    after: str | None = None,
) -> DataFrame:
    """List the rows that maintenance added, removed or changed, by comparing the store before and after it.

    ``after`` is the directory of the newer store; if omitted, the maintenance run is first executed into ``after/``.
    The diff uses only the two stores' tables. Writes schema_differences and row_differences, and reconciles the
    latter with the row counts of every table. Tables, columns and ids are reported as they were before the migration.
    """
    workspace = Workspace(spark, input_dir, output_dir)
    if after is None:
        after = str(workspace.below("after").folder)
        maintenance_run(spark, input_dir, after)
    else:
        workspace.refuse_overlap(after)
    table_pairs = list(
        zip(read_store(spark, input_dir).values(), read_store(spark, after).values())
    )

    schema_changes = []
    row_changes = []
    count_deltas = [RowCountDelta() for _ in table_pairs]
    change_sign = F.when(F.col("change") == "added", 1).when(
        F.col("change") == "removed", -1
    )
    for (old, new), delta in zip(table_pairs, count_deltas):
        old_df = delta.counting(old.rows, 1)
        new_df = delta.counting(new.rows, -1)
        if old.name == CARDHOLDERS.name != new.name:
            # The migration deduplicates ids that parse to the same number and drops non-numeric ids.
            old_df, dropped_df = deduplicate_users_by_numeric_id(old.rows), old_df
            dropped_df = delta.counting(dropped_df.join(old_df, "id", "left_anti"), -1)
            row_changes.append(
                dropped_df.selectExpr(
                    f"'{old.name}' AS table_name", "id", "'removed' AS change"
                )
            )
        comparison = _build_migration_comparison(
            old.with_rows(old_df), new.with_rows(new_df)
        )
        schema_changes += comparison.schema_differences()
        row_changes.append(delta.counting(comparison.row_differences(), change_sign))
    workspace.write(
        "schema_differences",
        spark.createDataFrame(schema_changes, SCHEMA_DIFFERENCES).coalesce(1),
    )
    diff_df = workspace.write("row_differences", union_all(row_changes))
    _verify_row_counts(table_pairs, diff_df, count_deltas)
    return diff_df


def _plan_onboarding_and_migration(tables: Tables) -> Step:
    onboarding = plan_onboarding(tables)
    (cards,) = plan_pan_removal(
        {table.name: table for table in onboarding.tables}
    ).tables
    migration = plan_migration({**tables, cards.name: cards})
    onboarding_records = {
        name: df.drop("pan") for name, df in onboarding.records.items()
    }
    return replace(migration, records={**onboarding_records, **migration.records})


def _plan_inserts_into_store(tables: Tables) -> Step:
    """Plan the inserts, including the unchanged users table so that the output is a complete store."""
    step = plan_inserts(tables)
    return replace(step, tables=[tables[USERS_TABLE], *step.tables])


def _build_migration_comparison(old: Table, new: Table) -> TableComparison:
    """Build a comparison that accounts for the migration's renames and any type changes applied between versions."""
    changes = [
        *SCHEMA_CHANGES.get(old.name, ()),
        *([expiry_to_iso_text(old)] if old.name == CREDIT_CARDS.name else []),
    ]
    types = [
        {
            column.name: (column.type, column.date_formats)
            for column in table.spec.columns
        }
        for table in (old, new)
    ]
    conversions = {
        change.name: change.converted
        for change in changes
        if isinstance(change, ChangeColumnType)
        and types[0].get(change.name) != types[1].get(change.name) == (change.type, ())
    }
    renames = {
        change.name: change.new_name
        for change in changes
        if isinstance(change, RenameColumn)
    }
    return TableComparison(old, new, renames, conversions)


def _verify_row_counts(
    table_pairs: Sequence[tuple[Table, Table]],
    diff_df: DataFrame,
    count_deltas: Sequence[RowCountDelta],
) -> None:
    """Raise unless old + added - removed equals the new row count. Tables are rescanned only to confirm a mismatch."""
    if all(map(RowCountDelta.is_even, count_deltas)):
        return
    signs = {"old": 1, "added": 1, "changed": 0, "removed": -1, "new": -1}
    version_dfs = (
        table.rows.select(
            F.lit(pair[0].name).alias("table_name"), F.lit(version).alias("change")
        )
        for pair in table_pairs
        for version, table in zip(("old", "new"), pair)
    )
    net_counts = Counter()
    for name, change, count in (
        union_all([*version_dfs, diff_df])
        .groupBy("table_name", "change")
        .count()
        .collect()
    ):
        net_counts[name] += signs[change] * count
    if mismatched_tables := sorted(
        name for name, net_count in net_counts.items() if net_count
    ):
        raise ConstraintViolation(
            f"the differences don't add up to the rows of {', '.join(mismatched_tables)}"
        )
