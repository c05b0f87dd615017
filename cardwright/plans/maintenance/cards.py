"""Card table maintenance: onboarding, IBAN corrections and IBAN history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwright.operators.changes import update_by_key
from cardwright.operators.evolution import DropColumn, alter_table
from cardwright.operators.grouping import union_all, deduplicate_feed
from cardwright.operators.integrity import first_matching_case, orphan_rows
from cardwright.operators.joins import lookup
from cardwright.operators.ordering import (
    last_non_null,
    next_row,
    previous_row,
    count_before,
    scan_groups,
)
from cardwright.operators.profiles import describe
from cardwright.plans.entities import (
    make_expiry_parser,
    has_usable_iban,
    get_latest_corrections,
    get_rejected_corrections,
)
from cardwright.plans.steps import (
    Step,
    Tables,
    execute_step,
    filter_valid_rows,
    publish,
    refused,
)
from cardwright.sources.catalog import (
    CARD_CORRECTIONS,
    CARD_FK,
    CARD_MAX_LENGTHS,
    CREDIT_CARDS,
    PAYMENTS,
    DATE_EXPIRY_CARDS,
)
from cardwright.sources.inputs import Folders, read_rows, read_tables
from cardwright.sources.scratch import materialize
from cardwright.sources.specs import Table
from cardwright.sources.workspace import Workspace


def plan_onboarding(tables: Tables) -> Step:
    """Plan the onboarding of cards that satisfy the length limits and have a parseable expiry date."""
    CREDIT_CARDS.require_layout(tables["credit_cards"].rows)
    expiry = make_expiry_parser(tables["credit_cards"].spec)(F.col("expiring_date"))
    too_long = F.greatest(
        *(F.length(name) > limit for name, limit in CARD_MAX_LENGTHS.items())
    )
    reason = first_matching_case({"too_long": too_long, "bad_expiry": expiry.isNull()})
    flagged_cards = tables["credit_cards"].rows.withColumn("reason", reason)
    cards = Table(
        DATE_EXPIRY_CARDS,
        filter_valid_rows(flagged_cards).withColumn("expiring_date", expiry),
    )
    records = {
        "quarantine/credit_cards": refused(flagged_cards),
        f"violations/{CARD_FK.name}": orphan_rows(
            tables["payments"].rows, CARD_FK.column, cards.rows.select("id")
        ),
    }
    return Step("onboard_cards", [cards], records)


def plan_corrections(tables: Tables) -> Step:
    """Plan the update of each card's IBAN from its latest valid correction."""
    cards = tables["credit_cards"]
    corrections = tables["card_corrections"].rows
    stored_ibans = cards.rows.select("id", F.col("iban").alias("previous_iban"))
    changes = stored_ibans.join(get_latest_corrections(corrections), "id").filter(
        "iban != previous_iban"
    )
    changes = materialize(changes.select("id", "iban", "previous_iban"))
    records = {
        "updated/credit_cards": changes,
        "quarantine/card_corrections": deduplicate_feed(
            get_rejected_corrections(corrections, cards.rows)
        ),
    }
    return Step(
        "correct_card_ibans",
        [update_by_key(cards, changes.select("id", "iban"))],
        records,
    )


def plan_pan_removal(tables: Tables) -> Step:
    return Step(
        "drop_card_pan", [alter_table(tables["credit_cards"], [DropColumn("pan")])]
    )


def onboard_cards(
    spark: SparkSession, input_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Create the typed card table from the input cards and check that every referenced card exists.

    Invalid cards are quarantined, and payments without a valid card are recorded as foreign key violations.
    Returns every loaded or referenced card id with its status (loaded, too_long, bad_expiry or missing)
    and payment count.
    """
    workspace = Workspace(spark, input_dir, output_dir)
    tables = read_tables(spark, input_dir, CREDIT_CARDS, PAYMENTS)
    outputs = publish(workspace, plan_onboarding(tables))
    workspace.write("table_description", describe(workspace.load("credit_cards")))

    valid_cards = outputs["credit_cards"].withColumn("reason", F.lit("loaded"))
    all_cards = union_all(
        [valid_cards, outputs["quarantine/credit_cards"].drop("expiring_date")]
    )
    payment_counts = (
        tables["payments"]
        .rows.groupBy(F.col("credit_card_id").alias("id"))
        .count()
        .dropna(subset="id")
    )
    return all_cards.join(payment_counts, "id", "full").select(
        "id",
        F.coalesce("reason", F.lit("missing")).alias("status"),
        *DATE_EXPIRY_CARDS.value_names,
        F.coalesce("count", F.lit(0)).alias("payment_count"),
    )


def correct_card_ibans(
    spark: SparkSession, input_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Apply a batch of IBAN corrections to the card table.

    Corrections with an unusable IBAN or an unknown card are quarantined. Returns the written cards, with
    previous_iban set where the IBAN changed.
    """
    workspace = Workspace(spark, input_dir, output_dir)
    outputs = execute_step(
        workspace,
        plan_corrections,
        read_tables(spark, input_dir, CREDIT_CARDS, CARD_CORRECTIONS),
    )
    return outputs["credit_cards"].join(
        outputs["updated/credit_cards"].drop("iban"), "id", "left"
    )


def drop_card_pan(
    spark: SparkSession, input_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Rewrite the card table without the pan column, so none of its files contains a card number."""
    workspace = Workspace(spark, input_dir, output_dir)
    return publish(
        workspace, plan_pan_removal(read_tables(spark, input_dir, CREDIT_CARDS))
    )["credit_cards"]


def card_iban_history(
    spark: SparkSession, input_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Write each card's IBAN history as numbered versions with validity intervals (SCD Type 2).

    Version 1 is the stored IBAN and has a null valid_from. A correction creates a new version only if it
    changes the effective IBAN. valid_to is exclusive, and null for the current version.
    """
    workspace = Workspace(spark, input_dir, output_dir)
    stored_ibans = read_rows(spark, input_dir, CREDIT_CARDS).select(
        F.col("id").alias("credit_card_id"), "iban"
    )
    corrections = _get_iban_history(
        read_rows(spark, input_dir, CARD_CORRECTIONS), "valid_from"
    )
    timeline = materialize(
        union_all(
            [
                stored_ibans,
                corrections.join(stored_ibans, "credit_card_id", "left_semi"),
            ]
        )
    )

    group_by = ["credit_card_id"]
    order_by = ["valid_from"]
    changes = scan_groups(
        timeline, group_by, order_by, before=previous_row("iban")
    ).filter("NOT before.iban <=> iban")
    versions = scan_groups(
        materialize(changes.drop("before")),
        group_by,
        order_by,
        earlier=count_before(),
        after=next_row("valid_from"),
    )
    history = versions.selectExpr(
        "credit_card_id",
        "CAST(earlier + 1 AS INT) AS version_no",
        "iban",
        "valid_from",
        "after.valid_from AS valid_to",
    )
    return workspace.write("card_iban_history", history)


def payments_iban_as_of(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """Return each payment with its card's IBAN as of the payment time and its current IBAN.

    The as-of join unions payments and corrections into one timeline per card and forward-fills the IBAN.
    Joining on the card id would produce every payment-correction pair, which explodes for high-volume cards.
    """
    corrections = read_rows(spark, input_dir, CARD_CORRECTIONS)
    payments = read_rows(spark, input_dir, PAYMENTS).select(
        "credit_card_id", F.col("paid_at").alias("moment"), "id"
    )
    timeline = union_all(
        [payments, materialize(_get_iban_history(corrections, "moment"))]
    )
    timeline = timeline.filter("credit_card_id IS NOT NULL AND moment IS NOT NULL")
    # Corrections have a null id, so they sort before payments with the same timestamp.
    forward_filled = scan_groups(
        timeline,
        ["credit_card_id"],
        ["moment", "id"],
        in_force=last_non_null(F.col("iban")),
    )

    stored_ibans = read_rows(spark, input_dir, CREDIT_CARDS).select(
        "id", F.col("iban").alias("stored_iban")
    )
    cards = stored_ibans.join(
        get_latest_corrections(corrections), "id", "left"
    ).selectExpr(
        "id AS credit_card_id", "stored_iban", "coalesce(iban, stored_iban) AS iban_now"
    )
    return (
        lookup(
            forward_filled.filter("id IS NOT NULL"), cards, ["credit_card_id"], "inner"
        )
        .select(
            "id",
            "credit_card_id",
            F.coalesce("in_force", "stored_iban").alias("iban_then"),
            "iban_now",
        )
        .withColumn("corrected_since", F.col("iban_then") != F.col("iban_now"))
    )


def _get_iban_history(corrections: DataFrame, timestamp_alias: str) -> DataFrame:
    """Return the IBAN of the last valid correction, by seq_no, for each card and timestamp."""
    valid_corrections = corrections.filter(has_usable_iban())
    return valid_corrections.groupBy(
        "credit_card_id", F.col("received_at").alias(timestamp_alias)
    ).agg(F.max_by("iban", "seq_no").alias("iban"))
