"""Business rules for companies, users, cards and feeds, shared across jobs."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwright.functions.parsing import (
    ISO_FORMAT,
    parse_cvv,
    parse_date,
    parse_iso_date,
    parse_user_number,
)
from cardwright.operators.grouping import get_latest_per_key
from cardwright.operators.integrity import first_matching_case, row_violation_conditions
from cardwright.operators.joins import flag_matches, prepare_for_skew_join
from cardwright.sources.catalog import (
    CARD_FK,
    CARD_MAX_LENGTHS,
    CARDHOLDERS,
    COMPANY_FK,
    MIGRATED_USERS,
    USER_FK,
)
from cardwright.sources.specs import Table, TableSpec

# Payment rejection reason for each foreign key violation, in order of precedence.
UNKNOWN_PARENT_REASONS = {
    CARD_FK.name: "unknown_card",
    COMPANY_FK.name: "unknown_company",
    USER_FK.name: "unknown_user",
}


def with_company(
    df: DataFrame, companies: DataFrame, *columns: str, how: str = "inner"
) -> DataFrame:
    """Add company columns by joining on ``company_id``. Unmatched rows are dropped by default."""
    return df.join(
        companies.select(F.col("id").alias("company_id"), *columns), "company_id", how
    )


def with_card(
    df: DataFrame, cards: DataFrame, *columns: str, how: str = "inner"
) -> DataFrame:
    """Add card columns by joining on ``credit_card_id``. Unmatched rows are dropped by default."""
    return df.join(
        cards.select(F.col("id").alias("credit_card_id"), *columns),
        "credit_card_id",
        how,
    )


def get_parent_keys(parent: Table) -> DataFrame:
    """Return the parent keys that payments can reference. Cardholder ids '7' and '007' both parse to 7."""
    key = F.col(parent.key)
    return parent.rows.select(
        (parse_user_number(key) if parent.name == CARDHOLDERS.name else key).alias(
            parent.key
        )
    )


def deduplicate_users_by_numeric_id(cardholders: DataFrame) -> DataFrame:
    """Deduplicate cardholders by numeric id, added as ``user_id``, keeping the row with the shortest original id."""
    with_user_id = cardholders.withColumn(
        "user_id", parse_user_number(F.col("id"))
    ).dropna(subset="user_id")
    return get_latest_per_key(with_user_id, ["user_id"], [-F.length("id")])


def as_migrated_users(users: Table) -> Table:
    """Convert cardholders to the migrated schema without adding placeholders. Migrated users are returned as is."""
    if users.name != CARDHOLDERS.name:
        return users
    deduplicated = prepare_for_skew_join(
        deduplicate_users_by_numeric_id(users.rows), ["user_id"]
    ).drop("id")
    return Table(
        MIGRATED_USERS,
        deduplicated.withColumnsRenamed({"user_id": "id", "email": "personal_email"}),
    )


def make_expiry_parser(
    card_spec: TableSpec, *extra_formats: str
) -> Callable[[Column], Column]:
    """Return a function that converts a card table's expiry to a date, based on its declared type and formats."""
    expiry_spec = card_spec.column("expiring_date")
    if expiry_spec.type == "date":
        return lambda value: value
    return lambda text: parse_date(
        text, [*(expiry_spec.date_formats or [ISO_FORMAT]), *extra_formats]
    )


def parse_card_expiries(cards: Table) -> DataFrame:
    """Return each card's credit_card_id and its expiring_date as a date, null if it cannot be parsed."""
    expiry = make_expiry_parser(cards.spec)(F.col("expiring_date"))
    return cards.rows.select(
        F.col("id").alias("credit_card_id"), expiry.alias("expiring_date")
    )


def card_rejection_reason(card_spec: TableSpec) -> Column:
    """Return the rejection reason for a card feed row, or null if it conforms to the card table's spec.

    String columns with no declared maximum length use the default. Columns not in the table are not validated.
    """
    columns = [
        column for column in card_spec.columns if column.name in CARD_MAX_LENGTHS
    ]
    columns_with_limits = (
        (
            replace(
                column, max_length=column.max_length or CARD_MAX_LENGTHS[column.name]
            )
            if column.type != "int"
            else column
        )
        for column in columns
    )
    violations = row_violation_conditions(
        TableSpec(card_spec.name, tuple(columns_with_limits))
    )
    for column in columns:
        raw_value = F.col(column.name)
        if column.type == "int":
            violations[f"bad_{column.name}"] = (
                raw_value.isNotNull() & parse_cvv(raw_value).isNull()
            )
        elif column.type == "date" or column.date_formats:
            violations["bad_expiry"] = (
                raw_value.isNotNull() & parse_iso_date(raw_value).isNull()
            )
    return first_matching_case(violations)


def with_payment_rejection_reason(
    incoming: DataFrame, payment_spec: TableSpec, parents: Mapping[str, Table]
) -> DataFrame:
    """Add ``reason``: the first enforced key or row constraint that a payment violates. Null foreign keys pass."""
    enforced_keys = {key.name: key for key in payment_spec.enforced_keys}
    flagged = incoming
    violations = {"missing_id": F.col("id").isNull()}
    for name, reason in UNKNOWN_PARENT_REASONS.items():
        if key := enforced_keys.get(name):
            parent_keys = get_parent_keys(parents[key.parent])
            flagged = flag_matches(
                flagged,
                key.column,
                parent_keys.distinct() if name == USER_FK.name else parent_keys,
                name,
            )
            violations[reason] = F.col(key.column).isNotNull() & ~F.col(name)
    return flagged.select(
        *incoming.columns,
        first_matching_case(violations | row_violation_conditions(payment_spec)).alias(
            "reason"
        ),
    )


def has_usable_iban() -> Column:
    """Check whether a correction has an IBAN within the card table's length limit."""
    return F.length("iban") <= CARD_MAX_LENGTHS["iban"]


def get_latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return the latest valid correction per card ``id`` by received_at, breaking ties by highest seq_no."""
    valid_corrections = corrections.filter(has_usable_iban()).withColumnRenamed(
        "credit_card_id", "id"
    )
    return get_latest_per_key(valid_corrections, ["id"], ["received_at", "seq_no"])


def get_rejected_corrections(corrections: DataFrame, cards: DataFrame) -> DataFrame:
    """Return the corrections that cannot be applied, each with its rejection ``reason``."""
    violations = {
        "missing_iban": F.col("iban").isNull(),
        "too_long_iban": ~has_usable_iban(),
        "missing_card_id": F.col("credit_card_id").isNull(),
        "unknown_card": ~F.col("has_card"),
    }
    flagged = flag_matches(
        corrections, "credit_card_id", cards.select("id"), "has_card"
    )
    return flagged.select(
        *corrections.columns, first_matching_case(violations).alias("reason")
    ).dropna(subset="reason")


def get_latest_versions(feed: DataFrame) -> DataFrame:
    """Return the row with the highest seq_no for each non-null id in a feed."""
    return get_latest_per_key(feed.filter("id IS NOT NULL"), ["id"], ["seq_no"])


def get_removal_request_ids(requests: DataFrame, table_name: str) -> DataFrame:
    """Return the ``row_id`` of every removal request for a table, including nulls and duplicates."""
    return requests.filter(F.col("target_table") == table_name).select("row_id")
