"""Schemas for the payment store's tables and the feeds and import files that update them."""

from __future__ import annotations

from dataclasses import replace

from cardwright.errors import SchemaError
from cardwright.functions.parsing import CARD_FORMAT
from cardwright.sources.specs import ColumnSpec, ForeignKey, TableSpec

_ID = ColumnSpec("id", required=True)
_SEQ_NO = ColumnSpec("seq_no", "bigint", required=True)
_RECEIVED_AT = ColumnSpec("received_at", "timestamp_ntz", required=True)
_NUMBERED_LINE_COLUMNS = (
    ColumnSpec("line_no", "bigint", required=True),
    ColumnSpec("raw_line"),
)

COMPANY_FK = ForeignKey("company_transaction", "company_id", "companies")
CARD_FK = ForeignKey("card_transaction", "credit_card_id", "credit_cards")
USER_FK = ForeignKey("user_transaction", "user_id", "cardholders", enforced=False)

PAYMENTS = TableSpec(
    "payments",
    (
        _ID,
        ColumnSpec("credit_card_id"),
        ColumnSpec("company_id"),
        ColumnSpec("user_id", "bigint"),
        ColumnSpec("lat", "double"),
        ColumnSpec("longitude", "double"),
        ColumnSpec("paid_at", "timestamp_ntz"),
        ColumnSpec("amount", "decimal(10,2)"),
        ColumnSpec("declined", "tinyint"),
    ),
    primary_key="id",
    foreign_keys=(COMPANY_FK, CARD_FK, USER_FK),
)

COMPANIES = TableSpec(
    "companies",
    (
        _ID,
        ColumnSpec("company_name"),
        ColumnSpec("phone"),
        ColumnSpec("country"),
        ColumnSpec("website"),
    ),
    primary_key="id",
)

# Maximum length of each card column.
CARD_MAX_LENGTHS = {
    "id": 20,
    "iban": 40,
    "pan": 20,
    "pin": 5,
    "cvv": 5,
    "expiring_date": 10,
}

# Raw cards: length limits are not yet enforced, and the expiry is a month/day/two-digit-year string.
CREDIT_CARDS = TableSpec(
    "credit_cards",
    tuple(ColumnSpec(name, required=True) for name in CARD_MAX_LENGTHS),
    primary_key="id",
).with_column(ColumnSpec("expiring_date", required=True, date_formats=(CARD_FORMAT,)))

# Card validation constraints, followed by the schemas of valid cards with a string or date expiry.
CONSTRAINED_CARDS = TableSpec(
    "credit_cards",
    tuple(
        ColumnSpec(name, required=True, max_length=max_length)
        for name, max_length in CARD_MAX_LENGTHS.items()
    ),
    primary_key="id",
)
TEXT_EXPIRY_CARDS = CONSTRAINED_CARDS.with_column(
    replace(CONSTRAINED_CARDS.column("expiring_date"), date_formats=(CARD_FORMAT,))
)
DATE_EXPIRY_CARDS = CONSTRAINED_CARDS.with_column(
    ColumnSpec("expiring_date", "date", required=True)
)

# Users before the migration. The id is payments.user_id stored as a string.
CARDHOLDERS = TableSpec(
    "cardholders",
    (_ID, ColumnSpec("first_name"), ColumnSpec("surname"), ColumnSpec("email")),
    primary_key="id",
)

# Users after the migration.
MIGRATED_USERS = TableSpec(
    "data_user",
    (
        ColumnSpec("id", "bigint", required=True),
        *map(ColumnSpec, ("first_name", "surname", "personal_email")),
    ),
    primary_key="id",
)
MIGRATED_USER_FK = ForeignKey(USER_FK.name, USER_FK.column, MIGRATED_USERS.name)

STORED_TABLES = (PAYMENTS, COMPANIES, CREDIT_CARDS, CARDHOLDERS)


def _unconstrained_columns(spec: TableSpec) -> tuple[ColumnSpec, ...]:
    """Return a table's columns with their types but no constraints, for use in a feed schema."""
    return tuple(ColumnSpec(column.name, column.type) for column in spec.columns)


# Feeds have at-least-once delivery: rows with the same seq_no are duplicates of one change.
PAYMENT_FEED = TableSpec(
    "payment_feed", (_SEQ_NO, *_unconstrained_columns(PAYMENTS), _RECEIVED_AT)
)
CARD_FEED = TableSpec("card_feed", (_SEQ_NO, *_unconstrained_columns(CREDIT_CARDS)))
COMPANY_FEED = TableSpec("company_feed", (_SEQ_NO, *_unconstrained_columns(COMPANIES)))
CARD_CORRECTIONS = TableSpec(
    "card_corrections",
    (_SEQ_NO, ColumnSpec("credit_card_id"), ColumnSpec("iban"), _RECEIVED_AT),
)
REMOVAL_REQUESTS = TableSpec(
    "removal_requests",
    (_SEQ_NO, ColumnSpec("target_table"), ColumnSpec("row_id"), _RECEIVED_AT),
)
FEEDS = (PAYMENT_FEED, CARD_FEED, COMPANY_FEED, CARD_CORRECTIONS, REMOVAL_REQUESTS)

COMPANY_LINES = TableSpec(
    "company_lines", _NUMBERED_LINE_COLUMNS, primary_key="line_no"
)
PAYMENT_LINES = TableSpec(
    "payment_lines", _NUMBERED_LINE_COLUMNS, primary_key="line_no"
)


def stored_table(name: str) -> TableSpec:
    """Look up a stored table's spec by name."""
    for spec in (*STORED_TABLES, MIGRATED_USERS):
        if spec.name == name:
            return spec
    raise SchemaError(f"{name} is not a stored table")
