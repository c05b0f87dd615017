from __future__ import annotations

from datetime import date

import pytest

from cardwright.errors import ConstraintViolation, SchemaError
from cardwright.functions.parsing import parse_cvv, parse_expiry, parse_user_number
from cardwright.operators.evolution import (
    AddColumn,
    TableAlteration,
    DropColumn,
    RenameColumn,
    ResizeColumn,
    ChangeColumnType,
    alter_table,
)
from cardwright.sources.catalog import CONSTRAINED_CARDS, PAYMENTS
from cardwright.sources.parquet import empty_dataframe
from cardwright.sources.specs import ColumnSpec, Table
from tests.support import assert_same_rows, collect_rows, collect_sorted_values

# Synthetic card data.
CARDS = [
    ("7", "XX01", "0000", "1234", "007", "12/31/69"),
    ("007", "XX02", "0000", "12345", "12x", "1/1/70"),
    ("x", "XX03", "0000", "", "1", "02/29/00"),
]


@pytest.fixture
def cards(spark) -> Table:
    return Table(CONSTRAINED_CARDS, spark.createDataFrame(CARDS, CONSTRAINED_CARDS.ddl))


@pytest.mark.parametrize(
    "changes",
    [
        [DropColumn("colour")],
        [RenameColumn("colour", "color")],
        [ResizeColumn("colour", 3)],
        [AddColumn("PIN", "int")],
        [RenameColumn("pin", "cvv")],
        [DropColumn("id")],
        [ResizeColumn("pin", 4), DropColumn("pin")],
    ],
)
def test_invalid_column_changes_raise_schema_error(cards, changes):
    with pytest.raises(SchemaError):
        TableAlteration(cards, changes)


@pytest.mark.parametrize(
    "change", [ResizeColumn("pin", 4), ChangeColumnType("cvv", "int", parse_cvv)]
)
def test_single_invalid_value_fails_entire_alteration(cards, change):
    with pytest.raises(ConstraintViolation, match=rf"{change.name} \(1\)"):
        alter_table(cards, [DropColumn("pan"), change])


def test_invalid_values_become_null_and_are_reported_untruncated(cards):
    alteration = TableAlteration(
        cards,
        [
            ResizeColumn("pin", 4),
            ChangeColumnType("cvv", "int", parse_cvv),
            AddColumn("seen", "date"),
        ],
    )
    expected = [("7", "1234", 7, None), ("007", None, None, None), ("x", "", 1, None)]
    assert_same_rows(
        collect_rows(alteration.result().rows, "id", "pin", "cvv", "seen"), expected
    )
    assert_same_rows(
        collect_rows(alteration.unfit_values()),
        [
            ("credit_cards", "007", "pin", "12345", "longer_than_4"),
            ("credit_cards", "007", "cvv", "12x", "not_convertible"),
        ],
    )


def test_primary_key_collisions_block_type_change(cards):
    blocking_df = TableAlteration(
        cards,
        [ChangeColumnType("id", "bigint", parse_user_number), ResizeColumn("pin", 4)],
    ).blocking_rows()
    assert dict(collect_rows(blocking_df, "column_name", "unfit_rows")) == {
        "id": 3,
        "pin": 1,
    }


def test_altered_column_is_nullable_unless_redeclared_required_or_primary_key(cards):
    spec = TableAlteration(
        cards,
        [
            ResizeColumn("id", 30),
            ResizeColumn("iban", 50),
            ResizeColumn("pin", 6, required=True),
        ],
    ).spec
    assert [spec.column(name) for name in ("id", "iban", "pin")] == [
        ColumnSpec("id", required=True, max_length=30),
        ColumnSpec("iban", max_length=50),
        ColumnSpec("pin", required=True, max_length=6),
    ]


def test_column_renames_update_primary_and_foreign_keys(spark):
    payments = Table(PAYMENTS, empty_dataframe(spark, PAYMENTS.ddl))
    spec = alter_table(
        payments,
        [RenameColumn("id", "payment_id"), RenameColumn("company_id", "seller")],
    ).spec
    assert (spec.primary_key, spec.foreign_keys[0].column) == ("payment_id", "seller")


def test_expiry_converts_from_string_to_date_to_iso_string(cards):
    date_table = alter_table(
        cards, [ChangeColumnType("expiring_date", "date", parse_expiry)]
    )
    assert collect_sorted_values(date_table.rows, "expiring_date") == [
        date(1970, 1, 1),
        date(2000, 2, 29),
        date(2069, 12, 31),
    ]
    string_table = alter_table(
        date_table, [ChangeColumnType("expiring_date", "string")]
    )
    assert collect_sorted_values(string_table.rows, "expiring_date") == [
        "1970-01-01",
        "2000-02-29",
        "2069-12-31",
    ]
