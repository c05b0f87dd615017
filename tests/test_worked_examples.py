"""Test jobs on small synthetic datasets against manually calculated results."""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from typing import NamedTuple

import pytest

from cardwright.jobs import discover_jobs
from tests.support import assert_same_rows, collect_rows, write_inputs


class Example(NamedTuple):
    tables: dict[str, list[dict]]
    columns: str
    expected: list
    condition: str = "true"


def rows(columns, *values, **shared):
    return [{**shared, **dict(zip(columns.split(), row))} for row in values]


def paid(columns, *values, **shared):
    """Return STORE with the given payments (IDs p0, p1, ...), defaulting to accepted, card C1 and company a."""
    defaults = {
        "credit_card_id": "C1",
        "company_id": "a",
        "paid_at": "2024-01-01",
        "amount": 10,
        "declined": 0,
    }
    payments = rows(columns, *values, **(defaults | shared))
    return {
        **STORE,
        "payments": [{"id": f"p{index}", **row} for index, row in enumerate(payments)],
    }


STORE = {
    "companies": rows(
        "id company_name phone country",
        ("a", "Non Institute", "1", "Germany"),
        ("b", "Bravo", "2", "GÉRMANY"),
        ("c", None, None, "Germany"),
        ("d", "Bravo", None, None),
        website="w",
    ),
    "credit_cards": rows(
        "id iban pin cvv expiring_date",
        ("C1", "XX01", "1234", "007", "1/31/24"),
        ("C2", "xx 02", "12345", "7b", "2030-01-31"),
        ("C3", "XX01", "0000", "", "2/30/30"),
        ("C4", "XX04", "0000", "1", "12/31/70"),
        pan="0000",
    ),
    "cardholders": rows(
        "id email",
        ("1", "one@a.example"),
        ("01", "shadow@a.example"),
        ("002", None),
        ("3b", None),
    ),
    "payments": rows(
        "id credit_card_id company_id user_id paid_at amount declined",
        ("p1", "C1", "a", 1, "2024-03-13 23:59:59", 350, 0),
        ("p2", "C1", "a", 1, "2024-03-14", "400.01", 0),
        ("p3", "C2", "b", 2, None, 400, 2),
        ("p4", "C9", "z", 3, "2024-03-13", 0, 0),
        ("p5", None, None, None, None, None, None),
    ),
    "company_feed": rows(
        "seq_no id company_name phone",
        (1, "a", "A", None),
        (2, "e", "Old", "5"),
        (3, "e", "New", "6"),
        (4, None),
    ),
    "card_feed": rows(
        "seq_no id iban pan pin cvv", *[(1, "C5", "é" * 40, "", "12345 ", None)] * 2
    ),
    "card_corrections": rows(
        "seq_no iban received_at",
        (1, "LOST", "2024-01-02"),
        (2, "XX02", "2024-01-02"),
        (3, "XX02", "2024-01-03"),
        (0, "XX01", "2024-01-04"),
        (5, None, "2024-01-05"),
        credit_card_id="C1",
    ),
    "removal_requests": rows(
        "seq_no target_table row_id",
        (1, "payments", "p2"),
        (2, "companies", None),
        received_at="2025-01-01",
    ),
}
STORE["payment_feed"] = [
    {**row, "received_at": "2025-01-01"}
    for row in (
        {**STORE["payments"][0], "seq_no": 1},
        {**STORE["payments"][0], "seq_no": 2, "amount": 349, "user_id": None},
        *[{"id": "p5", "seq_no": 3}] * 2,
        {"id": "p6", "seq_no": 4},
    )
]
JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))
MARCH_13 = date(2024, 3, 13)
MARCH_14 = date(2024, 3, 14)
SECOND = datetime(2024, 1, 2)
FOURTH = datetime(2024, 1, 4)

LOOKUP_EXAMPLES = {
    "payments_with_company": Example(
        STORE, "id country", [("p1", "Germany"), ("p2", "Germany"), ("p3", "GÉRMANY")]
    ),
    "payments_with_iban": Example(STORE, "iban", ["XX01", "XX01", "xx 02", None, None]),
    "fully_linked_payments": Example(
        STORE, "email", ["one@a.example", "one@a.example", None]
    ),
    "cards_in_use": Example(STORE, "id", ["C1", "C2"]),
    "unused_cards": Example(STORE, "id", ["C3", "C4"]),
    "payments_outside_country": Example(STORE, "id", ["p3", "p4"]),
    "payments_above_mean": Example(
        paid("amount", (1,), (2,), (3,), (None,)), "id", ["p2"]
    ),
    "companies_near_rival": Example(STORE, "id", ["a", "c"]),
    "all_rows": Example(STORE, "amount", [350.0, 400.01, 400.0, 0.0, None]),
    "company_contacts": Example(
        STORE,
        "company_id phone_number",
        [("a", "1"), ("b", "2"), ("c", None), ("d", None)],
    ),
    "companies_in_country_collated": Example(STORE, "id", ["a", "b", "c"]),
    "declined_payments": Example(STORE, "id", ["p3"]),
    "undated_payments": Example(STORE, "id", ["p3"]),
    "payments_in_amount_band": Example(STORE, "id", ["p1", "p3"]),
    "payments_on_days": Example(STORE, "id", ["p1", "p4"]),
    "payment_days": Example(STORE, "date", [MARCH_13, MARCH_14, None, MARCH_13, None]),
    "card_expiry_dates": Example(
        STORE, "expiring_date", [date(2024, 1, 31), None, None, date(1970, 12, 31)]
    ),
    "card_count": Example(STORE, "card_count", [4]),
    "paying_user_count": Example(STORE, "user_count", [3]),
    "card_users": Example(STORE, "*", [("C1", 1), ("C2", 2), ("C9", 3), (None, None)]),
    "amount_coverage_by_company": Example(
        STORE, "*", [("a", 2, 2), ("b", 1, 1), ("z", 1, 1), (None, 1, 0)]
    ),
    "total_by_day": Example(
        STORE, "*", [(MARCH_13, 350.0), (MARCH_14, 400.01), (None, 400.0)]
    ),
    "mean_by_outcome": Example(STORE, "*", [(0, 250.003333), (2, 400.0), (None, None)]),
    "mean_by_user": Example(
        STORE, "*", [(1, 375.005), (2, 400.0), (3, 0.0), (None, None)]
    ),
    "total_by_company_and_outcome": Example(
        paid("company_id", "b", "d"), "*", [("Bravo", 0, 1, 10.0)] * 2
    ),
    "card_volume_category": Example(
        paid("credit_card_id", *[("C1",)] * 400, *[("C2",)] * 401),
        "*",
        [("C1", 400, "Less than 400"), ("C2", 401, "More than 400")],
    ),
    "view_daily_sales": Example(
        STORE, "*", [(MARCH_13, 2, 350.0), (MARCH_14, 1, 400.01)]
    ),
    "view_follows_changes": Example(
        STORE, "stage average", [("before", 375.005), ("after", 350.0)]
    ),
}

CHECK_EXAMPLES = {
    "check_not_null": Example(
        STORE,
        "table_name seq_no column_name",
        [
            ("card_feed", 1, "cvv"),
            ("card_feed", 1, "expiring_date"),
            ("company_feed", 4, "id"),
        ],
    ),
    "check_length": Example(STORE, "*", [(1, "pin", 6, 5)]),
    "check_primary_key": Example(
        STORE,
        "id stored_rows feed_rows",
        [
            ("p1", 1, 2),
            ("p5", 1, 2),
            ("a", 1, 1),
            ("e", 0, 2),
            (None, 0, 1),
            ("C5", 0, 2),
        ],
    ),
    "find_orphan_keys": Example(STORE, "user_id", [3, None]),
    "reconcile_payment_feed": Example(
        STORE,
        "versions deliveries status changed_columns amount_change",
        [
            (2, 2, "changed", "user_id,amount", -1.0),
            (1, 2, "same", None, None),
            (1, 1, "new", None, None),
        ],
    ),
    "exclude_lists_null_aware": Example(
        STORE,
        "*",
        [
            ("payments", 1, False, 4, 750.0),
            ("credit_cards", 0, False, 5, 1150.01),
            ("companies", 0, True, 0, None),
        ],
    ),
    "profile_tables": Example(
        STORE,
        "*",
        [
            ("payments", 5, 9),
            ("companies", 4, 5),
            ("credit_cards", 4, 6),
            ("cardholders", 4, 4),
        ],
    ),
    "profile_columns": Example(
        paid("lat", (0.0,), (-0.0,), (math.nan,), (math.nan,), (None,)),
        "*",
        [
            ("payments", "user_id", 4, "bigint", "YES", "MUL", 5, 0),
            ("payments", "lat", 5, "double", "YES", "", 1, 2),
            ("credit_cards", "cvv", 5, "string", "NO", "", 0, 4),
        ],
        "column_name IN ('user_id', 'lat', 'cvv')",
    ),
    "discover_foreign_keys": Example(
        STORE,
        "column_name coverage",
        [("credit_card_id", 2 / 3), ("company_id", 2 / 3), ("user_id", 2 / 3)],
        "table_name = 'payments'",
    ),
}

CHANGE_EXAMPLES = {
    "preregister_companies": Example(
        STORE, "*", [("e", "New", None, None, None)], "website IS NULL"
    ),
    "insert_companies": Example(
        STORE, "*", [("e", "Old", "5", None, None)], "website IS NULL"
    ),
    "update_company_phones": Example(
        STORE, "id phone", [("a", None), ("b", "2"), ("c", None), ("d", None)]
    ),
    "normalize_card_ibans": Example(STORE, "iban", ["XX01", "XX02", "XX01", "XX04"]),
    "delete_zero_payments": Example(STORE, "id", ["p1", "p2", "p3", "p5"]),
    "add_card_review_date": Example(STORE, "fecha_actual", [None] * 4),
    "drop_company_website": Example(
        STORE, "*", [("d", "Bravo", None, None)], "id = 'd'"
    ),
    "rename_cardholder_email": Example(
        STORE, "personal_email", ["one@a.example", "shadow@a.example", None, None]
    ),
    "retype_expiry_to_date": Example(
        STORE,
        "expiring_date",
        [date(2024, 1, 31), date(2030, 1, 31), None, date(1970, 12, 31)],
    ),
    "retype_expiry_to_iso_text": Example(
        STORE, "expiring_date", ["2024-01-31", "2030-01-31", None, "1970-12-31"]
    ),
    "retype_cvv_to_int": Example(STORE, "cvv", [7, None, None, 1]),
    "alter_card_columns": Example(
        STORE, "pin cvv", [("1234", 7), (None, None), ("0000", None), ("0000", 1)]
    ),
    "backfill_users": Example(
        STORE, "id personal_email", [(1, "one@a.example"), (2, None), (3, None)]
    ),
    "enforce_foreign_keys": Example(
        STORE,
        "id reason",
        [("p4", "company_transaction,card_transaction,user_transaction")],
    ),
    "card_iban_history": Example(
        STORE,
        "version_no iban valid_from valid_to",
        [
            (1, "XX01", None, SECOND),
            (2, "XX02", SECOND, FOURTH),
            (3, "XX01", FOURTH, None),
        ],
        "credit_card_id = 'C1'",
    ),
    "payments_iban_as_of": Example(
        paid(
            "paid_at",
            ("2024-01-01 23:59:59.999999",),
            ("2024-01-02",),
            ("2024-01-05",),
            (None,),
        ),
        "id iban_then corrected_since",
        [("p0", "XX01", False), ("p1", "XX02", True), ("p2", "XX01", False)],
    ),
    "insert_after_migration": Example(
        {
            **STORE,
            "card_feed": rows(
                "seq_no id pin expiring_date",
                (1, "C2", "12345"),
                (2, "C2", None, "soon"),
                (3, "C1"),
            ),
            "payment_feed": rows(
                "seq_no id credit_card_id company_id user_id",
                (11, "n1", "C3"),
                (12, "n1", "C1", "e", 4),
                (13, "n1", "C1", "e", 1),
                (14, "n2", "C2", None, 3),
                received_at="2025-01-01",
            ),
        },
        "seq_no status expiry personal_email",
        [
            (1, "unfit", None, None),
            (2, "inserted", None, None),
            (3, "duplicate", None, None),
            (11, "unknown_card", None, None),
            (12, "unknown_user", None, None),
            (13, "inserted", date(2024, 1, 31), "one@a.example"),
            (14, "inserted", None, None),
        ],
        "feed_name != 'company_feed'",
    ),
    "reopen_saved_views": Example(
        STORE,
        "transaction_id company_name average",
        [
            (None, "A", 375.005),
            ("p1", "A", None),
            ("p2", "A", None),
            ("p3", "Bravo", None),
        ],
    ),
    "diff_store_versions": Example(
        STORE,
        "id change",
        [
            *((key, "removed") for key in ("p2", "C2", "C3", "01", "3b")),
            *((key, "added") for key in ("p6", "e", "3")),
        ],
    ),
}

ANALYSIS_EXAMPLES = {
    "top_days_per_company": Example(
        paid(
            "paid_at amount",
            *((f"2024-01-0{day}", 10) for day in range(1, 8)),
            ("2024-01-01", -1),
        ),
        "day_rank date",
        [(rank, date(2024, 1, rank + 1)) for rank in range(1, 6)],
    ),
    "rolling_company_sales": Example(
        paid(
            "paid_at amount",
            ("2024-01-01", 1),
            ("2024-01-30 23:00", 10),
            ("2024-01-31", 100),
        ),
        "total_30d running_total days_since_previous",
        [(1.0, 1.0, None), (11.0, 11.0, 29), (110.0, 111.0, 1)],
    ),
    "company_peak_load": Example(
        paid(
            "paid_at", ("2024-01-02",), ("2024-01-02 23:59:59.999999",), ("2024-01-03",)
        ),
        "*",
        [("a", 3, 2, SECOND)],
    ),
    "peer_benchmark": Example(
        STORE,
        "company_id peer_count peer_average country_rank",
        [("a", 1, None, 1), ("b", 0, None, 1), ("c", 1, 375.005, 2)],
    ),
    "sales_rollup": Example(
        paid("company_id user_id declined", ("a", 1, 0), ("d", 1, 2), ("z", 2, 0)),
        "grain country payment_count declined_count accepted_total user_count",
        [
            ("all", None, 2, 1, 10.0, 1),
            ("country", None, 1, 1, 0.0, 1),
            ("country", "Germany", 1, 0, 10.0, 1),
        ],
        "pay_year IS NULL",
    ),
    "user_cohort_retention": Example(
        paid(
            "user_id paid_at",
            (1, "2024-01-31"),
            (1, "2024-02-01"),
            (1, "2024-02-02"),
            (2, "2024-01-01"),
        ),
        "*",
        [(JANUARY, 0, 2, 2, 1.0, 20.0), (JANUARY, 1, 2, 1, 0.5, 20.0)],
    ),
    "competitor_overlap": Example(
        paid(
            "company_id user_id",
            ("a", 1),
            ("a", 1),
            ("a", 2),
            ("a", 3),
            ("b", 1),
            ("b", 2),
            ("b", 4),
            ("c", 1),
        ),
        "*",
        [("a", "b", 1, 2, 0.5), ("b", "a", 1, 2, 0.5)],
    ),
    "competitor_reach": Example(
        paid(
            "company_id user_id",
            *[("a", 1), ("b", 1), ("b", 2), ("c", 2)] * 2,
            ("d", 2),
        ),
        "*",
        [("a", 0), ("b", 1), ("c", 2), ("d", None)],
    ),
    # With two users, a company's score s is updated to 0.135 + 0.85 ** 2 * s every two iterations.
    "company_influence_rank": Example(
        paid("user_id", (1,), (2,)),
        "*",
        [("a", 18 / 37 + (1 / 3 - 18 / 37) * 0.85**20, 2)],
    ),
    "linked_card_groups": Example(
        paid(
            "credit_card_id user_id", ("C3", 1), ("C2", 1), ("C4", None), ("C2", None)
        ),
        "*",
        [("C1", "C1", 3), ("C2", "C1", 3), ("C3", "C1", 3), ("C4", "C4", 1)],
    ),
    "match_refunds": Example(
        paid(
            "amount paid_at",
            (-5, "2023-12-31"),
            (100,),
            (-60,),
            (-40,),
            (-1,),
            (7, SECOND),
            (-7, FOURTH),
        ),
        "id purchase_id refunded_total status",
        [
            ("p0", None, None, "no_purchase"),
            ("p2", "p1", 60.0, "matched"),
            ("p3", "p1", 100.0, "matched"),
            ("p4", "p1", 101.0, "exceeds_purchase"),
            ("p6", "p5", 7.0, "matched"),
        ],
    ),
    "company_settlements": Example(
        paid("paid_at amount", (JANUARY, 10), (FEBRUARY, -30), (MARCH, 50)),
        "pay_month payout debt_carried",
        [(JANUARY, 10.0, 0.0), (FEBRUARY, 0.0, 30.0), (MARCH, 20.0, 0.0)],
    ),
    "payments_on_expired_cards": Example(
        paid("paid_at", ("2024-01-31 23:59:59",), ("2024-02-01",)),
        "id days_expired",
        [("p1", 1)],
    ),
    "double_charges": Example(
        paid(
            "paid_at",
            *(
                (f"2024-01-01 {time}",)
                for time in ("10:00", "10:00", "10:02", "10:04:00.000001")
            ),
        ),
        "id previous_id gap_seconds",
        [("p1", "p0", 0.0), ("p2", "p1", 120.0)],
    ),
    # One degree of latitude is 111.2 km, which takes 444.8 seconds at 900 km/h.
    "impossible_travel": Example(
        paid(
            "lat paid_at",
            (1,),
            (0,),
            (2, "2024-01-01 00:07:24"),
            (3, "2024-01-01 00:14:49"),
            longitude=0,
        ),
        "id previous_id distance_km gap_seconds",
        [("p2", "p0", math.radians(6371), 444.0)],
    ),
    "amount_outliers": Example(
        paid(
            "company_id amount",
            *(("a", n) for n in (*range(1, 19), 45, "45.01")),
            *[("b", 1)] * 18,
            ("b", 999),
        ),
        "company_id amount q1 q3",
        [("a", 45.01, 5.0, 15.0)],
    ),
}

EXAMPLES = LOOKUP_EXAMPLES | CHECK_EXAMPLES | CHANGE_EXAMPLES | ANALYSIS_EXAMPLES


@pytest.fixture(scope="module")
def results(request, root_session, tmp_path_factory):
    """Run the selected examples concurrently, since jobs on tables this small spend most of their time waiting."""
    jobs = discover_jobs()

    def run_example(job_name, input_dir):
        example = EXAMPLES[job_name]
        result_df = jobs[job_name](
            root_session.newSession(), write_inputs(input_dir, **example.tables)
        )
        return collect_rows(
            result_df.filter(example.condition), *example.columns.split()
        )

    selected_jobs = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        name: pool.submit(run_example, name, tmp_path_factory.mktemp(name))
        for name in selected_jobs
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_returns_expected_rows(results, name):
    expected = [
        row if isinstance(row, tuple) else (row,) for row in EXAMPLES[name].expected
    ]
    assert_same_rows(results[name].result(), expected)
