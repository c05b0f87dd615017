"""Small test tables with many overlapping edge cases: unusual values, ties, boundary values and hot keys.

All names, addresses, card values and malformed lines are synthetic.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from typing import Any

Rows = list[dict[str, Any]]

NAMES = [
    None,
    "",
    "  ",
    "Birch",
    "BIRCH",
    " Birch ",
    "Bírch",
    "Bírch",
    'Say "hi", Ltd',
    "two\nlines",
    "cr\r\nlf",
]
NAMES += [
    "back\\slash",
    "\\N",
    "null",
    "#hash",
    '"',
    "Ёлка",
    "ёлка",
    "𠁗",
    "￭",
    "Alder",
    "non institute",
]
COUNTRIES = (
    ["Germany"] * 4
    + ["France"] * 4
    + ["GERMANY", "Gérmany", "Gérmany", "Germany ", " france", "", " ", None]
)
PHONES = [None, "", "555-1", "555-1", "555-2"]
IBANS = ["XX00", "xx 00", "", "X" * 40, "é" * 40, "X" * 41, "X" * 51]
PINS = ["1234"] * 6 + ["12345", "123456", "", "12 "]
CVVS = ["123"] * 5 + [
    "007",
    "12x",
    "",
    "-12",
    " 12",
    "١٢٣",
    "123\n",
    "999999999",
    "9999999999",
]
EXPIRIES = [
    "12/31/69",
    "1/1/70",
    "02/29/00",
    "3/10/24",
    "03/09/24",
    "7/20/18",
    "1/31/30",
] * 2
EXPIRIES += [
    "02/29/23",
    "13/01/24",
    "0/0/00",
    "",
    "1/1/2024",
    "1/1/24\n",
    " 1/1/24",
    "2024-01-01",
    "x" * 21,
]
ISO_DATES = ["2029-09-29"] * 8 + [
    None,
    "2029-02-29",
    "2029-9-9",
    "2029-09-29 ",
    "0000-01-01",
    "9/9/29",
]
USER_IDS = [
    "007",
    "07",
    "0",
    "00",
    "12b",
    "",
    " 3",
    "-4",
    "5\n",
    "9" * 18,
    "9" * 19,
    "0" * 18 + "2",
    "٣",
    "5000000000",
]
AMOUNTS = [
    None,
    "0",
    "-5.00",
    "0.01",
    "9.99",
    "9.99",
    "9.99",
    "10.01",
    "349.99",
    "350",
    "400",
    "400.01",
]
PLACES = [(48.1, 11.5), (48.2, 11.6), (-48.1, -168.5), (40.7, -74.0), (90.0, 180.0)]
PLACES += [(0.0, 0.0), (-0.0, 5.0), (0.0, 5.0)]
PLACES += [(None, None), (1.0, None), (829.999, -117.999), (float("nan"), 1.0)]
# The last two timestamps exercise New York's daylight saving time gap and overlap.
MOMENTS = [
    "2015-04-29",
    "2018-07-20 23:58",
    "2019-12-31",
    "2024-03-13",
    "1969-12-31 23:50",
]
MOMENTS += ["2024-03-10 01:59", "2023-11-05 01:30"]
TIME_DELTAS = [
    timedelta(seconds=seconds)
    for seconds in (0, 0, 0, 1e-6, 120, 120.000001, 300, 1800, 3600.000001, 86400)
]


def make_edge_case_tables(seed: int) -> dict[str, Rows]:
    return _EdgeCaseTableBuilder(seed).tables()


class _EdgeCaseTableBuilder:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def tables(self) -> dict[str, Rows]:
        boundary_payments = [
            {
                **self.payment(f"P-{seq_no}"),
                "seq_no": seq_no,
                "paid_at": ts,
                "received_at": ts,
                "declined": 0,
            }
            for seq_no, ts in enumerate([datetime.min, datetime.max], 2000)
        ]
        competitor = {
            "id": "co-1",
            "company_name": "Non Institute",
            "country": "France",
        }
        card_ids = [f"cc-{n}" for n in range(60)] + ["c" * 21, ""]
        payment_ids = [f"P-{n}" for n in range(900)] + ["", "𠁗", "￭"]
        user_ids = [str(n) for n in range(1, 40) if n % 7] + USER_IDS
        return {
            "companies": [competitor]
            + [self.company(f"co-{n}") for n in range(40) if n != 1]
            + [self.company("")],
            "credit_cards": [self.card(card_id, EXPIRIES) for card_id in card_ids],
            "cardholders": [self.cardholder(user_id) for user_id in user_ids],
            "payments": [self.payment(payment_id) for payment_id in payment_ids]
            + boundary_payments,
            "payment_feed": self.feed(
                500, lambda: self.received(self.payment(self.payment_id()))
            )
            + boundary_payments,
            "card_feed": self.feed(
                80, lambda: self.with_gaps(self.card(self.key("cc", 80), ISO_DATES))
            ),
            "company_feed": self.feed(50, lambda: self.company(self.key("co", 50))),
            "card_corrections": self.feed(400, self.correction),
            "removal_requests": self.feed(120, self.removal),
            "company_lines": self.lines(120, self.company_line),
            "payment_lines": self.lines(300, self.payment_line),
        }

    def key(self, prefix: str, count: int) -> str | None:
        """Return a skewed foreign key: the hot key a third of the time, otherwise an odd-numbered or invalid key."""
        if self.random.random() < 1 / 3:
            return f"{prefix}-0"
        return self.pick(
            [f"{prefix}-{n}" for n in range(1, count, 2)]
            + [None, "", f"{prefix.upper()}-1", "c" * 21]
        )

    def payment_id(self) -> str | None:
        return self.pick(
            [None, "P-1000", "P-1000", "p-1"]
            + [f"P-{self.random.randrange(850, 1000)}"] * 8
        )

    def moment(self) -> datetime:
        return (
            datetime.fromisoformat(self.pick(MOMENTS))
            + self.pick(TIME_DELTAS)
            + self.pick(TIME_DELTAS)
        )

    def iban(self) -> str:
        return (
            self.pick(IBANS)
            if self.random.random() < 0.3
            else f"XX{self.random.randrange(200)}"
        )

    def company(self, company_id: str | None) -> dict[str, Any]:
        choices = {
            "company_name": NAMES,
            "phone": PHONES,
            "country": COUNTRIES,
            "website": [None, "https://a.example"],
        }
        return {
            "id": company_id,
            **{column: self.pick(values) for column, values in choices.items()},
        }

    def card(
        self, card_id: str | None, expiry_dates: list[str | None]
    ) -> dict[str, Any]:
        choices = {
            "pan": ["0000"] * 9 + ["0" * 21],
            "pin": PINS,
            "cvv": CVVS,
            "expiring_date": expiry_dates,
        }
        return {
            "id": card_id,
            "iban": self.iban(),
            **{column: self.pick(values) for column, values in choices.items()},
        }

    def cardholder(self, user_id: str) -> dict[str, Any]:
        email = self.pick(
            [None, "", "@", "a@b.example", "A+x at b.example", f"u{user_id}@b.example"]
        )
        return {
            "id": user_id,
            "first_name": self.pick(NAMES),
            "surname": self.pick(NAMES),
            "email": email,
        }

    def payment(self, payment_id: str | None) -> dict[str, Any]:
        lat, longitude = self.pick(PLACES)
        return {
            "id": payment_id,
            "credit_card_id": self.key("cc", 80),
            "company_id": self.key("co", 50),
            "user_id": self.pick(
                [1] * 20
                + list(range(45))
                + [None, None, -4, 5_000_000_000, 10**18 - 1, 2**63 - 1]
            ),
            "lat": lat,
            "longitude": longitude,
            "paid_at": self.moment() if self.random.random() < 0.95 else None,
            "amount": (
                self.pick(AMOUNTS) if self.random.random() < 0.99 else "99999999.99"
            ),
            "declined": self.pick([0] * 7 + [1, 1, 2, -1, None]),
        }

    def received(self, payment: dict[str, Any]) -> dict[str, Any]:
        delay = self.pick(
            [timedelta(0)] * 4
            + [timedelta(1), timedelta(1, 0, 1), timedelta(-7), timedelta(hours=-1)]
        )
        return {**payment, "received_at": (payment["paid_at"] or self.moment()) + delay}

    def correction(self) -> dict[str, Any]:
        row = self.with_gaps(
            {"credit_card_id": self.key("cc", 80), "iban": self.iban()}
        )
        return {**row, "received_at": self.moment()}

    def removal(self) -> dict[str, Any]:
        target_table, row_id = self.pick(
            [("payments", self.payment_id())] * 4
            + [
                ("credit_cards", f"cc-{self.random.randrange(70)}"),
                ("companies", f"co-{self.random.randrange(45)}"),
            ]
            + [(self.pick([None, "Payments"]), self.payment_id())]
        )
        return {
            "target_table": target_table,
            "row_id": row_id,
            "received_at": self.moment(),
        }

    def company_line(self) -> str | None:
        fields = [
            "",
            '""',
            "plain",
            " padded ",
            '"a, b"',
            '"say ""hi"""',
            '""""',
            '"two\nlines"',
            "ünï",
        ] * 3
        fields += ['"open', 'mid"quote', '"a"b', "x,y"]
        line = ",".join(
            [self.pick(["", "co-1", '"co-1"', "co-2", "CO-2"])]
            + [self.pick(fields) for _ in range(4)]
        )
        header = "id,company_name,phone,country,website"
        long_line = 'co-9,"' + 'a""' * 20_000 + '",,,'
        return self.pick(
            [line] * 12
            + [
                None,
                "",
                "co-3,cut",
                header,
                header + "\n",
                '"id"' + header[2:],
                long_line,
            ]
        )

    def payment_line(self) -> str | None:
        def sample_field(valid_values: list[str], invalid_values: list[str]) -> str:
            return self.pick(
                invalid_values if self.random.random() < 0.08 else [*valid_values, ""]
            )

        fields = [
            self.pick(["", "P-0"] + [f"P-{self.random.randrange(60)}"] * 4),
            self.key("cc", 80) or "",
            self.key("co", 60) or "",
            sample_field(
                ["7", "-007", "9223372036854775807"],
                ["9223372036854775808", "+7", "7.0", " 7", "٣"],
            ),
            sample_field(
                ["829.999", "-0.0", "12"], ["1e3", "NaN", ".5", "5.", "1d", "9" * 400]
            ),
            sample_field(["-117.999"], ["Infinity"]),
            sample_field(
                ["2024-03-10 02:30:00", "2020-02-29 23:59:59"],
                ["2023-02-29 00:00:00", "2024-03-10 24:00:00"],
            ),
            sample_field(
                ["99999999.99", "-0.5", "000000000012"], ["100000000", "1.234", "1,5"]
            ),
            sample_field(["0", "1", "-128"], ["128", "0\n", "no"]),
        ]
        return self.pick(
            [",".join(fields)] * 15
            + [None, "", ",".join(fields[:8]), ",,,,,,,,", ",,,,,,,,,"]
        )

    def with_gaps(self, row: dict[str, Any]) -> dict[str, Any]:
        return {
            column: value if self.random.random() < 0.96 else None
            for column, value in row.items()
        }

    def feed(self, count: int, make_row: Any) -> Rows:
        """Generate shuffled feed rows, duplicating 10% of them to simulate redelivery."""
        rows = [{"seq_no": 5_000_000_000 + 3 * i, **make_row()} for i in range(count)]
        rows += self.random.sample(rows, count // 10)
        self.random.shuffle(rows)
        return rows

    def lines(self, count: int, make_line: Any) -> Rows:
        line_numbers = self.random.sample(range(2 * count), count)
        return [
            {"line_no": line_no, "raw_line": make_line()} for line_no in line_numbers
        ]
