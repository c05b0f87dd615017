from __future__ import annotations

import random
import string

from cardwright.plans.quality.duplicates import match_duplicate_cardholders
from tests.support import (
    assert_same_rows,
    collect_rows,
    collect_sorted_values,
    write_inputs,
)

# Synthetic cardholders: ID, first name, surname and email, then the expected group ID, core ID and match evidence.
PEOPLE = [
    (
        "10",
        "Ana",
        "Belhúkal",
        "ana.belhukal18+shop@a.example",
        "10",
        "10",
        "same_mailbox,similar_name",
    ),
    (
        "11",
        "ANA",
        "Belhukal",
        "ANA_BELHUKAL18 at A.EXAMPLE",
        "10",
        "10",
        "same_mailbox,similar_name",
    ),
    ("12", None, "Married-Name", "anabelhukal18@a.example", "10", "10", "same_mailbox"),
    ("20", "Yorsab", "Gorjornev", "yorsab30@b.example", "20", None, "name_only"),
    ("21", "Yorsab", "Gorjornve", None, "20", None, "name_only"),
    (
        "30",
        "Badu",
        "Triomvel",
        "badu.triomvel97@c.example",
        "30",
        "30",
        "similar_mailbox",
    ),
    (
        "31",
        "Badu",
        "Triomvel",
        "badu.tromvel97@c.example",
        "30",
        "30",
        "similar_mailbox",
    ),
    ("40", "Kim", "Common", "kim.common1@d.example", None, None, None),
    ("41", "Kim", "Common", "kim.common2@d.example", None, None, None),
    ("50", None, "", "", None, None, None),
    ("51", None, "", "", None, None, None),
    ("70", "William", "Jones", "wj@e.example", "70", None, "shared_mailbox"),
    ("71", "Bill", "Jones", "wj@e.example", "70", None, "shared_mailbox"),
    ("72", "W.", "Jones", "wj@e.example", "70", None, "shared_mailbox"),
    ("73", "Willy", "Jones", "wj@e.example", "70", None, "shared_mailbox"),
]


def as_cardholders(people):
    return [
        dict(zip(("id", "first_name", "surname", "email"), person)) for person in people
    ]


def test_groups_duplicates_with_evidence_and_excludes_distinct_people_with_same_name(
    spark, tmp_path
):
    group_ids = [person[4] for person in PEOPLE]
    expected = [
        (
            cardholder_id,
            group_id,
            group_ids.count(group_id),
            core_id,
            evidence,
            *attributes,
        )
        for cardholder_id, *attributes, group_id, core_id, evidence in PEOPLE
        if group_id
    ]
    matched_df = match_duplicate_cardholders(
        spark, write_inputs(tmp_path, cardholders=as_cardholders(PEOPLE))
    )
    assert_same_rows(collect_rows(matched_df), expected)


def test_adding_unrelated_people_with_same_name_preserves_matches(spark, tmp_path):
    people = [
        *PEOPLE,
        ("60", "Pia", "Novak", "pn@home.example", "60"),
        ("61", "Pia", "Novak", "pn@work.example", "60"),
    ]
    same_name_people = [
        (f"x{n}", first, last, f"other{n}@f.example")
        for n, (_, first, last, *_) in enumerate(people)
    ]
    matched_df = match_duplicate_cardholders(
        spark,
        write_inputs(tmp_path, cardholders=as_cardholders(people + same_name_people)),
    )
    assert {(person[0], person[4]) for person in people if person[4]} <= set(
        collect_rows(matched_df, "id", "group_id")
    )
    assert collect_sorted_values(matched_df.filter("core_id IS NOT NULL"), "id") == [
        "10",
        "11",
        "12",
        "30",
        "31",
        "60",
        "61",
    ]


def test_finds_all_injected_duplicates_without_false_positives(spark, tmp_path):
    rng = random.Random(5)

    def generate_word(length):
        return "".join(rng.choices(string.ascii_lowercase, k=length))

    def add_typo(text):
        pos = rng.randrange(len(text) - 1)
        typo = rng.choice(
            [
                text[pos + 1],
                text[pos + 1] + text[pos],
                "é" + text[pos + 1],
                "x" + text[pos : pos + 2],
            ]
        )
        return (text[:pos] + typo + text[pos + 2 :]).upper()

    # Every fifth synthetic cardholder gets a duplicate with a surname typo and an altered or missing email address.
    cardholders, expected_matches = [], []
    for index in range(500):
        first, last = generate_word(5), generate_word(9)
        person = {
            "id": f"{index}a",
            "first_name": first,
            "surname": last,
            "email": f"{first}.{last}@a.example",
        }
        cardholders.append(person)
        if index % 5 == 0:
            email = rng.choice(
                [
                    None,
                    "",
                    "broken",
                    f"{first}_{last}+x@A.example",
                    f"{first}{last}@b.example",
                ]
            )
            cardholders.append(
                {**person, "id": f"{index}b", "surname": add_typo(last), "email": email}
            )
            expected_matches += [(f"{index}a", f"{index}a"), (f"{index}b", f"{index}a")]
    matched_df = match_duplicate_cardholders(
        spark, write_inputs(tmp_path, cardholders=cardholders)
    )
    assert_same_rows(collect_rows(matched_df, "id", "group_id"), expected_matches)


def test_thousands_of_exact_duplicates_form_one_group_without_pairwise_comparison(
    spark, tmp_path
):
    duplicates = [
        {"id": f"{n:04}", "first_name": "Test", "surname": "User"} for n in range(5000)
    ]
    matched_df = match_duplicate_cardholders(
        spark, write_inputs(tmp_path, cardholders=duplicates)
    )
    assert collect_rows(matched_df.groupBy("group_id", "group_size").count()) == [
        ("0000", 5000, 5000)
    ]


def test_empty_input_returns_no_groups(spark, empty):
    assert match_duplicate_cardholders(spark, empty).isEmpty()
