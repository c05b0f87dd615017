"""Compare sketch-based estimates and samples with exact results."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right

import pytest

from cardwright.plans.analytics.estimates import (
    QUANTILES,
    TRACKED_KEYS,
    approx_active_users,
    approx_amount_quantiles,
    approx_heavy_keys,
)
from cardwright.plans.quality.profiles import approx_column_cardinality
from cardwright.plans.risk.signals import audit_sample
from cardwright.sources.workspace import read_output
from tests.support import (
    collect_rows,
    run_sql,
    sample_dir,
    collect_sorted_values,
    write_inputs,
)

PAYMENTS_JOIN_COMPANIES = "payments p JOIN companies c ON c.id = p.company_id"


@pytest.fixture(params=["large", "awkward", "empty"])
def tables(request) -> str:
    return (
        sample_dir("sf0.1")
        if request.param == "large"
        else request.getfixturevalue(request.param)
    )


def query_exact_rows(input_dir, statement):
    return run_sql(input_dir, statement)[1]


def test_distinct_counts_are_within_five_percent(spark, tables):
    estimates = collect_rows(approx_column_cardinality(spark, tables))
    assert len(estimates) == 24
    for table, column, non_null_count, estimate in estimates:
        [(exact_non_null_count, distinct_count)] = query_exact_rows(
            tables, f"SELECT count({column}), count(DISTINCT {column}) FROM {table}"
        )
        assert (
            min(1, non_null_count) <= estimate <= non_null_count == exact_non_null_count
        )
        assert estimate == pytest.approx(distinct_count, rel=0.05, abs=2)


def test_quantiles_are_observed_amounts_within_rank_tolerance(spark, tables):
    accepted_sql = (
        f"FROM {PAYMENTS_JOIN_COMPANIES} WHERE declined = 0 AND amount IS NOT NULL"
    )
    by_country = dict(
        query_exact_rows(
            tables,
            f"SELECT country, list(amount::DOUBLE ORDER BY amount) {accepted_sql} GROUP BY 1",
        )
    )
    estimates = approx_amount_quantiles(spark, tables).collect()
    assert {row.country: row.payment_count for row in estimates} == {
        key: len(by_country[key]) for key in by_country
    }
    for row in estimates:
        amounts = by_country[row.country]
        for name, probability in QUANTILES.items():
            assert row[name] in amounts
            assert (
                bisect_left(amounts, row[name])
                <= (probability + 0.001) * len(amounts) + 1
            )
            assert (
                bisect_right(amounts, row[name])
                >= (probability - 0.001) * len(amounts) - 1
            )


def test_active_user_estimates_use_small_sketches_and_are_within_five_percent(
    spark, tables, output
):
    expected = query_exact_rows(
        tables,
        f"""SELECT country, period, count(*), count(DISTINCT user_id)
            FROM (SELECT *, unnest([strftime(paid_at, '%Y-%m'), strftime(paid_at, '%Y'), 'all']) AS period
                  FROM {PAYMENTS_JOIN_COMPANIES})
            WHERE declined = 0 AND user_id IS NOT NULL AND paid_at IS NOT NULL AND country IS NOT NULL
            GROUP BY ALL""",
    )
    estimates = collect_rows(approx_active_users(spark, tables, output))
    assert sorted(estimates) == [
        (*row[:3], pytest.approx(row[3], rel=0.05, abs=2)) for row in sorted(expected)
    ]
    sketches = collect_sorted_values(
        read_output(spark, output, "monthly_user_sketches"), "users"
    )
    assert all(len(sketch) < 17_000 for sketch in sketches)


def assert_heavy_key_estimates(spark, input_dir):
    [(total,)] = query_exact_rows(input_dir, "SELECT count(*) FROM payments")
    keys_sql = "UNPIVOT (SELECT company_id, credit_card_id, user_id::VARCHAR AS user_id FROM payments) ON COLUMNS(*)"
    exact_counts = {
        row[:2]: row[2]
        for row in query_exact_rows(
            input_dir, f"SELECT *, count(*) FROM ({keys_sql}) GROUP BY ALL"
        )
    }
    estimates = {
        (column, key): metrics
        for column, key, *metrics in collect_rows(approx_heavy_keys(spark, input_dir))
    }
    assert {
        key for key, count in exact_counts.items() if count >= 0.005 * total
    } <= estimates.keys()
    for key, metrics in estimates.items():
        assert exact_counts[key] >= 0.004 * total
        assert metrics == [pytest.approx(exact_counts[key], abs=0.001 * total), total]


def test_finds_all_heavy_hitters_and_excludes_infrequent_keys(spark, tables):
    assert_heavy_key_estimates(spark, tables)


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    def get_user_id(index):
        return -1 if index % 200 == 0 else -2 if index % 251 == 0 else index

    payments = [
        {"id": str(index), "user_id": get_user_id(index)}
        for index in range(10 * TRACKED_KEYS)
    ]
    assert_heavy_key_estimates(spark, write_inputs(tmp_path, payments=payments))


def test_audit_sample_is_representative_of_every_stratum(spark, tables):
    join_sql = PAYMENTS_JOIN_COMPANIES.replace("JOIN", "LEFT JOIN")
    amounts_sql = "list(coalesce(amount::DOUBLE, 'inf'))"
    strata = query_exact_rows(
        tables, f"SELECT country, declined, {amounts_sql} FROM {join_sql} GROUP BY ALL"
    )
    sample = audit_sample(spark, tables).collect()
    assert len({row.id for row in sample}) == len(sample)
    for country, declined, amounts in strata:
        rows = [
            row for row in sample if (row.country, row.declined) == (country, declined)
        ]
        sampled_amounts, amounts = sorted(
            math.inf if row.amount is None else row.amount for row in rows
        ), sorted(amounts)
        assert len(sampled_amounts) == math.ceil(len(amounts) / 50)
        cdf_diffs = (
            bisect_right(sampled_amounts, x) / len(sampled_amounts)
            - bisect_right(amounts, x) / len(amounts)
            for x in amounts
        )
        assert max(map(abs, cdf_diffs)) <= 2.5 / math.sqrt(len(sampled_amounts))
