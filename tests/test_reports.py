"""Tests for reports and views, using tables small enough to verify by hand."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cardwright.errors import ConstraintViolation
from cardwright.plans.lookups import selections
from cardwright.plans.reports import standing, views
from cardwright.plans.reports.analysis_run import sales_analysis_run
from cardwright.sources.catalog import PAYMENTS
from cardwright.sources.inputs import read_table
from cardwright.sources.workspace import read_output
from tests.support import (
    assert_matches_sql,
    executed_plan,
    get_file_mtimes,
    collect_rows,
    collect_sorted_values,
    write_inputs,
)

COMPANIES = [
    dict(zip(("id", "company_name", "country"), row))
    for row in [
        ("b-1", "Non Institute", "France"),
        ("b-2", "Alder", "France"),
        ("b-3", None, "France"),
        ("b-4", "Birch", "Germany"),
        ("b-5", "Birch", "Germany"),
        ("b-6", "Cedar", "Spain"),
        ("b-7", None, None),
    ]
]
SALES = [
    dict(
        zip(
            (
                "id",
                "credit_card_id",
                "company_id",
                "user_id",
                "paid_at",
                "amount",
                "declined",
            ),
            row,
        )
    )
    for row in [
        ("x1", "C1", "b-1", 1, "2015-04-29 00:00:00", "350.00", 0),
        ("x2", "C1", "b-2", 1, "2015-04-29 23:59:59", "400.00", 0),
        ("x3", "C2", "b-3", 2, "2018-07-20 12:00:00", "400.01", 0),
        ("x4", "C2", "b-4", 2, "2024-03-13 08:00:00", "375.00", 1),
        ("x5", "C2", "b-5", 2, "2024-03-13 09:00:00", "349.99", 0),
        ("x6", "C1", "b-7", 9, None, "100.00", 0),
        ("x7", "C1", "b-2", None, "2020-01-01 00:00:00", None, 0),
        ("x8", None, None, 1, "2020-01-02 00:00:00", "25.00", 0),
    ]
]


@pytest.fixture(scope="module")
def tables(tmp_path_factory) -> str:
    return write_inputs(
        tmp_path_factory.mktemp("reports"),
        companies=COMPANIES,
        payments=SALES,
        credit_cards=[{"id": "C1"}, {"id": "C2"}],
        cardholders=[
            {"id": "1", "surname": "One"},
            {"id": "001", "surname": "Other"},
            {"id": "02", "surname": "Two"},
        ],
    )


@pytest.mark.parametrize(
    ("job", "parameters", "column", "expected"),
    [
        (standing.report_selling_countries, {}, "country", [None, "France", "Germany"]),
        (standing.report_selling_country_count, {}, "country_num", [2]),
        (standing.report_country_transactions, {}, "id", ["x4", "x5"]),
        (standing.report_country_transactions, {"country": "gérmany"}, "id", []),
        (
            standing.country_payments_collated,
            {"country": "gérmany"},
            "id",
            ["x4", "x5"],
        ),
        (
            selections.rows_with_value,
            {"table": "credit_cards", "column": "id", "value": "C2"},
            "id",
            ["C2"],
        ),
        (
            selections.rows_with_value,
            {"table": "payments", "column": "amount", "value": "400"},
            "id",
            ["x2"],
        ),
        (
            standing.report_above_avg_companies,
            {},
            "id",
            ["b-1", "b-2", "b-3", "b-4", "b-5"],
        ),
        (standing.report_inactive_companies, {}, "id", ["b-6"]),
        (standing.report_peers_join, {}, "id", ["x2", "x7"]),
        (standing.report_peers_subquery, {}, "id", ["x2", "x3", "x7"]),
        (standing.report_peers_subquery, {"rival": "Nobody"}, "id", []),
    ],
)
def test_report_returns_expected_rows(spark, tables, job, parameters, column, expected):
    assert collect_sorted_values(job(spark, tables, **parameters), column) == expected


@pytest.mark.parametrize(
    ("job", "column", "expected"),
    [
        (standing.report_top_avg_company, "company_id", ["b-3"]),
        (standing.report_top_days, "total_sales", [750.0, 724.99, 400.01, 100.0, 25.0]),
        (
            standing.report_top_company_days,
            "company_name",
            [None, "Alder", "Non Institute", "Birch"],
        ),
        (standing.report_avg_by_country, "average", [383.337, 362.495, 100.0]),
        (standing.report_amount_on_dates, "amount", [400.0, 375.0, 350.0]),
        (standing.report_volume_category, "transactions_num", [2, 2, 2, 1]),
        (views.view_marketing, "average", [400.01, 400.0, 350.0, 349.99, 100.0]),
        (views.view_technical, "transaction_id", ["x6", "x5", "x4", "x3", "x2", "x1"]),
        (views.view_technical, "given_name", [None, "Two", "Two", "Two", "One", "One"]),
        (
            selections.payments_by_amount,
            "id",
            ["x3", "x2", "x4", "x1", "x5", "x6", "x8", "x7"],
        ),
        (
            selections.company_directory,
            "country",
            [None, "France", "France", "France", "Germany", "Germany", "Spain"],
        ),
    ],
)
def test_report_returns_rows_in_expected_order(spark, tables, job, column, expected):
    assert [row[column] for row in job(spark, tables).collect()] == expected


@pytest.mark.parametrize(
    "job", [standing.report_peers_join, standing.report_peers_subquery]
)
def test_ambiguous_rival_name_raises(spark, tables, job):
    with pytest.raises(Exception, match="several companies are called Birch"):
        job(spark, tables, rival="Birch").collect()


def test_volume_category_threshold_is_exclusive(spark, tables):
    categories_df = standing.report_volume_category(spark, tables, threshold=1)
    assert dict(
        collect_rows(categories_df, "transactions_num", "transaction_category")
    ) == {2: "More than 1", 1: "Less than 1"}


def test_filtered_view_preserves_sort_order(spark, tables):
    france_df = views.view_marketing_by_country(spark, tables, country="France")
    assert [row.average for row in france_df.collect()] == [400.01, 400.0, 350.0]


def test_sql_view_reflects_base_table_changes(spark, tables):
    views.view_marketing(spark, tables)
    payments = read_table(spark, tables, PAYMENTS)
    views.register_tables(payments.with_rows(payments.rows.filter("id != 'x5'")))
    assert spark.sql(
        f"SELECT * FROM {views.MARKETING_VIEW} WHERE country = 'Germany'"
    ).isEmpty()


@pytest.mark.parametrize(
    ("job", "fragment"),
    [
        (standing.report_amount_on_dates, "GreaterThanOrEqual(paid_at"),
        (standing.report_amount_on_dates, "GreaterThanOrEqual(amount"),
        (views.view_marketing_by_country, "EqualTo(country,Germany)"),
        (
            standing.report_avg_by_country,
            "ReadSchema: struct<company_id:string,amount:decimal(10,2)>",
        ),
        (standing.report_volume_category, "ReadSchema: struct<company_id:string>"),
        (standing.report_top_company_days, "TakeOrderedAndProject"),
        (selections.largest_payments, "TakeOrderedAndProject"),
    ],
)
def test_filters_projections_and_limits_are_pushed_down(spark, tables, job, fragment):
    spark.conf.set("spark.sql.maxMetadataStringLength", "5000")
    assert fragment in executed_plan(job(spark, tables))


def test_analysis_rerun_reuses_completed_reports_unless_parameters_change(
    spark, tables, output, stopped_at
):
    with stopped_at("report_avg_by_country"):
        sales_analysis_run(spark, tables, output)
    mtimes_before = get_file_mtimes(f"{output}/report_top_days")
    assert mtimes_before
    assert_matches_sql(
        sales_analysis_run(spark, tables, output), sales_analysis_run, tables
    )
    assert get_file_mtimes(f"{output}/report_top_days") == mtimes_before

    part_files = sorted(Path(output).glob("report_amount_on_dates/*/*.parquet"))
    assert [
        amount
        for path in part_files
        for amount in pq.read_table(path)["amount"].to_pylist()
    ] == [400, 375, 350]
    primary_keys_df = read_output(spark, output, "table_description").filter(
        "column_key = 'PRI'"
    )
    assert dict(collect_rows(primary_keys_df, "table_name", "row_count")) == {
        "payments": 8,
        "companies": 7,
    }

    rerun_df = sales_analysis_run(spark, tables, output, days=[date(2024, 3, 13)])
    assert ("report_amount_on_dates", 1, 375.0) in collect_rows(rerun_df)


def test_analysis_can_ignore_case_and_accents(spark, tmp_path, output):
    variant_companies = [
        *COMPANIES[:4],
        {"id": "b-5", "company_name": "BÍRCH", "country": "gérmany"},
        *COMPANIES[5:],
    ]
    variant_dir = write_inputs(
        tmp_path / "input", companies=variant_companies, payments=SALES
    )
    summary_df = sales_analysis_run(
        spark, variant_dir, output, rival="NON INSTITUTE", ignore_case_and_accents=True
    )
    baseline_dir = write_inputs(tmp_path / "plain", companies=COMPANIES, payments=SALES)
    assert_matches_sql(summary_df, sales_analysis_run, baseline_dir)


def test_analysis_rejects_duplicate_primary_key(spark, tmp_path, output):
    invalid_dir = write_inputs(
        tmp_path / "input", companies=COMPANIES + COMPANIES[:1], payments=SALES
    )
    with pytest.raises(ConstraintViolation, match="companies: repeated_id"):
        sales_analysis_run(spark, invalid_dir, output)
    assert not get_file_mtimes(output)
