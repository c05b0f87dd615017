"""A restartable job that builds all standard reports from a single snapshot of the tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwright.functions.text import collated
from cardwright.operators.grouping import union_all
from cardwright.operators.integrity import validate_tables
from cardwright.operators.profiles import describe
from cardwright.plans.reports import defaults, sales
from cardwright.sources.catalog import COMPANIES, PAYMENTS
from cardwright.sources.inputs import Folders, read_tables
from cardwright.sources.workspace import Workspace, compute_run_fingerprint

# A report has at most one of these columns; its sum is the report's control total.
MEASURE_COLUMNS = (
    "country_num",
    "average_sale",
    "total_sales",
    "average",
    "transactions_num",
    "amount",
)


def sales_analysis_run(
    spark: SparkSession,
    input_dir: Folders,
    output_dir: str | None = None,
    *,
    country: str = defaults.COUNTRY,
    rival: str = defaults.COMPETITOR_NAME,
    days: Sequence[date] = defaults.REPORT_DATES,
    lowest: Decimal = defaults.MIN_AMOUNT,
    highest: Decimal = defaults.MAX_AMOUNT,
    threshold: int = defaults.VOLUME_THRESHOLD,
    top_days: int = defaults.TOP_DAYS,
    top_companies: int = defaults.TOP_COMPANIES,
    ignore_case_and_accents: bool = False,
) -> DataFrame:
    """Validate and describe payments and companies, then publish all thirteen sales reports.

    Each report is written to its own directory, preserving its sort order. A restart with the same input files
    and parameters skips completed reports; if either has changed, all reports are rewritten, so the output never
    mixes two snapshots. Returns each written report's row count and control total.

    With ``ignore_case_and_accents``, company names and countries are matched and grouped using a case- and
    accent-insensitive collation, and any one of a group's spellings may appear in the output.
    """
    tables = read_tables(spark, input_dir, PAYMENTS, COMPANIES)
    parameters = (
        country,
        rival,
        *days,
        lowest,
        highest,
        threshold,
        top_days,
        top_companies,
        ignore_case_and_accents,
    )
    workspace = Workspace(
        spark,
        input_dir,
        output_dir,
        compute_run_fingerprint(input_dir, tables, parameters),
    )
    if not workspace.is_finished("table_description"):
        validate_tables(*tables.values())
        workspace.write("table_description", union_all(map(describe, tables.values())))

    payments = tables["payments"].rows
    companies = tables["companies"].rows
    if ignore_case_and_accents:
        companies = companies.withColumns(
            {name: collated(name) for name in ("company_name", "country")}
        )
    if not workspace.is_finished("company_totals"):
        workspace.write("company_totals", sales.company_totals(payments))
    totals = workspace.table("company_totals").read()

    reports = {
        "report_selling_countries": sales.selling_countries(totals, companies),
        "report_selling_country_count": sales.selling_country_count(totals, companies),
        "report_top_avg_company": sales.top_avg_company(
            totals, companies, top_companies
        ),
        "report_country_transactions": sales.country_transactions(
            payments, companies, country
        ),
        "report_above_avg_companies": sales.above_avg_companies(totals, companies),
        "report_inactive_companies": sales.inactive_companies(totals, companies),
        "report_top_days": sales.top_days(payments, top_days),
        "report_top_company_days": sales.top_company_days(
            payments, companies, top_days
        ),
        "report_avg_by_country": sales.avg_by_country(totals, companies),
        "report_peers_join": sales.peers_by_name(payments, companies, rival),
        "report_peers_subquery": sales.peers_by_id(payments, companies, rival),
        "report_amount_on_dates": sales.amount_on_dates(
            payments, companies, days, lowest, highest
        ),
        "report_volume_category": sales.volume_category(totals, companies, threshold),
    }
    workspace.write_all(
        {
            name: report
            for name, report in reports.items()
            if not workspace.is_finished(name)
        }
    )
    return union_all(
        _compute_control_totals(name, workspace.table(name).read()) for name in reports
    )


def _compute_control_totals(name: str, report: DataFrame) -> DataFrame:
    total = next(
        (F.sum(column) for column in report.columns if column in MEASURE_COLUMNS),
        F.lit(None),
    )
    return report.agg(
        F.lit(name).alias("report"),
        F.count("*").alias("row_count"),
        total.cast("double").alias("total"),
    )
