"""Named views that can be queried with SQL in the current session.

Views are defined in SQL over the registered tables. Spark resolves the SQL again on every read, so a view
picks up re-registered tables, whereas a view created from a DataFrame would keep its original inputs.
Definitions can also be saved with a store and loaded into a later session with :func:`open_store`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwright.operators.changes import delete_keys
from cardwright.operators.evolution import DropColumn, alter_table
from cardwright.plans.entities import as_migrated_users, get_removal_request_ids
from cardwright.plans.reports import defaults
from cardwright.sources.catalog import COMPANIES, PAYMENTS, REMOVAL_REQUESTS
from cardwright.sources.files import Location
from cardwright.sources.inputs import Folders, read_store, read_table, read_tables
from cardwright.sources.outputs import VersionedTable
from cardwright.sources.specs import Table
from cardwright.sources.workspace import Workspace

MARKETING_VIEW = "marketing_summary"
TECHNICAL_VIEW = "technical_report"
DAILY_SALES_VIEW = "daily_sales"
SAVED_VIEWS = "views"

VIEW_DEFINITIONS = {
    MARKETING_VIEW: """
        WITH accepted AS (
            SELECT company_id, round(try_divide(sum(amount), count(amount)), 6) AS mean
            FROM payments
            WHERE declined = 0
            GROUP BY company_id
        )
        SELECT company_name, phone AS phone_number, country, CAST(round(mean, 3) AS DOUBLE) AS average
        FROM accepted JOIN companies ON companies.id = accepted.company_id
        ORDER BY average DESC, company_id
    """,
    # The left join returns null names for missing users, matching the migration's placeholder rows.
    # Card and user are looked up per distinct pair, so payments are shuffled only once for both.
    # least() lets Spark split a skewed join key, as in joins.splittable.
    TECHNICAL_VIEW: """
        WITH payers AS (
            SELECT credit_card_id, least(user_id, user_id) AS user_id, first_name, surname, iban
            FROM (SELECT DISTINCT credit_card_id, user_id FROM payments) AS pairs
            JOIN credit_cards ON credit_cards.id = pairs.credit_card_id
            LEFT JOIN data_user ON data_user.id = pairs.user_id
        )
        SELECT payments.id AS transaction_id, first_name, surname AS given_name, iban, company_name
        FROM payments
        JOIN companies ON companies.id = payments.company_id
        JOIN payers ON payers.credit_card_id = payments.credit_card_id AND payers.user_id = payments.user_id
        ORDER BY transaction_id DESC
    """,
    DAILY_SALES_VIEW: """
        SELECT to_date(paid_at) AS date, count(*) AS payment_count, CAST(sum(amount) AS DOUBLE) AS total_sales
        FROM payments
        WHERE declined = 0
        GROUP BY to_date(paid_at)
    """,
}


def register_tables(*tables: Table) -> None:
    """Register the tables as temporary views, replacing any previously registered versions."""
    for table in tables:
        table.rows.createOrReplaceTempView(table.name)


def define_view(spark: SparkSession, name: str, query: str | None = None) -> DataFrame:
    """Create a temporary view, by default from :data:`VIEW_DEFINITIONS`, and return it as a DataFrame."""
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY VIEW `{name}` AS {query or VIEW_DEFINITIONS[name]}"
    )
    return spark.table(name)


def save_view(store: Workspace, name: str, query: str | None = None) -> DataFrame:
    """Create a view over a store's registered tables, save its SQL with the store and return it as a DataFrame."""
    view = define_view(store.spark, name, query)
    store.table(f"{SAVED_VIEWS}/{name}").write_notes(
        {"query": query or VIEW_DEFINITIONS[name]}
    )
    return view


def open_store(spark: SparkSession, store_dir: str) -> list[str]:
    """Register a store's current tables and saved views in the session, and return the view names."""
    *other_tables, users = read_store(spark, store_dir).values()
    register_tables(*other_tables, as_migrated_users(users))
    views_dir = Location(spark, store_dir) / SAVED_VIEWS
    saved_views = {
        name: version
        for name in views_dir.names()
        if (version := VersionedTable(views_dir / name).latest())
    }
    for name, version in saved_views.items():
        define_view(spark, name, version.notes["query"])
    return list(saved_views)


def view_marketing(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """Create and read the marketing view: company contact details and mean accepted payment, highest first."""
    register_tables(*read_tables(spark, input_dir, PAYMENTS, COMPANIES).values())
    return define_view(spark, MARKETING_VIEW)


def view_marketing_by_country(
    spark: SparkSession, input_dir: Folders, *, country: str = defaults.COUNTRY
) -> DataFrame:
    """Read the marketing view for one country. The filter is pushed down to the companies scan."""
    return view_marketing(spark, input_dir).filter(F.col("country") == country)


def view_technical(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """Create and read the technical view: each payment with its user's names, IBAN and company."""
    *other_tables, users = read_store(spark, input_dir).values()
    register_tables(*other_tables, as_migrated_users(users))
    return define_view(spark, TECHNICAL_VIEW)


def view_daily_sales(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """Create and read the daily sales view: the count and total of accepted payments per day."""
    register_tables(read_table(spark, input_dir, PAYMENTS))
    return define_view(spark, DAILY_SALES_VIEW)


def view_follows_changes(
    spark: SparkSession, input_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Return the marketing view before and after deleting payments and dropping the companies.website column.

    The view is created once, then read again after both updated tables are written and re-registered.
    """
    workspace = Workspace(spark, input_dir, output_dir)
    payments, companies, removal_requests = read_tables(
        spark, input_dir, PAYMENTS, COMPANIES, REMOVAL_REQUESTS
    ).values()
    register_tables(payments, companies)
    view_before = define_view(spark, MARKETING_VIEW).select(
        F.lit("before").alias("stage"), "*"
    )

    remaining_payments, _ = delete_keys(
        payments, get_removal_request_ids(removal_requests.rows, payments.name)
    )
    register_tables(
        workspace.save(remaining_payments),
        workspace.save(alter_table(companies, [DropColumn("website")])),
    )
    return view_before.unionByName(
        spark.table(MARKETING_VIEW).withColumn("stage", F.lit("after"))
    )
